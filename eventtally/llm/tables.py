"""Helpers shared by the corpus operators: reading, staging, and names that can't clash."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.session import new_work_dir


#: Texts that a task or its Python worker holds at a time; a few of them can be very long.
TEXTS = 1000
#: Spark's setting that frees the shuffle files of a query when it ends, not when its plan is forgotten.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The new folder that each staged step was written to.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def small_batches(spark: SparkSession) -> None:
    """From now on the session reads, and hands to Python workers, no more than ``TEXTS`` rows at a time."""
    for setting in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"):
        now = int(spark.conf.get(setting))
        spark.conf.set(setting, min(now, TEXTS) if now > 0 else TEXTS)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later steps that read it several times don't compute it again, and a lost executor costs
    a reread instead of the whole lineage. What was shuffled on the way is freed at once.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, name)
    path = f"{folder}/rows"
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    rows = spark.read.schema(df.schema).parquet(path)
    _folders[rows] = folder
    return rows


def free(*steps: DataFrame) -> None:
    """Removes the files of steps that ``staged`` returned, once nothing reads them any more."""
    for step in steps:
        context, folder = step.sparkSession.sparkContext, _folders.pop(step)
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def packed(df: DataFrame, **columns) -> DataFrame:
    """The given columns, and the whole input row as the struct ``row``.

    Operators work on their own names next to ``row``, so an input column can have any name.
    """
    return df.select(*(F.col(c).alias(name) if isinstance(c, str) else c.alias(name)
                       for name, c in columns.items()), F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"))


def unpacked(df: DataFrame, *added: str, row: str = "row") -> DataFrame:
    """The columns of ``row`` followed by ``added``, which replace input columns of the same name."""
    names = {a.lower() for a in added}
    kept = [f for f in df.schema[row].dataType.names if f.lower() not in names]
    return df.select(*(F.col(row).getField(f).alias(f) for f in kept), *added)
