"""Training shards that each hold the corpus's mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. Sorting all rows by
``rank / rows of the source`` interleaves the sources in proportion, so any run of that order has
the mixture of the whole. Equal runs of it are the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventtally.llm.tables import packed, unpacked

#: Slices of the hash range and of the fractional ranks. Each is ranked as a group of its own.
SLICES = 4096


def _ranked(df: DataFrame, group: list[str], part: str, order: list[str], to: str, size: str) -> DataFrame:
    """Adds the 0-based position ``to`` within ``group`` and the group's ``size``.

    ``part`` numbers consecutive slices of the order. Positions come from the counts of the slices
    before a row's own plus its place inside the slice, so no task sorts a whole group.
    """
    counts = df.groupBy(*group, part).agg(F.count(F.lit(1)).alias("n_part"))
    whole = Window.partitionBy(*group)
    before = (counts.withColumn(size, F.sum("n_part").over(whole))
              .withColumn("n_before", F.sum("n_part").over(whole.orderBy(part)) - F.col("n_part"))
              .drop("n_part"))
    keys = [*group, part]
    placed = df.withColumn("n_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    return (placed.join(before, keys).withColumn(to, F.col("n_before") + F.col("n_place"))
            .drop("n_before", "n_place"))


def proportional_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", source_col: str = "source",
                        seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (the gapless position in the shard, from 0).

    Shard sizes differ by one row at most, and each source's share of a shard is its share of the
    corpus, up to rounding. A null source is a source of its own. Null and repeated ids are placed
    like any other row. Equal rows are interchangeable. An empty table gives an empty result. Input
    columns named ``shard`` or ``slot`` are replaced.
    """
    rows = packed(docs, source=F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")),
                  tie=F.col(id_col).cast("string"))
    rows = rows.withColumn("mixed", F.xxhash64(F.lit(seed), "tie", "row"))
    rows = rows.withColumn("slice", F.pmod(F.shiftright("mixed", 40), F.lit(SLICES)))
    ranked = _ranked(rows, ["source"], "slice", ["mixed", "tie"], "rank", "of_source")
    share = (F.col("rank") + 0.5) / F.col("of_source")
    spread = ranked.withColumn("share", share).withColumn("slice", F.floor(F.col("share") * SLICES))
    spread = spread.withColumn("corpus", F.lit(0))
    ordered = _ranked(spread, ["corpus"], "slice", ["share", "source", "mixed", "tie"], "place", "of_all")
    cut = ordered.withColumn("shard", F.expr(f"(place * {shards}) div of_all").cast("int"))
    first = F.expr(f"(shard * of_all + {shards} - 1) div {shards}")
    return unpacked(cut.withColumn("slot", F.col("place") - first), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes one folder ``shard=N`` per shard, each file sorted by slot."""
    sharded.repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)
