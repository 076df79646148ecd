"""Quality rules per document, and verdicts on whole hosts from the failures of their documents.

Everything here is column expressions and joins. Counts within a text use array functions, so a
document's words never leave its row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import packed, staged, unpacked

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _without(text: Column, chars: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), chars, text)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts that the rules read; a null text has none of anything.

    ``n_words`` words (runs of anything but ASCII white space), ``word_chars`` their characters,
    ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier
    line, ``n_repeat_words`` words inside 3-word windows that the text holds more than once. Input
    columns with these names are replaced.
    """
    rows = packed(docs, text=F.coalesce(F.col(text_col), F.lit("")))
    flat = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), BLANKS[1:], F.col("text"))
    rows = rows.withColumn("flat", flat).withColumn("words", F.array_remove(F.split("flat", " "), ""))
    windows = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.withColumn("windows", F.slice(windows, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    # Most texts repeat no window; only the others sort theirs to find the equal ones side by side.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(repeats, placed))

    def near(step: int, k: Column) -> Column:
        return F.get("placed", k + step).getField("h")

    again = F.filter("placed", lambda w, k: w["h"].eqNullSafe(near(1, k)) | w["h"].eqNullSafe(near(-1, k)))
    rows = rows.withColumn("starts", F.sort_array(again.getField("i")))
    covered = F.transform("starts", lambda s, k: F.least(F.lit(3), F.coalesce(F.get("starts", k + 1) - s, F.lit(3))))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(_without(x, BLANKS)) > 0)
    rows = rows.withColumn("lines", F.when(F.contains("text", F.lit("\n")), lines))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.replace("flat", F.lit(" "), F.lit(""))),
        "n_symbols": F.length("text") - F.length(_without(F.col("text"), SYMBOLS)),
        "n_dup_lines": F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)),
    }
    return unpacked(rows.withColumns({k: v.cast("long") for k, v in counts.items()}), *counts)


def host_verdicts(docs: DataFrame, failed_col: str, host_col: str = "source", most: float = 0.5) -> DataFrame:
    """One row per host: ``host``, ``n_docs``, ``n_failed``, ``rate`` and ``host_failed``.

    ``rate`` is the share of failed documents, shrunk towards the corpus by a beta prior whose mean
    and strength are fitted to the hosts' own rates (method of moments). A host with few documents
    stays near the mean; a large one speaks for itself. ``host_failed`` is ``rate > most``. Documents
    without a host are left out.
    """
    hosts = (docs.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host"))
             .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col(failed_col).cast("long")).alias("n_failed")))
    raw = F.col("n_failed") / F.col("n_docs")
    fit = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_pop(raw).alias("spread"),
                    F.avg(1 / F.col("n_docs")).alias("noise"))
    # Spread between hosts beyond what sampling n documents explains: var = m(1-m)(1/(s+1) + noise).
    limit = F.col("mean") * (1 - F.col("mean"))
    beyond = F.greatest(F.col("spread") / F.greatest(limit, F.lit(1e-9)) - F.col("noise"), F.lit(1e-3))
    fit = fit.select("mean", F.greatest(1 / beyond - 1, F.lit(1.0)).alias("strength"))
    rate = (F.col("n_failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))
    return (hosts.join(F.broadcast(fit)).withColumn("rate", rate).withColumn("host_failed", F.col("rate") > most)
            .drop("mean", "strength"))


def judge_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source", least_words: int = 50,
                    most_repeated: int = 50, most_failed: float = 0.5) -> DataFrame:
    """Adds the counts of ``text_counts``, ``base_failed``, ``host_rate`` and ``kept``; drops the text.

    A document fails by itself with fewer than ``least_words`` words, or if over ``most_repeated``
    percent of them lie in repeated windows. It is kept if it didn't fail and its host didn't
    (``host_verdicts``). A document without a host stands for itself. Repeated rows count each time.
    The text is read once; the narrow counts are staged in the shared folder.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counted = text_counts(docs, text_col).drop(text_col).withColumn("base_failed", failed)
    counted = staged(counted, "text-counts")
    hosts = host_verdicts(counted, "base_failed", host_col, most_failed)
    joined = packed(counted, host=host_col, base_failed="base_failed").join(
        hosts.select("host", F.col("rate").alias("host_rate"), "host_failed"), "host", "left")
    kept = ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))
    return unpacked(joined.withColumn("kept", kept), "host_rate", "kept")
