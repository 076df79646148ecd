"""The whole corpus pipeline on a small table and an empty one, and words of any length. Texts are made up."""

import glob
import os
import random
import tempfile
import time

import numpy as np
from pyspark.sql import functions as F
from eventtally.llm import passages, quality, similarity, tables, words
from eventtally.session import shared_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(rng, n):
    return " ".join("".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 9))) for _ in range(n)).capitalize() + "."


def test_a_task_reads_few_texts_at_a_time(spark):
    settings = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    before = {s: spark.conf.get(s) for s in settings}
    try:
        tables.small_batches(spark)
        assert all(0 < int(spark.conf.get(s)) <= tables.TEXTS for s in settings)
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)


def test_heuristics_vote_once_on_each_text(spark, capsys):
    texts = spark.createDataFrame([("Some words.",), ("Some more words.",), ("\t",)], "text string")
    patterns = quality._patterns(texts)
    patterns.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sum(r.n for r in patterns.collect() if r.pattern >= 0) == 2


def test_a_word_may_be_longer_than_a_block(spark):
    long = "a" * 3_000_000
    assert len(words.word_hashes(f"x {long} y")) == 3
    found, ends = words.words_of_all(["", f"{long} b", " ", "b c"])
    assert ends.tolist() == [0, 2, 2, 4] and found[1] == found[2] == words.word_hashes("B")[0]
    rows = spark.createDataFrame([(1, long), (2, long), (3, None)], "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(rows).collect()} == {1: (1, 1), 2: (1, 1), 3: (0, 3)}


def test_sketches_never_rule_out_a_similar_set():
    rng = np.random.default_rng(5)
    for size in (1, 2, 7, 60, 900):
        one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) << np.uint64(1))
        for swapped in {0, 1, size // 5, size}:
            other = np.unique(np.concatenate([one[swapped:], rng.integers(0, 1 << 63, swapped + size // 9, dtype=np.uint64)]))
            packed = [similarity._small(x) for x in (one, other)]
            differing = len(np.setxor1d(*map(similarity._large, packed)))
            odd = similarity._odd_cells(*map(similarity._parities, packed))
            assert odd <= differing and (swapped < size or size < 60 or odd > differing / 3)
            bits = np.frombuffer(similarity._bitmap(packed[1]), "<u8")
            assert similarity.passes(bits, similarity._large(packed[1])).all()


def test_groups_around_a_common_passage_equal_those_of_all_pairs(spark):
    rng, texts = random.Random(11), []
    common = prose(rng, 60)
    for _ in range(25):
        own = prose(rng, rng.choice([15, 40, 70])).split()
        for _ in range(3):
            edited = own[:]
            edited[rng.randrange(len(own))] = prose(rng, 1)
            texts.append(f"{common} {' '.join(edited)}")
    sets = [set(zip(*(t.lower().split()[k:] for k in range(5)))) for t in texts]
    near = [[b for b, other in enumerate(sets) if 100 * len(one & other) >= 80 * len(one | other)] for one in sets]
    least, before = list(range(len(texts))), None
    while least != before:
        least, before = [min(least[b] for b in near[a]) for a in range(len(texts))], least
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similarity.similar_groups(rows, shingle=5, percent=80).collect()}
    assert got == dict(enumerate(least))


def test_exact_passages_of_fifty_words_are_found(spark):
    rng, rows = random.Random(3), []
    shared = [prose(rng, 50) for _ in range(30)]
    for k in range(60):
        rows.append((k, f"{prose(rng, 40)} {shared[k % 30]} {prose(rng, 40)}"))
    rows += [(100, rows[5][1]), (101, prose(rng, 49)), (101, prose(rng, 49))]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    covered = {r.doc_id: np.zeros(200, dtype=bool) for r in found}
    for r in found:
        covered[r.doc_id][r.start_word:r.end_word] = True
    assert set(covered) == {*range(30, 60), 100} and all(covered[k][40:90].all() for k in range(30, 60))
    assert covered[100][:130].all()


def test_staging_frees_what_was_shuffled(spark):
    def shuffled():
        local = spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
        return set(glob.glob(f"{os.environ.get('SPARK_LOCAL_DIRS', local)}/blockmgr-*/*/shuffle_*.data"))

    before, setting = shuffled(), spark.conf.get(tables.FREE_SHUFFLES, None)
    rows = tables.staged(spark.range(1000).groupBy(F.expr("id % 7 as k")).count(), "counts")
    deadline = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.count() == 7 and spark.conf.get(tables.FREE_SHUFFLES, None) == setting


def test_only_shared_differences_are_looked_up(spark):
    """Sets 1 and 2 differ alike from centre 9 in one shingle; set 3 has the same one, but around another centre."""
    shingles = lambda *x: similarity._small(np.array(x, dtype=np.uint64) << np.uint64(24))
    rows = [(1, 9, False, shingles(5, 6)), (2, 9, False, shingles(5, 7)), (3, 8, False, shingles(5, 8)), (1, 9, True, shingles(6))]
    apart = spark.createDataFrame(rows, "a long, b long, whole boolean, unlike binary")
    assert similarity._shared_differences(apart).count() == 1


def test_sets_with_edits_of_their_own_are_not_paired(spark):
    """Sets 1 to 30 share one difference from centre 99 and have 39 of their own; 41 and 42 share 30 of 40."""
    shingles = lambda x: similarity._small(np.sort(np.array(x, dtype=np.uint64) << np.uint64(24)))
    unlike = {k: [7, *range(100 * k, 100 * k + 39)] for k in range(1, 31)}
    unlike |= {k: [*range(50, 80), *range(100 * k, 100 * k + 10)] for k in (41, 42)}
    rows = [(k, 99, False, False, 400, k, len(x), shingles(x)) for k, x in unlike.items()]
    apart = spark.createDataFrame(rows, "a long, b long, whole boolean, near boolean, n long, component long, x long, unlike binary")
    assert [tuple(r) for r in similarity._close_apart(apart, 90).collect()] == [(41, 42)]


def test_operators_leave_only_their_result_on_disk(spark):
    rng = random.Random(8)
    shared = prose(rng, 60)
    docs = spark.createDataFrame([(k, f"{prose(rng, 40)} {shared}") for k in range(6)], "doc_id long, text string")
    folder = shared_dir(spark).removeprefix("file:")
    for operator in (passages.shared_passages, similarity.similar_groups):
        before = set(glob.glob(f"{folder}/*/rows"))
        found = operator(docs)
        assert len(set(glob.glob(f"{folder}/*/rows")) - before) == 1 and found.count() >= 5
