"""Corpus operators against brute force, round trips and hand-worked rows. All texts are made up."""

import base64
import os
import random
import re
import time
from collections import Counter
from datetime import datetime

import pytest
from eventtally.llm import (bpe, components, decontamination, extraction, host_rules, language, passages, quality,
                            sharding, similarity, warc)

DOCS = "doc_id long, text string, source string, row string, id long"


def prose(rng, n, words=400):
    return " ".join(f"w{int(rng.triangular(0, words, 0))}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, near copies and odd rows: null, empty, blank, repeated, and columns with internal names."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(3, 300)) for _ in range(40)]
    for base in texts[:6]:
        for edits in (0, 1, 2, 5):
            words = base.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words).upper() if edits == 1 else " ".join(words))
    texts += [None, "", " \n\t ", "one", "One", "two words", "x " * 3000, "ü ß\x0bé 漢字 #*$"]
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 3}", "r", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], DOCS).repartition(3)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text, n=3):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


@pytest.fixture(scope="module")
def variants(spark):
    """Copies of one text with edits that often agree, so that many are similar to some but not to the centre."""
    rng = random.Random(5)
    base, texts = prose(rng, 150).split(), []
    for k in range(150):
        words = list(base)
        for at in rng.sample(range(0, 150, 10), rng.randint(0, 9)):
            words[at] = f"edit{rng.randrange(2)}"
        texts.append((k, " ".join(words), None, "r", k))
    return spark.createDataFrame(texts, DOCS).repartition(3)


@pytest.mark.parametrize("table", ["docs", "variants"])
@pytest.mark.parametrize("percent", [80, 90])
def test_similar_groups_equal_brute_force(spark, table, percent, request):
    docs = request.getfixturevalue(table)
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[i]] == least[i] for i in sets):
            break
    got = similarity.similar_groups(docs, percent=percent).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), least[i]) for i, s in sets.items()}


def test_similar_groups_of_nothing(spark):
    assert similarity.similar_groups(empty(spark)).collect() == []


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 30)] + [(50, k) for k in range(51, 60)] + [(7, 7)]
    got = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{k: 10 for k in range(10, 31)}, **{k: 50 for k in range(50, 60)}}


def test_shards_are_even_gapless_and_mixed(spark, docs):
    got = sharding.proportional_shards(docs, 4).collect()
    sizes = Counter(r.shard for r in got)
    assert sum(sizes.values()) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    for source, n in Counter(r.source for r in got).items():
        per = Counter(r.shard for r in got if r.source == source)
        assert all(abs(per[s] - n / 4) <= 2 for s in sizes)
    assert sharding.proportional_shards(empty(spark), 4).collect() == []


def test_text_counts_equal_brute_force(spark, docs):
    lines = [(900, "a b\n a\na b\n\n \na b c a b c", "s", "r", 1), (901, "a a a a b", None, "r", 1)]
    some = docs.unionAll(spark.createDataFrame(lines, DOCS))
    texts = {r.doc_id: r.text or "" for r in some.collect()}
    for r in host_rules.text_counts(some).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        many = {w for w, n in Counter(windows).items() if n > 1}
        inside = {k + j for k, w in enumerate(windows) if w in many for j in range(3)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert [r[c] for c in host_rules.COUNTS] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(inside)]


def test_hosts_are_judged_by_shrunken_rates(spark):
    rows = [("bad", True)] * 90 + [("bad", False)] * 10 + [("good", False)] * 200 + [("tiny", True)] + [(None, True)]
    got = {r.host: r for r in host_rules.host_verdicts(
        spark.createDataFrame(rows, "source string, failed boolean"), "failed").collect()}
    assert set(got) == {"bad", "good", "tiny"}
    assert got["bad"].host_failed and not got["good"].host_failed and got["tiny"].rate < 1
    judged = host_rules.judge_documents(empty(spark))
    assert judged.collect() == [] and "kept" in judged.columns


def test_archives_round_trip(spark, work):
    pages = [(1, "http://a.example/x y", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 50_000)]
    pages += [(k, f"http://b.example/{k}", f"<p>page {k} of the made-up site</p>" * 20) for k in range(10, 200)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, f"{work}/warc", datetime(2026, 1, 2))
    got = {r.page_id: r for r in warc.read_archives(spark, f"{work}/warc").collect()}
    assert len(got) == len(pages)
    assert (got[1].record_type, got[1].refers_to, got[2].record_type) == ("revisit", 2, "response")
    assert (got[3].refers_to, got[4].payload_bytes, got[1].payload_bytes) == (4, 0, 4)
    for page, _, html in pages:
        source = got[got[page].refers_to or page]
        assert bytes(source.payload) == (html or "").encode()


def test_main_text_leaves_out_page_furniture():
    tree = extraction.train(extraction.labelled_blocks())
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href="/">Home</a></nav>
      <div class="cookie-notice">We use cookies here.</div><article><h1>A &amp;amp; B</h1><p>One<b>two</b>
      three.<p>Yes.</article><div id="comments"><p>First comment, quite long and with many words in it.</p></div>
      <form><p>Sign up</p></form><footer>&copy; us</footer>"""
    assert extraction.main_text(page, tree) == "A &amp; B\nOnetwo three.\nYes."
    assert [extraction.main_text(p, tree) for p in (None, "", "<p>", "<!-- open")] == [""] * 4


def test_main_text_heeds_names_of_the_element_alone():
    tree = extraction.train(extraction.labelled_blocks())
    text = " ".join(["A long enough sentence about rivers and the towns beside them."] * 5)
    for start in ('<body class="post has-sidebar">', '<body><div class="no-ads">', '<body id="header"><main class="widget-free">'):
        assert extraction.main_text(f"<html>{start}<p>{text}</p><p>{text}</p></html>", tree) == f"{text}\n{text}"
    assert extraction.main_text(f'<body><div class="sidebar"><p>{text}</p></div><p>{text}</p><p>{text}</p>', tree) == f"{text}\n{text}"


def test_unclosed_tags_take_linear_time():
    tree, start = extraction.train(extraction.labelled_blocks()), time.monotonic()
    for part in ("<a ", "<", "<p <!x ", "<a href='"):
        extraction.main_text(part * (1_000_000 // len(part)), tree)
    assert time.monotonic() - start < 10


def test_main_text_follows_a_head_without_end_tag():
    tree = extraction.train(extraction.labelled_blocks())
    article = "A long enough sentence about rivers and the towns beside them. " * 5
    for head in ("<head><title>T</title>", "<head><title>T</head>", "<head><title>The <body> tag</title></head>"):
        page = f"<html>{head}<body><article><p>{article}</p><p>{article}</p></article><svg><title>x</title></svg></body>"
        assert extraction.main_text(page, tree) == "\n".join([article.strip()] * 2)


def test_language_is_found_on_held_out_texts(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.train(table.where("doc_id % 3 <> 1"))
    got = language.identify(table.where("doc_id % 3 = 1"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.95 * len(got)
    assert model.nearest(None)[0] == model.nearest("12 %")[0] == "und"
    nothing = language.train(table.where("lang is null"))
    assert nothing.nearest("text") == ("und", 0.0, True)


def test_encoder_equals_tiktoken():
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    alphabet = "aeiou thnrs'dlm  \n\t.,!0189éßñ漢字½\x1c\x85😀"
    texts = ["", " ", "<|endoftext|>", "a" * 3000, "ab" * 900, "don't I'll"]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 300))) for _ in range(200)]
    encoder = bpe.Encoder.from_file(path)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_leaks_are_found_after_edits(spark):
    rng = random.Random(5)
    items = [(k, prose(rng, rng.randint(12, 60))) for k in range(40)] + [(90, None), (91, "too short")]
    rows = []
    for k in range(40):
        words = items[k][1].split()
        for _ in range(len(words) // 10):
            words[rng.randrange(len(words))] = "other"
        rows.append((k, f"{prose(rng, 50)} {' '.join(words)} {prose(rng, 50)}", "s", "r", k))
    rows += [(k, prose(rng, 300), "s", "r", k) for k in range(100, 140)] + [(200, None, "s", "r", 1), (201, "", "s", "r", 1)]
    df, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.leaks(df, benchmark).collect()}
    assert len(got & {(k, k) for k in range(40)}) >= 38 and all(a == b for a, b in got)
    left = {r.doc_id for r in decontamination.without_leaks(df, benchmark).collect()}
    assert left == {r[0] for r in rows} - {a for a, _ in got}
    assert decontamination.leaks(df, benchmark.limit(0)).collect() == []


def test_shared_passages_are_found_and_cut(spark):
    rng = random.Random(9)
    passage = prose(rng, 70)
    edited = passage.split()
    edited[30] = "changed"
    rows = [(1, f"{prose(rng, 40, 9000)} {passage} end", "s", "r", 1), (2, f"start {' '.join(edited)} rest of it", "s", "r", 1),
            (3, prose(rng, 200, 9000), "s", "r", 1), (4, None, "s", "r", 1), (5, "", "s", "r", 1)]
    df = spark.createDataFrame(rows, DOCS)
    found = passages.shared_passages(df)
    hit, = found.collect()
    assert (hit.doc_id, hit.other_id, hit.start_word, hit.end_word, hit.other_start) == (2, 1, 1, 71, 40)
    texts = {r.doc_id: r.text for r in passages.without_passages(df, found).collect()}
    assert texts == {r[0]: r[1] for r in rows} | {2: "start  rest of it"}
    assert passages.shared_passages(empty(spark)).collect() == []


@pytest.mark.parametrize("every", [5, 8, 10])
def test_shared_passages_are_found_after_evenly_spread_edits(spark, every):
    rng, rows = random.Random(every), []
    for k in range(20):
        words = [f"w{rng.randrange(5000)}" for _ in range(100)]
        edited = ["edited" if n % every == every // 2 else w for n, w in enumerate(words)]
        rows += [(k, " ".join(words), "s", "r", 1), (100 + k, f"{prose(rng, 60, 9000)} {' '.join(edited)}", "s", "r", 1)]
    found = passages.shared_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(100 + k, k) for k in range(20)}
    assert all(r.end_word - r.start_word > 90 and r.similarity >= 0.8 for r in found)


def test_shared_passages_are_found_beside_earlier_quotes_of_their_parts(spark):
    rng = random.Random(4)
    words = [f"w{rng.randrange(5000)}" for _ in range(80)]
    parts = [words[:40], words[40:], words, words]
    short = [f"v{rng.randrange(5000)}" for _ in range(50)]
    parts += [short[:48], short[2:], short, short]
    rows = [(k, f"{prose(rng, 30, 9000)} {' '.join(p)} {prose(rng, 30, 9000)}", "s", "r", 1) for k, p in enumerate(parts, 1)]
    found = passages.shared_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {(4, 3), (8, 7)} <= {(r.doc_id, r.other_id) for r in found}


def test_every_copy_of_a_passage_is_cut(spark):
    rng = random.Random(6)
    passage, between = prose(rng, 70, 5000), prose(rng, 30, 9000)
    rows = [(1, passage, "s", "r", 1), (2, f"start {passage} {between} {passage} end", "s", "r", 1),
            (3, "la li lu " * 100, "s", "r", 1), (4, "la li lu " * 300, "s", "r", 1)]
    df = spark.createDataFrame(rows, DOCS)
    texts = {r.doc_id: r.text for r in passages.without_passages(df, passages.shared_passages(df)).collect()}
    assert texts[2].split() == ["start", *between.split(), "end"]
    assert texts[4] == ""


def test_quality_agrees_with_labels(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    scorer = quality.train(table)
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").withColumnRenamed("quality", "label")
    got = quality.score(table, scorer).join(labels, "doc_id").collect()
    good, bad = ([r.quality >= 0.5 for r in got if r.label == x] for x in (1, 0))
    assert sum(good) > 0.99 * len(good) and sum(bad) < 0.4 * len(bad)
    assert scorer.score(None) == scorer.score(" ") == 0
    assert quality.train(empty(spark)).score("text") == 0.5
