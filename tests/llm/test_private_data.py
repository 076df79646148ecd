"""Personal data in texts. All addresses and numbers are made up."""

import random
import re

from eventtally.llm import private_data

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    """The strict patterns as written, without the care for long runs."""
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
                    or kind == 3 and 10 <= len(digits) <= 15):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(1)
    parts = ["1", "23", "456", "a", "b.", "@", "@x.y", ".", "-", " ", "+", "+1 ", "(", ")", "4111111111111111", "_", "0", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        assert private_data.strict_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("9" * 2_000_000, "a" * 2_000_000 + "@", "@" * 500_000, "(1" * 500_000):
        assert private_data.strict_spans(text) == []


def test_voters_add_likely_spans_and_keep_strict_ones(spark):
    rng = random.Random(2)
    def digits(n):
        return "".join(rng.choices("123456789", k=n))
    texts = [f"call +49 {digits(3)} {digits(7)} or write to user{k}@mail.example.org" for k in range(60)]
    texts += [f"phone 0{digits(3)} {digits(3)}-{digits(4)} today" for k in range(20)]
    texts += [f"order {digits(12)} shipped" for k in range(60)] + [None, "", "no data", texts[0]]
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r.spans for r in private_data.personal_data(docs).collect()}
    assert len(got) == len(texts)
    assert all([s.kind for s in got[k]] == ["phone", "email"] and all(s.strict for s in got[k]) for k in range(60))
    assert sum([s.kind for s in got[k]] == ["phone"] for k in range(60, 80)) >= 15
    assert all(got[k] == [] for k in range(80, 143)) and got[143] == got[0]
    assert private_data.personal_data(docs.limit(0)).collect() == []
