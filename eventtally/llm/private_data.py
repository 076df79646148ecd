"""Personal data in texts: mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find the usual forms. Wider ones propose further spans, such as ``name (at) host.org``,
national phone numbers or card numbers with a typo. Patterns, word lists and the words in front vote on
every span. Expectation maximisation finds how reliable each voter is from how they agree over the whole
corpus. From the resulting probabilities a classifier learns which of the proposed spans to add.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.quality import BAD, GOOD, NO_VOTE, fit, posteriors
from eventtally.llm.tables import staged

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats and the look behind keep long runs of digits linear; they change no match.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Proposed spans: an address with its signs spelled out, an IPv6 address, and grouped or long numbers.
SPELLED = re.compile(r"(?:\s?[(\[{]\s?(?:at|@)\s?[)\]}]\s?|\sat\s)[A-Za-z0-9-]{1,63}"
                     r"(?:(?:\.|\s?[(\[{]\s?(?:dot|\.)\s?[)\]}]\s?|\sdot\s)[A-Za-z0-9-]{1,63}){1,5}")
IP6 = re.compile(r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![0-9A-Za-z:])")
NUMBER = re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[\x20./()-]{0,2}[0-9])++(?![0-9A-Za-z])")
DIGITS = re.compile("[0-9]")

#: Words in front of a span that speak for its kind, in English, German, French and Spanish.
CUES = {
    "email": {"mail", "email", "e-mail", "contact", "write", "kontakt", "courriel", "correo", "contacto"},
    "ip": {"ip", "host", "server", "address", "client", "adresse", "serveur", "servidor"},
    "card": {"card", "visa", "mastercard", "credit", "karte", "kreditkarte", "carte", "tarjeta"},
    "phone": {"phone", "tel", "call", "mobile", "fax", "telefon", "handy", "téléphone", "teléfono", "móvil"},
}
#: Words in front of numbers that are none of these.
OTHERS = {"order", "invoice", "version", "section", "isbn", "page", "serial", "ticket", "article", "no", "id",
          "nummer", "rechnung", "seite", "facture", "numéro", "factura", "página"}
#: Common top-level domains.
DOMAINS = {"com", "org", "net", "edu", "gov", "info", "io", "eu", "uk", "de", "fr", "es", "at", "ch", "it", "nl"}
#: First digits of the large card issuers.
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
#: Network ranges that identify nobody.
SPECIAL = ("0.", "127.", "255.", "::1")
#: Hash buckets of the classifier's features.
BUCKETS = 1 << 12


def _valid_card(digits: str) -> bool:
    """The checksum of card numbers."""
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind (its place in ``KINDS``) of what the strict patterns find, in order."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        host = HOST.match(text, at)
        start = free + len(text[free:at].rstrip(LOCAL))
        if host and start < at:
            found.append((start, host.end(), 0))
        free = host.end() if host and start < at else at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append((*m.span(), 1))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and _valid_card(digits):
            found.append((*m.span(), 2))
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def proposed_spans(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Further spans that may be personal data, none of them touching a strict one."""
    free, gaps = 0, []
    for start, end, _ in strict:
        if start > free:
            gaps.append((free, start))
        free = max(free, end)
    for low, high in [*gaps, (free, len(text))]:
        done = low
        for m in SPELLED.finditer(text, low, high):
            start = done + len(text[done:m.start()].rstrip(LOCAL))
            if start < m.start():
                yield start, m.end(), 0
            done = m.end()
        for m in IP6.finditer(text, low, high):
            yield *m.span(), 1
        for m in NUMBER.finditer(text, low, high):
            if m.end() - m.start() >= 9 and 9 <= (n := len(_digits(m[0]))) <= 19:
                yield *m.span(), 2 if n >= 14 else 3


def _votes(span: str, kind: int, strict: bool, before: list[str]) -> list[int]:
    """Votes of the strict pattern, the number's or address's form, the word lists, layout, and the words in front."""
    digits = _digits(span)
    if kind == 0:
        form = GOOD if "@" in span or "(" in span or "[" in span else BAD
        known = GOOD if re.split(r"[^A-Za-z0-9]+", span.rstrip(")]} "))[-1].lower() in DOMAINS else BAD
        layout = BAD if span.count(" ") > 4 else NO_VOTE
    elif kind == 1:
        form = GOOD if "." in span or "::" in span or span.count(":") == 7 else BAD
        known = BAD if span.startswith(SPECIAL) else NO_VOTE
        layout = NO_VOTE
    elif kind == 2:
        form = GOOD if _valid_card(digits) else BAD
        known = GOOD if digits.startswith(ISSUERS) else BAD
        layout = BAD if len(set(digits)) < 4 else GOOD if re.fullmatch(r"(?:\d{4}[ -]){3,}\d{1,4}", span) else NO_VOTE
    else:
        form = GOOD if 10 <= len(digits) <= 13 else BAD
        known = GOOD if span.startswith(("+", "0", "(")) else BAD
        layout = GOOD if re.search(r"\d[ ()/-]+\d", span) else BAD
    cue = GOOD if CUES[KINDS[kind]].intersection(before) else BAD if OTHERS.intersection(before) else NO_VOTE
    return [GOOD if strict else NO_VOTE, form, known, layout, cue]


VOTERS = 5


def _described(text: str) -> list[tuple]:
    """All spans of a text: kind, start, end, whether strict, votes as one number, and hashed features."""
    strict = strict_spans(text)
    rows = []
    for sure, spans in ((True, strict), (False, proposed_spans(text, strict))):
        for start, end, kind in spans:
            span = text[start:end]
            before = re.findall(r"[^\W_]+(?:-[^\W_]+)*", text[max(0, start - 40):start].lower())[-4:]
            votes = _votes(span, kind, sure, before)
            # The strict pattern's own vote is no feature: the classifier judges what that pattern missed.
            shape = re.sub("[a-z]+", "a", re.sub("[0-9]+", lambda m: str(min(len(m[0]), 9)), span[:80].lower()))
            names = [f"{k}={v}" for k, v in enumerate(votes) if k] + [f"shape={shape}", f"before={''.join(before[-1:])}", ""]
            features = [zlib.crc32(f"{kind} {x}".encode("utf-8", "replace")) % BUCKETS for x in names]
            rows.append((kind, start, end, sure, sum(v * 3 ** k for k, v in enumerate(votes)), features))
    return rows


def _trained(spans: DataFrame, sample: int) -> np.ndarray:
    """Weights of the features, from the votes on all spans and the features of at most ``sample`` of them."""
    counted = spans.groupBy("kind", "votes").agg(F.count(F.lit(1)).alias("n")).orderBy("kind", "votes").toPandas()
    good = {}
    for kind, rows in counted.groupby("kind"):
        patterns = rows["votes"].to_numpy()[:, None] // 3 ** np.arange(VOTERS) % 3
        likely, _ = posteriors(patterns, rows["n"].to_numpy(dtype=np.float64))
        good.update({(kind, votes): p for votes, p in zip(rows["votes"].tolist(), likely.tolist())})
    parts = [spans.where(F.col("strict") == strict).orderBy("draw", "start").limit(sample // 2).select("kind", "votes", "features").collect()
             for strict in (True, False)]
    drawn = [r for part in parts for r in part]
    if not drawn:
        return np.zeros(BUCKETS, dtype=np.float32)
    x = np.zeros((len(drawn), BUCKETS), dtype=np.float32)
    for row, r in zip(x, drawn):
        np.add.at(row, r.features, 1)
    return fit(x, np.array([good[r.kind, r.votes] for r in drawn]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.9,
                  sample: int = 4000) -> DataFrame:
    """``spans`` of every document: an array of ``kind``, ``start``, ``end`` and ``strict``, sorted by start and kind.

    Places are code points, the end exclusive. Strict spans are always kept; of the proposed ones, those
    that the classifier gives a probability above ``least``. It is fitted to at most ``sample`` spans; the
    voters are weighed on all. Whole texts are searched, however long. Null and empty texts have no spans,
    and an empty table gives an empty one. Repeated rows are returned each. Other columns are left out.
    """
    span = "struct<kind:int,start:int,end:int,strict:boolean,votes:int,features:array<int>>"

    @F.pandas_udf(f"array<{span}>")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([_described(t) if t else [] for t in texts], dtype=object)

    found = staged(docs.select(F.col(id_col).alias("id"), describe(text_col).alias("spans")), "spans")
    weights = _trained(found.select("id", F.explode("spans").alias("span")).select(
        "span.*", F.xxhash64("id", "span.start", "span.kind").alias("draw")), sample)
    limit = np.log(least / (1 - least))

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,strict:boolean>>")
    def chosen(column: pd.Series) -> pd.Series:
        out = []
        for spans in column:
            kept, free = [], 0
            for s in sorted(spans, key=lambda s: (s["start"], s["kind"])):
                if s["strict"] or s["start"] >= free and weights[s["features"]].sum() > limit:
                    kept.append((KINDS[s["kind"]], s["start"], s["end"], s["strict"]))
                    free = max(free, s["end"])
            out.append(kept)
        return pd.Series(out, dtype=object)

    return found.select(F.col("id").alias(id_col), chosen("spans").alias("spans"))
