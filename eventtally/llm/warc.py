"""Web archives of individually compressed records that share a dictionary.

An archive is a run of Zstandard frames. The first is a skippable frame with the dictionary, built
from records of the same archive. Then comes one frame per WARC record, so any record can be read
alone. An empty skippable frame ends each: it is the line separator with which Spark's text writer
puts the frames, as raw bytes, on any file system it can write to. Readers skip it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Opens the frame that holds the dictionary.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
#: An empty skippable frame. All its bytes are ASCII, as a line separator has to be.
SEPARATOR = "P*M\x18\0\0\0\0"
RECORD_ID = "urn:page:"
READ = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, payload binary")


def _record(page_id: int, url: str, digest: str, size: int, payload: bytes | None, refers_to: int, date: str) -> bytes:
    """One WARC record; without a payload it is a revisit of ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = ("" if payload is not None else
               "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
               f"WARC-Refers-To: <{RECORD_ID}{refers_to}>\r\n")
    block = http + (payload or b"")
    head = (f"WARC/1.1\r\nWARC-Type: {'response' if payload is not None else 'revisit'}\r\n"
            f"WARC-Record-ID: <{RECORD_ID}{page_id}>\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {url}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{revisit}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes], size: int) -> bytes:
    """A trained dictionary, or none where the records are too few or too alike to train one."""
    try:
        return zstandard.train_dictionary(size, records, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, date: datetime, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", dictionary_bytes: int = 65_536, sample_bytes: int = 4_000_000) -> None:
    """Writes one record per page to archives in the folder ``path``, one archive per task.

    Of pages with equal payloads the one with the largest id is a ``response``; the others are
    ``revisit`` records without payload that refer to it. A null payload is an empty one. A page
    without an id, or one that repeats the largest id, is a response. A null URL is ``about:blank``;
    white space in URLs is percent-encoded. Other columns are ignored; an empty table writes no
    record. The dictionary of an archive is trained on its first ``sample_bytes`` of records. The
    size of archives follows ``spark.sql.shuffle.partitions``: keep each under 1 GB.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    url = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("about:blank")), r"\s", "%20")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), url.alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    newest = rows.groupBy("digest").agg(F.max("page_id").alias("newest"))
    stamp = date.strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[bytes] = []
        size, packer = 0, None

        def opened() -> Iterator[pd.DataFrame]:
            nonlocal packer
            trained = _dictionary(held, dictionary_bytes)
            first = [DICTIONARY_MAGIC + len(trained).to_bytes(4, "little") + trained] if trained else []
            packer = zstandard.ZstdCompressor(
                level=6, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None, write_checksum=True)
            yield pd.DataFrame({"frame": first + [packer.compress(r) for r in held]})
            held.clear()

        for batch in batches:
            records = (_record(page, url, base64.b32encode(bytes.fromhex(digest)).decode(), size_, body, newest_, stamp)
                       for page, url, digest, size_, body, newest_ in batch.itertuples(index=False))
            if packer is None:
                for record in records:
                    held.append(record)
                    size += len(record)
                if size >= sample_bytes:
                    yield from opened()
            else:
                yield pd.DataFrame({"frame": [packer.compress(r) for r in records]})
        if held:
            yield from opened()

    is_revisit = F.coalesce(F.col("page_id") < F.col("newest"), F.lit(False))
    joined = rows.join(newest, "digest").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("none")).alias("page"), "url", "digest",
        F.octet_length("payload").alias("size"), F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.coalesce(F.col("newest").cast("string"), F.lit("none")).alias("newest"))
    packed = joined.mapInPandas(frames, "frame binary")
    packed.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def records(archive: bytes) -> Iterator[bytes]:
    """The records of one archive, in order."""
    reader, at = zstandard.ZstdDecompressor(), 0
    if archive[:4] == DICTIONARY_MAGIC:
        size = int.from_bytes(archive[4:8], "little")
        reader, at = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8:8 + size])), 8 + size
    view = memoryview(archive)
    while at < len(view):
        if archive[at + 1:at + 4] == b"\x2a\x4d\x18":  # a skippable frame
            at += 8 + int.from_bytes(archive[at + 4:at + 8], "little")
            continue
        frame = reader.decompressobj()
        parts = []
        while not frame.eof:
            part = view[at:at + 65_536]
            if not len(part):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(part))
            at += len(part)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parse(record: bytes) -> tuple:
    """Id, URL, payload size and digest, type, the id referred to, and the payload of a response."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")

    def page(name: str) -> int | None:
        number = fields.get(name, "none").strip("<>").removeprefix(RECORD_ID)
        return None if number == "none" else int(number)

    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return (page("WARC-Record-ID"), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"],
            page("WARC-Refers-To"), payload if response else None)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; every payload is checked against its digest."""

    def frame(rows: list[tuple]) -> pd.DataFrame:
        columns = dict(zip((c.split()[0] for c in READ.split(", ")), zip(*rows)))
        return pd.DataFrame(columns | {c: pd.array(columns[c], "Int64") for c in ("page_id", "refers_to")})

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in records(archive):
                    rows.append(parse(record))
                    size += len(record)
                    if size > 16_000_000:
                        yield frame(rows)
                        rows, size = [], 0
                if rows:
                    yield frame(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parsed, READ)
