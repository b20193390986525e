"""Web archives: WARC files with revisit records, and a merged index of their captures.

Writing: every page becomes one WARC record.  Of pages with equal payloads the
one with the smallest page_id is a full response, the others are revisit records
that refer to it.  Spark's text writer puts each record out with the blank line
that closes it, so archives are written in parallel to any file system.

Reading: each archive is parsed into a run of captures sorted by URL key and
time.  The key space is cut into ranges that hold about as many captures each,
however many of them one URL has; every range merges its part of all runs with a
loser tree, and the ranges in order are the capture history of the whole archive.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.session import cut_lineage

#: Smaller payloads are always written in full.
LEAST_REVISIT_BYTES = 100
FIRST_CAPTURE = "2025-01-01T00:00:00Z"
RECORD_END = "\r\n\r\n"
URN = "urn:page:"

CAPTURE_SCHEMA = (
    "url_key string, captured_at string, page_id bigint, url string, payload_bytes bigint, "
    "payload_digest string, record_type string, refers_to bigint, archive string"
)
COLUMNS = [field.split()[0] for field in CAPTURE_SCHEMA.split(", ")]


def _record(kind: Column, refers_to: Column) -> Column:
    """The text of a page's WARC record, without the blank line after it."""

    def text(*parts: Column | str) -> Column:
        return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])

    def urn(page_id: Column) -> Column:
        return text(f"<{URN}", F.coalesce(page_id.cast("string"), F.lit("")), ">")

    revisit = kind == "revisit"
    http = text(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ",
        F.col("payload_bytes"),
        RECORD_END,
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    profile = "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "
    # Spaces and control characters can't stand in a header's URI.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    return text(
        "WARC/1.1\r\nWARC-Type: ",
        kind,
        "\r\nWARC-Record-ID: ",
        urn(F.col("page_id")),
        "\r\nWARC-Date: ",
        F.col("captured_at"),
        "\r\nWARC-Target-URI: ",
        url,
        "\r\nWARC-Payload-Digest: sha256:",
        F.col("payload_digest"),
        F.when(revisit, text(profile, urn(refers_to))).otherwise(""),
        "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ",
        F.octet_length(http),
        RECORD_END,
        http,
    )


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes ``pages`` (page_id, url, html) as gzipped WARC files into a new ``folder``.

    A null html is an empty payload.  Pages carry no capture time, so each gets
    FIRST_CAPTURE plus its page_id in seconds (null: none).  Rows repeated with
    the page_id of a full response are full responses too.
    """
    payload = F.coalesce("html", F.lit(""))
    made = F.timestamp_seconds(F.unix_seconds(F.lit(FIRST_CAPTURE).cast("timestamp")) + F.coalesce("page_id", F.lit(0)))
    digested = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.octet_length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.date_format(F.to_utc_timestamp(made, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"),
    )
    # Materialised, so that the join can split the pages of a payload that very many of them share.
    first = cut_lineage(
        digested.filter(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    known = digested.join(first, "payload_digest", "left")
    kind = F.when(F.col("first_id") != F.coalesce("page_id", F.col("first_id") - 1), "revisit").otherwise("response")
    known.select(_record(kind, F.col("first_id")).alias("record")).write.option("lineSep", RECORD_END).option(
        "compression", "gzip"
    ).text(folder)


def url_key(url: str) -> str:
    """The URL in the order in which archives sort: reversed host, then path and query."""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b": ") for line in lines.split(b"\r\n")[1:])
    return {name.decode().lower(): value.decode() for name, _, value in pairs}


def _page(urn: str | None) -> int | None:
    number = urn[len(URN) + 1 : -1] if urn else ""
    return int(number) if number else None


def read_records(archive: bytes) -> Iterator[tuple]:
    """url_key, captured_at, page_id, url, payload_bytes, payload_digest, record_type, refers_to of each record.

    Payloads are found by Content-Length alone, so they may hold anything.  The
    digest of a full response is computed anew and must equal the recorded one.
    """
    end, at = RECORD_END.encode(), 0
    while at < len(archive):
        body = archive.index(end, at) + len(end)
        record = _headers(archive[at : body - len(end)])
        payload = archive.index(end, body) + len(end)
        size = int(_headers(archive[body : payload - len(end)])["content-length"])
        at = body + int(record["content-length"])
        digest = record["warc-payload-digest"].removeprefix("sha256:")
        if record["warc-type"] == "response" and digest != hashlib.sha256(archive[payload:at]).hexdigest():
            raise ValueError(f"damaged payload in {record['warc-record-id']}")
        url = record["warc-target-uri"]
        yield (
            *(url_key(url), record["warc-date"], _page(record["warc-record-id"]), url),
            *(size, digest, record["warc-type"], _page(record.get("warc-refers-to"))),
        )
        at += len(end)


def order_of(capture: tuple) -> tuple:
    """Captures are ordered by URL key, time and page_id, null first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs with a loser tree: one comparison per level for each capture.

    ``losers[i]`` is the run that lost the match at inner node i; the leaf of run
    r is node ``len(runs) + r``.  A finished run loses every match.
    """
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    n = len(heads)
    keys = [None if head is None else order_of(head) for head in heads]

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or keys[a] is not None and (keys[a], a) < (keys[b], b)

    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if n > 1 else 0
    while n and heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        keys[best] = None if heads[best] is None else order_of(heads[best])
        node = (n + best) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def _batches(captures: Iterable[tuple], size: int = 5_000) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64() if " bigint" in field else pa.string() for field in CAPTURE_SCHEMA.split(", ")]
    held: list[tuple] = []
    for capture in captures:
        held.append(capture)
        if len(held) == size:
            yield _batch(held, kinds)
            held = []
    if held:
        yield _batch(held, kinds)


def _batch(captures: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*captures, strict=True), kinds, strict=True)], COLUMNS)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of all archives in ``folder``; those of one archive are a sorted run."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                name = path.as_py().rpartition("/")[2]
                records = read_records(zlib.decompress(content.as_py(), wbits=31))
                yield from _batches((*r, name) for r in sorted(records, key=order_of))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(runs, CAPTURE_SCHEMA)


def capture_history(captures: DataFrame) -> DataFrame:
    """All captures in one global order: by URL key, time and page_id.

    Partitions are consecutive ranges of that order.  Within a range, the
    captures of each archive form a run, and the runs are merged.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        by_archive = itemgetter(len(COLUMNS) - 1)
        yield from _batches(merge_runs([list(run) for _, run in groupby(rows, by_archive)]))

    ranges = captures.repartitionByRange("url_key", "captured_at", "page_id")
    in_runs = ranges.sortWithinPartitions("archive", "url_key", "captured_at", "page_id")
    return in_runs.mapInArrow(merge, CAPTURE_SCHEMA)
