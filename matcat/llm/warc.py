"""Web pages as WARC archives, and a capture index merged from their sorted runs.

Writing: every page becomes a record.  Of pages with equal payloads, the one
with the largest id is a ``response``; the others are ``revisit`` records that
name it and hold only the HTTP headers.  Each archive is sorted by URL key
and capture time, so its index entries form a sorted run.

Reading: archives are parsed record by record; a response's length and digest
come from its payload, a revisit's from its headers.  The runs are then dealt
out by key range, and each range merges its part of every run with a loser
tree, which gives all captures of a URL in order, across archives.

Defined results: a null payload is empty; a null URL or time is left out of
the record and sorts first; of rows that share both payload and largest id
each is a response; rows without an id are kept, and refer to nothing only if
no row of that payload has an id.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.session import ship_with_tasks

CRLF = "\r\n"
RECORDS_PER_FILE = 5_000
INDEX = "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, archive string, position long"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1: five bytes at a time as eight digits of base 32."""
    hexed = F.sha1(data)
    digits = F.concat(*[F.lpad(F.conv(F.substring(hexed, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the last to the first, then the path."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, captured_at, html) as gzipped WARC files into ``folder``."""
    payload = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", "captured_at", payload.alias("html"), base32_sha1(payload).alias("digest"))
    latest = own.groupBy("digest").agg(F.max("page_id").alias("response_id"))
    revisit = F.coalesce(F.col("page_id") != F.col("response_id"), F.col("response_id").isNotNull())

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(CRLF)), F.lit(""))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.octet_length("html").cast("string"), F.lit(CRLF * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("response_id").cast("string"), F.lit(">")))),
        header("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")), header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit(CRLF), block,
    )
    (
        own.join(latest, "digest").sortWithinPartitions(url_key(F.col("url")), "captured_at", "page_id").select(record.alias("value"))
        .write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)
    )


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of an unpacked archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One index entry per record of the archives in ``folder``."""

    def page(value: str | None) -> int | None:
        return int(value.strip("<>").rpartition(":")[2]) if value else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())) as stream:
                    for position, (fields, block) in enumerate(records(stream)):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if fields["warc-type"] == "revisit":
                            size = int(head.lower().rpartition(b"content-length:")[2].split()[0])
                            digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        rows.append((fields.get("warc-date"), page(fields.get("warc-record-id")), fields.get("warc-target-uri"), fields["warc-type"], page(fields.get("warc-refers-to")), size, digest, path, position))
                kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = ["captured_at", "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "archive", "position"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 9, kinds)], names)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    schema = INDEX.removeprefix("url_key string, ")
    return files.mapInArrow(parse, schema).select(url_key(F.col("url")).alias("url_key"), "*")


def merge(runs: list[list], key: Callable) -> Iterator:
    """K-way merge of sorted lists with a loser tree: one comparison per level for each item."""
    k = len(runs)
    at, heads = [0] * k, [(0, key(r[0])) if r else (1, None) for r in runs]
    if not k:
        return
    before = lambda a, b: heads[a] < heads[b] if heads[a][0] == heads[b][0] == 0 else heads[a][0] < heads[b][0]
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if before(b, a) else (a, b)
    best = winners[1] if k > 1 else 0
    while heads[best][0] == 0:
        yield runs[best][at[best]]
        at[best] += 1
        heads[best] = (0, key(runs[best][at[best]])) if at[best] < len(runs[best]) else (1, None)
        node = (best + k) // 2
        while node:
            if before(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_history(entries: DataFrame) -> DataFrame:
    """Index entries in global order of URL key, capture time and page id."""
    order = ["url_key", "captured_at", "page_id"]

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None:
            return
        runs: dict[str, list] = {}
        for i, (archive, *own) in enumerate(zip(*(table[c].to_pylist() for c in ["archive", *order]))):
            runs.setdefault(archive, []).append((tuple((x is not None, x) if x is not None else (False,) for x in own), i))
        rows = [i for _, i in merge(list(runs.values()), lambda x: x)]
        yield from table.take(pa.array(rows, pa.int64())).combine_chunks().to_batches()

    dealt = entries.repartitionByRange(*order).sortWithinPartitions("archive", "position")
    return dealt.mapInArrow(merged, entries.schema)


ship_with_tasks(__name__)
