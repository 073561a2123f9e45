"""Write web pages as WARC archives that store every payload once, and read such archives.

Only headers (page id, digest, length) are dealt by payload digest: the copy
with the largest page id keeps the payload as a response record, the others
become revisit records that refer to it.  A payload may be as common as it
likes: its copies are spread over ``DEALS`` sub-keys before they are dealt, and
one row for each of these carries the original's id back to them.

Archives are written and read by Spark's own file sources, so a folder may lie
in any store that Spark reaches, and failed or repeated tasks leave no part
files behind.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEALS = 64
BATCH_BYTES = 1 << 20
END = "\r\n"
RECORD = {
    "record_type": pa.string(), "page_id": pa.int64(), "refers_to": pa.int64(), "target_uri": pa.string(),
    "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary(),
}
RECORD_DDL = "record_type string, page_id bigint, refers_to bigint, target_uri string, payload_digest string, payload_bytes bigint, payload binary"


def sha1_base32(payload: Column) -> Column:
    """The payload's SHA-1 as WARC headers state it: 32 upper-case base32 letters."""
    digits = F.sha1(payload)
    # Ten hexadecimal digits are eight of base 32, which conv writes as 0-9 and A-V.
    part = lambda i: F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0")
    return F.translate(F.concat(*map(part, range(4))), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _deal(page_id: str) -> Column:
    return F.pmod(F.xxhash64(page_id), F.lit(DEALS))


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, payload_bytes, payload_digest, refers_to): ``refers_to`` is null for responses.

    Of equal payloads with ``min_bytes`` or more, the one with the largest page
    id is the response (each of them, if that id repeats); shorter payloads are
    always responses.  A null ``html`` is an empty payload.  A page without an
    id revisits a copy that has one.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("bigint").alias("payload_bytes"), sha1_base32(payload).alias("payload_digest"))
    rows = rows.withColumn("deal", _deal("page_id"))
    latest = rows.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest", "deal").agg(F.max("page_id").alias("latest"))
    original = F.max("latest").over(Window.partitionBy("payload_digest"))
    originals = latest.select("payload_digest", "deal", original.alias("original"))
    revisits = ~F.col("original").eqNullSafe(F.col("page_id"))
    found = rows.join(originals, ["payload_digest", "deal"], "left")
    return found.select("page_id", "url", "payload", "payload_bytes", "payload_digest", F.when(revisits, F.col("original")).alias("refers_to"))


def _record(date: Column) -> Column:
    """The whole record but for the blank lines at its end."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("payload_bytes"), F.lit(END * 2))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(END))
    page = lambda name: (F.lit("<urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(">"))
    return F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", *page("page_id")),
        line("WARC-Date", date),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), "[\\x00-\\x20]", "")),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", *page("refers_to")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", length),
        F.lit(END), http, F.when(revisit, "").otherwise(F.col("payload")),
    )


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, records_per_file: int = 1000, compression: str = "gzip") -> None:
    """Write ``pages`` (page_id, url, html) to a new ``folder`` of WARC files, each distinct payload once.

    See ``mark_revisits`` for which copy keeps the payload.  White space and
    control characters are left out of addresses; a null address is empty.
    ``records_per_file`` bounds what a reader of one file has to hold.
    """
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    records = mark_revisits(pages, min_bytes).select(_record(date))
    # The text source ends each value with the separator: the two blank lines that end a record.
    records.write.option("lineSep", END * 2).option("maxRecordsPerFile", records_per_file).option("compression", compression).text(folder)


def parse(archive: bytes) -> Iterator[tuple]:
    """The records of one archive, in the order of ``RECORD``; only the stated lengths tell where a record ends."""
    if archive[:2] == b"\x1f\x8b":
        archive = gzip.decompress(archive)
    fields = lambda block: {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in block.decode().split(END)[1:])}
    page = lambda uri: int(number) if (number := uri[len("<urn:page:") : -1]) else None
    at = 0
    while at < len(archive):
        start = archive.index(b"\r\n\r\n", at) + 4
        head = fields(archive[at : start - 4])
        end = start + int(head["content-length"])
        body = archive.index(b"\r\n\r\n", start, end) + 4
        size = int(fields(archive[start : body - 4])["content-length"])
        kind, refers_to = head["warc-type"], page(head.get("warc-refers-to", ""))
        payload = None if kind == "revisit" else archive[body:end]
        yield kind, page(head["warc-record-id"]), refers_to, head["warc-target-uri"], head["warc-payload-digest"].removeprefix("sha1:"), size, payload
        at = end + 4


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(zip(*rows), RECORD.values())], list(RECORD))

    for files in batches:
        for archive in files["content"]:
            rows, held = [], 0
            for row in parse(archive.as_py()):
                rows.append(row)
                held += len(row[-1] or b"")
                if held > BATCH_BYTES:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The response and revisit records of all archives in ``folder``; revisits have no ``payload`` but state its length and digest."""
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_parse, RECORD_DDL)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit the payload of the response that it refers to.

    A much-visited response is copied once for each sub-key that its revisits
    use, at most ``DEALS`` times, so that they are spread over many tasks.
    """
    revisits = records.where("record_type = 'revisit'").drop("payload").withColumn("deal", _deal("page_id"))
    responses = records.where("record_type = 'response'")
    used = revisits.select("refers_to", "payload_digest", "deal").distinct()
    kept = responses.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload").dropDuplicates(["refers_to", "payload_digest"])
    payloads = used.join(kept, ["refers_to", "payload_digest"])
    return responses.unionByName(revisits.join(payloads, ["refers_to", "payload_digest", "deal"]).drop("deal"))
