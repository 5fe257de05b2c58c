"""Web archives without repeated payloads: writing, resolving revisits, reading.

Only headers are shuffled to find equal payloads: each record's digest, size and
id.  One record of every payload keeps it; the others become revisit records
that name it.  Archives are gzip files in the WARC 1.1 format.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.llm.tables import saved
from bronzeline.session import ship_package

_RECORD_URI = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """Upper-case base-32 SHA-1, as archives write payload digests."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, payload_digest, original_id, original_url) for ``pages`` (page_id, url, html).

    Of the records with equal payloads the one with the largest page_id is the
    original and has no original_id.  Payloads below ``min_bytes`` are never
    revisits.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    headers = saved(pages.select("page_id", "url", base32_sha1(payload).alias("payload_digest"),
                                 F.octet_length(payload).alias("payload_bytes")), "headers")
    last = saved(headers.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                 .agg(F.max("page_id").alias("original_id"), F.max_by("url", "page_id").alias("original_url"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"), "originals")
    revisit = (F.col("original_id") != F.col("page_id")) & (F.col("payload_bytes") >= min_bytes)
    return headers.join(last, "payload_digest", "left").select(
        "page_id", "payload_digest", F.when(revisit, F.col("original_id")).alias("original_id"),
        F.when(revisit, F.col("original_url")).alias("original_url"))


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) under ``path``, each payload once.

    A null html is an empty payload and a null url names the record itself.
    Rows without a page_id are responses without a record id; rows that share a
    page_id and payload are written alike.
    """
    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    # Only the revisits are joined: pages stay where they are as long as those few fit a broadcast.
    revisits = resolve_revisits(pages, min_bytes).where("original_id is not null").dropDuplicates(["page_id", "payload_digest"])
    digest = base32_sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("payload_digest")
    records = pages.select("page_id", "url", "html", digest).join(saved(revisits, "revisits"), ["page_id", "payload_digest"], "left")
    revisit = F.col("original_id").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.coalesce("html", F.lit("")))
    one_line = F.regexp_replace(F.coalesce("url", F.concat(F.lit(_RECORD_URI), "page_id")), r"\s", "%20")
    named = F.regexp_replace(F.coalesce("original_url", F.concat(F.lit(_RECORD_URI), "original_id")), r"\s", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD_URI}"), "page_id", F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", one_line),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.concat(F.lit(f"<{_RECORD_URI}"), "original_id", F.lit(">"))),
        line("WARC-Refers-To-Target-URI", F.when(revisit, named)),
        line("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"), body, F.lit("\r\n\r"))  # the writer ends each value with the last \n
    records.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\n").text(path)


def _records(lines: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record from the lines of archives, one file after another."""
    file, headers, block, missing = None, None, [], 0
    for path, line in lines:
        if path != file:
            file, headers, missing = path, None, 0
        if missing > 0:  # in a block, which ends with \r\n
            block.append(line)
            missing -= len(line) + 1
            if missing <= 0:
                yield headers, b"\n".join(block)[: int(headers["content-length"])]
                headers = None
        elif headers is None:
            if line.startswith(b"WARC/"):
                headers = {}
        elif line.strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        else:
            block, missing = [], int(headers["content-length"]) + 2


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, url, refers_to, named_digest, payload_digest, payload_bytes, payload) of each record.

    Files are read as a stream of lines, so an archive may be larger than memory.
    Record ids come without brackets.  ``named_digest`` is the header's digest,
    ``payload_digest`` that of the payload found, which a revisit doesn't have.
    """
    ship_package(spark)
    schema = ("record_id string, record_type string, url string, refers_to string, named_digest string, "
              "payload_digest string, payload_bytes bigint, payload binary")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines():
            for batch in batches:
                yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())

        def table(rows):
            names = [field.split()[0] for field in schema.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary() if i == 7 else pa.int64() if i == 6 else pa.string())
                                               for i in range(8)], names=names)

        rows, size = [], 0
        for h, block in _records(lines()):
            full = h.get("warc-type") != "revisit"
            rows.append((h.get("warc-record-id", "").strip("<>"), h.get("warc-type"), h.get("warc-target-uri"),
                         h["warc-refers-to"].strip("<>") if "warc-refers-to" in h else None,
                         h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                         base64.b32encode(hashlib.sha1(block).digest()).decode() if full else None,
                         len(block) if full else None, block if full else None))
            size += len(block)
            if len(rows) >= 1000 or size > 8_000_000:
                yield table(rows)
                rows, size = [], 0
        yield table(rows)

    # One file is one split: gzip can't be split, so a record never spans tasks.
    lines = spark.read.option("lineSep", "\n").text(path).select("_metadata.file_path", F.col("value").cast("binary"))
    return lines.mapInArrow(parse, schema)


def archived_pages(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of records that `write_archives` wrote.

    Revisits get the size of the response that they refer to.
    """
    def page(c: str) -> Column:
        return F.substring_index(c, ":", -1).try_cast("bigint")

    found = saved(records.select(page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"),
                                 F.coalesce("payload_digest", "named_digest").alias("payload_digest"), "payload_bytes"), "records")
    originals = found.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(
        F.max("payload_bytes").alias("original_bytes"))
    revisits = found.where("record_type = 'revisit'").join(originals, ["refers_to", "payload_digest"])
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (found.where("record_type <> 'revisit'").select(*columns)
            .unionByName(revisits.withColumn("payload_bytes", F.col("original_bytes")).select(*columns)))
