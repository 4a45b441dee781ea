"""WARC archives: written by Spark's text writer, read back by a salvaging reader."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import in_slots, limit_batches, whole_text

VERSION = b"WARC/1.1\r\n"
VERSION_START = b"WARC/1."
GZIP_START = b"\x1f\x8b\x08"
RECORD_START = re.compile(re.escape(VERSION_START) + b"|" + re.escape(GZIP_START))
BLANK = b"\r\n\r\n"
# Smaller payloads are stored each time: a revisit record would hardly be shorter.
LEAST_REVISIT_BYTES = 1000
# Bounds the size of one archive file, which a single task reads back.
RECORDS_PER_FILE = 2000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = """
    file string, offset long, length long, problem string, record_id string, record_type string,
    target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary
"""


def mark_revisits(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """Choose, among equal payloads, the row that keeps the payload.

    Adds payload_sha1, payload_bytes and refers_to: the largest `key` among the
    rows with an equal payload of at least LEAST_REVISIT_BYTES, null on the row
    that has it and on shorter or single payloads. Rows with a null key never
    keep the payload for others; rows that repeat the kept key all keep it.
    """
    body = whole_text(payload).cast("binary")
    rows = pages.withColumns({"payload_sha1": F.sha1(body), "payload_bytes": F.octet_length(body).cast("long")})
    same = ["payload_sha1", "payload_bytes"]
    kept = (
        rows.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
        .groupBy(*same)
        .agg(F.max(key).alias("_kept"), F.count("*").alias("_n"))
        .where("_n > 1")
    )
    # Only payloads that may have a copy are shuffled.
    rows = in_slots(rows, same, kept, "_may_repeat")
    refers_to = F.when(~F.col("_kept").eqNullSafe(F.col(key)), F.col("_kept"))
    copies = rows.where("_may_repeat").join(kept, same, "left").withColumn("refers_to", refers_to)
    single = rows.where("not _may_repeat").withColumn("refers_to", F.lit(None).cast(pages.schema[key].dataType))
    return copies.drop("_kept", "_n", "_may_repeat").unionByName(single.drop("_may_repeat"))


def _header(lines: dict[str, Column]) -> Column:
    """Header lines, without those whose value is null."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value) for name, value in lines.items()])


def record_text(record_id: Column, target_uri: Column, refers_to: Column, date: Column) -> Column:
    """One WARC record up to the two line ends that close it.

    Uses the columns payload, payload_sha1 and payload_bytes. Spaces and control
    characters in the URI are written as %20, so a header stays one line.
    """
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(refers_to.isNull(), F.col("payload")).otherwise(F.lit("")))
    header = _header(
        {
            "WARC-Type": F.when(refers_to.isNull(), "response").otherwise("revisit"),
            "WARC-Record-ID": F.concat(F.lit("<"), record_id, F.lit(">")),
            "WARC-Date": F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            "WARC-Target-URI": F.regexp_replace(target_uri, r"[\x00-\x20\x7F]", "%20"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("payload_sha1")),
            "WARC-Profile": F.when(refers_to.isNotNull(), SAME_PAYLOAD),
            "WARC-Refers-To": F.concat(F.lit("<"), refers_to, F.lit(">")),
            "Content-Type": F.lit("application/http;msgtype=response"),
            "Content-Length": F.octet_length(block).cast("string"),
        }
    )
    return F.concat(F.lit(VERSION.decode()), header, F.lit("\r\n\r\n"), block)


def write_archives(records: DataFrame, path: str) -> None:
    """Write a column of record texts as WARC files.

    Two line ends close every WARC record, so they serve as the text writer's
    line separator.
    """
    writer = records.write.option("lineSep", BLANK.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (x.partition(":") for x in lines) if colon}


def parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """The record that starts at `start` and the offset behind it.

    Raises ValueError when its version line, lengths, closing line ends or
    payload digest are not right.
    """
    body = data.find(BLANK, start) + len(BLANK)
    if not data.startswith(VERSION_START, start) or body < len(BLANK):
        raise ValueError("no record header")
    fields = _fields(data[start : body - len(BLANK)])
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    end = body + int(fields["content-length"])
    if data[end : end + len(BLANK)] != BLANK:
        raise ValueError("content length does not match")
    kind = fields.get("warc-type")
    payload, size = data[body:end], end - body
    if fields.get("content-type", "").startswith("application/http"):
        http = payload.find(BLANK) + len(BLANK)
        if http < len(BLANK):
            raise ValueError("no end of the HTTP header")
        full = _fields(payload[:http]).get("content-length", "")
        payload = payload[http:]
        size = int(full) if kind == "revisit" and full.isdecimal() else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit" and len(digest) == 40 and hashlib.sha1(payload).hexdigest() != digest.lower():
        raise ValueError("payload digest does not match")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": digest or None,
        "payload_bytes": size,
        "payload": payload,
    }, end + len(BLANK)


def unpack_member(data: bytes, start: int, step: int = 1 << 16) -> tuple[bytes, int]:
    """The content of the gzip member at `start` and the offset behind it."""
    unpacker, parts, at = zlib.decompressobj(wbits=31), [], start
    while not unpacker.eof:
        if at >= len(data):
            raise ValueError("gzip member is cut off")
        try:
            parts.append(unpacker.decompress(data[at : at + step]))
        except zlib.error as error:
            raise ValueError(f"gzip member is damaged: {error}") from error
        at = min(at + step, len(data))
    return b"".join(parts), at - len(unpacker.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """All good records of an archive, and the byte gaps between them.

    A record that fails its checks is given up, and reading goes on at the next
    version line or gzip member that holds a good record, whichever comes first:
    plain records may hold gzipped payloads. The bytes passed over
    come out as one row with `problem` set. Offsets are those of the archive
    file; records in one gzip member share its offset and length.
    """
    at, gap, problem = 0, 0, ""
    while at < len(data):
        found: list[dict] = []
        try:
            if data.startswith(GZIP_START, at):
                content, end = unpack_member(data, at)
                inner = list(salvage(content)) if content else []
                if inner and all(x["problem"] for x in inner):
                    raise ValueError(inner[0]["problem"])
                if not inner and gap < at:
                    raise ValueError("gzip member is empty")
                found = [x | {"offset": at, "length": end - at} for x in inner]
            else:
                record, end = parse_record(data, at)
                found = [record | {"offset": at, "length": end - at, "problem": None}]
        except ValueError as error:
            problem = problem or str(error)
            following = RECORD_START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap < at:
            yield {"offset": gap, "length": at - gap, "problem": problem}
        yield from found
        at = gap = end
        problem = ""
    if gap < len(data):
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all archives below `path`, plain or gzipped.

    Rows with a `problem` are quarantined byte gaps; all others passed their
    checks. Without `payloads` the payload column is null. One task reads one
    file, so archives must fit a task's memory.
    """
    limit_batches(spark)
    columns = [x.split()[0] for x in RECORD_SCHEMA.replace("\n", " ").split(",")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows: list[dict] = []
                held = 0
                for record in salvage(bytes(content)):
                    held += record.get("payload_bytes", 0) if payloads else 0
                    rows.append(record | {"file": file} | ({} if payloads else {"payload": None}))
                    if held > 1 << 24 or len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where("length > 0").select("path", "content").mapInPandas(parse, RECORD_SCHEMA)
