import gzip
import hashlib

from pyspark.sql import functions as F

from tidewater.llm import warc


def record(number, payload, **changed):
    """A response record made for the test."""
    http = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{number}>",
        "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(http)),
    } | changed
    return warc.VERSION + "\r\n".join(f"{k}: {v}" for k, v in fields.items()).encode() + b"\r\n\r\n" + http + b"\r\n\r\n"


def good(rows):
    return [r["record_id"][-1] for r in rows if not r["problem"]]


def test_reads_plain_and_gzipped_records():
    records = [record(n, b"payload %d WARC/1.1\r\n" % n) for n in range(4)]
    assert good(warc.salvage(b"".join(records))) == list("0123")
    packed = list(warc.salvage(b"".join(map(gzip.compress, records))))
    assert good(packed) == list("0123") and packed[2]["payload"] == b"payload 2 WARC/1.1\r\n"


def test_resumes_behind_damage_and_reports_the_gap():
    first, second, third = (record(n, b"x" * 50) for n in range(3))
    # The middle record is damaged on purpose.
    for damaged in (second.replace(b"xxx", b"yyy"), second[:-30], b"\0" * 77, record(1, b"x", **{"Content-Length": "9"})):
        rows = list(warc.salvage(first + damaged + third))
        gap = next(r for r in rows if r["problem"])
        assert good(rows) == ["0", "2"] and (gap["offset"], gap["length"]) == (len(first), len(damaged))
    packed = [gzip.compress(x) for x in (first, second, third)]
    broken = packed[1][:40] + b"\0\0\0" + packed[1][43:]
    rows = list(warc.salvage(packed[0] + broken + packed[2]))
    assert good(rows) == ["0", "2"] and sum(r["length"] for r in rows if r["problem"]) == len(broken)


def test_damaged_start_of_a_plain_archive_with_gzipped_payloads():
    # The first 5,000 bytes are damaged on purpose.
    payloads = [b"x" * 6000, gzip.compress(b"page"), gzip.compress(b""), b"last"]
    records = [record(n, payload) for n, payload in enumerate(payloads)]
    rows = list(warc.salvage(b"\0" * 5000 + b"".join(records)[5000:]))
    assert good(rows) == list("123") and [(r["offset"], r["length"]) for r in rows if r["problem"]] == [(0, len(records[0]))]
    # Here the damage is in the headers of records with gzipped payloads.
    damaged = [x.replace(b"WARC/1.1", b"\0" * 8) for x in records[1:3]]
    rows = list(warc.salvage(b"".join(damaged) + records[3] + gzip.compress(records[0])))
    assert good(rows) == ["3", "0"] and rows[0]["length"] == len(b"".join(damaged))


def test_cut_off_end_and_junk_only():
    whole = record(0, b"payload")
    rows = list(warc.salvage(whole + whole[:-9]))
    assert good(rows) == ["0"] and rows[-1]["length"] == len(whole) - 9
    assert [(r["offset"], r["length"]) for r in warc.salvage(b"no archive")] == [(0, 10)]
    assert list(warc.salvage(b"")) == []


def test_round_trip_with_revisits(spark, tmp_path):
    long = "é" * 600
    pages = [(1, long), (2, "short"), (3, "short"), (9, long), (5, long + "!"), (6, None), (7, "WARC/1.1\r\n\r\n\r\n"), (None, long)]
    frame = spark.createDataFrame(pages, "page_id long, payload string").withColumn("payload", warc.whole_text("payload"))
    frame = warc.mark_revisits(frame, "page_id", "payload")
    name = lambda c: F.concat(F.lit("urn:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    refers_to = F.when(F.col("refers_to").isNotNull(), name("refers_to"))
    text = warc.record_text(name("page_id"), F.lit("http://a.example/\r\nx y"), refers_to, F.current_timestamp())
    warc.write_archives(frame.select(text), str(tmp_path / "archives"))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert {k: r.refers_to for k, r in found.items() if r.refers_to} == {"urn:1": "urn:9", "urn:none": "urn:9"}
    for page_id, payload in pages:
        row, body = found[f"urn:{page_id or 'none'}"], (payload or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert row.payload == (b"" if row.refers_to else body) and row.record_type == ("revisit" if row.refers_to else "response")
        assert row.target_uri == "http://a.example/%20%20x%20y"


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "value string"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []
