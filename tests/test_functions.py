import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions import (
    deleted_flag,
    lenient_timestamp,
    metadata_json,
    operation_name,
    plain_number,
    readable_size,
)
from tidewater.schemas import METADATA_KEYS


def test_lenient_timestamp_shapes(spark):
    cases = [
        ("2023-05-15T18:19:25.079923Z", dt.datetime(2023, 5, 15, 18, 19, 25, 79000)),
        ("2021-03-05T01:45:30.219000-05:00", dt.datetime(2021, 3, 5, 6, 45, 30, 219000)),
        ("2024-02-16T03:29:03.741000+05:30", dt.datetime(2024, 2, 15, 21, 59, 3, 741000)),
        ("1705312200", dt.datetime(2024, 1, 15, 9, 50)),
        ("15/01/2024", dt.datetime(2024, 1, 15)),
        ("not a date", dt.datetime(1970, 1, 1)),
        ("", dt.datetime(1970, 1, 1)),
        (None, dt.datetime(1970, 1, 1)),
        ("0000-00-00 00:00:00", dt.datetime(1970, 1, 1)),
        ("2024-13-45T99:00:00Z", dt.datetime(1970, 1, 1)),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(lenient_timestamp(F.col("s"))).collect()]
    assert got == [e for _, e in cases]


def test_operation_and_delete_flag(spark):
    df = spark.createDataFrame(
        [("c", "false"), ("u", None), ("d", None), ("r", "true"), ("t", "1"), (None, "0")], "op string, d string")
    rows = df.select(operation_name(F.col("op")).alias("o"), deleted_flag(F.col("d"), F.col("op")).alias("x")).collect()
    assert [r.o for r in rows] == ["INSERT", "UPDATE", "DELETE", "SNAPSHOT", "UNKNOWN", "UNKNOWN"]
    assert [r.x for r in rows] == [0, 0, 1, 1, 1, 0]


def test_plain_number(spark):
    df = spark.createDataFrame([(100.0,), (12.5,), (0.0,), (1.23456785e7,), (87.99,), (None,)], "x double")
    assert [r[0] for r in df.select(plain_number(F.col("x"))).collect()] == [
        "100", "12.5", "0", "12345678.5", "87.99", None]


def test_metadata_json_order_and_defaults(spark):
    import json

    df = spark.createDataFrame([("mobile", 3, 19.9)], "device string, quantity int, total double")
    values = {k: F.lit(None) for k in METADATA_KEYS}
    values.update({"device": F.col("device"), "quantity": F.col("quantity"), "total": F.col("total"),
                   "results_count": F.lit(None).cast("int"), "price": F.lit(None).cast("double")})
    text = df.select(metadata_json(values)).first()[0]
    parsed = json.loads(text)
    assert list(parsed) == list(METADATA_KEYS)
    assert parsed["device"] == "mobile" and parsed["quantity"] == "3" and parsed["total"] == "19.9"
    assert parsed["results_count"] == "0" and parsed["price"] == "0" and parsed["page"] == ""


def test_readable_size(spark):
    df = spark.createDataFrame([(0,), (1023,), (1536,), (1572864,), (5 * 1024**3,), (3 * 1024**4,)], "b bigint")
    assert [r[0] for r in df.select(readable_size(F.col("b"))).collect()] == [
        "0.00 B", "1023.00 B", "1.50 KiB", "1.50 MiB", "5.00 GiB", "3.00 TiB"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_plain_numbers_keep_every_digit(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        values = {30.240000000000002: "30.240000000000002", 1e-11: "0.00000000001", 1e30: "1" + "0" * 30, 0.0: "0",
                  -0.0: "0", -12.50: "-12.5", 100.0: "100", 1.25e7: "12500000", 123456789.125: "123456789.125"}
        rows = spark.createDataFrame([(v,) for v in [*values, None]], "x double")
        assert [r[0] for r in rows.select(plain_number(F.col("x"))).collect()] == [*values.values(), None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_epoch_seconds_of_any_length(spark):
    rows = spark.createDataFrame([("1700000000",), ("1700000000000",), ("9" * 25,)], "s string")
    parsed = rows.select(lenient_timestamp(F.col("s")).cast("long")).collect()
    assert [r[0] for r in parsed] == [1700000000, 1700000000000, 0]
