"""Packing event metadata as JSON text and reading fields back out of it.

The stored ``metadata`` column is a JSON object with a fixed key order and
string values only: missing text is ``''``, missing numbers are ``'0'`` and
doubles print as plain decimals without trailing zeros (``100``, ``12.5``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.schemas import METADATA_DOUBLE_KEYS, METADATA_INT_KEYS, METADATA_KEYS


def plain_number(x: Column) -> Column:
    """A double as plain decimal text: all its digits, no exponent, no trailing zeros.

    Doubles from 0.001 up to ten millions print like that but for a final .0;
    only the others have an exponent to be written out.
    """
    text = x.cast("string")
    short = F.when(text.endswith(".0"), F.substring(text, F.lit(1), F.length(text) - 2)).otherwise(text)
    return F.when(x == 0, "0").when(F.contains(text, F.lit("E")), _without_exponent(x)).otherwise(short)


def _without_exponent(x: Column) -> Column:
    text = F.abs(x).cast("string")  # like 12.5 or 1.25E-7
    mantissa = F.regexp_extract(text, r"^([0-9]+\.[0-9]+)", 1)
    exponent = F.coalesce(F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    point = F.instr(mantissa, ".") - 1 + exponent
    whole = F.when(point <= 0, "0").otherwise(F.rpad(F.substring(digits, F.lit(1), point), point, F.lit("0")))
    rest = F.when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)).otherwise(F.substring(digits, point + 1, F.length(digits)))
    rest = F.regexp_replace(rest, "0+$", "")
    return F.concat(F.when(x < 0, "-").otherwise(""), whole, F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))


def metadata_value(key: str, value: Column) -> Column:
    if key in METADATA_INT_KEYS:
        return F.coalesce(value.cast("string"), F.lit("0"))
    if key in METADATA_DOUBLE_KEYS:
        return F.coalesce(plain_number(value), F.lit("0"))
    return F.coalesce(value.cast("string"), F.lit(""))


def metadata_json(values: Mapping[str, Column]) -> Column:
    """JSON object of the 17 metadata keys in stored order, values as text."""
    return F.to_json(F.struct(*[metadata_value(key, values[key]).alias(key) for key in METADATA_KEYS]))


def json_field(json_text: Column, key: str) -> Column:
    """A top-level string field of a JSON object; a missing key gives ''."""
    return F.coalesce(F.get_json_object(json_text, f"$.{key}"), F.lit(""))
