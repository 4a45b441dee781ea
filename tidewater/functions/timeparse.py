"""Lenient timestamp parsing for source text and epoch milliseconds.

Source systems send ``created_at``/``updated_at`` as free text. The accepted
shapes are ISO-8601 with ``Z`` or a numeric offset, epoch seconds as plain
digits, and ``dd/mm/yyyy`` as a UTC midnight. Anything else (junk, empty,
null, zero dates) falls back to the epoch, so stored layers never hold null
times. All results are truncated to milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """The fallback time for missing or unparseable input."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp")


# ISO-8601 date-time with a zone designator: 'Z' or +hh:mm / -hh:mm (also +hhmm).
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"
EPOCH_SECONDS = r"^\d+$"
# The last second a timestamp can hold.
LAST_SECOND = (2**63 - 1) // 1_000_000 - 1
DAY_MONTH_YEAR = r"^\d{2}/\d{2}/\d{4}$"


def truncate_ms(ts: Column) -> Column:
    return F.date_trunc("millisecond", ts)


def lenient_timestamp(text: Column) -> Column:
    """Parse source time text; unparseable input gives 1970-01-01 00:00:00."""
    s = F.trim(text)
    seconds = s.try_cast("bigint")
    parsed = (
        F.when(s.rlike(ISO_WITH_ZONE), F.try_to_timestamp(s))
        .when(s.rlike(EPOCH_SECONDS), F.when(seconds <= LAST_SECOND, F.timestamp_seconds(seconds)))
        .when(s.rlike(DAY_MONTH_YEAR), F.try_to_timestamp(s, F.lit("dd/MM/yyyy")))
    )
    return truncate_ms(F.coalesce(parsed, epoch()))


def millis_to_timestamp(ms: Column, default_epoch: bool = False) -> Column:
    """Epoch milliseconds to a timestamp; optionally null becomes the epoch."""
    ts = F.timestamp_millis(ms)
    return F.coalesce(ts, epoch()) if default_epoch else ts
