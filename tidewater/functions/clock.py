"""Clock handling.

Every job that stamps rows (``_ingested_at``, ``_computed_at``, ``_version``)
takes the clock as an argument so that reruns and tests are repeatable. A
``None`` clock means the current time of the query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_column(now: dt.datetime | str | None) -> Column:
    """A timestamp literal truncated to milliseconds (UTC for naive values)."""
    if now is None:
        ts = F.current_timestamp()
    elif isinstance(now, str):
        ts = F.lit(now).cast("timestamp")
    else:
        if now.tzinfo is not None:
            now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
        ts = F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    return F.date_trunc("millisecond", ts)


def to_millis(ts: Column) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(ts)
