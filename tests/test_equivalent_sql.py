"""Jobs over the sample tables compared with their plain-SQL statements in DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from tidewater.plans import  equivalent_sql, events, ingest

TABLES = ("user_messages", "event_messages", "raw_messages", "event_documents", "user_rows")


def canonical(df: pd.DataFrame) -> list[tuple]:
    out = []
    for row in df.itertuples(index=False):
        vals = []
        for v in row:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                vals.append(None)
            elif isinstance(v, float):
                # Nullable integer columns arrive as floats from one side.
                vals.append(str(int(v)) if v.is_integer() else str(round(v, 6)))
            elif isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
                text = (v.tz_localize(None) if isinstance(v, pd.Timestamp) and v.tzinfo else v).isoformat()
                # Dates come back as midnight timestamps from one side, so compare both the same way.
                vals.append(text.removesuffix("T00:00:00"))
            else:
                vals.append(str(v))
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple("" if x is None else str(x) for x in t))


@pytest.fixture(scope="module")
def duck(data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


def test_stored_ingest_matches_sql(spark, duck):
    con, folder = duck
    got = ingest.ingest_event_changes(spark, folder).toPandas()
    want = con.sql(equivalent_sql.INGEST_EVENT_CHANGES_SQL).df()[list(got.columns)]
    assert canonical(got) == canonical(want)
