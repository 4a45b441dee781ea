"""Plain SQL statements of what several jobs compute, for cross-checking.

Each constant is a standalone DuckDB query over the message tables
registered as views under their table names (``user_messages``,
``event_messages``, ...). The tests run the Spark job and the statement over
the same folder and compare the results. The shared CTEs restate the ingest
rules: one row per distinct topic position, lenient time parsing, packed
metadata, soft deletes, and latest-version-per-user.
"""

from __future__ import annotations

from tidewater.plans import defaults
from tidewater.schemas import GOLD_COUNTED_TYPES, METADATA_DOUBLE_KEYS, METADATA_INT_KEYS, METADATA_KEYS
from tidewater.schemas import USERS_TOPIC as USERS_TOPIC_NAME

_NOW = f"TIMESTAMP '{defaults.NOW}'"
_EPOCH = "TIMESTAMP '1970-01-01 00:00:00'"


def _ms(expr: str) -> str:
    return f"make_timestamp(({expr}) * 1000)"


def _lenient(col: str) -> str:
    s = f"trim({col})"
    return (
        "date_trunc('millisecond', coalesce(CASE"
        f" WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}:?\\d{{2}})$')"
        f" THEN timezone('UTC', try_cast({s} AS TIMESTAMPTZ))"
        f" WHEN regexp_matches({s}, '^\\d{{1,12}}$') THEN make_timestamp(CAST({s} AS BIGINT) * 1000000)"
        f" WHEN regexp_matches({s}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') THEN try_strptime({s}, '%d/%m/%Y')"
        f" END, {_EPOCH}))"
    )


def _op_name(col: str) -> str:
    return (f"CASE {col} WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE'"
            f" WHEN 'r' THEN 'SNAPSHOT' ELSE 'UNKNOWN' END")


_DELETED = "CASE WHEN coalesce(__deleted IN ('true', '1') OR __op = 'd', false) THEN 1 ELSE 0 END"


def _meta_value(key: str) -> str:
    col = f"metadata_{key}"
    if key in METADATA_INT_KEYS:
        return f"coalesce(CAST({col} AS VARCHAR), '0')"
    if key in METADATA_DOUBLE_KEYS:
        return (f"coalesce(regexp_replace(CAST(CAST({col} AS DECIMAL(38,10)) AS VARCHAR), '\\.?0+$', ''), '0')")
    return f"coalesce({col}, '')"


_METADATA = "CAST(json_object(" + ", ".join(f"'{k}', {_meta_value(k)}" for k in METADATA_KEYS) + ") AS VARCHAR)"

USER_VERSIONS_CTE = f"""
user_positions AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM user_messages WHERE user_id IS NOT NULL
),
user_versions AS (
  SELECT user_id, coalesce(full_name, '') AS full_name, coalesce(email, '') AS email,
         {_lenient('created_at')} AS created_at, {_lenient('updated_at')} AS updated_at,
         {_DELETED} AS is_deleted, {_op_name('__op')} AS last_cdc_operation,
         {_ms('__ts_ms')} AS last_cdc_timestamp,
         {_ms('coalesce(__source_ts_ms, __ts_ms)')} AS source_timestamp,
         coalesce(__source_ts_ms, __ts_ms) AS _version,
         {_NOW} AS _updated_at, kafka_partition AS _kafka_partition, kafka_offset AS _kafka_offset
  FROM user_positions
),
users_all AS (
  SELECT * FROM user_versions
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _version DESC, _kafka_offset DESC) = 1
)"""

SILVER_EVENTS_CTE = f"""
event_positions AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM event_messages WHERE user_id IS NOT NULL
),
bronze_events AS (
  SELECT coalesce(event_id, _id) AS event_id, user_id, coalesce(event_type, 'unknown') AS event_type,
         coalesce({_ms('event_timestamp')}, {_EPOCH}) AS event_timestamp,
         CAST(coalesce({_ms('event_timestamp')}, {_EPOCH}) AS DATE) AS event_date,
         {_METADATA} AS metadata,
         coalesce(metadata_device, '') AS device, coalesce(metadata_os, '') AS os,
         coalesce(metadata_browser, '') AS browser, coalesce(metadata_page, '') AS page,
         coalesce(metadata_product_id, '') AS product_id, coalesce(metadata_order_id, '') AS order_id,
         {_op_name('__op')} AS cdc_operation, {_ms('__ts_ms')} AS cdc_timestamp, {_NOW} AS _ingested_at,
         metadata_session_duration_minutes AS session_duration_minutes, metadata_first_visit AS first_visit,
         kafka_partition AS _kafka_partition, kafka_offset AS _kafka_offset,
         CAST(coalesce(metadata_total, 0) AS DECIMAL(38,10)) AS _total,
         {_DELETED} AS is_deleted
  FROM event_positions
),
silver_events AS (
  SELECT * EXCLUDE (is_deleted) FROM bronze_events WHERE is_deleted = 0
)"""

_COUNTERS = ",\n         ".join(f"count(*) FILTER (WHERE event_type = '{t}') AS {t}_count" for t in GOLD_COUNTED_TYPES)

GOLD_USER_ACTIVITY_SQL = f"""
WITH {USER_VERSIONS_CTE.strip()},
{SILVER_EVENTS_CTE.strip()},
counts AS (
  SELECT event_date AS activity_date, user_id, count(*) AS event_count,
         max(event_timestamp) AS last_event_timestamp,
         {_COUNTERS}
  FROM silver_events GROUP BY ALL
)
SELECT c.*, coalesce(u.full_name, '') AS user_full_name, coalesce(u.email, '') AS user_email,
       CASE WHEN u.is_deleted = 1 THEN 0 ELSE 1 END AS user_is_active,
       {_NOW} AS _computed_at, epoch_ms({_NOW}) AS _version
FROM counts c LEFT JOIN users_all u USING (user_id)
"""

INGEST_USER_CHANGES_SQL = f"WITH {USER_VERSIONS_CTE.strip()}\nSELECT * FROM user_versions"

USERS_ALL_SQL = f"WITH {USER_VERSIONS_CTE.strip()}\nSELECT * FROM users_all"

USERS_CURRENT_SQL = f"WITH {USER_VERSIONS_CTE.strip()}\nSELECT * FROM users_all WHERE is_deleted = 0"

INGEST_EVENT_CHANGES_SQL = f"WITH {SILVER_EVENTS_CTE.strip()}\nSELECT * EXCLUDE (_total) FROM silver_events"

EVENT_SUMMARY_SQL = f"""WITH {SILVER_EVENTS_CTE.strip()}
SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT event_type) AS event_types FROM silver_events"""

DAILY_EVENT_TYPE_COUNTS_SQL = f"""WITH {SILVER_EVENTS_CTE.strip()}
SELECT event_date, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM silver_events GROUP BY ALL"""

DAILY_DISTINCT_USERS_SQL = f"""WITH {SILVER_EVENTS_CTE.strip()}
SELECT event_date, count(DISTINCT user_id) AS active_users, count(*) AS events
FROM silver_events GROUP BY ALL"""

ACTIVITY_METRICS_DAY_SQL = f"""WITH {SILVER_EVENTS_CTE.strip()}
SELECT user_id, DATE '{defaults.DAY}' AS activity_date, count(*) AS total_events,
       count(DISTINCT event_type) AS distinct_event_types
FROM silver_events WHERE event_date = DATE '{defaults.DAY}' GROUP BY user_id"""

USER_STATE_SUMMARY_SQL = f"""WITH {USER_VERSIONS_CTE.strip()}
SELECT count(*) AS total_users, count(*) FILTER (WHERE is_deleted = 0) AS active_users,
       count(*) FILTER (WHERE is_deleted = 1) AS deleted_users FROM users_all"""

BUILD_USER_LIFETIME_SQL = f"""WITH {USER_VERSIONS_CTE.strip()},
{SILVER_EVENTS_CTE.strip()},
per_user AS (
  SELECT user_id, min(event_date) AS first_seen_date, max(event_date) AS last_seen_date,
         count(*) AS total_lifetime_events,
         count(*) FILTER (WHERE event_type = 'purchase') AS total_purchases,
         CAST(coalesce(sum(_total) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE) AS total_revenue,
         count(DISTINCT event_date) AS days_active
  FROM silver_events GROUP BY user_id
)
SELECT p.*, CASE WHEN u.is_deleted = 1 THEN 0 ELSE 1 END AS is_active,
       {_NOW} AS _computed_at, epoch_ms({_NOW}) AS _version
FROM per_user p LEFT JOIN users_all u USING (user_id)"""

BUILD_DAILY_METRICS_SQL = f"""WITH {USER_VERSIONS_CTE.strip()},
{SILVER_EVENTS_CTE.strip()},
per_day AS (
  SELECT event_date AS metric_date, count(DISTINCT user_id) AS total_active_users, count(*) AS total_events,
         count(*) FILTER (WHERE event_type = 'page_view') AS total_page_views,
         count(*) FILTER (WHERE event_type = 'purchase') AS total_purchases,
         sum(_total) FILTER (WHERE event_type = 'purchase') AS revenue,
         avg(session_duration_minutes) FILTER (WHERE event_type = 'logout') AS avg_session
  FROM silver_events GROUP BY 1
),
created AS (SELECT CAST(created_at AS DATE) AS metric_date, count(*) AS new_users FROM users_all GROUP BY 1)
SELECT metric_date, coalesce(total_active_users, 0) AS total_active_users, coalesce(new_users, 0) AS new_users,
       coalesce(total_events, 0) AS total_events, coalesce(total_page_views, 0) AS total_page_views,
       coalesce(total_purchases, 0) AS total_purchases, CAST(coalesce(revenue, 0) AS DOUBLE) AS total_revenue,
       coalesce(total_events / total_active_users, 0.0) AS avg_events_per_user,
       coalesce(avg_session, 0.0) AS avg_session_duration_minutes,
       {_NOW} AS _computed_at, epoch_ms({_NOW}) AS _version
FROM per_day FULL OUTER JOIN created USING (metric_date)"""

_USERS = USER_VERSIONS_CTE.strip()
_EVENTS = SILVER_EVENTS_CTE.strip()
_BOTH = f"{_USERS},\n{_EVENTS}"
_SILVER_COLUMNS = ("event_id, user_id, event_type, event_timestamp, event_date, metadata, device, os, browser, page, "
                   "product_id, order_id, cdc_operation, cdc_timestamp, _ingested_at, session_duration_minutes, "
                   "first_visit, _kafka_partition, _kafka_offset")
_DAY = f"DATE '{defaults.DAY}'"

ENRICH_EVENTS_WITH_USERS_SQL = f"""WITH {_BOTH}
SELECT s._kafka_partition, s._kafka_offset, s.event_id, s.user_id, s.event_type, s.event_timestamp, s.event_date,
       coalesce(u.full_name, '') AS user_full_name, coalesce(u.email, '') AS user_email,
       CASE WHEN u.is_deleted = 1 THEN 0 ELSE 1 END AS user_is_active
FROM silver_events s LEFT JOIN users_all u USING (user_id)"""

EVENTS_LATEST_PER_ID_SQL = f"""WITH {_EVENTS}
SELECT {_SILVER_COLUMNS} FROM silver_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY cdc_timestamp DESC, _kafka_offset DESC) = 1"""

ORPHAN_USER_EVENTS_SQL = f"""WITH {_BOTH}
SELECT event_date, user_id, count(*) AS events, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM silver_events WHERE user_id NOT IN (SELECT user_id FROM users_all) GROUP BY ALL"""

DUPLICATE_EVENT_DELIVERIES_SQL = f"""WITH {_EVENTS}
SELECT event_id, count(*) AS copies, count(DISTINCT cdc_timestamp) AS versions,
       count(*) - count(DISTINCT cdc_timestamp) AS redeliveries,
       min(_kafka_offset) AS first_position, max(_kafka_offset) AS last_position
FROM silver_events GROUP BY event_id HAVING count(*) > 1"""

CAPTURE_DELAY_BY_DAY_SQL = f"""WITH {_EVENTS},
d AS (SELECT *, epoch_ms(cdc_timestamp) - epoch_ms(event_timestamp) AS delay_ms FROM silver_events
      WHERE event_timestamp <> {_EPOCH})
SELECT event_date, count(*) AS events, count(*) FILTER (WHERE delay_ms > 3600000) AS late_events,
       max(delay_ms) AS max_delay_ms,
       count(*) FILTER (WHERE CAST(cdc_timestamp AS DATE) > event_date) AS next_day_arrivals
FROM d GROUP BY event_date"""

LATE_ARRIVING_DAYS_SQL = f"""WITH {_EVENTS}
SELECT event_date, count(*) AS late_events, count(DISTINCT user_id) AS late_users, max(cdc_timestamp) AS last_arrival
FROM silver_events
WHERE cdc_timestamp >= CAST(event_date AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL {defaults.RUN_DELAY_HOURS} HOUR
GROUP BY event_date"""

_ENUM = ", ".join(f"'{t}'" for t in ("page_view", "click", "purchase", "add_to_cart", "remove_from_cart", "search",
                                     "login", "logout", "signup"))

CHECK_EVENT_CONSTRAINTS_SQL = f"""WITH {_EVENTS},
rules AS (
  SELECT 'unique_event_id' AS rule,
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM silver_events GROUP BY event_id HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'not_null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM silver_events
  UNION ALL SELECT 'known_event_type', count(*) FILTER (WHERE event_type NOT IN ({_ENUM})) FROM silver_events
  UNION ALL SELECT 'event_time_present', count(*) FILTER (WHERE event_timestamp = {_EPOCH}) FROM silver_events
)
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM rules"""

CHECK_USER_CONSTRAINTS_SQL = f"""WITH {_USERS},
rules AS (
  SELECT 'unique_user_id' AS rule,
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM users_all GROUP BY user_id HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'unique_email',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM users_all GROUP BY email HAVING count(*) > 1))
  UNION ALL SELECT 'not_null_full_name', count(*) FILTER (WHERE coalesce(full_name, '') = '') FROM users_all
  UNION ALL SELECT 'not_null_email', count(*) FILTER (WHERE coalesce(email, '') = '') FROM users_all
  UNION ALL SELECT 'max_length_full_name', count(*) FILTER (WHERE length(full_name) > 255) FROM users_all
  UNION ALL SELECT 'max_length_email', count(*) FILTER (WHERE length(email) > 255) FROM users_all
)
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM rules"""

MOST_RECENT_EVENTS_SQL = f"""WITH {_EVENTS}
SELECT _kafka_partition, _kafka_offset, event_id, user_id, event_type, event_timestamp FROM silver_events
ORDER BY event_timestamp DESC, _kafka_partition DESC, _kafka_offset DESC LIMIT {defaults.TOP_N}"""

MOST_RECENT_USER_CHANGES_SQL = f"""WITH {_USERS}
SELECT _kafka_partition, _kafka_offset, user_id, full_name, email, last_cdc_operation, last_cdc_timestamp, is_deleted
FROM user_versions ORDER BY last_cdc_timestamp DESC, _kafka_partition DESC, _kafka_offset DESC LIMIT {defaults.TOP_N}"""

LIST_CURRENT_USERS_SQL = f"""WITH {_USERS}
SELECT user_id, full_name, email, created_at, last_cdc_operation FROM users_all WHERE is_deleted = 0 ORDER BY user_id"""

USER_STATE_AS_OF_SQL = f"""WITH {_USERS}
SELECT * FROM user_versions WHERE source_timestamp <= TIMESTAMP '{defaults.AT}'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _version DESC, _kafka_offset DESC) = 1"""

USER_VERSION_HISTORY_SQL = f"""WITH {_USERS}
SELECT user_id, _kafka_offset, full_name, email, is_deleted, last_cdc_operation, _version,
       source_timestamp AS valid_from,
       lead(source_timestamp) OVER (PARTITION BY user_id ORDER BY _version, _kafka_offset) AS valid_to,
       lead(_kafka_offset) OVER (PARTITION BY user_id ORDER BY _version, _kafka_offset) IS NULL AS is_current
FROM user_versions"""

SUPERSEDED_USER_CHANGES_SQL = f"""WITH {_USERS},
prior AS (
  SELECT user_id, _kafka_offset, _version, last_cdc_operation,
         max(_version) OVER (PARTITION BY user_id ORDER BY _kafka_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_version
  FROM user_versions
)
SELECT user_id, _kafka_offset, _version, last_cdc_operation, newer_version, newer_version - _version AS lag_ms
FROM prior WHERE newer_version > _version"""

USER_EVENT_TIMELINE_SQL = f"""WITH {_EVENTS},
mine AS (
  SELECT *, row_number() OVER (ORDER BY event_timestamp, _kafka_partition, _kafka_offset) AS seq,
         epoch_ms(event_timestamp) - epoch_ms(lag(event_timestamp) OVER (ORDER BY event_timestamp, _kafka_partition,
                                                                           _kafka_offset)) AS gap_ms
  FROM silver_events WHERE user_id = {defaults.USER}
)
SELECT seq, _kafka_partition, _kafka_offset, event_id, event_type, event_timestamp, page, product_id, gap_ms
FROM mine ORDER BY seq"""

PRODUCT_EVENT_LOOKUP_SQL = f"""WITH {_EVENTS}
SELECT _kafka_partition, _kafka_offset, event_id, user_id, event_type, event_timestamp, event_date, order_id
FROM silver_events WHERE product_id = '{defaults.PRODUCT}'
ORDER BY event_timestamp DESC, _kafka_partition, _kafka_offset"""

CHANGE_OPERATION_COUNTS_SQL = f"""WITH {_BOTH}
SELECT 'users' AS source, CAST(last_cdc_timestamp AS DATE) AS change_date, last_cdc_operation AS cdc_operation,
       count(*) AS messages, count(*) FILTER (WHERE is_deleted = 1) AS deleted
FROM user_versions GROUP BY ALL
UNION ALL
SELECT 'events', CAST(cdc_timestamp AS DATE), cdc_operation, count(*), count(*) FILTER (WHERE is_deleted = 1)
FROM bronze_events GROUP BY ALL"""

BRONZE_FRESHNESS_SQL = f"""WITH {_BOTH}
SELECT 'bronze_users' AS table_name, count(*) AS row_count, max(source_timestamp) AS latest FROM user_versions
UNION ALL SELECT 'bronze_events', count(*), max(event_timestamp) FROM bronze_events"""

TOPIC_PARTITION_COVERAGE_SQL = """WITH per_offset AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS n, max(CASE WHEN msg_value IS NULL THEN 1 ELSE 0 END) AS tomb,
         max(kafka_timestamp) AS ts
  FROM raw_messages GROUP BY ALL
)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS records, max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing,
       CAST(sum(n - 1) AS BIGINT) AS repeated, CAST(sum(tomb) AS BIGINT) AS tombstones, max(ts) AS last_timestamp
FROM per_offset GROUP BY topic, kafka_partition"""

PROFILE_SOURCE_DAY_SQL = f"""WITH {_BOTH}
SELECT {_DAY} AS target_date, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       (SELECT count(*) FROM users_all) AS total_users, count(*) > 0 AS has_data
FROM silver_events WHERE event_date = {_DAY}"""

_GOLD_BODY = GOLD_USER_ACTIVITY_SQL.strip()

GOLD_DAY_ROWS_SQL = f"SELECT * FROM ({_GOLD_BODY}) g WHERE activity_date = {_DAY}"

BACKFILL_RANGE_ROWS_SQL = (f"SELECT * FROM ({_GOLD_BODY}) g "
                           f"WHERE activity_date BETWEEN DATE '{defaults.RANGE_START}' AND DATE '{defaults.RANGE_END}'")

LATEST_ACTIVITY_ROWS_SQL = (f"SELECT activity_date, user_id, event_count, last_event_timestamp, user_full_name, "
                            f"user_is_active FROM ({_GOLD_BODY}) g ORDER BY activity_date DESC, user_id "
                            f"LIMIT {defaults.TOP_N}")

GOLD_COVERAGE_SQL = (f"SELECT count(*) AS gold_rows, CAST(coalesce(sum(event_count), 0) AS BIGINT) AS total_events, "
                     f"min(activity_date) AS min_date, max(activity_date) AS max_date FROM ({_GOLD_BODY}) g")

GOLD_DAY_SUMMARY_SQL = (f"SELECT {_DAY} AS target_date, count(*) AS rows_inserted, "
                        f"CAST(coalesce(sum(event_count), 0) AS BIGINT) AS total_events, "
                        f"count(DISTINCT user_id) AS unique_users FROM ({GOLD_DAY_ROWS_SQL}) d")

RECONCILE_DAY_SQL = f"""WITH {_EVENTS},
src AS (SELECT count(*) AS source_events, count(DISTINCT user_id) AS source_users FROM silver_events
        WHERE event_date = {_DAY}),
dst AS (SELECT count(*) AS gold_rows, CAST(coalesce(sum(event_count), 0) AS BIGINT) AS gold_events
        FROM ({GOLD_DAY_ROWS_SQL}) d)
SELECT {_DAY} AS target_date, source_events, source_users, gold_rows, gold_events,
       (source_users > 0) = (gold_rows > 0) AS validation_passed,
       gold_rows = source_users AND gold_events = source_events AS counts_match
FROM src, dst"""

REPLACE_ACTIVITY_DAY_SQL = (f"SELECT {_DAY} AS target_date, count(*) AS rows_replaced, count(*) AS rows_written "
                            f"FROM ({GOLD_DAY_ROWS_SQL}) d")

STAGE_AND_PUBLISH_DAY_SQL = (f"SELECT {_DAY} AS target_date, count(*) AS staged_rows, true AS published "
                             f"FROM ({GOLD_DAY_ROWS_SQL}) d")

_AS_OF = f"DATE '{defaults.AS_OF_DATE}'"

EXPIRE_OLD_ROWS_SQL = f"""WITH {_BOTH},
counts AS (
  SELECT 'bronze_users' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE CAST(source_timestamp AS DATE) + 90 > {_AS_OF}) AS rows_after FROM user_versions
  UNION ALL SELECT 'bronze_events', count(*),
         count(*) FILTER (WHERE CAST(event_timestamp AS DATE) + 365 > {_AS_OF}) FROM bronze_events
  UNION ALL SELECT 'silver_events', count(*),
         count(*) FILTER (WHERE CAST(CAST(event_timestamp AS DATE) + INTERVAL 2 YEAR AS DATE) > {_AS_OF}) FROM silver_events
)
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_removed FROM counts"""

LAYER_COUNTS_SQL = f"""WITH {_BOTH},
counts AS (
  SELECT 'bronze_users' AS layer, (SELECT count(*) FROM user_versions) AS row_count
  UNION ALL SELECT 'bronze_events', (SELECT count(*) FROM bronze_events)
  UNION ALL SELECT 'silver_users', (SELECT count(*) FROM users_all)
  UNION ALL SELECT 'silver_events', (SELECT count(*) FROM silver_events)
  UNION ALL SELECT 'gold_user_activity', (SELECT count(*) FROM (SELECT DISTINCT event_date, user_id FROM silver_events))
)
SELECT layer, row_count, row_count > 0 AS non_empty FROM counts"""

TABLE_FRESHNESS_SQL = f"""WITH {_BOTH},
latest AS (
  SELECT 'bronze_users' AS table_name, max(source_timestamp) AS latest FROM user_versions
  UNION ALL SELECT 'bronze_events', max(event_timestamp) FROM bronze_events
  UNION ALL SELECT 'silver_users', max(last_cdc_timestamp) FROM user_versions
  UNION ALL SELECT 'silver_events', max(event_timestamp) FROM silver_events
  UNION ALL SELECT 'gold_user_activity', CAST(max(event_date) AS TIMESTAMP) FROM silver_events
)
SELECT table_name, latest,
       CAST(floor((epoch_us(TIMESTAMP '{defaults.AS_OF_TIME}') - epoch_us(latest)) / 1000000) AS BIGINT) AS lag_seconds
FROM latest"""

REGISTER_LAYERS_SQL = f"""WITH {_BOTH}
SELECT 'bronze_users' AS name, 'table' AS kind, (SELECT count(*) FROM user_versions) AS row_count
UNION ALL SELECT 'bronze_events', 'table', (SELECT count(*) FROM bronze_events)
UNION ALL SELECT 'silver_users', 'table', (SELECT count(*) FROM user_versions)
UNION ALL SELECT 'silver_events', 'table', (SELECT count(*) FROM silver_events)
UNION ALL SELECT 'gold_user_activity', 'table', (SELECT count(*) FROM (SELECT DISTINCT event_date, user_id FROM silver_events))
UNION ALL SELECT 'users_all', 'view', (SELECT count(*) FROM users_all)
UNION ALL SELECT 'users_current', 'view', (SELECT count(*) FROM users_all WHERE is_deleted = 0)
UNION ALL SELECT 'gold_activity_latest', 'view', (SELECT count(*) FROM (SELECT DISTINCT event_date, user_id FROM silver_events))"""

ACTIVITY_NAMES_AS_OF_DAY_SQL = f"""WITH {_BOTH},
counts AS (
  SELECT event_date AS activity_date, user_id, count(*) AS event_count, max(event_timestamp) AS last_event_timestamp,
         {_COUNTERS}
  FROM silver_events GROUP BY ALL
),
stamped AS (
  SELECT c.activity_date, c.user_id, v.full_name, v.email, v.is_deleted
  FROM counts c JOIN user_versions v
    ON v.user_id = c.user_id
   AND v.source_timestamp <= CAST(c.activity_date AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MILLISECOND
  QUALIFY row_number() OVER (PARTITION BY c.activity_date, c.user_id ORDER BY v._version DESC, v._kafka_offset DESC) = 1
)
SELECT c.*, coalesce(s.full_name, '') AS user_full_name, coalesce(s.email, '') AS user_email,
       CASE WHEN s.is_deleted = 1 THEN 0 ELSE 1 END AS user_is_active,
       {_NOW} AS _computed_at, epoch_ms({_NOW}) AS _version
FROM counts c LEFT JOIN stamped s USING (activity_date, user_id)"""

SILVER_EVENT_ROWS_SQL = f"WITH {_EVENTS}\nSELECT {_SILVER_COLUMNS} FROM silver_events"

PRODUCT_DAILY_INTEREST_SQL = f"""WITH {_EVENTS}
SELECT event_date, product_id, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_view_count,
       count(*) FILTER (WHERE event_type = 'click') AS click_count,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM silver_events WHERE product_id <> '' GROUP BY ALL"""

RUN_REPORT_SQL = f"""WITH {_EVENTS},
src AS (SELECT count(*) AS source_events, count(DISTINCT user_id) AS source_users FROM silver_events
        WHERE event_date = {_DAY}),
dst AS (SELECT count(*) AS rows_inserted, CAST(coalesce(sum(event_count), 0) AS BIGINT) AS gold_events,
               count(DISTINCT user_id) AS gold_users FROM ({GOLD_DAY_ROWS_SQL}) d)
SELECT {_DAY} AS target_date, {_NOW} AS run_at, source_events, source_users, source_events > 0 AS has_data,
       CAST(0 AS BIGINT) AS rows_replaced, rows_inserted, gold_events, gold_users,
       (source_users > 0) = (rows_inserted > 0) AS validation_passed,
       rows_inserted = source_users AND gold_events = source_events AS counts_match
FROM src, dst"""

_ISO_ZONE = "'^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}:?\\d{2})$'"


def _doc_iso(expr: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({expr}), {_ISO_ZONE}) "
            f"THEN timezone('UTC', try_cast(trim({expr}) AS TIMESTAMPTZ)) END")


def _doc_int(path: str) -> str:
    t = f"json_type(doc, '{path}')"
    s = f"json_extract_string(doc, '{path}')"
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CAST({s} AS BIGINT) "
            f"WHEN {t} = 'VARCHAR' AND regexp_matches(trim({s}), '^-?\\d+$') THEN try_cast(trim({s}) AS BIGINT) END")


def _doc_meta(key: str) -> str:
    from tidewater.schemas import METADATA_DOUBLE_KEYS, METADATA_EXTRA_INT_KEYS, METADATA_INT_KEYS

    nested, flat = f"$.metadata.\"{key}\"", f"$.\"metadata_{key}\""

    def typed(path: str) -> str:
        s, t = f"json_extract_string(doc, '{path}')", f"json_type(doc, '{path}')"
        if key in METADATA_INT_KEYS or key in METADATA_EXTRA_INT_KEYS:
            return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST(CAST({s} AS BOOLEAN) AS INTEGER) ELSE try_cast({s} AS INTEGER) END"
        if key in METADATA_DOUBLE_KEYS:
            return f"try_cast({s} AS DOUBLE)"
        return s

    present = (f"json_type(doc, '$.metadata') = 'OBJECT' AND json_type(doc, '{nested}') IS NOT NULL "
               f"AND json_type(doc, '{nested}') <> 'NULL'")
    return f"CASE WHEN {present} THEN {typed(nested)} ELSE {typed(flat)} END AS metadata_{key}"


def _flatten_sql(docs: str = "SELECT _id, CASE WHEN json_valid(doc) THEN doc END AS doc FROM event_documents",
                 extra: tuple[str, ...] = ()) -> str:
    from tidewater.schemas import ALL_METADATA_KEYS

    date_t = "json_type(doc, '$.event_timestamp.\"$date\"')"
    ts = (f"date_trunc('millisecond', coalesce("
          f"CASE WHEN {date_t} IN ('BIGINT', 'UBIGINT') "
          f"THEN make_timestamp(CAST(json_extract_string(doc, '$.event_timestamp.\"$date\"') AS BIGINT) * 1000) "
          f"WHEN {date_t} = 'VARCHAR' THEN {_doc_iso(chr(39).join(['json_extract_string(doc, ', '$.event_timestamp.\"$date\"', ')']))} END, "
          f"CASE WHEN json_type(doc, '$.event_timestamp') = 'VARCHAR' "
          f"THEN {_doc_iso(chr(39).join(['json_extract_string(doc, ', '$.event_timestamp', ')']))} END))")

    def text(f: str) -> str:
        return f"CASE WHEN json_type(doc, '$.{f}') = 'VARCHAR' THEN json_extract_string(doc, '$.{f}') END AS {f}"

    cols = [
        "coalesce(json_extract_string(doc, '$._id.\"$oid\"'), "
        "CASE WHEN json_type(doc, '$._id') = 'VARCHAR' THEN json_extract_string(doc, '$._id') END, _id) AS _id",
        text("event_id"),
        f"coalesce({_doc_int('$.user_id')}, {_doc_int('$.user_id.\"$numberLong\"')}) AS user_id",
        text("event_type"),
        f"{ts} AS event_timestamp",
        *[_doc_meta(k) for k in ALL_METADATA_KEYS],
        *extra,
    ]
    return f"WITH docs AS ({docs})\nSELECT " + ",\n       ".join(cols) + "\nFROM docs"


FLATTEN_DOCUMENTS_SQL = _flatten_sql()

SNAPSHOT_DOCUMENTS_AS_CHANGES_SQL = f"""WITH flat AS ({FLATTEN_DOCUMENTS_SQL})
SELECT coalesce(event_id, _id) AS event_id, user_id, coalesce(event_type, 'unknown') AS event_type,
       coalesce(event_timestamp, {_EPOCH}) AS event_timestamp,
       CAST(coalesce(event_timestamp, {_EPOCH}) AS DATE) AS event_date,
       {_METADATA} AS metadata,
       coalesce(metadata_device, '') AS device, coalesce(metadata_os, '') AS os,
       coalesce(metadata_browser, '') AS browser, coalesce(metadata_page, '') AS page,
       coalesce(metadata_product_id, '') AS product_id, coalesce(metadata_order_id, '') AS order_id,
       'SNAPSHOT' AS cdc_operation, TIMESTAMP '{defaults.SNAPSHOT_AT}' AS cdc_timestamp, {_NOW} AS _ingested_at,
       metadata_session_duration_minutes AS session_duration_minutes, metadata_first_visit AS first_visit,
       CAST(NULL AS INTEGER) AS _kafka_partition, CAST(NULL AS BIGINT) AS _kafka_offset
FROM flat WHERE user_id IS NOT NULL"""


def _json_int(doc: str, path: str) -> str:
    t = f"json_type({doc}, '{path}')"
    s = f"json_extract_string({doc}, '{path}')"
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CAST({s} AS BIGINT) "
            f"WHEN {t} = 'VARCHAR' AND regexp_matches(trim({s}), '^-?\\d+$') THEN try_cast(trim({s}) AS BIGINT) END")


_RAW_USERS = f"""
raw_user_records AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset,
         CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS v
  FROM raw_messages WHERE topic = '{USERS_TOPIC_NAME}' AND msg_value IS NOT NULL
),
raw_user_rows AS (
  SELECT kafka_partition, kafka_offset, v,
         CASE WHEN json_type(v, '$.op') = 'VARCHAR' THEN json_extract_string(v, '$.op') END AS op,
         CASE WHEN json_extract_string(v, '$.op') = 'd' THEN json_extract(v, '$.before')
              ELSE json_extract(v, '$.after') END AS r
  FROM raw_user_records
),
raw_user_accepted AS (
  SELECT kafka_partition, kafka_offset, {_json_int('r', '$.user_id')} AS user_id,
         json_extract_string(r, '$.full_name') AS full_name, json_extract_string(r, '$.email') AS email,
         json_extract_string(r, '$.created_at') AS created_at, json_extract_string(r, '$.updated_at') AS updated_at,
         op AS __op, {_json_int('v', '$.ts_ms')} AS __ts_ms, {_json_int('v', '$.source.ts_ms')} AS __source_ts_ms,
         CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS __deleted
  FROM raw_user_rows
  WHERE v IS NOT NULL AND op IS NOT NULL AND json_type(r) = 'OBJECT'
    AND {_json_int('r', '$.user_id')} IS NOT NULL AND {_json_int('v', '$.ts_ms')} IS NOT NULL
    AND {_json_int('v', '$.source.ts_ms')} IS NOT NULL
)"""

INGEST_RAW_USER_TOPIC_SQL = ("WITH " + _RAW_USERS.strip() + ",\n"
                             + USER_VERSIONS_CTE.strip().replace("FROM user_messages", "FROM raw_user_accepted")
                             + "\nSELECT * FROM user_versions")

_EVENTS_TOPIC_NAME = "shopdocs.commerce.events"

DEAD_LETTER_MESSAGES_SQL = f"""WITH {_RAW_USERS.strip()},
user_rejects AS (
  SELECT u.kafka_partition, u.kafka_offset,
         CASE WHEN u.v IS NULL THEN 'value is not a JSON object'
              WHEN u.op IS NULL THEN 'op is missing'
              WHEN json_type(u.r) IS DISTINCT FROM 'OBJECT' THEN 'row to apply is missing or not an object'
              WHEN {_json_int('u.r', '$.user_id')} IS NULL THEN 'user_id is not an integer'
              WHEN {_json_int('u.v', '$.ts_ms')} IS NULL THEN 'ts_ms is not an integer'
              WHEN {_json_int('u.v', '$.source.ts_ms')} IS NULL THEN 'source.ts_ms is not an integer' END AS reason
  FROM raw_user_rows u
),
event_records AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset,
         CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS v
  FROM raw_messages WHERE topic = '{_EVENTS_TOPIC_NAME}' AND msg_value IS NOT NULL
),
event_rejects AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN v IS NULL THEN 'value is not a JSON object'
              WHEN json_type(v, '$.op') IS DISTINCT FROM 'VARCHAR' THEN 'op is missing'
              WHEN {_json_int('v', '$.ts_ms')} IS NULL THEN 'ts_ms is not an integer'
              WHEN {_json_int('v', '$.source.ts_ms')} IS NULL THEN 'source.ts_ms is not an integer'
              WHEN json_type(v, '$.after') IS NOT NULL AND json_type(v, '$.after') <> 'NULL'
                   AND NOT coalesce(json_type(v, '$.after') = 'VARCHAR'
                                    AND json_valid(json_extract_string(v, '$.after'))
                                    AND json_type(json_extract_string(v, '$.after')) = 'OBJECT', false)
                THEN 'after is not a JSON object text' END AS reason
  FROM event_records
),
rejects AS (
  SELECT '{USERS_TOPIC_NAME}' AS topic, * FROM user_rejects WHERE reason IS NOT NULL
  UNION ALL SELECT '{_EVENTS_TOPIC_NAME}', * FROM event_rejects WHERE reason IS NOT NULL
),
records AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, kafka_timestamp,
         msg_key, msg_value FROM raw_messages
)
SELECT r.topic, r.kafka_partition, r.kafka_offset, m.kafka_timestamp, m.msg_key, m.msg_value AS payload, r.reason
FROM rejects r JOIN records m USING (topic, kafka_partition, kafka_offset)"""


_RAW_EVENT_DOCS = f"""SELECT coalesce(json_extract_string(json_extract_string(msg_key, '$.id'), '$."$oid"'),
                json_extract_string(msg_key, '$.id')) AS _id,
       json_extract_string(v, '$.after') AS doc, kafka_partition, kafka_offset,
       json_extract_string(v, '$.op') AS op, {_json_int('v', '$.ts_ms')} AS ts_ms
FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, msg_key,
             CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS v
      FROM raw_messages WHERE topic = '{_EVENTS_TOPIC_NAME}' AND msg_value IS NOT NULL) e
WHERE v IS NOT NULL AND json_type(v, '$.op') = 'VARCHAR' AND {_json_int('v', '$.ts_ms')} IS NOT NULL
  AND {_json_int('v', '$.source.ts_ms')} IS NOT NULL AND json_type(v, '$.after') = 'VARCHAR'
  AND json_valid(json_extract_string(v, '$.after'))
  AND json_type(json_extract_string(v, '$.after')) = 'OBJECT'"""

INGEST_RAW_EVENT_TOPIC_SQL = f"""WITH flat AS ({_flatten_sql(_RAW_EVENT_DOCS, ("kafka_partition", "kafka_offset", "op", "ts_ms"))})
SELECT coalesce(event_id, _id) AS event_id, user_id, coalesce(event_type, 'unknown') AS event_type,
       coalesce(event_timestamp, {_EPOCH}) AS event_timestamp,
       CAST(coalesce(event_timestamp, {_EPOCH}) AS DATE) AS event_date,
       {_METADATA} AS metadata,
       coalesce(metadata_device, '') AS device, coalesce(metadata_os, '') AS os,
       coalesce(metadata_browser, '') AS browser, coalesce(metadata_page, '') AS page,
       coalesce(metadata_product_id, '') AS product_id, coalesce(metadata_order_id, '') AS order_id,
       {_op_name('op')} AS cdc_operation, {_ms('ts_ms')} AS cdc_timestamp, {_NOW} AS _ingested_at,
       metadata_session_duration_minutes AS session_duration_minutes, metadata_first_visit AS first_visit,
       kafka_partition AS _kafka_partition, kafka_offset AS _kafka_offset
FROM flat WHERE user_id IS NOT NULL AND op <> 'd'"""

_LATEST_EVENTS = f"""{_EVENTS},
latest AS (
  SELECT * FROM silver_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY cdc_timestamp DESC, _kafka_offset DESC) = 1
)"""

USER_SESSIONS_BY_DAY_SQL = f"""WITH {_LATEST_EVENTS},
marks AS (
  SELECT user_id, event_timestamp AS happened, event_type, session_duration_minutes AS minutes,
         lead(event_type) OVER w AS next_type, lag(event_type) OVER w AS last_type,
         lead(event_timestamp) OVER w AS next_at, lead(session_duration_minutes) OVER w AS next_minutes,
         row_number() OVER w AS position
  FROM latest WHERE event_type IN ('login', 'logout') AND event_timestamp <> {_EPOCH}
  WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_type, event_id)
)
SELECT CAST(happened AS DATE) AS event_date, user_id,
       row_number() OVER (PARTITION BY user_id, CAST(happened AS DATE) ORDER BY position) AS session_no,
       CASE WHEN event_type = 'login' THEN happened END AS login_at,
       CASE WHEN event_type = 'logout' THEN happened WHEN next_type = 'logout' THEN next_at END AS logout_at,
       CASE WHEN event_type = 'logout' THEN minutes WHEN next_type = 'logout' THEN next_minutes END AS duration_minutes
FROM marks WHERE event_type = 'login' OR last_type IS DISTINCT FROM 'login'"""

FUNNEL_BY_DAY_SQL = f"""WITH {_EVENTS},
carts AS (
  SELECT DISTINCT c.event_date, c.user_id, c.event_timestamp FROM silver_events c
  JOIN silver_events v ON v.event_date = c.event_date AND v.user_id = c.user_id
   AND v.event_type = 'page_view' AND v.event_timestamp < c.event_timestamp
  WHERE c.event_type = 'add_to_cart'
),
buyers AS (
  SELECT DISTINCT p.event_date, p.user_id FROM silver_events p
  JOIN carts c ON c.event_date = p.event_date AND c.user_id = p.user_id AND c.event_timestamp < p.event_timestamp
  WHERE p.event_type = 'purchase'
)
SELECT event_date, count(DISTINCT user_id) FILTER (WHERE event_type = 'page_view') AS page_view_users,
       (SELECT count(DISTINCT user_id) FROM carts c WHERE c.event_date = s.event_date) AS add_to_cart_users,
       (SELECT count(*) FROM buyers b WHERE b.event_date = s.event_date) AS purchase_users
FROM silver_events s GROUP BY event_date"""

WEEKLY_COHORT_RETENTION_SQL = f"""WITH {_EVENTS},
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week
          FROM silver_events WHERE event_date <> DATE '1970-01-01'),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_users"""

ATTRIBUTE_PURCHASES_TO_CAMPAIGNS_SQL = f"""WITH {_LATEST_EVENTS},
contacts AS (SELECT user_id, event_timestamp, event_id, json_extract_string(metadata, '$.campaign') AS campaign
             FROM latest WHERE json_extract_string(metadata, '$.campaign') <> ''),
credited AS (
  SELECT p.event_id, any_value(p.event_date) AS event_date, any_value(p.user_id) AS user_id,
         any_value(p._total) AS total, max_by(c.campaign, (c.event_timestamp, c.event_id)) AS campaign
  FROM latest p LEFT JOIN contacts c ON c.user_id = p.user_id AND c.event_timestamp <= p.event_timestamp
  WHERE p.event_type = 'purchase' GROUP BY p.event_id
)
SELECT event_date, coalesce(campaign, '') AS campaign, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       CAST(sum(coalesce(total, 0)) AS DOUBLE) AS revenue
FROM credited GROUP BY 1, 2"""

_EXPORT = f"""SELECT user_id, coalesce(full_name, '') AS full_name, coalesce(email, '') AS email,
  coalesce(date_trunc('millisecond', created_at), {_EPOCH}) AS created_at,
  coalesce(date_trunc('millisecond', updated_at), {_EPOCH}) AS updated_at FROM user_rows"""

SNAPSHOT_USERS_AS_CHANGES_SQL = f"""WITH {_USERS},
export AS ({_EXPORT}),
versions AS (
  SELECT * FROM users_all UNION ALL BY NAME
  SELECT *, 0 AS is_deleted, 'SNAPSHOT' AS last_cdc_operation, TIMESTAMP '{defaults.SNAPSHOT_AT}' AS last_cdc_timestamp,
         TIMESTAMP '{defaults.SNAPSHOT_AT}' AS source_timestamp, epoch_ms(TIMESTAMP '{defaults.SNAPSHOT_AT}') AS _version,
         {_NOW} AS _updated_at, NULL AS _kafka_partition, NULL AS _kafka_offset FROM export
)
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _version DESC, _kafka_offset DESC NULLS LAST) = 1"""

RECONCILE_USERS_WITH_SOURCE_SQL = f"""WITH export AS ({_EXPORT}),
lake AS (SELECT * FROM ({USER_STATE_AS_OF_SQL.replace(defaults.AT, defaults.SNAPSHOT_AT)}) WHERE is_deleted = 0),
compared AS (
  SELECT coalesce(e.user_id, l.user_id) AS user_id,
         CASE WHEN l.user_id IS NULL THEN 'missing_in_lake' WHEN e.user_id IS NULL THEN 'missing_in_source'
              ELSE 'different' END AS finding,
         coalesce(e.full_name <> l.full_name, false) AS name_differs,
         coalesce(e.email <> l.email, false) AS email_differs,
         coalesce(e.created_at <> l.created_at, false) AS created_at_differs,
         coalesce(e.updated_at <> l.updated_at, false) AS updated_at_differs
  FROM export e FULL JOIN lake l ON e.user_id = l.user_id
)
SELECT * FROM compared
WHERE finding <> 'different' OR name_differs OR email_differs OR created_at_differs OR updated_at_differs"""
