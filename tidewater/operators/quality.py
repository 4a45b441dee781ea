"""Data-quality checks, run profiles and layer health figures.

Every check returns a DataFrame. Multi-part figures are computed in one
pass over a tagged union of their inputs rather than by joining one-row
results, and only the one-row verdict of a daily run is ever collected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timeparse import epoch
from tidewater.schemas import EVENT_TYPES

MAX_TEXT_LENGTH = 255


def _rules(values: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row frame with one column per rule into (rule, violations, passed) rows."""
    stacked = ", ".join(f"'{r}', `{r}`" for r in rules)
    out = values.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, violations)")
    return out.select("rule", F.col("violations").cast("bigint").alias("violations"),
                      (F.col("violations") == 0).alias("passed"))


def _copies_of_repeated(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value of ``column`` occurs more than once, every copy counted."""
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("v"))


def check_user_constraints(users: DataFrame) -> DataFrame:
    """Source constraints on the latest user state, one row per rule."""
    def blank(c: str) -> Column:
        return F.count_if(F.coalesce(F.col(c), F.lit("")) == "")

    def too_long(c: str) -> Column:
        return F.count_if(F.char_length(c) > MAX_TEXT_LENGTH)

    row_rules = users.agg(
        blank("full_name").alias("not_null_full_name"), blank("email").alias("not_null_email"),
        too_long("full_name").alias("max_length_full_name"), too_long("email").alias("max_length_email"),
    )
    unique_id = _rules(_copies_of_repeated(users, "user_id").withColumnRenamed("v", "unique_user_id"),
                       ["unique_user_id"])
    unique_email = _rules(_copies_of_repeated(users, "email").withColumnRenamed("v", "unique_email"),
                          ["unique_email"])
    rest = _rules(row_rules, ["not_null_full_name", "not_null_email", "max_length_full_name", "max_length_email"])
    return unique_id.unionByName(unique_email).unionByName(rest)


def check_event_constraints(silver: DataFrame) -> DataFrame:
    """Duplicate ids, missing users, unknown types and missing times in silver."""
    row_rules = silver.agg(
        F.count_if(F.col("user_id").isNull()).alias("not_null_user_id"),
        F.count_if(~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))).alias("known_event_type"),
        F.count_if(F.col("event_timestamp") == epoch()).alias("event_time_present"),
    )
    unique_id = _rules(_copies_of_repeated(silver, "event_id").withColumnRenamed("v", "unique_event_id"),
                       ["unique_event_id"])
    rest = _rules(row_rules, ["not_null_user_id", "known_event_type", "event_time_present"])
    return unique_id.unionByName(rest)


def _day(day) -> Column:
    return F.lit(str(day)).cast("date")


def profile_source_day(silver: DataFrame, users: DataFrame, day) -> DataFrame:
    """One day's source profile: events, distinct users, time range, total users."""
    events = silver.where(F.col("event_date") == _day(day)).select(
        F.lit(True).alias("_event"), "user_id", "event_timestamp")
    people = users.select(F.lit(False).alias("_event"), "user_id", F.lit(None).cast("timestamp").alias("event_timestamp"))
    both = events.unionByName(people)
    agg = both.agg(
        F.count_if("_event").alias("event_count"),
        F.count_distinct(F.when(F.col("_event"), F.col("user_id"))).alias("unique_users"),
        F.min(F.when(F.col("_event"), F.col("event_timestamp"))).alias("first_event"),
        F.max(F.when(F.col("_event"), F.col("event_timestamp"))).alias("last_event"),
        F.count_if(~F.col("_event")).alias("total_users"),
    )
    return agg.select(_day(day).alias("target_date"), "event_count", "unique_users", "first_event",
                      "last_event", "total_users", (F.col("event_count") > 0).alias("has_data"))


def gold_day_summary(gold: DataFrame, day) -> DataFrame:
    """Rows, summed events and distinct users of one stored gold day."""
    agg = gold.where(F.col("activity_date") == _day(day)).agg(
        F.count(F.lit(1)).alias("rows_inserted"),
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("bigint").alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    return agg.select(_day(day).alias("target_date"), "rows_inserted", "total_events", "unique_users")


def reconcile_day(silver: DataFrame, gold: DataFrame, day) -> DataFrame:
    """Compare one day's silver events with its gold rows.

    ``validation_passed`` only checks that both sides are empty or both are
    not; ``counts_match`` also requires one gold row per source user and
    equal event totals, which catches doubled counts.
    """
    src = silver.where(F.col("event_date") == _day(day)).select(
        F.lit(True).alias("_src"), "user_id", F.lit(None).cast("bigint").alias("_events"))
    dst = gold.where(F.col("activity_date") == _day(day)).select(
        F.lit(False).alias("_src"), "user_id", F.col("event_count").cast("bigint").alias("_events"))
    agg = src.unionByName(dst).agg(
        F.count_if("_src").alias("source_events"),
        F.count_distinct(F.when(F.col("_src"), F.col("user_id"))).alias("source_users"),
        F.count_if(~F.col("_src")).alias("gold_rows"),
        F.coalesce(F.sum(F.when(~F.col("_src"), F.col("_events"))), F.lit(0)).cast("bigint").alias("gold_events"),
    )
    return agg.select(
        _day(day).alias("target_date"), "source_events", "source_users", "gold_rows", "gold_events",
        ((F.col("source_users") > 0) == (F.col("gold_rows") > 0)).alias("validation_passed"),
        ((F.col("gold_rows") == F.col("source_users"))
         & (F.col("gold_events") == F.col("source_events"))).alias("counts_match"),
    )


def reconcile_days(silver: DataFrame, gold: DataFrame, replaced: DataFrame, run_at) -> DataFrame:
    """One audit row, like those of ``run_report``, for every day of the given events and gold rows.

    ``replaced`` has target_date and rows_replaced for days that had gold before.
    """
    src = silver.groupBy(F.col("event_date").alias("target_date")).agg(
        F.count("*").alias("source_events"), F.count_distinct("user_id").alias("source_users"))
    dst = gold.groupBy(F.col("activity_date").alias("target_date")).agg(
        F.count("*").alias("rows_inserted"), F.sum("event_count").cast("bigint").alias("gold_events"),
        F.count_distinct("user_id").alias("gold_users"))
    days = src.join(dst, "target_date", "full").join(replaced, "target_date", "left").na.fill(0)
    match = (F.col("rows_inserted") == F.col("source_users")) & (F.col("gold_events") == F.col("source_events"))
    return days.select(
        "target_date", F.lit(str(run_at)).cast("timestamp").alias("run_at"), "source_events", "source_users",
        (F.col("source_events") > 0).alias("has_data"), "rows_replaced", "rows_inserted", "gold_events", "gold_users",
        ((F.col("source_users") > 0) == (F.col("rows_inserted") > 0)).alias("validation_passed"), match.alias("counts_match"),
    )


def run_report(profile: DataFrame, replaced: DataFrame, summary: DataFrame, verdict: DataFrame,
               run_at) -> DataFrame:
    """One audit row combining the figures of a daily run (all keyed by target_date)."""
    joined = (profile.select("target_date", F.col("event_count").alias("source_events"),
                             F.col("unique_users").alias("source_users"), "has_data")
              .join(replaced.select("target_date", "rows_replaced"), "target_date", "left")
              .join(summary.select("target_date", "rows_inserted", F.col("total_events").alias("gold_events"),
                                   F.col("unique_users").alias("gold_users")), "target_date", "left")
              .join(verdict.select("target_date", "validation_passed", "counts_match"), "target_date", "left"))
    return joined.select(
        "target_date", F.lit(str(run_at)).cast("timestamp").alias("run_at"), "source_events", "source_users",
        "has_data", "rows_replaced", "rows_inserted", "gold_events", "gold_users", "validation_passed",
        "counts_match",
    )


def user_state_summary(users: DataFrame) -> DataFrame:
    """Total, active and soft-deleted users in the latest user state."""
    return users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("is_deleted") == 0).alias("active_users"),
        F.count_if(F.col("is_deleted") == 1).alias("deleted_users"),
    )


def bronze_freshness(bronze_users: DataFrame, bronze_events: DataFrame) -> DataFrame:
    """Row count and newest source or event time of each bronze table."""
    users = bronze_users.agg(F.lit("bronze_users").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                             F.max("source_timestamp").alias("latest"))
    events = bronze_events.agg(F.lit("bronze_events").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                               F.max("event_timestamp").alias("latest"))
    return users.unionByName(events)


def layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per layer, versioned layers deduplicated, with a non-empty flag."""
    distinct_keys = {"silver_users": ["user_id"], "gold_user_activity": ["activity_date", "user_id"]}
    out = None
    for name in ("bronze_users", "bronze_events", "silver_users", "silver_events", "gold_user_activity"):
        df = layers[name]
        keys = distinct_keys.get(name)
        counted = df.select(*keys).distinct() if keys else df
        row = counted.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out.withColumn("non_empty", F.col("row_count") > 0)


# Time column whose newest value tells how fresh each layer is.
FRESHNESS_COLUMNS = {
    "bronze_users": "source_timestamp",
    "bronze_events": "event_timestamp",
    "silver_users": "last_cdc_timestamp",
    "silver_events": "event_timestamp",
    "gold_user_activity": "activity_date",
}


def table_freshness(layers: Mapping[str, DataFrame], as_of) -> DataFrame:
    """Newest value of each layer's time column and its lag behind ``as_of``."""
    as_of_col = F.lit(str(as_of)).cast("timestamp")
    out = None
    for name, column in FRESHNESS_COLUMNS.items():
        row = layers[name].agg(F.max(F.col(column).cast("timestamp")).alias("latest")).select(
            F.lit(name).alias("table_name"), "latest")
        out = row if out is None else out.unionByName(row)
    lag = F.floor((F.unix_micros(as_of_col) - F.unix_micros("latest")) / F.lit(1_000_000)).cast("bigint")
    return out.withColumn("lag_seconds", lag)


def compare_users(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Users on one side only, or with a differing value; users who agree give no row."""
    values = {"full_name": "name", "email": "email", "created_at": "created_at", "updated_at": "updated_at"}
    sides = [df.select("user_id", F.struct(*values).alias(side)) for df, side in ((source, "source"), (lake, "lake"))]
    joined = sides[0].join(sides[1], "user_id", "full")
    both = F.col("source").isNotNull() & F.col("lake").isNotNull()
    differs = {name: both & ~F.col(f"source.{c}").eqNullSafe(F.col(f"lake.{c}")) for c, name in values.items()}
    finding = F.when(F.col("lake").isNull(), "missing_in_lake").when(F.col("source").isNull(), "missing_in_source")
    return joined.select(
        "user_id", finding.otherwise("different").alias("finding"),
        *[condition.alias(f"{name}_differs") for name, condition in differs.items()],
    ).where("finding != 'different' or name_differs or email_differs or created_at_differs or updated_at_differs")
