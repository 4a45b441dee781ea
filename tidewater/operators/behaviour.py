"""How customers behave over time: sessions, funnels, cohorts and campaigns.

One shared account can hold a large share of all events, so none of these
gathers a user's events in one task: neighbours and latest contacts come from
range-partitioned orders, everything else from aggregates that combine before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import json_field
from tidewater.functions.timeparse import epoch
from tidewater.operators.gold import purchase_total
from tidewater.operators.ordered import running_max_before, with_neighbour, with_sequence


def user_sessions(events: DataFrame) -> DataFrame:
    """Sessions per user and day from login and logout events, one row per event id.

    A logout directly after a login closes that session, also across
    midnight; any other login or logout is a session of its own. Events
    without a time are left out. ``session_no`` counts a user's sessions of a
    day in the order of time.
    """
    marks = events.where(F.col("event_type").isin("login", "logout") & (F.col("event_timestamp") != epoch())).select(
        "user_id", F.col("event_timestamp").alias("at"), (F.col("event_type") == "logout").alias("out"), "event_id",
        F.col("session_duration_minutes").alias("minutes"))
    order = with_sequence(marks, ["user_id", "at", "out", "event_id"])
    order = with_neighbour(order, "_seq", ["user_id", "at", "out", "minutes"], 1, "next_")
    order = with_neighbour(order, "_seq", ["user_id", "out"], -1, "last_")
    closed = F.coalesce(~F.col("out") & F.col("next_out") & (F.col("next_user_id") == F.col("user_id")), F.lit(False))
    counted = F.coalesce(F.col("out") & ~F.col("last_out") & (F.col("last_user_id") == F.col("user_id")), F.lit(False))
    sessions = order.where(~counted).select(
        F.to_date("at").alias("event_date"), "user_id", "_seq",
        F.when(~F.col("out"), F.col("at")).alias("login_at"),
        F.when(F.col("out"), F.col("at")).when(closed, F.col("next_at")).alias("logout_at"),
        F.when(F.col("out"), F.col("minutes")).when(closed, F.col("next_minutes")).alias("duration_minutes"))
    numbered = with_sequence(sessions, ["_seq"], "_number")
    first = numbered.groupBy("user_id", "event_date").agg(F.min("_number").alias("_first"))
    return numbered.join(first, ["user_id", "event_date"]).select(
        "event_date", "user_id", (F.col("_number") - F.col("_first") + 1).alias("session_no"),
        "login_at", "logout_at", "duration_minutes")


def purchase_funnel(silver: DataFrame) -> DataFrame:
    """Per day, users who viewed a page, then added to the cart, then purchased."""
    day = ["event_date", "user_id"]

    def time_of(kind):
        return F.when(F.col("event_type") == kind, F.col("event_timestamp"))

    reached = silver.groupBy(*day).agg(
        F.min(time_of("page_view")).alias("viewed"),
        F.max(time_of("add_to_cart")).alias("last_added"),
        F.max(time_of("purchase")).alias("last_purchased"))
    # The first addition that follows a page view decides which purchases count.
    viewers = reached.where("last_added > viewed").select(*day, "viewed")
    added = (silver.where("event_type = 'add_to_cart'").select(*day, "event_timestamp").join(viewers, day)
             .where("event_timestamp > viewed").groupBy(*day).agg(F.min("event_timestamp").alias("added")))
    return reached.join(added, day, "left").groupBy("event_date").agg(
        F.count("viewed").alias("page_view_users"),
        F.count("added").alias("add_to_cart_users"),
        F.count_if(F.col("last_purchased") > F.col("added")).alias("purchase_users"))


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Users by the week they were first active, and how many come back in later weeks."""
    weeks = (silver.where("event_date != '1970-01-01'")
             .select("user_id", F.date_trunc("week", "event_date").cast("date").alias("week")).distinct())
    first = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    active = first.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_users"))
    users = F.max("active_users").over(Window.partitionBy("cohort_week"))  # the first week has all of them
    return active.withColumn("cohort_users", users).withColumn(
        "retention", F.col("active_users") / F.col("cohort_users"))


def campaign_purchases(events: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per day and the last campaign the buyer met before.

    ``events`` has one row per event id. A contact counts at any age and at
    the moment of the purchase too; without one the campaign is ''.
    """
    time, campaign = F.col("event_timestamp"), json_field(F.col("metadata"), "campaign")
    contacts = events.select("user_id", time.alias("at"), F.lit(0).alias("kind"), "event_id",
                             F.struct(time.alias("at"), "event_id", campaign.alias("campaign")).alias("contact"))
    purchases = events.where("event_type = 'purchase'").select(
        "user_id", time.alias("at"), F.lit(1).alias("kind"), "event_id", "event_date", purchase_total().alias("total"))
    merged = contacts.where("contact.campaign != ''").unionByName(purchases, allowMissingColumns=True)
    found = running_max_before(merged, "user_id", ["at", "kind", "event_id"], "contact", "latest").where("kind = 1")
    return found.groupBy("event_date", F.coalesce("latest.campaign", F.lit("")).alias("campaign")).agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"),
        F.sum("total").cast("double").alias("revenue"))
