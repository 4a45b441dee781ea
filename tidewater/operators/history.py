"""User version history: validity intervals and superseded changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import running_max_before, with_neighbour, with_sequence


def user_version_history(versions: DataFrame) -> DataFrame:
    """Validity interval of every user version, for point-in-time joins.

    Versions of a user are ordered by ``_version`` then offset; a version is
    valid from its source time until the next version's source time. The
    order is numbered globally, so a user with very many versions does not
    end up in one task; the next version is an equi-join on the number.
    """
    cols = versions.select("user_id", "_kafka_offset", "full_name", "email", "is_deleted",
                           "last_cdc_operation", "_version", "source_timestamp")
    numbered = with_sequence(cols, ["user_id", "_version", "_kafka_offset"])
    paired = with_neighbour(numbered, "_seq", ["user_id", "source_timestamp"], 1, "_next_")
    same_user = F.col("_next_user_id") == F.col("user_id")
    return paired.select(
        "user_id", "_kafka_offset", "full_name", "email", "is_deleted", "last_cdc_operation", "_version",
        F.col("source_timestamp").alias("valid_from"),
        F.when(same_user, F.col("_next_source_timestamp")).alias("valid_to"),
        (~F.coalesce(same_user, F.lit(False))).alias("is_current"),
    )


def superseded_user_changes(versions: DataFrame) -> DataFrame:
    """Changes that arrived after a newer change of the same user.

    A version is superseded when some earlier-arriving version (smaller
    offset) of the same user has a greater ``_version``; equal versions do
    not supersede by arrival alone.
    """
    cols = versions.select("user_id", "_kafka_offset", "_version", "last_cdc_operation")
    with_prior = running_max_before(cols, "user_id", ["_kafka_offset"], "_version", "newer_version")
    return with_prior.where(F.col("newer_version") > F.col("_version")).select(
        "user_id", "_kafka_offset", "_version", "last_cdc_operation", "newer_version",
        (F.col("newer_version") - F.col("_version")).alias("lag_ms"),
    )
