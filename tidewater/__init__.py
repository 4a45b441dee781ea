"""tidewater: change-data-capture analytics on Spark.

Change messages from a relational ``users`` table and a document collection of
user ``events`` are refined, with the same DataFrame code in batch and in
Structured Streaming, into three layers:

* bronze: one typed row per delivered change message;
* silver: user versions (read through latest-per-key views) and an
  append-only event log with extracted fields and an event date;
* gold: daily user activity, daily metrics and user lifetime tables.

Around the layers sit repeatable daily refreshes and backfills, data-quality
checks, monitoring aggregates, compaction, retention and lookup layouts.
"""

__all__ = ["schemas"]
