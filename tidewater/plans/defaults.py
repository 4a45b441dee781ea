"""Default parameters of the packaged jobs.

The jobs take every clock, day and key as an argument; these are the values
used when a job is run over a data folder without further arguments. Fixed
clocks keep reruns repeatable.
"""

# Ingest and compute clock.
NOW = "2024-05-01 00:00:00"
# Day of a daily refresh, profile or lookup.
DAY = "2024-02-15"
# Inclusive backfill range.
RANGE_START = "2024-02-01"
RANGE_END = "2024-02-07"
# Instant of a point-in-time user state.
AT = "2024-02-15 00:00:00"
# Dates and instants that retention and freshness are measured against.
AS_OF_DATE = "2024-04-15"
AS_OF_TIME = "2024-04-15 00:00:00"
# Snapshot time given to exported documents.
SNAPSHOT_AT = "2024-01-01 00:00:00"
# Point lookups: a product and the busiest (shared kiosk) user.
PRODUCT = "prod_255"
USER = 1
# Row count of the quick-look listings.
TOP_N = 10
# Delay after midnight at which the scheduled daily run starts.
RUN_DELAY_HOURS = 2
# A raw ingest fails when one block of topic offsets has more rejects than both of these allow.
MAX_REJECTS_PER_BLOCK = 100
MAX_REJECTED_SHARE = 0.05
# Arrival interval of one nightly refresh.
ARRIVED_FROM = "2024-02-01 02:00:00"
ARRIVED_UNTIL = "2024-02-02 02:00:00"
