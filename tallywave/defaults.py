"""Default settings for the usage feed and its monitor. Durations are in seconds."""

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Time zone for message timestamps and for all calendar days and hours.
TIME_ZONE = "Europe/Rome"

# Usage above the threshold within one window raises an alert.
ALERT_THRESHOLD = 8000
ALERT_WINDOW = 30
LONG_ALERT_WINDOW = 15 * MINUTE

# A record delayed by more than this is late. It is also the allowed lateness for alert windows.
LATE_AFTER = 100
LATE_COUNT_WINDOW = 60

# How often ingest flushes to the lake, and how many lake files a streaming reader consumes per micro-batch.
FLUSH_INTERVAL = 120
FILES_PER_BATCH = 2

# Trigger intervals for streams that write incrementally and streams that rewrite whole partitions, respectively.
STEP_INTERVAL = 10
MERGE_INTERVAL = 30 * MINUTE
