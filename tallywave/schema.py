"""Column groups and schemas shared across jobs."""

ARRIVAL_MONTH = ["arrival_year", "arrival_month"]
ARRIVAL_DAY = [*ARRIVAL_MONTH, "arrival_day"]
RECORD_FIELDS = ["number", "signature", "usage", "event_ts"]

# A profile has one entry per subscriber, traffic category and local hour of the day.
PROFILE_ENTRY = ["number", "signature", "event_hour"]

RECORD_SCHEMA = (
    "number string, signature string, usage double, event_ts timestamp, arrival_ts timestamp, "
    "arrival_year int, arrival_month int, arrival_day int"
)
PROFILE_SCHEMA = (
    "arrival_year int, arrival_month int, number string, signature string, event_hour int, "
    "average_usage double"
)

# Column metadata key on ``event_ts`` for the out-of-orderness, in seconds, that a streaming source adds.
SOURCE_DISORDER = "source_disorder_seconds"
