"""DuckDB SQL fragments shared by the ``*_SQL`` constants defined alongside the queries.

Each of those constants is a reference implementation of its query, written for clarity rather than scale.
The tests run them in DuckDB and compare the results with Spark's.
"""

LOCAL_EVENT = "timezone('Europe/Rome', event_ts)"
DELAY = "(floor(epoch_us(arrival_ts) / 1e6) - floor(epoch_us(event_ts) / 1e6))::BIGINT"


def window_start_sql(seconds: int | str, column: str = "event_ts") -> str:
    """Build SQL for the start of the epoch-aligned window that contains ``column``."""
    return (
        f"to_timestamp(floor(floor(epoch_us({column}) / 1e6) / {seconds}) * {seconds})"
    )


RECORDS = f"""
records AS (
    SELECT *, {DELAY} AS delay, {LOCAL_EVENT}::DATE AS event_date, hour({LOCAL_EVENT})::INT AS event_hour,
           make_date(arrival_year, arrival_month, arrival_day) AS arrival_date
    FROM usage_records),
usable AS (SELECT * FROM records WHERE number IS NOT NULL AND event_ts IS NOT NULL AND isfinite(usage)),
positive AS (SELECT * FROM usable WHERE usage > 0)"""

CONSENTS = """
answers AS (
    SELECT md5(number) AS number, consent, coalesce(consent = 'yes', false) AS granted
    FROM consents WHERE consents.number <> ''
    QUALIFY row_number() OVER (PARTITION BY consents.number ORDER BY line_no DESC) = 1),
agreed AS (SELECT number FROM answers WHERE granted)"""

CHANGES = """
changes AS (
    SELECT DISTINCT md5(number) AS number, coalesce(consent = 'yes', false) AS granted,
           update_id, changed_at, received_at
    FROM consent_updates WHERE consent_updates.number <> '')"""

CONSENTING_RECORDS = f"""{RECORDS}, {CONSENTS},
consenting AS (SELECT * FROM records SEMI JOIN agreed USING (number)),
kept AS (SELECT * FROM usable SEMI JOIN agreed USING (number))"""


def profile_sql(source: str) -> str:
    """Build CTEs for the ``daily`` totals of ``source`` and the monthly ``profile`` that averages them."""
    return f"""
daily AS (
    SELECT arrival_year, arrival_month, arrival_day, number, signature, event_hour,
           sum(usage) AS total_usage, count(*) AS records
    FROM {source} GROUP BY ALL),
profile AS (
    SELECT arrival_year, arrival_month, number, signature, event_hour, avg(total_usage) AS average_usage
    FROM daily GROUP BY ALL)"""


_PARSED = f"""
split_lines AS (SELECT *, string_split(line_text, ',') AS fields FROM lines),
typed AS (
    SELECT *, nullif(fields[1], '') AS number, nullif(fields[2], '') AS signature,
           CASE WHEN regexp_full_match(fields[3], '-?[0-9]+([.][0-9]+)?') THEN fields[3]::DOUBLE END AS usage,
           CASE WHEN strftime(try_strptime(fields[4], '%d/%m/%Y-%H:%M:%S'), '%d/%m/%Y-%H:%M:%S') = fields[4]
                THEN try_strptime(fields[4], '%d/%m/%Y-%H:%M:%S') END AS wall_clock,
           timezone('Europe/Rome', wall_clock) AS later_ts,
           CASE WHEN timezone('Europe/Rome', later_ts - INTERVAL 1 HOUR) = wall_clock
                THEN later_ts - INTERVAL 1 HOUR ELSE later_ts END AS event_ts
    FROM split_lines),
parsed AS (
    SELECT *, hour({LOCAL_EVENT})::INT AS event_hour, year(arrival_date)::INT AS arrival_year,
           month(arrival_date)::INT AS arrival_month, day(arrival_date)::INT AS arrival_day,
           CASE WHEN line_text IS NULL THEN 'encoding'
                WHEN len(fields) <> 4 OR contains(line_text, chr(10)) OR contains(line_text, chr(13))
                    THEN 'field_count'
                WHEN number IS NULL THEN 'empty_number'
                WHEN usage IS NULL THEN 'bad_usage'
                WHEN event_ts IS NULL THEN 'bad_time' END AS reject_reason
    FROM typed),
valid AS (SELECT * FROM parsed WHERE reject_reason IS NULL)"""

PARSED_MESSAGES = f"""
lines AS (
    SELECT *, try(decode(payload)) AS line_text, timezone('Europe/Rome', arrival_ts)::DATE AS arrival_date
    FROM usage_messages), {_PARSED}"""

PARSED_LAKE_LINES = f"""
lines AS (
    SELECT *, line_text = 'number,signature,usage,timestamp' AS is_header,
           make_date(regexp_extract(file_path, 'year=([0-9]+)', 1)::INT,
                     regexp_extract(file_path, 'month=([0-9]+)', 1)::INT,
                     regexp_extract(file_path, 'day=([0-9]+)', 1)::INT) AS arrival_date
    FROM lake_lines), {_PARSED}"""
