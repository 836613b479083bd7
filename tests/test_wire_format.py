"""Tests for parsing and formatting messages, local timestamps and pseudonyms.

The malformed messages and the keys are synthetic test data.
"""

import hmac
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tallywave.functions.clock import local_date, local_hour
from tallywave.functions.pseudonyms import keyed_pseudonym
from tallywave.functions.wire import format_time, format_usage, join_fields
from tallywave.operators.records import (
    decode_records,
    mask_number,
    parse_event_time,
    pseudonymize,
)
from tests.support import ROME, assert_rows, configured, md5

TIME = b"01/11/2025-10:00:00"
REJECTION_REASONS = {
    b"007,web,1," + TIME: None,
    b"007,,-1.5," + TIME: None,
    b' 7,"web,0,29/02/2024-23:59:59': None,
    None: "encoding",
    b"007,w\xe9b,1," + TIME: "encoding",
    b"": "field_count",
    b"007,web,1": "field_count",
    b"007,web,1," + TIME + b",": "field_count",
    b"007,web,1," + TIME + b"\n": "field_count",
    b",web,NaN,never": "empty_number",
    b"007,web,NaN,never": "bad_usage",
    b"007,web,1e3," + TIME: "bad_usage",
    b"007,web, 1," + TIME: "bad_usage",
    b"007,web,1,29/02/2025-10:00:00": "bad_time",
    b"007,web,1,1/11/2025-10:00:00": "bad_time",
    b"007,web,1,01/11/2025-24:00:00": "bad_time",
}

# Wall-clock times in Rome and their UTC equivalents: winter, summer, a DST gap and a DST overlap. The last
# falls in the North American DST gap.
LOCAL_TO_UTC_TIMESTAMPS = {
    "01/01/2025-00:30:00": "2024-12-31T23:30:00",
    "01/07/2025-12:00:59": "2025-07-01T10:00:59",
    "30/03/2025-02:30:00": "2025-03-30T01:30:00",
    "26/10/2025-02:30:00": "2025-10-26T00:30:00",
    "09/03/2025-02:30:00": "2025-03-09T01:30:00",
}


def test_reject_reason_is_first_failed_validation(spark):
    messages_df = spark.createDataFrame(
        [(payload,) for payload in REJECTION_REASONS], "payload binary"
    )
    assert_rows(
        decode_records(messages_df).select("payload", "reject_reason"),
        list(REJECTION_REASONS.items()),
    )


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Rome", "America/New_York"])
def test_local_times_are_independent_of_session_time_zone(spark, session_zone):
    expected = []
    for local_text, utc_text in LOCAL_TO_UTC_TIMESTAMPS.items():
        utc_ts = datetime.fromisoformat(utc_text).replace(tzinfo=timezone.utc)
        local_ts = utc_ts.astimezone(ROME)
        expected.append(
            (
                local_text,
                utc_ts,
                local_ts.date(),
                local_ts.hour,
                f"{local_ts:%d/%m/%Y-%H:%M:%S}",
            )
        )
    with configured(spark, {"spark.sql.session.timeZone": session_zone}):
        parsed_df = parse_event_time(
            spark.createDataFrame(
                [(local_text,) for local_text in LOCAL_TO_UTC_TIMESTAMPS],
                "timestamp string",
            )
        )
        derived_cols = [
            func("event_ts").alias(func.__name__)
            for func in (local_date, local_hour, format_time)
        ]
        assert_rows(
            parse_event_time(parsed_df, "event_ts").select("*", *derived_cols), expected
        )


def test_usage_is_formatted_as_shortest_plain_decimal(spark):
    expected = [
        (8500.0, "8500.0"),
        (8500.25, "8500.25"),
        (1e7, "10000000.0"),
        (-1e-5, "-0.00001"),
    ]
    expected.append((0.1 + 0.2, "0.30000000000000004"))
    usage_df = spark.createDataFrame(expected, "usage double, text string")
    assert_rows(usage_df.withColumn("text", format_usage(F.col("usage"))), expected)


def test_null_field_is_serialized_as_empty_string(spark):
    assert_rows(
        spark.range(1).select(join_fields(F.lit("a"), F.lit(None), F.lit(2))),
        [("a,,2",)],
    )


def test_hashing_preserves_leading_zeros_and_nulls(spark):
    hashed_df = pseudonymize(
        spark.createDataFrame([("007",), ("7",), (None,)], "number string")
    )
    assert_rows(hashed_df, [(md5("007"),), (md5("7"),), (None,)])
    assert_rows(mask_number(hashed_df), [(md5("007")[-4:],), (md5("7")[-4:],), (None,)])


@pytest.mark.parametrize("secret", [b"k", b"k" * 64, b"k" * 65])
def test_keyed_pseudonyms_are_hmac_sha256(spark, secret):
    expected = [
        (text, hmac.new(secret, text.encode(), "sha256").hexdigest())
        for text in ("", "007", "é" * 99)
    ]
    expected.append((None, None))
    numbers_df = spark.createDataFrame(expected, "number string, keyed string")
    assert_rows(
        numbers_df.withColumn("keyed", keyed_pseudonym(F.col("number"), secret)),
        expected,
    )
