"""Per-file data quality checks for the CSV lake, on a table of ``file_path``, ``line_no`` and ``line_text``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.functions.clock import local_date
from tallywave.functions.pseudonyms import is_hashed
from tallywave.functions.wire import DECIMAL_PATTERN, FIELD_NAMES, HEADER
from tallywave.operators.records import decode_records
from tallywave.sources.lake import partition_columns_from_path
from tallywave.sources.tables import load_table
from tallywave.sql_fragments import LOCAL_EVENT, PARSED_LAKE_LINES

# Eighteen digits always fit a bigint.
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"


def audit_files(lines: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Count each file's header, empty, valid and bad lines, which add up to its ``line_count``.

    Also counts valid lines with an unhashed number, and those whose event date differs from the partition date.
    """
    is_header = F.col("line_text") == HEADER
    is_empty = F.col("line_text") == ""
    is_valid = F.isnull("reject_reason")
    count_conditions = {
        "header_lines": is_header,
        "empty_lines": is_empty,
        "valid_lines": is_valid,
        "bad_lines": ~(is_header | is_empty | is_valid),
        "unhashed_numbers": is_valid & ~is_hashed(F.col("number")),
    }
    # Pre-aggregate by event date so the path is parsed a few times per file instead of once per line.
    counts_by_date = (
        decode_records(lines, "line_text", tz)
        .groupBy("file_path", local_date("event_ts", tz).alias("event_date"))
        .agg(
            F.count("*").alias("line_count"),
            F.bool_or(is_header & (F.col("line_no") == 1)).alias("has_header"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
    )
    is_date_mismatch = F.col("event_date") != F.make_date(
        *partition_columns_from_path("file_path")
    )
    return counts_by_date.groupBy("file_path").agg(
        F.sum("line_count").alias("line_count"),
        F.bool_or("has_header").alias("has_header"),
        *[F.sum(name).alias(name) for name in count_conditions],
        F.sum(F.when(is_date_mismatch, F.col("valid_lines")).otherwise(0)).alias(
            "other_day_lines"
        ),
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each field of each file, and report the value counts per type."""
    value = F.col("value")
    value_type = (
        F.when(value == "", "empty")
        .when(value.rlike(_INTEGER_PATTERN), "whole")
        .when(value.rlike(DECIMAL_PATTERN), "decimal")
        .otherwise("text")
    )
    count_conditions = {
        f"{name}_values": F.col("kind") == name
        for name in ("empty", "whole", "decimal", "text")
    }
    inferred_type = (
        F.when(F.expr("text_values > 0 OR whole_values + decimal_values = 0"), "string")
        .when(F.col("decimal_values") > 0, "double")
        .otherwise("bigint")
    )
    fields = F.split("line_text", ",")
    return (
        lines.where(
            (F.col("line_text") != HEADER) & (F.size(fields) == len(FIELD_NAMES))
        )
        .select("file_path", F.posexplode(fields).alias("position", "value"))
        .withColumn("kind", value_type)
        .groupBy("file_path", "position")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .select(
            "file_path",
            F.get(F.lit(FIELD_NAMES), "position").alias("field_name"),
            *count_conditions,
            inferred_type.alias("inferred_type"),
        )
    )


def audit_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit lake files for missing or duplicate headers, malformed lines, unhashed numbers and date mismatches."""
    return audit_files(load_table(spark, data_dir, "lake_lines"))


def infer_lake_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each lake file's field types to detect drift from the declared schema."""
    return infer_field_types(load_table(spark, data_dir, "lake_lines"))


AUDIT_LAKE_FILES_SQL = f"""
WITH {PARSED_LAKE_LINES}
SELECT file_path, count(*) AS line_count, bool_or(is_header AND line_no = 1) AS has_header,
       count(*) FILTER (is_header) AS header_lines, count(*) FILTER (line_text = '') AS empty_lines,
       count(*) FILTER (reject_reason IS NULL) AS valid_lines,
       count(reject_reason) FILTER (NOT is_header AND line_text <> '') AS bad_lines,
       count(*) FILTER (reject_reason IS NULL AND NOT regexp_full_match(number, '[0-9a-f]{{32}}'))
           AS unhashed_numbers,
       count(*) FILTER (reject_reason IS NULL AND {LOCAL_EVENT}::DATE <> arrival_date) AS other_day_lines
FROM parsed GROUP BY ALL
"""

INFER_LAKE_FIELD_TYPES_SQL = """
WITH fields AS (
    SELECT file_path, unnest(['number', 'signature', 'usage', 'timestamp']) AS field_name,
           unnest(string_split(line_text, ',')) AS value
    FROM lake_lines
    WHERE len(string_split(line_text, ',')) = 4 AND line_text <> 'number,signature,usage,timestamp'),
kinds AS (
    SELECT *, CASE WHEN value = '' THEN 0 WHEN regexp_full_match(value, '-?[0-9]{1,18}') THEN 1
                   WHEN regexp_full_match(value, '-?[0-9]+([.][0-9]+)?') THEN 2 ELSE 3 END AS kind
    FROM fields)
SELECT file_path, field_name, count(*) FILTER (kind = 0) AS empty_values,
       count(*) FILTER (kind = 1) AS whole_values, count(*) FILTER (kind = 2) AS decimal_values,
       count(*) FILTER (kind = 3) AS text_values,
       ['string', 'bigint', 'double', 'string'][max(kind) + 1] AS inferred_type
FROM kinds GROUP BY ALL
"""
