"""The consent upload: CSV with a header, plaintext ``number`` and ``consent``. Later lines take precedence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.sources.exact_csv import WRITE_OPTIONS


def read_consent_file(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read an upload (a file, or a directory of part files ordered by name) with both columns as strings.

    ``line_no`` is a sort key rather than a line number, which avoids an extra pass. ``multi_line`` allows
    line breaks in quoted fields, at the cost of reading each part file in a single task.
    """
    reader = spark.read.schema("number string, consent string")
    df = reader.csv(path, header=True, escape='"', multiLine=multi_line)
    row_in_block = F.monotonically_increasing_id().alias("row")
    sort_key = F.struct(
        "_metadata.file_name", "_metadata.file_block_start", row_in_block
    )
    return df.select(sort_key.alias("line_no"), "number", "consent")


def write_consent_file(consents: DataFrame, path: str) -> None:
    """Write consent rows in the upload format, sorted by ``line_no`` across part files in name order."""
    consents.orderBy("line_no").select("number", "consent").write.options(
        **WRITE_OPTIONS
    ).csv(path)
