"""The record lake: typed records in Parquet, partitioned by arrival day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.schema import ARRIVAL_DAY, RECORD_SCHEMA
from tallywave.sources.files import Files
from tallywave.sources.merge_tables import MergeTable
from tallywave.sources.partitioned import cluster_if_scattered
from tallywave.sources.workspace import Workspace


def record_lake(spark: SparkSession, root: str) -> MergeTable:
    """Return the record lake table at ``root``."""
    return MergeTable(spark, root, RECORD_SCHEMA, ARRIVAL_DAY)


def open_record_lake(spark: SparkSession, root: str) -> MergeTable:
    """Open an existing record lake and infer its schema. Raise ``ValueError`` if the file layout is invalid."""
    if not Files(spark).exists(root):
        raise FileNotFoundError(root)
    partition_pattern = "/".join(f"{name}=[0-9]+" for name in ARRIVAL_DAY)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path")
    )
    relative_path = F.substr("path", F.lit(len(Files(spark).qualified(root)) + 1))
    if invalid := files.where(
        ~relative_path.rlike(f"^/{partition_pattern}/[^/]+[.]parquet$")
    ).first():
        raise ValueError(
            f"{root} is not a record lake, which has only Parquet files by arrival day: {invalid.path}"
        )
    if files.isEmpty():
        return record_lake(spark, root)
    return MergeTable(spark, root, spark.read.parquet(root).schema.toDDL(), ARRIVAL_DAY)


def write_record_lake(records: DataFrame, root: str) -> MergeTable:
    """Write ``records`` to a new record lake at ``root``."""
    lake = record_lake(records.sparkSession, root)
    lake.create(cluster_if_scattered(records, ARRIVAL_DAY))
    return lake


def working_copy(workspace: Workspace, records: DataFrame) -> MergeTable:
    """Copy ``records`` to a lake in the workspace, so deletion jobs can run without modifying the source."""
    return write_record_lake(records, workspace.path("lake"))
