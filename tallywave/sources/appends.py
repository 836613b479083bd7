"""Exactly-once appends to a date-partitioned CSV lake that has no streaming sink log."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from tallywave.sources.files import Files


def append_once(
    spark: SparkSession, lake: str, key: str, write: Callable[[str], None]
) -> None:
    """Append the date partitions produced by ``write`` to ``lake``, using ``key`` as an idempotency key.

    ``write`` receives a staging directory hidden from readers. Its files are then moved into the lake with ``key``
    as a file name prefix. Retrying after an interruption moves the remaining files.
    """
    fs = Files(spark)
    staging_dir = f"{lake}/_appends/{key}"
    if fs.exists(f"{lake}/_spark_metadata"):
        raise ValueError(
            f"a stream writes {lake}, so readers would not see files that its log does not name"
        )
    attempt_id = fs.read_marker(f"{staging_dir}/_staged")
    if attempt_id is None:
        attempt_id = uuid.uuid4().hex
        write(f"{staging_dir}/{attempt_id}")
        fs.write_marker(f"{staging_dir}/_staged", attempt_id)
    for staged_path in fs.matches(
        f"{staging_dir}/{attempt_id}/year=*/month=*/day=*/part-*"
    ):
        *partition_dirs, file_name = staged_path.split("/")[-4:]
        fs.make_folder("/".join([lake, *partition_dirs]))
        fs.rename(staged_path, "/".join([lake, *partition_dirs, f"{key}-{file_name}"]))
