"""Streaming job counters, persisted per batch so that restarts neither lose nor double-count them."""

import json
import logging
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallywave.sources.files import Files

log = logging.getLogger(__name__)


class CountLog:
    """Stores counters as one small JSON file per batch in the ``counts`` directory of a job's checkpoint."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark = spark
        self._files = Files(spark)
        self._folder = f"{checkpoint}/counts"

    def record(self, batch_id: int, counts: Mapping[str, int], branch: int = 0) -> None:
        """Persist and log a batch's nonzero counts, unless there are none or the batch is already recorded."""
        path = f"{self._folder}/{branch}-{batch_id}.json"
        nonzero_counts = {name: n for name, n in counts.items() if n}
        if nonzero_counts and not self._files.exists(path):
            self._files.write_marker(
                path,
                json.dumps(
                    {"branch": branch, "batch": batch_id, "counts": nonzero_counts}
                ),
            )
            log.info("%s: %s", path, nonzero_counts)

    def read(self) -> DataFrame:
        """Return one row per ``branch``, ``batch`` and ``name``, with its ``count``."""
        self._files.make_folder(self._folder)
        reader = self._spark.read.schema(
            "branch int, batch bigint, counts map<string, bigint>"
        )
        batches = reader.json(self._folder, pathGlobFilter="*.json")
        return batches.selectExpr("branch", "batch", "explode(counts) AS (name, count)")

    def totals(self) -> Counter:
        """Return each counter summed over all batches."""
        return Counter(dict(self.read().groupBy("name").sum("count").collect()))
