"""Replay stored tables as streams, ordered by a timestamp column."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.schema import ARRIVAL_DAY
from tallywave.sizing import rows_per_slice
from tallywave.sources.archive import append_archive, stream_archive
from tallywave.sources.files import Files
from tallywave.sources.partitioned import cluster_with_bounded_tasks
from tallywave.sources.workspace import Workspace

# A DataFrame and the timestamp column to order it by. Rows with a null timestamp come first.
Feed = tuple[DataFrame, Column | str]

# A partitioned write makes every task buffer and sort all its rows. Up to this many slices are instead written in
# one pass each, which needs no sort. With more slices, the rows are first repartitioned into small tasks.
_MAX_PASSES = 8


def _slice_bounds(feeds: Sequence[Feed], at_least: int) -> list[int]:
    """Return the timestamps, in microseconds, that split the feeds into slices of similar, bounded size."""
    timestamps = reduce(
        DataFrame.union,
        [df.select(F.unix_micros(time_col).alias("time")) for df, time_col in feeds],
    )

    def estimate_slices(n_slices: int) -> tuple[int, list[int]]:
        fractions = [index / n_slices for index in range(1, n_slices)]
        quantiles = (
            F.percentile_approx("time", fractions, 10 * n_slices)
            if fractions
            else F.lit(None)
        )
        total_rows, bounds = timestamps.agg(F.count("*"), quantiles).first()
        return math.ceil(total_rows / rows_per_slice(timestamps.sparkSession)), sorted(
            set(bounds or [])
        )

    required_slices, bounds = estimate_slices(at_least)
    return (
        bounds if required_slices <= at_least else estimate_slices(required_slices)[1]
    )


def _slice_number_sql(bounds: Sequence[int], offset: int = 0) -> str:
    """Build SQL that maps ``_time`` to its slice by binary search, since a long history has thousands of bounds."""
    if not bounds:
        return str(offset)
    mid = len(bounds) // 2
    right = _slice_number_sql(bounds[mid + 1 :], offset + mid + 1)
    left = _slice_number_sql(bounds[:mid], offset)
    return f"if(_time > {bounds[mid]}, {right}, {left})"


class Replay:
    """Replay stored feeds as streams, one slice at a time, using the same time boundaries for every feed.

    ``at_least`` is the minimum slice count to aim for; more are used if needed to limit their size. Each iteration
    releases the next slice to ``streams``. The staged copy of the feeds is deleted when iteration completes.
    """

    def __init__(self, workspace: Workspace, *feeds: Feed, at_least: int = 2):
        self._work = workspace
        self._files = Files(workspace.spark)
        bounds = _slice_bounds(feeds, at_least)
        self._slices = [
            self._stage(feed, bounds, workspace.path(f"replay/{i}/waiting"))
            for i, feed in enumerate(feeds)
        ]
        self._inboxes = [
            workspace.path(f"replay/{i}/delivered") for i in range(len(feeds))
        ]
        self.streams = [
            self._follow(input_dir, df)
            for (df, _), input_dir in zip(feeds, self._inboxes)
        ]

    @property
    def stream(self) -> DataFrame:
        """The stream of a single-feed replay."""
        (stream,) = self.streams
        return stream

    def __iter__(self) -> Iterator[int]:
        for index, slice_dirs in enumerate(zip(*self._slices)):
            for slice_dir, input_dir in zip(slice_dirs, self._inboxes):
                if self._files.exists(slice_dir):
                    self._files.rename(slice_dir, f"{input_dir}/{index}")
            yield index
        self._work.remove(self._work.path("replay"))

    def _stage(self, feed: Feed, bounds: Sequence[int], staging_dir: str) -> list[str]:
        """Write a feed to ``staging_dir`` and return the directory of each slice."""
        df, time_col = feed
        sliced = df.withColumn("_time", F.unix_micros(time_col)).withColumn(
            "slice", F.expr(_slice_number_sql(bounds))
        )
        self._write(sliced.drop("_time"), len(bounds) + 1, staging_dir)
        return [f"{staging_dir}/slice={index}" for index in range(len(bounds) + 1)]

    def _write(self, sliced: DataFrame, n_slices: int, staging_dir: str) -> None:
        if n_slices > _MAX_PASSES:
            cluster_with_bounded_tasks(sliced, ["slice"]).write.partitionBy(
                "slice"
            ).parquet(staging_dir)
            return
        for (index,) in sliced.select("slice").distinct().collect():
            sliced.where(F.col("slice") == index).drop("slice").write.parquet(
                f"{staging_dir}/slice={index}"
            )

    def _follow(self, input_dir: str, df: DataFrame) -> DataFrame:
        self._files.make_folder(input_dir)
        return (
            self._work.spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(input_dir)
        )


class LakeReplay(Replay):
    """Replay records in the archive lake layout: CSV files with headers, partitioned by date."""

    def _write(self, sliced: DataFrame, n_slices: int, staging_dir: str) -> None:
        append_archive(
            cluster_with_bounded_tasks(sliced, ["slice", *ARRIVAL_DAY]),
            staging_dir,
            apart_by=["slice"],
        )

    def _follow(self, input_dir: str, df: DataFrame) -> DataFrame:
        return stream_archive(self._work.spark, input_dir, files_per_batch=None)
