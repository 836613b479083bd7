"""Apply vectorized functions to text in Spark tasks, using size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywave.llm.columns import column, sanitize_utf8, with_aliases
from tallywave.shipping import ship_package

BATCH_BYTES = 2**23
SLICE_BYTES = 2**20
ID_ONLY = ("doc_id",)

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and cap the Arrow batch size, unless the session already sets a limit."""
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with at most ``slice_bytes`` of text, excluding their last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str] = ID_ONLY,
    arguments: Sequence[Column] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` and return one row per document with the ``keep`` and ``schema`` columns.

    ``batch_fn`` receives an Arrow array of texts and one array for each of ``arguments``. It returns the new columns.
    """
    prepare_workers(docs.sparkSession)
    computed_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(computed_schema).types
    passthrough_cols = [
        name for name in keep if name.lower() not in computed_schema.names
    ]
    aliases = [
        "text" if name == "text" else f"carried_{i}"
        for i, name in enumerate(passthrough_cols)
    ]
    inputs = docs.select(
        sanitize_utf8(),
        *(argument.alias(f"argument_{i}") for i, argument in enumerate(arguments)),
        *(
            column(name).alias(alias)
            for name, alias in zip(passthrough_cols, aliases)
            if alias != "text"
        ),
    )
    output_schema = StructType(
        [*inputs.select(*aliases).toDF(*passthrough_cols).schema, *computed_schema]
    )
    arity = 1 + len(arguments)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            computed = zip(batch_fn(*batch.columns[:arity]), arrow_types, strict=True)
            columns = [batch[alias] for alias in aliases] + [
                pa.array(values, dtype) for values, dtype in computed
            ]
            yield pa.record_batch(columns, names=output_schema.names)

    return inputs.mapInArrow(process_batches, output_schema)


def filter_documents(
    docs: DataFrame, score_fn: Callable[..., DataFrame], condition: Column
) -> DataFrame:
    """Filter ``docs`` by evaluating ``condition`` on ``score_fn(docs, keep=...)``, preserving the original columns."""
    aliased, aliases = with_aliases(docs)
    return (
        score_fn(aliased, keep=aliases)
        .where(condition)
        .select(aliases)
        .toDF(*docs.columns)
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose i-th element is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets. This is the inverse of :func:`to_list_array`."""
    lengths = np.asarray(pc.list_value_length(lists), np.int64)
    return np.asarray(pc.list_flatten(lists)), np.append(0, np.cumsum(lengths))
