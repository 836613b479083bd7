"""Helpers for building small test corpora. All generated words, names and credentials are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.llm.tables import CORPUS_SCHEMAS
from tests.support import assert_rows, to_sorted_rows

SYLLABLES = "ba be bo da di du ka ke ko la li lo ma me mu na ni no ra re ru sa si so ta te tu".split()

# Null, blank, non-alphabetic, non-ASCII, NUL-containing, very short and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!... 123",
    "x",
    "ÀÉÎ straße İ 動画 😀 𐐀",
    "nul\0byte",
    "y" * 300_000,
]


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], first_id: int = 0
) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(texts, first_id)), "doc_id long, text string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or internal columns."""
    internal_columns = [
        "label",
        "members",
        "count",
        "row",
        "input_0",
        "carried_0",
        "argument_0",
        "a.b",
    ]
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*names, *internal_columns]
            if name not in df.columns
        }
    )


def collect_by_id(result: DataFrame) -> dict:
    """Collect rows as dictionaries, keyed by the first column."""
    return {row[result.columns[0]]: row for row in result.toArrow().to_pylist()}


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def write_corpus(spark: SparkSession, data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given rows to a data directory; unspecified tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        arrow_table = spark.createDataFrame(tables.get(name, []), schema).toArrow()
        duckdb.from_arrow(arrow_table).write_parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def assert_matches_corpus_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    assert_rows(result, to_sorted_rows(expected))
