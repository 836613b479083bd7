"""Schemas and loader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its Parquet schema, which is expected to include the columns in ``CORPUS_SCHEMAS``."""
    if table_name not in CORPUS_SCHEMAS:
        raise KeyError(f"{table_name} is not a corpus table")
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
