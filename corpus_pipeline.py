"""Turn raw documents into a shuffled training mix: filter, deduplicate, decontaminate, redact and resample.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result is checkpointed
to shared storage, so losing an executor only reruns a few tasks of one stage.

Every stage processes untruncated text, passes through extra columns regardless of name, and returns an empty result
for empty input. Duplicate rows are treated identically; only the near-duplicate stage deduplicates them.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///training-mix
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallywave.llm.decontamination import drop_contaminated
from tallywave.llm.mixing import mix_sources, source_rates
from tallywave.llm.near_duplicates import drop_near_duplicates
from tallywave.llm.quality import drop_low_quality_documents, fit_on_labelled_documents
from tallywave.llm.secret_scan import VOCABULARY, SecretScanner, redact_secrets
from tallywave.llm.tables import load_corpus_table
from tallywave.llm.tokenizer import Tokenizer
from tallywave.session import build_session
from tallywave.sources.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Without labels, only those with null text or no words are dropped."""
    return drop_low_quality_documents(docs, fit_on_labelled_documents(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each cluster sharing 80% of its five-word shingles. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a full benchmark item or a word 10-gram from one. Rows with null text are kept."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(
        docs, SecretScanner(Tokenizer.load(VOCABULARY)), length_column="n_chars"
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle one epoch, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs, source_rates(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. ``shuffle_key`` defines the training order."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.store(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the training mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
