"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity on full shingle sets.

No step enumerates all pairs in a bucket or holds a whole bucket in memory:

1. Documents with identical shingle sets are deduplicated to one representative.
2. The smallest id in an LSH bucket is its *pivot*. Buckets with the same pivot form a *neighbourhood*, so a text
   is shuffled once per pivot rather than once per band. Every candidate pair is in at least one neighbourhood.
3. Each neighbourhood is partitioned into bounded blocks, with the pivot replicated to each. A task compares the sets
   in one block and returns a row per linked document. This resolves a group of very similar documents of any size.
4. Documents not connected to their pivot are compared with the other blocks, one block pair at a time, unless they
   have too many unique shingles to match anything. This prunes pages that only share boilerplate.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.llm.arrays import counts_to_offsets, concat_ranges, run_offsets
from tallywave.llm.batches import (
    to_list_array,
    map_texts,
    matrix_to_list_array,
    slice_text_batches,
)
from tallywave.llm.columns import sanitize_utf8
from tallywave.llm.minhash import band_keys, shingle_sets
from tallywave.llm.tables import load_corpus_table
from tallywave.plans.components import connected_components, merge_labels
from tallywave.plans.joins import broadcast_if_small, join_skewed_groups
from tallywave.sources.workspace import Workspace, materialize

_BAND_SIZE = 5
_BUCKET_SAMPLE_FRACTION = 1 / 25
_LARGE_BUCKETS = 100_000
# Fixed weight added to each document's shingle count, to bound the size of a block's overlap matrix.
_DOCUMENT_WEIGHT = 4000
# First-pass blocks only add the pivot, so smaller blocks cost nothing extra and balance better across tasks.
_FIRST_PASS_FRACTION = 1 / 2
# Shingles with a higher document frequency in a block are counted by matrix multiplication instead of pairwise.
_FEW_HOLDERS = 8
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilaritySettings:
    """Match criteria: at least ``min_percent`` Jaccard similarity between shingles of ``shingle_words`` words.

    ``miss_rate`` is the LSH false negative rate for a pair exactly at the threshold. It is far lower for closer pairs.
    """

    min_percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-7

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.min_percent / 100) ** _BAND_SIZE
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_weight: int = 500_000,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document. Texts are split
    on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with too few words forms one shingle.
    A text that is null or has no words has no shingles and never matches. Rows with the same id count as one node;
    a null id never matches and is kept. ``block_weight`` is the approximate shingle limit per block and does not
    affect which candidates are linked. Other columns are ignored, and empty input returns no rows.
    """
    sketches = materialize(_compute_sketches(docs, similarity))
    linkable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = materialize(
        linkable.groupBy("digest").agg(
            F.count("*").alias("members"),
            F.min("doc_id").alias("original"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("buckets").alias("buckets"),
        )
    )
    dup_sets = distinct_sets.where("members > 1").select(
        "digest", "members", "original"
    )
    dup_links = join_skewed_groups(
        linkable.select("doc_id", "digest"), dup_sets, ["digest"]
    ).select("doc_id", "original")

    members = _find_candidate_neighbours(distinct_sets)
    candidates = broadcast_if_small(materialize(members.select("doc_id").distinct()))
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8()).join(
        candidates, "doc_id", "left_semi"
    )
    texts = Workspace(docs.sparkSession, "near-duplicates").store("texts", texts)
    verifier = _CandidateVerifier(texts, similarity, block_weight)
    links = verifier.links_within_blocks(members)
    links = links.union(verifier.links_across_blocks(members, links))

    components = connected_components(links.union(dup_links)).toDF(
        "doc_id", "component_id"
    )
    grouped = sketches.select("doc_id", "n_shingles").join(components, "doc_id", "left")
    grouped = grouped.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return grouped.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. Repeated ids are deduplicated."""
    groups = near_duplicate_groups(docs, similarity).where("doc_id IS NOT NULL")
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicates = materialize(id_counts.where("NOT kept OR count > 1"))
    result = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.where("kept").select("doc_id")
    if repeated_ids.count():
        deduplicated = docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        result = result.union(deduplicated)
    return result.to(docs.schema)


def _compute_sketches(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> tuple:
        sets = shingle_sets(texts, similarity.shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return (
            list(map(len, sets)),
            digests,
            matrix_to_list_array(band_keys(sets, similarity.bands, _BAND_SIZE)),
        )

    typed = docs.select(F.col("doc_id").cast("long"), "text")
    return map_texts(
        typed, sketch_batch, "n_shingles long, digest binary, buckets array<long>"
    )


def _find_candidate_neighbours(sets: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every ``doc_id`` in its buckets, including itself.

    The exploded band rows are the largest table here, so they are shuffled only once, for a window. Buckets too large
    for that use an aggregation and a broadcast join instead. Sampling detects them and does not affect the result.
    """

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "original AS doc_id", "n_shingles", "explode(buckets) AS bucket"
        )

    sampled = (
        explode_buckets(sets.sample(_BUCKET_SAMPLE_FRACTION, seed=0))
        .groupBy("bucket")
        .count()
        .where("count > 1")
    )
    large_buckets = F.broadcast(
        materialize(sampled.orderBy(F.desc("count"), "bucket").limit(_LARGE_BUCKETS))
    )
    in_large = materialize(
        explode_buckets(sets).join(large_buckets, "bucket", "left_semi")
    )
    pivots = F.broadcast(in_large.groupBy("bucket").agg(F.min("doc_id").alias("pivot")))

    window = Window.partitionBy("bucket")
    in_small = (
        explode_buckets(sets)
        .join(large_buckets, "bucket", "left_anti")
        .withColumns(
            {
                "pivot": F.min("doc_id").over(window),
                "members": F.count("*").over(window),
            }
        )
        .where("members > 1")
    )
    columns = ["pivot", "doc_id", "n_shingles"]
    return materialize(
        in_large.join(pivots, "bucket")
        .select(columns)
        .union(in_small.select(columns))
        .distinct()
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidates on their full shingle sets. A link connects a ``doc_id`` to a smaller id, ``reached``."""

    texts: DataFrame
    similarity: SimilaritySettings
    block_weight: int

    def links_within_blocks(self, members: DataFrame) -> DataFrame:
        with_counts = self._with_block_counts(
            members, blocks=F.lit(1 / _FIRST_PASS_FRACTION)
        )
        block_ids = "if(doc_id = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
        return materialize(
            self._compare(with_counts.withColumn("tile", F.explode(F.expr(block_ids))))
        )

    def links_across_blocks(self, members: DataFrame, links: DataFrame) -> DataFrame:
        multi_block = self._with_block_counts(
            members, "blocks > 1", blocks=F.lit(1 / _FIRST_PASS_FRACTION)
        )
        pivot_links = links.distinct().selectExpr(
            "doc_id", "reached AS pivot", "true AS reached"
        )
        flagged = multi_block.join(pivot_links, ["doc_id", "pivot"], "left")
        flagged = materialize(
            flagged.selectExpr(
                *members.columns, "reached IS NULL AND doc_id <> pivot AS open"
            )
        )
        if flagged.where("open").count() == 0:
            return links.limit(0)

        pending = self._with_block_counts(
            flagged, "open_blocks > 0", open_blocks=F.col("open")
        ).select(flagged.columns)
        candidates = materialize(self._without_loners(materialize(pending)))
        with_counts = self._with_block_counts(
            candidates,
            "open_blocks > 0",
            open_blocks=F.col("open"),
            settled_blocks=~F.col("open"),
        )
        # Unresolved (open) blocks are numbered first and paired with every block. Pairs of resolved blocks are skipped.
        block_id = "if(open, pmod(xxhash64(doc_id), open_blocks), open_blocks + pmod(xxhash64(doc_id), settled_blocks))"
        paired_ids = "sequence(0, open_blocks + if(open, settled_blocks, 0) - 1)"
        pairs = with_counts.selectExpr(
            "pivot",
            "doc_id",
            f"{block_id} AS block",
            f"explode({paired_ids}) AS partner",
        )
        return materialize(
            self._compare(
                pairs.withColumn("tile", F.sort_array(F.array("block", "partner")))
            )
        )

    def _with_block_counts(
        self, members: DataFrame, having: str = "true", **factors: Column
    ) -> DataFrame:
        """Add a block count column for each named factor, keeping only neighbourhoods that satisfy ``having``.

        A factor multiplies each document's weight. Block counts are capped at the number of non-pivot members.
        """
        weight = (F.col("n_shingles") + _DOCUMENT_WEIGHT) / self.block_weight
        cap = F.greatest(F.count("*") - 1, F.lit(1))
        counts = [
            F.least(F.ceil(F.sum(col.cast("int") * weight)), cap).alias(name)
            for name, col in factors.items()
        ]
        sizes = (
            members.groupBy("pivot")
            .agg(F.count("*").alias("members"), *counts)
            .where(having)
        )
        return join_skewed_groups(members, materialize(sizes), ["pivot"])

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune documents that share too few shingles with all others combined to meet the similarity threshold."""
        width = self.similarity.shingle_words

        def shingle_batch(texts: pa.Array) -> tuple:
            sets = shingle_sets(texts, width)
            return (
                to_list_array(
                    np.concatenate(sets).view(np.int64),
                    counts_to_offsets(list(map(len, sets))),
                ),
            )

        sets = map_texts(
            self.texts.join(members, "doc_id", "left_semi"),
            shingle_batch,
            "shingles array<long>",
        )
        by_shingle = sets.selectExpr("doc_id", "explode(shingles) AS shingle").groupBy(
            "shingle"
        )
        unique = by_shingle.agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
        ).where("doc_id = last")
        with_counts = members.join(unique.groupBy("doc_id").count(), "doc_id", "left")
        num_shared = F.col("n_shingles") - F.coalesce("count", F.lit(0))
        return with_counts.where(
            100 * num_shared >= self.similarity.min_percent * F.col("n_shingles")
        ).drop("count")

    def _compare(self, tile_assignments: DataFrame) -> DataFrame:
        similarity = self.similarity

        def find_links(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            batches = slice_text_batches(tile.to_batches())
            sets = [
                hashes
                for batch in batches
                for hashes in shingle_sets(batch["text"], similarity.shingle_words)
            ]
            ids = np.asarray(tile["doc_id"])
            root_ids = ids[
                merge_labels(
                    np.arange(len(ids)),
                    *find_similar_pairs(sets, similarity.min_percent),
                )
            ]
            return pa.table(
                {"doc_id": ids[root_ids < ids], "reached": root_ids[root_ids < ids]}
            )

        with_texts = tile_assignments.select("pivot", "tile", "doc_id").join(
            self.texts, "doc_id"
        )
        return with_texts.groupBy("pivot", "tile").applyInArrow(
            find_links, "doc_id long, reached long"
        )


def find_similar_pairs(
    sets: list[np.ndarray], min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs of sets whose exact Jaccard similarity is at least ``min_percent``."""
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.arange(len(sets)).repeat(sizes)[order]
    offsets = run_offsets(shingles[order])
    starts, counts = offsets[:-1], np.diff(offsets)
    overlaps = np.zeros((len(sets), len(sets)), np.int32)

    rare = np.flatnonzero((counts > 1) & (counts <= _FEW_HOLDERS))
    for lag in range(1, counts[rare].max(initial=0)):
        indices = concat_ranges(starts[rare], np.maximum(counts[rare] - lag, 0))
        np.add.at(
            overlaps.ravel(),
            set_ids[indices] * len(sets) + set_ids[indices + lag],
            np.int32(1),
        )

    frequent = np.flatnonzero(counts > _FEW_HOLDERS)
    for batch_start in range(0, len(frequent), _COLUMN_BATCH_SIZE):
        batch = frequent[batch_start : batch_start + _COLUMN_BATCH_SIZE]
        incidence = np.zeros((len(sets), len(batch)), np.float32)
        incidence[
            set_ids[concat_ranges(starts[batch], counts[batch])],
            np.arange(len(batch)).repeat(counts[batch]),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)

    left, right = np.nonzero(
        np.triu(overlaps >= np.maximum(min_percent * sizes // 100, 1), 1)
    )
    num_shared = overlaps[left, right].astype(np.int64)
    is_similar = 100 * num_shared >= min_percent * (
        sizes[left] + sizes[right] - num_shared
    )
    return left[is_similar], right[is_similar]


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose five-word shingle sets have a Jaccard similarity of at least 85%."""
    return near_duplicate_groups(
        load_corpus_table(spark, data_dir, "documents"),
        SimilaritySettings(min_percent=85),
    )


DOCUMENT_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
