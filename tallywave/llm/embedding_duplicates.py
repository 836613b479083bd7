"""Group near-duplicate embeddings: product quantisation (PQ) finds candidate pairs, and exact cosine verifies them.

Identical vectors are indexed once. Each distinct vector is assigned to one inverted list (as a *resident*) and probes
nearby lists (as a *visitor*). It never probes a list with a lower id than its own, so no pair is compared twice.
Adjacent lists form a shard, and a shard with many residents or visitors is split into tiles of bounded size.

A vector probes many lists, so it is shuffled as PQ codes and compared with the residents by table lookups. Only
vectors in a candidate pair are then shuffled in full for reranking. A tile returns a count and one link per vector,
never its pairs. Pairs within a dense cluster are counted without being compared (see :mod:`tallywave.llm.crowds`).

A pair is a candidate if its table-lookup distance is within the radius plus the visitor's quantisation error. By the
triangle inequality, quantisation then causes no false negatives: recall depends only on the probes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallywave.llm.arrays import SparseRows, row_sums, run_offsets
from tallywave.llm.batches import flatten_list_array, to_list_array
from tallywave.llm.crowds import NO_DENSE_CLUSTER, Crowds
from tallywave.llm.quantiser import Quantiser, index_width
from tallywave.llm.tables import load_corpus_table
from tallywave.plans.components import connected_components, merge_labels
from tallywave.plans.joins import join_skewed_groups
from tallywave.shipping import ship_package
from tallywave.sources.workspace import materialize

_LISTS_PER_SHARD = 32
# Compression ratio of PQ codes relative to single-precision vectors; a tile fits this many times more codes.
_COMPRESSION = 16
_VECTORS_AT_ONCE = 512
# Tolerance for rounding error in single-precision table lookups.
_LOOKUP_SLACK = 1e-4
_USABLE = """coalesce(
    forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x <> 0), false)"""


@dataclass(frozen=True)
class IndexSettings:
    """Sizing parameters for the index.

    The index is fitted on at most ``sample_size`` distinct vectors, with about ``list_size`` vectors per list. It uses
    enough probes to reach the target ``recall`` for pairs exactly at the threshold; recall is higher for closer pairs.
    A task holds about ``block_size`` residents.
    """

    sample_size: int = 20_000
    list_size: int = 128
    recall: float = 0.99
    block_size: int = 4096

    def __post_init__(self):
        if not 0 < self.recall <= 1:
            raise ValueError("recall must be above 0 and at most 1")


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) input row.

    ``n_links`` counts the other rows found with a cosine similarity of at least ``min_cosine``, in double precision.
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks that row. Rows that share an id
    are separate rows of one component. A row has no links if its id is null, or its vector is null, empty, zero, or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Other columns are ignored,
    and an empty input returns no rows.
    """
    ship_package(vectors.sparkSession)
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"vec_id IS NOT NULL AND {_USABLE} AS usable",
    )
    valid = df.where("usable").withColumn(
        "digest", F.expr("array(xxhash64(embedding), xxhash64(1, embedding))")
    )
    deduplicated = valid.groupBy("digest").agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    unique_vectors = materialize(
        deduplicated.withColumn("key", F.monotonically_increasing_id())
    )
    result = df.where("NOT usable").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    if total := unique_vectors.count():
        components = _resolve_components(
            unique_vectors,
            _find_links(
                unique_vectors,
                _fit_index(unique_vectors, total, min_cosine, settings),
                settings,
            ),
        )
        labelled = join_skewed_groups(
            materialize(valid.select("vec_id", "digest")), components, ["digest"]
        )
        result = result.union(labelled.select(result.columns))
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


@dataclass(frozen=True)
class _Index:
    """The fitted index and search parameters, broadcast to every task."""

    quantiser: Quantiser
    probes: int
    crowds: Crowds
    min_cosine: float


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors of equal dimension as float64, scaling each by a power of two so that squaring cannot overflow."""
    values = (
        flatten_list_array(embeddings)[0]
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_to_width(unit_vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate unit vectors to the quantiser's width. Neither increases any pairwise distance."""
    points = np.zeros((len(unit_vectors), width), np.float32)
    points[:, : unit_vectors.shape[1]] = unit_vectors[:, :width]
    return points


def _fit_index(
    unique_vectors: DataFrame, total: int, min_cosine: float, settings: IndexSettings
) -> _Index:
    (dimensions,) = unique_vectors.agg(
        F.mode(F.size("embedding"), deterministic=True)
    ).first()
    sampled_rows = (
        unique_vectors.where(F.size("embedding") == dimensions)
        .orderBy("digest")
        .limit(settings.sample_size)
    )
    unit_vectors = _to_unit_vectors(sampled_rows.toArrow()["embedding"])
    sample = _project_to_width(unit_vectors, index_width(dimensions))
    quantiser = Quantiser.fit(sample, total / settings.list_size)
    n_probes = quantiser.sufficient_probes(sample, min_cosine, settings.recall)
    return _Index(
        quantiser,
        n_probes,
        Crowds.find(unit_vectors, quantiser.nearest_list(sample), min_cosine),
        min_cosine,
    )


def _find_links(
    unique_vectors: DataFrame, index: _Index, settings: IndexSettings
) -> DataFrame:
    """Return rows with a vector's ``key`` and ``node``, a partial ``links`` count, and a connected node ``reached``."""
    index_bc = unique_vectors.sparkSession.sparkContext.broadcast(index)
    block_size = settings.block_size
    indexed = materialize(_encode_vectors(unique_vectors, index_bc))
    candidates = _select_candidates(
        _tiles(_assign_to_shards(indexed), block_size, _COMPRESSION * block_size),
        index_bc,
    )
    candidate_vectors = materialize(candidates.join(indexed.drop("lists"), "key"))

    clustered = indexed.where(F.col("crowd") != NO_DENSE_CLUSTER)
    # Safe to broadcast: there are fewer dense clusters than sampled vectors.
    clusters = F.broadcast(
        clustered.groupBy("crowd").agg(
            F.sum("copies").alias("size"), F.min("node").alias("reached")
        )
    )
    cluster_links = clustered.join(clusters, "crowd").selectExpr(
        "key", "node", "size - copies AS links", "reached"
    )
    return materialize(
        _rerank(_tiles(candidate_vectors, block_size, block_size), index_bc).union(
            cluster_links
        )
    )


def _encode_vectors(unique_vectors: DataFrame, index_bc: Broadcast) -> DataFrame:
    """Add the index columns to each vector.

    These are its inverted list (``home``), PQ ``codes``, quantisation ``error``, dense cluster (``crowd``), and the
    ``lists`` it probes.
    """

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        index = index_bc.value
        unit_vectors = _to_unit_vectors(batch["embedding"])
        points = _project_to_width(unit_vectors, index.quantiser.width)
        lists = index.quantiser.nearest_lists(points, index.probes)
        codes, errors = index.quantiser.encode(points, lists[:, 0])
        new_columns = [
            lists[:, 0],
            list(map(bytes, codes)),
            errors,
            index.crowds.of(unit_vectors),
            _group_probes_by_shard(lists),
        ]
        names = [*batch.column_names, "home", "codes", "error", "crowd", "lists"]
        return pa.record_batch([*batch.columns, *new_columns], names)

    def encode_by_dimension(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions in np.unique(batch["dimensions"]):
                group = pa.table(batch).filter(pc.field("dimensions") == dimensions)
                yield from map(encode, group.to_batches(_VECTORS_AT_ONCE))

    df = unique_vectors.selectExpr(
        "key", "node", "copies", "embedding", "size(embedding) AS dimensions"
    )
    new_fields = "home long, codes binary, error float, crowd long, lists array<struct<shard: long, visits: long>>"
    return df.mapInArrow(encode_by_dimension, f"{df.schema.toDDL()}, {new_fields}")


def _group_probes_by_shard(lists: np.ndarray) -> pa.Array:
    """Encode each row's probed lists as a ``visits`` bitmask per ``shard``, skipping ids below that of its first list."""
    rows, columns = np.nonzero(lists >= lists[:, :1])
    probed = SparseRows.counting(rows, lists[rows, columns], len(lists))
    shards, bits = np.divmod(probed.columns, _LISTS_PER_SHARD)
    runs = run_offsets(rows << 32 | shards)
    entries = pa.StructArray.from_arrays(
        [shards[runs[:-1]], row_sums(1 << bits, runs, np.int64)], ["shard", "visits"]
    )
    return to_list_array(entries, np.searchsorted(runs, probed.bounds))


def _assign_to_shards(indexed: DataFrame) -> DataFrame:
    """Emit each vector in full for its own shard (``visits`` = 0), and as PQ codes for each shard it probes."""
    common_cols = ["key", "dimensions", "home", "crowd"]
    residents = indexed.selectExpr(
        *common_cols,
        "embedding",
        f"home div {_LISTS_PER_SHARD} AS shard",
        "0L AS visits",
    )
    visitors = indexed.selectExpr(*common_cols, "codes", "error", "inline(lists)")
    return residents.unionByName(visitors, allowMissingColumns=True)


def _tiles(seats: DataFrame, max_residents: int, max_visitors: int) -> GroupedData:
    """Group shard assignments (``seats``) so that each resident-visitor pair of a shard falls in exactly one tile.

    Pairs within the shard's largest dense cluster are skipped: each side has its ``loose`` blocks followed by that
    cluster's blocks, which are paired only with the other side's ``loose`` blocks.
    """

    def build_block_counts_expr(side: str, block_size: int) -> str:
        n_loose = f"ceil(({side} - main.{side}) / {block_size})"
        n_dense = f"ceil(main.{side} / {block_size})"
        return f"named_struct('loose', {n_loose}, 'crowded', {n_dense}) AS {side}"

    # There is no benefit in separating a dense cluster that fits in one block.
    shard_keys = ["dimensions", "shard"]
    is_large_cluster = (
        f"int(crowd <> {NO_DENSE_CLUSTER} AND residents > {max_residents})"
    )
    layouts = (
        seats.groupBy(*shard_keys, "crowd")
        .agg(
            F.expr("count_if(visits = 0) AS residents"),
            F.expr("count_if(visits > 0) AS visitors"),
        )
        .groupBy(shard_keys)
        .agg(
            *(F.sum(side).alias(side) for side in ("residents", "visitors")),
            F.expr(
                f"max(struct(residents * {is_large_cluster} AS residents, visitors * {is_large_cluster} AS visitors, crowd)) AS main"
            ),
        )
        .selectExpr(
            *shard_keys,
            "residents + visitors AS members",
            "if(main.residents > 0, main.crowd, NULL) AS main_crowd",
            build_block_counts_expr("residents", max_residents),
            build_block_counts_expr("visitors", max_visitors),
        )
    )
    side_exprs = [
        "if(visits = 0, residents, visitors) AS own",
        "if(visits = 0, visitors, residents) AS other",
    ]
    with_layout = join_skewed_groups(
        seats, materialize(layouts), shard_keys
    ).selectExpr("*", *side_exprs)
    with_block = with_layout.selectExpr(
        *seats.columns,
        "if(crowd = main_crowd, own.loose + pmod(hash(key), own.crowded), pmod(hash(key), own.loose)) AS block",
        "other.loose + if(crowd = main_crowd, 0, other.crowded) AS partners",
    )
    replicated = with_block.withColumn(
        "partner",
        F.explode(F.expr("if(partners > 0, sequence(0, partners - 1), NULL)")),
    )
    block_exprs = [
        "if(visits = 0, block, partner) AS resident_block",
        "if(visits = 0, partner, block) AS visitor_block",
    ]
    return replicated.selectExpr(*seats.columns, *block_exprs).groupBy(
        *shard_keys, "resident_block", "visitor_block"
    )


def _iter_candidate_pairs(
    tile: pa.Table, index: _Index
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of candidates as visitor row indices, resident row indices, and a boolean mask of their pairs."""
    tile = tile.combine_chunks()
    quantiser = index.quantiser
    keys, list_ids, cluster_ids, probe_masks, errors = map(
        np.asarray, tile.select(["key", "home", "crowd", "visits", "error"])
    )
    all_residents = np.flatnonzero(probe_masks == 0)
    all_visitors = np.flatnonzero(probe_masks)
    packed = b"".join(tile["codes"].take(all_visitors).to_pylist())
    codes = np.frombuffer(packed, np.uint8).reshape(-1, len(quantiser.codebooks))
    squared_radii = (math.sqrt(2 - 2 * index.min_cosine) + errors) ** 2 + _LOOKUP_SLACK

    for list_id in np.unique(list_ids[all_residents]):
        residents = all_residents[list_ids[all_residents] == list_id]
        queries = _project_to_width(
            _to_unit_vectors(tile["embedding"].take(residents)), quantiser.width
        )
        probe_indices = np.flatnonzero(
            probe_masks[all_visitors] >> list_id % _LISTS_PER_SHARD & 1
        )
        for start in range(0, len(probe_indices), _VECTORS_AT_ONCE):
            batch = probe_indices[start : start + _VECTORS_AT_ONCE]
            visitors = all_visitors[batch]
            is_candidate = (
                quantiser.squared_distances(list_ids[visitors], codes[batch], queries)
                <= squared_radii[visitors, None]
            )
            is_candidate &= (list_ids[visitors, None] != list_id) | (
                keys[visitors, None] < keys[residents]
            )
            is_candidate &= (cluster_ids[visitors, None] != cluster_ids[residents]) | (
                cluster_ids[residents] == NO_DENSE_CLUSTER
            )
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            yield visitors[rows], residents[columns], is_candidate[rows][:, columns]


def _select_candidates(tiles: GroupedData, index_bc: Broadcast) -> DataFrame:
    """Return the shard assignments whose vector is part of a candidate pair in that shard."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for visitors, residents, _ in _iter_candidate_pairs(tile, index_bc.value):
            is_candidate[visitors] = is_candidate[residents] = True
        return tile.select(["key", "shard", "visits"]).filter(is_candidate)

    return tiles.applyInArrow(
        filter_tile, "key long, shard long, visits long"
    ).distinct()


def _rerank(tiles: GroupedData, index_bc: Broadcast) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    Returns one row per tile and linked vector, with its link count in that tile and a node of its component.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = np.asarray(tile["node"])
        copies = np.asarray(tile["copies"])
        vectors = _to_scaled_matrix(tile["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        link_counts = np.zeros(len(tile), np.int64)
        distinct_nodes, node_indices = np.unique(nodes, return_inverse=True)
        labels = np.arange(len(distinct_nodes))
        for visitors, residents, is_candidate in _iter_candidate_pairs(
            tile, index_bc.value
        ):
            cosines = (
                vectors[visitors]
                @ vectors[residents].T
                / np.outer(norms[visitors], norms[residents])
            )
            is_linked = is_candidate & (cosines >= index_bc.value.min_cosine)
            link_counts[visitors] += is_linked @ copies[residents]
            link_counts[residents] += copies[visitors] @ is_linked
            rows, columns = np.nonzero(is_linked)
            labels = merge_labels(
                labels, node_indices[visitors][rows], node_indices[residents][columns]
            )
        result = {
            "key": tile["key"],
            "node": nodes,
            "links": link_counts,
            "reached": distinct_nodes[labels[node_indices]],
        }
        return pa.table(result).filter(link_counts > 0)

    return tiles.applyInArrow(
        verify_tile, "key long, node long, links long, reached long"
    )


def _resolve_components(unique_vectors: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the row count, link count and component id for each distinct vector, keyed by ``digest``."""
    link_counts = edges.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(edges.select("node", "reached"))
    joined = (
        unique_vectors.drop("embedding")
        .join(link_counts, "key", "left")
        .join(components, "node", "left")
    )
    return materialize(
        joined.selectExpr(
            "digest",
            "copies AS members",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component_id",
        )
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(
        load_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )
