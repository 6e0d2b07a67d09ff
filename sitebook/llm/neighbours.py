"""Approximate maximum inner product search (MIPS) over balanced posting lists.

The design follows Chen et al., "SPANN", 2021. Centroids are fitted on a bounded sample and kept
in an in-memory graph. Each vector is assigned to its nearest centroid's posting list, and vectors
near a boundary are replicated to additional lists. A query probes the lists whose centroids are
within a distance ratio of its nearest few. The ratio is tuned against brute force on the sample.

An extra coordinate maps all vectors onto a sphere, reducing MIPS to nearest-neighbour search.
Neighbouring lists are grouped into a shard (the ``shelf`` column), and each vector or query is
routed to a given shard only once. A shard and its queries are cogrouped in blocks of bounded size,
so duplicate vectors are spread across tasks.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    explode,
    flatten,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from sitebook.llm.blocks import index_within_run, run_starts
from sitebook.llm.centroid_graph import (
    CentroidGraph,
    Visits,
    balanced_centroids,
    iter_chunks,
    unit,
)
from sitebook.storage import materialize

SAMPLE_SIZE = 100_000
TARGET_RECALL = 0.96

# Approximate number of values (rows x dimension) on each side of a block: vectors and queries.
BLOCK_VALUES = 2**20

_SAMPLES_PER_LIST = 48
_TUNING_QUERIES = 256

# Maximum posting lists per vector, and the distance ratio their centroids must be within.
_MAX_REPLICAS = 4
_REPLICA_RATIO = 1.2

# Minimum lists probed per query. The pruning ratio is relative to the farthest of these. If it
# were relative to the nearest, a query that coincides with a centroid would probe no other list.
_MIN_LISTS = 6

_LISTS_PER_SHARD = 32
_BATCH_ROWS = 256
_PAIRS_PER_BATCH = 2**18
_MERGE_FAN_IN = 16


class Router(NamedTuple):
    """Routes vectors and queries to posting lists."""

    graph: CentroidGraph
    largest_norm: float
    pruning_ratio: float = 1.0

    def lists_to_post(self, vectors: np.ndarray) -> Visits:
        points = _augment_vectors(vectors, self.largest_norm)
        return self.graph.closure(points, _REPLICA_RATIO, _MAX_REPLICAS)

    def lists_to_read(
        self, queries: np.ndarray, list_sizes: np.ndarray, min_candidates: int
    ) -> Visits:
        """Return the posting lists to probe for each query.

        Starts with the lists within the pruning ratio and widens the search if they hold fewer
        than ``min_candidates`` vectors. ``list_sizes`` excludes replicas.
        """
        points = _augment_queries(queries)
        pending = np.arange(len(queries))
        results, min_lists = [], _MIN_LISTS
        while len(pending):
            visits = self.graph.search(points[pending], self.pruning_ratio, min_lists)
            candidate_counts = np.bincount(visits.point, list_sizes[visits.centroid])
            is_complete = candidate_counts >= min(min_candidates, list_sizes.sum())
            completed = visits.select(is_complete[visits.point])
            results.append(completed._replace(point=pending[completed.point]))
            pending = pending[~is_complete]
            min_lists = 2 * min_lists
        merged = Visits(*map(np.concatenate, zip(*results)))
        return merged.select(np.argsort(merged.point, kind="stable"))


class VectorIndex(NamedTuple):
    """The ``postings`` of all vectors and their ``router``, which is None for an empty index."""

    postings: DataFrame
    dimension: int
    router: Router | None


def build_index(
    vectors: DataFrame,
    *,
    k: int = 20,
    recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_SIZE,
) -> VectorIndex:
    """Index each ``embedding`` by ``vec_id``, tuned for the given recall at ``k``.

    Rows are skipped if the id is null, or if the vector is null, all zeros, has a null or
    non-finite component, or differs from the most common dimension. Other columns are ignored.

    Args:
        sample_size: maximum number of vectors collected to fit the centroids and pruning ratio.
            An index of n vectors has ``2 * sqrt(n)`` posting lists, if the sample is large enough.
    """
    valid_df = _filter_valid_vectors(vectors)
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    dimension_stats = valid_df.groupBy(F.size("embedding").alias("dimension")).agg(
        F.count("*").alias("rows"), sqrt(F.max(squared_norm))
    )
    most_common = dimension_stats.orderBy(desc("rows"), "dimension").first()
    if most_common is None:
        return VectorIndex(valid_df, 0, None)
    dimension, num_rows, max_norm = most_common
    valid_df = valid_df.filter(F.size("embedding") == dimension)

    num_lists = max(min(math.ceil(2 * math.sqrt(num_rows)), sample_size // 16), 1)
    sample = _sample_vectors(
        valid_df, num_rows, min(sample_size, _SAMPLES_PER_LIST * num_lists)
    )
    graph = CentroidGraph(
        balanced_centroids(_augment_vectors(sample, max_norm), num_lists)
    )
    router = Router(graph, max_norm)
    router = router._replace(pruning_ratio=_ratio_for_recall(router, sample, k, recall))
    return VectorIndex(
        materialize(_route_to_shards(valid_df, router.lists_to_post)), dimension, router
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries use the same schema and validation rules as indexed vectors, and never match their own
    id. The score is the double-precision inner product, with ties broken by the smaller id.
    Duplicate ids keep their highest score. If ids are unique, a query returns fewer than ``k``
    rows only when the index has too few vectors.
    """
    if index.router is None:
        schema = "query_id long, rank int, vec_id long, score double"
        return queries.sparkSession.createDataFrame([], schema)
    router = index.router
    queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimension
    )

    # The counts collected here and broadcast below have at most one row per centroid, so both are
    # bounded by the sample size.
    list_sizes = np.zeros(len(router.graph.centroids))
    for list_id, count in (
        index.postings.filter("is_nearest").groupBy("list").count().collect()
    ):
        list_sizes[list_id] = count
    probes = _route_to_shards(
        queries, lambda batch: router.lists_to_read(batch, list_sizes, k + 1)
    )
    probes = materialize(probes)
    block_rows = max(block_values // index.dimension, 1)
    block_counts = _count_blocks_per_shard(index.postings, block_rows, "shards").join(
        _count_blocks_per_shard(probes, block_rows, "batches"), "shelf"
    )

    def group_by_block(df: DataFrame, salt_col: str, replicate_col: str) -> DataFrame:
        df = df.join(broadcast(block_counts), "shelf")
        df = df.withColumn(salt_col, pmod(xxhash64("vec_id"), col(salt_col)))
        df = df.withColumn(
            replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
        )
        return df.groupBy("shelf", "shards", "batches")

    def find_block_top_k(block_postings: pa.Table, block_probes: pa.Table) -> pa.Table:
        return _search_block(block_postings, block_probes, k)

    results = (
        group_by_block(index.postings, "shards", "batches")
        .cogroup(group_by_block(probes, "batches", "shards"))
        .applyInArrow(
            find_block_top_k,
            "query_id long, best array<struct<loss double, vec_id long>>",
        )
    )
    # A query may span many blocks, so merge the results with a two-stage aggregation.
    results = results.withColumn("part", pmod(F.hash("best"), lit(_MERGE_FAN_IN)))
    for keys in (["query_id", "part"], ["query_id"]):
        results = results.groupBy(*keys).agg(
            _merge_top_k(collect_list("best"), k).alias("best")
        )
    ranked = results.select("query_id", posexplode("best"))
    return ranked.select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0 - col("col.loss")).alias("score"),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy()
    return values.astype(float).reshape(len(embeddings), -1)


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        (scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)))
    )


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.column_stack((unit(queries), np.zeros(len(queries))))


def _sample_vectors(vectors: DataFrame, num_rows: int, size: int) -> np.ndarray:
    """Collect the vectors with the lowest id hashes, a sample independent of partitioning."""
    id_hash = shiftrightunsigned(xxhash64("vec_id"), 11) / 2**53
    sample_df = (
        vectors.filter(id_hash < (2 * size + 50) / num_rows)
        .orderBy(id_hash, "embedding")
        .limit(size)
    )
    return _to_matrix(sample_df.toArrow()["embedding"])


def _ratio_for_recall(
    router: Router, sample: np.ndarray, k: int, recall: float
) -> float:
    """Return the smallest pruning ratio at which tuning queries reach ``recall`` on the sample."""
    k = min(k, len(sample) - 1)
    if k < 1:
        return 1.0
    ratios = []
    for query_indices in iter_chunks(np.arange(min(_TUNING_QUERIES, len(sample))), 32):
        scores = sample[query_indices] @ sample.T
        scores[np.arange(len(query_indices)), query_indices] = -np.inf
        postings = router.lists_to_post(
            sample[np.argpartition(-scores, k - 1)[:, :k].ravel()]
        )
        distances = np.maximum(
            2 - 2 * _augment_queries(sample[query_indices]) @ router.graph.centroids.T,
            1e-6,
        )
        distance_ratios = distances / np.sort(distances)[:, :_MIN_LISTS].max(
            axis=1, keepdims=True
        )
        posting_ratios = distance_ratios[postings.point // k, postings.centroid]
        ratios.append(np.minimum.reduceat(posting_ratios, run_starts(postings.point)))
    return max(float(np.quantile(np.concatenate(ratios), recall, method="higher")), 1.0)


def _route_to_shards(
    vectors: DataFrame, route: Callable[[np.ndarray], Visits]
) -> DataFrame:
    """Emit each row once per shard (``shelf``) it is routed to, with a bitmask of its ``lists``.

    ``list`` is the row's nearest posting list within the shard, and ``is_nearest`` marks the one
    copy whose list is the nearest overall.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            chunk for batch in batches for chunk in iter_chunks(batch, _BATCH_ROWS)
        ):
            row_idx, list_ids, _ = route(_to_matrix(rows["embedding"]))
            shard_ids, list_offsets = np.divmod(list_ids, _LISTS_PER_SHARD)
            _, first, inverse = np.unique(
                row_idx << 32 | shard_ids, return_index=True, return_inverse=True
            )
            columns = {
                **{
                    name: rows[name].take(row_idx[first])
                    for name in ("vec_id", "embedding")
                },
                "shelf": shard_ids[first],
                "lists": np.bincount(inverse, 1 << list_offsets).astype(np.int64),
                "list": list_ids[first],
                "is_nearest": index_within_run(row_idx)[first] == 0,
            }
            yield pa.record_batch(columns)

    dtype = vectors.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {dtype}, shelf long, lists long, list long, is_nearest boolean"
    return vectors.mapInArrow(route_batches, schema)


def _count_blocks_per_shard(
    df: DataFrame, block_rows: int, output_col: str
) -> DataFrame:
    return df.groupBy("shelf").agg(ceil(F.count("*") / block_rows).alias(output_col))


class _Side(NamedTuple):
    """One side of a cogrouped block: either the indexed vectors or the queries."""

    ids: np.ndarray
    lists: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Side":
        return cls(
            table["vec_id"].to_numpy(),
            table["lists"].to_numpy(),
            _to_matrix(table["embedding"]),
        )

    def select(self, indices: np.ndarray) -> "_Side":
        return _Side(*(values[indices] for values in self))

    def in_list(self, list_offset: int) -> np.ndarray:
        return np.flatnonzero(self.lists >> list_offset & 1)


def _search_block(postings: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` vectors from the lists it probes in one block.

    Matches are returned in the ``best`` column, with the negated score as ``loss``.
    """
    empty = np.empty(0, int), np.empty(0), np.empty(0, int)
    parts = [empty]
    if len(postings) and len(probes):
        vectors = _Side.of(postings)
        posting_lists = [
            vectors.select(vectors.in_list(offset))
            for offset in range(_LISTS_PER_SHARD)
        ]
        for queries in map(_Side.of, iter_chunks(probes, 4 * _BATCH_ROWS)):
            scored = [
                _top_scores(queries.select(chunk), posting_list, k)
                for offset, posting_list in enumerate(posting_lists)
                if len(posting_list.ids)
                for chunk in iter_chunks(
                    queries.in_list(offset),
                    _PAIRS_PER_BATCH // len(posting_list.ids) + 1,
                )
            ]
            parts.append(_top_k_per_query(*map(np.concatenate, zip(empty, *scored)), k))
    query_id, loss, vec_id = map(np.concatenate, zip(*parts))
    starts = run_starts(query_id)
    entries = pa.StructArray.from_arrays([loss, vec_id], ["loss", "vec_id"])
    top_k = pa.ListArray.from_arrays(np.append(starts, len(query_id)), entries)
    return pa.table({"query_id": query_id[starts], "best": top_k})


def _top_scores(queries: _Side, vectors: _Side, k: int) -> tuple[np.ndarray, ...]:
    # Matrix multiplication may round identical vectors differently, so use it only to select
    # candidates within a tolerance, then rescore by summing in coordinate order.
    approx_scores = queries.matrix @ vectors.matrix.T
    approx_scores[queries.ids[:, None] == vectors.ids] = -np.inf
    kth = -min(k, len(vectors.ids))
    norms = (
        np.linalg.norm(queries.matrix, axis=1)
        * np.linalg.norm(vectors.matrix, axis=1).max()
    )
    thresholds = np.partition(approx_scores, kth)[:, kth] - 1e-12 * norms
    query_idx, vector_idx = np.nonzero(
        (approx_scores >= thresholds[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(query_idx))
    for query_coords, vector_coords in zip(
        queries.matrix.T.copy(), vectors.matrix.T.copy()
    ):
        scores += query_coords[query_idx] * vector_coords[vector_idx]
    return _top_k_per_query(queries.ids[query_idx], -scores, vectors.ids[vector_idx], k)


def _top_k_per_query(
    query_id: np.ndarray, loss: np.ndarray, vec_id: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Sort and deduplicate the parallel arrays, keeping at most ``k`` entries per query."""
    order = np.lexsort((vec_id, loss, query_id))
    order = order[np.union1d(run_starts(query_id[order]), run_starts(vec_id[order]))]
    order = order[index_within_run(query_id[order]) < k]
    return query_id[order], loss[order], vec_id[order]


def _merge_top_k(partial_results: Column, k: int) -> Column:
    """Merge sorted result lists and return the top ``k`` entries, deduplicated by ``vec_id``."""

    def add_entry(acc: Column, entry: Column) -> Column:
        should_append = (F.size(acc) < k) & ~array_contains(
            acc["vec_id"], entry["vec_id"]
        )
        return when(should_append, array_append(acc, entry)).otherwise(acc)

    empty = array().cast("array<struct<loss double, vec_id long>>")
    return aggregate(sort_array(flatten(partial_results)), empty, add_entry)
