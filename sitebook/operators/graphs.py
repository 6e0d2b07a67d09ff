"""Iterative, join-based graph algorithms for paths of any length.

Each algorithm roughly halves a simple path per iteration and runs to convergence, with no
iteration limit. Every iteration is materialized to shared storage, so a lost executor costs one
step and the query plan does not grow. High-degree nodes are handled with salted joins.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sitebook.operators.joins import skew_aware_join
from sitebook.storage import materialize

# Number of Arrow batches a task holds in memory at once (one million edges by default).
_CHUNK_BATCHES = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (minimum node id) and the component's ``size``.

    ``edges_df`` holds undirected edges in columns ``a`` and ``b``. Nodes with only self-loops are
    excluded. Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020): each node merges into the lowest-hashed node reachable in a chunk,
    and edges inside a merged node are dropped, so the graph shrinks geometrically and never grows.
    """
    mapping_dfs = []
    remaining_df = materialize(_normalize_edges(edges_df))
    for seed in count():
        candidates_df = _find_min_reachable_nodes(remaining_df, seed)
        min_hash_node = min_by("seen", xxhash64("seen", lit(seed))).alias("component")
        mapping_dfs.append(
            materialize(candidates_df.groupBy("node").agg(min_hash_node))
        )
        contracted_df = _relabel_nodes(
            _relabel_nodes(remaining_df, "a", mapping_dfs[-1]),
            "b",
            mapping_dfs[-1],
            remaining_df,
        )
        remaining_df = materialize(_normalize_edges(contracted_df))
        if remaining_df.isEmpty():
            break

    members_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        members_df = _relabel_nodes(mapping_df, "component", members_df)
    members_df = materialize(members_df)
    component_stats_df = members_df.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    labelled_df = skew_aware_join(
        members_df, component_stats_df, "component", "inner", spread_by=["node"]
    )
    return labelled_df.select("node", col("least").alias("component"), "size")


def _find_min_reachable_nodes(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its lowest-hashed reachable node (``seen``) per chunk of edges.

    The search covers at least the direct neighbours, and more of the component as the graph
    shrinks, which saves the final iterations.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_roots_per_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _CHUNK_BATCHES)):
            # Index the nodes in hash order.
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = np.concatenate(
                [table["hash_a"], table["hash_b"]]
            )
            hash_order = np.argsort(hashes)
            a, b = np.split(np.argsort(hash_order)[endpoints.indices], 2)

            # Union-find: attach each edge's higher root to its lower root, then compress paths.
            root = np.arange(len(hash_order))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch({"node": nodes, "seen": nodes.take(root)})

    node_type = edges_df.schema["a"].dataType.simpleString()
    hashed_df = edges_df.withColumns(
        {f"hash_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
    )
    return hashed_df.mapInArrow(
        find_roots_per_chunk, f"node {node_type}, seen {node_type}"
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    no_self_loops_df = edges_df.filter(col("a") != col("b"))
    ordered_df = no_self_loops_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered_df.distinct()


def _relabel_nodes(
    df: DataFrame, column: str, mapping_df: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined_df = skew_aware_join(
        df, lookup_df, column, spread_by=df.columns, left_keys=keys
    )
    return joined_df.withColumn(column, coalesce("_target", column)).select(*df.columns)


def find_terminal_nodes(edges_df: DataFrame) -> DataFrame:
    """Follow ``next`` pointers to each node's terminal node. Each node has at most one successor.

    Returns each ``node`` in ``edges_df`` with its ``end`` and the ``hops`` to it, both null if the
    path enters a cycle. Pointer jumping doubles the distance covered per iteration. The pending
    path nearest a terminal node always finishes, so if none finishes, all the rest enter cycles.
    """
    paths_df = materialize(
        edges_df.select(
            "node",
            col("next").alias("end"),
            lit(1).cast("long").alias("hops"),
            lit(None).cast("int").alias("finished_in"),
        )
    )
    is_pending = col("finished_in").isNull()
    for iteration in count():
        next_paths_df = paths_df.select(
            col("node").alias("end"),
            struct("end", "hops", "finished_in").alias("ahead"),
        )
        reaches_terminal = col("ahead").isNull() | col("ahead.finished_in").isNotNull()
        extended_df = skew_aware_join(
            paths_df.filter(is_pending), next_paths_df, "end", spread_by=["node"]
        ).select(
            "node",
            coalesce("ahead.end", "end").alias("end"),
            (col("hops") + zeroifnull("ahead.hops")).alias("hops"),
            when(reaches_terminal, iteration).alias("finished_in"),
        )
        paths_df = materialize(paths_df.filter(~is_pending).unionByName(extended_df))
        if paths_df.filter(col("finished_in") == iteration).isEmpty():
            break
    return paths_df.select(
        "node", *(when(~is_pending, col(name)).alias(name) for name in ("end", "hops"))
    )


def propagate_min_value(edges_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Return each ``node`` in the graph with the minimum ``value`` of itself and its ancestors.

    ``edges_df`` has columns ``source`` and ``target`` and may contain cycles, branches and merges.
    ``values_df`` has at most one row per ``node``; a node without one still propagates values.

    Values propagate one edge per iteration while paths are compressed: an edge from a node with no
    predecessor is dropped once its value is sent, and one from a node with a single predecessor is
    rewired to that predecessor. Paths halve in each iteration, and the edge count never grows.
    A node with several predecessors also keeps a jump pointer (``leap``): it reads from an
    ancestor, then from the node that ancestor read from, so a sequence of merges halves too.
    Nodes that neither send nor receive requests are finalized and skip later iterations.
    """
    graph_nodes_df = edges_df.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    initial_values_df = values_df.join(graph_nodes_df, "node", "left_semi").selectExpr(
        "node", "value AS best"
    )
    incoming_edges_df = edges_df.select(
        col("target").alias("node"), nullif("source", "target").alias("source")
    ).distinct()
    # Each node has a `known` row with its value before the last iteration, plus one row per edge
    # (`link`) and jump pointer (`leap`) with the value received and the next `source`, if any.
    state_df = initial_values_df.unionByName(
        incoming_edges_df.withColumn("kind", lit("link")), allowMissingColumns=True
    )
    state_df = materialize(state_df)
    finalized_dfs = []

    def col_if_kind(kind: str, column: str) -> Column:
        return when(col("kind") == kind, col(column))

    while True:
        requests_df = state_df.dropna(subset="source").select("node", "source", "kind")
        requested_nodes_df = requests_df.selectExpr(
            "source AS node", "true AS is_asked"
        )
        nodes_df = (
            state_df.unionByName(requested_nodes_df, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("best").alias("best"),
                (~F.min("best").eqNullSafe(F.min(col_if_kind("known", "best")))).alias(
                    "improved"
                ),
                F.min(col_if_kind("link", "source")).alias("first_source"),
                F.max(col_if_kind("link", "source")).alias("last_source"),
                F.min(when(col("kind") != "link", col("source"))).alias("leap"),
                F.max("is_asked").alias("is_asked"),
            )
        )
        has_multiple_sources = col("first_source") != col("last_source")
        next_source = (
            when(isnull("first_source"), None)
            .when(col("kind") != "link", coalesce("leap", "first_source"))
            .when(has_multiple_sources, col("source"))
            .otherwise(col("first_source"))
        )
        source_state_df = nodes_df.withColumnRenamed("node", "source")
        messages_df = skew_aware_join(
            requests_df, source_state_df, "source", "inner", spread_by=["node"]
        ).select(
            "node",
            "best",
            nullif(next_source, col("node")).alias("source"),
            coalesce(col_if_kind("link", "kind"), lit("leap")).alias("kind"),
        )

        is_inactive = isnull("first_source") & isnull("leap") & isnull("is_asked")
        node_state_df = nodes_df.select(
            "node",
            "best",
            "improved",
            when(is_inactive, "final").otherwise("known").alias("kind"),
            when(has_multiple_sources & isnull("leap"), col("first_source")).alias(
                "source"
            ),
        )
        checkpoint_df = materialize(
            node_state_df.unionByName(messages_df, allowMissingColumns=True)
        )
        finalized_dfs.append(checkpoint_df.filter("kind = 'final'"))
        state_df = checkpoint_df.filter("kind != 'final'")
        if state_df.filter("improved").isEmpty():
            converged_df = reduce(
                DataFrame.union, finalized_dfs, state_df.filter("kind = 'known'")
            )
            return converged_df.selectExpr("node", "best AS value")
