"""Find the edges of a directed graph that belong to a cycle of any length.

A cycle stays inside a connected component, and nearly all components fit in a single task.
Larger ones are coloured by each node's lowest-hashed ancestor and descendant. Nodes on a cycle
share both, so edges between colours are dropped until the remaining components are small enough.
"""

import sys
from collections import defaultdict
from collections.abc import Hashable, Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    struct,
    xxhash64,
)

from sitebook.operators.graphs import connected_components, propagate_min_value
from sitebook.operators.joins import skew_aware_join
from sitebook.storage import materialize

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_PER_TASK = 200_000


def find_cycle_edges(
    edges_df: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the distinct (``source``, ``target``) edges on a cycle, excluding self-loops."""
    remaining_df = edges_df.filter(col("source") != col("target")).select(
        "source", "target"
    )
    remaining_df = materialize(remaining_df.distinct())
    cycle_edge_dfs = []
    for seed in count():
        labelled_df = materialize(_with_component(remaining_df))
        small_components = labelled_df.filter(
            col("links") <= max_edges_per_task
        ).groupBy("component")
        edge_lists_df = small_components.agg(
            collect_list(struct("source", "target")).alias("links")
        )
        cycle_edge_dfs.append(
            edge_lists_df.mapInArrow(_find_cycles_in_components, remaining_df.schema)
        )
        large_components_df = labelled_df.filter(
            col("links") > max_edges_per_task
        ).select("source", "target")
        if large_components_df.isEmpty():
            return reduce(DataFrame.union, cycle_edge_dfs)
        same_colour_df = materialize(
            _filter_same_colour_edges(large_components_df, seed)
        )
        cycle_edge_dfs.append(same_colour_df.filter("is_proved").drop("is_proved"))
        remaining_df = same_colour_df.filter("NOT is_proved").drop("is_proved")


def _with_component(edges_df: DataFrame) -> DataFrame:
    """Add each edge's ``component`` and its edge count (``links``), dropping tree components."""
    components_df = connected_components(edges_df.toDF("a", "b")).withColumnRenamed(
        "node", "source"
    )
    labelled_df = materialize(
        skew_aware_join(
            edges_df, components_df, "source", "inner", spread_by=["target"]
        )
    )
    edge_counts_df = labelled_df.groupBy("component", "size").agg(
        F.count("*").alias("links")
    )
    non_tree_df = edge_counts_df.filter(col("links") >= col("size")).drop("size")
    return skew_aware_join(
        labelled_df, non_tree_df, "component", "inner", spread_by=edges_df.columns
    )


def _filter_same_colour_edges(edges_df: DataFrame, seed: int) -> DataFrame:
    """Keep the edges whose endpoints have the same colour.

    ``is_proved`` marks confirmed cycle edges: the colour's ancestor and descendant are one node.
    """
    nodes_df = edges_df.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    node_hash = xxhash64("node", lit(seed)).alias("draw")
    hashed_df = nodes_df.withColumn("value", struct(node_hash, "node"))
    min_ancestors_df = propagate_min_value(edges_df, hashed_df).toDF("node", "above")
    min_descendants_df = propagate_min_value(
        edges_df.toDF("target", "source"), hashed_df
    ).toDF("node", "below")
    colour = struct("above", "below").alias("colour")
    colours_df = materialize(
        min_ancestors_df.join(min_descendants_df, "node").select("node", colour)
    )
    joined_df = edges_df
    for endpoint in edges_df.columns:
        endpoint_colours_df = colours_df.toDF(endpoint, f"{endpoint}_colour")
        joined_df = skew_aware_join(
            joined_df,
            endpoint_colours_df,
            endpoint,
            "inner",
            spread_by=edges_df.columns,
            left_keys=edges_df,
        )
    is_confirmed_cycle = col("source_colour.above") == col("source_colour.below")
    same_colour_df = joined_df.filter(col("source_colour") == col("target_colour"))
    return same_colour_df.select(
        *edges_df.columns, is_confirmed_cycle.alias("is_proved")
    )


def _find_cycles_in_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cycle_mask = []
        for component in batch["links"]:
            edges = [(edge["source"], edge["target"]) for edge in component.as_py()]
            root_by_node = _find_strongly_connected_components(edges)
            cycle_mask += [
                root_by_node[source] == root_by_node[target] for source, target in edges
            ]
        cycle_edges = batch["links"].flatten().filter(pa.array(cycle_mask, pa.bool_()))
        yield pa.RecordBatch.from_struct_array(cycle_edges)


def _find_strongly_connected_components(edges: list[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the root of its strongly connected component (Kosaraju's algorithm)."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
        predecessors[target].append(source)

    # Start the depth-first search at a virtual root, None, with an edge to every source.
    successors[None], dfs_stack, visited, postorder = (
        list(successors),
        [None],
        set(),
        [],
    )
    while dfs_stack:
        if not successors[dfs_stack[-1]]:
            postorder.append(dfs_stack.pop())
        elif (node := successors[dfs_stack[-1]].pop()) not in visited:
            visited.add(node)
            dfs_stack.append(node)

    root_by_node = {}
    for root in reversed(postorder):
        to_visit = [root]
        while to_visit:
            if (node := to_visit.pop()) not in root_by_node:
                root_by_node[node] = root
                to_visit += predecessors[node]
    return root_by_node
