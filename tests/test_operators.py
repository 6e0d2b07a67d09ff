"""Test distributed algorithms against brute-force references on adversarial inputs."""

import math
import random
import statistics
from collections import defaultdict
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, row_number

from sitebook.operators.cycles import find_cycle_edges
from sitebook.operators.density import find_density_clusters
from sitebook.operators.graphs import (
    connected_components,
    propagate_min_value,
    find_terminal_nodes,
)
from sitebook.operators.point_index import PointIndex, find_nearest_neighbours
from sitebook.operators.quantiles import exact_medians
from sitebook.operators.sequences import (
    max_before,
    min_after,
    count_before,
    with_running_aggregates,
)
from sitebook.operators.similarity import find_similar_text_pairs
from sitebook.storage import materialize
from tests.support import assert_same_rows, get_physical_plan, override_spark_conf


@pytest.fixture
def chance():
    return random.Random(7)


def find_reachable_nodes(start, adjacency: dict) -> set:
    visited, stack = {start}, [start]
    while stack:
        unvisited = set(adjacency.get(stack.pop(), ())) - visited
        visited |= unvisited
        stack += unvisited
    return visited


@pytest.mark.parametrize("hot_rows", [0, 5_000], ids=["even keys", "a hot key"])
def test_running_aggregates_match_window_functions(
    spark, chance, no_broadcast, hot_rows
):
    timestamps = {
        "a": [None, *range(-40, 160)],
        "b": [None, *range(-40, 160 + hot_rows)],
        "c": [1],
    }
    rows = [
        (key, ts, chance.choice([None, chance.randrange(50) + (ts or 0) // 10]))
        for key in timestamps
        for ts in timestamps[key]
    ]
    events_df = spark.createDataFrame(rows, "key string, at long, value long")
    value = col("value")
    window = Window.partitionBy("key").orderBy("at")

    result_df = with_running_aggregates(
        events_df,
        "key",
        ["at"],
        high=max_before(value),
        low=min_after(value),
        earlier=count_before(),
    )

    expected_df = events_df.select(
        "*",
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
        row_number().over(window) - 1,
    )
    assert_same_rows(result_df, expected_df)
    assert ("_block" in get_physical_plan(result_df)) == (hot_rows > 0)


@pytest.mark.parametrize("bins", [16, 2**16])
def test_medians_are_exact_for_groups_of_any_size(spark, chance, bins):
    sizes = (1, 2, 3, 4, 90_001, 150_000)
    groups = {size: [chance.gauss(0, 1e4) for _ in range(size)] for size in sizes}
    groups[-1] = [1.0] * 500 + [9.0] * 500
    groups[-2] = [-1.7e308, 1.0, 2.0, 2.0, 4.0, 5.0, 6.0, 1.7e308]
    df = spark.createDataFrame(
        [(key, v) for key in groups for v in groups[key]], "key int, v double"
    )
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(exact_medians(df, ["key"], "v", bins), expected)


@pytest.mark.parametrize("batch_rows", ["1", "10000"], ids=["many passes", "one pass"])
def test_connected_components_of_path_star_and_random_graphs(spark, chance, batch_rows):
    edges = list(pairwise(chance.sample(range(1_500), 1_500)))
    edges += [(2_500, leaf) for leaf in range(2_000, 2_500)] + [(9_999, 9_999)]
    edges += [
        (chance.randrange(3_000, 4_000), chance.randrange(3_000, 4_000))
        for _ in range(500)
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    components = {
        frozenset(find_reachable_nodes(node, neighbours)) for node in neighbours
    }

    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        result_df = connected_components(spark.createDataFrame(edges, "a long, b long"))

    assert_same_rows(
        result_df,
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


def test_terminal_nodes_resolve_long_chains_and_are_null_for_cycles(spark):
    chain = list(pairwise(range(301)))
    cycle_with_tail = [*pairwise(range(1_000, 1_012)), (1_011, 1_005)]
    result_df = find_terminal_nodes(
        spark.createDataFrame(chain + cycle_with_tail, "node long, next long")
    )
    expected = [(node, 300, 300 - node) for node, _ in chain]
    assert_same_rows(
        result_df, expected + [(node, None, None) for node, _ in cycle_with_tail]
    )


def test_min_value_propagates_through_chains_merges_and_cycles(spark, chance):
    chain = list(pairwise(range(300)))
    merge_edges = [(1_000 + node, node) for node in range(0, 300, 2)]
    cycle = [*pairwise(range(2_000, 2_037)), (2_036, 2_000), (2_005, 2_005)]
    random_edges = [
        (chance.randrange(3_000, 3_060), chance.randrange(3_000, 3_060))
        for _ in range(80)
    ]
    edges = chain + merge_edges + cycle + random_edges
    nodes = {node for edge in edges for node in edge}
    values = {
        node: chance.randrange(1, 10_000) for node in nodes if chance.random() < 0.7
    } | {1_010: 0}
    predecessors = defaultdict(set)
    for source, target in edges:
        predecessors[target].add(source)
    upstream = {
        node: find_reachable_nodes(node, predecessors) & values.keys() for node in nodes
    }

    result_df = propagate_min_value(
        spark.createDataFrame(edges, "source long, target long"),
        spark.createDataFrame(list(values.items()), "node long, value long"),
    )

    expected = [
        (node, min(map(values.get, ancestors)))
        for node, ancestors in upstream.items()
        if ancestors
    ]
    assert_same_rows(result_df.dropna(), expected)


@pytest.mark.parametrize(
    "value", ["id", "if(id = 0, 0, 1000 - id)"], ids=["rising", "falling"]
)
def test_min_value_converges_in_few_iterations_on_chained_merges(spark, value):
    edges = [(node, node + step) for node in range(400) for step in (1, 2)]
    edges_df = spark.createDataFrame(edges, "source long, target long")

    with patch(
        "sitebook.operators.graphs.materialize", wraps=materialize
    ) as materialize_spy:
        result_df = propagate_min_value(
            edges_df, spark.range(402).selectExpr("id node", f"{value} value")
        )

    assert_same_rows(result_df, [(node, 0) for node in range(402)])
    assert materialize_spy.call_count < 20


@pytest.mark.parametrize("task_links", [1_000, 40], ids=["in tasks", "coloured first"])
def test_cycle_edges_match_brute_force(spark, chance, task_links):
    edges = [(chance.randrange(50), chance.randrange(50)) for _ in range(80)]
    edges += [
        *pairwise(range(100, 130)),
        (129, 110),
        (200, 201),
        (200, 202),
        (201, 202),
    ]
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)

    result_df = find_cycle_edges(
        spark.createDataFrame(edges, "source long, target long"), task_links
    )

    assert_same_rows(
        result_df,
        {
            (a, b)
            for a, b in edges
            if a != b and a in find_reachable_nodes(b, successors)
        },
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize(
    "bucket_texts", [2, 1_000], ids=["buckets split", "buckets whole"]
)
def test_finds_all_pairs_within_edit_distance_two(spark, chance, bucket_texts):
    def make_random_word() -> str:
        return "".join(chance.choices("AÉ😀", k=chance.randrange(7)))

    groups = {
        "short": {make_random_word() for _ in range(120)},
        "framed": {f"SOCIÉTÉ{make_random_word()}SA" for _ in range(120)},
    }
    rows = [(group, text) for group, texts in groups.items() for text in texts] + [
        ("twins", "AÉ")
    ] * 2
    distances = [
        (g, a, b, edit_distance(a, b))
        for g in groups
        for a, b in combinations(sorted(groups[g]), 2)
    ]

    result_df = find_similar_text_pairs(
        spark.createDataFrame(rows, "g string, name string"),
        ["g"],
        "name",
        bucket_texts,
    )

    ordered_pairs_df = result_df.select(
        "g", least("text_a", "text_b"), greatest("text_a", "text_b"), "edits"
    )
    assert_same_rows(
        ordered_pairs_df,
        [pair for pair in distances if pair[3] <= 2] + [("twins", "AÉ", "AÉ", 0)],
    )


def test_longer_common_prefix_does_not_increase_rows_written(spark, chance):
    suffixes = sorted({"".join(chance.choices("ABCDEF", k=4)) for _ in range(100)})
    distances = {pair: edit_distance(*pair) for pair in combinations(suffixes, 2)}
    rows_written = defaultdict(int)
    for prefix in ("SOCIETEDES" * 3, "SOCIETEDES" * 30):

        def materialize_and_count(df, prefix=prefix):
            materialized_df = materialize(df)
            rows_written[prefix] += materialized_df.count()
            return materialized_df

        names_df = spark.createDataFrame(
            [(0, prefix + suffix) for suffix in suffixes], "g int, name string"
        )
        with patch("sitebook.operators.similarity.materialize", materialize_and_count):
            result_df = find_similar_text_pairs(names_df, ["g"], "name")
        assert_same_rows(
            result_df.select(
                least("text_a", "text_b"), greatest("text_a", "text_b"), "edits"
            ),
            [
                (prefix + a, prefix + b, edits)
                for (a, b), edits in distances.items()
                if edits <= 2
            ],
        )
    short_prefix_rows, long_prefix_rows = rows_written.values()
    assert short_prefix_rows == long_prefix_rows < 1_000


@pytest.fixture
def points(chance):
    """Return a grid with tied distances, a dense cluster, coincident points and two outliers."""
    coords = [
        (10.0 * chance.randrange(-20, 20), 10.0 * chance.randrange(-20, 20))
        for _ in range(300)
    ]
    coords += [(chance.gauss(60, 8), chance.gauss(60, 8)) for _ in range(250)]
    coords += [(-0.0, 0.0)] * 40 + [(1e7, -1e7), (1e150, 0.0)]
    return [(n, x, y, chance.choice("aaabc")) for n, (x, y) in enumerate(coords)]


def distance(p: tuple, q: tuple) -> float:
    return math.sqrt((p[1] - q[1]) ** 2 + (p[2] - q[2]) ** 2)


def make_points_df(spark, points):
    return spark.createDataFrame(points, "id long, x double, y double, label string")


@pytest.fixture
def tiny_batches(spark):
    """Shrink Arrow batches so that the points and probes of one leaf span many batches."""
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        yield


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize(
    ("leaf_points", "sparse_points"),
    [(16, 0), (10_000, 0), (10_000, 10_000)],
    ids=["boxes split", "boxes whole", "plain join"],
)
def test_radius_queries_match_brute_force(
    spark, points, monkeypatch, leaf_points, sparse_points
):
    monkeypatch.setattr("sitebook.operators.point_index.SPARSE_POINTS", sparse_points)
    index = PointIndex(
        make_points_df(spark, points), radius=50, leaf_points=leaf_points
    )
    probes_df = make_points_df(spark, points).withColumnRenamed("label", "own")
    neighbours = {p: [q for q in points if distance(p, q) <= 50] for p in points}
    other_label_distances = {
        p: [distance(p, q) for q in neighbours[p] if q[3] != p[3]] for p in points
    }

    assert_same_rows(
        index.weight_within(probes_df), [(p[0], len(neighbours[p])) for p in points]
    )
    nearest_df = index.nearest_distance(probes_df, unlike="own")
    assert_same_rows(
        nearest_df,
        [
            (p[0], min(other_label_distances[p]))
            for p in points
            if other_label_distances[p]
        ],
    )


def test_unbounded_nearest_neighbour_breaks_rounded_ties_by_label(spark, points):
    targets = [(n, x, y, f"{n:04d}") for n, x, y, label in points[:-2] if label == "a"]
    probes = [p for p in points[:-1] if p[3] != "a"] + [(-1, 3e6, 4e6, "far")]

    result_df = find_nearest_neighbours(
        make_points_df(spark, targets),
        make_points_df(spark, probes).drop("label"),
        0,
        10.0,
        leaf_points=16,
    )

    expected = {
        p[0]: min((float(math.floor(distance(p, q) + 0.5)), q[3]) for q in targets)
        for p in probes
    }
    assert_same_rows(
        result_df, [(probe_id, *nearest) for probe_id, nearest in expected.items()]
    )


def test_density_clusters(spark, points):
    neighbours = {p[0]: [q[0] for q in points if distance(p, q) <= 20] for p in points}
    cores = {n for n in neighbours if len(neighbours[n]) >= 5}
    core_neighbours = {n: cores.intersection(neighbours[n]) for n in cores}
    core_labels = {n: min(find_reachable_nodes(n, core_neighbours)) for n in cores}
    labels = {
        n: min((core_labels[m] for m in neighbours[n] if m in cores), default=None)
        for n in neighbours
    }
    roles = {
        n: "core" if n in cores else "noise" if labels[n] is None else "border"
        for n in neighbours
    }
    assert len(set(core_labels.values())) > 3 and set(roles.values()) == {
        "core",
        "border",
        "noise",
    }

    result_df = find_density_clusters(
        make_points_df(spark, points).drop("label"), radius=20, min_points=5
    )

    assert_same_rows(result_df, [(n, roles[n], labels[n]) for n in neighbours])


def reference_dbscan(
    points: list[tuple], radius: float, min_points: int
) -> list[tuple]:
    neighbours = {
        p[0]: {q[0] for q in points if distance(p, q) <= radius} for p in points
    }
    cores = {n for n in neighbours if len(neighbours[n]) >= min_points}
    core_neighbours, core_labels = {n: neighbours[n] & cores for n in cores}, {}
    for n in sorted(cores):
        if n not in core_labels:
            core_labels |= dict.fromkeys(find_reachable_nodes(n, core_neighbours), n)
    roles = {
        n: "core" if n in cores else "border" if neighbours[n] & cores else "noise"
        for n in neighbours
    }
    return [
        (n, roles[n], min(map(core_labels.get, neighbours[n] & cores), default=None))
        for n in neighbours
    ]


@pytest.mark.usefixtures("tiny_batches", "no_broadcast")
@pytest.mark.parametrize(
    "tile_points",
    [10_000, 80, 0],
    ids=["in tasks", "crowded tiles by joins", "all by joins"],
)
def test_density_clusters_across_tiles(spark, points, chance, monkeypatch, tile_points):
    monkeypatch.setattr("sitebook.operators.density.TILE_POINTS", tile_points)
    monkeypatch.setattr("sitebook.operators.density._TILE_RADII", 5)
    monkeypatch.setattr("sitebook.operators.tile_clusters._CHUNK_PAIRS", 50)
    coords = [p[1:3] for p in points]
    coords += [
        (chance.uniform(200, 800), chance.uniform(-300, 300)) for _ in range(1_100)
    ]
    coords += [(10.0 * step, 450.0) for step in range(-60, 60)]
    chance.shuffle(coords)
    all_points = [(n, x, y, "") for n, (x, y) in enumerate(coords)]

    result_df = find_density_clusters(
        make_points_df(spark, all_points).drop("label"), radius=20, min_points=5
    )

    assert_same_rows(result_df, reference_dbscan(all_points, 20, 5))


def test_rows_written_per_point_do_not_grow_with_density(spark, chance):
    rows_per_point = defaultdict(float)

    def materialize_and_count(df):
        materialized_df = materialize(df)
        rows_per_point[size] += materialized_df.count() / size
        return materialized_df

    for size in (400, 1_600):
        random_points = [
            (n, chance.uniform(150, 550), chance.uniform(0, 400), "")
            for n in range(size)
        ]
        with patch("sitebook.operators.density.materialize", materialize_and_count):
            result_df = find_density_clusters(
                make_points_df(spark, random_points).drop("label"),
                radius=20,
                min_points=5,
            )
        assert_same_rows(result_df, reference_dbscan(random_points, 20, 5))
    sparse_ratio, dense_ratio = rows_per_point.values()
    assert dense_ratio < 1.1 * sparse_ratio < 3
