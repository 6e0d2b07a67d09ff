import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitebook.llm import jaccard, jobs
from sitebook.llm.prefix_tree import OrderedSets, find_similar_sets
from sitebook.operators import joins
from sitebook.statements import load_sql
from sitebook.storage import materialize
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_sample_dir,
    get_shuffle_row_counts,
)


def cluster_by_brute_force(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    sets = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        sets[doc_id] = {b" ".join(words[i : i + shingle_size]) for i in starts}
    components, link_counts = {doc_id: doc_id for doc_id in sets}, dict.fromkeys(
        sets, 0
    )
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            low, high = sorted((components[a], components[b]))
            if low != high:
                components = {
                    key: low if label == high else label
                    for key, label in components.items()
                }
    return [(key, len(sets[key]), components[key], link_counts[key]) for key in sets]


def generate_near_duplicates(seed: int, num_words: int, count: int) -> list[str]:
    """Generate variants of a text, each at most one word edit away from an earlier variant."""
    rng = random.Random(seed)
    variants = [generate_text(seed, num_words).split()]
    while len(variants) < count:
        variant = list(rng.choice(variants))
        i = rng.randrange(len(variant))
        variant[i : i + rng.randint(0, 1)] = rng.choices(
            ["x", "Y", "z"], k=rng.randint(0, 1)
        )
        variants.append(variant)
    return [" ".join(variant) for variant in variants]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7)), st.integers(0, 2)),
        min_size=1,
        max_size=12,
    ),
    st.lists(st.integers(1, 4), min_size=8, max_size=8),
    st.lists(st.booleans(), min_size=8, max_size=8),
    st.sampled_from([Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_finds_exactly_the_similar_pairs_with_eligible_first_shared_item(
    rows, weights, is_eligible, threshold
):
    def sum_weights(items):
        return sum(weights[item] for item in items)

    entries = [
        (set_id, item)
        for set_id, (items, _) in enumerate(rows)
        for item in sorted(items)
    ]
    sizes = [sum_weights(items) + num_unshared for items, num_unshared in rows]
    sets = OrderedSets(
        *np.array(entries, int).reshape(-1, 2).T, np.array(weights), np.array(sizes)
    )
    set_ids = np.arange(len(rows))
    actual = find_similar_sets(sets, set_ids, set_ids, np.array(is_eligible), threshold)
    expected = [
        (a, b)
        for a in set_ids
        for b in set_ids
        if (common := rows[a][0] & rows[b][0])
        and is_eligible[min(common)]
        and sum_weights(common)
        >= threshold * (sizes[a] + sizes[b] - sum_weights(common))
    ]
    assert (
        sorted(
            (set_id, match_id) for set_id, match_ids in actual for match_id in match_ids
        )
        == expected
    )


def test_near_duplicate_job_matches_brute_force_on_sample(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    actual = jobs.near_duplicate_classes(spark, get_sample_dir("sf0.01"))
    assert_same_rows(actual, cluster_by_brute_force(texts, 4, 85))
    sql = load_sql("sitebook.llm", "near_duplicate_classes")
    assert_matches_sql(actual, sql, get_sample_dir("sf0.01"))


@pytest.mark.parametrize("count_links", [True, False])
def test_large_clusters_across_many_tiles_match_brute_force(
    spark, no_broadcast, monkeypatch, count_links
):
    monkeypatch.setattr(joins, "_WORTH_NARROWING_BYTES", 0)
    passage = generate_text(1, 60)
    texts = EDGE_CASE_TEXTS * 2 + [passage] * 150 + generate_near_duplicates(2, 70, 200)
    texts += generate_near_duplicates(3, 25, 60) + generate_near_duplicates(
        4, 60_000, 3
    )
    texts += [f"{passage} {generate_text(seed, seed % 25)}" for seed in range(100, 160)]
    # The shorter texts share 16 and 15 of the first's 20 shingles: at and just below the threshold.
    texts += [
        " ".join(generate_text(5, 24).split()[:length]) for length in (24, 20, 19)
    ]
    documents = make_documents_df(spark, texts)
    actual = jaccard.cluster_near_duplicates(
        documents, block_sets=32, count_links=count_links
    )
    expected = cluster_by_brute_force(dict(enumerate(texts)), 5, 80)
    assert_same_rows(actual, expected if count_links else [row[:3] for row in expected])


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of sets passed to each ``_join_tiles`` call."""
    row_counts, join_tiles = [], jaccard._join_tiles

    def join_tiles_spy(tiles, threshold):
        row_counts.append(tiles.count())
        return join_tiles(tiles, threshold)

    monkeypatch.setattr(jaccard, "_join_tiles", join_tiles_spy)
    return row_counts


def test_links_missed_by_first_pass_still_merge_clusters(spark, tile_rows):
    rng = random.Random(0)
    words = generate_text(1, 14).split()
    texts = [" ".join(rng.sample(words, rng.randint(5, 10))) for _ in range(300)]
    actual = jaccard.cluster_near_duplicates(
        make_documents_df(spark, texts), 1, block_sets=6, count_links=False
    )
    assert_same_rows(
        actual,
        [row[:3] for row in cluster_by_brute_force(dict(enumerate(texts)), 1, 80)],
    )
    assert len(tile_rows) == 2 and all(tile_rows)


def test_large_cluster_takes_linear_work(spark, tile_rows):
    texts = [f"{generate_text(1, 60)} copy{i}" for i in range(2_000)]
    actual = jaccard.cluster_near_duplicates(
        make_documents_df(spark, texts), block_sets=20, count_links=False
    )
    assert_same_rows(actual, [(i, 57, 0) for i in range(2_000)])
    assert sum(tile_rows) == 3 * len(texts)


@pytest.mark.parametrize("small_sets", [0, 4_000])
def test_shingles_are_shuffled_once_and_hot_shingle_keeps_its_weight(
    spark, no_broadcast, small_sets
):
    # Sets 2n and 2n + 1 share 500 shingles. Every set contains shingle -1; small sets have no others.
    rows = [(n, [-1, *range(n // 2 * 500, n // 2 * 500 + 500)]) for n in range(40)]
    rows += [(n, [-1]) for n in range(40, 40 + small_sets)]
    shingled = materialize(
        spark.createDataFrame(rows, "set_id long, shingles array<long>")
    )
    sets = shingled.selectExpr("set_id", "size(shingles) AS size", "1 AS copies")

    paths = jaccard._build_ordered_paths(shingled, sets, Fraction(4, 5))

    assert sum(count >= 20 * 500 for count in get_shuffle_row_counts(paths)) == 1
    assert_same_rows(
        paths.select("set_id", "items.holders", "items.weight"),
        [
            (n, [2, len(rows)], [500, 1]) if n < 40 else (n, [len(rows)], [1])
            for n, _ in rows
        ],
    )


def test_shingles_are_not_broadcast_despite_small_file_size(spark):
    shingled = materialize(
        spark.range(50).selectExpr("id AS set_id", "sequence(0L, 99) shingles")
    )
    assert "BroadcastExchange" not in support.get_physical_plan(
        jaccard._build_weighted_items(shingled)
    )


def test_few_exact_duplicates_are_excluded_by_one_broadcast_anti_join(
    spark, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(support.get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(jaccard, "materialize", materialize_spy)
    documents = spark.range(5_010).selectExpr(
        "id AS doc_id", "concat('word', id % 5000) AS text"
    )
    # The ids of the ten duplicates fit under this broadcast threshold; the full set of ids does not.
    with support.override_spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    ):
        actual = jaccard.cluster_near_duplicates(documents).filter(
            "doc_id != component_id"
        )
        assert_same_rows(actual, [(5_000 + i, 1, i, 1) for i in range(10)])

    anti_joins = [plan for plan in plans if "LeftAnti" in plan]
    assert len(anti_joins) == 1 and "BroadcastHashJoin LeftAnti" in anti_joins[0]


def test_clustering_handles_duplicate_ids_nulls_and_empty_input(spark, no_broadcast):
    text = generate_text(1, 100)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, f"{text} end"),
        (3, None),
        (4, None),
        (5, " "),
    ]
    documents = spark.createDataFrame([*rows, (None, text)], "doc_id long, text string")
    clustered = [(1, 96, 1, 2), (2, 96, 1, 2), (3, 97, 1, 2)]
    singletons = [(4, 0, 4, 0), (5, 0, 5, 0), (None, 96, None, 0)]
    assert_same_rows(jaccard.cluster_near_duplicates(documents), clustered + singletons)
    assert jaccard.cluster_near_duplicates(documents.limit(0)).isEmpty()


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected = [
        (1, text, 7, "a"),
        (4, other_text, 7, "a"),
        (5, None, 7, "a"),
        (6, "", None, None),
    ]
    expected += [(None, text, 7, "a")]
    duplicates = [
        (1, text, 7, "a"),
        (2, text.upper(), 7, "a"),
        (3, f"{text} end", 7, "a"),
    ]
    duplicates += [(4, f"z{text}", 7, "a"), (4, None, 7, "a")]
    schema = "doc_id long, text string, set_id int, row string"
    assert_same_rows(
        jaccard.deduplicate_by_similarity(
            spark.createDataFrame(duplicates + expected, schema)
        ),
        expected,
    )


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        jaccard.cluster_near_duplicates(make_documents_df(spark, ["a"]), similarity=0)
