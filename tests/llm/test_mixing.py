import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from sitebook.llm import jobs, mixing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_sample_rows,
    split_words,
    write_documents,
)
from tests.support import assert_same_rows

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, Fraction]:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    targets = {}
    while weights:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if size_per_weight * weight > 3 * sizes[name]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                size_per_weight * weights.pop(source), 3 * sizes[source]
            )
    return targets


def test_each_source_is_sampled_close_to_its_redistributed_target(spark, tmp_path):
    rows = [(row["text"], row["source"]) for row in read_sample_rows("documents")]
    rows += [(text, None) for text in EDGE_CASE_TEXTS] + [
        (None, "Empty"),
        (generate_text(1, 9), "Tiny"),
    ]
    rows += [(generate_text(seed, 110), "Ägypten") for seed in range(90)] + [
        (generate_text(2, 100_000), "src3")
    ]
    texts, sources = map(list, zip(*rows))
    rows_by_id = collect_by_id(
        jobs.source_mix(spark, write_documents(tmp_path, texts, source=sources))
    )

    rows_by_source = defaultdict(list)
    for doc_id, (text, source) in enumerate(rows):
        assert rows_by_id[doc_id].size == len(split_words(text))
        rows_by_source[source].append(rows_by_id[doc_id])
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken <= 3 * row.size
            assert not row.size or abs(row.copies - target / sizes[source]) < 1


def test_skewed_source_is_sampled_by_preference_regardless_of_partitioning(
    spark, no_broadcast
):
    rng, num_docs = random.Random(1), 30_000
    columns = {
        "doc_id": range(num_docs),
        "source": ["hot" if i % 10 else "cold" for i in range(num_docs)],
        "size": [rng.randint(1, 100) for _ in range(num_docs)],
        "liking": [
            rng.choice([1, 3]) if i % 1000 else 500 for i in range(1, num_docs + 1)
        ],
    }
    documents_df = spark.createDataFrame(pa.table(columns))
    weights_df = spark.createDataFrame([("hot", 1.0)], WEIGHTS_SCHEMA)
    options = {"size": col("size"), "preference": col("liking"), "share": 0.2}
    allocated_rows = mixing.allocate_copies(
        documents_df, weights_df, **options
    ).collect()
    assert_same_rows(
        mixing.allocate_copies(documents_df.repartition(5), weights_df, **options),
        allocated_rows,
    )

    hot_rows = [row for row in allocated_rows if row.source == "hot"]
    assert sum(row.size * row.copies for row in allocated_rows) == pytest.approx(
        hot_rows[0].target, abs=0.5
    )
    sampled_counts = Counter(row.liking for row in hot_rows if row.copies)
    rates = {
        preference: sampled_counts[preference] / n
        for preference, n in Counter(r.liking for r in hot_rows).items()
    }
    assert rates[500] == 1
    assert rates[3] / rates[1] == pytest.approx(3, rel=0.15)


def test_resampling_repeats_rows_and_preserves_conflicting_columns(spark):
    small_rows = [(None, "small", "a b", "mine", 9), (None, "small", "a b", "mine", 9)]
    large_rows = [(doc_id, "large", "c d", None, None) for doc_id in range(10)]
    schema = "doc_id long, source string, text string, copies string, row int"
    documents_df = spark.createDataFrame(
        small_rows + large_rows + [(99, None, None, None, None)], schema
    )
    resampled_df = mixing.resample_documents(
        documents_df,
        spark.createDataFrame([("small", 1.0), ("large", 1.0)], WEIGHTS_SCHEMA),
    )
    counts = Counter(map(tuple, resampled_df.collect()))
    assert resampled_df.dtypes == documents_df.dtypes
    assert counts.pop(small_rows[0]) == 6
    assert counts.keys() <= set(large_rows) and list(counts.values()) == [1] * 6
