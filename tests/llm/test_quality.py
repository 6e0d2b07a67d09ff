import re
from collections import Counter

from pyspark.sql import Row
from pyspark.sql.functions import raise_error

from sitebook.llm import jobs, quality
from sitebook.llm.quality import Rule, CascadeStep
from sitebook.statements import load_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
    split_words,
    write_documents,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_sample_dir,
    get_physical_plan,
)

CLEAN_TEXT = generate_text(1, 100)

# Synthetic low-quality texts, each keyed by the only rule that rejects it.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(2, 49),
    "repetitive": f"{generate_text(3, 30)} {generate_text(3, 30)}",
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "word_length": CLEAN_TEXT.replace(" ", "abcdefghijklm "),
    "duplicate_lines": CLEAN_TEXT + "".join(f"\n{word}" for word in "abcdabdcbadca"),
    "few_letters": f"{CLEAN_TEXT} {' '.join(map(str, range(1000, 1060)))}",
    "shouting": CLEAN_TEXT.upper(),
    "abusive": f"{CLEAN_TEXT} you stupid Idiot",
}


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_report_matches_reference_metrics_without_python_udfs(spark, tmp_path):
    half_repeated = (
        f"{generate_text(4, 25)} {generate_text(5, 50)} {generate_text(4, 25)}"
    )
    texts = EDGE_CASE_TEXTS + [
        "a a a",
        "a a a a",
        half_repeated,
        generate_text(6, 200_000),
        "la " * 100_000,
    ]
    texts += [row["text"] for row in read_sample_rows("documents")]
    report_df = jobs.quality_report(spark, write_documents(tmp_path, texts))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report_df))
    rows_by_id = collect_by_id(report_df)
    assert [rows_by_id[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(compute_expected_metrics, texts)
    )
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    assert rows_by_id[texts.index(half_repeated)].kept


def test_report_matches_reference_sql_and_quality_labels(spark):
    report_df = jobs.quality_report(spark, get_sample_dir("sf0.01"))
    sql = load_sql("sitebook.llm", "quality_report")
    assert_matches_sql(report_df, sql, get_sample_dir("sf0.01"))
    rows_by_id = collect_by_id(report_df)
    for label in read_sample_rows("labels"):
        row = rows_by_id[label["doc_id"]]
        if not (row.base_failed or label["toxic"]):
            assert row.kept == bool(label["quality"])


def test_each_rule_rejects_its_example_regardless_of_rule_order(spark):
    documents_df = make_documents_df(spark, [CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])
    for rules in (quality.RULES, quality.RULES[::-1]):
        result_df = quality.apply_cascade(
            documents_df, [CascadeStep(rule, 0, 0) for rule in rules]
        )
        assert_same_rows(
            result_df.select("doc_id", "rejected_by"),
            enumerate([None, *LOW_QUALITY_TEXTS]),
        )


def test_multiple_insults_are_rejected_even_in_long_text(spark, tmp_path):
    # The abusive phrases are synthetic test data.
    long_text = generate_text(7, 2000)
    texts = [
        f"{long_text} you stupid idiot",
        f"{long_text} take out the trash",
        f"{generate_text(8, 60)} you idiot",
    ]
    data_dir = write_documents(tmp_path, texts)
    report_df = jobs.quality_report(spark, data_dir)
    assert_same_rows(
        report_df.select("doc_id", "kept"), enumerate([False, True, False])
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, "n_words") for name in ("slow", "fast", "shadowed", "idle")]
    outcomes = [
        Row(
            rejected=[True, False, False, False], documents=40, costs=[4000, 40, 80, 40]
        ),
        Row(
            rejected=[False, True, True, False], documents=10, costs=[1000, 10, 20, 10]
        ),
        Row(
            rejected=[False, False, False, False],
            documents=50,
            costs=[5000, 50, 100, 50],
        ),
    ]
    steps = quality.order_rules(rules, outcomes)
    assert [step.rule.name for step in steps] == ["fast", "slow", "idle", "shadowed"]
    assert steps[0][1:] == (1, 0.1)


def test_plan_cascade_puts_cheap_selective_rule_first(spark):
    documents_df = make_documents_df(
        spark, [generate_text(seed, 20 if seed % 2 else 400) for seed in range(200)]
    )
    first_step = quality.plan_cascade(documents_df, quality.RULES[::-1])[0]
    assert (first_step.rule, first_step.rejected_share) == (quality.TOO_SHORT, 0.5)
    assert first_step.nanoseconds > 0


def test_cascade_short_circuits_after_first_rejection(spark, monkeypatch):
    monkeypatch.setitem(quality.METRICS, "trap", lambda text, words: raise_error(text))
    cascade = [
        CascadeStep(quality.TOO_SHORT, 0, 0),
        CascadeStep(Rule("trap", "trap", most=0), 0, 0),
    ]
    assert (
        quality.apply_cascade(make_documents_df(spark, ["short"]), cascade)
        .first()
        .rejected_by
        == "too_short"
    )


def test_filter_preserves_duplicate_rows_and_conflicting_columns(spark):
    rows = [(CLEAN_TEXT, "mine", 1, None)] * 2
    schema = "text string, rejected_by string, row int, `a.b` string"
    documents_df = spark.createDataFrame([*rows, (None, None, None, None)], schema)
    filtered_df = quality.filter_by_rules(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(filtered_df, rows)
