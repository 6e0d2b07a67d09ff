"""Tests for URL classification. All URLs in this file are fictitious."""

import random

from pyspark.sql.functions import col, lit

from sitebook.llm import jobs, path_templates, urls
from tests.llm.corpus import collect_by_id, generate_text, read_sample_rows
from tests.support import assert_same_rows, get_sample_dir


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 3000
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://Example.COM", "example.com", "", None, "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        (
            "http://m.example.com/en/1#/x",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("://É.net/fr/\n?to=http://b.com/", "É.net", "/fr/\n", "net/fr/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        *[(f"http://net{deep_path}", "net", deep_path, None, "allow")] * 6,
    ]
    pages_df = spark.createDataFrame(
        [(url, 1) for url, *_ in cases], "url string, host int"
    )
    classified_df = urls.classify_urls(
        pages_df, jobs.URL_RULES, lit(None).cast("boolean")
    )
    assert_same_rows(classified_df.drop("template", "purity"), cases)


def test_templates_generalize_labels_to_unseen_urls(spark, no_broadcast):
    slugs = sorted(set(generate_text(1, 400).split()))
    rows = [(f"http://hot.org/news/{n}.html", n % 10 == 0) for n in range(3000)]
    rows += [
        (f"http://hot.org/tag/{slug}", n % 20 != 0) for n, slug in enumerate(slugs)
    ]
    # None of these sections has enough labels on its own to outweigh the smoothing.
    for section in ("ads", "promo", "spam"):
        rows += [
            (f"http://hot.org/{section}/{n}", True if n < 6 else None) for n in range(9)
        ]
    rows += [("http://tiny.org/tag/one", True)]
    rows += [(f"http://shop.com/tag/{slug}", True) for slug in slugs]
    unseen_cases = {
        "http://hot.org/news/99999.html": ("/news/{n}.html", "allow"),
        "http://hot.org/tag/never-seen": ("/tag/*", "block"),
        "http://hot.org/promo/77?x=1": ("/(ads|promo|spam)/{n}", "block"),
        "http://hot.org/about": ("/", "allow"),
        "http://tiny.org/tag/two": ("/", "allow"),
        "http://shop.com/tag/ruled": ("/tag/*", "allow"),
    }
    pages_df = spark.createDataFrame(
        rows + [(url, None) for url in unseen_cases], "url string, bad boolean"
    )
    rows_by_url = collect_by_id(
        urls.classify_urls(pages_df, jobs.URL_RULES, col("bad"))
    )
    assert len(rows_by_url) == len(rows) + len(unseen_cases)
    assert {
        url: (rows_by_url[url].template, rows_by_url[url].verdict)
        for url in unseen_cases
    } == unseen_cases


def test_small_bad_section_is_blocked_regardless_of_host_size(spark):
    def make_pages_df(host: str, num_pages: int):
        section_expr = "CASE WHEN id < 900 THEN 'spam' WHEN id < 950 THEN 'news/ads' ELSE 'news' END"
        url_expr = f"concat('http://{host}/', {section_expr}, '/', id) AS url"
        return spark.range(num_pages).selectExpr(url_expr, "id < 950 AS bad")

    pages_df = make_pages_df("small.org", 5_000).union(
        make_pages_df("large.org", 1_000_000)
    )
    counts_df = (
        urls.classify_urls(pages_df, [], col("bad"))
        .groupBy("host", "template", "verdict")
        .count()
    )
    blocked_sections = [("/spam/{n}", "block", 900), ("/news/ads/{n}", "block", 50)]
    expected = [
        (host, *section)
        for host in ("small.org", "large.org")
        for section in blocked_sections
    ]
    expected += [("small.org", "/news/{n}", "allow", 4_050)]
    expected += [("large.org", "/news/{n}", "allow", 999_050)]
    assert_same_rows(counts_df, expected)


def test_children_of_high_fanout_path_are_classified_by_their_labels(spark):
    slug_expr = "translate(string(id DIV 5), '0123456789', 'ghijklmnop')"
    pages_df = spark.range(150_000).selectExpr(
        f"concat('http://wide.org/', {slug_expr}) AS url", "id DIV 5 % 10 = 1 AS bad"
    )
    counts_df = (
        urls.classify_urls(pages_df, [], col("bad"))
        .groupBy("bad", "template", "verdict")
        .count()
    )
    expected = [
        (False, "/(g|{26999 more})", "allow", 135_000),
        (True, "/(h|{2999 more})", "block", 15_000),
    ]
    assert_same_rows(counts_df, expected)


def test_single_task_and_level_by_level_tree_scoring_match(
    spark, no_broadcast, monkeypatch
):
    rng, rows = random.Random(1), []
    for _ in range(500):
        segments = [rng.choice("ghijklmnoé"[: rng.randint(2, 10)]) for _ in range(3)]
        url = f"http://{rng.choice('aaabc')}.org/{'/'.join(segments[: rng.randint(0, 4)])}"
        bad_rate = rng.choice([None, 0, 0.5, 1] if segments[0] < "j" else [None, 1])
        for _ in range(rng.randint(1, 9)):
            rows.append((url, None if bad_rate is None else rng.random() < bad_rate))
    pages_df = spark.createDataFrame(rows, "url string, bad boolean")

    single_task_rows = urls.classify_urls(pages_df, [], col("bad")).collect()
    assert any("|" in row.template for row in single_task_rows)
    monkeypatch.setattr(path_templates, "_TASK_PATHS", 8)
    assert_same_rows(
        urls.classify_urls(pages_df, [], col("bad")), map(tuple, single_task_rows)
    )


def test_job_classifies_every_sample_page(spark):
    rows_by_id = collect_by_id(jobs.url_verdicts(spark, get_sample_dir("sf0.01")))
    pages = read_sample_rows("pages")
    assert len(rows_by_id) == len(pages)
    for page in pages:
        row = rows_by_id[page["page_id"]]
        assert f"://{row.host}{row.path}" in page["url"]
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in jobs.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        longest_match = max(
            matching_rules, key=lambda match: len(match[0]), default=(None, "allow")
        )
        assert (row.rule, row.verdict) == longest_match
