"""Allows or blocks URLs by explicit rules, falling back to learned path templates."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from sitebook.llm.expressions import ascii_lower, null_to_empty, pack_row, unpack_row
from sitebook.llm.path_templates import path_shape, score_shapes
from sitebook.operators.joins import skew_aware_join
from sitebook.storage import materialize

ALLOW, BLOCK = "allow", "block"
BLOCKING_PURITY_THRESHOLD = 0.8

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and a ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path that follows the host, excluding any query string or fragment."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def match_url_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties are broken by the longer host, and then in favour of blocking.
    """
    decision = when(lit(False), lit(None).cast("struct<rule string, verdict string>"))
    for verdict, domain, prefix in sorted(rules, key=_rule_precedence, reverse=True):
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            prefix
        )
        result = struct(
            lit(domain + prefix).alias("rule"), lit(verdict).alias("verdict")
        )
        decision = decision.when(is_match, result)
    return decision


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    blocking_purity: float = BLOCKING_PURITY_THRESHOLD,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    If no rule matches, a URL is blocked when the smoothed bad-page rate of its host's path
    template is at least ``blocking_purity``. A URL that is null or lacks ``://`` has an empty host
    and path, and is classified like any other. Duplicate rows are each counted. The added columns
    replace any existing columns of the same name.

    Args:
        is_bad: the page's label, or null if unknown.
    """
    host = extract_host("url")
    path = extract_path("url")
    labelled = pages.select(
        host.alias("host"), path_shape(path).alias("segments"), is_bad.alias("is_bad")
    )
    shapes = labelled.groupBy("host", "segments").agg(
        count("*").alias("pages"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    shapes = materialize(shapes.withColumn("shape", xxhash64("host", "segments")))

    rows = pack_row(pages, host=host, path=path, shape=xxhash64(host, path_shape(path)))
    scores = materialize(score_shapes(shapes))
    scored = skew_aware_join(rows, scores, ["host", "shape"], spread_by=["path"])
    rule_match = match_url_rule(col("host"), col("path"), rules)
    learned_verdict = when(col("purity") >= blocking_purity, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {
            "rule": rule_match["rule"],
            "verdict": coalesce(rule_match["verdict"], learned_verdict),
        }
    )
    return unpack_row(
        classified, "host", "path", "rule", "verdict", "template", "purity"
    )


def _rule_precedence(rule: UrlRule) -> tuple[int, int, bool]:
    return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK
