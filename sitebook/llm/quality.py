"""Quality rules, run as a short-circuit cascade of built-in Spark expressions.

``plan_cascade`` profiles every rule on a sample, then orders the rules by rejections per unit of
cost. ``apply_cascade`` combines them into one CASE expression, so a rule is evaluated only for
documents that passed the earlier ones. The order affects the cost, never which documents pass.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    length,
    lit,
    reflect,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from sitebook.llm.expressions import (
    WORD_PATTERN,
    let,
    null_to_empty,
    pack_row,
    unpack_row,
    split_words,
)

# Common English insults. Several have harmless meanings, so a single match rejects only short texts.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron "
    "pathetic scum scumbag stupid trash worthless"
).split()


def _pattern_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: regexp_count(text, lit(pattern))


def _count_duplicate_lines(text: Column, words: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda values: size(values) - size(array_distinct(values)))


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key is not unique. Sorting the entries must order them by key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_duplicates)


def _count_words_in_repeats(text: Column, words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted by hash first, and only those that share a hash are compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def resolve_phrase(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("phrase"), start.alias("at")
        )

    starts = sequence(lit(0), size(words) - 3)
    candidates = _entries_with_duplicate_keys(
        transform(starts, pack_hash_and_start), lambda entry: shiftright(entry, 32)
    )
    repeated = _entries_with_duplicate_keys(
        transform(candidates, resolve_phrase), lambda entry: entry["phrase"]
    )
    covered = flatten(
        transform(repeated, lambda entry: sequence(entry["at"], entry["at"] + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered))).otherwise(0)


def _count_letterless_words(text: Column, words: Column) -> Column:
    def lacks_letters(word: Column) -> Column:
        return ~word.between("a", "z") & ~word.rlike(r"\p{L}")

    return size(F.filter(words, lacks_letters))


def _count_insults(text: Column, words: Column) -> Column:
    initials = "".join(sorted({word[0] for word in INSULTS}))
    return regexp_count(
        text, lit(rf"(?i)(?=[{initials}])\b(?:{'|'.join(INSULTS)})s?\b")
    )


# Metrics available to rules, as functions of a text and its words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": _pattern_counter("[#*$%&|<>]"),
    "n_lines": lambda text, words: size(split(text, "\n")),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_words_in_repeats,
    "n_letterless_words": _count_letterless_words,
    "n_capitals": _pattern_counter(r"\p{Lu}"),
    "n_insults": _count_insults,
}


class Rule(NamedTuple):
    """Bounds on one of the ``METRICS``, as a count or as a percentage of the metric ``per``.

    ``most_count`` also caps the absolute count, so that a long text cannot dilute it.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    per: str | None = None
    most_count: int | None = None

    def rejects(self, get_metric: Callable[[str], Column]) -> Column:
        def is_out_of_bounds(counts: Column) -> Column:
            violations = (
                [] if self.least is None else [100 * counts[0] < self.least * counts[1]]
            )
            violations += (
                [] if self.most is None else [100 * counts[0] > self.most * counts[1]]
            )
            violations += (
                [] if self.most_count is None else [counts[0] > self.most_count]
            )
            return reduce(or_, violations, lit(False))

        denominator = get_metric(self.per) if self.per else lit(100)
        return let(array(get_metric(self.measure), denominator), is_out_of_bounds)


TOO_SHORT = Rule("too_short", "n_words", least=50)
REPETITIVE = Rule("repetitive", "n_repeat_words", most=50, per="n_words")
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", "n_symbols", most=15, per="n_words"),
    Rule("word_length", "word_chars", least=200, most=1200, per="n_words"),
    Rule("duplicate_lines", "n_dup_lines", most=50, per="n_lines"),
    Rule("few_letters", "n_letterless_words", most=30, per="n_words"),
    Rule("shouting", "n_capitals", most=50, per="word_chars"),
    Rule("abusive", "n_insults", most=1, per="n_words", most_count=1),
)


class CascadeStep(NamedTuple):
    """A rule with its mean cost and rejection rate on the sampled documents that reached it."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text: str = "text",
    report: Sequence[str] = (),
    sample_size: int = 500,
) -> list[CascadeStep]:
    """Return all the rules, ordered by rejections per unit of cost.

    Every rule is timed on about ``sample_size`` documents, using the executor's clock.
    The metrics in ``report`` are computed for every document anyway, so they add no cost to a rule.
    """
    texts = documents.select(text)
    sample = texts.sample(min(1.0, sample_size / max(texts.count(), 1)), seed=0)

    def time_rules(get_metric: Callable[[str], Column]) -> Column:
        clock = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
        trials = (
            struct(
                clock.alias("start"),
                rule.rejects(get_metric).alias("hit"),
                clock.alias("end"),
            )
            for rule in rules
        )
        return array(*trials)

    trials = sample.select(_with_metrics(text, report, time_rules).alias("trials"))
    costs = (
        F.sum(trials.trials[i]["end"] - trials.trials[i]["start"])
        for i in range(len(rules))
    )
    outcomes = trials.groupBy(col("trials.hit").alias("rejected")).agg(
        count("*").alias("documents"), array(*costs).alias("costs")
    )
    return order_rules(rules, outcomes.collect())


def order_rules(rules: Sequence[Rule], outcomes: Sequence[Row]) -> list[CascadeStep]:
    """Greedily order the rules by rejections per unit of cost on the remaining documents.

    Each outcome holds the number of ``documents`` that the same rules ``rejected``, and each rule's
    ``costs`` on them. Rules that reject no further documents come last, cheapest first.
    """

    def build_step(index: int) -> CascadeStep:
        n_remaining = max(sum(outcome.documents for outcome in outcomes), 1)
        cost = max(sum(outcome.costs[index] for outcome in outcomes), 1)
        n_rejected = sum(
            outcome.documents for outcome in outcomes if outcome.rejected[index]
        )
        return CascadeStep(rules[index], cost / n_remaining, n_rejected / n_remaining)

    def score_rule(index: int) -> tuple[float, float]:
        _, cost, rejection_rate = build_step(index)
        return rejection_rate / cost, -cost

    steps, pending = [], list(range(len(rules)))
    while pending:
        best = max(pending, key=score_rule)
        pending.remove(best)
        steps.append(build_step(best))
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[best]]
    return steps


def apply_cascade(
    documents: DataFrame,
    cascade: Sequence[CascadeStep],
    *,
    text: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Add the metrics named in ``report`` and ``rejected_by`` (the first failed rule, or null).

    Every row, including duplicates, is evaluated independently on its full text. A null text is
    treated as empty. The added columns replace any existing columns of the same name.
    """

    def evaluate_rules(get_metric: Callable[[str], Column]) -> Column:
        rejected_by = when(lit(False), lit(""))
        for step in cascade:
            rejected_by = rejected_by.when(
                step.rule.rejects(get_metric), step.rule.name
            )
        metrics = (get_metric(name).alias(name) for name in report)
        return struct(*metrics, rejected_by.alias("rejected_by"))

    # The explode generator stops a later filter on rejected_by from evaluating the cascade twice.
    rows = pack_row(
        documents, judged=explode(array(_with_metrics(text, report, evaluate_rules)))
    )
    return unpack_row(rows.select("row", "judged.*"), *report, "rejected_by")


def filter_by_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged."""
    rows = pack_row(documents, text=col(text))
    evaluated = apply_cascade(rows, plan_cascade(rows, rules))
    return unpack_row(evaluated.filter(col("rejected_by").isNull()))


def _with_metrics(
    text: str, shared: Sequence[str], body: Callable[[Callable[[str], Column]], Column]
) -> Column:
    """Call ``body`` with a metric lookup. The words and ``shared`` metrics are computed once."""

    def bind_words(words: Column) -> Column:
        def compute_metric(name: str) -> Column:
            return METRICS[name](null_to_empty(text), words).cast("long")

        def bind_shared(values: Column) -> Column:
            return body(
                lambda name: (
                    values[shared.index(name)]
                    if name in shared
                    else compute_metric(name)
                )
            )

        return let(array(*map(compute_metric, shared)), bind_shared)

    return let(split_words(text), bind_words)
