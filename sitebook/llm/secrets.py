"""Finds and masks credentials using only built-in Spark expressions.

Three patterns match well-known secret formats. Any other long unbroken string is a candidate: a
window slides over its runs of each character class, and the string is reported if some window
has the Shannon entropy of random characters and no allow list entry matches.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    concat,
    concat_ws,
    exists,
    get,
    greatest,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from sitebook.llm.expressions import slice_array, let, null_to_empty, exclusive_scan


class SecretPattern(NamedTuple):
    """A regex whose trailing ``group`` captures the secret, with minimum length ``least``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


class CharacterClass(NamedTuple):
    """An alphabet and the entropy (``bits`` per character) that nearly all random windows reach."""

    alphabet: str
    window: int
    bits: float


# An assignment to a credential-like name, a cloud access key id, and a long hexadecimal string.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
ENTROPY = "entropy"

CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=24, bits=3.0),
    CharacterClass(string.digits + string.ascii_uppercase, window=20, bits=3.5),
    CharacterClass(string.digits + string.ascii_lowercase, window=20, bits=3.6),
    CharacterClass(string.digits + string.ascii_letters + "+/_-", window=20, bits=3.8),
)

# Strings that look random but are harmless.
ALLOW_LIST = (
    # Words, numbers and camel-case names, alone or joined as in paths and identifiers
    r"^(?:[0-9]*+(?:[A-Z]++(?![a-z])|[a-z]*+(?:[A-Z]{1,5}+[a-z]{2,}+)*+)[0-9]*+(?:[+/_-]|$))++$",
    # UUIDs
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    # Subresource Integrity hashes
    r"^sha(?:1|256|384|512)-",
    # Alphabets and placeholders
    r"(?i)abcdefgh|01234567|example|placeholder|dummy",
)

MASK = "[SECRET]"

_CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}={0,2}"


def find_secrets(
    text: Column | str,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the findings in each full text, sorted by start and then in ``SECRET_PATTERNS`` order.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``secret_start`` that skips any leading key name. Each pattern yields its leftmost
    non-overlapping matches, and the allow list does not apply to them. An entropy finding is
    dropped if an earlier finding covers it. A null or empty text has no findings. No other row or
    column is read.
    """
    text = null_to_empty(text)
    findings = [
        _find_pattern_secrets(text, spec, order)
        for order, spec in enumerate(SECRET_PATTERNS)
    ]
    high_entropy = F.filter(
        _find_matches(text, _CANDIDATE_PATTERN),
        lambda match: _is_high_entropy(match["value"], classes, allow_list),
    )
    findings.append(
        transform(
            high_entropy,
            lambda match: _build_finding(
                match, len(SECRET_PATTERNS), ENTROPY, match["value"]
            ),
        )
    )

    def should_report(pair: Column) -> Column:
        return (pair["finding"]["kind"] != ENTROPY) | (
            pair["finding"]["end"] > pair["reached"]
        )

    reported = F.filter(
        _with_max_previous_end(sort_array(concat(*findings))), should_report
    )
    return transform(reported, lambda pair: pair["finding"].dropFields("order"))


def mask_findings(text: Column, findings: Column, mask: str = MASK) -> Column:
    """Replace each secret, or group of overlapping secrets, with one mask. Null text stays null."""

    def get_secret_spans(matches: Column) -> Column:
        spans = transform(
            matches,
            lambda match: struct(
                match["secret_start"].alias("start"), match["end"].alias("end")
            ),
        )
        return _with_max_previous_end(sort_array(spans))

    def apply_masks(matches: Column, characters: Column) -> Column:
        def mask_span(pair: Column) -> Column:
            start = pair["finding"]["start"]
            previous_end = pair["reached"]
            chunk = concat_ws(
                "", slice_array(characters, previous_end, start), lit(mask)
            )
            return when(start >= previous_end, chunk)

        tail = slice_array(characters, array_max(matches["end"]), size(characters))
        return concat_ws("", transform(get_secret_spans(matches), mask_span), tail)

    def mask_if_found(matches: Column) -> Column:
        masked = let(
            split(text, ""), lambda characters: apply_masks(matches, characters)
        )
        return when(size(matches) > 0, masked).otherwise(text)

    return let(findings, mask_if_found)


def peak_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits per character, over a sliding ``window`` of the run.

    With counts c in a window of size w, the entropy is log2(w) - sum(c log2 c) / w. Each step
    changes two counts, so only two terms of the sum are updated. Returns null if the run is
    shorter than the window.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    term_deltas = lit([higher - lower for lower, higher in zip(terms, terms[1:])])

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def scan_windows(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            incoming = symbols[i]
            outgoing = get(symbols, i - window)
            counts = acc["counts"]
            decrease = when(i >= window, term_deltas[counts[outgoing] - 1]).otherwise(
                0.0
            )
            delta = term_deltas[counts[incoming]] - decrease
            total = acc["total"] + when(incoming == outgoing, 0.0).otherwise(delta)
            new_counts = transform(
                counts,
                lambda count, symbol: count
                + (symbol == incoming).cast("int")
                - symbol.eqNullSafe(outgoing).cast("int"),
            )
            return build_state(
                new_counts, total, when(i >= window - 1, F.least(acc["least"], total))
            )

        zero_counts = array_repeat(lit(0), len(alphabet))
        return aggregate(
            transform(symbols, lambda symbol, i: i),
            build_state(zero_counts, lit(0.0), lit(None).cast("double")),
            slide_window,
            lambda acc: math.log2(window) - acc["least"] / window,
        )

    symbols = transform(split(run, ""), lambda char: position(char, lit(alphabet)) - 1)
    return let(symbols, scan_windows)


def _is_high_entropy(
    candidate: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def is_allowed(value: Column) -> Column:
        return reduce(or_, map(value.rlike, allow_list), lit(False))

    def has_high_entropy_run(alphabet: str, window: int, min_bits: float) -> Column:
        runs = regexp_extract_all(candidate, lit(rf"[\Q{alphabet}\E]{{{window},}}"), 0)
        return exists(
            runs,
            lambda run: ~is_allowed(run)
            & (peak_entropy(run, alphabet, window) >= min_bits),
        )

    return ~is_allowed(candidate) & reduce(
        or_, (has_high_entropy_run(*char_class) for char_class in classes), lit(False)
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value`` and ``end`` offset, derived from the match and gap lengths."""

    def locate_matches(values: Column) -> Column:
        lengths = zip_with(
            split(text, pattern),
            values,
            lambda gap, value: length(gap) + length(null_to_empty(value)),
        )

        def attach_ends(offsets: Column) -> Column:
            return transform(
                values,
                lambda value, i: struct(
                    value.alias("value"), offsets[i + 1].alias("end")
                ),
            )

        matches = let(exclusive_scan(lengths, lambda a, b: a + b), attach_ends)
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _find_pattern_secrets(text: Column, spec: SecretPattern, order: int) -> Column:
    def to_finding(match: Column) -> Column:
        secret = regexp_extract(match["value"], spec.pattern, spec.group)
        return _build_finding(match, order, spec.kind, secret)

    findings = transform(_find_matches(text, spec.pattern), to_finding)
    return F.filter(
        findings, lambda finding: finding["end"] - finding["secret_start"] >= spec.least
    )


def _build_finding(match: Column, order: int, kind: str, secret: Column) -> Column:
    return struct(
        (match["end"] - length(match["value"])).alias("start"),
        lit(order).alias("order"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        (match["end"] - length(secret)).alias("secret_start"),
    )


def _with_max_previous_end(findings: Column) -> Column:
    """Pair each ``finding`` with ``reached``, the maximum end offset of the preceding findings."""

    def attach_max_ends(ordered: Column) -> Column:
        max_ends = exclusive_scan(ordered["end"], lambda a, b: greatest(a, b))
        return zip_with(
            ordered,
            max_ends,
            lambda finding, end: struct(finding.alias("finding"), end.alias("reached")),
        )

    return let(findings, attach_max_ends)
