"""Format conversations as training windows that fit a token budget.

Conversations are split at turn boundaries using prefix sums of token counts. Every window starts
with the conversation's leading system turn, if any, and repeats some recent history. The loss
mask covers an assistant's text only in the window where it first appears.

The prefix sums are distributed, and long conversations are packed in segments of a few dozen
windows, so no task has to hold an entire long conversation.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)

from sitebook.llm.expressions import null_to_empty, word_count
from sitebook.operators.sequences import (
    count_before,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from sitebook.storage import materialize

TOKEN_BUDGET = 2048
HISTORY_TOKENS = 512

_BUDGETS_PER_SEGMENT = 32
_PACK_BATCH_ROWS = 256


class ChatTemplate(NamedTuple):
    """Renders a turn as three lines: ``opening`` plus the role, the text, and ``closing``.

    Roles and texts are escaped so that they never contain a marker: backslashes are doubled, and a
    backslash is inserted after the first character of each marker. Newlines in roles are also
    escaped. Markers must be at least two characters long, with no backslashes or newlines.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"

    def header(self, role: Column) -> Column:
        escaped_role = replace(self.escaped(role), lit("\n"), lit("\\\n"))
        return concat(lit(self.opening), escaped_role, lit("\n"))

    @property
    def footer(self) -> str:
        return f"\n{self.closing}\n"

    def escaped(self, text: Column) -> Column:
        pattern = rf"(?s)(?=\\|\Q{self.opening}\E|\Q{self.closing}\E)."
        return regexp_replace(text, pattern, r"$0\\")

    @staticmethod
    def unescaped(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, window: str) -> list[tuple[str, str]]:
        """Parse a formatted window into the original role and text of each turn."""
        opening = re.escape(self.opening)
        footer = re.escape(self.footer)
        turns = re.findall(rf"(?s){opening}((?:\\.|[^\\\n])*)\n(.*?){footer}", window)
        return [(self.unescaped(role), self.unescaped(text)) for role, text in turns]


class _Window(NamedTuple):
    first_turn: int
    context_turns: int
    n_tokens: int
    text: str
    loss_spans: list[tuple[int, int]]


def format_conversations(
    turns: DataFrame,
    count_tokens: Callable[[Column], Column] = word_count,
    *,
    budget: int = TOKEN_BUDGET,
    history: int = HISTORY_TOKENS,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each window has ``conv_id``, ``first_turn`` (the zero-based position of its first new turn),
    ``context_turns`` (the number of repeated turns before it), ``n_tokens``, ``text`` and
    ``loss_spans`` (in code points). It repeats at most ``history`` tokens, excluding the system
    turn. Turns are never split: one that exceeds the budget together with the system turn gets
    its own oversized window.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    a single conversation. Other columns are ignored.
    """
    if not 0 <= history < budget:
        raise ValueError("the history must be shorter than the budget")
    indexed_turns = with_running_aggregates(
        materialize(_render_turns(turns, count_tokens, template)),
        "conversation",
        ["unnumbered", "turn", "role", "text", "tie"],
        position=count_before(),
        before=sum_before(col("tokens")),
        after=sum_after(col("tokens")),
    )
    segments = _split_into_segments(
        indexed_turns, template, _BUDGETS_PER_SEGMENT * budget, history
    )
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    field_types = (pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.list_(span_type))
    windows_type = pa.list_(pa.struct(zip(_Window._fields, field_types)))

    @arrow_udf(
        "array<struct<first_turn long, context_turns int, n_tokens long, text string,"
        " loss_spans array<struct<start int, end int>>>>"
    )
    def pack_windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _PACK_BATCH_ROWS):
                chunk = batch[start : start + _PACK_BATCH_ROWS].to_pylist()
                yield pa.array(
                    [
                        list(_pack_windows(segment, budget, history))
                        for segment in chunk
                    ],
                    windows_type,
                )

    packed = segments.select(
        "conversation.conv_id", pack_windows("turns").alias("windows")
    )
    return packed.select("conv_id", inline("windows"))


def _render_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column], template: ChatTemplate
) -> DataFrame:
    role = null_to_empty("role")
    text = null_to_empty("text")
    rendered = concat(
        template.header(role), template.escaped(text), lit(template.footer)
    )
    return turns.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        # This only breaks ties between identical rows, so its nondeterminism is harmless.
        monotonically_increasing_id().alias("tie"),
        greatest(count_tokens(rendered), lit(1)).cast("long").alias("tokens"),
    )


def _split_into_segments(
    turns: DataFrame, template: ChatTemplate, segment_tokens: int, history: int
) -> DataFrame:
    """Group ``turns`` into sorted segments by start offset, each prefixed with its context turns."""

    def get_segment_index(token_offset: Column) -> Column:
        return floor(token_offset / segment_tokens)

    is_system = (col("position") == 0) & (col("role") == "system")
    context_span = when(is_system, col("tokens") + col("after")).otherwise(history)
    start_segment = get_segment_index(col("before"))
    replicated_turns = turns.withColumn(
        "segment",
        explode(
            sequence(start_segment, get_segment_index(col("before") + context_span))
        ),
    )
    turn = struct(
        "position",
        "tokens",
        is_system.alias("is_system"),
        (col("segment") == start_segment).alias("is_new"),
        (col("role") == "assistant").alias("is_target"),
        template.header(col("role")).alias("header"),
        template.escaped(col("text")).alias("body"),
        lit(template.footer).alias("footer"),
    )
    return replicated_turns.groupBy("conversation", "segment").agg(
        sort_array(collect_list(turn)).alias("turns")
    )


def _pack_windows(segment: list[dict], budget: int, history: int) -> Iterator[_Window]:
    system_turns = [turn for turn in segment if turn["is_system"]]
    turns = segment[len(system_turns) :]
    capacity = budget - sum(turn["tokens"] for turn in system_turns)
    offsets = [0, *accumulate(turn["tokens"] for turn in turns)]
    start = sum(not turn["is_new"] for turn in turns)
    pending_system_turns = [turn for turn in system_turns if turn["is_new"]]
    while start < len(turns) or pending_system_turns:
        next_offset = offsets[min(start + 1, len(turns))]
        context_start = bisect_left(
            offsets, max(offsets[start] - history, next_offset - capacity), 0, start
        )
        end = max(
            bisect_right(offsets, offsets[context_start] + capacity) - 1, start + 1
        )
        context = (
            [] if pending_system_turns else system_turns + turns[context_start:start]
        )
        yield _build_window(context, pending_system_turns + turns[start:end])
        start, pending_system_turns = end, []


def _build_window(context: list[dict], new_turns: list[dict]) -> _Window:
    turns = context + new_turns
    pieces = [turn[part] for turn in turns for part in ("header", "body", "footer")]
    end_offsets = list(accumulate(map(len, pieces)))
    body_spans = list(zip(end_offsets[0::3], end_offsets[1::3]))[len(context) :]
    return _Window(
        first_turn=new_turns[0]["position"],
        context_turns=len(context),
        n_tokens=sum(turn["tokens"] for turn in turns),
        text="".join(pieces),
        loss_spans=[
            span for span, turn in zip(body_spans, new_turns) if turn["is_target"]
        ],
    )
