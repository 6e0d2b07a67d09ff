"""Parse formatted windows to verify that every turn and loss target is covered exactly once."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitebook.llm.chat import ChatTemplate

_BATCH_ROWS = 512


def audit_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the windows and return counts and digests of their content per ``conv_id``.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped characters covered by the loss mask.
    ``formatted_chars`` is the total length of all windows. Digests must be computed sequentially,
    so each conversation's windows are streamed through a single task in small batches.
    """
    schema = StructType.fromDDL(
        f"conv_id {windows.schema['conv_id'].dataType.simpleString()}, n_turns long,"
        " turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,"
        " n_windows long"
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
            for row in batch.slice(start, _BATCH_ROWS).to_pylist()
        )
        audits = (
            {"conv_id": conv_id, **_audit_conversation(conv_windows, template)}
            for conv_id, conv_windows in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(audits, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_windows.mapInArrow(audit_partition, schema)


def _audit_conversation(windows: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in template.parse(window["text"])[window["context_turns"] :]:
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = template.unescaped(window["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
