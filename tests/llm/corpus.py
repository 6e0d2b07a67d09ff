"""Small synthetic corpora and pure Python reference implementations of the operators."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_sample_dir

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Synthetic texts covering nulls, whitespace, Unicode, special tokens and repetition.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "It's we'll  DON'T 12.50 €\n\n  tail  ",
    "no\u00a0break\u2003space \x1c\x1d\x85 null\x00byte",
    "日本語のテキスト 😀👍🏽 e\u0301 İß \ufeffmark",
    "<|endoftext|> \\ #*$%&|<>",
    "a b c a b c a b c\nsame\n \nsame\n \nsame\r\n",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random pseudo-words that rarely repeat."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns from the texts."""
    ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def write_documents(folder: Path, texts: list[str | None], **columns: list) -> str:
    """Write a ``documents`` table and return its folder. Unspecified columns are null."""
    column_values = {"doc_id": range(len(texts)), "text": texts, **columns}
    table = pa.table(
        {
            name: column_values.get(name, [None] * len(texts))
            for name in DOCUMENTS_SCHEMA.names
        }
    )
    pq.write_table(table.cast(DOCUMENTS_SCHEMA), folder / "documents.parquet")
    return str(folder)


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(get_sample_dir(scale), f"{table}.parquet")).to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
