import base64
import os
import sys
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sitebook.llm import bpe, jobs
from sitebook.llm.blocks import lengths_to_offsets
from sitebook.llm.merge_replay import MergeTable, apply_merges
from sitebook.llm.word_split import SPLIT_PATTERN, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tests.support import get_physical_plan

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.default_vocabulary()


@pytest.fixture(scope="module")
def library():
    lines = Path(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in word]
    while True:
        adjacent_pairs = (a + b for a, b in zip(parts, parts[1:]))
        candidates = [
            (ranks[pair], i) for i, pair in enumerate(adjacent_pairs) if pair in ranks
        ]
        if not candidates:
            return [ranks[part] for part in parts]
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=30), max_size=6),
)
@example(["bbb", "bb"], ["bbbbb"])
def test_apply_merges_matches_greedy_bpe_for_any_rank_order(tokens, words):
    ranks = {
        token: rank
        for rank, token in enumerate(BYTE_TOKENS + [text.encode() for text in tokens])
    }
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ids, offsets = apply_merges(
        MergeTable(ranks), data, lengths_to_offsets([len(word) for word in words])
    )
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_bpe_encode(word.encode(), ranks) for word in words]


@settings(max_examples=2_000, deadline=None)
@given(
    st.lists(st.text("'''   strevmldS1é.\n\x1c\x85\u00a0½😀", max_size=12), max_size=4)
)
@example(["it'", "s we'l", "l ", "", "x  'd !'m\n're've'sa"])
def test_split_words_matches_regex_per_text(texts):
    expected = [
        [word.encode() for word in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]
    assert split_words(texts).to_pylist() == expected


@pytest.mark.parametrize(
    ("kind", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken(kind, member):
    characters = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if not 0xD800 <= codepoint < 0xE000
    ]
    ranks = {byte: rank for rank, byte in enumerate(BYTE_TOKENS)}
    class_encoding = tiktoken.Encoding(
        "sieve", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    word_counts = (
        split_words([member + char for char in characters]).value_lengths().to_pylist()
    )
    class_chars = "".join(
        char for char, count in zip(characters, word_counts) if count == 1
    )
    assert class_chars == class_encoding.decode(
        class_encoding.encode_ordinary("".join(characters))
    )


def test_block_of_empty_texts_has_no_tokens(spark, vocabulary):
    encoded = make_documents_df(spark, [None, ""]).select(
        bpe.encode("text", vocabulary)
    )
    assert [row[0] for row in encoded.collect()] == [[], []]


def test_token_round_trip_matches_tiktoken_and_restores_text(spark, tmp_path, library):
    long_texts = [
        generate_text(1, 200_000),
        "a" * 20_001,
        " " * 5_000 + "x",
        "=-" * 3_000,
    ]
    texts = (
        EDGE_CASE_TEXTS * 2
        + long_texts
        + [row["text"] for row in read_sample_rows("documents")]
    )
    actual = collect_by_id(
        jobs.token_round_trip(spark, write_documents(tmp_path, texts))
    )
    for doc_id, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        serialized_ids = ",".join(map(str, ids))
        digests = (
            sha256(value.encode()).hexdigest() for value in (serialized_ids, text or "")
        )
        assert actual[doc_id] == (doc_id, len(ids), *digests)


def test_encode_is_independent_of_block_size_and_avoids_shuffle(
    spark, vocabulary, library
):
    texts = EDGE_CASE_TEXTS + [generate_text(seed, 30) for seed in range(20)]
    ids = bpe.encode("text", vocabulary, block_bytes=500)
    encoded = make_documents_df(spark, texts).coalesce(1).withColumn("ids", ids)
    assert "Exchange" not in get_physical_plan(encoded)
    assert all(
        row.ids == library.encode_ordinary(row.text or "") for row in encoded.collect()
    )


def test_unknown_ids_decode_to_null(spark, vocabulary, library):
    rows = [
        (library.encode_ordinary("hé"),),
        ([],),
        (None,),
        ([1, None],),
        ([-1],),
        ([10**6],),
    ]
    ids = spark.createDataFrame(rows, "ids array<int>").coalesce(1)
    decoded = [row[0] for row in ids.select(bpe.decode("ids", vocabulary)).collect()]
    assert decoded == ["hé".encode(), b"", None, None, None, None]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
