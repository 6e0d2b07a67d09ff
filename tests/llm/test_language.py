import re
from collections import Counter
from zlib import crc32

import pytest

from sitebook.llm import jobs, language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_sample_rows,
    write_documents,
)
from tests.support import get_sample_dir

# Synthetic sentences.
TRAINING_TEXTS = {
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft in den wald",
    "en": "the quick brown fox jumps over the lazy dog and runs into the woods with them",
    "ru": "быстрая рыжая лиса прыгает через ленивую собаку и убегает в лес",
}


def build_ngram_profile(text: str, size: int) -> list[str]:
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_detect_language(text: str, size: int) -> tuple[str, float]:
    text_profile = build_ngram_profile(text, size)
    distances = {}
    for lang, training_text in TRAINING_TEXTS.items():
        lang_profile = build_ngram_profile(training_text, size)
        rank_diffs = (
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
            for rank, ngram in enumerate(text_profile)
        )
        distances[lang] = sum(rank_diffs)
    best_lang = min(distances, key=distances.get)
    return best_lang, pytest.approx(
        1 - distances[best_lang] / (size * len(text_profile))
    )


def test_scores_match_reference_out_of_place_distance(spark):
    training_rows = [
        *TRAINING_TEXTS.items(),
        (None, "zzz zzz"),
        ("xx", None),
        ("yy", "123"),
    ]
    training = spark.createDataFrame(training_rows, "lang string, text string")
    prediction = language.detect_language(
        "text", language.learn_profiles(training, size=40)
    )
    texts = [
        "The DOG, and 2 foxes!",
        "Über den Wald",
        "лиса",
        "日本語",
        "and the " * 100_000,
    ]
    non_alpha_texts = [None, "", " ", "12 + 3", "😀", "\u0301"]
    predictions = make_documents_df(spark, texts + non_alpha_texts).select(
        "text", prediction
    )
    expected = {text: reference_detect_language(text, 40) for text in texts}
    assert dict(predictions.collect()) == expected | dict.fromkeys(
        non_alpha_texts, ("und", 0.0)
    )


def test_predicts_language_of_held_out_documents(spark):
    predictions = collect_by_id(
        jobs.language_predictions(spark, get_sample_dir("sf0.01"))
    )
    documents = read_sample_rows("documents")
    held_out = [row for row in documents if crc32(str(row["doc_id"]).encode()) % 4 == 2]
    assert len(predictions) == len(documents)
    assert {key for key, row in predictions.items() if row.held_out} == {
        r["doc_id"] for r in held_out
    }
    num_correct = sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    )
    assert num_correct >= 0.97 * len(held_out)


def test_held_out_documents_do_not_leak_into_training(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 3
    langs = [
        "leak" if crc32(str(doc_id).encode()) % 4 == 2 else "seen"
        for doc_id in range(len(texts))
    ]
    predictions = jobs.language_predictions(
        spark, write_documents(tmp_path, texts, lang=langs)
    ).collect()
    assert {row.lang_pred for row in predictions} == {"seen", "und"}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_language_is_undetermined_without_training_labels(spark, tmp_path):
    predictions = jobs.language_predictions(
        spark, write_documents(tmp_path, EDGE_CASE_TEXTS)
    ).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("und", 0.0)}
