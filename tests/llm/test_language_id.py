"""Test language profiles and distances against a Python reference, and check held-out accuracy."""

import unicodedata
from collections import Counter

import pytest

from tastemill.llm import language_id, queries
from tastemill.llm.language_id import identify_languages, learn_profiles
from tests.llm.corpus import documents, generate_text, unruly_rows
from tests.support import assert_same_rows, tuples

LABELLED_ROWS = [
    (n, generate_text(n, 80, lang), lang) for n in range(20) for lang in ("en", "de")
]


def build_ngram_profile(texts, length):
    lowercase_chars = (character.lower()[0] for character in " ".join(texts))
    normalized_text = "".join(
        c if unicodedata.category(c)[0] in "LM" else " " for c in lowercase_chars
    )
    words = [f" {word} " for word in normalized_text.split()]
    counts = Counter(
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :length
    ]


def test_matches_brute_force(spark):
    ranks_by_lang = {}
    for lang in ("de", "en"):
        ngrams = build_ngram_profile(
            [row[1] for row in LABELLED_ROWS if row[2] == lang], 150
        )
        ranks_by_lang[lang] = {ngram: rank for rank, ngram in enumerate(ngrams)}

    def predict_language(text):
        if not any(map(str.isalpha, text)):
            return "und", 0.0
        doc_profile = list(enumerate(build_ngram_profile([text], 40)))
        distance, lang = min(
            (
                sum(
                    abs(lang_ranks[ngram] - rank) if ngram in lang_ranks else 150
                    for rank, ngram in doc_profile
                ),
                lang,
            )
            for lang, lang_ranks in ranks_by_lang.items()
        )
        return lang, 1 - distance / (150 * len(doc_profile))

    cjk_chars = "".join(map(chr, range(0x4E00, 0x5E00)))
    rows = [
        *unruly_rows(),
        (7, generate_text("new", 30, "de")),
        (8, cjk_chars + " the other"),
    ]
    profiles = learn_profiles(
        documents(spark, [*LABELLED_ROWS, (0, "unlabelled", None)]), 150
    )
    predictions = identify_languages(
        documents(spark, rows), profiles, document_ngrams=40
    )
    expected = [(row[0], *predict_language(row[1] or "")) for row in rows]
    assert_same_rows(predictions.select("doc_id", "lang_pred", "score"), expected)


def test_empty_training_set_and_tie_breaking(spark):
    docs = documents(spark, [(1, "words", "b"), (2, "words", "a"), (3, "123", "c")])
    for train_df, expected in ((docs.limit(0), ("und", 0.0)), (docs, ("a", 1.0))):
        predictions = identify_languages(docs.limit(1), learn_profiles(train_df))
        assert tuples(predictions.select("lang_pred", "score")) == [expected]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        learn_profiles(documents(spark, LABELLED_ROWS))


def test_held_out_accuracy(spark, medium_dir):
    predictions = queries.identify_document_languages(spark, medium_dir).where(
        "held_out"
    )
    rows = predictions.join(
        queries.read_documents(spark, medium_dir), "doc_id"
    ).collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows) > 200
