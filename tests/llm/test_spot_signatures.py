"""Tests for spot signatures, Jaccard similarity and matching against a pure Python reference."""

from itertools import combinations

import pytest
import regex

from tastemill.llm import prefix_index, spot_signatures
from tastemill.llm.spot_signatures import (
    Spots,
    measure_edit_sensitivity,
    match_fingerprints,
    with_fingerprints,
)
from tests.llm import corpus
from tests.llm.corpus import (
    assert_built_ins_only,
    documents,
    generate_text,
    unruly_rows,
)
from tests.support import assert_same_rows, tuples


def spots_of(text, spots=Spots()):
    words = regex.findall(r"[\pL\pM\pN]+", (text or "").lower()) or corpus.split_words(
        text
    )
    anchor_positions = [
        pos for pos, word in enumerate(words) if word in spots.anchors
    ] or range(len(words))
    signatures = set()
    for pos in anchor_positions:
        content_words = [
            word for word in words[pos + 1 : pos + 60] if word not in spots.anchors
        ]
        signatures.add(
            (
                words[pos],
                *content_words[spots.distance - 1 :: spots.distance][: spots.chain],
            )
        )
    return frozenset(signatures)


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.mark.parametrize("spots", [Spots(), Spots(("the", "of"), chain=3, distance=2)])
def test_fingerprints_match_iff_signatures_match(spark, spots):
    texts = [
        "The cat sat on the mat.",
        "Home | Login THE CAT, SAT ON THE MAT",
        "The cat ran",
    ]
    docs = documents(spark, [*unruly_rows(), *enumerate(texts)])
    rows = with_fingerprints(docs, spots).collect()
    expected = [spots_of(row.text, spots) for row in rows]
    assert [len(row.signatures) for row in rows] == [
        len(signatures) for signatures in expected
    ]
    for (a, signatures_a), (b, signatures_b) in combinations(zip(rows, expected), 2):
        assert (a.fingerprint == b.fingerprint) == (signatures_a == signatures_b)


@pytest.mark.parametrize("count", [1, 2, 200])
def test_edit_and_neighbor_similarity_across_run_boundaries(spark, monkeypatch, count):
    monkeypatch.setattr(spot_signatures, "RUN_BYTES", 2000)
    rows = [
        *((1000 + n // 2, generate_text(n // 3, 60)) for n in range(150)),
        *unruly_rows(),
    ][:count]
    rows = [row for row in rows if row[:2] != (None, None)]
    sorted_rows = sorted(
        rows, key=lambda row: (-(2**63) if row[0] is None else row[0], row[1] or "")
    )
    texts = [row[1] or "" for row in sorted_rows]
    expected = []
    for row, text, next_text in zip(sorted_rows, texts, [*texts[1:], texts[0]]):
        half = len(text) // 2
        edited_text = text[: len(text) - half] + next_text[:half]
        similarities = [
            jaccard(spots_of(text), spots_of(other))
            for other in (edited_text, next_text)
        ]
        expected.append(
            (
                row[0],
                len(text),
                edited_text,
                *similarities,
                *(value >= 0.8 for value in similarities),
            )
        )

    result = measure_edit_sensitivity(documents(spark, rows))
    assert_same_rows(result.drop("fingerprint", "edited_fingerprint"), expected)
    assert_built_ins_only(result)


@pytest.mark.parametrize("piece_tokens", [500, 250_000])
def test_matches_equal_brute_force(spark, monkeypatch, piece_tokens):
    monkeypatch.setattr(prefix_index, "PIECE_TOKENS", piece_tokens)
    texts = [corpus.edited(generate_text(n % 4, 100 + n), n % 7, n) for n in range(100)]
    texts += [texts[0], None, ""]
    membership_df, matches_df = match_fingerprints(
        with_fingerprints(documents(spark, enumerate(texts)))
    )

    signature_sets = {
        class_id: spots_of(texts[doc_id]) for doc_id, class_id in tuples(membership_df)
    }
    assert membership_df.count() == len(texts) and len(signature_sets) == len(
        set(map(spots_of, texts))
    )
    pairs = [
        (a, b, jaccard(signature_sets[a], signature_sets[b]))
        for a, b in combinations(sorted(signature_sets), 2)
    ]
    assert len(expected := [pair for pair in pairs if pair[2] >= 0.8]) > 20
    assert_same_rows(matches_df, expected)
    assert_built_ins_only(matches_df)
