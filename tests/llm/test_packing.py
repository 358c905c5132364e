"""Test that sequence packing preserves each document's token IDs in order and picks optimal cuts."""

import random
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tastemill.llm import packing
from tastemill.llm.packing import PackingConfig, best_cuts, pack, sequences
from tastemill.llm.queries import PACKING_TOKENIZER
from tastemill.llm.spans import tokenizer_path
from tastemill.session import session_settings
from tests.llm.corpus import documents, generate_text, unruly_rows


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(packing, "RUN_BYTES", 30_000)
    monkeypatch.setattr(packing, "BLOCK_BYTES", 20_000)


def collect_sorted(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def decode_token_ids(piece):
    return np.frombuffer(piece.ids, "<u4").tolist()


def test_cut_cost_matches_brute_force_minimum():
    rng = random.Random(0)
    for _ in range(200):
        positions = list(accumulate((rng.randint(1, 10) for _ in range(9)), initial=0))
        penalties = {position: rng.choice([0, 2, 15]) for position in positions}

        def compute_cost(cuts):
            lengths = [end - start for start, end in pairwise(cuts)]
            padding = (
                sum(10 - length for length in lengths)
                if max(lengths) <= 10
                else float("inf")
            )
            return padding + sum(penalties[cut] for cut in cuts[1:])

        interior_cut_sets = (
            cuts for count in range(9) for cuts in combinations(positions[1:-1], count)
        )
        actual_cuts = best_cuts(positions, list(penalties.values()), 10)
        assert compute_cost(actual_cuts) == min(
            compute_cost([0, *cuts, positions[-1]]) for cuts in interior_cut_sets
        )


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("length", [7, 2048])
def test_round_trip(spark, path, length):
    rows = [
        *unruly_rows(),
        *((1000 + n, generate_text(n, 5 * n)) for n in range(1, 100)),
    ]
    pieces = collect_sorted(pack(documents(spark, rows), path, PackingConfig(length)))

    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in sequence))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= length

    reconstructed_docs = []
    for piece in pieces:
        if piece.start == 0:
            reconstructed_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed_docs[-1][0],
            len(reconstructed_docs[-1][2]),
        )
        assert piece.length == len(decode_token_ids(piece)) > 0
        reconstructed_docs[-1][2].extend(decode_token_ids(piece))

    tokenizer = Tokenizer.from_file(path)
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    expected_ids = [
        tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1]
        for row in sorted_rows
    ]
    assert reconstructed_docs == [
        (row[0], len(token_ids), token_ids)
        for row, token_ids in zip(sorted_rows, expected_ids)
    ]


def test_splits_at_sentence_boundaries_with_low_padding(spark, path):
    docs = documents(spark, [(n, generate_text(n, 10 * n)) for n in range(1, 120)])
    pieces = collect_sorted(pack(docs, path))
    num_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.97 * 2048 * num_sequences

    tokenizer = Tokenizer.from_file(path)
    non_final_pieces = [
        piece for piece in pieces if piece.start + piece.length < piece.doc_tokens
    ]
    assert non_final_pieces and {
        tokenizer.decode(decode_token_ids(piece)[-1:]) for piece in non_final_pieces
    } <= {".", "\n"}


def test_high_penalties_prevent_document_splits(spark, path):
    docs = documents(spark, [(n, generate_text(n, 200)) for n in range(40)])
    config = PackingConfig(sentence_penalty=10**6, mid_sentence_penalty=10**6)
    assert pack(docs, path, config).count() == 40


@pytest.mark.usefixtures("small_blocks")
def test_result_is_independent_of_partitioning_and_batch_size(spark, path):
    docs = documents(spark, [(n * n, generate_text(n)) for n in range(300)])
    expected = collect_sorted(pack(docs, path))
    assert len({piece.sequence_id >> 32 for piece in expected}) > 3
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, conf_overrides):
        assert collect_sorted(pack(docs.repartition(5), path)) == expected


def test_sequences_are_padded(spark, path):
    pieces_df = pack(documents(spark, [(2, "!"), (1, None)]), path, PackingConfig(5))
    (sequence,) = sequences(pieces_df, 5, pad_id=9).collect()
    assert (sequence.piece_lengths, decode_token_ids(sequence)) == (
        [1, 2],
        [1, 0, 1, 9, 9],
    )
