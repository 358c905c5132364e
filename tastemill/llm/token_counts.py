"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word is a linked list of symbols, with its mergeable adjacent pairs in a min-heap. The
lowest-rank pair is merged until none remain. The token count is the initial number of symbols minus
the number of merges.
"""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tastemill.llm.batches import lengths_to_offsets, map_texts
from tastemill.llm.spans import Pretokenizer, SpanSplitter, SpanCache, load_tokenizer

# Larger slices have fewer distinct spans per byte.
_SLICE_BYTES = 4 << 20

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, *, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the number of tokens a BPE tokenizer produces for the full text.

    BOS and EOS tokens are excluded. A special token that appears in the text counts as one token,
    and null or empty text counts as zero. Rows are processed independently, without a shuffle, so
    duplicate rows get the same count. Runs in O(n log n) for a word of n characters.

    Raises ValueError if the tokenizer file does not define a plain BPE tokenizer.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_file)
    split_spans = SpanSplitter(tokenizer)
    get_span_counts = SpanCache(_SpanTokenCounter(tokenizer))

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        spans = split_spans(texts)
        counts = np.array(get_span_counts(spans.distinct), np.int64)[spans.indices]
        return pa.array(np.diff(lengths_to_offsets(counts)[spans.bounds]))

    return docs.withColumn(
        "n_tokens", map_texts(text, count_batch_tokens, "bigint", _SLICE_BYTES)
    )


def count_bpe_symbols(word: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Return the number of symbols left after all BPE merges. Ties merge leftmost first."""
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(word)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    # The empty string is the sentinel for both ends of the list and a tombstone for merged symbols.
    symbols, length = [*word, ""], len(word)
    prev_indices = list(range(-1, length))
    next_indices = list(range(1, length + 1))
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        length -= 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        successor = next_indices[left] = next_indices[right]
        prev_indices[successor] = left
        if (rank := get_rank((symbols[prev_indices[left]], merged))) is not None:
            heappush(heap, (rank, prev_indices[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return length


class _SpanTokenCounter:
    """Counts the BPE tokens in a text span."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added = config["added_tokens"]
        unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name for name in _UNSUPPORTED_TOKEN_OPTIONS if any(t[name] for t in added)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"Cannot count for a {model['type']} tokenizer with {unsupported}"
            )

        self._words_of = Pretokenizer(tokenizer)
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self._word_end = model["end_of_word_suffix"] or ""
        self._alphabet = {
            s for s in model["vocab"] if len(s.removesuffix(self._word_end)) == 1
        }
        longest_first = sorted(
            (token["content"] for token in added), key=len, reverse=True
        )
        self._added_token = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )

    def __call__(self, span: str) -> int:
        segments = self._added_token.split(span)
        count = len(segments) - 1
        for segment in filter(None, segments):
            for word in self._words_of(segment):
                symbols = [*word[:-1], word[-1] + self._word_end]
                if not self._alphabet.issuperset(symbols):
                    symbols = [symbol for symbol in symbols if symbol in self._alphabet]
                count += count_bpe_symbols(symbols, self._ranks)
        return count
