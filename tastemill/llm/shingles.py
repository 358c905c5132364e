"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.batches import (
    lengths_to_offsets,
    byte_view,
    pad_texts,
    ranges,
    run_start_mask,
)

# The multipliers of the SplitMix64 finalizer, and 2^64 divided by the golden ratio.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Hashes(NamedTuple):
    """A ragged array of hashes: text `i` has `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of hashes per text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def where(self, mask: np.ndarray) -> Self:
        """Filter the hashes by a boolean mask."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.bounds))

    def digests(self, seed: int) -> np.ndarray:
        """Combine each text's hashes into one order-independent digest."""
        prefix_sums = np.cumulative_sum(
            mix64(self.values + np.uint64(seed)), include_initial=True
        )
        return np.diff(prefix_sums[self.bounds]).view(np.int64)

    def to_lists(self) -> pa.Array:
        """Return an `ARRAY<BIGINT>` for each text."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lower_case_words(texts: pa.Array) -> Hashes:
    """Hash each text's words in order, after ASCII lowercasing."""
    return word_hashes(*byte_view(pad_texts(pc.ascii_lower(texts))))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> Hashes:
    """Hash the words in a byte buffer of padded texts, eight bytes at a time."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = word_bounds[::2]
    lengths = word_bounds[1::2] - word_bounds[::2]
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(chunks) + remaining.view(np.uint64) * _GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    if len(long_words := np.flatnonzero(lengths > 8)):
        tail_counts = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, tail_counts)
        tail_offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = hash_chunks(
            starts[word_ids] + tail_offsets, lengths[word_ids] - tail_offsets
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
    return Hashes(hashes, np.searchsorted(starts, bounds))


def shingle_sets(words: Hashes, width: int) -> Hashes:
    """Return each text's sorted, distinct `width`-word shingles. Shorter non-empty texts get one."""
    counts = words.counts()
    # Zero padding between texts completes the single shingle of a short text.
    starts = words.bounds[:-1] + width * np.arange(len(counts))
    padded = np.zeros(len(words.values) + width * (len(counts) + 1), np.uint64)
    padded[ranges(starts, counts)] = words.values
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes *= _GOLDEN_GAMMA
        window_hashes += padded[offset : offset + len(window_hashes)]

    shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    values = mix64(window_hashes[ranges(starts, shingle_counts)])
    bounds = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[bounds[:-1][shingle_counts > 0]] = True
    return Hashes(values, bounds).where(is_first)
