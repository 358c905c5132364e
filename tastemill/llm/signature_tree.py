"""Find similar pairs of sets within a tile, using a dual traversal of their signature tree.

Each leaf stores one set as a bitmap. Each internal node stores the bitwise OR of its descendants'
bitmaps and the range of their sizes. A pair of nodes gives an upper bound on the overlap of any two
sets below them, and the pair is pruned if that bound is too low. Every token shared by two sets in
the tile has a dedicated bit, so at the leaves the bound equals the exact overlap.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from tastemill.llm.shingles import Hashes

_FAN_OUT = 4

# Maximum number of node pairs per traversal batch. Batches are smaller when the bitmaps are wide.
_PAIRS_PER_STEP = 1024
_WORDS_PER_STEP = 1 << 19


class Links(NamedTuple):
    """Parallel arrays: the indices of two similar sets, and the number of tokens they share."""

    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


class _TreeLevel(NamedTuple):
    """The nodes at one level: OR-combined bitmap, minimum set size, and maximum bit count per set."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> Self:
        starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        return type(self)(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


class SignatureTree:
    """A tree over sets with the given `sizes`. `tokens` may omit tokens that occur in only one set.

    Attributes:
        compared: The number of node pairs whose bitmaps have been compared so far.
    """

    def __init__(self, sizes: np.ndarray, tokens: Hashes) -> None:
        # Similar sets tend to share their minimum token, so sorting by it puts them in one subtree.
        self._order = np.lexsort(
            (sizes, np.minimum.reduceat(tokens.values, tokens.bounds[:-1]))
        )
        bitmaps = _bitmaps(tokens)[self._order]
        self._levels = [_TreeLevel(bitmaps, sizes[self._order], _bit_counts(bitmaps))]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())
        self._step = min(_PAIRS_PER_STEP, _WORDS_PER_STEP // bitmaps.shape[1] + 1)
        self.compared = 0

    def links(self, percent: int, groups: np.ndarray) -> Iterator[Links]:
        """Yield the pairs from different groups with a Jaccard similarity of at least `percent`.

        The caller may merge `groups` in place between batches to skip pairs within a merged group.
        """
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            is_cross_group = self._spans_groups(height, left, right, groups)
            left, right, overlap = self._promising(
                height, left[is_cross_group], right[is_cross_group], percent
            )
            if height:
                left, right = self._child_pairs(height, left, right)
                for start in range(0, len(left), self._step):
                    batch = slice(start, start + self._step)
                    stack.append((height - 1, left[batch], right[batch]))
            elif len(left):
                yield Links(self._order[left], self._order[right], overlap)

    def _spans_groups(
        self, height: int, left: np.ndarray, right: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        leaf_groups = groups[self._order]
        starts = np.arange(0, len(groups), _FAN_OUT**height)
        min_group = np.minimum.reduceat(leaf_groups, starts)
        max_group = np.maximum.reduceat(leaf_groups, starts)
        return np.minimum(min_group[left], min_group[right]) < np.maximum(
            max_group[left], max_group[right]
        )

    def _promising(
        self, height: int, left: np.ndarray, right: np.ndarray, percent: int
    ) -> Links:
        """Prune the pairs whose overlap upper bound is too low, first by size and then by bitmap."""
        level = self._levels[height]

        def prune(pairs: Links) -> Links:
            sizes = (
                np.maximum(level.smallest[side], pairs.overlap) for side in pairs[:2]
            )
            meets_threshold = 100 * pairs.overlap >= percent * (
                sum(sizes) - pairs.overlap
            )
            return Links(*(values[meets_threshold] for values in pairs))

        size_bound = np.minimum(level.largest[left], level.largest[right])
        left, right, size_bound = prune(Links(left, right, size_bound))
        self.compared += len(left)
        bitmap_bound = _bit_counts(level.bitmaps[left] & level.bitmaps[right])
        return prune(Links(left, right, np.minimum(size_bound, bitmap_bound)))

    def _child_pairs(
        self, height: int, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        left = (left[:, None] * _FAN_OUT + left_offsets).ravel()
        right = (right[:, None] * _FAN_OUT + right_offsets).ravel()
        is_valid = (left <= right) & (right < len(self._levels[height - 1].bitmaps))
        return left[is_valid], right[is_valid]


def _bitmaps(tokens: Hashes) -> np.ndarray:
    _, token_ids, frequencies = np.unique(
        tokens.values, return_inverse=True, return_counts=True
    )
    token_to_bit = np.cumsum(frequencies > 1)
    is_shared = frequencies[token_ids] > 1
    bits = token_to_bit[token_ids[is_shared]]
    set_ids = tokens.owners()[is_shared]
    bitmaps = np.zeros((len(tokens.counts()), token_to_bit[-1] // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_ids, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitmaps


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
