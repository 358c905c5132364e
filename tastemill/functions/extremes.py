"""Per-task routines for finding the top-k and bottom-k dot products."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.vectors import to_matrix

RANKED_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "side": pa.string(),
        "place": pa.int32(),
        "target_id": pa.int64(),
        "priority": pa.int64(),
        "score": pa.float64(),
    }
)

_QUERIES_PER_PRODUCT = 128

# Target groups per requested result. With this many, few of a query's top k share a group.
_GROUPS_PER_PLACE = 8


def rank_stream(
    batches: Iterable[pa.RecordBatch], length: int, sides: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's `length` highest-scoring ('top') or lowest-scoring ('bottom') targets.

    Input must be sorted by `shelf` and `part`, with targets before queries. Only one target bucket
    is held in memory at a time. A query's `excluded` targets are skipped. Ties are broken by higher
    `priority`, then by lower id.
    """
    targets = loaded_tile = None
    for (*tile, is_query), keyed_batches in groupby(_stretches(batches), itemgetter(0)):
        group_batches = (batch for _, batch in keyed_batches)
        if not is_query:
            targets = pa.concat_batches(list(group_batches))
            loaded_tile = tile
        elif tile == loaded_tile:
            yield from _rank_bucket(group_batches, targets, length, sides)


def _stretches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch["shelf"], batch["part"], batch["query_id"].is_valid()]
        )
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        starts = np.union1d(boundaries, np.arange(0, len(batch), _QUERIES_PER_PRODUCT))
        for start, end in pairwise([*starts, len(batch)]):
            yield keys[start].tolist(), batch[start:end]


def _rank_bucket(
    queries: Iterable[pa.RecordBatch],
    targets: pa.RecordBatch,
    length: int,
    sides: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    targets = targets.sort_by([("priority", "descending"), ("target_id", "ascending")])
    target_vectors = to_matrix(targets["factors"]).astype(np.float64)
    for batch in queries:
        scores = to_matrix(batch["factors"]) @ target_vectors.T
        scores[_cells(batch["excluded"], targets["target_id"])] = np.nan
        for side in sides:
            rows, columns, ranks = _top_k_per_row(
                scores if side == "top" else -scores, length
            )
            result = {
                "query_id": batch["query_id"].take(rows),
                "side": pa.repeat(side, len(rows)),
                "place": ranks,
                "target_id": targets["target_id"].take(columns),
                "priority": targets["priority"].take(columns),
                "score": scores[rows, columns],
            }
            yield pa.record_batch(result, schema=RANKED_SCHEMA)


def _cells(id_lists: pa.Array, target_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the ids in `id_lists` that appear in `target_ids`."""
    columns = pc.index_in(pc.list_flatten(id_lists), target_ids)
    rows = pc.list_parent_indices(id_lists).filter(columns.is_valid())
    return rows.to_numpy(), columns.drop_null().to_numpy()


def _top_k_per_row(
    scores: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and rank of each row's top scores, breaking ties by lower column."""
    # The k-th largest group maximum is a cheap lower bound on the top k scores, used for pruning.
    height, width = scores.shape
    groups = min(_GROUPS_PER_PLACE * max(length, 1), width)
    maxima = np.fmax.reduce(
        scores[:, : width - width % groups].reshape(height, -1, groups), axis=1
    )
    kth = min(length, groups) - 1
    cutoffs = -np.nan_to_num(np.partition(-maxima, kth, axis=1)[:, kth], nan=np.inf)
    rows, columns = np.divmod(np.flatnonzero(scores >= cutoffs[:, None]), width)
    columns = columns[np.lexsort((-scores[rows, columns], rows))]
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
    in_top_k = ranks <= length
    return rows[in_top_k], columns[in_top_k], ranks[in_top_k]
