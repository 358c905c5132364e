"""Pack tokenized documents, in order, into fixed-length training sequences.

Splitting at a document boundary is free, while splitting at a sentence boundary incurs a penalty.
Dynamic programming selects the cut points that minimize padding plus penalties. The best start for
a sequence is a sliding-window minimum, which a monotonic queue provides in amortized constant time.

Documents are shuffled once, into runs of consecutive ids. Each task tokenizes and packs one block
of a run at a time, so memory usage doesn't grow with the corpus. Cuts are optimal within each block.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tastemill.llm import batches
from tastemill.llm.batches import (
    binary_array,
    lengths_to_offsets,
    byte_view,
    ranges,
    sanitize_text,
)
from tastemill.llm.runs import Runs
from tastemill.llm.spans import SpanSplitter, SpanEncoder, SpanCache, load_tokenizer
from tastemill.partitioning import repartition_by_key

# A block's last sequence is half empty on average, which is about 0.1% of a block of this size.
RUN_BYTES = 2 << 20
BLOCK_BYTES = 4 << 20

_ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = (
    "id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, "
    "ids BINARY"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, and penalties for splitting a document.

    Penalties are measured in padding tokens. A sentence longer than `longest_whole_sentence` tokens
    may also be split mid-sentence, at multiples of that length.
    """

    length: int = 2048
    end_id: int = 1
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 256
    longest_whole_sentence: int = 128

    def __post_init__(self) -> None:
        if self.length < 1 or self.longest_whole_sentence < 1:
            raise ValueError("length and longest_whole_sentence must be positive")


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    config: PackingConfig = PackingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents and return one row per piece (the part of a document within one sequence).

    Each row has the integer document id `key`, the piece's `start` in the document, its `length`,
    the document's `doc_tokens`, the `sequence_id`, the `offset` in that sequence, and the token
    `ids` as little-endian uint32. Sequence ids increase with document ids but aren't contiguous.

    Null or empty text yields only the end-of-document token, and long text spans several sequences.
    Null ids sort first. Rows with duplicate ids are packed consecutively, ordered by text. Other
    columns are ignored. The result is independent of the input partitioning.
    """
    batches.prefer_small_batches(docs.sparkSession)
    packer = _Packer(load_tokenizer(docs.sparkSession, tokenizer_file), config)
    run_id = Runs(docs, key, text, RUN_BYTES).number(key)
    input_df = docs.select(run_id, col(key).cast("bigint"), sanitize_text(text)).toDF(
        "run", "id", "text"
    )
    sorted_df = repartition_by_key(input_df, "run").sortWithinPartitions(
        "run", "id", "text"
    )
    return sorted_df.mapInArrow(packer.pack_runs, _PIECE_SCHEMA).withColumnRenamed(
        "id", key
    )


def sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Aggregate pieces into rows of `sequence_id`, `piece_lengths` and `ids` padded to `length`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    ids = rpad(
        concatenated_ids,
        length * _ID_TYPE.itemsize,
        lit(np.array(pad_id, _ID_TYPE).tobytes()),
    )
    lengths = sorted_pieces["length"].alias("piece_lengths")
    return pieces.groupBy("sequence_id").agg(lengths, ids.alias("ids"))


def best_cuts(positions: list[int], penalties: list[int], length: int) -> list[int]:
    """Select the cuts from ascending `positions` that minimize total padding plus penalties.

    The first and last positions are always cuts. Adjacent positions must be at most `length` apart.
    """
    # The token count up to a position is the same for any cuts, so each sequence can be charged its
    # full length instead of its padding. The queue holds feasible starts in ascending cost order.
    queue = deque([(0, positions[0], 0)])
    backpointers = [0]
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - length:
            queue.popleft()
        cost, _, start = queue[0]
        backpointers.append(start)
        cost += length + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(backpointers[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


class _Packer:
    """Tokenizes and packs a partition sorted by `run`, `id` and `text`."""

    def __init__(self, tokenizer: Tokenizer, config: PackingConfig) -> None:
        self._definition = tokenizer.to_str()
        self._packing = config
        self._cut = SpanSplitter(tokenizer)
        max_token_id = max(config.end_id, *tokenizer.get_vocab().values())
        token_texts = [
            tokenizer.decode([token_id]) for token_id in range(max_token_id + 1)
        ]
        self._ends_line = np.array([text.endswith("\n") for text in token_texts])
        self._is_stop = np.array(
            [text.rstrip("\"')]").endswith(tuple(".!?…")) for text in token_texts]
        )
        self._starts_word = np.array([text.startswith(" ") for text in token_texts])

    def pack_runs(
        self, record_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the pieces of each block. Each run uses a separate range of sequence ids."""
        yield from self._pack_blocks(record_batches)
        batches.release_unused_memory()

    def _pack_blocks(
        self, record_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        span_cache = None
        for run_id, blocks in groupby(_blocks(record_batches), itemgetter(0)):
            span_cache = span_cache or SpanCache(
                SpanEncoder(Tokenizer.from_str(self._definition))
            )
            sequence_id = run_id << 32
            for _, block in blocks:
                yield (pieces := self._pack_block(block, span_cache, sequence_id))
                sequence_id = pieces["sequence_id"][-1].as_py() + 1

    def _pack_block(
        self, block: pa.RecordBatch, span_cache: SpanCache, first_sequence_id: int
    ) -> pa.RecordBatch:
        ids, doc_offsets = self._tokenize(block["text"], span_cache)
        positions, penalties = self._allowed_cuts(ids, doc_offsets)
        cuts = np.array(
            best_cuts(positions.tolist(), penalties.tolist(), self._packing.length)
        )

        piece_offsets = np.union1d(cuts, doc_offsets)
        starts = piece_offsets[:-1]
        doc_idx, sequence_idx = (
            np.searchsorted(offsets, starts, "right") - 1
            for offsets in (doc_offsets, cuts)
        )
        return pa.record_batch(
            {
                "id": block["id"].take(doc_idx),
                "start": starts - doc_offsets[doc_idx],
                "length": np.diff(piece_offsets),
                "doc_tokens": np.diff(doc_offsets)[doc_idx],
                "sequence_id": first_sequence_id + sequence_idx,
                "offset": starts - cuts[sequence_idx],
                "ids": binary_array(ids, piece_offsets),
            }
        )

    def _tokenize(
        self, texts: pa.Array, span_cache: SpanCache
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text offsets."""
        spans = self._cut(texts)
        end_token = np.array(self._packing.end_id, _ID_TYPE).tobytes()
        data, byte_offsets = byte_view(
            pa.array([*span_cache(spans.distinct), end_token], pa.binary())
        )
        token_offsets = byte_offsets // _ID_TYPE.itemsize
        indices = np.insert(spans.indices, spans.bounds[1:], len(spans.distinct))
        lengths = np.diff(token_offsets)[indices]
        ids = data.view(_ID_TYPE)[ranges(token_offsets[indices], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[spans.bounds + np.arange(len(spans.bounds))],
        )

    def _allowed_cuts(
        self, ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the positions at which a sequence may end, and the penalty for each."""
        config = self._packing
        is_boundary = np.zeros(len(ids) + 1, bool)
        is_boundary[1:] = self._ends_line[ids]
        after_terminator = np.flatnonzero(self._is_stop[ids[:-1]]) + 1
        is_boundary[after_terminator[self._starts_word[ids[after_terminator]]]] = True
        is_boundary[doc_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        step = min(config.longest_whole_sentence, config.length)
        chunk_counts = np.append(-(-np.diff(boundaries) // step), 1)
        chunk_idx = ranges(np.zeros_like(chunk_counts), chunk_counts)
        positions = np.repeat(boundaries, chunk_counts) + step * chunk_idx
        penalties = np.where(
            chunk_idx, config.mid_sentence_penalty, config.sentence_penalty
        )
        penalties[np.searchsorted(positions, doc_offsets)] = 0
        return positions, penalties


def _blocks(
    record_batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each run into blocks of bounded size, independent of Arrow batch boundaries."""

    def iter_block_slices() -> Iterator[tuple[int, int, pa.RecordBatch]]:
        run_id, run_bytes = None, 0
        for batch in record_batches:
            for run_slice in batches.equal_stretches(batch["run"].to_numpy()):
                run_batch = batch[run_slice]
                if run_id != run_batch["run"][0].as_py():
                    run_id, run_bytes = run_batch["run"][0].as_py(), 0
                byte_offsets = run_bytes + lengths_to_offsets(
                    batches.row_weights(run_batch["text"])
                )
                block_ids = byte_offsets[:-1] // BLOCK_BYTES
                run_bytes = byte_offsets[-1]
                for block_slice in batches.equal_stretches(block_ids):
                    yield run_id, block_ids[block_slice.start], run_batch[block_slice]

    for (run_id, _), block_slices in groupby(iter_block_slices(), itemgetter(0, 1)):
        yield run_id, pa.concat_batches([batch for _, _, batch in block_slices])
