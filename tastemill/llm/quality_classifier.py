"""Score document quality with a k-nearest-neighbors classifier in a latent semantic space.

The features are words, word shapes (such as "Aa," or "A!"), and indicators of repetition and short
length. The space is spanned by the top singular vectors of the training examples' term matrix,
as in Deerwester et al., "Indexing by Latent Semantic Analysis" (1990). The training vectors are
broadcast, and every document is compared with all of them, one block of documents at a time.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tastemill.llm.batches import (
    binary_array,
    byte_view,
    map_texts,
    pad_texts,
    run_start_mask,
)
from tastemill.llm.shingles import Hashes, lower_case_words, shingle_sets, word_hashes
from tastemill.sources.scratch import materialize

_WORD_TERMS, _SHAPE_TERMS = 512, 256
_WORD_COUNT_THRESHOLDS = np.array([2, 4, 8, 16, 32, 64])
_NUM_FEATURES = _WORD_TERMS + _SHAPE_TERMS + 2 + len(_WORD_COUNT_THRESHOLDS)

# Vocabulary and word count are weaker quality signals than word shapes and repetition.
_WORD_WEIGHT, _SHORTNESS_WEIGHT = 0.25, 0.04

# Number of cosine similarities computed at once, sized so that a block fits in the CPU cache.
_COSINES_PER_BLOCK = 1 << 19
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KnnConfig:
    """Hyperparameters for the k-NN classifier.

    Training uses at most `most_examples` labelled documents, sampled by id hash. This bounds the
    data collected and broadcast: about 3 kB and `8 * dimensions` bytes per example, respectively.
    Votes are weighted by cosine similarity raised to `sharpness`, so that a few close examples of a
    rare kind of low-quality text aren't outvoted by distant high-quality ones.
    """

    most_examples: int = 8192
    dimensions: int = 48
    neighbors: int = 9
    sharpness: int = 12

    def __post_init__(self) -> None:
        if min(self.most_examples, self.dimensions, self.neighbors) < 1:
            raise ValueError("most_examples, dimensions and neighbors must be positive")


@dataclass(frozen=True)
class KnnModel:
    """A fitted model: the LSA projection and the training examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbors: int
    sharpness: int

    def vectors(self, texts: pa.Array) -> np.ndarray:
        """Return the texts' unit vectors in the latent space."""
        return _unit_rows(term_matrix(texts) @ self.projection)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbors."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = self.vectors(texts)
        block_size = max(_COSINES_PER_BLOCK // len(self.labels), 1)
        blocks = (
            vectors[start : start + block_size]
            for start in range(0, len(vectors), block_size)
        )
        return np.concatenate([self._vote(block @ self.examples.T) for block in blocks])

    def _vote(self, similarities: np.ndarray) -> np.ndarray:
        kth = -min(self.neighbors, len(self.labels))
        threshold = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        doc_idx, neighbor_idx = np.divmod(
            np.flatnonzero(similarities >= threshold), len(self.labels)
        )
        weights = similarities[doc_idx, neighbor_idx] ** self.sharpness
        weighted_votes = np.bincount(
            doc_idx, weights * self.labels[neighbor_idx], len(similarities)
        )
        total_weights = np.bincount(doc_idx, weights, len(similarities))
        # Round off floating-point noise, which varies with the block shape.
        return np.round(
            weighted_votes / np.where(total_weights > 0, total_weights, 1), 9
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: KnnConfig = KnnConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> KnnModel:
    """Fit the classifier on the documents that have a label from 0 to 1 in `labels`.

    Null ids and null labels are ignored. Rows are deduplicated by id, using the mean label and the
    lexicographically smallest text. Sampling the examples shuffles only ids, not text.
    """
    valid_labels = (
        labels.select(key, col(label).cast("double")).toDF("id", "label").dropna()
    )
    texts = docs.select(key, text).toDF("id", "text")
    matched_labels = (
        valid_labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts, "id", "left_semi")
    )
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("id"), "id").limit(config.most_examples)
    )
    examples = texts.join(broadcast(sampled_labels), "id").groupBy("id", "label")
    examples = examples.agg(F.min("text").alias("text"))

    def encode_features(text_batch: pa.Array) -> pa.Array:
        features = term_matrix(text_batch).astype(np.float32)
        return binary_array(
            features.ravel(), np.arange(len(text_batch) + 1) * _NUM_FEATURES
        )

    table = examples.withColumn(
        "text", map_texts("text", encode_features, "binary")
    ).toArrow()
    table = table.sort_by("id")
    features = (
        byte_view(table["text"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, _NUM_FEATURES)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        (features.T @ features).astype(np.float64)
    )
    projection = eigenvectors[:, eigenvalues > 1e-6 * eigenvalues[-1]][
        :, -config.dimensions :
    ]
    vectors = _unit_rows((features @ projection.astype(np.float32)).astype(np.float64))
    train_labels = table["label"].to_numpy()
    return KnnModel(
        projection, vectors, train_labels, config.neighbors, config.sharpness
    )


def score_quality(docs: DataFrame, model: KnnModel, *, text: str = "text") -> DataFrame:
    """Add a quality `score` from 0 to 1 for each row's full text, without a shuffle.

    All examples tied with the k-th neighbor also vote. Null or empty text matches the shortest
    examples. Text similar to no example scores 0. If the model has no examples, all rows score 0.5.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(KnnModel(**broadcast_model.value).scores(texts))

    return docs.withColumn("score", map_texts(text, score_batch, "double"))


def term_matrix(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square roots of its normalized hashed term frequencies."""
    words = lower_case_words(texts)
    word_counts = words.counts()[:, None]
    repeated_trigrams = np.maximum(
        word_counts - 2 - shingle_sets(words, 3).counts()[:, None], 0
    )
    consecutive_repeats = words.where(
        ~run_start_mask(words.values) & ~run_start_mask(words.owners())
    ).counts()
    counts = [
        _WORD_WEIGHT * _histogram(words, _WORD_TERMS),
        _histogram(_shapes(texts), _SHAPE_TERMS),
        repeated_trigrams,
        consecutive_repeats[:, None],
    ]
    length_features = _SHORTNESS_WEIGHT * (word_counts < _WORD_COUNT_THRESHOLDS)
    return np.sqrt(
        np.hstack([np.hstack(counts) / np.maximum(word_counts, 1), length_features])
    )


def _shapes(texts: pa.Array) -> Hashes:
    """Hash word shapes, collapsing runs of same-case letters, digits or a repeated character."""
    shape_lookup = np.arange(256, dtype=np.uint8)
    shape_lookup[0x80:] = ord("a")
    for char_class in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        shape_lookup[list(char_class.encode())] = ord(char_class[0])
    data, offsets = byte_view(pad_texts(texts))
    run_starts = np.flatnonzero(run_start_mask(shapes := shape_lookup[data]))
    return word_hashes(shapes[run_starts], np.searchsorted(run_starts, offsets))


def _histogram(hashes: Hashes, num_buckets: int) -> np.ndarray:
    flat_idx = hashes.owners() * num_buckets + (
        hashes.values % np.uint64(num_buckets)
    ).view(np.int64)
    return np.bincount(flat_idx, minlength=len(hashes.counts()) * num_buckets).reshape(
        -1, num_buckets
    )


def _unit_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-9)
