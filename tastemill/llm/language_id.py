"""Identify languages by rank-order profiles of character n-grams.

A profile ranks a language's most frequent n-grams. Each document is assigned the language with the
smallest out-of-place distance, as in Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994).
An n-gram is one to three characters of a lowercased word padded with a space on each side, and is
encoded losslessly as an integer with 21 bits per character.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from tastemill.llm import batches
from tastemill.llm.batches import lengths_to_offsets, run_start_mask
from tastemill.llm.frames import with_fields
from tastemill.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# Every task receives all profiles. More labels than this can't be languages and are rejected.
MOST_LANGUAGES = 250

_CHARACTER_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to `length` top n-grams per language, in descending order of frequency."""

    ngrams: dict[str, np.ndarray]
    length: int


class NgramCounts(NamedTuple):
    """N-gram counts per group of texts, stored as parallel arrays."""

    group: np.ndarray
    ngram: np.ndarray
    occurrences: np.ndarray


def learn_profiles(
    labeled_df: DataFrame,
    length: int = 2000,
    *,
    text: str = "text",
    language: str = "lang",
) -> LanguageProfiles:
    """Build a profile of each language's most frequent n-grams, ignoring rows with a null language.

    Counts are pre-aggregated before the shuffle, so a dominant language causes no skew. Duplicate
    rows are all counted. Frequency ties are broken by shorter n-gram, then by lower code points.
    """

    def count_ngrams(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice in batches.slices(batch["text"]):
                encoded = batch["lang"][row_slice].dictionary_encode()
                group, *counts = ngram_counts(
                    batch["text"][row_slice], encoded.indices.to_numpy()
                )
                labels = encoded.dictionary.take(group)
                yield pa.record_batch([labels, *counts], ["lang", "ngram", "n"])

    batches.prefer_small_batches(labeled_df.sparkSession)
    texts_df = labeled_df.select(
        col(language).cast("string"), batches.sanitize_text(text)
    )
    training_df = texts_df.toDF("lang", "text").dropna(subset="lang")
    partial_counts_df = training_df.mapInArrow(
        count_ngrams, "lang STRING, ngram BIGINT, n BIGINT"
    )
    totals_df = partial_counts_df.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    ranked_df = top_n_per_group(totals_df, ["lang"], [desc("n"), "ngram"], length)
    sorted_ngrams = sort_array(collect_list(struct("place", "ngram")))["ngram"]
    profiles = (
        ranked_df.groupBy("lang")
        .agg(sorted_ngrams)
        .orderBy("lang")
        .take(MOST_LANGUAGES + 1)
    )
    if len(profiles) > MOST_LANGUAGES:
        raise ValueError(
            f"The column {language} has more than {MOST_LANGUAGES} languages"
        )
    return LanguageProfiles(
        {label: np.array(ngrams) for label, ngrams in profiles}, length
    )


def identify_languages(
    docs_df: DataFrame,
    profiles: LanguageProfiles,
    *,
    document_ngrams: int = 300,
    text: str = "text",
) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score` (1 minus the normalized distance).

    N-grams are counted over the full text, and the top `document_ngrams` are compared. The result
    is "und" with score 0 if the text is null or has no letters, or if there are no profiles. Ties
    are broken by language name. Rows are classified independently, without a shuffle.
    """
    labels = pa.array([*profiles.ngrams, UNDETERMINED])

    def predict(texts: pa.Array) -> pa.Array:
        similarity = np.zeros((len(texts), len(labels)))
        if profiles.ngrams:
            similarity[:, :-1] = _likeness(texts, profiles, document_ngrams)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_idx = np.where(has_letter, similarity.argmax(axis=1), len(labels) - 1)
        scores = similarity[np.arange(len(texts)), best_idx]
        return pa.StructArray.from_arrays(
            [labels.take(best_idx), scores], ["lang_pred", "score"]
        )

    return with_fields(
        docs_df, batches.map_texts(text, predict, "lang_pred STRING, score DOUBLE")
    )


def ngram_counts(texts: pa.Array, groups: np.ndarray) -> NgramCounts:
    """Count n-grams by group for a slice of texts. Each group's n-grams are in ascending order."""
    lowercased = batches.pad_texts(pc.utf8_lower(texts))
    code_points = np.frombuffer(
        str(batches.byte_view(lowercased)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    letters = [
        cp for cp in unique_code_points if unicodedata.category(chr(cp))[0] in "LM"
    ]
    alphabet = np.array([ord(" "), *letters])

    # Encode each group and trigram as one integer key, with this slice's alphabet size as the base.
    base = len(alphabet)
    key_dtype = np.int32 if (int(groups.max()) + 1) * base**3 < 2**31 else np.int64
    digit_lookup = np.zeros(unique_code_points[-1] + 1, key_dtype)
    digit_lookup[alphabet] = np.arange(base)
    digits = np.append(digit_lookup[code_points], np.zeros(2, key_dtype))
    keys = np.repeat(groups.astype(key_dtype), pc.utf8_length(lowercased))
    for offset in range(3):
        keys *= base
        keys += digits[offset : offset + len(keys)]
    keys.sort()

    # Each shorter n-gram is a prefix of longer ones, so its count is the sum of their counts.
    results = []
    starts = np.flatnonzero(run_start_mask(keys))
    unique_keys = keys[starts]
    for size in (3, 2, 1):
        characters = [
            unique_keys // base**power % base for power in reversed(range(size))
        ]
        in_word_idx = np.flatnonzero(characters[1] if size == 3 else sum(characters))
        ngram = np.zeros(len(in_word_idx), np.int64)
        for character in characters:
            ngram = ngram << _CHARACTER_BITS | alphabet[character[in_word_idx]]
        occurrences = np.diff(starts, append=len(keys))[in_word_idx]
        results.insert(0, (unique_keys[in_word_idx] // base**size, ngram, occurrences))
        is_run_start = run_start_mask(prefixes := unique_keys // base)
        unique_keys, starts = prefixes[is_run_start], starts[is_run_start]
    return NgramCounts(
        *(np.concatenate(arrays, dtype=np.int64) for arrays in zip(*results))
    )


def _likeness(
    texts: pa.Array, profiles: LanguageProfiles, document_ngrams: int
) -> np.ndarray:
    """Return 1 minus the normalized out-of-place distance for each text and language."""
    counts = ngram_counts(texts, np.arange(len(texts)))
    frequency_order = np.argsort(
        (counts.group << 32) - counts.occurrences, kind="stable"
    )
    num_distinct = np.bincount(counts.group, minlength=len(texts))
    num_compared = np.minimum(num_distinct, document_ngrams)
    top_idx = frequency_order[
        batches.ranges(lengths_to_offsets(num_distinct)[:-1], num_compared)
    ]
    doc_ranks = batches.ranges(np.zeros_like(num_compared), num_compared)
    doc_idx = counts.group[top_idx]
    encoded = pa.array(counts.ngram[top_idx]).dictionary_encode()

    max_distance = profiles.length
    similarity = np.empty((len(texts), len(profiles.ngrams)))
    for lang_idx, ngrams in enumerate(profiles.ngrams.values()):
        profile_ranks = (
            pc.index_in(encoded.dictionary, pa.array(ngrams))
            .fill_null(-max_distance)
            .to_numpy()
        )
        distances = np.minimum(
            np.abs(profile_ranks[encoded.indices] - doc_ranks), max_distance
        )
        similarity[:, lang_idx] = np.bincount(
            doc_idx, max_distance - distances, len(texts)
        )
    return similarity / (max_distance * np.maximum(num_compared, 1))[:, None]
