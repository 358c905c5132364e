"""Split texts into short spans that can be tokenized independently and cached.

Words repeat heavily within a corpus. Tokenizing only the distinct spans in a task, and looking up
the repeats, is several times faster than tokenizing whole texts and gives the same result.
"""

import os
import string
import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tastemill.llm.batches import binary_array, byte_view
from tastemill.sources.files import read_text

MOST_REMEMBERED_SPANS = 400_000
_LONGEST_REMEMBERED_SPAN = 64

# The UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"

# Covers every type of split point next to every character class.
_PROBE = (
    "It's a  test,\tof cuts!?\n\nDon't; 12 34.5 e.g. (Été) à:\r\n x . - b\u00a0 c \n"
)


class Spans(NamedTuple):
    """Dictionary-encoded spans: text `i` is `distinct` at `indices[bounds[i] : bounds[i + 1]]`."""

    distinct: list[str]
    indices: np.ndarray
    bounds: np.ndarray


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a `tokenizers` JSON file, with truncation and padding disabled.

    The path is on the submitting machine, or a URI that Spark can read. Executors don't need it.
    """
    is_uri = "://" in path
    tokenizer = (
        Tokenizer.from_str(read_text(spark, path))
        if is_uri
        else Tokenizer.from_file(path)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return f"{directory}/{name}"


class Pretokenizer:
    """Applies a tokenizer's normalizer and pre-tokenizer to split a text into words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._cutter = tokenizer.pre_tokenizer

    def __call__(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._cutter is None:
            return [text] if text else []
        return [word for word, _ in self._cutter.pre_tokenize_str(text)]


class SpanSplitter:
    """Splits texts before a word's leading whitespace, and between a letter and punctuation.

    The split rules are first validated on a probe text. If they would break up the tokenizer's
    words or added tokens, splitting is disabled and each text is a single span.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        # Whitespace before an added token, or before more whitespace, is tokenized differently.
        ambiguous_bytes = _WIDE_SPACE_LEADS + bytes(
            token.content.encode()[0] for token in added_tokens
        )
        self._is_solid = ~_byte_lookup_table(bytes(range(0x21)) + ambiguous_bytes)
        self._is_space = _byte_lookup_table(string.whitespace.encode())
        self._is_letter = _byte_lookup_table(string.ascii_letters.encode())
        self._is_stop = _byte_lookup_table(b".,;:!?")

        self._may_cut = True
        pretokenizer = Pretokenizer(tokenizer)
        span_words = [
            word for span in self._spans_of(_PROBE) for word in pretokenizer(span)
        ]
        self._may_cut = span_words == pretokenizer(_PROBE) and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or self._spans_of(token.content)[1:]
            for token in added_tokens
        )

    def __call__(self, texts: pa.Array) -> Spans:
        data, bounds = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = True
        if self._may_cut:
            spaces = np.flatnonzero(self._is_space.take(data[:-1]))
            leading_spaces = spaces[
                self._is_solid[data[spaces + 1]] & ~is_boundary[spaces + 1]
            ]
            is_boundary[leading_spaces] = True
            is_boundary[leading_spaces[data[leading_spaces] != ord(" ")] + 1] = True
            punctuation = np.flatnonzero(self._is_stop.take(data))
            is_boundary[punctuation[self._is_letter[data[punctuation - 1]]]] = True

        span_offsets = np.flatnonzero(is_boundary)
        encoded = binary_array(data, span_offsets).dictionary_encode()
        distinct = (
            encoded.dictionary.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        return Spans(
            distinct, encoded.indices.to_numpy(), np.searchsorted(span_offsets, bounds)
        )

    def _spans_of(self, text: str) -> list[str]:
        spans = self(pa.array([text]))
        return [spans.distinct[index] for index in spans.indices]


class SpanEncoder:
    """Encodes a span as token ids, packed as little-endian 32-bit integers.

    A byte-level tokenizer treats an alphabetic span as one word. Such spans are passed directly to
    the tokenizer's model, which takes half the time of the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._is_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                token.content.replace(" ", "a").isalpha() for token in added_tokens
            )
        )
        self._encode = tokenizer.encode
        self._tokenize = tokenizer.model.tokenize
        self._symbols = _Symbols(Pretokenizer(tokenizer))

    def __call__(self, span: str) -> bytes:
        if self._is_byte_level and span.removeprefix(" ").isalpha():
            ids = [token.id for token in self._tokenize(span.translate(self._symbols))]
        else:
            ids = self._encode(span, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


class SpanCache:
    """Caches `compute` results for short spans until full. Frequent spans tend to appear early."""

    def __init__(self, compute: Callable[[str], object]) -> None:
        self._compute = compute
        self._known: dict[str, object] = {}

    def __call__(self, spans: list[str]) -> list:
        cache, results = self._known, []
        for span in spans:
            if (result := cache.get(span)) is None:
                result = self._compute(span)
                if (
                    len(cache) < MOST_REMEMBERED_SPANS
                    and len(span) <= _LONGEST_REMEMBERED_SPAN
                ):
                    cache[span] = result
            results.append(result)
        return results


class _Symbols(dict):
    """A `str.translate` table that maps characters to a byte-level tokenizer's symbols."""

    def __init__(self, pretokenizer: Pretokenizer) -> None:
        self._words_of = pretokenizer

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, "".join(self._words_of(chr(code_point))))


def _byte_lookup_table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
