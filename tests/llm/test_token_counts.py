"""Tests that token counts match the Hugging Face tokenizers library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tastemill.llm import spans
from tastemill.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from tastemill.llm.spans import SpanSplitter, SpanEncoder, SpanCache, tokenizer_path
from tastemill.llm.token_counts import count_tokens, count_bpe_symbols
from tests.llm.corpus import documents, unruly_rows
from tests.support import tuples

FRAGMENTS = [
    *"ab Z.,!'s1\n\t\r\x0b\x1c\x85\xa0\u2003\u3000é\u0301<—",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, PACKING_TOKENIZER])
def path(request):
    return tokenizer_path(request.param)


def library_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_match_tokenizers_library(spark, small_dir, path):
    sample_df = spark.read.parquet(f"{small_dir}/documents.parquet").select("text")
    docs = documents(spark, unruly_rows()).select("text").union(sample_df)
    rows = tuples(count_tokens(docs, path))
    tokenizer = Tokenizer.from_file(path)
    assert len(rows) == docs.count()
    assert [n for _, n in rows] == [
        len(library_ids(tokenizer, text)) for text, _ in rows
    ]


def test_span_encoding_matches_full_text_encoding(path):
    tokenizer = Tokenizer.from_file(path)
    splitter = SpanSplitter(tokenizer)
    encoder = SpanEncoder(tokenizer)
    assert splitter(
        pa.array(["To be, to be.\nOr"])
    ).distinct == "To| be|,| to|.|\n|Or".split("|")

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_encodings_match(texts):
        span_batch = splitter(pa.array(texts))
        for text, start, end in zip(texts, span_batch.bounds, span_batch.bounds[1:]):
            packed_ids = b"".join(
                encoder(span_batch.distinct[i]) for i in span_batch.indices[start:end]
            )
            assert np.frombuffer(packed_ids, "<u4").tolist() == library_ids(
                tokenizer, text
            )

    assert_encodings_match()


def test_byte_level_pretokenizer_does_not_split_unicode_letters():
    letters = " " + "".join(filter(str.isalpha, map(chr, range(0x110000))))
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    assert len(spans.Pretokenizer(tokenizer)(letters)) == 1


def test_bpe_merges_apply_by_rank_then_left_to_right():
    assert (
        count_bpe_symbols(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2})
        == 2
    )
    assert (
        count_bpe_symbols(list("abc"), {("b", "c"): 1, ("a", "b"): 0, ("ab", "c"): 2})
        == 1
    )
    assert count_bpe_symbols(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert count_bpe_symbols([], {}) == 0


def test_counts_tokens_spanning_whitespace(spark, tmp_path):
    vocabulary = {"a": 0, " ": 1, "a ": 2, "a a": 3}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "a")]))
    tokenizer.save(tokenizer_file := str(tmp_path / "phrases.json"))
    counts_df = count_tokens(
        documents(spark, [(1, "a a"), (2, "a?a a")]), f"file://{tokenizer_file}"
    )
    assert tuples(counts_df.select("n_tokens")) == [(1,), (2,)]


def test_rejects_unsupported_tokenizer_models(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(tokenizer_file := str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="WordLevel"):
        count_tokens(documents(spark, []), tokenizer_file)


def test_span_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(spans, "MOST_REMEMBERED_SPANS", 2)
    cache_misses = []
    length_cache = SpanCache(lambda span: cache_misses.append(span) or len(span))
    assert length_cache(["", "b", "cc"]) == length_cache(["", "b", "cc"]) == [0, 1, 2]
    assert cache_misses == ["", "b", "cc", "cc"]
