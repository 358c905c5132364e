"""Tests that Bloom filter semi and anti joins are exact regardless of filter saturation."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif

from tastemill.llm import selection
from tests.support import assert_same_rows


@pytest.mark.parametrize("filter_words", [1, 40, 1 << 20])
def test_bloom_joins_match_standard_joins(spark, monkeypatch, filter_words):
    monkeypatch.setattr(selection, "FILTER_WORDS", filter_words)
    df = spark.range(5000).select(nullif("id", lit(7)).alias("id"), F.hex("id"))
    keys_df = spark.range(0, 6000, 7)
    assert_same_rows(
        selection.bloom_semi_join(df, keys_df), df.join(keys_df, "id", "left_semi")
    )
    assert_same_rows(
        selection.bloom_anti_join(df, keys_df), df.join(keys_df, "id", "left_anti")
    )
