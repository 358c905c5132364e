"""Test that pairs and components match brute force and near-duplicate clusters avoid quadratic work."""

import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, sequence, when

from tastemill.llm import prefix_index
from tastemill.llm.jaccard_join import JaccardJoin
from tastemill.llm.shingles import lower_case_words, shingle_sets
from tastemill.llm.signature_tree import SignatureTree
from tests.llm.corpus import documents, edited, odd_rows, generate_text, split_words
from tests.support import assert_same_rows, tuples

LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = split_words((text or "").translate(LOWERCASE_TABLE))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_links(sets, percent):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, overlap)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def build_signature_tree(texts):
    sets = shingle_sets(lower_case_words(pa.array(texts)), 4)
    return SignatureTree(sets.counts(), sets)


def mixed_rows():
    """Return near-threshold clusters, a similarity chain, boilerplate, exact duplicates and edge cases."""
    chain_words = split_words(generate_text("chain", 300))
    texts = [
        *(edited(generate_text(n % 3, 200), n % 8, n) for n in range(150)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)),
        *(
            f"{generate_text('footer', 80)} {generate_text(n, n % 25 + 1)}"
            for n in range(50)
        ),
        *[generate_text(0, 200).upper()] * 20,
    ]
    return [
        *odd_rows(),
        *((1000 + n * 7919 % 1000, text) for n, text in enumerate(texts)),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "piece_tokens", "either_join"),
    [
        (4, 85, 250_000, "broadcast"),
        (4, 85, 600, "shuffle"),
        (1, 50, 2000, "broadcast"),
    ],
    indirect=["either_join"],
)
def test_matches_brute_force(
    spark, monkeypatch, width, percent, piece_tokens, either_join
):
    monkeypatch.setattr(prefix_index, "PIECE_TOKENS", piece_tokens)
    sets = {row[0]: shingles(row[1], width) for row in mixed_rows()}
    component_ids = {doc_id: doc_id for doc_id in sets}
    for a, b, _ in brute_links(sets, percent):
        low, high = sorted([component_ids[a], component_ids[b]])
        if low != high:
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    class_ids = {
        sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True) if sets[doc_id]
    }

    join = JaccardJoin(documents(spark, mixed_rows()), width=width, percent=percent)
    assert_same_rows(
        join.components(), [(n, len(sets[n]), component_ids[n]) for n in sets]
    )
    assert_same_rows(
        join.classes(), [(n, len(sets[n]), class_ids.get(sets[n], n)) for n in sets]
    )
    assert_same_rows(
        join.links(),
        brute_links({n: shingles for shingles, n in class_ids.items()}, percent),
    )


def test_threshold_is_inclusive_and_ids_may_be_null_or_duplicated(spark):
    words = [f"w{n}" for n in range(23)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:20], words[4:])
    )
    rows = [
        (1, full_text),
        (1, full_text),
        (2, at_threshold),
        (3, below_threshold),
        (4, "a"),
        (4, "b"),
    ]
    join = JaccardJoin(
        documents(spark, [*rows, *[(None, full_text)] * 2]), width=4, percent=85
    )
    expected = [(1, 20, 1), (2, 17, 1), (3, 16, 3), (4, 1, 4), (None, 20, None)]
    assert_same_rows(join.components(), expected)
    deduplicated_df = join.one_per_component().select("doc_id")
    assert_same_rows(deduplicated_df, [(1,), (3,), (4,), (None,), (None,)])


def test_tree_prunes_unrelated_sets():
    texts = [edited(generate_text(n // 2, 150), 1, n) for n in range(600)]
    tree = build_signature_tree(texts)
    actual = np.concatenate(list(tree.links(85, np.arange(600))), axis=1)
    expected = brute_links(dict(enumerate(shingles(text, 4) for text in texts)), 85)
    assert (
        sorted((min(a, b), max(a, b), n) for a, b, n in actual.T.tolist()) == expected
    )
    assert len(expected) == 300 and tree.compared < 600 * 599 / 2 / 20


def test_tree_skips_already_connected_pairs():
    tree = build_signature_tree(
        [edited(generate_text(0, 150), 1, n) for n in range(2000)]
    )
    component_ids = np.arange(2000)
    for links in tree.links(85, component_ids):
        for left, right in zip(links.left, links.right):
            component_ids[component_ids == component_ids[right]] = component_ids[left]
    assert len(set(component_ids)) == 1 and tree.compared < 2000 * 1999 / 2 / 20


def test_tiles_grow_linearly_for_large_connected_component(spark, monkeypatch):
    monkeypatch.setattr(prefix_index, "PIECE_TOKENS", 10_000)
    group = when(col("id") < 5, col("id")).otherwise(5)
    members = spark.range(5000).withColumns(
        {"block": lit(0), "size": lit(72), "group": group}
    )
    tile_sizes = [
        n
        for _, n in tuples(prefix_index.complete_tiles(members).groupBy("tile").count())
    ]
    assert sum(tile_sizes) < 1.2 * 5000 and max(tile_sizes) < 100


def test_shared_boilerplate_produces_no_candidates(spark):
    unique_tokens = sequence(100 * col("id"), 100 * col("id") + 19)
    sets = spark.range(1, 500).withColumn(
        "tokens", concat(sequence(lit(0), lit(79)), unique_tokens)
    )
    assert prefix_index.block_members(sets, 85).isEmpty()
