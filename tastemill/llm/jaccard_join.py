"""Find all document pairs whose word shingle sets meet a Jaccard similarity threshold.

1. Group documents with identical sets into equivalence classes, represented by their lowest id.
2. Prefilter sets that provably have too many unique shingles to match any other set.
3. Partition the rest into bounded tiles, so that every similar pair is compared (`prefix_index`).
4. Self-join each tile using its signature tree (`signature_tree`).

Shingles are stored as 64-bit hashes and sets as 128-bit hashes; nothing else is approximate.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    min_by,
    when,
    xxhash64,
)

from tastemill.llm import prefix_index
from tastemill.llm.batches import lengths_to_offsets, map_texts
from tastemill.llm.frames import or_empty, unwrap_columns, wrap_columns
from tastemill.llm.selection import bloom_anti_join, bloom_semi_join
from tastemill.llm.shingles import Hashes, lower_case_words, shingle_sets
from tastemill.llm.signature_tree import SignatureTree
from tastemill.operators.components import EDGES_PER_CHUNK, component_labels
from tastemill.operators.joins import lookup_join
from tastemill.partitioning import repartition_by_key, get_partition_count
from tastemill.sources.scratch import materialize

# The prefilter samples this multiple of the largest unshared shingle fraction a match allows.
_PREFILTER_MARGIN = 1.5

_SET_KEY = ["size", "digest", "check"]


class JaccardJoin:
    """Similarity self-join of `docs_df` on 100 * intersection >= `percent` * union.

    A document's set holds its distinct `width`-word shingles, with ASCII letters lowercased. A
    shorter text has one shingle. A text that is null or has no words has none and never matches.

    Documents are identified by the integer column `key`. If an id is duplicated, one text
    represents all its rows. Rows with a null id never match. Other columns are ignored.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        *,
        width: int = 5,
        percent: int = 80,
        key: str = "doc_id",
        text: str = "text",
    ) -> None:
        prefix_index.validate_similarity_percent(percent)
        if width < 1:
            raise ValueError(f"width must be positive, not {width}")
        self._width = width
        self._percent = percent
        self._key = key
        self._docs = wrap_columns(
            docs_df,
            id=col(key).cast("bigint"),
            text=col(text),
            version=xxhash64(or_empty(text)),
        )
        self._sets = self._summaries()
        eligible_df = self._sets.where((col("size") > 0) & col("id").isNotNull())
        self._classes = materialize(
            eligible_df.groupBy(_SET_KEY).agg(
                F.min("id").alias("class_id"),
                min_by("version", "id").alias("version"),
                count("*").alias("count"),
            )
        )
        self._members = prefix_index.block_members(
            self._whole_sets(self._sieved()), percent
        )

    def components(self) -> DataFrame:
        """Return each id's `n_shingles` and `component_id` (its connected component's lowest id).

        Pairs already known to be connected are skipped, so the cost of a large cluster of near
        duplicates scales with its size rather than its number of pairs.
        """
        components_df = self._with_component().select("id", "size", "component_id")
        return components_df.toDF(self._key, "n_shingles", "component_id")

    def one_per_component(self) -> DataFrame:
        """Deduplicate to one full row with each component's lowest id. Keep all null-id rows."""
        is_duplicate = col("id") != col("component_id")
        has_duplicate_id = col("rows") > 1
        duplicates_df = materialize(
            self._with_component().where(is_duplicate | has_duplicate_id)
        )
        deduped_df = bloom_anti_join(self._docs, duplicates_df.select("id")).select(
            "row"
        )
        if not (duplicate_ids_df := duplicates_df.where(~is_duplicate)).isEmpty():
            versions_df = bloom_semi_join(
                self._docs, duplicate_ids_df.select("id", "version")
            )
            deduped_df = deduped_df.union(
                versions_df.groupBy("id").agg(first("row")).drop("id")
            )
        return unwrap_columns(deduped_df)

    def classes(self) -> DataFrame:
        """Return each id's `n_shingles` and `class_id` (the lowest id with an identical set)."""
        classes_df = self._with_class().select("id", "size", "class_id")
        return classes_df.toDF(self._key, "n_shingles", "class_id")

    def links(self) -> DataFrame:
        """Return all similar class pairs (`class_id` < `other_class_id`) with their `overlap`."""
        percent = self._percent

        def find_similar_pairs(tile: pa.Table) -> pa.Table:
            ids = tile["id"].to_numpy()
            matches = [
                np.empty((3, 0), np.int64),
                *_build_signature_tree(tile).links(percent, ids),
            ]
            left, right, overlap = np.concatenate(matches, axis=1)
            id_pairs = np.sort([ids[left], ids[right]], axis=0)
            return pa.table(
                [*id_pairs, overlap], ["class_id", "other_class_id", "overlap"]
            )

        tiles_df = prefix_index.complete_tiles(
            self._members.withColumn("group", col("id"))
        )
        schema = "class_id BIGINT, other_class_id BIGINT, overlap BIGINT"
        return (
            tiles_df.groupBy("block", "tile")
            .applyInArrow(find_similar_pairs, schema)
            .distinct()
        )

    def _summaries(self) -> DataFrame:
        """Materialize each id's row count (`rows`) and the size and digests of its shingle set."""
        width = self._width

        def summarize(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(lower_case_words(texts), width)
            fields = [sets.counts(), sets.digests(1), sets.digests(2)]
            return pa.StructArray.from_arrays(fields, _SET_KEY)

        summary = map_texts(
            "text", summarize, "size BIGINT, digest BIGINT, check BIGINT"
        )
        summaries_df = self._docs.select("id", "version", summary.alias("set")).select(
            "*", "set.*"
        )
        min_version_aggs = (
            min_by(name, "version").alias(name) for name in ["version", *_SET_KEY]
        )
        return materialize(
            summaries_df.groupBy("id").agg(*min_version_aggs, count("*").alias("rows"))
        )

    def _sieved(self) -> DataFrame:
        """Prefilter the classes to candidates that could match another class.

        Shingles in a fixed hash range are sampled from all documents. The number that occur in only
        one set is a lower bound on that set's unshared shingles.
        """
        width = self._width
        sample_fraction = min(_PREFILTER_MARGIN * (100 - self._percent) / 100, 1)
        max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

        def sample_shingles(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(lower_case_words(texts), width)
            fields = [sets.digests(1), sets.where(sets.values <= max_hash).to_lists()]
            return pa.StructArray.from_arrays(fields, ["digest", "tokens"])

        sample = map_texts(
            "text", sample_shingles, "digest BIGINT, tokens ARRAY<BIGINT>"
        ).alias("part")
        token = explode("part.tokens").alias("token")
        tokens_df = self._docs.select(sample).select("part.digest", token)
        digest_ranges_df = tokens_df.groupBy("token").agg(
            F.min("digest"), F.max("digest")
        )
        unshared_df = digest_ranges_df.toDF("token", "digest", "last").where(
            col("digest") == col("last")
        )
        unshared_counts_df = unshared_df.groupBy("digest").agg(count("*").alias("own"))
        max_overlap = col("size") - coalesce("own", lit(0))
        is_candidate = max_overlap >= prefix_index.min_overlap(
            col("size"), self._percent
        )
        candidates_df = self._classes.join(unshared_counts_df, "digest", "left").where(
            is_candidate
        )
        return materialize(candidates_df.select(col("class_id").alias("id"), "version"))

    def _whole_sets(self, candidates_df: DataFrame) -> DataFrame:
        width = self._width

        def compute_shingles(texts: pa.Array) -> pa.Array:
            return shingle_sets(lower_case_words(texts), width).to_lists()

        tokens = map_texts("text", compute_shingles, "array<bigint>").alias("tokens")
        return materialize(
            bloom_semi_join(self._docs, candidates_df).select("id", tokens)
        )

    def _with_class(self) -> DataFrame:
        duplicate_classes_df = self._classes.where(col("count") > 1)
        lookup_df = duplicate_classes_df.select(*_SET_KEY, "class_id")
        joined_df = lookup_join(
            self._sets, lookup_df, _SET_KEY, "left", counts=duplicate_classes_df
        )
        return joined_df.withColumn("class_id", _coalesce_with_id("class_id"))

    def _with_component(self) -> DataFrame:
        oversized_df = prefix_index.large_blocks(self._members)
        singletons_df = self._members.withColumn("group", col("id"))
        edges_df = self._connecting_edges(
            prefix_index.ring_tiles(singletons_df, oversized_df)
        )
        components_df = _find_connected_components(edges_df)
        # Oversized blocks only compared adjacent chunks, so compare any groups still disconnected.
        if not oversized_df.isEmpty():
            members_df = lookup_join(
                self._members,
                oversized_df.select("block"),
                "block",
                counts=oversized_df,
            )
            grouped_df = members_df.join(
                components_df.toDF("id", "group"), "id", "left"
            )
            grouped_df = materialize(
                grouped_df.withColumn("group", _coalesce_with_id("group"))
            )
            if not (
                new_edges_df := self._connecting_edges(
                    prefix_index.complete_tiles(grouped_df)
                )
            ).isEmpty():
                components_df = _find_connected_components(
                    components_df.toDF("a", "b").union(new_edges_df)
                )

        lookup_df = components_df.toDF("class_id", "component_id")
        joined_df = lookup_join(
            self._with_class(), lookup_df, "class_id", "left", counts=self._classes
        )
        return joined_df.withColumn(
            "component_id", coalesce("component_id", "class_id")
        )

    def _connecting_edges(self, tiles_df: DataFrame) -> DataFrame:
        """Materialize the edges `(a, b)` of a spanning forest over each tile's matching groups."""
        percent = self._percent

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            groups = tile["group"].to_numpy().copy()
            edges = []
            for links in (
                _build_signature_tree(tile).links(percent, groups)
                if len(tile) > 1
                else ()
            ):
                for left, right in zip(links.left.tolist(), links.right.tolist()):
                    if groups[left] != groups[right]:
                        edges.append((groups[left], groups[right]))
                        groups[groups == groups[right]] = groups[left]
            return pa.table([*np.array(edges, np.int64).reshape(-1, 2).T], ["a", "b"])

        by_tile = repartition_by_key(tiles_df, "block", "tile").groupBy("block", "tile")
        return materialize(
            by_tile.applyInArrow(build_spanning_forest, "a BIGINT, b BIGINT")
        )


def _build_signature_tree(tile: pa.Table) -> SignatureTree:
    tokens = tile["tokens"].combine_chunks()
    offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    return SignatureTree(
        tile["size"].to_numpy(), Hashes(tokens.flatten().to_numpy(), offsets)
    )


def _coalesce_with_id(name: str) -> Column:
    return when(col("id").isNotNull(), coalesce(name, "id"))


def _find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Materialize a mapping from each `node` to the `lowest` node in its connected component."""
    num_partitions = get_partition_count(
        edges_df.sparkSession, edges_df.count(), EDGES_PER_CHUNK // 4, EDGES_PER_CHUNK
    )
    labels_df = component_labels(edges_df.coalesce(num_partitions))
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("lowest"), count("*").alias("count")
    )
    components_df = materialize(components_df)
    return materialize(
        lookup_join(labels_df, components_df, "label", counts=components_df).select(
            "node", "lowest"
        )
    )
