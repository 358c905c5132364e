"""Parse rows of `page_id` and `html` into tables without shuffling the pages."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    arrays_zip,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tastemill.functions import html_tags as tags
from tastemill.functions.character_references import decode_references
from tastemill.functions.html_nesting import TEXT_NODE, compute_nesting


def elements(pages: DataFrame, tag: str | None = None) -> DataFrame:
    """Return `pos`, `tag`, `attrs` and trailing `text` per start tag, filtered by `tag` if set."""
    start_tags = F.filter(tags.segments(col("html")), tags.is_start_tag)
    exploded = pages.select("page_id", posexplode(start_tags).alias("index", "segment"))
    segment = col("segment")
    if tag is not None:
        exploded = exploded.where(tags.matches_tag_name(segment, re.escape(tag)))
    return _with_attrs(exploded, segment).select(
        "page_id",
        (col("index") + 1).alias("pos"),
        tags.tag_name(segment).alias("tag"),
        "attrs",
        _plain_text(tags.text_pieces(segment)).alias("text"),
    )


def first_matches(
    pages: DataFrame, tag: str, attribute: str, values: Sequence[str]
) -> DataFrame:
    """Apply the selector `tag[attribute=value]` to every page, for each of `values`.

    Returns one row per `page_id` and `value`, with `match_count` and the `pos` and `attrs` of the
    first match. `pos` and `attrs` are null if nothing matches.
    """

    def parse_candidate(segment: Column, index: Column) -> Column:
        source = tags.attribute_source(segment)
        attr_pos = array_position(tags.attribute_names(source), attribute.lower())
        raw_value = get(
            tags.attribute_values(source), (attr_pos - 1).cast("int")
        ).alias("given")
        candidate = struct(
            (index + 1).alias("pos"), segment.alias("segment"), raw_value
        )
        return when(
            tags.matches_tag_name(segment, re.escape(tag)) & (attr_pos > 0), candidate
        )

    def keep_if_matching(element: Column, decoded: Column) -> Column:
        return when(decoded == col("value"), element)

    start_tags = F.filter(tags.segments(coalesce("html", lit(""))), tags.is_start_tag)
    matches = (
        pages.select(
            "page_id",
            array_compact(transform(start_tags, parse_candidate)).alias("elements"),
        )
        .withColumn(
            "decoded", decode_references(col("elements.given"), in_attribute=True)
        )
        .withColumn("value", explode(lit(sorted(set(values)))))
        .withColumn(
            "matches", array_compact(zip_with("elements", "decoded", keep_if_matching))
        )
    )
    first_match = get("matches", 0)
    count = size("matches").alias("match_count")
    parsed = _with_attrs(matches, first_match["segment"])
    return parsed.select(
        "page_id", "value", count, first_match["pos"].alias("pos"), "attrs"
    )


def result_links(pages: DataFrame) -> DataFrame:
    """Return `place`, `href` and `heading` for each link that contains an h3 start tag."""
    segments = col("segments")
    boundaries = col("cuts")
    spans = col("steps")

    def is_tag_at(index: Column, pattern: str) -> Column:
        return tags.matches_tag_name(get(segments, index), pattern)

    def build_span(start: Column, index: Column) -> Column:
        end = coalesce(get(boundaries, index + 1), size(segments))
        return struct(start.alias("start"), (end - start).alias("length"))

    def parse_result(span: Column, index: Column) -> Column:
        link = segments[span.start]
        next_span = get(spans, index + 1)
        has_href = array_contains(
            tags.attribute_names(tags.attribute_source(link)), "href"
        )
        heading = F.slice(segments, next_span.start + 1, next_span.length)
        is_result = (
            is_tag_at(span.start, "a") & is_tag_at(next_span.start, "h3") & has_href
        )
        return when(is_result, struct(link.alias("link"), heading.alias("heading")))

    # Split the page at every a and h3 tag. A result is then a span that begins with <a>, followed
    # by one that begins with <h3>; a stray </h3> between the two is ignored.
    indexes = sequence(lit(0), size(segments) - 1)
    results = array_compact(transform(spans, parse_result))
    exploded = (
        _segment_pages(pages)
        .withColumn(
            "cuts", F.filter(indexes, lambda index: is_tag_at(index, "/?a|/?h3"))
        )
        .withColumn(
            "steps",
            F.filter(
                transform(boundaries, build_span), lambda s: ~is_tag_at(s.start, "/h3")
            ),
        )
        .select("page_id", posexplode(results).alias("index", "result"))
    )
    heading = flatten(transform("result.heading", tags.text_pieces))
    return _with_attrs(exploded, col("result.link")).select(
        "page_id",
        (col("index") + 1).alias("place"),
        col("attrs")["href"].alias("href"),
        _plain_text(heading).alias("heading"),
    )


def document_nodes(pages: DataFrame) -> DataFrame:
    """Return one row per element or non-blank text node, with its position in the document tree."""

    def to_events(segment: Column) -> Column:
        def build_event(name: Column) -> Column:
            return struct(name.alias("name"), segment.alias("segment"))

        has_text = exists(
            tags.text_pieces(segment), lambda text: text.rlike(r"[^\t\n\f\r ]")
        )
        return array(
            build_event(tags.tag_name(segment)),
            when(has_text, build_event(lit(TEXT_NODE))),
        )

    nodes = (
        _segment_pages(pages)
        .withColumn("events", array_compact(flatten(transform("segments", to_events))))
        .select(
            "page_id",
            F.filter("events", lambda event: ~event["name"].startswith("/")).alias(
                "source"
            ),
            compute_nesting(col("events.name")).alias("place"),
        )
        .select(
            "page_id", posexplode(arrays_zip("source", "place")).alias("index", "node")
        )
        .select("page_id", "index", "node.source.*", "node.place.*")
    )
    is_text = col("name") == TEXT_NODE
    segment = col("segment")
    return _with_attrs(nodes, when(~is_text, segment)).select(
        "page_id",
        (col("index") + 1).alias("node_id"),
        "parent_id",
        "depth",
        "last_descendant_id",
        when(is_text, "text").otherwise("element").alias("node_type"),
        when(~is_text, col("name")).alias("tag"),
        "attrs",
        when(is_text, _plain_text(when(is_text, tags.text_pieces(segment)))).alias(
            "text"
        ),
    )


def _segment_pages(pages: DataFrame) -> DataFrame:
    html = col("html")
    return pages.where(html.isNotNull()).select(
        "page_id", tags.segments(html).alias("segments")
    )


def _with_attrs(df: DataFrame, segment: Column) -> DataFrame:
    source = col("_source")
    values = decode_references(tags.attribute_values(source), in_attribute=True)
    return (
        df.withColumn("_source", tags.attribute_source(segment))
        .withColumns({"_names": tags.attribute_names(source), "_values": values})
        .withColumn("attrs", tags.attribute_map(col("_names"), col("_values")))
    )


def _plain_text(fragments: Column) -> Column:
    return tags.join_text(decode_references(fragments))
