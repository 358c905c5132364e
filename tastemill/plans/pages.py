"""Jobs that parse captured web pages into queryable tables. Malformed pages never fail a job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    lower,
    map_from_entries,
    map_zip_with,
    regexp_extract,
    struct,
    when,
)

from tastemill.operators.pages import (
    document_nodes,
    elements,
    first_matches,
    result_links,
)
from tastemill.operators.ranking import number_rows
from tastemill.partitioning import repartition_if_small
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_table


def page_elements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the pages into one row per start tag, with its attributes and the text that follows.

    Writes the `page_elements` table.
    """
    parsed_elements = elements(_read_pages(spark, data_dir))
    return TableStore(spark, output_dir).replace("page_elements", parsed_elements)


def page_document_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each page into a document tree, with one row per element or text node.

    `node_id` numbers a page's nodes from 1 in source order. A node's descendants are exactly the
    ids in (`node_id`, `last_descendant_id`], so a range predicate finds them without recursion.
    Top-level nodes have depth 1 and a null `parent_id`. Writes the `page_nodes` table.
    """
    nodes = document_nodes(_read_pages(spark, data_dir))
    return TableStore(spark, output_dir).replace("page_nodes", nodes)


def first_search_controls(
    spark: SparkSession,
    data_dir: str,
    *,
    tag: str = "input",
    attribute: str = "name",
    values: tuple[str, ...] = ("q", "btnK"),
) -> DataFrame:
    """Find each page's first search box and first search button.

    A `match_count` other than 1 means the selector `tag[attribute=value]` matches nothing or is
    ambiguous, so a script that relies on it could fail or select the wrong element.
    """
    return first_matches(_read_pages(spark, data_dir), tag, attribute, values).select(
        "page_id",
        col("value").alias("control_name"),
        "match_count",
        "pos",
        col("attrs")["value"].alias("control_value"),
    )


def search_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the ranked result links and their headings. Writes the `search_results` table."""
    links = result_links(_read_pages(spark, data_dir))
    return TableStore(spark, output_dir).replace("search_results", links)


def result_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by search result count, with their best and mean position on the page."""
    return (
        result_links(_read_pages(spark, data_dir))
        .groupBy(_extract_host())
        .agg(
            count("*").alias("results_count"),
            count_distinct("page_id").alias("pages_count"),
            F.min("place").alias("best_place"),
            avg("place").alias("avg_place"),
        )
        .where(col("host") != "")
        .orderBy(desc("results_count"), "host")
    )


def track_search_ranks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track changes in host rank between consecutive captures of each search.

    Searches are keyed by `url`, and captures with no results are skipped. A host's `place` is its
    best rank on the page. Each capture is joined to the previous one on a distributed row number,
    so the job tolerates skew in `url`. Writes the `rank_history` table.
    """
    links_by_host = result_links(_read_pages(spark, data_dir)).groupBy(
        "page_id", _extract_host()
    )
    best_ranks = links_by_host.agg(F.min("place").alias("place"))
    entry = when(col("host") != "", struct("host", "place"))
    rank_maps = best_ranks.groupBy("page_id").agg(
        map_from_entries(collect_list(entry)).alias("places")
    )
    captures = (
        read_table(spark, data_dir, "page_captures")
        .drop("html")
        .join(rank_maps, "page_id")
    )
    numbered = number_rows(captures, ["url", "captured_at", "page_id"], "number")
    lagged = numbered.select("url", col("number") + 1, "page_id", "places")
    lagged = lagged.toDF("url", "number", "previous_page_id", "previous_places")

    prev_ranks = coalesce("previous_places", create_map())
    rank_pairs = map_zip_with(
        "places", prev_ranks, lambda _, rank, prev_rank: array(rank, prev_rank)
    )
    rank = col("both")[0]
    prev_rank = col("both")[1]
    movement = (
        when(col("previous_page_id").isNull(), "first")
        .when(prev_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < prev_rank, "rose")
        .when(rank > prev_rank, "fell")
        .otherwise("same")
    )
    joined = numbered.join(lagged, ["url", "number"], "left")
    history = joined.select("*", explode(rank_pairs).alias("host", "both")).select(
        *("page_id", "url", "captured_at", "previous_page_id", "host"),
        *(
            rank.alias("place"),
            prev_rank.alias("previous_place"),
            movement.alias("movement"),
        ),
    )
    return TableStore(spark, output_dir).replace("rank_history", history)


def _extract_host() -> Column:
    return lower(regexp_extract("href", "(?i)^https?://([^/?#:]*)", 1)).alias("host")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "page_captures"), "page_id")
