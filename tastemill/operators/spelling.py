"""Fuzzy-match misspelled titles to the nearest catalog title by edit distance.

An edit changes at most one of a string's non-overlapping trigrams. A title within d edits of the
string therefore contains at least one of any d + 1 of them, and can be found through an inverted
index of the catalog's trigrams. The rarest trigrams are used to probe the index. Strings with too
few trigrams fall back to blocking by length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    collect_list,
    explode,
    explode_outer,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tastemill.operators.joins import lookup_join
from tastemill.partitioning import repartition_by_key
from tastemill.sources.scratch import materialize

_NGRAM_SIZE = 3

# The first lookup targets typos of up to this many edits. It only sets the distance upper bound.
_TYPICAL_EDIT_DISTANCE = 2


def nearest_titles(input_titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the nearest match's `movie_id`, `suggested_title` and `distance` per distinct `title`.

    Uses case-insensitive Levenshtein distance, and the search is exact. Ties are broken by higher
    `ratings_count`, then by lower id.
    """
    negated_count = (-col("ratings_count")).alias("rarity")
    title = col("title")
    most_rated_movie = F.min(
        struct(negated_count, "movie_id", title.alias("suggested_title"))
    ).alias("movie")
    known_titles = materialize(
        catalog.groupBy(lower(title).alias("known")).agg(most_rated_movie)
    )
    pairs = candidate_pairs(
        input_titles.select(title, lower(title).alias("text")), known_titles
    )

    # `levenshtein` exits early and returns -1 when the distance exceeds the bound.
    distance = call_function("levenshtein", "text", "known", "bound")
    scored_pairs = pairs.withColumn("distance", distance)
    candidate = when(col("distance") >= 0, struct("distance", "movie"))
    nearest = scored_pairs.groupBy(title).agg(F.min(candidate).alias("best"))
    return nearest.select(title, "best.movie.*", "best.distance").drop("rarity")


def candidate_pairs(input_titles: DataFrame, known_titles: DataFrame) -> DataFrame:
    """Pair each input `text` with candidate `known` titles, including all its nearest matches.

    Each row also has `bound`, an upper bound on the distance to the nearest match.
    """
    ngrams = explode(array_distinct(_grams("known", step=1)))
    ngram_index = materialize(known_titles.withColumn("gram", ngrams))
    tokenized = materialize(_with_rarest_grams(input_titles, ngram_index))

    def probe_index(df: DataFrame, max_edits: Column) -> DataFrame:
        rarest_ngrams = explode(array_distinct(F.slice("grams", 1, max_edits + 1)))
        probes = (
            repartition_by_key(df, "title")
            .withColumn("gram", rarest_ngrams)
            .drop("grams")
        )
        return lookup_join(probes, ngram_index, "gram").drop("gram")

    length, bound = F.length("text"), col("bound")
    min_known_length = known_titles.agg(F.min(F.length("known"))).scalar()
    initial_bounds = probe_index(tokenized, lit(_TYPICAL_EDIT_DISTANCE)).groupBy(
        "title"
    )
    initial_bounds = initial_bounds.agg(
        F.min(levenshtein("text", "known")).alias("guess")
    )
    upper_bound = least("guess", greatest(length, min_known_length))
    bounded = materialize(
        tokenized.join(initial_bounds, "title", "left").withColumn("bound", upper_bound)
    )

    has_enough_ngrams = size("grams") > bound
    lengths = explode(sequence(greatest(length - bound, lit(0)), length + bound))
    length_probes = repartition_by_key(
        bounded.where(~has_enough_ngrams), "title"
    ).withColumn("length", lengths)
    length_candidates = lookup_join(
        length_probes, known_titles.withColumn("length", F.length("known")), "length"
    )
    ngram_candidates = probe_index(bounded.where(has_enough_ngrams), bound)
    return ngram_candidates.unionByName(length_candidates.drop("length", "grams"))


def _with_rarest_grams(input_titles: DataFrame, ngram_index: DataFrame) -> DataFrame:
    """Add `grams`: the text's non-overlapping n-grams, sorted by ascending document frequency."""
    exploded = input_titles.withColumn(
        "gram", explode_outer(_grams("text", step=_NGRAM_SIZE))
    )
    with_counts = lookup_join(
        exploded, ngram_index.groupBy("gram").count(), "gram", "left"
    )
    entries = collect_list(when(col("gram").isNotNull(), struct("count", "gram")))
    return with_counts.groupBy("title", "text").agg(
        sort_array(entries)["gram"].alias("grams")
    )


def _grams(col_name: str, step: int) -> Column:
    return regexp_extract_all(
        col_name, lit(rf"(?s)\G(?=(.{{{_NGRAM_SIZE}}})).{{{step}}}")
    )
