"""Mix sources to target weights, without sorting the documents.

Each document gets a pseudorandom hash (`draw`). A source is repeated for as many full epochs as its
target allows, and the remainder is sampled from documents with a hash below a threshold. The
threshold comes from a histogram of sizes by source and hash prefix, refining only the bucket where
the budget runs out. The sample for a larger budget is therefore a superset of any smaller one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tastemill.llm.frames import unwrap_columns, word_count, wrap_columns
from tastemill.operators.joins import lookup_join
from tastemill.operators.ranking import number_rows
from tastemill.sources.scratch import materialize

_DRAW_BITS = 60
BITS_PER_HISTOGRAM = 12


def cycled_weights(
    docs_df: DataFrame, weights: Sequence[float], *, source: str = "source"
) -> DataFrame:
    """Assign each source a `weight` round-robin, in code point order with nulls last."""
    sources_df = docs_df.select(col(source).alias("name")).distinct()
    numbered_df = number_rows(sources_df, [asc_nulls_last("name")], "number")
    weight_idx = ((col("number") - 1) % len(weights)).cast("int")
    return numbered_df.select("name", lit(list(map(float, weights)))[weight_idx]).toDF(
        source, "weight"
    )


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    *,
    budget_share: float = 1.0,
    most_epochs: int = 1,
    seed: int = 0,
    size: Column | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its `copies` in the mix.

    The budget, `budget_share` of the total size, is allocated to sources by their `weight` in
    `weights_df`. Each target is capped at `most_epochs` times the source's size, and the excess is
    redistributed to the other sources. A source's sampled size is within half a document of its
    target. `size` defaults to the word count.

    Null is treated as a regular source, a null size counts as 0, and a source without a positive
    weight or size contributes no rows. Rows with the same id and text are all counted, but are
    sampled together as one document. The mix is deterministic for the same rows and seed.
    """
    if budget_share < 0 or most_epochs < 0:
        raise ValueError("budget_share and most_epochs must not be negative")
    wrapped_df = wrap_columns(
        docs_df,
        name=_source_join_key(source),
        size=greatest(
            word_count(text) if size is None else size.cast("bigint"), lit(0)
        ),
        draw=shiftrightunsigned(xxhash64(lit(seed), key, text), 64 - _DRAW_BITS),
    )
    sizes_df = materialize(wrapped_df.drop("row"))
    totals_df = sizes_df.groupBy("name").agg(
        F.sum("size").alias("source_size"), count("*").alias("count")
    )
    weight = greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight")
    weighted_df = totals_df.join(
        weights_df.groupBy(_source_join_key(source)).agg(weight), "name", "left"
    )
    sources_df = _with_targets(
        materialize(weighted_df.fillna({"weight": 0})), budget_share, most_epochs
    )

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = F.round(col("target") - full_epochs * col("source_size")).cast("bigint")
    thresholds_df = _thresholds(
        sizes_df, sources_df.select("name", "count", remainder.alias("budget"))
    )
    joined_df = lookup_join(
        wrapped_df,
        sources_df.join(thresholds_df, "name", "left"),
        "name",
        counts=sources_df,
    )
    copies = full_epochs + when(col("draw") < col("threshold"), 1).otherwise(0)
    plan_df = joined_df.withColumn("copies", copies)
    return unwrap_columns(plan_df, "size", "source_size", "target", "copies")


def apply_mix_plan(plan_df: DataFrame) -> DataFrame:
    """Repeat each row of a mix plan `copies` times, dropping rows with zero copies."""
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return unwrap_columns(wrap_columns(plan_df, repeat=repeats))


def _source_join_key(source: str) -> Column:
    """Build a non-null join key from the source column."""
    return coalesce(concat(lit("="), col(source).cast("string")), lit("")).alias("name")


def _with_targets(
    sources_df: DataFrame, budget_share: float, most_epochs: int
) -> DataFrame:
    """Add `target` by water-filling: raise the size per unit weight until no new source is capped."""
    max_size = col("source_size") * float(most_epochs)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = max_size <= weight * scale
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_size)),
            F.sum(when(~is_capped, weight)),
        ).first()
        new_scale = (
            (budget_share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if new_scale <= scale * (1 + 1e-12):
            return sources_df.withColumn("target", least(max_size, weight * scale))
        scale = new_scale


def _thresholds(sizes_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Find the hash `threshold` per source that brings its sampled size closest to its `budget`."""
    size, budget, low, high = map(col, ("size", "budget", "low", "high"))
    preceding_size = F.sum(size).over(Window.partitionBy("name").orderBy(low)) - size
    candidates_df = sizes_df
    boundaries_df = sources_df
    for shift in reversed(range(0, _DRAW_BITS, BITS_PER_HISTOGRAM)):
        histogram_df = candidates_df.groupBy(
            "name", shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum(size).alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        budgeted_df = histogram_df.join(boundaries_df.select("name", budget), "name")
        remaining_budget_df = budgeted_df.withColumn("budget", budget - preceding_size)
        boundaries_df = materialize(
            remaining_budget_df.where((budget > 0) & (budget <= size))
        )
        if boundaries_df.where(low < high).isEmpty():
            break
        joined_df = lookup_join(
            sizes_df, boundaries_df.select("name", low, high), "name", counts=sources_df
        )
        candidates_df = joined_df.where(col("draw").between(low, high))
    threshold = when(2 * budget >= size, high + 1).otherwise(low)
    return boundaries_df.select("name", threshold.alias("threshold"))
