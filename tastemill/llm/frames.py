"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
)

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split the text into words, in order. Null gives an empty array."""
    return regexp_extract_all(or_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text."""
    return size(words(text)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda x: body(x))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build a constant `ARRAY<BIGINT>` without the per-element JVM calls that `lit` makes."""
    csv_values = ",".join(map(str, values))
    return (split(lit(csv_values), ",") if csv_values else array()).cast(
        "array<bigint>"
    )


def wrap_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `columns`, avoiding name collisions."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Undo `wrap_columns`, keeping `added_cols` in place of any columns with the same names."""
    original_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    )
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *added_cols
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute `struct` once per row, and add its fields as columns."""
    wrapped_df = wrap_columns(df, added=struct)
    return unwrap_columns(
        wrapped_df.select("row", "added.*"), *wrapped_df.schema["added"].dataType.names
    )
