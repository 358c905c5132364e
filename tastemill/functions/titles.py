"""Column expressions for parsing movie titles."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when


def title_year(title: Column) -> Column:
    """Extract the integer between the first '(' and the first ')', or null if there is none.

    Later groups are ignored: "A (B) (2017)" has no year, and "(12) A (2018)" has the year 12.
    """
    return regexp_extract(title, r"^[^()]*\( *([+-]?[0-9]+) *\)", 1).try_cast("int")


def release_year(title: Column, stored_year: Column) -> Column:
    """Return the parsed year (even if null) if the title contains '(', else the stored year."""
    return when(title.contains("("), title_year(title)).otherwise(stored_year)


def year_parse_error(title: Column) -> Column:
    """Return the year parse error: 'no_group', 'unbalanced', 'not_integer', or null on success."""
    return (
        when(title.isNull() | ~title.contains("("), "no_group")
        .when(~title.rlike(r"^[^()]*\([^)]*\)"), "unbalanced")
        .when(title_year(title).isNull(), "not_integer")
    )


def extract_second_bracket(title: Column) -> Column:
    """Extract the text between the second '[' and the next ']', or null if there is no match."""
    pattern = r"^[^\[]*\[[^\[]*\[([^\]]*)\]"
    return when(title.rlike(pattern), regexp_extract(title, pattern, 1))
