"""Fixed-width formatting for recommendation reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    greatest,
    length,
    lit,
    octet_length,
    rpad,
    when,
)

# Report columns, left-aligned at widths 40, 20, 20 and 20. Longer values are never truncated.
_HEADINGS = ("Title", "Predicted rating", "Total Ratings", "Avg rating")
_HEADING_LAYOUT = "%-40s  %-20s %-20s %-20s"
_MOVIE_LAYOUT = "%-40s  %-20.2f %-20d %-20.2f"

HEADING_LINE = _HEADING_LAYOUT % _HEADINGS

# Within this range, casting to a decimal of scale 2 gives the same text as the format string.
_PLAIN_NUMBERS = (0.01, 1e9)


def format_movie_line() -> Column:
    """Format `title`, `score`, `ratings_count` and `ratings_avg` as a report line."""
    score, mean = (col(name).cast("double") for name in ("score", "ratings_avg"))
    title = col("title")
    count = col("ratings_count")
    # Spark re-parses the format string for every row, so pad typical rows directly as a fast path.
    use_fast_path = (octet_length(title) == length(title)) & count.isNotNull()
    use_fast_path &= F.abs(score).between(*_PLAIN_NUMBERS) & F.abs(mean).between(
        *_PLAIN_NUMBERS
    )
    numbers = score.cast("decimal(12, 2)"), count, mean.cast("decimal(12, 2)")
    padded_numbers = (rpad(number.cast("string"), 20, " ") for number in numbers)
    padded_title = rpad(title, greatest(length(title), lit(40)) + 1, " ")
    formatted = format_string(_MOVIE_LAYOUT, title, score, count, mean)
    return when(use_fast_path, concat_ws(" ", padded_title, *padded_numbers)).otherwise(
        formatted
    )
