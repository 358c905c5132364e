"""Column expressions for filtering and parsing a movie's pipe-delimited genres."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lower,
    split,
    transform,
    trim,
)

from tastemill.settings import GenreRule


def passes_genre_rule(genres: Column, rule: GenreRule) -> Column:
    """Return whether the genres satisfy the rule, or false if they are null.

    Uses case-insensitive substring matching, so "Live-Action" matches the genre "action".
    """
    condition = genres.isNotNull()
    for genre in rule.with_genres:
        condition &= _mentions(genres, genre)
    for genre in rule.without_genres:
        condition &= ~_mentions(genres, genre)
    return condition


def genre_labels(genres: Column) -> Column:
    """Return the distinct, non-empty labels, trimmed and lowercased."""
    labels = transform(split(lower(genres), r"\|"), lambda label: trim(label))
    return array_remove(array_distinct(labels), "")


def _mentions(genres: Column, genre: str) -> Column:
    return genres.rlike("(?iu)" + re.escape(genre))
