"""Tokenize HTML with Spark regular expressions, using the HTML standard's tag boundaries.

A *segment* is one start or end tag plus everything up to the next tag. Markup inside comments,
script, style, title and textarea is not parsed as tags, and an unterminated final tag is dropped.
Possessive quantifiers keep the worst-case running time linear in the page length.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    concat,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    trim,
    when,
)

_SPACE = r"\t\n\f\r "
_NAME_END = rf"[{_SPACE}/>]"

_TAG_NAME = rf"/?[a-z][^{_SPACE}/>]*+"
_ATTRIBUTE_NAME = rf"[^{_SPACE}/>][^{_SPACE}/>=]*+"
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_ATTRIBUTE_VALUE = rf"""(?:"[^"]*+"?+|'[^']*+'?+|[^{_SPACE}>]*+)"""
_ATTRIBUTES = rf"(?:[{_SPACE}/]++|{_ATTRIBUTE_NAME}(?:{_EQUALS}{_ATTRIBUTE_VALUE})?+)*+"
_TAG = rf"<{_TAG_NAME}{_ATTRIBUTES}>"

# Doctypes, processing instructions and nameless end tags are skipped like comments.
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))|<(?:[!?]|/(?=[^a-z]))[^>]*+>?"
_TEXT = rf"(?:[^<]++|{_COMMENT}|<(?!/?[a-z]))*+"

# Between "<!--" and "-->" in a script, a nested "<script" consumes the next "</script".
_SCRIPT_END = rf"</script{_NAME_END}"
_ESCAPED_CHARACTER = rf"(?!-->|{_SCRIPT_END})."
_INNER_SCRIPT = rf"<script{_NAME_END}(?:{_ESCAPED_CHARACTER})*+(?:{_SCRIPT_END})?+"
_SCRIPT = rf"(?:[^<]++|<!(?=--)(?:{_INNER_SCRIPT}|{_ESCAPED_CHARACTER})*+|(?!{_SCRIPT_END})<)*+"

_SEGMENT = (
    rf"(?=<script{_NAME_END}){_TAG}{_SCRIPT}"
    rf"|(?=<(?<raw>style|title|textarea){_NAME_END}){_TAG}(?:[^<]++|<(?!/\k<raw>{_NAME_END}))*+"
    rf"|{_TAG}{_TEXT}"
)


def segments(html: Column) -> Column:
    """Split a page into segments in source order. Leading text gets a placeholder end tag."""
    page = concat(lit("</html>"), regexp_replace(html, r"\r\n?", "\n"))
    return array_remove(regexp_extract_all(page, lit(f"(?is)({_SEGMENT})|.+")), "")


def is_start_tag(segment: Column) -> Column:
    """Return whether the segment begins with a start tag."""
    return ~segment.startswith("</")


def matches_tag_name(segment: Column, pattern: str) -> Column:
    """Return whether the segment's `tag_name` matches the regular expression `pattern`."""
    return segment.rlike(f"(?i)^<(?:{pattern}){_NAME_END}")


def tag_name(segment: Column) -> Column:
    """Extract the lowercase tag name, with a leading '/' for an end tag."""
    return _normalize_name(regexp_extract(segment, f"(?i)^<({_TAG_NAME})", 1))


def attribute_source(segment: Column) -> Column:
    """Extract the tag's raw attribute string."""
    return regexp_extract(segment, f"(?i)^<{_TAG_NAME}({_ATTRIBUTES})", 1)


def attribute_names(source: Column) -> Column:
    """Extract the lowercase names from an `attribute_source`, including duplicates."""
    pattern = f"({_ATTRIBUTE_NAME})(?:{_EQUALS}{_ATTRIBUTE_VALUE})?+"
    return regexp_extract_all(_normalize_name(source), lit(pattern))


def attribute_values(source: Column) -> Column:
    """Extract the undecoded values in `attribute_names` order, using '' for missing values."""
    value_pattern = rf"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^{_SPACE}>]*+)["']?+"""
    pattern = f"{_ATTRIBUTE_NAME}(?:{_EQUALS}{value_pattern})?+"
    return regexp_extract_all(_replace_nul(source), lit(pattern))


def attribute_map(names: Column, values: Column) -> Column:
    """Map attribute names to values, keeping the first value for duplicate names."""
    keys = array_distinct(names)
    first_values = transform(keys, lambda name: values[array_position(names, name) - 1])
    has_duplicates = size(keys) < size(names)
    return map_from_arrays(keys, when(has_duplicates, first_values).otherwise(values))


def text_pieces(segment: Column) -> Column:
    """Extract the undecoded text after the tag, splitting on comments and discarding them."""
    text = regexp_replace(segment, f"(?i)^{_TAG}", "")
    # Script and style contain raw text, so escape '&' to make decoding return it unchanged.
    escaped = replace(_replace_nul(text), lit("&"), lit("&amp;"))
    return (
        when(matches_tag_name(segment, "script|style"), array(escaped))
        .when(matches_tag_name(segment, "title|textarea"), array(_replace_nul(text)))
        # `split` recompiles its pattern for every row, so only run it where a comment may occur.
        .when(segment.rlike("(?s).<[!?/]"), split(text, f"(?is){_COMMENT}"))
        .otherwise(array(text))
    )


def join_text(fragments: Column) -> Column:
    """Concatenate decoded fragments, collapse ASCII whitespace to single spaces, and trim."""
    whitespace_pattern = rf"[{_SPACE}]{{2,}}|[\t\n\f\r]"
    return trim(regexp_replace(array_join(fragments, ""), whitespace_pattern, " "))


def _normalize_name(name: Column) -> Column:
    normalized = _replace_nul(
        translate(name, string.ascii_uppercase, string.ascii_lowercase)
    )
    return when(name.rlike(r"[A-Z\x00]"), normalized).otherwise(name)


def _replace_nul(text: Column) -> Column:
    return replace(text, lit("\0"), lit("\N{REPLACEMENT CHARACTER}"))
