"""Decode HTML character references such as "&amp;" and "&#183;". Spark has no built-in for this.

`html.unescape` is unsuitable because it drops control characters and lacks the rule that leaves
"?a=1&copy=2" unchanged in an attribute value.
"""

import re
from functools import partial
from html import entities

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_REFERENCE = re.compile(r"&#([0-9]+|[xX][0-9a-fA-F]+);?|&([a-zA-Z][a-zA-Z0-9]{1,31};?)")
_CONTINUES_QUERY = re.compile(r"[=a-zA-Z0-9]")


def decode_references(texts: Column, in_attribute: bool = False) -> Column:
    """Decode each string in an array. Only strings with '&' are converted to Python objects."""

    @arrow_udf("array<string>")
    def decode(batch: pa.Array) -> pa.Array:
        strings = batch.values
        is_encoded = pc.match_substring(strings, "&").fill_null(False)
        replace = partial(_decode_reference, in_attribute=in_attribute)
        decoded = [
            _REFERENCE.sub(replace, text)
            for text in strings.filter(is_encoded).to_pylist()
        ]
        strings = pc.replace_with_mask(
            strings, is_encoded, pa.array(decoded, strings.type)
        )
        return pa.ListArray.from_arrays(batch.offsets, strings)

    return decode(texts)


def _decode_reference(match: re.Match, in_attribute: bool) -> str:
    number, name = match.groups()
    if number:
        return _decode_numeric_reference(number)
    # Use the longest matching entity name. Some legacy entities don't require a semicolon.
    for end in range(len(name), 1, -1):
        if name[:end] in entities.html5:
            is_unterminated = in_attribute and name[end - 1] != ";"
            if is_unterminated and _CONTINUES_QUERY.match(
                match.string, match.start(2) + end
            ):
                break
            return entities.html5[name[:end]] + name[end:]
    return match.group()


def _decode_numeric_reference(number: str) -> str:
    digits = number.lstrip("xX0")
    code_point = (
        int(digits, 16 if number[0] in "xX" else 10) if 0 < len(digits) < 8 else 0
    )
    if not 0 < code_point <= 0x10FFFF or 0xD800 <= code_point <= 0xDFFF:
        return "\N{REPLACEMENT CHARACTER}"
    if 0x80 <= code_point <= 0x9F:
        return bytes([code_point]).decode("windows-1252", "ignore") or chr(code_point)
    return chr(code_point)
