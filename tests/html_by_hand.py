"""A slow, character-by-character reference HTML tokenizer for verifying the optimized one."""

import re
from html.entities import html5
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

WHITESPACE = "\t\n\f "
NAME_TERMINATORS = WHITESPACE + "/>"
_LOWERCASE_TABLE = str.maketrans(ascii_uppercase + "\0", ascii_lowercase + "�")


class Tag(NamedTuple):
    name: str
    attrs: dict
    texts: list


def normalize_whitespace(texts):
    return re.sub("[\t\n\f\r ]+", " ", "".join(texts)).strip(" ")


def tokenize(html):
    """Return the start and end tags, each with the decoded text segments that follow it."""
    page = html.replace("\r\n", "\n").replace("\r", "\n")
    tags, pos, text = [Tag("/", {}, [])], 0, ""
    while pos < len(page):
        name_start = pos + 1 + page.startswith("</", pos)
        is_tag = page[pos] == "<" and _is_char_in(page, name_start, ascii_letters)
        is_skipped = page.startswith(("<!", "<?", "</"), pos) and page[pos:] != "</"
        if not is_tag and not is_skipped:
            text, pos = text + page[pos], pos + 1
            continue
        tags[-1].texts.append(_decode_entities(text))
        text = ""
        if is_tag:
            pos = _read_tag(page, pos + 1, tags)
        elif page.startswith("<!--", pos):
            pos = _skip_comment(page, pos)
        else:
            pos = _skip_until(page, pos, ">") + 1
    tags[-1].texts.append(_decode_entities(text))
    return tags


def _is_char_in(text, pos, characters):
    return pos < len(text) and text[pos] in characters


def _skip_while(text, pos, characters):
    while _is_char_in(text, pos, characters):
        pos += 1
    return pos


def _skip_until(text, pos, characters):
    while pos < len(text) and text[pos] not in characters:
        pos += 1
    return pos


def _skip_comment(page, start):
    for end in range(start + 5, len(page)):
        if page[start + 2 : end].endswith("-->") or page[start + 4 : end].endswith(
            "--!>"
        ):
            return end
    return len(page)


def _read_tag(page, start, tags):
    pos = _skip_until(page, start + 1, NAME_TERMINATORS)
    tag = Tag(page[start:pos].translate(_LOWERCASE_TABLE), {}, [])
    while (pos := _skip_while(page, pos, WHITESPACE + "/")) < len(page) and page[
        pos
    ] != ">":
        end = _skip_until(page, pos + 1, NAME_TERMINATORS + "=")
        name = page[pos:end].translate(_LOWERCASE_TABLE)
        value = ""
        pos = _skip_while(page, end, WHITESPACE)
        if _is_char_in(page, pos, "="):
            pos = _skip_while(page, pos + 1, WHITESPACE)
            is_quoted = _is_char_in(page, pos, "\"'")
            end = _skip_until(
                page, pos + is_quoted, page[pos] if is_quoted else WHITESPACE + ">"
            )
            value = page[pos + is_quoted : end]
            pos = end + is_quoted
        tag.attrs.setdefault(
            name, _decode_entities(value.replace("\0", "�"), in_attribute=True)
        )
    if pos >= len(page):
        return pos
    tags.append(tag)
    if tag.name not in ("script", "style", "title", "textarea"):
        return pos + 1
    end = _find_raw_text_end(page.translate(_LOWERCASE_TABLE), pos + 1, tag.name)
    raw_text = page[pos + 1 : end].replace("\0", "�")
    tag.texts.append(
        raw_text if tag.name in ("script", "style") else _decode_entities(raw_text)
    )
    return end


def _find_raw_text_end(page, start, name):
    escape_level = 0
    for pos in range(start, len(page)):
        if page.startswith(f"</{name}", pos) and _is_char_in(
            page, pos + len(name) + 2, NAME_TERMINATORS
        ):
            if escape_level < 2:
                return pos
            escape_level = 1
        elif name == "script" and page.startswith("<!--", pos):
            escape_level = max(escape_level, 1)
        elif (
            escape_level
            and page.startswith("<script", pos)
            and _is_char_in(page, pos + 7, NAME_TERMINATORS)
        ):
            escape_level = 2
        elif page.startswith("-->", pos):
            escape_level = 0
    return len(page)


def _decode_entities(text, in_attribute=False):
    prefix, *segments = text.split("&")
    return prefix + "".join(
        _decode_entity(segment, in_attribute) for segment in segments
    )


def _decode_entity(segment, in_attribute):
    if segment.startswith("#"):
        is_hex = _is_char_in(segment, 1, "xX")
        end = _skip_while(segment, 1 + is_hex, hexdigits if is_hex else digits)
        if end == 1 + is_hex:
            return "&" + segment
        code_point = int(segment[1 + is_hex : end], 16 if is_hex else 10)
        if (
            code_point == 0
            or code_point > 0x10FFFF
            or code_point in range(0xD800, 0xE000)
        ):
            code_point = 0xFFFD
        if code_point in range(0x80, 0xA0) and code_point not in (
            0x81,
            0x8D,
            0x8F,
            0x90,
            0x9D,
        ):
            code_point = ord(bytes([code_point]).decode("cp1252"))
        return chr(code_point) + segment[end:].removeprefix(";")
    name = max(
        (name for name in html5 if segment.startswith(name)), key=len, default=None
    )
    if name is None:
        return "&" + segment
    if (
        in_attribute
        and name[-1] != ";"
        and _is_char_in(segment, len(name), ascii_letters + digits + "=")
    ):
        return "&" + segment
    return html5[name] + segment[len(name) :]
