"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_physical_plan

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing sh wh ly".split(),
    "de": "sch ung ei ch ge be ver keit ü ö tz pf lich".split(),
}
_STOPWORDS = {"en": "the of and to in".split(), "de": "der die und von mit".split()}


def generate_text(seed, length=120, lang="en"):
    """Generate synthetic text of `length` words, punctuated into sentences."""
    rng, words = random.Random(seed), []
    for _ in range(length):
        word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        word = rng.choice(_STOPWORDS[lang]) if rng.random() < 0.3 else word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(words).rstrip(" ,.\n") + "."


def edited(text, num_edits, seed):
    """Return a near-duplicate of `text` with `num_edits` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "two WORDS\n",
    "1234 5678 !!! ???",
    "a a a a a a a a",
    "same line\nsame line\n\n \n \nsame line \r\nsame line",
    "It's 3.14, isn't it?  Don't!\n\n\nNext  \n  para.",
    "Wide.\u00a0nbsp \u00a0 \u2003wide\u0085end \x1c\x00",
    "ΟΔΥΣΣΕΥΣ İstanbul ẞ e\u0301 \u0301 Ångström ǅ ﬁn",
    "日本語のテキスト。😀😀 👩\u200d👩\u200d👧 текст",
    "x<|endoftext|>y \n\n<|endoftext|> <|startoftext|>\n\n<|ENDOFTEXT|> <|end",
    "- one\n- two\n* three...\n• four…",
    "#*$%&|<> " * 60,
    "ends with lines\n\n",
    "abcdefgh" * 3000,
    generate_text("long", 30_000),
]


def odd_rows():
    """Return rows with unique IDs, including the int64 limits, and edge cases in all other columns."""
    ids = [-(2**63), 2**63 - 1, *range(-3, len(EDGE_CASE_TEXTS) - 5)]
    sources = [None, "", "web", "Web", "é"]
    return [
        (doc_id, text, [None, "en"][index % 2], sources[index % 5])
        for index, (doc_id, text) in enumerate(zip(ids, EDGE_CASE_TEXTS, strict=True))
    ]


def unruly_rows():
    """Return `odd_rows()` plus duplicate rows and rows with duplicate or null IDs."""
    duplicate_rows = [(500, generate_text("again"), "en", "web")] * 3
    null_id_rows = [
        (None, generate_text("no id"), None, None),
        (None, None, None, None),
    ]
    return [
        *odd_rows(),
        *duplicate_rows,
        (501, "first", "en", "web"),
        (501, "second", "de", None),
        *null_id_rows,
    ]


def make_documents_table(rows):
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(COLUMNS, row)) for row in rows], pa.schema(COLUMNS)
    )


def documents(spark, rows):
    return spark.createDataFrame(make_documents_table(rows))


def write_corpus(data_dir, rows, labels=()):
    """Write the `documents` and `labels` tables as Parquet and return the data directory."""
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def assert_built_ins_only(df):
    assert not re.search(
        "Python|Pandas|Arrow|UDF|RDD|Cartesian|NestedLoop", get_physical_plan(df)
    )
