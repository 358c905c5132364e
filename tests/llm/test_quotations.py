"""Tests for linking replies to parent messages by quoted text. All messages are synthetic."""

import json

import pytest

from tastemill.llm.quotations import chats, link_messages, strip_quoted_text, passages
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_built_ins_only, generate_text
from tests.support import assert_same_rows, tuples

SCHEMA = "message_id STRING, sent_at BIGINT, role STRING, text STRING"


def quoted(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def contents(chat):
    return [turn["content"] for turn in json.loads(chat.messages)]


def make_messages_df(spark, texts):
    rows = [
        (f"m{number}", number, "user", text) for number, text in enumerate(texts, 1)
    ]
    return spark.createDataFrame(rows[::-1], SCHEMA)


def test_parses_quote_levels_attributions_and_unquoted_text(spark):
    text = "Today A wrote:\r\n> B wrote:\n>> One. Two\n> > halves!\n>\n > Four\n\nI wrote:\nso > 3"
    (row,) = (
        make_messages_df(spark, [text])
        .select(passages("text"), strip_quoted_text("text"))
        .collect()
    )
    assert sorted((passage.level, passage.length) for passage in row[0]) == [
        (0, 9),
        (1, 4),
        (2, 3),
        (2, 9),
    ]
    assert row[1] == "I wrote:\nso > 3"


@pytest.mark.usefixtures("either_join")
def test_interleaved_threads_with_branches_and_missing_messages(spark):
    texts = [
        "Where shall we meet? I can do Friday.\n\nSent from my phone.",
        "The build is broken.\n\nSent from my phone.",
        "Ann wrote:\n> Where shall\n> we MEET ?\n>\n> Sent from my phone.\n\nAt the lake.",
        "Fixed it.\n\n> The build is broken.",
        "> I can do Friday.\nI can't.",
        ">> At the lake.\n> This message is missing from the archive.\nAgreed.",
        "> Nobody here has ever written this long sentence. Agreed.\nWho said that?",
        "> A later message.\nQuoted too early.",
        "A later message.",
    ]
    linked_df = link_messages(make_messages_df(spark, texts))
    thread_positions_df = linked_df.select(
        "message_id", "parent", "quote_level", "conversation", "branch", "turn"
    )
    assert_same_rows(
        thread_positions_df,
        [
            ("m1", None, None, 1, 1, 0),
            ("m2", None, None, 2, 2, 0),
            ("m3", 1, 1, 1, 1, 1),
            ("m4", 2, 1, 2, 2, 1),
            ("m5", 1, 1, 1, 5, 1),
            ("m6", 3, 2, 1, 1, 2),
            *((f"m{number}", None, None, number, number, 0) for number in (7, 8, 9)),
        ],
    )
    chats_by_branch = {row.branch: row for row in chats(linked_df).collect()}
    assert contents(chats_by_branch[1])[1:] == ["At the lake.", "Agreed."]
    assert chats_by_branch[5][2:] == (
        1,
        1,
        1,
        '[{"role":"user","content":"I can\'t."}]',
    )
    assert_built_ins_only(chats(linked_df))


def test_long_reply_chain_and_many_identical_threads(spark):
    texts = [generate_text(n, 12) for n in range(70)]
    chain = [
        texts[0],
        *(f"{quoted(parent)}\n{reply}" for parent, reply in zip(texts, texts[1:])),
    ]
    chats_df = chats(
        link_messages(
            make_messages_df(spark, chain + ["Hello!", "> Hello!\nHi."] * 100)
        ),
        64,
    )
    actual = map(contents, chats_df.collect())
    assert sorted(actual) == sorted(
        [texts[:64], texts[64:], *[["Hello!", "Hi."]] * 100]
    )


def test_handles_edge_case_rows(spark):
    rows = [(f"odd{n:02}", 0, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, None, None, "First of all.")] * 2
    rows += [("reply", 0, "user", ">" * 5000 + " first of all")]
    rows += [("z", 0, "", quoted(EDGE_CASE_TEXTS[-1]))]
    messages_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS number", "2 AS parent"
    )
    linked = link_messages(messages_df).toArrow()
    assert sorted(linked["number"].to_pylist()) == list(range(1, len(rows)))
    links = [
        row for row in tuples(linked.select(["message_id", "parent", "text"])) if row[1]
    ]
    assert sorted(links) == [("reply", 1, ""), ("z", 1 + len(EDGE_CASE_TEXTS), "")]


def test_messages_with_different_quotes_are_not_deduplicated(spark):
    rows = [("a", 1, None, "Tea?"), ("b", 2, None, "Coffee?")]
    rows += [(None, 3, None, "> Tea?\nYes."), (None, 3, None, "> Coffee?\nYes.")] * 500
    actual = map(
        contents, chats(link_messages(spark.createDataFrame(rows, SCHEMA))).collect()
    )
    assert sorted(actual) == [["Coffee?", "Yes."], ["Tea?", "Yes."]]


def test_empty_input_returns_no_chats(spark):
    assert chats(link_messages(make_messages_df(spark, []))).isEmpty()
