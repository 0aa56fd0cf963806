"""Round-trip tests for chat formatting and parsing. All turns are synthetic."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shoptrail.llm.chat_format import ChatTemplate, format_chats
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text
from tests.support import get_physical_plan, collect_sorted_rows, table

FRAGMENTS = [
    *"\\#{}:\n a🙂",
    "###",
    "### user: ",
    "</turn>",
    "</turn>\n",
    "</",
    ": ",
    "<|go|>",
    "<|stop|>\n",
]
FRAGMENTS += [r"\{turn}", r"\{end}", r"\{escape}", r"\{colon}", "\\{", "turn}"]


def create_turns_df(spark, rows):
    df = table(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    return df.repartition(3).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def parse_conversations(formatted_df, template=ChatTemplate()):
    """Map each conversation ID to its parsed turns and the unescaped text of its loss spans."""
    loss_texts = F.transform(
        "loss_spans",
        lambda span: template.unescape(
            F.substring("text", span.start + 1, span.length)
        ),
    )
    chats = {}
    for conv_id, _, turns, texts in collect_sorted_rows(
        formatted_df, "conv_id", "part", template.parse(F.col("text")), loss_texts
    ):
        previous = chats.get(conv_id, ([], []))
        chats[conv_id] = (previous[0] + list(map(tuple, turns)), previous[1] + texts)
    return chats


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "user", r"C:\dir \{x} # ok"),
        (1, 1, "assistant", r"\### no </turn>"),
        (1, 2, "user", r"\{end}"),
    ]
    result_df = format_chats(create_turns_df(spark, rows))
    (row,) = result_df.collect()
    assert row.text.splitlines() == [
        r"### user: C:\dir \{x} # ok</turn>",
        r"### assistant: \\{turn} no \{end}</turn>",
        r"### user: \{escape}end}</turn>",
    ]
    assert (list(map(tuple, row.loss_spans)), row.n_turns, row.escaped_turns) == (
        [(49, 18)],
        3,
        2,
    )
    assert "Python" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|go|>", "<|stop|>")],
    ids=["default", "tokens"],
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(1)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 7)))

    chats = {
        i: [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(1000 // (i + 1))
        ]
        for i in range(9)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    formatted_df = format_chats(
        create_turns_df(spark, rows), template, turns_per_part=50
    )
    expected = {
        conv_id: (chat, [text for role, text in chat if role == "assistant"])
        for conv_id, chat in chats.items()
    }
    assert parse_conversations(formatted_df, template) == expected
    assert collect_sorted_rows(
        formatted_df.agg(F.max("n_turns"), F.max("n_parts"), F.min("n_parts"))
    ) == [(50, 20, 3)]


def test_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
    ]
    rows += [
        (1, -5, None, None),
        (None, 0, "assistant", long_text),
        (None, 1, "assistant", None),
        (None, None, None, None),
    ]
    assert parse_conversations(format_chats(create_turns_df(spark, rows))) == {
        1: (
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
            [],
        ),
        None: (
            [("assistant", long_text), ("assistant", ""), ("", "")],
            [long_text, ""],
        ),
    }


def test_empty_input(spark):
    assert parse_conversations(format_chats(create_turns_df(spark, []))) == {}


def test_parse_returns_null_for_malformed_text(spark):
    chats = [
        None,
        "### a: b",
        "a: b</turn>\n",
        "### a</turn>\n",
        "### a: ### b: c</turn>\n",
        "### a: b</turn>\nrest",
    ]
    parsed_df = table(spark, [(chat,) for chat in chats], "chat string").select(
        ChatTemplate().parse(F.col("chat"))
    )
    assert collect_sorted_rows(parsed_df) == [(None,)] * len(chats)


def test_unescapable_delimiter_raises(spark):
    with pytest.raises(SparkRuntimeException, match="no escaping"):
        format_chats(
            create_turns_df(spark, [(1, 0, "user", "my turn")]),
            ChatTemplate(turn_mark="turn"),
        ).collect()
