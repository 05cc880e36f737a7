"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from sensorweir.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_loss_mask_texts,
)
from sensorweir.llm.queries import build_chat_report
from sensorweir.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.support import digest, uses_python_udf, with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe

FRAGMENTS = [
    *"#\\ <\né😀$",
    *["### ", "## ", "</turn>", "/turn>", "</turn>\n", "User: ", "<|start|>", "|end|>"],
]


def turns(spark, rows):
    return make_dataframe(spark, SCHEMAS["conversations"], rows).repartition(3)


def test_escapes_text_only_where_needed(spark):
    escaped = {
        r"a\b ## c": r"a\b ## c",
        r"\### Assistant: </turn> ok": r"\#\## Assistant: <\/turn> ok",
        r"<\/turn> </turn>": r"<\\/turn> <\/turn>",
    }
    rows = [(conv_id, 0, "user", text) for conv_id, text in enumerate(escaped)]
    assert_same_rows(
        format_conversations(turns(spark, rows)).select("formatted"),
        [(f"### User: {body}</turn>\n",) for body in escaped.values()],
    )


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("<|start|>", "<|end|>", {})]
)
def test_adversarial_turns_round_trip_and_loss_mask_covers_assistant_text(
    spark, template
):
    rng = random.Random(1)
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "User",
        "",
        "a: ### b%",
        "role=user",
    ]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8))))
            for _ in range(rng.randint(1, 5))
        ]
        for conv_id in range(500)
    }
    rows = [
        (id_, turn, *message)
        for id_ in chats
        for turn, message in enumerate(chats[id_])
    ]
    result = format_conversations(turns(spark, rows), template).select(
        "conv_id",
        template.parse(col("formatted")),
        extract_loss_mask_texts(col("formatted"), col("loss_mask"), template),
    )
    actual = {
        id_: (list(map(tuple, parsed)), masked)
        for id_, parsed, masked in result.collect()
    }
    assert actual == {
        id_: (messages, [text for role, text in messages if role == "assistant"])
        for id_, messages in chats.items()
    }


def test_parser_rejects_malformed_text(spark):
    texts = [
        "### User: cut",
        "### Nobody: x</turn>\n",
        "### User: ### User: x</turn>\n",
        "",
    ]
    parsed = make_dataframe(spark, "text string", zip(texts)).select(
        DEFAULT_TEMPLATE.parse(col("text"))
    )
    assert [messages for (messages,) in parsed.collect()] == [None, [None], [None], []]


def test_ambiguous_role_labels_fail_the_job(spark):
    ambiguous = ChatTemplate(labels={"user": "Speaker", "assistant": "Speaker"})
    with pytest.raises(Exception, match="does not survive"):
        format_conversations(turns(spark, [(1, 0, "user", "x")]), ambiguous).collect()


@pytest.mark.usefixtures("either_join")
def test_report_handles_nulls_ties_duplicates_and_long_conversations(spark):
    long_text = "é\\</turn>" * 100_000
    chats = {
        None: [
            (None, "user", "first"),
            (0, None, None),
            *[(1, "assistant", "again")] * 2,
        ],
        1: [(0, "assistant", "a"), (0, "assistant", "b"), (1, "assistant", long_text)],
        2: [(turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(3000)],
        3: [(0, "user", "")],
    }
    rows = [
        (id_, *turn) for id_, messages in chats.items() for turn in reversed(messages)
    ]
    conversations = with_conflicting_columns(turns(spark, rows))

    def build_expected_row(conv_id, messages):
        lines = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in messages)
        loss_text = "".join(text for _, role, text in messages if role == "assistant")
        return conv_id, len(messages), digest(lines), len(loss_text), digest(loss_text)

    assert format_conversations(conversations).filter("conv_id = 2").count() == 3
    assert_same_rows(
        build_chat_report(conversations).drop("formatted_chars"),
        [build_expected_row(*chat) for chat in chats.items()],
    )


def test_empty_table(spark):
    assert build_chat_report(turns(spark, [])).count() == 0


def test_report_uses_no_python_udf(spark, sample_dir):
    assert not uses_python_udf(
        build_chat_report(read_corpus_table(spark, sample_dir, "conversations"))
    )
