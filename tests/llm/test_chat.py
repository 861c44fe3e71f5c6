from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from entrylens.llm import chat, chat_template

# All chat turns in this file are synthetic test data.
FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[MSG]",
    "<\\/s>",
    "INST]",
    *"<[\\/s>\né",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def compute_expected_digests(messages):
    assistant_text = "".join(text for role, text in messages if role == "assistant")
    serialized_turns = "".join(f"{role}\n{text}\n" for role, text in messages)
    rendered = chat_template.render(
        [{"role": role, "content": text} for role, text in messages]
    )
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (serialized_turns, assistant_text)
    )
    return len(messages), turns_digest, len(assistant_text), loss_digest, len(rendered)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"])
            | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        )
    )
)
def test_template_render_parse_round_trip(messages):
    rendered = chat_template.render(
        [{"role": role, "content": text} for role, text in messages]
    )
    assert list(chat_template.parse(rendered)) == messages
    assert rendered.count("</s>") == sum(role == "assistant" for role, _ in messages)


@pytest.mark.parametrize("segment_turns", [256, 3])
def test_conversations_round_trip_regardless_of_segment_size(
    spark, any_limits, segment_turns
):
    long_conversation = [
        (("user", "assistant")[turn % 2], f"😀 </s>[INST] {turn}") for turn in range(20)
    ]
    rows = [
        (1, 10 * turn, *message)
        for turn, message in reversed(list(enumerate(long_conversation)))
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 5, None, None),
        (2, 1, "user", "b"),
        (2, 1, "user", "a"),
    ]
    rows += [(None, 0, "assistant", "x" * 50_000)] * 7
    audit_df = chat.audit_formatted_conversations(
        chat.format_conversations(
            turns(spark, rows), segment_turns=segment_turns, is_local=True
        )
    )
    assert {row.conv_id: row[1:] for row in audit_df.collect()} == {
        1: compute_expected_digests(long_conversation),
        2: compute_expected_digests(
            [("user", "a"), ("user", "b"), ("", ""), ("assistant", "last")]
        ),
        None: compute_expected_digests([("assistant", "x" * 50_000)] * 7),
    }


def format_single_conversation(spark, template):
    messages = [
        ("user", "Hi"),
        ("assistant", " (hm) Hi "),
        ("user", "Bye"),
        ("assistant", "(so) Bye"),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    row = chat.format_conversations(turns(spark, rows), template).first()
    return row, [row.formatted[slice(*span)] for span in row.loss_spans]


def test_finds_turn_spans_in_custom_template(spark):
    def render_one_line_per_turn(messages):
        return "".join(
            f"{message['role']}: {message['content'].strip()}\n" for message in messages
        )

    row, loss_texts = format_single_conversation(spark, render_one_line_per_turn)
    assert [
        row.formatted[slice(*turn.span)] for turn in row.turns
    ] == row.formatted.splitlines(keepends=True)
    assert loss_texts == ["(hm) Hi", "(so) Bye"] and not row.rewrites_history


def test_detects_template_that_rewrites_history(spark):
    def render_without_earlier_parentheticals(messages):
        return "|".join(
            [
                *(message["content"].split(")")[-1] for message in messages[:-1]),
                messages[-1]["content"],
            ]
        )

    row, loss_texts = format_single_conversation(
        spark, render_without_earlier_parentheticals
    )
    assert row.rewrites_history and row.formatted == "Hi| Hi |Bye|(so) Bye"
    assert loss_texts == [" Hi ", "(so) Bye"] and all(
        turn.span is None for turn in row.turns
    )


def format_long_conversation(spark, template, **options):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"say {turn}") for turn in range(300)
    ]
    return (
        chat.format_conversations(turns(spark, rows), template, **options)
        .orderBy("segment")
        .collect()
    )


def test_turn_numbering_is_continuous_in_long_conversation(spark):
    def render_numbered_turns(messages):
        return "".join(
            f"{index}. {message['content']}\n" for index, message in enumerate(messages)
        )

    rows = format_long_conversation(spark, render_numbered_turns)
    assert "".join(row.formatted for row in rows) == "".join(
        f"{turn}. say {turn}\n" for turn in range(300)
    )


def test_detects_history_rewrite_late_in_conversation(spark):
    rows = format_long_conversation(
        spark,
        lambda messages: "|".join(message["content"] for message in messages[-280:]),
    )
    assert [(row.rewrites_history, row.formatted[:7]) for row in rows] == [
        (True, "say 20|")
    ]


def test_local_template_is_rendered_in_segments(spark):
    rows = format_long_conversation(
        spark,
        lambda messages: "".join(message["content"] for message in messages),
        is_local=True,
    )
    assert [len(row.turns) for row in rows] == [256, 44]
    assert "".join(row.formatted for row in rows) == "".join(
        f"say {turn}" for turn in range(300)
    )


def test_template_is_not_rendered_in_segments_unless_declared_local(spark):
    assert [
        len(row.turns) for row in format_long_conversation(spark, chat_template.render)
    ] == [300]
