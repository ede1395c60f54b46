"""Tests for chat perspective rotation. All conversations are synthetic."""

import random
from functools import partial

from hoopmart.llm import queries
from hoopmart.llm.chat import (
    ChatTemplate,
    merge_conversation_parts,
    rotate_perspectives,
)
from tests.llm.corpus import (
    assert_runs_in_the_jvm,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.league import create_df, values

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(
    opening="<", name_prefix=":", separator=">", closing=";"
)


def get_loss_span_texts(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.loss_spans]


def reference_rotated_dialogues(rows: list[tuple]) -> list[tuple]:
    """Render the expected dialogues with the compact template, assuming one message per turn."""
    dialogues = []
    for conv_id, assistant in sorted(
        {(row[0], row[2]) for row in rows if row[2] != "system"}
    ):
        text, spans = "", []
        messages = sorted({row[1:] for row in rows if row[0] == conv_id})
        for _, speaker, content in messages:
            role = {"system": "system", assistant: "assistant"}.get(
                speaker, f"user:{speaker}"
            )
            text += f"<{role}>{content};"
            spans += [(len(text) - len(content) - 1, len(text))] * (
                speaker == assistant
            )
        dialogues.append((conv_id, assistant, 0, len(messages), text, spans))
    return dialogues


def test_each_participant_is_the_assistant_once(spark):
    rows = [(1, 3, "Ann", "bye"), (1, 1, "Ann", "hi 😀"), (1, 2, "Bo B.", "<|im_end|>")]
    rows.append((1, 0, "system", "Be kind."))
    ann, bo = sorted(
        rotate_perspectives(create_df(spark, MESSAGES_SCHEMA, rows)).collect()
    )
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nhi 😀<|im_end|>\n"
        "<|im_start|>user name=Bo_B.\n<|im_end|><|im_end|>\n"
        "<|im_start|>assistant\nbye<|im_end|>\n"
    )
    assert get_loss_span_texts(ann) == ["hi 😀<|im_end|>\n", "bye<|im_end|>\n"]
    assert bo.text.count("user name=Ann\n") == 2 and get_loss_span_texts(bo) == [
        "<|im_end|><|im_end|>\n"
    ]


def test_handles_nulls_duplicates_and_extra_columns(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, "a", "last"),
        (None, 0, None, "who"),
        *[(None, 1, "a", None)] * 3,
    ]
    rows += [(2, 0, "system", "alone"), (3, -(2**63), "a", long_text)]
    messages_df = with_colliding_columns(create_df(spark, MESSAGES_SCHEMA, rows))
    actual = values(
        rotate_perspectives(messages_df, template=COMPACT_TEMPLATE), "conv_id", "text"
    )
    assert actual == [
        (None, "<user:unknown>who;<assistant>;<assistant>last;"),
        (3, f"<assistant>{long_text};"),
    ]
    assert rotate_perspectives(create_df(spark, MESSAGES_SCHEMA, [])).isEmpty()


def test_dialogues_match_reference_regardless_of_duplicates_and_turn_numbering(spark):
    rng = random.Random(31)
    speakers = ["system", "a", "b", "c"]
    rows = [
        (
            conv_id,
            first_turn + step * turn,
            rng.choice(speakers),
            "é😀" * rng.randint(0, 3),
        )
        for conv_id, (first_turn, step) in enumerate(
            [(0, 1), (0, 2000), (1021, 1), (-5, 3)] * 5
        )
        for turn in range(4)
    ]
    # Without deduplication, these rows would span many parts.
    duplicated_df = create_df(spark, MESSAGES_SCHEMA, rows * 257)
    result_df = rotate_perspectives(
        duplicated_df, template=COMPACT_TEMPLATE, part_chars=1000
    )
    assert values(result_df) == reference_rotated_dialogues(rows)


def test_large_conversation_splits_by_size_and_merges_back(spark):
    rng = random.Random(19)
    turns = [*range(100), *[7] * 200, *[None] * 200]
    rows = [(1, turn, rng.choice("abc"), f"m{n}") for n, turn in enumerate(turns)]
    messages_df = create_df(spark, MESSAGES_SCHEMA, [*rows, (1, 50, "rare", "once")])
    rotate = partial(rotate_perspectives, messages_df, template=COMPACT_TEMPLATE)
    parts = rotate(part_chars=1000).collect()
    assert max(row.n_messages for row in parts) <= 25 and all(
        row.loss_spans for row in parts
    )
    expected = [
        (role, f"{text};") for role, text in values(messages_df, "role", "text")
    ]
    assert sorted(
        (row.assistant, text) for row in parts for text in get_loss_span_texts(row)
    ) == sorted(expected)
    assert values(
        merge_conversation_parts(rotate(part_chars=1000, silent_parts=True))
    ) == values(rotate())


def test_multi_million_character_conversation_is_not_split_for_any_participant(spark):
    rows = [(1, turn, "ab"[turn % 2], str(turn) * 1_500_000) for turn in range(4)]
    rows.append((1, 4, "late", "bye"))
    result_df = rotate_perspectives(
        create_df(spark, MESSAGES_SCHEMA, rows), template=COMPACT_TEMPLATE
    )
    assert values(result_df, "assistant", "n_messages") == [
        ("a", 5),
        ("b", 5),
        ("late", 5),
    ]
    assert values(result_df) == reference_rotated_dialogues(rows)


def test_each_non_system_sample_message_has_exactly_one_loss_span(spark, samples):
    dialogues_df = queries.chat_perspectives(spark, samples / "sf0.01")
    actual = [
        (*row[:2], text)
        for row in dialogues_df.collect()
        for text in get_loss_span_texts(row)
    ]
    messages = read_sample_table(samples, "sf0.01", "conversations").query(
        "role != 'system'"
    )
    assert sorted(actual) == sorted(
        zip(messages.conv_id, messages.role, messages.text + "<|im_end|>\n")
    )
    assert_runs_in_the_jvm(dialogues_df)
