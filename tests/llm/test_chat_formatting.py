"""Test chat snapshot deduplication against an all-pairs comparison. All turns are synthetic."""

import random

import pytest

from hourloom.llm.chat_formatting import format_conversations
from tests.llm.corpus import collect_sorted_rows, with_conflicting_columns


def make_chat_log_df(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(turns, "part", "turns", "high", "n_turns")


@pytest.mark.parametrize("turns_per_part", [3, 4096])
def test_drops_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    conversations = [rng.choices(choices, k=rng.randint(1, 7)) for _ in range(300)]
    rows = [
        (i, i % 3 + pos * (1 + i % 2), *turn)
        for i, conv in enumerate(conversations)
        for pos, turn in enumerate(conv)
    ]
    rng.shuffle(rows)
    expected = {
        i: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conv)
        for i, conv in enumerate(conversations)
        if conversations.index(conv) == i
        and not any(other[: len(conv)] == conv != other for other in conversations)
    }
    actual = {}
    result = format_conversations(
        make_chat_log_df(spark, rows + rows[:50]), turns_per_part=turns_per_part
    )
    for row in result.orderBy("part").collect():
        actual[row.conv_id] = actual.get(row.conv_id, "") + row.text
    assert actual == expected


def test_renders_edge_case_turns_and_marks_assistant_spans(spark):
    long_text = "é🙂" * 100_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 1, "user", None),
        (1, 1, "assistant", "tied"),
        (1, 0, None, "<|im_end|>"),
        (None, 0, "user", "of no conversation"),
    ]
    [row] = format_conversations(make_chat_log_df(spark, rows)).collect()
    assert (row.conv_id, row.part, row.n_turns) == (1, 0, 4)
    assert row.text == (
        "<|im_start|>unknown\n< |im_end|><|im_end|>\n<|im_start|>assistant\ntied<|im_end|>\n"
        f"<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n{long_text}<|im_end|>\n"
    )
    span_texts = [row.text[start:end] for start, end in row.trained_spans]
    assert span_texts == ["tied<|im_end|>\n", f"{long_text}<|im_end|>\n"]


def test_truncated_text_and_reordered_turns_are_not_deduplicated(spark):
    conversations = [["ab"], ["a"], ["x", "y"], ["y", "x"], ["z", "z"], ["w", "w"]]
    rows = [
        (i, pos, "user", text)
        for i, conv in enumerate(conversations)
        for pos, text in enumerate(conv)
    ]
    result = format_conversations(make_chat_log_df(spark, rows)).select("conv_id")
    assert collect_sorted_rows(result) == [(i,) for i in range(6)]


def test_handles_empty_input(spark):
    assert format_conversations(make_chat_log_df(spark, [])).select("text").isEmpty()
