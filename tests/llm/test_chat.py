"""Tests for prefix-target training examples. All conversation turns are synthetic."""

from hashlib import sha256
from itertools import product

from pyspark.sql.functions import col

from sparkmart.llm.chat import (
    conversation_digests,
    build_prefix_examples,
    parse_turns,
    extract_target_text,
)
from tests.llm.samples import runs_python, with_clashing_columns
from tests.support import assert_rows

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"


def test_each_reply_is_the_only_target_of_its_example(frame):
    messages = [
        ("user", "Hi 𝒳"),
        ("assistant", "Hello"),
        ("user", "More?"),
        ("assistant", "No"),
    ]
    rows = [
        (1, turn, *message) for turn, message in enumerate([*messages, ("user", "Bye")])
    ]
    first_prefix = "<|im_start|>user\nHi 𝒳<|im_end|>\n<|im_start|>assistant\n"
    second_prefix = f"{first_prefix}Hello<|im_end|>\n<|im_start|>user\nMore?<|im_end|>\n<|im_start|>assistant\n"
    expected = [
        (1, 0, 2, f"{first_prefix}Hello<|im_end|>\n", len(first_prefix), 5, False),
        (1, 1, 4, f"{second_prefix}No<|im_end|>\n", len(second_prefix), 2, False),
    ]
    examples_df = build_prefix_examples(
        frame(TURNS_SCHEMA, *rows[::-1], (2, 0, "user", "Anyone?"))
    )
    assert_rows(examples_df, expected)
    assert not runs_python(examples_df)


def test_special_tokens_in_text_or_role_cannot_inject_turns(frame):
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|newline|>",
    ]
    texts = list(enumerate(map("".join, product(fragments, repeat=3))))
    rows = [
        row
        for i, text in texts
        for row in [(i, 0, text, text), (i, 1, "assistant", text)]
    ]
    examples_df = build_prefix_examples(frame(TURNS_SCHEMA, *rows))
    parsed_df = examples_df.select(parse_turns(col("text")), extract_target_text())
    assert_rows(
        parsed_df, [([(text, text), ("assistant", text)], text) for _, text in texts]
    )


def test_edge_case_conversations_round_trip(frame):
    conversations = {
        None: [(0, "user", None), (1, "assistant", None), (None, None, "last")],
        1: [(0, "assistant", "b"), (0, "assistant", "b"), (0, "user", "a")],
        2: [(5, "user", "é" * 200_000)],
        3: [(i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(150)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = with_clashing_columns(
        frame(TURNS_SCHEMA, *rows[::-1]), "turns", "written"
    )
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        target_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, target_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(target_text), digests[1]))
    digests_df = conversation_digests(
        build_prefix_examples(turns_df, keep_unanswered=True)
    )
    assert_rows(digests_df.drop("formatted_chars", "n_examples"), expected)


def test_empty_input(frame):
    assert_rows(conversation_digests(build_prefix_examples(frame(TURNS_SCHEMA))), [])
