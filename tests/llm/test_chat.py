"""Tests for quote-based reply linking. All messages are synthetic."""

import random
import textwrap

import pytest

from starload.llm.chat import build_conversations
from starload.llm.quotes import own_words, passages
from tests.helpers import create_df
from tests.llm.helpers import generate_text, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_conversations(spark, rows, **options):
    conversations_df = build_conversations(
        with_conflicting_columns(create_df(spark, rows, MESSAGES_SCHEMA)),
        "%s: %s",
        **options,
    )
    return conversations_df.orderBy("conv_id", "branch", "part").collect()


@pytest.mark.parametrize(
    ("text", "own"),
    [
        ("On Monday, Kim wrote:\r\n\r\n> Sam wrote:\r\n>> a\r\n> b\r\n\r\nc", "c"),
        ("> a\nb\n > > c\nd > e", "b\nd > e"),
        ("Run:\n```\n>>> 1 + 1\n```\n> a", "Run:\n```\n>>> 1 + 1\n```"),
        ("This is what I wrote:\nnothing", "This is what I wrote:\nnothing"),
    ],
)
def test_removes_quotes_and_attribution_lines(text, own):
    assert own_words(text) == (own,)


def test_passage_matching_ignores_wrapping_case_and_whitespace():
    (original,) = passages("Hi. The ﬁrst  train leaves at six. Bye")
    (quoted,) = passages("> > the first TRAIN\n>> leaves at six!")
    assert {
        (2, passage_hash, num_chars) for _, passage_hash, num_chars in original
    } & set(quoted)


def test_links_replies_to_quoted_messages(spark):
    rows = [
        (1, 0, "a", "Which train?\nAnd which seat?"),
        (1, 1, "b", "> Which train?\nThe early one."),
        (1, 2, "c", "a wrote:\n> and which seat\nBy the window."),
        (1, 3, "d", "Too early for me."),
        (1, 4, "a", "> > The early one.\n> Too early for me.\nThen the late one."),
        (1, 5, "b", "> From a timetable\n> Not said yet.\nNoted."),
        (1, 6, "c", "Not said yet."),
        (2, 0, "a", "> Which train?\nWrong thread."),
    ]
    main_branch, side_branch, other_thread = collect_conversations(spark, rows)
    assert (main_branch.turns, main_branch.n_quote_links) == ([0, 1, 3, 4, 5, 6], 3)
    assert (side_branch.turns, side_branch.text) == (
        [0, 2],
        "a: Which train?\nAnd which seat?\nc: By the window.",
    )
    assert (other_thread.text, other_thread.n_quote_links) == ("a: Wrong thread.", 0)


@pytest.mark.usefixtures("without_broadcasts")
def test_reconstructs_large_reply_tree_across_blocks(spark):
    rng = random.Random(9)
    bodies = [
        " ".join(
            f"message {index} says {generate_text(index, 4)}".replace(".", "").split()
        )
        for index in range(400)
    ]
    rows = [(1, 0, "u", bodies[0])]
    expected = {0: [0]}
    branch_by_tail = {0: 0}
    for index in range(1, 400):
        parent = rng.choices([index - 1, max(0, index - 12), 0], [16, 3, 1])[0]
        quote = textwrap.indent(
            textwrap.fill(bodies[parent], 20, break_long_words=False), "> "
        )
        rows.append((1, index, "u", f"{quote}\n{bodies[index]}"))
        branch_by_tail[index] = branch_by_tail.pop(parent, index)
        expected.setdefault(branch_by_tail[index], [parent]).append(index)
    actual = {}
    for part in collect_conversations(spark, rng.sample(rows, len(rows)), part_size=8):
        assert part.n_messages <= 9 and part.text == "\n".join(
            f"u: {bodies[turn]}" for turn in part.turns
        )
        actual.setdefault(part.branch, []).extend(part.turns)
    assert actual == expected


def test_repeated_passage_matches_every_message_containing_it(spark):
    signature = "Sent from the desk of the society of early train travellers"
    signed_texts = [
        f"Which train?\n{signature}",
        "The early one.",
        f"Fine.\n{signature}",
        f"> Fine.\n> {signature}\nGood.",
    ]
    # The message with both lines is neither the first nor the latest to contain either line.
    overlapping_texts = [
        "Tea",
        "Cake",
        "Tea\nCake",
        "Tea",
        "Cake",
        "> Tea\n> Cake\nBoth.",
    ]
    rows = [
        (conv_id, turn, "u", text)
        for conv_id, texts in enumerate([signed_texts, overlapping_texts])
        for turn, text in enumerate(texts)
    ]
    assert [chat.turns for chat in collect_conversations(spark, rows)] == [
        [0, 1, 2, 3],
        [0, 1, 2, 3, 4],
        [2, 5],
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_boilerplate_quote_links_match_brute_force(spark):
    rng = random.Random(4)
    boilerplate = [f"stock {'x' * (index % 3)}{index}" for index in range(10)]
    bodies = [rng.sample(boilerplate, rng.randint(1, 4)) for _ in range(200)]
    rows = [(1, 0, "u", "\n".join(bodies[0]))]
    expected = {0: [0]}
    branch_by_tail = {0: 0}
    for index in range(1, 200):
        quoted_lines = rng.sample(boilerplate, rng.randint(1, 5))
        matched_chars = [
            sum(len(line) for line in quoted_lines if line in body)
            for body in bodies[:index]
        ]
        _, parent = max(zip(matched_chars, range(index), strict=True))
        rows.append(
            (
                1,
                index,
                "u",
                "\n".join(
                    [
                        "> unheard",
                        *(f"> {line}" for line in quoted_lines),
                        *bodies[index],
                    ]
                ),
            )
        )
        branch_by_tail[index] = branch_by_tail.pop(parent, index)
        expected.setdefault(branch_by_tail[index], [parent]).append(index)
    assert {
        chat.branch: chat.turns for chat in collect_conversations(spark, rows)
    } == expected


def test_shared_parent_message_starts_every_branch(spark):
    replies = [
        (1, turn, "b", f"> Who is coming?\nGuest {turn}") for turn in range(1, 100)
    ]
    conversations = collect_conversations(
        spark, [(1, 0, "a", "Who is coming?"), *replies], part_size=16
    )
    expected = [
        (turn // 16, f"a: Who is coming?\nb: Guest {turn}", 1) for turn in range(1, 100)
    ]
    assert [
        (chat.part, chat.text, chat.n_quote_links) for chat in conversations
    ] == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (None, None, None, None),
        (None, 3, "a", ""),
        *[(1, 0, "a", long_text)] * 3,
        (1, None, "b", "> only a quote"),
    ]
    null_id_chat, deduplicated_chat, tied_turn_chat = collect_conversations(
        spark, [*rows, (2, 0, "a", "x"), (2, 0, "a", "y")]
    )
    assert (null_id_chat.conv_id, null_id_chat.turns, null_id_chat.text) == (
        None,
        [3, None],
        "a: \nunknown: ",
    )
    assert deduplicated_chat.text == f"a: {long_text}\nb: " and sorted(
        tied_turn_chat.text.split("\n")
    ) == ["a: x", "a: y"]
    assert collect_conversations(spark, []) == []
