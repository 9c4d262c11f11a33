from __future__ import annotations

import random
import textwrap
from functools import reduce

import pytest

from starloom.llm.quotes import chat_records, thread_messages
from starloom.session import settings
from tests.llm.support import LARGE_DATA_CONF, create_df, prose, add_conflicting_columns
from tests.support import to_multiset

# All chat messages in this module are synthetic.
MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
QUESTION = "Which ferry leaves first on Sundays? I must be across by noon.\nThanks to all of you."
ANSWER = "The red one leaves at seven.\nThanks to all of you."


def quote_text(text: str) -> str:
    return textwrap.indent(text, "> ", lambda line: True)


def test_threading_handles_nested_partial_and_rewrapped_quotes_and_edge_cases(spark):
    rewrapped = textwrap.fill(QUESTION.split("?")[0].upper() + "?", 12)
    nested = quote_text(quote_text(QUESTION) + "\n" + ANSWER)
    long_text = prose(1, 50_000)
    short_reply = "Sam wrote:\n\n> Coming?\nYes."
    messages = [
        (1, 0, "user", QUESTION),
        (
            1,
            1,
            "assistant",
            f"On Monday, Sam wrote:\n{quote_text(QUESTION)}\n\n{ANSWER}",
        ),
        (1, 2, "user", "Another matter: 3 > 2."),
        (
            1,
            3,
            "user",
            f"Top posting.\r\n\r\n{quote_text(rewrapped)}".replace("\n>", "\r\n>"),
        ),
        (1, 4, "user", f"{nested}\nGood."),
        (
            1,
            5,
            "user",
            "> A line from some book.\n>> The red one leaves at seven.\nIndeed.",
        ),
        (2, 0, "user", f"{quote_text(ANSWER)}\nQuoted from elsewhere, and from later."),
        *[(2, 1, None, ANSWER)] * 2,
        (None, None, None, None),
        (None, 7, "user", long_text),
        (None, 8, "user", quote_text(long_text)),
        (3, 0, "user", "Tied."),
        (3, 0, "system", "Tied."),
        (4, 0, "user", "Coming?"),
        (4, 1, "assistant", short_reply),
        (4, 2, "user", f"Kim wrote:\n{quote_text(short_reply)}\nFine."),
        (4, 3, "user", ">" * 20_000),
    ]
    threaded_df = thread_messages(
        add_conflicting_columns(
            create_df(spark, messages, MESSAGES_SCHEMA), "id", "position"
        )
    )
    # conv_id, turn, text, parent_turn, quote_level, thread, depth, position
    assert to_multiset(threaded_df.drop("role")) == to_multiset(
        [
            (1, 0, QUESTION, None, None, 0, 0, 0),
            (1, 1, ANSWER, 0, 1, 0, 1, 1),
            (1, 4, "Good.", 1, 1, 0, 2, 2),
            (1, 5, "Indeed.", 1, 2, 0, 2, 3),
            (1, 3, "Top posting.", 0, 1, 0, 1, 4),
            (1, 2, "Another matter: 3 > 2.", None, None, 1, 0, 5),
            (2, 0, "Quoted from elsewhere, and from later.", None, None, 0, 0, 0),
            (2, 1, ANSWER, None, None, 1, 0, 1),
            (None, 7, long_text, None, None, 0, 0, 0),
            (None, 8, "", 7, 1, 0, 1, 1),
            (None, None, "", None, None, 1, 0, 2),
            (3, 0, "Tied.", None, None, 0, 0, 0),
            (3, 0, "Tied.", None, None, 1, 0, 1),
            (4, 0, "Coming?", None, None, 0, 0, 0),
            (4, 1, "Yes.", 0, 1, 0, 1, 1),
            (4, 2, "Fine.", 1, 1, 0, 2, 2),
            (4, 3, "", None, None, 1, 0, 3),
        ]
    )


def test_nested_quotes_disambiguate_messages_with_identical_text(spark):
    def nest_replies(*texts: str) -> str:
        return reduce(lambda acc, text: f"{quote_text(acc)}\n{text}", texts)

    # Synthetic chats, each a list of (text, expected parent turn) pairs.
    shared_prefix = "Of course, count me in."
    chats = [
        [
            ("Coming?", None),
            ("> Coming?\nYes.", 0),
            ("Bringing food?", None),
            ("> Bringing food?\nYes.", 2),
            (">> Bringing food?\n> Yes.\nGreat", 3),
            (nest_replies("Coming?", "Yes.", "Great"), 1),
            (
                nest_replies(
                    "Coming?", "Yes.", "Great", "Only the third level differs."
                ),
                5,
            ),
            (nest_replies("Yes.", "Nothing is nested."), 1),
            (
                nest_replies(
                    "Nobody asked this?", "Yes.", "The nested quote is unknown."
                ),
                1,
            ),
            (nest_replies("Staying?", "Yes.", "The better match comes later."), 1),
            (nest_replies("Staying?", "Yes."), None),
        ],
        [
            ("Coming?", None),
            (nest_replies("Coming?", f"{shared_prefix} By bus."), 0),
            ("Bringing food?", None),
            (nest_replies("Bringing food?", f"{shared_prefix} Soup."), 2),
            (nest_replies("Bringing food?", shared_prefix, "Quoted in part."), 3),
        ],
    ]
    turns = [
        (n, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    messages_df = create_df(
        spark, [(n, turn, "user", text) for n, turn, text, _ in turns], MESSAGES_SCHEMA
    )
    links_df = thread_messages(messages_df).select("conv_id", "turn", "parent_turn")
    assert to_multiset(links_df) == to_multiset(
        (n, turn, parent) for n, turn, _, parent in turns
    )


@pytest.mark.parametrize("gather_limit", [199, 200])
def test_large_random_conversation_is_threaded_depth_first_and_chunked(
    spark, gather_limit
):
    rng = random.Random(0)
    replies = {None: []}
    messages = []
    for turn in range(200):
        parent = (
            rng.choice([None, 0, 0, turn - 1, rng.randrange(turn)]) if turn else None
        )
        replies[parent].append(turn)
        replies[turn] = []
        quote = "" if parent is None else quote_text(messages[parent][3]) + "\n"
        messages.append((1, turn, "user", quote + prose(turn, 6)))

    def walk_depth_first(parent, depth):
        for turn in replies[parent]:
            yield turn, parent, depth, prose(turn, 6)
            yield from walk_depth_first(turn, depth + 1)

    # Add a short conversation with an unquoted repeat, a full quote and a partial quote.
    repeated_question = f"{QUESTION}\nAnyone?"
    texts = [
        QUESTION,
        repeated_question,
        quote_text(repeated_question),
        quote_text(QUESTION.splitlines()[0]),
    ]
    messages += [(2, turn, "user", text) for turn, text in enumerate(texts)]

    with settings(spark, LARGE_DATA_CONF):
        threaded_df = thread_messages(
            create_df(spark, messages, MESSAGES_SCHEMA), gather_limit=gather_limit
        )
        *parts, short_chat = sorted(
            chat_records(threaded_df, messages_per_row=64).collect()
        )
    links = [(m.turn, m.parent_turn) for m in short_chat.messages]
    assert links == [(0, None), (3, 0), (1, None), (2, 1)]
    assert [len(part.messages) for part in parts] == [64, 64, 64, 8]
    actual = [
        (m.turn, m.parent_turn, m.depth, m.content)
        for part in parts
        for m in part.messages
    ]
    assert actual == list(walk_depth_first(None, 0))


def test_empty_input_returns_no_chats(spark):
    assert (
        chat_records(thread_messages(create_df(spark, [], MESSAGES_SCHEMA))).collect()
        == []
    )
