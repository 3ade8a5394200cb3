"""Tests for reply linking and conversation formatting. All chat turns are synthetic."""

from __future__ import annotations

from random import Random

from loadwright.llm.quotations import format_conversations, link_replies
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import multiset, make_df, collect_rows

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def test_links_replies_to_quoted_messages_and_strips_quotes(spark):
    texts = [
        "Where is the spring? I lost the map.",
        "On Monday, Kim wrote:\n> WHERE is\n> the spring?\n\nBehind the mill.",
        "> I lost the map.\nTake mine.",
        "> > Where is the spring? I lost the map.\n> Behind the mill.\nThanks!",
        "No quote here, a > b.",
        ">> Take mine.\n> Words that nobody said.\nIt is torn.",
        "> Said only later.\n> Elsewhere.",
        "Said only later.",
    ]
    rows = [(1, 10 * n, "user", text) for n, text in enumerate(texts)]
    linked_df = link_replies(
        make_df(spark, MESSAGE_SCHEMA, *rows, (0, 0, "user", "Elsewhere."))
    )
    thread_df = linked_df.filter("conv_id = 1")
    assert collect_rows(
        thread_df, "position number parent quote_level content"
    ) == multiset(
        (0, 0, None, None, texts[0]),
        (1, 1, 0, 1, "Behind the mill."),
        (2, 3, 1, 1, "Thanks!"),
        (3, 4, 3, None, texts[4]),
        (4, 2, 0, 1, "Take mine."),
        (5, 5, 2, 2, "It is torn."),
        (6, 6, 5, None, ""),
        (7, 7, 6, None, "Said only later."),
    )


def test_quote_matching_ignores_case_punctuation_and_line_breaks(spark):
    quotes = {
        "Η οδος μας κλείνει. Ναι.": "> Η ΟΔΟΣ\r\n> ΜΑΣ ΚΛΕΊΝΕΙ!\r\nreply",
        "Take version 3.5 now! It works.": "Kim said: \r\n> take version\n> 3.5 now\nreply",
        "A heading\n---\nand two\nlines": "> and two lines\nreply",
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, (original, quote) in enumerate(quotes.items())
        for turn, text in enumerate((original, "Something else.", quote))
    ]
    replies_df = link_replies(make_df(spark, MESSAGE_SCHEMA, *rows)).filter("turn = 2")
    assert collect_rows(replies_df, "parent quote_level content") == multiset(
        *[(0, 1, "reply")] * 3
    )


def test_large_trees_are_ordered_depth_first_and_split_at_max_messages(
    spark, as_if_large
):
    rng, rows, expected = Random(0), [], []
    for conv_id, size in enumerate((1, 2, 4, 9, 130)):
        parents = [
            None,
            *(rng.choice((0, n, rng.randint(0, n))) for n in range(size - 1)),
        ]
        rows += [
            (conv_id, n, "user", f"> says {p}\nsays {n}") for n, p in enumerate(parents)
        ]
        paths = [(0,)]
        for turn in range(1, size):
            paths.append((*paths[parents[turn]], turn))
        expected += [(conv_id, path[-1], len(path) - 1) for path in sorted(paths)]
    chats = format_conversations(
        link_replies(make_df(spark, MESSAGE_SCHEMA, *rows)), max_messages=50
    )
    chats = chats.orderBy("conv_id", "part").collect()
    assert [len(chat.messages) for chat in chats] == [1, 2, 4, 9, 50, 50, 30]
    assert [
        (chat.conv_id, m.number, m.depth) for chat in chats for m in chat.messages
    ] == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(Random(0), 20_000)
    rows = [
        (None, None, None, "last"),
        (None, 1, "user", None),
        (None, 0, "user", long_text),
    ]
    rows += [(1, 0, "user", "twice")] * 2 + [
        (2, 0, "user", "tie"),
        (2, 0, "user", "tie too"),
    ]
    linked_df = link_replies(
        with_conflicting_columns(make_df(spark, MESSAGE_SCHEMA, *rows))
    )
    chats = {chat.conv_id: chat for chat in format_conversations(linked_df).collect()}
    assert [message.content for message in chats[None].messages] == [
        long_text,
        "",
        "last",
    ]
    assert chats[None].text.endswith(
        ".<|im_end|>\n<|im_start|>unknown\nlast<|im_end|>\n"
    )
    assert chats[1].text == "<|im_start|>user\ntwice<|im_end|>\n"
    assert [message.parent for message in chats[2].messages] == [None, 0]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(link_replies(make_df(spark, MESSAGE_SCHEMA))).count() == 0
    )
