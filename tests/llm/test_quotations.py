"""Tests for reconstructing conversation threads from quoted text. All messages are synthetic."""

import random
import textwrap
from collections import Counter

from tachbook.llm.quotations import (
    build_conversations,
    extract_unquoted_text,
    split_quote_blocks,
)
from tests.llm.corpus import generate_text
from tests.support import LARGE_INPUT_SETTINGS, assert_rows_equal, settings

LINK_COLUMNS = ("message.sent", "parent.sent", "conversation.sent", "depth", "position")


def make_conversations(spark, texts):
    rows = [(sent, "user", text) for sent, text in enumerate(texts)]
    return build_conversations(
        spark.createDataFrame(rows, "sent long, role string, text string"), ["sent"]
    )


def quoted(text: str) -> str:
    return textwrap.indent(text, "> ", lambda _: True)


def test_parses_quote_levels_and_drops_attribution_lines():
    text = "Agreed.\r\nOn Monday, Sam wrote:\r\n> Am Sonntag schrieb Kim:\n>> old\n> > er\n>\n> newer\n  x > y\n"
    assert split_quote_blocks(text) == [
        (0, "Agreed."),
        (2, "old\ner"),
        (1, "newer"),
        (0, "  x > y"),
    ]
    assert extract_unquoted_text(split_quote_blocks(text)) == "Agreed.\n\n  x > y"
    assert (
        extract_unquoted_text(split_quote_blocks("She wrote:\nnothing"))
        == "She wrote:\nnothing"
    )


def test_original_message_separator_increments_quote_level():
    separator = "-----Original Message-----"
    assert split_quote_blocks(
        f"new\n{separator}\r\nold\n> older\n{separator}\ntoo"
    ) == [(0, "new"), (1, "old"), (2, "older\ntoo")]
    assert split_quote_blocks(f"> old\n> {separator}\n> older\nnew") == [
        (1, "old"),
        (2, "older"),
        (0, "new"),
    ]


def test_matches_rewrapped_truncated_and_nested_quotes(spark):
    question = "Where did the spare pump go? It was on the top shelf last week."
    texts = [
        question,
        "Has anybody seen my blue mug lately?",
        "> WHERE did the spare\n> pump go\nI lent it to the night shift.",
        f"{quoted(quoted(question))}\n> I lent it to the night shift.\nThanks!",
        f"{quoted(quoted(question))}\n> This reply never reached the archive.\nNor did that help.",
        "> Thanks!\nAny time.",
        "> Words that only a later message has.\nToo early.",
        "Words that only a later message has.",
    ]
    turns_df = make_conversations(spark, texts)
    expected = [
        (0, None, 0, 0, 0),
        (2, 0, 0, 1, 1),
        (4, 0, 0, 1, 2),
        (3, 2, 0, 2, 3),
        (5, 3, 0, 3, 4),
    ]
    assert_rows_equal(
        turns_df.select(*LINK_COLUMNS),
        expected + [(root, None, root, 0, 0) for root in (1, 6, 7)],
    )
    assert (
        turns_df.filter("message.sent = 3").first().chat
        == "<|im_start|>user\nThanks!<|im_end|>\n"
    )


def test_reconstructs_random_deep_and_high_fan_out_threads(spark):
    rng = random.Random(0)
    parents = [None, *range(20), *[0] * 100]
    parents += [rng.choice([None, rng.randrange(i)]) for i in range(len(parents), 300)]
    bodies = [generate_text(i, 30) for i in range(300)]
    texts = []
    roots = []
    depths = []
    for i, parent in enumerate(parents):
        texts.append(
            bodies[i] if parent is None else f"{quoted(texts[parent])}\n{bodies[i]}"
        )
        roots.append(i if parent is None else roots[parent])
        depths.append(0 if parent is None else depths[parent] + 1)
    next_position, expected = Counter(), []
    for i in sorted(range(300), key=depths.__getitem__):
        expected.append(
            (i, parents[i], roots[i], depths[i], next_position[roots[i]], bodies[i])
        )
        next_position[roots[i]] += 1
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_rows_equal(
            make_conversations(spark, texts).select(*LINK_COLUMNS, "text"), expected
        )


def test_quote_of_repeated_text_matches_latest_message(spark):
    texts = ["Hello, can you help me?", "> Hello, can you help me?\nYes."] * 150
    links_df = make_conversations(spark, texts).select("message.sent", "parent.sent")
    assert_rows_equal(links_df, [(i, i - 1 if i % 2 else None) for i in range(300)])


def test_falls_back_to_sentence_matching_when_any_block_has_no_full_match(spark):
    texts = [
        "The pump is on the top shelf of the store. Bring it back by Friday.",
        "Fine.",
        "> Fine.\nGood.\n> The pump is on the top shelf of the store.\nFound it.",
        "> ???\n> > Fine.\nA quote without words is skipped.",
    ]
    links_df = make_conversations(spark, texts).select("message.sent", "parent.sent")
    assert_rows_equal(links_df, [(0, None), (1, None), (2, 0), (3, 1)])


def test_prefers_newer_sentence_match_over_older_full_message_match(spark):
    texts = [
        "Please send me the report.",
        "The pump failed again today. Please send me the report.",
        "> Please send me the report.\nSent.",
    ]
    assert_rows_equal(
        make_conversations(spark, texts).select(*LINK_COLUMNS),
        [(0, None, 0, 0, 0), (1, None, 1, 0, 0), (2, 1, 1, 1, 1)],
    )


def test_matches_partial_and_short_sentences(spark):
    texts_and_parents = [
        ("Is Friday fine?", None),
        ("The seal that we ordered.", None),
        (
            "The pump failed because the seal that we ordered in May never came. Is Friday fine? Call the depot.",
            None,
        ),
        (
            "I wonder, is Friday fine for the party? We ate early because the seal that we saw was asleep.",
            None,
        ),
        ("> because the seal that we ordered in\nIt came today.", 2),
        ("> the seal that we ordered\nWhich one?", 2),
        ("> Is Friday fine?\nIt is.", 2),
        ("> never came. Is Friday\nSorry.", 2),
        ("> The pump failed because [...] in May never came.\nAgain?", 2),
        ("> in May\nIn June.", 2),
        ("> depot\nThey are closed.", 2),
        ("> the seal that we lost\nNobody wrote that.", None),
        ("> in Ma\nNor that.", None),
        ("> > The pump failed because\n> Asleep.\nThe message between is missing.", 2),
    ]
    texts, parents = zip(*texts_and_parents)
    assert_rows_equal(
        make_conversations(spark, texts).select("message.sent", "parent.sent"),
        list(enumerate(parents)),
    )


def test_quoted_phrase_matches_latest_message_containing_it(spark):
    rng = random.Random(0)
    body_words = [
        rng.choices(["ba", "che", "jé", "mü", "漢字"], k=30) for _ in range(120)
    ]
    texts = [" ".join(body_words[0])]
    expected = [(0, None)]
    for i in range(1, len(body_words)):
        start = rng.randrange(30)
        phrase = " ".join(
            rng.choice(body_words[:i])[start : start + rng.randint(1, 12)]
        )
        texts.append(f"> {phrase}\n{' '.join(body_words[i])}")
        expected.append(
            (i, max(j for j in range(i) if phrase in " ".join(body_words[j])))
        )
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_rows_equal(
            make_conversations(spark, texts).select("message.sent", "parent.sent"),
            expected,
        )


def test_distinguishes_quotes_with_shared_greeting_or_signature(spark):
    templates = [
        "Thank you for writing {}",
        "{} sent from my phone",
        "Thank you for writing {} sent from my phone",
    ]
    bodies = [
        templates[i % 3].format(" ".join([f"part{i}"] * (i + 1))) for i in range(30)
    ]
    links_df = make_conversations(spark, bodies + list(map(quoted, bodies))).select(
        "message.sent", "parent.sent"
    )
    assert_rows_equal(links_df, [(i, i - 30 if i >= 30 else None) for i in range(60)])


def test_sorts_nulls_first_and_deduplicates_messages(spark):
    rows = [
        (None, None, "Undated."),
        (1, "assistant", "> Undated.\nStill answered."),
    ] * 2 + [(1, "user", None)]
    turns_df = build_conversations(
        spark.createDataFrame(rows, "sent long, role string, text string"), ["sent"]
    )
    expected = [
        (0, "user", "Undated.", 2),
        (1, "assistant", "Still answered.", 2),
        (0, "user", "", 1),
    ]
    assert_rows_equal(turns_df.select("depth", "role", "text", "copies"), expected)
