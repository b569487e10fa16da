"""Reconstruct chat conversations from email and forum messages by matching quoted text.

Each message is split by quote level. Quoted blocks and their sentences are normalised and hashed,
then matched to the latest earlier message whose unquoted text contains the same word sequence at any
position. A message's parent is the one it quotes most at its shallowest quote level. These parent links
form the conversations.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    first,
    format_string,
    get,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    sequence,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from tachbook.llm.batches import apply_in_chunks
from tachbook.llm.columns import (
    bind_once,
    range_bucket,
    unused_column_name,
    sanitize_text,
    expand_struct,
)
from tachbook.scaling.running import with_preceding_aggregate
from tachbook.scaling.skew import skew_join
from tachbook.workspace import materialize

CHAT_TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
# Shorter sentences are too common to identify their source, so they only count as a whole quoted block.
MIN_SENTENCE_WORDS = 4

# Enough range buckets to spread a frequently quoted passage over all tasks. One task reads a row per bucket.
_BLOCKS_PER_PARTITION = 1
_QUOTE_PREFIX_PATTERN = re.compile(r"(?:(?:[ \t]*+>)++ ?)?")
# The attribution line that email clients put above a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b.{0,80}:\Z"
)
# The separator below which some email clients append the whole original message, without quote markers.
_ORIGINAL_MESSAGE_PATTERN = re.compile(
    r"-+ ?(?:Original Message|Ursprüngliche Nachricht|Message d'origine|Mensaje original) ?-+\s*"
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s|\.\.\.|\n[ \t\r]*+\n")
_WORD_PATTERN = re.compile(r"\w+")
# Matches the seed of Spark's xxhash64, so a word sequence has the same hash in Python and in Spark.
_HASH_SEED = 42
_PASSAGE_TYPE = pa.struct(
    {
        "level": pa.int32(),
        "passage": pa.int64(),
        "words": pa.int32(),
        "opening": pa.int64(),
        "closing": pa.int64(),
    }
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {"text": pa.string(), "wording": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)}
)


def build_conversations(
    messages: DataFrame,
    order_cols: Sequence[str],
    *,
    role: str = "role",
    text: str = "text",
    template: str = CHAT_TURN_TEMPLATE,
    default_role: str = "user",
) -> DataFrame:
    """Link messages by their quotes and return one row per conversation turn.

    ``order_cols`` define the send order; nulls sort first, and a hash of role and text breaks ties.
    A struct of these values is the message ID. Each row has:

    - ``message``, the ``parent`` it replies to, and the root message of its ``conversation``;
    - ``depth``, its distance from the root, and a zero-based ``position``, by depth and then ``order_cols``;
    - ``role``, ``text`` without quotes or attribution lines, and ``chat``, both formatted with ``template``;
    - ``copies``, the number of rows with the same order values, role and text, deduplicated into one message.

    A conversation is never collected into a single row. A message with no matched quote starts a new one.
    Quotes may be rewrapped, truncated or in a different case; if a quoted message is missing, its nested
    quotes link to an earlier ancestor. Null text is treated as empty, a null role as ``default_role``, and
    long texts are not truncated. Other columns are ignored, and empty input returns no rows.

    A quote may start and end at any word, and omit whole sentences or words marked by ``...``. A quote of
    under four words can match by chance, so it is matched against whole sentences or blocks. It is only
    matched within a sentence if no other quote in the reply has a match.
    """
    role_col = coalesce(col(role).cast("string"), lit(default_role))
    cleaned = messages.select(
        struct(*order_cols).alias("sent"),
        role_col.alias("role"),
        sanitize_text(text).alias("text"),
    )
    message_id = col("sent").withField(
        unused_column_name(messages.select(*order_cols), "digest"),
        xxhash64("role", "text"),
    )
    block = range_bucket(cleaned, "sent", _BLOCKS_PER_PARTITION)
    keyed = cleaned.select(
        message_id.alias("message"), block.alias("block"), "role", "text"
    )

    parsed_col = apply_in_chunks(
        lambda texts: pa.array(
            map(_parse_message, texts.to_pylist()), _PARSED_MESSAGE_TYPE
        ),
        col("text"),
        _PARSED_MESSAGE_TYPE,
    )
    parsed = materialize(expand_struct(keyed, parsed_col), "messages")
    # Linking uses IDs and hashes, so the texts are shuffled only once, with their quotes removed.
    turns = parsed.groupBy("message").agg(
        first("role").alias("role"),
        first("text").alias("text"),
        count("*").alias("copies"),
    )
    return turns.join(_build_threads(parsed), "message").select(
        "message",
        "parent",
        "conversation",
        "depth",
        "position",
        "role",
        "text",
        format_string(template, "role", "text").alias("chat"),
        "copies",
    )


def split_quote_blocks(text: str) -> list[tuple[int, str]]:
    """Group consecutive lines by quote level (0 is unquoted), removing quote markers and attributions."""
    blocks: list[tuple[int, str]] = []
    for level, lines in groupby(
        _iter_lines_with_quote_level(text), lambda pair: pair[0]
    ):
        if blocks and blocks[-1][0] < level:
            preceding_text, _, last_line = blocks[-1][1].rpartition("\n")
            if _ATTRIBUTION_PATTERN.search(last_line):
                blocks[-1] = (blocks[-1][0], preceding_text.rstrip())
        blocks.append(
            (level, "\n".join(line for _, line in lines).rstrip().lstrip("\r\n"))
        )
    return [block for block in blocks if block[1]]


def extract_unquoted_text(blocks: list[tuple[int, str]]) -> str:
    return "\n\n".join(body for level, body in blocks if level == 0)


def _parse_message(text: str) -> tuple[str, str, list[tuple]]:
    """Return a message's unquoted text, the normalised words of that text, and its passages.

    Passages are the quoted blocks and their longer sentences, plus short unquoted blocks and sentences.
    Other unquoted text is matched by searching the normalised words.
    """
    blocks = split_quote_blocks(text)
    unquoted_words = []
    passages = set()
    for level, body in blocks:
        normalised = unicodedata.normalize("NFKC", body).casefold()
        sentences = list(
            map(_WORD_PATTERN.findall, _SENTENCE_END_PATTERN.split(normalised))
        )
        block_words = list(chain.from_iterable(sentences))
        if level:
            sequences = [
                block_words,
                *(words for words in sentences if len(words) >= MIN_SENTENCE_WORDS),
            ]
        else:
            sequences = [
                words
                for words in (block_words, *sentences)
                if len(words) < MIN_SENTENCE_WORDS
            ]
            unquoted_words += block_words
        passages.update(_build_passage(level, words) for words in sequences if words)
    return extract_unquoted_text(blocks), " ".join(unquoted_words), sorted(passages)


def _build_passage(level: int, words: list[str]) -> tuple[int, ...]:
    opening = words[:MIN_SENTENCE_WORDS]
    closing = words[-MIN_SENTENCE_WORDS:]
    return (
        level,
        _hash_words(words),
        len(words),
        _hash_words(opening),
        _hash_words(closing),
    )


def _hash_words(words: list[str]) -> int:
    return (xxh64_intdigest(" ".join(words).encode(), _HASH_SEED) ^ 2**63) - 2**63


def _iter_lines_with_quote_level(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line's quote level (``>`` markers plus enclosing appended messages) and its unprefixed text."""
    appended_levels: list[int] = []
    for line in text.split("\n"):
        prefix = _QUOTE_PREFIX_PATTERN.match(line)[0]
        level = prefix.count(">")
        content = line[len(prefix) :]
        while appended_levels and appended_levels[-1] > level:
            appended_levels.pop()
        if _ORIGINAL_MESSAGE_PATTERN.fullmatch(content):
            appended_levels.append(level)
        else:
            yield level + len(appended_levels), content


def _build_threads(parsed: DataFrame) -> DataFrame:
    """Compute each message's ``parent``, ``conversation``, ``depth`` and ``position``."""
    messages = parsed.groupBy("message").agg(F.max("block").alias("block"))
    root_defaults = {
        "conversation": coalesce("conversation", "message"),
        "depth": zeroifnull("depth"),
    }
    linked = materialize(
        messages.join(
            _resolve_thread_roots(_find_parents(parsed)), "message", "left"
        ).withColumns(root_defaults),
        "links",
    )
    ranked = with_preceding_aggregate(
        linked, ["conversation"], struct("depth", "block"), ["message"], lit(1), F.sum
    )
    return ranked.withColumn("position", zeroifnull("best_before"))


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Find each reply's parent. Short matches within a sentence are the weakest signal and only a fallback."""
    passages = parsed.select("message", "block", inline("passages"))
    is_short = col("words") < MIN_SENTENCE_WORDS
    sources = _find_source_passages(
        parsed, passages.filter(~is_short), [MIN_SENTENCE_WORDS]
    )
    parents = materialize(_resolve_quoted_parents(passages, sources), "parents")

    short_quotes = passages.filter(is_short & (col("level") > 0)).distinct()
    unmatched_quotes = materialize(
        short_quotes.join(parents, "message", "left_anti"), "scraps"
    )
    if ngram_sizes := [
        row.words for row in unmatched_quotes.select("words").distinct().collect()
    ]:
        return parents.unionByName(
            _resolve_quoted_parents(
                unmatched_quotes,
                _find_source_passages(parsed, unmatched_quotes, ngram_sizes),
            )
        )
    return parents


def _find_source_passages(
    parsed: DataFrame, quotes: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return all unquoted word sequences that match a quote's anchor and length, as level 0 passages.

    ``ngram_sizes`` are the word counts of the quotes' anchors. A window of each size slides over every message.
    """

    def hash_ngrams(words: Column) -> Column:
        def hash_ngrams_at(_: Column, start: Column) -> Column:
            ngrams = (
                concat_ws(" ", *(get(words, start + offset) for offset in range(size)))
                for size in ngram_sizes
            )
            return array(*map(xxhash64, ngrams))

        return transform(words, hash_ngrams_at)

    def hash_spans(words: Column) -> Column:
        def hash_span(span: Column) -> Column:
            span_words = transform(
                sequence(span.start, span.start + span.words - 1),
                lambda index: get(words, index),
            )
            return xxhash64(concat_ws(" ", span_words))

        valid_spans = F.filter(
            "spans", lambda span: span.start + span.words <= F.size(words)
        )
        return array_distinct(transform(valid_spans, hash_span))

    unquoted_words = split("wording", " ")
    spans = (
        parsed.select(
            "message",
            posexplode(bind_once(unquoted_words, hash_ngrams)).alias("at", "windows"),
        )
        .select("message", "at", explode("windows").alias("anchor"))
        .join(_select_anchors(quotes), "anchor")
        .withColumn("start", col("at") - col("offset"))
        .filter(col("start") >= 0)
        .groupBy("message")
        .agg(collect_set(struct("start", "words")).alias("spans"))
    )
    messages = parsed.groupBy("message").agg(
        F.max("block").alias("block"), first("wording").alias("wording")
    )
    passage_hash = explode(bind_once(unquoted_words, hash_spans)).alias("passage")
    sources = messages.join(spans, "message").select(
        "message", "block", lit(0).alias("level"), passage_hash
    )
    return materialize(sources, "originals")


def _select_anchors(quotes: DataFrame) -> DataFrame:
    """Return each quote's join key (``anchor``), its ``offset`` in the quote, and the quote's length (``words``).

    Using the rarer of the opening and closing n-grams avoids testing a common greeting or signature at every length.
    """
    closing_offset = greatest(col("words") - MIN_SENTENCE_WORDS, lit(0))
    stacked_anchors = stack(lit(2), "opening", lit(0), "closing", closing_offset).alias(
        "anchor", "offset"
    )
    distinct_quotes = materialize(
        quotes.select("words", "opening", "closing").distinct(), "quotes"
    )
    candidates = distinct_quotes.select("*", stacked_anchors)
    shared_counts = materialize(
        candidates.groupBy("anchor").count().filter(col("count") > 1), "shared"
    )
    rarest_anchors = (
        candidates.join(shared_counts, "anchor", "left")
        .groupBy(*distinct_quotes.columns)
        .agg(min_by("offset", zeroifnull("count")).alias("offset"))
        .withColumn(
            "anchor", when(col("offset") == 0, col("opening")).otherwise(col("closing"))
        )
    )
    # Spark only splits a skewed anchor across tasks if neither side of the join comes from an aggregation.
    return materialize(
        rarest_anchors.select("anchor", "offset", "words").distinct(), "anchors"
    )


def _resolve_quoted_parents(passages: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``parent`` of each message that has at least one matched quote.

    Quotes are matched to sources with an as-of join, bucketed by send order. A passage that many
    messages contain and quote therefore costs one row per message and is spread over many tasks.
    """
    is_source = col("level") == 0
    source_message = when(is_source, col("message"))
    all_passages = passages.drop("opening", "closing").unionByName(
        sources, allowMissingColumns=True
    )
    return (
        with_preceding_aggregate(
            all_passages,
            ["passage"],
            col("block"),
            ["message", is_source],
            source_message,
        )
        .filter(~is_source & col("best_before").isNotNull())
        .groupBy("message", "level", "best_before")
        .agg(F.sum("words").alias("words"))
        .groupBy("message")
        .agg(
            F.max(struct(-col("level"), "words", "best_before")).best_before.alias(
                "parent"
            )
        )
    )


def _resolve_thread_roots(parents: DataFrame) -> DataFrame:
    """Add each reply's ``conversation`` and ``depth`` by pointer doubling, in about log2(max depth) joins."""
    initial_cols = {
        "conversation": col("parent"),
        "depth": lit(1).cast("long"),
        "climbing": lit(True),
    }
    ancestry = materialize(parents.withColumns(initial_cols), "ancestry")
    while not ancestry.filter("climbing").isEmpty():
        ancestor_lookup = ancestry.select(
            col("message").alias("conversation"), struct(*initial_cols).alias("above")
        )
        updated = skew_join(
            ancestry.filter("climbing"), ancestor_lookup, ["conversation"], "left"
        ).select(
            "message",
            "parent",
            coalesce("above.conversation", "conversation").alias("conversation"),
            (col("depth") + coalesce("above.depth", lit(0))).alias("depth"),
            coalesce("above.climbing", lit(False)).alias("climbing"),
        )
        ancestry = materialize(
            updated.unionByName(ancestry.filter(~col("climbing"))), "ancestry"
        )
    return ancestry.drop("climbing")
