"""Quality rules, applied as a cascade that stops at the first rule that rejects a document.

Each rule's cost and rejections are profiled on a sample. The cascade starts with the rule that rejects
the most documents per second, then repeats that choice on the remaining documents. The sample affects
only the rule order, and therefore the runtime. It never affects whether a document is kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence, Set
from functools import cached_property
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, inline, octet_length

from tachbook.llm.batches import as_bytes, apply_in_chunks
from tachbook.llm.columns import (
    sample_values,
    seeded_hash,
    sanitize_text,
    expand_struct,
)
from tachbook.workspace import materialize, scratch_space

# Default blocklist of English insults.
INSULTS = frozenset(
    b"asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk loser "
    b"losers moron morons pathetic scum scumbag stupid trash worthless".split()
)

# A learned insult must occur in several toxic texts and few clean ones, with a frequency ratio above MIN_LIFT.
MIN_TOXIC_TEXTS = 4
MIN_LIFT = 25
MAX_CLEAN_TEXTS = 2
MAX_INSULT_BYTES = 64

_CAPITALS = ascii_uppercase.encode()
_SMALL_LETTERS = ascii_lowercase.encode()
_DIGITS = digits.encode()
_PUNCTUATION = punctuation.encode()
_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


class TextMetrics:
    """Text metrics for one document, each computed lazily on first access."""

    def __init__(self, utf8: bytes):
        self.utf8 = utf8

    def count(self, characters: bytes) -> int:
        return len(self.utf8) - len(self.utf8.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.utf8.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.utf8.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points in words."""
        return len(self.utf8) - self.count(_SPACES_AND_CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        return 3 + sum(
            min(3, current - previous) for previous, current in pairwise(starts)
        )

    @cached_property
    def bare_words(self) -> list[bytes]:
        """The normalized words, with ASCII punctuation removed and ASCII letters lowercased."""
        return self.utf8.lower().translate(None, _PUNCTUATION).split()


Rules = Mapping[str, Callable[[TextMetrics], bool]]

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def make_abuse_rule(insults: Set[bytes]) -> Callable[[TextMetrics], bool]:
    """Build a rule that rejects a text if at least two of its words, and at least 1%, are in ``insults``."""
    return lambda text: sum(map(insults.__contains__, text.bare_words)) >= max(
        2, text.n_words / 100
    )


# Each rule is a predicate that returns True to reject a text.
RULES: Rules = {
    "too_short": lambda text: text.n_words < MIN_WORDS,
    "repeated_words": lambda text: 100 * text.n_repeat_words
    > MAX_REPEATED_PERCENT * text.n_words,
    "repeated_lines": lambda text: 2 * text.n_dup_lines > len(text.lines),
    "symbols": lambda text: 20 * text.n_symbols > text.word_chars,
    "word_length": lambda text: not 2 * text.n_words
    <= text.word_chars
    <= 20 * text.n_words,
    "capitals": lambda text: text.count(_CAPITALS)
    > max(text.count(_SMALL_LETTERS), text.word_chars / 4),
    "few_letters": lambda text: 2 * text.count(_DIGITS + _PUNCTUATION)
    > text.word_chars,
    "abuse": make_abuse_rule(INSULTS),
}


def apply_rules(
    docs: DataFrame,
    rules: Rules = RULES,
    *,
    text_col: str = "text",
    measures: Sequence[str] = (),
    sample_rows: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and a column for each ``TextMetrics`` attribute listed in ``measures``.

    ``rejected_by`` is the first rule in the cascade that rejects the document. If several rules match, it
    depends on timings from at most ``sample_rows`` texts; ``kept`` does not. Existing columns with the same
    names are replaced. Null text is treated as empty, which the default rules reject. Long texts are not
    truncated, duplicate texts get the same result regardless of their other columns, and empty input
    returns no rows.
    """
    cascade = [
        (name, rules[name])
        for name in order_rules(docs, rules, text_col, sample_rows, seed)
    ]
    result_type = pa.struct(
        {
            **dict.fromkeys(measures, pa.int64()),
            "kept": pa.bool_(),
            "rejected_by": pa.string(),
        }
    )

    def evaluate_document(metrics: TextMetrics) -> tuple:
        rejected_by = next((name for name, rule in cascade if rule(metrics)), None)
        return (
            *(getattr(metrics, measure) for measure in measures),
            rejected_by is None,
            rejected_by,
        )

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_document(TextMetrics(utf8)) for utf8 in as_bytes(texts)],
            result_type,
        )

    return expand_struct(
        docs, apply_in_chunks(evaluate_batch, sanitize_text(text_col), result_type)
    )


def order_rules(
    docs: DataFrame,
    rules: Rules = RULES,
    text_col: str = "text",
    sample_rows: int = 1000,
    seed: int = 0,
) -> list[str]:
    """Profile each rule independently on a sample and return the rule names in cascade order."""
    result_type = pa.list_(
        pa.struct({"rule": pa.string(), "seconds": pa.float64(), "rejects": pa.bool_()})
    )

    def profile_rule(name: str, utf8: bytes) -> tuple[str, float, bool]:
        start_time = time.thread_time()
        is_rejected = bool(rules[name](TextMetrics(utf8)))
        return name, time.thread_time() - start_time, is_rejected

    def profile_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[profile_rule(name, utf8) for name in rules] for utf8 in as_bytes(texts)],
            result_type,
        )

    sample = sample_values(
        docs.select(sanitize_text(text_col).alias("text")), "text", sample_rows, seed
    )
    costs = dict.fromkeys(rules, 1e-9)
    rejected = {name: set() for name in rules}
    for i, (results,) in enumerate(
        sample.select(
            apply_in_chunks(profile_batch, col("text"), result_type)
        ).collect()
    ):
        for name, seconds, is_rejected in results:
            costs[name] += seconds
            if is_rejected:
                rejected[name].add(i)
    return order_by_rejection_per_cost(costs, rejected)


def order_by_rejection_per_cost(
    costs: Mapping[str, float], rejected: Mapping[str, set[int]]
) -> list[str]:
    """Order rules greedily by marginal rejections per unit cost. Ties go to the cheaper rule."""
    remaining, already_rejected, ordered = sorted(costs, key=costs.get), set(), []
    while remaining:
        best = max(
            remaining,
            key=lambda name: len(rejected[name] - already_rejected) / costs[name],
        )
        remaining.remove(best)
        already_rejected |= rejected[best]
        ordered.append(best)
    return ordered


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text_col: str = "text",
    labelled_rows: int = 10_000,
    max_words: int = 50_000,
    seed: int = 0,
) -> frozenset[bytes]:
    """Learn a blocklist for ``make_abuse_rule``, in any language: words in toxic texts that are rare in clean ones.

    ``labels`` has the join key ``key`` and a ``toxic`` column (0 or 1). The list is fitted on a seeded
    sample of at most ``labelled_rows`` keys and keeps the top ``max_words`` words by toxic document
    frequency. Null keys and labels are ignored. Texts are deduplicated and count as toxic only if all
    their labels are toxic. The result is empty unless the input has both toxic and clean texts.
    """
    all_toxic = F.min("toxic").alias("toxic")
    valid_labels = labels.select(
        col(key).alias("key"), col("toxic").cast("boolean")
    ).dropna()
    sample = (
        valid_labels.groupBy("key")
        .agg(all_toxic)
        .orderBy(seeded_hash(seed, "key"))
        .limit(labelled_rows)
    )
    texts = docs.select(
        col(key).alias("key"), sanitize_text(text_col).alias("text")
    ).join(broadcast(sample), "key")
    toxic_freq = col("toxic_uses")
    clean_freq = col("clean_uses")
    with scratch_space(docs.sparkSession):
        counts = _count_words_by_label(texts.groupBy("text").agg(all_toxic))
        counts = materialize(
            counts.filter(col("toxic_texts") >= MIN_TOXIC_TEXTS), "labelled-words"
        )
        toxic_total, clean_total = counts.filter(col("word") == b"").select(
            toxic_freq, clean_freq
        ).first() or (0, 0)
        has_high_lift = (
            toxic_freq * (clean_total + 1) > (clean_freq + 1) * MIN_LIFT * toxic_total
        )
        insults = counts.filter(has_high_lift & (col("clean_texts") <= MAX_CLEAN_TEXTS))
        return frozenset(
            bytes(row.word)
            for row in insults.orderBy(desc("toxic_texts"), "word").take(max_words)
        )


def _count_words_by_label(labelled: DataFrame) -> DataFrame:
    """Compute each normalized word's document and term frequency per label. The empty word holds the totals."""
    result_type = pa.list_(pa.struct({"word": pa.binary(), "uses": pa.int64()}))

    def count(utf8: bytes) -> list[tuple[bytes, int]]:
        words = TextMetrics(utf8).bare_words
        return [*Counter(words).items(), (b"", len(words))]

    freqs = apply_in_chunks(
        lambda arr: pa.array(map(count, as_bytes(arr)), result_type),
        col("text"),
        result_type,
    )
    classes = {"toxic": col("toxic"), "clean": ~col("toxic")}
    return (
        labelled.select("toxic", freqs.alias("tallies"))
        .select("toxic", inline("tallies"))
        .filter(octet_length("word") <= MAX_INSULT_BYTES)
        .groupBy("word")
        .agg(
            *(
                count_if(in_class).alias(f"{name}_texts")
                for name, in_class in classes.items()
            ),
            *(
                F.sum(col("uses") * in_class.cast("int")).alias(f"{name}_uses")
                for name, in_class in classes.items()
            ),
        )
    )
