"""Document scoring with a recurrent language model trained on the corpus itself.

The most frequent words have dedicated network symbols. All other words are hashed by suffix into shared
symbols, whose probability is divided among them according to their exact corpus counts. This keeps the
network at a fixed size, while the vocabulary grows with the corpus and is stored in a table.

Training makes one pass over the training documents, split into a few phases. In each phase, every task
trains a model replica on its partition of that phase's documents, and Spark averages the weights.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring,
    when,
)

from tachbook.llm.batches import (
    apply_in_chunks,
    concat_bytes,
    lengths_to_offsets,
    iter_chunks,
)
from tachbook.llm.columns import seeded_hash, sanitize_text, expand_struct
from tachbook.llm.gru import Network, NetworkShape, Trainer
from tachbook.scaling.skew import skew_join
from tachbook.workspace import materialize

SMOOTHING = 0.1

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""
_CHUNK_BYTES = 8 * 1024**2
_MAX_VOCAB_WORD_BYTES = 64
_WEIGHTS_PER_ROW = 256
_SCORE_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
        "log_context": pa.float64(),
        "unlisted": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``window`` is the number of steps of truncated backpropagation through time."""

    shape: NetworkShape = NetworkShape()
    endings: int = 509
    phases: int = 4
    window: int = 16
    updates_per_lesson: int = 96
    learning_rate: float = 0.02
    seed: int = 0


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    training: TrainingConfig = TrainingConfig(),
    listed_words: int = 2**18,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
    Returns each row's ``keep`` columns plus the following, which replace any columns of the same name:

    - ``held_out``, with null treated as false;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total training tokens);
    - ``base_score``: the log10 probability under a smoothed unigram model;
    - ``score``: the log10 probability under the network, conditioning each token on all earlier ones in its text.

    Counts for up to ``listed_words`` short words are shipped with the tasks to keep frequent words out of
    the shuffle; the remaining counts are joined. Only ``score`` depends, slightly, on the input partitioning.

    A null or empty text is a single end token, and long texts are not truncated. Rows with null or duplicate
    ids are each counted and scored. With no training documents, every token is unknown. An empty input
    returns no rows.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    df = docs.select(
        struct(*keep).alias("kept"),
        is_held_out.alias("held_out"),
        sanitize_text(text).alias("text"),
    )
    train_docs = df.filter(~col("held_out"))
    token_counts = materialize(_count_tokens(train_docs), "token-counts")
    lexicon = _Lexicon.gather(token_counts, training, listed_words)
    network = _train(train_docs, lexicon, training)

    partial_sums = apply_in_chunks(
        lambda texts: lexicon.score(texts, network),
        col("text"),
        _SCORE_TYPE,
        _CHUNK_BYTES,
    )
    indexed = df.select(
        monotonically_increasing_id().alias("row"),
        "kept",
        "held_out",
        partial_sums.alias("part"),
    )
    scored = materialize(indexed.select("row", "kept", "held_out", "part.*"), "scored")
    unlisted_sums = (
        skew_join(
            scored.select("row", explode("unlisted").alias("token")),
            token_counts,
            ["token"],
        )
        .groupBy("row")
        .agg(
            count("*").alias("more_known"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("more_log"),
        )
    )
    log_counts = col("log_counts") + coalesce("more_log", lit(0.0))
    result = struct(
        "held_out",
        "n_tokens",
        (col("n_known") + coalesce("more_known", lit(0))).alias("n_known"),
        lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * math.log10(lexicon.smoothed_total)).alias(
            "base_score"
        ),
        (log_counts + col("log_context")).alias("score"),
    )
    temp_col = "_" * max(map(len, keep), default=0) + "_result"
    joined = scored.join(unlisted_sums, "row", "left").select(
        "kept.*", result.alias(temp_col)
    )
    return expand_struct(joined, col(temp_col)).drop(temp_col)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and each text's token count. An appended space produces the end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return token_lists.flatten(), pc.list_value_length(token_lists).to_numpy()


def _count_tokens(train_docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
                yield pa.record_batch(
                    pc.value_counts(_tokenize(texts)[0]).flatten(), ["token", "count"]
                )

    partial_counts = train_docs.select("text").mapInArrow(
        count_partition, "token string, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class _Lexicon:
    """The vocabulary shipped to tasks: the end token, the most frequent words and each symbol's smoothed count."""

    listed: pa.Array
    listed_counts: np.ndarray
    symbol_counts: np.ndarray
    endings: int
    tokens: int
    smoothed_total: float

    @classmethod
    def gather(
        cls, token_counts: DataFrame, training: TrainingConfig, listed_words: int
    ) -> "_Lexicon":
        is_end = col("token") == _END_TOKEN
        freq_bin = floor(8 * log2("count"))
        last_bytes = conv(
            F.hex(substring(col("token").cast("binary"), -2, 2)), 16, 10
        ).cast("long")
        suffix_bucket = when(~is_end, last_bytes % training.endings)
        # Safe to collect: at most 504 frequency bins per suffix bucket, regardless of corpus size.
        histogram = (
            token_counts.groupBy(freq_bin, suffix_bucket)
            .agg(count("*"), F.sum("count"))
            .collect()
        )
        end_count = sum(total for _, bucket, _, total in histogram if bucket is None)
        bins, buckets, sizes, totals = (
            np.array([r for r in histogram if r[1] is not None], np.int64)
            .reshape(-1, 4)
            .T
        )
        words_at_or_above = np.cumsum(np.bincount(bins, sizes)[::-1])[::-1]
        is_common = freq_bin >= int((words_at_or_above > listed_words).sum())
        top_words = token_counts.filter(
            is_common & octet_length("token").between(1, _MAX_VOCAB_WORD_BYTES)
        ).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("token", "ascending")])
        vocab = pa.concat_arrays(
            [pa.array([_END_TOKEN]), *top_words["token"].cast(pa.string()).chunks]
        )
        vocab_counts = np.append(end_count, top_words["count"].to_numpy())

        n_direct = training.shape.symbols - training.endings
        direct_counts = vocab_counts[:n_direct] + SMOOTHING
        # Each suffix bucket reserves one pseudocount for words not seen in training.
        bucket_counts = SMOOTHING + np.bincount(
            buckets, totals + SMOOTHING * sizes, training.endings
        )
        bucket_counts -= np.bincount(
            _hash_suffixes(vocab[1:n_direct], training.endings),
            direct_counts[1:],
            training.endings,
        )
        padding = np.full(n_direct - len(direct_counts), SMOOTHING * 1e-9)
        symbol_counts = np.concatenate(
            [direct_counts, padding, np.maximum(bucket_counts, SMOOTHING)]
        )
        n_tokens = int(totals.sum()) + end_count
        n_distinct = int(sizes.sum()) + bool(end_count)
        total = n_tokens + SMOOTHING * (n_distinct + 1)
        return cls(
            vocab, vocab_counts, symbol_counts, training.endings, n_tokens, total
        )

    def symbols(self, texts: pa.Array) -> np.ndarray:
        tokens, _ = _tokenize(texts)
        return self._symbols(
            tokens,
            _lookup_token_ranks(
                tokens, self.listed[: len(self.symbol_counts) - self.endings]
            ),
        )

    def score(self, texts: pa.Array, network: Network) -> pa.Array:
        """Compute partial sums per text. Unlisted words count as unknown and are returned for a later join."""
        tokens, lengths = _tokenize(texts)
        ranks = _lookup_token_ranks(tokens, self.listed)
        symbols = self._symbols(tokens, ranks)
        starts = lengths_to_offsets(lengths)[:-1]
        counts = np.append(self.listed_counts, 0)
        log_context = (
            network.log_likelihoods(symbols, lengths)
            - np.log(self.symbol_counts)[symbols]
        )
        is_oov = ranks < 0
        fields = [
            lengths.astype(np.int64),
            np.add.reduceat((counts > 0)[ranks], starts),
            np.add.reduceat(np.log10(counts + SMOOTHING)[ranks], starts),
            np.add.reduceat(log_context, starts) / math.log(10),
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.add.reduceat(is_oov, starts)),
                tokens.filter(is_oov),
            ),
        ]
        return pa.StructArray.from_arrays(fields, type=_SCORE_TYPE)

    def _symbols(self, tokens: pa.Array, ranks: np.ndarray) -> np.ndarray:
        n_direct = len(self.symbol_counts) - self.endings
        return np.where(
            (ranks >= 0) & (ranks < n_direct),
            ranks,
            n_direct + _hash_suffixes(tokens, self.endings),
        )


def _lookup_token_ranks(tokens: pa.Array, vocab: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, vocab).fill_null(-1).to_numpy()


def _hash_suffixes(tokens: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash the last two bytes of each token into one of ``n_buckets`` buckets."""
    data, offsets = concat_bytes(tokens)
    padded, ends = np.pad(data, (2, 0)), offsets[1:]
    return (
        padded[ends].astype(np.int32) * (np.diff(offsets) > 1) * 256 + padded[1:][ends]
    ) % n_buckets


def _train(
    train_docs: DataFrame, lexicon: _Lexicon, training: TrainingConfig
) -> Network:
    network = Network.untrained(training.shape, lexicon.symbol_counts, training.seed)
    doc_phase = seeded_hash(training.seed, "text") % training.phases
    for phase in range(training.phases):
        learning_rate = training.learning_rate * (1 - phase / training.phases)
        replicas = _train_replicas(
            train_docs.filter(doc_phase == phase),
            network,
            lexicon,
            training,
            learning_rate,
        )
        weighted_mean = Summarizer.mean(array_to_vector("weights"), col("tokens"))
        averaged = (
            replicas.groupBy("start")
            .agg(vector_to_array(weighted_mean, "float32").alias("weights"))
            .toArrow()
        )
        if len(averaged):
            network = Network(
                training.shape,
                pc.list_flatten(averaged.sort_by("start")["weights"]).to_numpy(),
            )
    return network


def _train_replicas(
    train_docs: DataFrame,
    network: Network,
    lexicon: _Lexicon,
    training: TrainingConfig,
    learning_rate: float,
) -> DataFrame:
    """Train one replica per partition and return its weights, split into short rows to parallelise averaging."""
    initial_weights = network.weights

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n_tokens = initial_weights.copy(), 0
        replica = Network(training.shape, weights)
        trainer = Trainer(
            replica, learning_rate, training.window, training.updates_per_lesson
        )
        for batch in batches:
            for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
                symbols = lexicon.symbols(texts)
                trainer.learn(symbols)
                n_tokens += len(symbols)
        if n_tokens:
            starts = np.arange(0, len(weights), _WEIGHTS_PER_ROW)
            rows = pa.ListArray.from_arrays(np.append(starts, len(weights)), weights)
            yield pa.record_batch(
                [starts, rows, np.full(len(starts), float(n_tokens))],
                ["start", "weights", "tokens"],
            )

    return train_docs.select("text").mapInArrow(
        train_partition, "start long, weights array<float>, tokens double"
    )
