"""The corpus operators, applied with their usual settings to ``<data_dir>/documents.parquet``."""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
)

from tachbook import storage
from tachbook.llm import (
    bpe,
    licenses,
    lm_scoring,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
)
from tachbook.llm.columns import word_count
from tachbook.llm.license_templates import COMMON_NAMES, TEMPLATES
from tachbook.llm.min_cost_flow import Source
from tachbook.workspace import materialize, new_run_path

WORD_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def cycling_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign the repeating weights 1, 2, 3 to the sources in the order given."""
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mix with ``cycling_weights``. ``taken`` is the number of words sampled per document."""
    sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mixed = mixing.mix_sources(
        materialize(sizes, "sizes"),
        cycling_weights,
        size=col("size"),
        identity=["doc_id"],
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = 16, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards of equal row counts and return a manifest of the written records."""
    sharded = sharding.shuffle_into_shards(read_documents(spark, data_dir), shards)
    return sharding.write_shards(
        sharded, out_dir or new_run_path(spark, "shards")
    ).select(
        "doc_id",
        sharding.record_bytes().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def with_token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Run ``bpe.round_trip`` and add SHA-256 digests of its output. Defaults to the word tokenizer in TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    digests = {
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return bpe.round_trip(docs, path).withColumns(digests)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    encoded = with_token_digests(read_documents(spark, data_dir), tokenizer_file)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on a 90% split, selected by a hash of the id."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    return lm_scoring.score_documents(read_documents(spark, data_dir), held_out)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license matches in each document. The base columns cover only the three most common names."""
    matches = col("licenses")
    base = F.filter(
        matches,
        lambda match: match.template.isin(
            [TEMPLATES.index(name) for name in COMMON_NAMES]
        ),
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base).cast("long").alias("n_base"),
        array_min(base.start).alias("first_word"),
        array_max(base.start).alias("last_word"),
        licenses.format_match_labels(base).alias("base_labels"),
        licenses.format_match_labels(matches).alias("labels"),
        coalesce(array_max(matches.score), lit(0.0)).alias("score"),
    )


def quality_rules(docs: DataFrame, data_dir: str) -> quality.Rules:
    """Return the default rules, adding learned insults to the abuse rule if ``data_dir`` has ``labels.parquet``."""
    spark = docs.sparkSession
    labels_path = f"{data_dir}/labels.parquet"
    if not storage.exists(spark, labels_path):
        return quality.RULES
    learned_insults = quality.learn_insults(docs, spark.read.parquet(labels_path))
    return {
        **quality.RULES,
        "abuse": quality.make_abuse_rule(quality.INSULTS | learned_insults),
    }


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and filter result. ``base_failed`` flags those too short or too repetitive."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < quality.MIN_WORDS) | (
        100 * n_repeat_words > quality.MAX_REPEATED_PERCENT * n_words
    )
    docs = read_documents(spark, data_dir)
    results = quality.apply_rules(docs, quality_rules(docs, data_dir), measures=metrics)
    return results.select("doc_id", *metrics, base_failed.alias("base_failed"), "kept")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document. The counts and checksum cover only the fixed patterns."""
    spans = col("secrets")

    def count_spans(kind: str):
        return (
            size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter(spans, lambda span: span.kind != secret_scan.TAGGER_KIND)
    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        sha2(secret_scan.listed(pattern_spans), 256).alias("base_sha256"),
        secret_scan.listed(spans).alias("spans"),
    )
