"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. All but the last preserve their input columns,
including any extra ones. Null ids, sources and languages pass through, long texts are not truncated,
and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from tachbook.llm import mixing, quality, queries, secret_scan, simhash
from tachbook.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicates pass or fail together."""
    evaluated_df = quality.apply_rules(
        _select_with_row_struct(docs, "text"), queries.quality_rules(docs, sf_dir)
    )
    return evaluated_df.filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each group of near duplicates, repeated rows included, keep the one row with the least id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return secret_scan.mask_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights cycling 1, 2, 3 in name order, emitting each row up to three times.

    Copies keep their original id. Null counts as a separate source, and null or empty texts have zero weight.
    """
    mixed_df = mixing.mix_sources(
        _select_with_row_struct(docs, "doc_id", "text", "source"),
        queries.cycling_weights,
    )
    return mixing.repeated(mixed_df).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token ids and checksums per row, including duplicates. Null or empty texts have no tokens."""
    encoded_df = queries.with_token_digests(docs)
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "packed_ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``sf_dir/documents.parquet``, each one written to the shared folder and read again."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full input as a ``row`` struct, so operator outputs cannot overwrite it."""
    return docs.select(*columns, struct("*").alias("row"))
