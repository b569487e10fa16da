"""Helpers for building small synthetic test corpora."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a a a a a a a a",
    "no break em\x1cseparator\x85next\x00nul",
    "ÉCOLE İstanbul ΟΔΟΣ Kelvin é ﬁn 漢字 \U0001f6e9\U0001f3fd",
    "x" * 70_000,
]

_SYLLABLES = "ba che di fo gu ha jé ki lo mü na pe qui ro su ta ve wo xi zu".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + sep for sep in separators
    ).strip()


def table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the ``DOCUMENTS`` schema from ``(doc_id, text[, source])`` tuples."""
    records = [
        (doc_id, text, "xx", *(source or ["web"]), None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, record)) for record in records], DOCUMENTS
    )


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(table(rows)).repartition(num_partitions)


def stored(data_dir: Path, rows: list[tuple], files: int = 2) -> str:
    """Write the rows as the ``documents`` Parquet table and return the data directory."""
    (data_dir / "documents.parquet").mkdir(parents=True)
    for part in range(files):
        parquet.write_table(
            table(rows[part::files]), data_dir / "documents.parquet" / f"{part}.parquet"
        )
    return str(data_dir)


def with_doc_ids(texts: list[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
