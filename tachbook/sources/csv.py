"""Read CSV records from files in storage or from a table with one uploaded file per row.

Parsing is permissive for both sources. Headers and blank lines are skipped without validation.
Fields map to columns by position and are not trimmed. Missing, empty and unparsable fields become
null and extra fields are dropped, so no record is ever rejected.

Both sources share one parser and accept LF or CRLF line endings, but differ in which lines they skip.
In an upload, the header is line 1 and a blank line is empty or all spaces. In a file, the header is the
first non-blank line, and lines of only tabs or other control characters also count as blank.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    length,
    lit,
    ltrim,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tachbook.functions.evaluation import with_pushdown_barrier
from tachbook.functions.text import unescape_csv_field, split_csv_fields, to_number
from tachbook.scaling.sizes import should_repartition, spread
from tachbook.sources.tables import create_stream_reader

LINES_PER_BLOCK = 5000

# Spark's CSV reader is used only to read lines: it splits large files and skips headers and blank lines.
# Using newline as the separator and quote keeps each line in one field, since the reader fails on rows with
# too many columns. Its default buffer of a million characters would be reallocated for every small file.
_LINES_DDL = "line string"
_LINE_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "sep": "\n",
    "quote": "\n",
    "inputBufferSize": 16384,
}
# Uploads below this size are processed as a single block, regardless of line count.
_SMALL_UPLOAD_BYTES = 256 * 1024


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read records from a CSV file, directory or glob. Large files are split; a missing path raises."""
    return _parse_file_records(
        spark.read.schema(_LINES_DDL).options(**_LINE_OPTIONS | options).csv(path),
        schema,
    )


def stream_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream records from CSV files arriving at ``path``, adding the source ``file_name``."""
    lines = (
        create_stream_reader(spark)
        .schema(_LINES_DDL)
        .options(**_LINE_OPTIONS | options)
        .csv(path)
    )
    return _parse_file_records(
        lines.withColumn("file_name", col("_metadata.file_path")), schema, "file_name"
    )


def strip_leading_blank_lines(uploads: DataFrame) -> DataFrame:
    """Strip leading blank lines so that an upload's first non-blank line is its header, as in a file."""
    return uploads.withColumn(
        "content", regexp_replace("content", r"\A[\x00-\x20]*\n", "")
    )


def explode_upload_lines(uploads: DataFrame) -> DataFrame:
    """Explode each upload's ``content`` into one row per line; an empty upload yields one empty line.

    Adds ``line_no`` (1-based), ``line`` (without its line ending) and ``is_record``. If a large upload
    could cause a straggler task, blocks of lines are first repartitioned across all cores.
    """
    other_cols = [name for name in uploads.columns if name != "content"]
    text = replace("content", lit("\r\n"), lit("\n"))
    chunks = when(octet_length("content") < _SMALL_UPLOAD_BYTES, array(text)).otherwise(
        _split_into_blocks(text)
    )
    blocks = uploads.select(
        *other_cols, posexplode_outer(chunks).alias("block", "text")
    )
    if should_repartition(uploads):
        blocks = spread(blocks, "file_name", "block")
    lines = blocks.select(
        *other_cols, "block", posexplode_outer(split("text", "\n")).alias("at", "line")
    )
    line_no = col("block").cast("bigint") * LINES_PER_BLOCK + col("at") + 1
    is_record = (line_no > 1) & (ltrim("line") != "")
    return lines.select(
        *other_cols, line_no.alias("line_no"), "line", is_record.alias("is_record")
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Split each ``line`` into ``fields`` and map them by position to the columns of ``schema``."""
    record = struct(
        *(
            _cast_field(unescape_csv_field(get("fields", i)), field)
            for i, field in enumerate(schema)
        )
    )
    return (
        lines.withColumn("fields", with_pushdown_barrier(split_csv_fields(col("line"))))
        .withColumn("record", with_pushdown_barrier(record))
        .select(*lines.columns, "fields", "record.*")
    )


def parse_uploads(uploads: DataFrame, schema: StructType) -> DataFrame:
    """Parse uploads into records, each with its source file name, upload time and line number."""
    records = parse_lines(explode_upload_lines(uploads).filter("is_record"), schema)
    return records.select("file_name", "uploaded_at", "line_no", *schema.names)


def _split_into_blocks(text: Column) -> Column:
    """Split ``text`` into blocks of up to ``LINES_PER_BLOCK`` lines, each without its final line ending."""
    block_pattern = rf"([^\n]*+(?:\n(?!\z)[^\n]*+){{0,{LINES_PER_BLOCK - 1}}}+)\n"
    return regexp_extract_all(concat(text, lit("\n")), lit(block_pattern), 1)


def _parse_file_records(
    lines: DataFrame, schema: StructType, *other_cols: str
) -> DataFrame:
    raw_line = col("line")
    line = when(
        raw_line.endswith("\r"), substring(raw_line, 1, length(raw_line) - 1)
    ).otherwise(raw_line)
    return parse_lines(lines.select(*other_cols, line.alias("line")), schema).select(
        *other_cols, *schema.names
    )


def _cast_field(text: Column, field: StructField) -> Column:
    value = (
        to_number(text)
        if field.dataType == DoubleType()
        else text.try_cast(field.dataType)
    )
    return value.alias(field.name)
