"""Helpers for building test tables and comparing results."""

import importlib
import importlib.util
import inspect
import math
from collections.abc import Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tachbook.jobs import JOBS
from tachbook.scaling.sizes import SMALL_INPUT_BYTES_SETTING
from tachbook.scaling.skew import HOT_KEY_ROWS_SETTING
from tachbook.schemas import INPUT_TABLES

# Force small inputs through the large-input code paths: salted keys and no broadcast joins.
LARGE_INPUT_SETTINGS = {
    SMALL_INPUT_BYTES_SETTING: "0",
    HOT_KEY_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def make_fake_broker(
    refused: Sequence[bytes] = (),
    silent: Sequence[bytes] = (),
    record: Path | None = None,
):
    """Return a fake broker client class.

    Payloads containing a ``refused`` substring raise ConnectionError, and those containing a ``silent``
    substring are never acknowledged. The rest are acknowledged and appended to the ``record`` file, if given.

    The class is defined locally so that it is pickled by value when sent to executors.
    """

    class Client:
        def publish(self, topic, payload):
            if any(substring in payload for substring in refused):
                raise ConnectionError("refused")
            ack_future = Future()
            if not any(substring in payload for substring in silent):
                ack_future.set_result(len(payload))
                if record:
                    with record.open("ab") as file:
                        file.write(b"%s %s\n" % (topic.encode(), payload))
            return ack_future

        def close(self):
            pass

    return Client


def run_job(job_name: str, spark: SparkSession, *dirs: str | Path) -> DataFrame:
    """Run a job by name. If it needs a broker, use a fake that acknowledges every message."""
    needs_broker = "connect" in inspect.signature(JOBS[job_name]).parameters
    broker_kwargs = (
        {"connect": make_fake_broker(), "topic": "ready"} if needs_broker else {}
    )
    return JOBS[job_name](spark, *map(str, dirs), **broker_kwargs)


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def run_sql(sql: str, data_dir: str | Path) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_glob)).create_view(path.stem)
    return connection.sql(sql)


def add_rows(
    data_dir: str | Path, table: str, rows: list[tuple], files: int = 1
) -> None:
    """Append rows to an input table, distributed round-robin across new Parquet files."""
    schema = to_arrow_schema(INPUT_TABLES[table])
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    for file_index in range(files):
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows[file_index::files]
        ]
        file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), table_dir / file_name)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return non_float_keys, [value is None for value in row], float_keys


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual: DataFrame | list, expected: list) -> None:
    """Assert that rows match in any order, with a float tolerance because summation order affects rounding."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> list[tuple]:
    """Assert that column names, types and rows match the SQL result, and return the expected rows."""
    expected = run_sql(sql, data_dir)
    actual_schema = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
    expected_schema = list(zip(expected.columns, map(str, expected.types)))
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    expected_rows = expected.fetchall()
    assert_rows_equal(df, expected_rows)
    return expected_rows


def make_input_df(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows using an input table's schema."""
    schema = to_arrow_schema(INPUT_TABLES[table])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema), INPUT_TABLES[table]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )
