"""Publishing a result: check its schema, replace the table, then write the completion marker."""

import json
import logging
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error
from pyspark.sql.types import StructField, StructType

from tachbook import storage
from tachbook.functions.objects import MARKER_NAME
from tachbook.sinks.tables import StoredTable

log = logging.getLogger(__name__)

SESSION_CATALOG = "spark_catalog"
# The open-source BigQuery connector's option for the bucket used to stage loads.
STAGING_OPTION = "temporaryGcsBucket"


def enforce_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``rows`` against ``schema`` and select the columns in schema order.

    Mismatched column names or types raise immediately. A null in a non-nullable column fails the
    job that evaluates the result, so no extra pass over the data is needed.
    """
    if sorted(rows.dtypes) != sorted(
        (f.name, f.dataType.simpleString()) for f in schema
    ):
        raise ValueError(
            f"Expected {schema.simpleString()}, got {rows.schema.simpleString()}"
        )
    return rows.select(*map(_require_non_null, schema))


def _require_non_null(column: StructField) -> Column:
    if column.nullable:
        return col(column.name)
    null_error = raise_error(f"Required column {column.name} is null")
    return coalesce(column.name, null_error).alias(column.name)


def _validate_path_segment(name: str) -> str:
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} cannot name a dataset or a table")
    return name


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def table_folder(dataset: str, name: str) -> str:
    """Return a published table's directory relative to the staging root. It cannot collide with a marker."""
    return f"tables/{_validate_path_segment(dataset)}/{_validate_path_segment(name)}"


def marker_name(table_name: str) -> str:
    return MARKER_NAME.format(table=_validate_path_segment(table_name))


@dataclass(frozen=True)
class CatalogTable:
    """The table ``catalog.dataset.name``, replaced by first staging a full copy under ``root``.

    The target is not modified until the staged copy is written and validated. It is then replaced
    in one of three ways:

    - If ``connector`` is set, that Spark data source overwrites the table. It receives ``options``,
      plus ``staging_option`` set to the root without its ``gs://`` prefix.
    - In the session catalog, the table location is switched to the staged copy, atomically for readers.
    - A catalog plugin loads the staged copy with its own atomic replace, using ``options``.
    """

    spark: SparkSession
    root: str
    catalog: str
    dataset: str
    name: str
    schema: StructType
    connector: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    staging_option: str = STAGING_OPTION

    @property
    def identifier(self) -> str:
        parts = (self.catalog, self.dataset, self.name)
        return ".".join(parts) if self.connector else _quote_identifier(*parts)

    def read(self) -> DataFrame:
        if self.connector:
            return self.spark.read.load(
                format=self.connector, **self._connector_options()
            )
        return self.spark.table(self.identifier)

    def last_write(self) -> list[str]:
        """Return the paths created by the latest staging write, relative to ``root``."""
        return [
            f"{table_folder(self.dataset, self.name)}/{path}"
            for path in self._copies().last_write()
        ]

    def replace(self, rows: DataFrame) -> None:
        staging_table = self._copies()
        staging_table.replace(rows)
        if self.connector:
            staging_table.read().write.save(
                format=self.connector, mode="overwrite", **self._connector_options()
            )
        elif self.catalog == SESSION_CATALOG:
            self._point_at(
                *staging_table.folders(),
                dataset_folder=posixpath.dirname(staging_table.path),
            )
        else:
            staging_table.read().writeTo(self.identifier).options(
                **self.options
            ).createOrReplace()

    def _copies(self) -> StoredTable:
        staging_path = (
            f"{self.root.rstrip('/')}/{table_folder(self.dataset, self.name)}"
        )
        return StoredTable(self.spark, staging_path, self.schema)

    def _connector_options(self) -> dict[str, str]:
        staging_location = self.root.removeprefix("gs://").rstrip("/")
        return {
            "table": self.identifier,
            self.staging_option: staging_location,
            **self.options,
        }

    def _point_at(self, location: str, dataset_folder: str) -> None:
        if self.spark.catalog.tableExists(self.identifier):
            self._check_existing()
            self._locate(f"ALTER TABLE {self.identifier} SET", location)
            self.spark.catalog.refreshTable(self.identifier)
        else:
            dataset = _quote_identifier(self.catalog, self.dataset)
            self._locate(f"CREATE DATABASE IF NOT EXISTS {dataset}", dataset_folder)
            self._locate(
                f"CREATE TABLE {self.identifier} ({self.schema.toDDL()}) USING parquet",
                location,
            )

    def _check_existing(self) -> None:
        """Raise unless the existing table is an unpartitioned Parquet table with a matching schema."""
        enforce_schema(self.read(), self.schema)
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.identifier} AS JSON").first()[0]
        )
        if metadata.get("provider", "").lower() != "parquet" or metadata.get(
            "partition_columns"
        ):
            raise ValueError(f"{self.identifier} is not an unpartitioned Parquet table")

    def _locate(self, statement: str, location: str) -> None:
        self.spark.sql(
            f"{statement} LOCATION :uri",
            {"uri": storage.qualify_path(self.spark, location)},
        )


def write_marker(spark: SparkSession, marker_root: str, table_name: str) -> str | None:
    """Write an empty completion marker for the table and return its path.

    The table is already published at this point, so a failure is only logged and returns None.
    """
    path = f"{marker_root.rstrip('/')}/{marker_name(table_name)}"
    try:
        storage.touch(spark, path)
    except (Py4JError, PySparkException):
        log.warning("Could not write the completion marker %s", path, exc_info=True)
        return None
    return path


def publish(
    rows: DataFrame, table: StoredTable | CatalogTable, marker_root: str
) -> str | None:
    """Replace ``table`` and mark it complete. A failed replace keeps the old table and writes no marker."""
    table.replace(enforce_schema(rows, table.schema))
    return write_marker(table.spark, marker_root, table.name)
