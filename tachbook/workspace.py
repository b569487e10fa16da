"""Working directories and intermediate tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tachbook import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_context: ContextVar[tuple[SparkSession, str] | None] = ContextVar(
    "scratch", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all nodes, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tachbook-"))
    return sc.getCheckpointDir()


def new_run_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return _unique_path(f"{get_shared_root(spark)}/tachbook", label)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared directory as Parquet and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    Outside a ``scratch_space`` the files are not deleted, because a lazy result may still need them.
    """
    spark = frame.sparkSession
    read_session, parent = _scratch_context.get() or (
        spark,
        f"{get_shared_root(spark)}/tachbook",
    )
    path = _unique_path(parent, label)
    frame.write.parquet(path)
    return read_session.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Bind DataFrames materialized in this context to ``spark`` and delete their files on exit.

    In a micro-batch this also switches from the stream's own session, where adaptive query
    execution may be disabled, back to the caller's session.
    """
    with storage.temporary_folder(spark, get_shared_root(spark)) as scratch_dir:
        token = _scratch_context.set((spark, scratch_dir))
        try:
            yield
        finally:
            _scratch_context.reset(token)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse across writes and unpersist it on exit; lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _unique_path(parent: str, label: str) -> str:
    return f"{parent}/{label}-{uuid.uuid4().hex}"
