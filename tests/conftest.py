import os
import threading
from pathlib import Path

import pytest

from tachbook.schemas import INPUT_TABLES
from tachbook.session import build_session
from tests import awkward
from tests.support import LARGE_INPUT_SETTINGS, add_rows, settings

LOSSES = 15


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tachbook tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Thousands of tiny queries run faster without the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Disable artifact isolation so sessions and streams share generated classes.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Allow extra retries because some tests repeatedly drop the same stage's shuffle output.
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward.generate_tables().items():
        add_rows(data_dir, table_name, rows, files=3)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_TABLES:
        add_rows(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture
def lossy_spark(spark):
    """Yield the Spark session while repeatedly dropping its shuffle outputs to simulate executor loss."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()
    host = spark_env.blockManager().blockManagerId().host()

    def drop_shuffle_outputs() -> None:
        for _ in range(LOSSES):
            if not stop_event.wait(0.25):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield spark
    stop_event.set()
    fault_injector.join()
