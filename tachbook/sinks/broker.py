"""Publish messages to a message broker from Spark tasks."""

import logging
import sys
import time
from collections.abc import Callable
from contextlib import closing
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

ACK_TIMEOUT_SECONDS = 60.0

log = logging.getLogger(__name__)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Acknowledgement(Protocol):
    def result(self, timeout: float) -> object:
        """Wait for and return the broker-assigned message ID.

        Raises ``TimeoutError`` after ``timeout`` seconds. Any other error means the message was rejected.
        """


class BrokerClient(Protocol):
    def publish(self, topic: str, payload: bytes) -> Acknowledgement:
        """Publish one message asynchronously. Implementations may return a ``concurrent.futures.Future``."""

    def close(self) -> None:
        """Release the connection."""


class _PublishResult(NamedTuple):
    message_id: str | None = None
    cause: str | None = None
    error: str | None = None


def send_messages(
    messages: DataFrame,
    connect: Callable[[], BrokerClient],
    topic: str,
    timeout: float = ACK_TIMEOUT_SECONDS,
) -> DataFrame:
    """Publish each row's ``value`` to ``topic`` when the returned DataFrame is evaluated.

    Adds the broker's ``message_id`` on success, or ``cause`` (refused or timed_out) and ``error`` on
    failure. Failures are also logged by the task. Each task opens one client and has one Arrow batch
    in flight at a time. A retried task resends its messages, so delivery is at-least-once.
    """
    schema = StructType(
        [
            *messages.schema,
            *(StructField(name, StringType()) for name in _PublishResult._fields),
        ]
    )

    def publish_partition(batches):
        with closing(connect()) as client:
            for batch in batches:
                waiters = [
                    _publish_async(client, topic, payload, timeout)
                    for payload in batch["value"].to_pylist()
                ]
                results = [waiter() for waiter in waiters]
                for i, name in enumerate(_PublishResult._fields):
                    column = pa.array([result[i] for result in results], pa.string())
                    batch = batch.append_column(name, column)
                yield batch

    return messages.mapInArrow(publish_partition, schema)


def _publish_async(
    client: BrokerClient, topic: str, payload: bytes, timeout: float
) -> Callable[[], _PublishResult]:
    """Start publishing and return a function that blocks until the publish completes or times out."""
    deadline = time.monotonic() + timeout
    try:
        ack = client.publish(topic, payload)
    except Exception as error:
        result = _handle_publish_error(topic, error)
        return lambda: result

    def wait_for_ack() -> _PublishResult:
        try:
            return _PublishResult(
                str(ack.result(max(0.0, deadline - time.monotonic())))
            )
        except Exception as error:
            return _handle_publish_error(topic, error)

    return wait_for_ack


def _handle_publish_error(topic: str, error: Exception) -> _PublishResult:
    cause = "timed_out" if isinstance(error, TimeoutError) else "refused"
    log.error("Publishing to %s failed (%s): %r", topic, cause, error)
    return _PublishResult(cause=cause, error=repr(error))
