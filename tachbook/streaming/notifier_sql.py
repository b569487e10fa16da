"""DuckDB SQL for the final contents of the notifier's sinks."""

from tachbook.plans.common_sql import DELIVERED_EVENTS_CTE, MESSAGE_EXPR

COMPLETION_NOTIFIER_STREAM = f"""
WITH {DELIVERED_EVENTS_CTE}
SELECT delivery_id, id, table_name, hex(encode({MESSAGE_EXPR})) AS value_hex
FROM delivered WHERE is_routed AND is_marker"""

NOTIFY_ONCE_STREAM = f"""
WITH {DELIVERED_EVENTS_CTE}
SELECT id, table_name, {MESSAGE_EXPR} AS message FROM delivered WHERE is_routed AND is_marker
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id, table_name) = 1"""

# Assumes the broker acknowledges every message on the first attempt.
NOTIFICATION_BROKER_PUBLISH = f"""
SELECT *, 1::BIGINT AS attempts, true AS acknowledged FROM ({COMPLETION_NOTIFIER_STREAM})"""
