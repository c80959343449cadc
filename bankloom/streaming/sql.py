"""Batch DuckDB SQL equivalents of the streaming queries' final results."""

from __future__ import annotations

from bankloom.functions.sql import total
from bankloom.plans.changes.sql import (
    ACCOUNT_REPLICA,
    CAPTURED_EVENTS,
    CHANGE_MESSAGES,
    image_columns,
    decode_message_sql,
)
from bankloom.plans.cleaning.sql import CLEAN_ACCOUNTS
from bankloom.plans.monitoring.sql import SCREEN_CUSTOMERS_EXACT
from bankloom.sources.feed import EXPECTED_TOPICS


def _inserted_rows_sql(table: str, *columns: str) -> str:
    return f"""
        SELECT {image_columns(*columns)}
        FROM (SELECT DISTINCT topic, op, image FROM ({CHANGE_MESSAGES}))
        WHERE topic = 'orcl.APPUSER.{table}' AND op IN ('c', 'r')"""


_TRANSACTIONS = _inserted_rows_sql(
    "TRANSACTIONS",
    "txn_id",
    "src_account_id",
    "dst_account_id",
    "ts",
    "channel",
    "status",
    "amount",
)
_LOGINS = _inserted_rows_sql(
    "LOGINS", "login_id", "customer_id", "device_id", "ts", "result"
)

PUBLISH_CHANGE_FEED = f"""
    SELECT change_id, 'orcl.APPUSER.' || table_name AS topic, row_key AS msg_key, op, table_name, source_ts_ms,
        (op = 'd')::VARCHAR AS deleted,
        image[:-2] || CASE WHEN image = '{{}}' THEN '' ELSE ',' END || (json_object(
            '__op', op, '__table', table_name, '__source_ts_ms', source_ts_ms, '__deleted', deleted
        )::VARCHAR)[2:] AS msg_value
    FROM (SELECT *, CASE WHEN op = 'd' THEN old_image ELSE new_image END AS image FROM ({CAPTURED_EVENTS}))
    WHERE image IS NOT NULL"""

SUBSCRIBE_CHANGES = f"SELECT * FROM feed_messages WHERE topic IN {EXPECTED_TOPICS}"

CHECK_CHANGE_FEED = f"""
    WITH samples AS (
        SELECT *, count(*) OVER (PARTITION BY topic) AS n FROM feed_messages
        QUALIFY row_number() OVER (PARTITION BY topic ORDER BY sent_at, partition_no, offset_no) = 1)
    SELECT topic, n IS NOT NULL AS present, coalesce(n, 0) AS message_count, partition_no AS sample_partition,
        offset_no AS sample_offset, {decode_message_sql("msg_key")} AS sample_key,
        {decode_message_sql("msg_value")} AS sample_value,
        count(n) OVER () > 0 AS check_passed
    FROM (SELECT unnest({list(EXPECTED_TOPICS)}) AS topic) LEFT JOIN samples USING (topic)"""

TAIL_FEED_FROM_LATEST = f"""
    {SUBSCRIBE_CHANGES}
    QUALIFY offset_no > coalesce(
        max(offset_no) FILTER (sent_at < TIMESTAMP '2024-06-01') OVER (PARTITION BY topic, partition_no), -1)"""

STREAM_ACCOUNT_REPLICA = ACCOUNT_REPLICA

STREAM_FEED_SILENCES = f"""
    SELECT topic, lag(sent_at) OVER (PARTITION BY topic ORDER BY sent_at) AS silent_from, sent_at AS silent_until,
        date_diff('microsecond', silent_from, sent_at) // 1000000 AS silent_seconds
    FROM ({SUBSCRIBE_CHANGES}) QUALIFY sent_at > silent_from + INTERVAL 1 HOUR"""

STREAM_HOURLY_CHANNEL_TOTALS = f"""
    SELECT date_trunc('hour', ts) AS hour_start, coalesce(channel, 'NONE') AS channel, count(*) AS txn_count,
        count(*) FILTER (status = 'DECLINED') AS declined_count, {total("sum(amount)")} AS total_amount
    FROM ({_TRANSACTIONS}) WHERE ts IS NOT NULL GROUP BY 1, 2"""

STREAM_ACCOUNT_VELOCITY = f"""
    SELECT src_account_id AS account_id, window_start, count(*) AS txn_count, {total("sum(amount)")} AS total_amount
    FROM (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
        FROM ({_TRANSACTIONS}))
    WHERE ts IS NOT NULL AND src_account_id IS NOT NULL GROUP BY 1, 2 HAVING txn_count >= 5"""

STREAM_LOGIN_SESSIONS = f"""
    WITH marked AS (
        SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) + INTERVAL 30 MINUTE, true)::INT
            AS opens
        FROM ({_LOGINS}) WHERE ts IS NOT NULL AND customer_id IS NOT NULL)
    SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS login_count,
        count(*) FILTER (result IN ('FAILURE', 'LOCKED')) AS failure_count, count(DISTINCT device_id) AS device_count
    FROM (SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY ts) AS session_no FROM marked)
    GROUP BY customer_id, session_no"""

STREAM_PAYMENTS_AFTER_LOGIN = f"""
    SELECT txn_id, login_id, customer_id, min(date_diff('second', l.ts, t.ts)) AS gap_seconds
    FROM ({_TRANSACTIONS}) t JOIN ({CLEAN_ACCOUNTS}) ON account_id = src_account_id
    JOIN ({_LOGINS}) l USING (customer_id)
    WHERE channel IN ('ONLINE', 'P2P', 'WIRE') AND result = 'SUCCESS' AND txn_id IS NOT NULL AND login_id IS NOT NULL
        AND date_diff('second', l.ts, t.ts) BETWEEN 0 AND 900
    GROUP BY ALL"""

STREAM_SCREEN_PAYMENTS = f"""
    SELECT DISTINCT txn_id, side, account_id, customer_id, sanction_ids
    FROM (
        SELECT txn_id, unnest(['src', 'dst']) AS side, unnest([src_account_id, dst_account_id]) AS account_id
        FROM ({_TRANSACTIONS}) WHERE txn_id IS NOT NULL)
    JOIN ({CLEAN_ACCOUNTS}) USING (account_id)
    JOIN (SELECT customer_id, list_sort(list(sanction_id)) AS sanction_ids FROM ({SCREEN_CUSTOMERS_EXACT}) GROUP BY 1)
        USING (customer_id)"""
