"""DuckDB SQL equivalents of the change-log and feed queries."""

from __future__ import annotations

from bankloom.functions.sql import (
    decode_lossy,
    folded,
    json_number,
    json_object,
    json_string,
    time,
)
from bankloom.plans.cleaning.sql import (
    CLEAN_ACCOUNTS,
    FIRST_QUARTER_FILTER,
    typed_accounts,
)
from bankloom.sources.feed import CAPTURED_TABLES, EXPECTED_TOPICS

CAPTURED_EVENTS = f"""
    SELECT DISTINCT change_id, op, source.table_name, source.ts_ms AS source_ts_ms, row_key,
        {json_object("row_before")} AS old_image, {json_object("row_after")} AS new_image
    FROM change_events
    WHERE source.schema_name = 'APPUSER' AND source.table_name IN {CAPTURED_TABLES} AND op IN ('r', 'c', 'u', 'd')"""

OBJECT_MESSAGES = f"""
    SELECT * FROM (SELECT *, try(decode(msg_value)) AS text, {json_object("text")} AS image FROM feed_messages)
    WHERE image IS NOT NULL"""

CHANGE_MESSAGES = f"""
    SELECT *, {json_string("image", "__op")} AS op, {json_number("image", "__source_ts_ms", "BIGINT")} AS source_ts_ms
    FROM ({OBJECT_MESSAGES}) WHERE op IN ('r', 'c', 'u', 'd')"""


def decode_message_sql(payload: str) -> str:
    return f"CASE WHEN octet_length({payload}) > 0 THEN {decode_lossy(payload)} END"


def image_columns(*names: str) -> str:
    """Build a select list that extracts typed columns from the upper-case JSON fields of ``image``."""

    def extract_field(name: str) -> str:
        if name in ("balance", "amount"):
            return json_number("image", name.upper())
        string_expr = json_string("image", name.upper())
        return (
            time(string_expr)
            if name in ("ts", "opened_at", "created_ts")
            else string_expr
        )

    return ", ".join(f"{extract_field(name)} AS {name}" for name in names)


def _normalized_value(image: str) -> str:
    return f"""CASE WHEN json_type({image}, field_name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract({image}, field_name)::DOUBLE::VARCHAR
        ELSE nullif(json_extract({image}, field_name)::VARCHAR, 'null') END"""


def _raw_value(image: str) -> str:
    return rf"""CASE WHEN json_type({image}, field_name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN regexp_extract({image}, '"' || field_name || '"\s*:\s*([-+.\deE]+)', 1)
        ELSE json_extract_string({image}, field_name) END"""


def _differing_fields(source_query: str, old_image: str, new_image: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT *, unnest(list_distinct(json_keys({old_image}) || json_keys({new_image}))) AS field_name
            FROM ({source_query}) WHERE {old_image} IS NOT NULL AND {new_image} IS NOT NULL)
        WHERE {_normalized_value(old_image)} IS DISTINCT FROM {_normalized_value(new_image)}"""


SNAPSHOT_THEN_FOLLOW_ACCOUNTS = f"""
    WITH earlier AS (SELECT account_id, t AS image FROM ({typed_accounts(FIRST_QUARTER_FILTER, FIRST_QUARTER_FILTER)}) t),
    later AS (SELECT account_id, t AS image FROM ({CLEAN_ACCOUNTS}) t)
    SELECT account_id, 'r' AS op, 1711929600000 AS source_ts_ms, NULL AS row_before, image AS row_after FROM earlier
    UNION ALL
    SELECT account_id, CASE WHEN earlier.image IS NULL THEN 'c' WHEN later.image IS NULL THEN 'd' ELSE 'u' END,
        1719792000000, earlier.image, later.image
    FROM earlier FULL JOIN later USING (account_id) WHERE earlier.image IS DISTINCT FROM later.image"""

REPLAY_CHANGE_LOG = f"""
    SELECT table_name, row_key, new_image AS row_image, change_id, count(*) OVER same_row AS event_count
    FROM ({CAPTURED_EVENTS}) WHERE row_key IS NOT NULL AND (op = 'd' OR new_image IS NOT NULL)
    WINDOW same_row AS (PARTITION BY table_name, row_key)
    QUALIFY change_id = max(change_id) OVER same_row AND op <> 'd'"""

COLUMN_CHANGE_LOG = f"""
    SELECT change_id, field_name, table_name, row_key, source_ts_ms,
        {_raw_value("old_image")} AS old_value, {_raw_value("new_image")} AS new_value
    FROM ({_differing_fields(CAPTURED_EVENTS, "old_image", "new_image")}) WHERE op = 'u'"""

_CHAIN_VALIDATION_RESULTS = f"""
    WITH chained AS (
        SELECT *, lag(change_id) OVER chain AS previous_change_id, lag(new_image) OVER chain AS previous_image,
            lag(op, 1, 'd') OVER chain <> 'd' AS is_live
        FROM ({CAPTURED_EVENTS}) WHERE row_key IS NOT NULL
        WINDOW chain AS (PARTITION BY table_name, row_key ORDER BY change_id))
    SELECT change_id, table_name, row_key, CASE
        WHEN op = 'c' AND is_live THEN 'insert_over_live'
        WHEN op IN ('u', 'd') AND NOT is_live THEN 'change_without_row'
        WHEN op IN ('u', 'd')
            AND change_id IN (
                SELECT change_id FROM ({_differing_fields("FROM chained", "previous_image", "old_image")}))
            THEN 'image_mismatch' END AS problem, previous_change_id
    FROM chained"""
CHANGE_CHAIN_BREAKS = (
    f"SELECT * FROM ({_CHAIN_VALIDATION_RESULTS}) WHERE problem IS NOT NULL"
)

DECODE_FEED_MESSAGES = f"""
    SELECT topic, partition_no, offset_no, {decode_message_sql("msg_key")} AS key_text,
        {decode_message_sql("msg_value")} AS value_text,
        CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN image IS NOT NULL THEN 'object'
            WHEN json_valid(text) THEN 'other_json' ELSE 'text' END AS value_kind,
        {json_string("image", "__op")} AS op
    FROM (SELECT *, try(decode(msg_value)) AS text, {json_object("text")} AS image FROM feed_messages)"""

LIST_FEED_PARTITIONS = f"""
    SELECT topic, partition_no, dense_rank() OVER (ORDER BY topic)::INT AS topic_rank,
        topic IN {EXPECTED_TOPICS} AS expected, count(*) AS message_count, min(offset_no) AS first_offset,
        max(offset_no) AS last_offset, max(sent_at) AS last_sent_at,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
    FROM feed_messages GROUP BY topic, partition_no"""

COMPACT_FEED_ARCHIVE = """
    SELECT *, count(*) OVER same_key - 1 AS replaced FROM feed_messages WHERE octet_length(msg_key) > 0
    WINDOW same_key AS (PARTITION BY topic, partition_no, msg_key)
    QUALIFY offset_no = max(offset_no) OVER same_key AND msg_value IS NOT NULL"""

FEED_OFFSET_GAPS = """
    SELECT topic, partition_no, lag(offset_no, 1, -1) OVER offsets + 1 AS gap_start, offset_no - 1 AS gap_end,
        offset_no - gap_start AS missing_count, lag(sent_at) OVER offsets AS sent_before, sent_at AS sent_after
    FROM feed_messages WINDOW offsets AS (PARTITION BY topic, partition_no ORDER BY offset_no)
    QUALIFY missing_count > 0"""

FEED_SCHEMA_DRIFT = f"""
    WITH objects AS (SELECT *, count(*) OVER (PARTITION BY topic) AS taken FROM ({OBJECT_MESSAGES})),
    fields AS (SELECT *, unnest(list_distinct(json_keys(image))) AS field_name FROM objects)
    SELECT topic, field_name, CASE
            WHEN json_type(image, field_name) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE replace(lower(json_type(image, field_name)), 'varchar', 'string') END AS json_type,
        count(*) AS message_count, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
        count(*) / max(taken) AS topic_share
    FROM fields GROUP BY ALL"""

ACCOUNT_REPLICA = f"""
    SELECT {image_columns(*"account_id customer_id type balance currency status opened_at branch_id tier".split())},
        source_ts_ms
    FROM ({CHANGE_MESSAGES})
    WHERE topic = 'orcl.APPUSER.ACCOUNTS' AND account_id IS NOT NULL AND source_ts_ms IS NOT NULL
    WINDOW newest_first AS (PARTITION BY account_id ORDER BY source_ts_ms DESC, partition_no DESC, offset_no DESC)
    QUALIFY row_number() OVER newest_first = 1
        AND op <> 'd'"""

RECONCILE_FEED_WITH_ACCOUNTS = f"""
    SELECT account_id, f.balance AS feed_balance, b.balance AS batch_balance, CASE
        WHEN b.account_id IS NULL THEN 'feed_only' WHEN f.account_id IS NULL THEN 'batch_only'
        WHEN f.customer_id IS NOT DISTINCT FROM b.customer_id AND f.balance IS NOT DISTINCT FROM b.balance
            AND {folded("f.status")} IS NOT DISTINCT FROM {folded("b.status")} THEN 'same'
        ELSE 'different' END AS verdict
    FROM ({ACCOUNT_REPLICA}) f FULL JOIN ({CLEAN_ACCOUNTS}) b USING (account_id)"""
