"""DuckDB reference SQL for the single-step queries."""

from __future__ import annotations

from bankloom.functions import sql
from bankloom.plans.changes.sql import DECODE_FEED_MESSAGES, image_columns
from bankloom.plans.cleaning import sql as cleaning
from bankloom.plans.cleaning.sql import (
    COLUMNS,
    FIRST_QUARTER_FILTER,
    KEYS,
    LATEST_FIRST,
    LINEAGE,
)
from bankloom.plans.loading.sql import LAND_RAW_FILES, landed_rows_sql
from bankloom.plans.quality.sql import RAW_RULE_VIOLATIONS
from bankloom.sources.feed import CAPTURED_TABLES, EXPECTED_TOPICS


def _compare_raw_and_clean(entity: str, column: str, clean_expr: str) -> str:
    return f"SELECT {LINEAGE}, {column} AS raw_value, {clean_expr} AS clean_value FROM raw_{entity}"


def _raw_with_normalized_key(entity: str) -> str:
    key_expr = sql.folded(KEYS[entity])
    return f"SELECT * REPLACE ({key_expr} AS {KEYS[entity]}) FROM raw_{entity} WHERE {key_expr} IS NOT NULL"


WHITESPACE_NORMALIZED_ADDRESSES = _compare_raw_and_clean(
    "customers", "address", sql.collapse_whitespace("address")
)
NORMALIZED_PAYER_IDS = _compare_raw_and_clean(
    "transactions", "src_account_id", sql.folded("src_account_id")
)
LOWER_CASE_EMAILS = _compare_raw_and_clean("customers", "email", sql.email("email"))
TITLE_CASE_MERCHANT_NAMES = _compare_raw_and_clean(
    "merchants", "name", sql.to_title_case("name")
)
FILLED_MERCHANT_IDS = _compare_raw_and_clean(
    "transactions", "merchant_id", "coalesce(merchant_id, 'None')"
)
NORMALIZED_PHONES = _compare_raw_and_clean("customers", "phone", sql.phone("phone"))
PARSED_BIRTH_DATES = _compare_raw_and_clean(
    "customers", "dob", f"{sql.time('dob')}::DATE"
)
ISO_TRANSACTION_TIMES = _compare_raw_and_clean(
    "transactions", "ts", f"strftime({sql.time_or_epoch('ts')}, '%xT%X')"
)
STRICTLY_PARSED_LOGIN_TIMES = _compare_raw_and_clean(
    "logins",
    "ts",
    "CASE WHEN ts LIKE '____-__-__T__:__:__' THEN try_strptime(ts, '%Y-%m-%dT%H:%M:%S') END",
)
DECIMAL_BALANCES = _compare_raw_and_clean(
    "accounts", "balance", sql.number("coalesce(balance, '0')")
)
NUMERIC_AMOUNTS = _compare_raw_and_clean("transactions", "amount", sql.number("amount"))
INTEGER_ZIPS = _compare_raw_and_clean("customers", "zip", sql.parse_integer("zip", 9))

STORED_RAW_ACCOUNTS = "SELECT * FROM raw_accounts"
DEVICES_WITHOUT_LINEAGE = f"SELECT * EXCLUDE ({LINEAGE}) FROM raw_devices"
GEOS_WITH_NON_NULL_KEY = "SELECT * FROM raw_geos WHERE geo_id IS NOT NULL"

MERCHANTS_CAST_UNCLEANED = f"SELECT * EXCLUDE ({LINEAGE}) REPLACE ({sql.parse_integer('mcc', 9)} AS mcc) FROM raw_merchants"

MISSING_LOGIN_VALUES = f"""
    SELECT * EXCLUDE entity FROM ({RAW_RULE_VIOLATIONS}) WHERE entity = 'logins' AND rule = 'missing'"""
ACCOUNT_VALUES_OUT_OF_BOUNDS = f"""
    SELECT * EXCLUDE entity FROM ({RAW_RULE_VIOLATIONS}) WHERE entity = 'accounts' AND rule <> 'missing'"""
REPEATED_TRANSACTION_IDS = f"""
    SELECT txn_id, count(*) AS row_count FROM ({_raw_with_normalized_key("transactions")}) GROUP BY txn_id HAVING row_count > 1"""
LOGINS_OF_UNKNOWN_CUSTOMERS = f"""
    SELECT * FROM ({cleaning.CLEAN_LOGINS}) ANTI JOIN ({cleaning.CLEAN_CUSTOMERS}) USING (customer_id)"""

FIRST_CUSTOMER_VALUES = f"""
    SELECT customer_id, arg_min(COLUMNS(* EXCLUDE (customer_id, {LINEAGE})), ({LINEAGE}))
    FROM ({_raw_with_normalized_key("customers")}) GROUP BY customer_id"""
FIRST_ARRIVALS_OF_LOGINS = f"""
    SELECT * FROM raw_logins
    QUALIFY row_number() OVER (PARTITION BY {", ".join(COLUMNS["logins"])} ORDER BY {LINEAGE}) = 1"""
FIRST_GEO_ROWS = f"""
    SELECT * FROM ({_raw_with_normalized_key("geos")}) QUALIFY row_number() OVER (PARTITION BY geo_id ORDER BY {LINEAGE}) = 1"""
LAST_ACCOUNT_ROWS = f"""
    SELECT * FROM ({_raw_with_normalized_key("accounts")})
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {LATEST_FIRST}) = 1"""

MERCHANTS_MERGED_BY_QUARTER = cleaning.CLEAN_MERCHANTS
CUSTOMERS_IN_KEY_ORDER = f"{cleaning.CLEAN_CUSTOMERS} ORDER BY customer_id"

DELIVERED_FILES_CLEANED = f"""
    WITH all_landed AS MATERIALIZED ({LAND_RAW_FILES}),
    {", ".join(f"raw_{entity} AS ({landed_rows_sql(entity, 'FROM all_landed')})" for entity in COLUMNS)}
    {cleaning.CLEAN_ALL_ENTITIES}"""

_MERCHANT_SOURCE = (
    "{schema_name: 'APPUSER', table_name: 'MERCHANTS', ts_ms: 1719792000000} AS source"
)

MERCHANT_SNAPSHOT = f"""
    SELECT merchant_id, 'r' AS op, {_MERCHANT_SOURCE}, NULL AS row_before, m AS row_after
    FROM ({cleaning.CLEAN_MERCHANTS}) m"""

MERCHANT_CHANGES = f"""
    SELECT merchant_id, CASE WHEN row_before IS NULL THEN 'c' WHEN row_after IS NULL THEN 'd' ELSE 'u' END AS op,
        {_MERCHANT_SOURCE}, row_before, row_after
    FROM (SELECT merchant_id, m AS row_before FROM ({cleaning.typed_merchants(FIRST_QUARTER_FILTER)}) m)
    FULL JOIN (SELECT merchant_id, m AS row_after FROM ({cleaning.CLEAN_MERCHANTS}) m) USING (merchant_id)
    WHERE row_before IS DISTINCT FROM row_after"""

MERCHANT_CHANGE_MESSAGES = f"""
    SELECT 'orcl.APPUSER.MERCHANTS' AS topic, json_object('MERCHANT_ID', merchant_id)::VARCHAR AS msg_key,
        json_object({", ".join(f"'{name.upper()}', image.{name}" for name in COLUMNS["merchants"])},
            '__op', op, '__table', 'MERCHANTS', '__source_ts_ms', source.ts_ms, '__deleted', (op = 'd')::VARCHAR
        )::VARCHAR AS msg_value
    FROM (SELECT *, coalesce(row_after, row_before) AS image FROM ({MERCHANT_CHANGES}))"""

CAPTURED_EVENTS = f"""
    SELECT * FROM change_events WHERE source.schema_name = 'APPUSER' AND source.table_name IN {CAPTURED_TABLES}"""
EVENT_TOPICS = f"SELECT change_id, 'orcl.APPUSER.' || source.table_name AS topic FROM ({CAPTURED_EVENTS})"
EVENT_METADATA = f"""
    SELECT change_id, op AS __op, source.table_name AS __table, source.ts_ms AS __source_ts_ms
    FROM ({CAPTURED_EVENTS})"""
EVENT_ROWS = f"""
    SELECT change_id, CASE WHEN op = 'd' THEN row_before ELSE row_after END AS "row", (op = 'd')::VARCHAR AS __deleted
    FROM ({CAPTURED_EVENTS}) WHERE op IN ('r', 'c', 'u', 'd')"""
FLAT_ACCOUNT_EVENTS = f"""
    SELECT change_id, __deleted, {image_columns(*COLUMNS["accounts"])}
    FROM (SELECT *, {sql.json_object("e.row")} AS image FROM ({EVENT_ROWS} AND source.table_name = 'ACCOUNTS') e)
    WHERE image IS NOT NULL"""

_EXPECTED_TOPICS_SQL = f"SELECT unnest({list(EXPECTED_TOPICS)}) AS topic"

FEED_TOPICS = "SELECT DISTINCT topic FROM feed_messages ORDER BY topic"
ABSENT_TOPICS = f"{_EXPECTED_TOPICS_SQL} EXCEPT SELECT topic FROM feed_messages"
EXPECTED_MESSAGES = f"SELECT * FROM feed_messages WHERE topic IN {EXPECTED_TOPICS}"
STORED_FEED_LIVENESS = f"""
    SELECT topic, count(offset_no) > 0 AS present, count(offset_no) AS message_count,
        bool_or(count(offset_no) > 0) OVER () AS check_passed
    FROM ({_EXPECTED_TOPICS_SQL}) LEFT JOIN feed_messages USING (topic) GROUP BY topic"""
FIRST_MESSAGES = """
    SELECT * FROM feed_messages
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY sent_at, partition_no, offset_no) = 1"""
MESSAGE_KINDS = f"SELECT topic, value_kind, op, count(*) AS message_count FROM ({DECODE_FEED_MESSAGES}) GROUP BY ALL"
