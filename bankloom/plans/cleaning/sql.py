"""DuckDB SQL that defines the expected results of the cleaning queries."""

from __future__ import annotations

from bankloom.functions.sql import (
    EPOCH,
    code,
    email,
    folded,
    parse_integer,
    is_number,
    number,
    phone,
    collapse_whitespace,
    time,
    time_or_epoch,
    to_title_case,
)

LINEAGE = "ingest_ts, source_file, rownum_in_file"
LATEST_FIRST = "ingest_ts DESC, source_file DESC, rownum_in_file DESC"
FIRST_QUARTER_FILTER = "ingest_ts < TIMESTAMP '2024-04-01'"


def _text_column_spec(
    expr: str, max_length: int, required: bool = False
) -> tuple[str, str]:
    null_check = f"WHEN {expr} IS NULL THEN 'missing'" if required else ""
    return (
        expr,
        f"CASE {null_check} WHEN length({expr}) > {max_length} THEN 'too_long' END",
    )


def _numeric_column_spec(
    expr: str, is_present: str, required: bool = False
) -> tuple[str, str]:
    null_check = f"WHEN {expr} IS NULL THEN 'missing'" if required else ""
    return (
        expr,
        f"CASE WHEN {expr} IS NULL AND {is_present} THEN 'bad_number' {null_check} END",
    )


def _unvalidated_column_spec(expr: str) -> tuple[str, str]:
    return expr, "NULL::VARCHAR"


# Per entity and typed column: SQL for the cleaned value and for the violated validation rule (null if valid).
COLUMNS = {
    "customers": {
        "customer_id": _text_column_spec(folded("customer_id"), 20, required=True),
        "name": _text_column_spec(to_title_case("name"), 200),
        "dob": _unvalidated_column_spec(f"{time('dob')}::DATE"),
        "kyc_status": _text_column_spec(code("kyc_status"), 20),
        "email": _text_column_spec(email("coalesce(email, 'none')"), 200),
        "phone": _unvalidated_column_spec(phone("phone")),
        "address": _text_column_spec(collapse_whitespace("address"), 400),
        "city": _text_column_spec("city", 60),
        "state": _text_column_spec("state", 60),
        "zip": _numeric_column_spec(
            parse_integer("zip", 7), "zip IS NOT NULL", required=True
        ),
        "country": _text_column_spec("country", 60),
    },
    "accounts": {
        "account_id": _text_column_spec(folded("account_id"), 20, required=True),
        "customer_id": _text_column_spec(code("customer_id"), 20, required=True),
        "type": _text_column_spec(
            to_title_case("coalesce(type, 'None')", collapse=False), 30
        ),
        "balance": _numeric_column_spec(number("coalesce(balance, '0')"), "true"),
        "currency": _text_column_spec("currency", 4),
        "status": _text_column_spec("status", 20),
        "opened_at": _unvalidated_column_spec(time_or_epoch("opened_at")),
        "branch_id": _text_column_spec(code("branch_id"), 20),
    },
    "merchants": {
        "merchant_id": _text_column_spec(folded("merchant_id"), 20, required=True),
        "name": _text_column_spec(to_title_case("name"), 50, required=True),
        "mcc": _numeric_column_spec(parse_integer("mcc", 6), "mcc IS NOT NULL"),
        "category": _text_column_spec(to_title_case("category"), 50),
        "city": _text_column_spec("city", 20),
        "state": _text_column_spec("state", 2),
        "country_code": _text_column_spec("country_code", 2),
    },
    "branches": {
        "branch_id": _text_column_spec(folded("branch_id"), 20, required=True),
        "name": _text_column_spec(to_title_case("name"), 50, required=True),
        "city": _text_column_spec("city", 20),
        "state": _text_column_spec("state", 2),
        "country": _text_column_spec("country", 20),
    },
    "geos": {
        "geo_id": _text_column_spec(folded("geo_id"), 20, required=True),
        "ip": _text_column_spec("ip", 15, required=True),
        "city": _text_column_spec("city", 20),
        "region": _text_column_spec("region", 2),
        "country": _text_column_spec("country", 20),
        "lat": _numeric_column_spec(number("lat", "DECIMAL(9,6)"), is_number("lat")),
        "lon": _numeric_column_spec(number("lon", "DECIMAL(9,6)"), is_number("lon")),
    },
    "transactions": {
        "txn_id": _text_column_spec(folded("txn_id"), 30, required=True),
        "src_account_id": _text_column_spec(code("src_account_id"), 20, required=True),
        "dst_account_id": _text_column_spec(code("dst_account_id"), 20, required=True),
        "merchant_id": _text_column_spec(code("merchant_id"), 20, required=True),
        "amount": _numeric_column_spec(number("amount"), is_number("amount")),
        "currency": _text_column_spec("currency", 10),
        "channel": _text_column_spec("channel", 10),
        "ts": _unvalidated_column_spec(time_or_epoch("ts")),
        "status": _text_column_spec(code("status"), 120),
    },
    "logins": {
        "login_id": _text_column_spec(folded("login_id"), 30, required=True),
        "customer_id": _text_column_spec(code("customer_id"), 20, required=True),
        "device_id": _text_column_spec(code("device_id"), 20, required=True),
        "geo_id": _text_column_spec(code("geo_id"), 20, required=True),
        "channel": _text_column_spec("channel", 10),
        "ts": _unvalidated_column_spec(time_or_epoch("ts")),
        "result": _text_column_spec("result", 120),
    },
    "devices": {
        "device_id": _text_column_spec(folded("device_id"), 30, required=True),
        "fingerprint": _text_column_spec("fingerprint", 100, required=True),
        "os": _text_column_spec(code("os"), 50, required=True),
        "model": _text_column_spec("model", 100, required=True),
    },
    "sanctions": {
        "sanction_id": _text_column_spec(folded("sanction_id"), 30, required=True),
        "list_name": _text_column_spec("list_name", 100, required=True),
        "entity_name": _text_column_spec(
            to_title_case("entity_name"), 100, required=True
        ),
        "risk_level": _text_column_spec("risk_level", 10, required=True),
    },
}
KEYS = {entity: next(iter(columns)) for entity, columns in COLUMNS.items()}


def raw_rows(entity: str, where: str = "true") -> str:
    """Return SQL that reads a raw table, converting empty strings to null."""
    select_list = ", ".join(f"nullif({name}, '') AS {name}" for name in COLUMNS[entity])
    return f"SELECT {LINEAGE}, {select_list} FROM raw_{entity} WHERE {where}"


def cleaned_rows(entity: str, where: str = "true") -> str:
    """Return SQL that cleans every raw row and adds ``raw_<column>``, ``rule_<column>`` and an ``is_bad`` flag."""
    columns = COLUMNS[entity]
    value_exprs = ", ".join(f"{name} := {expr}" for name, (expr, _) in columns.items())
    rule_exprs = ", ".join(
        f"{name} AS raw_{name}, {rule} AS rule_{name}"
        for name, (_, rule) in columns.items()
    )
    return f"""
        SELECT * EXCLUDE (typed), unnest(typed),
            coalesce({", ".join(f"rule_{name}" for name in columns)}) IS NOT NULL AS is_bad
        FROM (SELECT {LINEAGE}, struct_pack({value_exprs}) AS typed, {rule_exprs} FROM ({raw_rows(entity, where)}))"""


def _latest_valid_rows(entity: str, source_sql: str) -> str:
    return f"""
        SELECT {", ".join(COLUMNS[entity])} FROM ({source_sql}) WHERE NOT is_bad
        QUALIFY row_number() OVER (PARTITION BY {KEYS[entity]} ORDER BY {LATEST_FIRST}) = 1"""


def _latest_distinct_rows(entity: str) -> str:
    deduplicated_sql = f"""
        SELECT * FROM ({cleaned_rows(entity)}) WHERE NOT is_bad
        QUALIFY row_number() OVER (PARTITION BY {", ".join(COLUMNS[entity])} ORDER BY {LINEAGE}) = 1"""
    return _latest_valid_rows(entity, deduplicated_sql)


def merged_customers(where: str = "true") -> str:
    """Return SQL for each customer's first non-null value per column, with any rule that value violates."""
    first_non_null_aggs = ", ".join(
        f"first({column} ORDER BY {LINEAGE}) FILTER ({name} IS NOT NULL) AS {column}"
        for name in COLUMNS["customers"]
        for column in (name, f"rule_{name}")
    )
    return f"""
        SELECT {first_non_null_aggs} FROM ({cleaned_rows("customers", where)}) c
        WHERE c.customer_id IS NOT NULL AND c.zip IS NOT NULL GROUP BY c.customer_id"""


def typed_customers(where: str = "true") -> str:
    return f"SELECT {', '.join(COLUMNS['customers'])} FROM ({merged_customers(where)}) WHERE COLUMNS('^rule_') IS NULL"


def account_versions(where: str = "true", customers_where: str = "true") -> str:
    return f"""
        SELECT * FROM ({cleaned_rows("accounts", where)})
        WHERE NOT is_bad AND customer_id IN (SELECT customer_id FROM ({typed_customers(customers_where)}))"""


def typed_accounts(where: str = "true", customers_where: str = "true") -> str:
    return _latest_valid_rows("accounts", account_versions(where, customers_where))


def typed_merchants(where: str = "true") -> str:
    return _latest_valid_rows("merchants", cleaned_rows("merchants", where))


CLEAN_CUSTOMERS = typed_customers()
CLEAN_ACCOUNTS = typed_accounts()
CLEAN_MERCHANTS = typed_merchants()
CLEAN_BRANCHES = _latest_valid_rows("branches", cleaned_rows("branches"))
CLEAN_TRANSACTIONS = _latest_distinct_rows("transactions")
CLEAN_LOGINS = _latest_distinct_rows("logins")
CLEAN_DEVICES = _latest_distinct_rows("devices")
CLEAN_SANCTIONS = _latest_distinct_rows("sanctions")
UPSERT_MERCHANTS_IN_DATABASE = CLEAN_MERCHANTS

FIRST_GEOS = f"""
    SELECT * FROM ({cleaned_rows("geos")}) WHERE geo_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY geo_id ORDER BY {LINEAGE}) = 1"""
CLEAN_GEOS = f"SELECT {', '.join(COLUMNS['geos'])} FROM ({FIRST_GEOS}) WHERE NOT is_bad"

TYPED_TABLE_QUERIES = {
    "customers": CLEAN_CUSTOMERS,
    "accounts": CLEAN_ACCOUNTS,
    "merchants": CLEAN_MERCHANTS,
    "branches": CLEAN_BRANCHES,
    "geos": CLEAN_GEOS,
    "transactions": CLEAN_TRANSACTIONS,
    "logins": CLEAN_LOGINS,
    "devices": CLEAN_DEVICES,
    "sanctions": CLEAN_SANCTIONS,
}

POSTED = (
    f"SELECT * FROM ({CLEAN_TRANSACTIONS}) WHERE status = 'POSTED' AND ts <> {EPOCH}"
)
PAYMENTS = f"{POSTED} AND amount > 0"
TRANSFERS = f"""
    SELECT txn_id, src_account_id AS src, dst_account_id AS dst, ts, amount FROM ({PAYMENTS})
    WHERE merchant_id = 'NONE' AND src <> dst AND 'NONE' NOT IN (src, dst)"""


def typed_table_ctes(*entities: str) -> str:
    """Return CTEs that expose each typed table under its entity name."""
    return ", ".join(
        f"{entity} AS ({TYPED_TABLE_QUERIES[entity]})" for entity in entities
    )


CLEAN_ALL_ENTITIES = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, *, raw_keys - typed_rows AS lost_keys FROM (
        SELECT count(*) AS raw_rows, count(*) - count({folded(key)}) AS keyless_rows,
            count(DISTINCT {folded(key)}) AS raw_keys, (SELECT count(*) FROM ({TYPED_TABLE_QUERIES[entity]})) AS typed_rows
        FROM raw_{entity})""" for entity, key in KEYS.items())

MERGE_ACCOUNTS_INCREMENT = f"""
    WITH target AS ({typed_accounts(FIRST_QUARTER_FILTER)}), source AS ({typed_accounts(f"NOT {FIRST_QUARTER_FILTER}")})
    SELECT s.*, CASE WHEN t.account_id IS NULL THEN 'inserted'
        WHEN s IS DISTINCT FROM t THEN 'updated' ELSE 'unchanged' END AS action
    FROM source s LEFT JOIN target t ON s.account_id = t.account_id
    UNION ALL
    SELECT *, 'untouched' FROM target ANTI JOIN source USING (account_id)"""


def _parse_extra_time_formats(expr: str) -> str:
    """Return SQL that parses the additional timestamp formats, expanding two-digit years to 20xx first."""
    with_full_year = r"regexp_replace(upper(tidy), '/(\d\d)( |$)', '/20\1\2')"
    return rf"""([CASE
        WHEN regexp_full_match(tidy, '\d{{6}}') THEN try_strptime('20' || tidy, '%Y%m%d')
        WHEN regexp_full_match(tidy, '(?i)\d\d?/\d\d?/\d\d(\d\d)?( \d\d?:\d\d [AP]M)?')
            THEN try_strptime({with_full_year}, ['%m/%d/%Y', '%m/%d/%Y %I:%M %p'])
        END FOR tidy IN [{collapse_whitespace(expr)}]])[1]"""


def _time_backfill_sql(entity: str, column: str) -> str:
    backfilled_sql = TYPED_TABLE_QUERIES[entity].replace(
        time(column), f"coalesce({time(column)}, {_parse_extra_time_formats(column)})"
    )
    return f"""
        SELECT '{entity}' AS entity, a.{KEYS[entity]} AS business_key, b.{column}::TIMESTAMP AS old_time,
            a.{column}::TIMESTAMP AS new_time, a IS DISTINCT FROM b AS changed,
            coalesce(new_time = {EPOCH}, true) AS still_missing
        FROM ({backfilled_sql}) a JOIN ({TYPED_TABLE_QUERIES[entity]}) b ON a.{KEYS[entity]} = b.{KEYS[entity]}
        WHERE changed OR still_missing"""


TIME_COLUMNS = {
    "customers": "dob",
    "accounts": "opened_at",
    "transactions": "ts",
    "logins": "ts",
}
BACKFILL_UNREADABLE_TIMES = " UNION ALL ".join(
    _time_backfill_sql(*pair) for pair in TIME_COLUMNS.items()
)
