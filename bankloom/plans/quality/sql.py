"""DuckDB SQL reference implementations of the data quality queries."""

from __future__ import annotations

from bankloom.functions.sql import (
    EPOCH,
    folded,
    number,
    collapse_whitespace,
    strptime,
    time,
    total,
    trim_whitespace,
)
from bankloom.plans.cleaning.sql import (
    CLEAN_CUSTOMERS,
    CLEAN_TRANSACTIONS,
    COLUMNS,
    FIRST_GEOS,
    KEYS,
    LATEST_FIRST,
    LINEAGE,
    TYPED_TABLE_QUERIES,
    cleaned_rows,
    merged_customers,
    raw_rows,
    typed_table_ctes,
)


def _violations_sql(entity: str) -> str:
    checks = ", ".join(
        f"{{column_name: '{n}', raw_value: raw_{n}, rule: rule_{n}}}"
        for n in COLUMNS[entity]
    )
    row_filter = (
        f"{KEYS[entity]} IS NOT NULL" if entity in ("customers", "geos") else "true"
    )
    return f"""
        SELECT * FROM (
            SELECT '{entity}' AS entity, {LINEAGE}, unnest([{checks}], recursive := true)
            FROM ({cleaned_rows(entity)}) WHERE {row_filter})
        WHERE rule IS NOT NULL"""


RAW_RULE_VIOLATIONS = " UNION ALL ".join(_violations_sql(entity) for entity in COLUMNS)

ORPHAN_ACCOUNTS = f"""
    SELECT {LINEAGE}, account_id, customer_id,
        CASE WHEN customer_id IN (SELECT {folded("customer_id")} FROM raw_customers)
            THEN 'customer_rejected' ELSE 'customer_unknown' END AS reason
    FROM ({cleaned_rows("accounts")}) ANTI JOIN ({CLEAN_CUSTOMERS}) USING (customer_id)
    WHERE customer_id IS NOT NULL"""

_ALL_RAW_ROWS = " UNION ALL ".join(
    f"SELECT '{entity}' AS entity, {LINEAGE}, [{', '.join(columns)}] AS own FROM ({raw_rows(entity)})"
    for entity, columns in COLUMNS.items()
)

STRICT_LOAD_VERDICTS = f"""
    WITH bad AS (
        SELECT entity, {LINEAGE} FROM ({RAW_RULE_VIOLATIONS})
        UNION SELECT 'accounts', {LINEAGE} FROM ({ORPHAN_ACCOUNTS}))
    SELECT entity, ingest_ts, source_file, count(*) AS row_count, count(bad.rownum_in_file) AS bad_rows,
        min(bad.rownum_in_file) AS first_bad_rownum, bad_rows = 0 AS accepted
    FROM ({_ALL_RAW_ROWS}) LEFT JOIN bad USING (entity, {LINEAGE}) GROUP BY 1, 2, 3"""

DUPLICATE_BUSINESS_KEYS = f"""
    SELECT entity, {folded("own[1]")} AS business_key, count(*) AS row_count, count(DISTINCT own[2:]) AS variants,
        count(DISTINCT (ingest_ts, source_file)) AS loads,
        min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
    FROM ({_ALL_RAW_ROWS}) WHERE business_key IS NOT NULL GROUP BY 1, 2 HAVING row_count > 1"""

DUPLICATE_LOADS = f"""
    SELECT entity, ingest_ts, source_file, len(content) AS row_count,
        first(ingest_ts) OVER copies AS original_ingest_ts, first(source_file) OVER copies AS original_source_file
    FROM (
        SELECT entity, ingest_ts, source_file, list((rownum_in_file, own) ORDER BY rownum_in_file) AS content
        FROM ({_ALL_RAW_ROWS}) GROUP BY ALL)
    WINDOW copies AS (PARTITION BY entity, content ORDER BY ingest_ts, source_file)
    QUALIFY row_number() OVER copies > 1"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, '{name}' AS column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
        count(*) FILTER (tidy = '') AS blank_count, count(*) FILTER (tidy NOT IN ('', cell)) AS padded_count,
        count(DISTINCT cell) AS distinct_count, count(DISTINCT nullif(upper(tidy), '')) AS folded_count,
        coalesce(max(length(cell)), 0)::INT AS max_length
    FROM (SELECT nullif({name}, '') AS cell, {trim_whitespace("cell")} AS tidy FROM raw_{entity})"""
    for entity, columns in COLUMNS.items()
    for name in columns
)

TIME_FALLBACK_AUDIT = rf"""
    WITH written(entity, ingest_ts, cell) AS (
        SELECT 'customers', ingest_ts, dob FROM raw_customers
        UNION ALL SELECT 'accounts', ingest_ts, opened_at FROM raw_accounts
        UNION ALL SELECT 'transactions', ingest_ts, ts FROM raw_transactions
        UNION ALL SELECT 'logins', ingest_ts, ts FROM raw_logins)
    SELECT entity, ingest_ts::DATE AS ingest_date, count(*) - count(text) AS missing,
        count(text) - count(parsed) AS unreadable, count(parsed) AS readable,
        count(parsed) FILTER (regexp_matches(text, '^\d\d?[/-]\d\d?[/-]\d{{4}}')
            AND parsed <> {strptime("text", ["%d/%m/%Y", "%d-%m-%Y"])}) AS ambiguous,
        min(parsed) AS earliest, max(parsed) AS latest
    FROM (SELECT *, {collapse_whitespace("cell")} AS text, {time("cell")} AS parsed FROM written) GROUP BY ALL"""

_CLEANING_LOG_STRUCTS = ", ".join(
    f"{{column_name: '{name}', raw_value: raw_{name}, clean_value: {name}::VARCHAR}}"
    for name in (
        "customer_id",
        "name",
        "dob",
        "kyc_status",
        "email",
        "phone",
        "address",
        "zip",
    )
)

CUSTOMER_CLEANING_LOG = f"""
    SELECT * FROM (SELECT {LINEAGE}, unnest([{_CLEANING_LOG_STRUCTS}], recursive := true) FROM ({cleaned_rows("customers")}))
    WHERE raw_value IS DISTINCT FROM clean_value"""

IGNORED_CUSTOMER_CORRECTIONS = f"""
    WITH sent AS (
        SELECT {LINEAGE}, customer_id, name, nullif(kyc_status, 'NONE') AS kyc_status, nullif(email, 'none') AS email,
            phone, address
        FROM ({cleaned_rows("customers")}) WHERE zip IS NOT NULL),
    latest AS (
        FROM sent UNPIVOT (latest_value FOR column_name IN (name, kyc_status, email, phone, address))
        QUALIFY row_number() OVER (PARTITION BY customer_id, column_name ORDER BY {LATEST_FIRST}) = 1),
    kept AS (FROM ({CLEAN_CUSTOMERS}) UNPIVOT (kept_value FOR column_name IN (name, kyc_status, email, phone, address)))
    SELECT customer_id, column_name, kept_value, latest_value, ingest_ts AS latest_ingest_ts
    FROM kept JOIN latest USING (customer_id, column_name) WHERE kept_value <> latest_value"""

COMPARE_DUPLICATE_POLICIES = f"""
    SELECT account_id, count(*) AS row_count,
        first(balance ORDER BY {LINEAGE}) FILTER (balance IS NOT NULL) AS first_filled,
        first(balance ORDER BY {LINEAGE}) AS first_row, last(balance ORDER BY {LINEAGE}) AS last_row,
        last(balance ORDER BY {LINEAGE}) FILTER (appearance = 1) AS last_distinct
    FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id, balance ORDER BY {LINEAGE}) AS appearance
        FROM (SELECT {LINEAGE}, {folded("account_id")} AS account_id, {number("balance")} AS balance FROM raw_accounts)
        WHERE account_id IS NOT NULL)
    GROUP BY account_id
    HAVING first_filled IS DISTINCT FROM first_row OR first_row IS DISTINCT FROM last_row
        OR last_row IS DISTINCT FROM last_distinct"""

RECONCILE_TRANSACTION_LOADS = f"""
    WITH repeats AS (
        SELECT *, row_number() OVER (PARTITION BY is_bad, {", ".join(COLUMNS["transactions"])} ORDER BY {LINEAGE}) > 1
            AS is_repeat
        FROM ({cleaned_rows("transactions")})),
    fates AS (
        SELECT *, CASE WHEN is_bad THEN 'rejected' WHEN is_repeat THEN 'repeated'
            WHEN row_number() OVER (PARTITION BY is_bad, is_repeat, txn_id ORDER BY {LATEST_FIRST}) = 1 THEN 'kept'
            ELSE 'superseded' END AS fate
        FROM repeats)
    SELECT ingest_ts, source_file, count(*) AS raw_rows, count(*) FILTER (fate = 'rejected') AS rejected_rows,
        count(*) FILTER (fate = 'repeated') AS repeated_rows, count(*) FILTER (fate = 'superseded') AS superseded_rows,
        count(*) FILTER (fate = 'kept') AS kept_rows, {total("sum(amount) FILTER (fate = 'kept')")} AS kept_amount
    FROM fates GROUP BY ALL"""

LATE_TRANSACTION_ARRIVALS = f"""
    SELECT *, sum(txn_count) OVER (PARTITION BY txn_date ORDER BY delay_days)
        / sum(txn_count) OVER (PARTITION BY txn_date) AS arrived_share
    FROM (
        SELECT ts::DATE AS txn_date, (arrived::DATE - ts::DATE)::INT AS delay_days, count(*) AS txn_count
        FROM ({CLEAN_TRANSACTIONS})
        JOIN (SELECT {folded("txn_id")} AS txn_id, min(ingest_ts) AS arrived FROM raw_transactions GROUP BY 1)
            USING (txn_id)
        WHERE ts <> {EPOCH} GROUP BY ALL)"""

_FOREIGN_KEYS = [
    ("accounts", "branch_id", "branches"),
    ("transactions", "src_account_id", "accounts"),
    ("transactions", "dst_account_id", "accounts"),
    ("transactions", "merchant_id", "merchants"),
    ("logins", "customer_id", "customers"),
    ("logins", "device_id", "devices"),
    ("logins", "geo_id", "geos"),
]

DANGLING_REFERENCES = f"WITH {typed_table_ctes(*COLUMNS)} " + " UNION ALL ".join(
    f"""
    SELECT '{child}.{column}' AS link, {column} AS missing_id, count(*) AS child_rows,
        min({KEYS[child]}) AS first_child_id
    FROM {child} WHERE {column} <> 'NONE' AND {column} NOT IN (SELECT {KEYS[parent]} FROM {parent}) GROUP BY ALL"""
    for child, column, parent in _FOREIGN_KEYS
)

LOAD_VOLUME_ANOMALIES = f"""
    WITH days AS (
        SELECT *, (ingest_date - lag(ingest_date) OVER (PARTITION BY entity ORDER BY ingest_date))::INT AS pause_days
        FROM (SELECT entity, ingest_ts::DATE AS ingest_date, count(*) AS row_count FROM ({_ALL_RAW_ROWS}) GROUP BY ALL))
    SELECT *, median(row_count) OVER recent AS usual_rows, median(pause_days) OVER recent AS usual_pause_days, CASE
        WHEN pause_days >= 2 * usual_pause_days THEN 'late' WHEN row_count <= usual_rows / 2 THEN 'low'
        WHEN row_count >= 2 * usual_rows THEN 'high' ELSE 'normal' END AS verdict
    FROM days WINDOW recent AS (PARTITION BY entity ORDER BY ingest_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)"""


def _rejection_reasons_sql(entity: str) -> str:
    """Build a query that returns one ``(id, column_name, rule)`` row per rejection reason."""

    def unnest_checks(source_sql: str, columns: list[str]) -> str:
        checks = ", ".join(
            f"{{column_name: '{name}', rule: rule_{name}}}" for name in columns
        )
        return f"SELECT {KEYS[entity]} AS id, unnest([{checks}], recursive := true) FROM ({source_sql})"

    columns = list(COLUMNS[entity])
    if entity == "customers":
        return f"""
            {unnest_checks(cleaned_rows(entity), ["zip"])} WHERE customer_id IS NOT NULL
            UNION ALL {unnest_checks(merged_customers(), columns)}"""
    if entity == "accounts":
        return f"""
            {unnest_checks(cleaned_rows(entity), columns)} UNION ALL SELECT account_id, 'customer_id', 'unknown_parent'
            FROM ({cleaned_rows(entity)}) ANTI JOIN ({CLEAN_CUSTOMERS}) USING (customer_id) WHERE NOT is_bad"""
    return unnest_checks(
        FIRST_GEOS if entity == "geos" else cleaned_rows(entity), columns
    )


QUARANTINE_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, column_name, rule, count(*) AS rejected_rows, count(DISTINCT id) AS affected_keys,
        count(DISTINCT id) FILTER ({key} IS NULL) AS lost_keys
    FROM ({_rejection_reasons_sql(entity)}) LEFT JOIN ({TYPED_TABLE_QUERIES[entity]}) ON id = {key} WHERE rule IS NOT NULL GROUP BY ALL"""
    for entity, key in KEYS.items()
)
