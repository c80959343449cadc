"""DuckDB reference SQL for the reporting queries."""

from __future__ import annotations

from bankloom.functions.sql import EPOCH, folded, total
from bankloom.plans.cleaning.sql import (
    CLEAN_CUSTOMERS,
    CLEAN_MERCHANTS,
    CLEAN_TRANSACTIONS,
    LATEST_FIRST,
    PAYMENTS,
    POSTED,
    account_versions,
    typed_table_ctes,
)

ENRICH_TRANSACTIONS = f"""
    WITH {typed_table_ctes("transactions", "accounts", "customers", "branches", "merchants")}
    SELECT txn_id, ts, amount, t.status, payer.customer_id AS src_customer_id, kyc_status AS src_kyc_status,
        b.name AS src_branch_name, payee.customer_id AS dst_customer_id, m.name AS merchant_name,
        category AS merchant_category
    FROM transactions t LEFT JOIN accounts payer ON payer.account_id = src_account_id
    LEFT JOIN customers c ON c.customer_id = payer.customer_id LEFT JOIN branches b ON b.branch_id = payer.branch_id
    LEFT JOIN accounts payee ON payee.account_id = dst_account_id LEFT JOIN merchants m USING (merchant_id)"""

LOGIN_BEFORE_TRANSACTION = f"""
    WITH {typed_table_ctes("transactions", "accounts", "logins", "devices", "geos")},
    visits AS (
        SELECT * FROM logins WHERE {folded("result")} = 'SUCCESS' AND ts <> {EPOCH}
        QUALIFY login_id = max(login_id) OVER (PARTITION BY customer_id, ts)),
    paid AS (
        SELECT txn_id, ts, customer_id FROM transactions LEFT JOIN accounts ON account_id = src_account_id
        WHERE ts <> {EPOCH})
    SELECT txn_id, p.customer_id, login_id, date_diff('second', v.ts, p.ts) AS seconds_since, os AS device_os,
        city AS login_city
    FROM paid p ASOF LEFT JOIN visits v ON v.customer_id = p.customer_id AND v.ts <= p.ts
    LEFT JOIN devices USING (device_id) LEFT JOIN geos USING (geo_id)"""

ACCOUNT_HISTORY = f"""
    WITH loads AS (
        SELECT account_id, ingest_ts, customer_id, balance, {folded("status")} AS status, branch_id
        FROM ({account_versions()})
        QUALIFY row_number() OVER (PARTITION BY account_id, ingest_ts ORDER BY {LATEST_FIRST}) = 1),
    starts AS (
        SELECT * FROM loads QUALIFY (customer_id, balance, status, branch_id) IS DISTINCT FROM
            lag((customer_id, balance, status, branch_id)) OVER (PARTITION BY account_id ORDER BY ingest_ts))
    SELECT account_id, row_number() OVER account::INT AS version_no, customer_id, balance, status, branch_id,
        ingest_ts AS valid_from, lead(ingest_ts) OVER account AS valid_to
    FROM starts WINDOW account AS (PARTITION BY account_id ORDER BY ingest_ts)"""

CUSTOMER_OVERVIEW = f"""
    WITH {typed_table_ctes("customers", "accounts", "logins")},
    held AS (SELECT customer_id, count(*) AS n, sum(balance) AS balance FROM accounts GROUP BY ALL),
    paid AS (
        SELECT customer_id, count(*) AS n, sum(amount) AS amount
        FROM ({PAYMENTS}) JOIN accounts ON account_id = src_account_id GROUP BY ALL),
    visits AS (
        SELECT customer_id, count(*) AS n, count(DISTINCT nullif(device_id, 'NONE')) AS devices,
            max(nullif(ts, {EPOCH})) AS last_login_ts
        FROM logins GROUP BY ALL)
    SELECT customer_id, kyc_status, coalesce(held.n, 0) AS account_count, {total("balance")} AS total_balance,
        coalesce(paid.n, 0) AS payment_count, {total("amount")} AS paid_amount, coalesce(visits.n, 0) AS login_count,
        coalesce(devices, 0) AS device_count, last_login_ts
    FROM customers LEFT JOIN held USING (customer_id) LEFT JOIN paid USING (customer_id)
    LEFT JOIN visits USING (customer_id)"""

DAILY_ACCOUNT_FLOWS = f"""
    WITH moves AS ({POSTED} AND amount IS NOT NULL),
    sides(account_id, ts, paid, received) AS (
        SELECT src_account_id, ts, amount, NULL FROM moves
        UNION ALL SELECT dst_account_id, ts, NULL, amount FROM moves),
    days AS (
        SELECT account_id, ts::DATE AS flow_date, count(paid) AS out_count, {total("sum(paid)")} AS out_amount,
            count(received) AS in_count, {total("sum(received)")} AS in_amount
        FROM sides WHERE account_id <> 'NONE' GROUP BY ALL)
    SELECT *, {total("sum(in_amount - out_amount) OVER (PARTITION BY account_id ORDER BY flow_date)")} AS running_net
    FROM days"""

MERCHANT_SPEND_SUMMARY = f"""
    WITH spend AS (
        SELECT strftime(ts, '%Y-%m') AS period, coalesce(category, '(unknown)') AS trade, merchant_id, amount,
            nullif(src_account_id, 'NONE') AS payer
        FROM ({POSTED} AND amount IS NOT NULL AND merchant_id <> 'NONE')
        LEFT JOIN ({CLEAN_MERCHANTS}) USING (merchant_id)),
    totals AS (
        SELECT period, trade, count(*) AS txn_count, sum(amount) AS amount, count(DISTINCT payer) AS account_count
        FROM spend GROUP BY ROLLUP (period, trade)),
    leaders AS (
        SELECT * FROM (
            SELECT period, trade, merchant_id, sum(amount) AS takings FROM spend
            GROUP BY merchant_id, ROLLUP (period, trade))
        QUALIFY row_number() OVER (PARTITION BY period, trade ORDER BY takings DESC, merchant_id) = 1)
    SELECT coalesce(t.period, '(all)') AS spend_month, coalesce(t.trade, '(all)') AS category, txn_count,
        {total("amount")} AS total_amount, account_count, merchant_id AS top_merchant_id
    FROM totals t JOIN leaders l ON t.period IS NOT DISTINCT FROM l.period AND t.trade IS NOT DISTINCT FROM l.trade"""

BRANCH_KYC_EXPOSURE = f"""
    WITH {typed_table_ctes("branches", "accounts", "customers")}
    SELECT coalesce(b.branch_id, '(unknown)') AS branch_id, b.name AS branch_name, count(account_id) AS account_count,
        count(DISTINCT customer_id) AS customer_count, {total("sum(balance)")} AS total_balance,
        count(DISTINCT customer_id) FILTER (kyc_status IS DISTINCT FROM 'VERIFIED') AS unverified_customers,
        {total("sum(balance) FILTER (kyc_status IS DISTINCT FROM 'VERIFIED')")} AS unverified_balance
    FROM accounts a JOIN customers USING (customer_id) FULL JOIN branches b ON a.branch_id = b.branch_id
    GROUP BY 1, 2"""

EXPORT_CUSTOMERS_SORTED = f"""
    SELECT customer_id, name, row_number() OVER (ORDER BY customer_id) AS position FROM ({CLEAN_CUSTOMERS})"""

AUDIT_SAMPLE_TRANSACTIONS = f"""
    SELECT *, count(*) OVER (PARTITION BY channel, txn_month) AS stratum_rows
    FROM (
        SELECT txn_id, coalesce({folded("channel")}, 'NONE') AS channel,
            date_trunc('month', ts)::DATE AS txn_month, amount
        FROM ({CLEAN_TRANSACTIONS}))
    QUALIFY row_number() OVER (PARTITION BY channel, txn_month ORDER BY sha256(txn_id)) <= ceil(stratum_rows / 100)"""

BRANCH_MONTH_END_BALANCES = f"""
    WITH history AS ({ACCOUNT_HISTORY}),
    days AS (
        SELECT branch_id,
            unnest(generate_series(min(valid_from)::DATE, (SELECT max(valid_from)::DATE FROM history), INTERVAL 1 DAY))
                AS day
        FROM history GROUP BY branch_id),
    months AS (SELECT DISTINCT branch_id, last_day(day) AS month_end FROM days),
    balances AS (
        SELECT m.*, count(account_id) AS account_count, {total("sum(balance)")} AS total_balance
        FROM months m LEFT JOIN history h ON h.branch_id IS NOT DISTINCT FROM m.branch_id
            AND valid_from::DATE <= month_end AND coalesce(valid_to::DATE > month_end, true)
        GROUP BY ALL)
    SELECT *, total_balance - lag(total_balance, 1, 0) OVER (PARTITION BY branch_id ORDER BY month_end)
        AS balance_change
    FROM balances"""
