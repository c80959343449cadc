"""DuckDB reference SQL for the monitoring checks. These queries join rows pairwise, so they only suit small tables."""

from __future__ import annotations

from bankloom.functions.sql import EPOCH, folded, json_number, total
from bankloom.plans.changes.sql import REPLAY_CHANGE_LOG, image_columns
from bankloom.plans.cleaning.sql import (
    CLEAN_GEOS,
    CLEAN_LOGINS,
    PAYMENTS,
    TRANSFERS,
    typed_table_ctes,
)
from bankloom.plans.reporting.sql import ACCOUNT_HISTORY

_ACCOUNT_PAYMENTS = f"{PAYMENTS} AND src_account_id <> 'NONE'"
_LOGIN_ATTEMPTS = f"""
    SELECT *, {folded("result")} AS outcome FROM ({CLEAN_LOGINS}) WHERE ts <> {EPOCH} AND customer_id <> 'NONE'"""

DOUBLE_CHARGES = f"""
    SELECT txn_id, lag(txn_id) OVER charge AS previous_txn_id, src_account_id, merchant_id, amount,
        date_diff('second', lag(ts) OVER charge, ts) AS gap_seconds
    FROM ({_ACCOUNT_PAYMENTS}) WHERE merchant_id <> 'NONE'
    WINDOW charge AS (PARTITION BY src_account_id, merchant_id, amount ORDER BY ts, txn_id) QUALIFY gap_seconds <= 60"""

DORMANT_ACCOUNT_REACTIVATIONS = f"""
    WITH paid AS ({_ACCOUNT_PAYMENTS}),
    wakeups AS (
        SELECT txn_id, src_account_id, ts,
            lag(ts) OVER (PARTITION BY src_account_id ORDER BY ts, txn_id) AS previous_ts,
            (date_diff('second', previous_ts, ts) // 86400)::INT AS idle_days
        FROM paid QUALIFY idle_days >= 60)
    SELECT w.*, {total("sum(amount)")} AS week_amount FROM wakeups w
    JOIN paid p ON p.src_account_id = w.src_account_id AND p.ts >= w.ts AND p.ts < w.ts + INTERVAL 7 DAY GROUP BY ALL"""

SPLIT_CASH_PAYMENTS = f"""
    WITH cash AS ({_ACCOUNT_PAYMENTS} AND amount < 10000 AND {folded("channel")} = 'CASH')
    SELECT txn_id, src_account_id, ts, count(*) OVER recent AS window_count,
        {total("sum(amount) OVER recent")} AS window_amount
    FROM cash WINDOW recent AS (PARTITION BY src_account_id ORDER BY ts RANGE INTERVAL 72 HOUR PRECEDING)
    QUALIFY window_count >= 3 AND window_amount > 10000"""

RAPID_PASS_THROUGH = f"""
    WITH moves AS ({TRANSFERS})
    SELECT i.txn_id, i.dst AS account_id, i.ts, i.amount AS in_amount, count(*) AS out_count,
        {total("sum(o.amount)")} AS out_amount
    FROM moves i JOIN moves o ON o.src = i.dst AND o.ts > i.ts AND o.ts <= i.ts + INTERVAL 24 HOUR
    WHERE i.amount >= 5000 GROUP BY 1, 2, 3, 4 HAVING out_amount >= 0.9 * i.amount"""

LARGE_TRANSFERS_TO_NEW_PAYEES = f"""
    SELECT txn_id, src AS src_account_id, dst AS dst_account_id, ts, amount, count(*) OVER earlier AS earlier_count,
        {total("sum(amount) OVER earlier")} AS earlier_amount
    FROM ({TRANSFERS})
    WINDOW earlier AS (PARTITION BY src ORDER BY ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY amount >= 5000 AND earlier_count >= 3 AND amount * earlier_count > 5 * earlier_amount
        AND row_number() OVER (PARTITION BY src, dst ORDER BY ts, txn_id) = 1"""

UNUSUAL_PAYMENT_AMOUNTS = f"""
    WITH paid AS ({_ACCOUNT_PAYMENTS}),
    medians AS (
        SELECT src_account_id, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
        FROM paid GROUP BY 1 HAVING count(*) >= 20),
    usual AS (
        SELECT src_account_id, median_amount,
            list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2]::DECIMAL(10,2) AS spread
        FROM paid JOIN medians USING (src_account_id) GROUP BY 1, 2)
    SELECT txn_id, src_account_id, amount, median_amount, spread
    FROM paid JOIN usual USING (src_account_id) WHERE amount > median_amount + 10 * spread"""

PAYMENTS_FROM_BLOCKED_ACCOUNTS = f"""
    SELECT txn_id, src_account_id, ts, amount, h.status AS account_status, valid_from
    FROM ({PAYMENTS}) JOIN ({ACCOUNT_HISTORY}) h ON account_id = src_account_id
    WHERE h.status IN ('FROZEN', 'CLOSED') AND valid_from <= ts AND (valid_to IS NULL OR valid_to > ts)"""

IMPOSSIBLE_TRAVEL = f"""
    SELECT login_id, lag(login_id) OVER visits AS previous_login_id, customer_id,
        date_diff('second', lag(ts) OVER visits, ts) AS gap_seconds,
        2 * 6371 * asin(sqrt(least(1, sin(radians(lat - lag(lat) OVER visits) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(lag(lat) OVER visits)) * sin(radians(lon - lag(lon) OVER visits) / 2) ^ 2
        ))) AS distance_km
    FROM ({_LOGIN_ATTEMPTS}) JOIN ({CLEAN_GEOS}) USING (geo_id)
    WHERE outcome = 'SUCCESS' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    WINDOW visits AS (PARTITION BY customer_id ORDER BY ts, login_id)
    QUALIFY distance_km > 500 AND distance_km > gap_seconds / 4"""

SUCCESS_AFTER_FAILED_LOGINS = f"""
    WITH attempts AS ({_LOGIN_ATTEMPTS}),
    successes AS (
        SELECT *, CASE WHEN device_id <> 'NONE' THEN ts = min(ts) OVER (PARTITION BY customer_id, device_id) END
            AS new_device
        FROM attempts WHERE outcome = 'SUCCESS')
    SELECT s.login_id, s.customer_id, s.device_id, s.ts, count(*) AS failures, new_device FROM successes s
    JOIN attempts f ON f.customer_id = s.customer_id AND f.ts >= s.ts - INTERVAL 10 MINUTE AND f.ts < s.ts
    WHERE f.outcome IN ('FAILURE', 'LOCKED') GROUP BY ALL HAVING failures >= 3"""

SCREEN_CUSTOMERS_EXACT = f"""
    WITH {typed_table_ctes("customers", "sanctions")}
    SELECT customer_id, sanction_id, name, list_name, {folded("risk_level")} AS risk_level
    FROM customers JOIN sanctions ON name = entity_name"""


def _name_variants(name_col: str) -> str:
    return f"lower({name_col}) AS plain, array_to_string(list_sort(string_split(lower({name_col}), ' ')), ' ') AS sorted"


def _edit_distance(a: str, b: str) -> str:
    """Build a Levenshtein distance expression. DuckDB counts edits in bytes, so each character is first mapped to one byte."""
    alphabet = (
        f"array_to_string(list_sort(list_distinct(string_split({a} || {b}, ''))), '')"
    )
    single_bytes = "array_to_string([chr(i::INT) FOR i IN range(1, 128)], '')"
    mapped = ", ".join(
        f"translate({text}, {alphabet}, {single_bytes})" for text in (a, b)
    )
    is_ascii = f"strlen({a} || {b}) = length({a} || {b})"
    return f"CASE WHEN {is_ascii} THEN levenshtein({a}, {b}) ELSE levenshtein({mapped}) END"


SCREEN_CUSTOMERS_FUZZY = f"""
    WITH {typed_table_ctes("customers", "sanctions")}
    SELECT customer_id, sanction_id, name AS customer_name, entity_name,
        least({_edit_distance("c.plain", "s.plain")}, {_edit_distance("c.sorted", "s.sorted")})::INT AS distance
    FROM (SELECT *, {_name_variants("name")} FROM customers) c
    JOIN (SELECT *, {_name_variants("entity_name")} FROM sanctions) s
        ON length(c.plain) BETWEEN length(s.plain) - 2 AND length(s.plain) + 2
    WHERE distance <= 2"""

CURRENT_ALERTS = f"""
    SELECT {image_columns("alert_id", "case_id", "entity_type", "entity_id", "reason_code", "created_ts")},
        {json_number("image", "RISK_SCORE", "DOUBLE")} AS risk_score
    FROM (SELECT row_image AS image FROM ({REPLAY_CHANGE_LOG}) WHERE table_name = 'ALERTS')"""

ALERT_CASE_QUEUE = f"""
    SELECT *, row_number() OVER (ORDER BY top_score DESC NULLS LAST, opened_at NULLS LAST, case_id) AS queue_position
    FROM (
        SELECT case_id, count(*) AS alert_count, count(DISTINCT entity_id) AS entity_count,
            list_sort(list_distinct(list(reason_code))) AS reasons, max(risk_score) AS top_score,
            min(created_ts) AS opened_at
        FROM ({CURRENT_ALERTS}) WHERE case_id IS NOT NULL GROUP BY case_id)"""

RAISE_CUSTOMER_ALERTS = f"""
    WITH {typed_table_ctes("customers", "accounts")},
    laundering AS (
        SELECT txn_id, src_account_id AS account_id FROM ({SPLIT_CASH_PAYMENTS})
        UNION SELECT txn_id, account_id FROM ({RAPID_PASS_THROUGH})),
    findings(entity_id, reason_code, evidence_id) AS (
        SELECT customer_id, 'SANCTION_HIT', sanction_id FROM ({SCREEN_CUSTOMERS_FUZZY})
        UNION SELECT customer_id, 'AML', txn_id FROM laundering JOIN accounts USING (account_id)
        UNION SELECT customer_id, 'FRAUD', login_id FROM ({SUCCESS_AFTER_FAILED_LOGINS})
        UNION SELECT customer_id, 'KYC_FAIL', customer_id FROM customers WHERE kyc_status = 'REFUSED')
    SELECT 'AL-' || reason_code || '-' || entity_id AS alert_id, case_id, entity_id, reason_code,
        count(*) AS evidence_count, min(evidence_id) AS first_evidence_id
    FROM findings
    LEFT JOIN (SELECT entity_id, min(case_id) AS case_id FROM ({CURRENT_ALERTS}) GROUP BY ALL) USING (entity_id)
    WHERE entity_id IN (SELECT customer_id FROM customers) GROUP BY ALL"""
