"""DuckDB SQL reference implementations of the network analysis queries."""

from __future__ import annotations

from bankloom.functions.sql import folded
from bankloom.plans.cleaning.sql import (
    CLEAN_ACCOUNTS,
    CLEAN_CUSTOMERS,
    CLEAN_LOGINS,
    TRANSFERS,
)
from bankloom.plans.monitoring.sql import CURRENT_ALERTS, SCREEN_CUSTOMERS_EXACT


def _connected_components_ctes(customer_items_sql: str) -> str:
    """Build CTEs ending in ``groups``, which maps each customer to the lowest ID reachable via shared ``item`` values."""
    return f"""
        holdings AS MATERIALIZED ({customer_items_sql}),
        stars AS MATERIALIZED (
            SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY item) AS b
            FROM holdings WHERE item IS NOT NULL),
        links AS MATERIALIZED (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
        reach(customer_id, root) AS (
            SELECT customer_id, customer_id FROM holdings
            UNION SELECT b, root FROM reach JOIN links ON a = customer_id WHERE root < b),
        groups AS (SELECT customer_id, min(root) AS root FROM reach GROUP BY customer_id)"""


LINK_CUSTOMER_IDENTITIES = f"""
    WITH RECURSIVE customers AS ({CLEAN_CUSTOMERS}),
    {_connected_components_ctes("SELECT customer_id, unnest([phone, CASE WHEN email LIKE '%@%' THEN email END]) AS item FROM customers")}
    SELECT customer_id, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size FROM groups"""

DEVICE_SHARING_RINGS = f"""
    WITH RECURSIVE logins AS (SELECT * FROM ({CLEAN_LOGINS}) WHERE {folded("result")} = 'SUCCESS'),
    uses AS (SELECT DISTINCT customer_id, device_id AS item FROM logins WHERE 'NONE' NOT IN (customer_id, device_id)),
    {_connected_components_ctes("FROM uses")},
    shared AS (SELECT root, item FROM holdings JOIN groups USING (customer_id) GROUP BY ALL HAVING count(*) > 1)
    SELECT customer_id, root AS ring_id, count(*) OVER (PARTITION BY root) AS ring_size, shared_devices
    FROM groups JOIN (SELECT root, count(*) AS shared_devices FROM shared GROUP BY root) USING (root)"""

_PAGERANK_ITERATION_CTES = ", ".join(f"""
    scores_{i + 1} AS MATERIALIZED (
        SELECT node, n, sends, 0.15 / n + 0.85 * (coalesce(received, 0)
            + sum(CASE WHEN sends THEN 0 ELSE before.score END) OVER () / n) AS score
        FROM scores_{i} before LEFT JOIN (
            SELECT dst, sum(score * share) AS received FROM scores_{i} JOIN links ON src = node GROUP BY dst
        ) ON dst = node)""" for i in range(20))

RANK_ACCOUNTS_BY_FLOW = f"""
    WITH links AS MATERIALIZED (
        SELECT src, dst, amount / sum(amount) OVER (PARTITION BY src) AS share FROM ({TRANSFERS})),
    scores_0 AS MATERIALIZED (
        SELECT node, count(*) OVER () AS n, node IN (SELECT src FROM links) AS sends, 1 / n AS score
        FROM (SELECT src AS node FROM links UNION SELECT dst FROM links)),
    {_PAGERANK_ITERATION_CTES}
    SELECT node AS account_id, score FROM scores_20"""

WATCH_LIST_EXPOSURE_HOPS = f"""
    WITH RECURSIVE moves AS MATERIALIZED ({TRANSFERS}),
    reach(account_id, hops, origin_account_id) USING KEY (account_id) AS (
        SELECT account_id, 0, account_id
        FROM ({CLEAN_ACCOUNTS}) SEMI JOIN ({SCREEN_CUSTOMERS_EXACT}) USING (customer_id)
        UNION ALL
        SELECT dst, min(hops) + 1, min(origin_account_id) FROM reach JOIN moves ON src = account_id
        WHERE dst NOT IN (SELECT account_id FROM recurring.reach) GROUP BY dst)
    SELECT * FROM reach"""

TRACE_FUNDS_FROM_ALERTS = f"""
    WITH RECURSIVE moves AS MATERIALIZED ({TRANSFERS} AND amount >= 5000),
    origins AS (
        SELECT account_id FROM ({CLEAN_ACCOUNTS}) WHERE customer_id IN (SELECT entity_id FROM ({CURRENT_ALERTS}))),
    trails AS (
        SELECT * FROM moves WHERE src IN (FROM origins)
        UNION SELECT moves.* FROM trails JOIN moves ON moves.src = trails.dst AND moves.ts > trails.ts)
    SELECT dst AS account_id, ts AS reached_at, txn_id AS via_txn_id FROM trails WHERE dst NOT IN (FROM origins)
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY ts, txn_id) = 1"""

ROUND_TRIP_TRANSFERS = f"""
    WITH RECURSIVE moves AS MATERIALIZED ({TRANSFERS} AND amount >= 5000),
    trails(txn_path, senders, reached, started_at, ended_at, least_amount) AS (
        SELECT txn_id, [src], dst, ts, ts, amount FROM moves
        UNION ALL
        SELECT txn_path || '>' || txn_id, list_append(senders, src), dst, started_at, ts, least(least_amount, amount)
        FROM trails JOIN moves ON src = reached AND ts > ended_at AND ts <= started_at + INTERVAL 72 HOUR
        WHERE len(senders) < 4 AND NOT list_contains(senders, src))
    SELECT txn_path, reached AS account_id, len(senders)::INT AS legs, started_at, ended_at, least_amount
    FROM trails WHERE reached = senders[1]"""
