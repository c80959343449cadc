"""DuckDB SQL that defines the expected results of the loading queries."""

from __future__ import annotations

from bankloom.entities import FILE_COLUMNS
from bankloom.functions.sql import decode_lossy, folded, is_number, trim_whitespace
from bankloom.plans.cleaning.sql import (
    CLEAN_TRANSACTIONS,
    COLUMNS,
    LINEAGE,
    TIME_COLUMNS,
    TYPED_TABLE_QUERIES,
)
from bankloom.sources.delimited import NULL_TOKENS

_EXPECTED_COLUMN_VALUES = ", ".join(
    f"('{entity}', {columns})" for entity, columns in FILE_COLUMNS.items()
)

# Splitting a line on quotes puts the unquoted segments at odd (1-based) indexes. Delimiters in those segments are
# replaced with NUL, and an empty segment between two quoted ones represents an escaped (doubled) quote.
DELIVERY_CTES = rf"""
    own_columns(entity, own) AS (VALUES {_EXPECTED_COLUMN_VALUES}),
    decoded AS (
        SELECT *, CASE WHEN line_no = 1 THEN regexp_replace(whole, '^\x{{FEFF}}', '') ELSE whole END AS text,
            regexp_replace(regexp_extract(source_file, '[^/]*$'), '\.[^.]*$', '') AS stem,
            CASE WHEN source_file ILIKE '%.csv' THEN ',' ELSE chr(9) END AS sep
        FROM (SELECT *, {decode_lossy("content")} AS whole FROM file_lines)),
    split AS (
        SELECT *, string_split(array_to_string(list_transform(pieces, lambda piece, place: CASE
                WHEN place % 2 = 0 THEN piece
                WHEN piece = '' AND place > 1 AND place < len(pieces) THEN '"'
                ELSE replace(piece, sep, chr(0)) END), ''), chr(0)) AS cells,
            row_number() OVER (PARTITION BY source_file, delivered_at ORDER BY line_no) AS place_in_file
        FROM (SELECT *, string_split(text, '"') AS pieces FROM decoded WHERE text <> '')),
    headers AS (
        SELECT source_file, delivered_at, stem, cells AS header, [{trim_whitespace("cell")} FOR cell IN cells] AS names
        FROM split WHERE place_in_file = 1),
    records AS (
        SELECT headers.*, line_no, [CASE WHEN cell NOT IN {NULL_TOKENS} THEN cell END FOR cell IN cells] AS cells,
            len(cells) > len(header) OR list_max([length(cell) FOR cell IN cells]) > 4000 AS is_malformed
        FROM split JOIN headers USING (source_file, delivered_at) WHERE place_in_file > 1),
    exports AS (
        SELECT source_file, delivered_at, dense_rank() OVER (PARTITION BY stem ORDER BY delivered_at DESC) AS age
        FROM headers JOIN own_columns ON stem = entity
        WHERE NOT list_contains(names, '') AND list_unique(names) = len(names)),
    exported AS (SELECT * FROM records JOIN exports USING (source_file, delivered_at) WHERE NOT is_malformed)"""

LAND_RAW_FILES = f"""
    WITH {DELIVERY_CTES}
    SELECT entity, delivered_at AS ingest_ts, source_file,
        row_number() OVER (PARTITION BY source_file, delivered_at ORDER BY line_no) AS rownum_in_file,
        [cells[list_position(header, name)] FOR name IN own] AS fields
    FROM records JOIN own_columns ON stem = entity || '_raw'
    WHERE entity <> 'alerts' AND NOT is_malformed AND list_has_all(own, header) AND list_unique(header) = len(header)"""


def landed_rows_sql(entity: str, records_sql: str = LAND_RAW_FILES) -> str:
    """Return SQL for the rows that the landing step appends to an entity's raw table."""
    select_list = ", ".join(
        f"fields[{index}] AS {name}"
        for index, name in enumerate(FILE_COLUMNS[entity], start=1)
    )
    return f"SELECT {LINEAGE}, {select_list} FROM ({records_sql}) WHERE entity = '{entity}'"


REFRESH_STAGING_TABLES = f"""
    WITH {DELIVERY_CTES}
    SELECT stem AS entity,
        list_sort([pair[1] || '=' || pair[2] FOR pair IN list_zip(names, cells) IF pair[2] IS NOT NULL]) AS fields
    FROM exported WHERE age = 1"""

_TRANSACTION_DIFFERS = " OR ".join(
    f"a.{name} IS DISTINCT FROM b.{name}" for name in COLUMNS["transactions"]
)

FILES_TO_TYPED_TRANSACTIONS = f"""
    WITH enlarged AS (SELECT * FROM raw_transactions UNION ALL BY NAME {landed_rows_sql("transactions")})
    SELECT a.*, CASE WHEN b.txn_id IS NULL THEN 'inserted'
        WHEN {_TRANSACTION_DIFFERS} THEN 'updated' ELSE 'unchanged' END AS action
    FROM ({CLEAN_TRANSACTIONS.replace("raw_transactions", "enlarged")}) a
    LEFT JOIN ({CLEAN_TRANSACTIONS}) b ON a.txn_id = b.txn_id"""

CAPTURE_EXPORT_CHANGES = f"""
    WITH {DELIVERY_CTES},
    standing AS (
        SELECT age, {folded("cells[list_position(names, 'account_id')]")} AS account_id,
            [cells[list_position(names, name)] FOR name IN {FILE_COLUMNS["accounts"][1:]}] AS compared
        FROM exported WHERE stem = 'accounts' AND account_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY age, account_id ORDER BY source_file DESC, line_no DESC) = 1)
    SELECT account_id, CASE WHEN a.age IS NULL THEN 'c' WHEN b.age IS NULL THEN 'd' ELSE 'u' END AS op,
        a.compared AS old_values, b.compared AS new_values
    FROM (FROM standing WHERE age = 2) a FULL JOIN (FROM standing WHERE age = 1) b USING (account_id)
    WHERE a.compared IS DISTINCT FROM b.compared"""

FILE_DELIVERY_AUDIT = f"""
    WITH {DELIVERY_CTES},
    files AS (
        SELECT source_file, delivered_at, stem, count(*) FILTER (encode(whole) <> content) AS bad_byte_lines
        FROM decoded GROUP BY ALL),
    counts AS (
        SELECT source_file, delivered_at, count(*) AS total, count(*) FILTER (is_malformed) AS malformed,
            count(*) FILTER (len(cells) < len(header)) AS short
        FROM records GROUP BY ALL)
    SELECT source_file, delivered_at, entity, coalesce(total, 0) AS records,
        coalesce(malformed, 0) AS malformed_records, coalesce(short, 0) AS short_records, bad_byte_lines,
        list_sort([name FOR name IN own IF NOT list_contains(coalesce(names, []), name)]) AS missing_columns,
        CASE WHEN entity IS NOT NULL
            THEN list_sort(list_distinct([name FOR name IN coalesce(names, []) IF NOT list_contains(own, name)]))
        END AS unknown_columns
    FROM files LEFT JOIN headers USING (source_file, delivered_at) LEFT JOIN counts USING (source_file, delivered_at)
    LEFT JOIN own_columns ON files.stem IN (entity, entity || '_raw')"""

INFER_FILE_COLUMN_TYPES = rf"""
    WITH {DELIVERY_CTES},
    named AS (
        SELECT source_file, delivered_at, generate_subscripts(header, 1)::INT AS column_no,
            unnest(header) AS column_name
        FROM headers),
    filled AS (
        SELECT source_file, delivered_at, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell
        FROM records WHERE NOT is_malformed)
    SELECT named.*, count(cell) AS filled, CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(tidy, '[+-]?\d+') AND try_cast(tidy AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and({is_number("cell")}) THEN 'double'
        WHEN bool_and(lower(tidy) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END AS inferred_type
    FROM named LEFT JOIN (SELECT *, {trim_whitespace("cell")} AS tidy FROM filled WHERE cell IS NOT NULL)
        USING (source_file, delivered_at, column_no)
    GROUP BY ALL"""


def _to_string_fields(entity: str) -> str:
    key, *value_columns = COLUMNS[entity]
    fields = [
        (
            f"replace({c}::VARCHAR, ' ', 'T')"
            if c == TIME_COLUMNS.get(entity)
            else f"{c}::VARCHAR"
        )
        for c in value_columns
    ]
    typed_sql = TYPED_TABLE_QUERIES[entity].replace("FROM raw_", "FROM enlarged_")
    return f"SELECT '{entity}' AS entity, {key} AS business_key, [{', '.join(fields)}] AS fields FROM ({typed_sql})"


_COMBINED_RAW_CTES = ", ".join(
    f"enlarged_{entity} AS (FROM raw_{entity} UNION ALL BY NAME {landed_rows_sql(entity, 'FROM delivered')})"
    for entity in TYPED_TABLE_QUERIES
)
LOAD_WAREHOUSE_IN_DATABASE = f"""
    WITH delivered AS ({LAND_RAW_FILES}), {_COMBINED_RAW_CTES} {" UNION ALL ".join(map(_to_string_fields, TYPED_TABLE_QUERIES))}"""
