"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

REPEATED_PASSAGES = """
    WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
    bytes AS (
        SELECT doc_id, unnest(pairs) AS byte, generate_subscripts(pairs, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(digits, '..') AS pairs FROM texts)),
    strings AS (
        SELECT *,
            string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
            AS string
        FROM bytes),
    starts AS (
        SELECT * EXCLUDE (string),
            strlen(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS is_repeat
        FROM strings),
    marked AS (
        SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_cut FROM starts),
    runs AS (SELECT *, lag(is_cut, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS was_cut FROM marked)
    SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (is_cut) AS n_removed,
        count(*) FILTER (is_cut AND NOT was_cut) AS n_spans,
        sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_cut), ''))) AS kept_sha256
    FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
    WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark WHERE len(words) > 0),
    item_windows AS (
        SELECT item_id,
            unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
        FROM items),
    doc_windows AS (
        SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS first,
            unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
        FROM docs, (SELECT DISTINCT width FROM items)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS word
        FROM doc_windows JOIN item_windows USING (run))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

EXACT_DUPLICATES = r"""
    SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
    FROM (
        SELECT doc_id, length(coalesce(text, '')) AS size,
            regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
        FROM documents)"""
