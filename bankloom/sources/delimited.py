"""Readers for delimited files with a header: comma-separated if the name ends in ``.csv``, else tab-separated.

Parsing operates on *lines* (``source_file, delivered_at, line_no, content``), so a single scan can read any
number of files, each with its own header, and report every malformed line. A *delivery* is identified by a file
and its delivery time. Both LF and CRLF line endings are supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    expr,
    get,
    greatest,
    length,
    lit,
    localtimestamp,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    unix_millis,
    when,
)

from bankloom.functions.text import decode_lossy, is_utf8
from bankloom.functions.times import epoch, time_literal
from bankloom.operators.columns import (
    SchemaError,
    compute_once,
    literal_map,
    named,
    union_all,
)
from bankloom.operators.ordered import (
    lead_value,
    last_non_null,
    lag_value,
    running_sum,
    with_window_columns,
)
from bankloom.sources.folders import materialize

DELIVERY_KEY = ("delivered_at", "source_file")
MAX_FIELD_LENGTH = 4000
MAX_COLUMNS = 10_000

# Field values that are parsed as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD_PATTERN = f'{_OPEN_QUOTE_PATTERN}"'
_FILE = "__file"
_MODIFIED = "__modified"
_SPLIT = "__split"
_UNJOINED = "__unjoined"


class MalformedRecordError(ValueError):
    """Raised when a record cannot be parsed against its file's header."""


def read_delimited(
    spark: SparkSession,
    path: str,
    infer: bool = False,
    multi_line: bool = False,
    corrupt_column: str | None = None,
    null_tokens: Sequence[str] = ("",),
) -> DataFrame:
    """Read a file, directory or glob as string columns, resolving each file's columns from its own header.

    A record with more fields than its header raises ``MalformedRecordError``. If ``corrupt_column`` is set, its raw
    text is stored there instead and the other columns are null. ``infer`` casts all-numeric columns to numeric types.
    ``multi_line`` allows line breaks inside quotes. Invalid UTF-8 bytes are dropped.
    """
    lines = read_manifest(spark, {"": path}, multi_line=multi_line)
    headers = read_headers(lines)
    if ambiguous_header := headers.filter(has_duplicate_names("header")).first():
        raise SchemaError(
            f"The header of {ambiguous_header.source_file} repeats a name"
        )
    records = read_records(lines, headers, null_tokens)
    is_corrupt = coalesce(col("problem") != "field_too_long", lit(False))
    if not corrupt_column and (
        bad_record := records.filter(is_corrupt)
        .orderBy("source_file", "line_no")
        .first()
    ):
        raise MalformedRecordError(
            f"Line {bad_record.line_no} of {bad_record.source_file}: {bad_record.problem}"
        )
    records = records.withColumn("fields", when(~is_corrupt, col("fields")))
    columns = build_field_columns(collect_column_names(headers).get("", []))
    if infer and columns:
        columns = _infer_numeric_columns(records, columns)
    if corrupt_column:
        columns.append(when(is_corrupt, col("text")).alias(corrupt_column))
    return records.select(columns)


def _infer_numeric_columns(records: DataFrame, columns: list[Column]) -> list[Column]:
    def try_type(column: Column, dtype: str) -> Column:
        return when(
            (count(column.try_cast(dtype)) == count(column)) & (count(column) > 0),
            dtype,
        )

    dtypes = records.agg(
        *[
            coalesce(try_type(c, "bigint"), try_type(c, "double"), lit("string"))
            for c in columns
        ]
    ).first()
    return [
        c.try_cast(dtype).alias(name)
        for c, dtype, name in zip(columns, dtypes, records.select(columns).columns)
    ]


def read_delimited_with_null_tokens(
    spark: SparkSession, path: str, **options: bool | str
) -> DataFrame:
    """Call ``read_delimited``, parsing every value in ``NULL_TOKENS`` as null."""
    return read_delimited(spark, path, null_tokens=NULL_TOKENS, **options)


def _with_file_metadata(df: DataFrame, in_parts: bool) -> DataFrame:
    path = col("_metadata.file_path")
    since_epoch = unix_millis("_metadata.file_modification_time") * expr(
        "INTERVAL 1 MILLISECOND"
    )
    return df.select(
        "*",
        (regexp_replace(path, r"/[^/]*\z", "") if in_parts else path).alias(_FILE),
        (epoch() + since_epoch).alias(_MODIFIED),
        struct("_metadata.file_name", "_metadata.file_block_start").alias(_SPLIT),
    )


def _with_row_numbers(
    df: DataFrame, output_col: str, file_key: Sequence[str] = (_FILE,)
) -> DataFrame:
    """Number the rows of each file using per-split offsets, so no single task has to process a whole file.

    Split boundaries can change between scans as executors are added or removed. The input is therefore
    materialized once, and both the counts and the rows are read from that copy.
    """
    split_key = [*file_key, _SPLIT]
    sequenced = materialize(df.withColumn("__sequence", monotonically_increasing_id()))
    split_stats = sequenced.groupBy(split_key).agg(
        count("*").alias("rows"), F.max("__sequence").alias("last")
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy(*file_key).orderBy(_SPLIT))
    offsets = materialize(
        split_stats.select(*split_key, (cumulative_rows - col("last")).alias("__shift"))
    )
    numbered = sequenced.join(offsets, split_key).withColumn(
        output_col, col("__sequence") + col("__shift")
    )
    return numbered.drop("__sequence", "__shift", _SPLIT)


def add_file_row_numbers(df: DataFrame, in_parts: bool = False) -> DataFrame:
    """Prepend ``source_file`` and a 1-based ``rownum_in_file`` to a DataFrame read directly from a file source.

    With ``in_parts``, the files in a directory are treated as parts of one logical file, ordered by name.
    """
    numbered = _with_row_numbers(_with_file_metadata(df, in_parts), "__number")
    lineage_cols = [
        col(_FILE).alias("source_file"),
        col("__number").alias("rownum_in_file"),
    ]
    return numbered.select(*lineage_cols, *map(named, df.columns))


def add_lineage(
    df: DataFrame, ingest_ts: datetime | None = None, in_parts: bool = False
) -> DataFrame:
    """Prepend the ingestion timestamp to the result of ``add_file_row_numbers``."""
    loaded_at = time_literal(ingest_ts.isoformat()) if ingest_ts else localtimestamp()
    return add_file_row_numbers(df, in_parts).select(loaded_at.alias("ingest_ts"), "*")


def _is_csv() -> Column:
    return lower(substring("source_file", -4, 4)) == ".csv"


def _ends_in_quotes(text: Column) -> Column:
    """Return 1 if ``text``, parsed from the start of a record, ends inside a quoted field, else 0.

    A quote only opens a quoted field when it is the field's first character.
    """

    def has_unclosed_quote(separator: str) -> Column:
        return text.rlike(
            rf'\A\x{{FEFF}}?+(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^{separator}]*+{separator})*+{_OPEN_QUOTE_PATTERN}\z'
        )

    return (
        when(_is_csv(), has_unclosed_quote(","))
        .otherwise(has_unclosed_quote("\t"))
        .cast("int")
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line number of each record that has line breaks inside quotes.

    Whether a line ends inside quotes can depend on whether it started inside them, so each line either sets,
    toggles or preserves the quote state. The state after a line is the last value set, inverted once for
    every toggle since.
    """
    text = col("content").cast("string")
    from_outside = _ends_in_quotes(text)
    from_inside = _ends_in_quotes(concat(lit('"'), text))
    transitions = compute_once(
        lines.filter(text.contains('"')), outside=from_outside, inside=from_inside
    ).filter("outside >= inside")
    transitions = materialize(
        transitions.select(*DELIVERY_KEY, "line_no", "outside", "inside")
    )

    def apply_window(df: DataFrame, **columns) -> DataFrame:
        return materialize(
            with_window_columns(df, DELIVERY_KEY, ["line_no"], **columns)
        )

    base_state = when(col("outside") == col("inside"), col("outside") + col("flips"))
    states = apply_window(
        apply_window(transitions, flips=running_sum(col("outside") - col("inside"))),
        setting=last_non_null(base_state),
    )
    states = states.withColumn(
        "is_open", expr("(coalesce(setting, 0) + flips) % 2 = 1")
    )
    boundaries = apply_window(states, was_open=lag_value("is_open")).filter(
        "is_open <> coalesce(was_open, false)"
    )
    spans = apply_window(boundaries, last=lead_value("line_no")).filter(
        "is_open AND last IS NOT NULL"
    )
    return spans.select(*DELIVERY_KEY, col("line_no").alias("first"), "last")


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each record that has line breaks inside quotes into a single row, keeping files splittable.

    An unclosed quote is treated as a literal character. A record of over ``MAX_FIELD_LENGTH`` lines is not
    merged; ``read_records`` reports each of its lines as ``record_too_long``.
    """
    chunk_size = MAX_FIELD_LENGTH
    join_key = [*DELIVERY_KEY, "line_no"]
    chunks = _find_multiline_spans(lines).selectExpr(
        "*", f"explode(sequence(first, last, {chunk_size})) AS start"
    )
    line_numbers = (
        f"explode(sequence(start, least(start + {chunk_size - 1}, last))) AS line_no"
    )
    span_lines = materialize(
        chunks.selectExpr(
            *DELIVERY_KEY,
            "first",
            f"last - first > {chunk_size} AS {_UNJOINED}",
            line_numbers,
        )
    )
    tagged_lines = lines.join(span_lines, join_key, "left")
    sorted_lines = sort_array(
        collect_list(struct("line_no", col("content").cast("string").alias("text")))
    )
    merged_records = (
        tagged_lines.filter(~col(_UNJOINED))
        .groupBy(*tagged_lines.drop("line_no", "content").columns)
        .agg(array_join(sorted_lines["text"], "\n").cast("binary").alias("content"))
    )
    unmerged_lines = tagged_lines.filter(coalesce(_UNJOINED, lit(True))).drop("first")
    return unmerged_lines.unionByName(
        merged_records.withColumnRenamed("first", "line_no")
    )


def file_stem(path: Column | str) -> Column:
    """Return the file name without its directory or extension."""
    return regexp_replace(substring_index(path, "/", -1), r"\.[^.]*\z", "")


def read_lines(
    spark: SparkSession,
    manifest: Mapping[str, str | list[str]],
    multi_line: bool = False,
    in_parts: bool = False,
) -> DataFrame:
    """Read the lines of each ``entity``'s files, using the file modification time as ``delivered_at``."""
    text_df = union_all(
        _with_file_metadata(spark.read.text(paths, lineSep="\n"), in_parts).withColumn(
            "entity", lit(entity)
        )
        for entity, paths in manifest.items()
    )
    lines = _with_row_numbers(
        text_df.withColumn("value", col("value").cast("binary")),
        "line_no",
        ["entity", _FILE],
    )
    lines = lines.withColumnsRenamed(
        {_FILE: "source_file", _MODIFIED: "delivered_at", "value": "content"}
    )
    strip_cr_sql = "if(endswith(content, X'0D'), substring(content, 1, length(content) - 1), content)"
    return (merge_multiline_records(lines) if multi_line else lines).withColumn(
        "content", expr(strip_cr_sql)
    )


def read_manifest(
    spark: SparkSession,
    manifest: Mapping[str, str],
    archive: DataFrame | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read the lines of the files in ``manifest`` (entity name to path), each tagged with its ``entity``.

    Paths may be directories or glob patterns. If an ``archive`` of lines is given, files are looked up there
    instead, by full path or by stem. ``multi_line`` allows line breaks inside quotes.
    """
    if archive is None:
        return read_lines(spark, manifest, multi_line)
    entity_by_path = literal_map({path: entity for entity, path in manifest.items()})
    entity = coalesce(
        entity_by_path[col("source_file")], entity_by_path[file_stem("source_file")]
    )
    lines = compute_once(archive, entity=entity).dropna(subset="entity")
    return merge_multiline_records(lines) if multi_line else lines


def _split_on(text: Column, separator: str) -> Column:
    field_pattern = (
        f"{separator}({_QUOTED_FIELD_PATTERN}(?={separator}|\\z)|[^{separator}]*+)"
    )
    fields = regexp_extract_all(concat(lit(separator), text), lit(field_pattern))

    def unquote(value: Column) -> Column:
        unescaped = replace(substring(value, 2, length(value) - 2), lit('""'), lit('"'))
        return when(value.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            value
        )

    return when(text.contains('"'), transform(fields, unquote)).otherwise(
        split(text, separator)
    )


def _split_fields(text: Column) -> Column:
    return when(_is_csv(), _split_on(text, ",")).otherwise(_split_on(text, "\t"))


def _with_decoded_text(lines: DataFrame) -> DataFrame:
    decoded = decode_lossy("content")
    without_bom = regexp_replace(decoded, "\\A\ufeff", "")
    return compute_once(
        lines, text=when(col("line_no") == 1, without_bom).otherwise(decoded)
    )


def read_headers(lines: DataFrame) -> DataFrame:
    """Return ``header``, ``header_text``, ``header_line``, ``records_read`` and ``bad_byte_lines`` per delivery.

    ``header`` holds the column names from the first non-empty line, or null if there is none. Any extra columns
    in ``lines`` must be constant within a delivery, and are preserved.
    """
    extra_cols = [
        name
        for name in lines.columns
        if name not in (*DELIVERY_KEY, "line_no", "content", _UNJOINED)
    ]
    deliveries = (
        _with_decoded_text(lines)
        .groupBy(*DELIVERY_KEY, *extra_cols)
        .agg(
            F.min(when(col("text") != "", struct("line_no", "text"))).alias("first"),
            greatest(count_if(col("text") != "") - 1, lit(0)).alias("records_read"),
            count_if(~is_utf8("content")).alias("bad_byte_lines"),
        )
    )
    line_no = col("first.line_no")
    text = col("first.text")
    headers = deliveries.withColumns(
        {"header": _split_fields(text), "header_text": text, "header_line": line_no}
    )
    return materialize(headers.drop("first"))


def read_records(
    lines: DataFrame, headers: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse the records of the deliveries in ``headers`` into ``text``, ``fields`` and, if malformed, ``problem``."""
    header_info = headers.drop("header_text", "records_read", "bad_byte_lines")
    if _UNJOINED not in lines.columns:
        lines = lines.withColumn(_UNJOINED, lit(False))
    data_lines = _with_decoded_text(
        lines.join(
            header_info, [name for name in lines.columns if name in header_info.columns]
        )
    )
    data_lines = data_lines.filter(
        (col("line_no") > col("header_line")) & (col("text") != "")
    )
    fields = transform(
        _split_fields(col("text")), lambda field: when(~field.isin(*null_tokens), field)
    )

    def is_too_long(text: Column) -> Column:
        return length(text) > MAX_FIELD_LENGTH

    error_code = (
        when(col(_UNJOINED), "record_too_long")
        .when(size("fields") > size("header"), "too_many_fields")
        .when(
            is_too_long(col("text")) & exists("fields", is_too_long), "field_too_long"
        )
    )
    return (
        compute_once(data_lines, fields=fields)
        .withColumn("problem", error_code)
        .drop("content", "header_line", _UNJOINED)
    )


def has_duplicate_names(names: Column | str) -> Column:
    """Return whether a header contains duplicate column names."""
    return size(array_distinct(names)) < size(names)


def collect_column_names(headers: DataFrame) -> dict[str, list[str]]:
    """Collect each entity's column names in header order. Raise ``SchemaError`` if the total exceeds ``MAX_COLUMNS``."""
    names_df = headers.select("entity", posexplode("header").alias("position", "name"))
    column_positions = (
        names_df.groupBy("entity", "name").min("position").take(MAX_COLUMNS + 1)
    )
    if len(column_positions) > MAX_COLUMNS:
        raise SchemaError(
            f"The files name over {MAX_COLUMNS} columns; do they lack their headers?"
        )
    columns_by_entity: dict[str, list[str]] = {}
    for row in sorted(column_positions, key=lambda row: (row[2], row[1])):
        columns_by_entity.setdefault(row.entity, []).append(row.name)
    return columns_by_entity


def get_field_by_name(name: str) -> Column:
    """Return a record's value for a header name, or null if it is missing from the header or the record."""
    return get("fields", array_position("header", name).cast("int") - 1)


def build_field_columns(names: Sequence[str]) -> list[Column]:
    """Build one column per header name, suffixing case-insensitive duplicates and keeping the original in metadata."""
    columns: dict[str, Column] = {}
    for name in names:
        unique_name = name
        while unique_name.lower() in columns:
            unique_name += "_"
        columns[unique_name.lower()] = get_field_by_name(name).alias(
            unique_name, metadata={"header": name}
        )
    return list(columns.values())
