"""Strict parsing of schemaless JSON, such as CDC row images and change messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from bankloom.functions.text import as_column, is_utf8
from bankloom.functions.times import parse_time

# Maps the first three letters of a variant's Spark SQL type to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
    "BOO": "boolean",
}
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'


def _parse_with_sentinel(text: Column) -> tuple[Column, Column]:
    """Return the first JSON value in ``text`` and whether the parser consumed the entire input.

    Spark ignores trailing content after the first value. To detect it, wrap the text in an array with its
    own hash as a sentinel second element, then check that the parser reached the sentinel.
    """
    sentinel = xxhash64(text)
    parsed_array = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return variant_get(parsed_array, "$[0]", "variant"), try_variant_get(
        parsed_array, "$[1]", "bigint"
    ).eqNullSafe(sentinel)


def _parse_strict(text: Column) -> Column:
    value, is_fully_parsed = _parse_with_sentinel(text)
    # Unlike ``when``, this always evaluates both expressions, so subexpression elimination can share one parse.
    return get(array(value), when(is_fully_parsed, 0))


def _json_object_text(data: Column | str) -> Column:
    text = as_column(data).cast("string")
    return when(is_utf8(text) & (text.startswith("{") | text.rlike(r"\A\s+\{")), text)


def parse_json(data: Column | str) -> Column:
    """Parse text or bytes into a variant; return null unless they are valid UTF-8 and exactly one JSON value."""
    return _parse_strict(try_validate_utf8(as_column(data).cast("string")))


def parse_object(data: Column | str) -> Column:
    """Like ``parse_json``, but return null unless the value is an object."""
    return _parse_strict(_json_object_text(data))


def is_json_object(data: Column | str) -> Column:
    """Return whether ``parse_object`` would succeed."""
    return _parse_with_sentinel(_json_object_text(data))[1]


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    type_map = create_map(
        *[lit(item) for entry in _JSON_TYPES.items() for item in entry]
    )
    return type_map[substring(schema_of_variant(value), 1, 3)]


def json_field(
    json_obj: Column | str, name: str, dtype: DataType = StringType()
) -> Column:
    """Extract a field as ``dtype``; return null if it is missing, has the wrong JSON type or is out of range."""
    value = variant_get(json_obj, f"$['{name}']", "variant")
    if isinstance(dtype, IntegralType):
        return when(schema_of_variant(value) == "BIGINT", value.try_cast(dtype))
    if isinstance(dtype, NumericType):
        return when(json_type(value) == "number", value.try_cast(dtype))
    text = when(schema_of_variant(value) == "STRING", value.cast("string"))
    return (
        parse_time(text).cast(dtype)
        if isinstance(dtype, (TimestampNTZType, DateType))
        else text
    )


def object_fields(data: Column | str) -> Column:
    """Parse a JSON object into a map of variants; return null if the text or bytes are not an object."""
    return parse_object(data).cast("map<string,variant>")


def _values_differ(left: Column, right: Column) -> Column:
    """Return whether two variants differ. A missing value equals JSON null; ``5``, ``5.00`` and ``0.5e1`` are equal."""

    def serialize(value: Column) -> Column:
        return coalesce(to_json(value), lit("null"))

    def to_numeric(value: Column) -> Column:
        casts = [
            value.try_cast(dtype)
            for dtype in ("double", "decimal(38,18)", "decimal(38,0)")
        ]
        return when(json_type(value) == "number", struct(*casts))

    return (serialize(left) != serialize(right)) & coalesce(
        to_numeric(left) != to_numeric(right), lit(True)
    )


def differing_fields(left: Column | str, right: Column | str) -> Column:
    """Return the names of the fields whose values differ between two ``object_fields`` maps."""

    def compare(old: Column, new: Column) -> Column:
        field_names = array_union(map_keys(old), map_keys(new))
        return F.filter(field_names, lambda name: _values_differ(old[name], new[name]))

    # Bind the objects as lambda arguments so each is parsed once rather than once per field.
    return zip_with(array(left), array(right), compare)[0]


def objects_differ(left: Column | str, right: Column | str) -> Column:
    """Return whether both strings are JSON objects and differ, ignoring key order, formatting and null fields."""
    diff_count = array_size(differing_fields(object_fields(left), object_fields(right)))
    return coalesce(when(as_column(left) != as_column(right), diff_count), lit(0)) > 0


def raw_json_field(text: Column | str, name: Column) -> Column:
    """Extract a field of a valid JSON object as text, unescaping strings and preserving number formatting."""
    value = from_json(text, "map<string,string>")[name]
    # Spark would normalize 100.50 to 100.5, so quote the numbers and parse them again as strings.
    numbers_quoted = regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"')
    return when(
        value.rlike(r"\A-?\d"), from_json(numbers_quoted, "map<string,string>")[name]
    ).otherwise(value)
