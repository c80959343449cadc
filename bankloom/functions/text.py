"""Cleaning functions for names, codes, contact details and raw bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    initcap,
    is_valid_utf8,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    trim,
    upper,
    when,
)

# The characters with the Unicode White_Space property, and the same set as a regex class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Placeholder for a missing code, such as the merchant ID of a bank transfer.
NONE = "NONE"

REPLACEMENT_CHARACTER = "\ufffd"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(as_column(text), lit(""))


def _has_visible_ascii_ends(text: Column) -> Column:
    """Return whether text starts and ends with visible ASCII. Most does, and checking is 3x cheaper than trimming."""
    return text.between("!", "~") & substring(text, -1, 1).between("!", "~")


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    text = as_column(text)
    return when(_has_visible_ascii_ends(text), text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def collapse_whitespace(text: Column | str) -> Column:
    """Trim text and collapse consecutive whitespace to a single space. Return null for blank text."""
    return null_if_empty(trim(regexp_replace(text, f"{SPACE}+", " ")))


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase an ID or code. Return null for blank text."""
    text = as_column(text)
    return upper(
        when(_has_visible_ascii_ends(text), text).otherwise(
            null_if_empty(btrim(text, lit(WHITE_SPACE)))
        )
    )


def fill_null_token(text: Column | str, token: str = "None") -> Column:
    """Replace null with a placeholder token."""
    return coalesce(text, lit(token))


def code_or_none(text: Column | str) -> Column:
    """Like ``normalize_code``, but map null to ``NONE``. Blank text still returns null."""
    return when(as_column(text).isNull(), NONE).otherwise(normalize_code(text))


def normalize_email(text: Column | str) -> Column:
    """Trim and lowercase an email address without validating it. Return null for blank text."""
    return null_if_empty(lower(trimmed(text)))


def title_case(text: Column | str, collapse: bool = True) -> Column:
    """Capitalize each sequence of letters, so ``o'neil TAXI/limo`` becomes ``O'Neil Taxi/Limo``.

    Internal whitespace is collapsed unless ``collapse`` is false. Return null for blank text.
    """
    cleaned = collapse_whitespace(text) if collapse else null_if_empty(trimmed(text))
    # initcap only treats spaces as word boundaries, so temporarily insert one before each sequence of letters.
    spaced = regexp_replace(cleaned, r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


def normalize_phone(text: Column | str) -> Column:
    """Format a North American phone number as E.164 (``+1`` and ten digits). Return null for anything else."""
    national_number = regexp_extract(
        regexp_replace(text, r"\D+", ""), r"\A1?(\d{10})\z", 1
    )
    return concat(lit("+1"), null_if_empty(national_number))


def is_utf8(data: Column | str) -> Column:
    """Return whether the bytes are valid UTF-8."""
    return is_valid_utf8(as_column(data).cast("string"))


def decode_lossy(data: Column | str) -> Column:
    """Decode UTF-8, dropping invalid bytes and preserving everything else."""
    text = as_column(data).cast("string")
    # Spark replaces invalid bytes with U+FFFD, so escape existing U+FFFD characters before stripping the replacements.
    escapes = [("%", "%p"), (REPLACEMENT_CHARACTER, "%r")]
    repaired = text
    for literal, escaped in escapes:
        repaired = replace(repaired, lit(literal), lit(escaped))
    repaired = replace(make_valid_utf8(repaired), lit(REPLACEMENT_CHARACTER))
    for literal, escaped in reversed(escapes):
        repaired = replace(repaired, lit(escaped), lit(literal))
    return when(is_utf8(text), text).otherwise(repaired)
