"""Mixed-format date and timestamp parsing, and arithmetic that is independent of the session time zone.

Each format is a regex that rewrites matching text to ISO format for a single cast. A value in the standard
format therefore costs one regex match, and non-matching formats cause no parser exceptions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    find_in_set,
    floor,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    trunc,
    try_to_timestamp,
    unix_millis,
    when,
    year,
)

from bankloom.functions.text import SPACE, as_column, collapse_whitespace

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MONTH_NAMES = "january february march april may june july august september october november december".split()
MONTH_ABBREVIATIONS = [name[:3] for name in MONTH_NAMES]

_YEAR = r"(?<year>(?!0000)\d{4})"
_MONTH = r"(?<month>\d\d?)"
_DAY = r"(?<day>\d\d?)"
_TIME_OF_DAY = rf"(?:{SPACE}+(?<clock>\d\d?:\d\d(?::\d\d)?))?"
_NO_TIME_OF_DAY = "(?<clock>)"
_FRACTION = r"(?:(?<=:\d\d:\d\d)\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)?"
_ISO_TIME_OF_DAY = (
    rf"(?:(?:T|{SPACE}+)(?<clock>\d\d:\d\d(?::\d\d)?){_FRACTION}{_OFFSET})?"
)

_STANDARD_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d\z"
_ISO = rf"{_YEAR}-(?<month>\d\d)-(?<day>\d\d){_ISO_TIME_OF_DAY}"
_MONTH_FIRST = rf"{_MONTH}(?<mark>[/-]){_DAY}\k<mark>{_YEAR}{_TIME_OF_DAY}"
_DAY_FIRST = rf"{_DAY}(?<mark>[/-]){_MONTH}\k<mark>{_YEAR}{_TIME_OF_DAY}"
_YEAR_FIRST = rf"{_YEAR}/{_MONTH}/{_DAY}{_TIME_OF_DAY}"
_COMPACT = rf"{_YEAR}(?<month>\d\d)(?<day>\d\d){_NO_TIME_OF_DAY}"
_MONTH_NAME_MIDDLE = (
    rf"{_DAY}-(?i:{'|'.join(MONTH_ABBREVIATIONS)})-{_YEAR}{_TIME_OF_DAY}"
)
_MONTH_NAME_FIRST = rf"(?i:{'|'.join(MONTH_NAMES + MONTH_ABBREVIATIONS)}){SPACE}+{_DAY},{SPACE}+{_YEAR}{_NO_TIME_OF_DAY}"


def time_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO string."""
    return lit(text).cast("timestamp_ntz")


def epoch() -> Column:
    """Return 1970-01-01 00:00:00, the placeholder for unparseable timestamps in typed tables."""
    return time_literal("1970-01-01")


def _parse_with_regex(
    text: Column | str, pattern: str, month: Column | None = None
) -> Column:
    """Parse ``text`` with one regex; return null if it does not match or is not a valid timestamp."""
    month = lit("${month}") if month is None else month
    template = concat(lit("${year}-"), month, lit("-${day} ${clock}"))
    pattern_with_catch_all = rf"\A{SPACE}*+{pattern}{SPACE}*+\z|(?s:.+)"
    return regexp_replace(text, pattern_with_catch_all, template).try_cast(
        "timestamp_ntz"
    )


def _parse_with_format(text: Column | str, pattern: str) -> Column:
    """Parse with a Spark datetime pattern as UTC, so times in a DST gap of the session time zone are preserved."""
    instant = try_to_timestamp(
        concat(collapse_whitespace(text), lit(" Z")), lit(f"{pattern} X")
    )
    time = add_seconds(epoch(), floor(unix_millis(instant) / 1000))
    return when(year(time).between(1, 9999), time)


def parse_time(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse any supported format as a ``timestamp_ntz`` with second precision; return null if unparseable.

    Fractional seconds and UTC offsets in ISO text are discarded. ``3/4/2024`` is parsed month first, and
    day first only if that date is invalid. ``formats`` are additional Spark datetime patterns to try last.
    """
    abbreviation = lower(regexp_extract(text, "[A-Za-z]{3}", 0))
    month_number = find_in_set(abbreviation, lit(",".join(MONTH_ABBREVIATIONS))).cast(
        "string"
    )
    return coalesce(
        when(
            as_column(text).rlike(_STANDARD_TIMESTAMP),
            as_column(text).try_cast("timestamp_ntz"),
        ),
        *[
            _parse_with_regex(text, regex)
            for regex in (_ISO, _MONTH_FIRST, _DAY_FIRST, _YEAR_FIRST, _COMPACT)
        ],
        *[
            _parse_with_regex(text, regex, month_number)
            for regex in (_MONTH_NAME_MIDDLE, _MONTH_NAME_FIRST)
        ],
        *[_parse_with_format(text, pattern) for pattern in formats],
    )


def parse_mixed_date(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse a date in any supported format, dropping the time of day; return null if unparseable."""
    return parse_time(text, formats).cast("date")


def time_or_epoch(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp in any supported format, falling back to the epoch."""
    return coalesce(parse_time(text, formats), epoch())


def normalize_timestamp(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Normalize a timestamp in any supported format to ``yyyy-MM-ddTHH:mm:ss``, falling back to the epoch."""
    return translate(time_or_epoch(text, formats).cast("string"), " ", "T")


def iso_to_timestamp(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm:ss``; return null for anything else."""
    return regexp_extract(text, r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z", 0).try_cast(
        "timestamp_ntz"
    )


def is_ambiguous_date(text: Column | str) -> Column:
    """Return whether month-first and day-first parsing produce two different valid dates."""
    return coalesce(
        _parse_with_regex(text, _MONTH_FIRST) != _parse_with_regex(text, _DAY_FIRST),
        lit(False),
    )


def epoch_seconds(time: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the epoch."""
    return seconds_between(epoch(), time)


def epoch_millis(time: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to milliseconds since the epoch, rounded down."""
    return floor((as_column(time) - epoch()).cast("decimal(20,6)") * 1000).cast(
        "bigint"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return as_column(time) + lit(seconds).cast("bigint").cast("interval second")


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its window of length ``seconds``, which must divide a day evenly."""
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return add_seconds(
        midnight, floor(seconds_between(midnight, time) / seconds) * seconds
    )


def month_start(time: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(as_column(time).cast("date"), "month")


def month_label(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring(as_column(time).cast("date").cast("string"), 1, 7)
