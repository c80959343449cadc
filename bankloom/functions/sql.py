"""DuckDB SQL equivalents of the column functions, used to build each package's ``sql`` module.

They are written independently of the Spark expressions so that tests compare two implementations of the
same rules. Each function takes and returns SQL strings.
"""

from __future__ import annotations

SPACE = r"[\t-\r\x{85}\p{Z}]"
EPOCH = "TIMESTAMP '1970-01-01'"
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

_TIME_PATTERN = r"( \d\d?:\d\d(:\d\d)?)?"
_TIMESTAMP_FORMATS = {
    rf"\d\d?/\d\d?/\d{{4}}{_TIME_PATTERN}": ["%m/%d/%Y", "%d/%m/%Y"],
    rf"\d{{4}}/\d\d?/\d\d?{_TIME_PATTERN}": ["%Y/%m/%d"],
    rf"\d\d?-\d\d?-\d{{4}}{_TIME_PATTERN}": ["%m-%d-%Y", "%d-%m-%Y"],
    rf"\d\d?-[A-Za-z]{{3}}-\d{{4}}{_TIME_PATTERN}": ["%d-%b-%Y"],
    r"[A-Za-z]+ \d\d?, \d{4}": ["%b %d, %Y", "%B %d, %Y"],
    r"\d{8}": ["%Y%m%d"],
}
_ISO_PATTERN = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def collapse_whitespace(text: str) -> str:
    return f"nullif(trim(regexp_replace({text}, '{SPACE}+', ' ', 'g')), '')"


def folded(text: str) -> str:
    return f"nullif(upper({trim_whitespace(text)}), '')"


def code(text: str) -> str:
    return folded(f"coalesce({text}, 'NONE')")


def email(text: str) -> str:
    return f"nullif(lower({trim_whitespace(text)}), '')"


def to_title_case(text: str, collapse: bool = True) -> str:
    tokens = rf"regexp_extract_all({collapse_whitespace(text) if collapse else trim_whitespace(text)}, '\p{{L}}+|\P{{L}}+')"
    return f"nullif(array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], ''), '')"


def phone(text: str) -> str:
    digits = f"regexp_replace({text}, '[^0-9]', '', 'g')"
    return f"""CASE WHEN length({digits}) = 10 THEN '+1' || {digits}
        WHEN length({digits}) = 11 AND {digits} LIKE '1%' THEN '+' || {digits} END"""


def is_number(text: str) -> str:
    return f"coalesce(regexp_full_match({trim_whitespace(text)}, '{NUMBER}'), false)"


def number(text: str, dtype: str = "DECIMAL(10,2)") -> str:
    return f"CASE WHEN {is_number(text)} THEN try_cast({trim_whitespace(text)} AS {dtype}) END"


def parse_integer(text: str, digits: int) -> str:
    return rf"CASE WHEN regexp_full_match({trim_whitespace(text)}, '[+-]?0*\d{{1,{digits}}}') THEN {trim_whitespace(text)}::INT END"


def strptime(text: str, date_formats: list[str]) -> str:
    """Parse text using any of the date formats, with an optional time of day."""
    return f"try_strptime({text}, {[date_fmt + time_fmt for date_fmt in date_formats for time_fmt in ('', ' %H:%M', ' %H:%M:%S')]})"


def time(text: str) -> str:
    local_datetime = (
        r"replace(regexp_extract(tidy, '^.{10}(.\d\d:\d\d(:\d\d)?)?'), 'T', ' ')"
    )
    parse_exprs = {_ISO_PATTERN: strptime(local_datetime, ["%Y-%m-%d"])}
    parse_exprs.update(
        {
            pattern: strptime("tidy", date_formats)
            for pattern, date_formats in _TIMESTAMP_FORMATS.items()
        }
    )
    cases = " ".join(
        f"WHEN regexp_full_match(tidy, '{pattern}') THEN {expr}"
        for pattern, expr in parse_exprs.items()
    )
    return f"([CASE {cases} END FOR tidy IN [{collapse_whitespace(text)}]])[1]"


def time_or_epoch(text: str) -> str:
    return f"coalesce({time(text)}, {EPOCH})"


def total(amount: str) -> str:
    return f"coalesce({amount}, 0)::DECIMAL(20,2)"


def decode_lossy(data: str) -> str:
    """Decode a blob, keeping only the valid UTF-8 sequences matched in its hex encoding."""
    continuation = "[89AB]."
    valid_sequence = (
        f"[0-7].|(?:C[2-9A-F]|D.){continuation}|(?:E0[AB].|ED[89].|E[1-9ABCEF]{continuation}){continuation}"
        f"|(?:F0[9AB].|F[1-3]{continuation}|F48.){continuation}{continuation}"
    )
    return rf"decode(unhex(regexp_replace(hex({data}), '({valid_sequence})|..', '\1', 'g')))"


def json_object(text: str) -> str:
    """Return the text if it is a JSON object, otherwise null."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def json_string(json_obj: str, field: str) -> str:
    return f"CASE WHEN json_type({json_obj}, '{field}') = 'VARCHAR' THEN json_extract_string({json_obj}, '{field}') END"


def json_number(json_obj: str, field: str, dtype: str = "DECIMAL(10,2)") -> str:
    allowed_types = (
        "'BIGINT', 'UBIGINT'" if dtype == "BIGINT" else "'BIGINT', 'UBIGINT', 'DOUBLE'"
    )
    value = f"try_cast(json_extract_string({json_obj}, '{field}') AS {dtype})"
    return f"CASE WHEN json_type({json_obj}, '{field}') IN ({allowed_types}) THEN {value} END"
