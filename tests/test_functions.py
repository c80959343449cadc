"""Tests for the column functions on hand-picked values. All malformed text is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit, posexplode
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from bankloom.functions import json_values, numbers, text, times

NOON = datetime(2024, 3, 4, 12, 30)
MIDNIGHT = datetime(2024, 3, 4)


@pytest.fixture
def check(spark):
    def assert_results(function, cases, dtype="string"):
        input_df = spark.range(1).select(
            posexplode(array(*[lit(v).cast(dtype) for v in cases]))
        )
        results = [
            row[1]
            for row in sorted(input_df.select("pos", function(col("col"))).collect())
        ]
        assert dict(zip(cases, results)) == cases

    return assert_results


def test_trimming_removes_only_unicode_whitespace(check):
    padded = {f"{space}a b{space}": "a b" for space in text.WHITE_SPACE}
    check(
        text.trimmed,
        {**padded, "é ": "é", "~a~": "~a~", "\x1fa": "\x1fa", "": "", None: None},
    )
    check(
        text.collapse_whitespace,
        {**padded, "\t a   b\n": "a b", "  ": None, None: None},
    )


def test_code_normalization(check):
    check(
        text.normalize_code,
        {
            " c-7 ": "C-7",
            "on  hold": "ON  HOLD",
            "é": "É",
            " ": None,
            "": None,
            None: None,
        },
    )
    check(text.code_or_none, {None: "NONE", " ": None, "m-1": "M-1"})
    check(text.fill_null_token, {None: "None", "x": "x"})


def test_email_and_phone_normalization(check):
    check(text.normalize_email, {" Ann@Example.COM ": "ann@example.com", " ": None})
    valid = dict.fromkeys(
        ["(212) 555-0100", "1-212-555-0100", "+1 212 555 0100"], "+12125550100"
    )
    invalid = dict.fromkeys(["555-0100", "22125550100", "212-555-0100 x12", "", None])
    check(text.normalize_phone, {**valid, **invalid, "1212555010": "+11212555010"})


def test_title_case_capitalizes_each_run_of_letters(check):
    words = [
        "7-eleven",
        "TAXI/limo",
        "o'neil",
        "ATM",
        "3rd st",
        "éMILE zoë",
        "иВАН-пётр",
        "a_b.c d",
    ]
    check(
        text.title_case,
        {**{word: word.title() for word in words}, " a \t b ": "A B", " ": None},
    )
    check(
        partial(text.title_case, collapse=False),
        {" money \t market ": "Money \t Market"},
    )


def test_numeric_parsing_is_exact_and_rounds_half_away_from_zero(check):
    valid = {
        "12.344": "12.34",
        "2.675": "2.68",
        "-2.675": "-2.68",
        ".5": "0.5",
        "5.": "5",
        "+7": "7",
        " 7\xa0": "7",
        "1e3": "1000",
        "2E-2": "0.02",
        "0e99": "0",
        "1e-999999999": "0",
        "5000000000000e-12": "5",
        "0.00499999999999999999999999999999999999999999": "0",
        "99999999.994": "99999999.99",
    }
    invalid = [
        "$5",
        "1,234.5",
        "NaN",
        "Infinity",
        "1e",
        ".",
        "1d",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "",
        None,
    ]
    too_large = ["99999999.995", "1e9", "1e999999999999"]
    check(
        numbers.coerce_numeric,
        {
            **{k: Decimal(v) for k, v in valid.items()},
            **dict.fromkeys(invalid + too_large),
        },
    )
    check(
        numbers.is_number,
        {**dict.fromkeys(invalid[:-1], False), **dict.fromkeys(too_large, True)},
    )
    check(numbers.round_money, {None: Decimal(0), " ": None})


def test_integer_parsing_is_strict(check):
    invalid = dict.fromkeys(["2134.0", "02134-1234", "1e3", "12345678", None])
    check(
        partial(numbers.strict_integer, digits=7),
        {"02134": 2134, " -0000001234567": -1234567, "000": 0, **invalid},
    )
    check(
        partial(numbers.strict_integer, digits=19),
        {str(-(2**63)): -(2**63), str(2**63): None},
    )


def test_parse_time_accepts_all_supported_formats(check):
    dates = [
        "2024-03-04",
        " 03/04/2024 ",
        "3-4-2024",
        "2024/3/4",
        "4-MAR-2024",
        "March  4, 2024",
        "mar 4, 2024",
        "20240304",
    ]
    timestamps = [
        "2024-03-04T12:30:00.891",
        "2024-03-04\t12:30+02:00",
        "2024-03-04T12:30:00Z",
        "4-Mar-2024 12:30",
    ]
    edge_cases = {
        "13/04/2024 5:06:07": datetime(2024, 4, 13, 5, 6, 7),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1582-10-10": datetime(1582, 10, 10),
    }
    check(
        times.parse_time,
        {
            **dict.fromkeys(dates, MIDNIGHT),
            **dict.fromkeys(timestamps, NOON),
            **edge_cases,
        },
    )


def test_parse_time_returns_null_for_invalid_input(check):
    invalid = [
        "2024-02-30",
        "240304",
        "2024-3-4",
        "2024",
        "12:30",
        "0000-01-01",
        "0000-01-01 00:00:00",
        "3/4-2024",
        "3/4/24",
        "2024-03-04T24:00:00",
        "2024-03-04 12:30:60",
        "2024-03-04T12:30.5",
        "2024-03-04Z",
        "Sept 4, 2024",
        "4-March-2024",
        "March 4, 2024 12:30",
        "junk",
        "now",
        "",
        None,
    ]
    check(times.parse_time, dict.fromkeys(invalid))


def test_time_fallbacks_and_extra_formats(check):
    check(times.parse_mixed_date, {"3/4/2024 23:59": date(2024, 3, 4), "junk": None})
    check(
        times.normalize_timestamp,
        {"3/4/2024": "2024-03-04T00:00:00", None: "1970-01-01T00:00:00"},
    )
    check(
        times.iso_to_timestamp,
        {"2024-03-04T12:30:00": NOON, "2024-03-04 12:30:00": None},
    )
    check(
        partial(times.parse_time, formats=["M/d/yy h:mm a"]), {"3/4/24 12:30 PM": NOON}
    )
    check(
        times.is_ambiguous_date,
        {"3/4/2024": True, "4/4/2024": False, "13/4/2024": False, "2024-03-04": False},
    )


def test_time_arithmetic_ignores_session_time_zone(check):
    floor_cases = {
        "2024-03-10 02:59:59.9": datetime(2024, 3, 10, 2),
        "1969-12-31 23:30": datetime(1969, 12, 31, 23),
    }
    check(lambda ts: times.floor_time(ts, times.HOUR), floor_cases, "timestamp_ntz")
    millis_cases = {
        "2024-04-01 00:00:00.0019": 1711929600001,
        "1969-12-31 23:59:59.9995": -1,
    }
    check(times.epoch_millis, millis_cases, "timestamp_ntz")


def test_lossy_decoding_matches_python(check):
    rng = Random(1)
    fragments = b"a % r p \xff \xc3 \xa9 \xe2\x82 \xef\xbf\xbd \xed\xa0\x80 \xf0\x9f\x98".split()
    samples = [b"".join(rng.choices(fragments, k=6)) for _ in range(300)]
    check(
        text.decode_lossy,
        {data: data.decode(errors="ignore") for data in samples},
        "binary",
    )


def test_parse_json_requires_single_well_formed_value(check):
    valid = {
        ' {"a":1}\n': "object",
        '{"a":1,"a":2}': "object",
        "[1]": "array",
        "null": "null",
        "1e3": "number",
    }
    invalid = [
        '{"a":1} x',
        '{"a":1}{}',
        "1,2",
        "1],[2",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":',
        "ping",
        " ",
        "",
    ]
    check(
        lambda value: json_values.json_type(json_values.parse_json(value)),
        {**valid, **dict.fromkeys(invalid)},
    )


@pytest.mark.parametrize(
    ("dtype", "cases"),
    [
        (StringType(), {'"x"': "x", "5": None, "null": None}),
        (LongType(), {"5": 5, "5.5": None, '"5"': None}),
        (
            numbers.MONEY,
            {
                "2.675": Decimal("2.68"),
                "1e3": Decimal(1000),
                "1e8": None,
                '"5"': None,
                "true": None,
            },
        ),
        (
            TimestampNTZType(),
            {'"2024-03-04T12:30:00+02:00"': NOON, "20240304": None, '"soon"': None},
        ),
    ],
)
def test_json_field_returns_null_on_type_mismatch(check, dtype, cases):
    objects = {
        f'{{"F": {value}, "f": 1}}': expected for value, expected in cases.items()
    }
    check(
        lambda image: json_values.json_field(
            json_values.parse_object(image), "F", dtype
        ),
        objects,
    )


def test_json_objects_compare_by_value(check):
    original = lit(json.dumps({"a": 1000, "b": "x", "c": None}))
    same = ['{"b":"x","a":1e3}', '{"a":1000.00,"b":"x","d":null}', "not an object"]
    different = [
        '{"a":"1000","b":"x"}',
        '{"a":1000,"b":"X"}',
        '{"a":1000,"b":"x","c":"null"}',
        "{}",
    ]
    cases = {**dict.fromkeys(same, False), **dict.fromkeys(different, True)}
    check(lambda other: json_values.objects_differ(original, other), cases)


def test_raw_json_field_preserves_original_formatting(check):
    image = lit(
        r'{"a": 100.50, "b": 1E+3, "c": "12 \"x\"", "d": null, "e": true, "f": [1,2]}'
    )
    expected = {
        "a": "100.50",
        "b": "1E+3",
        "c": '12 "x"',
        "d": None,
        "e": "true",
        "f": "[1,2]",
        "absent": None,
    }
    check(lambda name: json_values.raw_json_field(image, name), expected)
