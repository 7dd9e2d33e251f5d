"""Test column expressions against plain Python results. The malformed JSON is synthetic test data."""

import json
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tests.builders import at, create_df
from tests.comparison import collect_tuples
from threadmart.functions import json_sql, json_values, text, times


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [
        result
        for (result,) in collect_tuples(df.select(expression("value").alias("result")))
    ]


def assert_maps(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def make_json_expression(build_sql):
    return lambda column: F.expr(build_sql(json_sql.parse(column, boxed=True)))


def test_valid_json_requires_exactly_one_value(spark):
    valid = ["{}", " [1]\n", "null", '"a"', "7", '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "{",
        "{} {}",
        '{"a": 1} x',
        "{'a': 1}",
        "NaN",
        "1, 2",
        "[1,]",
        "<html>",
    ]
    invalid += [
        '{"a": 1}}]]} junk',
        '{"a": 1}] junk',
        '{"a": 1}, "b": 2',
        "{}, 0]",
        "01",
        "{1: 2}",
        "-",
        "1.",
        '"1',
    ]
    assert_maps(
        spark,
        make_json_expression("{} IS NOT NULL".format),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
    assert_maps(
        spark,
        json_values.is_valid,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_casts_json_to_integer(spark):
    valid = {
        "5": 5,
        "5.0": 5,
        "1e3": 1000,
        '"-12"': -12,
        '"+4"': 4,
        '"007"': 7,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        "1.5",
        '"5.0"',
        '" 5"',
        '"5\\n"',
        '"1.2k"',
        '""',
        "true",
        "null",
        "[1]",
        "1e19",
        str(2**63),
    ]
    valid |= {
        "9007199254740993e0": 2**53 + 1,
        "150E-1": 15,
        "-0.0e999999999999": 0,
        "1." + "0" * 50: 1,
    }
    invalid += [
        "1734000000.00000001",
        "1." + "0" * 50 + "1",
        "1e-999999999",
        "1e400",
        "15e-1",
    ]
    assert_maps(
        spark,
        make_json_expression(json_sql.whole_number),
        valid | dict.fromkeys(invalid),
    )


def test_casts_json_to_boolean(spark):
    cases = {"true": True, '"FaLsE"': False} | dict.fromkeys(
        ['"yes"', '"t"', "1", '" true"', "null"]
    )
    assert_maps(spark, make_json_expression(json_sql.true_or_false), cases)


def test_json_types(spark):
    cases = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e400": "number",
        "false": "boolean",
    }
    cases |= {"null": "null", "{}": "object", "[]": "array"}
    assert_maps(
        spark, lambda column: json_values.json_type(json_values.parse(column)), cases
    )


def test_nested_json_is_single_line_and_preserves_values(spark):
    payloads = [
        '{\r\n "a": "line\\nbreak"\n}',
        '{"a": "\\u00e9\\ud83d\\udc1e"}',
        '{"a": "\\\\u00e9"}',
        '{"cut',
        None,
    ]
    nested = evaluate_expression(spark, json_values.nested_json, payloads)
    assert [json.loads(line) for line in nested] == [
        *map(json.loads, payloads[:3]),
        *payloads[3:],
    ]
    assert not any("\n" in line or "\r" in line for line in nested)
    assert "é🐞" in nested[1]
    numbers = evaluate_expression(
        spark, json_values.nested_json, ['["\\u00e9 1.50", 5.0, 1.50, 1e400]']
    )
    assert numbers == ['["é 1.50",5.0,1.50,1e400]']


def test_trim_to_null_strips_only_unicode_whitespace(spark):
    cases = {
        "\u3000a b\xa0\n": "a b",
        text.WHITESPACE: None,
        "": None,
        None: None,
        "\u200ba\x1f": "\u200ba\x1f",
    }
    assert_maps(spark, lambda column: F.expr(text.trim_to_null_sql(column)), cases)


def test_tokenizes_text_into_terms(spark):
    cases = {
        "Red, red FOX is_here 2024": ["red", "red", "fox", "here", "2024"],
        "Жук 東京都 🐞🐞🐞": ["жук", "東京都"],
    }
    assert_maps(spark, text.terms, cases | {"𐐀𐐀": [], None: None})


def test_normalizes_urls_and_extracts_hosts(spark):
    url = "HTTPS://WWW.A.example:80/X?q=1#top"
    assert_maps(
        spark,
        text.web_link,
        {url: "https://www.a.example:80/x", "/c/news/": None, "ftp://a": None},
    )
    assert_maps(
        spark,
        text.web_host,
        {url: "a.example", "http://www.www.a": "www.a", "http://www./": None},
    )


def test_days_and_hours_are_in_utc(spark):
    timestamps = [
        at("2024-03-10T00:00"),
        at("2024-11-03T23:59:59.999999"),
        at("1969-12-31T23:59:59.5"),
    ]
    assert evaluate_expression(spark, times.utc_day, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert evaluate_expression(spark, times.utc_hour, timestamps, "timestamp") == [
        0,
        23,
        23,
    ]


def test_date_parts_at_year_boundaries(spark):
    days = [
        date(year, 12, 25) + timedelta(days=offset)
        for year in (1969, *range(2019, 2027))
        for offset in range(14)
    ]
    for expression, expected in [
        (times.iso_year, lambda day: day.isocalendar().year),
        (times.week_start, lambda day: day - timedelta(days=day.weekday())),
        (times.year_month, lambda day: day.isoformat()[:7]),
        (times.day_name, lambda day: day.strftime("%A")),
        (times.is_weekend, lambda day: day.weekday() >= 5),
    ]:
        assert evaluate_expression(spark, expression, days, "date") == [
            expected(day) for day in days
        ]


def test_counts_weekend_days_in_date_range(spark):
    days = [date(1969, 12, 24) + timedelta(days=offset) for offset in range(16)]
    date_ranges = [(first, last) for first in days for last in days if first <= last]
    counts_df = create_df(spark, "first date, last date", date_ranges).select(
        times.count_weekend_days("first", "last")
    )
    expected = [
        (sum(first <= day <= last and day.weekday() >= 5 for day in days),)
        for first, last in date_ranges
    ]
    assert collect_tuples(counts_df) == expected


def test_parse_iso_instant_requires_timezone_and_valid_date(spark):
    cases = {
        "2025-01-21T10:00:00Z": datetime(2025, 1, 21, 10),
        "2025-01-21T23:30:00.25-02:00": datetime(2025, 1, 22, 1, 30, 0, 250_000),
        "20250121T093500Z": datetime(2025, 1, 21, 9, 35),
        "20250121T0935-0100": datetime(2025, 1, 21, 10, 35),
        "2025-01-21T10:00+0530": datetime(2025, 1, 21, 4, 30),
    }
    invalid = [
        "2025-02-30T00:00:00Z",
        "2025-01-21T10:00:00",
        "2025-01-21",
        "2025-01-21T25:00:00Z",
        "now",
        "",
    ]
    assert_maps(spark, times.parse_iso_instant, cases | dict.fromkeys(invalid))
