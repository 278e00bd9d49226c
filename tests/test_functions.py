"""Tests for column expressions on boundary values and malformed input."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql.functions import col

from lossbook.functions import parsing
from lossbook.functions.csv_lines import split_fields
from tests.support import at, make_df, collect_sorted, settings

few_examples = hypothesis_settings(max_examples=10, deadline=None, database=None)


def evaluate_on_texts(spark, column_fn, texts):
    df = make_df(spark, list(enumerate(texts)), "position int, text string")
    return [
        value
        for _, value in collect_sorted(df.select("position", column_fn(col("text"))))
    ]


def check(spark, column_fn, cases):
    assert dict(zip(cases, evaluate_on_texts(spark, column_fn, cases))) == cases


@pytest.fixture(
    params=[("UTC", "true"), ("Asia/Kolkata", "false")], ids=["ansi", "legacy"]
)
def any_session(request, spark):
    time_zone, ansi_enabled = request.param
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.ansi.enabled": ansi_enabled,
        },
    ):
        yield spark


def test_parse_money(any_session):
    valid_cases = {
        "10.005": "10.01",
        "-10.005": "-10.01",
        "\t1.2E+03 ": "1200",
        "+.5": "0.5",
        "5.": "5",
        "99999999.994": "99999999.99",
        "5e-3": "0.01",
        "1e-999999999": "0",
        "0e99": "0",
        "0." + "3" * 60: "0.33",
    }
    invalid_inputs = [
        "99999999.995",
        "1e999999999",
        "12,50",
        "$5",
        "NaN",
        "",
        " ",
        "1 2",
        "٣",
        None,
    ]
    cases = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    check(any_session, partial(parsing.parse_money, precision=10), cases)


@few_examples
@given(
    strategies.lists(
        strategies.decimals(-(10**9), 10**9, places=4), min_size=20, max_size=50
    )
)
def test_parse_money_matches_python_decimal(spark, numbers):
    rounded = [number.quantize(Decimal("0.01"), ROUND_HALF_UP) for number in numbers]
    texts = [f"{number:f}" for number in numbers] + [
        f"{number:E}" for number in numbers
    ]
    assert (
        evaluate_on_texts(spark, partial(parsing.parse_money, precision=12), texts)
        == rounded * 2
    )


def test_parse_int(any_session):
    valid_cases = {
        " 2019\n": 2019,
        "+19": 19,
        "-1": -1,
        "2147483647": 2**31 - 1,
        "0" * 30 + "7": 7,
    }
    invalid_inputs = ["2019.0", "2147483648", "1e3", "", "new", None]
    check(any_session, parsing.parse_int, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_date(any_session):
    valid_cases = {
        " 2024-3-5 ": date(2024, 3, 5),
        "2024-03-05T23:30:00-08:00": date(2024, 3, 5),
        "2024-02": date(2024, 2, 1),
        "2024": date(2024, 1, 1),
    }
    invalid_inputs = [
        "2023-02-29",
        "05-03-2024",
        "2024/03/05",
        "20240305",
        "12024-01-01",
        "",
        None,
    ]
    check(any_session, parsing.parse_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_timestamp(any_session):
    valid_cases = {
        "2024-03-05 09:05:30": at("2024-03-05 09:05:30"),
        "2024-3-5T9:05 ": at("2024-03-05 09:05"),
        "2024-03-05T09:05+02:00": at("2024-03-05 07:05"),
        "2024-03-05T09:05:30.1234567Z": at("2024-03-05 09:05:30.123456"),
        "2024-03-05": at("2024-03-05"),
        "2024": at("2024-01-01"),
    }
    invalid_inputs = [
        "09:05:30",
        "2024-03-05 24:00",
        "2024-03-05 09:05:30 PST",
        "now",
        "",
        None,
    ]
    check(
        any_session,
        parsing.parse_timestamp,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_day_first_time(any_session):
    invalid_inputs = [
        "5-3-2024 9:05",
        "30-02-2024 09:05",
        "05-03-2024 24:00",
        "05-03-2024 09:05 ",
    ]
    cases = {"05-03-2024 09:05": at("2024-03-05 09:05")} | dict.fromkeys(invalid_inputs)
    check(any_session, parsing.parse_day_first_time, cases)


def test_split_fields(spark):
    cases = {
        "a, b ,,": ["a", " b ", "", ""],
        '"a,b","",c': ["a,b", "", "c"],
        r'"say \"hi\", then",x\"y': ['say "hi", then', r"x\"y"],
        '17" wheel,"a\\b"': ['17" wheel', "a\\b"],
        'a,"never, closed': ["a", "never, closed"],
        '"' + r"\"," * 100_000 + '"': ['",' * 100_000],
    }
    check(spark, split_fields, cases)


@few_examples
@given(strategies.lists(strategies.text('a ,"é🚗\t'), min_size=1, max_size=30))
def test_quoted_fields_round_trip(spark, fields):
    line = ",".join('"' + field.replace('"', r"\"") + '"' for field in fields)
    assert evaluate_on_texts(spark, split_fields, [line]) == [fields]
