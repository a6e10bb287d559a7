"""Tests for column functions. All email addresses, phone numbers and malformed values are synthetic."""

import csv
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from marketlake.functions.csv_records import (
    split_record,
    parse_strict_number,
    cast_field,
)
from marketlake.functions.dates import iso_day, lenient_day, utc_day
from marketlake.functions.money import percent, to_money
from marketlake.functions.text import email_address, phone_digits
from tests.support import day, make_df, settings


def evaluate(spark, column_fn, data_type, inputs) -> dict:
    """Apply a column function to each input and return a mapping of input to result."""
    df = make_df(spark, {"position": "int", "value": data_type}, enumerate(inputs))
    results = dict(df.select("position", column_fn(col("value"))).collect())
    return {value: results[position] for position, value in enumerate(inputs)}


def test_lenient_day_accepts_spaces_single_digits_and_time_suffix(spark):
    valid = [
        "2025-03-04",
        "  2025-3-4 ",
        "2025-03-04 23:59:59",
        "2025-03-04T",
        "2025-3-04 whenever",
    ]
    invalid = [
        None,
        "",
        "2025",
        "2025-03",
        "2025-02-30",
        "0000-01-01",
        "04/03/2025",
        "+2025-03-04",
        "2025-03-04\n",
    ]
    expected = dict.fromkeys(valid, day("2025-03-04")) | dict.fromkeys(invalid)
    assert evaluate(spark, lenient_day, "string", expected) == expected


def test_iso_day_accepts_only_valid_iso_dates(spark):
    invalid = ["2025-02-29", "2025-3-4", " 2025-03-04", "2025-03-04 1"]
    expected = {"2024-02-29": day("2024-02-29")} | dict.fromkeys(invalid)
    assert evaluate(spark, iso_day, "string", expected) == expected


def test_utc_day_ignores_session_time_zone(spark):
    expected = {-1: day("1969-12-31"), 0: day("1970-01-01"), 86_399: day("1970-01-01")}
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert (
            evaluate(
                spark,
                lambda seconds: utc_day(timestamp_seconds(seconds)),
                "bigint",
                expected,
            )
            == expected
        )


def test_to_money_rounds_half_up_and_returns_null_on_overflow(spark):
    expected = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        0.004: 0,
        1e16: None,
        float("inf"): None,
        None: None,
    }
    assert evaluate(spark, to_money, "double", expected) == expected


def test_percent_rounds_half_up_and_returns_null_for_zero_or_null_denominator(spark):
    expected = {3: Decimal("33.33"), 32: Decimal("3.13"), -2: -50, 0: None, None: None}
    assert (
        evaluate(
            spark, lambda denominator: percent(lit(1), denominator), "bigint", expected
        )
        == expected
    )


def test_emails_and_phone_numbers_are_normalised(spark):
    emails = {
        " Ana@Shop.EXAMPLE ": "ana@shop.example",
        "\tÉI@b": "\téi@b",
        "a@@b": "a@@b",
        "none": None,
        None: None,
    }
    assert evaluate(spark, email_address, "string", emails) == emails
    phones = {" 00-12 3": "00123", "-": None, "๑๒": None}
    assert evaluate(spark, phone_digits, "string", phones) == phones


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "int",
            {
                "+3": 3,
                "-007": -7,
                "2147483648": None,
                " 3": None,
                "3.0": None,
                "x": None,
                "": None,
            },
        ),
        (
            "double",
            {
                "2.5e1": 25.0,
                "-1": -1.0,
                "1e999": None,
                "NaN": None,
                "1d": None,
                "1,299.00": None,
            },
        ),
        ("boolean", {"0": False, "2": True, "-1": True, "yes": None}),
    ],
)
def test_parse_strict_number_accepts_only_numeric_literals(spark, kind, expected):
    assert (
        evaluate(
            spark, lambda text: parse_strict_number(text, kind), "string", expected
        )
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("int", {"+3": 3, " 3": None, "3.0": None}),
        ("double", {"2.5": 2.5, "Infinity": float("inf"), "free": None, "": None}),
        ("boolean", {"0": False, "2": True, "false": False, "perhaps": None}),
        ("string", {" a ": " a ", "": None}),
    ],
)
def test_cast_field_returns_typed_value_or_null(spark, kind, expected):
    assert (
        evaluate(spark, lambda text: cast_field(text, kind), "string", expected)
        == expected
    )


def test_split_record_round_trips_random_csv_fields(spark):
    rng = random.Random(5)
    records = {}
    for _ in range(3000):
        fields = [
            "".join(rng.choices('a ,"\\#\té🎁', k=rng.randint(0, 5))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(fields)
        records[buffer.getvalue()] = fields

    actual = evaluate(
        spark, lambda record: split_record(record, "abc"), "string", records
    )
    assert {
        record: [field or "" for field in fields] for record, fields in actual.items()
    } == records
