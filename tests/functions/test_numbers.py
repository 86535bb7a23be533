from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import evaluate_expression, create_df
from zvirka.functions import numbers


def test_parse_score_accepts_decimal_comma_or_point(spark):
    valid = {
        "150,0": 150,
        "150": 150,
        " 150.000 ": 150,
        "120,5": 120.5,
        "0,0": 0,
        "9" * 30: 1e30,
    }
    invalid = dict.fromkeys(
        [
            "null",
            "",
            "1,2,3",
            "15O,5",
            "-1",
            "1e2",
            "150,",
            ",5",
            "150\n",
            "\t150",
            "٣",
            None,
        ]
    )
    assert (
        evaluate_expression(spark, numbers.parse_score, valid | invalid)
        == valid | invalid
    )


def test_parse_double_accepts_only_decimal_notation(spark):
    valid = {"1.5e3": 1500, "-.5": -0.5, "+2.": 2, " 0 ": 0}
    invalid = dict.fromkeys(["NaN", "Infinity", "1d", "0x1p3", "1,5", "", "e5", None])
    assert (
        evaluate_expression(spark, numbers.parse_double, valid | invalid)
        == valid | invalid
    )


def test_parse_whole_accepts_only_64_bit_integers(spark):
    expected = {
        "007": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.0": None,
    }
    assert evaluate_expression(spark, numbers.parse_whole, expected) == expected


def test_integral_doubles_are_formatted_without_point_or_exponent(spark):
    expected = {155.0: "155", 12345678.0: "12345678", 120.5: "120.5", None: None}
    assert (
        evaluate_expression(spark, numbers.number_to_text, expected, "double")
        == expected
    )


def test_only_six_or_seven_digit_codes_are_zero_padded(spark):
    expected = {
        12345: "12345",
        123456: "00123456",
        1234567: "01234567",
        123456789: "123456789",
        None: None,
    }
    assert (
        evaluate_expression(spark, numbers.restore_leading_zeros, expected, "bigint")
        == expected
    )


def test_rounds_half_to_even(spark):
    expected = {0.5: 0, 1.5: 2, 2.5: 2, -2.5: -2, None: None}
    assert (
        evaluate_expression(spark, numbers.round_half_even, expected, "double")
        == expected
    )
    assert evaluate_expression(
        spark, lambda value: numbers.round_half_even(value, 2), [0.125], "double"
    ) == {0.125: 0.12}


def test_sum_money_returns_zero_for_all_null_input(spark):
    amounts_df = create_df(spark, "amount decimal(18,2)", [None])
    assert amounts_df.agg(numbers.sum_money(F.col("amount"))).first()[0] == Decimal(
        "0.00"
    )
