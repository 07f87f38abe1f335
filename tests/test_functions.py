"""Tests for column expressions against hand-computed values."""

import math
import random
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from epilake.functions import dates, formatting, headers, numbers, ratios, text
from tests.support import evaluate_expression


def check(spark, column_fn, cases: dict, schema: str = "x string"):
    assert (
        dict(
            zip(cases, evaluate_expression(spark, column_fn(F.col("x")), cases, schema))
        )
        == cases
    )


def test_clean_text_trims_only_spaces_and_applies_unicode_uppercasing(spark):
    check(
        spark,
        text.clean_text,
        {" bra ": "BRA", "cub\t": "CUB\t", "straße": "STRASSE", "": "", None: None},
    )


def test_is_aggregate_code_does_not_trim_input(spark):
    check(
        spark,
        text.is_aggregate_code,
        {
            "owid_wrl": True,
            "OWIDX": True,
            "OWID ": True,
            "OWID": False,
            " OWID_X": False,
        },
    )


def test_safe_count_rounds_doubles_half_away_from_zero(spark):
    cases = {
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        2.0**52 + 1: 2**52 + 1,
        -(2.0**63): -(2**63),
    }
    cases |= dict.fromkeys([2.0**63, 1e20, math.nan, -math.inf, None])
    check(spark, lambda x: numbers.safe_count(x, DoubleType()), cases, "x double")


def test_safe_count_preserves_precision_of_strings_and_integers(spark):
    cases = {
        "12.0": 12,
        " -2.5 ": -3,
        "1.4E9": 1_400_000_000,
        "9223372036854775807": 2**63 - 1,
        "1e-999999999": 0,
    }
    cases |= dict.fromkeys(["9223372036854775808", "1e999999999", "abc", "", None])
    check(spark, lambda x: numbers.safe_count(x, StringType()), cases)
    check(
        spark,
        lambda x: numbers.safe_count(x, LongType()),
        {2**62 + 1: 2**62 + 1},
        "x long",
    )


def test_safe_double_parses_only_decimal_strings(spark):
    cases = {"0.25": 0.25, " +.5e1 ": 5.0, "3.": 3.0}
    cases |= dict.fromkeys(
        [
            "1.803.987",
            "1,5",
            "1d",
            "NaN",
            "Infinity",
            "0x1p3",
            "1e999",
            "5\n",
            "\t5",
            "٣",
            ".",
        ]
    )
    check(spark, lambda x: numbers.safe_double(x, StringType()), cases)


def test_scrub_number_strips_non_numeric_characters_without_inferring_format(spark):
    check(
        spark,
        numbers.scrub_number,
        {
            "$ 12.5": 12.5,
            "1,234": 1234,
            "1.5E+03": 1.503,
            "2.450.125": None,
            "1-2": None,
            "-": None,
        },
    )


def test_iso_date_parsing_is_strict(spark):
    cases = {"2020-02-29": date(2020, 2, 29), "0001-01-01": date.min}
    check(
        spark,
        dates.iso_day,
        cases
        | dict.fromkeys(
            ["2021-02-29", "2021-1-5", "2021-01-05\n", "44197", "0000-01-01"]
        ),
    )


def test_repair_date_parses_lenient_formats_and_excel_serials_within_bounds(spark):
    cases = {
        " 2021-3-4 23:59:59 ": "2021-03-04",
        "44197.99999999999999999": "2021-01-01",
        "00043466": "2019-01-01",
    }
    cases |= dict.fromkeys(
        [
            "43465",
            "2025-01-01",
            "2021-02-30",
            "2021-03-04 24:00:00",
            "20210304",
            "9" * 30,
            "-44197",
        ]
    )
    check(spark, dates.repair_date, cases)
    check(spark, lambda x: dates.repair_date(dates.repair_date(x)), cases)
    check(
        spark,
        lambda x: dates.repair_date(x, date(1900, 1, 1), date(2000, 1, 1)),
        {"2": "1900-01-01", "44197": None},
    )


def test_date_parsing_uses_first_format_that_yields_valid_date(spark):
    cases = {
        "03.04.2021": (date(2021, 4, 3), "DD.MM.YYYY"),
        "03.14.2021": (date(2021, 3, 14), "MM.DD.YYYY"),
        "03x04x2021": None,
    }
    check(
        spark,
        lambda x: dates.first_matching_format(x, ["DD.MM.YYYY", "MM.DD.YYYY"]),
        cases,
    )
    with pytest.raises(ValueError, match="once each"):
        dates.parse_date_with_format(F.col("x"), "YYYY-MM")


def test_epoch_day_infers_unit_from_magnitude(spark):
    cases = dict.fromkeys(
        [1577836800000000000, 1577836800000, 1577923199, 20200101], date(2020, 1, 1)
    )
    check(
        spark,
        dates.epoch_day,
        cases | dict.fromkeys([10**12 - 1, 10**18 - 1, 20200230, 1010101, -1]),
        "x long",
    )


def test_timestamp_epoch_round_trip_handles_dst_gap(spark):
    def round_trip(ts):
        return dates.epoch_seconds_to_timestamp(
            numbers.floor_divide(
                dates.micros_since_1970(ts, TimestampNTZType()), F.lit(10**6)
            )
        )

    timestamps = [
        datetime(2020, 9, 6, 0, 30),
        datetime(1969, 12, 31, 23, 59, 59, 7),
        datetime.min,
        datetime.max,
    ]
    check(
        spark,
        round_trip,
        {ts: ts.replace(microsecond=0) for ts in timestamps},
        "x timestamp_ntz",
    )


@pytest.mark.parametrize("scale", [1, 100, 100_000])
def test_ratios_equal_exact_fractions_rounded_half_away_from_zero(spark, scale):
    rng = random.Random(scale)
    ties = [
        (odd * factor, 200 * scale * factor)
        for odd in range(-301, 302, 2)
        for factor in (1, 10**11 + 3)
    ]
    near_ties = [(n + offset, d) for n, d in ties for offset in (-1, 1)]
    large_pairs = [
        (
            rng.randrange(-(2**63), 2**63),
            rng.choice([-1, 1]) * rng.randrange(2**40, 2**63),
        )
        for _ in range(300)
    ]
    pairs = ties + near_ties + large_pairs

    def compute_expected_ratio(n, d):
        return (
            math.copysign(
                math.floor(abs(Fraction(n * scale * 100, d)) + Fraction(1, 2)), n * d
            )
            / 100
        )

    ratio = ratios.rounded_ratio(F.col("n"), F.col("d"), scale)
    assert evaluate_expression(spark, ratio, pairs, "n long, d long") == [
        compute_expected_ratio(*pair) for pair in pairs
    ]
    edge_cases = [(1, 0), (None, 1), (1, None), (2**62, 1)]
    assert evaluate_expression(spark, ratio, edge_cases, "n long, d long") == [
        None,
        None,
        None,
        2.0**62 * scale,
    ]


def test_capping_preserves_nulls(spark):
    check(spark, ratios.capped, {110.0: 100.0, 99.5: 99.5, None: None}, "x double")


def test_formats_counts_and_percentages(spark):
    count_cases = {
        1234567.9: "1.234.567",
        -1234.9: "-1.234",
        -0.4: "0",
        1e19: "10.000.000.000.000.000.000",
        math.nan: "0",
        None: "0",
    }
    check(spark, formatting.format_count, count_cases, "x double")
    check(
        spark,
        formatting.format_percent,
        {1.5: "1,50%", -1234.56: "-1234,56%", None: "0,00%"},
        "x double",
    )


def test_staged_column_names_are_normalized(spark):
    check(
        spark,
        headers.staged_name,
        {" Total  Cases\t": "total__cases", " Situação\n": "situação", "": ""},
    )


def test_bronze_column_names_are_sanitized_and_unique(spark):
    long_header = "x" * 239 + " y"
    rows = [
        ([" Total Cases ", "GDP (US$)", "65 older", "%%", "População", ""],),
        (["a b", "a_b_2", "a-b", "A_B_2", long_header, long_header],),
    ]
    assert evaluate_expression(
        spark, headers.bronze_names(F.col("x")), rows, "x array<string>"
    ) == [
        ["TOTAL_CASES", "GDP_US", "C_65_OLDER", "C_COL", "POPULA_O", "C_COL_2"],
        ["A_B", "A_B_2", "A_B_3", "A_B_2_2", "X" * 239 + "_", "X" * 239 + "__2"],
    ]
