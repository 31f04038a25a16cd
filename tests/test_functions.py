"""Test column expressions on hand-picked values. The malformed inputs are synthetic."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from pitboard.functions import cleaning, outcomes, statistics
from pitboard.seasons import Seasons
from pitboard.sources.tables import summary_table


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, schema: str = "x string") -> None:
        df = summary_table(spark, [[value] for value in cases], schema)
        assert dict(df.select("*", expression).collect()) == cases

    return assert_cases


def test_null_markers_require_exact_case_sensitive_match(check):
    unchanged = {text: text for text in ("na", "NA ", " ", "none", "\\n", "N/A.")}
    check(
        cleaning.clean_text(F.col("x")),
        dict.fromkeys(cleaning.MISSING_MARKERS) | unchanged,
    )


def test_parse_int(check):
    valid = {"7": 7, "7.0": 7, "-12": -12, "007": 7, "999999999": 999_999_999}
    invalid = ("7.00", "7.5", "+7", " 7", "7\n", "1234567890", "٧", "tbc", "\\N", None)
    check(cleaning.parse_int(F.col("x")), valid | dict.fromkeys(invalid))


def test_parse_number(check):
    valid = {"210.500": 210.5, "-7": -7.0, "inf": math.inf, "-inf": -math.inf}
    invalid = ("201,774", ".5", "5.", "1e3", "Infinity", "NaN", "1d", "")
    check(cleaning.parse_number(F.col("x")), valid | dict.fromkeys(invalid))


def test_parse_lap_time(check):
    valid = {"1:27.452": 87_452, "12:00.001": 720_001, "0:59.999": 59_999}
    invalid = ("1:60.000", "100:00.000", "1:27.45", "1:7.452", "27.452")
    check(cleaning.parse_lap_time(F.col("x")), valid | dict.fromkeys(invalid))


def test_parse_clock_time(check):
    valid = {"14:10:00": 51_000_000, "00:00:00": 0, "23:59:59": 86_399_000}
    invalid = ("24:00:00", "4:10:00", "14:10", "14:10:00Z")
    check(cleaning.parse_clock_time(F.col("x")), valid | dict.fromkeys(invalid))


def test_parse_date(check):
    valid = {"2024-02-29": date(2024, 2, 29), "1500-01-01": date(1500, 1, 1)}
    invalid = (
        "1987-02-30",
        "2023-02-29",
        "2023-1-5",
        "2023",
        "0000-01-01",
        "2023-01-05T00",
    )
    check(cleaning.parse_date(F.col("x")), valid | dict.fromkeys(invalid))


def test_numeric_csv_fields_accept_null_markers_and_float_notation(check):
    check(
        cleaning.parse_csv_field(F.col("x"), "int"),
        {"3": 3, "3.0": 3, "\\N": None, "3.5": None},
    )
    check(cleaning.parse_csv_field(F.col("x"), "bigint"), {str(2**62 + 1): 2**62 + 1})
    check(
        cleaning.parse_csv_field(F.col("x"), "double"), {"1.0E-4": 0.0001, "NaN": None}
    )


def test_did_not_finish_flags_non_finishing_statuses(check):
    cases = {"Finished": 0, "+1 Lap": 0, "a=b": 0, "Engine": 1, "finished": 1, None: 1}
    check(outcomes.did_not_finish(), cases, "status string")


def test_expected_position_rounds_half_to_even_and_clamps_to_grid(check):
    cases = {0.2: 1, 2.5: 2, 3.5: 4, 19.5: 20, 24.0: 20, None: None}
    check(outcomes.expected_position(F.col("x")), cases, "x double")


def test_classification_metrics(spark):
    pairs = [(True, True), (True, False), (True, False), (False, True), (False, False)]
    df = summary_table(spark, pairs, "actual boolean, predicted boolean")
    columns = F.col("actual"), F.col("predicted")
    metrics = [
        m(*columns)
        for m in (statistics.accuracy, statistics.precision, statistics.recall)
    ]
    assert tuple(df.agg(*metrics).first()) == pytest.approx((0.4, 0.5, 1 / 3))
    assert tuple(df.filter("not actual and not predicted").agg(*metrics).first()) == (
        1,
        0,
        0,
    )


@pytest.mark.parametrize("test", [(2022, 2024), (2024, 2023), (2010, 2011)])
def test_rejects_overlapping_or_out_of_order_season_ranges(test):
    with pytest.raises(ValueError, match="forwards"):
        Seasons(train=(2017, 2022), test=test)
