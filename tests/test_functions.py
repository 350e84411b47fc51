"""Tests for parsing and other column expressions."""

import math
from datetime import date, timedelta

from pyspark.sql.functions import col

from hangarcast.functions.literals import double_array
from hangarcast.functions.measures import all_finite, gini_decrease, is_exact_match
from hangarcast.functions.verdicts import label_number, verdict_columns
from hangarcast.functions.weeks import build_week_range_filter, collect_distinct_weeks
from hangarcast.runtime import create_local_df
from tests.builders import day
from tests.compare import assert_rows

LEAP_DAY = date(2024, 2, 29)


def assert_maps(spark, column_fn, expected: dict) -> None:
    input_df = create_local_df(spark, [(value,) for value in expected], "given string")
    assert dict(input_df.select("given", column_fn(col("given"))).collect()) == expected


def test_only_exact_label_match_is_positive(spark):
    negative_labels = ["NonMaintenance", "maintenance", "Maintenance ", None]
    assert_maps(
        spark, label_number, {"Maintenance": 1} | dict.fromkeys(negative_labels, 0)
    )


def test_exact_match_handles_quotes_and_backslashes(spark):
    expected = {"it's": True, "a\\b": True, "it's ": False, "IT'S": False, None: None}
    assert_maps(spark, lambda _: is_exact_match("given", ["it's", "a\\b"]), expected)


def test_probability_at_threshold_predicts_non_maintenance(spark):
    expected = {
        0.0: "NonMaintenance",
        0.5: "NonMaintenance",
        math.nextafter(0.5, 1): "Maintenance",
        None: None,
    }
    df = create_local_df(
        spark, [(value,) for value in expected], "probability double"
    ).withColumns(verdict_columns())
    assert {row.probability: row.verdict for row in df.collect()} == expected


def test_all_finite_excludes_null_nan_and_infinity(spark):
    df = create_local_df(
        spark,
        [(x,) for x in (-1e308, 0.0, None, math.nan, math.inf, -math.inf)],
        "x double",
    )
    assert_rows(df.filter(all_finite("x")), [(-1e308,), (0.0,)])


def test_double_literals_are_exact(spark):
    values = [0.1 + 0.2, -5e-324, 1.7976931348623157e308, math.inf, -math.inf]
    assert spark.range(1).select(double_array(values)).first()[0] == values


def test_gini_decrease_is_the_difference_of_impurities(spark):
    splits_df = create_local_df(
        spark,
        [(4, 1, 6, 5), (0, 0, 6, 5), (4, 2, 6, 3)],
        "a bigint, b bigint, c bigint, d bigint",
    )
    expected_decrease = 2 * 6 * 4 / 10 - 2 * 1 * 3 / 4 - 2 * 5 * 1 / 6
    assert_rows(
        splits_df.select(gini_decrease(*map(col, "abcd"))),
        [(expected_decrease,), (0.0,), (0.0,)],
    )


def test_weeks_start_on_monday(spark):
    dates_df = create_local_df(
        spark, [(day(offset),) for offset in (-1, 0, 6, 7, None)], "timeid date"
    )
    assert collect_distinct_weeks(dates_df) == [str(day(-7)), str(day(0)), str(day(7))]
    assert_rows(
        dates_df.filter(build_week_range_filter("timeid", [str(day(-7)), str(day(7))])),
        [(day(-1),), (day(7),)],
    )
    assert dates_df.filter(build_week_range_filter("timeid", [])).isEmpty()


def test_week_range_filter_includes_all_non_contiguous_weeks(spark):
    mondays = [day(0) + timedelta(weeks=i * i) for i in range(60)]
    dates_df = create_local_df(
        spark, [(monday + timedelta(days=6),) for monday in mondays], "timeid date"
    )
    assert dates_df.filter(
        build_week_range_filter("timeid", map(str, mondays))
    ).count() == len(mondays)
