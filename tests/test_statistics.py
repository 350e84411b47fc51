"""Tests for AUC, quantiles and running totals against brute-force results and the Spark ML evaluator."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from hangarcast.domain import FEATURES
from hangarcast.operators.metrics import approximate_roc_auc, compute_auc, count_classes
from hangarcast.operators.running import (
    MAX,
    SUM,
    slice_borders,
    with_rank,
    with_running_aggregates,
    with_value_slices,
)
from hangarcast.operators.sensors import sensor_ranges
from hangarcast.queries import labels, sensors, training
from hangarcast.runtime import create_local_df
from tests.brute_force import is_near_quantile, read_examples, roc_area
from tests.compare import assert_rows, fetch_sql_rows


def group_rows(rows: list[tuple]) -> dict[object, list[tuple]]:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def assert_quantiles_match(row, values) -> None:
    assert (row.readings, row.min_value, row.max_value) == (
        len(values),
        min(values),
        max(values),
    )
    assert row.p01 <= row.p50 <= row.p99
    for actual, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
        assert is_near_quantile(actual, values, quantile)


def test_auc_matches_spark_ml_evaluator(spark):
    rng = random.Random(1)
    scores = [float(rng.randint(0, 20)) for _ in range(500)]
    examples = [(1, score, int(rng.uniform(0, 40) < score)) for score in scores]
    df = create_local_df(spark, examples, "g int, score double, num_label int")
    actual = compute_auc(count_classes(df, "g", "score"), ["g"]).first()
    for metric, auc in (
        ("areaUnderROC", actual.roc_area),
        ("areaUnderPR", actual.pr_area),
    ):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="num_label", metricName=metric
        )
        assert auc == pytest.approx(evaluator.evaluate(df), abs=1e-12)


def test_sensor_ranges_use_finite_values_per_aircraft(spark, odd_fleet):
    finite_sql = "SELECT aircraftid, value FROM sensor_readings WHERE aircraftid IS NOT NULL AND isfinite(value)"
    values_by_aircraft = group_rows(fetch_sql_rows(odd_fleet, finite_sql))
    report = sensors.sensor_quantiles_approx(spark, odd_fleet).collect()
    assert sorted(row.aircraftid for row in report) == sorted(values_by_aircraft)
    for row in report:
        assert_quantiles_match(
            row, [value for (value,) in values_by_aircraft[row.aircraftid]]
        )


def test_sensor_ranges_stay_accurate_after_sketch_compression(spark):
    readings_df = spark.range(300_000).selectExpr(
        "'AB-CDE' AS aircraftid", "double(hash(id)) AS value"
    )
    assert_quantiles_match(
        sensor_ranges(readings_df).first(), readings_df.toArrow()["value"].to_pylist()
    )


@pytest.mark.parametrize("fleet", ["larger_fleet", "odd_fleet"])
def test_split_candidates_are_close_to_exact_quantiles(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    examples = read_examples(data_dir)
    report = group_rows(training.split_candidates_approx(spark, data_dir).collect())
    for feature in FEATURES:
        indices, thresholds, counts = zip(*sorted(report[feature]), strict=True)
        assert (indices, set(counts)) == (tuple(range(1, 32)), {len(examples)})
        assert list(thresholds) == sorted(thresholds)
        values = [getattr(example, feature) for example in examples]
        assert all(
            is_near_quantile(t, values, index / 32)
            for index, t in zip(indices, thresholds, strict=True)
        )


def test_approximate_auc_per_series_is_close_to_exact(spark, odd_fleet):
    expected = group_rows(fetch_sql_rows(odd_fleet, labels.SERIES_CASES_SQL))
    report = labels.series_roc_approx(spark, odd_fleet).collect()
    assert sorted(row.series for row in report) == sorted(expected)
    for row in report:
        scores, true_labels = zip(*expected[row.series], strict=True)
        assert (row.cases, row.positives) == (len(true_labels), sum(true_labels))
        assert row.roc_area == pytest.approx(roc_area(scores, true_labels), abs=0.004)


def test_approximate_auc_handles_class_imbalance_and_is_null_for_single_class(spark):
    cases_df = spark.range(100_000).selectExpr(
        "id % 2 AS g", "int(id % 200 = 0) AS num_label", "randn(1) AS noise"
    )
    cases_df = cases_df.withColumn("score", expr("greatest(noise + num_label, 0)"))
    imbalanced, all_negative = sorted(approximate_roc_auc(cases_df, ["g"]).collect())
    rows = cases_df.filter("g = 0").toArrow()
    assert imbalanced.roc_area == pytest.approx(
        roc_area(rows["score"], np.array(rows["num_label"])), abs=0.004
    )
    assert all_negative == (1, 50_000, 0, None)


@pytest.mark.parametrize(
    "query",
    [
        sensors.sensor_quantiles_approx,
        training.split_candidates_approx,
        labels.series_roc_approx,
    ],
)
def test_approximate_queries_return_no_rows_for_empty_input(spark, empty_fleet, query):
    assert query(spark, empty_fleet).collect() == []


@pytest.mark.parametrize("borders", [[], [50.0], [-1.0, 10.0, 10.0, 10.5, 99.0]])
def test_running_aggregates_are_independent_of_bucket_boundaries(spark, borders):
    df = spark.range(100).selectExpr(
        "id % 2 AS g", "double(id) AS value", "id AS weight"
    )
    aggregates = {"before": (SUM, "weight"), "previous": (MAX, "weight")}
    running_df = with_running_aggregates(
        with_value_slices(df, "value", borders), ["g"], ["value"], aggregates
    )
    expected = [
        (weight, total - weight, weight - 2 if weight > 1 else None)
        for weights in (range(0, 100, 2), range(1, 100, 2))
        for weight, total in zip(weights, accumulate(weights), strict=True)
    ]
    assert_rows(running_df.select("weight", "before", "previous"), expected)


def test_buckets_are_balanced_for_tightly_clustered_values(spark):
    df = spark.range(20_000).selectExpr("IF(id = 0, 1e9, 60 + id * 1e-9) AS value")
    boundaries = df.agg(slice_borders(spark, "value")).first()[0]
    bucket_sizes_df = (
        with_value_slices(df, "value", boundaries).groupBy("slice").count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 20_000 / 32


def test_ranks_are_consecutive_across_partitions(spark):
    ranked_df = with_rank(spark.range(1000).repartition(5), [desc("id")], "rank")
    assert_rows(ranked_df, [(row_id, 1000 - row_id) for row_id in range(1000)])
