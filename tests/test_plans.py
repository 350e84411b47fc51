"""Tests for cluster scalability: scan pruning, single-pass reads, skew handling and shared scratch storage."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from hangarcast.domain import AIRCRAFT_DAY_KEYS, LabelRule
from hangarcast.errors import HangarcastError
from hangarcast.functions.weeks import build_week_range_filter
from hangarcast.operators.features import build_feature_rows
from hangarcast.operators.scoring import (
    answer_cases,
    answer_cases_as_asked,
    daily_risk_scores,
    parse_requests,
)
from hangarcast.queries import (
    evaluation,
    labels,
    monitoring,
    scoring,
    sensors,
    training,
)
from hangarcast.queries.fleet import FleetInputs
from hangarcast.runtime import session_settings, get_shared_folder
from tests.builders import SMALL_TREE
from tests.compare import assert_rows
from tests.plans import get_executed_plan

# Low thresholds so that Spark treats a few thousand rows as a large dataset.
TINY_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": 32,
}


def find_file_scans(plan: str, table_name: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table_name}.parquet" in line
    ]


def fake_cluster_session(checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_labelling_pushes_down_filters_and_prunes_columns(spark, sample_fleet):
    plan = get_executed_plan(FleetInputs(spark, sample_fleet).labelled)
    (log_scan,), (readings_scan,) = find_file_scans(
        plan, "operationinterruption"
    ), find_file_scans(plan, "sensor_readings")
    assert (
        "EqualTo(subsystem,3453)" in log_scan
        and "In(kind" in log_scan
        and "remarks" not in log_scan
    )
    assert (
        "ReadSchema: struct<aircraftid:string,read_at:timestamp_ntz,value:double>"
        in readings_scan
    )
    assert "partial_avg(value" in plan


def test_small_utilization_table_is_not_broadcast(spark, sample_fleet):
    fleet = FleetInputs(spark, sample_fleet)
    assert "Broadcast" not in get_executed_plan(
        build_feature_rows(fleet.readings, fleet.utilization)
    )


def test_daily_utilization_aggregates_are_not_broadcast(spark, sample_fleet):
    fleet = FleetInputs(spark, sample_fleet)
    cases_df = parse_requests(fleet.read("scoring_requests"))
    for df in (
        labels.labels_by_subsystem(spark, sample_fleet),
        labels.label_balance_by_horizon(spark, sample_fleet),
        monitoring.stuck_sensor_verdicts(spark, sample_fleet),
        daily_risk_scores(fleet.readings, fleet.utilization, SMALL_TREE),
        answer_cases(cases_df, fleet.readings, fleet.utilization, SMALL_TREE),
    ):
        assert "Broadcast" not in get_executed_plan(df)


def test_labelled_days_overwrites_table_with_sorted_range_partitioned_files(
    spark, larger_fleet, tmp_path
):
    labels.labelled_days(spark, larger_fleet, LabelRule("7200"), str(tmp_path))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(
            labels.labelled_days(spark, larger_fleet, table=str(tmp_path)),
            FleetInputs(spark, larger_fleet).labelled,
        )
    tables = (
        pq.read_table(path, columns=list(AIRCRAFT_DAY_KEYS))
        for path in tmp_path.glob("*.parquet")
    )
    keys_per_file = sorted(
        [tuple(row.values()) for row in table.to_pylist()] for table in tables
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) == 8 and keys == sorted(keys)


@pytest.mark.parametrize(
    ("query", "large_table"),
    [
        (sensors.sensor_daily_mean_by_series, "sensor_readings"),
        (labels.label_balance_by_horizon, "sensor_readings"),
        (scoring.alert_episodes, "sensor_readings"),
        (evaluation.monthly_backtest, "sensor_readings"),
        (evaluation.feature_areas, "training_rows"),
        (training.best_gini_split, "training_rows"),
    ],
)
def test_query_scans_large_table_once_without_python_udfs_or_cross_joins(
    spark, sample_fleet, query, large_table
):
    plan = get_executed_plan(query(spark, sample_fleet))
    assert len(find_file_scans(plan, large_table)) == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_point_in_time_scoring_scans_readings_once(spark, sample_fleet):
    fleet = FleetInputs(spark, sample_fleet)
    cases_df = parse_requests(fleet.read("scoring_requests"))
    plan = get_executed_plan(
        answer_cases_as_asked(cases_df, fleet.readings, fleet.utilization, SMALL_TREE)
    )
    assert len(find_file_scans(plan, "sensor_readings")) == 1


def test_week_filter_is_pushed_down_to_readings_scan(spark, sample_fleet):
    readings_df = FleetInputs(spark, sample_fleet).readings.where(
        build_week_range_filter("timeid", ["2024-03-11"])
    )
    (scan,) = find_file_scans(get_executed_plan(readings_df), "sensor_readings")
    assert (
        "GreaterThanOrEqual(read_at,2024-03-11T00:00), LessThan(read_at,2024-03-18T00:00)"
        in scan
    )


def test_hot_aircraft_day_key_triggers_skew_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id",
        "IF(id % 3 = 0, 'QK-TRV', string(id % 500)) AS aircraftid",
        "date_add(DATE '2024-03-14', IF(id % 3 = 0, 0, int(id % 2))) AS timeid",
        "rand(1) AS value",
        "rand(2) AS flighthours",
        "1 AS flightcycles",
        "0 AS delays",
    )
    cases_df = skewed_df.select("id", "flighthours", "aircraftid", "timeid")
    with session_settings(spark, TINY_THRESHOLDS):
        assert "skew=true" in get_executed_plan(
            build_feature_rows(skewed_df, skewed_df)
        )
        assert "skew=true" in get_executed_plan(
            answer_cases(cases_df, skewed_df, skewed_df, SMALL_TREE)
        )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(fake_cluster_session("hdfs:///scratch")) == "hdfs:///scratch"
    )
    with pytest.raises(HangarcastError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster_session(None))
