"""Multi-batch streaming tests: late data, failure recovery and model updates."""

import os
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from hangarcast.model.store import (
    get_current_version,
    load_tree,
    read_version_origin,
    save_tree,
)
from hangarcast.model.training import TreeSettings
from hangarcast.model.tree import Node, Tree
from hangarcast.operators.sensors import with_day
from hangarcast.queries import upkeep
from hangarcast.queries.fleet import FleetInputs
from hangarcast.sources import filesystem
from hangarcast.streaming import requests
from hangarcast.streaming.closed_days import ClosedDayMeans
from hangarcast.streaming.daily_means import SensorFolderMeans
from hangarcast.streaming.retraining import RetrainingStream
from hangarcast.streaming.running import await_all, stopping
from hangarcast.streaming.verdicts import VerdictStream
from tests.builders import (
    AIRCRAFT,
    HEADER_LINE,
    OTHER_AIRCRAFT,
    SMALL_TREE,
    day,
    interruption_row,
    flown,
    timestamp_at,
    reading,
    request_row,
    write_files,
    write_tables,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    fetch_sql_rows,
    count_stored_rows,
)
from tests.odd_fleet import make_edge_case_tables
from tests.plans import get_executed_plan
from tests.stops import Stop, stopped_before_commit

MICROSECOND = 1 / 86_400_000_000
TREE_ROWS = list(SMALL_TREE.nodes.values())


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def delete_last_commit(tmp_path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash right after the sink write."""
    for commits_dir in (tmp_path / "output").rglob("_checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_sensor_files(file_ids: range) -> dict[str, str]:
    """Return synthetic sensor CSVs keyed by file name, each with its file ID as its only value."""
    return {
        f"{file_id}_AB-CDE.csv": f"{HEADER_LINE}{day(0)};egt;{file_id}"
        for file_id in file_ids
    }


def count_listing_jobs(spark) -> int:
    """Return the number of parallel file listing jobs Spark has run so far."""
    return (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_PARALLEL_LISTING_JOB_COUNT().getCount()
    )


def test_sensor_files_are_processed_exactly_once_even_when_late(
    spark, tmp_path, inbox, output
):
    content = f"\r\n{HEADER_LINE}{day(0)};egt;60\r\n{day(0)};egt;\r\n;egt;1\r\n"
    input_dir = write_files(
        inbox,
        {
            "1_AB-CDE.csv": content,
            "2 %_AB-CDE.csv": content,
            "3_AB-CDE.csv.tmp": content,
        },
    )
    SensorFolderMeans(spark, output).run(input_dir, files_per_batch=1)
    delete_last_commit(tmp_path)
    write_files(
        inbox,
        {
            "old_AB-CDE.csv": f"{day(0)};egt;999\n{day(0)};egt;66",
            "empty_AB-CDE.csv": "",
        },
    )
    os.utime(inbox / "old_AB-CDE.csv", (10**9, 10**9))
    means = SensorFolderMeans(spark, output)
    means.run(input_dir)
    assert_rows(means.read(), [(AIRCRAFT, day(0), 5, 62.0)])


def test_file_names_with_glob_characters_are_read_once_and_subdirectories_are_ignored(
    spark, tmp_path, output
):
    content = f"{HEADER_LINE}{day(0)};egt;60"
    input_dir = tmp_path / "Änderung 100%"
    write_files(
        input_dir,
        dict.fromkeys(["[1]_AB-CDE.csv", "{2}_AB-CDE.csv", "3_AB-CDE.csv"], content),
    )
    write_files(input_dir / "archive", {"4_AB-CDE.csv": content})
    means = SensorFolderMeans(spark, output)
    means.run(f"{input_dir}/")
    assert_rows(means.read(), [(AIRCRAFT, day(0), 3, 60.0)])


def test_mounted_directory_triggers_no_listing_job_even_after_restart(
    spark, inbox, output
):
    means = SensorFolderMeans(spark, output)
    initial_job_count = count_listing_jobs(spark)
    for file_ids in (range(50), range(50, 100)):
        means.run(write_files(inbox, make_sensor_files(file_ids)))
    assert count_listing_jobs(spark) == initial_job_count
    assert_rows(means.read(), [(AIRCRAFT, day(0), 100, 49.5)])


def test_remote_directory_is_listed_in_parallel(spark, inbox, output):
    write_files(inbox, make_sensor_files(range(50)))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.recorders.link./sensors", inbox.as_uri()
    )
    means = SensorFolderMeans(spark, output)
    initial_job_count = count_listing_jobs(spark)
    means.run("viewfs://recorders/sensors")
    assert count_listing_jobs(spark) == initial_job_count + 1
    assert_rows(means.read(), [(AIRCRAFT, day(0), 50, 24.5)])


def test_closes_days_before_unix_epoch(spark, inbox, output):
    data_dir = write_tables(inbox, sensor_readings=[reading(-30_000.5), reading(0)])
    assert_rows(
        upkeep.stream_closed_day_means(spark, data_dir, output),
        [(AIRCRAFT, day(-30_001), 1, 60.0)],
    )


def test_day_is_emitted_once_when_watermark_closes_it(spark, inbox, output):
    accepted = [
        reading(0, 60.0),
        reading(0.5, 70.0, received=1.5),
        reading(2 - MICROSECOND, aircraft=OTHER_AIRCRAFT),
    ]
    rejected = [reading(0.5, received=1.5 + MICROSECOND), reading(9, received=1)]
    rejected += [reading(1, aircraft=None), reading(None)]
    data_dir = write_tables(inbox, sensor_readings=accepted + rejected)
    assert upkeep.stream_closed_day_means(spark, data_dir, output).isEmpty()
    for batch in (
        [reading(1 - MICROSECOND, None, received=2 - MICROSECOND), reading(2)],
        [reading(2.5)],
    ):
        write_tables(inbox, sensor_readings=batch)
        assert_rows(
            upkeep.stream_closed_day_means(spark, data_dir, output),
            [(AIRCRAFT, day(0), 3, 65.0)],
        )
    reasons_df = ClosedDayMeans(spark, output).read_set_aside().select("reason")
    assert_rows(reasons_df, [("late",), ("clock_ahead",), ("no_key",), ("no_key",)])


def test_closed_days_are_evicted_from_state(spark, inbox, output):
    fleet = FleetInputs(
        spark,
        write_tables(inbox, sensor_readings=[reading(offset) for offset in range(30)]),
    )
    (state,) = (
        ClosedDayMeans(spark, output)
        .catch_up(fleet.stream("sensor_readings"), 2)
        .lastProgress.stateOperators
    )
    assert (state.numRowsTotal, state.numShufflePartitions) == (2, 2)


def test_reading_for_closed_day_is_quarantined_on_next_run(spark, inbox, output):
    fleet = FleetInputs(spark, str(inbox))
    means = ClosedDayMeans(spark, output)
    write_tables(inbox, sensor_readings=[reading(0), reading(9)])
    pending_batches = [
        [reading(0.5), reading(8 - MICROSECOND), reading(8), reading(10)]
    ]

    def write_batch_or_stop(seconds: float) -> None:
        if not pending_batches:
            raise Stop(seconds)
        write_tables(inbox, sensor_readings=pending_batches.pop())

    with patch(
        "hangarcast.streaming.closed_days.time", sleep=write_batch_or_stop
    ), pytest.raises(Stop, match="120"):
        means.run(fleet.stream("sensor_readings"), "2 minutes", state_partitions=1)
    assert_rows(means.read().select("timeid", "readings"), [(day(0), 1), (day(8), 1)])
    expected_quarantined = [
        (timestamp_at(0.5), "day_closed"),
        (timestamp_at(8 - MICROSECOND), "day_closed"),
    ]
    assert_rows(
        means.read_set_aside().select("read_at", "reason"), expected_quarantined
    )


def test_catch_up_runs_no_jobs_outside_its_two_streaming_queries(spark, inbox, output):
    fleet = FleetInputs(spark, str(inbox))
    means = ClosedDayMeans(spark, output)

    def get_non_streaming_job_ids() -> set[int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return set(spark.sparkContext.statusTracker().getJobIdsForGroup(None))

    initial_job_ids = get_non_streaming_job_ids()
    for batch in ([reading(0), reading(2)], [reading(4)]):
        write_tables(inbox, sensor_readings=batch)
        means.catch_up(fleet.stream("sensor_readings"), 1)
    assert not get_non_streaming_job_ids() - initial_job_ids
    assert_rows(means.read().select("timeid"), [(day(0),), (day(2),)])


@pytest.mark.parametrize("unrecorded", ["hours_reached", "closings", "both"])
def test_same_days_close_after_crash_between_totals_and_metadata_writes(
    spark, inbox, output, unrecorded
):
    fleet = FleetInputs(spark, str(inbox))
    means = ClosedDayMeans(spark, output)

    def process_batch(*rows: tuple) -> None:
        write_tables(inbox, sensor_readings=rows)
        means.catch_up(fleet.stream("sensor_readings"), 1)

    if unrecorded == "both":
        with patch.object(filesystem, "publish_text"), patch.object(
            means, "_announce_closing", side_effect=Stop
        ):
            pytest.raises(Stop, process_batch, reading(0), reading(9))
    else:
        process_batch(reading(0))
        with pytest.raises((Stop, StreamingQueryException)), stopped_before_commit(
            f"{output}/{unrecorded}"
        ):
            process_batch(reading(9))
    process_batch(reading(0.5))
    process_batch(reading(7.5), reading(8))
    assert_rows(means.read().select("timeid", "readings"), [(day(0), 2)])
    assert_rows(
        means.read_set_aside().select("read_at", "reason"),
        [(timestamp_at(7.5), "day_closed")],
    )


@pytest.mark.parametrize(
    "start", [13, -30_000], ids=["change of the clocks", "before 1970"]
)
def test_day_closes_only_when_accepted_reading_reaches_midnight_plus_delay(
    spark, inbox, output, start
):
    fleet = FleetInputs(spark, str(inbox))
    means = ClosedDayMeans(spark, output, delay_hours=6)
    prev_day = reading(start - 0.5, None)
    null_keys = [reading(start + 9, aircraft=None), reading(None)]
    for batch in (
        [],
        null_keys * 2,
        [reading(start + 0.2499)],
        [prev_day, prev_day, reading(start + 0.25)],
        [prev_day],
    ):
        write_tables(inbox, sensor_readings=batch)
        means.catch_up(fleet.stream("sensor_readings"), 1)
    assert_rows(means.read(), [(AIRCRAFT, day(start - 1), 2, None)])
    assert_rows(
        means.read_set_aside().groupBy("reason").count(),
        [("no_key", 4), ("day_closed", 1)],
    )


def test_files_partitioned_by_aircraft_close_same_days_with_one_file_per_batch(
    spark, sample_fleet, inbox, output
):
    for partition in range(4):
        rows = fetch_sql_rows(
            sample_fleet,
            f"FROM sensor_readings WHERE hash(aircraftid) % 4 = {partition}",
        )
        data_dir = write_tables(inbox, sensor_readings=rows)
    means_df = upkeep.stream_closed_day_means(spark, data_dir, output, batch_bytes=1)
    assert_matches_sql(means_df, data_dir, upkeep.CLOSED_DAY_MEANS_SQL)
    assert len(list(Path(output, "accepted").glob("batch=*"))) == 4


def test_late_reading_rewrites_one_verdict_regardless_of_week_size(
    spark, inbox, output
):
    aircraft_ids = [f"AA-{i:03d}" for i in range(200)]
    utilization = [flown(0, aircraft=aircraft) for aircraft in aircraft_ids[:150]]
    write_tables(inbox, aircraftutilization=utilization, stored_tree=TREE_ROWS)
    for batch in (
        [reading(0, aircraft=aircraft) for aircraft in aircraft_ids],
        [reading(0, 80.0, aircraft_ids[7])],
    ):
        verdicts_df = upkeep.stream_daily_score(
            spark, write_tables(inbox, sensor_readings=batch), output
        )
    assert count_stored_rows(Path(output)) == 201
    assert_rows(
        verdicts_df.groupBy("verdict").count(),
        [("NonMaintenance", 149), ("Maintenance", 1)],
    )


def test_request_scoring_pushes_down_date_filters_and_semi_joins_before_shuffle(
    spark, inbox, output
):
    tables = {
        "sensor_readings": [reading(1)],
        "aircraftutilization": [flown(1)],
        "stored_tree": TREE_ROWS,
    }
    data_dir = write_tables(
        inbox, scoring_requests=[request_row(1, 1, asked=3)], **tables
    )
    plans = []
    with patch.object(
        requests, "write_table", lambda df, _: plans.append(get_executed_plan(df))
    ):
        upkeep.stream_request_scoring(spark, data_dir, output)
    above_scan, _, scan = plans[0].partition("sensor_readings.parquet")
    pushed_filters = scan.splitlines()[0]
    assert (
        f"GreaterThanOrEqual(read_at,{day(1)}T00:00), LessThan(read_at,{day(2)}T00:00)"
        in pushed_filters
    )
    assert f"LessThanOrEqual(received_at,{day(3)}T00:00)" in pushed_filters
    assert "LeftSemi" in above_scan.rpartition("Exchange hashpartitioning")[2]


def test_backlog_is_processed_in_batches_of_configured_size(spark, inbox, output):
    for value in (60.0, 70.0, 80.0):
        data_dir = write_tables(inbox, sensor_readings=[reading(0, value)])
    write_tables(inbox, aircraftutilization=[flown(0)], stored_tree=TREE_ROWS)
    verdicts_df = upkeep.stream_daily_score(spark, data_dir, output, batch_bytes=1)
    assert_rows(verdicts_df, [(AIRCRAFT, day(0), 70.0, 0.9, "Maintenance")])
    assert len(list(Path(output, "_checkpoint", "commits").glob("[0-9]*"))) == 3


def test_day_is_scored_once_utilization_arrives_without_new_readings_for_that_day(
    spark, inbox, output
):
    data_dir = write_tables(
        inbox,
        sensor_readings=[reading(0)],
        aircraftutilization=[],
        stored_tree=TREE_ROWS,
    )
    assert upkeep.stream_daily_score(spark, data_dir, output).isEmpty()
    write_tables(inbox, sensor_readings=[reading(1)], aircraftutilization=[flown(0)])
    assert_rows(
        upkeep.stream_daily_score(spark, data_dir, output),
        [(AIRCRAFT, day(0), 60.0, 0.2, "NonMaintenance")],
    )


@pytest.mark.parametrize(
    ("query", "statement", "streamed"),
    [
        (
            upkeep.stream_closed_day_means,
            upkeep.CLOSED_DAY_MEANS_SQL,
            "sensor_readings",
        ),
        (upkeep.stream_daily_score, upkeep.DAILY_VERDICTS_SQL, "sensor_readings"),
        (
            upkeep.stream_request_scoring,
            upkeep.ANSWERS_AS_ASKED_SQL,
            "scoring_requests",
        ),
    ],
    ids=["closed days", "verdicts", "requests"],
)
def test_incremental_loads_and_replayed_batches_do_not_change_result(
    spark, tmp_path, inbox, output, query, statement, streamed
):
    tables = make_edge_case_tables()
    rows_by_arrival = sorted(tables.pop(streamed), key=lambda row: row[-1])
    data_dir = write_tables(
        inbox, **tables, **{streamed: rows_by_arrival[: len(rows_by_arrival) // 2]}
    )
    query(spark, data_dir, output)
    delete_last_commit(tmp_path)
    write_tables(inbox, **{streamed: rows_by_arrival[len(rows_by_arrival) // 2 :]})
    assert_matches_sql(query(spark, data_dir, output), data_dir, statement)


def test_late_reading_updates_verdict_after_failed_run(spark, inbox, output):
    data_dir = write_tables(
        inbox,
        sensor_readings=[reading(0)],
        aircraftutilization=[flown(0)],
        stored_tree=TREE_ROWS,
    )
    assert_rows(
        upkeep.stream_daily_score(spark, data_dir, output),
        [(AIRCRAFT, day(0), 60.0, 0.2, "NonMaintenance")],
    )
    write_tables(inbox, sensor_readings=[reading(0, 80.0, received=90)])
    with pytest.raises(StreamingQueryException, match="Stop"), stopped_before_commit():
        upkeep.stream_daily_score(spark, data_dir, output)
    assert_rows(
        upkeep.stream_daily_score(spark, data_dir, output),
        [(AIRCRAFT, day(0), 70.0, 0.9, "Maintenance")],
    )


def test_label_becomes_positive_regardless_of_stream_arrival_order(
    spark, inbox, output
):
    data_dir = write_tables(
        inbox,
        aircraftutilization=[flown(0)],
        operationinterruption=[interruption_row(27)],
    )
    assert_rows(
        upkeep.stream_label_updates(spark, data_dir, output),
        [(AIRCRAFT, day(0), "NonMaintenance", None)],
    )
    interruptions = [
        interruption_row(7, recorded=90),
        interruption_row(6, recorded=91),
        interruption_row(27, "Inspection", recorded=92),
    ]
    write_tables(
        inbox,
        aircraftutilization=[flown(20), flown(20)],
        operationinterruption=interruptions,
    )
    assert_rows(
        upkeep.stream_label_updates(spark, data_dir, output),
        [
            (AIRCRAFT, day(0), "Maintenance", timestamp_at(90)),
            (AIRCRAFT, day(20), "Maintenance", timestamp_at(27)),
        ],
    )


def test_running_stream_picks_up_each_new_model_version(spark, tmp_path, inbox, output):
    fleet = FleetInputs(
        spark,
        write_tables(
            inbox, sensor_readings=[], aircraftutilization=[flown(n) for n in range(3)]
        ),
    )
    model_dir = str(tmp_path / "models")
    save_tree(spark, SMALL_TREE, model_dir)
    verdict_stream = VerdictStream(spark, output)
    readings_df = with_day(fleet.stream("sensor_readings"))
    scoring_query = verdict_stream.start(
        readings_df, fleet.source("aircraftutilization"), model_dir, "100 milliseconds"
    )
    with stopping(scoring_query):
        for offset in range(3):
            write_tables(inbox, sensor_readings=[reading(offset)])
            scoring_query.processAllAvailable()
            save_tree(spark, Tree([Node.leaf("T", 1, offset + 3)]), model_dir)
    expected = [(day(0), 0.2, 1), (day(1), 0.75, 2), (day(2), 0.8, 3)]
    assert_rows(
        verdict_stream.read().select("timeid", "probability", "model_version"), expected
    )


def test_retraining_saves_tree_only_if_better_on_holdout_days(
    spark, tmp_path, inbox, output
):
    fleet = FleetInputs(spark, str(inbox))
    model_dir = str(tmp_path / "models")
    sources = fleet.source("aircraftutilization"), fleet.source("operationinterruption")

    def retrain_and_get_version(
        readings=(), utilization=(), interruptions=(), **options
    ) -> int | None:
        write_tables(
            inbox,
            sensor_readings=readings,
            aircraftutilization=utilization,
            operationinterruption=interruptions,
        )
        readings_df = with_day(fleet.stream("sensor_readings"))
        await_all(
            RetrainingStream(spark, output, **options).start(
                readings_df, *sources, model_dir
            )
        )
        return get_current_version(spark, model_dir)

    assert (
        retrain_and_get_version(
            map(reading, range(10)),
            map(flown, range(30)),
            [interruption_row(16, "Inspection")],
        )
        is None
    )
    assert (
        retrain_and_get_version(
            [reading(n, 70.0) for n in range(10, 30)],
            [],
            [interruption_row(17), interruption_row(24, "Inspection")],
        )
        == 1
    )
    # Labels are final for days 0 to 17, and some days of each class are held out.
    tree = load_tree(spark, model_dir)
    negatives = tree.root.negatives
    positives = tree.root.positives
    assert 0 < negatives < 10 and 0 < positives < 8
    root = Node("T", "avg_sensor_val", 65.0, negatives, positives)
    assert tree == Tree(
        [root, Node.leaf("TL", negatives, 0), Node.leaf("TR", 0, positives)]
    )
    assert read_version_origin(spark, model_dir, 1) == f"batch 1 of {output}"
    delete_last_commit(tmp_path)
    assert (
        retrain_and_get_version([reading(3)], settings=TreeSettings(max_depth=0)) == 1
    )


def test_retraining_uses_only_latest_weeks_with_final_labels(
    spark, tmp_path, inbox, output
):
    fleet = FleetInputs(spark, str(inbox))
    model_dir = str(tmp_path / "models")
    # Sensor values drop before the first interruption and rise before the second. Labels are final through day 48.
    daily_values = (
        dict.fromkeys(range(70), 60.0)
        | dict.fromkeys(range(10, 18), 40.0)
        | dict.fromkeys(range(38, 46), 70.0)
    )
    write_tables(
        inbox,
        sensor_readings=[
            reading(*day_and_value) for day_and_value in daily_values.items()
        ],
        aircraftutilization=map(flown, daily_values),
        operationinterruption=[
            interruption_row(17),
            interruption_row(45),
            interruption_row(55, "Inspection"),
        ],
    )
    sources = fleet.source("aircraftutilization"), fleet.source("operationinterruption")
    readings_df = with_day(fleet.stream("sensor_readings"))
    await_all(
        RetrainingStream(spark, output, history_weeks=3).start(
            readings_df, *sources, model_dir
        )
    )
    tree = load_tree(spark, model_dir)
    assert tree.thresholds("avg_sensor_val") == [65.0] and tree.root.size < 21
