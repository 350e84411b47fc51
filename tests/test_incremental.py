"""Tests for incremental table merges: late-arriving rows, batch replays and crash recovery."""

from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hangarcast.errors import BatchOrderError
from hangarcast.operators import joins
from hangarcast.operators.labels import build_labelled_rows
from hangarcast.plans.incremental import DailyMeansTable, TrainingTable
from hangarcast.runtime import create_local_df
from hangarcast.sources import weekly_table
from hangarcast.sources.weekly_table import WeeklyTable
from tests.builders import (
    AIRCRAFT,
    day,
    interruption_row,
    flown,
    timestamp_at,
    reading,
    table,
)
from tests.compare import assert_rows, count_stored_rows
from tests.stops import Stop, stopped_before_commit

TALLY_SCHEMA = "timeid date, tally bigint"


def tally_table(spark, path: Path) -> WeeklyTable:
    return WeeklyTable(
        spark,
        str(path),
        TALLY_SCHEMA,
        lambda df: df.groupBy("timeid").agg(F.sum("tally").alias("tally")),
    )


def add_tallies(counts_table: WeeklyTable, batch_id: int, *day_offsets: int) -> None:
    counts_table.upsert(
        batch_id,
        create_local_df(
            counts_table.spark,
            [(day(offset), 1) for offset in day_offsets],
            TALLY_SCHEMA,
        ),
    )


def make_input_batch(spark, readings=(), utilization=(), interruptions=()):
    return (
        table(spark, "sensor_readings", readings),
        table(spark, "aircraftutilization", utilization),
        table(spark, "operationinterruption", interruptions),
    )


def test_upsert_does_not_rewrite_other_week_partitions(spark, tmp_path):
    counts_table = tally_table(spark, tmp_path)
    add_tallies(counts_table, 0, 0, 7)
    first_partition = Path(tmp_path, "data", f"week={day(0)}")
    original_files = sorted(first_partition.rglob("*"))
    for batch_id in (1, 2):
        add_tallies(counts_table, batch_id, 7, 8)
    add_tallies(counts_table, 3)
    assert sorted(first_partition.rglob("*")) == original_files != []
    assert_rows(counts_table.read(), [(day(0), 1), (day(7), 3), (day(8), 2)])


def test_uncommitted_batch_is_not_visible_and_retry_is_idempotent(spark, tmp_path):
    counts_table = tally_table(spark, tmp_path)
    add_tallies(counts_table, 0, 0)
    with pytest.raises(Stop), stopped_before_commit():
        add_tallies(counts_table, 1, 0, 7)
    assert_rows(counts_table.read(), [(day(0), 1)])
    for _ in range(2):
        add_tallies(counts_table, 1, 0, 7)
    assert_rows(counts_table.read(), [(day(0), 2), (day(7), 1)])


def test_retry_applies_exactly_once_for_first_batch_and_sparse_batch_ids(
    spark, tmp_path
):
    counts_table = tally_table(spark, tmp_path)
    for committed_id, batch_id in pairwise([None, 999, 20_000]):
        with pytest.raises(Stop), stopped_before_commit():
            add_tallies(counts_table, batch_id, 0)
        assert counts_table.last_batch() == committed_id
        add_tallies(counts_table, batch_id, 0)
    assert_rows(counts_table.read(), [(day(0), 2)])


def test_out_of_order_batch_raises_instead_of_being_skipped(spark, tmp_path):
    counts_table = tally_table(spark, tmp_path)
    for batch_id in (0, 2, 0):
        add_tallies(counts_table, batch_id, 0)
    with pytest.raises(BatchOrderError, match="Batch 1 comes after batch 2"):
        add_tallies(counts_table, 1, 0)
    assert_rows(counts_table.read(), [(day(0), 2)])


def test_week_partition_is_compacted_periodically_and_reuses_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(weekly_table, "MAX_LAYERS", 2)
    counts_table = tally_table(spark, tmp_path)
    for batch_id in range(6):
        if batch_id == 4:
            with pytest.raises(Stop), stopped_before_commit():
                add_tallies(counts_table, batch_id, 0)
        add_tallies(counts_table, batch_id, 0)
        assert counts_table.layers().count() == 1 + batch_id % 2
    assert_rows(counts_table.read(), [(day(0), 6)])
    assert len(list(Path(tmp_path, "data", f"week={day(0)}").iterdir())) == 4


def test_late_reading_writes_one_row_per_table_regardless_of_partition_size(
    spark, tmp_path
):
    fleet = [f"AA-{i:03d}" for i in range(200)]
    initial_batch = make_input_batch(
        spark,
        [reading(0, aircraft=aircraft) for aircraft in fleet],
        [flown(0, aircraft=aircraft) for aircraft in fleet],
    )
    late_batch = make_input_batch(spark, [reading(0, 70.0, aircraft=fleet[7])])
    means_table = DailyMeansTable(spark, f"{tmp_path}/means")
    training_table = TrainingTable(spark, f"{tmp_path}/training")
    for batch_id, batch in enumerate([initial_batch, late_batch]):
        means_table.merge(batch_id, batch[0])
        training_table.merge(batch_id, *batch)
    assert [
        count_stored_rows(tmp_path / name)
        for name in ("means", "training/days", "training/rows")
    ] == [201] * 3
    for output_table in (means_table, training_table):
        assert_rows(
            output_table.read().groupBy("avg_sensor_val").count(),
            [(60.0, 199), (65.0, 1)],
        )


def test_late_readings_update_historical_daily_mean(spark, tmp_path):
    batches = [
        [reading(0, 60.0), reading(0, 60.0), reading(1, None)],
        [reading(0, 66.0, received=40), reading(None)],
    ]
    for batch_id, rows in [*enumerate(batches), *enumerate(batches)]:
        DailyMeansTable(spark, str(tmp_path)).merge(
            batch_id, table(spark, "sensor_readings", rows)
        )
    assert_rows(
        DailyMeansTable(spark, str(tmp_path)).read(),
        [
            (AIRCRAFT, day(0), 3, 62.0, timestamp_at(40), 2),
            (AIRCRAFT, day(1), 1, None, timestamp_at(1), 1),
        ],
    )


@pytest.mark.parametrize(
    ("most_keys", "most_layers"),
    [(1000, 16), (0, 2)],
    ids=["small batches", "large batches"],
)
def test_training_table_matches_full_rebuild_after_every_batch(
    spark, tmp_path, monkeypatch, most_keys, most_layers
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", most_keys)
    monkeypatch.setattr(weekly_table, "MAX_LAYERS", most_layers)
    batches = [
        ([reading(0, 60.0), reading(6)], [flown(0), flown(5)], []),
        ([reading(0, 70.0), reading(5)], [flown(0, 9.0)], [interruption_row(7)]),
        ([], [flown(6), flown(30)], []),
    ]
    previous_labels = [
        {day(0): None},
        {day(0): "NonMaintenance", day(5): None},
        {day(0): "Maintenance", day(5): "Maintenance", day(6): None},
    ]
    training_table = TrainingTable(spark, str(tmp_path))
    for batch_id, batch in enumerate(batches):
        training_table.merge(batch_id, *make_input_batch(spark, *batch))
        cumulative_inputs = (
            sum(parts, []) for parts in zip(*batches[: batch_id + 1], strict=True)
        )
        stored_rows = training_table.read().collect()
        assert_rows(
            [row[:-1] for row in stored_rows],
            build_labelled_rows(*make_input_batch(spark, *cumulative_inputs)).drop(
                "num_label"
            ),
        )
        assert {
            row.timeid: row.previous_label for row in stored_rows
        } == previous_labels[batch_id]


def test_partially_committed_merge_must_be_retried_before_next_batch(spark, tmp_path):
    training_table = TrainingTable(spark, str(tmp_path))
    training_table.merge(0, *make_input_batch(spark, [reading(0, 60.0)], [flown(0)]))
    late_batch = make_input_batch(
        spark, [reading(0, 70.0)], [flown(0)], [interruption_row(3)]
    )
    with pytest.raises(Stop), stopped_before_commit(f"{tmp_path}/rows"):
        training_table.merge(1, *late_batch)
    assert_rows(
        training_table.read().select("avg_sensor_val", "label"),
        [(60.0, "NonMaintenance")],
    )
    with pytest.raises(BatchOrderError, match="stopped halfway"):
        training_table.merge(2, *make_input_batch(spark))
    for _ in range(2):
        training_table.merge(1, *late_batch)
    assert_rows(
        training_table.read().select("avg_sensor_val", "label"),
        [(65.0, "Maintenance")] * 2,
    )
