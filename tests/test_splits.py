"""Tests for train/validation splits."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hangarcast.operators.splits import find_cutoff_date, random_split_column
from hangarcast.queries import splits
from hangarcast.runtime import create_local_df
from tests.builders import day
from tests.compare import assert_rows, fetch_sql_rows


def is_within_sampling_error(count: int, total: int, fraction: float) -> bool:
    return (
        abs(count - fraction * total)
        <= 5 * math.sqrt(fraction * (1 - fraction) * total) + 1
    )


def test_random_split_assigns_each_row_once_independent_of_label(spark, odd_fleet):
    assignments = splits.random_split(spark, odd_fleet).collect()
    labels = dict(fetch_sql_rows(odd_fleet, "SELECT row_id, label FROM training_rows"))
    assert sorted(row.row_id for row in assignments) == sorted(labels)
    train_counts = Counter(
        labels[row.row_id] for row in assignments if row.part == "train"
    )
    assert all(
        is_within_sampling_error(train_counts[label], total, 0.7)
        for label, total in Counter(labels.values()).items()
    )


def test_random_split_depends_on_seed_not_partitioning(spark):
    ids_df = spark.range(-500, 500)

    def assign_splits(df, seed):
        return sorted(
            df.select("id", random_split_column(seed=seed, row_id="id")).collect()
        )

    assert (
        assign_splits(ids_df, 1)
        == assign_splits(ids_df.repartition(3), 1)
        != assign_splits(ids_df, 2)
    )


@pytest.mark.parametrize("row_id", ["id", None])
def test_random_split_normalizes_weights(spark, row_id):
    train_count = (
        spark.range(20_000)
        .filter(random_split_column((1, 4), row_id=row_id) == "train")
        .count()
    )
    assert is_within_sampling_error(train_count, 20_000, 0.2)


@pytest.mark.parametrize(
    "weights", [(0.7,), (0.5, 0.3, 0.2), (-1, 2), (0, 0), (math.nan, 1)]
)
def test_random_split_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        random_split_column(weights)


@pytest.mark.parametrize(
    ("counts", "cut"), [((7, 3), 0), ((6, 1, 3), 1), ((7 * 10**16 - 1, 3 * 10**16), 1)]
)
def test_cutoff_date_uses_exact_arithmetic(spark, counts, cut):
    counts_df = create_local_df(
        spark,
        [(day(n), count) for n, count in enumerate(counts)],
        "timeid date, row_count bigint",
    )
    assert find_cutoff_date(counts_df) == day(cut)


def test_split_by_aircraft_writes_disjoint_aircraft_sets(spark, odd_fleet, tmp_path):
    report_df = splits.split_by_aircraft(spark, odd_fleet, str(tmp_path))
    train_df, validation_df = (
        spark.read.parquet(f"{tmp_path}/part={part}")
        for part in ("train", "validation")
    )
    assert train_df.join(validation_df, "aircraftid", "semi").isEmpty()
    assert (
        train_df.count() + validation_df.count()
        == report_df.agg(F.sum("row_count")).first()[0]
    )


def test_split_by_date_leaves_gap_to_prevent_label_leakage(
    spark, sample_fleet, tmp_path
):
    report_df = splits.split_by_date(spark, sample_fleet, str(tmp_path))
    written_counts = (
        spark.read.parquet(str(tmp_path)).groupBy("timeid", "part").count().collect()
    )
    assert_rows(written_counts, report_df.filter("part != 'gap'").drop("positives"))
    last_train_date = max(row.timeid for row in written_counts if row.part == "train")
    first_validation_date = min(
        row.timeid for row in written_counts if row.part == "validation"
    )
    assert (first_validation_date - last_train_date).days > 7
