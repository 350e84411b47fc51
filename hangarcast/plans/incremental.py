"""Tables that are updated incrementally, without rereading earlier batches.

Batch IDs increase monotonically. Merges are idempotent, so an interrupted run can simply be
rerun: it resumes from the first unmerged batch.
A new batch with a lower ID than the last one raises `BatchOrderError`.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when

from hangarcast.domain import AIRCRAFT_DAY_KEYS, DEFAULT_LABEL_RULE, FEATURES, LabelRule
from hangarcast.errors import BatchOrderError
from hangarcast.functions.verdicts import to_label_text
from hangarcast.operators.joins import build_aircraft_day_prefilter, join_day_facts
from hangarcast.operators.labels import explode_horizon_days, filter_relevant_entries
from hangarcast.operators.sensors import (
    TOTALS_SCHEMA,
    merge_total_aggregates,
    daily_totals,
    drop_null_keys,
    mean_of_totals,
)
from hangarcast.operators.utilization import (
    UTILIZATION_COLUMNS,
    select_utilization_features,
)
from hangarcast.sources.weekly_table import WeeklyTable


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[str]
) -> list[DataFrame]:
    """Split rows into batches by arrival time: before the first cutoff, between cutoffs, and from the last onward."""
    bounds = [None, *(lit(cutoff).cast("timestamp_ntz") for cutoff in cutoffs), None]
    batches = []
    for start, end in pairwise(bounds):
        batch_df = df if start is None else df.filter(col(arrival_col) >= start)
        batches.append(
            batch_df if end is None else batch_df.filter(col(arrival_col) < end)
        )
    return batches


class DailyMeansTable:
    """Daily sensor means, updated by late-arriving readings. Means are derived from stored sums and counts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{TOTALS_SCHEMA}, last_received_at timestamp_ntz, batches int"
        self._table = WeeklyTable(spark, path, schema, self._combine)

    def merge(self, batch_id: int, readings_df: DataFrame) -> None:
        """Merge a batch of data-link readings, dropping those with a null aircraft or day."""
        updates_df = daily_totals(
            drop_null_keys(readings_df), F.max("received_at").alias("last_received_at")
        )
        self._table.upsert(batch_id, updates_df.withColumn("batches", lit(1)))

    def weeks(self) -> list[str]:
        """Return the start dates (Mondays) of the weeks with readings, as sorted strings."""
        return sorted(self._table.weeks_written_since(None))

    def read(self, weeks: Sequence[str] | None = None) -> DataFrame:
        """Return one row per aircraft-day with its mean, latest arrival time and number of contributing batches.

        If `weeks` is given, only the files for those weeks are read.
        """
        totals_df = self._table.read(weeks)
        return totals_df.select(
            *AIRCRAFT_DAY_KEYS,
            "readings",
            mean_of_totals(),
            "last_received_at",
            "batches",
        )

    @staticmethod
    def _combine(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy(*AIRCRAFT_DAY_KEYS).agg(
            *merge_total_aggregates(),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("batches").cast("int").alias("batches"),
        )


class TrainingTable:
    """Incrementally maintained labelled feature rows that match a full rebuild after every batch.

    A day's readings, utilisation rows and interruptions can arrive in any order, so state is kept in
    two tables. `days` has one row per aircraft-day, with its sensor totals and the first batch to supply
    each of readings, utilisation and a positive label. `rows` has every utilisation row with its day's
    mean and label; a row becomes visible once its day has both readings and utilisation data.
    """

    _FIRST_BATCHES = ("sensed_in", "flown_in", "positive_in")

    def __init__(
        self, spark: SparkSession, path: str, rule: LabelRule = DEFAULT_LABEL_RULE
    ) -> None:
        self._rule = rule
        days_schema = f"{TOTALS_SCHEMA}, sensed_in bigint, flown_in bigint, positive_in bigint, touched_in bigint"
        rows_schema = (
            "aircraftid string, timeid date, flighthours double, flightcycles int, delays int, "
            "avg_sensor_val double, label string, listed_in bigint, positive_in bigint, touched_in bigint"
        )
        self._days = WeeklyTable(spark, f"{path}/days", days_schema, self._combine_days)
        self._rows = WeeklyTable(spark, f"{path}/rows", rows_schema, self._latest_rows)

    def merge(
        self,
        batch_id: int,
        readings_df: DataFrame,
        utilization_df: DataFrame,
        log_df: DataFrame,
    ) -> None:
        """Merge one batch, recomputing and upserting only the affected aircraft-days."""
        if self._rows.has_batch(batch_id):
            return
        last_started = self._days.last_batch()
        last_committed = self._rows.last_batch()
        if last_started not in (batch_id, last_committed):
            raise BatchOrderError(
                f"Batch {last_started} was stopped halfway; merge it again before batch {batch_id}"
            )
        features_df = drop_null_keys(select_utilization_features(utilization_df))
        self._days.upsert(
            batch_id, self._day_changes(batch_id, readings_df, features_df, log_df)
        )
        weeks = self._days.weeks_written_since(last_committed)
        days_df = self._days.layers(weeks)
        rows_df = self._rows.layers(weeks)
        if last_committed is not None:
            prefilter = build_aircraft_day_prefilter(
                days_df.filter(col("touched_in") == batch_id)
            )
            days_df = self._combine_days(prefilter(days_df))
            rows_df = prefilter(rows_df)
        affected_days_df = days_df.filter(col("touched_in") == batch_id)
        all_features_df = (
            self._latest_rows(rows_df)
            .select(*UTILIZATION_COLUMNS)
            .unionByName(features_df)
        )
        self._rows.upsert(
            batch_id,
            join_day_facts(
                all_features_df, self._day_facts(affected_days_df).hint("merge")
            ),
        )

    def read(self) -> DataFrame:
        """Return the visible rows with their `label` and, if any, their day's `previous_label` before the last batch."""
        last_batch_id = lit(self._rows.last_batch())
        was_positive = coalesce(col("positive_in") < last_batch_id, lit(False))
        previous_label = when(
            col("listed_in") < last_batch_id, to_label_text(was_positive)
        )
        visible_df = self._rows.read().filter("listed_in IS NOT NULL")
        return visible_df.select(
            *AIRCRAFT_DAY_KEYS,
            *FEATURES,
            "label",
            previous_label.alias("previous_label"),
        )

    def _day_changes(
        self,
        batch_id: int,
        readings_df: DataFrame,
        features_df: DataFrame,
        log_df: DataFrame,
    ) -> DataFrame:
        batch_literal = f"{batch_id:d}L"
        sensor_updates_df = drop_null_keys(readings_df).selectExpr(
            *AIRCRAFT_DAY_KEYS,
            "1 AS readings",
            "int(value IS NOT NULL) AS valued",
            "value AS value_sum",
            f"{batch_literal} AS sensed_in",
        )
        utilization_updates_df = features_df.selectExpr(
            *AIRCRAFT_DAY_KEYS, f"{batch_literal} AS flown_in"
        )
        horizon_days_df = explode_horizon_days(
            filter_relevant_entries(log_df, self._rule), self._rule.horizon_days
        )
        label_updates_df = horizon_days_df.selectExpr(
            *AIRCRAFT_DAY_KEYS, f"{batch_literal} AS positive_in"
        )
        updates_df = sensor_updates_df.unionByName(
            utilization_updates_df, allowMissingColumns=True
        ).unionByName(label_updates_df, allowMissingColumns=True)
        return self._combine_days(
            updates_df.withColumn("touched_in", expr(batch_literal))
        )

    @classmethod
    def _combine_days(cls, days_df: DataFrame) -> DataFrame:
        return days_df.groupBy(*AIRCRAFT_DAY_KEYS).agg(
            *merge_total_aggregates(),
            *(F.min(name).alias(name) for name in cls._FIRST_BATCHES),
            F.max("touched_in").alias("touched_in"),
        )

    @staticmethod
    def _day_facts(days_df: DataFrame) -> DataFrame:
        return days_df.select(
            *AIRCRAFT_DAY_KEYS,
            mean_of_totals(),
            to_label_text(col("positive_in").isNotNull()).alias("label"),
            when(col("sensed_in").isNotNull(), greatest("sensed_in", "flown_in")).alias(
                "listed_in"
            ),
            "positive_in",
            "touched_in",
        )

    @staticmethod
    def _latest_rows(versions_df: DataFrame) -> DataFrame:
        """Return the rows from each aircraft-day's latest batch, since a batch rewrites every affected day in full."""
        latest_batch_df = versions_df.groupBy(*AIRCRAFT_DAY_KEYS).agg(
            F.max("touched_in").alias("touched_in")
        )
        return join_day_facts(
            versions_df, latest_batch_df.hint("merge"), also_on=["touched_in"]
        )
