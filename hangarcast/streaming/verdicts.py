"""Incrementally update aircraft-day verdicts from the live sensor stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when
from pyspark.sql.streaming import StreamingQuery

from hangarcast.domain import AIRCRAFT_DAY_KEYS, SENSOR_FEATURE
from hangarcast.functions.verdicts import exceeds_alert_threshold, to_label_text
from hangarcast.functions.weeks import build_week_range_filter
from hangarcast.model.store import ServingModel
from hangarcast.operators.joins import build_aircraft_day_prefilter
from hangarcast.operators.reach import LeafBitmask
from hangarcast.operators.scoring import daily_reachable_leaves
from hangarcast.operators.sensors import (
    TOTALS,
    TOTALS_SCHEMA,
    merge_total_aggregates,
    daily_totals,
    drop_null_keys,
    mean_of_totals,
)
from hangarcast.sources.tables import Source
from hangarcast.sources.weekly_table import WeeklyTable
from hangarcast.streaming.running import start_stream


class VerdictStream:
    """Maintains one verdict per aircraft-day, upserted whenever a reading changes the daily mean.

    Each micro-batch reloads the utilization data and uses the latest saved model. Days without new
    readings keep their existing verdict and model version. If a day's utilization data arrives after
    its last reading, the day is scored by the next batch that affects its week.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        schema = f"{TOTALS_SCHEMA}, probability double, model_version int, verdict string, batch bigint"
        self._table = WeeklyTable(spark, path, schema, _get_latest_state)

    def start(
        self,
        readings: DataFrame,
        utilization: Source,
        model_path: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start scoring a stream of readings. Raises `MissingInputError` if there is no model at `model_path`."""
        model = ServingModel(self._spark, model_path)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._table.has_batch(batch_id):
                return
            model.refresh()
            changes_df = daily_totals(batch_df)
            with self._table.weeks_touched_by(changes_df) as weeks:
                state_df = self._table.layers(weeks)
                utilization_df = utilization.read(self._spark).filter(
                    build_week_range_filter("timeid", weeks)
                )
                if weeks:
                    unscored_df = state_df.filter("probability IS NULL").select(
                        *AIRCRAFT_DAY_KEYS
                    )
                    prefilter = build_aircraft_day_prefilter(
                        changes_df.select(*AIRCRAFT_DAY_KEYS).union(unscored_df)
                    )
                    state_df, utilization_df = prefilter(state_df), prefilter(
                        utilization_df
                    )
                updates_df = _compute_state_updates(
                    _get_latest_state(state_df), changes_df, utilization_df, model
                )
                self._table.commit(
                    batch_id,
                    weeks,
                    updates_df.withColumn("batch", lit(batch_id).cast("bigint")),
                )

        writer = (
            drop_null_keys(readings)
            .select(*AIRCRAFT_DAY_KEYS, "value")
            .writeStream.foreachBatch(upsert_batch)
        )
        return start_stream(writer, self._table.path, interval)

    def read(self) -> DataFrame:
        """Return the scored aircraft-days with their mean, highest `probability`, `verdict` and `model_version`."""
        scored_df = self._table.read().filter("probability IS NOT NULL")
        return scored_df.select(
            *AIRCRAFT_DAY_KEYS,
            mean_of_totals(),
            "probability",
            "verdict",
            "model_version",
        )


def _get_latest_state(layers: DataFrame) -> DataFrame:
    """Return the latest row per aircraft-day. Each row holds the day's full state, so no merge is needed."""
    row_num = row_number().over(
        Window.partitionBy(*AIRCRAFT_DAY_KEYS).orderBy(desc("batch"))
    )
    return layers.withColumn("age", row_num).filter("age = 1").drop("age")


def _compute_state_updates(
    state: DataFrame, changes: DataFrame, utilization: DataFrame, model: ServingModel
) -> DataFrame:
    """Return the updated state of aircraft-days that changed or can now be scored for the first time."""
    leaf_mask = LeafBitmask(model.tree)
    needs_update = col("changed") | (
        col("probability").isNull() & leaf_mask.can_score()
    )
    score_columns = {
        "probability": when(leaf_mask.can_score(), leaf_mask.highest_probability()),
        "model_version": lit(model.version).cast("int"),
    }
    merged_df = (
        state.unionByName(
            changes.withColumn("changed", lit(True)), allowMissingColumns=True
        )
        .groupBy(*AIRCRAFT_DAY_KEYS)
        .agg(
            *merge_total_aggregates(),
            *(F.max(name).alias(name) for name in ("probability", "changed")),
        )
    )
    return (
        merged_df.join(
            daily_reachable_leaves(utilization, leaf_mask),
            list(AIRCRAFT_DAY_KEYS),
            "left",
        )
        .withColumn(SENSOR_FEATURE, mean_of_totals())
        .filter(needs_update)
        .withColumns(score_columns)
        .select(
            *AIRCRAFT_DAY_KEYS,
            *TOTALS,
            *score_columns,
            to_label_text(exceeds_alert_threshold()).alias("verdict"),
        )
    )
