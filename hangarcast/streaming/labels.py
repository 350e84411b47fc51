"""Streaming label updates from warehouse loads and the maintenance log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col
from pyspark.sql.streaming import StreamingQuery

from hangarcast.domain import AIRCRAFT_DAY_KEYS, DEFAULT_LABEL_RULE, LabelRule
from hangarcast.functions.verdicts import to_label_text
from hangarcast.operators.labels import explode_horizon_days, filter_relevant_entries
from hangarcast.operators.sensors import drop_null_keys
from hangarcast.sources.weekly_table import WeeklyTable
from hangarcast.streaming.running import start_stream


class LabelStream:
    """Labels an aircraft-day negative when the warehouse loads it, and positive once an interruption is logged.

    Log entries can arrive arbitrarily late, so a stream-stream join would need unbounded state.
    Both streams are instead aggregated into per-day facts that can be merged in any order.
    A day that appears in the log first is stored, but excluded from reads until the warehouse loads it.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: LabelRule = DEFAULT_LABEL_RULE
    ) -> None:
        self._rule = rule
        schema = "aircraftid string, timeid date, loaded boolean, first_recorded_at timestamp_ntz, label string"
        self._table = WeeklyTable(spark, path, schema, _combine)

    def start(
        self, utilization: DataFrame, log: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts labels from the utilisation and log streams."""
        loaded_days = drop_null_keys(utilization).selectExpr(
            *AIRCRAFT_DAY_KEYS, "true AS loaded"
        )
        positive_days = explode_horizon_days(
            filter_relevant_entries(log, self._rule), self._rule.horizon_days
        ).selectExpr(
            *AIRCRAFT_DAY_KEYS, "false AS loaded", "recorded_at AS first_recorded_at"
        )
        facts = loaded_days.unionByName(positive_days, allowMissingColumns=True)
        return start_stream(
            facts.writeStream.foreachBatch(self._upsert), self._table.path, interval
        )

    def read(self) -> DataFrame:
        """Return each loaded day with its `label` and the time its first matching log entry was recorded."""
        return (
            self._table.read()
            .filter("loaded")
            .select(*AIRCRAFT_DAY_KEYS, "label", "first_recorded_at")
        )

    def _upsert(self, facts: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_id, _combine(facts))


def _combine(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy(*AIRCRAFT_DAY_KEYS)
        .agg(
            bool_or("loaded").alias("loaded"),
            F.min("first_recorded_at").alias("first_recorded_at"),
        )
        .withColumn("label", to_label_text(col("first_recorded_at").isNotNull()))
    )
