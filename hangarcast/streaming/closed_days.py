"""Streaming daily sensor means, emitted once when the watermark closes each day."""

import time
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    greatest,
    lit,
    to_date,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from hangarcast.operators.sensors import (
    TOTALS_SCHEMA,
    merge_total_aggregates,
    daily_totals,
    mean_of_totals,
    with_day,
)
from hangarcast.runtime import cached, session_settings
from hangarcast.sources import filesystem
from hangarcast.sources.tables import UNLIMITED_FILE_AGE_OPTIONS, SCHEMAS, write_table
from hangarcast.streaming.running import await_all, start_stream

# Use RocksDB because state for the whole fleet's open days exceeds the executor heap, especially with a backlog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A watermark needs an instant; an offset from a fixed origin gives one that is independent of the session time zone.
# Spark drops negative event times, so the origin is 2,000 years before 1970; progress reports show 2024 as 4024.
_EVENT_TIME_ORIGIN = "-0030-01-01"
_ACCEPTED_SCHEMA = f"{TOTALS_SCHEMA}, last_read_at timestamp_ntz"
# Latest reading time in hours since the epoch. The watermark delay is in whole hours, so this precision is enough.
_LAST_HOUR = "max(unix_date(timeid) * 24L + hour(last_read_at)) AS last_hour"


class ClosedDayMeans:
    """Appends each aircraft's daily mean once, when the watermark closes the day and evicts its state.

    A reading is accepted if it was received at most `delay_hours` after it was measured. All other
    readings go to a quarantine table with a rejection reason.

    Files may be out of arrival order, so each run executes two streaming queries in sequence. The first
    validates all available readings and aggregates them into daily totals, in micro-batches of any size.
    The second then processes those totals in a single batch and advances the watermark. Readings for
    days closed by a previous run are also quarantined.
    """

    def __init__(self, spark: SparkSession, path: str, delay_hours: int = 24) -> None:
        self._spark = spark
        self._means = f"{path}/means"
        self._set_aside = f"{path}/set_aside"
        self._accepted = f"{path}/accepted"
        self._closings = f"{path}/closings"
        self._hours_reached = f"{path}/hours_reached"
        self._delay_hours = delay_hours
        self._delay = f"{delay_hours:d} hours"

    def run(
        self,
        readings: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Process available readings once or, if `interval` is given, indefinitely with that pause between runs."""
        poll_interval: timedelta | None = (
            interval
            and self._spark.range(1).select(expr(f"INTERVAL '{interval}'")).first()[0]
        )
        self.catch_up(readings, state_partitions)
        while poll_interval is not None:
            time.sleep(poll_interval.total_seconds())
            self.catch_up(readings, state_partitions)

    def catch_up(
        self, readings: DataFrame, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Process available readings, append the newly closed days, and return the terminated means query.

        `state_partitions` defaults to the session's shuffle partition count and cannot change after the first call.
        """
        for folder in (self._set_aside, self._closings, self._hours_reached):
            filesystem.make_folder(self._spark, folder)
        if filesystem.exists(self._spark, self._accepted) and not self._numbers_in(
            self._hours_reached
        ):
            self._recover_last_hour(self._accepted)
        await_all(
            start_stream(
                readings.writeStream.foreachBatch(self._sort_out), self._accepted, None
            )
        )
        self._announce_closing()
        totals_reader = self._spark.readStream.schema(_ACCEPTED_SCHEMA).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        means = self._daily_means(
            totals_reader.parquet(self._accepted, recursiveFileLookup=True)
        )
        partition_conf = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        with session_settings(self._spark, _ROCKSDB_STATE_CONF | partition_conf):
            query = start_stream(
                means.writeStream.format("parquet").option("path", self._means),
                self._means,
                None,
            )
        await_all(query)
        return query

    def read(self) -> DataFrame:
        """Return one row per aircraft and closed day."""
        schema = (
            "aircraftid string, timeid date, readings bigint, avg_sensor_val double"
        )
        return self._spark.read.schema(schema).parquet(self._means)

    def read_set_aside(self) -> DataFrame:
        """Return quarantined readings with their `reason`: `no_key`, `clock_ahead`, `late` or `day_closed`."""
        reader = self._spark.read.schema(SCHEMAS["sensor_readings"] + ", reason string")
        return reader.parquet(self._set_aside, recursiveFileLookup=True)

    def _sort_out(self, readings: DataFrame, batch_id: int) -> None:
        """Write rejected readings and accepted totals to per-batch folders, so retries are idempotent."""
        folder = f"{self._accepted}/batch={batch_id}"
        observation = Observation()
        if filesystem.get_completion_time(self._spark, folder):
            self._recover_last_hour(folder)
            return
        with cached(
            readings.withColumn("reason", self._reason_to_set_aside())
        ) as flagged_df:
            write_table(
                flagged_df.filter("reason IS NOT NULL").hint("rebalance"),
                f"{self._set_aside}/batch={batch_id}",
            )
            totals = daily_totals(
                with_day(flagged_df.filter("reason IS NULL")),
                F.max("read_at").alias("last_read_at"),
            )
            write_table(totals.observe(observation, expr(_LAST_HOUR)), folder)
        self._advance(self._hours_reached, observation.get["last_hour"])

    def _recover_last_hour(self, folder: str) -> None:
        """Recover the latest event hour from stored totals, in case the job stopped before recording it."""
        totals = self._spark.read.schema(_ACCEPTED_SCHEMA).parquet(
            folder, recursiveFileLookup=True
        )
        self._advance(
            self._hours_reached, totals.selectExpr(_LAST_HOUR).first().last_hour
        )

    def _reason_to_set_aside(self) -> Column:
        return (
            when(expr("aircraftid IS NULL OR read_at IS NULL"), "no_key")
            .when(expr("received_at < read_at"), "clock_ahead")
            .when(expr(f"received_at > read_at + INTERVAL {self._delay}"), "late")
            .when(to_date("read_at") < self._first_open_day(), "day_closed")
        )

    def _announce_closing(self) -> None:
        """Record which days the watermark will close, as a marker file named after the first open epoch day."""
        if epoch_hours := self._numbers_in(self._hours_reached):
            self._advance(self._closings, (max(epoch_hours) - self._delay_hours) // 24)

    def _first_open_day(self) -> Column:
        epoch_day = max(self._numbers_in(self._closings), default=None)
        return greatest(
            date_from_unix_date(lit(epoch_day)), expr(f"DATE '{_EVENT_TIME_ORIGIN}'")
        )

    def _advance(self, folder: str, value: int | None) -> None:
        """Write a marker file named after `value` if it exceeds the folder's high-water mark."""
        if value is not None and all(
            value > existing for existing in self._numbers_in(folder)
        ):
            filesystem.publish_text(self._spark, f"{folder}/{value}", "")

    def _numbers_in(self, folder: str) -> list[int]:
        return [
            int(name)
            for name in filesystem.list_names(self._spark, folder)
            if not name.startswith(".")
        ]

    def _daily_means(self, totals: DataFrame) -> DataFrame:
        event_time = expr(
            f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '{_EVENT_TIME_ORIGIN}', last_read_at))"
        )
        window_date = expr(
            f"date_add(DATE '{_EVENT_TIME_ORIGIN}', int(unix_seconds(window.start) DIV 86400))"
        )
        return (
            totals.withColumn("measured", event_time)
            .withWatermark("measured", self._delay)
            .groupBy("aircraftid", window("measured", "1 day"))
            .agg(*merge_total_aggregates())
            .select(
                "aircraftid", window_date.alias("timeid"), "readings", mean_of_totals()
            )
        )
