"""Daily sensor means, updated incrementally as files arrive in the sensor folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hangarcast.domain import AIRCRAFT_DAY_KEYS
from hangarcast.operators.sensors import (
    TOTALS_SCHEMA,
    merge_total_aggregates,
    daily_totals,
    drop_null_keys,
    mean_of_totals,
)
from hangarcast.sources.sensor_folder import (
    many_small_files,
    stream_sensor_readings,
    watching,
)
from hangarcast.sources.weekly_table import WeeklyTable
from hangarcast.streaming.running import await_all, start_stream


class SensorFolderMeans:
    """Watches the sensor folder and maintains a table of daily means.

    Files can arrive arbitrarily late, so streaming state could never be evicted. Running totals are
    stored in the table instead, and each batch adds only its own partial totals.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = WeeklyTable(spark, path, TOTALS_SCHEMA, _combine)

    def start(
        self,
        folder: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that aggregates the folder's unprocessed files."""
        readings = stream_sensor_readings(self._table.spark, folder, files_per_batch)
        writer = readings.select(*AIRCRAFT_DAY_KEYS, "value").writeStream.foreachBatch(
            self._upsert
        )
        return start_stream(writer, self._table.path, interval)

    def run(
        self,
        folder: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        """Start the query and await termination, with the session temporarily tuned for small files."""
        with many_small_files(self._table.spark), watching(self._table.spark, folder):
            await_all(self.start(folder, interval, files_per_batch))

    def read(self) -> DataFrame:
        """Return one row per aircraft-day with its `line_count` and mean."""
        return self._table.read().select(
            *AIRCRAFT_DAY_KEYS, col("readings").alias("line_count"), mean_of_totals()
        )

    def _upsert(self, readings: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_id, daily_totals(drop_null_keys(readings)))


def _combine(days: DataFrame) -> DataFrame:
    return days.groupBy(*AIRCRAFT_DAY_KEYS).agg(*merge_total_aggregates())
