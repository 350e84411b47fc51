"""Queries for daily means and ranges of the data-link sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import AIRCRAFT_DAY_KEYS
from hangarcast.operators.sensors import (
    daily_series_means,
    daily_totals,
    mean_of_totals,
    sensor_ranges,
)
from hangarcast.queries.fleet import FleetInputs


def sensor_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reading and reading counts per aircraft-day across all series. Null keys are kept."""
    return daily_totals(FleetInputs(spark, data_dir).readings).select(
        *AIRCRAFT_DAY_KEYS, "readings", "valued", mean_of_totals()
    )


SENSOR_DAILY_MEAN_SQL = """
SELECT aircraftid, read_at::DATE AS timeid, count(*) AS readings, count(value) AS valued, avg(value) AS avg_sensor_val
FROM sensor_readings GROUP BY ALL"""


def sensor_daily_mean_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean per series alongside the pooled mean used as a model feature."""
    return daily_series_means(FleetInputs(spark, data_dir).readings)


SENSOR_DAILY_MEAN_BY_SERIES_SQL = """
SELECT *
FROM (SELECT aircraftid, read_at::DATE AS timeid, series, count(*) AS readings, avg(value) AS series_mean
      FROM sensor_readings GROUP BY ALL)
JOIN (SELECT aircraftid, read_at::DATE AS timeid, avg(value) AS avg_sensor_val FROM sensor_readings GROUP BY ALL)
USING (aircraftid, timeid)"""


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate sensor quantiles per aircraft, to help detect offsets and stuck values."""
    return sensor_ranges(FleetInputs(spark, data_dir).readings)
