"""Daily means and ranges of sensor readings.

Readings have `aircraftid`, `timeid`, `series` and `value` columns, whether they come from the sensor
folder or, through `with_day`, from the data link. All aggregates use partial aggregation before the
shuffle, so a high-rate recorder causes no more network traffic than any other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    to_date,
)

from hangarcast.domain import AIRCRAFT_DAY_KEYS, SENSOR_FEATURE
from hangarcast.functions.literals import double_array
from hangarcast.functions.measures import all_finite, safe_divide

# The aggregation state needed to update a daily mean incrementally.
TOTALS = ("readings", "valued", "value_sum")
TOTALS_SCHEMA = (
    "aircraftid string, timeid date, readings bigint, valued bigint, value_sum double"
)

# A KLL sketch of this size is exact up to 4,000 values. Above that, 99% of its quantiles have a
# rank error within 0.0007, and an error of 0.002 is about seven standard deviations.
_SKETCH_SIZE = 4000


def with_day(readings: DataFrame) -> DataFrame:
    """Add `timeid`, the day on which a data-link reading was measured."""
    return readings.withColumn("timeid", to_date("read_at"))


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null `aircraftid` or `timeid`."""
    return df.filter("aircraftid IS NOT NULL AND timeid IS NOT NULL")


def reading_total_aggregates() -> list[Column]:
    """Return aggregates that compute `TOTALS` from readings."""
    return [
        count("*").alias("readings"),
        count("value").alias("valued"),
        F.sum("value").alias("value_sum"),
    ]


def merge_total_aggregates() -> list[Column]:
    """Return aggregates that merge partial `TOTALS`."""
    return [F.sum(name).alias(name) for name in TOTALS]


def mean_of_totals() -> Column:
    """Compute `avg_sensor_val` from `TOTALS`; null if there are no non-null values."""
    return safe_divide("value_sum", "valued").alias(SENSOR_FEATURE)


def daily_totals(readings: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute `TOTALS` and any `extra_aggregates` per aircraft-day. Null keys form their own groups."""
    return readings.groupBy(*AIRCRAFT_DAY_KEYS).agg(
        *reading_total_aggregates(), *extra_aggregates
    )


def daily_means(readings: DataFrame) -> DataFrame:
    """Compute the sensor feature `avg_sensor_val`, the mean across all series per aircraft-day."""
    return readings.groupBy(*AIRCRAFT_DAY_KEYS).agg(avg("value").alias(SENSOR_FEATURE))


def daily_series_means(readings: DataFrame) -> DataFrame:
    """Compute the per-series mean and the overall mean for each aircraft-day."""
    # The window runs over one pre-aggregated row per series, not the raw readings.
    day_window = Window.partitionBy(*AIRCRAFT_DAY_KEYS)
    return (
        drop_null_keys(readings)
        .groupBy(*AIRCRAFT_DAY_KEYS, "series")
        .agg(*reading_total_aggregates())
        .select(
            *AIRCRAFT_DAY_KEYS,
            "series",
            "readings",
            safe_divide("value_sum", "valued").alias("series_mean"),
            safe_divide(
                F.sum("value_sum").over(day_window), F.sum("valued").over(day_window)
            ).alias(SENSOR_FEATURE),
        )
    )


def daily_file_means(readings: DataFrame) -> DataFrame:
    """Compute the file count, line count and mean per aircraft-day for readings from the sensor folder."""
    return (
        drop_null_keys(readings)
        .groupBy(*AIRCRAFT_DAY_KEYS)
        .agg(
            count_distinct("file_name").alias("files"),
            count("*").alias("line_count"),
            avg("value").alias(SENSOR_FEATURE),
        )
    )


def sensor_ranges(readings: DataFrame) -> DataFrame:
    """Compute each aircraft's exact min and max and approximate 1st, 50th and 99th percentiles of finite values."""
    percentiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    quantiles = kll_sketch_get_quantile_double(
        "sketch", double_array(percentiles.values())
    )
    return (
        readings.filter(col("aircraftid").isNotNull() & all_finite("value"))
        .groupBy("aircraftid")
        .agg(
            count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            kll_sketch_agg_double("value", _SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "aircraftid",
            "readings",
            "min_value",
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
            "max_value",
        )
    )
