"""Features and aggregates from the warehouse's daily utilization table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hangarcast.domain import AIRCRAFT_DAY_KEYS, UTILIZATION_FEATURES
from hangarcast.operators.joins import join_day_facts
from hangarcast.operators.sensors import drop_null_keys

UTILIZATION_COLUMNS = (*AIRCRAFT_DAY_KEYS, *UTILIZATION_FEATURES)


def select_utilization_features(utilization: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the key and feature columns, cast to the model's types, plus any `extra_cols`.

    The warehouse has fractional counts for flights that span two days; they are truncated toward zero.
    """
    return utilization.selectExpr(
        "aircraftid",
        "date(timeid) AS timeid",
        "double(flighthours) AS flighthours",
        "int(flightcycles) AS flightcycles",
        "int(delays) AS delays",
        *extra_cols,
    )


def join_utilization_features(utilization: DataFrame, days: DataFrame) -> DataFrame:
    """Inner-join the utilization features to `days` on the aircraft-day key.

    The merge hint prevents a broadcast join. Both sides grow with the fleet, and Spark would estimate the
    utilization table from its size on disk, where millions of repeated rows compress to a few megabytes.
    """
    return join_day_facts(select_utilization_features(utilization), days.hint("merge"))


def aggregate_utilization_by_day(
    utilization: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute the `utilization_rows` count and the given feature `aggregates` per aircraft-day.

    The result has a sort-merge join hint, since it grows with the fleet regardless of its size on disk.
    """
    grouped = select_utilization_features(utilization).groupBy(*AIRCRAFT_DAY_KEYS)
    return grouped.agg(count("*").alias("utilization_rows"), *aggregates).hint("merge")


def find_duplicate_keys(utilization: DataFrame) -> DataFrame:
    """Return duplicate aircraft-day keys, with the number of distinct `versions` of their feature values."""
    return (
        drop_null_keys(select_utilization_features(utilization, "loaded_at"))
        .groupBy(*UTILIZATION_COLUMNS)
        .agg(count("*").alias("copies"), F.max("loaded_at").alias("loaded_at"))
        .groupBy(*AIRCRAFT_DAY_KEYS)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            F.min("flighthours").alias("min_flighthours"),
            F.max("flighthours").alias("max_flighthours"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter("row_count > 1")
    )
