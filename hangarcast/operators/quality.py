"""Data quality checks for issues that raise no error but silently drop rows or change verdicts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    to_date,
    when,
)

from hangarcast.domain import AIRCRAFT_DAY_KEYS, SENSOR_FEATURE
from hangarcast.functions.parsing import as_registration, is_registration
from hangarcast.functions.verdicts import exceeds_alert_threshold, to_label_text
from hangarcast.model.tree import Tree
from hangarcast.operators.reach import LeafBitmask
from hangarcast.operators.scoring import daily_reachable_leaves

# Sentinel values reported by a stuck sensor channel.
STUCK_VALUES = (-40.0, 0.0, 999.9)


def find_unknown_registrations(
    tables: Mapping[str, DataFrame], fleet: DataFrame
) -> DataFrame:
    """Count rows per table for each `aircraftid` that is not a well-formed registration in `fleet`.

    Join keys must match exactly, so joins drop these rows unless the warehouse contains the same malformed ID
    (`in_warehouse`). `suggestion` is the fleet registration that differs from the ID only in case, spaces or
    punctuation, if there is one.
    """
    fleet_ids = fleet.select("aircraftid").distinct().hint("merge")
    valid_ids = fleet_ids.filter(is_registration(col("aircraftid"))).selectExpr(
        "aircraftid AS suggestion"
    )
    return (
        _union_tables({name: df.select("aircraftid") for name, df in tables.items()})
        .groupBy("table_name", "aircraftid")
        .agg(count("*").alias("row_count"))
        .join(
            valid_ids, as_registration(col("aircraftid")) == col("suggestion"), "left"
        )
        .filter("suggestion IS NULL OR suggestion != aircraftid")
        .join(
            fleet_ids.selectExpr("aircraftid AS loaded_id"),
            expr("aircraftid = loaded_id"),
            "left",
        )
        .selectExpr(
            "table_name",
            "aircraftid",
            "row_count",
            "suggestion",
            "loaded_id IS NOT NULL AS in_warehouse",
        )
    )


def compute_arrival_lags(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table by `lag_days`, the number of calendar days from `timeid` to `arrived_at`.

    `arrived_share` is the cumulative fraction of the table's rows, excluding those with a null lag.
    """
    lag = datediff(to_date("arrived_at"), "timeid").alias("lag_days")
    # The windows run over one row per lag, so their size is bounded by the date range.
    table_window = Window.partitionBy("table_name")
    arrived_share = F.sum("row_count").over(table_window.orderBy("lag_days")) / F.sum(
        "row_count"
    ).over(table_window)
    return (
        _union_tables({name: df.select(lag) for name, df in tables.items()})
        .filter("lag_days IS NOT NULL")
        .groupBy("table_name", "lag_days")
        .agg(count("*").alias("row_count"))
        .withColumn("arrived_share", arrived_share)
    )


def find_verdicts_affected_by_stuck_values(
    readings: DataFrame,
    utilization: DataFrame,
    tree: Tree,
    stuck_values: Sequence[float] = STUCK_VALUES,
) -> DataFrame:
    """Return the scored aircraft-days whose verdict changes or becomes null when stuck readings are excluded."""
    bitmask = LeafBitmask(tree)
    is_stuck = col("value").isin(*stuck_values)

    def with_verdict(df: DataFrame, mean_col: str, output_col: str) -> DataFrame:
        return (
            df.withColumn(SENSOR_FEATURE, col(mean_col))
            .withColumn(
                "probability", when(bitmask.can_score(), bitmask.highest_probability())
            )
            .withColumn(output_col, to_label_text(exceeds_alert_threshold()))
        )

    affected_days = (
        readings.groupBy(*AIRCRAFT_DAY_KEYS)
        .agg(
            count_if(is_stuck).alias("stuck_readings"),
            avg("value").alias("mean"),
            avg(when(~is_stuck, col("value"))).alias("clean_mean"),
        )
        .filter("stuck_readings > 0")
        .join(daily_reachable_leaves(utilization, bitmask), list(AIRCRAFT_DAY_KEYS))
    )
    return (
        with_verdict(
            with_verdict(affected_days, "clean_mean", "clean_verdict"),
            "mean",
            "verdict",
        )
        .filter("verdict IS NOT NULL AND NOT verdict <=> clean_verdict")
        .select(
            *AIRCRAFT_DAY_KEYS,
            "stuck_readings",
            SENSOR_FEATURE,
            "verdict",
            "clean_mean",
            "clean_verdict"
        )
    )


def _union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("table_name", lit(name)) for name, df in tables.items()),
    )
