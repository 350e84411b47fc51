"""Label and sensor analysis: class balance and the sensor's lead time before an interruption."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from hangarcast.domain import (
    AIRCRAFT_DAY_KEYS,
    DEFAULT_LABEL_RULE,
    SENSOR_FEATURE,
    LabelRule,
)
from hangarcast.functions.measures import all_finite, safe_divide, sum_or_zero
from hangarcast.operators.joins import join_day_facts
from hangarcast.operators.labels import (
    explode_horizon_days,
    is_positive,
    get_positive_days,
    filter_relevant_entries,
)
from hangarcast.operators.metrics import approximate_roc_auc
from hangarcast.operators.sensors import daily_means, drop_null_keys
from hangarcast.operators.utilization import aggregate_utilization_by_day

ANY_KIND = "any"
NO_LATER_INTERRUPTION = -1


def label_balance(
    readings: DataFrame,
    utilization: DataFrame,
    event_log: DataFrame,
    horizons: Sequence[int] = (0, 1, 3, 7, 14, 30),
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Compute the positive rate of feature rows per horizon, for each of the rule's kinds and for any of them.

    Computing the days until the next interruption of each kind covers all horizons in a single pass.
    """
    kinds = rule.kinds
    lead_cols = {
        kind: f"days_to_{index}" for index, kind in enumerate([*kinds, ANY_KIND])
    }
    lead_aggs = (
        F.min(when(col("kind") == kind, col("days_ahead"))).alias(lead_cols[kind])
        for kind in kinds
    )
    lead_times = (
        explode_horizon_days(filter_relevant_entries(event_log, rule), max(horizons))
        .groupBy(*AIRCRAFT_DAY_KEYS)
        .agg(*lead_aggs, F.min("days_ahead").alias(lead_cols[ANY_KIND]))
    )
    daily_counts = aggregate_utilization_by_day(utilization).withColumnRenamed(
        "utilization_rows", "row_count"
    )
    days = daily_counts.join(
        readings.select(*AIRCRAFT_DAY_KEYS).distinct(), list(AIRCRAFT_DAY_KEYS)
    )
    positive_counts = [
        struct(
            lit(horizon).alias("horizon_days"),
            lit(kind).alias("kind"),
            expr(
                f"coalesce(sum(IF({lead_col} <= {horizon:d}, row_count, 0)), 0) AS positives"
            ),
        )
        for horizon in horizons
        for kind, lead_col in lead_cols.items()
    ]
    return (
        days.join(lead_times.hint("merge"), list(AIRCRAFT_DAY_KEYS), "left")
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            array(*positive_counts).alias("cases"),
        )
        .select("row_count", inline("cases"))
        .select("horizon_days", "kind", "row_count", "positives")
        .withColumn("positive_share", safe_divide("positives", "row_count"))
    )


def run_up_profile(
    readings: DataFrame, event_log: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Summarize finite daily means by `days_ahead` to the next interruption, with no horizon limit."""
    means = daily_means(drop_null_keys(readings)).filter(all_finite(SENSOR_FEATURE))
    event_days = (
        drop_null_keys(filter_relevant_entries(event_log, rule))
        .select(*AIRCRAFT_DAY_KEYS)
        .distinct()
    )
    # With at most one row per day, window partitions stay small even for the busiest aircraft.
    lookahead_window = Window.partitionBy("aircraftid").orderBy(desc("timeid"))
    next_event_date = F.min(when(col("is_event"), col("timeid"))).over(lookahead_window)
    return (
        means.join(
            event_days.withColumn("is_event", lit(True)),
            list(AIRCRAFT_DAY_KEYS),
            "full",
        )
        .withColumn(
            "days_ahead",
            coalesce(datediff(next_event_date, "timeid"), lit(NO_LATER_INTERRUPTION)),
        )
        .filter(col(SENSOR_FEATURE).isNotNull())
        .groupBy("days_ahead")
        .agg(
            count("*").alias("aircraft_days"),
            avg(SENSOR_FEATURE).alias("mean_sensor_val"),
            F.min(SENSOR_FEATURE).alias("min_sensor_val"),
            F.max(SENSOR_FEATURE).alias("max_sensor_val"),
        )
    )


def series_roc(
    readings: DataFrame, event_log: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Compute the approximate ROC AUC of each series' daily mean as a predictor of the label."""
    series_means = (
        drop_null_keys(readings)
        .filter(col("series").isNotNull() & all_finite("value"))
        .groupBy(*AIRCRAFT_DAY_KEYS, "series")
        .agg(avg("value").alias("score"))
    )
    joined = join_day_facts(series_means, get_positive_days(event_log, rule), "left")
    labeled = joined.withColumn("num_label", is_positive().cast("int"))
    return approximate_roc_auc(labeled, ["series"]).withColumnRenamed(
        "row_count", "cases"
    )
