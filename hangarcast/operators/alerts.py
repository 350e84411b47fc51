"""Reports for planners: the watchlist, alert episodes, and warning lead times for interruptions.

The input comes from `scoring.daily_risk_scores` and has one row per aircraft and calendar day. A window
partitioned by aircraft is therefore bounded by the number of days, regardless of the number of readings.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    desc_nulls_last,
    lit,
    max_by,
    row_number,
    when,
)

from hangarcast.domain import AIRCRAFT_DAY_KEYS, DEFAULT_LABEL_RULE, LabelRule
from hangarcast.functions.measures import safe_divide, sum_or_zero
from hangarcast.functions.verdicts import exceeds_alert_threshold, to_label_text
from hangarcast.operators.labels import (
    explode_horizon_days,
    is_positive,
    get_positive_days,
    filter_relevant_entries,
)
from hangarcast.operators.running import with_rank
from hangarcast.runtime import materialize


def build_watchlist(risk_scores_df: DataFrame) -> DataFrame:
    """Return each aircraft's latest scored day, ranked by probability, then recency, then registration."""
    latest_df = risk_scores_df.groupBy("aircraftid").agg(
        F.max("timeid").alias("timeid"),
        max_by("probability", "timeid").alias("probability"),
    )
    ranked_df = with_rank(
        latest_df, [desc("probability"), desc("timeid"), "aircraftid"], "risk_rank"
    )
    latest_date = ranked_df.agg(F.max("timeid")).scalar()
    return ranked_df.select(
        *AIRCRAFT_DAY_KEYS,
        "probability",
        to_label_text(exceeds_alert_threshold()).alias("verdict"),
        datediff(latest_date, "timeid").alias("age_days"),
        "risk_rank",
    )


def build_alert_episodes(
    risk_scores_df: DataFrame, log_df: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Group consecutive alert days into episodes. An episode is `confirmed` if any of its days was positive."""
    # Gaps and islands: date minus row number is constant over consecutive days, so it identifies the episode.
    episode_key = date_sub(
        "timeid", row_number().over(Window.partitionBy("aircraftid").orderBy("timeid"))
    )
    return (
        risk_scores_df.filter(exceeds_alert_threshold())
        .join(get_positive_days(log_df, rule), list(AIRCRAFT_DAY_KEYS), "left")
        .withColumn("run", episode_key)
        .groupBy("aircraftid", "run")
        .agg(
            F.min("timeid").alias("first_day"),
            F.max("timeid").alias("last_day"),
            F.max("probability").alias("peak_probability"),
            bool_or(is_positive()).alias("confirmed"),
        )
        .drop("run")
    )


def compute_warning_lead_times(
    risk_scores_df: DataFrame, log_df: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Count the scored and alert days leading up to each relevant interruption day, and find the longest lead time."""
    return _group_pre_interruption_days(risk_scores_df, log_df, rule).agg(
        count("probability").cast("int").alias("scored_days"),
        count_if(exceeds_alert_threshold()).cast("int").alias("warned_days"),
        F.max(when(exceeds_alert_threshold(), col("days_ahead"))).alias("lead_days"),
    )


def compute_threshold_tradeoff(
    risk_scores_df: DataFrame,
    log_df: DataFrame,
    rule: LabelRule = DEFAULT_LABEL_RULE,
    min_lead_days: int = 1,
) -> DataFrame:
    """Compute alert volume and detections using each of the tree's probabilities as an inclusive threshold.

    `warned_days` counts the days that would be inspected, of which `false_days` are false positives.
    `announced` counts interruption days with an alert within the horizon, at least `min_lead_days` ahead.
    """
    # Both sides of the union read the risk scores, which are small compared with their source readings.
    risk_scores_df = materialize(risk_scores_df)
    days_df = risk_scores_df.join(
        get_positive_days(log_df, rule), list(AIRCRAFT_DAY_KEYS), "left"
    ).select(
        "probability",
        lit(1).alias("warned_days"),
        (~is_positive()).cast("int").alias("false_days"),
    )
    timely_score = when(col("days_ahead") >= min_lead_days, col("probability"))
    events_df = _group_pre_interruption_days(risk_scores_df, log_df, rule).agg(
        F.max(timely_score).alias("probability"), lit(1).alias("announced")
    )
    count_cols = ("warned_days", "false_days", "announced")
    # These unpartitioned windows process at most one row per leaf.
    desc_window = Window.orderBy(desc_nulls_last("threshold"))
    total_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        days_df.unionByName(events_df, allowMissingColumns=True)
        .groupBy(col("probability").alias("threshold"))
        .agg(*(sum_or_zero(name).alias(name) for name in count_cols))
        .select(
            "threshold",
            *(F.sum(name).over(desc_window).alias(name) for name in count_cols),
            safe_divide(
                F.sum("announced").over(desc_window),
                F.sum("announced").over(total_window),
            ).alias("announced_share"),
        )
        .filter("threshold IS NOT NULL")
    )


def _group_pre_interruption_days(
    risk_scores_df: DataFrame, log_df: DataFrame, rule: LabelRule
) -> GroupedData:
    """Left join risk scores to the horizon days of each relevant interruption, grouped by aircraft and interruption day."""
    event_days_df = (
        filter_relevant_entries(log_df, rule).select(*AIRCRAFT_DAY_KEYS).distinct()
    )
    return (
        explode_horizon_days(event_days_df, rule.horizon_days)
        .join(risk_scores_df, list(AIRCRAFT_DAY_KEYS), "left")
        .groupBy("aircraftid", date_add("timeid", "days_ahead").alias("timeid"))
    )
