"""Decision tree scoring for feature rows, aircraft-days and planners' requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
)

from hangarcast.domain import AIRCRAFT_DAY_KEYS, FEATURES, SENSOR_FEATURE
from hangarcast.functions.measures import all_finite
from hangarcast.functions.parsing import parse_day
from hangarcast.functions.verdicts import exceeds_alert_threshold, verdict_columns
from hangarcast.model.tree import Tree
from hangarcast.operators.joins import join_day_facts
from hangarcast.operators.reach import LeafBitmask
from hangarcast.operators.running import BIT_OR, SLICE, SUM, with_running_aggregates
from hangarcast.operators.sensors import (
    TOTALS,
    daily_means,
    daily_totals,
    drop_null_keys,
    mean_of_totals,
)
from hangarcast.operators.utilization import (
    aggregate_utilization_by_day,
    select_utilization_features,
)

SCORED = "scored"


def score_rows(df: DataFrame, tree: Tree) -> DataFrame:
    """Add `leaf`, `probability`, `prediction` and `verdict`; all null for a row with a missing feature."""
    is_valid = all_finite(*FEATURES)
    scored = df.withColumns(
        {
            "leaf": when(is_valid, tree.leaf()),
            "probability": when(is_valid, tree.probability()),
        }
    )
    return scored.withColumns(verdict_columns())


def explain_warnings(df: DataFrame, tree: Tree) -> DataFrame:
    """Return the feature rows that trigger an alert, with their `probability` and their leaf's decision `rule`."""
    alerts = (
        df.filter(all_finite(*FEATURES))
        .withColumn("probability", tree.probability())
        .filter(exceeds_alert_threshold())
    )
    return alerts.withColumn("rule", tree.rule())


def daily_reachable_leaves(utilization: DataFrame, bitmask: LeafBitmask) -> DataFrame:
    """Return the `utilization_rows` count and the bitmask of reachable leaves for each aircraft-day."""
    return aggregate_utilization_by_day(utilization, *bitmask.aggregates())


def daily_risk_scores(
    readings: DataFrame, utilization: DataFrame, tree: Tree
) -> DataFrame:
    """Return the maximum `probability` over each aircraft-day's complete feature rows, omitting days with none."""
    bitmask = LeafBitmask(tree)
    return (
        daily_means(readings)
        .join(daily_reachable_leaves(utilization, bitmask), list(AIRCRAFT_DAY_KEYS))
        .filter(bitmask.can_score())
        .select(*AIRCRAFT_DAY_KEYS, bitmask.highest_probability().alias("probability"))
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse `date_text` into `timeid`, the requested day; null if it isn't a valid yyyy-MM-dd date."""
    return requests.withColumn("timeid", parse_day(col("date_text")))


def answer_cases(
    cases: DataFrame, readings: DataFrame, utilization: DataFrame, tree: Tree
) -> DataFrame:
    """Add `status`, `avg_sensor_val`, `probability`, `prediction` and `verdict` to each requested aircraft-day.

    `status` gives the reason for a missing verdict: `bad_date`, `no_sensor`, `no_kpi` or `incomplete`.
    """
    bitmask = LeafBitmask(tree)
    days = daily_totals(readings).join(
        daily_reachable_leaves(utilization, bitmask), list(AIRCRAFT_DAY_KEYS), "left"
    )
    return _with_verdicts(
        join_day_facts(
            cases, _score_days(days, bitmask, *AIRCRAFT_DAY_KEYS).hint("merge"), "left"
        )
    )


def answer_cases_as_asked(
    cases: DataFrame, readings: DataFrame, utilization: DataFrame, tree: Tree
) -> DataFrame:
    """Score cases like `answer_cases`, using point-in-time data as of each case's `requested_at`.

    Joining requests to readings would be a many-to-many join within each aircraft-day.
    Instead, both are unioned into one timeline per aircraft-day and scored from running totals.
    """
    bitmask = LeafBitmask(tree)
    # Slice by minute to spread a skewed day with many requests and readings across tasks.
    timeline = _arrival_timeline(cases, readings, utilization, bitmask).withColumn(
        SLICE,
        expr(
            "coalesce(timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01 00:00:00', requested_at), 0)"
        ),
    )
    aggregates = {name: (SUM, name) for name in (*TOTALS, "utilization_rows")}
    aggregates |= {name: (BIT_OR, name) for name in bitmask.columns}
    running_totals = with_running_aggregates(
        timeline, AIRCRAFT_DAY_KEYS, ["requested_at"], aggregates, inclusive=True
    )
    scores = _score_days(
        running_totals.filter("readings > 0"),
        bitmask,
        *AIRCRAFT_DAY_KEYS,
        "requested_at",
    )
    return _with_verdicts(
        join_day_facts(cases, scores, "left", also_on=["requested_at"])
    )


def _arrival_timeline(
    cases: DataFrame, readings: DataFrame, utilization: DataFrame, bitmask: LeafBitmask
) -> DataFrame:
    """Aggregate each requested aircraft-day's data by arrival time, including a row for every request time.

    Data that arrived before the day's first request is assigned that request's timestamp. This covers
    nearly all of the data, which partial aggregation reduces to one row before the shuffle.
    """
    request_events = drop_null_keys(cases).selectExpr(
        *AIRCRAFT_DAY_KEYS, "requested_at AS arrived_at"
    )
    request_bounds = request_events.groupBy(*AIRCRAFT_DAY_KEYS).agg(
        F.min("arrived_at").alias("first_asked"),
        F.max("arrived_at").alias("last_asked"),
    )
    sensor_events = readings.selectExpr(
        *AIRCRAFT_DAY_KEYS, "received_at AS arrived_at", "value", "true AS is_reading"
    )
    utilization_events = select_utilization_features(
        utilization, "loaded_at AS arrived_at", "false AS is_reading"
    )
    events = sensor_events.unionByName(
        utilization_events, allowMissingColumns=True
    ).unionByName(request_events, allowMissingColumns=True)
    return (
        join_day_facts(events, request_bounds)
        .filter("arrived_at <= last_asked")
        .withColumn("requested_at", greatest("arrived_at", "first_asked"))
        .groupBy(*AIRCRAFT_DAY_KEYS, "requested_at")
        .agg(
            count_if("is_reading").alias("readings"),
            count("value").alias("valued"),
            F.sum("value").alias("value_sum"),
            count_if(~col("is_reading")).alias("utilization_rows"),
            *bitmask.aggregates(),
        )
    )


def _score_days(days: DataFrame, bitmask: LeafBitmask, *keys: str) -> DataFrame:
    """Compute the status, sensor mean and probability for aircraft-days that have readings."""
    status = (
        when(coalesce("utilization_rows", lit(0)) == 0, "no_kpi")
        .when(bitmask.can_score(), SCORED)
        .otherwise("incomplete")
    )
    return days.select("*", mean_of_totals()).select(
        *keys,
        status.alias("status"),
        SENSOR_FEATURE,
        when(bitmask.can_score(), bitmask.highest_probability()).alias("probability"),
    )


def _with_verdicts(df: DataFrame) -> DataFrame:
    unmatched_status = when(col("timeid").isNull(), "bad_date").otherwise("no_sensor")
    return df.withColumns(
        {"status": coalesce("status", unmatched_status), **verdict_columns()}
    )
