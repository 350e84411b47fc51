"""The look-ahead label: does a relevant interruption follow within the horizon?

Interruptions are rare next to flying days, so each one is expanded into the few days it covers and
the label becomes an equality join on aircraft and day. No range join is needed, and a busy aircraft
spreads over all its days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    date_add,
    date_sub,
    desc,
    element_at,
    explode,
    lit,
    sequence,
    to_date,
)

from hangarcast.domain import AIRCRAFT_DAY_KEYS, DEFAULT_LABEL_RULE, FEATURES, LabelRule
from hangarcast.functions.measures import is_exact_match
from hangarcast.functions.verdicts import to_label_text
from hangarcast.operators.sensors import daily_means, drop_null_keys
from hangarcast.operators.utilization import (
    aggregate_utilization_by_day,
    join_utilization_features,
)

LOG_COLUMNS = ("aircraftregistration", "subsystem", "starttime", "kind")


def filter_entries_by_kind(log: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """The log's entries of these kinds, with `aircraftid` and their start day as `timeid`."""
    return log.filter(is_exact_match("kind", kinds)).withColumns(
        {"aircraftid": col("aircraftregistration"), "timeid": to_date("starttime")}
    )


def filter_relevant_entries(
    log: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """The entries that the rule wants predicted, including those without an aircraft or a day."""
    return filter_entries_by_kind(
        log.filter(is_exact_match("subsystem", [rule.subsystem])), rule.kinds
    )


def explode_horizon_days(entries: DataFrame, horizon_days: int) -> DataFrame:
    """Repeat each entry for every day that looks ahead to it: `timeid` lies `days_ahead` before its start."""
    return (
        drop_null_keys(entries)
        .withColumn("days_ahead", explode(sequence(lit(0), lit(horizon_days))))
        .withColumn("timeid", date_sub("timeid", "days_ahead"))
    )


def get_positive_days(
    log: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """One row per covered aircraft-day, with the nearest `days_ahead` and the first of the rule's kinds."""
    # Aggregating the kind's number rather than its text keeps the aggregation hash-based.
    kinds = array(*map(lit, rule.kinds))
    first_kind = F.min(array_position(kinds, col("kind"))).cast("int")
    return (
        explode_horizon_days(filter_relevant_entries(log, rule), rule.horizon_days)
        .groupBy(*AIRCRAFT_DAY_KEYS)
        .agg(
            F.min("days_ahead").alias("days_ahead"),
            element_at(kinds, first_kind).alias("kind"),
        )
    )


def is_positive() -> Column:
    """After a left join with `positive_days`: whether the day was found there."""
    return col("days_ahead").isNotNull()


def build_labelled_rows(
    readings: DataFrame,
    utilization: DataFrame,
    log: DataFrame,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """The feature rows with `label` and `num_label`. Several interruptions never multiply a row."""
    return build_labelled_rows_from_means(daily_means(readings), utilization, log, rule)


def build_labelled_rows_from_means(
    means: DataFrame,
    utilization: DataFrame,
    log: DataFrame,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Like `labelled_rows`, from daily sensor means that are already at hand."""
    days = means.join(get_positive_days(log, rule), list(AIRCRAFT_DAY_KEYS), "left")
    return join_utilization_features(utilization, days).select(
        *AIRCRAFT_DAY_KEYS,
        *FEATURES,
        to_label_text(is_positive()).alias("label"),
        is_positive().cast("int").alias("num_label")
    )


def drop_immature_labels(
    rows: DataFrame, log: DataFrame, horizon_days: int
) -> DataFrame:
    """Leave out days whose look-ahead runs past the log's last start day; their label isn't final."""
    log_end = log.agg(to_date(F.max("starttime"))).scalar()
    return rows.filter(date_add("timeid", horizon_days) <= log_end)


def get_positive_days_by_subsystem(
    utilization: DataFrame, log: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """The rule's kinds and horizon applied to every subsystem, on the days that the warehouse knows."""
    entries = filter_entries_by_kind(log, rule.kinds).filter(
        col("subsystem").isNotNull()
    )
    covered = (
        explode_horizon_days(entries, rule.horizon_days)
        .groupBy(*AIRCRAFT_DAY_KEYS, "subsystem")
        .agg(
            count_distinct("eventid").alias("interruptions"),
            F.min("days_ahead").alias("days_ahead"),
        )
    )
    return covered.join(
        aggregate_utilization_by_day(utilization), list(AIRCRAFT_DAY_KEYS)
    ).drop("utilization_rows")


def get_top_subsystems(
    log: DataFrame, count: int, kinds: Sequence[str] = DEFAULT_LABEL_RULE.kinds
) -> list[str]:
    """The `count` subsystems with most entries of these kinds; ties go to the lower code."""
    entries = (
        filter_entries_by_kind(log, kinds)
        .filter(col("subsystem").isNotNull())
        .groupBy("subsystem")
        .count()
    )
    return [
        row.subsystem for row in entries.orderBy(desc("count"), "subsystem").take(count)
    ]


def build_subsystem_labelled_rows(
    readings: DataFrame,
    utilization: DataFrame,
    log: DataFrame,
    labels: dict[str, str],
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """The feature rows with one 0/1 column for each `name: subsystem` of `labels`."""
    entries = filter_entries_by_kind(
        log.filter(is_exact_match("subsystem", list(labels.values()))), rule.kinds
    )
    covered = (
        explode_horizon_days(entries, rule.horizon_days)
        .groupBy(*AIRCRAFT_DAY_KEYS)
        .agg(
            *(
                F.max((col("subsystem") == code).cast("int")).alias(name)
                for name, code in labels.items()
            )
        )
    )
    days = (
        daily_means(readings)
        .join(covered, list(AIRCRAFT_DAY_KEYS), "left")
        .fillna(0, list(labels))
    )
    return join_utilization_features(utilization, days)
