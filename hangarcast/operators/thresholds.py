"""Exact statistics over every distinct value of each feature: best split thresholds, AUCs and quantiles.

The sensor mean has nearly as many distinct values as there are examples, so running aggregates are
computed over range slices rather than a single window partition.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    posexplode,
    struct,
)

from hangarcast.domain import FEATURES
from hangarcast.functions.measures import gini_decrease
from hangarcast.operators.metrics import auc_columns, count_classes, fill_missing_groups
from hangarcast.operators.running import (
    MAX,
    SLICE,
    SUM,
    slice_borders,
    with_running_aggregates,
    with_value_slices,
)

# Gains within this tolerance are treated as equal.
GAIN_TOLERANCE = 1e-12


class FeatureValues(NamedTuple):
    """Class `counts` per feature index (`position`) and `value`, with dataset totals and slice boundaries."""

    counts: DataFrame
    size: int
    positives: int
    slice_borders: list[float]

    def sliced(self, descending: bool = False) -> DataFrame:
        """Return the counts with a `slice` column for running totals in the given sort direction."""
        return with_value_slices(self.counts, "value", self.slice_borders, descending)


def feature_values(examples: DataFrame) -> FeatureValues:
    """Compute the totals and slice boundaries in one pass. The class counts are evaluated lazily."""
    values = examples.select(
        "num_label", posexplode(array(*FEATURES)).alias("position", "value")
    )
    row_count, positives, boundaries = values.agg(
        expr("count_if(position = 0)"),
        expr("count_if(position = 0 AND num_label = 1)"),
        slice_borders(examples.sparkSession, "value").alias("borders"),
    ).first()
    return FeatureValues(
        count_classes(values, "position", "value"), row_count, positives, boundaries
    )


def single_feature_areas(examples: DataFrame) -> DataFrame:
    """Compute `distinct_values` and the exact `roc_area` and `pr_area` per feature, using its value as the score."""
    aggregates = {
        "positives_above": (SUM, "positives"),
        "negatives_above": (SUM, "negatives"),
    }
    report = (
        with_running_aggregates(
            feature_values(examples).sliced(descending=True),
            ["position"],
            [desc("value")],
            aggregates,
        )
        .groupBy("position")
        .agg(count("*").alias("distinct_values"), *auc_columns())
        .select(_feature_name(), "distinct_values", "roc_area", "pr_area")
    )
    return fill_missing_groups(report, "feature", FEATURES, ["distinct_values"])


def best_thresholds(examples: DataFrame) -> DataFrame:
    """Find the midpoint with the highest Gini gain for each non-constant feature, choosing the lowest on a tie."""
    values = feature_values(examples)
    aggregates = {
        "left_positives": (SUM, "positives"),
        "left_negatives": (SUM, "negatives"),
        "previous": (MAX, "value"),
    }
    count_cols = ["left_rows", "left_positives", "right_rows", "right_positives"]
    candidates = (
        with_running_aggregates(values.sliced(), ["position"], ["value"], aggregates)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "position",
            SLICE,
            "value",
            # The midpoint of adjacent doubles rounds to one of the two; only the lower separates them.
            "IF(previous / 2 + value / 2 < value, previous / 2 + value / 2, previous) AS threshold",
            "left_positives + left_negatives AS left_rows",
            "left_positives",
            f"{values.size} - left_positives - left_negatives AS right_rows",
            f"{values.positives} - left_positives AS right_positives",
        )
        .withColumn("gain", gini_decrease(*map(col, count_cols)) / values.size)
    )
    pruned_candidates = _prune_candidates(
        _prune_candidates(candidates, "position", SLICE), "position"
    )
    return (
        pruned_candidates.groupBy("position")
        .agg(F.min(struct("threshold", "gain", *count_cols)).alias("best"))
        .select(_feature_name(), "best.*")
    )


def exact_bin_boundaries(values: FeatureValues, bins: int) -> dict[str, list[float]]:
    """Return each feature's distinct values at ranks ceil(k * size / bins) for 0 < k < bins, in ascending order."""
    aggregates = {
        "positives_below": (SUM, "positives"),
        "negatives_below": (SUM, "negatives"),
    }
    boundaries = (
        with_running_aggregates(values.sliced(), ["position"], ["value"], aggregates)
        .withColumn("rows_below", expr("positives_below + negatives_below"))
        .withColumn("next_border", expr(f"rows_below * {bins} DIV {values.size} + 1"))
        .filter(
            f"next_border < {bins} AND next_border * {values.size} <= (rows_below + positives + negatives) * {bins}"
        )
        .select(_feature_name(), "value")
        .collect()
    )
    return {
        name: sorted(row.value for row in boundaries if row.feature == name)
        for name in FEATURES
    }


def _prune_candidates(candidates: DataFrame, *group_by: str) -> DataFrame:
    """Keep candidates whose gain is within tolerance of the group maximum and exceeds that of all lower thresholds."""
    window = Window.partitionBy(*group_by).orderBy("value")
    max_gain = F.max("gain").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    prior_max = F.max("gain").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_viable = (col("gain") >= max_gain - GAIN_TOLERANCE) & (
        prior_max.isNull() | (col("gain") > prior_max)
    )
    return candidates.withColumn("can_win", is_viable).filter("can_win").drop("can_win")


def _feature_name() -> Column:
    return get(lit(list(FEATURES)), "position").alias("feature")
