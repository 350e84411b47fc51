"""Binary classification metrics: confusion matrix, ROC and precision-recall curves, and AUC.

All are computed from "score counts": one row per group and distinct `score`, with its `positives`
and `negatives`. The examples are therefore read once and partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    row_number,
    when,
)

from hangarcast.functions.measures import safe_divide, sum_or_zero
from hangarcast.functions.verdicts import exceeds_alert_threshold

# Size and accuracy of each class's quantile sketch. The error in its cumulative distribution is at
# most 1 / (2 * 500) + 1 / 1000, and the error in the AUC at most twice that: 0.004.
_SKETCH_POINTS = 500
_SKETCH_ACCURACY = 1000


def with_class_indicators(examples_df: DataFrame) -> DataFrame:
    """Add the 0/1 indicator columns `positives` and `negatives`, giving each example its own class counts."""
    return examples_df.selectExpr(
        "*", "num_label AS positives", "1 - num_label AS negatives"
    )


def count_classes(examples_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the `positives` and `negatives` in each group."""
    return roll_up_class_counts(with_class_indicators(examples_df), *group_cols)


def roll_up_class_counts(counts_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum class counts into coarser groups."""
    return counts_df.groupBy(*group_cols).agg(
        expr("sum(positives) AS positives"), expr("sum(negatives) AS negatives")
    )


def with_counts_above(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `positives_above` and `negatives_above`, the cumulative counts of examples with a higher score.

    Intended for low-cardinality scores, such as a tree's. Use `running.with_running_aggregates` for continuous ones.
    """
    higher_scores_window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc("score"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return counts_df.withColumns(
        {
            f"{name}_above": coalesce(F.sum(name).over(higher_scores_window), lit(0))
            for name in ("positives", "negatives")
        }
    )


def auc_columns() -> list[Column]:
    """Return the `row_count`, `roc_area` and `pr_area` aggregates for score counts with `*_above` columns.

    AUCs use the trapezoidal rule, so ties get half credit, and are null if a class is missing. The
    precision-recall curve starts at the precision of its first point.
    """
    precision = "(positives_above + positives) / (positives_above + positives + negatives_above + negatives)"
    previous_precision = f"coalesce(try_divide(positives_above, positives_above + negatives_above), {precision})"
    roc_auc = "sum(negatives * (positives_above + positives / 2)) / sum(positives) / sum(negatives)"
    pr_auc = (
        f"sum(positives * ({precision} + {previous_precision}) / 2) / sum(positives)"
    )
    has_both_classes = "sum(positives) > 0 AND sum(negatives) > 0"
    return [
        expr("sum(positives + negatives) AS row_count"),
        expr(f"IF({has_both_classes}, {roc_auc}, NULL) AS roc_area"),
        expr(f"IF({has_both_classes}, {pr_auc}, NULL) AS pr_area"),
    ]


def compute_auc(
    counts_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `auc_columns` and any `extra_aggs` per group. Intended for low-cardinality scores."""
    return (
        with_counts_above(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(*auc_columns(), *extra_aggs)
    )


def fill_missing_groups(
    report_df: DataFrame, group_col: str, values: Sequence, count_cols: Sequence[str]
) -> DataFrame:
    """Ensure a row for each of `values`. Missing groups get zero in `count_cols` and null elsewhere."""
    groups_df = report_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(group_col)
    )
    return groups_df.join(report_df, group_col, "left").fillna(0, list(count_cols))


def confusion_columns() -> list[Column]:
    """Return the `tp`, `fp`, `tn` and `fn` aggregates for score counts whose score is a probability."""
    predicted_positive = exceeds_alert_threshold("score")
    positives = col("positives")
    negatives = col("negatives")
    return [
        sum_or_zero(when(predicted_positive, positives)).alias("tp"),
        sum_or_zero(when(predicted_positive, negatives)).alias("fp"),
        sum_or_zero(when(~predicted_positive, negatives)).alias("tn"),
        sum_or_zero(when(~predicted_positive, positives)).alias("fn"),
    ]


def build_confusion_report(counts_df: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix, accuracy, precision, recall and F1. Undefined metrics are null."""
    return counts_df.agg(*confusion_columns()).selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def compute_curve_points(counts_df: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall point for each of a tree's few distinct scores, in descending order."""
    desc_window = Window.orderBy(desc("score"))
    total_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp = F.sum("positives").over(desc_window)
    fp = F.sum("negatives").over(desc_window)
    return counts_df.select(
        row_number().over(desc_window).alias("point"),
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        safe_divide(tp, F.sum("positives").over(total_window)).alias("recall"),
        safe_divide(fp, F.sum("negatives").over(total_window)).alias(
            "false_positive_rate"
        ),
        safe_divide(tp, tp + fp).alias("precision"),
    )


def approximate_roc_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate each group's ROC AUC (`roc_area`) to within 0.004, with exact `row_count` and `positives`.

    Each class is summarised by evenly spaced quantiles of `score`, so only those quantiles are sorted.
    """
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / _SKETCH_POINTS}D' for i in range(_SKETCH_POINTS))})"
    )
    sketches_df = scored_df.groupBy(*group_cols, "num_label").agg(
        count("*").alias("size"),
        percentile_approx("score", probabilities, _SKETCH_ACCURACY).alias("scores"),
    )
    # Weight each quantile by the size of its class. This scales the counts but doesn't affect the AUC.
    points_df = sketches_df.selectExpr(
        *group_cols,
        "explode(scores) AS score",
        "size * num_label AS positives",
        "size * (1 - num_label) AS negatives",
    )
    return compute_auc(
        roll_up_class_counts(points_df, *group_cols, "score"),
        group_cols,
        F.sum("positives").alias("positives"),
    ).selectExpr(
        *group_cols,
        f"row_count DIV {_SKETCH_POINTS} AS row_count",
        f"positives DIV {_SKETCH_POINTS} AS positives",
        "roc_area",
    )
