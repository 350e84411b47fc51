"""Evaluation reports for the deployed model and its baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from hangarcast.operators import metrics, tree_reports
from hangarcast.operators.features import filter_complete_rows
from hangarcast.operators.thresholds import single_feature_areas
from hangarcast.queries.fleet import FleetInputs
from hangarcast.queries.shared_sql import (
    EXAMPLES_CTE,
    FEATURE_NAMES_CTE,
    FEATURE_VALUES_CTE,
    LABELLED_DAYS_CTES,
    build_auc_ctes,
    build_scoring_ctes,
    build_query,
)


def stored_tree_areas(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute the stored tree's exact ROC AUC and PR AUC, ranking by raw leaf count and by probability."""
    fleet = FleetInputs(spark, data_dir)
    return tree_reports.raw_and_probability_areas(
        fleet.examples, fleet.load_tree(model_path)
    )


STORED_TREE_AREAS_SQL = build_query(
    EXAMPLES_CTE,
    build_scoring_ctes("examples"),
    build_auc_ctes(
        "SELECT unnest(['raw', 'prob']) AS name, unnest([raw_score, probability]) AS score, num_label FROM scored"
    ),
    """
    SELECT name AS score, coalesce(row_count, 0) AS row_count, roc_area, pr_area
    FROM (SELECT unnest(['raw', 'prob']) AS name) LEFT JOIN areas USING (name)""",
)


def stored_tree_confusion(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute the stored tree's confusion matrix, accuracy, precision, recall and F1."""
    fleet = FleetInputs(spark, data_dir)
    return metrics.build_confusion_report(
        tree_reports.probability_counts(fleet.examples, fleet.load_tree(model_path))
    )


_CONFUSION = """
    count(*) FILTER (probability > 0.5 AND num_label = 1) AS tp,
    count(*) FILTER (probability > 0.5 AND num_label = 0) AS fp,
    count(*) FILTER (probability <= 0.5 AND num_label = 0) AS tn,
    count(*) FILTER (probability <= 0.5 AND num_label = 1) AS fn"""

STORED_TREE_CONFUSION_SQL = build_query(
    EXAMPLES_CTE,
    build_scoring_ctes("examples"),
    f"""
    SELECT *, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS "precision",
           tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM (SELECT {_CONFUSION} FROM scored)""",
)


def stored_tree_curve(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute the stored tree's ROC and PR curve points, which planners use to choose an alert threshold."""
    fleet = FleetInputs(spark, data_dir)
    return metrics.compute_curve_points(
        tree_reports.probability_counts(fleet.examples, fleet.load_tree(model_path))
    )


STORED_TREE_CURVE_SQL = build_query(
    EXAMPLES_CTE,
    build_scoring_ctes("examples"),
    """
    SELECT (row_number() OVER (ORDER BY threshold DESC))::INT AS point, threshold, tp, fp,
           tp / nullif(max(tp) OVER (), 0) AS recall, fp / nullif(max(fp) OVER (), 0) AS false_positive_rate,
           tp / (tp + fp) AS "precision"
    FROM (SELECT threshold, count(*) FILTER (num_label = 1) AS tp, count(*) FILTER (num_label = 0) AS fp
          FROM (SELECT DISTINCT probability AS threshold FROM scored) JOIN scored ON probability >= threshold
          GROUP BY threshold)""",
)


def stored_tree_node_report(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report per-node drift between the fleet's labelled days and the stored tree's training data."""
    fleet = FleetInputs(spark, data_dir)
    return tree_reports.node_drift(
        filter_complete_rows(fleet.labelled), fleet.load_tree(model_path)
    )


STORED_TREE_NODE_REPORT_SQL = build_query(
    *LABELLED_DAYS_CTES,
    build_scoring_ctes("labelled"),
    """
    SELECT node, count(num_label) AS row_count,
           count(num_label) / nullif((SELECT count(*) FROM scored), 0) AS row_share, avg(num_label) AS positive_share,
           (negatives + positives) / (SELECT negatives + positives FROM stored_tree WHERE node = 'T')
               AS stored_row_share,
           positives / (negatives + positives) AS stored_positive_share
    FROM stored_tree LEFT JOIN walk USING (node) GROUP BY node, negatives, positives""",
)


def tree_feature_importance(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute the stored tree's impurity-based feature importances on the training set."""
    fleet = FleetInputs(spark, data_dir)
    return tree_reports.feature_importance(fleet.examples, fleet.load_tree(model_path))


TREE_FEATURE_IMPORTANCE_SQL = build_query(
    EXAMPLES_CTE,
    FEATURE_NAMES_CTE,
    build_scoring_ctes("examples"),
    """
    impurities AS (
        SELECT node, feature, coalesce(2 * sum(num_label) * sum(1 - num_label) / count(*), 0) AS impurity
        FROM stored_tree LEFT JOIN walk USING (node) GROUP BY node, feature),
    decreases AS (
        SELECT p.feature, p.impurity - l.impurity - r.impurity AS decrease
        FROM impurities p JOIN impurities l ON l.node = p.node || 'L' JOIN impurities r ON r.node = p.node || 'R'),
    overall AS (SELECT sum(decrease) FROM decreases)""",
    """
    SELECT feature, count(decrease)::INT AS splits,
           if((FROM overall) >= 1e-9, coalesce(sum(decrease), 0) / (FROM overall), 0) AS importance
    FROM feature_names LEFT JOIN decreases USING (feature) GROUP BY feature""",
)


def feature_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and PR AUC of each feature used alone as a score."""
    return single_feature_areas(FleetInputs(spark, data_dir).examples)


FEATURE_AREAS_SQL = build_query(
    EXAMPLES_CTE,
    FEATURE_NAMES_CTE,
    FEATURE_VALUES_CTE,
    build_auc_ctes(
        "SELECT feature AS name, value AS score, num_label FROM feature_values"
    ),
    """
    SELECT feature, coalesce(distinct_values, 0) AS distinct_values, roc_area, pr_area
    FROM feature_names LEFT JOIN areas ON name = feature""",
)


def monthly_backtest(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Backtest the stored tree's predictions against actual interruptions, by month."""
    fleet = FleetInputs(spark, data_dir)
    tree = fleet.load_tree(model_path)
    examples_df = filter_complete_rows(fleet.labelled).withColumn(
        "month_start", trunc("timeid", "month")
    )
    monthly_metrics_df = tree_reports.tree_areas(
        examples_df, tree, ["month_start"], *metrics.confusion_columns()
    )
    return monthly_metrics_df.select("month_start", "tp", "fp", "tn", "fn", "roc_area")


MONTHLY_BACKTEST_SQL = build_query(
    *LABELLED_DAYS_CTES,
    build_scoring_ctes("labelled"),
    build_auc_ctes(
        "SELECT date_trunc('month', timeid)::DATE AS name, probability AS score, num_label FROM scored"
    ),
    f"""
    SELECT name AS month_start, tp, fp, tn, fn, roc_area
    FROM (SELECT date_trunc('month', timeid)::DATE AS name, {_CONFUSION} FROM scored GROUP BY ALL)
    JOIN areas USING (name)""",
)
