"""Evaluation reports for a decision tree on labeled examples.

Each report counts the examples per leaf in one pass. Later steps operate on those counts, whose
cardinality is bounded by the size of the tree.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
    substring,
    when,
)

from hangarcast.domain import FEATURES
from hangarcast.functions.literals import double_sql
from hangarcast.functions.measures import gini_decrease, safe_divide, sum_or_zero
from hangarcast.model.tree import Tree
from hangarcast.operators.binning import binned_features
from hangarcast.operators.metrics import (
    compute_auc,
    count_classes,
    fill_missing_groups,
    roll_up_class_counts,
)

# A total impurity decrease below this value is treated as zero.
_MIN_IMPURITY_DECREASE = 1e-9


def probability_counts(
    examples: DataFrame, tree: Tree, *group_by: Column | str
) -> DataFrame:
    """Compute class counts per group and `score`, the tree's predicted probability."""
    return count_classes(examples, *group_by, tree.probability().alias("score"))


def tree_areas(
    examples: DataFrame, tree: Tree, group_by: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Compute `row_count`, the AUCs of the tree's probability and any `extra_aggregates` of score counts per group."""
    return compute_auc(
        probability_counts(examples, tree, *group_by), group_by, *extra_aggregates
    )


def cell_counts(examples: DataFrame, tree: Tree) -> DataFrame:
    """Bin examples by the tree's thresholds and return class counts and representative feature values per cell.

    A deep tree's expression is too long for the JVM to compile. The overhead is negligible when it is
    evaluated on these few cells instead of on every example.
    """
    boundaries = {name: tree.thresholds(name) for name in FEATURES}
    return count_classes(examples, *binned_features(boundaries))


def compare_scores(counts: DataFrame, scores: Mapping[str | int, Column]) -> DataFrame:
    """Compute `row_count`, ROC AUC and PR AUC for each low-cardinality score in one pass; always one row per `name`.

    `counts` must have `positives`, `negatives` and the columns that the score expressions reference.
    """
    columns = {f"score_{index}": score for index, score in enumerate(scores.values())}
    combinations = roll_up_class_counts(
        counts, *(score.alias(column) for column, score in columns.items())
    )
    score_map = map_from_arrays(lit(list(scores)), array(*columns))
    score_counts = roll_up_class_counts(
        combinations.select("*", explode(score_map).alias("name", "score")),
        "name",
        "score",
    )
    return fill_missing_groups(
        compute_auc(score_counts, ["name"]), "name", list(scores), ["row_count"]
    )


def raw_and_probability_areas(examples: DataFrame, tree: Tree) -> DataFrame:
    """Compute AUCs with rows ranked by their leaf's positive count (`raw`) and positive rate (`prob`).

    `raw` is what Spark ML's `BinaryClassificationEvaluator` reports by default. It is biased toward large
    leaves, so use `prob` to evaluate a model.
    """
    return leaf_score_areas(leaf_score_counts(examples, tree))


def leaf_score_counts(
    examples: DataFrame, tree: Tree, *group_by: Column | str
) -> DataFrame:
    """Compute class counts per group and (`raw`, `prob`) score pair. A group has at most one row per leaf."""
    raw_score = expr(tree.to_sql(lambda leaf: double_sql(leaf.positives)))
    return count_classes(
        examples, *group_by, raw_score.alias("raw"), tree.probability().alias("prob")
    )


def leaf_score_areas(counts: DataFrame) -> DataFrame:
    """Compute the `raw` and `prob` AUCs (see `raw_and_probability_areas`) from the output of `leaf_score_counts`."""
    return compare_scores(
        counts, {name: col(name) for name in ("raw", "prob")}
    ).withColumnRenamed("name", "score")


def node_drift(examples: DataFrame, tree: Tree) -> DataFrame:
    """Compare each node's row fraction and positive rate on `examples` with its training baseline."""
    baseline = tree.to_frame(examples.sparkSession).select(
        "node",
        safe_divide(expr("negatives + positives"), lit(tree.root.size)).alias(
            "stored_row_share"
        ),
        safe_divide("positives", expr("negatives + positives")).alias(
            "stored_positive_share"
        ),
    )
    node_counts = roll_up_class_counts(_counts_along_paths(examples, tree), "node")
    root_count = F.max("row_count").over(Window.partitionBy(substring("node", 1, 1)))
    return (
        baseline.join(node_counts, "node", "left")
        .withColumn("row_count", expr("coalesce(positives + negatives, 0)"))
        .select(
            "node",
            "row_count",
            safe_divide("row_count", root_count).alias("row_share"),
            safe_divide("positives", "row_count").alias("positive_share"),
            "stored_row_share",
            "stored_positive_share",
        )
    )


def feature_importance(examples: DataFrame, tree: Tree) -> DataFrame:
    """Compute each feature's number of `splits` and its fraction of the total Gini impurity decrease on `examples`."""
    is_left = col("leaf").startswith(concat("node", lit("L")))
    size = expr("positives + negatives")
    positives = col("positives")
    child_counts = [
        sum_or_zero(when(branch, count))
        for branch in (is_left, ~is_left)
        for count in (size, positives)
    ]
    decreases = (
        _counts_along_paths(examples, tree)
        .groupBy("node")
        .agg(gini_decrease(*child_counts).alias("decrease"))
    )

    def summarize_feature(feature: str) -> Column:
        nodes = [node.path for node in tree.nodes.values() if node.feature == feature]
        share = safe_divide(
            sum_or_zero(when(col("node").isin(nodes), col("decrease"))),
            sum_or_zero("decrease"),
        )
        importance = (
            when(sum_or_zero("decrease") >= _MIN_IMPURITY_DECREASE, share)
            .otherwise(0.0)
            .alias("importance")
        )
        return struct(
            lit(feature).alias("feature"), lit(len(nodes)).alias("splits"), importance
        )

    return decreases.agg(
        array(*map(summarize_feature, FEATURES)).alias("features")
    ).select(inline("features"))


def _counts_along_paths(examples: DataFrame, tree: Tree) -> DataFrame:
    """Explode each leaf's class counts into one row per `node` on its root-to-leaf path."""
    path = expr("transform(sequence(1, length(leaf)), steps -> left(leaf, steps))")
    return count_classes(examples, tree.leaf().alias("leaf")).withColumn(
        "node", explode(path)
    )
