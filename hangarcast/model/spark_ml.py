"""Spark ML adapters for feature vector assembly, tree model conversion and evaluation."""

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame

from hangarcast.domain import FEATURES
from hangarcast.errors import InvalidModelError
from hangarcast.model.tree import ROOT, Node, Tree

SparkTree = DecisionTreeClassificationModel | DecisionTreeRegressionModel


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the `features` vector column that Spark ML models expect. All four features must be finite."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def evaluate_auc(predictions: DataFrame, metric: str, score_col: str) -> float:
    """Compute Spark ML's `areaUnderROC` or `areaUnderPR` for `score_col`, without downsampling the curve.

    Each row of `predictions` is weighted by `size`, the number of examples it represents.
    """
    evaluator = BinaryClassificationEvaluator(
        labelCol="num_label", weightCol="size", rawPredictionCol=score_col, numBins=0
    )
    return evaluator.setMetricName(metric).evaluate(predictions)


def from_spark_model(model: SparkTree) -> Tree:
    """Convert a Spark ML model fitted on the four features and a 0/1 label to a `Tree`."""
    is_classifier = isinstance(model, DecisionTreeClassificationModel)
    num_classes = model.numClasses if is_classifier else 2
    if model.numFeatures != len(FEATURES) or num_classes > 2:
        raise InvalidModelError(
            f"The model must tell two classes apart by {list(FEATURES)}"
        )

    def convert_leaf(node, path: str) -> Node:
        statistics = node.impurityStats()
        size = round(statistics.count())
        if num_classes == 1:
            return Node.leaf(path, size, 0)
        positives = round(
            size * (statistics.prob(1.0) if is_classifier else statistics.predict())
        )
        return Node.leaf(path, size - positives, positives)

    def convert_subtree(node, path: str) -> list[Node]:
        if node.numDescendants() == 0:
            return [convert_leaf(node, path)]
        split = node.split()
        left = convert_subtree(node.leftChild(), path + "L")
        right = convert_subtree(node.rightChild(), path + "R")
        counts = (
            left[0].negatives + right[0].negatives,
            left[0].positives + right[0].positives,
        )
        return [
            Node(path, FEATURES[split.featureIndex()], split.threshold(), *counts),
            *left,
            *right,
        ]

    # Only the JVM side of a model exposes its nodes.
    return Tree(convert_subtree(model._java_obj.rootNode(), ROOT))
