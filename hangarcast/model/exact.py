"""Deterministic decision tree training with exact Gini splits and fixed tie-breaking."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, length, posexplode

from hangarcast.domain import FEATURES
from hangarcast.model.tree import ROOT, Node, Tree
from hangarcast.operators.binning import binned_features, count_cells
from hangarcast.operators.thresholds import (
    GAIN_TOLERANCE,
    exact_bin_boundaries,
    feature_values,
)
from hangarcast.runtime import materialize


class _Split(NamedTuple):
    gain: float
    parent: Node
    left: Node
    right: Node


def grow_exact_tree(
    examples: DataFrame, max_depth: int = 5, max_bins: int = 32
) -> Tree:
    """Fit an unpruned tree whose thresholds are exact quantiles of the features.

    Examples are counted once per combination of bins. Each tree level then needs one aggregation over
    those counts, which returns at most `max_bins` rows per node and feature. Ties in gain go to the
    earlier feature, then to the lower threshold.
    """
    values = feature_values(examples)
    if values.size == 0:
        return Tree.untrained()
    cell_counts = materialize(
        count_cells(
            examples,
            binned_features(exact_bin_boundaries(values, max_bins)),
            ["num_label"],
        )
    )

    nodes = {ROOT: Node.leaf(ROOT, values.size - values.positives, values.positives)}
    for depth in range(max_depth):
        histogram = sorted(
            _level_histogram(cell_counts, Tree(nodes.values()), depth).collect()
        )
        if not histogram:
            break
        for path, node_bins in groupby(histogram, key=lambda row: row.path):
            if split := _find_best_split(nodes[path], list(node_bins)):
                nodes.update(
                    (node.path, node)
                    for node in (split.parent, split.left, split.right)
                )
    return Tree(nodes.values())


def _level_histogram(cell_counts: DataFrame, tree: Tree, depth: int) -> DataFrame:
    return (
        cell_counts.withColumn("path", tree.leaf())
        .filter(length("path") == depth + 1)
        .select(
            "path",
            "size",
            "num_label",
            posexplode(array(*FEATURES)).alias("feature", "upper_end"),
        )
        .groupBy("path", "feature", "upper_end")
        .agg(F.sum("size").alias("size"), F.sum("num_label").alias("positives"))
    )


def _find_best_split(node: Node, node_bins: Sequence[Row]) -> _Split | None:
    splits = list(_iter_candidate_splits(node, node_bins))
    best_gain = max((split.gain for split in splits), default=0.0)
    if best_gain <= GAIN_TOLERANCE:
        return None
    return next(split for split in splits if split.gain >= best_gain - GAIN_TOLERANCE)


def _iter_candidate_splits(node: Node, node_bins: Sequence[Row]) -> Iterator[_Split]:
    """Yield the node's splits with two non-empty children, ordered by feature and then by threshold."""
    for feature, feature_bins in groupby(node_bins, key=lambda row: row.feature):
        negatives = positives = 0
        for row in list(feature_bins)[:-1]:
            negatives += row.size - row.positives
            positives += row.positives
            left = Node.leaf(node.path + "L", negatives, positives)
            right = Node.leaf(
                node.path + "R", node.negatives - negatives, node.positives - positives
            )
            gain = (
                2
                * left.size
                * right.size
                / node.size**2
                * (left.probability - right.probability) ** 2
            )
            yield _Split(
                gain,
                node._replace(feature=FEATURES[feature], threshold=row.upper_end),
                left,
                right,
            )
