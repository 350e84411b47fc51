"""Brute-force reference implementations of the library's algorithms, on plain Python rows."""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from hangarcast.domain import FEATURES
from hangarcast.model.tree import Node, Tree
from hangarcast.queries.shared_sql import EXAMPLES_CTE, build_query
from tests.compare import fetch_sql_rows


class Example(NamedTuple):
    row_id: int
    flighthours: float
    flightcycles: int
    delays: int
    avg_sensor_val: float
    num_label: int


def read_examples(data_dir: str) -> list[Example]:
    """Read the complete rows of a fleet's training set without Spark."""
    rows = fetch_sql_rows(
        data_dir,
        build_query(EXAMPLES_CTE, f"SELECT {', '.join(Example._fields)} FROM examples"),
    )
    return [Example(*row) for row in rows]


def find_leaf(tree: Tree, row: object) -> Node:
    """Return the leaf that `row` is routed to. The row must expose the four features as attributes."""
    node = tree.root
    while not node.is_leaf:
        node = tree.nodes[
            node.path + ("L" if getattr(row, node.feature) <= node.threshold else "R")
        ]
    return node


def roc_area(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    score_array = np.array(scores)
    is_positive = np.array(labels) == 1
    if is_positive.all() or not is_positive.any():
        return None
    return float(
        (np.sign(score_array[is_positive, None] - score_array[~is_positive]).mean() + 1)
        / 2
    )


def impurity(examples: Sequence[Example]) -> Fraction:
    """Return the Gini impurity weighted by the number of examples."""
    positives = sum(example.num_label for example in examples)
    return Fraction(2 * positives * (len(examples) - positives), len(examples) or 1)


def split_examples(
    examples: Sequence[Example], feature: str, threshold: float
) -> tuple[list[Example], list[Example]]:
    """Split the examples into those at or below the threshold and those above it."""
    left = [example for example in examples if getattr(example, feature) <= threshold]
    return left, [
        example for example in examples if getattr(example, feature) > threshold
    ]


def fit_exact_tree(examples: Sequence[Example], max_depth: int, bins: int) -> Tree:
    """Fit a tree by evaluating every quantile split of every feature at each node, using exact arithmetic."""
    ranks = [
        math.ceil(Fraction(bin_index * len(examples), bins))
        for bin_index in range(1, bins)
    ]
    candidates = []
    for feature in FEATURES:
        values = sorted(float(getattr(example, feature)) for example in examples)
        candidates += [
            (feature, value) for value in sorted({values[rank - 1] for rank in ranks})
        ]

    def build_subtree(path: str, rows: Sequence[Example]) -> list[Node]:
        positives = sum(row.num_label for row in rows)
        best_split = min(
            candidates,
            key=lambda candidate: sum(map(impurity, split_examples(rows, *candidate))),
        )
        left, right = split_examples(rows, *best_split)
        if len(path) > max_depth or impurity(left) + impurity(right) == impurity(rows):
            return [Node.leaf(path, len(rows) - positives, positives)]
        return [
            Node(path, *best_split, len(rows) - positives, positives),
            *build_subtree(path + "L", left),
            *build_subtree(path + "R", right),
        ]

    return Tree(build_subtree("T", examples))


def is_near_quantile(
    value: float,
    values: Sequence[float],
    quantile: float,
    relative_error: float = 0.002,
) -> bool:
    """Return whether `value` is in `values` and its rank is within `relative_error` of the target quantile."""
    num_below = sum(x < value for x in values)
    num_at_or_below = sum(x <= value for x in values)
    return (
        num_below < num_at_or_below
        and num_below <= (quantile + relative_error) * len(values) + 1
        and num_at_or_below >= (quantile - relative_error) * len(values) - 1
    )
