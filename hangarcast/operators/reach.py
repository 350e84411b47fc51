"""Maximum probability per aircraft-day, computed without joining each utilization row to the sensor mean.

The warehouse may hold any number of rows per aircraft-day, and the day's risk is their maximum
probability. A row reaches a leaf if and only if its utilization features and the daily sensor mean each
satisfy their split conditions on the path to it. The features are therefore reduced to a bitmask of
reachable leaves, the masks are OR-ed per day before the shuffle, and the mean later filters those leaves.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    expr,
    get,
    when,
)

from hangarcast.domain import SENSOR_FEATURE, UTILIZATION_FEATURES
from hangarcast.functions.literals import double_array
from hangarcast.functions.measures import all_finite
from hangarcast.model.tree import Node, Tree, branch_sql

_LEAVES_PER_COLUMN = 63


class LeafBitmask:
    """Bitmask encoding of a tree's leaves by descending probability, in as many `bigint` columns as needed."""

    def __init__(self, tree: Tree) -> None:
        self._tree = tree
        sorted_leaves = sorted(tree.leaves, key=lambda leaf: -leaf.probability)
        self._leaves = {
            f"reach_{start // _LEAVES_PER_COLUMN}": sorted_leaves[
                start : start + _LEAVES_PER_COLUMN
            ]
            for start in range(0, len(sorted_leaves), _LEAVES_PER_COLUMN)
        }
        self.columns = list(self._leaves)

    def aggregates(self) -> list[Column]:
        """Return aggregates that build `columns` from utilization features; null if no row has all finite values."""
        is_valid = all_finite(*UTILIZATION_FEATURES)
        return [
            bit_or(
                when(is_valid, self._allowed_by(UTILIZATION_FEATURES, leaves))
            ).alias(name)
            for name, leaves in self._leaves.items()
        ]

    def can_score(self) -> Column:
        """Return whether the day has a row with four finite features. Requires `columns` and `avg_sensor_val`."""
        return col(self.columns[0]).isNotNull() & all_finite(SENSOR_FEATURE)

    def highest_probability(self) -> Column:
        """Return the maximum probability of the leaves the day's rows reach. Only valid where `can_score` is true."""
        candidates = []
        for name, leaves in self._leaves.items():
            reached_mask = col(name).bitwiseAND(
                self._allowed_by([SENSOR_FEATURE], leaves)
            )
            # Count trailing zeros to find the lowest set bit. An empty mask gives 64, for which `get` returns null.
            leaf_index = bit_count(
                bitwise_not(reached_mask).bitwiseAND(reached_mask - 1)
            )
            candidates.append(
                get(double_array(leaf.probability for leaf in leaves), leaf_index)
            )
        return coalesce(*candidates)

    def _allowed_by(self, features: Sequence[str], leaves: Sequence[Node]) -> Column:
        """Return the bitmask of `leaves` that a row can reach, considering only splits on `features`."""
        leaf_bits = {leaf.path: 1 << index for index, leaf in enumerate(leaves)}

        def render_split(node: Node, left: str, right: str) -> str:
            if left == right:
                return left
            return (
                branch_sql(node, left, right)
                if node.feature in features
                else f"({left} | {right})"
            )

        return expr(
            self._tree.to_sql(
                lambda leaf: f"{leaf_bits.get(leaf.path, 0)}L", render_split
            )
        )
