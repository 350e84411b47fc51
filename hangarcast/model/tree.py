"""A decision tree represented as a table of nodes, and the SQL expressions that score rows with it."""

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from hangarcast.domain import FEATURES
from hangarcast.errors import InvalidModelError
from hangarcast.functions.literals import double_sql
from hangarcast.runtime import create_local_df
from hangarcast.sources.tables import SCHEMAS

ROOT = "T"
LEAF = "leaf"
NODE_SCHEMA = SCHEMAS["stored_tree"]


class Node(NamedTuple):
    """A tree node. `path` lists the branches from the root `T`: `L` where feature <= threshold, otherwise `R`."""

    path: str
    feature: str
    threshold: float | None
    negatives: int
    positives: int

    @classmethod
    def leaf(cls, path: str, negatives: int, positives: int) -> "Node":
        """Create a leaf node."""
        return cls(path, LEAF, None, negatives, positives)

    @property
    def is_leaf(self) -> bool:
        """Whether this node is a leaf."""
        return self.feature == LEAF

    @property
    def depth(self) -> int:
        """The number of splits above this node."""
        return len(self.path) - 1

    @property
    def size(self) -> int:
        """The number of training rows that reached this node."""
        return self.negatives + self.positives

    @property
    def probability(self) -> float:
        """The fraction of this node's training rows that are positive, or 0 if it has no rows."""
        return self.positives / self.size if self.size else 0.0


class Tree:
    """A validated binary decision tree. It compiles to a nested `IF`, so scoring needs no join or UDF."""

    def __init__(self, nodes: Iterable[Node]) -> None:
        self.nodes: dict[str, Node] = {}
        for node in nodes:
            if node.path in self.nodes:
                raise InvalidModelError(f"Node {node.path!r} occurs twice")
            self.nodes[node.path] = node
        if ROOT not in self.nodes:
            raise InvalidModelError("The tree has no root")
        for node in self.nodes.values():
            if error := self._fault_of(node):
                raise InvalidModelError(f"Node {node.path!r} {error}")

    @classmethod
    def untrained(cls) -> "Tree":
        """Create the tree for an empty training set: a single leaf that never triggers an alert."""
        return cls([Node.leaf(ROOT, 0, 0)])

    @property
    def root(self) -> Node:
        """The root node, whose class counts cover all training rows."""
        return self.nodes[ROOT]

    @property
    def leaves(self) -> list[Node]:
        """The leaf nodes."""
        return [node for node in self.nodes.values() if node.is_leaf]

    def thresholds(self, feature: str) -> list[float]:
        """Return the distinct split thresholds for a feature in ascending order."""
        return sorted(
            {node.threshold for node in self.nodes.values() if node.feature == feature}
        )

    def rule_of(self, node: Node) -> str:
        """Return the predicate for rows that reach `node`, keeping only the tightest bounds on each feature."""
        lower, upper = {}, {}
        for depth, direction in enumerate(node.path[1:], start=1):
            split = self.nodes[node.path[:depth]]
            bounds, tightest = (upper, min) if direction == "L" else (lower, max)
            bounds[split.feature] = tightest(
                bounds.get(split.feature, split.threshold), split.threshold
            )
        predicates = (
            f"{name} {comparison} {bounds[name]!r}"
            for name in FEATURES
            for comparison, bounds in ((">", lower), ("<=", upper))
            if name in bounds
        )
        return " AND ".join(predicates) or "true"

    def cut(self, max_depth: int) -> "Tree":
        """Return this tree pruned to `max_depth`. Splits are greedy, so this equals training with that limit."""
        return Tree(
            (
                Node.leaf(node.path, node.negatives, node.positives)
                if node.depth == max_depth
                else node
            )
            for node in self.nodes.values()
            if node.depth <= max_depth
        )

    def leaf(self) -> Column:
        """Return a column with the path of each row's leaf. Features must be finite."""
        return expr(self.to_sql(lambda leaf: f"'{leaf.path}'"))

    def probability(self) -> Column:
        """Return a column with the fraction of positive training examples in each row's leaf."""
        return expr(self.to_sql(lambda leaf: double_sql(leaf.probability)))

    def rule(self) -> Column:
        """Return a column with the decision rule of each row's leaf (see `rule_of`)."""
        return expr(self.to_sql(lambda leaf: f"'{self.rule_of(leaf)}'"))

    def to_sql(
        self,
        render_leaf: Callable[[Node], str],
        render_split: Callable[[Node, str, str], str] | None = None,
    ) -> str:
        """Compile the tree to SQL. `render_split` combines the SQL of two children and defaults to `branch_sql`."""
        combine = render_split or branch_sql

        def render_subtree(path: str) -> str:
            node = self.nodes[path]
            return (
                render_leaf(node)
                if node.is_leaf
                else combine(
                    node, render_subtree(path + "L"), render_subtree(path + "R")
                )
            )

        return render_subtree(ROOT)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame, the format used to store and publish models."""
        return create_local_df(spark, self.nodes.values(), NODE_SCHEMA)

    def _fault_of(self, node: Node) -> str | None:
        if not re.fullmatch("T[LR]*", node.path or ""):
            return "is not a path from the root"
        if node.feature not in (*FEATURES, LEAF):
            return f"splits on the unknown feature {node.feature!r}"
        if (
            node.negatives is None
            or node.positives is None
            or min(node.negatives, node.positives) < 0
        ):
            return "lacks valid class counts"
        parent = self.nodes.get(node.path[:-1])
        if node.path != ROOT and (parent is None or parent.is_leaf):
            return "hangs on no split"
        if not node.is_leaf and (
            node.threshold is None
            or not {node.path + "L", node.path + "R"} <= self.nodes.keys()
        ):
            return "lacks a threshold or a child"
        return None

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Tree) and self.nodes == other.nodes

    def __repr__(self) -> str:
        return f"Tree({len(self.leaves)} leaves, fitted on {self.root.size} rows)"


def branch_sql(node: Node, left: str, right: str) -> str:
    """Build the SQL `IF` that selects `left` or `right` according to the node's split."""
    return f"IF({node.feature} <= {double_sql(node.threshold)}, {left}, {right})"
