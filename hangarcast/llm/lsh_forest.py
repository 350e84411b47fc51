"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the sets by their MinHash signature, starting at a different offset. Sets that share
a tree's first labels form a region. A small region is a single leaf; an oversized region is split
on successive labels until few enough sets share each prefix.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lead,
    least,
    length,
    lit,
    mode,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from hangarcast.llm.components import with_components
from hangarcast.llm.frames import join_lookup

# Number of one-byte labels in a path below its region, packed into a long.
_BRANCH_DEPTH = 8
# Regions larger than this are salted and sorted in several parts.
_SORT_BATCH_SIZE = 1024
# Number of standard deviations by which two signatures may fall below the similarity threshold.
_SIGNATURE_SLACK = 5


@dataclass(frozen=True)
class LshForest:
    """An LSH forest in which a region shares `region_depth` labels and a leaf holds up to `leaf_size` sets.

    Two sets with similarity J share no region with probability (1 - J ** region_depth) ** trees. With the
    defaults, that is 5e-6 at J = 0.75 and 5e-8 at J = 0.8.
    """

    trees: int = 32
    region_depth: int = 4
    leaf_size: int = 16

    @property
    def signature_length(self) -> int:
        """Number of labels per signature. Each tree starts with its own labels, then reuses those of the next trees."""
        return self.trees * self.region_depth

    def members(self, sets: DataFrame) -> DataFrame:
        """Return each `node`'s non-singleton regions: the `region`, its `size`, and the node's `branch` below it."""
        depths = range(self.region_depth + _BRANCH_DEPTH)
        labels = [
            f"signature[(tree * {self.region_depth} + {depth}) % {self.signature_length}]"
            for depth in depths
        ]
        reversed_labels = reversed(labels[self.region_depth :])
        shifted_labels = (
            f"shiftleft(bigint({label}) & 255, {8 * i})"
            for i, label in enumerate(reversed_labels)
        )
        paths = sets.selectExpr(
            "*", f"explode(sequence(0, {self.trees - 1})) AS tree"
        ).selectExpr(
            "node",
            f"xxhash64(tree, {', '.join(labels[: self.region_depth])}) AS region",
            f"{' | '.join(shifted_labels)} AS branch",
        )
        region_sizes = paths.groupBy("region").agg(count("*").alias("size"))
        return join_lookup(paths, region_sizes.filter("size > 1"), "region")

    def neighbours(self, members: DataFrame) -> DataFrame:
        """Return the (`node`, `other`) pairs that share a leaf but differ in `component`.

        If a leaf still overflows at the maximum depth, each set is paired with the next few in sort order.
        """
        salt = pmod(xxhash64("node", "region"), ceil(col("size") / _SORT_BATCH_SIZE))
        window = Window.partitionBy("region", "part").orderBy("branch", "node")
        # A prefix overflows a leaf if it is shared by two sets that are `leaf_size` rows apart.
        overflow_depth = _common_prefix_length(
            col("branch"), lead("branch", self.leaf_size).over(window)
        )
        leaf_depth = coalesce(
            F.max("overfull").over(window.rowsBetween(-self.leaf_size, 0)) + 1, lit(0)
        )
        following = collect_list(struct("node", "branch", "component"))

        def is_neighbour(other: Column) -> Column:
            same_leaf = _common_prefix_length(col("branch"), other.branch) >= least(
                "depth", lit(_BRANCH_DEPTH)
            )
            return (other.component != col("component")) & same_leaf

        return (
            members.withColumn("part", salt)
            .withColumn("overfull", overflow_depth)
            .withColumns(
                {
                    "depth": leaf_depth,
                    "following": following.over(
                        window.rowsBetween(1, self.leaf_size - 1)
                    ),
                }
            )
            .select(
                "node",
                explode(F.filter("following", is_neighbour)["node"]).alias("other"),
            )
            .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
            .distinct()
        )

    def plausible(
        self, pairs: DataFrame, sets: DataFrame, min_similarity: float
    ) -> DataFrame:
        """Filter out pairs whose signatures show that they are very unlikely to reach `min_similarity`."""
        expected_matches = self.signature_length * min_similarity
        min_matches = expected_matches - _SIGNATURE_SLACK * math.sqrt(
            expected_matches * (1 - min_similarity)
        )
        joined = join_lookup(pairs, sets.select("node", "signature"), "node")
        joined = join_lookup(
            joined,
            sets.selectExpr("node AS other", "signature AS other_signature"),
            "other",
        )
        match_count = size(
            F.filter("signature", lambda label, i: label == col("other_signature")[i])
        )
        return joined.filter(match_count >= min_matches).select("node", "other")


def find_hub_pairs(members: DataFrame) -> DataFrame:
    """Pair each `node` with the `other` set that is most often the hub of its regions.

    A region's hub is the member with the largest total region size. In a group of near duplicates, that is
    the set closest to their common source. Checking it first resolves the group with one comparison per member.
    """
    weighted = members.withColumn(
        "weight", F.sum("size").over(Window.partitionBy("node"))
    )
    hubs = weighted.groupBy("region").agg(
        F.max(struct("weight", "node"))["node"].alias("other")
    )
    hub_pairs = join_lookup(members, hubs, "region").filter("node != other")
    return hub_pairs.groupBy("node").agg(
        mode("other", deterministic=True).alias("other")
    )


def get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of regions that still span multiple components, each with its `component`."""
    labelled = with_components(members, components)
    regions = labelled.groupBy("region").agg(
        (F.min("component") != F.max("component")).alias("is_mixed")
    )
    return join_lookup(labelled, regions.filter("is_mixed").drop("is_mixed"), "region")


def _common_prefix_length(branch: Column, other: Column) -> Column:
    """Return the number of leading labels that two branches share."""
    leading_zero_digits = 2 * _BRANCH_DEPTH - length(F.hex(branch.bitwiseXOR(other)))
    return when(branch == other, _BRANCH_DEPTH).otherwise(
        floor(leading_zero_digits / 2)
    )
