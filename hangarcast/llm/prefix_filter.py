"""Exact prefix filtering of candidate pairs for a set similarity join on shingles (Xiao et al., PPJoin, 2008).

Consider the rarest shingle that a pair shares. All other shared shingles are more frequent, so the overlap
is bounded by `room`: that shingle's rank by descending frequency in either set. Texts that share only
boilerplate have too low a bound, and are pruned before any pairs are generated.

Texts built around a common passage match the shortest of them if they match any. That text is compared
first, so that `remaining_pairs` sees the group as one connected component and skips pairs within it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    struct,
    when,
)

from hangarcast.llm.components import with_components
from hangarcast.llm.frames import join_lookup, stored

_POSTING_COLUMNS = ("size", "node", "room", "component")


def build_prefix_postings(
    shingles: DataFrame, components: DataFrame, min_percent: int
) -> DataFrame:
    """Return (`shingle`, `node`, `size`, `room`) for each shingle that could be the rarest shared by a new match."""
    sets = with_components(shingles, components).withColumn(
        "size", F.size("shingles").cast("long")
    )
    exploded = sets.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    counts = exploded.groupBy("shingle").agg(
        expr("count(*) AS count"), expr("min(component) != max(component)")
    )
    cross_component = (
        counts.toDF("shingle", "count", "bridges").filter("bridges").drop("bridges")
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    postings = join_lookup(exploded, cross_component, "shingle").select(
        "shingle", "node", "size", max_overlap.alias("room")
    )
    return stored(postings.filter(f"100 * room >= {min_percent} * size"), "postings")


def pairs_with_smallest(
    postings: DataFrame, components: DataFrame, min_percent: int
) -> DataFrame:
    """Pair each posting with the smallest set in its posting list, giving at most one (`node`, `other`) per posting."""
    entries = with_components(postings, components).select(
        "shingle", struct(*_POSTING_COLUMNS).alias("large")
    )
    smallest = entries.groupBy("shingle").agg(F.min("large").alias("small"))
    return _filter_candidate_pairs(
        join_lookup(entries, smallest, "shingle"), min_percent
    )


def remaining_pairs(
    postings: DataFrame, components: DataFrame, min_percent: int
) -> DataFrame:
    """Return all candidate pairs (`node`, `other`) whose nodes are in different components."""
    entries = with_components(postings, components)
    size = col("size")
    max_overlap = col("room")
    component_stats = entries.groupBy("shingle", "component").agg(
        expr("count(*) AS count"), expr("min(size) AS size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        expr("max(struct(count, component)).component AS largest"),
        expr("min(size) AS least_size"),
        expr("count(*) > 1 AS is_mixed"),
    )
    candidates = join_lookup(entries, shingle_stats.filter("is_mixed"), "shingle")
    candidates = candidates.filter(
        _meets_jaccard_threshold(max_overlap, size + col("least_size"), min_percent)
    )

    # The smaller set's overlap bound must meet the threshold even against a set of equal size. Every pair also
    # has a node outside the shingle's largest component, so that component's self-join can be skipped.
    is_outside = col("component") != col("largest")
    join_sides = explode(when(is_outside, lit([True, False])).otherwise(lit([True])))
    small = candidates.filter(
        _meets_jaccard_threshold(max_overlap, 2 * size, min_percent)
    )
    small = small.select(
        "shingle",
        join_sides.alias("is_outside"),
        struct(*_POSTING_COLUMNS).alias("small"),
    )
    large = candidates.select(
        "shingle",
        is_outside.alias("is_outside"),
        struct(*_POSTING_COLUMNS).alias("large"),
    )
    return _filter_candidate_pairs(
        small.join(large.hint("merge"), ["shingle", "is_outside"]), min_percent
    )


def _filter_candidate_pairs(pairs: DataFrame, min_percent: int) -> DataFrame:
    small, large = col("small"), col("large")
    return (
        pairs.filter(
            (small["size"] <= large["size"])
            & (small["component"] != large["component"])
        )
        .filter(
            _meets_jaccard_threshold(
                least(small["room"], large["room"]),
                small["size"] + large["size"],
                min_percent,
            )
        )
        .selectExpr(
            "greatest(small.node, large.node) AS node",
            "least(small.node, large.node) AS other",
        )
        .distinct()
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, min_percent: int
) -> Column:
    return overlap * (100 + min_percent) >= total_size * min_percent
