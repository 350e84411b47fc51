"""Near-duplicate detection: candidates come from a MinHash LSH forest and are verified on full shingle sets.

Identical sets are deduplicated first. Candidates are then generated in three rounds, each only between sets
that are not yet connected, so the work per duplicate group is linear in its size rather than quadratic:

1. pair each set with the hub of its regions;
2. pair neighbours within the forest's leaves;
3. for regions larger than one leaf, run an exact prefix filter on shingles, so splitting them loses no edges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    count,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from hangarcast.llm.components import connected_components
from hangarcast.llm.frames import (
    broadcast_if_small,
    join_lookup,
    stored,
    unique_column_name,
)
from hangarcast.llm.lsh_forest import LshForest, find_hub_pairs, get_unresolved_members
from hangarcast.llm.prefix_filter import (
    pairs_with_smallest,
    build_prefix_postings,
    remaining_pairs,
)
from hangarcast.llm.shingles import shingle_set, minhash_sketch

_DIGEST_COLUMNS = ["digest", "second_digest"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`. Other columns are ignored.

    Documents are linked if the Jaccard similarity of their shingles is at least `min_percent` percent.
    `component_id` is the minimum id in the connected component, and `kept` is true if it equals the row's id.

    Null texts and texts without words are never linked. Rows with a null id are never linked and always kept.
    Duplicate rows get the same result. Different texts with the same minimum id are treated as linked.

    `docs` is scanned once, plus once per round to load the texts that have candidates.
    """
    sketch_col = minhash_sketch("text", shingle_words, forest.signature_length).alias(
        "sketch"
    )
    sketches = docs.select("doc_id", xxhash64("text").alias("text_hash"), sketch_col)
    sketches = stored(sketches.select("doc_id", "text_hash", "sketch.*"), "sketches")
    representative = F.min(
        struct(col("doc_id").alias("node"), "text_hash", "signature")
    ).alias("first")
    sets = (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(representative)
    )
    sets = stored(sets.select(*_DIGEST_COLUMNS, "first.*"), "sets")

    def compute_shingles(nodes: DataFrame, node_count_bound: int) -> DataFrame:
        node_keys = broadcast_if_small(
            sets.join(nodes, "node", "semi").select("node", "text_hash"),
            node_count_bound,
        )
        texts = docs.selectExpr("doc_id AS node", "xxhash64(text) AS text_hash", "text")
        texts = texts.join(node_keys, ["node", "text_hash"], "semi").dropDuplicates(
            ["node", "text_hash"]
        )
        return stored(
            texts.select("node", shingle_set("text", shingle_words).alias("shingles")),
            "shingles",
        )

    def merge_components(
        candidates: DataFrame, components: DataFrame, shingles: DataFrame | None = None
    ) -> DataFrame:
        candidates = stored(candidates, "candidates")
        if not (pair_count := candidates.count()):
            return components
        if shingles is None:
            shingles = compute_shingles(
                candidates.selectExpr("explode(array(node, other)) AS node"),
                2 * pair_count,
            )
        edges = stored(
            _verify_candidate_pairs(candidates, shingles, min_percent), "links"
        )
        return (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components))
        )

    members = stored(forest.members(sets), "regions")
    components = merge_components(
        find_hub_pairs(members),
        members.selectExpr("node", "node AS component").limit(0),
    )
    members = stored(get_unresolved_members(members, components), "regions")
    components = merge_components(
        forest.plausible(forest.neighbours(members), sets, min_percent / 100),
        components,
    )
    overflow_members = members.filter(col("size") > forest.leaf_size).drop("component")
    if overflow_count := overflow_members.count():
        shingles = compute_shingles(overflow_members.select("node"), overflow_count)
        postings = build_prefix_postings(shingles, components, min_percent)
        for generate_pairs in (pairs_with_smallest, remaining_pairs):
            components = merge_components(
                generate_pairs(postings, components, min_percent), components, shingles
            )

    set_components = sets.join(components, "node", "left").select(
        *_DIGEST_COLUMNS, "component", "node"
    )
    component_id = when(
        col("doc_id").isNotNull(), coalesce("component", "node", "doc_id")
    )
    return (
        sketches.join(set_components.hint("merge"), _DIGEST_COLUMNS, "left")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Filter `docs` to the ids marked `kept` in `groups`, the output of `find_near_duplicate_groups`.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    id_stats = (
        groups.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(count("*"), bool_or("kept"))
    )
    duplicate_ids = stored(
        id_stats.toDF("doc_id", "rows", "kept").filter("rows > 1 OR NOT kept"),
        "verdicts",
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "anti"
    )
    retained_duplicate_ids = duplicate_ids.filter("kept").select("doc_id")
    if not retained_duplicate_ids.isEmpty():
        row_number_col = unique_column_name(docs, "turn")
        ranked = docs.join(
            broadcast_if_small(retained_duplicate_ids), "doc_id", "semi"
        ).withColumn(
            row_number_col,
            row_number().over(Window.partitionBy("doc_id").orderBy("text")),
        )
        deduplicated = deduplicated.union(
            ranked.filter(col(row_number_col) == 1).drop(row_number_col)
        )
    return deduplicated.to(docs.schema)


def _verify_candidate_pairs(
    pairs: DataFrame, shingles: DataFrame, min_percent: int
) -> DataFrame:
    joined = join_lookup(pairs, shingles.hint("merge"), "node")
    joined = join_lookup(
        joined, shingles.toDF("other", "other_shingles").hint("merge"), "other"
    )
    intersection_size = size(array_intersect("shingles", "other_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("other_shingles")
    return joined.filter(
        intersection_size * (100 + min_percent) >= total_size * min_percent
    ).select("node", "other")
