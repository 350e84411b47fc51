"""Exact top-k vector search with coarse-to-fine pruning on segment means and standard deviations.

When two vectors are split into the same segments, their squared distance is at least the sum over segments
of length * ((difference of means)^2 + (difference of deviations)^2) (Hwang, Han and Ahn, "A Fast Nearest
Neighbor Search Algorithm by Nonlinear Embedding", 2012). These statistics preserve the norm, so the same
sum gives an upper bound on the inner product. Only pairs not pruned at any resolution are scored exactly.

Queries and candidates are hash-partitioned into blocks, with one task per pair of blocks. Neither side is
broadcast, and task size is independent of table size. Duplicate vectors outranked by `k` smaller ids are skipped.
"""

import math
from collections.abc import Iterator
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, row_number
from pyspark.sql.types import IntegralType

from hangarcast.llm.batches import list_array_to_matrix

BLOCK_VALUES = 2 * 1024 * 1024

# Number of queries and candidates per tile when computing bounds, and of pairs per exact scoring batch.
_QUERY_TILE_SIZE = 128
_CANDIDATE_TILE_SIZE = 1024
_SCORING_BATCH_SIZE = 1024
# float32 is the fastest type to multiply, and represents every integer up to this limit exactly.
_FLOAT32_EXACT_INT_LIMIT = 2**24
# Bounds are widened by this fraction of the squared norms, so that rounding can't prune a true result.
_ROUNDING_TOLERANCE = 1e-9


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Literal["inner_product", "euclidean"] = "inner_product",
    exclude_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to `k` best candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the inner product
    (descending) or the squared distance (ascending). Ties go to the smaller `vec_id`. Scores of integer
    vectors are exact longs, and `OverflowError` is raised if they might not fit.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors, including empty
    ones, are zero-padded. Each block holds about `block_values` components.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(f"Cannot search for the top {k} by {metric}")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(
        queries, numeric_type
    ), _filter_valid_vectors(candidates, numeric_type)
    (query_count, candidate_count), dims, sq_norms = zip(
        _collect_vector_stats(queries), _collect_vector_stats(candidates), strict=True
    )
    if numeric_type == "long" and max(sq_norms) >= 2.0**61:
        raise OverflowError("The scores of these vectors may not fit into a long")

    dim = max(*dims, 1)
    candidate_blocks = math.ceil(max(candidate_count, 1) * dim / block_values)
    min_query_blocks = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / candidate_blocks
    )
    query_blocks = max(math.ceil(query_count * dim / block_values), min_query_blocks)
    is_euclidean = metric == "euclidean"

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(
            query_table,
            candidate_table.sort_by("vec_id"),
            dim,
            k,
            is_euclidean,
            exclude_own_id,
        )

    block_keys = ["query_block", "candidate_block"]
    blocked_queries = _replicate_to_blocks(
        queries, dim, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    blocked_candidates = _replicate_to_blocks(
        candidates,
        dim,
        "candidate_block",
        candidate_blocks,
        "query_block",
        query_blocks,
    )
    matches = blocked_queries.groupBy(*block_keys).cogroup(
        blocked_candidates.groupBy(*block_keys)
    )
    matches = matches.applyInArrow(
        search, f"query_id long, vec_id long, score {numeric_type}"
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        asc("score") if is_euclidean else desc("score"), "vec_id"
    )
    ranked = matches.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations, scaled by sqrt(segment length), from coarse to fine.

    At each resolution, the Euclidean distance between two rows is a lower bound on that between the vectors.
    """
    vectors, dim = vectors.astype(np.float64), vectors.shape[1]
    levels, segment_length = [], 2
    while not levels or segment_length < dim:
        starts = np.arange(0, dim, segment_length)
        lengths = np.diff(starts, append=dim)
        means = np.add.reduceat(vectors, starts, axis=1) / lengths
        sum_sq_deviations = np.add.reduceat(
            (vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
        )
        levels.append(np.hstack([means * np.sqrt(lengths), np.sqrt(sum_sq_deviations)]))
        segment_length *= 4
    return levels[::-1]


def _filter_valid_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{numeric_type}>) AS embedding",
    )
    return typed.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )


def _collect_vector_stats(vectors: DataFrame) -> list:
    """Return the vector count, maximum dimension and maximum squared norm."""
    sq_norm = expr("aggregate(embedding, 0D, (total, x) -> total + double(x) * x)")
    return [
        value or 0
        for value in vectors.agg(
            F.count("*"), F.max(F.size("embedding")), F.max(sq_norm)
        ).first()
    ]


def _replicate_to_blocks(
    vectors: DataFrame,
    dim: int,
    block_col: str,
    num_blocks: int,
    other_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Deduplicate and zero-pad vectors, hash each to a block, and replicate it for every block of the other side."""
    return (
        vectors.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .selectExpr(
            "vec_id",
            f"concat(embedding, array_repeat(0, {dim} - size(embedding))) AS embedding",
            f"int(pmod(xxhash64(vec_id), {num_blocks})) AS {block_col}",
        )
        .selectExpr("*", f"explode(sequence(0, {num_other_blocks - 1})) AS {other_col}")
    )


class _Hits(NamedTuple):
    """Scored pairs, stored as indices into a block's queries (`rows`) and candidates (`columns`)."""

    rows: np.ndarray
    columns: np.ndarray
    gains: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Hits":
        return _Hits(*(values[indexer] for values in self))


def _concat_hits(parts: list[_Hits]) -> _Hits:
    return _Hits(*map(np.concatenate, zip(*parts, strict=True)))


def _search_block(
    query_table: pa.Table,
    candidate_table: pa.Table,
    dim: int,
    k: int,
    is_euclidean: bool,
    exclude_own_id: bool,
) -> pa.Table:
    """Find each query's top `k` in a block by maximising a gain: dot(q, c), or 2 * dot(q, c) - |c|^2 if Euclidean."""
    query_ids, candidate_ids = (
        query_table["vec_id"].to_numpy(),
        candidate_table["vec_id"].to_numpy(),
    )
    queries, candidates = list_array_to_matrix(
        query_table["embedding"], dim
    ), list_array_to_matrix(candidate_table["embedding"], dim)
    # Keep k + 1 copies of each vector, since one of them may be the query itself.
    is_eligible = _count_prior_duplicates(candidates) <= k
    candidate_ids, candidates = candidate_ids[is_eligible], candidates[is_eligible]
    query_sq_norms = _rowwise_dot(queries, queries)
    candidate_sq_norms = _rowwise_dot(candidates, candidates)
    queries, penalties = (
        (2 * queries, candidate_sq_norms)
        if is_euclidean
        else (queries, np.zeros_like(candidate_sq_norms))
    )
    # Append the penalty as an extra component so that the bound on the gain is a plain dot product.
    levels = [
        (
            np.column_stack([query_stats, np.ones(len(queries))]),
            np.column_stack([candidate_stats, -penalties]),
        )
        for query_stats, candidate_stats in zip(
            segment_statistics(queries), segment_statistics(candidates), strict=True
        )
    ]
    # Upper bound on every intermediate sum when computing a query's gain.
    magnitude_bounds = query_sq_norms + candidate_sq_norms.max(initial=0)
    if (
        candidates.dtype.kind == "i"
        and magnitude_bounds.max(initial=0) <= _FLOAT32_EXACT_INT_LIMIT
    ):
        queries, candidates = queries.astype(np.float32), candidates.astype(np.float32)
    thresholds = np.full(len(queries), -np.inf)
    empty_hits = _Hits(np.arange(0), np.arange(0), candidate_sq_norms[:0])

    def score_pairs(rows: np.ndarray, columns: np.ndarray) -> _Hits:
        gains = -penalties[columns]
        for start in range(0, len(rows), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            gains[batch] += _rowwise_dot(
                queries.take(rows[batch], 0), candidates.take(columns[batch], 0)
            ).astype(gains.dtype)
        hits = _Hits(rows, columns, gains).take(gains >= thresholds[rows])
        return (
            hits.take(query_ids[hits.rows] != candidate_ids[hits.columns])
            if exclude_own_id
            else hits
        )

    def search_tile(query_tile: np.ndarray) -> _Hits:
        top_hits = empty_hits
        # Start with small tiles so that every query gets a pruning threshold early.
        for candidate_tile in _iter_tiles(
            len(candidate_ids), _CANDIDATE_TILE_SIZE, first_size=2 * k
        ):
            hits = _concat_hits(
                [
                    top_hits,
                    score_pairs(
                        *_prune_pairs(levels, query_tile, candidate_tile, thresholds)
                    ),
                ]
            )
            hits = hits.take(np.lexsort((hits.columns, -hits.gains, hits.rows)))
            ranks = _positions_in_group(hits.rows)
            top_hits = hits.take(ranks < k)
            kth_hits = hits.take(ranks == k - 1)
            thresholds[kth_hits.rows] = (
                kth_hits.gains - _ROUNDING_TOLERANCE * magnitude_bounds[kth_hits.rows]
            )
        return top_hits

    rows, columns, gains = _concat_hits(
        [empty_hits, *map(search_tile, _iter_tiles(len(queries), _QUERY_TILE_SIZE))]
    )
    scores = np.maximum(query_sq_norms[rows] - gains, 0) if is_euclidean else gains
    return pa.table(
        {"query_id": query_ids[rows], "vec_id": candidate_ids[columns], "score": scores}
    )


def _prune_pairs(
    levels: list[tuple[np.ndarray, np.ndarray]],
    rows: np.ndarray,
    columns: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose upper bound meets the query's threshold at every resolution.

    Queries and candidates with no remaining pairs are skipped at finer resolutions.
    """
    mask = np.ones((len(rows), len(columns)), bool)
    for query_stats, candidate_stats in levels:
        row_mask = mask.any(axis=1)
        column_mask = mask.any(axis=0)
        if not (row_mask.all() and column_mask.all()):
            rows = rows[row_mask]
            columns = columns[column_mask]
            mask = mask[row_mask].compress(column_mask, 1)
        mask &= query_stats[rows] @ candidate_stats[columns].T >= thresholds[rows, None]
    row_indices, column_indices = np.unravel_index(np.flatnonzero(mask), mask.shape)
    return rows[row_indices], columns[column_indices]


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the byte-identical vectors that precede each vector."""
    row_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.itemsize * vectors.shape[1]}")
        .ravel()
    )
    group_ids = np.unique(row_bytes, return_inverse=True)[1]
    order = np.argsort(group_ids, kind="stable")
    return _positions_in_group(group_ids[order])[np.argsort(order)]


def _positions_in_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each item's index within its group. `group_ids` must be sorted in ascending order."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def _iter_tiles(
    count: int, max_size: int, first_size: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the indices below `count` in consecutive tiles that double in size from `first_size` to `max_size`."""
    start = 0
    size = min(first_size or max_size, max_size)
    while start < count:
        yield np.arange(start, min(start + size, count))
        start = start + size
        size = min(2 * size, max_size)


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
