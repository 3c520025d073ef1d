"""Exact top-k inner product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Each candidate shard keeps one list per dimension, sorted by descending magnitude. The order does not depend on
the query, so a block of queries can share one scan. No unread entry in a list is larger in magnitude than the
next one, which gives a lower and an upper bound on every score.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypsomap.runtime.tasks import Record, map_cogroups

_QUERY_BATCH_SIZE = 128

# Fractions of the lists to scan before comparing bounds. For dense vectors, bounds only tighten late in the scan.
_SCAN_CHECKPOINTS = (0.25, 0.5, 0.75, 0.875, 0.9375, 0.97, 1.0)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: int = 256,
    block_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, candidate id and ``score``.

    Each component x is quantised to the integer floor(scale * x), and the score is the exact inner product. Ties
    go to the smaller id, and a query never matches the candidate with its own id. Every block of about
    ``block_rows`` queries is cogrouped with every candidate shard of the same size, which bounds task memory and
    avoids a broadcast.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if its squared norm
    overflows a long. Shorter vectors are zero-padded. Duplicate ids are resolved by keeping the smallest vector.
    Extra columns are ignored.
    """

    def search_cogroup(
        _: Record, query_block: pa.Table, shard: pa.Table
    ) -> Iterator[Record]:
        if query_block.num_rows and shard.num_rows:
            yield from _search_shard(query_block, shard, k)

    n_blocks, n_shards = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )
    query_df, cand_df = (
        _quantise_vectors(df, scale, id_column, vector_column)
        for df in (queries, candidates)
    )
    shard_top_k = map_cogroups(
        query_df.selectExpr(
            "*",
            f"pmod(xxhash64(id), {n_blocks}) AS block",
            f"{_explode_range_sql(n_shards)} AS shard",
        ),
        cand_df.selectExpr(
            "*",
            f"{_explode_range_sql(n_blocks)} AS block",
            f"pmod(xxhash64(id), {n_shards}) AS shard",
        ),
        ["block", "shard"],
        search_cogroup,
        "query_id long, id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = shard_top_k.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    )
    return ranked.filter(F.col("rank") <= k)


class SortedLists:
    """Per-dimension lists of a shard's row indices (``rows``) and ``values``, sorted by descending magnitude."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(-np.abs(vectors.T), axis=1)
        self.values = np.take_along_axis(vectors.T, self.rows, axis=1)

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows (unordered, ties going to earlier rows) and its final scan depth."""
        n_rows = self.rows.shape[1]
        top_rows = np.empty((len(queries), k), np.int64)
        depths = np.empty(len(queries), np.int64)
        seen_values = np.zeros(self.rows.shape, queries.dtype)
        unseen_mask = np.ones(self.rows.shape, queries.dtype)
        active_queries = np.arange(len(queries))
        candidates = np.arange(n_rows)
        depth = 0
        for stop in sorted(
            {math.ceil(fraction * n_rows) for fraction in _SCAN_CHECKPOINTS}
        ):
            np.put_along_axis(
                seen_values,
                self.rows[:, depth:stop],
                self.values[:, depth:stop],
                axis=1,
            )
            np.put_along_axis(unseen_mask, self.rows[:, depth:stop], 0, axis=1)
            depth = stop
            frontier = np.abs(self.values[:, min(depth, n_rows - 1)]).astype(
                queries.dtype
            )

            # Scale the scores by n_rows and subtract the row index to break ties.
            weights = queries[active_queries] * n_rows
            partial_scores = weights @ seen_values[:, candidates] - candidates
            slack = (np.abs(weights) * frontier) @ unseen_mask[:, candidates]
            threshold = np.partition(partial_scores - slack, -k, axis=1)[:, -k, None]
            may_qualify = partial_scores + slack >= threshold

            is_done = np.count_nonzero(may_qualify, axis=1) == k
            top_rows[active_queries[is_done]] = candidates[
                np.nonzero(may_qualify[is_done])[1]
            ].reshape(-1, k)
            depths[active_queries[is_done]] = depth
            active_queries = active_queries[~is_done]
            candidates = candidates[may_qualify[~is_done].any(axis=0)]
            if not len(active_queries):
                break
        return top_rows, depths


def _search_shard(query_block: pa.Table, shard: pa.Table, k: int) -> Iterator[Record]:
    n_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (query_block, shard)
        ),
    )
    (query_ids, queries), (ids, vectors) = _to_matrix(query_block, n_dims), _to_matrix(
        shard, n_dims
    )
    # Prefer float64, which is fast and stays exact as long as no bound can reach 2^53.
    max_bound = (
        int(np.abs(queries).max()) * int(np.abs(vectors).max()) * n_dims + 1
    ) * len(ids)
    dtype = np.float64 if max_bound < 1 << 53 else object
    # Fetch k + 1 results, since one of them may be the query itself.
    sorted_lists = SortedLists(vectors)
    n_results = min(k + 1, len(ids))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        top_rows, _ = sorted_lists.best(queries[batch].astype(dtype), n_results)
        scores = np.einsum("qd,qkd->qk", queries[batch], vectors[top_rows])
        batch_query_ids = np.broadcast_to(query_ids[batch, None], top_rows.shape)
        not_self = ids[top_rows] != batch_query_ids
        yield {
            "query_id": batch_query_ids[not_self],
            "id": ids[top_rows][not_self],
            "score": scores[not_self],
        }


def _to_matrix(table: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their vectors, zero-padded to ``n_dims``."""
    vectors = np.zeros((table.num_rows, n_dims), np.int64)
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    vectors[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    all_ids = table["id"].to_numpy()
    has_duplicates = len(np.unique(all_ids)) < len(all_ids)
    order = np.lexsort(vectors.T[::-1]) if has_duplicates else np.arange(len(all_ids))
    ids, first_indices = np.unique(all_ids[order], return_index=True)
    return ids, vectors[order[first_indices]]


def _quantise_vectors(
    df: DataFrame, scale: int, id_column: str, vector_column: str
) -> DataFrame:
    """Quantise vectors to integers, dropping null ids and vectors whose squared norm is null, NaN or too large."""
    squared_norm = (
        f"aggregate(vector, 0D, (total, x) -> total + pow(abs(x) * {scale} + 1, 2))"
    )
    return (
        df.select(
            F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
        )
        .toDF("id", "vector")
        .filter(f"id IS NOT NULL AND {squared_norm} < pow(2, 63)")
        .selectExpr("id", f"transform(vector, x -> floor(x * {scale})) AS vector")
    )


def _explode_range_sql(count: int) -> str:
    return f"explode(sequence(0L, {count - 1}L))"
