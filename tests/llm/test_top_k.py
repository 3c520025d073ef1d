import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from hypsomap.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from hypsomap.llm.top_k import SortedLists, top_k_inner_products

SCHEMA = "vec_id long, embedding array<double>, shard string"


@settings(deadline=None, database=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(3, 40), st.integers(1, 5)),
        elements=st.integers(-4, 4),
    )
)
def test_score_bounds_select_exact_top_k_with_ties(vectors):
    top_indices, _ = SortedLists(vectors).best(vectors.astype(float), 3)
    expected = np.argsort(-vectors @ vectors.T, axis=1, kind="stable")[:, :3]
    assert np.array_equal(np.sort(top_indices), np.sort(expected))


def test_scan_stops_early_when_no_other_candidate_can_reach_top_k():
    vectors = np.random.default_rng(0).integers(-3, 4, (1000, 8))
    vectors[[5, 50, 500]] = 100
    top_indices, scan_depths = SortedLists(vectors).best(np.ones((1, 8)), 3)
    assert (top_indices.tolist(), scan_depths.tolist()) == ([[5, 50, 500]], [250])


def test_sample_matches_reference_sql(spark, run_sql, sample_tables):
    expected = run_sql(NEAREST_VECTORS_SQL, sample_tables, "embeddings")
    assert sorted(nearest_vectors(spark, sample_tables).collect()) == expected


def test_edge_case_vectors_across_blocks_match_brute_force(spark):
    valid = {
        vec_id: list(vector)
        for vec_id, vector in enumerate(np.random.default_rng(1).normal(size=(30, 3)))
    }
    valid |= {
        30: [1.0],
        31: [],
        32: [3e6, -3e6, 1.0],
        33: [3e6, -3e6, 2.0],
        **dict.fromkeys(range(34, 44), [0.5] * 3),
    }
    invalid = [
        (50, None),
        (51, [1.0, None]),
        (52, [math.nan]),
        (53, [math.inf]),
        (54, [1e30]),
        (None, [9.0]),
    ]
    duplicates = [(30, [1.0]), (30, [2.0])]
    rows = (
        [(vec_id, [float(x) for x in vector]) for vec_id, vector in valid.items()]
        + invalid
        + duplicates
    )
    vectors = spark.createDataFrame([(*row, "mine") for row in rows], SCHEMA)

    def brute_force_top_k(query_id):
        def score(candidate_id):
            return sum(
                math.floor(256 * x) * math.floor(256 * y)
                for x, y in zip(valid[query_id], valid[candidate_id])
            )

        top_ids = sorted(
            valid.keys() - {query_id},
            key=lambda candidate_id: (-score(candidate_id), candidate_id),
        )[:5]
        return [
            (query_id, rank, candidate_id, score(candidate_id))
            for rank, candidate_id in enumerate(top_ids, 1)
        ]

    result = top_k_inner_products(vectors, vectors, block_rows=12).collect()
    assert sorted(result) == [
        row for query_id in valid for row in brute_force_top_k(query_id)
    ]


def test_fewer_than_k_candidates_and_empty_input(spark):
    df = spark.createDataFrame([(0, [1.0], ""), (1, [-1.0], "")], SCHEMA)
    assert sorted(top_k_inner_products(df, df).collect()) == [
        (0, 1, 1, -65536),
        (1, 1, 0, -65536),
    ]
    assert (
        top_k_inner_products(df, df.limit(0)).count()
        == top_k_inner_products(df.limit(0), df).count()
        == 0
    )
