import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from hypsomap.llm.components import connected_components
from hypsomap.llm.queries import near_duplicate_groups
from hypsomap.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    find_near_pairs,
)
from hypsomap.llm.vantage_tree import VantageTree
from tests.support.tables import read_rows


def _reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


@pytest.fixture(scope="module")
def points():
    """Return random fingerprints, their near-duplicates and one dense cluster."""
    rng = np.random.default_rng(2)
    base_fingerprints = rng.integers(0, 1 << 64, 900, np.uint64)
    bit_flips = np.bitwise_xor.reduce(
        np.uint64(1) << rng.integers(0, 64, (2, 900), np.uint64)
    )
    cluster = base_fingerprints[0] ^ rng.integers(0, 1 << 11, 600, np.uint64)
    return np.unique(
        np.concatenate([base_fingerprints, base_fingerprints ^ bit_flips, cluster])
    )


def test_edge_case_fingerprints_match_reference():
    for text in (
        "",
        " \t\n",
        "One",
        "one\x0bTWO",
        "É é\xa0x y\x1cz",
        "a b c d",
        "a b c d e f g " * 9000,
    ):
        assert fingerprint(text.encode(), 3) % (1 << 64) == _reference_fingerprint(text)


def test_vantage_tree_prunes_most_leaves(points):
    index, _ = VantageTree.fit(points, 6).leaves_near(points, 2)
    assert len(index) < len(points) * 64 / 3


@pytest.mark.parametrize(("max_distance", "shard_size"), [(2, 150), (3, 10000)])
def test_sharded_search_finds_each_near_pair_once(
    spark, points, max_distance, shard_size
):
    fingerprints_df = spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), "fingerprint": points.view(np.int64)})
    )
    expected = np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    assert (
        sorted(
            map(
                list,
                find_near_pairs(fingerprints_df, max_distance, shard_size).collect(),
            )
        )
        == expected.tolist()
    )


def test_connected_components_handles_chains_and_hubs_larger_than_one_task(spark):
    chain = np.random.default_rng(3).permutation(150).tolist()
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 501),
        (501, 500),
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "left long, right long"), links_per_task=45
    ).collect()
    expected = _reference_components(set(itertools.chain(*edges)), edges)
    assert sorted(labels) == sorted(
        (node, label) for node, label in expected.items() if node != label
    )


def test_sample_matches_brute_force(spark, sample_tables):
    fingerprints = {
        row["doc_id"]: _reference_fingerprint(row["text"])
        for row in read_rows(sample_tables, "documents")
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = [
        (key, f"{fingerprints[key]:016x}", group)
        for key, group in _reference_components(fingerprints, edges).items()
    ]
    assert edges and sorted(
        near_duplicate_groups(spark, sample_tables).collect()
    ) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
def test_keeps_one_row_per_near_duplicate_group(documents):
    long_text = " ".join(map(str, range(20000)))
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (8, None),
        (7, " "),
        (9, "alone"),
        (None, "alone"),
    ]
    docs = documents(*rows, verdict="mine", fingerprint="mine")
    component_ids = [
        row.component_id
        for row in group_near_duplicates(docs).orderBy("doc_id").collect()
    ]
    assert component_ids == [None, 3, 3, 3, 7, 7, 9]
    deduplicated = drop_near_duplicates(docs).drop("text").orderBy("doc_id").collect()
    assert deduplicated == [(doc_id, "mine", "mine") for doc_id in (None, 3, 7, 9)]


def test_empty_input(documents):
    assert drop_near_duplicates(documents()).count() == 0
