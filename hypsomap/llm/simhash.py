"""Near-duplicate detection with SimHash, using a vantage-point tree to search the fingerprints.

The top levels of the tree partition the distinct fingerprints into shards. Each fingerprint is indexed in its home
shard and probes other shards whose bounds overlap its Hamming ball. Each shard builds a subtree over its own
fingerprints.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.llm.components import connected_components, smallest_reachable
from hypsomap.llm.documents import (
    select_keyed_texts,
    unique_column_name,
    join_document_results,
)
from hypsomap.llm.vantage_tree import HammingIndex, VantageTree, required_depth
from hypsomap.operators.skew import Lookup
from hypsomap.runtime.storage import checkpoint, checkpoint_and_aggregate
from hypsomap.runtime.tasks import ship_package, repartition_for_compute

SHARD_SIZE = 1 << 16

# The partition tree is fitted to a sample of at most 2^14 * 64 fingerprints. Past this depth limit, shards get larger.
_MAX_SHARD_DEPTH = 14
_SAMPLES_PER_SHARD = 64

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15

_Edges = tuple[np.ndarray, np.ndarray]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's 64-bit SimHash: each bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(width))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = SHARD_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``fingerprint`` and ``component_id`` of each input row.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle; a null or blank text has fingerprint 0. Fingerprints within Hamming distance
    ``max_distance`` are connected, and each connected component is identified by its smallest document id.

    Duplicate rows get identical results. A row with a null id creates no edges and has a null component.
    Other columns are ignored.
    """
    components_df = _assign_components(
        select_keyed_texts(docs, id_column, text_column),
        shingle_words,
        max_distance,
        shard_size,
    )
    return components_df.select(
        F.col("document.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = SHARD_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each group found by ``group_near_duplicates``.

    Rows are returned unchanged. If that row is duplicated, one copy is kept. All rows with a null id are kept.
    """
    duplicates_df, metrics = checkpoint_and_aggregate(
        _assign_components(
            select_keyed_texts(docs, id_column, text_column),
            shingle_words,
            max_distance,
            shard_size,
        )
        .filter("document.id IS NOT NULL")
        .groupBy("document", F.expr("document.id = component_id AS one_stays"))
        .count()
        .filter("count > 1 OR NOT one_stays")
        .drop("count"),
        n_repeated=F.count_if("one_stays"),
    )
    duplicate_column = unique_column_name(docs, "verdict")
    flagged_df = join_document_results(
        docs, duplicates_df, duplicate_column, id_column, text_column
    )
    deduplicated_df = flagged_df.filter(F.isnull(duplicate_column))
    if metrics["n_repeated"]:
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter(F.col(duplicate_column)["one_stays"]).dropDuplicates(
                [duplicate_column]
            )
        )
    return deduplicated_df.drop(duplicate_column)


def find_near_pairs(
    fingerprints_df: DataFrame, max_distance: int = 2, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return id pairs ``left < right`` within ``max_distance``, given rows of ``id`` and distinct ``fingerprint``."""
    checkpointed_df, metrics = checkpoint_and_aggregate(
        fingerprints_df.select("id", "fingerprint"), n_classes=F.count("*")
    )
    return _search_pairs(
        checkpointed_df, metrics["n_classes"], max_distance, shard_size, _order_pairs
    )


def _assign_components(
    texts_df: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    ship_package(texts_df.sparkSession)

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    fingerprints_df = checkpoint(
        texts_df.select(
            "document",
            fingerprint_udf(F.col("text").cast("binary")).alias("fingerprint"),
        )
    )
    distinct_df, metrics = checkpoint_and_aggregate(
        fingerprints_df.filter("document.id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.expr("bigint(min(document.id)) AS id"),
            F.expr("count(*) > 1 AS has_copies"),
        ),
        n_classes=F.count("*"),
    )
    edges_df = _search_pairs(
        distinct_df.drop("has_copies"),
        metrics["n_classes"],
        max_distance,
        shard_size,
        smallest_reachable,
    )
    component_lookup_df = (
        distinct_df.join(
            connected_components(edges_df), F.col("id") == F.col("node"), "left"
        )
        .filter("has_copies OR smallest IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(smallest, id) AS smallest")
    )
    return (
        Lookup.of(component_lookup_df, ["fingerprint"])
        .join(fingerprints_df, spread_by="document")
        .selectExpr(
            "document",
            "fingerprint",
            "nvl2(document.id, nvl(smallest, document.id), NULL) AS component_id",
        )
    )


def _search_pairs(
    fingerprints_df: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    shard_size: int,
    to_edges: Callable[..., _Edges],
) -> DataFrame:
    """Find all pairs within ``max_distance`` and convert each batch of pairs to output edges with ``to_edges``."""
    ship_package(fingerprints_df.sparkSession)
    partition_tree = _fit_partition_tree(fingerprints_df, n_fingerprints, shard_size)

    def route_to_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch)
            row_indices, shards = partition_tree.leaves_near(points, max_distance)
            home_shards = partition_tree.leaf_of(points)[row_indices]
            # Matching is symmetric, so only the fingerprint in the lower shard needs to probe the other's shard.
            is_needed = shards >= home_shards
            routed_batch = batch.take(row_indices[is_needed]).append_column(
                "shard", pa.array(shards[is_needed])
            )
            yield routed_batch.append_column(
                "visits", pa.array((shards != home_shards)[is_needed])
            )

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in itertools.groupby(
            _pieces(batches), key=lambda batch: batch["shard"][0].as_py()
        ):
            for pairs in _find_pairs_in_shard(shard_batches, max_distance):
                yield pa.record_batch(list(to_edges(*pairs)), names=["left", "right"])

    routed_df = fingerprints_df.selectExpr("bigint(id)", "fingerprint").mapInArrow(
        route_to_shards, "id long, fingerprint long, shard long, visits boolean"
    )
    return (
        repartition_for_compute(routed_df, "shard")
        .sortWithinPartitions("shard", "visits")
        .mapInArrow(search_shards, "left long, right long")
    )


def _fit_partition_tree(
    fingerprints_df: DataFrame, n_fingerprints: int, shard_size: int
) -> VantageTree:
    """Fit the partition tree to a sample. Sampling affects shard balance, but not which pairs are found."""
    depth = min(required_depth(n_fingerprints, shard_size), _MAX_SHARD_DEPTH)
    if depth == 0:
        return VantageTree.fit(np.empty(0, np.uint64), depth)
    sample_size = _SAMPLES_PER_SHARD << depth
    sample_df = (
        fingerprints_df.select("fingerprint")
        .sample(min(sample_size / n_fingerprints, 1.0), seed=0)
        .limit(sample_size)
    )
    return VantageTree.fit(_points(sample_df.toArrow()), depth)


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted batches so that each slice holds only home rows or only probe rows (``visits``) of one shard."""
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + batch["visits"].to_numpy(
            zero_copy_only=False
        )
        _, starts, lengths = np.unique(keys, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def _find_pairs_in_shard(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[_Edges]:
    """Index the shard's home rows, which must come first, then query the index with them and with the probe rows."""
    index = None
    for is_probe, query_batches in itertools.groupby(
        batches, key=lambda batch: batch["visits"][0].as_py()
    ):
        if not is_probe:
            query_batches = [home_rows := pa.Table.from_batches(query_batches)]
            index = HammingIndex(_points(home_rows))
            home_ids = home_rows["id"].to_numpy()
        for batch in query_batches if index else ():
            query_ids = batch["id"].to_numpy()
            for query_indices, match_indices in index.neighbours(
                _points(batch), max_distance
            ):
                unique_pairs = (
                    slice(None) if is_probe else query_indices < match_indices
                )
                yield query_ids[query_indices[unique_pairs]], home_ids[
                    match_indices[unique_pairs]
                ]


def _points(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _order_pairs(left: np.ndarray, right: np.ndarray) -> _Edges:
    return np.minimum(left, right), np.maximum(left, right)
