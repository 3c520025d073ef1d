"""A blocked Bloom filter of tile keys, stored as a table with one row per block.

Each key hashes to one block of eight 64-bit words and sets one bit per word (Putze, Sanders and Singler, 2007).
Building the filter is therefore an aggregation and probing it is a join, so no task needs the whole filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.grid import TILE_KEY

_WORDS_PER_BLOCK = 8

# A block and its index take under 3 bytes per key, with a false positive rate of about 1 in 4000.
BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 4
KEYS_PER_BLOCK = 24


def get_required_block_count(n_keys: int) -> int:
    return n_keys // KEYS_PER_BLOCK + 1


def build_bloom_filter(keys: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter of ``keys``, returning only its non-empty blocks."""
    word_aggs = (
        F.expr(f"bit_or({_bit_mask_sql(word)}) AS word_{word}")
        for word in range(_WORDS_PER_BLOCK)
    )
    return _add_hash_columns(keys, n_blocks).groupBy("block").agg(*word_aggs)


def probe_bloom_filter(keys: DataFrame, blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Add a ``maybe_stored`` flag to rows with distinct keys. There are no false negatives."""
    all_bits_set = " AND ".join(
        f"(word_{word} & {_bit_mask_sql(word)}) != 0"
        for word in range(_WORDS_PER_BLOCK)
    )
    return (
        _add_hash_columns(keys, n_blocks)
        .join(blocks, "block", "left")
        .selectExpr(*keys.columns, f"coalesce({all_bits_set}, false) AS maybe_stored")
    )


def _add_hash_columns(keys: DataFrame, n_blocks: int) -> DataFrame:
    return keys.selectExpr("*", f"xxhash64({', '.join(TILE_KEY)}) AS bits").selectExpr(
        "*", f"int(pmod(xxhash64(bits), {n_blocks})) AS block"
    )


def _bit_mask_sql(word: int) -> str:
    return f"shiftleft(1L, int(shiftright(bits, {6 * word}) & 63))"
