"""Skew-resistant joins and window operations for data with hot keys.

Typical hot keys are the map's initial tile, a proxy shared by many visitors and a cell that is
redelivered repeatedly.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypsomap.runtime.broadcasts import estimate_broadcast_size, can_broadcast
from hypsomap.runtime.session import get_shuffle_partitions
from hypsomap.runtime.storage import checkpoint, checkpoint_and_aggregate
from hypsomap.runtime.tasks import Record, map_cogroups

QUERIES_PER_GROUP = 50_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key and a known size, for joining to skewed fact tables."""

    rows: DataFrame
    keys: list[str]
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Eagerly checkpoint ``df`` and check whether it is small enough to broadcast."""
        checkpointed, metrics = checkpoint_and_aggregate(
            df, n_bytes=estimate_broadcast_size(df)
        )
        return cls(
            checkpointed, list(keys), can_broadcast(df.sparkSession, metrics["n_bytes"])
        )

    @classmethod
    def of_stored(
        cls, df: DataFrame, keys: Sequence[str], file_bytes: int = 0
    ) -> "Lookup":
        """Estimate the size of ``df`` without checkpointing it, for data that is cheaper to re-read than to copy.

        If the source size ``file_bytes`` exceeds the broadcast limit, the table is assumed to be large, since
        estimating its size would scan more data than a broadcast can hold.
        """
        if not can_broadcast(df.sparkSession, file_bytes):
            return cls(df, list(keys), is_small=False)
        return cls(
            df,
            list(keys),
            can_broadcast(
                df.sparkSession, df.select(estimate_broadcast_size(df)).first()[0]
            ),
        )

    def join(
        self,
        facts: DataFrame,
        spread_by: str,
        how: str = "left",
        demand: "Demand | None" = None,
    ) -> DataFrame:
        """Join to ``facts``, where ``spread_by`` distinguishes rows with the same key.

        A small table is broadcast. Otherwise each hot key is salted into buckets in proportion to its fact
        count, and its lookup row is replicated to every bucket. All other rows are shuffled once. Detecting
        hot keys takes an extra scan of ``facts`` unless ``demand`` is given.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        demand = demand or Demand.of(facts, self.keys, busiest_only=True)
        salted, replicated = _add_salt(
            demand.with_shares(facts), demand.with_shares(self.rows), spread_by
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "_share"], how).drop(
            "_share"
        )


@dataclass(frozen=True)
class Demand:
    """Row counts per key, computed once and used to filter to requested keys and detect hot keys."""

    counts: DataFrame
    keys: list[str]
    n_rows: int
    is_small: bool
    hashes_are_small: bool

    @classmethod
    def of(
        cls,
        facts: DataFrame,
        keys: Sequence[str],
        weight: str = "1",
        busiest_only: bool = False,
    ) -> "Demand":
        """Eagerly sum ``weight`` per key. Salting only needs the top N keys, where N is the maximum bucket count."""
        counts = facts.groupBy(*keys).agg(F.expr(f"sum({weight}) AS _n_rows"))
        if busiest_only:
            counts = counts.orderBy(F.desc("_n_rows")).limit(
                _get_max_salt_buckets(facts)
            )
        size_aggs = {
            "n_bytes": estimate_broadcast_size(counts),
            "hash_bytes": estimate_broadcast_size(counts.select(F.xxhash64(*keys))),
        }
        checkpointed, metrics = checkpoint_and_aggregate(
            counts, n_rows=F.sum("_n_rows"), **size_aggs
        )
        broadcast_flags = (
            can_broadcast(facts.sparkSession, metrics[name]) for name in size_aggs
        )
        return cls(checkpointed, list(keys), metrics["n_rows"] or 0, *broadcast_flags)

    def counted_as(self, name: str) -> DataFrame:
        """Return each requested key with its row count in column ``name``."""
        return self.counts.withColumnRenamed("_n_rows", name)

    def only(self, df: DataFrame) -> DataFrame:
        """Filter ``df``, which has one row per key, to the requested keys."""
        requested_keys = self.counts.select(self.keys)
        return df.join(
            F.broadcast(requested_keys) if self.is_small else requested_keys,
            self.keys,
            "left_semi",
        )

    def sift(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` without a shuffle. All requested keys are kept, but others may remain."""
        if not self.hashes_are_small:
            return df
        # Cast to string so that equal integers hash the same even if their types differ between the two sides.
        key_hash = F.xxhash64(*(F.col(key).cast("string") for key in self.keys))
        return df.join(
            F.broadcast(self.counts.select(key_hash.alias("_hash"))),
            key_hash == F.col("_hash"),
            "left_semi",
        )

    def with_shares(self, df: DataFrame) -> DataFrame:
        """Add each key's salt bucket count as ``_shares``. Fewer than ``max_buckets`` keys can need more than one."""
        max_buckets = _get_max_salt_buckets(df)
        bucket_counts = self.counts.selectExpr(
            *self.keys,
            f"int(ceil(_n_rows / {max(self.n_rows, 1)} * {max_buckets})) AS _shares",
        )
        has_null_key = " OR ".join(f"{key} IS NULL" for key in self.keys)
        return df.join(
            F.broadcast(bucket_counts.filter("_shares > 1")), self.keys, "left"
        ).withColumn(
            "_shares",
            F.expr(f"coalesce(_shares, if({has_null_key}, {max_buckets}, 1))"),
        )


def map_salted_cogroups(
    queries: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    func: Callable[[Record, pa.Table, pa.Table], Iterable[Record]],
    schema: str,
    group_size: int = QUERIES_PER_GROUP,
) -> DataFrame:
    """Cogroup many small queries with their raster and apply ``func``, avoiding a raster copy per query.

    Each key's queries are salted into groups of about ``group_size``, and its ``lookup_df`` rows are replicated
    to every group. ``keys`` must be positions on the world grid, which bounds the broadcast size.
    """
    keys = list(keys)
    bucket_counts = F.broadcast(
        queries.groupBy(keys).agg(
            F.expr(f"int(ceil(count(*) / {group_size})) AS _shares")
        )
    )
    salted, replicated = _add_salt(
        queries.join(bucket_counts, keys),
        lookup_df.join(bucket_counts, keys),
        spread_by,
    )
    return map_cogroups(salted, replicated, [*keys, "_share"], func, schema)


def deduplicate_locally(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ``id_column`` within each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side step, so a burst of duplicates would all be shuffled to one task.
    """

    def deduplicate_batches(batches):
        return (
            batch.take(np.unique(batch[id_column].to_numpy(), return_index=True)[1])
            for batch in batches
        )

    return df.mapInArrow(deduplicate_batches, df.schema)


def with_nearest_value(
    df: DataFrame,
    name: str,
    value: str,
    keys: Sequence[str],
    order: Sequence[str],
    look_ahead: bool = False,
) -> DataFrame:
    """Add column ``name`` with the nearest non-null ``value`` in the preceding (or following) rows of the same key.

    No task has to sort an entire key: rows are range-partitioned evenly by ``keys`` and ``order``, and the value
    carried into each partition is derived from one summary row per partition. ``df`` is computed only once.
    """
    direction, boundary_agg = ("DESC", "min_by") if look_ahead else ("ASC", "max_by")
    key_struct = f"struct({', '.join(keys)})"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partitioned = _add_range_partition_id(checkpoint(df), [*keys, *order]).selectExpr(
        "*", f"{value} AS _value"
    )
    carry_out_sql = f"{boundary_agg}(struct({key_struct} AS key, _value), if(_value IS NULL, NULL, ({key_struct}, {', '.join(order)})))"
    carry_in = partitioned.groupBy("_range").agg(
        F.expr(
            f"last({carry_out_sql}) IGNORE NULLS OVER (ORDER BY _range {direction} {preceding_frame}) AS _inherited"
        )
    )
    local_window = f"PARTITION BY _range, {', '.join(keys)} ORDER BY {', '.join(f'{expr} {direction}' for expr in order)}"
    return (
        partitioned.selectExpr(
            "*",
            f"last(_value) IGNORE NULLS OVER ({local_window} {preceding_frame}) AS _nearest",
        )
        .join(F.broadcast(carry_in), "_range")
        .selectExpr(
            *df.columns,
            f"nvl(_nearest, if(_inherited.key = {key_struct}, _inherited._value, NULL)) AS {name}",
        )
    )


def with_adjacent_values(
    df: DataFrame, value: str, keys: Sequence[str], order: Sequence[str], **offsets: int
) -> DataFrame:
    """Add a column per entry in ``offsets`` with the ``value`` (must be non-null) at that row offset within the key.

    Computes ``lead`` and ``lag`` within evenly sized range partitions. The few rows at partition boundaries are
    also windowed across partitions, and the result is broadcast. ``df`` is computed only once.
    """
    max_offset = max(map(abs, offsets.values()))
    sort_key = ", ".join([*keys, *order])
    partitioned = _add_range_partition_id(checkpoint(df), [*keys, *order])

    def build_lead_exprs(partition_by: Sequence[str], prefix: str) -> list[str]:
        window = (
            f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order)})"
        )
        return [
            f"lead({value}, {offset}) {window} AS {prefix}{name}"
            for name, offset in offsets.items()
        ]

    def get_boundary_rows(direction: str) -> DataFrame:
        local_window = f"PARTITION BY _range ORDER BY {', '.join(f'{expr} {direction}' for expr in (*keys, *order))}"
        return (
            partitioned.selectExpr("*", f"row_number() OVER ({local_window}) AS _n")
            .filter(f"_n <= {max_offset}")
            .drop("_n")
        )

    boundary_rows = get_boundary_rows("ASC").union(get_boundary_rows("DESC")).distinct()
    return (
        partitioned.selectExpr(
            "*",
            f"struct({sort_key}) AS _place",
            *build_lead_exprs(["_range", *keys], "_near_"),
        )
        .join(
            F.broadcast(
                boundary_rows.selectExpr(
                    f"struct({sort_key}) AS _place", *build_lead_exprs(keys, "_far_")
                )
            ),
            "_place",
            "left",
        )
        .selectExpr(
            *df.columns,
            *(f"coalesce(_near_{name}, _far_{name}) AS {name}" for name in offsets),
        )
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    totals: Mapping[str, str],
    within: Sequence[str] = (),
    grand_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals for each ``within`` group. ``order`` must be a total ordering.

    ``totals`` maps each new column to the expression to sum; summing ``1`` gives a row number. ``grand_totals``
    are sums over the whole group. Rows are range-partitioned, and only the subtotals of each partition are
    gathered and broadcast, so ``within`` must have low cardinality.
    """
    grand_totals = grand_totals or {}
    partitioned = _add_range_partition_id(df, [*within, *order])
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    preceding_window = f"{partition_clause} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = partitioned.groupBy(*within, "_range").agg(
        *(
            F.expr(
                f"coalesce(sum(sum({expr})) OVER ({preceding_window}), 0) AS _{name}"
            )
            for name, expr in totals.items()
        ),
        *(
            F.expr(f"sum(sum({expr})) OVER ({partition_clause}) AS {name}")
            for name, expr in grand_totals.items()
        ),
    )
    running_window = (
        Window.partitionBy(*within, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumns(
            {
                name: F.expr(f"sum({expr})").over(running_window)
                for name, expr in totals.items()
            }
        )
        .join(F.broadcast(offsets), [*within, "_range"])
        .selectExpr(
            *df.columns,
            *(f"{name} + _{name} AS {name}" for name in totals),
            *grand_totals,
        )
    )


def _get_max_salt_buckets(df: DataFrame) -> int:
    return 4 * get_shuffle_partitions(df.sparkSession)


def _add_range_partition_id(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add the range partition id as ``_range``. Range bounds are randomly sampled, so a checkpoint pins them."""
    return checkpoint(
        df.repartitionByRange(*order).selectExpr("*", "spark_partition_id() AS _range")
    )


def _add_salt(
    facts: DataFrame, lookup_df: DataFrame, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each fact to one salt bucket (``_share``) and replicate each lookup row to all ``_shares`` buckets."""
    return (
        facts.selectExpr(
            "* EXCEPT (_shares)", f"int(pmod(xxhash64({spread_by}), _shares)) AS _share"
        ),
        lookup_df.selectExpr(
            "* EXCEPT (_shares)", "explode(sequence(0, _shares - 1)) AS _share"
        ),
    )
