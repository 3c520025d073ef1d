"""Compute elevation profiles along straight legs of any length.

Each leg is split into segments at block boundaries. Only these segments are shuffled and cogrouped with the
terrain of their block; individual sample points are never shuffled.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.grid import VOID, Grid
from hypsomap.operators.patches import paste_altitudes
from hypsomap.operators.skew import Lookup, map_salted_cogroups
from hypsomap.operators.windows import BLOCK, Windows, filter_by_blocks
from hypsomap.runtime.storage import checkpoint
from hypsomap.runtime.tasks import Columns, to_numpy_columns

LEG_COLUMNS = ["gy", "gx", "dy", "dx"]

_STEP_COUNT_SQL = "greatest(abs(dy), abs(dx))"
_POSITIONS_PER_BATCH = 1 << 19


def profile_legs(
    legs: DataFrame, rasters: DataFrame, salt_by: str, grid: Grid = Grid()
) -> DataFrame:
    """Add elevation profile statistics to each leg, given its start pixel ``gy``, ``gx`` and offset ``dy``, ``dx``.

    Adds ``n_points``, ``n_known``, the minimum and maximum altitude, and the ``ascent_m`` and ``descent_m``
    between consecutive valid points. Duplicate legs are profiled once. ``legs`` is read twice, and ``salt_by``
    should distinguish its rows so that skewed join keys can be spread across partitions.
    """
    windows = Windows.of(rasters, grid, halo=1).checkpoint()
    size = windows.size

    def profile_block(block, segments, patches):
        altitude = paste_altitudes(patches, size + 2)
        for batch in segments.to_batches(max(1, _POSITIONS_PER_BATCH // size)):
            if len(batch):
                yield _profile_segments(
                    to_numpy_columns(batch),
                    altitude,
                    block["block_y"] * size - 1,
                    block["block_x"] * size - 1,
                )

    segment_stats = map_salted_cogroups(
        checkpoint(
            filter_by_blocks(
                _split_legs_by_block(legs.select(LEG_COLUMNS).distinct(), size),
                windows.pieces,
            )
        ),
        windows.pieces,
        BLOCK,
        ", ".join(LEG_COLUMNS),
        profile_block,
        "gy int, gx int, dy int, dx int, n_known bigint, lowest int, highest int, ascent bigint, descent bigint",
    )
    profiles = (
        segment_stats.filter("n_known > 0")
        .groupBy(LEG_COLUMNS)
        .agg(
            F.expr("int(sum(n_known)) AS n_known"),
            F.expr("min(lowest) AS min_altitude"),
            F.expr("max(highest) AS max_altitude"),
            F.expr("sum(ascent) AS ascent_m"),
            F.expr("sum(descent) AS descent_m"),
        )
    )
    profiled = Lookup.of(profiles, LEG_COLUMNS).join(
        legs.selectExpr("*", f"{_STEP_COUNT_SQL} + 1 AS n_points"), salt_by
    )
    return profiled.fillna(0, ["n_known", "ascent_m", "descent_m"])


def _split_legs_by_block(legs: DataFrame, size: int) -> DataFrame:
    """Split each leg into one segment per block, covering steps ``first`` (inclusive) to ``stop`` (exclusive)."""

    def block_sql(start: str, offset: str, step: str) -> str:
        return f"int(floor(({start} + floor((2L * {step} * {offset} + n) / greatest(2 * n, 1))) / {size}))"

    def crossings_sql(start: str, offset: str) -> str:
        end_blocks = f"{block_sql(start, offset, '0')}, {block_sql(start, offset, 'n')}"
        step = f"(2L * (border * {size} - {start}) - 1) * n / (2 * {offset})"
        borders = (
            f"filter(sequence({end_blocks}), border -> border > least({end_blocks}))"
        )
        return f"transform({borders}, border -> if({offset} > 0, ceil({step}), floor({step}) + 1))"

    split_points = f"sort_array(array_distinct(concat(array(0L, n + 1), {crossings_sql('gy', 'dy')}, {crossings_sql('gx', 'dx')})))"
    return (
        legs.selectExpr("*", f"{_STEP_COUNT_SQL} AS n")
        .selectExpr("*", f"{split_points} AS cuts")
        .selectExpr(
            *LEG_COLUMNS,
            "n",
            "inline(arrays_zip(cuts, slice(cuts, 2, size(cuts)))) AS (first, stop)",
        )
        .filter("stop IS NOT NULL")
        .selectExpr(
            "*",
            f"{block_sql('gy', 'dy', 'first')} AS block_y",
            f"{block_sql('gx', 'dx', 'first')} AS block_x",
        )
    )


def _profile_segments(
    segments: Columns, altitude: np.ndarray, top: int, left: int
) -> Columns:
    """Compute altitude statistics per segment.

    Each point is compared with the next point on its leg, which lies in the block or its halo.
    """
    lengths = segments["stop"] - segments["first"]
    starts = lengths.cumsum() - lengths
    gy, gx, dy, dx, n = (
        np.repeat(segments[name].astype(np.int64), lengths)
        for name in (*LEG_COLUMNS, "n")
    )
    steps = np.arange(len(n)) + np.repeat(segments["first"] - starts, lengths)

    def sample_altitude(step: np.ndarray) -> np.ndarray:
        row_offset, column_offset = (
            (2 * step * offset + n) // np.maximum(2 * n, 1) for offset in (dy, dx)
        )
        return altitude[gy + row_offset - top, gx + column_offset - left]

    current = sample_altitude(steps)
    following = sample_altitude(np.minimum(steps + 1, n))
    delta = np.where((current > VOID) & (following > VOID), following - current, 0)
    return {
        **segments,
        "n_known": np.add.reduceat(current > VOID, starts, dtype=np.int64),
        "lowest": np.minimum.reduceat(np.where(current > VOID, current, -VOID), starts),
        "highest": np.maximum.reduceat(current, starts),
        "ascent": np.add.reduceat(np.maximum(delta, 0), starts, dtype=np.int64),
        "descent": np.add.reduceat(np.maximum(-delta, 0), starts, dtype=np.int64),
    }
