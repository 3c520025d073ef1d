"""Altitude queries and statistics: cell profiles, point samples, viewport aggregates and histograms."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.formats.samples import decode_raster
from hypsomap.functions.colours import BANDS, band_indices
from hypsomap.grid import MOSAIC_LEVELS, TILE_POSITION, VOID, Grid
from hypsomap.operators.patches import (
    RASTER_COLUMNS,
    Patch,
    block_reduce,
    paste,
    extract_world_patch,
)
from hypsomap.operators.skew import QUERIES_PER_GROUP, Lookup, map_salted_cogroups
from hypsomap.operators.tiling import TILE_PIECE_SCHEMA
from hypsomap.operators.viewports import SCREEN_KEY, get_screen_tiles
from hypsomap.runtime.tasks import to_numpy_columns, map_rows

# Area of a world pixel at the equator, at a resolution of 120 pixels per degree.
EQUATOR_PIXEL_KM2 = 0.8586

# Partial aggregates of the world pixels in one map pixel, and the identity value used when none has data.
_PIXEL_SUMMARY_DTYPE = np.dtype(
    [
        ("n_known", "u1"),
        ("n_land", "u1"),
        ("total", "i4"),
        ("lowest", "i2"),
        ("highest", "i2"),
    ]
)
_EMPTY_SUMMARY = np.array((0, 0, 0, np.iinfo(np.int16).max, VOID), _PIXEL_SUMMARY_DTYPE)

# NumPy copies raw bytes much faster than structured records, which it copies field by field.
_RAW_SUMMARY_DTYPE = np.dtype((np.void, _PIXEL_SUMMARY_DTYPE.itemsize))


def profile_cells(rasters: DataFrame) -> DataFrame:
    """Compute sample counts per band, the void count and non-void altitude statistics for each cell's full raster."""

    def profile_raster(raster):
        altitudes, counts = _compute_histogram(decode_raster(raster))
        bands = band_indices(altitudes)
        is_valid = altitudes > VOID
        yield {
            **raster,
            **{
                f"n_{name}": counts[bands == band_index].sum()
                for band_index, name in enumerate(BANDS)
            },
            "n_void": counts[~is_valid].sum(),
            **_compute_statistics(altitudes[is_valid], counts[is_valid]),
        }

    return map_rows(
        rasters.select("cell", "side", "content"),
        profile_raster,
        "cell string, side int, n_water bigint, n_low bigint, n_high bigint, n_error bigint, n_void bigint,"
        " min_altitude int, max_altitude int, median_altitude int, mean_altitude double, stddev_altitude double",
    )


def land_histogram(rasters: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Count each cell's land pixels by ``altitude``. Each row includes the cell's ``lat``."""

    def count_land_pixels(raster):
        values = extract_world_patch(raster, grid).values
        altitudes, counts = _compute_histogram(values[values > 0])
        yield {"lat": raster["lat"], "altitude": altitudes, "n_land": counts}

    return map_rows(
        rasters.select(*RASTER_COLUMNS),
        count_land_pixels,
        "lat int, altitude int, n_land bigint",
    )


def land_area_by_altitude(
    rasters: DataFrame, bin_m: int = 100, grid: Grid = Grid()
) -> DataFrame:
    """Aggregate land pixel count and area by altitude bin, keyed by the bin's inclusive upper bound ``upto_m``."""

    def compute_bin_areas(raster):
        top, _, values = extract_world_patch(raster, grid)
        is_land = values > 0
        colatitude = np.radians((top + np.arange(grid.step) + 0.5) / grid.step)
        areas = np.repeat(
            EQUATOR_PIXEL_KM2 * (120 / grid.step) ** 2 * np.sin(colatitude),
            is_land.sum(axis=1),
        )
        bins = (values[is_land].astype(np.int64) + bin_m - 1) // bin_m
        counts = np.bincount(bins)
        nonempty_bins = np.flatnonzero(counts)
        yield {
            "upto_m": nonempty_bins * bin_m,
            "n_land": counts[nonempty_bins],
            "area_km2": np.bincount(bins, areas)[nonempty_bins],
        }

    return (
        map_rows(
            rasters.select(*RASTER_COLUMNS),
            compute_bin_areas,
            "upto_m int, n_land bigint, area_km2 double",
        )
        .groupBy("upto_m")
        .agg(F.expr("sum(n_land) AS n_land"), F.expr("sum(area_km2) AS area_km2"))
    )


def sample_point_altitudes(
    points: DataFrame, rasters: DataFrame, group_size: int = QUERIES_PER_GROUP
) -> DataFrame:
    """Return the ``cell`` and bilinearly interpolated ``altitude`` for each ``point_id`` at its ``lat`` and ``lon``.

    Rasters are sampled at full resolution. Both columns are null outside raster coverage, and the altitude is
    also null next to a void.
    """
    in_bounds_sql = (
        "coalesce(lat >= -90 AND lat < 90 AND lon >= -180 AND lon < 180, false)"
    )

    def interpolate(_key, cell_queries, matched_rasters):
        ids, south, east = (
            cell_queries[name].to_numpy() for name in ("point_id", "south", "east")
        )
        if not len(matched_rasters):
            yield {
                "point_id": ids,
                "cell": None,
                "altitude": np.ma.masked_all(len(ids)),
            }
            return
        (cell,) = matched_rasters.to_pylist()
        raster = decode_raster(cell)
        max_index = cell["side"] - 1
        row, column = (
            np.minimum(np.floor(fraction * max_index), max_index - 1).astype(np.intp)
            for fraction in (south, east)
        )
        dy = south * max_index - row
        dx = east * max_index - column
        corners = raster[row + [[0], [0], [1], [1]], column + [[0], [1], [0], [1]]]
        weights = [(1 - dy) * (1 - dx), (1 - dy) * dx, dy * (1 - dx), dy * dx]
        altitude = np.ma.array(
            (corners * weights).sum(axis=0), mask=(corners == VOID).any(axis=0)
        )
        yield {"point_id": ids, "cell": cell["cell"], "altitude": altitude}

    queries = points.filter(in_bounds_sql).selectExpr(
        "point_id",
        "floor(lat) + 1 - lat AS south",
        "lon - floor(lon) AS east",
        "int(floor(lat)) AS lat",
        "int(floor(lon)) AS lon",
    )
    cell_rasters = rasters.select("cell", *RASTER_COLUMNS)
    schema = "point_id bigint, cell string, altitude double"
    sampled = map_salted_cogroups(
        queries,
        cell_rasters,
        ["lat", "lon"],
        "point_id",
        interpolate,
        schema,
        group_size,
    )
    return sampled.unionByName(
        points.filter(f"NOT {in_bounds_sql}").select("point_id"),
        allowMissingColumns=True,
    )


def add_viewport_altitude_stats(
    viewports: DataFrame,
    rasters: DataFrame,
    grid: Grid = Grid(),
    group_size: int = QUERIES_PER_GROUP,
) -> DataFrame:
    """Add the counts and the min, max and mean altitude of visible non-void world pixels to valid mosaic viewports.

    Coarse levels are pre-aggregated per map pixel before the shuffle, so a viewport's cost depends on the number
    of tiles it overlaps, not on the terrain they cover. Identical screens are computed only once.
    """
    tile_size = grid.tile_size
    if grid.step % (1 << MOSAIC_LEVELS[-1]):
        raise ValueError(f"coarse map pixels would straddle cells of side {grid.side}")

    def build_summary_pieces(raster):
        top, left, values = extract_world_patch(raster, grid)
        for z in MOSAIC_LEVELS:
            level_values = (
                _summarise_pixels(values, 1 << z).view(_RAW_SUMMARY_DTYPE)
                if z
                else values
            )
            yield from Patch(top >> z, left >> z, level_values).tile_pieces(
                z, tile_size
            )

    def assemble_tile_summary(z, pieces):
        if z == 0:
            return _summarise_pixels(
                paste(
                    pieces, np.full((tile_size, tile_size), VOID, np.int16), np.int16
                ),
                1,
            )
        return paste(
            pieces,
            np.full((tile_size, tile_size), _EMPTY_SUMMARY.view(_RAW_SUMMARY_DTYPE)),
            _RAW_SUMMARY_DTYPE,
        ).view(_PIXEL_SUMMARY_DTYPE)

    def compute_partial_stats(tile, queries, pieces):
        if len(queries) and len(pieces):
            screens = to_numpy_columns(queries.select(SCREEN_KEY[1:]))
            top = screens["top"] - tile["tile_y"] * tile_size
            left = screens["left"] - tile["tile_x"] * tile_size
            rectangles = np.clip(
                [top, top + screens["height"], left, left + screens["width"]],
                0,
                tile_size,
            )
            yield {
                **screens,
                **_summarise_rectangles(
                    assemble_tile_summary(tile["z"], pieces), rectangles
                ),
            }

    partial_stats = map_salted_cogroups(
        get_screen_tiles(viewports, tile_size),
        map_rows(
            rasters.select(*RASTER_COLUMNS), build_summary_pieces, TILE_PIECE_SCHEMA
        ),
        TILE_POSITION,
        ", ".join(SCREEN_KEY),
        compute_partial_stats,
        "z int, top int, left int, height int, width int,"
        " n_known bigint, n_land bigint, total bigint, lowest int, highest int",
        group_size,
    )
    screen_stats = (
        partial_stats.filter("n_known > 0")
        .groupBy(*SCREEN_KEY[1:])
        .agg(
            F.expr("sum(n_known) AS n_known"),
            F.expr("sum(n_land) AS n_land"),
            F.expr("min(lowest) AS min_altitude"),
            F.expr("max(highest) AS max_altitude"),
            F.expr("sum(total) / sum(n_known) AS mean_altitude"),
        )
    )
    return (
        Lookup.of(screen_stats, SCREEN_KEY[1:])
        .join(viewports, "viewport_id")
        .fillna(0, ["n_known", "n_land"])
    )


def _compute_histogram(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    offset = int(samples.min(initial=0))
    counts = np.bincount(np.subtract(samples.ravel(), offset, dtype=np.intp))
    nonempty_bins = np.flatnonzero(counts)
    return nonempty_bins + offset, counts[nonempty_bins]


def _compute_statistics(altitudes: np.ndarray, counts: np.ndarray) -> dict:
    names = (
        "min_altitude",
        "max_altitude",
        "median_altitude",
        "mean_altitude",
        "stddev_altitude",
    )
    if not len(altitudes):
        return dict.fromkeys(names)
    mean = np.average(altitudes, weights=counts)
    median = altitudes[np.searchsorted(counts.cumsum(), (counts.sum() + 1) // 2)]
    stddev = np.sqrt(np.average((altitudes - mean) ** 2, weights=counts))
    return dict(zip(names, (altitudes[0], altitudes[-1], median, mean, stddev)))


def _summarise_pixels(values: np.ndarray, factor: int) -> np.ndarray:
    is_valid = values > VOID
    summary = np.empty((len(values) // factor,) * 2, _PIXEL_SUMMARY_DTYPE)
    summary["n_known"] = block_reduce(is_valid.view(np.uint8), factor, np.add)
    summary["n_land"] = block_reduce((values > 0).view(np.uint8), factor, np.add)
    summary["total"] = block_reduce(values.astype(np.int32) * is_valid, factor, np.add)
    summary["lowest"] = block_reduce(
        np.where(is_valid, values, _EMPTY_SUMMARY["lowest"]), factor, np.minimum
    )
    summary["highest"] = block_reduce(values, factor, np.maximum)
    return summary


def _summarise_rectangles(summary: np.ndarray, rectangles: np.ndarray) -> dict:
    """Aggregate pixel summaries per rectangle. Sums use summed-area tables, so each rectangle costs O(width) at most."""
    top, bottom, left, right = rectangles
    result = {
        "lowest": _compute_range_extremes(summary["lowest"], rectangles, np.minimum),
        "highest": _compute_range_extremes(summary["highest"], rectangles, np.maximum),
    }
    for name in ("n_known", "n_land", "total"):
        prefix_sums = np.zeros(np.add(summary.shape, 1), np.int64)
        prefix_sums[1:, 1:] = summary[name]
        prefix_sums.cumsum(axis=1, out=prefix_sums).cumsum(axis=0, out=prefix_sums)
        result[name] = (
            prefix_sums[bottom, right]
            - prefix_sums[top, right]
            - prefix_sums[bottom, left]
            + prefix_sums[top, left]
        )
    return result


def _compute_range_extremes(
    values: np.ndarray, rectangles: np.ndarray, reducer: np.ufunc
) -> np.ndarray:
    """Return each rectangle's min or max using a sparse table: two power-of-two ranges cover any row range."""
    top, bottom, left, right = rectangles
    sparse_table = np.tile(
        np.pad(values, ((0, 0), (0, 1))), (len(values).bit_length(), 1, 1)
    )
    for power in range(len(sparse_table) - 1):
        reducer(
            sparse_table[power, : -(1 << power)],
            sparse_table[power, 1 << power :],
            out=sparse_table[power + 1, : -(1 << power)],
        )
    powers = np.log2(bottom - top).astype(np.intp)
    column_extremes = reducer(
        sparse_table[powers, top], sparse_table[powers, bottom - (1 << powers)]
    )
    bounds = (
        np.column_stack([left, right])
        + column_extremes.shape[1] * np.arange(len(top))[:, None]
    )
    return reducer.reduceat(column_extremes.ravel(), bounds.ravel())[::2]
