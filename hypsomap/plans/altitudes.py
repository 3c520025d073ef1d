"""Jobs that compute terrain altitude and slope statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.grid import Grid
from hypsomap.operators import altitudes
from hypsomap.operators.skew import with_adjacent_values
from hypsomap.operators.viewports import IS_VALID_VIEW, get_valid_views
from hypsomap.plans._inputs import terrain
from hypsomap.runtime.storage import checkpoint
from hypsomap.sources.tables import Source, read_table
from hypsomap.terrain.profiles import LEG_COLUMNS, profile_legs
from hypsomap.terrain.relief import summarise_slopes


def cell_altitude_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each cell's sample count per colour band, void count and altitude statistics."""
    return altitudes.profile_cells(terrain(spark, source))


def cell_slope_summary(
    spark: SparkSession, source: Source, *, steep_degrees: float = 15, side: int = 121
) -> DataFrame:
    """Summarise the slope and north/south aspect of the land in each cell."""
    return summarise_slopes(terrain(spark, source), steep_degrees, Grid(side))


def altitude_area_curve(
    spark: SparkSession, source: Source, *, bin_m: int = 100, side: int = 121
) -> DataFrame:
    """Compute the land area and its cumulative share per altitude bin, for choosing colour breaks.

    The unpartitioned window is safe because 16-bit altitudes yield only a few hundred bins.
    """
    bins = altitudes.land_area_by_altitude(terrain(spark, source), bin_m, Grid(side))
    window_prefix = "ORDER BY upto_m ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative_share = f"sum(area_km2) OVER ({window_prefix} CURRENT ROW) / sum(area_km2) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    return bins.selectExpr("*", f"{cumulative_share} AS share_below")


def approx_altitude_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = (2, 10, 25, 50, 75, 90, 98),
    side: int = 121,
) -> DataFrame:
    """Compute land altitude percentiles per ten-degree latitude belt and globally, for scaling colour ramps.

    Altitudes are whole metres, so their histogram is a lossless, mergeable sketch of bounded size.
    """
    histogram = (
        altitudes.land_histogram(terrain(spark, source), Grid(side))
        .selectExpr("lat - pmod(lat, 10) AS belt", "altitude", "n_land")
        .groupingSets([["belt", "altitude"], ["altitude"]], "belt", "altitude")
        .agg(F.expr("sum(n_land) AS n"))
    )
    return (
        histogram.selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY belt ORDER BY altitude) AS n_up_to",
            "sum(n) OVER (PARTITION BY belt) AS n_land",
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, percents))})) AS pct")
        .filter(
            "100 * (n_up_to - n) < greatest(pct * n_land, 1) AND pct * n_land <= 100 * n_up_to"
        )
        .selectExpr("belt", "pct", "n_land", "altitude")
    )


def point_altitudes(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the altitude at the centre of each viewport in the full-resolution rasters."""
    centres = (
        read_table(spark, source, "viewports")
        .selectExpr("viewport_id AS point_id", "lat", "lon")
        .distinct()
    )
    return altitudes.sample_point_altitudes(
        centres, terrain(spark, source)
    ).withColumnRenamed("point_id", "viewport_id")


def viewport_altitude_range(
    spark: SparkSession, source: Source, *, side: int = 121
) -> DataFrame:
    """Compute the minimum, maximum and mean altitude visible in each mosaic view, for scaling its legend."""
    views = get_valid_views(
        read_table(spark, source, "viewports").filter("layer = 'mosaic'"), Grid(side)
    )
    return altitudes.add_viewport_altitude_stats(
        views, terrain(spark, source), Grid(side)
    ).selectExpr(
        "viewport_id",
        "n_known",
        "n_land",
        "min_altitude",
        "max_altitude",
        "mean_altitude",
    )


def route_profiles(
    spark: SparkSession, source: Source, *, side: int = 121
) -> DataFrame:
    """Compute the altitude profile of each leg between a visitor's consecutive viewport centres."""
    grid = Grid(side)
    waypoints = (
        read_table(spark, source, "viewports")
        .filter(f"visitor_id IS NOT NULL AND {IS_VALID_VIEW}")
        .selectExpr(
            *("visitor_id", "viewed_at", "viewport_id"),
            f"int(floor((90 - lat) * {grid.step} + 0.5)) AS gy",
            f"int(floor((lon + 180) * {grid.step} + 0.5)) AS gx",
        )
        .distinct()
    )
    order_by = ["viewed_at", "viewport_id"]
    legs = checkpoint(
        with_adjacent_values(
            waypoints,
            "struct(viewport_id, gy, gx)",
            ["visitor_id"],
            order_by,
            origin=-1,
        )
        .filter("origin IS NOT NULL")
        .selectExpr(
            *(
                "viewport_id",
                "origin.viewport_id AS from_viewport_id",
                "gy - origin.gy AS dy",
                "gx - origin.gx AS dx",
            ),
            *("origin.gy", "origin.gx"),
        )
    )
    return profile_legs(legs, terrain(spark, source), "viewport_id", grid).drop(
        *LEG_COLUMNS
    )
