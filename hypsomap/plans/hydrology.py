"""Hydrology jobs: landmass connectivity, flooding and drainage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.grid import Grid
from hypsomap.plans._inputs import terrain
from hypsomap.sinks.table import Output
from hypsomap.sources.tables import Source
from hypsomap.terrain import flow, spill
from hypsomap.terrain.distance import compute_water_distances
from hypsomap.terrain.landmasses import find_landmasses
from hypsomap.terrain.seams import BlockGrid


def label_landmasses(
    spark: SparkSession, source: Source, *, side: int = 121
) -> DataFrame:
    """Label the connected components of land (islands and continents) across cell boundaries."""
    return find_landmasses(terrain(spark, source), BlockGrid(Grid(side)))


def flood_extent(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rises: Sequence[int] = (10, 50, 200),
    side: int = 121,
) -> DataFrame:
    """Write the land flooded at each water level rise to ``floods``, and return per-cell counts."""
    floods = spill.simulate_flood(terrain(spark, source), rises, BlockGrid(Grid(side)))
    return Output(spark, output).publish("floods", floods).drop("flooded")


def distance_to_water(
    spark: SparkSession, source: Source, output: str | None = None, *, side: int = 121
) -> DataFrame:
    """Write each land pixel's distance to water to ``distances``, and return a per-cell summary."""
    distances = compute_water_distances(terrain(spark, source), BlockGrid(Grid(side)))
    return Output(spark, output).publish("distances", distances).drop("side", "content")


def fill_depressions(
    spark: SparkSession, source: Source, output: str | None = None, *, side: int = 121
) -> DataFrame:
    """Write the depression-filled terrain to ``filled_terrain``, and return per-cell fill depth statistics."""
    filled = spill.fill_depressions(terrain(spark, source), BlockGrid(Grid(side)))
    return (
        Output(spark, output)
        .publish("filled_terrain", filled)
        .filter("n_land > 0")
        .drop("side", "content")
    )


def drainage_basins(
    spark: SparkSession, source: Source, output: str | None = None, *, side: int = 121
) -> DataFrame:
    """Write the steepest-descent endpoint of each land pixel to ``basins``, and return a per-basin summary."""
    basin_parts = Output(spark, output).publish(
        "basins",
        flow.compute_basin_parts(terrain(spark, source), BlockGrid(Grid(side))),
    )
    return (
        basin_parts.selectExpr(
            "end_gy AS gy", "end_gx AS gx", "altitude", "n_land", "max_steps"
        )
        .groupBy("gy", "gx", "altitude")
        .agg(
            F.expr("if(altitude > 0, 'hollow', 'water') AS kind"),
            F.expr("sum(n_land) AS n_land"),
            F.expr("int(count(*)) AS n_cells"),
            F.expr("max(max_steps) AS max_steps"),
        )
    )


def river_network(
    spark: SparkSession, source: Source, *, min_upstream: int = 30, side: int = 121
) -> DataFrame:
    """Extract rivers from flow accumulation and classify them to determine their line width."""
    return flow.find_rivers(terrain(spark, source), min_upstream, BlockGrid(Grid(side)))
