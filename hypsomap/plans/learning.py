"""Jobs that train, evaluate and save the models in ``hypsomap.learning``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.functions.clock import (
    HOUR,
    is_before,
    date_to_epoch_seconds,
    period_index,
)
from hypsomap.functions.keys import VALID_LAYER_SQL
from hypsomap.grid import Grid
from hypsomap.learning import prefetch
from hypsomap.learning.altitude_classes import fit_altitude_classes
from hypsomap.learning.demand import HOURS_PER_WEEK, forecast_week
from hypsomap.learning.saving import save_model
from hypsomap.learning.terrain_types import fit_terrain_types, measure_patches
from hypsomap.learning.void_heights import fit_height_model, build_terrain_windows
from hypsomap.operators.altitudes import land_histogram
from hypsomap.operators.requests import HAS_TILE_KEY
from hypsomap.plans._inputs import read_logged_requests, terrain
from hypsomap.runtime.storage import checkpoint
from hypsomap.sinks.table import Output
from hypsomap.sources.tables import Source, read_table


def learn_palette_breaks(
    spark: SparkSession, source: Source, *, n_classes: int = 8, side: int = 121
) -> DataFrame:
    """Fit altitude classes to the terrain as a replacement for the fixed colour breaks."""
    return fit_altitude_classes(
        land_histogram(terrain(spark, source), Grid(side)), n_classes
    )


def cluster_terrain_types(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    n_types: int = 6,
    side: int = 121,
) -> DataFrame:
    """Cluster land patches into terrain types, from plains to mountains, and save the fitted ``model``."""
    patches = checkpoint(measure_patches(terrain(spark, source), grid=Grid(side)))
    model = fit_terrain_types(patches, n_types)
    save_model(spark, Output(spark, output).folder("model"), model)
    return model.label(patches)


def learn_void_heights(
    spark: SparkSession, source: Source, output: str | None = None, *, side: int = 121
) -> DataFrame:
    """Train and save an altitude imputation ``model``, then apply it to isolated voids and held-out pixels."""
    windows = build_terrain_windows(terrain(spark, source), Grid(side)).checkpoint()
    model = fit_height_model(windows)
    save_model(spark, Output(spark, output).folder("model"), model)
    return model.predict(windows)


def learn_tile_prefetch(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    test_from: str = "2024-03-22",
) -> DataFrame:
    """Train and save a ``model`` that predicts a visitor's next tile, and evaluate it from ``test_from`` onwards."""
    requests = read_logged_requests(spark, source, "visitor_id", "requested_at")
    transitions = checkpoint(
        prefetch.add_move_context(
            requests.filter(f"{HAS_TILE_KEY} AND visitor_id IS NOT NULL")
        )
    )
    move_model = prefetch.fit_move_model(
        transitions.filter(is_before("next.requested_at", test_from))
    )
    saved_model = Output(spark, output).publish("model", move_model)
    next_tile = prefetch.tile_key_sql("next.")
    return prefetch.predict_next_tiles(
        transitions.filter(~is_before("requested_at", test_from)), saved_model
    ).selectExpr(
        "request_id",
        f"{next_tile} AS next_tile",
        *(f"guesses[{i}] AS guess_{i + 1}" for i in range(prefetch.N_PREDICTIONS)),
        f"coalesce(array_contains(guesses, {next_tile}), false) AS is_hit",
    )


def forecast_tile_demand(
    spark: SparkSession, source: Source, *, first_day: str = "2024-03-22"
) -> DataFrame:
    """Forecast one week of hourly request counts per layer, with actuals and a previous-week baseline."""
    hourly_counts = checkpoint(
        read_table(spark, source, "tile_requests")
        .filter(VALID_LAYER_SQL)
        .groupBy("layer", period_index("requested_at", HOUR).alias("hour"))
        .agg(F.expr("count(DISTINCT request_id) AS n_requests"))
    )
    baseline = hourly_counts.selectExpr(
        "layer", f"hour + {HOURS_PER_WEEK} AS hour", "n_requests AS baseline"
    )
    return (
        forecast_week(hourly_counts, date_to_epoch_seconds(first_day) // HOUR)
        .join(hourly_counts, ["layer", "hour"], "left")
        .join(baseline, ["layer", "hour"], "left")
        .selectExpr(
            "layer",
            f"timestamp_seconds(hour * {HOUR}) AS hour_start",
            "coalesce(n_requests, 0) AS n_requests",
            "coalesce(baseline, 0) AS baseline",
            "forecast",
        )
    )
