"""Terrain classification: k-means over the altitude, relief and roughness of small land patches."""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypsomap.grid import MAX_ALTITUDE, Grid
from hypsomap.operators.patches import RASTER_COLUMNS, extract_world_patch
from hypsomap.runtime.tasks import map_rows

MEASURES = ("mean_altitude", "relief", "roughness")

# Initial centroids are fitted to a feature histogram with at most 65 bins per dimension.
_BINS_PER_DEVIATION, _OUTERMOST_BIN = 8, 32
_N_RESTARTS = 4

# Training stops when another iteration would reassign at most this fraction of the patches.
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class TerrainTypeModel:
    """K-means model that assigns patches to the nearest centroid. Features are ``(ln(1 + measure) - mean) * scale``."""

    mean: list[float]
    scale: list[float]
    centres: list[list[float]]

    def features(self) -> list[str]:
        """Return SQL expressions for the standardised features of a patch."""
        scaler_params = zip(MEASURES, self.mean, self.scale)
        return [
            f"(log1p({name}) - {mean!r}D) * {scale!r}D"
            for name, mean, scale in scaler_params
        ]

    def label(
        self, patches: DataFrame, output_column: str = "terrain_type"
    ) -> DataFrame:
        """Add the predicted terrain type to rows from ``measure_patches``, including cells not seen in training."""
        distance_exprs = (
            " + ".join(
                f"pow(_features[{axis}] - {value!r}D, 2)"
                for axis, value in enumerate(centroid)
            )
            for centroid in self.centres
        )
        return (
            patches.selectExpr("*", f"array({', '.join(self.features())}) AS _features")
            .selectExpr(
                "* EXCEPT (_features)",
                f"CAST(array({', '.join(distance_exprs)}) AS array<double>) AS _far",
            )
            .selectExpr(
                "* EXCEPT (_far)",
                f"int(array_position(_far, array_min(_far)) - 1) AS {output_column}",
            )
        )


def measure_patches(
    rasters: DataFrame, patch_size: int = 12, grid: Grid = Grid()
) -> DataFrame:
    """Compute ``MEASURES`` for each square patch, ``patch_size`` world pixels wide, that is entirely plausible land."""
    if grid.step % patch_size:
        raise ValueError(
            f"patches of {patch_size} pixels would straddle cells of side {grid.side}"
        )

    def measure_raster(raster):
        top, left, values = extract_world_patch(raster, grid)
        patches = np.ascontiguousarray(
            values.reshape(
                -1, patch_size, grid.step // patch_size, patch_size
            ).swapaxes(1, 2)
        )
        min_altitude = patches.min(axis=(2, 3))
        max_altitude = patches.max(axis=(2, 3))
        land_indices = np.nonzero((min_altitude > 0) & (max_altitude <= MAX_ALTITUDE))
        yield {
            "block_y": top // patch_size + land_indices[0],
            "block_x": left // patch_size + land_indices[1],
            "mean_altitude": patches[land_indices].mean(axis=(1, 2)),
            "relief": max_altitude[land_indices] - min_altitude[land_indices],
            "roughness": abs(np.diff(patches[land_indices])).mean(axis=(1, 2)),
        }

    schema = (
        "block_y int, block_x int, mean_altitude double, relief int, roughness double"
    )
    return map_rows(rasters.select(*RASTER_COLUMNS), measure_raster, schema)


def fit_terrain_types(
    patches: DataFrame, n_types: int = 6, seed: int = 0
) -> TerrainTypeModel:
    """Cluster patches into terrain types, numbered by ascending altitude. ``patches`` is scanned several times.

    Restarts and most iterations run on a histogram, so the iterations over the full dataset, which cost one
    Spark aggregation each, only have to confirm convergence.
    """
    model = _fit_to_histogram(patches, _fit_scaler(patches), n_types, seed)
    if not model.centres:
        return model
    step = _lloyd_step(patches, model, model)
    while (
        next_step := _lloyd_step(patches, step.recentred, model)
    ).moved_share > _CONVERGENCE_TOLERANCE:
        model, step = step.recentred, next_step
    return replace(
        model, centres=[model.centres[type_id] for type_id in step.types_by_altitude]
    )


class _LloydStepResult(NamedTuple):
    recentred: TerrainTypeModel
    types_by_altitude: list[int]
    moved_share: float


def _lloyd_step(
    patches: DataFrame, model: TerrainTypeModel, previous_model: TerrainTypeModel
) -> _LloydStepResult:
    """Move each centroid to its cluster mean and compute the fraction of patches reassigned since ``previous_model``."""
    cluster_stats = (
        previous_model.label(model.label(patches), "earlier_type")
        .groupBy("terrain_type")
        .agg(
            _mean_features(model),
            F.expr("avg(mean_altitude) AS altitude"),
            F.expr("count(*) AS n_patches"),
            F.expr("count_if(terrain_type != earlier_type) AS n_moved"),
        )
        .collect()
    )
    means = {row.terrain_type: row.features for row in cluster_stats}
    return _LloydStepResult(
        replace(
            model,
            centres=[
                means.get(type_id, centroid)
                for type_id, centroid in enumerate(model.centres)
            ],
        ),
        [
            row.terrain_type
            for row in sorted(cluster_stats, key=lambda row: row.altitude)
        ],
        sum(row.n_moved for row in cluster_stats)
        / sum(row.n_patches for row in cluster_stats),
    )


def _fit_to_histogram(
    patches: DataFrame, model: TerrainTypeModel, n_types: int, seed: int
) -> TerrainTypeModel:
    bins = [
        F.expr(
            f"greatest(-{_OUTERMOST_BIN}, least({_OUTERMOST_BIN}, floor({feature} * {_BINS_PER_DEVIATION})))"
        )
        for feature in model.features()
    ]
    histogram = sorted(
        patches.groupBy(*bins)
        .agg(_mean_features(model), F.expr("count(*) AS n_patches"))
        .collect()
    )
    if not histogram:
        return model
    points = np.array([row.features for row in histogram])
    weights = np.array([row.n_patches for row in histogram])
    return replace(
        model, centres=_weighted_kmeans(points, weights, n_types, seed).tolist()
    )


def _mean_features(model: TerrainTypeModel) -> Column:
    return F.expr(
        f"array({', '.join(f'avg({feature})' for feature in model.features())}) AS features"
    )


def _fit_scaler(patches: DataFrame) -> TerrainTypeModel:
    mean_exprs = (f"coalesce(avg(log1p({name})), 0)" for name in MEASURES)
    scale_exprs = (
        f"if(min({name}) < max({name}), 1 / stddev_pop(log1p({name})), 0)"
        for name in MEASURES
    )
    mean, scale = patches.selectExpr(
        f"array({', '.join(mean_exprs)})", f"array({', '.join(scale_exprs)})"
    ).first()
    return TerrainTypeModel(mean, scale, [])


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the best centroids of several k-means++ runs; fewer than ``k`` if there are too few distinct points."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (points[:, axis] - centroids[:, axis, None]) ** 2
            for axis in range(points.shape[1])
        )

    def fit_once() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=0)
        previous_labels = None
        labels = squared_distances(centroids).argmin(axis=0)
        while not np.array_equal(previous_labels, labels):
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
            previous_labels = labels
            labels = squared_distances(centroids).argmin(axis=0)
        return centroids

    return min(
        (fit_once() for _ in range(_N_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=0),
    )
