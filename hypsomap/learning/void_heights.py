"""Impute a missing altitude as a weighted sum of the 24 neighbours in its 5 x 5 window."""

import functools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.grid import MAX_ALTITUDE, VOID, Grid
from hypsomap.operators.windows import NEIGHBOUR_OFFSETS_4, Window, Windows

_NEIGHBOUR_RADIUS = 2
_NEIGHBOUR_OFFSETS = [
    (y, x)
    for y in range(-_NEIGHBOUR_RADIUS, _NEIGHBOUR_RADIUS + 1)
    for x in range(-_NEIGHBOUR_RADIUS, _NEIGHBOUR_RADIUS + 1)
    if y or x
]
_SIDE_NEIGHBOUR_INDICES = [
    _NEIGHBOUR_OFFSETS.index(offset) for offset in NEIGHBOUR_OFFSETS_4
]

# One pixel in each 10 x 10 block is held out from training to evaluate the model.
_HIDDEN_EVERY, _HIDDEN_AT = 10, 3

_EXAMPLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class HeightModel:
    """Linear model over the neighbours' deviations from the baseline, the mean of the four side neighbours."""

    weights: list[float]

    def predict(self, windows: Windows) -> DataFrame:
        """Return ``baseline`` and ``predicted`` altitudes for voids and holdout pixels surrounded by plausible land."""
        weights = np.array(self.weights)

        def predict_window(window):
            is_land = _is_plausible_land(window.altitude)
            target_mask = (window.own == VOID) | window.shifted(
                0, 0, is_land & _holdout_mask(window)
            )
            target_mask &= _has_usable_neighbours(window, is_land)
            altitude, baseline, deviations = _build_examples(
                window.altitude.astype(float), _centre_indices(window, target_mask)
            )
            yield {
                **window.positions(target_mask),
                "altitude": np.ma.masked_equal(altitude.astype(np.int32), VOID),
                "baseline": baseline,
                "predicted": baseline + weights @ deviations,
            }

        return windows.map(
            predict_window,
            "gy int, gx int, altitude int, baseline double, predicted double",
        )


def build_terrain_windows(rasters: DataFrame, grid: Grid = Grid()) -> Windows:
    """Build terrain windows with the halo required for training and prediction."""
    return Windows.of(rasters, grid, halo=_NEIGHBOUR_RADIUS)


def fit_height_model(windows: Windows) -> HeightModel:
    """Fit weighted least squares over every 5 x 5 window of plausible land that contains no holdout pixel.

    Each example is normalised to roughly the same magnitude, so a spike or a corrupt cell has no more influence
    than a gentle hill. Executors sum the normal equations, and only those 625 values are collected to the driver.
    """
    n_variables = len(_NEIGHBOUR_OFFSETS) + 1

    def compute_gram_matrix(window):
        usable_mask = _is_plausible_land(window.altitude) & ~_holdout_mask(window)
        centres = _centre_indices(
            window,
            window.shifted(0, 0, usable_mask)
            & _has_usable_neighbours(window, usable_mask),
        )
        heights = window.altitude.astype(np.float32)
        partial_gram = np.zeros((n_variables, n_variables))
        for start in range(0, len(centres), _EXAMPLE_BATCH_SIZE):
            altitude, baseline, deviations = _build_examples(
                heights, centres[start : start + _EXAMPLE_BATCH_SIZE]
            )
            examples = np.vstack([deviations, altitude - baseline])
            examples /= np.sqrt(
                1 + np.square(deviations).mean(axis=0) + np.square(examples[-1])
            )
            partial_gram += examples @ examples.T
        yield {"term": np.arange(partial_gram.size), "product": partial_gram.ravel()}

    gram_entries = (
        windows.map(compute_gram_matrix, "term int, product double")
        .groupBy("term")
        .agg(F.sum("product"))
        .collect()
    )
    gram = np.zeros((n_variables, n_variables))
    for index, value in gram_entries:
        gram.flat[index] = value
    return HeightModel(
        np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=1e-6)[0].tolist()
    )


def _is_plausible_land(altitude: np.ndarray) -> np.ndarray:
    return (altitude > 0) & (altitude <= MAX_ALTITUDE)


def _holdout_mask(window: Window) -> np.ndarray:
    offsets = np.arange(len(window.altitude)) - window.halo
    row_mask, column_mask = (
        (start + offsets) % _HIDDEN_EVERY == _HIDDEN_AT
        for start in (window.top, window.left)
    )
    return row_mask[:, None] & column_mask


def _has_usable_neighbours(window: Window, usable_mask: np.ndarray) -> np.ndarray:
    return functools.reduce(
        np.logical_and,
        (window.shifted(*offset, usable_mask) for offset in _NEIGHBOUR_OFFSETS),
    )


def _centre_indices(window: Window, interior_mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.pad(interior_mask, window.halo))


def _build_examples(
    heights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each centre pixel's altitude, its baseline, and its neighbours' deviations from the baseline."""
    neighbour_heights = heights.take(
        centres + np.array([[dy * len(heights) + dx] for dy, dx in _NEIGHBOUR_OFFSETS])
    )
    baseline = neighbour_heights[_SIDE_NEIGHBOUR_INDICES].mean(axis=0)
    return heights.take(centres), baseline, neighbour_heights - baseline
