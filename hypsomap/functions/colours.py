"""Altitude-to-colour mapping.

A colour scheme is a list of gradient stops. It is available as a Column expression for pixel rows and as a
lookup table for whole rasters; both interpolate in exact integer arithmetic, so their results are identical.
"""

import functools
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from hypsomap.formats.png import OPAQUE
from hypsomap.grid import ABSENT, MAX_ALTITUDE, VOID, require_choice

Stops = tuple[tuple[int, int], ...]

# Standard colours, in order of increasing altitude.
WATER = 0x87CEFA
GREEN = 0x16640D
YELLOW = 0xF6F6A2
BROWN = 0x826628
ERROR = 0xFF4862

# Altitude bands and their inclusive upper bounds. The last band is unbounded.
BANDS = ("water", "low", "high", "error")
BREAKS = (0, 4000, MAX_ALTITUDE)

_CHANNEL_SHIFTS = (16, 8, 0)
_MAX_SAMPLE = np.iinfo(np.int16).max


def standard_stops(upper_band: str = "linear") -> Stops:
    """Return the standard colour scheme. With ``step``, the high band stays yellow until its last metre."""
    require_choice("upper_band", upper_band, "linear", "step")
    water_max, low_max, high_max = BREAKS
    step_stops = ((high_max - 1, YELLOW),) if upper_band == "step" else ()
    return (
        (water_max, WATER),
        (water_max, GREEN),
        (low_max, YELLOW),
        *step_stops,
        (high_max, BROWN),
        (high_max, ERROR),
    )


def band(altitude_col: str = "altitude", breaks: Sequence[int] = BREAKS) -> Column:
    """Return the band name for an altitude; null if the altitude is null."""
    cases = " ".join(
        f"WHEN {altitude_col} <= {bound} THEN '{name}'"
        for bound, name in zip(breaks, BANDS[:-1], strict=True)
    )
    return F.expr(
        f"CASE {cases} WHEN {altitude_col} IS NOT NULL THEN '{BANDS[-1]}' END"
    )


def band_indices(altitudes: np.ndarray) -> np.ndarray:
    """Return each altitude's index into ``BANDS``."""
    return sum((altitudes > bound).view(np.int8) for bound in BREAKS)


def argb_sql(altitude_col: str, stops: Stops) -> str:
    """Build SQL for the opaque colour of an altitude as a signed 32-bit ARGB value; null if the altitude is null.

    Each channel is linearly interpolated between stops and rounded half up. Altitudes outside the range are
    clamped to the outer stops, and two stops at the same altitude create a discontinuity just above it.
    """
    cases = [f"WHEN {altitude_col} <= {stops[0][0]} THEN {stops[0][1]}"]
    for (low, low_rgb), (high, high_rgb) in pairwise(stops):
        if high > low:
            channels = (
                f"(({low_rgb >> shift & 255}L * ({high}L - {altitude_col}) + {high_rgb >> shift & 255}L * ({altitude_col} - {low}L)"
                f" + {(high - low) // 2}) div {high - low}) * {1 << shift}"
                for shift in _CHANNEL_SHIFTS
            )
            cases.append(
                f"WHEN {altitude_col} <= {high} THEN int({' + '.join(channels)})"
            )
    cases.append(f"WHEN {altitude_col} IS NOT NULL THEN {stops[-1][1]}")
    return f"(CASE {' '.join(cases)} END - {1 << 24})"


def argb(altitude_col: str = "altitude", stops: Stops = standard_stops()) -> Column:
    """Return the colour of an altitude, as defined by ``argb_sql``."""
    return F.expr(argb_sql(altitude_col, stops))


@functools.lru_cache(maxsize=64)
def colour_table(stops: Stops) -> np.ndarray:
    """Build a lookup table of pixel values for every 16-bit altitude. Index 0 is transparent, for ``ABSENT``."""
    stop_altitudes, stop_colours = np.array(stops, np.int64).T
    altitudes = np.arange(ABSENT, _MAX_SAMPLE + 1)
    stop_indices = np.searchsorted(stop_altitudes, altitudes)
    lower = np.maximum(stop_indices - 1, 0)
    upper = np.minimum(stop_indices, len(stops) - 1)
    span = np.maximum(stop_altitudes[upper] - stop_altitudes[lower], 1)
    offset = np.clip(altitudes - stop_altitudes[lower], 0, span)
    table = np.full(len(altitudes), OPAQUE, np.int64)
    for shift in _CHANNEL_SHIFTS:
        channel = stop_colours >> shift & 255
        table |= (
            channel[lower] * (span - offset) + channel[upper] * offset + span // 2
        ) // span << shift + 8
    table[0] = 0
    return table.astype(np.uint32)


def colourise_altitudes(
    altitudes: np.ndarray, stops: Stops = standard_stops()
) -> np.ndarray:
    """Render 16-bit altitudes as an image, with ``ABSENT`` values transparent."""
    return colour_table(stops).take(np.subtract(altitudes, ABSENT, dtype=np.intp))


def colourise_samples(
    samples: np.ndarray, stops: Stops = standard_stops()
) -> np.ndarray:
    """Render raw samples as an opaque image, clamping them to the 16-bit range."""
    return colourise_altitudes(np.clip(samples, VOID, _MAX_SAMPLE), stops)
