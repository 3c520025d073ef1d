"""Compare viewsheds and route profiles with per-pixel reference implementations, using cells where four blocks meet."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from hypsomap.grid import VOID
from hypsomap.plans import altitudes, overlays
from hypsomap.plans._inputs import terrain
from hypsomap.runtime.storage import checkpoint
from hypsomap.sinks.table import Table
from hypsomap.terrain import viewsheds
from tests.support.odd_tables import make_height_file_row, make_terrain
from tests.support.tables import march_timestamp, write_tables

CELLS = {"N02W001": (2, -1), "N02E000": (2, 0), "N01E000": (1, 0), "N01E001": (1, 1)}


@pytest.fixture(scope="module")
def rasters():
    rng = np.random.default_rng(5)
    samples = {
        name: make_terrain(*corner) // 9 + rng.integers(0, 60, (121, 121))
        for name, corner in CELLS.items()
    }
    for raster in samples.values():
        raster[rng.random(raster.shape) < 0.05] = VOID
    samples["N02E000"][115, 2:4], samples["N02E000"][110, 5], samples["N01E001"][:] = (
        1100,
        9000,
        0,
    )
    return samples


@pytest.fixture(scope="module")
def known(rasters):
    return {
        ((89 - CELLS[name][0]) * 120 + row, (CELLS[name][1] + 180) * 120 + column): int(
            altitude
        )
        for name, raster in rasters.items()
        for (row, column), altitude in np.ndenumerate(raster[:120, :120])
        if altitude != VOID
    }


def _files(rasters):
    return [make_height_file_row(name, 1, raster) for name, raster in rasters.items()]


def _line_offsets(dy, dx):
    n_steps = max(abs(dy), abs(dx))
    return [
        (math.floor(k * dy / n_steps + 0.5), math.floor(k * dx / n_steps + 0.5))
        for k in range(1, n_steps + 1)
    ]


def test_viewsheds_match_line_of_sight_reference(spark, rasters, known, tmp_path):
    expected, mast_counts = [], Counter()
    for name, (lat, lon) in list(CELLS.items())[:3]:
        cell_pixels = (
            pixel
            for pixel in known
            if (pixel[0] // 120, pixel[1] // 120) == (89 - lat, lon + 180)
        )
        gy, gx = min(
            (pixel for pixel in cell_pixels if known[pixel] <= 8000),
            key=lambda pixel: (-known[pixel], pixel),
        )
        heights = {
            (dy, dx): known[gy + dy, gx + dx]
            - 0.0674 * (dy**2 + (dx * math.cos(math.radians(90 - gy / 120))) ** 2)
            for dy, dx in itertools.product(range(-20, 21), repeat=2)
            if 0 < dy**2 + dx**2 <= 400 and (gy + dy, gx + dx) in known
        }
        observer_altitude = known[gy, gx] + 30
        visible_pixels = [
            (gy + dy, gx + dx)
            for (dy, dx), height in heights.items()
            if not any(
                heights.get(offset, -math.inf)
                > observer_altitude
                + (height - observer_altitude) * k / max(abs(dy), abs(dx))
                for k, offset in enumerate(_line_offsets(dy, dx)[:-1], 1)
            )
        ]
        expected.append(
            (name, gy, gx, known[gy, gx], len(heights), len(visible_pixels))
        )
        mast_counts.update(visible_pixels)
    tables = write_tables(tmp_path / "in", raster_files=_files(rasters))
    assert sorted(
        overlays.summit_viewsheds(spark, tables, str(tmp_path), reach=20).collect()
    ) == sorted(expected)
    assert {
        row[:2]: row.n_masts
        for row in Table(spark, tmp_path / "visible_pixels").read().collect()
    } == mast_counts


def _flat_raster_with_peak(row, column, base_altitude=0, peak=1):
    raster = np.full((121, 121), base_altitude)
    raster[row, column] = peak
    return raster


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("reach", [0, 1, 5])
def test_mast_counts_for_overlapping_adjacent_and_empty_viewsheds(
    spark, tmp_path, reach
):
    peaks = {
        "N02W001": (119, 119),
        "N02E000": (119, 0),
        "N01W001": (0, 117),
        "N01E000": (0, 0),
    }
    rasters = {name: _flat_raster_with_peak(*peak) for name, peak in peaks.items()}
    files = _files(
        {
            **rasters,
            "again/N02E000": rasters["N02E000"],
            "N89W180": _flat_raster_with_peak(0, 0, VOID),
        }
    )
    tables = write_tables(tmp_path / "in", raster_files=[*files, files[0], (None,) * 4])
    masts = {
        mast.cell: mast
        for mast in overlays.summit_viewsheds(
            spark, tables, str(tmp_path), reach=reach
        ).collect()
    }
    offsets_in_range = [
        (dy, dx)
        for dy, dx in itertools.product(range(-5, 6), repeat=2)
        if 0 < dy**2 + dx**2 <= reach**2
    ]
    assert {name: mast.n_visible for name, mast in masts.items()} == dict.fromkeys(
        peaks, len(offsets_in_range)
    ) | {"N89W180": 0}
    mast_counts = Counter(
        (masts[name].gy + dy, masts[name].gx + dx)
        for name in peaks
        for dy, dx in offsets_in_range
    )
    written_rows = Table(spark, tmp_path / "visible_pixels").read().collect()
    assert sorted(written_rows) == sorted(
        (*pixel, count) for pixel, count in mast_counts.items()
    )


def test_unobstructed_viewshed_shuffles_row_runs_instead_of_pixels(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    tables = write_tables(
        tmp_path,
        raster_files=_files({"N00E000": _flat_raster_with_peak(60, 60, peak=8000)}),
    )
    masts_df = checkpoint(
        viewsheds.compute_summit_viewsheds(terrain(spark, tables), 30, 50)
    )
    pixels_df = viewsheds.visible_pixels(masts_df, 50)
    assert len(pixels_df.collect()) == masts_df.first().n_targets == 7844
    plan_node = pixels_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    # The mast's own pixel splits one of the 101 raster rows into two runs.
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() == 102


@pytest.mark.usefixtures("as_if_large")
def test_route_profiles_match_reference_across_blocks_voids_and_gaps(
    spark, rasters, known, tmp_path
):
    centres = (
        np.random.default_rng(6).uniform((0.5, -1.5), (3.5, 2.5), (40, 2)).tolist()
    )
    centres += [
        [2.0, 0.0],
        [2.0, 0.0],
        [2.0, -180.0],
        [2.0, 180.0],
        [-90.0, 0.0],
        [90.0, 0.0],
        [2.01, -0.01],
    ]
    viewports = [
        (
            i,
            march_timestamp(1, hours=i // 2),
            int(i > 9),
            "mosaic",
            *centre,
            0,
            9,
            9,
            False,
        )
        for i, centre in enumerate(centres)
    ]
    ignored_viewports = [
        viewports[3],
        (98, march_timestamp(1), None, *viewports[0][3:]),
        (99, march_timestamp(1, hours=1), 0, "cell", *viewports[0][4:]),
    ]
    points = [
        (math.floor((90 - lat) * 120 + 0.5), math.floor((lon + 180) * 120 + 0.5))
        for lat, lon in centres
    ]
    expected = []
    for viewport_id in set(range(1, len(points))) - {10}:
        (gy, gx), (to_y, to_x) = points[viewport_id - 1 : viewport_id + 1]
        profile = [
            known.get((gy + dy, gx + dx))
            for dy, dx in [(0, 0), *_line_offsets(to_y - gy, to_x - gx)]
        ]
        valid_altitudes = [altitude for altitude in profile if altitude is not None]
        deltas = [
            after - before
            for before, after in itertools.pairwise(profile)
            if None not in (before, after)
        ]
        min_max = min(valid_altitudes, default=None), max(valid_altitudes, default=None)
        ascent_descent = sum(max(delta, 0) for delta in deltas), sum(
            max(-delta, 0) for delta in deltas
        )
        expected.append(
            (
                viewport_id,
                viewport_id - 1,
                len(profile),
                len(valid_altitudes),
                *min_max,
                *ascent_descent,
            )
        )
    tables = write_tables(
        tmp_path, raster_files=_files(rasters), viewports=viewports + ignored_viewports
    )
    assert sorted(altitudes.route_profiles(spark, tables).collect()) == sorted(expected)
