"""End-to-end tests for the terrain jobs, from height files to results and output tables, on two cells in different blocks."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from hypsomap.plans import hydrology, overlays, quality
from hypsomap.sinks.table import Table
from tests.support import plain_terrain as plain
from tests.support.odd_tables import make_height_file_row, make_terrain
from tests.support.tables import write_tables

TOP, LEFT = 89 * 120, 179 * 120


@pytest.fixture(scope="module")
def altitudes():
    """Return altitudes for a strip of rough islands that crosses the cell boundary and is surrounded by sea."""
    land = (
        np.hstack([make_terrain(0, -1)[:, :120], make_terrain(0, 0)]) // 5 % 900 - 150
    )
    land += np.random.default_rng(6).integers(0, 90, land.shape)
    land[50:55, 116:125] = plain.VOID
    return np.pad(land[40:80, 90:150], ((40, 41), (90, 91)))


@pytest.fixture(scope="module")
def tables(altitudes, tmp_path_factory):
    files = [
        make_height_file_row("N00W001.hgt", 1, altitudes[:, :121]),
        make_height_file_row("N00E000.hgt", 1, altitudes[:, 120:]),
    ]
    return write_tables(tmp_path_factory.mktemp("islands"), raster_files=files)


@pytest.fixture(scope="module")
def world(altitudes):
    return {
        (TOP + y, LEFT + x): int(altitude)
        for (y, x), altitude in np.ndenumerate(altitudes[:120, :240])
    }


def _cell_name(pixel):
    return "N00W001" if pixel[1] < LEFT + 120 else "N00E000"


def _sum_by_cell(values):
    return {
        cell: sum(v for pixel, v in values.items() if _cell_name(pixel) == cell)
        for cell in ("N00W001", "N00E000")
    }


def test_landmasses(spark, tables, world):
    expected = {
        min(landmass): len(landmass)
        for landmass in plain.connected_components(plain.land_pixels(world))
    }
    assert {
        row[:2]: row.n_land
        for row in hydrology.label_landmasses(spark, tables).collect()
    } == expected


def test_basins(spark, tables, world, tmp_path):
    paths_by_endpoint = defaultdict(list)
    for path in plain.flow_paths(world):
        paths_by_endpoint[path[-1]].append(path)
    expected = [
        (
            *endpoint,
            world[endpoint],
            kind,
            len(paths),
            len({_cell_name(path[0]) for path in paths}),
            max(map(len, paths)) - 1,
        )
        for endpoint, paths in paths_by_endpoint.items()
        for kind in ["hollow" if world[endpoint] > 0 else "water"]
    ]
    assert sorted(
        hydrology.drainage_basins(spark, tables, str(tmp_path)).collect()
    ) == sorted(expected)
    assert Table(spark, tmp_path / "basins").read().selectExpr(
        "explode(pixels)"
    ).count() == len(plain.land_pixels(world))


def test_rivers(spark, tables, world):
    assert Counter(
        map(tuple, hydrology.river_network(spark, tables).collect())
    ) == Counter(plain.rivers(world, 30))


def test_floods(spark, tables, world):
    result = hydrology.flood_extent(spark, tables).collect()
    for rise in (10, 50, 200):
        low_pixels = {
            pixel for pixel, altitude in world.items() if 0 < altitude <= rise
        }
        flooded = dict.fromkeys(
            low_pixels
            & plain.bfs_distances(plain.water_pixels(world), low_pixels).keys(),
            1,
        )
        assert {
            row.cell: row.n_flooded for row in result if row.rise_m == rise
        } == _sum_by_cell(flooded)


def test_distances(spark, tables, world):
    distance_by_pixel = plain.bfs_distances(
        plain.water_pixels(world), plain.land_pixels(world)
    )
    result = hydrology.distance_to_water(spark, tables).collect()
    assert {row.cell: row.sum_steps for row in result} == _sum_by_cell(
        distance_by_pixel
    )


def test_depressions(spark, tables, world):
    spill_levels = plain.spill_levels(world)
    depths = {
        pixel: spill_levels[pixel] - altitude
        for pixel, altitude in plain.land_pixels(world).items()
    }
    result = hydrology.fill_depressions(spark, tables).collect()
    assert {row.cell: row.sum_depth for row in result} == _sum_by_cell(depths)


def test_voids(spark, tables, world):
    assert {
        row[:2]: row[3:] for row in quality.fill_voids(spark, tables).collect()
    } == plain.void_fills(world)


def test_prominence(spark, tables, world):
    expected = {
        pixel: saddle
        for pixel, saddle in plain.saddles(world).items()
        if world[pixel] - saddle >= 300
    }
    assert {
        row[:2]: row.saddle_altitude
        for row in overlays.peak_prominence(spark, tables).collect()
    } == expected


def test_contours_and_coastlines(spark, tables, world, tmp_path):
    contours = overlays.contour_segments(spark, tables).collect()
    assert sum(row.n_segments for row in contours) == len(
        list(plain.contour_segments(world, 500))
    )
    coastlines = overlays.trace_coastlines(spark, tables, str(tmp_path)).collect()
    n_segments = len(list(plain.contour_segments(world, 1)))
    assert sum(line.n_segments for line in coastlines) == n_segments
    assert Table(spark, tmp_path / "coastlines").read().count() == n_segments + len(
        coastlines
    )
