"""Tests for terrain analysis, using tiny cells so that paths cross many blocks and every level of the region hierarchy."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from hypsomap.grid import VOID, Grid
from hypsomap.terrain import flow, spill
from hypsomap.terrain.coastlines import compute_coastline_points
from hypsomap.terrain.contours import trace_contours
from hypsomap.terrain.distance import NO_DISTANCE, compute_water_distances
from hypsomap.terrain.landmasses import find_landmasses
from hypsomap.terrain.meshes import build_meshes
from hypsomap.terrain.prominence import find_prominent_peaks
from hypsomap.terrain.seams import BlockGrid
from hypsomap.terrain.voids import fill_voids
from tests.support import plain_terrain as plain

STEP = 6
GRID = Grid(side=STEP + 1, tile_size=8)
BLOCKS = BlockGrid(GRID, cells=1, fan_in=8)


def _make_landscapes():
    """Yield (first cell row, first cell column, altitudes) for rough, smooth, terraced and winding terrain."""
    rng = np.random.default_rng(5)
    y, x = np.mgrid[:72, :72]
    rough = rng.integers(-150, 700, (72, 72))
    rough[rng.random((72, 72)) < 0.03] = VOID
    rough[rng.random((72, 72)) < 0.01] = 9000
    rough[20:45, 27:50] = VOID
    yield 58, 122, rough
    smooth = (
        500
        + 600 * np.sin(y / 7) * np.cos(x / 5)
        + 300 * np.sin((x + y) / 11)
        + rng.integers(0, 60, (72, 72))
    )
    yield 122, 58, smooth.astype(int)
    yield 60, 186, rng.integers(0, 5, (48, 72)) * 45
    valley = (
        20 * y + 35 * abs(x - 36 - 9 * np.sin(y / 4)) + rng.integers(0, 70, (72, 72))
    )
    yield 122, 250, valley.astype(int)
    yield 58, 314, (
        900
        - 25 * np.hypot(y - 35, x - 35) * np.where(np.hypot(y - 35, x - 35) < 9, 3, 1.1)
    ).astype(int)
    maze = np.where((y % 2 == 0) | (x == np.where(y % 4 == 1, 11, 0)), 5, VOID)[:6, :12]
    maze[0, 0] = 0
    yield 0, 0, maze
    yield 178, 358, rng.integers(-100, 300, (12, 12))
    yield 10, 10, np.full((6, 6), VOID)
    yield 20, 20, np.full((6, 12), 40)


def _cell_name(pixel):
    lat = 89 - pixel[0] // STEP
    lon = pixel[1] // STEP - 180
    return f"{'S' if lat < 0 else 'N'}{abs(lat):02d}{'W' if lon < 0 else 'E'}{abs(lon):03d}"


@pytest.fixture(scope="module")
def cells():
    altitudes_by_cell = {}
    for top, left, altitudes in _make_landscapes():
        for row, column in np.ndindex(
            altitudes.shape[0] // STEP, altitudes.shape[1] // STEP
        ):
            if (top, left) != (58, 122) or (row * 5 + column * 3) % 11:
                altitudes_by_cell[top + row, left + column] = altitudes[
                    row * STEP :, column * STEP :
                ][:STEP, :STEP]
    return altitudes_by_cell


@pytest.fixture(scope="module")
def world(cells):
    return {
        (row * STEP + y, column * STEP + x): int(altitude)
        for (row, column), altitudes in cells.items()
        for (y, x), altitude in np.ndenumerate(altitudes)
    }


@pytest.fixture(scope="module")
def pixels_of(world):
    """Map each cell name to its global pixel coordinates, in row-major order."""
    pixels_by_cell = defaultdict(list)
    for pixel in sorted(world):
        pixels_by_cell[_cell_name(pixel)].append(pixel)
    return pixels_by_cell


@pytest.fixture(scope="module")
def rasters(spark, cells):
    rows = [
        (
            89 - row,
            column - 180,
            GRID.side,
            np.pad(altitudes, (0, 1), constant_values=7777).astype(">i2").tobytes(),
        )
        for (row, column), altitudes in cells.items()
    ]
    return spark.createDataFrame(rows, "lat int, lon int, side int, content binary")


def _row_counts(df):
    return Counter(map(tuple, df.collect()))


def test_landmasses_merge_across_cells(rasters, world):
    expected = [
        (
            *min(landmass),
            len(landmass),
            len({*map(_cell_name, landmass)}),
            max(map(world.get, landmass)),
            max(ys),
            min(xs),
            max(xs),
        )
        for landmass in plain.connected_components(plain.land_pixels(world))
        for ys, xs in [zip(*landmass)]
    ]
    assert _row_counts(find_landmasses(rasters, BLOCKS)) == Counter(expected)


def test_results_are_independent_of_block_size(rasters):
    large_blocks = BlockGrid(GRID, cells=5, fan_in=100)
    assert _row_counts(find_landmasses(rasters, large_blocks)) == _row_counts(
        find_landmasses(rasters, BLOCKS)
    )
    assert _row_counts(spill.fill_depressions(rasters, large_blocks)) == _row_counts(
        spill.fill_depressions(rasters, BLOCKS)
    )


def test_depressions_fill_to_spill_level(rasters, world, pixels_of):
    spill_levels = plain.spill_levels(world)
    result = spill.fill_depressions(rasters, BLOCKS).collect()
    assert sorted(row.cell for row in result) == sorted(pixels_of)
    assert any(row.max_depth for row in result)
    for row in result:
        pixels = pixels_of[row.cell]
        assert np.frombuffer(row.content, ">i2").tolist() == [
            spill_levels[p] if world[p] > 0 else world[p] for p in pixels
        ]
        depths = [spill_levels[p] - world[p] for p in pixels if world[p] > 0]
        expected_stats = (
            len(depths),
            np.count_nonzero(depths),
            max(depths, default=0),
            sum(depths),
        )
        assert (
            row.n_land,
            row.n_raised,
            row.max_depth,
            row.sum_depth,
        ) == expected_stats


def test_floods_only_low_land_connected_to_water(rasters, world, pixels_of):
    low_by_rise = {
        rise: {pixel for pixel, altitude in world.items() if 0 < altitude <= rise}
        for rise in (10, 90, 400)
    }
    flooded_by_rise = {
        rise: pixels & plain.bfs_distances(plain.water_pixels(world), pixels).keys()
        for rise, pixels in low_by_rise.items()
    }
    result = spill.simulate_flood(rasters, list(low_by_rise), BLOCKS).collect()
    assert len(result) == len(low_by_rise) * len(pixels_of)
    for row in result:
        flood_mask = [
            pixel in flooded_by_rise[row.rise_m] for pixel in pixels_of[row.cell]
        ]
        assert row.flooded == np.packbits(flood_mask).tobytes()
        assert (row.n_low, row.n_flooded) == (
            len(low_by_rise[row.rise_m].intersection(pixels_of[row.cell])),
            sum(flood_mask),
        )


def test_water_distances_match_bfs_over_land(rasters, world, pixels_of):
    distance_by_pixel = plain.bfs_distances(
        plain.water_pixels(world), plain.land_pixels(world)
    )
    result = compute_water_distances(rasters, BlockGrid(GRID, cells=2)).collect()
    assert sorted(row.cell for row in result) == sorted(
        {*map(_cell_name, plain.land_pixels(world))}
    )
    for row in result:
        distances = [
            distance_by_pixel.get(pixel, NO_DISTANCE) for pixel in pixels_of[row.cell]
        ]
        assert np.frombuffer(row.content, ">i4").tolist() == distances
        land_distances = [distance for distance in distances if distance > 0]
        assert row.n_land == sum(world[pixel] > 0 for pixel in pixels_of[row.cell])
        assert row.n_reached == len(land_distances)
        assert (row.max_steps, row.sum_steps) == (
            (max(land_distances), sum(land_distances))
            if land_distances
            else (None, None)
        )


def test_basins_group_pixels_by_flow_endpoint(rasters, world, pixels_of):
    paths_by_part = defaultdict(list)
    for path in plain.flow_paths(world):
        paths_by_part[_cell_name(path[0]), path[-1]].append(path)
    result = flow.compute_basin_parts(rasters, BLOCKS).collect()
    assert len(result) == len(paths_by_part)
    for row in result:
        paths = paths_by_part[row.cell, (row.end_gy, row.end_gx)]
        assert [pixels_of[row.cell][index] for index in row.pixels] == sorted(
            path[0] for path in paths
        )
        assert (row.n_land, row.max_steps) == (len(paths), max(map(len, paths)) - 1)
        assert row.altitude == world[row.end_gy, row.end_gx]


@pytest.mark.parametrize("min_upstream", [1, 12])
def test_flow_accumulation_and_stream_order_propagate_across_blocks(
    rasters, world, min_upstream
):
    expected = Counter(plain.rivers(world, min_upstream))
    assert max(river[3] for river in expected) >= 3
    assert _row_counts(flow.find_rivers(rasters, min_upstream, BLOCKS)) == expected


@pytest.mark.parametrize("least", [1, 300])
def test_prominence_uses_highest_saddle_across_blocks(rasters, world, least):
    expected = [
        (*p, world[p], saddle, world[p] - saddle)
        for p, saddle in plain.saddles(world).items()
    ]
    assert _row_counts(find_prominent_peaks(rasters, least, BLOCKS)) == Counter(
        peak for peak in expected if peak[-1] >= least
    )


@pytest.mark.parametrize(("size", "reach"), [(6, 4), (48, 128)])
def test_voids_are_filled_iteratively(rasters, world, size, reach):
    expected = [
        (*pixel, _cell_name(pixel), *fill)
        for pixel, fill in plain.void_fills(world).items()
    ]
    assert _row_counts(fill_voids(rasters, GRID, size, reach)) == Counter(expected)


def test_coastlines_are_complete_and_ordered(rasters, world):
    adjacency = defaultdict(list)
    for _, a, b in plain.contour_segments(world, 1):
        adjacency[a].append(b)
        adjacency[b].append(a)
    crossing_by_midpoint = {
        tuple(np.mean(crossing, axis=0)): crossing for crossing in adjacency
    }
    points_by_line = defaultdict(list)
    for point in compute_coastline_points(rasters, BLOCKS).collect():
        points_by_line[
            point.gy, point.gx, point.heading, point.n_segments, point.is_ring
        ].append(point)

    expected = {}
    for line in plain.connected_components(adjacency, adjacency.get):
        (start, end), degrees = min(line), [
            len(adjacency[crossing]) for crossing in line
        ]
        expected[
            *start,
            "east" if start[0] == end[0] else "south",
            sum(degrees) // 2,
            min(degrees) == 2,
        ] = line
    assert points_by_line.keys() == expected.keys()
    for line_key, points in points_by_line.items():
        assert sorted(point.point_no for point in points) == list(
            range(line_key[3] + 1)
        )
        path = [
            crossing_by_midpoint[point.y, point.x]
            for point in sorted(points, key=lambda point: point.point_no)
        ]
        assert set(path) == expected[line_key]
        assert all(b in adjacency[a] for a, b in pairwise(path))


def test_contour_segments_match_interpolated_crossings(rasters, world):
    def interpolate_crossing(crossing, level):
        a, b = crossing
        return np.add(a, (level - world[a]) / (world[b] - world[a]) * np.subtract(b, a))

    segment_lengths = defaultdict(list)
    for contour in range(500, 8001, 500):
        for (y, x), *endpoints in plain.contour_segments(world, contour):
            segment_lengths[y // 8, x // 8, contour].append(
                math.dist(
                    *(interpolate_crossing(end, contour - 0.5) for end in endpoints)
                )
            )
    result = trace_contours(rasters, grid=GRID).collect()
    assert len(result) == len(segment_lengths)
    for row in result:
        expected = segment_lengths[row.tile_y, row.tile_x, row.contour_m]
        assert (row.n_segments, row.length_px) == (
            len(expected),
            pytest.approx(sum(expected)),
        )
        actual = map(math.dist, zip(row.from_y, row.from_x), zip(row.to_y, row.to_x))
        assert sorted(actual) == pytest.approx(sorted(expected), abs=1e-5)


@pytest.fixture(scope="module")
def meshes(rasters):
    """Map each tile to its triangles, with vertices as (global row, global column, altitude)."""
    triangles_by_tile = {}
    for mesh in build_meshes(
        rasters, tolerance_m=120, levels=(0, 1, 2), grid=GRID
    ).collect():
        span = GRID.tile_size << mesh.z
        vertices = np.frombuffer(mesh.vertices, "<i4").reshape(-1, 3) + (
            mesh.tile_y * span,
            mesh.tile_x * span,
            0,
        )
        triangles_by_tile[mesh.z, mesh.tile_y, mesh.tile_x] = vertices[
            np.frombuffer(mesh.triangles, "<i4").reshape(-1, 3)
        ]
    return triangles_by_tile


def test_meshes_cover_known_terrain_within_tolerance(meshes, world):
    known_pixels = plain.known_pixels(world)
    area_by_level = Counter()
    count_by_level = Counter()
    for (z, _, _), triangles in meshes.items():
        for triangle in triangles:
            corners = np.column_stack([triangle[:, :2], np.ones(3)])
            area_by_level[z] -= np.linalg.det(corners) / 2
            count_by_level[z] += 1
            (top, left, _), (bottom, right, _) = triangle.min(axis=0), triangle.max(
                axis=0
            )
            pixels = np.array(
                [
                    (y, x, 1)
                    for y in range(top, bottom + 1)
                    for x in range(left, right + 1)
                ]
            )
            weights = pixels @ np.linalg.inv(corners)
            inside = weights.min(axis=1) > -1e-6
            expected_altitudes = [known_pixels[y, x] for y, x, _ in pixels[inside]]
            assert (
                abs(weights[inside] @ triangle[:, 2] - expected_altitudes).max()
                <= 120 * 2**z + 1e-3
            )
    n_squares = sum(
        {(y, x + 1), (y + 1, x), (y + 1, x + 1)} <= known_pixels.keys()
        for y, x in known_pixels
    )
    assert dict(area_by_level) == pytest.approx(dict.fromkeys((0, 1, 2), n_squares))
    assert 2 * n_squares > count_by_level[0] > count_by_level[1] > count_by_level[2]


def test_meshes_have_no_t_junctions_within_or_across_levels(meshes):
    """Overlapping axis-aligned edges must be identical within a level, and across levels on tile boundaries."""
    edges_by_unit_segment = defaultdict(set)
    for (z, _, _), triangles in meshes.items():
        for triangle in triangles.tolist():
            for a, b in map(
                sorted, pairwise([*map(tuple, triangle), tuple(triangle[0])])
            ):
                for fixed_axis, varying_axis in ((0, 1), (1, 0)):
                    if a[fixed_axis] == b[fixed_axis]:
                        scope = (
                            "outline"
                            if a[fixed_axis] % (GRID.tile_size << z) == 0
                            else z
                        )
                        for position in range(a[varying_axis], b[varying_axis]):
                            edges_by_unit_segment[
                                scope, fixed_axis, a[fixed_axis], position
                            ].add((a, b))
    assert {len(edges) for edges in edges_by_unit_segment.values()} == {1}
