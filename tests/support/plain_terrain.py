"""Per-pixel reference implementations of terrain analysis, using a dict of world (y, x) position to altitude."""

import heapq
import math
from collections import Counter, defaultdict
from fractions import Fraction

VOID = -32768


def beside(pixel):
    y, x = pixel
    return [(y - 1, x), (y, x - 1), (y, x + 1), (y + 1, x)]


def eight_neighbours(pixel):
    return [
        (pixel[0] + dy, pixel[1] + dx)
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
        if dy or dx
    ]


def known_pixels(altitudes):
    return {
        pixel: altitude for pixel, altitude in altitudes.items() if altitude != VOID
    }


def land_pixels(altitudes):
    return {pixel: altitude for pixel, altitude in altitudes.items() if altitude > 0}


def water_pixels(altitudes):
    return known_pixels(altitudes).keys() - land_pixels(altitudes).keys()


def bfs_distances(sources, allowed, neighbours=beside):
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in neighbours(node):
            if neighbour in allowed and neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def connected_components(nodes, neighbours=beside):
    unvisited = set(nodes)
    while unvisited:
        component = set(bfs_distances([min(unvisited)], unvisited, neighbours))
        unvisited -= component
        yield component


def spill_levels(altitudes):
    known = known_pixels(altitudes)
    queue = [
        (a, p)
        for p, a in known.items()
        if a <= 0 or any(neighbour not in known for neighbour in eight_neighbours(p))
    ]
    heapq.heapify(queue)
    levels = {}
    while queue:
        level, pixel = heapq.heappop(queue)
        if pixel not in levels:
            levels[pixel] = level
            for neighbour in eight_neighbours(pixel):
                if neighbour in known:
                    heapq.heappush(queue, (max(level, known[neighbour]), neighbour))
    return levels


def flow_targets(altitudes):
    known, targets = known_pixels(altitudes), {}
    for pixel, altitude in land_pixels(altitudes).items():
        squared_slopes = {
            neighbour: Fraction(
                (altitude - known[neighbour]) ** 2,
                1 if neighbour in beside(pixel) else 2,
            )
            for neighbour in eight_neighbours(pixel)
            if known.get(neighbour, altitude) < altitude
        }
        if squared_slopes:
            targets[pixel] = max(squared_slopes, key=squared_slopes.get)
    return targets


def flow_paths(altitudes):
    targets = flow_targets(altitudes)
    for pixel in land_pixels(altitudes):
        path = [pixel]
        while path[-1] in targets:
            path.append(targets[path[-1]])
        yield path


def rivers(altitudes, min_upstream):
    targets = flow_targets(altitudes)
    accumulation = Counter(pixel for path in flow_paths(altitudes) for pixel in path)
    inflow_orders = defaultdict(list)
    for pixel in sorted(land_pixels(altitudes), key=altitudes.get, reverse=True):
        if accumulation[pixel] >= min_upstream:
            max_order = max(inflow_orders[pixel], default=1)
            strahler_order = max_order + (inflow_orders[pixel].count(max_order) > 1)
            inflow_orders[targets.get(pixel)].append(strahler_order)
            yield *pixel, accumulation[pixel], strahler_order, *targets.get(
                pixel, (None, None)
            )


def saddles(altitudes):
    land = {
        pixel: altitude for pixel, altitude in altitudes.items() if 0 < altitude <= 8000
    }

    def find_saddle_altitude(start):
        queue, visited = [(-land[start], start)], {start}
        while queue:
            neg_min_altitude, pixel = heapq.heappop(queue)
            if (-land[pixel], pixel) < (-land[start], start):
                return -neg_min_altitude
            for neighbour in eight_neighbours(pixel):
                if neighbour in land and neighbour not in visited:
                    visited.add(neighbour)
                    heapq.heappush(
                        queue, (max(neg_min_altitude, -land[neighbour]), neighbour)
                    )
        return 0

    return {pixel: find_saddle_altitude(pixel) for pixel in land}


def void_fills(altitudes):
    values, fills, iteration = known_pixels(altitudes), {}, 0
    while True:
        iteration += 1
        neighbour_values = {
            p: [values[n] for n in eight_neighbours(p) if n in values]
            for p in altitudes.keys() - values.keys()
        }
        filled = {
            p: math.floor(Fraction(sum(v), len(v)) + Fraction(1, 2))
            for p, v in neighbour_values.items()
            if v
        }
        if not filled:
            return {**dict.fromkeys(neighbour_values, (None, None)), **fills}
        values.update(filled)
        fills.update(
            {pixel: (altitude, iteration) for pixel, altitude in filled.items()}
        )


def contour_segments(altitudes, threshold):
    """Yield each marching-squares segment as its square and two crossed edges, each a pair of pixels."""
    known = known_pixels(altitudes)
    for y, x in known:
        corners = [(y, x), (y, x + 1), (y + 1, x + 1), (y + 1, x)]
        if all(corner in known for corner in corners):
            high_corners = [corner for corner in corners if known[corner] >= threshold]
            edges = zip(corners, corners[1:] + corners[:1])
            crossings = [
                tuple(sorted((a, b)))
                for a, b in edges
                if (a in high_corners) != (b in high_corners)
            ]
            if len(crossings) == 2:
                yield (y, x), *crossings
            elif crossings:
                yield from (
                    (
                        (y, x),
                        *(crossing for crossing in crossings if corner in crossing),
                    )
                    for corner in high_corners
                )
