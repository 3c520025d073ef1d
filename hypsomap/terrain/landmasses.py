"""Islands and continents, computed as the 4-connected components of land pixels."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.operators.windows import Window
from hypsomap.runtime.tasks import Columns
from hypsomap.terrain.graphs import (
    connected_components,
    factorize_node_ids,
    encode_pixel_id,
    decode_pixel_id,
)
from hypsomap.terrain.seams import BlockGrid, is_on_seam, outline


class _ConnectivityProblem:
    """Merges components across blocks. Each row links a seam pixel to ``first``, its component's lowest known ID."""

    summary = answer = ("pixel", "first")

    def condense(self, rows: Columns, span: int) -> Columns:
        ids, u, v = factorize_node_ids(rows["pixel"], rows["first"])
        seam_mask = is_on_seam(ids, span)
        return {
            "pixel": ids[seam_mask],
            "first": ids[connected_components(len(ids), u, v)[seam_mask]],
        }

    def solve(self, rows: Columns, boundary: Columns) -> Columns:
        ids, u, v = factorize_node_ids(
            *(np.concatenate([rows[name], boundary[name]]) for name in self.summary)
        )
        return {
            "pixel": rows["pixel"],
            "first": ids[connected_components(len(ids), u, v)[u[: len(rows["pixel"])]]],
        }


def find_landmasses(rasters: DataFrame, blocks: BlockGrid = BlockGrid()) -> DataFrame:
    """Return one row per landmass, keyed by its first pixel, with its size, maximum altitude and bounding box.

    Each cell pre-aggregates its part of a landmass into one row, so even a continent only needs those rows merged.
    """

    def summarise_block(window):
        label, first_pixel = _label_land_components(window)
        seam_mask = outline(window.closed > 0)
        return {
            "pixel": encode_pixel_id(**window.positions(seam_mask)),
            "first": first_pixel[label[seam_mask]],
        }

    def aggregate_cells(window, boundary):
        label, first_pixel = _label_land_components(window)
        gy, gx = decode_pixel_id(boundary["pixel"])
        first_pixel[label[gy - window.top, gx - window.left]] = boundary["first"]
        for origin, cell in window.cells():
            is_land = window.own[cell] > 0
            landmass_id = first_pixel[label[cell][is_land]]
            sort_idx = np.argsort(landmass_id, kind="stable")
            group_starts = np.flatnonzero(np.diff(landmass_id[sort_idx], prepend=-1))
            rows, columns = (coords[sort_idx] for coords in np.nonzero(is_land))
            yield {
                **dict(
                    zip(
                        ("gy", "gx"),
                        decode_pixel_id(landmass_id[sort_idx[group_starts]]),
                    )
                ),
                "n_land": np.diff(group_starts, append=len(sort_idx)),
                "max_altitude": np.maximum.reduceat(
                    window.own[cell][is_land][sort_idx], group_starts
                ),
                "max_gy": origin["gy"] + np.maximum.reduceat(rows, group_starts),
                "min_gx": origin["gx"] + np.minimum.reduceat(columns, group_starts),
                "max_gx": origin["gx"] + np.maximum.reduceat(columns, group_starts),
            }

    schema = "gy int, gx int, n_land bigint, max_altitude int, max_gy int, min_gx int, max_gx int"
    return (
        blocks.solve(
            rasters, _ConnectivityProblem(), summarise_block, aggregate_cells, schema
        )
        .groupBy("gy", "gx")
        .agg(
            F.expr("sum(n_land) AS n_land"),
            F.expr("int(count(*)) AS n_cells"),
            F.expr("max(max_altitude) AS max_altitude"),
            F.expr("max(max_gy) AS max_gy"),
            F.expr("min(min_gx) AS min_gx"),
            F.expr("max(max_gx) AS max_gx"),
        )
    )


def _label_land_components(window: Window) -> tuple[np.ndarray, np.ndarray]:
    """Return a component label for each land pixel in ``window.closed``, and the first pixel ID for each label.

    Pixels in a horizontal run of land are already connected, so the graph has one node per run.
    """
    is_land = window.closed > 0
    is_run_start = is_land.copy()
    is_run_start[:, 1:] &= ~is_land[:, :-1]
    run_id = is_run_start.cumsum().reshape(is_land.shape)
    is_overlap_start = (
        is_land[:-1] & is_land[1:] & (is_run_start[:-1] | is_run_start[1:])
    )
    label = connected_components(
        run_id[-1, -1] + 1, run_id[:-1][is_overlap_start], run_id[1:][is_overlap_start]
    )
    return label[run_id], np.append(
        -1, encode_pixel_id(**window.positions(is_run_start))
    )
