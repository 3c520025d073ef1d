"""Compare rasters with neighbouring cells, previous deliveries and other sources."""

import hashlib
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.formats.samples import decode_raster, resample
from hypsomap.functions.cells import VALID_COORDINATES_SQL, cell_name
from hypsomap.functions.colours import band_indices
from hypsomap.functions.columns import union_with_source
from hypsomap.grid import VOID, Grid
from hypsomap.operators.deliveries import validate_files, locate_cells
from hypsomap.operators.patches import RASTER_COLUMNS
from hypsomap.operators.windows import NEIGHBOUR_OFFSETS_8
from hypsomap.runtime.storage import checkpoint
from hypsomap.runtime.tasks import map_groups, map_partitions, map_rows, derive_schema
from hypsomap.sources.folders import load_files

# Slices for a raster's edges, keyed by the (lat, lon) offset of the adjacent cell.
_EDGE_SLICES = {
    (1, 0): np.s_[0, :],
    (-1, 0): np.s_[-1, :],
    (0, -1): np.s_[:, 0],
    (0, 1): np.s_[:, -1],
}

_FILE_FIELDS = "cell string, path string, side int, content binary"
_CHANGE_SCHEMA = (
    "path string, cell string, previous_path string, same_bytes boolean,"
    " n_filled int, n_voided int, n_changed int, max_change int, net_change bigint"
)


def compare_seams(rasters: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Compare the two copies of each edge shared by adjacent cells. Only the edges are shuffled."""

    def extract_edges(raster):
        samples = resample(decode_raster(raster), grid.side).astype(np.int32)
        for (north, east), edge_slice in _EDGE_SLICES.items():
            yield {
                "seam_lat": 2 * raster["lat"] + north,
                "seam_lon": 2 * raster["lon"] + east,
                "edge": "east" if east else "south",
                "is_first": east > 0 or north < 0,
                "cell": raster["cell"],
                "samples": samples[edge_slice].copy(),
            }

    schema = "seam_lat int, seam_lon int, edge string, is_first boolean, cell string, samples array<int>"
    abs_diff_sql = f"if(least(u, v) > {VOID}, abs(u - v), NULL)"
    return (
        map_rows(rasters.select("cell", *RASTER_COLUMNS), extract_edges, schema)
        .groupBy("seam_lat", "seam_lon", "edge")
        .agg(
            F.expr("max_by(struct(cell, samples), is_first) AS a"),
            F.expr("min_by(struct(cell, samples), is_first) AS b"),
        )
        .filter("a.cell != b.cell")
        .selectExpr(
            "*",
            f"array_compact(zip_with(a.samples, b.samples, (u, v) -> {abs_diff_sql})) AS gaps",
            f"zip_with(a.samples, b.samples, (u, v) -> (u = {VOID}) != (v = {VOID})) AS one_void",
        )
        .selectExpr(
            "a.cell",
            "edge",
            "b.cell AS neighbour",
            "size(gaps) AS n_compared",
            "size(array_remove(gaps, 0)) AS n_different",
            "size(array_remove(one_void, false)) AS n_one_void",
            "array_max(gaps) AS max_gap",
        )
    )


def find_coverage_gaps(
    rasters: DataFrame, rejects: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Find missing cells that are adjacent to a delivered raster or named in the ``path`` of a rejected row."""

    def emit_neighbourhood(raster):
        samples = resample(decode_raster(raster), grid.side)
        for north, east in ((0, 0), *NEIGHBOUR_OFFSETS_8):
            edge_slice = _EDGE_SLICES.get((north, east))
            yield {
                "lat": raster["lat"] + north,
                "lon": raster["lon"] + east,
                "role": "neighbour" if north or east else "delivered",
                "n_land": (
                    np.count_nonzero(samples[edge_slice] > 0) if edge_slice else 0
                ),
            }

    rejected_cells = locate_cells(rejects, errors="drop").selectExpr(
        "lat", "lon", "'invalid' AS role", "0 AS n_land"
    )
    return (
        map_rows(
            rasters.select(*RASTER_COLUMNS),
            emit_neighbourhood,
            "lat int, lon int, role string, n_land int",
        )
        .filter(VALID_COORDINATES_SQL)
        .unionByName(rejected_cells)
        .groupBy("lat", "lon")
        .agg(
            F.expr("int(count_if(role = 'neighbour')) AS n_neighbours"),
            F.expr("int(sum(n_land)) AS n_land_edge"),
            F.expr("count_if(role = 'invalid') AS n_invalid_files"),
            F.expr("bool_or(role = 'delivered') AS is_delivered"),
        )
        .filter("NOT is_delivered")
        .select(
            cell_name().alias("cell"),
            "lat",
            "lon",
            "n_neighbours",
            "n_land_edge",
            "n_invalid_files",
        )
    )


def compare_redeliveries(files: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Compare each valid height file with the previous version for the same cell.

    The files are range-partitioned and sorted, so a heavily skewed cell is spread across the cluster and all
    content is shuffled once. Each partition compares consecutive files in a streaming pass, and emits its first
    and last files for comparison across partition boundaries.
    """

    def diff_files(old, new):
        old_samples, new_samples = (
            resample(decode_raster(file), grid.side).astype(np.int32)
            for file in (old, new)
        )
        delta = (new_samples - old_samples)[
            (old_samples != VOID) & (new_samples != VOID)
        ]
        return {
            "path": new["path"],
            "cell": new["cell"],
            "previous_path": old["path"],
            "same_bytes": old["content"] == new["content"],
            "n_filled": np.count_nonzero((old_samples == VOID) & (new_samples != VOID)),
            "n_voided": np.count_nonzero((old_samples != VOID) & (new_samples == VOID)),
            "n_changed": np.count_nonzero(delta),
            "max_change": abs(delta).max(initial=0),
            "net_change": delta.sum(),
        }

    def diff_partition(sorted_files):
        previous = None
        null_row = dict.fromkeys(("changes", "border", "old", "new"))
        for file in sorted_files:
            if previous is None:
                yield {**null_row, "border": file["range"], "new": file}
            elif previous["cell"] == file["cell"]:
                yield {**null_row, "changes": diff_files(previous, file)}
            previous = file
        if previous is not None:
            yield {**null_row, "border": previous["range"] + 1, "old": previous}

    sort_columns = ("cell", "modified_at", "path")
    partitioned_files = (
        load_files(validate_files(files).filter("reason IS NULL"))
        .select(cell_name().alias("cell"), "modified_at", "path", "side", "content")
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr("cell", "path", "side", "content", "spark_partition_id() AS range")
    )
    schema = f"changes struct<{_CHANGE_SCHEMA}>, border int, old struct<{_FILE_FIELDS}>, new struct<{_FILE_FIELDS}>"
    partition_results = checkpoint(
        map_partitions(partitioned_files, diff_partition, schema)
    )
    boundary_pairs = (
        partition_results.filter("border IS NOT NULL")
        .groupBy("border")
        .agg(F.expr("first(old, true) AS old"), F.expr("first(new, true) AS new"))
        .filter("old.cell = new.cell")
    )
    partition_diffs = partition_results.filter("border IS NULL").select("changes.*")
    return partition_diffs.union(
        map_rows(
            boundary_pairs,
            lambda pair: [diff_files(pair["old"], pair["new"])],
            _CHANGE_SCHEMA,
        )
    )


def merge_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge the current rasters of several named sources into one 16-bit raster per cell.

    Rasters are ranked by highest resolution (``side``), then by source order. The top-ranked raster is the base,
    and each of its voids is filled from the next source that has a value there.
    """
    source_names = list(sources)

    def merge_cell(cell, candidates):
        base, *fallbacks = sorted(
            candidates.to_pylist(),
            key=lambda raster: (-raster["side"], source_names.index(raster["source"])),
        )
        samples = decode_raster(base).astype(">i2")
        n_voids_before = np.count_nonzero(samples == VOID)
        for fallback in fallbacks:
            np.copyto(
                samples,
                resample(decode_raster(fallback), base["side"]).astype(np.int16),
                where=samples == VOID,
            )
        n_voids_after = np.count_nonzero(samples == VOID)
        counts = {
            "n_sources": len(candidates),
            "n_patched": n_voids_before - n_voids_after,
            "n_void": n_voids_after,
        }
        yield {**base, **counts, "content": samples.tobytes()}

    rasters = union_with_source(
        {name: df.select("cell", *RASTER_COLUMNS) for name, df in sources.items()}
    )
    schema = derive_schema(
        rasters, plus="n_sources int, n_patched bigint, n_void bigint"
    )
    return map_groups(rasters, ["cell"], merge_cell, schema)


def compare_sources(
    file_rasters: DataFrame, record_rasters: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Compare each cell's current height file with its current packed record, without downcasting the record."""

    def compare_cell(cell):
        if cell["content"] is None or cell["packed"] is None:
            verdict = "packed_only" if cell["content"] is None else "files_only"
            yield {
                **cell,
                "verdict": verdict,
                "n_different": None,
                "n_other_band": None,
            }
            return
        file_samples = resample(decode_raster(cell), grid.side)
        packed_samples = resample(
            decode_raster(cell, "packed", "packed_side"), grid.side
        )
        n_different = np.count_nonzero(file_samples != packed_samples)
        yield {
            **cell,
            "verdict": "different" if n_different else "equal",
            "n_different": n_different,
            "n_other_band": np.count_nonzero(
                band_indices(file_samples) != band_indices(packed_samples)
            ),
        }

    cells = file_rasters.select("cell", "path", "side", "content").join(
        record_rasters.selectExpr(
            "cell", "record_id", "side AS packed_side", "content AS packed"
        ),
        "cell",
        "full",
    )
    return map_rows(
        cells,
        compare_cell,
        "cell string, verdict string, path string, record_id bigint, n_different int, n_other_band int",
    )


def find_duplicate_rasters(rasters: DataFrame) -> DataFrame:
    """Find cells with land whose content duplicates another cell's, along with the earliest cell with that content.

    Only digests are shuffled, and the broadcast size is bounded by the number of cells on the globe.
    """

    def hash_raster(raster):
        if decode_raster(raster).max() > 0:
            yield {**raster, "sha256": hashlib.sha256(raster["content"]).hexdigest()}

    schema = "cell string, path string, modified_at timestamp, sha256 string"
    digests = checkpoint(
        map_rows(
            rasters.select("cell", "path", "modified_at", "side", "content"),
            hash_raster,
            schema,
        )
    )
    duplicate_digests = (
        digests.groupBy("sha256")
        .agg(
            F.expr("int(count(*)) AS n_cells"),
            F.expr("min_by(cell, struct(modified_at, path)) AS first_cell"),
        )
        .filter("n_cells > 1")
    )
    return digests.join(F.broadcast(duplicate_digests), "sha256").select(
        "cell", "path", "sha256", "n_cells", "first_cell"
    )
