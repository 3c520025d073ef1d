"""The tile table schema and layout shared by all jobs that render, write or serve tiles."""

import uuid
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.formats.png import SIGNATURE
from hypsomap.functions.keys import ROW_KEY_SQL, band_sql
from hypsomap.grid import RASTER_SIDES, TILE_KEY, Grid
from hypsomap.runtime.broadcasts import broadcast_if_small
from hypsomap.sinks.table import Output, Table

# Lineage columns. Each is null unless the job that produced the tile populates it.
_LINEAGE_FIELDS = {
    "write_id": "bigint",
    "n_writes": "bigint",
    "n_pixels": "bigint",
    "checksum": "bigint",
    "n_cells": "int",
    "n_changed_cells": "int",
    "path": "string",
    "modified_at": "timestamp",
    "outcome": "string",
    "attempt": "int",
}


class TileTable(Table):
    """A table with one row per tile key, holding its ``png``, ``side``, ``written_at`` and a unique ``version_id``.

    Data is partitioned by *band* (a range of tile rows in one layer) and sorted by key, so lookups open few files
    and each layer can be overwritten independently. The ``mosaic`` commit metadata records the mosaic layer's grid
    and an ``id`` that changes whenever the layer is rendered from different sources.
    """

    def __init__(self, spark: SparkSession, path: str, arranged: bool = False):
        super().__init__(
            spark, path, ("band", *TILE_KEY), partition="band", arranged=arranged
        )

    @classmethod
    def of(
        cls, out: Output, name: str = "tiles", arranged: bool = False
    ) -> "TileTable":
        return cls(out.spark, out.folder(name), arranged)

    @property
    def mosaic(self) -> dict:
        return self.notes.get("mosaic", {})

    def grid(self, side: int | None = None, tile_size: int | None = None) -> Grid:
        """Return the stored mosaic's grid, which the arguments must match. If there is none, build one from them."""
        if not self.mosaic:
            return Grid(side or Grid.side, tile_size or Grid.tile_size)
        stored = Grid(*self.mosaic["grid"])
        if (side or stored.side, tile_size or stored.tile_size) != (
            stored.side,
            stored.tile_size,
        ):
            raise ValueError(
                f"the mosaic in {self.path} has side {stored.side} and tiles of {stored.tile_size} pixels"
            )
        return stored

    def mosaic_to_patch(self, grid: Grid) -> dict:
        """Validate that the mosaic can be patched on ``grid`` and return its metadata.

        A mosaic without metadata is assumed to use the default grid.
        """
        if self.mosaic.get("is_unfinished"):
            raise ValueError(
                f"the build of the mosaic in {self.path} must be finished first"
            )
        if grid != self.grid() and (self.mosaic or self.has_layer("mosaic")):
            raise ValueError(f"the mosaic in {self.path} is not drawn on {grid}")
        return self.mosaic or new_mosaic_metadata(grid)

    def has_layer(self, layer: str) -> bool:
        return self.exists and not self.layer(layer).isEmpty()

    def layer(self, layer: str) -> DataFrame:
        return self.read().filter(F.col("band").startswith(f"{layer}-"))

    def replace_layer(self, layer: str, tiles_df: DataFrame, **notes) -> "TileTable":
        """Overwrite one of the three layers with ``tiles_df``."""
        return self.replace_partitions(f"{layer}-", tiles_df, **notes)

    def complete(self, tiles_df: DataFrame) -> DataFrame:
        """Add missing table columns with default values. The default ``side`` depends on the tile's layer."""
        width = f"if(startswith(png, X'{SIGNATURE.hex()}'), try_cast(conv(hex(substr(png, 17, 4)), 16, 10) AS int), 0)"
        defaults = {
            "band": band_sql(),
            "row_key": ROW_KEY_SQL,
            "version_id": f"xxhash64({', '.join(TILE_KEY)}, {self.commit.number})",
            "written_at": "current_timestamp()",
            "side": f"""CASE layer WHEN 'cell' THEN if({width} IN {RASTER_SIDES}, {width}, {Grid.side})
                                   WHEN 'mosaic' THEN {self.grid().tile_size} ELSE {Grid.tile_size} END""",
            **{
                name: f"CAST(NULL AS {data_type})"
                for name, data_type in _LINEAGE_FIELDS.items()
            },
        }
        columns = tiles_df.columns
        return tiles_df.selectExpr(
            "*",
            *(
                f"{expr} AS {name}"
                for name, expr in defaults.items()
                if name not in columns
            ),
        )

    def _without_many(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Anti-join against the keys encoded as bitmaps, with 64 tile columns per word.

        Even the keys of a full map are then small enough to broadcast, which avoids shuffling images.
        """
        word = F.expr("shiftright(tile_x, 6)")
        bit = F.expr("shiftleft(1L, int(tile_x & 63))")
        join_keys = {
            **{f"_{name}": F.col(name) for name in self.key if name != "tile_x"},
            "_word": word,
        }
        bitmaps_df = (
            keys_df.withColumns(join_keys)
            .groupBy(*join_keys)
            .agg(F.bit_or(bit).alias("_bits"))
        )
        conditions = [
            *(F.col(name) == expr for name, expr in join_keys.items()),
            F.col("_bits").bitwiseAND(bit) != 0,
        ]
        return df.join(broadcast_if_small(bitmaps_df), conditions, "left_anti")


def new_mosaic_metadata(grid: Grid, **progress) -> dict:
    """Create mosaic metadata with a new ID, so earlier records of the layer's sources no longer apply."""
    return {"id": uuid.uuid4().hex, "grid": list(astuple(grid)), **progress}
