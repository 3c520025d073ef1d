"""Pixel-level operations on stored tiles. Invalid images are reported or skipped and never fail a job."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from hypsomap.formats import png
from hypsomap.grid import TILE_POSITION
from hypsomap.operators.patches import Patch, paste
from hypsomap.operators.tiling import (
    IMAGE_FIELDS,
    POSITION_FIELDS,
    TILE_PIECE_SCHEMA,
    with_layer_key,
    to_image_record,
)
from hypsomap.runtime.session import get_parallelism
from hypsomap.runtime.tasks import (
    map_groups,
    map_rows,
    derive_schema,
    repartition_for_compute,
)

_INSPECTION_FIELDS = "verdict string, width int, height int, n_pixels bigint, checksum bigint, n_colours int"
_EMPTY_INSPECTION = dict.fromkeys(
    ("width", "height", "n_pixels", "checksum", "n_colours")
)


def inspect_images(versions: DataFrame) -> DataFrame:
    """Replace each row's ``png`` and declared ``side`` with a ``verdict`` and image statistics.

    Images are shuffled only if the input has too few partitions to use the whole cluster.
    """

    def inspect_row(row):
        try:
            stats = _inspect_png(row["png"])
        except png.InvalidPngError:
            yield {
                **row,
                **_EMPTY_INSPECTION,
                "verdict": (
                    "damaged" if row["png"].startswith(png.SIGNATURE) else "not_png"
                ),
            }
        else:
            has_expected_size = stats["height"] == stats["width"] == row["side"]
            yield {
                **row,
                **stats,
                "verdict": "ok" if has_expected_size else "wrong_size",
            }

    # Counting partitions triggers the broadcasts of a table with upserts, so skip it when there are enough files.
    parallelism = get_parallelism(versions.sparkSession)
    if (
        len(versions.inputFiles()) < parallelism
        and versions.rdd.getNumPartitions() < parallelism
    ):
        versions = repartition_for_compute(versions, "version_id")
    return map_rows(
        versions,
        inspect_row,
        derive_schema(versions, without=["png", "side"], plus=_INSPECTION_FIELDS),
    )


def compare_images(pairs: DataFrame) -> DataFrame:
    """Replace each key's ``old_png`` and ``new_png`` with a ``verdict`` and the number of changed pixels."""

    def compare_pair(pair):
        verdict, n_changed = _diff_pngs(pair["old_png"], pair["new_png"])
        yield {**pair, "verdict": verdict, "n_changed": n_changed}

    schema = derive_schema(
        pairs, without=["old_png", "new_png"], plus="verdict string, n_changed bigint"
    )
    return map_rows(
        repartition_for_compute(pairs, *TILE_POSITION), compare_pair, schema
    )


def downsample_images(
    tiles: DataFrame, levels: Sequence[int] = (1, 2, 3), tile_size: int = 256
) -> DataFrame:
    """Downsample the valid full-resolution ``tiles`` into coarser mosaic tiles, each with its ``n_sources`` count."""

    def split_into_pieces(tile):
        image = png.decode_square(tile["png"], tile_size)
        if image is not None:
            patch = Patch(tile["tile_y"] * tile_size, tile["tile_x"] * tile_size, image)
            for z in levels:
                yield from patch.thin(1 << z).tile_pieces(z, tile_size)

    def render_tile(tile, pieces):
        image = paste(pieces, np.zeros((tile_size, tile_size), np.uint32), np.uint32)
        yield {**tile, **to_image_record(image), "n_sources": len(pieces)}

    sources = repartition_for_compute(
        tiles.select("tile_y", "tile_x", "png"), "tile_y", "tile_x"
    )
    schema = f"{POSITION_FIELDS}, {IMAGE_FIELDS}, n_sources int"
    return with_layer_key(
        map_groups(
            map_rows(sources, split_into_pieces, TILE_PIECE_SCHEMA),
            TILE_POSITION,
            render_tile,
            schema,
        ),
        "mosaic",
    )


def _inspect_png(content: bytes) -> dict:
    height, width = png.read_shape(content)
    totals = Counter()
    unique_colours = np.empty(0, np.uint32)
    top = 0
    for band in png.decode_bands(content):
        totals.update(png.compute_image_stats(band, top))
        pixels, top = band.ravel(), top + len(band)
        run_colours = np.append(pixels[1:][pixels[1:] != pixels[:-1]], pixels[0])
        unique_colours = np.union1d(
            unique_colours, run_colours[png.opaque_mask(run_colours)]
        )
    return {
        "height": height,
        "width": width,
        **totals,
        "n_colours": len(unique_colours),
    }


def _diff_pngs(old_png: bytes, new_png: bytes) -> tuple[str, int | None]:
    if old_png == new_png:
        return "same_bytes", 0
    try:
        if png.read_shape(old_png) != png.read_shape(new_png):
            return "incomparable", None
        band_pairs = zip(
            png.decode_bands(old_png), png.decode_bands(new_png), strict=True
        )
        n_changed = sum(
            np.count_nonzero(((old | new).astype(np.uint8) > 0) & (old != new))
            for old, new in band_pairs
        )
    except png.InvalidPngError:
        return "incomparable", None
    return "changed" if n_changed else "same_pixels", n_changed
