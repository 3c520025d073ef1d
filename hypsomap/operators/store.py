"""Query tile versions, validate writes and prepare upserts.

The latest row per key is always selected with an aggregation rather than a window function, so that the many
versions of a hot tile are reduced map-side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.functions.keys import (
    VALID_LAYER_SQL,
    VALID_LEVEL_SQL,
    ancestor_tiles,
    band_for_key,
    is_row_key,
)
from hypsomap.grid import TILE_KEY, TILE_POSITION
from hypsomap.operators.skew import Lookup
from hypsomap.operators.tiling import with_row_key
from hypsomap.runtime.session import get_parallelism

PNG_BYTES = "bigint(octet_length(png)) AS n_bytes"
VERSION_ORDER = "struct(written_at, version_id)"

# Nulls sort first, so on a timestamp tie a write takes precedence over a tile with no write_id.
WRITE_ORDER = "struct(written_at, write_id)"


def get_current_tiles(versions: DataFrame, *columns: str) -> DataFrame:
    """Return each key with the given columns or SQL expressions from its latest version."""
    return _get_latest_per_key(versions, "version_id", columns)


def get_latest_writes(accepted_writes: DataFrame, *columns: str) -> DataFrame:
    """Return each key with the given columns or SQL expressions from its latest write."""
    return _get_latest_per_key(accepted_writes, "write_id", columns)


def get_tile(versions: DataFrame, layer: str, z: int, y: int, x: int) -> DataFrame:
    """Return a key's current tile, if any. The filter is pushed down, and each task emits only its latest row."""
    key_versions = versions.filter(F.col("layer") == layer).filter(
        f"z = {z:d} AND tile_y = {y:d} AND tile_x = {x:d}"
    )
    if "band" in versions.columns:
        key_versions = key_versions.filter(F.col("band") == band_for_key(layer, y))
    return (
        with_row_key(key_versions)
        .orderBy(F.desc("written_at"), F.desc("version_id"))
        .limit(1)
    )


def validate_writes(writes: DataFrame) -> DataFrame:
    """Add each write's validation ``verdict`` and, if its ``row_key`` is well-formed, the parsed tile position."""
    position_exprs = (
        f"int(_parts[{index}]) AS {name}" for index, name in enumerate(TILE_POSITION)
    )
    return writes.withColumn(
        "_parts", F.when(is_row_key("row_key"), F.expr("split(row_key, '/')"))
    ).selectExpr(
        "* EXCEPT (_parts)",
        *position_exprs,
        f"""CASE WHEN coalesce(row_key, '') = '' THEN 'no_key'
                 WHEN _parts IS NULL THEN 'bad_key'
                 WHEN ({VALID_LAYER_SQL}) IS NOT TRUE THEN 'bad_layer'
                 WHEN coalesce(octet_length(png), 0) = 0 THEN 'no_image'
                 ELSE 'accepted' END AS verdict""",
    )


def split_valid_tiles(writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split writes into accepted and rejected rows. Image content is not validated."""
    validated = validate_writes(writes)
    return validated.filter("verdict = 'accepted'"), validated.filter(
        "verdict != 'accepted'"
    )


def get_accepted_writes(writes: DataFrame) -> DataFrame:
    return split_valid_tiles(writes)[0]


def get_writes_to_upsert(accepted_writes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return each key's latest write unless ``tiles`` is up to date. ``outcome`` marks it as an insert or update."""
    existing = tiles.selectExpr(*TILE_KEY, f"{WRITE_ORDER} AS held")
    return (
        get_latest_writes(accepted_writes, "write_id", "written_at", "png")
        .join(existing, list(TILE_KEY), "left")
        .filter(f"held IS NULL OR {WRITE_ORDER} > held")
        .selectExpr(
            "* EXCEPT (held)", "if(held IS NULL, 'inserted', 'updated') AS outcome"
        )
    )


def find_missing_ancestors(versions: DataFrame) -> DataFrame:
    """Return the missing ancestors of stored tiles, with their descendant and child counts."""
    keys = versions.filter(VALID_LEVEL_SQL).select(*TILE_KEY).distinct()
    return (
        keys.select("layer", F.inline(ancestor_tiles()))
        .groupBy(*TILE_KEY)
        .agg(
            F.expr("count(*) AS n_descendants"),
            F.expr("int(count_if(steps_up = 1)) AS n_children"),
            F.expr("min(steps_up) = 0 AS is_stored"),
        )
        .filter("NOT is_stored")
        .drop("is_stored")
    )


def _get_latest_per_key(
    df: DataFrame, id_column: str, columns: tuple[str, ...]
) -> DataFrame:
    """Return the latest row for each key, breaking ties by the highest ``id_column``.

    A direct aggregation shuffles one image per key from every task. With many tasks, the latest ids are therefore
    computed first without the images. If those ids can be broadcast, all other images are dropped before the shuffle.
    """
    sort_key = f"struct(written_at, {id_column})"
    has_images = "binary" in dict(df.selectExpr(*columns).dtypes).values()
    if has_images and df.rdd.getNumPartitions() > get_parallelism(df.sparkSession):
        latest_ids = (
            df.groupBy(*TILE_KEY)
            .agg(F.expr(f"max_by({id_column}, {sort_key}) AS {id_column}"))
            .select(id_column)
        )
        if (id_lookup := Lookup.of(latest_ids, [id_column])).is_small:
            df = id_lookup.join(df, id_column, "left_semi")
    return (
        df.selectExpr(
            *TILE_KEY, f"struct({', '.join(columns)}) AS tile", f"{sort_key} AS age"
        )
        .groupBy(*TILE_KEY)
        .agg(F.expr("max_by(tile, age) AS tile"))
        .selectExpr(*TILE_KEY, "tile.*")
    )
