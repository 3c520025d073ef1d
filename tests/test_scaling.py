"""Tests for data skew handling and for avoiding redundant shuffles and scans in query plans."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hypsomap.operators.deliveries import get_current_rasters
from hypsomap.operators.skew import (
    Lookup,
    map_salted_cogroups,
    with_adjacent_values,
    with_nearest_value,
    with_running_totals,
    deduplicate_locally,
)
from hypsomap.operators.store import get_current_tiles
from hypsomap.operators.tiling import render_mosaic_tiles
from hypsomap.plans import hydrology, quality, serving, steps, store
from hypsomap.runtime.storage import get_shared_folder
from hypsomap.sources.tables import read_table
from tests.support.tables import march_timestamp, write_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and a few have a null key."""
    return spark.range(6000).selectExpr(
        "id",
        "nullif(if(id % 2 = 0, 0, id % 101), 100) AS key",
        "timestamp_seconds(id * 7919 % 50000 - 9000) AS at",
    )


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record the physical plan and resulting DataFrame of every checkpoint made during the test."""
    dataframe_cls, recorded = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        recorded.append(
            (df._jdf.queryExecution().sparkPlan().toString(), original_checkpoint(df))
        )
        return recorded[-1][1]

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return recorded


def test_non_broadcast_lookup_join_spreads_hot_key_across_tasks(
    spark, skewed, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    lookup = Lookup.of(
        spark.range(50).selectExpr("id AS key", "id * 10 AS value"), ["key"]
    )
    rows = (
        lookup.join(skewed, "id")
        .selectExpr("id", "key", "value", "spark_partition_id() AS task")
        .collect()
    )
    assert not lookup.is_small
    assert sorted(row.id for row in rows) == list(range(6000))
    assert all(
        row.value == (row.key * 10 if row.key in range(50) else None) for row in rows
    )
    assert max(sum(row.task == task for row in rows) for task in range(16)) < 6000 / 6


def test_salted_cogroups_bound_group_size_for_hot_key(spark, skewed):
    def count_rows(key, queries, lookup_rows):
        yield {
            "key": key["key"],
            "n_asked": len(queries),
            "n_subjects": len(lookup_rows),
        }

    lookup_df = spark.range(50).selectExpr("id AS key")
    groups = map_salted_cogroups(
        skewed,
        lookup_df,
        ["key"],
        "id",
        count_rows,
        "key long, n_asked int, n_subjects int",
        200,
    ).collect()
    assert (
        sum(group.n_asked for group in groups)
        == skewed.filter("key IS NOT NULL").count()
    )
    assert all(
        group.n_asked < 300 and group.n_subjects == (group.key < 50) for group in groups
    )


def test_local_deduplication_keeps_one_row_per_key_per_partition(spark):
    df = spark.range(6000, numPartitions=2).selectExpr("if(id % 2 = 0, -1, id) AS id")
    assert sorted(row.id for row in deduplicate_locally(df, "id").collect()) == [
        -1,
        -1,
        *range(1, 6000, 2),
    ]


@pytest.mark.parametrize("look_ahead", [False, True])
def test_nearest_value_matches_window_function_across_range_partitions(
    skewed, look_ahead, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    value_expr = "if(id % 997 < 3, id, NULL)"
    direction = "DESC" if look_ahead else "ASC"
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window = f"OVER (PARTITION BY key ORDER BY at {direction}, id {direction} {window_frame})"
    actual_df = with_nearest_value(
        skewed, "nearest", value_expr, ["key"], ["at", "id"], look_ahead
    )
    expected_df = skewed.selectExpr("*", f"last({value_expr}) IGNORE NULLS {window}")
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_hot_key_with_identical_timestamps_is_sorted_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    hot_key_df = spark.range(3000).selectExpr(
        "id", "0 AS key", "timestamp_seconds(0) AS at"
    )
    sorted_df = with_nearest_value(hot_key_df, "previous", "id", ["key"], ["at", "id"])
    assert (
        max(
            row["count"]
            for row in sorted_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1000
    )


@pytest.mark.parametrize("n_rows", [20, 6000])
def test_adjacent_values_match_lead_and_lag_for_any_partition_size(
    skewed, n_rows, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = skewed.filter(f"id < {n_rows}")
    window = "OVER (PARTITION BY key ORDER BY at, id)"
    actual_df = with_adjacent_values(
        df, "id", ["key"], ["at", "id"], following=1, earlier=-2
    )
    expected_df = df.selectExpr("*", f"lead(id) {window}", f"lag(id, 2) {window}")
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_running_totals_continue_across_range_partitions(skewed, as_if_large):
    df = skewed.selectExpr("id", "id % 2 AS half", "id % 7 AS size")
    totals = {"place": "1", "sum": "size"}
    actual_df = with_running_totals(
        df, [F.desc("size"), "id"], totals, ["half"], {"total": "size"}
    )
    running_window = "OVER (PARTITION BY half ORDER BY size DESC, id)"
    total_window = "OVER (PARTITION BY half)"
    expected_df = df.selectExpr(
        "*",
        f"row_number() {running_window}",
        f"sum(size) {running_window}",
        f"sum(size) {total_window}",
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_get_tile_pushes_down_key_predicates(spark, odd_tables, final_plan, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(store.get_tile(spark, odd_tables))
    assert all(
        f"EqualTo({term})" in plan
        for term in ("layer,mercator", "z,9", "tile_y,186", "tile_x,254")
    )


def test_large_store_filters_old_versions_with_broadcast_semi_join(
    spark, odd_tables, final_plan, configure
):
    def read_current_tiles():
        return get_current_tiles(read_table(spark, odd_tables, "stored_tiles"), "png")

    expected = sorted(read_current_tiles().collect())
    configure({"spark.sql.files.maxPartitionBytes": "10KB"})
    assert sorted(read_current_tiles().collect()) == expected
    assert re.search(
        r"BroadcastHashJoin \[version_id.*LeftSemi", final_plan(read_current_tiles())
    )


def test_small_request_log_checkpoints_only_requested_tiles(
    spark, odd_tables, tmp_path, checkpoints
):
    requests = [
        (
            request_id,
            march_timestamp(1),
            None,
            "mercator",
            "9",
            "186",
            str(254 + request_id % 2),
            1,
        )
        for request_id in range(10)
    ]
    write_rows(tmp_path / "log.parquet", "tile_requests", requests)
    source = {
        "tile_requests": f"{tmp_path}/log.parquet",
        "stored_tiles": f"{odd_tables}/stored_tiles.parquet",
    }
    assert steps.lookup_tiles(spark, source).filter("status = 200").count() == 10
    assert [df.count() for _, df in checkpoints if "png" in df.columns] == [2]


def test_large_request_log_is_deduplicated_once(
    spark, odd_tables, as_if_large, checkpoints, final_plan
):
    plans = [
        final_plan(steps.lookup_tiles(spark, odd_tables)),
        *(plan for plan, _ in checkpoints),
    ]
    assert (
        sum(
            bool(re.search(r"HashAggregate\(keys=\[[^]]*request_id", plan))
            for plan in plans
        )
        == 1
    )


def test_as_of_serving_scans_request_log_once(
    spark, odd_tables, checkpoints, final_plan
):
    plans = [
        final_plan(serving.serve_requests_as_of(spark, odd_tables)),
        *(plan for plan, _ in checkpoints),
    ]
    assert "".join(plans).count("FileScan parquet [request_id") == 1


def test_raster_content_is_scanned_at_most_once(
    spark, odd_tables, checkpoints, final_plan
):
    def count_content_scans(df):
        plans = [final_plan(df), *(plan for plan, _ in checkpoints)]
        return len(re.findall(r"FileScan parquet \[[^]]*content", "".join(plans)))

    assert (
        count_content_scans(
            get_current_rasters(read_table(spark, odd_tables, "raster_files"))
        )
        == 1
    )
    assert (
        count_content_scans(store.stale_tiles(spark, odd_tables))
        == count_content_scans(quality.raster_catalog(spark, odd_tables))
        == 0
    )


def test_fragments_are_shuffled_once(spark, odd_tables, final_plan):
    plan = final_plan(
        steps.merge_fragments(spark, odd_tables).selectExpr("size(points)")
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["z", "lat"]


def test_pyramid_holes_prunes_png_column(spark, odd_tables, final_plan):
    assert "png" not in final_plan(store.pyramid_holes(spark, odd_tables))


def test_zoom_levels_share_one_shuffle_and_superseded_files_are_not_shuffled(
    spark, odd_tables, final_plan
):
    plan = final_plan(
        render_mosaic_tiles(
            get_current_rasters(read_table(spark, odd_tables, "raster_files"))
        )
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["z", "lat"]
    assert plan.count("MapInArrow") == 1


def test_landmass_labeling_reuses_terrain_shuffle_for_both_passes(
    spark, odd_tables, final_plan
):
    plan = final_plan(hydrology.label_landmasses(spark, odd_tables))
    assert plan.count("MapInArrow") == 1 and "SinglePartition" not in plan


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
