"""Validate approximate aggregations and ML models against exact counts and held-out data."""

import itertools
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from hypsomap.definitions import with_shared_ctes
from hypsomap.grid import TILE_KEY
from hypsomap.learning.altitude_classes import find_optimal_breaks
from hypsomap.learning.saving import load_model
from hypsomap.learning.terrain_types import (
    MEASURES,
    TerrainTypeModel,
    fit_terrain_types,
)
from hypsomap.learning.void_heights import HeightModel
from hypsomap.operators.presence import (
    probe_bloom_filter,
    get_required_block_count,
    build_bloom_filter,
)
from hypsomap.plans import learning, serving, traffic
from tests.support import plain_terrain as plain
from tests.support.odd_tables import make_height_file_row, make_terrain
from tests.support.tables import (
    assert_same_rows,
    march_timestamp,
    read_rows,
    run_sql,
    write_tables,
)


def _run_query(tables, query):
    return run_sql(tables, with_shared_ctes(query))


def _group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


@pytest.fixture(scope="module", params=["odd_tables", "sample_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def requests(tables):
    return _run_query(
        tables, "SELECT * FROM answered_requests ORDER BY requested_at, request_id"
    ).to_pylist()


@pytest.fixture(scope="module")
def world(tables):
    gy, gx, altitude = (
        _run_query(tables, "SELECT gy, gx, altitude FROM world").to_pydict().values()
    )
    return dict(zip(zip(gy, gx), altitude))


def test_approx_visitor_counts_are_within_tolerance(spark, tables, requests):
    requests_by_key = _group_rows(
        (request for request in requests if request["keyed"]), *TILE_KEY
    )
    estimates = traffic.approx_tile_visitors(spark, tables).collect()
    assert {row[:4]: row.n_requests for row in estimates} == {
        key: len(group) for key, group in requests_by_key.items()
    }
    for row in estimates:
        exact_count = len(
            {request["visitor_id"] for request in requests_by_key[row[:4]]} - {None}
        )
        assert abs(row.n_visitors - exact_count) <= 0.05 * exact_count


def test_approx_latency_percentiles_are_within_rank_tolerance(spark, tables, requests):
    timed_requests = (
        request
        for request in requests
        if request["elapsed_ms"] is not None and request["elapsed_ms"] >= 0
    )
    groups = _group_rows(timed_requests, "request_date", "layer", "status")
    estimates = traffic.approx_lookup_latency(spark, tables).collect()
    assert {row[:3]: row.n_requests for row in estimates} == {
        key: len(group) for key, group in groups.items()
    }
    for row in estimates:
        latencies = np.array([request["elapsed_ms"] for request in groups[row[:3]]])
        for percentile, value in zip((50, 95, 99), row[4:], strict=True):
            assert value in latencies
            assert (
                100 * np.mean(latencies < value) - 0.5
                <= percentile
                <= 100 * np.mean(latencies <= value) + 0.5
            )


def test_bloom_filter_has_no_false_negatives(spark, tables, requests):
    stored_by_key = _group_rows(read_rows(tables, "stored_tiles"), *TILE_KEY)
    requests_by_key = _group_rows(
        (request for request in requests if request["keyed"]), *TILE_KEY
    )
    results = serving.tile_presence_filter(spark, tables).collect()
    assert {row[:4]: row.n_requests for row in results} == {
        key: len(group) for key, group in requests_by_key.items()
    }
    assert all(row.maybe_stored for row in results if row[:4] in stored_by_key)
    assert sum(row.maybe_stored for row in results if row[:4] not in stored_by_key) <= 3
    assert all(row.summary_bytes <= 4 * len(stored_by_key) + 1024 for row in results)


def test_bloom_filter_has_low_false_positive_rate_at_scale(spark):
    keys_df = spark.range(200_000).selectExpr(
        "'mosaic' AS layer", "0 AS z", "id div 500 AS tile_y", "id % 500 AS tile_x"
    )
    n_blocks = get_required_block_count(100_000)
    probed_df = probe_bloom_filter(
        keys_df, build_bloom_filter(keys_df.where("tile_x < 250"), n_blocks), n_blocks
    )
    counts = dict(
        probed_df.where("maybe_stored")
        .groupBy(probed_df.tile_x < 250)
        .count()
        .collect()
    )
    assert counts[True] == 100_000 and counts.get(False, 0) < 100


def test_optimal_breaks_match_brute_force_search():
    rng = np.random.default_rng(2)
    values = np.sort(rng.choice(8000, 150, replace=False))
    weights = rng.integers(1, 30, 150) ** 4

    def weighted_sse(breaks):
        segments = zip(np.split(values, breaks), np.split(weights, breaks))
        return sum(
            weight @ (value - value @ weight / weight.sum()) ** 2
            for value, weight in segments
        )

    assert weighted_sse(find_optimal_breaks(values, weights, 3)[1:]) == min(
        map(weighted_sse, itertools.combinations(range(1, 150), 2))
    )
    assert find_optimal_breaks(values[:5], weights[:5], 8) == [0, 1, 2, 3, 4]


def test_altitude_class_stats_match_member_pixels(spark, tables, world):
    land_altitudes = np.array(
        [altitude for altitude in world.values() if 0 < altitude <= 8000]
    )
    classes = sorted(learning.learn_palette_breaks(spark, tables).collect())
    assert [row.class_no for row in classes] == list(range(1, 9))
    assert all(
        lower.max_altitude < upper.min_altitude
        for lower, upper in itertools.pairwise(classes)
    )
    assert sum(row.n_land for row in classes) == len(land_altitudes)
    for row in classes:
        members = land_altitudes[
            (land_altitudes >= row.min_altitude) & (land_altitudes <= row.max_altitude)
        ]
        assert row[1:] == (
            members.min(),
            members.max(),
            len(members),
            pytest.approx(members.mean()),
        )


def _reference_kmeans_error(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
    for _ in range(50):
        distances = ((points[:, None] - centroids) ** 2).mean(axis=2)
        labels = distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return distances.min(axis=1).mean()


def test_terrain_clusters_are_compact_ordered_and_persisted(spark, tables, tmp_path):
    labelled_df = learning.cluster_terrain_types(spark, tables, str(tmp_path))
    patches = labelled_df.toArrow()
    features_query = """
        SELECT w.gy // 12 AS block_y, w.gx // 12 AS block_x, avg(w.altitude) AS mean_altitude,
               max(w.altitude) - min(w.altitude) AS relief,
               avg(abs(e.altitude - w.altitude)) FILTER (w.gx % 12 < 11) AS roughness
        FROM world w LEFT JOIN world e ON e.gy = w.gy AND e.gx = w.gx + 1
        GROUP BY 1, 2 HAVING min(w.altitude) > 0 AND max(w.altitude) <= 8000"""
    assert_same_rows(patches, _run_query(tables, features_query))

    features = np.log1p(np.column_stack([patches[name] for name in MEASURES]))
    features, labels = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), patches["terrain_type"].to_numpy()
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(6)])
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.99
    )
    unexplained_variance = np.mean((features - centroids[labels]) ** 2)
    assert unexplained_variance <= 1.05 * min(
        _reference_kmeans_error(features, seed) for seed in range(10)
    )
    assert len(features) < 1000 or unexplained_variance <= 0.25
    assert np.all(
        np.diff(
            [
                patches["mean_altitude"].to_numpy()[labels == label].mean()
                for label in range(6)
            ]
        )
        > 0
    )

    model = load_model(spark, f"{tmp_path}/model", TerrainTypeModel)
    assert_same_rows(model.label(labelled_df.drop("terrain_type")).toArrow(), patches)


def test_clustering_handles_fewer_distinct_patches_than_clusters(spark):
    patches_df = spark.createDataFrame(
        [(900.0, 0, 0.0), (5.0, 0, 0.0), (900.0, 0, 0.0)], list(MEASURES)
    )
    assert [
        row.terrain_type
        for row in fit_terrain_types(patches_df).label(patches_df).collect()
    ] == [1, 0, 1]


def test_height_model_outperforms_neighbour_mean_baseline(spark, tables, world):
    def is_land(pixel):
        return 0 < world.get(pixel, 0) <= 8000

    def is_surrounded_by_land(y, x):
        return all(
            is_land((y + dy, x + dx))
            for dy in range(-2, 3)
            for dx in range(-2, 3)
            if dy or dx
        )

    expected = {
        pixel: (
            altitude if is_land(pixel) else None,
            np.mean([world[neighbour] for neighbour in plain.beside(pixel)]),
        )
        for pixel, altitude in world.items()
        if (
            altitude == plain.VOID
            or pixel[0] % 10 == pixel[1] % 10 == 3
            and is_land(pixel)
        )
        and is_surrounded_by_land(*pixel)
    }
    rows = learning.learn_void_heights(spark, tables).collect()
    assert {row[:2]: row[2:4] for row in rows} == expected
    holdout = np.array([row[2:] for row in rows if row.altitude is not None])
    baseline_error, model_error = np.minimum(
        abs(holdout[:, 1:] - holdout[:, :1]), 50
    ).mean(axis=0)
    assert model_error <= 0.5 * baseline_error


def test_holdout_altitudes_do_not_leak_into_training(spark, tmp_path):
    def train_model(name, samples):
        tables = write_tables(
            tmp_path / name, raster_files=[make_height_file_row("N00E000", 1, samples)]
        )
        learning.learn_void_heights(spark, tables, tables)
        return load_model(spark, f"{tables}/model", HeightModel)

    altered_samples = make_terrain(0, 0)
    altered_samples[3::10, 3::10] = 1234
    assert train_model("true", make_terrain(0, 0)).weights == pytest.approx(
        train_model("altered", altered_samples).weights, abs=1e-9
    )


def test_prefetch_predicts_three_tiles_per_holdout_request(spark, tables, requests):
    expected = {}
    for visitor_requests in _group_rows(
        (r for r in requests if r["keyed"] and r["visitor_id"] is not None),
        "visitor_id",
    ).values():
        next_tiles = [
            f"{request['layer']}/{request['row_key']}"
            for request in visitor_requests[1:]
        ] + [None]
        expected |= {
            r["request_id"]: tile
            for r, tile in zip(visitor_requests, next_tiles)
            if r["requested_at"] >= march_timestamp(22)
        }
    rows = learning.learn_tile_prefetch(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected.items())
    assert all(
        len(set(row[2:5]) - {None}) == 3 and row.is_hit == (row.next_tile in row[2:5])
        for row in rows
    )
    assert len(rows) < 1000 or np.mean([row.is_hit for row in rows]) >= 0.6


def test_forecast_reports_actuals_and_is_no_worse_than_baseline(
    spark, tables, requests
):
    hourly_counts = Counter(
        (r["layer"], r["requested_at"].replace(minute=0, second=0, microsecond=0))
        for r in requests
    )
    layer_hours = itertools.product(
        ("cell", "mercator", "mosaic"),
        (march_timestamp(22, hours=hour) for hour in range(168)),
    )
    expected = [
        (
            layer,
            hour,
            hourly_counts[layer, hour],
            hourly_counts[layer, hour - timedelta(weeks=1)],
        )
        for layer, hour in layer_hours
    ]
    rows = sorted(
        tuple(row.values())
        for row in learning.forecast_tile_demand(spark, tables).toArrow().to_pylist()
    )
    assert [row[:4] for row in rows] == expected
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert forecast.min() >= 0 and np.linalg.norm(forecast - actual) <= np.linalg.norm(
        baseline - actual
    )


@pytest.fixture
def rhythmic_tables(tmp_path):
    """Write a request log with evening and weekend peaks, one bulk download and one outlier timestamp."""
    hours = np.arange(28 * 24)
    counts = np.random.default_rng(4).poisson(
        (1 + hours % 24) * np.where(np.isin(hours // 24 % 7, (1, 2)), 2, 1)
    )
    counts[100] += 300
    timestamps = [
        march_timestamp(-9000),
        *(march_timestamp(1, hours=hour) for hour in hours.repeat(counts).tolist()),
    ]
    return write_tables(
        tmp_path,
        tile_requests=[
            (request_id, ts, None, "mosaic", *"000", 1)
            for request_id, ts in enumerate(timestamps)
        ],
    )


@pytest.mark.parametrize("log", ["sample_tables", "rhythmic_tables"])
def test_forecast_outperforms_naive_baselines_on_seasonal_data(spark, request, log):
    forecast_pdf = learning.forecast_tile_demand(
        spark, request.getfixturevalue(log)
    ).toPandas()
    layer_mean = forecast_pdf.groupby("layer").n_requests.transform("mean")
    forecast_error, baseline_error, layer_mean_error = (
        np.linalg.norm(pred - forecast_pdf.n_requests)
        for pred in (forecast_pdf.forecast, forecast_pdf.baseline, layer_mean)
    )
    assert forecast_error <= 0.92 * baseline_error and forecast_error < layer_mean_error


def test_future_requests_do_not_leak_into_forecast_or_prefetch(
    spark, sample_tables, tmp_path
):
    early_requests = [
        tuple(row.values())
        for row in read_rows(sample_tables, "tile_requests")
        if row["requested_at"] < march_timestamp(23)
    ]
    truncated_tables = write_tables(tmp_path, tile_requests=early_requests)
    for job, columns in (
        (learning.forecast_tile_demand, ("layer", "hour_start", "forecast")),
        (learning.learn_tile_prefetch, ("request_id", "guess_1", "guess_2", "guess_3")),
    ):
        truncated_rows, full_rows = (
            set(job(spark, tables).select(*columns).collect())
            for tables in (truncated_tables, sample_tables)
        )
        assert truncated_rows and truncated_rows <= full_rows
