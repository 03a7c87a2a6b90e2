"""Check error bounds and invariants for sketches and clustering, which have no single correct result."""

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.rows import market, market_rows, collect_sorted
from wattlake.analytics.load_shapes import cluster_days
from wattlake.analytics.queries import approx_price_distribution, load_shape_clusters
from wattlake.quality.profiles import sketch_by_year
from wattlake.quality.queries import approx_lake_profile
from wattlake.sources.tables import Tables
from wattlake.statements import render_statement


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


def test_approximate_quantiles_are_within_one_percent_rank_error(spark, odd_data):
    exact = run_sql(render_statement("seasonal_price_lists"), odd_data).to_pandas()
    joined = (
        approx_price_distribution(spark, odd_data).toPandas().merge(exact, how="outer")
    )
    for row in joined.itertuples():
        assert (row.hours, row.min_price, row.max_price) == (
            len(row.prices),
            min(row.prices),
            max(row.prices),
        )
        for percentile in (5, 25, 50, 75, 95):
            estimate = getattr(row, f"p{percentile:02}")
            assert (row.prices < estimate).sum() <= (
                percentile + 1
            ) / 100 * row.hours + 1
            assert (row.prices <= estimate).sum() >= (
                percentile - 1
            ) / 100 * row.hours - 1


def test_distinct_estimates_are_within_five_percent_and_ignore_duplicates(
    spark, folder
):
    exact = run_sql(render_statement("exact_lake_profile"), folder).to_pandas()
    estimates = approx_lake_profile(spark, folder).toArrow()
    for row in estimates.to_pandas().merge(exact, how="outer").itertuples():
        assert row.approx_series == pytest.approx(row.series, rel=0.05, abs=2)
        assert row.approx_observations == pytest.approx(
            row.observations, rel=0.05, abs=2
        )

    tables = Tables(spark, folder)
    estimates_with_duplicates = sketch_by_year(
        *(df.union(df).repartition(5) for df in (tables.market, tables.weather))
    )
    count_columns = ["row_count", "null_values"]
    assert_same_rows(
        estimates_with_duplicates.drop(*count_columns),
        estimates.drop_columns(count_columns),
    )


def test_days_are_assigned_to_nearest_centroid(spark, folder, tmp_path):
    loads = run_sql(render_statement("complete_load_days"), folder).to_pandas()
    days = (
        load_shape_clusters(spark, folder, root=str(tmp_path / "centres"))
        .toPandas()
        .merge(loads, how="outer")
    )
    hourly_loads = np.stack(days.loads)
    shapes = hourly_loads / hourly_loads.mean(axis=1, keepdims=True)
    centroids = np.stack(
        [shapes[days.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)

    assert days.avg_mw.to_numpy() == pytest.approx(hourly_loads.mean(axis=1))
    assert days.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(days)), days.cluster]
    )
    assert (distances.argmin(axis=1) == days.cluster).mean() >= 0.98
    stored_centroids = collect_sorted(
        spark.read.parquet(str(tmp_path / "centres")), "cluster", "centre"
    )
    assert np.array([centroid for _, centroid in stored_centroids]) == pytest.approx(
        centroids
    )


@pytest.mark.parametrize(
    ("peaks", "clusters"),
    [([], 0), ([1, 1], 1), ([1, 2, 2], 2), ([1] * 40 + [1.01, 1.02, 1e6], 4)],
)
def test_cluster_count_is_limited_by_distinct_load_shapes(
    spark, tmp_path, peaks, clusters
):
    values = [load for peak in peaks for load in [float(peak)] + [1.0] * 23]
    observations = market(
        spark, market_rows(1, "TOTAL_CONSUMPTION", "2024-01-01", [*values, 1.0, 0.0])
    )
    labels = collect_sorted(
        cluster_days(observations, str(tmp_path / "centres")).days, "cluster"
    )
    assert (len(labels), sorted(set(labels))) == (
        len(peaks),
        [(cluster,) for cluster in range(clusters)],
    )
