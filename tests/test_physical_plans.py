"""Tests for physical plan properties that only matter on a cluster and would go unnoticed on small tables."""

import re
from collections import Counter
from datetime import date

import pytest
from tests.rows import market, market_rows, collect_sorted
from wattlake.analytics import queries as analytics
from wattlake.cli import all_queries
from wattlake.functions.time import date_range
from wattlake.operators import joins
from wattlake.sources.lake import Lake
from wattlake.sources.queries import series_decode

ANALYTICS_QUERIES = [
    name
    for name, query in all_queries().items()
    if query.__module__ == analytics.__name__
]
WAREHOUSE_TABLES = [
    name for name in all_queries() if name.startswith(("stg_", "fct_", "dim_"))
]
JOINED_BY_AREA = [
    "surplus_deficit",
    "published_forecast_metrics",
    "generation_history",
    "price_history",
]


@pytest.fixture
def plan(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in ANALYTICS_QUERIES + WAREHOUSE_TABLES
        if name != "load_shape_clusters"
    ],
)
def test_plan_has_no_cartesian_product_python_udf_or_single_partition_window(
    spark, odd_data, plan, name
):
    plan_text = plan(all_queries()[name](spark, odd_data))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan_text
    )
    assert "SinglePartition" not in plan_text or "Window" not in plan_text


def test_scan_pushes_down_filters_and_prunes_columns(spark, odd_data, plan):
    plan_text = plan(analytics.recent_generation(spark, odd_data))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_text)
    assert (
        "In(signal" in pushed_filters
        and "GreaterThanOrEqual(ts" in pushed_filters
        and "LessThan(ts" in pushed_filters
    )
    assert "unit" not in re.search("ReadSchema: .*", plan_text)[0]


def test_read_by_day_prunes_partitions(spark, tmp_path, plan):
    table = Lake(spark, str(tmp_path)).market
    table.replace(market(spark, market_rows(1, "SOLAR", "2024-01-01", [1.0] * 72)))
    assert len(table.read([date(2024, 1, 2)]).inputFiles()) == 1
    date_range_df = table.read(date_range(date(2024, 1, 3), date(2024, 12, 31)))
    assert re.search(r"PartitionFilters: \[.*make_date", plan(date_range_df))
    assert date_range_df.count() == 24


@pytest.fixture
def unbroadcast(spark, monkeypatch):
    """Return a session with broadcast joins and partition coalescing disabled."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    for setting in (
        "autoBroadcastJoinThreshold",
        "adaptive.autoBroadcastJoinThreshold",
    ):
        session.conf.set(f"spark.sql.{setting}", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_skewed_join_key_is_spread_across_partitions(unbroadcast):
    skewed_df = unbroadcast.range(8000).selectExpr(
        "id", "IF(id < 7900, 0, id) AS area_id"
    )
    joined_df = joins.join_with_skew_handling(
        skewed_df, skewed_df.groupBy("area_id").count(), ["area_id"], spread_by="id"
    )
    partition_sizes = Counter(collect_sorted(joined_df, "spark_partition_id()"))
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) < 2400
