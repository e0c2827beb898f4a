"""Tests that physical query plans retain the optimizations needed for large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from ordermill.analytics import products
from ordermill.catalog import QUERIES
from ordermill.frames import create_local_dataframe
from ordermill.models.marts import LINE_FACT, MARTS, ORDER_FACT, derive_model
from ordermill.models.staging import Staging
from ordermill.operators.joins import (
    broadcast_if_small,
    prefilter_lookup,
    filter_by_batch_keys,
)
from ordermill.plans.landing import filter_orders_by_days
from ordermill.plans.refresh import refresh_marts
from ordermill.quality import audits
from ordermill.quality.checks import evaluate
from ordermill.quality.suites import MARTS_SUITE
from ordermill.sources.scratch import materialize
from ordermill.sources.store import Table
from tests.support.shop import clean_shop, make_source


@pytest.fixture(autouse=True)
def no_table_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def staging(spark, large_dir):
    return Staging.open(spark, large_dir)


@pytest.mark.parametrize("mart", MARTS)
def test_marts_use_equi_joins_and_broadcast_only_date_and_translation_lookups(
    plan_of, staging, mart
):
    plan = plan_of(derive_model(staging, mart))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)
    for join in re.findall("BroadcastHashJoin.*", plan):
        assert "order_date" in join or "product_category_name" in join


def test_order_fact_shuffles_each_input_by_order_id_once(plan_of, staging):
    assert (
        plan_of(derive_model(staging, "fct_orders")).count(
            "Exchange hashpartitioning(order_id"
        )
        == 4
    )


def test_card_query_prunes_unused_columns(plan_of, spark, large_dir):
    plan = plan_of(QUERIES["card_monthly_gmv"](spark, large_dir))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "order_id:string,order_purchase_timestamp:string",
        "order_id:string,payment_value:string",
    ]


def test_ranking_applies_window_group_limit_before_shuffle(plan_of, spark, large_dir):
    plan = plan_of(QUERIES["top_products_per_category"](spark, large_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_landing_date_filter_is_pushed_down_to_file_scan(plan_of, staging):
    plan = plan_of(filter_orders_by_days(staging.raw("raw_orders"), [date(2017, 1, 5)]))
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-05)" in plan
    assert "LessThan(order_purchase_timestamp,2017-01-06)" in plan


def test_lookup_above_size_threshold_is_not_broadcast(plan_of, staging):
    joined_df = staging.lines.join(broadcast_if_small(staging.orders), "order_id")
    assert "Broadcast" not in plan_of(joined_df)


def test_small_batch_prefilters_large_lookup_with_broadcast_semi_join(
    plan_of, staging, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    orders_df = staging.orders.select("order_id")
    known_order = orders_df.first()
    batch_df = create_local_dataframe(
        staging.spark, [known_order, known_order, ("stray",), (None,)], orders_df.schema
    )
    filtered_df = prefilter_lookup(batch_df, orders_df, "order_id")
    assert re.search("BroadcastHashJoin.*LeftSemi", plan_of(filtered_df))
    assert filtered_df.collect() == [known_order]


@pytest.mark.parametrize("fact", [ORDER_FACT, LINE_FACT])
def test_order_date_filter_prunes_fact_partitions(plan_of, spark, store, fact):
    stored_df = store.replace(
        fact, derive_model(Staging(spark, make_source(spark, clean_shop())), fact.name)
    )
    plan = plan_of(stored_df.where("order_date = DATE '2017-01-06'"))
    assert re.search(r"PartitionFilters: \[[^]]*order_date#\d+ = 2017-01-06", plan)


def test_filtering_by_small_batch_keys_avoids_full_table_shuffle(spark, store):
    lines_df = spark.range(200_000).selectExpr(
        "md5(string(id)) AS key", "current_date() AS day"
    )
    stored_df = store.replace(Table("lines", partition_by="day"), lines_df)
    batch_df = spark.range(199_900, 200_100).selectExpr("md5(string(id)) AS key")
    matched_df = filter_by_batch_keys(batch_df, stored_df, ["key"])
    assert len(matched_df.collect()) == 100
    assert (
        0 < max(shuffled_rows(matched_df._jdf.queryExecution().executedPlan())) <= 200
    )


def shuffled_rows(node):
    """Yield the number of rows written by each shuffle in an executed plan."""
    if node.nodeName() == "Exchange":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from shuffled_rows(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from shuffled_rows(node.plan())
    for index in range(node.children().size()):
        yield from shuffled_rows(node.children().apply(index))


def test_checks_scan_each_model_once_and_share_one_value_shuffle(plan_of, spark, store):
    marts = refresh_marts(Staging(spark, make_source(spark, clean_shop())), store)
    for model, expected_scans in [("fct_orders", 2), ("dim_customers", 1)]:
        results_df = evaluate(
            {model: MARTS_SUITE[model]}, lambda name: marts.read(MARTS[name].table)
        )
        plan = plan_of(results_df)
        assert plan.count("FileScan") == expected_scans
        assert (
            len(re.findall(r"Exchange hashpartitioning\(tally#\d+, value", plan)) == 1
        )
    assert len(re.findall(r"customer_unique_id#\d+ AS t", plan)) == 1


def test_staging_suite_scans_each_table_once(plan_of, spark, large_dir):
    assert plan_of(QUERIES["dq_staging_suite"](spark, large_dir)).count("FileScan") == 9


def test_reused_dataframes_scan_source_once(plan_of, spark, large_dir, monkeypatch):
    materialized_plans = []

    def materialize_spy(df, label):
        materialized_plans.append(plan_of(df))
        return materialize(df, label)

    for module, query_name, table in [
        (products, "top_products_per_category", "raw_order_items.parquet"),
        (audits, "dq_delivered_without_date", "raw_orders.parquet"),
    ]:
        monkeypatch.setattr(module, "materialize", materialize_spy)
        assert (
            plan_of(QUERIES[query_name](spark, large_dir)) + materialized_plans[-1]
        ).count(table) == 1
    assert "EqualTo(order_status,delivered)" in materialized_plans[-1]
