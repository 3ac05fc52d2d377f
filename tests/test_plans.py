"""Plan shapes: pushed filters, pruned columns, no Cartesian products, no row-at-a-time Python."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from labspark.plans import jobs
from labspark.session import apply_settings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["monthly_client_orders", "increment_order_cost", "route_worklist", "flag_results", "client_statement",
     "city_daily_test_load", "foreign_key_orphans", "reference_range_overlaps", "top_services_by_city"],
)
def test_no_cartesian_product_or_row_udf(spark, small_root, name):
    plan = _plan(getattr(jobs, name)(spark, small_root))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_recent_filter_reaches_the_scan(spark, small_root):
    plan = _plan(jobs.recent_orders(spark, small_root))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in plan


def test_report_reads_only_needed_columns(spark, small_root):
    plan = _plan(jobs.monthly_client_orders(spark, small_root))
    assert "ReadSchema: struct<client_code:string,order_cost:decimal(10,2),created_at:timestamp_ntz>" in plan


def test_flags_do_not_shuffle_results(spark, small_root):
    plan = _plan(jobs.flag_results(spark, small_root))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["route_worklist", "outsourcer_volume"])
def test_order_lines_are_not_shuffled_to_find_their_routes(spark, data_dir, name):
    """In the final plan, which Spark settles while it runs, no shuffle lies between the lines' scan and the routes."""
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    df.collect()
    plan = _plan(df)
    final = plan[: plan.index("== Initial Plan ==")] if "== Initial Plan ==" in plan else plan
    assert "isFinalPlan=true" in final
    assert not re.search(r"hashpartitioning\((service_code|order_service|client_code)", final)


@pytest.mark.parametrize("name", ["cost_overflow_orders", "increment_order_cost", "order_cost_drift"])
def test_lines_move_to_their_order_before_they_are_summed(spark, small_root, name):
    """So no task holds the sums of all orders whose lines it reads; the plan lists the last step first."""
    plan = _plan(getattr(jobs, name)(spark, small_root))
    assert plan.index("partial_sum(cost") < plan.index("Exchange hashpartitioning(order_id")


def test_price_lookup_broadcasts_only_under_the_threshold(spark, small_root):
    from labspark.testing.compare import differences

    broadcast = jobs.price_lines(spark, small_root)
    assert "BroadcastHashJoin" in _plan(broadcast)
    rows = broadcast.collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = jobs.price_lines(spark, small_root)
        assert "SortMergeJoin" in _plan(shuffled)
        assert differences(shuffled.collect(), rows) == ""
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [jobs.repeated_tests_per_order, jobs.order_reports, jobs.service_turnaround])
def test_jobs_by_order_shuffle_lines_and_not_their_many_tests(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    assert re.search(r"hashpartitioning\(order_id#\w+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(order_id#\w+, [^)]*test_key", plan)


def test_larger_tables_make_more_tasks_not_larger_ones(spark, scratch_dir):
    apply_settings(spark)
    numbers = spark.range(0, 10_000_000, 1, 1).select(F.rand(1).alias("x"))
    numbers.write.option("parquet.block.size", 1 << 20).parquet(f"{scratch_dir}/numbers")
    stored = spark.read.parquet(f"{scratch_dir}/numbers")
    size = sum(os.path.getsize(name.removeprefix("file://")) for name in stored.inputFiles())
    assert stored.rdd.getNumPartitions() >= size / (8 << 20)
