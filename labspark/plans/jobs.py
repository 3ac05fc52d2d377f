"""Runnable jobs: each takes a session and a dataset root and returns the job's result.

A dataset root holds one Parquet dataset per table (``<root>/<table>.parquet``).
These functions read the tables with their declared types, call the
operators with the documented default parameters, and return lazy
DataFrames.  Table rows never reach the driver; only small values that steer
a job do (per-table load verdicts, whether an iteration has converged).
Jobs that publish tables write new versions to ``out``, by default one folder
for each job under the session's ``spark.checkpoint.dir``, and return what they
stored, read back; streams and batch ingest take a fresh folder there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labspark.operators import (
    accounts,
    balance,
    billing,
    catalog,
    demand,
    drift,
    intervals,
    labels,
    patients,
    planning,
    price_gaps,
    pricing,
    quality,
    reports,
    results,
    sketches,
)
from labspark.plans import closing, loading
from labspark.plans.views import register_views as _register_views
from labspark.plans.views import view_sizes
from labspark.schema import SCHEMAS
from labspark.session import apply_settings, output_root, shared_dir
from labspark.sources import ingest, read_table, sinks, spread, table_path
from labspark.streaming import jobs as streams
from labspark.streaming import orders as stored_orders


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    apply_settings(spark)
    return [read_table(spark, root, n) for n in names]


# --- pricing -----------------------------------------------------------------


def price_lines(spark: SparkSession, root: str) -> DataFrame:
    lines, prices = _tables(spark, root, "order_lines", "price_list")
    return pricing.price_lines(lines, prices)


def increment_order_cost(spark: SparkSession, root: str) -> DataFrame:
    orders, lines, prices = _tables(spark, root, "lab_orders", "order_lines", "price_list")
    return pricing.increment_order_cost(orders, lines, prices)


def costed_orders(spark: SparkSession, root: str) -> DataFrame:
    orders, lines, prices = _tables(spark, root, "lab_orders", "order_lines", "price_list")
    return pricing.costed_orders(orders, lines, prices)


def cost_overflow_orders(spark: SparkSession, root: str) -> DataFrame:
    orders, lines, prices = _tables(spark, root, "lab_orders", "order_lines", "price_list")
    return pricing.cost_overflow_orders(orders, lines, prices)


def order_cost_drift(spark: SparkSession, root: str) -> DataFrame:
    orders, lines, prices = _tables(spark, root, "lab_orders", "order_lines", "price_list")
    return pricing.order_cost_drift(orders, lines, prices)


def unpriced_lines_by_client(spark: SparkSession, root: str) -> DataFrame:
    lines, prices = _tables(spark, root, "order_lines", "price_list")
    return pricing.unpriced_lines_by_client(lines, prices)


def expired_price_lines(spark: SparkSession, root: str) -> DataFrame:
    lines, orders, prices = _tables(spark, root, "order_lines", "lab_orders", "price_list")
    return pricing.expired_price_lines(lines, orders, prices)


def active_prices_as_of(spark: SparkSession, root: str) -> DataFrame:
    (prices,) = _tables(spark, root, "price_list")
    return pricing.active_prices_as_of(prices)


def active_ranges_as_of(spark: SparkSession, root: str) -> DataFrame:
    (ranges,) = _tables(spark, root, "ref_ranges")
    return pricing.active_ranges_as_of(ranges)


# --- billing -------------------------------------------------------------------


def client_order_totals(spark: SparkSession, root: str) -> DataFrame:
    clients, orders = _tables(spark, root, "lab_clients", "lab_orders")
    return billing.client_order_totals(clients, orders)


def debit_balances(spark: SparkSession, root: str) -> DataFrame:
    clients, orders = _tables(spark, root, "lab_clients", "lab_orders")
    return billing.debit_balances(clients, orders)


def mark_orders_paid(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = _tables(spark, root, "lab_orders")
    return billing.mark_orders_paid(orders)


def client_statement(spark: SparkSession, root: str) -> DataFrame:
    clients, orders, lines, prices = _tables(spark, root, "lab_clients", "lab_orders", "order_lines", "price_list")
    return billing.client_statement(clients, pricing.increment_order_cost(orders, lines, prices))


# --- reports -------------------------------------------------------------------


def monthly_client_orders(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Orders and spend per client in the 30 days before ``as_of``."""
    orders, clients = _tables(spark, root, "lab_orders", "lab_clients")
    return reports.monthly_client_orders(orders, clients, as_of)


def captioned_client_report(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """:func:`monthly_client_orders` under the captions that its readers know."""
    return labels.label_columns(monthly_client_orders(spark, root, as_of), labels.CLIENT_REPORT_LABELS)


def recent_orders(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = _tables(spark, root, "lab_orders")
    return reports.recent_orders(orders)


def orders_with_client_name(spark: SparkSession, root: str) -> DataFrame:
    orders, clients = _tables(spark, root, "lab_orders", "lab_clients")
    return reports.orders_with_client_name(orders, clients)


def order_age_days(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = _tables(spark, root, "lab_orders")
    return reports.order_age_days(orders)


def daily_orders_revenue(spark: SparkSession, root: str) -> DataFrame:
    orders, lines, prices = _tables(spark, root, "lab_orders", "order_lines", "price_list")
    return reports.daily_orders_revenue(pricing.costed_orders(orders, lines, prices))


def client_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    orders, lines, prices = _tables(spark, root, "lab_orders", "order_lines", "price_list")
    return reports.client_monthly_revenue(pricing.increment_order_cost(orders, lines, prices))


def city_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    orders, lines, prices, clients = _tables(spark, root, "lab_orders", "order_lines", "price_list", "lab_clients")
    return reports.city_monthly_revenue(pricing.increment_order_cost(orders, lines, prices), clients)


def client_service_mix(spark: SparkSession, root: str) -> DataFrame:
    lines, prices = _tables(spark, root, "order_lines", "price_list")
    return reports.client_service_mix(lines, prices)


def price_dispersion_by_service(spark: SparkSession, root: str) -> DataFrame:
    (prices,) = _tables(spark, root, "price_list")
    return reports.price_dispersion_by_service(prices)


def price_list_coverage(spark: SparkSession, root: str) -> DataFrame:
    lines, prices = _tables(spark, root, "order_lines", "price_list")
    return reports.price_list_coverage(lines, prices)


def top_clients_by_spend(spark: SparkSession, root: str) -> DataFrame:
    orders, lines, prices = _tables(spark, root, "lab_orders", "order_lines", "price_list")
    return reports.top_clients_by_spend(pricing.increment_order_cost(orders, lines, prices))


def top_services_by_city(spark: SparkSession, root: str) -> DataFrame:
    lines, clients = _tables(spark, root, "order_lines", "lab_clients")
    return reports.top_services_by_city(lines, clients)


# --- catalogue -----------------------------------------------------------------


def client_price(spark: SparkSession, root: str) -> DataFrame:
    prices, services = _tables(spark, root, "price_list", "services")
    return catalog.client_price(prices, services)


def client_price_for(spark: SparkSession, root: str) -> DataFrame:
    return catalog.client_price_for(client_price(spark, root), "1000")


def set_references(spark: SparkSession, root: str) -> DataFrame:
    test_sets, ranges = _tables(spark, root, "test_sets", "ref_ranges")
    return catalog.set_references(test_sets, ranges)


def set_references_for(spark: SparkSession, root: str) -> DataFrame:
    return catalog.set_references_for(set_references(spark, root))


def service_catalog(spark: SparkSession, root: str) -> DataFrame:
    bridge, services, test_sets, tests = _tables(spark, root, "service_sets", "services", "test_sets", "lab_tests")
    return catalog.service_catalog(bridge, services, test_sets, tests)


def order_worklist(spark: SparkSession, root: str) -> DataFrame:
    lines, clients, bridge, test_sets = _tables(spark, root, "order_lines", "lab_clients", "service_sets", "test_sets")
    return catalog.order_worklist(lines, clients, bridge, test_sets)


def _worklist_by_order(spark: SparkSession, root: str) -> DataFrame:
    """The order worklist with each order's rows in one partition, for jobs that group by order.

    The lines are brought together before each becomes the rows of many tests, so that only lines are shuffled.
    """
    lines, clients, bridge, test_sets = _tables(spark, root, "order_lines", "lab_clients", "service_sets", "test_sets")
    lines = lines.select("order_id", "client_code", "order_service").repartition("order_id")
    return catalog.order_worklist(lines, clients, bridge, test_sets)


def route_worklist(spark: SparkSession, root: str) -> DataFrame:
    lines, clients, bridge, test_sets, analyzers = _tables(
        spark, root, "order_lines", "lab_clients", "service_sets", "test_sets", "analyzers"
    )
    return catalog.route_worklist(lines, clients, bridge, test_sets, analyzers)


def analyzers_by_test(spark: SparkSession, root: str) -> DataFrame:
    tests, analyzers = _tables(spark, root, "lab_tests", "analyzers")
    return catalog.analyzers_by_test(tests, analyzers)


def outsourced_sets(spark: SparkSession, root: str) -> DataFrame:
    (test_sets,) = _tables(spark, root, "test_sets")
    return catalog.outsourced_sets(test_sets)


def city_overview(spark: SparkSession, root: str) -> DataFrame:
    cities, clients, analyzers, bridge, test_sets = _tables(
        spark, root, "cities", "lab_clients", "analyzers", "service_sets", "test_sets"
    )
    return catalog.city_overview(cities, clients, analyzers, bridge, test_sets)


def regional_service_differences(spark: SparkSession, root: str) -> DataFrame:
    bridge, test_sets = _tables(spark, root, "service_sets", "test_sets")
    return catalog.regional_service_differences(bridge, test_sets)


def reference_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    test_sets, ranges, tests = _tables(spark, root, "test_sets", "ref_ranges", "lab_tests")
    return catalog.reference_coverage_gaps(test_sets, ranges, tests)


def reference_age_gaps(spark: SparkSession, root: str) -> DataFrame:
    (ranges,) = _tables(spark, root, "ref_ranges")
    return catalog.reference_age_gaps(ranges)


def reference_range_overlaps(spark: SparkSession, root: str) -> DataFrame:
    (ranges,) = _tables(spark, root, "ref_ranges")
    return catalog.reference_range_overlaps(ranges)


def city_daily_test_load(spark: SparkSession, root: str) -> DataFrame:
    lines, orders, clients, bridge, test_sets, analyzers = _tables(
        spark, root, "order_lines", "lab_orders", "lab_clients", "service_sets", "test_sets", "analyzers"
    )
    return catalog.city_daily_test_load(lines, orders, clients, bridge, test_sets, analyzers)


def test_volume_by_city_month(spark: SparkSession, root: str) -> DataFrame:
    lines, orders, clients, bridge, test_sets = _tables(
        spark, root, "order_lines", "lab_orders", "lab_clients", "service_sets", "test_sets"
    )
    return catalog.test_volume_by_city_month(lines, orders, clients, bridge, test_sets)


def outsourcer_volume(spark: SparkSession, root: str) -> DataFrame:
    lines, clients, bridge, test_sets, analyzers = _tables(
        spark, root, "order_lines", "lab_clients", "service_sets", "test_sets", "analyzers"
    )
    return catalog.outsourcer_volume(lines, clients, bridge, test_sets, analyzers)


def repeated_tests_per_order(spark: SparkSession, root: str) -> DataFrame:
    return catalog.repeated_tests_per_order(_worklist_by_order(spark, root))


def order_due_times(spark: SparkSession, root: str) -> DataFrame:
    orders, lines, services = _tables(spark, root, "lab_orders", "order_lines", "services")
    return catalog.order_due_times(orders, lines, services)


def late_results(spark: SparkSession, root: str) -> DataFrame:
    (res,) = _tables(spark, root, "test_results")
    return catalog.late_results(res, order_due_times(spark, root))


# --- results -------------------------------------------------------------------


def _judged(spark: SparkSession, root: str) -> DataFrame:
    res, ranges, tests = _tables(spark, root, "test_results", "ref_ranges", "lab_tests")
    return results.judge_results(spread(res), ranges, tests)


def flag_results(spark: SparkSession, root: str) -> DataFrame:
    res, ranges, tests = _tables(spark, root, "test_results", "ref_ranges", "lab_tests")
    return results.flag_results(spread(res), ranges, tests)


def abnormal_rate_by_test(spark: SparkSession, root: str) -> DataFrame:
    return results.abnormal_rate_by_test(_judged(spark, root))


def abnormal_results_by_client(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = _tables(spark, root, "lab_orders")
    return results.abnormal_results_by_client(_judged(spark, root), orders)


def duplicate_result_reruns(spark: SparkSession, root: str) -> DataFrame:
    (res,) = _tables(spark, root, "test_results")
    return results.duplicate_result_reruns(res)


def monthly_test_means(spark: SparkSession, root: str) -> DataFrame:
    (res,) = _tables(spark, root, "test_results")
    return results.monthly_test_means(res)


def trimmed_reference_intervals(spark: SparkSession, root: str) -> DataFrame:
    (res,) = _tables(spark, root, "test_results")
    return intervals.trimmed_reference_intervals(spread(res))


def result_drift_alarms(spark: SparkSession, root: str) -> DataFrame:
    return drift.result_drift_alarms(*_tables(spark, root, "test_results"))


# --- sketches ------------------------------------------------------------------


def approx_distinct_services_per_client(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = _tables(spark, root, "order_lines")
    return sketches.approx_distinct_services_per_client(lines)


def approx_result_percentiles(spark: SparkSession, root: str) -> DataFrame:
    (res,) = _tables(spark, root, "test_results")
    return sketches.approx_result_percentiles(res)


def frequent_services(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = _tables(spark, root, "order_lines")
    return sketches.frequent_services(lines)


def estimated_reference_intervals(spark: SparkSession, root: str) -> DataFrame:
    (res,) = _tables(spark, root, "test_results")
    return sketches.estimated_reference_intervals(res)


# --- scans, views and quality --------------------------------------------------



def typed_table_scan(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    return read_table(spark, root, "lab_orders")


def register_views(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    names = _register_views(spark, root)
    return view_sizes(spark, names)


def _all_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    apply_settings(spark)
    return {t: read_table(spark, root, t) for t in (names or SCHEMAS)}


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null_violations(_all_tables(spark, root))


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique_violations(_all_tables(spark, root))


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.primary_key_violations(_all_tables(spark, root))


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.foreign_key_orphans(_all_tables(spark, root))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.domain_violations(_all_tables(spark, root))


def set_member_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.set_member_violations(_all_tables(spark, root))


def collated_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.collated_key_collisions(_all_tables(spark, root))


def load_catalogue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the catalogue, network and billing tables; publish the clean ones, replacing earlier copies."""
    return loading.load_catalogue(spark, root, out or output_root(spark, "catalogue"))


# --- writes --------------------------------------------------------------------


def write_next_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cost all lines into the orders and publish the next orders snapshot; returns it read back."""
    out = out or output_root(spark, "orders")
    version = sinks.publish({"lab_orders": increment_order_cost(spark, root)}, out)
    return sinks.read_version(spark, out, version, "lab_orders", schema=SCHEMAS["lab_orders"])


def _invoice(spark: SparkSession, root: str, unpaid_only: bool, codes: Sequence[str] | None, out: str | None) -> DataFrame:
    clients, orders = _tables(spark, root, "lab_clients", "lab_orders")
    out = out or output_root(spark, "invoice")
    selected = None if codes is None else billing.selection(spark, codes)
    next_clients, next_orders = billing.invoice_clients(clients, orders, selected, unpaid_only=unpaid_only)
    version = sinks.publish({"lab_clients": next_clients, "lab_orders": next_orders}, out)
    return sinks.read_version(spark, out, version, "lab_clients", schema=SCHEMAS["lab_clients"])


def invoice_clients(
    spark: SparkSession, root: str, codes: Sequence[str] | None = None, out: str | None = None
) -> DataFrame:
    """Invoice the clients with these ``codes``, or all, for every order; publishes clients and orders at ``out``."""
    return _invoice(spark, root, False, codes, out)


def invoice_clients_unpaid(
    spark: SparkSession, root: str, codes: Sequence[str] | None = None, out: str | None = None
) -> DataFrame:
    """As :func:`invoice_clients`, for unpaid orders only."""
    return _invoice(spark, root, True, codes, out)


def reload_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the stored services by a complete new load."""
    (services,) = _tables(spark, root, "services")
    return sinks.replace_table(services, out or output_root(spark, "reload"), "services")


def apply_order_defaults(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = _tables(spark, root, "lab_orders")
    return ingest.apply_order_defaults(orders)


def assign_order_ids(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = _tables(spark, root, "lab_orders")
    return ingest.assign_order_ids(orders)


def ingest_order_batch(spark: SparkSession, root: str) -> DataFrame:
    orders, lines, clients, services, prices = _tables(
        spark, root, "lab_orders", "order_lines", "lab_clients", "services", "price_list"
    )
    return ingest.ingest_order_batch(orders, lines, clients, services, prices, shared_dir(spark, "ingest"))



def provisional_ranges(
    spark: SparkSession, root: str, out: str | None = None, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Insert a range from the reported values for every test without one; returns the ranges added at ``out``.

    A second run with the same ``out`` finds these ranges and adds nothing.
    """
    tests, ranges, res = _tables(spark, root, "lab_tests", "ref_ranges", "test_results")
    out = out or shared_dir(spark, "provisional-ranges")
    missing = intervals.provisional_ranges(tests, ingest.with_appended(ranges, out, "ref_ranges"), res)
    tables = {"ref_ranges": ranges, "lab_tests": tests}
    refused = ingest.insert_rows(missing, "ref_ranges", tables, out, as_of=as_of, order_by=["test_keycode"])
    if not refused.isEmpty():
        raise ValueError("a provisional range breaks a constraint of the normal ranges")
    return sinks.read_published(spark, out, "ref_ranges", SCHEMAS["ref_ranges"])


def monthly_billing(spark: SparkSession, root: str, out: str | None = None, last_month: str = "2026-12") -> DataFrame:
    """Close the months up to ``last_month``; a later run with the same ``out`` goes on after the last closed one."""
    (clients,) = _tables(spark, root, "lab_clients")
    return closing.close_months(clients, increment_order_cost(spark, root), out or shared_dir(spark, "monthly-billing"), last_month)


def merge_duplicate_clients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge clients entered more than once and publish the four tables that name them."""
    tables = _tables(spark, root, "lab_clients", "lab_orders", "order_lines", "price_list")
    return accounts.merge_duplicate_clients(*tables, out or output_root(spark, "merged-clients"))


# --- demand, patients and price gaps ---------------------------------------------


def services_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = _tables(spark, root, "order_lines")
    return demand.services_ordered_together(lines)


def analyzer_outage_impact(spark: SparkSession, root: str) -> DataFrame:
    names = ("order_lines", "lab_clients", "service_sets", "test_sets", "analyzers")
    return demand.analyzer_outage_impact(*_tables(spark, root, *names))


def balance_analyzer_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish which analyzer runs how many of each city's tests per day, and return the load of each analyzer."""
    *facts, analyzers = _tables(spark, root, "order_lines", "lab_orders", "lab_clients", "service_sets", "test_sets", "analyzers")
    out = out or output_root(spark, "analyzer-plan")
    version = sinks.publish({"analyzer_plan": balance.analyzer_plan(*facts, analyzers)}, out)
    return balance.analyzer_loads(sinks.read_version(spark, out, version, "analyzer_plan"), analyzers)


def tube_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.tube_demand(*_tables(spark, root, "order_lines", "lab_orders", "lab_clients", "services"))


def patient_delta_check(spark: SparkSession, root: str) -> DataFrame:
    return patients.patient_delta_check(*_tables(spark, root, "test_results", "order_patients"))


def patients_to_recall(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    names = ("test_results", "order_patients", "lab_orders", "ref_ranges", "lab_tests")
    return patients.patients_to_recall(*_tables(spark, root, *names), as_of=as_of)


def order_reports(spark: SparkSession, root: str) -> DataFrame:
    res, *tables = _tables(spark, root, "test_results", "ref_ranges", "lab_tests", "test_sets")
    return patients.order_reports(_worklist_by_order(spark, root), res.repartition("order_id"), *tables)


def suggest_missing_prices(spark: SparkSession, root: str) -> DataFrame:
    return price_gaps.suggest_missing_prices(*_tables(spark, root, "order_lines", "price_list", "services"))


def recover_unpriced_lines(spark: SparkSession, root: str) -> DataFrame:
    return price_gaps.recover_unpriced_lines(*_tables(spark, root, "order_lines", "price_list"))


# --- streams -------------------------------------------------------------------


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_order_cost(spark: SparkSession, root: str) -> DataFrame:
    """Charge the order lines as they arrive; returns the orders stored after the last of them."""
    (orders,) = _tables(spark, root, "lab_orders")
    work = shared_dir(spark, "stream-order-cost")
    lines = streams.table_stream(spark, table_path(root, "order_lines"), "order_lines")
    _run(stored_orders.stream_order_cost(
        lines, orders, lambda: read_table(spark, root, "price_list"), f"{work}/orders", f"{work}/_checkpoint"
    ))
    return stored_orders.current_orders(spark, f"{work}/orders")


def stream_hourly_intake(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue per client city and hour, from the clients' messages as they arrive."""
    apply_settings(spark)
    work = shared_dir(spark, "stream-hourly-intake")
    messages = streams.table_stream(spark, table_path(root, "line_messages"), "line_messages")
    _run(streams.stream_hourly_intake(
        messages,
        lambda: read_table(spark, root, "lab_clients"),
        lambda: read_table(spark, root, "price_list"),
        work,
        f"{work}/_checkpoint",
    ))
    return streams.current_hourly_intake(spark, work)


def stream_client_spend(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    work = shared_dir(spark, "stream-client-spend")
    lines = streams.table_stream(spark, table_path(root, "order_lines"), "order_lines")
    _run(streams.stream_client_spend(lines, lambda: read_table(spark, root, "price_list"), work, f"{work}/_checkpoint"))
    return streams.current_client_spend(spark, work)


def stream_daily_client_orders(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    work = shared_dir(spark, "stream-daily-orders")
    orders = streams.table_stream(spark, table_path(root, "lab_orders"), "lab_orders")
    _run(streams.stream_daily_client_orders(orders, work, f"{work}/_checkpoint"))
    return streams.current_daily_client_orders(spark, work)


def stream_flag_results(spark: SparkSession, root: str) -> DataFrame:
    ranges, tests = _tables(spark, root, "ref_ranges", "lab_tests")
    work = shared_dir(spark, "stream-flags")
    res = streams.table_stream(spark, table_path(root, "test_results"), "test_results")
    _run(streams.stream_flag_results(res, ranges, tests, f"{work}/flags", f"{work}/_checkpoint"))
    return spark.read.parquet(f"{work}/flags").select(*results.FLAG_COLUMNS)


def stream_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    work = shared_dir(spark, "stream-quarantine")
    lines = streams.table_stream(spark, table_path(root, "order_lines"), "order_lines")
    _run(streams.stream_line_quarantine(
        lines,
        lambda: read_table(spark, root, "lab_orders"),
        lambda: read_table(spark, root, "lab_clients"),
        lambda: read_table(spark, root, "services"),
        work,
        f"{work}/_checkpoint",
    ))
    return streams.read_quarantine(spark, work)


# --- planning ------------------------------------------------------------------


def client_segments(spark: SparkSession, root: str) -> DataFrame:
    lines, prices, clients = _tables(spark, root, "order_lines", "price_list", "lab_clients")
    return planning.client_segments(lines, prices, clients)


def daily_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    orders, lines, clients, bridge, test_sets = _tables(
        spark, root, "lab_orders", "order_lines", "lab_clients", "service_sets", "test_sets"
    )
    return planning.daily_demand_forecast(orders, lines, clients, bridge, test_sets)


def order_completeness(spark: SparkSession, root: str) -> DataFrame:
    (res,) = _tables(spark, root, "test_results")
    return results.order_completeness(order_worklist(spark, root), res)


def service_turnaround(spark: SparkSession, root: str) -> DataFrame:
    orders, res, services = _tables(spark, root, "lab_orders", "test_results", "services")
    return results.service_turnaround(_worklist_by_order(spark, root), orders, res, services)
