"""Costing and invoicing on small hand-built tables, one test per documented quirk."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from labspark.operators import pricing
from tests.conftest import table, ts

AS_OF = ts("2027-01-01 00:00:00")


def _orders(spark, rows):
    return table(spark, "lab_orders", rows)


def _cost_of(df, order_id):
    return df.where(F.col("id") == order_id).first().order_cost


def test_unpriced_line_makes_cost_null_for_good(spark):
    orders = _orders(spark, [{"id": 1, "client_code": "A", "order_cost": Decimal("0.00"), "status": 0}])
    prices = table(spark, "price_list", [{"client_code": "A", "service_code": "s10", "cost": Decimal("10.00")},
                                         {"client_code": "A", "service_code": "s5", "cost": Decimal("5.00")}])
    first = table(spark, "order_lines", [{"order_id": 1, "client_code": "A", "order_service": "s10"},
                                         {"order_id": 1, "client_code": "A", "order_service": "nope"}])
    after_first = pricing.increment_order_cost(orders, first, prices)
    assert _cost_of(after_first, 1) is None
    later = table(spark, "order_lines", [{"order_id": 1, "client_code": "A", "order_service": "s5"}])
    assert _cost_of(pricing.increment_order_cost(after_first, later, prices), 1) is None


def test_line_client_sets_the_price(spark):
    orders = _orders(spark, [{"id": 1, "client_code": "A", "order_cost": Decimal("0.00")}])
    prices = table(spark, "price_list", [{"client_code": "A", "service_code": "s", "cost": Decimal("10.00")},
                                         {"client_code": "B", "service_code": "s", "cost": Decimal("20.00")}])
    lines = table(spark, "order_lines", [{"order_id": 1, "client_code": "B", "order_service": "s"}])
    assert _cost_of(pricing.increment_order_cost(orders, lines, prices), 1) == Decimal("20.00")


def test_repeated_line_is_charged_twice_and_price_rows_count_once(spark):
    orders = _orders(spark, [{"id": 1, "client_code": "A", "order_cost": Decimal("1.00")},
                             {"id": 2, "client_code": "A", "order_cost": Decimal("7.00")}])
    prices = table(spark, "price_list", [{"client_code": "A", "service_code": "s", "cost": Decimal("10.00")}] * 2)
    lines = table(spark, "order_lines", [{"order_id": 1, "client_code": "A", "order_service": "s"}] * 2
                  + [{"order_id": 99, "client_code": "A", "order_service": "s"}])
    out = pricing.increment_order_cost(orders, lines, prices)
    assert _cost_of(out, 1) == Decimal("21.00")
    assert _cost_of(out, 2) == Decimal("7.00")
    assert out.count() == 2


def test_later_price_change_applies_only_to_later_lines(spark):
    orders = _orders(spark, [{"id": 1, "client_code": "A", "order_cost": Decimal("0.00")}])
    line = table(spark, "order_lines", [{"order_id": 1, "client_code": "A", "order_service": "s"}])
    p10 = table(spark, "price_list", [{"client_code": "A", "service_code": "s", "cost": Decimal("10.00")}])
    p15 = table(spark, "price_list", [{"client_code": "A", "service_code": "s", "cost": Decimal("15.00")}])
    step1 = pricing.increment_order_cost(orders, line, p10)
    step2 = pricing.increment_order_cost(step1, line, p15)
    assert _cost_of(step2, 1) == Decimal("25.00")


def test_cost_overflow_is_an_error_and_is_reported_beforehand(spark):
    orders = _orders(spark, [{"id": 1, "client_code": "A", "order_cost": Decimal("99999999.99")}])
    prices = table(spark, "price_list", [{"client_code": "A", "service_code": "s", "cost": Decimal("0.01")}])
    lines = table(spark, "order_lines", [{"order_id": 1, "client_code": "A", "order_service": "s"}])
    over = pricing.cost_overflow_orders(orders, lines, prices).collect()
    assert [(r.id, r.exact_cost) for r in over] == [(1, Decimal("100000000.00"))]
    with pytest.raises(ArithmeticException):
        pricing.increment_order_cost(orders, lines, prices).collect()


@pytest.fixture()
def ledger(spark):
    clients = table(spark, "lab_clients", [
        {"code": "A", "name": "a", "client_balance": Decimal("100.00")},
        {"code": "B", "name": "b", "client_balance": Decimal("100.00")},
        {"code": "C", "name": "c", "client_balance": Decimal("100.00")},
    ])
    orders = _orders(spark, [
        {"id": 1, "client_code": "A", "order_cost": Decimal("30.00"), "status": 0},
        {"id": 2, "client_code": "A", "order_cost": None, "status": 0},
    ])
    return clients, orders


def _balances(df):
    return {r.code: r.client_balance for r in df.collect()}
