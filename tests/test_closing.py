"""Closing months and merging accounts: repeated runs, and going on after a failure."""

from __future__ import annotations

from decimal import Decimal

import pytest
from labspark.plans import closing
from labspark.sources import read_published
from tests.conftest import table, ts


def books(spark):
    clients = table(spark, "lab_clients", [{"code": "a", "client_balance": Decimal(100)}, {"code": "b"}])
    orders = [(1, "a", 10, 0, "2026-01-05"), (2, "a", None, None, "2026-01-31"), (3, "a", 7, 1, "2026-01-09"), (4, "b", 5, 2, "2026-01-01"),
              (5, "a", 20, 0, "2026-03-01"), (6, "a", 1, 0, "2026-04-01"), (7, "x", 1, 0, "2026-01-01"), (8, "a", 1, 0, None)]
    rows = [{"id": i, "client_code": c, "order_cost": None if n is None else Decimal(n), "status": s, "created_at": t and ts(t)} for i, c, n, s, t in orders]
    return clients, table(spark, "lab_orders", rows)


JANUARY = {("a", 1): (2, 1, 100, 10, 90), ("b", 1): (1, 0, None, 5, None)}
MARCH = {("a", 3): (1, 0, 90, 20, 70)}


def invoices(found):
    return {(r.client_code, r.month.month): tuple(r)[2:] for r in found.collect()}


def test_months_are_closed_once_each_from_the_last_balance(spark, scratch_dir):
    clients, orders = books(spark)
    assert invoices(closing.close_months(clients, orders, scratch_dir, "2026-01")) == JANUARY
    for _ in range(2):
        assert invoices(closing.close_months(clients, orders, scratch_dir, "2026-03")) == JANUARY | MARCH
    paid = read_published(spark, scratch_dir, "paid_orders").collect()
    assert sorted((r.id, r.status) for r in paid) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1)]


def test_a_failed_month_is_closed_by_the_next_run(spark, scratch_dir, monkeypatch):
    clients, orders = books(spark)
    real = closing.publish

    def fails_in_march(tables, *rest):
        if "paid_orders" in tables and tables["paid_orders"].where("id = 5").count():
            raise RuntimeError("stopped")
        return real(tables, *rest)

    monkeypatch.setattr(closing, "publish", fails_in_march)
    with pytest.raises(RuntimeError):
        closing.close_months(clients, orders, scratch_dir, "2026-03")
    monkeypatch.undo()
    assert invoices(closing.close_months(clients, orders, scratch_dir, "2026-03")) == JANUARY | MARCH
