"""Closing the months of a laboratory's books, one after the other.

Each month starts from the balances that the month before stored, charges the
month's unpaid orders, and stores the new balances, the month's orders (now
paid) and its invoices in one commit.  So a closed month is never charged
again, and after a failure the next run goes on with the first month that is
not closed.  A month reads and writes its own orders only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.functions import month_start
from labspark.operators.pricing import COSTED_ORDERS_CTE
from labspark.sources.sinks import publish, read_published, read_version

BALANCE = "decimal(20,2)"


ACCOUNTS = (
    f"client_code string, month date, n_orders long, n_uncosted long, opening_balance {BALANCE}, charged {BALANCE}, closing_balance {BALANCE}"
)


def open_books(clients: DataFrame, orders: DataFrame, out: str) -> None:
    """Store the balances, without a month, and the costed ``orders`` by month as the state before the first closing."""
    empty = [F.lit(None).cast(t).alias(c) for c, t in (("n_orders", "long"), ("n_uncosted", "long"), ("opening_balance", BALANCE), ("charged", BALANCE))]
    accounts = clients.select(
        F.col("code").alias("client_code"), F.lit(None).cast("date").alias("month"), *empty, F.col("client_balance").cast(BALANCE).alias("closing_balance")
    )
    known = orders.withColumn("month", month_start("created_at")).join(accounts.select("client_code"), "client_code")
    by_month = known.where(F.col("month").isNotNull()).repartitionByRange("month", "id").sortWithinPartitions("month", "id")
    publish({"accounts": accounts, "open_orders": by_month}, out)


def close_month(accounts: DataFrame, orders: DataFrame, month: dt.date, out: str) -> DataFrame:
    """Charge one month's unpaid ``orders`` to the ``accounts`` as the month before left them; returns them as stored.

    An account without unpaid orders has no ``n_orders`` and keeps its balance.
    """
    unpaid = orders.where(F.col("status").isNull() | (F.col("status") != 1))
    charges = unpaid.groupBy("client_code").agg(
        F.count("*").alias("n_orders"),
        F.count_if(F.col("order_cost").isNull()).alias("n_uncosted"),
        F.coalesce(F.sum("order_cost"), F.lit(0)).cast(BALANCE).alias("charged"),
    )
    opening = accounts.select("client_code", F.col("closing_balance").alias("opening_balance"))
    after = opening.join(charges, "client_code", "left").select(
        "client_code", F.lit(month).alias("month"), "n_orders", "n_uncosted", "opening_balance", "charged",
        (F.col("opening_balance") - F.coalesce("charged", F.lit(0))).cast(BALANCE).alias("closing_balance"),
    )
    version = publish({"accounts": after, "paid_orders": orders.withColumn("status", F.lit(1).cast("tinyint"))}, out, "append")
    return read_version(accounts.sparkSession, out, version, "accounts", accounts.schema)


def close_months(clients: DataFrame, costed_orders: DataFrame, out: str, last_month: str = "2026-12") -> DataFrame:
    """Close every month up to ``last_month`` that is not closed yet; returns all invoices at ``out``.

    Orders without a time or of unknown clients are left out and stay unpaid,
    as do the orders of later months.
    """
    spark, schema = clients.sparkSession, T.StructType.fromDDL(ACCOUNTS)
    try:
        books = read_published(spark, out, "accounts", schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        open_books(clients, costed_orders, out)
        books = read_published(spark, out, "accounts", schema)
    closed = books.agg(F.max("month")).first()[0]
    accounts = books.where(F.col("month").eqNullSafe(F.lit(closed).cast("date")))
    orders = read_published(spark, out, "open_orders")
    last = dt.date.fromisoformat(f"{last_month}-01")
    for month in sorted(r.month for r in orders.select("month").distinct().collect()):  # one row for each month of the calendar
        if month <= last and (closed is None or month > closed):
            accounts = close_month(accounts, orders.where(F.col("month") == F.lit(month)).drop("month"), month, out)
    return read_published(spark, out, "accounts", schema).where(F.col("n_orders").isNotNull())


# Reference SQL (DuckDB, tables registered as views under their names).
MONTHLY_BILLING_SQL = f"""WITH {COSTED_ORDERS_CTE},
months AS (SELECT c.code AS client_code, CAST(date_trunc('month', o.created_at) AS DATE) AS month, any_value(c.client_balance) AS balance,
    count(*) AS n_orders, count(*) - count(o.order_cost) AS n_uncosted, coalesce(sum(o.order_cost), 0) AS charged
  FROM costed o JOIN lab_clients c ON c.code = o.client_code
  WHERE o.created_at < TIMESTAMP '2027-01-01' AND o.status IS DISTINCT FROM 1 GROUP BY 1, 2),
running AS (SELECT *, sum(charged) OVER (PARTITION BY client_code ORDER BY month) AS upto FROM months)
SELECT client_code, month, n_orders, n_uncosted, CAST(balance - upto + charged AS DECIMAL(20,2)) AS opening_balance,
  CAST(charged AS DECIMAL(20,2)) AS charged, CAST(balance - upto AS DECIMAL(20,2)) AS closing_balance FROM running"""
