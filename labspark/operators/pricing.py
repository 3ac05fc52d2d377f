"""Pricing order lines and costing orders.

A line is priced by its *own* client and service (the line's client may differ
from the order's).  Costing adds the prices of an order's new lines to its
stored cost; one unpriced line makes the order's cost NULL, because a
missing price adds NULL to the total and nothing resets it.

Plan shape: the price list is de-duplicated with a partial aggregate and
joined to the lines on ``(client_code, service)``.  Spark broadcasts it when
its size allows that, also at run time, and otherwise splits skewed keys.  The
priced lines are then partitioned by ``order_id``, which both the aggregate to
per-order totals and the join back to the orders use, so the orders table is the
only other side that moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.functions import adjust_money, instant, utc_date
from labspark.schema import MONEY

EXACT_COST = T.DecimalType(22, 2)
TOTAL = T.DecimalType(20, 2)

ORDER_COLUMNS = ("id", "client_code", "order_cost", "status", "created_at")
LINE_COLUMNS = ("order_id", "client_code", "order_service")


def unique_prices(price_list: DataFrame) -> DataFrame:
    """One price per ``(client_code, service_code)``; identical repeated rows count once."""
    return price_list.dropDuplicates(["client_code", "service_code"])


def price_lines(lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Every line with the cost of its own client's price for its service, NULL when unpriced.

    The row count equals that of ``lines``: repeated lines stay repeated and
    each price key matches at most one price.  Extra line columns are kept.
    """
    prices = (
        price_list.select("client_code", "service_code", "cost")
        .dropDuplicates(["client_code", "service_code"])
        .withColumnRenamed("service_code", "order_service")
    )
    return lines.join(prices, ["client_code", "order_service"], "left").select(
        *lines.columns, "cost"
    )


def order_line_totals(lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Per order id: number of lines, number of unpriced lines and the sum of line prices.

    The few lines of an order move to its partition before they are summed.
    Summing them first where they are read would keep the sums of all orders
    there in the memory of one task, for a shuffle that is only somewhat smaller.
    """
    return (
        price_lines(lines.select(*LINE_COLUMNS), price_list)
        .select("order_id", "cost")
        .repartition("order_id")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("cost").isNull()).alias("n_unpriced"),
            F.sum("cost").alias("line_sum"),
        )
    )


def _with_line_totals(orders: DataFrame, lines: DataFrame, price_list: DataFrame) -> DataFrame:
    totals = order_line_totals(lines, price_list).withColumnRenamed("order_id", "id")
    return orders.join(totals, "id", "left")


def apply_line_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Orders with per-order line totals (``order_id, n_lines, n_unpriced, line_sum``) added.

    Returns the order columns with the new ``order_cost`` plus ``n_lines``
    (0 when the order has no lines).  Totals of unknown orders are ignored.
    """
    joined = orders.join(totals.withColumnRenamed("order_id", "id"), "id", "left")
    new_cost = (
        F.when(F.col("n_lines").isNull() | (F.col("n_lines") == 0), F.col("order_cost"))
        .when(F.col("n_unpriced") > 0, F.lit(None).cast(MONEY))
        .otherwise(adjust_money("order_cost", "line_sum"))
    )
    return joined.select(
        "id",
        "client_code",
        new_cost.alias("order_cost"),
        "status",
        "created_at",
        F.coalesce(F.col("n_lines"), F.lit(0)).alias("n_lines"),
    )


def costed_orders(orders: DataFrame, lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Orders after adding all of ``lines`` (see :func:`increment_order_cost`), plus ``n_lines``.

    ``n_lines`` is the number of the order's lines (0 when none); reports that
    need both the new cost and the line count use this to scan lines once.
    """
    return apply_line_totals(orders, order_line_totals(lines, price_list))


def increment_order_cost(orders: DataFrame, new_lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """The next orders table after new lines arrive.

    An order with new lines gets its stored cost plus their prices, a
    repeated line charged each time; it becomes NULL when the stored cost is
    NULL or any new line is unpriced.  Orders without new lines keep their
    cost; lines of unknown orders change nothing.  A cost beyond
    decimal(10,2) fails the job.
    """
    return costed_orders(orders, new_lines, price_list).select(*ORDER_COLUMNS)


def cost_overflow_orders(orders: DataFrame, lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Orders whose exact new cost would not fit decimal(10,2); empty means costing can proceed."""
    joined = _with_line_totals(orders, lines, price_list)
    exact = (F.col("order_cost").cast(EXACT_COST) + F.col("line_sum").cast(EXACT_COST)).cast(EXACT_COST)
    return (
        joined.where((F.col("n_lines") > 0) & (F.col("n_unpriced") == 0))
        .select("id", exact.alias("exact_cost"))
        .where(F.abs("exact_cost") >= F.lit(100_000_000).cast(EXACT_COST))
    )


def order_cost_drift(orders: DataFrame, lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Orders with lines whose stored cost differs from the priced sum of their lines."""
    joined = orders.join(
        order_line_totals(lines, price_list).withColumnRenamed("order_id", "id"), "id", "inner"
    )
    line_total = F.when(F.col("n_unpriced") > 0, F.lit(None).cast(TOTAL)).otherwise(F.col("line_sum"))
    return (
        joined.select(
            "id",
            "client_code",
            F.col("order_cost").alias("stored_cost"),
            line_total.cast(TOTAL).alias("line_total"),
        )
        .where(~F.col("stored_cost").eqNullSafe(F.col("line_total")))
    )


def unpriced_lines_by_client(lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Per line client and ordered service: the unpriced lines and their distinct orders."""
    return (
        price_lines(lines.select(*LINE_COLUMNS), price_list)
        .where(F.col("cost").isNull())
        .groupBy("client_code", "order_service")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("order_id").alias("n_orders"))
    )


def expired_price_lines(lines: DataFrame, orders: DataFrame, price_list: DataFrame) -> DataFrame:
    """Line occurrences charged at a price that was not valid when the order was created.

    ``created_at`` is read as UTC.  A price is 'expired' when its ``date_to``
    midnight is at or before the order time and 'not_yet_valid' when its
    ``date_from`` is after it.
    """
    prices = unique_prices(price_list).withColumnRenamed("service_code", "order_service")
    placed = lines.select(*LINE_COLUMNS).join(
        orders.select(F.col("id").alias("order_id"), "created_at").where(F.col("created_at").isNotNull()),
        "order_id",
        "inner",
    )
    priced = placed.join(prices, ["client_code", "order_service"], "inner")
    problem = (
        F.when(
            F.col("date_to").isNotNull() & (F.col("date_to").cast(T.TimestampNTZType()) <= F.col("created_at")),
            F.lit("expired"),
        ).when(F.col("date_from") > F.col("created_at").cast(T.TimestampType()), F.lit("not_yet_valid"))
    )
    return priced.select(
        "order_id", "client_code", "order_service", "cost", "created_at", "date_from", "date_to",
        problem.alias("problem"),
    ).where(F.col("problem").isNotNull())


def active_as_of(
    df: DataFrame,
    as_of: dt.datetime | str | None = None,
    start: str = "date_from",
    end: str = "date_to",
) -> DataFrame:
    """Rows valid at the instant ``as_of`` (read as UTC): ``start <= as_of < end``.

    A NULL ``end`` is open-ended; a DATE ``end`` means its midnight UTC.  Both
    comparisons are against literals on bare columns, so they push down to
    the Parquet scan.
    """
    end_type = df.schema[end].dataType
    if isinstance(end_type, T.DateType):
        before_end = F.col(end) > F.lit(utc_date(as_of))
    else:
        before_end = F.col(end) > instant(as_of)
    return df.where((F.col(start) <= instant(as_of)) & (F.col(end).isNull() | before_end))


def active_prices_as_of(price_list: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Distinct price rows valid at ``as_of``."""
    return active_as_of(price_list, as_of).distinct()


def active_ranges_as_of(ref_ranges: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Normal ranges valid at ``as_of``, copied unchanged."""
    return active_as_of(ref_ranges, as_of)


# --- reference SQL (DuckDB, tables registered as views under their names) ----

UNIQUE_PRICES_CTE = "prices AS (SELECT DISTINCT client_code, service_code, cost FROM price_list)"
PRICED_LINES_CTE = (
    UNIQUE_PRICES_CTE
    + """,
priced AS (
  SELECT l.order_id, l.client_code, l.order_service, p.cost
  FROM order_lines l
  LEFT JOIN prices p ON p.client_code = l.client_code AND p.service_code = l.order_service)"""
)
LINE_TOTALS_CTE = (
    PRICED_LINES_CTE
    + """,
totals AS (
  SELECT order_id, count(*) AS n_lines, count(*) - count(cost) AS n_unpriced, sum(cost) AS line_sum
  FROM priced GROUP BY order_id)"""
)
COSTED_ORDERS_CTE = (
    LINE_TOTALS_CTE
    + """,
costed AS (
  SELECT o.id, o.client_code,
    CAST(CASE WHEN t.order_id IS NULL THEN o.order_cost
              WHEN t.n_unpriced > 0 THEN NULL
              ELSE o.order_cost + t.line_sum END AS DECIMAL(10,2)) AS order_cost,
    o.status, o.created_at, coalesce(t.n_lines, 0) AS n_lines
  FROM lab_orders o LEFT JOIN totals t ON t.order_id = o.id)"""
)

PRICE_LINES_SQL = f"WITH {PRICED_LINES_CTE} SELECT order_id, client_code, order_service, cost FROM priced"

INCREMENT_ORDER_COST_SQL = (
    f"WITH {COSTED_ORDERS_CTE} SELECT id, client_code, order_cost, status, created_at FROM costed"
)

COST_OVERFLOW_ORDERS_SQL = f"""WITH {LINE_TOTALS_CTE}
SELECT o.id, CAST(o.order_cost + t.line_sum AS DECIMAL(22,2)) AS exact_cost
FROM lab_orders o JOIN totals t ON t.order_id = o.id
WHERE t.n_lines > 0 AND t.n_unpriced = 0 AND abs(o.order_cost + t.line_sum) >= 100000000"""

ORDER_COST_DRIFT_SQL = f"""WITH {LINE_TOTALS_CTE}
SELECT id, client_code, stored_cost, line_total FROM (
  SELECT o.id, o.client_code, o.order_cost AS stored_cost,
    CAST(CASE WHEN t.n_unpriced > 0 THEN NULL ELSE t.line_sum END AS DECIMAL(20,2)) AS line_total
  FROM lab_orders o JOIN totals t ON t.order_id = o.id)
WHERE stored_cost IS DISTINCT FROM line_total"""

UNPRICED_LINES_BY_CLIENT_SQL = f"""WITH {PRICED_LINES_CTE}
SELECT client_code, order_service, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders
FROM priced WHERE cost IS NULL GROUP BY client_code, order_service"""

EXPIRED_PRICE_LINES_SQL = """WITH prices AS (SELECT DISTINCT * FROM price_list)
SELECT order_id, client_code, order_service, cost, created_at, date_from, date_to, problem FROM (
  SELECT l.order_id, l.client_code, l.order_service, p.cost, o.created_at, p.date_from, p.date_to,
    CASE WHEN p.date_to IS NOT NULL AND CAST(p.date_to AS TIMESTAMP) <= o.created_at THEN 'expired'
         WHEN p.date_from > timezone('UTC', o.created_at) THEN 'not_yet_valid' END AS problem
  FROM order_lines l
  JOIN lab_orders o ON o.id = l.order_id
  JOIN prices p ON p.client_code = l.client_code AND p.service_code = l.order_service
  WHERE o.created_at IS NOT NULL)
WHERE problem IS NOT NULL"""

ACTIVE_PRICES_AS_OF_SQL = """SELECT DISTINCT client_code, service_code, cost, date_from, date_to FROM price_list
WHERE date_from <= TIMESTAMPTZ '2027-01-01 00:00:00+00' AND (date_to IS NULL OR date_to > DATE '2027-01-01')"""

ACTIVE_RANGES_AS_OF_SQL = """SELECT * FROM ref_ranges
WHERE date_from <= TIMESTAMPTZ '2027-01-01 00:00:00+00' AND (date_to IS NULL OR date_to > DATE '2027-01-01')"""
