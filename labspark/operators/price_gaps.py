"""Closing gaps in the price lists: prices that are missing, and codes written differently from the price list's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.operators.pricing import unique_prices, unpriced_lines_by_client
from labspark.operators.quality import folded


def suggest_missing_prices(lines: DataFrame, price_list: DataFrame, services: DataFrame) -> DataFrame:
    """A price for every service that a client orders without having any price for it.

    The suggestion is the service's ``typical_cost`` (the median over all
    clients) times the client's ``price_level`` (the median, over its own
    prices, of price to typical cost).  Both are exact; each is NULL where there
    is no price above 0 to take it from.
    """
    prices = unique_prices(price_list.where(F.col("cost") > 0)).select("client_code", "service_code", F.col("cost").cast("double").alias("cost"))
    typical = prices.groupBy("service_code").agg(F.median("cost").alias("typical_cost"))
    levels = (
        prices.join(typical, "service_code")
        .groupBy("client_code")
        .agg(F.median(F.col("cost") / F.col("typical_cost")).alias("price_level"))
    )
    ordered = lines.groupBy("client_code", "order_service").agg(F.count("*").alias("n_lines"))
    known = services.select(F.col("code").alias("order_service")).distinct()
    priced = price_list.select("client_code", F.col("service_code").alias("order_service"))
    return (
        ordered.join(known, "order_service", "left_semi")
        .join(priced, ["client_code", "order_service"], "left_anti")
        .join(typical.withColumnRenamed("service_code", "order_service"), "order_service", "left")
        .join(levels, "client_code", "left")
        .select(
            "client_code", "order_service", "n_lines", "typical_cost", "price_level",
            (F.col("typical_cost") * F.col("price_level")).alias("suggested_cost"),
        )
    )


def written_alike(code: str) -> F.Column:
    """A code without what clients write differently: case, accents, white space and the kind of dash."""
    return F.regexp_replace(F.regexp_replace(folded(code), r"(?U)\s", ""), r"\p{Pd}", "-")


def recover_unpriced_lines(lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Unpriced lines whose codes are written like those of exactly one price.

    Codes are compared once per distinct pair of client and service.  Pairs
    that are like several prices are left out, because their meaning is unclear.
    """
    alike = {"client": written_alike("client_code"), "service": written_alike("order_service")}
    unpriced = unpriced_lines_by_client(lines, price_list).drop("n_orders").withColumns(alike)
    prices = unique_prices(price_list).select(
        F.col("client_code").alias("priced_client"), F.col("service_code").alias("priced_service"), "cost"
    )
    prices = prices.withColumns({"client": written_alike("priced_client"), "service": written_alike("priced_service")})
    found = F.struct("priced_client", "priced_service", "cost")
    return (
        unpriced.join(prices, ["client", "service"])
        .groupBy("client_code", "order_service", "n_lines")
        .agg(F.count("*").alias("n"), F.min(found).alias("price"))
        .where(F.col("n") == 1)
        .select("client_code", "order_service", "price.*", "n_lines")
    )


# --- reference SQL (DuckDB, tables registered as views under their names) ----

SUGGEST_MISSING_PRICES_SQL = """WITH p AS (
  SELECT DISTINCT client_code, service_code, CAST(cost AS DOUBLE) AS cost FROM price_list WHERE cost > 0),
typical AS (SELECT service_code, median(cost) AS typical_cost FROM p GROUP BY 1),
levels AS (SELECT client_code, median(cost / typical_cost) AS price_level FROM p JOIN typical USING (service_code) GROUP BY 1)
SELECT l.client_code, l.order_service, count(*) AS n_lines, any_value(typical_cost) AS typical_cost,
  any_value(price_level) AS price_level, any_value(typical_cost) * any_value(price_level) AS suggested_cost
FROM order_lines l LEFT JOIN typical t ON t.service_code = l.order_service LEFT JOIN levels v ON v.client_code = l.client_code
WHERE l.order_service IN (SELECT code FROM services)
  AND NOT EXISTS (SELECT 1 FROM price_list q WHERE q.client_code = l.client_code AND q.service_code = l.order_service)
GROUP BY 1, 2"""
