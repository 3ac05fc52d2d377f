"""What the orders demand of services, instruments and tubes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.functions import month_start
from labspark.operators.catalog import analyzer_tests, expand_lines, service_routes


def services_ordered_together(lines: DataFrame) -> DataFrame:
    """Every pair of services that at least one order contains: ``n_orders`` with both, and their ``lift``.

    A lift above 1 means that the two are ordered together more often than if
    orders chose them independently.  Orders with the same set of services are
    counted first, so a popular set is paired once, not once per order.  No
    pair is left out, and the pairs of a set are made one after another.
    """
    sets = (
        lines.where(F.col("order_service").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("order_service")).alias("services"))
        .groupBy("services")
        .agg(F.count("*").alias("n"))
    )
    single = sets.select(F.explode("services").alias("service"), "n").groupBy("service").agg(F.sum("n").alias("n"))
    total = sets.agg(F.sum("n").alias("n_all"))  # one row
    later = F.slice("services", F.col("place") + 2, F.greatest(F.size("services") - F.col("place") - 1, F.lit(0)))
    pairs = (
        sets.select("n", "services", F.posexplode("services").alias("place", "service_a"))
        .select("n", "service_a", F.explode(later).alias("service_b"))
        .groupBy("service_a", "service_b")
        .agg(F.sum("n").alias("n_orders"))
    )
    by_chance = F.col("n_a").cast("double") * F.col("n_b")
    return (
        pairs.join(single.toDF("service_a", "n_a"), "service_a")
        .join(single.toDF("service_b", "n_b"), "service_b")
        .join(F.broadcast(total))
        .select("service_a", "service_b", "n_orders", (F.col("n_orders").cast("double") * F.col("n_all") / by_chance).alias("lift"))
    )


def analyzer_outage_impact(
    lines: DataFrame, clients: DataFrame, service_sets: DataFrame, test_sets: DataFrame, analyzers: DataFrame
) -> DataFrame:
    """For each analyzer, the ordered tests that would suffer if it failed.

    ``n_tests`` counts the tests ordered in its city and done there that it can
    run, ``n_sole`` those that no other analyzer of the city runs, and
    ``n_lost`` those of them that no analyzer of another city runs either.
    What an outage loses is worked out on the catalogue alone and weighted with
    the number of lines per client and service, so lines are only counted.
    """
    ordered = lines.groupBy("client_code", "order_service").agg(F.count("*").alias("n"))
    local = service_routes(service_sets, test_sets, analyzers).where(F.col("route") == "local")
    demand = expand_lines(ordered, clients, local).groupBy("city", "test_key").agg(F.sum("n").alias("n"))
    runs = analyzer_tests(analyzers).select("analyzer", "city", "test_key")
    here = runs.groupBy("city", "test_key").agg(F.count("*").alias("n_here"))
    everywhere = runs.groupBy("test_key").agg(F.count("*").alias("n_everywhere"))
    sole = F.col("n_here") == 1
    impact = (
        runs.join(demand, ["city", "test_key"])
        .join(here, ["city", "test_key"])
        .join(everywhere, "test_key")
        .groupBy("analyzer")
        .agg(
            F.sum("n").alias("n_tests"),
            F.sum(F.when(sole, F.col("n"))).alias("n_sole"),
            F.sum(F.when(sole & (F.col("n_everywhere") == 1), F.col("n"))).alias("n_lost"),
        )
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_tests", "n_sole", "n_lost")]
    every = analyzers.select(F.col("short_name").alias("analyzer"), F.col("citi").alias("city"))
    return every.join(impact, "analyzer", "left").select("analyzer", "city", *counts)


def tube_demand(lines: DataFrame, orders: DataFrame, clients: DataFrame, services: DataFrame) -> DataFrame:
    """Tubes of each kind per client city and month; services of an order with the same container share one."""
    kinds = services.select(F.col("code").alias("order_service"), "container").where(F.col("container").isNotNull())
    tubes = lines.join(kinds, "order_service").groupBy(F.col("order_id").alias("id")).agg(F.collect_set("container").alias("tubes"))
    cities = clients.select(F.col("code").alias("client_code"), F.col("citi").alias("city"))
    return (
        orders.select("id", "client_code", month_start("created_at").alias("month"))
        .join(tubes, "id")
        .join(cities, "client_code", "left")
        .select("city", "month", F.explode("tubes").alias("container"))
        .groupBy("city", "month", "container")
        .agg(F.count("*").alias("n_tubes"))
    )


# --- reference SQL (DuckDB, tables registered as views under their names) ----

SERVICES_ORDERED_TOGETHER_SQL = """WITH s AS (
  SELECT DISTINCT order_id, order_service AS service FROM order_lines WHERE order_service IS NOT NULL),
n AS (SELECT service, count(*) AS n FROM s GROUP BY 1), total AS (SELECT count(DISTINCT order_id) AS n FROM s)
SELECT a.service AS service_a, b.service AS service_b, count(*) AS n_orders,
  CAST(count(*) AS DOUBLE) * any_value(total.n) / (CAST(any_value(na.n) AS DOUBLE) * any_value(nb.n)) AS lift
FROM s a JOIN s b ON a.order_id = b.order_id AND a.service < b.service
JOIN n na ON na.service = a.service JOIN n nb ON nb.service = b.service, total GROUP BY 1, 2"""

ANALYZER_OUTAGE_IMPACT_SQL = """WITH runs AS (SELECT DISTINCT short_name, citi, unnest(test_keys) AS test_key FROM analyzers),
members AS (SELECT DISTINCT keycode, unnest(test_keys) AS test_key FROM test_sets),
away AS (SELECT DISTINCT keycode, e.citi AS citi FROM (SELECT keycode, unnest(outsourced) AS e FROM test_sets)),
work AS (SELECT c.citi, m.test_key FROM order_lines l JOIN lab_clients c ON c.code = l.client_code
  JOIN service_sets b ON b.sold_service_code = l.order_service AND b.citi = c.citi
  JOIN members m ON m.keycode = b.test_set_keycode
  WHERE NOT EXISTS (SELECT 1 FROM away o WHERE o.keycode = m.keycode AND o.citi = c.citi)),
demand AS (SELECT citi, test_key, count(*) AS n FROM work GROUP BY 1, 2),
served AS (SELECT r.short_name, d.n,
    NOT EXISTS (SELECT 1 FROM runs o WHERE o.test_key = r.test_key AND o.citi = r.citi AND o.short_name <> r.short_name) AS sole,
    NOT EXISTS (SELECT 1 FROM runs o WHERE o.test_key = r.test_key AND o.citi IS DISTINCT FROM r.citi) AS nowhere
  FROM runs r JOIN demand d ON d.citi = r.citi AND d.test_key = r.test_key)
SELECT a.short_name AS analyzer, a.citi AS city, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_tests,
  CAST(coalesce(sum(n) FILTER (sole), 0) AS BIGINT) AS n_sole, CAST(coalesce(sum(n) FILTER (sole AND nowhere), 0) AS BIGINT) AS n_lost
FROM analyzers a LEFT JOIN served s ON s.short_name = a.short_name GROUP BY 1, 2"""

TUBE_DEMAND_SQL = """WITH tubes AS (SELECT DISTINCT l.order_id, s.container
  FROM order_lines l JOIN services s ON s.code = l.order_service WHERE s.container IS NOT NULL)
SELECT c.citi AS city, CAST(date_trunc('month', o.created_at) AS DATE) AS month, t.container, count(*) AS n_tubes
FROM lab_orders o JOIN tubes t ON t.order_id = o.id LEFT JOIN lab_clients c ON c.code = o.client_code GROUP BY 1, 2, 3"""
