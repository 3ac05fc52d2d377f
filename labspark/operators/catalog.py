"""Catalogue views, worklists and routing.

The catalogue is service -> test set (per city) -> tests.  The tables that
describe it (services, test sets, service-set bridge, analyzers) have a
fixed size, whereas order lines grow without bound.  Everything that depends
only on the catalogue is therefore resolved on the catalogue side first:
:func:`service_routes` gives, for every (service, city), the tests it means
there and where each can be performed, and stores it.  Expanding order lines
is then one join to the line's client city and one join to that small table;
Spark knows the size of both and broadcasts them while it is under its
threshold, so the lines stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.functions import as_client_code
from labspark.functions import set_members as split_set
from labspark.operators.pricing import unique_prices
from labspark.sources.sinks import stored


def set_members(test_sets: DataFrame) -> DataFrame:
    """One row per test set and distinct non-NULL member test: ``set_key, set_name, test_key``."""
    members = F.array_distinct(F.filter("test_keys", lambda k: k.isNotNull()))
    return test_sets.select(
        F.col("keycode").alias("set_key"), F.col("name").alias("set_name"), F.explode(members).alias("test_key")
    )


def outsourced_elements(test_sets: DataFrame) -> DataFrame:
    """One row per test set and distinct non-NULL element of its outsourced list."""
    elements = F.array_distinct(F.filter("outsourced", lambda e: e.isNotNull()))
    return test_sets.select(
        F.col("keycode").alias("set_key"), F.col("name").alias("set_name"), F.explode(elements).alias("e")
    ).select(
        "set_key",
        "set_name",
        F.col("e.citi").alias("city"),
        F.col("e.outsourcer").alias("outsourcer"),
        F.col("e.outsourcer_name").alias("outsourcer_full_name"),
    )


def analyzer_tests(analyzers: DataFrame) -> DataFrame:
    """One row per analyzer and distinct test key it lists."""
    return analyzers.select(
        F.col("short_name").alias("analyzer"),
        F.col("name").alias("analyzer_name"),
        F.col("citi").alias("city"),
        F.explode(F.array_distinct("test_keys")).alias("test_key"),
    ).where(F.col("test_key").isNotNull())


def client_price(price_list: DataFrame, services: DataFrame) -> DataFrame:
    """Every client's price list with the service's name, turnaround, result type and container."""
    svc = services.select(
        F.col("code").alias("service_code"),
        F.col("full_name").alias("service_name"),
        "due_date",
        "result_type",
        "container",
    )
    return (
        unique_prices(price_list.select("client_code", "service_code", "cost"))
        .join(svc, "service_code", "inner")
        .select("client_code", "service_code", "service_name", "due_date", "result_type", "container", "cost")
    )


def client_price_for(view: DataFrame, client_code: object = "1000") -> DataFrame:
    """One client's price list; a code given as a number is taken as its decimal text."""
    return view.where(F.col("client_code") == as_client_code(client_code))


def set_references(test_sets: DataFrame, ref_ranges: DataFrame) -> DataFrame:
    """One row per test set, member test and normal range of that test; tests without a range drop."""
    ranges = ref_ranges.select(
        F.col("test_keycode").alias("test_key"),
        F.col("id").alias("reference_id"),
        "sex",
        "age_from",
        "age_to",
        "value_from",
        "value_to",
        "text_referens",
    )
    return set_members(test_sets).join(ranges, "test_key", "inner").select(
        "set_key", "set_name", "test_key", "reference_id", "sex", "age_from", "age_to",
        "value_from", "value_to", "text_referens",
    )


def set_references_for(view: DataFrame, set_key: str | None = None) -> DataFrame:
    """One test set's ranges.  Default set: the one with most rows, ties by smallest key."""
    if set_key is not None:
        return view.where(F.col("set_key") == F.lit(set_key))
    busiest = (
        view.groupBy("set_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("set_key").asc())
        .limit(1)
        .select("set_key")
    )
    return view.join(busiest, "set_key", "left_semi")


def service_catalog(
    service_sets: DataFrame, services: DataFrame, test_sets: DataFrame, lab_tests: DataFrame
) -> DataFrame:
    """For each service and city: its sets and tests there, container, biomaterial and turnaround."""
    svc = services.select(
        F.col("code").alias("service_code"),
        F.col("full_name").alias("service_name"),
        "due_date",
        "result_type",
        "container",
        "material",
    )
    tests = lab_tests.select("test_key", F.col("name").alias("test_name"))
    bridge = service_sets.select(
        F.col("citi").alias("city"),
        F.col("sold_service_code").alias("service_code"),
        F.col("test_set_keycode").alias("set_key"),
    )
    return (
        bridge.join(svc, "service_code", "inner")
        .join(set_members(test_sets), "set_key", "inner")
        .join(tests, "test_key", "inner")
        .select(
            "city", "service_code", "service_name", "due_date", "result_type", "container", "material",
            "set_key", "set_name", "test_key", "test_name",
        )
    )


def sold_sets(service_sets: DataFrame) -> DataFrame:
    """The sets that each service means in each city."""
    return service_sets.select(
        F.col("sold_service_code").alias("service_code"),
        F.col("citi").alias("city"),
        F.col("test_set_keycode").alias("set_key"),
    )


def service_tests(service_sets: DataFrame, test_sets: DataFrame) -> DataFrame:
    """For each (service, city): every set it means there and each distinct member test."""
    return sold_sets(service_sets).join(set_members(test_sets).drop("set_name"), "set_key", "inner").select(
        "service_code", "city", "set_key", "test_key"
    )


def service_routes(service_sets: DataFrame, test_sets: DataFrame, analyzers: DataFrame) -> DataFrame:
    """:func:`service_tests` plus where each test can be performed in that city.

    The first rule that holds wins: 'outsourced' when the set is outsourced
    for the city, 'local' when an analyzer in the city runs the test,
    'remote' when any other analyzer runs it, otherwise 'unroutable'.  The
    routes are stored and read back: Spark then sees how small they are and
    brings them to the order lines, instead of shuffling the lines.
    """
    outsourced = outsourced_elements(test_sets).select("set_key", "city").distinct().withColumn("_out", F.lit(True))
    runs = analyzer_tests(analyzers)
    local = runs.where(F.col("city").isNotNull()).select("test_key", "city").distinct().withColumn("_local", F.lit(True))
    remote = runs.select("test_key").distinct().withColumn("_remote", F.lit(True))
    route = (
        F.when(F.col("_out"), F.lit("outsourced"))
        .when(F.col("_local"), F.lit("local"))
        .when(F.col("_remote"), F.lit("remote"))
        .otherwise(F.lit("unroutable"))
    )
    routes = (
        service_tests(service_sets, test_sets)
        .join(outsourced, ["set_key", "city"], "left")
        .join(local, ["test_key", "city"], "left")
        .join(remote, "test_key", "left")
        .select("service_code", "city", "set_key", "test_key", route.alias("route"))
    )
    return stored(routes, "service-routes")


def expand_lines(lines: DataFrame, clients: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join order lines to their client's city and to a per-(service, city) catalogue table.

    Extra columns of ``lines`` and ``catalogue`` are carried through.  Lines
    whose client is unknown or has no city, or whose service is not offered
    there, give no rows; a repeated line gives its rows again.
    """
    cities = clients.select(F.col("code").alias("client_code"), F.col("citi").alias("city")).where(
        F.col("city").isNotNull()
    )
    keyed = lines.join(cities, "client_code", "inner").withColumnRenamed(
        "order_service", "service_code"
    )
    return keyed.join(catalogue, ["service_code", "city"], "inner")


WORKLIST_COLUMNS = ("order_id", "client_code", "city", "service_code", "set_key", "test_key")


def order_worklist(lines: DataFrame, clients: DataFrame, service_sets: DataFrame, test_sets: DataFrame) -> DataFrame:
    """Every order line expanded into the tests of the set its service means in the client's city.

    The lines meet one stored catalogue table after another, whose sizes Spark
    knows, so it broadcasts them and the lines stay where they are.
    """
    sets = expand_lines(lines.select("order_id", "client_code", "order_service"), clients, sold_sets(service_sets))
    return sets.join(set_members(test_sets).drop("set_name"), "set_key", "inner").select(*WORKLIST_COLUMNS)


def route_worklist(
    lines: DataFrame, clients: DataFrame, service_sets: DataFrame, test_sets: DataFrame, analyzers: DataFrame
) -> DataFrame:
    """The order worklist with the route of each test; same rows as :func:`order_worklist`."""
    return expand_lines(
        lines.select("order_id", "client_code", "order_service"), clients,
        service_routes(service_sets, test_sets, analyzers),
    ).select(*WORKLIST_COLUMNS, "route")


def analyzers_by_test(lab_tests: DataFrame, analyzers: DataFrame) -> DataFrame:
    """Which analyzers run each test and where; tests no analyzer runs keep one NULL row."""
    return (
        lab_tests.select("test_key", F.col("name").alias("test_name"))
        .join(analyzer_tests(analyzers), "test_key", "left")
        .select("test_key", "test_name", "analyzer", "analyzer_name", "city")
    )


def outsourced_sets(test_sets: DataFrame) -> DataFrame:
    """Which subcontractor performs which test set for which city."""
    return outsourced_elements(test_sets).select("city", "set_key", "set_name", "outsourcer", "outsourcer_full_name")


def city_overview(
    cities: DataFrame, clients: DataFrame, analyzers: DataFrame, service_sets: DataFrame, test_sets: DataFrame
) -> DataFrame:
    """Per city: laboratory flag and counts of clients, analyzers, services and outsourced sets."""
    n_clients = clients.groupBy(F.col("citi").alias("city")).agg(F.count(F.lit(1)).alias("n_clients"))
    n_analyzers = analyzers.groupBy(F.col("citi").alias("city")).agg(F.count(F.lit(1)).alias("n_analyzers"))
    n_services = service_sets.groupBy(F.col("citi").alias("city")).agg(
        F.count_distinct("sold_service_code").alias("n_services")
    )
    n_outsourced = (
        outsourced_elements(test_sets)
        .groupBy("city")
        .agg(F.count_distinct("set_key").alias("n_outsourced_sets"))
    )
    out = cities.select(F.col("name").alias("city"), "laboratory")
    for part in (n_clients, n_analyzers, n_services, n_outsourced):
        out = out.join(part, "city", "left")
    return out.select(
        "city",
        "laboratory",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast(T.LongType()).alias(c)
            for c in ("n_clients", "n_analyzers", "n_services", "n_outsourced_sets")
        ],
    )


def regional_service_differences(service_sets: DataFrame, test_sets: DataFrame) -> DataFrame:
    """Services whose code means different sets of tests in different cities."""
    members = set_members(test_sets).select(F.col("set_key").alias("test_set_keycode"), "test_key")
    contents = (
        service_sets.select("sold_service_code", "citi", "test_set_keycode")
        .join(members, "test_set_keycode", "left")
        .groupBy("sold_service_code", "citi")
        .agg(F.array_sort(F.collect_set("test_key")).alias("content"))
    )
    return (
        contents.groupBy(F.col("sold_service_code").alias("service_code"))
        .agg(
            F.count(F.lit(1)).alias("n_cities"),
            F.count_distinct("content").alias("n_variants"),
            F.min(F.size("content")).cast(T.LongType()).alias("smallest_variant"),
            F.max(F.size("content")).cast(T.LongType()).alias("largest_variant"),
        )
        .where(F.col("n_variants") > 1)
    )


def reference_coverage_gaps(test_sets: DataFrame, ref_ranges: DataFrame, lab_tests: DataFrame) -> DataFrame:
    """Tests listed in some set that have no normal range at all."""
    listed = set_members(test_sets).groupBy("test_key").agg(F.count(F.lit(1)).alias("n_sets"))
    with_range = ref_ranges.select(F.col("test_keycode").alias("test_key")).distinct()
    names = lab_tests.select("test_key", F.col("name").alias("test_name"))
    return (
        listed.join(with_range, "test_key", "left_anti")
        .join(names, "test_key", "left")
        .select("test_key", "test_name", "n_sets")
    )


def reference_age_gaps(ref_ranges: DataFrame, max_age: int = 120) -> DataFrame:
    """Per test and patient sex, the runs of whole-year ages 0..max_age that no range covers."""
    sexes = F.array(F.lit("mail"), F.lit("femail"))
    ranges = ref_ranges.select(
        F.col("test_keycode").alias("test_key"), split_set("sex").alias("members"), "age_from", "age_to"
    )
    per_sex = ranges.select("test_key", "members", "age_from", "age_to", F.explode(sexes).alias("sex"))
    applies = F.array_contains("members", F.lit("joint")) | F.array_contains("members", F.col("sex"))
    bands = (
        per_sex.groupBy("test_key", "sex")
        .agg(
            F.collect_list(
                F.when(applies, F.struct(F.col("age_from").alias("lo"), F.col("age_to").alias("hi")))
            ).alias("bands")
        )
    )
    ages = bands.select("test_key", "sex", "bands", F.explode(F.sequence(F.lit(0), F.lit(max_age))).alias("age"))
    covered = F.exists(
        "bands",
        lambda b: (b["lo"].isNull() | (b["lo"] <= F.col("age"))) & (b["hi"].isNull() | (F.col("age") <= b["hi"])),
    )
    uncovered = ages.where(~covered).select("test_key", "sex", F.col("age").cast(T.LongType()).alias("age"))
    run = Window.partitionBy("test_key", "sex").orderBy("age")
    return (
        uncovered.withColumn("_run", F.col("age") - F.row_number().over(run))
        .groupBy("test_key", "sex", "_run")
        .agg(F.min("age").alias("gap_from"), F.max("age").alias("gap_to"))
        .select("test_key", "sex", "gap_from", "gap_to")
    )


def reference_range_overlaps(ref_ranges: DataFrame) -> DataFrame:
    """Pairs of ranges of one test that apply to the same patients for at least two whole ages.

    The self-join is keyed on the test, so it only ever pairs the ranges of
    one test (a handful in the fixed-size catalogue), and the age-overlap
    condition is applied in the join itself.
    """
    r = ref_ranges.select("id", "test_keycode", split_set("sex").alias("members"), "age_from", "age_to")
    a = r.select(*[F.col(c).alias(f"a_{c}") for c in r.columns])
    b = r.select(*[F.col(c).alias(f"b_{c}") for c in r.columns])
    lo = F.greatest("a_age_from", "b_age_from")
    hi = F.least("a_age_to", "b_age_to")
    ages_overlap = lo.isNull() | hi.isNull() | (hi - lo >= 1)
    sexes_overlap = (
        (F.size("a_members") > 0)
        & (F.size("b_members") > 0)
        & (
            F.arrays_overlap("a_members", "b_members")
            | F.array_contains("a_members", F.lit("joint"))
            | F.array_contains("b_members", F.lit("joint"))
        )
    )
    cond = (F.col("a_test_keycode") == F.col("b_test_keycode")) & (F.col("a_id") < F.col("b_id"))
    return (
        a.join(b, cond & ages_overlap, "inner")
        .where(F.coalesce(sexes_overlap, F.lit(False)))
        .select(
            F.col("a_test_keycode").alias("test_key"),
            F.col("a_id").alias("id_a"),
            F.col("b_id").alias("id_b"),
            lo.alias("overlap_from"),
            hi.alias("overlap_to"),
        )
    )


def _lines_with_order_time(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return lines.select("order_id", "client_code", "order_service").join(
        orders.select(F.col("id").alias("order_id"), "created_at"), "order_id", "inner"
    )


def route_test_counts(service_sets: DataFrame, test_sets: DataFrame, analyzers: DataFrame) -> DataFrame:
    """Per (service, city, route): how many worklist rows one order line of that service brings."""
    return (
        service_routes(service_sets, test_sets, analyzers)
        .groupBy("service_code", "city", "route")
        .agg(F.count(F.lit(1)).alias("tests_per_line"))
    )


def city_daily_test_load(
    lines: DataFrame,
    orders: DataFrame,
    clients: DataFrame,
    service_sets: DataFrame,
    test_sets: DataFrame,
    analyzers: DataFrame,
) -> DataFrame:
    """Planned tests per city, calendar day of the order and route.

    Each line is joined to the routes its service has in the client's city
    (a catalogue-sized table of tests per line and route), not expanded into
    its tests, so the rows that reach the aggregate are lines times routes.
    """
    timed = _lines_with_order_time(lines, orders).withColumn("day", F.to_date("created_at"))
    return (
        expand_lines(timed, clients, route_test_counts(service_sets, test_sets, analyzers))
        .groupBy("city", "day", "route")
        .agg(
            F.sum("tests_per_line").cast(T.LongType()).alias("n_tests"),
            F.count_distinct("order_id").alias("n_orders"),
        )
    )


def test_volume_by_city_month(
    lines: DataFrame, orders: DataFrame, clients: DataFrame, service_sets: DataFrame, test_sets: DataFrame
) -> DataFrame:
    """How many times each test is to be performed per city and calendar month of the order.

    Lines are first counted per (client, service, month), so the expansion
    through the catalogue runs on those counts rather than on every line.
    """
    timed = _lines_with_order_time(lines, orders)
    line_counts = timed.groupBy(
        "client_code", "order_service", F.trunc(F.to_date("created_at"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_lines"))
    return (
        expand_lines(line_counts, clients, service_tests(service_sets, test_sets))
        .groupBy("city", "month", "test_key")
        .agg(F.sum("n_lines").cast(T.LongType()).alias("n_tests"))
    )


def outsourcer_volume(
    lines: DataFrame, clients: DataFrame, service_sets: DataFrame, test_sets: DataFrame, analyzers: DataFrame
) -> DataFrame:
    """Ordered tests credited to each subcontractor of their set for the row's city."""
    outsourced = route_worklist(lines, clients, service_sets, test_sets, analyzers).where(
        F.col("route") == "outsourced"
    )
    credit = outsourced_elements(test_sets).select("set_key", "city", "outsourcer").distinct()
    return (
        outsourced.join(credit, ["set_key", "city"], "inner")
        .groupBy("outsourcer", "city")
        .agg(
            F.count(F.lit(1)).alias("n_tests"),
            F.count_distinct("order_id").alias("n_orders"),
            F.count_distinct("set_key").alias("n_sets"),
        )
    )


def repeated_tests_per_order(worklist: DataFrame) -> DataFrame:
    """Tests an order would perform more than once, with the services that bring them."""
    return (
        worklist.groupBy("order_id", "test_key")
        .agg(F.count(F.lit(1)).alias("n_times"), F.array_sort(F.collect_set("service_code")).alias("services"))
        .where(F.col("n_times") > 1)
    )


def order_due_times(orders: DataFrame, lines: DataFrame, services: DataFrame) -> DataFrame:
    """When each order should be complete: creation time plus its longest service turnaround."""
    svc = services.select(F.col("code").alias("order_service"), "due_date")
    per_order = (
        lines.select("order_id", "order_service")
        .join(svc, "order_service", "inner")
        .groupBy(F.col("order_id").alias("id"))
        .agg(
            F.count_distinct("order_service").alias("n_services"),
            F.max("due_date").cast(T.IntegerType()).alias("max_due_days"),
        )
    )
    due_at = F.col("created_at") + F.make_dt_interval(days=F.col("max_due_days"))
    return orders.select("id", "created_at").join(per_order, "id", "inner").select(
        "id", "created_at", "n_services", "max_due_days", due_at.alias("due_at")
    )


def late_results(test_results: DataFrame, due_times: DataFrame) -> DataFrame:
    """Results reported after their order's due time, with the delay in hours."""
    due = due_times.select(F.col("id").alias("order_id"), "due_at").where(F.col("due_at").isNotNull())
    late = (
        test_results.select("result_id", "order_id", "reported_at")
        .where(F.col("reported_at").isNotNull())
        .join(due, "order_id", "inner")
        .where(F.col("reported_at") > F.col("due_at"))
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("due_at"), F.col("reported_at")) / F.lit(3_600_000_000.0)
    return late.select("result_id", "order_id", "reported_at", "due_at", hours.cast(T.DoubleType()).alias("hours_late"))


# --- reference SQL (DuckDB, tables registered as views under their names) ----

SET_MEMBERS_CTE = """members AS (
  SELECT DISTINCT keycode AS set_key, name AS set_name, test_key
  FROM (SELECT keycode, name, unnest(test_keys) AS test_key FROM test_sets) WHERE test_key IS NOT NULL)"""
OUTSOURCED_CTE = """outsourced AS (
  SELECT DISTINCT keycode AS set_key, name AS set_name, e.citi AS city, e.outsourcer AS outsourcer,
    e.outsourcer_name AS outsourcer_full_name
  FROM (SELECT keycode, name, unnest(outsourced) AS e FROM test_sets) WHERE e IS NOT NULL)"""
ANALYZER_TESTS_CTE = """runs AS (
  SELECT DISTINCT short_name AS analyzer, name AS analyzer_name, citi AS city, test_key
  FROM (SELECT short_name, name, citi, unnest(test_keys) AS test_key FROM analyzers) WHERE test_key IS NOT NULL)"""
WORKLIST_CTE = (
    SET_MEMBERS_CTE
    + """,
worklist AS (
  SELECT l.order_id, l.client_code, c.citi AS city, l.order_service AS service_code, m.set_key, m.test_key
  FROM order_lines l
  JOIN lab_clients c ON c.code = l.client_code
  JOIN service_sets b ON b.sold_service_code = l.order_service AND b.citi = c.citi
  JOIN members m ON m.set_key = b.test_set_keycode)"""
)
ROUTED_CTE = (
    WORKLIST_CTE
    + ",\n"
    + OUTSOURCED_CTE
    + ",\n"
    + ANALYZER_TESTS_CTE
    + """,
routed AS (
  SELECT w.*, CASE
    WHEN EXISTS (SELECT 1 FROM outsourced x WHERE x.set_key = w.set_key AND x.city = w.city) THEN 'outsourced'
    WHEN EXISTS (SELECT 1 FROM runs r WHERE r.test_key = w.test_key AND r.city = w.city) THEN 'local'
    WHEN EXISTS (SELECT 1 FROM runs r WHERE r.test_key = w.test_key) THEN 'remote'
    ELSE 'unroutable' END AS route
  FROM worklist w)"""
)

CLIENT_PRICE_SQL = """SELECT p.client_code, p.service_code, s.full_name AS service_name, s.due_date, s.result_type,
  s.container, p.cost
FROM (SELECT DISTINCT client_code, service_code, cost FROM price_list) p JOIN services s ON s.code = p.service_code"""

CLIENT_PRICE_FOR_SQL = f"SELECT * FROM ({CLIENT_PRICE_SQL}) WHERE client_code = '1000'"

SET_REFERENCES_SQL = f"""WITH {SET_MEMBERS_CTE}
SELECT m.set_key, m.set_name, m.test_key, r.id AS reference_id, r.sex, r.age_from, r.age_to, r.value_from,
  r.value_to, r.text_referens
FROM members m JOIN ref_ranges r ON r.test_keycode = m.test_key"""

SET_REFERENCES_FOR_SQL = f"""WITH refs AS ({SET_REFERENCES_SQL}),
busiest AS (SELECT set_key FROM refs GROUP BY set_key ORDER BY count(*) DESC, set_key ASC LIMIT 1)
SELECT * FROM refs WHERE set_key IN (SELECT set_key FROM busiest)"""

SERVICE_CATALOG_SQL = f"""WITH {SET_MEMBERS_CTE}
SELECT b.citi AS city, s.code AS service_code, s.full_name AS service_name, s.due_date, s.result_type, s.container,
  s.material, m.set_key, m.set_name, m.test_key, t.name AS test_name
FROM service_sets b
JOIN services s ON s.code = b.sold_service_code
JOIN members m ON m.set_key = b.test_set_keycode
JOIN lab_tests t ON t.test_key = m.test_key"""

ORDER_WORKLIST_SQL = f"WITH {WORKLIST_CTE} SELECT * FROM worklist"

ROUTE_WORKLIST_SQL = f"WITH {ROUTED_CTE} SELECT * FROM routed"

ANALYZERS_BY_TEST_SQL = f"""WITH {ANALYZER_TESTS_CTE}
SELECT t.test_key, t.name AS test_name, r.analyzer, r.analyzer_name, r.city
FROM lab_tests t LEFT JOIN runs r ON r.test_key = t.test_key"""

OUTSOURCED_SETS_SQL = f"""WITH {OUTSOURCED_CTE}
SELECT city, set_key, set_name, outsourcer, outsourcer_full_name FROM outsourced"""

CITY_OVERVIEW_SQL = f"""WITH {OUTSOURCED_CTE}
SELECT c.name AS city, c.laboratory, coalesce(k.n, 0) AS n_clients, coalesce(a.n, 0) AS n_analyzers,
  coalesce(s.n, 0) AS n_services, coalesce(o.n, 0) AS n_outsourced_sets
FROM cities c
LEFT JOIN (SELECT citi, count(*) AS n FROM lab_clients GROUP BY citi) k ON k.citi = c.name
LEFT JOIN (SELECT citi, count(*) AS n FROM analyzers GROUP BY citi) a ON a.citi = c.name
LEFT JOIN (SELECT citi, count(DISTINCT sold_service_code) AS n FROM service_sets GROUP BY citi) s ON s.citi = c.name
LEFT JOIN (SELECT city, count(DISTINCT set_key) AS n FROM outsourced GROUP BY city) o ON o.city = c.name"""

REGIONAL_SERVICE_DIFFERENCES_SQL = f"""WITH {SET_MEMBERS_CTE},
contents AS (
  SELECT b.sold_service_code, b.citi,
    coalesce(list_sort(list(DISTINCT m.test_key) FILTER (WHERE m.test_key IS NOT NULL)), []::VARCHAR[]) AS content
  FROM service_sets b LEFT JOIN members m ON m.set_key = b.test_set_keycode
  GROUP BY b.sold_service_code, b.citi)
SELECT sold_service_code AS service_code, count(*) AS n_cities, count(DISTINCT content) AS n_variants,
  CAST(min(len(content)) AS BIGINT) AS smallest_variant, CAST(max(len(content)) AS BIGINT) AS largest_variant
FROM contents GROUP BY sold_service_code HAVING count(DISTINCT content) > 1"""

REFERENCE_COVERAGE_GAPS_SQL = f"""WITH {SET_MEMBERS_CTE},
listed AS (SELECT test_key, count(*) AS n_sets FROM members GROUP BY test_key)
SELECT l.test_key, t.name AS test_name, l.n_sets
FROM listed l LEFT JOIN lab_tests t ON t.test_key = l.test_key
WHERE NOT EXISTS (SELECT 1 FROM ref_ranges r WHERE r.test_keycode = l.test_key)"""

SEX_SET_SQL = "CASE WHEN sex = '' THEN []::VARCHAR[] ELSE string_split(sex, ',') END"

REFERENCE_AGE_GAPS_SQL = f"""WITH r AS (SELECT test_keycode, {SEX_SET_SQL} AS m, age_from, age_to FROM ref_ranges),
grid AS (
  SELECT t.test_keycode, s.sex, a.age
  FROM (SELECT DISTINCT test_keycode FROM ref_ranges) t, (VALUES ('mail'), ('femail')) s(sex), range(0, 121) a(age)),
uncovered AS (
  SELECT g.* FROM grid g WHERE NOT EXISTS (
    SELECT 1 FROM r WHERE r.test_keycode = g.test_keycode
      AND (list_contains(r.m, 'joint') OR list_contains(r.m, g.sex))
      AND (r.age_from IS NULL OR r.age_from <= g.age) AND (r.age_to IS NULL OR g.age <= r.age_to)))
SELECT test_keycode AS test_key, sex, min(age) AS gap_from, max(age) AS gap_to
FROM (SELECT *, age - row_number() OVER (PARTITION BY test_keycode, sex ORDER BY age) AS run FROM uncovered)
GROUP BY test_keycode, sex, run"""

REFERENCE_RANGE_OVERLAPS_SQL = f"""WITH r AS (SELECT id, test_keycode, {SEX_SET_SQL} AS m, age_from, age_to FROM ref_ranges)
SELECT a.test_keycode AS test_key, a.id AS id_a, b.id AS id_b,
  greatest(a.age_from, b.age_from) AS overlap_from, least(a.age_to, b.age_to) AS overlap_to
FROM r a JOIN r b ON a.test_keycode = b.test_keycode AND a.id < b.id
WHERE len(a.m) > 0 AND len(b.m) > 0
  AND (list_has_any(a.m, b.m) OR list_contains(a.m, 'joint') OR list_contains(b.m, 'joint'))
  AND (greatest(a.age_from, b.age_from) IS NULL OR least(a.age_to, b.age_to) IS NULL
       OR least(a.age_to, b.age_to) - greatest(a.age_from, b.age_from) >= 1)"""

CITY_DAILY_TEST_LOAD_SQL = f"""WITH {ROUTED_CTE}
SELECT w.city, CAST(o.created_at AS DATE) AS day, w.route, count(*) AS n_tests, count(DISTINCT w.order_id) AS n_orders
FROM routed w JOIN lab_orders o ON o.id = w.order_id GROUP BY 1, 2, 3"""

TEST_VOLUME_BY_CITY_MONTH_SQL = f"""WITH {WORKLIST_CTE}
SELECT w.city, CAST(date_trunc('month', o.created_at) AS DATE) AS month, w.test_key, count(*) AS n_tests
FROM worklist w JOIN lab_orders o ON o.id = w.order_id GROUP BY 1, 2, 3"""

OUTSOURCER_VOLUME_SQL = f"""WITH {ROUTED_CTE},
credit AS (SELECT DISTINCT set_key, city, outsourcer FROM outsourced)
SELECT c.outsourcer, w.city, count(*) AS n_tests, count(DISTINCT w.order_id) AS n_orders,
  count(DISTINCT w.set_key) AS n_sets
FROM routed w JOIN credit c ON c.set_key = w.set_key AND c.city = w.city
WHERE w.route = 'outsourced' GROUP BY 1, 2"""

REPEATED_TESTS_PER_ORDER_SQL = f"""WITH {WORKLIST_CTE}
SELECT order_id, test_key, count(*) AS n_times, list_sort(list(DISTINCT service_code)) AS services
FROM worklist GROUP BY order_id, test_key HAVING count(*) > 1"""

ORDER_DUE_TIMES_SQL = """SELECT o.id, o.created_at, x.n_services, x.max_due_days,
  o.created_at + to_days(x.max_due_days) AS due_at
FROM lab_orders o JOIN (
  SELECT l.order_id, count(DISTINCT l.order_service) AS n_services, CAST(max(s.due_date) AS INTEGER) AS max_due_days
  FROM order_lines l JOIN services s ON s.code = l.order_service GROUP BY l.order_id) x ON x.order_id = o.id"""

LATE_RESULTS_SQL = f"""WITH due AS ({ORDER_DUE_TIMES_SQL})
SELECT t.result_id, t.order_id, t.reported_at, d.due_at,
  (epoch_us(t.reported_at) - epoch_us(d.due_at)) / 3600000000.0 AS hours_late
FROM test_results t JOIN due d ON d.id = t.order_id
WHERE t.reported_at IS NOT NULL AND d.due_at IS NOT NULL AND t.reported_at > d.due_at"""

ORDER_COMPLETENESS_SQL = f"""WITH {WORKLIST_CTE},
planned AS (SELECT DISTINCT order_id, test_key FROM worklist),
reported AS (SELECT DISTINCT order_id, test_key FROM test_results WHERE reported_at IS NOT NULL),
pairs AS (
  SELECT coalesce(p.order_id, r.order_id) AS order_id, p.order_id IS NOT NULL AS is_planned,
    r.order_id IS NOT NULL AS is_reported
  FROM planned p FULL JOIN reported r ON r.order_id = p.order_id AND r.test_key = p.test_key)
SELECT order_id, count(*) FILTER (WHERE is_planned) AS n_planned,
  count(*) FILTER (WHERE is_planned AND is_reported) AS n_reported,
  count(*) FILTER (WHERE is_planned AND NOT is_reported) AS n_missing,
  count(*) FILTER (WHERE is_reported AND NOT is_planned) AS n_unplanned,
  count(*) FILTER (WHERE is_planned AND NOT is_reported) = 0 AS complete
FROM pairs GROUP BY order_id"""
