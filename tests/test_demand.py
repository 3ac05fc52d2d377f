"""Demand, patient and price-gap reports on rows made up for the test, against direct computations."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal
from statistics import median

from labspark.operators import demand, intervals, patients, price_gaps
from labspark.operators.catalog import route_worklist
from labspark.testing.compare import differences
from tests.conftest import table, ts


def rows(spark, name, columns, values):
    return table(spark, name, [dict(zip(columns.split(), v, strict=True)) for v in values])


def test_pairs_of_services_equal_a_direct_count(spark):
    rng = random.Random(1)
    orders = {i: {rng.choice("abcdefg") for _ in range(rng.randint(0, 6))} for i in range(60)} | {60: {f"s{i}" for i in range(70)}}
    lines = [(i, "c", s) for i, own in orders.items() for s in own for _ in range(rng.randint(1, 2))] + [(61, "c", None)]
    uses = {s: sum(s in own for own in orders.values()) for s in set().union(*orders.values())}
    n = sum(1 for own in orders.values() if own)
    both = {(a, b): sum({a, b} <= own for own in orders.values()) for a, b in itertools.combinations(sorted(uses), 2)}
    found = demand.services_ordered_together(rows(spark, "order_lines", "order_id client_code order_service", lines))
    assert differences(found.collect(), [(a, b, k, k * n / (uses[a] * uses[b])) for (a, b), k in both.items() if k]) == ""


def clinic(spark):
    """Two cities; set S means two tests in Tver and another one in Omsk, and Omsk sends set O away."""
    analyzers = rows(spark, "analyzers", "short_name citi test_keys", [
        ("A1", "Tver", ["t1", "t2", "t2"]), ("A2", "Tver", ["t1"]), ("A3", "Omsk", ["t2", "t3"]), ("A4", None, ["t4", None]), ("A5", "Omsk", [])])
    sets = rows(spark, "test_sets", "keycode test_keys outsourced", [
        ("S-T", ["t1", "t2"], None), ("S-O", ["t3"], []), ("O", ["t3"], [("lab", "Lab", "Omsk")]), ("R", ["t4", "t9"], None)])
    bridge = rows(spark, "service_sets", "test_set_keycode sold_service_code citi", [
        ("S-T", "s", "Tver"), ("S-O", "s", "Omsk"), ("O", "o", "Omsk"), ("R", "r", "Tver")])
    clients = rows(spark, "lab_clients", "code citi", [("a", "Tver"), ("b", "Omsk"), ("c", None)])
    lines = rows(spark, "order_lines", "order_id client_code order_service", [
        (1, "a", "s"), (1, "a", "s"), (2, "b", "s"), (3, "b", "o"), (4, "a", "r"), (5, "c", "s"), (6, "a", "o")])
    return lines, clients, bridge, sets, analyzers


def test_each_route_has_its_rows(spark):
    found = [(r.order_id, r.set_key, r.test_key, r.route) for r in route_worklist(*clinic(spark)).collect()]
    assert sorted(found) == [
        (1, "S-T", "t1", "local"), (1, "S-T", "t1", "local"), (1, "S-T", "t2", "local"), (1, "S-T", "t2", "local"),
        (2, "S-O", "t3", "local"), (3, "O", "t3", "outsourced"), (4, "R", "t4", "remote"), (4, "R", "t9", "unroutable"),
    ]


def test_outage_impact_equals_removing_each_analyzer(spark):
    lines, clients, bridge, sets, analyzers = clinic(spark)
    found = {r.analyzer: (r.n_tests, r.n_sole, r.n_lost) for r in demand.analyzer_outage_impact(lines, clients, bridge, sets, analyzers).collect()}
    assert found == {"A1": (4, 2, 0), "A2": (2, 0, 0), "A3": (1, 1, 1), "A4": (0, 0, 0), "A5": (0, 0, 0)}

    def local(analyzers):
        routes = route_worklist(lines, clients, bridge, sets, analyzers).groupBy("route").count().collect()
        return {r.route: r["count"] for r in routes}

    whole = local(analyzers)
    for name, (_, sole, lost) in found.items():
        left = local(analyzers.where(f"short_name <> '{name}'"))
        assert whole["local"] - left.get("local", 0) == sole
        if sole:
            assert left.get("unroutable", 0) - whole["unroutable"] == lost


def test_tubes_are_shared_within_an_order(spark):
    lines = rows(spark, "order_lines", "order_id client_code order_service", [
        (1, "a", "x"), (1, "a", "x"), (1, "b", "y"), (1, "a", "z"), (2, "a", "x"), (3, "q", "x"), (3, "q", None), (9, "a", "x")])
    orders = rows(spark, "lab_orders", "id client_code created_at", [
        (1, "a", ts("2026-03-31 23:59:59")), (2, "a", ts("2026-03-01")), (3, "q", None), (4, "a", None)])
    clients = rows(spark, "lab_clients", "code citi", [("a", "Tver")])
    services = rows(spark, "services", "code container", [("x", "red"), ("y", "red"), ("z", "blue")])
    march = ts("2026-03-01").date()
    assert sorted(map(tuple, demand.tube_demand(lines, orders, clients, services).collect()), key=str) == [
        ("Tver", march, "blue", 1), ("Tver", march, "red", 2), (None, None, "red", 1)]


def test_results_are_compared_with_the_same_patients_last_one(spark):
    day = [ts(f"2026-01-{d:02}") for d in range(1, 10)]
    results = rows(spark, "test_results", "result_id order_id test_key value reported_at", [
        (1, 10, "t", Decimal(10), day[1]), (2, 10, "t", Decimal(4), day[2]), (3, 11, "t", Decimal(6), day[3]), (4, 12, "t", Decimal("9.0001"), day[3]),
        (5, 13, "t", Decimal(0), day[4]), (6, 14, "t", Decimal(1), day[5]), (7, 15, "t", Decimal(99999), day[6]), (8, 16, "t", None, day[6]),
        (9, 17, "t", Decimal(5), None), (10, 18, "t", Decimal(5), day[7]), (11, 19, "t", Decimal(5), day[8]), (12, 11, "u", Decimal(5), day[8])])
    owners = [(o, 1) for o in range(10, 18)] + [(18, None), (19, None)]
    found = patients.patient_delta_check(results, rows(spark, "order_patients", "order_id patient_id", owners)).collect()
    assert sorted((r.result_id, r.previous_result_id, r.change, r.exceeds) for r in found) == [
        (3, 2, 0.5, False), (4, 3, 3.0001 / 6, True), (5, 4, -1.0, True), (6, 5, None, True)]


def test_reports_keep_pending_tests_and_unplanned_results(spark):
    worklist = spark.createDataFrame([(1, "S", "t"), (1, "S", "t"), (1, "S", "u"), (1, "R", "t")], "order_id long, set_key string, test_key string")
    results = rows(spark, "test_results", "result_id order_id test_key age sex value reported_at", [
        (1, 1, "t", 30, "mail", Decimal("9.87"), ts("2026-01-01")), (2, 1, "t", 30, "mail", Decimal("1.26"), ts("2026-01-01")),
        (3, 1, "u", 30, "mail", Decimal(1), None), (4, 1, "v", 30, "mail", Decimal(1), ts("2026-01-02"))])
    ranges = rows(spark, "ref_ranges", "id test_keycode sex value_from value_to", [(5, "t", "joint", Decimal(2), Decimal(3))])
    tests = rows(spark, "lab_tests", "test_key name decimal_place", [("t", "Iron", 1), ("u", "Zinc", 0)])
    sets = rows(spark, "test_sets", "keycode name", [("S", "Metals")])
    found = patients.order_reports(worklist, results, ranges, tests, sets).collect()
    assert sorted(((r.set_name, r.test_name, r.result_id, r.reported_value, r.value_to, r.flag) for r in found), key=str) == [
        ("Metals", "Iron", 2, Decimal("1.3"), Decimal(3), "low"), ("Metals", "Zinc", None, None, None, "pending"),
        (None, "Iron", 2, Decimal("1.3"), Decimal(3), "low"), (None, None, 4, Decimal(1), None, "no_range")]


def test_suggested_prices_are_nested_medians(spark):
    prices = {("a", "x"): 10, ("b", "x"): 20, ("c", "x"): 60, ("a", "y"): 5, ("b", "y"): 8, ("c", "z"): 0}
    given = [(*k, Decimal(v)) for k, v in prices.items()] * 2
    lines = [(1, "c", "y"), (1, "c", "y"), (1, "a", "z"), (1, "d", "x"), (1, "c", "z"), (1, "a", "?"), (1, "a", None)]
    found = price_gaps.suggest_missing_prices(
        rows(spark, "order_lines", "order_id client_code order_service", lines),
        rows(spark, "price_list", "client_code service_code cost", given),
        rows(spark, "services", "code", [("x",), ("y",), ("z",)]),
    )
    typical = {"x": 20.0, "y": 6.5}
    level = {"a": median([10 / 20, 5 / 6.5]), "c": 3.0}
    assert differences(found.collect(), [
        ("c", "y", 2, 6.5, 3.0, 19.5), ("a", "z", 1, None, level["a"], None), ("d", "x", 1, typical["x"], None, None)]) == ""


def test_lines_are_recovered_only_when_one_price_is_meant(spark):
    prices = [("1000", "Ab-1", 5), ("1000", "Ab-1", 5), ("1000", "É 2", 6), ("1000", "q", 7), ("1000", "Q", 8), ("K-9", "q", 9)]
    lines = [(1, "1000", "ab‑1"), (2, "1000", "ab‑1"), (3, "1000 ", "e 2"), (4, "1000", "Ab-1"), (5, "1000", "q "), (6, "K9", "q"),
             (7, "k–9", "Q"), (8, "1000", None), (9, "1000", "Аb-1")]  # the last begins with a Cyrillic letter
    found = price_gaps.recover_unpriced_lines(
        rows(spark, "order_lines", "order_id client_code order_service", lines),
        rows(spark, "price_list", "client_code service_code cost", [(c, s, Decimal(p)) for c, s, p in prices]),
    )
    assert sorted(map(tuple, found.collect())) == [
        ("1000", "ab‑1", "1000", "Ab-1", Decimal(5), 2), ("1000 ", "e 2", "1000", "É 2", Decimal(6), 1), ("k–9", "Q", "K-9", "q", Decimal(9), 1)]


def test_provisional_bounds_are_the_first_to_reach_their_share(spark):
    rng = random.Random(2)
    values = {"few": [Decimal(1)] * 39, "many": [Decimal(rng.randint(1, 30)) / 4 for _ in range(401)], "known": [Decimal(1)] * 50, "edge": [Decimal(i) for i in range(1, 41)]}
    results = [(i, k, v) for k, vs in values.items() for i, v in enumerate([*vs, Decimal(99999), None])]
    found = intervals.provisional_ranges(
        rows(spark, "lab_tests", "test_key", [(k,) for k in values]),
        rows(spark, "ref_ranges", "id test_keycode", [(1, "known")]),
        rows(spark, "test_results", "result_id test_key value", results),
    )

    def bound(ordered, share):
        return next(v for i, v in enumerate(ordered, 1) if i * 1000 >= share * len(ordered))

    expected = {k: (bound(sorted(values[k]), 25), bound(sorted(values[k]), 975)) for k in ("many", "edge")}
    assert {r.test_keycode: (r.value_from, r.value_to) for r in found.collect()} == expected
