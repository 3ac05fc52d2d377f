"""Daily analyzer plans and drift alarms on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from labspark.operators import balance, drift
from labspark.operators.catalog import route_worklist
from labspark.plans import jobs
from labspark.sources import read_table
from labspark.sources.sinks import read_published
from labspark.testing.compare import differences
from tests.conftest import table, ts
from tests.test_demand import clinic, rows


@pytest.mark.parametrize("seed", range(40))
def test_nobody_hands_work_to_a_busier_analyzer(seed):
    """This holds for one division only: the one whose loads are as even as can be."""
    rng = np.random.default_rng(seed)
    works, staff = rng.integers(1, 40), rng.integers(1, 12)
    able = rng.random((works, staff)) < rng.choice([0.1, 0.3, 0.6])
    able[np.arange(works), rng.integers(0, staff, works)] = True
    able = able[:, able.any(0)]
    amounts = rng.integers(1, 1000, works).astype(float)
    given = balance.divide(amounts, able)
    load = given.sum(0)
    assert np.allclose(given.sum(1), amounts) and (given >= 0).all() and not given[~able].any()
    for part, own in zip(given, able, strict=True):
        assert load[part > 0].max() <= load[own].min() * (1 + 1e-4)


def test_a_day_is_divided_among_the_analyzers_of_its_cities(spark):
    lines, clients, bridge, sets, analyzers = clinic(spark)
    orders = rows(spark, "lab_orders", "id client_code created_at", [
        (1, "a", ts("2026-01-01 10:00:00")), (2, "b", ts("2026-01-01 23:59:59")), (4, "a", ts("2026-01-02 00:00:00")), (6, "a", None)])
    plan = balance.analyzer_plan(lines, orders, clients, bridge, sets, analyzers)
    # Two tests t1 and two tests t2 in Tver: A1 alone runs t2 there, so A2 takes every t1.
    first, second = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    want = [(first, "A1", "Tver", 2.0), (first, "A2", "Tver", 2.0), (first, "A3", "Omsk", 1.0), (second, "A4", None, 1.0)]
    assert differences(balance.analyzer_loads(plan, analyzers).collect(), want) == ""
    assert balance.analyzer_plan(lines.limit(0), orders, clients, bridge, sets, analyzers).count() == 0


def test_loads_of_the_sample_are_even_and_complete(spark, odd_root, scratch_dir):
    names = ("order_lines", "lab_orders", "lab_clients", "service_sets", "test_sets", "analyzers")
    lines, orders, clients, bridge, sets, analyzers = (read_table(spark, odd_root, name) for name in names)
    days = {r.id: r.created_at.date() for r in orders.where("created_at IS NOT NULL").collect()}
    runs = defaultdict(set)
    for a in analyzers.collect():
        for test in a.test_keys or []:
            runs[test, "remote"].add(a.short_name)
            runs[test, a.citi].add(a.short_name)
    able, total = defaultdict(set), defaultdict(int)
    for r in route_worklist(lines, clients, bridge, sets, analyzers).where("route IN ('local', 'remote')").collect():
        if r.order_id in days:
            day = days[r.order_id]
            able[day, r.city, r.test_key] = runs[r.test_key, r.city if r.route == "local" else "remote"]
            total[day, r.city, r.test_key] += 1
    found = jobs.balance_analyzer_load(spark, odd_root, scratch_dir)
    loads = {(r.day, r.analyzer): r.load for r in found.collect()}
    assert loads.keys() == {(key[0], a) for key, own in able.items() for a in own}
    planned = read_published(spark, scratch_dir, "analyzer_plan").join(found.drop("city"), ["day", "analyzer"])
    planned = planned.groupBy("day", "city", "test_key").agg(
        F.sum("n_tests").alias("n"), F.max("load").alias("most"), F.collect_set("analyzer").alias("analyzers")
    )
    rows_of_plan = planned.collect()
    assert len(rows_of_plan) == len(total)
    for r in rows_of_plan:
        key = (r.day, r.city, r.test_key)
        assert able[key].issuperset(r.analyzers)
        assert abs(r.n - total[key]) < 1e-6 * total[key]
        assert r.most <= min(loads[r.day, a] for a in able[key]) * 1.001


def alarms(results, window, drift_share):
    """Runs of drifting moving means, by a loop over each test's results in exact fractions."""
    found = []
    for test in {r[1] for r in results}:
        own = sorted((r[3], r[0], r[2]) for r in results if r[1] == test and r[2] not in (None, drift.SENTINEL) and r[3])
        if not own:
            continue
        usual, last = Fraction(sum(v for *_, v in own)) / len(own), None
        for i in range(window - 1, len(own)):
            mean = Fraction(sum(v for *_, v in own[i - window + 1 : i + 1])) / window
            off = mean - usual
            direction = None if abs(off) <= drift_share * abs(usual) else "high" if off > 0 else "low"
            if direction and direction == last:
                found[-1][3:5] = own[i][1], max(found[-1][4], mean, key=lambda m: abs(m - usual))
                found[-1][5] += 1
            elif direction:
                found.append([own[i][1], test, direction, own[i][1], mean, 1])
            last = direction
    return [(a, test, way, z, n, float(peak)) for a, test, way, z, peak, n in found]


@pytest.mark.parametrize("block", [3, 7, 1000])
def test_drift_alarms_equal_a_loop_however_results_are_cut(spark, block):
    rng = random.Random(2)
    start = ts("2026-01-01 00:00:00")
    results = []
    for i in range(400):
        test = rng.choice(["hot", "hot", "hot", "below zero", "rare"])
        value = Decimal(rng.choice([8, 9, 10, 10, 11, 12])) * (-1 if test == "below zero" else 1)
        results.append((i, test, rng.choice([value] * 20 + [None, drift.SENTINEL]), start + dt.timedelta(minutes=20 * rng.randint(0, 90))))
    results += [(500, "once", Decimal(5), start), (501, "hot", Decimal(9), None), (502, "zero", Decimal(0), start)]
    df = rows(spark, "test_results", "result_id test_key value reported_at", results)
    found = drift.result_drift_alarms(df, window=3, max_drift="0.1", block=block)
    columns = ["first_result_id", "test_key", "direction", "last_result_id", "n_results", "peak_mean"]
    want = alarms(results, 3, Fraction(1, 10))
    assert len(want) > 20
    assert differences(found.select(*columns).collect(), want) == ""


def test_no_results_raise_no_alarm(spark):
    assert drift.result_drift_alarms(table(spark, "test_results", [])).count() == 0
