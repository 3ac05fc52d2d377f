"""Client segments and the demand forecast against direct pandas computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from labspark.operators import catalog, planning
from labspark.sources import read_table


def test_segments_follow_their_rules(spark, small_root):
    lines = read_table(spark, small_root, "order_lines")
    prices = read_table(spark, small_root, "price_list")
    clients = read_table(spark, small_root, "lab_clients")
    got = planning.client_segments(lines, prices, clients).toPandas().set_index("client_code")
    pdf = lines.toPandas()
    assert sorted(got.index) == sorted(pdf.client_code.unique())
    for code, grp in pdf.groupby("client_code"):
        counts = grp.order_service.value_counts(dropna=False)
        shares = counts / counts.sum()
        row = got.loc[code]
        assert row.n_lines == len(grp) and row.n_orders == grp.order_id.nunique()
        assert row.n_services == grp.order_service.nunique()
        assert np.isclose(row.concentration, (shares ** 2).sum())
        assert np.isclose(row.top_service_share, shares.max())
        mix = "focused" if row.concentration >= 0.25 else ("broad" if row.n_services >= 20 else "mixed")
        assert row["mix"] == mix and row.segment == f"{row.volume_tier}-{mix}"
    key = got[got.volume_tier == "key"].n_lines
    small = got[got.volume_tier == "small"].n_lines
    assert key.empty or small.empty or key.min() > small.max()


def test_forecast_is_level_times_weekday_profile(spark, small_root):
    tables = {t: read_table(spark, small_root, t)
              for t in ("lab_orders", "order_lines", "lab_clients", "service_sets", "test_sets")}
    got = planning.daily_demand_forecast(
        tables["lab_orders"], tables["order_lines"], tables["lab_clients"], tables["service_sets"],
        tables["test_sets"],
    ).toPandas()
    assert len(got) == got.city.nunique() * 31
    orders = tables["lab_orders"].toPandas().dropna(subset=["created_at"])
    cities = tables["lab_clients"].toPandas().dropna(subset=["citi"]).set_index("code").citi
    orders["city"] = orders.client_code.map(cities)
    orders = orders.dropna(subset=["city"])
    orders["day"] = orders.created_at.dt.date
    end = dt.date(2027, 1, 1)
    window = orders[(orders.day < end) & (orders.day >= end - dt.timedelta(days=112))]
    recent = window[window.day >= end - dt.timedelta(days=56)]
    for city, grp in window.groupby("city"):
        level = (recent.city == city).sum() / 56
        weekday = pd.to_datetime(grp.day).dt.dayofweek
        factor = grp.groupby(weekday).size() / 16 / (len(grp) / 112)
        mine = got[got.city == city].set_index("day")
        for day, row in mine.iterrows():
            want = level * factor.get(pd.Timestamp(day).dayofweek, 0.0)
            assert np.isclose(row.forecast_orders, want)


def test_completeness_counts_planned_and_reported_pairs(spark, small_root):
    from labspark.operators import results

    worklist = catalog.order_worklist(*(read_table(spark, small_root, t)
                                        for t in ("order_lines", "lab_clients", "service_sets", "test_sets")))
    res = read_table(spark, small_root, "test_results")
    got = results.order_completeness(worklist, res).toPandas().set_index("order_id")
    planned = set(map(tuple, worklist.select("order_id", "test_key").toPandas().itertuples(index=False)))
    rp = res.toPandas()
    reported = set(map(tuple, rp[rp.reported_at.notna()][["order_id", "test_key"]].itertuples(index=False)))
    for order_id in {o for o, _ in planned | reported}:
        p = {t for o, t in planned if o == order_id}
        r = {t for o, t in reported if o == order_id}
        row = got.loc[order_id]
        assert (row.n_planned, row.n_reported, row.n_missing, row.n_unplanned) == (
            len(p), len(p & r), len(p - r), len(r - p))


def test_turnaround_matches_a_direct_computation(spark, small_root):
    from labspark.operators import results

    t = {n: read_table(spark, small_root, n) for n in (
        "order_lines", "lab_clients", "service_sets", "test_sets", "lab_orders", "test_results", "services")}
    worklist = catalog.order_worklist(t["order_lines"], t["lab_clients"], t["service_sets"], t["test_sets"])
    got = results.service_turnaround(worklist, t["lab_orders"], t["test_results"], t["services"]).toPandas()
    got = got.set_index("service_code")
    plan = worklist.select("order_id", "service_code", "test_key").distinct().toPandas()
    res = t["test_results"].toPandas().dropna(subset=["reported_at"]).groupby(["order_id", "test_key"]).reported_at.max()
    orders = t["lab_orders"].toPandas().set_index("id").created_at
    due = t["services"].toPandas().set_index("code").due_date
    plan["reported_at"] = [res.get((o, k)) for o, k in zip(plan.order_id, plan.test_key)]
    plan = plan[plan.order_id.isin(orders.index)]
    for service, grp in plan.groupby("service_code"):
        per_order = grp.groupby("order_id").agg(n=("test_key", "size"), r=("reported_at", "count"),
                                                done=("reported_at", "max"))
        created = orders.loc[per_order.index]
        ok = (per_order.n == per_order.r) & created.notna().to_numpy()
        hours = ((per_order.done - created) / pd.Timedelta(hours=1))[ok].to_numpy(dtype=float)
        row = got.loc[service]
        assert row.n_orders == len(per_order) and row.n_complete == len(hours)
        if len(hours):
            assert np.isclose(row.on_time_share, (hours <= due.get(service) * 24).mean())
            below = (hours < row.median_hours).sum()
            assert below <= 0.51 * len(hours) + 1e-9 and (hours <= row.median_hours).sum() >= 0.49 * len(hours)
