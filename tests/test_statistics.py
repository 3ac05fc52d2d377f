"""Approximate and iterative statistics against brute-force computations on the same rows."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd

from labspark.operators import intervals, sketches
from labspark.sources import read_table
from tests.conftest import table


def _values(spark, root):
    return read_table(spark, root, "test_results").select("test_key", "age", "sex", "value").toPandas()


def _rank_ok(values: np.ndarray, v: float, q: float, slack: float) -> bool:
    n = len(values)
    below = (values < v).sum()
    at_or_below = (values <= v).sum()
    return below <= (q + slack) * n and at_or_below >= (q - slack) * n


def test_percentiles_are_within_one_percent_rank(spark, small_root):
    got = sketches.approx_result_percentiles(read_table(spark, small_root, "test_results")).toPandas()
    pdf = _values(spark, small_root).dropna(subset=["value"])
    for row in got.itertuples():
        vals = pdf.loc[pdf.test_key == row.test_key, "value"].astype(float).to_numpy()
        assert row.n_values == len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(vals, float(v), q, 0.01)


def test_adult_intervals_are_within_half_percent_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = sketches.estimated_reference_intervals(read_table(spark, root, "test_results")).toPandas()
    pdf = _values(spark, root)
    pdf = pdf[pdf.value.notna() & (pdf.value.astype(float) != 99999.0) & pdf.age.between(18, 65)
              & pdf.sex.isin(["mail", "femail"])]
    sizes = pdf.groupby(["test_key", "sex"]).size()
    assert set(got.set_index(["test_key", "sex"]).index) == set(sizes[sizes >= 120].index)
    for row in got.itertuples():
        vals = pdf[(pdf.test_key == row.test_key) & (pdf.sex == row.sex)].value.astype(float).to_numpy()
        assert _rank_ok(vals, float(row.lower), 0.025, 0.005)
        assert _rank_ok(vals, float(row.upper), 0.975, 0.005)


def test_distinct_services_within_five_percent(spark, data_dir):
    lines = read_table(spark, f"{data_dir}/sf0.01", "order_lines")
    got = sketches.approx_distinct_services_per_client(lines).toPandas().set_index("client_code")
    exact = lines.toPandas().groupby("client_code").agg(n=("order_id", "size"), d=("order_service", "nunique"))
    for code, row in exact.iterrows():
        assert got.loc[code, "n_lines"] == row.n
        assert abs(got.loc[code, "approx_services"] - row.d) <= max(0.05 * row.d, 0.5)


def _trim(vals: np.ndarray) -> tuple[int, int, float, float]:
    kept, passes = vals, 0
    while True:
        m, s = kept.mean(), kept.std()
        nxt = kept[np.abs(kept - m) <= 3 * s]
        if len(nxt) == len(kept):
            return len(kept), passes, m, s
        kept, passes = nxt, passes + 1


def test_trimmed_intervals_match_a_direct_loop(spark, small_root):
    got = intervals.trimmed_reference_intervals(read_table(spark, small_root, "test_results")).toPandas()
    pdf = _values(spark, small_root).dropna(subset=["value"])
    counts = pdf.groupby("test_key").size()
    assert set(got.test_key) == set(counts[counts >= 20].index)
    for row in got.itertuples():
        vals = pdf.loc[pdf.test_key == row.test_key, "value"].astype(float).to_numpy()
        n_kept, passes, m, s = _trim(vals)
        assert (row.n_start, row.n_kept, row.passes) == (len(vals), n_kept, passes)
        assert np.isclose(row.mean, m) and np.isclose(row.sd, s)
        assert np.isclose(row.lower, m - 1.96 * s) and np.isclose(row.upper, m + 1.96 * s)


def test_frequent_services_are_exact(spark, small_root):
    lines = read_table(spark, small_root, "order_lines")
    got = sketches.frequent_services(lines).toPandas().set_index("order_service").est_lines
    counts = lines.toPandas().order_service.dropna().value_counts()
    want = counts[counts >= 0.01 * counts.sum()]
    pd.testing.assert_series_equal(got.sort_index(), want.sort_index(), check_names=False, check_dtype=False)


def test_equal_values_are_never_trimmed(spark):
    rows = [{"result_id": i, "order_id": i, "test_key": "T", "value": Decimal("0.1")} for i in range(1000)]
    (row,) = intervals.trimmed_reference_intervals(table(spark, "test_results", rows)).collect()
    assert (row.n_kept, row.passes, row["mean"], row.sd) == (1000, 0, 0.1, 0.0)
