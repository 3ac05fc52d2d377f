"""Validity windows, age gaps and range overlaps on small hand-built ranges."""

from __future__ import annotations

import datetime as dt

from labspark.operators import catalog, pricing
from tests.conftest import table, ts


def test_validity_window_is_half_open_with_dates_at_midnight(spark):
    ranges = table(spark, "ref_ranges", [
        {"id": 1, "test_keycode": "T", "date_from": ts("2026-12-31 23:00:00"), "date_to": dt.date(2027, 1, 1)},
        {"id": 2, "test_keycode": "T", "date_from": ts("2026-12-31 23:00:00"), "date_to": dt.date(2027, 1, 2)},
        {"id": 3, "test_keycode": "T", "date_from": ts("2027-01-01 00:00:00"), "date_to": None},
        {"id": 4, "test_keycode": "T", "date_from": ts("2027-01-01 00:00:01"), "date_to": None},
    ])
    got = sorted(r.id for r in pricing.active_ranges_as_of(ranges, "2027-01-01 00:00:00").collect())
    assert got == [2, 3]


def test_age_gaps_are_maximal_runs_per_sex(spark):
    ranges = table(spark, "ref_ranges", [
        {"id": 1, "test_keycode": "T", "age_from": 0, "age_to": 17, "sex": "joint"},
        {"id": 2, "test_keycode": "T", "age_from": 30, "age_to": None, "sex": "femail"},
        {"id": 3, "test_keycode": "T", "age_from": 18, "age_to": 29, "sex": "mail,femail"},
        {"id": 4, "test_keycode": "U", "age_from": None, "age_to": None, "sex": None},
    ])
    got = sorted((r.test_key, r.sex, r.gap_from, r.gap_to) for r in catalog.reference_age_gaps(ranges).collect())
    assert got == [("T", "mail", 30, 120), ("U", "femail", 0, 120), ("U", "mail", 0, 120)]


def test_overlaps_need_two_shared_ages_and_a_shared_sex(spark):
    ranges = table(spark, "ref_ranges", [
        {"id": 1, "test_keycode": "T", "age_from": 0, "age_to": 18, "sex": "joint"},
        {"id": 2, "test_keycode": "T", "age_from": 18, "age_to": 60, "sex": "mail"},    # shares only age 18
        {"id": 3, "test_keycode": "T", "age_from": 17, "age_to": None, "sex": "femail"},  # shares 17 and 18 with 1
        {"id": 4, "test_keycode": "T", "age_from": None, "age_to": None, "sex": ""},     # empty set: no patients
        {"id": 5, "test_keycode": "T", "age_from": 50, "age_to": 70, "sex": "mail"},
    ])
    got = sorted((r.id_a, r.id_b, r.overlap_from, r.overlap_to)
                 for r in catalog.reference_range_overlaps(ranges).collect())
    assert got == [(1, 3, 17, 18), (2, 5, 50, 60)]
