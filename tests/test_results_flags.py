"""Choosing a normal range and flagging results."""

from __future__ import annotations

from decimal import Decimal

from labspark.operators import results
from tests.conftest import table


def _flags(spark, ranges, res, tests=None):
    tests = tests or [{"test_key": "T", "decimal_place": 2}]
    out = results.flag_results(
        table(spark, "test_results", res), table(spark, "ref_ranges", ranges), table(spark, "lab_tests", tests)
    )
    return {r.result_id: (r.flag, r.reference_id, r.reported_value) for r in out.collect()}


def test_bands_share_endpoints_and_gaps_have_no_range(spark):
    ranges = [
        {"id": 1, "test_keycode": "T", "age_from": 0, "age_to": 50, "sex": "joint",
         "value_from": Decimal("0"), "value_to": Decimal("15")},
        {"id": 2, "test_keycode": "T", "age_from": 50, "age_to": 99, "sex": "joint",
         "value_from": Decimal("0"), "value_to": Decimal("30")},
    ]
    res = [
        {"result_id": 1, "order_id": 1, "test_key": "T", "age": 49, "sex": "mail", "value": Decimal("20")},
        {"result_id": 2, "order_id": 1, "test_key": "T", "age": 50, "sex": "mail", "value": Decimal("20")},
        {"result_id": 3, "order_id": 1, "test_key": "T", "age": 99, "sex": "mail", "value": Decimal("30")},
        {"result_id": 4, "order_id": 1, "test_key": "T", "age": 100, "sex": "mail", "value": Decimal("1")},
    ]
    got = _flags(spark, ranges, res)
    assert {k: v[0] for k, v in got.items()} == {1: "high", 2: "normal", 3: "normal", 4: "no_range"}
    assert got[2][1] == 2


def test_sex_specific_range_beats_joint_and_text_norms(spark):
    ranges = [
        {"id": 1, "test_keycode": "T", "age_from": None, "age_to": None, "sex": "joint",
         "value_from": Decimal("0"), "value_to": Decimal("10")},
        {"id": 2, "test_keycode": "T", "age_from": 18, "age_to": None, "sex": "femail",
         "value_from": Decimal("5"), "value_to": Decimal("10")},
        {"id": 3, "test_keycode": "Q", "age_from": None, "age_to": None, "sex": "joint",
         "text_referens": "не обнаружено"},
    ]
    res = [
        {"result_id": 1, "order_id": 1, "test_key": "T", "age": 30, "sex": "femail", "value": Decimal("4.005")},
        {"result_id": 2, "order_id": 1, "test_key": "T", "age": 30, "sex": "mail", "value": Decimal("4.005")},
        {"result_id": 3, "order_id": 1, "test_key": "T", "age": None, "sex": None, "value": Decimal("4")},
        {"result_id": 4, "order_id": 1, "test_key": "Q", "age": 3, "sex": "mail", "text_value": "  НЕ обнаружено "},
        {"result_id": 5, "order_id": 1, "test_key": "Q", "age": 3, "sex": "mail", "text_value": "обнаружено"},
        {"result_id": 6, "order_id": 1, "test_key": "Q", "age": 3, "sex": "mail", "value": Decimal("1")},
    ]
    tests = [{"test_key": "T", "decimal_place": 2}, {"test_key": "Q", "decimal_place": None}]
    got = _flags(spark, ranges, res, tests)
    assert got[1] == ("low", 2, Decimal("4.0100"))
    assert got[2] == ("normal", 1, Decimal("4.0100"))
    assert got[3][:2] == ("normal", 1)
    assert got[4][0] == "normal" and got[5][0] == "abnormal" and got[6][0] == "unknown"


def test_rounding_is_half_away_from_zero_for_zero_to_three_places(spark):
    ranges = [{"id": 1, "test_keycode": "T", "sex": "joint"}]
    res = [{"result_id": i, "order_id": 1, "test_key": "T", "age": 1, "sex": "mail", "value": Decimal(v)}
           for i, v in enumerate(["2.5", "-2.5", "1.0005"], start=1)]
    zero = _flags(spark, ranges, res, [{"test_key": "T", "decimal_place": 0}])
    assert [zero[i][2] for i in (1, 2, 3)] == [Decimal("3"), Decimal("-3"), Decimal("1")]
    six = _flags(spark, ranges, res, [{"test_key": "T", "decimal_place": 6}])
    assert six[3][2] == Decimal("1.0005")
