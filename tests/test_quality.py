"""Constraint checks find injected faults and let legal values pass."""

from __future__ import annotations

from decimal import Decimal

from labspark.operators import quality
from tests.conftest import table


def test_unique_and_foreign_keys_exempt_nulls(spark):
    tables = {
        "cities": table(spark, "cities", [{"name": "X"}, {"name": None}, {"name": None}]),
        "lab_clients": table(spark, "lab_clients", [{"code": "1", "citi": None}, {"code": "2", "citi": "Y"}]),
    }
    assert quality.unique_violations(tables).count() == 0
    orphans = [(r.child, r.bad_value, r.n_rows) for r in quality.foreign_key_orphans(tables).collect()]
    assert orphans == [("lab_clients.citi", "Y", 1)]


def test_domains_catch_length_sign_and_range(spark):
    tables = {
        "lab_clients": table(spark, "lab_clients", [{"code": "12345678901"}, {"code": "1234567890"}]),
        "price_list": table(spark, "price_list", [{"client_code": "1", "service_code": "s", "cost": Decimal("-1.00")}]),
        "services": table(spark, "services", [{"code": "s", "due_date": 256}, {"code": "t", "due_date": 255}]),
    }
    got = {(r.table_name, r.column_name, r.rule, r.bad_value) for r in quality.domain_violations(tables).collect()}
    assert got == {
        ("lab_clients", "code", "length_10", "12345678901"),
        ("price_list", "cost", "negative", "-1.00"),
        ("services", "due_date", "range_0_255", "256"),
    }


def test_set_members(spark):
    tables = {"ref_ranges": table(spark, "ref_ranges", [{"id": 1, "sex": "mail,femail"}, {"id": 2, "sex": ""},
                                                          {"id": 3, "sex": "male"}, {"id": 4, "sex": None},
                                                          {"id": 5, "sex": "male,male"}])}
    got = [(r.bad_member, r.n_rows) for r in quality.set_member_violations(tables).collect()]
    assert got == [("male", 2)]


def test_primary_keys_report_repeats_and_nulls(spark):
    tables = {"lab_orders": table(spark, "lab_orders", [{"id": 1}, {"id": 1}, {"id": None}, {"id": 2}])}
    got = {(r.key_value, r.problem, r.n_rows) for r in quality.primary_key_violations(tables).collect()}
    assert got == {("1", "repeated", 2), ("NULL", "null", 1)}


def test_collisions_fold_case_and_accents_only(spark):
    # Made-up city names: one pair differs in case, one in an accent, one in script.
    tables = {"cities": table(spark, "cities", [{"name": "Тверь"}, {"name": "тверь"}, {"name": "Café"},
                                                 {"name": "Cafe"}, {"name": "Cafe"}, {"name": "Tвepь"}])}
    got = {(r.folded, tuple(r.variants), r.n_rows) for r in quality.collated_key_collisions(tables).collect()}
    assert got == {("тверь", ("Тверь", "тверь"), 2), ("cafe", ("Cafe", "Café"), 3)}


def test_catalogue_load_publishes_only_clean_tables(spark, small_root, scratch_dir):
    from labspark.plans.loading import load_catalogue
    from labspark.sources import read_published, read_table

    verdicts = {r.table_name: r for r in load_catalogue(spark, small_root, scratch_dir).collect()}
    assert verdicts["price_list"].accepted is False  # its identical repeated rows break the unique key
    accepted = [t for t, v in verdicts.items() if v.accepted]
    assert "cities" in accepted
    for name in accepted:
        assert read_published(spark, scratch_dir, name).count() == read_table(spark, small_root, name).count()


def test_keys_compare_exactly_unless_collated(spark):
    from pyspark.sql import functions as F

    # Made-up city names that differ only in case.
    left = spark.createDataFrame([("Тверь",)], "city string")
    right = spark.createDataFrame([("тверь",)], "city string")
    assert left.join(right, "city").count() == 0
    folded_left = quality.collate_keys(left, ["city"])
    folded_right = quality.collate_keys(right, ["city"])
    assert folded_left.join(folded_right, folded_left["city"] == folded_right["city"]).count() == 1
    assert folded_left.select(F.col("city").cast("string")).first()[0] == "Тверь"
