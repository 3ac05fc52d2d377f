"""Declared schemas and constraints of the laboratory tables.

Every job reads its input with these types; nothing is inferred.  The
constraint lists drive the data-quality jobs in
:mod:`labspark.operators.quality`, so adding a rule here is enough to have it
checked everywhere.

A column name ending in ``[]`` means "each element of this list column"; a
name such as ``outsourced[].citi`` means "the ``citi`` field of each element".
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STR = T.StringType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()
DATE = T.DateType()
LONG = T.LongType()
SHORT = T.ShortType()
BYTE = T.ByteType()
MONEY = T.DecimalType(10, 2)
BOUND = T.DecimalType(10, 4)

OUTSOURCED_ELEMENT = T.StructType(
    [
        T.StructField("outsourcer", STR),
        T.StructField("outsourcer_name", STR),
        T.StructField("citi", STR),
    ]
)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "cities": _struct(("name", STR), ("date_from", TS), ("date_to", TS), ("laboratory", BYTE)),
    "analyzers": _struct(
        ("short_name", STR),
        ("name", STR),
        ("date_from", TS),
        ("date_to", TS),
        ("citi", STR),
        ("test_keys", T.ArrayType(STR)),
    ),
    "lab_tests": _struct(
        ("test_key", STR),
        ("test_code", STR),
        ("name", STR),
        ("decimal_place", SHORT),
        ("date_from", TS),
        ("date_to", TS),
    ),
    "ref_ranges": _struct(
        ("id", LONG),
        ("test_keycode", STR),
        ("age_from", LONG),
        ("age_to", LONG),
        ("sex", STR),
        ("value_from", BOUND),
        ("value_to", BOUND),
        ("text_referens", STR),
        ("date_from", TS),
        ("date_to", DATE),
    ),
    "test_sets": _struct(
        ("keycode", STR),
        ("code", STR),
        ("name", STR),
        ("date_from", TS),
        ("date_to", DATE),
        ("test_keys", T.ArrayType(STR)),
        ("outsourced", T.ArrayType(OUTSOURCED_ELEMENT)),
    ),
    "services": _struct(
        ("code", STR),
        ("short_name", STR),
        ("full_name", STR),
        ("due_date", SHORT),
        ("container", STR),
        ("container_name", STR),
        ("material", STR),
        ("result_type", STR),
        ("date_from", TS),
        ("date_to", DATE),
    ),
    "service_sets": _struct(
        ("test_set_keycode", STR),
        ("sold_service_code", STR),
        ("citi", STR),
        ("date_from", TS),
        ("date_to", DATE),
    ),
    "lab_clients": _struct(
        ("code", STR),
        ("name", STR),
        ("client_balance", MONEY),
        ("date_from", TS),
        ("date_to", TS),
        ("citi", STR),
    ),
    "price_list": _struct(
        ("client_code", STR),
        ("service_code", STR),
        ("cost", MONEY),
        ("date_from", TS),
        ("date_to", DATE),
    ),
    "lab_orders": _struct(
        ("id", LONG),
        ("client_code", STR),
        ("order_cost", MONEY),
        ("status", BYTE),
        ("created_at", NTZ),
    ),
    "order_lines": _struct(("order_id", LONG), ("client_code", STR), ("order_service", STR)),
    "test_results": _struct(
        ("result_id", LONG),
        ("order_id", LONG),
        ("test_key", STR),
        ("age", LONG),
        ("sex", STR),
        ("value", BOUND),
        ("text_value", STR),
        ("reported_at", NTZ),
    ),
    "order_patients": _struct(("order_id", LONG), ("patient_id", LONG)),
    "line_messages": _struct(
        ("message_id", LONG),
        ("order_id", LONG),
        ("client_code", STR),
        ("sent_at", NTZ),
        ("services", T.ArrayType(STR)),
    ),
}

# Tables loaded and validated together by the catalogue load.
CATALOGUE_TABLES = (
    "cities",
    "analyzers",
    "lab_tests",
    "ref_ranges",
    "test_sets",
    "services",
    "service_sets",
    "lab_clients",
    "price_list",
    "lab_orders",
    "order_lines",
)


@dataclass(frozen=True)
class ForeignKey:
    """A reference from a child column (or list element) to a parent key."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str

    @property
    def child(self) -> str:
        return f"{self.child_table}.{self.child_column}"

    @property
    def parent(self) -> str:
        return f"{self.parent_table}.{self.parent_column}"


@dataclass(frozen=True)
class DomainRule:
    """A value-domain rule: ``rule`` names the check, columns are ``table.column``."""

    rule: str
    columns: tuple[str, ...] = field(default_factory=tuple)


# Columns declared NOT NULL, per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "lab_tests": ("test_key", "test_code"),
    "test_sets": ("test_keys[]", "outsourced[].outsourcer"),
    "analyzers": ("test_keys[]",),
    "services": ("code", "short_name", "full_name", "due_date", "container", "material", "result_type"),
    "service_sets": ("test_set_keycode", "sold_service_code", "citi"),
    "price_list": ("client_code", "service_code", "cost"),
    "lab_orders": ("client_code",),
    "order_lines": ("order_id", "client_code", "order_service"),
}

# Declared unique keys, single-column and composite, per table.
UNIQUE: dict[str, tuple[tuple[str, ...], ...]] = {
    "cities": (("name",),),
    "analyzers": (("short_name",), ("name",), ("short_name", "test_keys[]")),
    "lab_tests": (("test_key",), ("test_code",), ("name",)),
    "test_sets": (("keycode",), ("name",), ("keycode", "outsourced[].outsourcer", "outsourced[].citi")),
    "services": (("code",),),
    "lab_clients": (("code",), ("name",)),
    "price_list": (("client_code", "service_code"),),
}

# Declared primary keys.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "ref_ranges": ("id",),
    "lab_clients": ("code",),
    "lab_orders": ("id",),
    "service_sets": ("test_set_keycode", "sold_service_code", "citi"),
    "test_sets": ("keycode", "test_keys[]"),
}

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("analyzers", "citi", "cities", "name"),
    ForeignKey("lab_clients", "citi", "cities", "name"),
    ForeignKey("service_sets", "citi", "cities", "name"),
    ForeignKey("test_sets", "outsourced[].citi", "cities", "name"),
    ForeignKey("ref_ranges", "test_keycode", "lab_tests", "test_key"),
    ForeignKey("analyzers", "test_keys[]", "lab_tests", "test_key"),
    ForeignKey("test_sets", "test_keys[]", "lab_tests", "test_key"),
    ForeignKey("test_results", "test_key", "lab_tests", "test_key"),
    ForeignKey("service_sets", "test_set_keycode", "test_sets", "keycode"),
    ForeignKey("service_sets", "sold_service_code", "services", "code"),
    ForeignKey("price_list", "service_code", "services", "code"),
    ForeignKey("order_lines", "order_service", "services", "code"),
    ForeignKey("price_list", "client_code", "lab_clients", "code"),
    ForeignKey("lab_orders", "client_code", "lab_clients", "code"),
    ForeignKey("order_lines", "client_code", "lab_clients", "code"),
    ForeignKey("order_lines", "order_id", "lab_orders", "id"),
    ForeignKey("test_results", "order_id", "lab_orders", "id"),
)

# Declared lengths (varchar(n)) and numeric domains.
LENGTH_LIMITS: dict[int, tuple[str, ...]] = {
    10: (
        "lab_clients.code",
        "price_list.client_code",
        "lab_orders.client_code",
        "order_lines.client_code",
    ),
    50: (
        "lab_tests.test_key",
        "lab_tests.test_code",
        "ref_ranges.test_keycode",
        "test_sets.keycode",
        "test_sets.code",
        "services.code",
        "services.short_name",
        "services.container",
        "services.result_type",
        "service_sets.test_set_keycode",
        "service_sets.sold_service_code",
        "price_list.service_code",
        "order_lines.order_service",
        "analyzers.short_name",
    ),
    255: (
        "cities.name",
        "analyzers.name",
        "analyzers.citi",
        "lab_tests.name",
        "test_sets.name",
        "services.full_name",
        "services.container_name",
        "services.material",
        "service_sets.citi",
        "lab_clients.name",
        "lab_clients.citi",
    ),
}
UNSIGNED_BYTE_COLUMNS = ("lab_tests.decimal_place", "services.due_date")
NON_NEGATIVE_COLUMNS = ("price_list.cost", "ref_ranges.id", "lab_orders.id", "order_lines.order_id")
TEXT_COLUMNS = ("ref_ranges.text_referens",)
TEXT_MAX_BYTES = 65_535

# SET columns and their declared members (the patient-sex set).
SEX_MEMBERS = ("mail", "femail", "joint")
SET_COLUMNS: dict[str, tuple[str, ...]] = {
    "ref_ranges.sex": SEX_MEMBERS,
    "test_results.sex": SEX_MEMBERS,
}

# Column defaults applied to columns that an insert omits.
ORDER_DEFAULTS = ("order_cost", "status", "created_at")
