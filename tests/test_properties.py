"""Laws the jobs keep whatever the data: batching independence, row counts, conservation."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from labspark.operators import catalog, pricing
from labspark.testing.compare import differences
from tests.conftest import table

SERVICES = ["s1", "s2", "s3"]
line_rows = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["A", "B"]), st.sampled_from(SERVICES + [None])),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=line_rows, cut=st.integers(0, 25))
def test_costing_does_not_depend_on_batching(spark, rows, cut):
    orders = table(spark, "lab_orders", [{"id": i, "client_code": "A", "order_cost": Decimal("1.00")} for i in range(1, 5)])
    prices = table(spark, "price_list", [
        {"client_code": "A", "service_code": "s1", "cost": Decimal("10.00")},
        {"client_code": "A", "service_code": "s2", "cost": Decimal("2.50")},
        {"client_code": "B", "service_code": "s1", "cost": Decimal("7.00")},
    ])
    as_dicts = [{"order_id": o, "client_code": c, "order_service": s} for o, c, s in rows]
    all_lines = table(spark, "order_lines", as_dicts)
    once = pricing.increment_order_cost(orders, all_lines, prices)
    first, second = as_dicts[:cut], as_dicts[cut:]
    step = pricing.increment_order_cost(orders, table(spark, "order_lines", first), prices) if first else orders
    twice = pricing.increment_order_cost(step, table(spark, "order_lines", second), prices) if second else step
    assert differences(once.collect(), twice.collect()) == ""
