"""Results as clinics need them: changes against a patient's last result, and the report of each order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labspark.functions import query_time
from labspark.operators.catalog import WORKLIST_CTE
from labspark.operators.intervals import SENTINEL
from labspark.operators.results import JUDGED_CTE, JUDGED_OUTSIDE, judge_results


def latest_results(test_results: DataFrame) -> DataFrame:
    """Of each order and test, the result reported last (ties: the highest id); pending results do not count."""
    others = [c for c in test_results.columns if c not in ("order_id", "test_key", "reported_at", "result_id")]
    last = F.max(F.struct("reported_at", "result_id", F.struct(*others).alias("rest"))).alias("last")
    found = test_results.where(F.col("reported_at").isNotNull()).groupBy("order_id", "test_key").agg(last)
    return found.select("order_id", "test_key", "last.reported_at", "last.result_id", "last.rest.*").select(test_results.columns)


def patient_delta_check(test_results: DataFrame, order_patients: DataFrame, max_change: float | Decimal = Decimal("0.5")) -> DataFrame:
    """Each numeric result beside the same patient's previous result of that test, from another order.

    ``exceeds`` marks a change of more than ``max_change`` times the previous
    value, compared exactly.  Results of unknown or anonymous patients are left
    out; the first result of a patient has nothing to compare with.
    """
    numeric = test_results.where(F.col("value").isNotNull() & (F.col("value") != F.lit(SENTINEL)))
    patients = order_patients.where(F.col("patient_id").isNotNull())
    history = Window.partitionBy("patient_id", "test_key").orderBy("reported_at", "result_id")
    change = F.col("value") - F.col("previous_value")
    least = F.lit(Decimal(str(max_change))) * F.abs("previous_value")
    return (
        latest_results(numeric)
        .join(patients, "order_id")
        .withColumn("previous", F.lag(F.struct("result_id", "value")).over(history))
        .where(F.col("previous").isNotNull())
        .withColumns({"previous_result_id": F.col("previous.result_id"), "previous_value": F.col("previous.value")})
        .select(
            "result_id", "patient_id", "test_key", "value", "previous_result_id", "previous_value",
            F.when(F.col("previous_value") != 0, change.cast("double") / F.col("previous_value").cast("double")).alias("change"),
            (F.abs(change) > least).alias("exceeds"),
        )
    )


def patients_to_recall(
    test_results: DataFrame,
    order_patients: DataFrame,
    orders: DataFrame,
    ref_ranges: DataFrame,
    lab_tests: DataFrame,
    as_of: dt.datetime | str | None = None,
    days: int = 90,
) -> DataFrame:
    """Patients whose last result of a test was outside normal and lies at least ``days`` back.

    ``n_in_a_row`` counts the results outside normal since the last normal one.
    Results after ``as_of``, pending ones and those that could not be judged do
    not count.  ``client_code`` is the clinic that sent the last order.
    """
    judged = judge_results(test_results, ref_ranges, lab_tests).where(
        F.col("flag").isin("normal", *JUDGED_OUTSIDE)
        & ~F.col("value").eqNullSafe(F.lit(SENTINEL))
        & (F.col("reported_at") < query_time(as_of))
    )
    backwards = Window.partitionBy("patient_id", "test_key").orderBy(F.desc("reported_at"), F.desc("result_id"))
    normal_since = F.count_if(F.col("flag") == "normal").over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    clinics = orders.select(F.col("id").alias("order_id"), "client_code")
    return (
        judged.join(order_patients.where(F.col("patient_id").isNotNull()), "order_id")
        .withColumn("normal_since", normal_since)
        .where(F.col("normal_since") == 0)
        .groupBy("patient_id", "test_key")
        .agg(F.max(F.struct("reported_at", "result_id", "flag", "order_id")).alias("last"), F.count("*").alias("n_in_a_row"))
        .where(F.col("last.reported_at") <= query_time(as_of) - F.expr(f"INTERVAL '{days}' DAY"))
        .select("patient_id", "test_key", "last.*", "n_in_a_row")
        .join(clinics, "order_id", "left")
        .select("patient_id", "test_key", "result_id", "flag", "reported_at", "client_code", "n_in_a_row")
    )


def order_reports(
    worklist: DataFrame, test_results: DataFrame, ref_ranges: DataFrame, lab_tests: DataFrame, test_sets: DataFrame
) -> DataFrame:
    """Each order's report: every planned test with its latest result, normal range and flag, or 'pending'.

    ``worklist`` has a row for every test to perform.  A result that nobody
    planned is reported too, without a set.  Tests and results are matched within
    each order, so rows that are already partitioned by order stay where they are.
    """
    ranges = ref_ranges.select(F.col("id").alias("reference_id"), "value_from", "value_to", "text_referens")
    judged = judge_results(latest_results(test_results), ref_ranges, lab_tests).join(ranges, "reference_id", "left")
    reported = F.struct(
        "test_key", "result_id", "reported_value", "text_value", "value_from", "value_to", "text_referens", "flag", "reported_at"
    )
    results = judged.groupBy("order_id").agg(F.collect_list(reported).alias("results"))
    planned = worklist.groupBy("order_id").agg(F.collect_set(F.struct("set_key", "test_key")).alias("planned"))

    def of_test(test: F.Column) -> F.Column:
        found = F.filter("results", lambda r: r["test_key"] == test["test_key"])
        return F.struct(test["set_key"].alias("set_key"), test["test_key"].alias("test_key"), found.alias("found"))

    def unplanned(result: F.Column) -> F.Column:
        return ~F.coalesce(F.exists("planned", lambda p: p["test_key"] == result["test_key"]), F.lit(False))

    def alone(result: F.Column) -> F.Column:
        no_set = F.lit(None).cast("string").alias("set_key")
        return F.struct(no_set, result["test_key"].alias("test_key"), F.array(result).alias("found"))

    tests = F.concat(
        F.coalesce(F.transform("planned", of_test), F.array()),
        F.coalesce(F.transform(F.filter("results", unplanned), alone), F.array()),
    )
    return (
        planned.join(results, "order_id", "full")
        .select("order_id", F.inline(tests))
        .select("order_id", "set_key", "test_key", F.explode_outer("found").alias("result"))
        .join(test_sets.select(F.col("keycode").alias("set_key"), F.col("name").alias("set_name")), "set_key", "left")
        .join(lab_tests.select("test_key", F.col("name").alias("test_name")), "test_key", "left")
        .select(
            "order_id", "set_key", "set_name", "test_key", "test_name", "result.result_id", "result.reported_value",
            "result.text_value", "result.value_from", "result.value_to", "result.text_referens",
            F.coalesce("result.flag", F.lit("pending")).alias("flag"), "result.reported_at",
        )
    )


# --- reference SQL (DuckDB, tables registered as views under their names) ----

PATIENT_DELTA_CHECK_SQL = """WITH counted AS (
  SELECT r.*, p.patient_id FROM test_results r JOIN order_patients p USING (order_id)
  WHERE value IS NOT NULL AND value <> 99999 AND reported_at IS NOT NULL AND patient_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, test_key ORDER BY reported_at DESC, result_id DESC) = 1),
compared AS (SELECT *, lag(result_id) OVER w AS previous_result_id, lag(value) OVER w AS previous_value
  FROM counted WINDOW w AS (PARTITION BY patient_id, test_key ORDER BY reported_at, result_id))
SELECT result_id, patient_id, test_key, value, previous_result_id, previous_value,
  CASE WHEN previous_value <> 0 THEN CAST(value - previous_value AS DOUBLE) / CAST(previous_value AS DOUBLE) END AS change,
  2 * abs(value - previous_value) > abs(previous_value) AS exceeds
FROM compared WHERE previous_result_id IS NOT NULL"""

ORDER_REPORTS_SQL = f"""WITH {JUDGED_CTE}, {WORKLIST_CTE},
planned AS (SELECT DISTINCT order_id, set_key, test_key FROM worklist),
counted AS (SELECT j.*, t.text_value, t.reported_at, r.value_from, r.value_to, r.text_referens
  FROM judged j JOIN test_results t USING (result_id) LEFT JOIN ref_ranges r ON r.id = j.reference_id
  WHERE t.reported_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY j.order_id, j.test_key ORDER BY t.reported_at DESC, result_id DESC) = 1)
SELECT coalesce(p.order_id, c.order_id) AS order_id, p.set_key, s.name AS set_name, coalesce(p.test_key, c.test_key) AS test_key,
  n.name AS test_name, c.result_id, c.reported_value, c.text_value, c.value_from, c.value_to, c.text_referens,
  coalesce(c.flag, 'pending') AS flag, c.reported_at
FROM planned p FULL JOIN counted c ON c.order_id = p.order_id AND c.test_key = p.test_key
LEFT JOIN test_sets s ON s.keycode = p.set_key LEFT JOIN lab_tests n ON n.test_key = coalesce(p.test_key, c.test_key)"""

PATIENTS_TO_RECALL_SQL = f"""WITH {JUDGED_CTE},
counted AS (SELECT p.patient_id, j.test_key, j.result_id, j.flag, t.reported_at, j.order_id
  FROM judged j JOIN test_results t USING (result_id) JOIN order_patients p ON p.order_id = j.order_id
  WHERE j.flag IN ('low', 'high', 'abnormal', 'normal') AND t.value IS DISTINCT FROM 99999
    AND t.reported_at < TIMESTAMP '2027-01-01' AND p.patient_id IS NOT NULL),
ordered AS (SELECT *, row_number() OVER w AS back, count(*) FILTER (flag = 'normal') OVER w AS normal_since
  FROM counted WINDOW w AS (PARTITION BY patient_id, test_key ORDER BY reported_at DESC, result_id DESC ROWS UNBOUNDED PRECEDING)),
rows_since AS (SELECT patient_id, test_key, count(*) AS n_in_a_row FROM ordered WHERE normal_since = 0 GROUP BY 1, 2)
SELECT o.patient_id, o.test_key, o.result_id, o.flag, o.reported_at, l.client_code, s.n_in_a_row
FROM ordered o JOIN rows_since s ON s.patient_id = o.patient_id AND s.test_key = o.test_key LEFT JOIN lab_orders l ON l.id = o.order_id
WHERE o.back = 1 AND o.flag <> 'normal' AND o.reported_at <= TIMESTAMP '2027-01-01' - INTERVAL 90 DAY"""
