"""Judging test results against normal ranges, and result statistics.

Each result is compared with the one range that fits the patient: same test,
age within the band (NULL bounds open), and a sex set that names the
patient's sex or 'joint'.  When several fit, a set naming the sex beats
'joint', then the highest ``age_from`` wins (NULL lowest), then the lowest id.

Plan shape: the ranges of each test are gathered into one array per test (a
fixed-size catalogue: a few ranges per test).  Results meet that array in a
single join on ``test_key``, which Spark broadcasts under its size
threshold, and the choice among candidates is made with higher-order array
functions inside the same task.  So flagging never shuffles the results, a
test that holds a third of all results costs no more than any other, and the
same code runs unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.functions import round_half_up, set_members, trim_whitespace

FLAG_COLUMNS = ("result_id", "test_key", "reference_id", "reported_value", "flag")
JUDGED_OUTSIDE = ("low", "high", "abnormal")


def ranges_by_test(ref_ranges: DataFrame) -> DataFrame:
    """One row per test key with the array of its ranges."""
    band = F.struct(
        F.col("id").alias("id"),
        F.col("age_from").alias("age_from"),
        F.col("age_to").alias("age_to"),
        set_members("sex").alias("members"),
        F.col("value_from").alias("value_from"),
        F.col("value_to").alias("value_to"),
        F.col("text_referens").alias("text_referens"),
    )
    return ref_ranges.groupBy(F.col("test_keycode").alias("test_key")).agg(F.collect_list(band).alias("_ranges"))


def _pick_range(age: F.Column, sex: F.Column, ranges: F.Column) -> F.Column:
    def fits(r):
        age_fits = F.when(
            age.isNull(), r["age_from"].isNull() & r["age_to"].isNull()
        ).otherwise(
            (r["age_from"].isNull() | (r["age_from"] <= age)) & (r["age_to"].isNull() | (age <= r["age_to"]))
        )
        names_sex = sex.isNotNull() & F.coalesce(F.array_contains(r["members"], sex), F.lit(False))
        joint = F.coalesce(F.array_contains(r["members"], F.lit("joint")), F.lit(False))
        return age_fits & (names_sex | joint)

    def rank(r):
        names_sex = sex.isNotNull() & F.coalesce(F.array_contains(r["members"], sex), F.lit(False))
        return F.struct(
            F.when(names_sex, F.lit(0)).otherwise(F.lit(1)).alias("by_sex"),
            r["age_from"].isNull().alias("open_from"),
            F.bitwise_not(r["age_from"]).alias("by_age"),
            r["id"].alias("id"),
            r["value_from"].alias("value_from"),
            r["value_to"].alias("value_to"),
            r["text_referens"].alias("text_referens"),
        )

    return F.array_min(F.transform(F.filter(ranges, fits), rank))


def flag_expression(best: F.Column) -> F.Column:
    """The flag of a result against its chosen range ``best`` (NULL when none fits)."""
    value = F.col("value")
    has_bound = best["value_from"].isNotNull() | best["value_to"].isNotNull()
    same_text = F.lower(trim_whitespace(F.col("text_value"))) == F.lower(trim_whitespace(best["text_referens"]))
    return (
        F.when(best.isNull(), F.lit("no_range"))
        .when(
            value.isNotNull() & has_bound,
            F.when(value < best["value_from"], F.lit("low"))
            .when(value > best["value_to"], F.lit("high"))
            .otherwise(F.lit("normal")),
        )
        .when(
            F.col("text_value").isNotNull() & best["text_referens"].isNotNull(),
            F.when(same_text, F.lit("normal")).otherwise(F.lit("abnormal")),
        )
        .otherwise(F.lit("unknown"))
    )


def judge_results(test_results: DataFrame, ref_ranges: DataFrame, lab_tests: DataFrame) -> DataFrame:
    """All result columns plus ``reference_id``, ``reported_value`` and ``flag``."""
    places = lab_tests.select("test_key", "decimal_place").dropDuplicates(["test_key"])
    joined = test_results.join(ranges_by_test(ref_ranges), "test_key", "left").join(places, "test_key", "left")
    best = _pick_range(F.col("age"), F.col("sex"), F.col("_ranges"))
    return (
        joined.withColumn("_best", best)
        .withColumn("reference_id", F.col("_best.id"))
        .withColumn("reported_value", round_half_up("value", "decimal_place"))
        .withColumn("flag", flag_expression(F.col("_best")))
        .drop("_ranges", "_best", "decimal_place")
    )


def flag_results(test_results: DataFrame, ref_ranges: DataFrame, lab_tests: DataFrame) -> DataFrame:
    """One row per result: the chosen range, the value as reported and its flag."""
    return judge_results(test_results, ref_ranges, lab_tests).select(*FLAG_COLUMNS)


def _count_flag(name: str) -> F.Column:
    return F.count_if(F.col("flag") == name).alias(f"n_{name}")


def abnormal_rate_by_test(flags: DataFrame) -> DataFrame:
    """Per test: counts of each flag and the share of judged results outside normal."""
    counts = flags.groupBy("test_key").agg(
        F.count(F.lit(1)).alias("n_results"),
        *[_count_flag(f) for f in ("low", "high", "normal", "abnormal", "no_range", "unknown")],
    )
    outside = F.col("n_low") + F.col("n_high") + F.col("n_abnormal")
    judged = outside + F.col("n_normal")
    return counts.withColumn("abnormal_share", F.when(judged > 0, outside / judged).cast(T.DoubleType()))


def abnormal_results_by_client(judged: DataFrame, orders: DataFrame) -> DataFrame:
    """Per client of the result's order: results, results outside normal, and judged results."""
    owners = orders.select(F.col("id").alias("order_id"), "client_code")
    outside = F.col("flag").isin(*JUDGED_OUTSIDE)
    counts = (
        judged.select("order_id", "flag")
        .join(owners, "order_id", "inner")
        .groupBy("client_code")
        .agg(
            F.count(F.lit(1)).alias("n_results"),
            F.count_if(outside).alias("n_flagged"),
            F.count_if(outside | (F.col("flag") == "normal")).alias("n_judged"),
        )
    )
    share = F.when(F.col("n_judged") > 0, F.col("n_flagged") / F.col("n_judged")).cast(T.DoubleType())
    return counts.withColumn("flagged_share", share)


def duplicate_result_reruns(test_results: DataFrame) -> DataFrame:
    """Tests reported more than once for one order, with the result that counts as latest."""
    latest_key = F.struct(F.col("reported_at").isNotNull(), F.col("reported_at"), F.col("result_id"))
    return (
        test_results.groupBy("order_id", "test_key")
        .agg(
            F.count(F.lit(1)).alias("n_results"),
            F.min("result_id").alias("first_result_id"),
            F.max(latest_key).alias("_latest"),
            F.count_distinct("value").alias("distinct_values"),
        )
        .where(F.col("n_results") > 1)
        .select(
            "order_id", "test_key", "n_results", "first_result_id",
            F.col("_latest.result_id").alias("latest_result_id"), "distinct_values",
        )
    )


def monthly_test_means(test_results: DataFrame) -> DataFrame:
    """Per test and calendar month of reporting: count, mean, sample sd and extremes of values."""
    v = F.col("value").cast(T.DoubleType())
    return (
        test_results.where(F.col("value").isNotNull() & F.col("reported_at").isNotNull())
        .groupBy("test_key", F.trunc(F.to_date("reported_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("sd"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


# --- reference SQL (DuckDB, tables registered as views under their names) ----

JUDGED_CTE = """ranges AS (
  SELECT *, CASE WHEN sex = '' THEN []::VARCHAR[] ELSE string_split(sex, ',') END AS m FROM ref_ranges),
candidates AS (
  SELECT t.result_id, r.id, r.value_from, r.value_to, r.text_referens,
    row_number() OVER (PARTITION BY t.result_id ORDER BY
      CASE WHEN t.sex IS NOT NULL AND list_contains(r.m, t.sex) THEN 0 ELSE 1 END,
      r.age_from DESC NULLS LAST, r.id) AS pick
  FROM test_results t JOIN ranges r ON r.test_keycode = t.test_key
  WHERE CASE WHEN t.age IS NULL THEN r.age_from IS NULL AND r.age_to IS NULL
             ELSE (r.age_from IS NULL OR r.age_from <= t.age) AND (r.age_to IS NULL OR t.age <= r.age_to) END
    AND (list_contains(r.m, 'joint') OR (t.sex IS NOT NULL AND list_contains(r.m, t.sex)))),
places AS (SELECT test_key, first(decimal_place) AS decimal_place FROM lab_tests GROUP BY test_key),
judged AS (
  SELECT t.result_id, t.order_id, t.test_key, c.id AS reference_id,
    CASE p.decimal_place WHEN 0 THEN CAST(round(t.value, 0) AS DECIMAL(10,4))
                         WHEN 1 THEN CAST(round(t.value, 1) AS DECIMAL(10,4))
                         WHEN 2 THEN CAST(round(t.value, 2) AS DECIMAL(10,4))
                         WHEN 3 THEN CAST(round(t.value, 3) AS DECIMAL(10,4))
                         ELSE t.value END AS reported_value,
    CASE WHEN c.result_id IS NULL THEN 'no_range'
         WHEN t.value IS NOT NULL AND (c.value_from IS NOT NULL OR c.value_to IS NOT NULL) THEN
           CASE WHEN t.value < c.value_from THEN 'low' WHEN t.value > c.value_to THEN 'high' ELSE 'normal' END
         WHEN t.text_value IS NOT NULL AND c.text_referens IS NOT NULL THEN
           CASE WHEN lower(regexp_replace(t.text_value, '^\\s+|\\s+$', '', 'g'))
                   = lower(regexp_replace(c.text_referens, '^\\s+|\\s+$', '', 'g'))
                THEN 'normal' ELSE 'abnormal' END
         ELSE 'unknown' END AS flag
  FROM test_results t
  LEFT JOIN candidates c ON c.result_id = t.result_id AND c.pick = 1
  LEFT JOIN places p ON p.test_key = t.test_key)"""

FLAG_RESULTS_SQL = f"WITH {JUDGED_CTE} SELECT result_id, test_key, reference_id, reported_value, flag FROM judged"

ABNORMAL_RATE_BY_TEST_SQL = f"""WITH {JUDGED_CTE},
counts AS (
  SELECT test_key, count(*) AS n_results,
    count(*) FILTER (WHERE flag = 'low') AS n_low, count(*) FILTER (WHERE flag = 'high') AS n_high,
    count(*) FILTER (WHERE flag = 'normal') AS n_normal, count(*) FILTER (WHERE flag = 'abnormal') AS n_abnormal,
    count(*) FILTER (WHERE flag = 'no_range') AS n_no_range, count(*) FILTER (WHERE flag = 'unknown') AS n_unknown
  FROM judged GROUP BY test_key)
SELECT *, CASE WHEN n_low + n_high + n_abnormal + n_normal > 0
  THEN (n_low + n_high + n_abnormal) / (n_low + n_high + n_abnormal + n_normal) END AS abnormal_share
FROM counts"""

ABNORMAL_RESULTS_BY_CLIENT_SQL = f"""WITH {JUDGED_CTE},
counts AS (
  SELECT o.client_code, count(*) AS n_results,
    count(*) FILTER (WHERE flag IN ('low', 'high', 'abnormal')) AS n_flagged,
    count(*) FILTER (WHERE flag IN ('low', 'high', 'abnormal', 'normal')) AS n_judged
  FROM judged j JOIN lab_orders o ON o.id = j.order_id GROUP BY o.client_code)
SELECT *, CASE WHEN n_judged > 0 THEN n_flagged / n_judged END AS flagged_share FROM counts"""

DUPLICATE_RESULT_RERUNS_SQL = """SELECT order_id, test_key, count(*) AS n_results, min(result_id) AS first_result_id,
  first(result_id ORDER BY reported_at DESC NULLS LAST, result_id DESC) AS latest_result_id,
  count(DISTINCT value) AS distinct_values
FROM test_results GROUP BY order_id, test_key HAVING count(*) > 1"""

MONTHLY_TEST_MEANS_SQL = """SELECT test_key, CAST(date_trunc('month', reported_at) AS DATE) AS month, count(*) AS n_values,
  avg(CAST(value AS DOUBLE)) AS mean, stddev_samp(CAST(value AS DOUBLE)) AS sd, min(value) AS min_value,
  max(value) AS max_value
FROM test_results WHERE value IS NOT NULL AND reported_at IS NOT NULL GROUP BY 1, 2"""


def order_completeness(worklist: DataFrame, test_results: DataFrame) -> DataFrame:
    """Per order: tests planned by its lines, how many are reported, missing, or reported unplanned.

    A planned test is a distinct (order, test) of the worklist; a reported
    test is a distinct (order, test) with a non-NULL ``reported_at``.  Both
    sides are reduced to distinct pairs before one full outer join on the
    pair, so a repeated line or a re-run counts once.
    """
    planned = worklist.select("order_id", "test_key").distinct().withColumn("_planned", F.lit(True))
    reported = (
        test_results.where(F.col("reported_at").isNotNull())
        .select("order_id", "test_key")
        .distinct()
        .withColumn("_reported", F.lit(True))
    )
    both = planned.join(reported, ["order_id", "test_key"], "full")
    p, r = F.coalesce(F.col("_planned"), F.lit(False)), F.coalesce(F.col("_reported"), F.lit(False))
    return (
        both.groupBy("order_id")
        .agg(
            F.count_if(p).alias("n_planned"),
            F.count_if(p & r).alias("n_reported"),
            F.count_if(p & ~r).alias("n_missing"),
            F.count_if(~p & r).alias("n_unplanned"),
        )
        .withColumn("complete", F.col("n_missing") == 0)
    )


def service_turnaround(
    worklist: DataFrame, orders: DataFrame, test_results: DataFrame, services: DataFrame
) -> DataFrame:
    """Per service: how long its ordered studies took, against the stated turnaround.

    An (order, service) is complete when every test its lines plan has a
    reported result; it completed at the latest report among those tests.
    Turnaround is the time from the order's creation to completion, in
    hours.  Per service: orders planned, orders complete, the share complete
    within ``due_date`` days, and the approximate median and 90th percentile
    of the turnaround.
    """
    planned = worklist.groupBy("order_id", "service_code").agg(F.collect_set("test_key").alias("tests"))
    reported = (
        test_results.where(F.col("reported_at").isNotNull())
        .groupBy("order_id")
        .agg(F.collect_list(F.struct("test_key", "reported_at")).alias("reports"))
    )
    own = F.filter(F.coalesce("reports", F.array()), lambda r: F.array_contains(F.col("tests"), r["test_key"]))
    # Tests and reports are matched within each order: only the order is a join key, so its planned tests stay in place.
    per_order = (
        planned.join(reported, "order_id", "left")
        .withColumn("own", own)
        .select(
            "order_id",
            "service_code",
            F.size("tests").alias("n_planned"),
            F.size(F.array_distinct("own.test_key")).alias("n_reported"),
            F.array_max("own.reported_at").alias("completed_at"),
        )
        .join(orders.select(F.col("id").alias("order_id"), "created_at"), "order_id", "inner")
    )
    due = services.select(F.col("code").alias("service_code"), F.col("due_date").cast(T.IntegerType()).alias("due_days"))
    complete = (F.col("n_reported") == F.col("n_planned")) & F.col("created_at").isNotNull()
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("completed_at")) / F.lit(3_600_000_000.0)
    timed = per_order.join(due, "service_code", "left").withColumn("hours", F.when(complete, hours))
    on_time = F.col("hours") <= F.col("due_days") * F.lit(24.0)
    return (
        timed.groupBy("service_code", "due_days")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count("hours").alias("n_complete"),
            (F.count_if(on_time) / F.count("hours")).alias("on_time_share"),
            F.percentile_approx("hours", [0.5, 0.9], 10_000).alias("_q"),
        )
        .select(
            "service_code", "due_days", "n_orders", "n_complete",
            F.when(F.col("n_complete") > 0, F.col("on_time_share")).alias("on_time_share"),
            F.col("_q")[0].alias("median_hours"),
            F.col("_q")[1].alias("p90_hours"),
        )
    )
