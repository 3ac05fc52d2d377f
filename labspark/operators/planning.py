"""Account and capacity planning: client segments and a daily demand forecast.

Both are rule-based so that account managers and lab planners can read why
a client sits in a segment or why a day is forecast busy.

Client segments combine a volume tier with a service-mix class:

* volume tier: 'key' when the client's line count is at or above the 90th
  percentile over all ordering clients, 'core' at or above the median,
  otherwise 'small';
* mix: 'focused' when the client's lines concentrate on few services (a
  Herfindahl index of service shares of at least 0.25), 'broad' when it
  orders at least 20 distinct services, otherwise 'mixed'.

The demand forecast is a seasonal-naive model per city: the mean daily
volume over the last ``level_days`` days before ``as_of`` times the weekday
profile (mean volume on each weekday over the last ``profile_days`` days,
relative to the mean over all days in that window), for every day of the
calendar month that starts at ``as_of``'s month.  Orders are placed in the
city of their client; tests are line counts per (client, service, day)
times the number of tests one line of that service brings in that city.

Every aggregate is per client, per (client, service), per (city, day) or per
(city, weekday), so no group grows with the data faster than the catalogue
and the calendar; percentiles over clients are one-pass sketches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.functions import query_time
from labspark.functions.expressions import naive_time
from labspark.operators.catalog import expand_lines, service_tests
from labspark.operators.pricing import price_lines

KEY_QUANTILE = 0.9
CORE_QUANTILE = 0.5
FOCUSED_CONCENTRATION = 0.25
BROAD_SERVICES = 20


def client_profiles(lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Per ordering client: volume, breadth, revenue and concentration of its service mix."""
    priced = price_lines(lines.select("order_id", "client_code", "order_service"), price_list)
    per_service = priced.groupBy("client_code", "order_service").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("cost").alias("revenue"),
        F.count_if(F.col("cost").isNull()).alias("unpriced"),
    )
    per_client = Window.partitionBy("client_code")
    shares = per_service.withColumn("share", F.col("n") / F.sum("n").over(per_client))
    # The top service: largest share, ties broken by the smallest code.
    top = F.min(F.struct((-F.col("share")).alias("rank"), F.col("order_service"), F.col("share")))
    profile = shares.groupBy("client_code").agg(
        F.sum("n").cast(T.LongType()).alias("n_lines"),
        F.count("order_service").alias("n_services"),
        F.sum("revenue").cast(T.DecimalType(20, 2)).alias("revenue"),
        (F.sum("unpriced") / F.sum("n")).alias("unpriced_share"),
        F.sum(F.col("share") * F.col("share")).alias("concentration"),
        top.alias("_top"),
    )
    orders = lines.groupBy("client_code").agg(F.count_distinct("order_id").alias("n_orders"))
    return profile.join(orders, "client_code", "inner").select(
        "client_code",
        "n_lines",
        "n_orders",
        "n_services",
        "revenue",
        "unpriced_share",
        F.col("_top.order_service").alias("top_service"),
        F.col("_top.share").alias("top_service_share"),
        "concentration",
    )


def client_segments(lines: DataFrame, price_list: DataFrame, clients: DataFrame) -> DataFrame:
    """Each ordering client's profile with its volume tier, mix class and segment."""
    profiles = client_profiles(lines, price_list)
    cut = profiles.agg(
        F.percentile_approx("n_lines", [CORE_QUANTILE, KEY_QUANTILE], 10_000).alias("q")
    ).scalar()
    tier = (
        F.when(F.col("n_lines") >= cut[1], F.lit("key"))
        .when(F.col("n_lines") >= cut[0], F.lit("core"))
        .otherwise(F.lit("small"))
    )
    mix = (
        F.when(F.col("concentration") >= FOCUSED_CONCENTRATION, F.lit("focused"))
        .when(F.col("n_services") >= BROAD_SERVICES, F.lit("broad"))
        .otherwise(F.lit("mixed"))
    )
    names = clients.select(F.col("code").alias("client_code"), F.col("name").alias("client_name"))
    return (
        profiles.withColumn("volume_tier", tier)
        .withColumn("mix", mix)
        .withColumn("segment", F.concat_ws("-", "volume_tier", "mix"))
        .join(names, "client_code", "left")
        .select(
            "client_code", "client_name", "segment", "volume_tier", "mix", "n_lines", "n_orders", "n_services",
            "revenue", "unpriced_share", "top_service", "top_service_share", "concentration",
        )
    )


def daily_city_volume(
    orders: DataFrame,
    lines: DataFrame,
    clients: DataFrame,
    service_sets: DataFrame,
    test_sets: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Per city of the ordering client and calendar day: orders placed and tests they bring.

    ``start`` (inclusive) and ``end`` (exclusive) limit the days; they filter
    the bare creation time, so the window reaches the Parquet scan.
    """
    cities = clients.select(F.col("code").alias("client_code"), F.col("citi").alias("city")).where(
        F.col("city").isNotNull()
    )
    in_window = F.col("created_at").isNotNull()
    if start is not None:
        in_window &= F.col("created_at") >= query_time(dt.datetime.combine(start, dt.time()))
    if end is not None:
        in_window &= F.col("created_at") < query_time(dt.datetime.combine(end, dt.time()))
    placed = orders.where(in_window).select(
        F.col("id").alias("order_id"), "client_code", F.to_date("created_at").alias("day")
    )
    order_counts = placed.join(cities, "client_code", "inner").groupBy("city", "day").agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    line_counts = (
        lines.select("order_id", "client_code", "order_service")
        .join(placed.select("order_id", "day"), "order_id", "inner")
        .groupBy("client_code", "order_service", "day")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    tests_per_line = (
        service_tests(service_sets, test_sets)
        .groupBy("service_code", "city")
        .agg(F.count(F.lit(1)).alias("tests_per_line"))
    )
    test_counts = (
        expand_lines(line_counts, clients, tests_per_line)
        .groupBy("city", "day")
        .agg(F.sum(F.col("n_lines") * F.col("tests_per_line")).cast(T.LongType()).alias("n_tests"))
    )
    return order_counts.join(test_counts, ["city", "day"], "full").fillna(0, subset=["n_orders", "n_tests"])


def daily_demand_forecast(
    orders: DataFrame,
    lines: DataFrame,
    clients: DataFrame,
    service_sets: DataFrame,
    test_sets: DataFrame,
    as_of: dt.datetime | str | None = None,
    level_days: int = 56,
    profile_days: int = 112,
) -> DataFrame:
    """Forecast orders and tests per city for each day of the first month that begins at or after ``as_of``."""
    moment = naive_time(as_of)
    start = moment.date().replace(day=1)
    if moment > dt.datetime.combine(start, dt.time()):
        start = (start + dt.timedelta(days=31)).replace(day=1)
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    history_end = naive_time(as_of).date()
    volume = daily_city_volume(
        orders, lines, clients, service_sets, test_sets,
        start=history_end - dt.timedelta(days=profile_days), end=history_end,
    )
    # Days without any order count as zero: average over calendar days, not over active days.
    recent = volume.where(F.col("day") >= F.lit(history_end - dt.timedelta(days=level_days)))
    level = recent.groupBy("city").agg(
        (F.sum("n_orders") / F.lit(level_days)).alias("level_orders"),
        (F.sum("n_tests") / F.lit(level_days)).alias("level_tests"),
    )
    weekday_counts = F.lit(profile_days / 7.0)
    profile = (
        volume.groupBy("city", F.dayofweek("day").alias("weekday"))
        .agg(
            (F.sum("n_orders") / weekday_counts).alias("wd_orders"),
            (F.sum("n_tests") / weekday_counts).alias("wd_tests"),
        )
    )
    overall = volume.groupBy("city").agg(
        (F.sum("n_orders") / F.lit(profile_days)).alias("mean_orders"),
        (F.sum("n_tests") / F.lit(profile_days)).alias("mean_tests"),
    )
    factors = profile.join(overall, "city", "inner").select(
        "city",
        "weekday",
        F.when(F.col("mean_orders") > 0, F.col("wd_orders") / F.col("mean_orders")).otherwise(1.0).alias("f_orders"),
        F.when(F.col("mean_tests") > 0, F.col("wd_tests") / F.col("mean_tests")).otherwise(1.0).alias("f_tests"),
    )
    days = overall.join(level, "city", "left").select(
        "city",
        F.coalesce("level_orders", F.lit(0.0)).alias("level_orders"),
        F.coalesce("level_tests", F.lit(0.0)).alias("level_tests"),
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day"),
    ).withColumn("weekday", F.dayofweek("day"))
    return (
        days.join(factors, ["city", "weekday"], "left")
        .select(
            "city",
            "day",
            "weekday",
            (F.col("level_orders") * F.coalesce("f_orders", F.lit(0.0))).alias("forecast_orders"),
            (F.col("level_tests") * F.coalesce("f_tests", F.lit(0.0))).alias("forecast_tests"),
        )
    )
