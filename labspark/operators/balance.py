"""Dividing each day's tests among the analyzers that can run them.

Tests are first counted per day, city and test, so a day is a table bounded by
the catalogue, however many orders it has.  Each day is then divided by itself
in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.operators.catalog import analyzer_tests, expand_lines, service_routes

PLAN = "day date, city string, test_key string, analyzer string, n_tests double"


def even_out(given: np.ndarray, able: np.ndarray) -> np.ndarray:
    """Hand work on, in place, until no analyzer above the mean load can relieve itself; returns those that stay above it.

    ``given[i, a]`` is the part of work ``i`` that analyzer ``a`` has and
    ``able[i, a]`` whether it can run it.  Analyzers that could take work from one
    that stays above the mean are themselves at the mean or above, and are returned too.
    """
    mean = given.sum() / given.shape[1]
    slack = 1e-6 * mean
    while True:
        load = given.sum(0)
        hands_to = (given > 0).T.astype(np.float32) @ able.astype(np.float32) > 0
        steps = np.where(load < mean - slack, 0, -1)  # handovers to the nearest analyzer with time left; -1: none
        for step in range(1, len(load)):
            reached = (steps < 0) & hands_to[:, steps == step - 1].any(1)
            if not reached.any():
                break
            steps[reached] = step
        above = load > mean + slack
        if not (above & (steps > 0)).any():
            while (more := above | hands_to[above].any(0)).sum() > above.sum():
                above = more
            return above & ~above.all()
        for a in np.argsort(-steps, kind="stable")[: (steps > 0).sum()]:
            for b in np.flatnonzero(hands_to[a] & (steps == steps[a] - 1)):
                amount = min(load[a] - mean, mean - load[b] if steps[b] == 0 else np.inf)
                if amount <= slack:
                    continue
                rows = np.flatnonzero((given[:, a] > 0) & able[:, b])
                has = given[rows, a]
                moved = np.clip(amount - (np.cumsum(has) - has), 0, has)
                given[rows, a] -= moved
                given[rows, b] += moved
                load[a] -= moved.sum()
                load[b] += moved.sum()


def divide(amounts: np.ndarray, able: np.ndarray, sweeps: int = 2) -> np.ndarray:
    """The part of each amount that each analyzer gets when the highest load is as low as possible, then the next, and so on.

    Analyzers that cannot get down to the mean keep exactly the work that only
    they can run; they and the others are then divided each by themselves.
    """
    given = np.zeros(able.shape)
    load = np.zeros(able.shape[1])
    for work in np.tile(np.argsort(able.sum(1), kind="stable"), sweeps):
        # Fill up the least busy of its analyzers to one level: a good start, which leaves little to hand on.
        own = np.flatnonzero(able[work])
        others = load[own] - given[work, own]
        level = ((amounts[work] + np.cumsum(np.sort(others))) / np.arange(1, len(own) + 1)).min()
        given[work, own] = np.maximum(level - others, 0)
        load[own] = others + given[work, own]
    given *= amounts[:, None] / given.sum(1, keepdims=True)
    open_parts = [(np.arange(able.shape[0]), np.arange(able.shape[1]))]
    while open_parts:
        work, staff = open_parts.pop()
        cells = np.ix_(work, staff)
        part = given[cells]
        above = even_out(part, able[cells])
        given[cells] = part
        if above.any():
            theirs = (part[:, above] > 0).any(1)
            open_parts += [(work[theirs], staff[above]), (work[~theirs], staff[~above])]
    return given


def plan_of_day(tests: pd.DataFrame) -> pd.DataFrame:
    """Divide the tests of one day; tests that the same analyzers can run are divided in the same proportion."""
    kinds, names = pd.factorize(tests["analyzers"].map(tuple))
    analyzers = np.unique(np.concatenate(names))
    able = np.array([np.isin(analyzers, own) for own in names])
    amounts = np.bincount(kinds, tests["n"]).astype(float)
    shares = (divide(amounts, able) / amounts[:, None])[kinds]
    row, analyzer = np.nonzero(shares)
    plan = tests[["day", "city", "test_key"]].iloc[row]
    return plan.assign(analyzer=analyzers[analyzer], n_tests=shares[row, analyzer] * tests["n"].to_numpy()[row])


def analyzer_plan(
    lines: DataFrame, orders: DataFrame, clients: DataFrame, service_sets: DataFrame, test_sets: DataFrame, analyzers: DataFrame
) -> DataFrame:
    """How many of each city's tests each analyzer runs per day, in fractions, so that the loads are as even as can be.

    A test stays in the city of its client if an analyzer there runs it;
    otherwise any analyzer that runs it can take it.  Outsourced tests, tests that nobody
    runs and orders without a time are left out.
    """
    routes = service_routes(service_sets, test_sets, analyzers).where(F.col("route").isin("local", "remote"))
    runs = analyzer_tests(analyzers).select("test_key", "analyzer", F.col("city").alias("place"))
    able = (
        routes.select("city", "test_key", "route")
        .distinct()
        .join(runs, "test_key")
        .where((F.col("route") == "remote") | (F.col("place") == F.col("city")))
        .groupBy("city", "test_key")
        .agg(F.array_sort(F.collect_set("analyzer")).alias("analyzers"))
    )
    days = orders.where(F.col("created_at").isNotNull()).select(F.col("id").alias("order_id"), F.to_date("created_at").alias("day"))
    ordered = lines.join(days, "order_id").groupBy("day", "client_code", "order_service").agg(F.count("*").alias("n"))
    tests = expand_lines(ordered, clients, routes).groupBy("day", "city", "test_key").agg(F.sum("n").alias("n"))
    # A day is small but takes a while, so the days are dealt to all cores and not put together by their size.
    parts = 4 * lines.sparkSession.sparkContext.defaultParallelism
    return tests.join(able, ["city", "test_key"]).repartition(parts, "day").groupBy("day").applyInPandas(plan_of_day, PLAN)


def analyzer_loads(plan: DataFrame, analyzers: DataFrame) -> DataFrame:
    """Tests per day and analyzer under a plan, with the analyzer's city."""
    loads = plan.groupBy("day", "analyzer").agg(F.sum("n_tests").alias("load"))
    cities = analyzers.select(F.col("short_name").alias("analyzer"), F.col("citi").alias("city"))
    return loads.join(cities, "analyzer").select("day", "analyzer", "city", "load")
