"""SQL access: every table and the two catalogue views under their names.

After :func:`register_views`, ad-hoc SQL in the same session can read any
table, ``client_price`` (every client's priced services) and
``set_references`` (the normal ranges of the tests in each set).  The views
are lazy: Catalyst inlines them into each query, so filters on them reach the
Parquet scans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.operators.catalog import client_price, set_references
from labspark.schema import SCHEMAS
from labspark.sources import read_table

VIEWS = ("client_price", "set_references")


def register_views(spark: SparkSession, root: str, tables: Iterable[str] | None = None) -> list[str]:
    """Register the tables below ``root`` and both views as temporary views; returns their names."""
    names = list(tables) if tables is not None else list(SCHEMAS)
    frames = {t: read_table(spark, root, t) for t in names}
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    if {"price_list", "services"} <= frames.keys():
        client_price(frames["price_list"], frames["services"]).createOrReplaceTempView("client_price")
    if {"test_sets", "ref_ranges"} <= frames.keys():
        set_references(frames["test_sets"], frames["ref_ranges"]).createOrReplaceTempView("set_references")
    return names + [v for v in VIEWS if spark.catalog.tableExists(v)]


def view_sizes(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Rows per registered name, read back through SQL."""
    parts = [f"SELECT '{n}' AS view_name, count(*) AS n_rows FROM `{n}`" for n in names]
    return spark.sql(" UNION ALL ".join(parts)).select("view_name", F.col("n_rows").cast("bigint"))
