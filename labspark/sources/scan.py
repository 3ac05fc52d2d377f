"""Typed scans of the stored tables.

Every table is read with its declared schema from :mod:`labspark.schema`.
Spark then pushes filters and column pruning into the Parquet scan; a file
whose physical types cannot be read as the declared types fails the scan
instead of turning values into NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from labspark.schema import SCHEMAS


def table_path(root: str, table: str) -> str:
    """Location of ``table`` below a dataset root: one Parquet dataset per table."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str, partitions: Sequence[str] = ()) -> DataFrame:
    """Read ``table`` from ``root`` with its declared column names and types.

    ``partitions`` names string partition columns of the stored layout (such
    as ``order_month``); they are added to the declared columns so that
    filters on them prune folders.
    """
    if table not in SCHEMAS:
        raise KeyError(f"unknown table {table!r}; known: {sorted(SCHEMAS)}")
    schema = T.StructType(list(SCHEMAS[table].fields) + [T.StructField(n, T.StringType()) for n in partitions])
    return spark.read.schema(schema).parquet(table_path(root, table))


def read_tables(spark: SparkSession, root: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables at once, keyed by name."""
    return {t: read_table(spark, root, t) for t in tables}


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a thinly partitioned input over the session's parallelism before CPU-heavy row work.

    A large table already arrives in many file splits and is returned
    unchanged; a table stored in a few row groups is redistributed
    round-robin so that per-row work does not run in one or two tasks.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)


def typed_table_scan(spark: SparkSession, root: str, table: str = "lab_orders") -> DataFrame:
    """Every stored row of ``table``, repeats and NULLs included, with declared types."""
    return read_table(spark, root, table)


# Reference SQL (DuckDB): a typed scan returns the stored rows unchanged.
TYPED_ORDERS_SQL = "SELECT * FROM lab_orders"
