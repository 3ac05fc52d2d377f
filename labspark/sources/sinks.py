"""Publishing tables as immutable, versioned snapshots.

A publish writes every table of a change into a new version folder and only
then appends one commit record per table to ``<root>/_commits``.  Readers
resolve a table through the commit records, so they see either the old or
the new state, never a mix, and a failure before the commit leaves the
previous state in force.  Nothing is overwritten in place, which is also
what makes a retried or repeated publish safe.

A ``replace`` commit makes its version the whole table; an ``append`` commit
adds its version to the versions committed since the last replace.  So an
append writes only the new rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.session import shared_dir

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("committed_ns", T.LongType(), False),
        T.StructField("mode", T.StringType(), False),
    ]
)


def _new_version() -> str:
    return f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def publish(tables: Mapping[str, DataFrame], root: str, mode: str | Mapping[str, str] = "replace") -> str:
    """Write ``tables`` as one new version below ``root`` and commit them together.

    ``mode`` is ``"replace"`` (the version becomes the table) or ``"append"``
    (the version adds rows to the table), for all tables or one for each.  Returns the version name.  The
    commit records are written only after every table is written completely.
    """
    modes = {name: mode if isinstance(mode, str) else mode[name] for name in tables}
    if not {"replace", "append"}.issuperset(modes.values()):
        raise ValueError(f"unknown publish mode {mode!r}")
    if not tables:
        raise ValueError("nothing to publish")
    version = _new_version()
    root = root.rstrip("/")
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/{version}/{name}")
    committed = time.time_ns()
    records = spark.createDataFrame([(name, version, committed, modes[name]) for name in tables], schema=COMMIT_SCHEMA)
    records.coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}")
    return version


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back, so that Spark knows its true size when it plans joins."""
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def commits(spark: SparkSession, root: str) -> DataFrame:
    """All commit records below ``root``."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/{COMMITS}")


def versions_in_force(spark: SparkSession, root: str, table: str) -> list[str]:
    """The versions that make up ``table`` now: its last replace and every later append."""
    log = commits(spark, root).where(F.col("table_name") == table)
    order = Window.orderBy(F.col("committed_ns").desc(), F.col("version").desc())
    ranked = log.withColumn(
        "_replaces_after",
        F.sum(F.when(F.col("mode") == "replace", 1).otherwise(0)).over(
            order.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    current = ranked.where(F.coalesce(F.col("_replaces_after"), F.lit(0)) == 0)
    return [r.version for r in current.select("version").collect()]


def read_version(
    spark: SparkSession, root: str, version: str, table: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read ``table`` as written by one committed ``version`` (the value :func:`publish` returned)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{version}/{table}")


def read_published(spark: SparkSession, root: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the committed state of ``table`` below ``root``.

    Raises ``FileNotFoundError`` when the table has never been committed.
    """
    versions = versions_in_force(spark, root, table)
    if not versions:
        raise FileNotFoundError(f"no committed copy of {table!r} below {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*[f"{root.rstrip('/')}/{v}/{table}" for v in versions])


def replace_table(df: DataFrame, root: str, table: str) -> DataFrame:
    """Replace the stored ``table`` by ``df`` in full and return the stored copy.

    This is the data effect of drop, create and insert: after it, reading the
    table gives exactly ``df``'s rows, repeats included, and nothing of the
    earlier copy.  Running it again with the same input stores the same rows.
    """
    version = publish({table: df}, root)
    return read_version(df.sparkSession, root, version, table, schema=df.schema)


# Reference SQL (DuckDB): a reloaded table reads back exactly as its input.
RELOADED_SERVICES_SQL = "SELECT * FROM services"
