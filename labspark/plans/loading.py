"""Loading the catalogue, network and billing tables: validate, then publish the clean ones.

One bad row rejects its whole table, as a database enforcing these constraints would: a table is
published (replacing its earlier copy) only when no row of it appears in
any violation of the declared constraints, and a rejected table is not
written, so its previous copy stays in force.  Values are never trimmed,
re-cased or de-duplicated on the way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labspark.operators.quality import table_verdicts
from labspark.schema import CATALOGUE_TABLES, SCHEMAS
from labspark.sources import publish, read_table

VERDICT_SCHEMA = "table_name string, rows_read bigint, violating_rows bigint, accepted boolean"


def load_catalogue(
    spark: SparkSession, root: str, out: str, tables: Sequence[str] = CATALOGUE_TABLES
) -> DataFrame:
    """Read ``tables`` from ``root`` with declared types, check them, and publish the clean ones to ``out``.

    Returns one row per table: rows read, rows in at least one violation and
    whether it was accepted.  The per-table summary is the only thing
    brought to the driver, to decide which tables to write.
    """
    frames = {t: read_table(spark, root, t) for t in SCHEMAS}
    verdicts = table_verdicts(frames, list(tables)).collect()
    accepted = {v.table_name: frames[v.table_name] for v in verdicts if v.accepted}
    if accepted:
        publish(accepted, out)
    return spark.createDataFrame(
        [(v.table_name, v.rows_read, v.violating_rows, v.accepted) for v in verdicts], VERDICT_SCHEMA
    )
