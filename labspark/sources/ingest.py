"""Ingesting order batches: defaults, consecutive ids, line checks and appends.

An incoming batch may omit columns; omitted columns get the declared column
defaults (cost 0.00, status 0, creation time = the batch's ``as_of``), while
an explicit NULL stays NULL.  New orders get consecutive ids without gaps,
as an auto-increment key would.  A batch is appended only when
none of its lines is faulty, and then headers and lines are committed
together with the headers already costed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.functions import adjust_money, instant, query_time
from labspark.schema import BYTE, MONEY, PRIMARY_KEYS, SCHEMAS, UNIQUE
from labspark.sources.sinks import publish, read_published, read_version

LINE_FAULTS = ("null_service", "unknown_service", "unknown_order", "unknown_client")


def order_defaults(as_of: dt.datetime | str | None = None) -> dict[str, F.Column]:
    """The declared defaults of the orders table, with ``now`` fixed to ``as_of``."""
    return {
        "order_cost": F.lit(0).cast(MONEY),
        "status": F.lit(0).cast(BYTE),
        "created_at": query_time(as_of),
    }


def apply_defaults(
    batch: DataFrame,
    table: str,
    defaults: Mapping[str, F.Column],
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Give ``batch`` the full column list of ``table``.

    Columns the batch omits get their default, or NULL when the table
    declares none; columns present are cast to the declared type and copied,
    explicit NULLs included.  Column order in the batch does not matter.
    Columns to ``keep`` beside the table's own stay as they are.
    """
    schema = SCHEMAS[table]
    present = set(batch.columns)
    out = []
    for field in schema.fields:
        if columns is not None and field.name not in columns:
            continue
        if field.name in present:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            out.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return batch.select(*out, *keep)


def apply_order_defaults(
    orders: DataFrame,
    omitted: Sequence[str] = ("order_cost", "status", "created_at"),
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Orders with the ``omitted`` columns replaced by their defaults."""
    return apply_defaults(orders.drop(*omitted), "lab_orders", order_defaults(as_of))


def assign_ids(
    df: DataFrame,
    order_by: Sequence[F.Column],
    start: int = 1,
    id_column: str = "new_id",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` ``start, start + 1, ...`` in the total order ``order_by``.

    The rows are range-partitioned on the sort key and sorted within each
    partition, then checkpointed so that the partitioning is fixed.  One
    small aggregate counts the rows of each partition; a running sum over
    those counts (one row per partition) gives each partition's first id,
    and every row adds its position within its partition.  No step gathers
    the rows in one task.  ``order_by`` must be a total order (break ties
    with a unique column) for the numbering to be repeatable.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    positioned = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the position within the partition in the lower 33 bits.
    positioned = positioned.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast(T.LongType()), 33))
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        positioned.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(id_column, F.lit(start) + F.col("_offset") + F.col("_pos"))
        .drop("_part", "_mono", "_pos", "_offset")
    )


def assign_order_ids(orders: DataFrame, start: int = 1) -> DataFrame:
    """New consecutive ids for orders by creation time (NULLs last), then current id."""
    numbered = assign_ids(
        orders.select("id", "created_at"),
        [F.col("created_at").asc_nulls_last(), F.col("id").asc()],
        start=start,
    )
    return numbered.select(F.col("id").alias("old_id"), "new_id")


def line_checks(lines: DataFrame, orders: DataFrame, clients: DataFrame, services: DataFrame) -> DataFrame:
    """Every line with ``faults``, the array of its faults (empty for a good line).

    Faults, by exact comparison: 'null_service', 'unknown_service',
    'unknown_order' and 'unknown_client'.  A line whose client differs from
    its order's client is not a fault.
    """
    service_keys = services.select(F.col("code").alias("order_service")).distinct().withColumn("_svc", F.lit(True))
    order_keys = orders.select(F.col("id").alias("order_id")).distinct().withColumn("_ord", F.lit(True))
    client_keys = clients.select(F.col("code").alias("client_code")).distinct().withColumn("_cli", F.lit(True))
    checked = (
        lines.select("order_id", "client_code", "order_service")
        .join(service_keys, "order_service", "left")
        .join(order_keys, "order_id", "left")
        .join(client_keys, "client_code", "left")
    )
    faults = F.filter(
        F.array(
            F.when(F.col("order_service").isNull(), F.lit("null_service")),
            F.when(F.col("order_service").isNotNull() & F.col("_svc").isNull(), F.lit("unknown_service")),
            F.when(F.col("_ord").isNull(), F.lit("unknown_order")),
            F.when(F.col("_cli").isNull(), F.lit("unknown_client")),
        ),
        lambda f: f.isNotNull(),
    )
    return checked.select("order_id", "client_code", "order_service", faults.alias("faults"))


def line_faults(lines: DataFrame, orders: DataFrame, clients: DataFrame, services: DataFrame) -> DataFrame:
    """One row per fault of a line occurrence; a line with two faults gives two rows."""
    return line_checks(lines, orders, clients, services).select(
        "order_id", "client_code", "order_service", F.explode("faults").alias("fault")
    )


def ingest_order_batch(
    orders: DataFrame,
    lines: DataFrame,
    clients: DataFrame,
    services: DataFrame,
    price_list: DataFrame,
    out: str,
    known_orders: DataFrame | None = None,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Check a batch of order headers and lines and append it to ``out`` only when clean.

    Returns the faults (empty when the batch was appended).  Lines may refer
    to orders of the batch or to ``known_orders`` already stored.  When
    clean, the headers get their column defaults, are costed with their
    lines, and both are committed together as an append.
    """
    from labspark.operators.pricing import increment_order_cost

    headers = apply_defaults(orders, "lab_orders", order_defaults(as_of))
    typed_lines = apply_defaults(lines, "order_lines", {})
    reference_orders = headers if known_orders is None else headers.select("id").unionByName(known_orders.select("id"))
    faults = line_faults(typed_lines, reference_orders, clients, services)
    if faults.isEmpty():
        costed = increment_order_cost(headers, typed_lines, price_list)
        publish({"lab_orders": costed, "order_lines": typed_lines}, out, mode="append")
    return faults


#: The tables whose rows the store numbers itself, with the numbered column.
NUMBERED = {"lab_orders": "id", "ref_ranges": "id"}


def table_defaults(table: str, as_of: dt.datetime | str | None = None) -> dict[str, F.Column]:
    """What a new row of ``table`` has in columns that it omits: valid from ``as_of``, no laboratory, both sexes."""
    own = {"date_from": instant(as_of), "laboratory": F.lit(0), "sex": F.lit("joint")}
    if table == "lab_orders":
        return order_defaults(as_of)
    return {} if table == "test_results" else {name: own[name] for name in SCHEMAS[table].fieldNames() if name in own}


def with_appended(stored: DataFrame, out: str, table: str) -> DataFrame:
    """The ``stored`` rows of ``table`` together with all that were appended at ``out``."""
    try:
        added = read_published(stored.sparkSession, out, table, SCHEMAS[table])
    except FileNotFoundError:
        return stored
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return stored
    return stored.unionByName(added.select(*stored.columns))


def next_id(rows: DataFrame, column: str = "id") -> int:
    """The number after the highest in ``column``; 1 for an empty table."""
    return (rows.agg(F.max(column)).first()[0] or 0) + 1


def sharing_a_key(stored: DataFrame, batch: DataFrame, table: str) -> DataFrame:
    """The stored rows that have a declared key in common with ``batch``; all rows where a key lies in a list column."""
    keys = [*UNIQUE.get(table, ()), *([PRIMARY_KEYS[table]] if table in PRIMARY_KEYS else [])]
    if any("[]" in column for key in keys for column in key):
        return stored
    found = [stored.join(batch.select(*key).distinct(), list(key), "left_semi").select(*stored.columns) for key in keys]
    return reduce(DataFrame.unionByName, found) if found else stored.where(F.lit(False))


def insert_rows(
    batch: DataFrame,
    table: str,
    tables: Mapping[str, DataFrame],
    out: str,
    defaults: Mapping[str, F.Column] | None = None,
    as_of: dt.datetime | str | None = None,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``batch`` to ``table`` at ``out`` only when none of its rows breaks a declared constraint.

    The batch may carry any subset of the table's columns in any order;
    omitted columns get ``defaults``, else the table's own default as of
    ``as_of`` (or NULL).  Where the store numbers a table's rows and the batch
    omits the number, ids continue after the highest without gaps, in the order
    of ``order_by`` (by default, of all its columns).  The rows in force are
    ``tables[table]`` and all that were appended at ``out``; of these, only rows
    that share a key with the batch are checked again.  References are checked
    against the other ``tables``.  Returns the batch rows that break a
    constraint; when it is empty, the batch was appended.
    """
    from labspark.operators.quality import row_verdicts

    spark, number = batch.sparkSession, NUMBERED.get(table)
    current = with_appended(tables.get(table, spark.createDataFrame([], SCHEMAS[table])), out, table)
    if number and number not in batch.columns:
        order = [F.col(c) for c in order_by or batch.columns]
        batch = assign_ids(batch, order, start=next_id(current, number), id_column=number)
    typed = apply_defaults(batch, table, {**table_defaults(table, as_of), **(defaults or {})})
    checked = sharing_a_key(current, typed, table).withColumn("_new", F.lit(False)).unionByName(typed.withColumn("_new", F.lit(True)))
    rejected = row_verdicts({**tables, table: checked}, table).where(F.col("_new") & F.col("_bad")).select(*typed.columns)
    if rejected.isEmpty():
        publish({table: typed}, out, mode="append")
    return rejected


def place_orders(
    batch: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    clients: DataFrame,
    services: DataFrame,
    price_list: DataFrame,
    out: str,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Place new orders that name only their client; returns those that were accepted.

    ``batch`` has ``source_id``, the sender's own number of an order, and
    ``client_code``; the ``order_id`` of ``lines`` is that source id.  An order
    is refused whole when it or one of its lines names an unknown client, or a
    line names no service or an unknown one.  The others are numbered after the
    highest id in ``orders`` and at ``out``, in order of ``source_id``, get the
    defaults of new orders and cost what their lines do (NULL when one has no
    price).

    Orders, lines (with their order's new id) and refused orders (with the
    ``reasons``) are appended at ``out`` in one commit, so a later batch
    continues the numbering, and a failed one leaves nothing behind.
    """
    from labspark.operators.pricing import price_lines

    known_services = services.select(F.col("code").alias("order_service"), F.lit(True).alias("sold")).distinct()
    known_clients = clients.select(F.col("code").alias("client_code"), F.lit(True).alias("known")).distinct()
    priced = price_lines(lines.select("order_id", "client_code", "order_service"), price_list)
    per_order = (
        priced.join(known_services, "order_service", "left")
        .join(known_clients, "client_code", "left")
        .groupBy(F.col("order_id").alias("source_id"))
        .agg(
            F.count_if(F.col("cost").isNull()).alias("n_unpriced"),
            F.sum("cost").alias("line_sum"),
            F.count_if(F.col("known").isNull()).alias("n_unknown_clients"),
            F.count_if(F.col("order_service").isNull()).alias("n_null_services"),
            F.count_if(F.col("order_service").isNotNull() & F.col("sold").isNull()).alias("n_unknown_services"),
        )
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("known").isNull() | (F.col("n_unknown_clients") > 0), "unknown_client"),
            F.when(F.col("n_null_services") > 0, "null_service"),
            F.when(F.col("n_unknown_services") > 0, "unknown_service"),
        )
    )
    cost = F.when(F.coalesce("n_unpriced", F.lit(0)) == 0, adjust_money(F.lit(0).cast(MONEY), F.coalesce("line_sum", F.lit(0))))
    judged = (
        batch.join(known_clients, "client_code", "left")
        .join(per_order, "source_id", "left")
        .select("source_id", "client_code", cost.alias("order_cost"), reasons.alias("reasons"))
        .checkpoint()
    )
    start = next_id(with_appended(orders, out, "lab_orders"))
    numbered = assign_ids(judged.where(F.size("reasons") == 0).drop("reasons"), [F.col("source_id")], start, "id")
    placed = apply_defaults(numbered, "lab_orders", order_defaults(as_of), keep=["source_id"])
    ids = numbered.select("id", F.col("source_id").alias("order_id"))
    new_lines = lines.join(ids, "order_id").select(F.col("id").alias("order_id"), "client_code", "order_service")
    refused = judged.where(F.size("reasons") > 0).select("source_id", "client_code", "reasons")
    version = publish({"lab_orders": placed, "order_lines": new_lines, "refused_orders": refused}, out, mode="append")
    return read_version(batch.sparkSession, out, version, "lab_orders")


# --- reference SQL (DuckDB, tables registered as views under their names) ----

LINE_FAULTS_SQL = """WITH checked AS (
  SELECT l.order_id, l.client_code, l.order_service, [
    CASE WHEN l.order_service IS NULL THEN 'null_service' END,
    CASE WHEN l.order_service IS NOT NULL AND s.code IS NULL THEN 'unknown_service' END,
    CASE WHEN o.id IS NULL THEN 'unknown_order' END,
    CASE WHEN c.code IS NULL THEN 'unknown_client' END] AS faults
  FROM order_lines l
  LEFT JOIN (SELECT DISTINCT code FROM services) s ON s.code = l.order_service
  LEFT JOIN (SELECT DISTINCT id FROM lab_orders) o ON o.id = l.order_id
  LEFT JOIN (SELECT DISTINCT code FROM lab_clients) c ON c.code = l.client_code)
SELECT order_id, client_code, order_service, fault
FROM (SELECT order_id, client_code, order_service, unnest(faults) AS fault FROM checked)
WHERE fault IS NOT NULL"""

APPLY_ORDER_DEFAULTS_SQL = """SELECT id, client_code, CAST(0 AS DECIMAL(10,2)) AS order_cost, CAST(0 AS TINYINT) AS status,
  TIMESTAMP '2027-01-01 00:00:00' AS created_at
FROM lab_orders"""

ASSIGN_ORDER_IDS_SQL = """SELECT id AS old_id, row_number() OVER (ORDER BY created_at ASC NULLS LAST, id ASC) AS new_id
FROM lab_orders"""
