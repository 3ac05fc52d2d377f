"""Storage layout for the growing tables: month partitions and time-sorted files.

Orders are written partitioned by the month of their creation time
(``order_month`` as ``YYYY-MM``), after range partitioning on the creation
time so that each task writes a contiguous stretch of time and no month is
written by a single task.  Files are sorted by time, so Parquet row-group
statistics let time filters skip data inside a month as well.  Reports that
filter on creation time add the matching month predicate, which Spark turns
into partition pruning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_MONTH = "order_month"


def month_key(ts: Column | str) -> Column:
    """``YYYY-MM`` of a timestamp, the value of the month partition column."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def write_by_month(
    df: DataFrame, path: str, time_column: str = "created_at", month_column: str = ORDER_MONTH,
    partitions: int | None = None,
) -> None:
    """Write ``df`` below ``path`` partitioned by month of ``time_column``, time-sorted within files."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    (
        df.repartitionByRange(n, F.col(time_column).asc_nulls_last())
        .sortWithinPartitions(time_column)
        .withColumn(month_column, month_key(time_column))
        .write.mode("errorifexists")
        .partitionBy(month_column)
        .parquet(path)
    )
