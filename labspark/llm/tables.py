"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from labspark.session import shared_dir
from labspark.sources.scan import table_path

#: Whether Spark deletes the shuffle files of a query when it ends, and not only when its objects are collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One corpus table below a dataset root."""
    return spark.read.parquet(table_path(root, table))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later jobs read the files instead of repeating the work, also after an
    executor is lost, and Spark then knows the table's true size.  Nothing reads
    the shuffle files of the write again, so they are deleted at its end.
    """
    path, conf = shared_dir(df.sparkSession, purpose), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_place(df: DataFrame, name: str) -> DataFrame:
    """A table read from Parquet files with each row's place among all rows, from 0 to below 1, as column ``name``.

    Rows keep the order in which they were written: by part file, then by row.
    """
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    counts = df.select(file.alias("file")).groupBy("file").count().collect()
    total, before, starts = sum(n for _, n in counts), 0, []
    for own, n in sorted(counts, key=lambda c: (len(c[0]), c[0])):  # part numbers can outgrow their leading zeros
        starts.append((own, before))
        before += n
    first = df.sparkSession.createDataFrame(starts, "_file string, _start long")
    return (
        df.select("*", file.alias("_file"), row.alias("_row"))
        .join(F.broadcast(first), "_file")  # one row for each file
        .select(*df.columns, ((F.col("_start") + F.col("_row")) / F.lit(max(total, 1))).alias(name))
    )


def packed(df: DataFrame, columns: Sequence[str]) -> F.Column:
    """The named columns as one struct, so that their names cannot clash with an operator's own."""
    return F.struct(*(df[c] for c in columns)) if columns else F.lit(None).cast("int")


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of columns declared as in a Spark schema string."""
    return to_arrow_schema(T.StructType.fromDDL(ddl))
