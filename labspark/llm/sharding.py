"""Cutting a corpus into contiguous shards whose largest is as small as possible.

Equal texts form an atomic group.  Groups are ordered by a hash of the text and
gathered into a fixed number of runs; the smallest shard capacity that lets a
greedy pass pack the runs into the wanted number of shards is found by binary
search, and the shards are cut there.  Documents that already have an order
keep it: their groups are then ordered by the first place of each.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.llm import tables

RUNS = 1 << 14


def shards_needed(before: np.ndarray, capacity: int) -> int:
    """How many shards a greedy pass fills; ``before`` has the running sums of the sizes, from 0."""
    at, used = 0, 0
    while at < len(before) - 1:
        at = int(np.searchsorted(before, before[at] + capacity, side="right")) - 1
        used += 1
    return used


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity at which ``sizes``, in their order, fit into ``shards`` shards."""
    before = np.concatenate([[0], np.cumsum(sizes)])
    low, high = max(int(sizes.max(initial=0)), 1), max(int(before[-1]), 1)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if shards_needed(before, middle) <= shards else (middle + 1, high)
    return low


def cut_points(sizes: np.ndarray, shards: int) -> list[int]:
    """Where each shard but the first begins, for shards of at most the smallest capacity.

    Within that capacity each cut goes where it leaves the shard closest to an
    equal share of what remains, so that one huge group does not leave the last
    shards empty.
    """
    before = np.concatenate([[0], np.cumsum(sizes)])
    capacity = smallest_capacity(sizes, shards)
    earliest = [len(sizes)]  # from the end: the first group that so many last shards can begin with
    for _ in range(shards):
        earliest.append(int(np.searchsorted(before, before[earliest[-1]] - capacity, side="left")))
    cuts = [0]
    for left in range(shards - 1, 0, -1):
        start = cuts[-1]
        wanted = before[start] + (before[-1] - before[start]) / (left + 1)
        at = int(np.searchsorted(before, wanted))
        if at > start and wanted - before[at - 1] < before[min(at, len(sizes))] - wanted:
            at -= 1
        last = int(np.searchsorted(before, before[start] + capacity, side="right")) - 1
        cuts.append(min(max(at, earliest[left], start), last))
    return cuts[1:]


def contiguous_shards(
    documents: DataFrame, shards: int = 24, columns: Sequence[str] = (), runs: int = RUNS, spread: int = 64
) -> DataFrame:
    """Give every document a shard, so that the largest shard has as few bytes as possible.

    ``documents`` has ``doc_id`` and ``text``.  A document's size is its UTF-8
    bytes plus 8; a null text has no bytes and counts as an empty one.  Equal
    texts always share a shard.  Returns a row per input row: ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` from 0, ``slot`` (the place in the shard,
    without gaps from 0) and ``document``, a struct of ``columns``.  With fewer
    groups than shards, some shards stay empty; an empty table gives no rows.

    Only the sizes of ``runs`` runs of groups reach the driver, whatever the
    size of the corpus.  Slots are counted per run and one of ``spread`` parts of
    its documents, so a text with very many copies is numbered by many tasks.
    """
    own = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(runs)).cast("int").alias("_run"),
        F.pmod(F.xxhash64("doc_id"), F.lit(spread)).cast("int").alias("_part"),
        tables.packed(documents, columns).alias("document"),
    )
    parts = tables.stored(
        own.groupBy("_run", "_part").agg(F.sum("size").alias("_size"), F.count("*").alias("_rows")), "shard-sizes"
    )
    sizes, rows = np.zeros(runs, np.int64), np.zeros(runs, np.int64)
    for run, size, count in parts.groupBy("_run").agg(F.sum("_size"), F.sum("_rows")).collect():
        sizes[run], rows[run] = size, count
    cuts = cut_points(sizes, shards)
    rows_before = np.concatenate([[0], np.cumsum(rows)])
    shard_of = np.searchsorted(cuts, np.arange(runs), side="right")
    first = rows_before[np.array([0, *cuts])]
    by_run = documents.sparkSession.createDataFrame(
        [(r, int(s), int(rows_before[r] - first[s])) for r, s in enumerate(shard_of) if rows[r]],
        "_run int, shard int, _offset long",
    )
    earlier = Window.partitionBy("_run").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .join(F.broadcast(by_run), "_run")  # at most one row for each run
        .select("_run", "_part", "shard", (F.col("_offset") + F.col("_before")).alias("_first"))
    )
    place = F.row_number().over(Window.partitionBy("_run", "_part").orderBy("doc_id", "text_crc32", "size")) - 1
    return own.join(starts, ["_run", "_part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_first") + place).alias("slot"), "document"
    )


def shards_in_order(
    documents: DataFrame, place: F.Column, shards: int = 24, columns: Sequence[str] = (), runs: int = RUNS
) -> DataFrame:
    """Like ``contiguous_shards``, but the shards follow an order of the documents.

    ``place`` says where in that order a document stands, from 0 to below 1,
    evenly spread and different for every row.  Equal texts share the shard in
    which the first of them falls; within a shard every row, copies included,
    has the slot of its own place.

    Shards and slots are worked out on one narrow row for each document; the
    texts move only once, to their slots.
    """
    own = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("_group"),
        place.alias("_place"),
        F.floor(place * runs).cast("int").alias("_cell"),
        tables.packed(documents, columns).alias("document"),
    )
    rows = tables.stored(own.select("_place", "_cell", "_group", "size"), "document-places")
    cells = tables.stored(
        rows.groupBy("_group", "_cell")
        .agg(F.sum("size").alias("_size"), F.count("*").alias("_rows"))
        .withColumn("_run", F.min("_cell").over(Window.partitionBy("_group"))),
        "shard-sizes",
    )
    sizes = np.zeros(runs, np.int64)
    for run, size in cells.groupBy("_run").agg(F.sum("_size")).collect():
        sizes[run] = size
    shard = sum(((F.col("_run") >= int(cut)).cast("int") for cut in cut_points(sizes, shards)), F.lit(0))
    cells = cells.select("_group", "_cell", "_rows", shard.alias("shard"))
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cells.groupBy("shard", "_cell")
        .agg(F.sum("_rows").alias("_rows"))
        .select("shard", "_cell", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    )
    among = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_place")) - 1
    slots = rows.join(cells.drop("_rows").join(starts, ["shard", "_cell"]), ["_group", "_cell"]).select(
        "_place", "shard", (F.col("_first") + among).alias("slot")
    )
    return own.join(slots, "_place").select("doc_id", "size", "text_crc32", "shard", "slot", "document")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, with equal texts together."""
    return contiguous_shards(tables.read(spark, root, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
