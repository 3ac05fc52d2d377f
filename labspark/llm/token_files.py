"""Token ids of a corpus in compressed files that are decoded in parallel.

Ids are entropy-coded with a range asymmetric numeral system.  A block
holds whole documents and is coded on its own, on many interleaved states that
numpy advances together; a few blocks share one static frequency table, so that
a text is tokenized only once.  Each row of blocks has a checkpoint, the number
of ids before it in its part of the corpus, and each block a checksum, so rows
are read in parallel and verified alone.  They are rows of Parquet files, which
any store that Spark writes to can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.llm import tables
from labspark.llm.subwords import Subwords, default_vocabulary
from labspark.llm.words import pieces
from labspark.session import shared_dir

END = 1
PRECISION = 20
LANES = 2048
BLOCK_IDS = 1 << 18
TOGETHER = 16  # blocks that share a frequency table
LOWEST = np.uint64(1 << 31)


class Table(NamedTuple):
    """Per id its share of ``2**PRECISION`` and the sum of the shares before it."""

    share: np.ndarray
    before: np.ndarray


def frequency_table(counts: np.ndarray) -> Table:
    """Shares in proportion to ``counts``, at least 1 for an id that occurs."""
    share = np.where(counts > 0, np.maximum(1, counts * ((1 << PRECISION) - len(counts)) // max(1, counts.sum())), 0)
    share[np.argmax(share)] += (1 << PRECISION) - share.sum()
    return Table(share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64))


def compress(ids: np.ndarray, table: Table) -> bytes:
    """Code ``ids``: 64-bit final states of all lanes, then 32-bit words in reading order."""
    state = np.full(LANES, LOWEST, np.uint64)
    share, before, words = table.share[ids], table.before[ids], []
    for start in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        f, low = share[start : start + LANES], before[start : start + LANES]
        x = state[: len(f)]
        full = x >= f << np.uint64(63 - PRECISION)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> np.uint64(32), x)
        quotient = x // f
        state[: len(f)] = (quotient << np.uint64(PRECISION)) + (x - quotient * f) + low
    return state.tobytes() + np.concatenate([*words[::-1], np.empty(0, np.uint32)]).tobytes()


def expand(coded: bytes, count: int, table: Table, ids_at: np.ndarray) -> np.ndarray:
    """The ``count`` ids of a coded block; ``ids_at`` has the id for each number below ``2**PRECISION``."""
    state = np.frombuffer(coded, np.uint64, LANES).copy()
    words, at = np.frombuffer(coded, np.uint32, offset=8 * LANES), 0
    found = np.empty(count, np.uint16)
    for start in range(0, count, LANES):
        x = state[: min(LANES, count - start)]
        slot = x & np.uint64((1 << PRECISION) - 1)
        ids = ids_at[slot]
        x = table.share[ids] * (x >> np.uint64(PRECISION)) + slot - table.before[ids]
        short = np.flatnonzero(x < LOWEST)
        x[short] = (x[short] << np.uint64(32)) | words[at : at + len(short)]
        at += len(short)
        state[: len(x)] = x
        found[start : start + LANES] = ids
    return found


def ended_ids(vocabulary: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each followed by the end id, and where each text begins and ends."""
    ids, cuts = Subwords.of(vocabulary).encode(texts)
    return np.insert(ids, cuts[1:], END), cuts + np.arange(len(cuts))


KINDS = (
    "part int, ids_before long, shares binary, "
    "blocks array<struct<doc_ids:array<bigint>,sizes:array<bigint>,checksum:bigint,coded:binary>>"
)


def write_token_files(documents: DataFrame, path: str, vocabulary: str) -> None:
    """Write the ids of all documents to the new folder ``path``, in order of ``doc_id``.

    ``documents`` has ``doc_id`` and ``text``; a null text is an empty one, and
    each document ends with the end id.  Documents with equal ids follow each
    other; a null id comes first.  An empty table gives files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written, waiting = TaskContext.get().partitionId(), 0, []

        def row() -> pa.RecordBatch:
            table = frequency_table(sum(np.bincount(ids, minlength=1 << 16) for ids, _, _ in waiting))
            blocks = [
                {"doc_ids": own, "sizes": sizes, "checksum": zlib.crc32(ids.tobytes()), "coded": compress(ids, table)}
                for ids, own, sizes in waiting
            ]
            shares = zlib.compress(table.share.astype(np.uint32).tobytes(), 1)
            before = written - sum(len(ids) for ids, _, _ in waiting)
            return pa.RecordBatch.from_pylist([{"part": part, "ids_before": before, "shares": shares, "blocks": blocks}], schema=kinds)

        for batch in batches:
            for piece in pieces(batch):
                ids, cuts = ended_ids(vocabulary, piece.column("text"))
                at = 0
                while at < piece.num_rows:
                    end = max(at + 1, int(np.searchsorted(cuts, cuts[at] + BLOCK_IDS, side="right")) - 1)
                    own = ids[cuts[at] : cuts[end]].copy()
                    waiting.append((own, piece.column("doc_id")[at:end].to_pylist(), np.diff(cuts[at : end + 1]).tolist()))
                    written, at = written + len(own), end
                    if len(waiting) == TOGETHER:
                        yield row()
                        waiting.clear()
        if waiting:
            yield row()

    block = {"doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "checksum": pa.int64(), "coded": pa.binary()}
    kinds = pa.schema({"part": pa.int32(), "ids_before": pa.int64(), "shares": pa.binary(), "blocks": pa.list_(pa.struct(block))})
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, KINDS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode files written by ``write_token_files``, each block on its own.

    Returns a row per document: ``doc_id``, ``start`` (the ids of all documents
    before it) and ``ids``, 32-bit little-endian integers.  A block whose
    checksum differs fails the job.
    """
    rows = spark.read.schema(KINDS).parquet(path)
    own = F.flatten("blocks.sizes")
    sizes = rows.groupBy("part").agg(F.sum(F.aggregate(own, F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, shares, blocks = (column[row].as_py() for column in batch.columns)
                share = np.frombuffer(zlib.decompress(shares), np.uint32).astype(np.int64)
                table = Table(share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64))
                ids_at = np.repeat(np.arange(1 << 16, dtype=np.uint16), share)
                for block in blocks:
                    cuts = np.concatenate([[0], np.cumsum(block["sizes"])])
                    ids = expand(block["coded"], int(cuts[-1]), table, ids_at)
                    if zlib.crc32(ids.tobytes()) != block["checksum"]:
                        raise ValueError(f"damaged block at id {start}")
                    wide = ids.astype("<u4").tobytes()
                    own = pa.array([wide[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())
                    doc_ids = pa.array(block["doc_ids"], pa.int64())
                    yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + cuts[:-1]), own], ["doc_id", "start", "ids"])
                    start += int(cuts[-1])

    placed = rows.join(F.broadcast(starts), "part")  # a row for each written part
    placed = placed.select((F.col("part_start") + F.col("ids_before")).alias("start"), "shares", "blocks")
    return placed.mapInArrow(decode, "doc_id long, start long, ids binary")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to token files, read them back and describe each document's ids."""
    path = shared_dir(spark, "tokens")
    write_token_files(tables.read(spark, root, "documents"), path, default_vocabulary())
    found = read_token_files(spark, path)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
