"""Mixing the sources of a corpus to target weights along a training curriculum.

Every source has a weight that changes over training time.  The integral of
its weight is the source's share of the mix; the cumulative demand, inverted,
says when in training each document is due.  Documents are then sorted by that
position, so reading the result in order follows the curriculum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.llm import tables

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> F.Column:
    """Number of runs of characters other than white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, total_share: float, most_repeats: float, weights: Sequence[float], slopes: Sequence[float]
) -> DataFrame:
    """Per source its target size: shares by weight, none above ``most_repeats`` times its own size.

    ``sizes`` has one row per source.  What a full source cannot take is shared
    again by weight among the others.  That ends at one level of words per unit
    of weight, which running sums over the sources find directly: in order of
    the level at which they are full, a source is full if the demand of all
    sources at its level still fits the total.
    """
    everywhere = Window.partitionBy()
    by_level = Window.orderBy("_full_at", "_rank").rowsBetween(Window.unboundedPreceding, 0)
    kind = (F.col("_rank") - 1) % len(weights)
    ranked = (
        sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("_weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (kind + 1).cast("int")))
        .withColumn("slope", F.element_at(F.array(*(F.lit(float(s)) for s in slopes)), (kind + 1).cast("int")))
        .withColumn("_most", most_repeats * F.col("source_size"))
        .withColumn("_full_at", F.col("_most") / F.col("_weight"))
        .withColumn("_total", F.least(total_share * F.sum("source_size").over(everywhere), F.sum("_most").over(everywhere)))
        .withColumn("_rest", F.sum("_weight").over(everywhere) - F.sum("_weight").over(by_level))
        .withColumn("_full", F.sum("_most").over(by_level) + F.col("_full_at") * F.col("_rest") <= F.col("_total"))
    )
    taken = F.coalesce(F.sum(F.when(F.col("_full"), F.col("_most"))).over(everywhere), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everywhere)
    share = F.col("_weight") * (F.col("_total") - taken) / open_weight
    target = F.when(F.col("_full"), F.col("_most")).otherwise(F.least(share, F.col("_most")))
    return ranked.withColumn("target", target).select("source", "source_size", "target", "slope")


def position(offset: F.Column, target: F.Column, slope: F.Column) -> F.Column:
    """Training time from 0 to 1 at which a source's cumulative demand reaches ``offset`` words.

    The weight ``1 + slope * (2t - 1)`` integrates to ``t + slope * (t^2 - t)``;
    this is the root of that quadratic in a form that also holds for slope 0.
    """
    share = F.least(offset / target, F.lit(1.0))
    flat = 1 - slope
    return 2 * share / (flat + F.sqrt(flat * flat + 4 * slope * share))


def curriculum(
    documents: DataFrame,
    total_share: float = 1.5,
    most_repeats: int = 2,
    weights: Sequence[float] = (5, 2, 1),
    slopes: Sequence[float] = (-0.5, 0.0, 0.5),
    columns: Sequence[str] = (),
    buckets: int = 1024,
    size: F.Column | None = None,
) -> DataFrame:
    """Decide how many words of each document a mix takes, and when in training.

    ``documents`` has ``doc_id``, ``source`` and ``text``, or instead of the text
    a ``size``, the number of words.  Sources in code-point order (a null source is one more, last) take the ``weights`` and ``slopes``
    in turn; a positive slope means that the source's weight rises during
    training.  Returns a row per input row: ``doc_id``, ``size``,
    ``source_size``, ``target``, ``taken`` (words, repeats counted),
    ``positions`` (one for each time the document is read, empty if it is not)
    and ``document``, a struct of ``columns``; rows are range-sorted by first
    position.  A source passes over its documents in an order fixed by a hash of
    ``doc_id``, as often as its target needs; the document at which the target
    is reached is taken in part.  Documents without words take part with size 0
    and no position.  An empty table gives an empty result.

    A source is cut into ``buckets`` parts by that hash and each part's offset
    comes from sums per part, so a source with most of the rows is still
    handled by many tasks.
    """
    own = documents.select(
        "doc_id", "source", (word_count("text") if size is None else size).alias("size"), tables.packed(documents, columns).alias("document")
    )
    own = own.withColumn("_order", F.xxhash64("doc_id")).withColumn("_part", F.pmod("_order", F.lit(buckets)))
    parts = own.groupBy("source", "_part").agg(F.sum("size").alias("_size"))
    targets = source_targets(
        parts.groupBy("source").agg(F.sum("_size").alias("source_size")), total_share, most_repeats, weights, slopes
    )
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
        .alias("p")
        .join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
        .select(F.col("p.source").alias("_source"), F.col("_part").alias("_p"), "_before", "source_size", "target", "slope")
    )
    within = Window.partitionBy("source", "_part").orderBy("_order", "doc_id", "size")
    start = F.col("_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    passes = [
        F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - F.col("_start") - k * F.col("source_size")))
        for k in range(most_repeats)
    ]
    times = [
        F.when(taken > 0, position(F.col("_start") + k * F.col("source_size") + taken / 2, F.col("target"), F.col("slope")))
        for k, taken in enumerate(passes)
    ]
    return (
        own.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_p")))
        .withColumn("_start", start)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sum(passes[1:], passes[0]).cast("long").alias("taken"),
            F.array_compact(F.array(*times)).alias("positions"),
            "document",
        )
        .withColumn("_first", F.try_element_at("positions", F.lit(1)))
        .repartitionByRange(F.col("_first").asc_nulls_last(), "doc_id")
        .sortWithinPartitions(F.col("_first").asc_nulls_last(), "doc_id")
        .drop("_first")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from every document, and when in training."""
    mix = curriculum(tables.read(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "positions")
