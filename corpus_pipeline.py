"""Preparing a corpus for training: five stages from raw documents to shards.

Every stage takes the documents that its predecessor kept and returns a
DataFrame.  ``run`` writes each result to the shared folder and reads it back,
so a stage starts from files whatever happens to the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm import tables
from labspark.llm.decontamination import contamination
from labspark.llm.mixing import curriculum, word_count
from labspark.llm.near_duplicates import near_duplicates
from labspark.llm.sharding import shards_in_order
from labspark.llm.toxicity import learn, score


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity score stays below one half, by a model of all labelled documents."""
    machine = learn(docs, tables.read(spark, sf_dir, "labels"))
    return score(docs, machine, tuple(docs.columns)).where("score < 0.5").select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    others = [c for c in docs.columns if c != "text"]
    return near_duplicates(docs, columns=others).where("kept").select("document.*", "text").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of which less than a twentieth repeats passages of the benchmark."""
    found = contamination(docs, tables.read(spark, sf_dir, "benchmark"), columns=docs.columns)
    return found.where("not contaminated").select("document.*")


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The stored documents in training order, each as often as the mix reads it.

    The one document of a source at which its target is reached stays whole.
    Documents without words are kept once, at the end.  The mix is worked out
    on sizes alone, one narrow row for each stored row; only then do the texts
    move, once to their positions and once into order.
    """
    row = [F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    sizes = tables.stored(docs.select("doc_id", "source", word_count("text").alias("size"), *row), "document-sizes")
    mix = curriculum(sizes, columns=["_file", "_row"], size=F.col("size"))
    times = F.when(F.col("size") == 0, F.array(F.lit(1.0))).otherwise(F.col("positions"))
    positions = tables.stored(mix.select("document.*", times.alias("_times")).where(F.size("_times") > 0), "positions")
    whole = docs.select(tables.packed(docs, docs.columns).alias("document"), *row)
    read = whole.join(positions, ["_file", "_row"]).select("document", F.explode("_times").alias("position"))
    return read.repartitionByRange("position").sortWithinPartitions("position").select("document.*")


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The stored documents in their order, each a struct of its columns, with their shard and place in it.

    A document that is read again shares the shard of its first reading.
    """
    return shards_in_order(tables.with_place(docs, "_place"), F.col("_place"), columns=docs.columns)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_by_source),
    ("shards", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, on the stored documents."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
