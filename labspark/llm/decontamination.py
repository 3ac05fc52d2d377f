"""Finding benchmark passages in documents with a prefix-filtered join.

A benchmark item is cut into windows of 13 words.  A document can only contain
a window if it contains the window's rarest word, so documents are joined to
windows on that one word alone; the place of the word fixes where the window
would have to lie, and the words there are then compared one by one.
Everything is a DataFrame expression, so Spark plans and runs all of it.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm import tables
from labspark.llm.words import NOT_IN_WORDS

WINDOW = 13


def word_list(text: str) -> F.Column:
    """The words of a text with A-Z lower-cased; an empty list for null."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_IN_WORDS), "")


def item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Every run of ``width`` words of each item; an item with fewer words, but not none, is one window."""
    items = benchmark.select("item_id", word_list("text").alias("words")).where(F.size("words") > 0).distinct()
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - width + 1)))
    return items.select("item_id", "words", start.alias("at")).select("item_id", F.slice("words", F.col("at"), width).alias("window"))


def rarest_words(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """``windows`` with the word of each that the documents have least often, and its place in the window."""
    distinct = windows.select("window").distinct()
    placed = distinct.select("window", F.posexplode("window").alias("place", "word"))
    wanted = tables.stored(placed.select("word").distinct(), "benchmark-words")
    used = documents.select(F.explode(word_list("text")).alias("word")).join(wanted, "word", "left_semi")
    counts = used.groupBy("word").agg(F.count("*").alias("uses"))
    ranked = placed.join(counts, "word", "left")
    rarest = ranked.groupBy("window").agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "place")).alias("rarest"))
    return windows.join(rarest, "window").select("item_id", "window", "rarest.word", "rarest.place")


def computed_once(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)``, where ``value`` is computed only once for a row, even if a filter on the result is moved below it."""
    return F.transform(F.array(value), use)[0]


def covered(hits: F.Column) -> F.Column:
    """How many words lie in any of the ``hits``, structs of a first word's place and a window."""
    spans = F.array_sort(F.transform(hits, lambda h: F.struct(h["first"].alias("start"), (h["first"] + F.size(h["window"])).alias("end"))))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(
        spans,
        nothing,
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["end"]).alias("end"),
            (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["end"], span["start"]))).alias("words"),
        ),
        lambda seen: seen["words"],
    )


def contamination(
    documents: DataFrame, benchmark: DataFrame, width: int = WINDOW, columns: Sequence[str] = ("doc_id",), least: int = 20
) -> DataFrame:
    """How much of each document lies in passages of the benchmark's items.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns a row per input row: ``document`` (a struct of
    ``columns``), ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (the ids of the items found, as sorted strings) and
    ``contaminated``, true if at least one word in ``least`` is hit.  Words are
    runs of letters and digits, A-Z lower-cased; other ASCII characters between
    them do not count.  A null or empty text has no words and is clean; with an
    empty benchmark every document is.
    """
    windows = tables.stored(rarest_words(item_windows(benchmark, width), documents), "windows")
    words = documents.select("doc_id", word_list("text").alias("words"))
    placed = words.select("doc_id", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))
    first = F.col("at") - F.col("place")
    candidates = (
        placed.join(windows, "word")
        .where((first >= 0) & (first + F.size("window") <= F.col("n_words")))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct(first.alias("first"), "window", "item_id")).alias("found"))
        .withColumnRenamed("doc_id", "found_id")
    )
    whole = documents.select("doc_id", "text", tables.packed(documents, columns).alias("document"))
    joined = whole.join(candidates, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    candidate = F.coalesce("found", F.array())

    def judged(words: F.Column, hits: F.Column) -> F.Column:
        items = F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["item_id"].cast("string"))))
        n_words = F.size(words).cast("long")
        return computed_once(
            covered(hits).cast("long"),
            lambda n_hit: F.struct(
                n_words.alias("n_words"),
                n_hit.alias("n_hit"),
                items.alias("items"),
                ((n_hit > 0) & (least * n_hit >= n_words)).alias("contaminated"),
            ),
        )

    def compared(words: F.Column) -> F.Column:
        there = F.filter(candidate, lambda f: F.slice(words, f["first"] + 1, F.size(f["window"])) == f["window"])
        return computed_once(there, lambda hits: judged(words, hits))

    return joined.select("document", computed_once(word_list("text"), compared).alias("found")).select("document", "found.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words repeat passages of the benchmark, and of which items."""
    found = contamination(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))
    return found.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
