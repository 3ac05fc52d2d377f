"""Rules of text quality: counts of repetition and symbols, and divergence from a language's usual texts.

For every language, all its documents together give two histograms: how often
characters of each class occur, and how often the language's most common words
do.  A document is compared with those of its own language by the
Jensen-Shannon distance, which is 0 for equal and 1 for disjoint histograms.
Everything is a DataFrame expression, so Spark plans and runs all of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.llm import tables
from labspark.llm.decontamination import computed_once

WHITE = r"[\x20\x09-\x0D]+"
#: Character classes; all other characters, mostly small letters, are one more.
CLASSES = {"spaces": r"[\x20\x09-\x0D]", "symbols": r"[#*$%&|<>]", "capitals": r"\p{Lu}", "digits": r"\p{Nd}", "points": r"[.,;:!?'\"()-]"}
WINDOW = 8


def total(counts: F.Column) -> F.Column:
    """The sum of an array of counts."""
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, n: a + n)


def distance(left: F.Column, right: F.Column) -> F.Column:
    """The Jensen-Shannon distance of two histograms, arrays of counts in the same order; 0 if either is empty."""

    def shares(counts: F.Column) -> F.Column:
        return computed_once(total(counts), lambda everything: F.when(everything > 0, F.transform(counts, lambda n: n / everything)))

    def part(own: F.Column, other: F.Column) -> F.Column:
        return F.when(own > 0, own * F.log2(2 * own / (own + other))).otherwise(0.0)

    def between(pair: F.Column) -> F.Column:
        parts = F.zip_with(pair["l"], pair["r"], lambda p, q: (part(p, q) + part(q, p)) / 2)
        return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)))

    return computed_once(F.struct(shares(left).alias("l"), shares(right).alias("r")), between)


def repeated_words(words: F.Column, width: int = WINDOW) -> F.Column:
    """How many words lie in runs of ``width`` words that the list holds twice or more, the first time included."""

    def windows(hashes: F.Column) -> F.Column:
        whole = F.slice(hashes, 1, F.greatest(F.size(hashes) - width + 1, F.lit(0)))
        return F.transform(whole, lambda _, at: F.xxhash64(*(F.get(hashes, at + k) for k in range(width))))

    def again(ordered: F.Column) -> F.Column:
        """Places of windows whose neighbour in hash order is equal."""
        same = F.filter(
            ordered,
            lambda w, k: F.get(ordered, k - 1)["hash"].eqNullSafe(w["hash"]) | F.get(ordered, k + 1)["hash"].eqNullSafe(w["hash"]),
        )
        return F.array_sort(F.transform(same, lambda w: w["at"]))

    def covered(places: F.Column) -> F.Column:
        seen = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(
            places,
            seen,
            lambda s, at: F.struct((at + width).alias("end"), (s["words"] + at + width - F.greatest(s["end"], at)).alias("words")),
            lambda s: s["words"],
        )

    def counted(hashes: F.Column) -> F.Column:
        placed = F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at")))
        repeats = computed_once(F.sort_array(placed), lambda ordered: covered(again(ordered)))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(repeats)

    return computed_once(computed_once(F.transform(words, lambda w: F.xxhash64(w)), windows), counted)


def common_words(documents: DataFrame, most: int) -> DataFrame:
    """Per ``lang``, its ``most`` frequent words, their counts followed by that of all other words, as arrays."""
    words = documents.select("lang", F.explode(F.split("text", WHITE)).alias("word")).where("word != ''")
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    counts = tables.stored(counts, "language-words")
    by_use = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counts.withColumn("rank", F.row_number().over(by_use)).where(F.col("rank") <= most)
    lists = top.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "word", "n"))).alias("top"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("lang_words"))
    own = lists.alias("l").join(totals.alias("t"), F.col("l.lang").eqNullSafe(F.col("t.lang")))
    return own.select(
        F.col("l.lang").alias("of"),
        "lang_words",
        F.col("top.word").alias("common"),
        F.concat("top.n", F.array(F.col("lang_words") - total(F.col("top.n")))).alias("usual_words"),
    )


def judged(
    documents: DataFrame,
    columns: Sequence[str] = ("doc_id",),
    most_common: int = 16,
    furthest_classes: float = 0.25,
    furthest_words: float = 0.5,
    least_words: int = 50,
    least_reference: int = 5000,
) -> DataFrame:
    """Judge the quality of each document.

    ``documents`` has ``text`` and ``lang``.  Returns a row per input row:
    ``document`` (a struct of ``columns``), ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier one), ``n_repeat_words`` (words in 8-word runs that the
    text repeats), ``class_distance`` and ``word_distance`` from the language's
    histograms, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 20 words or with more than 30%
    of them repeated.  Else it is kept unless its characters are further than
    ``furthest_classes`` or its words further than ``furthest_words`` from the
    language's.  Short samples diverge by chance, so distances count only for
    texts of ``least_words`` and languages of ``least_reference`` words.  A null
    text has no words; documents without a language are compared with each
    other; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    whole = documents.select(tables.packed(documents, columns).alias("document"), "lang", text.alias("text"))
    languages = tables.stored(common_words(whole, most_common), "languages")  # one row each, so Spark broadcasts them
    split = whole.select(
        "*",
        F.array_remove(F.split("text", WHITE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length("text").alias("n_chars"),
        *(F.regexp_count("text", F.lit(pattern)).alias(name) for name, pattern in CLASSES.items()),
    ).join(languages, F.col("lang").eqNullSafe(F.col("of")), "left")
    uses = F.transform("common", lambda w: F.size("words") - F.size(F.array_remove("words", w)))
    classes = [F.col(name) for name in CLASSES]
    measured = split.select(
        "document",
        "lang",
        "lang_words",
        "usual_words",
        F.size("words").cast("long").alias("n_words"),
        (F.col("n_chars") - F.col("spaces")).cast("long").alias("word_chars"),
        F.col("symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array(F.col("n_chars") - sum(classes), *classes).cast("array<long>").alias("classes"),
        computed_once(uses, lambda own: F.concat(own, F.array(F.size("words") - total(own)))).alias("own_words"),
    )
    measured = tables.stored(measured, "text-measures")
    sums = [F.sum(F.get("classes", F.lit(i))) for i in range(len(CLASSES) + 1)]
    usual = measured.groupBy("lang").agg(F.array(*sums).alias("usual_classes")).withColumnRenamed("lang", "of")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    far = (F.col("class_distance") > furthest_classes) | (F.col("word_distance") > furthest_words)
    comparable = (F.col("n_words") >= least_words) & (F.col("lang_words") >= least_reference)
    return (
        measured.join(usual, F.col("lang").eqNullSafe(F.col("of")))
        .withColumn("class_distance", distance(F.col("classes"), F.col("usual_classes")))
        .withColumn("word_distance", distance(F.col("own_words"), F.col("usual_words")))
        .select(
            "document",
            *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance"),
            failed.alias("base_failed"),
            (~failed & ~F.coalesce(far & comparable, F.lit(False))).alias("kept"),
        )
    )


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its quality measures and whether the rules keep it."""
    found = judged(tables.read(spark, root, "documents"))
    return found.select(
        "document.doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"),
        *("class_distance", "word_distance"),
    )
