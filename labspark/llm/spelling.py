"""Grouping spelling variants: words that differ by one inserted, deleted or replaced character.

If two words differ by one edit, one half of the first stands unchanged in the
second.  So every word is sent to the blocks that hold its possible halves, and
each block is an index of suffixes over its delimited words.  A search there
matches one half exactly, character by character from the end, and goes on
across the other half with one edit allowed.  Blocks for the first half hold
the words reversed, so the same search runs in both directions.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.llm import tables

NOT_LETTERS = r"[^a-zÀ-ÿ]+"
QUERIES = 2048


def words_of(documents: DataFrame) -> DataFrame:
    """A row (``doc_id``, ``word``) for every run of Latin letters in the texts, A-Z lower-cased; none for a null text."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return documents.select("doc_id", F.explode(F.split(lowered, NOT_LETTERS)).alias("word")).where("word != ''")


class SuffixIndex:
    """Ranks of all suffixes of some words, each between two delimiters; words are arrays of codes above 0.

    A search state is an interval of ranks: the suffixes that start with what
    has been matched.  ``before`` narrows it by the character in front.
    """

    def __init__(self, codes: np.ndarray):
        self.n, rank, step = len(codes), codes.astype(np.int64), 1
        while True:  # order suffixes by their first 1, 2, 4, ... characters
            after = np.zeros(self.n, np.int64)
            after[: max(self.n - step, 0)] = rank[step:] + 1
            rank = np.unique(rank * (self.n + 2) + after, return_inverse=True)[1]
            if rank.max() == self.n - 1:
                break
            step *= 2
        previous = np.empty(self.n, np.int64)
        previous[rank] = np.roll(codes, 1)
        self.places = np.sort(previous * (self.n + 1) + np.arange(self.n))

    def before(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the suffixes that start one character earlier, with ``code``."""
        own = code * (self.n + 1)
        return np.searchsorted(self.places, own + low), np.searchsorted(self.places, own + high)


def near_words(indexed: list[str], wanted: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``wanted``, place in ``indexed``) of words one edit apart whose last ``exact`` characters agree.

    ``indexed`` is sorted and free of repeats.
    """
    delimited = "\0" + "".join(word + "\0" for word in indexed)
    alphabet, codes = np.unique(np.frombuffer(delimited.encode("utf-32-le"), np.uint32), return_inverse=True)
    index, found = SuffixIndex(codes), []
    others = np.arange(1, len(alphabet))
    for first in range(0, len(wanted), QUERIES):
        texts = wanted[first : first + QUERIES]
        raw = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        at = np.searchsorted(alphabet, raw)
        own = np.where(alphabet[np.minimum(at, len(alphabet) - 1)] == raw, at, len(alphabet))  # a code that never occurs
        size = np.array([len(t) for t in texts])
        start = np.cumsum(size) - size

        def narrowed(query, left, low, high, start=start, own=own):
            """States moved over the query's next character; those without a match are dropped."""
            low, high = index.before(own[start[query] + left - 1], low, high)
            alive = low < high
            return query[alive], left[alive] - 1, low[alive], high[alive]

        query, left = np.arange(len(texts)), size.copy()
        low, high = np.zeros(len(texts), np.int64), np.full(len(texts), len(indexed) + 1)
        rest = size - exact[first : first + QUERIES]
        edited = []
        waiting = [(query, left, low, high)]
        while waiting:
            query, left, low, high = waiting.pop()
            in_half = left > rest[query]
            if in_half.any():
                moved = narrowed(query[in_half], left[in_half], low[in_half], high[in_half])
                kept = tuple(x[~in_half] for x in (query, left, low, high))
                waiting.append(tuple(np.concatenate(pair) for pair in zip(moved, kept, strict=True)))
                continue
            if not len(query):
                continue
            # One edit here: any other character in front, instead of the query's next or before it ...
            many = np.repeat(np.arange(len(query)), len(others))
            code = np.tile(others, len(query))
            lows, highs = index.before(code, low[many], high[many])
            some = lows < highs
            many, code, lows, highs = many[some], code[some], lows[some], highs[some]
            edited.append((query[many], left[many], lows, highs))
            more = left > 0
            expected = np.zeros(len(query), np.int64)
            expected[more] = own[start[query[more]] + left[more] - 1]
            replaced = more[many] & (code != expected[many])
            edited.append((query[many][replaced], left[many][replaced] - 1, lows[replaced], highs[replaced]))
            # ... or the query's next character left out.
            edited.append((query[more], left[more] - 1, low[more], high[more]))
            if more.any():
                waiting.append(narrowed(query[more], left[more], low[more], high[more]))
        states = tuple(np.concatenate(parts) for parts in zip(*edited, strict=True)) if edited else None
        while states is not None and len(states[0]):
            query, left, low, high = states
            done = left == 0
            ends, tops = index.before(np.zeros(int(done.sum()), np.int64), low[done], high[done])
            whole = ends < tops
            found.append(np.stack([query[done][whole] + first, ends[whole] - 1]))
            states = narrowed(*(x[~done] for x in states))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = np.unique(np.concatenate(found, axis=1), axis=1)
    return pairs[0], pairs[1]


def search_block(block: pa.Table) -> pa.Table:
    """The near words of a block's queries among its indexed words."""
    reverse = block.column("reversed")[0].as_py()
    is_query = np.asarray(block.column("query"))
    words, uses = block.column("word").to_pylist(), np.asarray(block.column("n"))
    turned = [w[::-1] for w in words] if reverse else words
    own = {turned[i]: i for i in np.flatnonzero(~is_query)}
    indexed, queries = sorted(own), np.flatnonzero(is_query)
    exact = np.asarray(block.column("exact"))[queries]
    query, near = near_words(indexed, [turned[i] for i in queries], exact) if own else (np.zeros(0, int), np.zeros(0, int))
    rows = []
    for q, i in zip(queries[query], (own[indexed[k]] for k in near), strict=True):
        # A pair whose first halves agree too is found in the reversed block.
        if reverse or not words[i].startswith(words[q][: len(words[q]) // 2]):
            rows.append((words[q], words[i], int(uses[i])))
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["word", "near", "near_n"])


def near_pairs(vocabulary: DataFrame, block: int = 20_000) -> DataFrame:
    """Every ordered pair of words one edit apart: ``word``, ``near`` and its ``near_n``.

    ``vocabulary`` has distinct words ``word`` with counts ``n``.  A half that
    more than ``block`` words share is cut into parts, and each part of its
    queries meets each part of its index.
    """
    length = F.length("word")

    def halves(backwards: bool) -> F.Column:
        def half(of: F.Column) -> F.Column:
            shorter = F.floor(of / 2).cast("int")
            return shorter if backwards else of - shorter

        def row(exact: F.Column, query: bool) -> F.Column:
            return F.struct(F.lit(backwards).alias("reversed"), exact.alias("exact"), F.lit(query).alias("query"))

        # A word can be near to words that are a character shorter or longer, whose halves are cut there.
        meant = F.array_distinct(F.array(half(length - 1), half(length), half(length + 1)))
        return F.concat(F.array(row(half(length), True)), F.transform(meant, lambda exact: row(exact, False)))

    rows = vocabulary.select("word", "n", F.explode(F.concat(halves(True), halves(False))).alias("at")).select("word", "n", "at.*")
    key = F.when(F.col("reversed"), F.substring("word", F.lit(1), F.col("exact"))).otherwise(F.right("word", F.col("exact")))
    rows = rows.withColumn("key", key)
    heavy = rows.groupBy("reversed", "key").count().where(F.col("count") > block)
    heavy = tables.stored(heavy.withColumn("parts", F.ceil(F.col("count") / block).cast("int")).drop("count"), "heavy-halves")
    blocks = max(1, 6 * vocabulary.count() // block)
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("word"), parts).cast("int")
    dealt = rows.join(heavy, ["reversed", "key"], "left").withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    of_index, of_queries = F.when(F.col("query"), F.col("other")).otherwise(own), F.when(F.col("query"), own).otherwise(F.col("other"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("key", of_index, of_queries), F.lit(blocks)))
    return (
        dealt.select("reversed", "block", "word", "n", "exact", "query")
        .groupBy("reversed", "block")
        .applyInArrow(search_block, "word string, near string, near_n long")
    )


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last; returns ``word`` and ``root``.

    Every pass doubles the length of the steps.
    """
    far = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        onward = far.select(F.col("word").alias("at"), F.col("root").alias("next"))
        steps = far.join(onward, far["root"] == onward["at"], "left")
        far = tables.stored(steps.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if far.where("moved").isEmpty():
            return far.select("word", "root")


def variants(words: DataFrame, least_length: int = 5, least_uses: int = 3, times: int = 2, block: int = 20_000) -> DataFrame:
    """Group the spelling variants among all ``words``, one row for each occurrence in column ``word``.

    Returns a row for each distinct word of at least ``least_length`` code
    points and ``least_uses`` occurrences: ``word``, ``form`` (the near word
    used most, ties to the smallest, if used at least ``times`` as often as the
    word; else null), ``root`` (the last of the forms that follow from the word;
    itself without one), ``n``, ``n_near`` and ``form_n``.  Null words do not
    count; an empty table gives an empty result.
    """
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = tables.stored(counts.where(F.col("n") >= least_uses), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_pairs(vocabulary, block).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.order") >= times * F.col("n")
    found = tables.stored(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(often, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(often, -F.col("best.order")).alias("form_n"),
        ),
        "spelling-forms",
    )
    last = roots(found.where("form is not null"))
    return found.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
