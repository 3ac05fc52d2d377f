"""Scoring texts for toxicity with a factorization machine over hashed terms.

A word stands for its own term and for its first letters, so that inflected
and compounded forms share what is learned about their stem.  Besides one
weight for each term, the machine has a short vector for each: the product of
two vectors is the weight of both terms occurring in one text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm import tables
from labspark.llm.words import letters_and_digits, owners, pieces, split_words, unfolded

TERMS = 1 << 18
STEMS = (4, 5)


class Machine(NamedTuple):
    """A bias, each hashed term's row or -1 for one that says nothing, and the rows' weights and vectors."""

    bias: float
    rows: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray


def word_terms(word: str) -> list[int]:
    """The hashed terms of a word: itself and each stem it is longer than."""
    return [zlib.crc32(t.encode()) % TERMS for t in (word, *(f"{word[:n]}*" for n in STEMS if len(word) > n))]


def text_terms(texts: pa.Array, rows: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text, as pairs of text and term in order; with ``rows`` only terms that have one."""
    words = split_words(letters_and_digits(texts))
    terms = [word_terms(w) for w in words.distinct.to_pylist()]
    size = np.array([len(t) for t in terms], np.int64)
    flat = np.array([t for own in terms for t in own], np.int64)
    if rows is not None:
        flat = rows[flat]
        word = np.repeat(np.arange(len(size)), size)[flat >= 0]
        flat, size = flat[flat >= 0], np.bincount(word, minlength=len(size))
    text = np.repeat(owners(words.offsets), size[words.codes])
    pairs = np.unique(text * TERMS + flat[unfolded(words.codes, size)])
    return pairs // TERMS, pairs % TERMS


def logits(machine: Machine, text: np.ndarray, row: np.ndarray, texts: int) -> np.ndarray:
    """The machine's output for each of ``texts`` texts; one without known terms gets the bias."""
    own = machine.vectors[row]
    sums = np.stack([np.bincount(text, v, texts) for v in own.T], axis=1)
    squares = np.bincount(text, (own**2).sum(1), texts)
    return machine.bias + np.bincount(text, machine.weights[row], texts) + ((sums**2).sum(1) - squares) / 2


def telling_terms(text: np.ndarray, term: np.ndarray, labels: np.ndarray, least: float) -> np.ndarray:
    """Terms whose share of texts differs between the labels, by a chi-squared statistic of at least ``least``."""
    with_term = np.bincount(term, minlength=TERMS).astype(float)
    toxic = np.bincount(term, labels[text], TERMS)
    share = labels.mean()
    spread = with_term * share * (1 - share) * (1 - with_term / len(labels))
    return np.flatnonzero((toxic - with_term * share) ** 2 > least * np.maximum(spread, 1e-9))


def fit(
    text: np.ndarray,
    term: np.ndarray,
    labels: np.ndarray,
    rank: int = 4,
    passes: int = 40,
    rate: float = 0.2,
    decay: float = 1e-4,
    least: float = 16.0,
    seed: int = 7,
) -> Machine:
    """Train by adaptive gradient steps on the log loss.

    ``text`` and ``term`` are the distinct terms of each text, in order of text;
    ``labels`` has 0 or 1 for each text.  Terms that do not tell the labels
    apart are left out.  Without both labels every text gets their share.
    """
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias, rows = float(np.log(share / (1 - share))), np.full(TERMS, -1, np.int32)
    if 0 < labels.sum() < len(labels):
        chosen = telling_terms(text, term, labels, least)
        rows[chosen] = np.arange(len(chosen))
    known = rows[term] >= 0
    text, row = text[known], rows[term[known]]
    count = int(rows.max()) + 1
    weights, vectors = np.zeros(count), rng.normal(0, 0.01, (count, rank))
    seen_w, seen_v, seen_b = np.full(count, 1e-4), np.full((count, rank), 1e-4), 1e-4
    cuts = np.searchsorted(text, np.arange(len(labels) + 1))
    for _ in range(passes if count else 0):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            own = np.concatenate([row[cuts[i] : cuts[i + 1]] for i in batch])
            of = np.repeat(np.arange(len(batch)), cuts[batch + 1] - cuts[batch])
            z = logits(Machine(bias, rows, weights, vectors), of, own, len(batch))
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[batch]) / len(batch)
            sums = np.stack([np.bincount(of, v, len(batch)) for v in vectors[own].T], axis=1)
            pull = error[of][:, None] * (sums[of] - vectors[own])
            used, place = np.unique(own, return_inverse=True)
            step_w = np.bincount(place, error[of], len(used)) + decay * weights[used]
            step_v = np.stack([np.bincount(place, p, len(used)) for p in pull.T], 1) + decay * vectors[used]
            seen_w[used] += step_w**2
            seen_v[used] += step_v**2
            seen_b += error.sum() ** 2
            weights[used] -= rate * step_w / np.sqrt(seen_w[used])
            vectors[used] -= rate * step_v / np.sqrt(seen_v[used])
            bias -= rate * error.sum() / seen_b**0.5
    return Machine(bias, rows, weights, vectors)


def learn(documents: DataFrame, labels: DataFrame, most: int = 20_000) -> Machine:
    """Train on about ``most`` labelled documents at the most, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with a null take no
    part).  Only the hashed terms of these documents reach the driver.
    """
    labels = labels.where("doc_id is not null and toxic is not null")
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                text, term = text_terms(piece.column("text"))
                cuts = np.searchsorted(text, np.arange(piece.num_rows + 1))
                own = [term[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), piece.column("toxic")], ["terms", "toxic"])

    # The number of chosen labels is bounded by ``most``, so they fit every task.
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int").alias("toxic"))), "doc_id"
    )
    found = labelled.select("text", "toxic").mapInArrow(featurize, "terms binary, toxic int").toArrow()
    samples = sorted(zip(found["terms"].to_pylist(), found["toxic"].to_pylist(), strict=True))  # the same in every run
    terms = [np.frombuffer(own, np.int32) for own, _ in samples]
    text = np.repeat(np.arange(len(terms)), [len(own) for own in terms])
    return fit(text, np.concatenate([*terms, np.empty(0, np.int32)]), np.array([toxic for _, toxic in samples], float))


def score(documents: DataFrame, machine: Machine, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` of every document and its toxicity ``score`` from 0 to 1, higher if label 1 is likelier.

    Whole texts are scored; null and empty texts get the score of a text
    without words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(machine)
    kept = documents.select(F.struct(*(documents[c] for c in columns)).alias("document"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                z = logits(shared.value, *text_terms(piece.column("text"), shared.value.rows), piece.num_rows)
                found = pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))
                yield pa.RecordBatch.from_arrays([piece.column("document"), found], ["document", "score"])

    kind = kept.schema["document"].dataType.simpleString()
    return kept.mapInArrow(run, f"document {kind}, score double")


def remainder() -> F.Column:
    """The fifth of the documents that an id belongs to, from 0 to 4."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learnt from the labelled ones outside the held-out fifth."""
    documents = tables.read(spark, root, "documents")
    machine = learn(documents, tables.read(spark, root, "labels").where(remainder() != 0))
    return score(documents, machine).select(
        "document.doc_id",
        (F.coalesce(F.crc32(F.col("document.doc_id").cast("string")) % 5, F.lit(-1)) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
