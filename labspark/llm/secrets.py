"""Scanning versions of texts for secrets once, with a ledger of what has been scanned.

Every text is a blob named by its SHA-256 digest.  The ledger has a row for
each blob and rule version that was scanned, with the spans found; a scan takes
up only blobs that the ledger lacks for its rule version, however many
documents or versions of documents hold them, and joins the findings back to
all of these.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm import tables
from labspark.llm.words import pieces
from labspark.session import shared_dir


class Rule(NamedTuple):
    """A kind of secret: its pattern, the least length of the group that holds the value, and a fast test of a text."""

    kind: str
    pattern: str
    group: int
    least: int
    hint: str


KEYWORDS = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"
BASE = (
    Rule("assign", rf"(?i:{KEYWORDS})\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12, f"(?i){KEYWORDS}"),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18, "AKIA"),
    Rule("hex", r"[0-9a-f]+", 0, 16, "[0-9a-f]{16}"),
)
#: None of these may start inside a run of characters that it could also pass over, so a long run is read once.
FURTHER = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*", 0, 30, "PRIVATE KEY-----"),
    Rule("signed_token", r"(?<![\w-])eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 0, 30, r"eyJ[\w-]+\.eyJ"),
    Rule("service_token", r"\b(?:gh[pousr]_|xox[abprs]-|sk_live_)[\w-]+", 0, 20, r"(gh[pousr]_|xox[abprs]-|sk_live_)"),
    Rule("url_password", r"(?<![a-z0-9+])[a-z0-9+]+://[^\s/:@]+:([^\s/@]+)@", 1, 1, r"://[^\s/:@]+:[^\s/@]+@"),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"


def version(rules: Sequence[Rule]) -> str:
    """A digest of the rules, so that changed rules scan every blob again."""
    return hashlib.sha256(repr(tuple(map(tuple, rules))).encode()).hexdigest()[:16]


def spans(text: str, rule: Rule, pattern: re.Pattern) -> list[dict]:
    """Leftmost non-overlapping matches, less those whose value is too short; places count code points."""
    found = pattern.finditer(text)
    return [{"kind": rule.kind, "start": m.start(), "end": m.end()} for m in found if len(m[rule.group]) >= rule.least]


def scan(documents: DataFrame, ledger: str, rules: Sequence[Rule] = BASE + FURTHER, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Find the secrets in every document, scanning only texts that ``ledger`` does not know.

    ``ledger`` is a folder that all executors reach; it is created when
    missing, and later scans add to it.  Returns a row per input row:
    ``document`` (a struct of ``columns``), ``blob`` and ``spans``, ordered by
    start and then by the order of ``rules``.  A null text is an empty one.
    """
    spark, now = documents.sparkSession, version(rules)
    text = F.coalesce(documents["text"], F.lit(""))
    own = documents.select(tables.packed(documents, columns).alias("document"), F.sha2(text, 256).alias("blob"))
    blobs = documents.select(F.sha2(text, 256).alias("blob"), F.xxhash64("doc_id").alias("of"), text.alias("text"))
    unseen = blobs.groupBy("blob").agg(F.min("of").alias("of"))
    try:
        unseen = unseen.join(spark.read.parquet(ledger).where(F.col("rules") == now), "blob", "left_anti")
    except AnalysisException as error:
        # A first scan that was stopped may leave a folder without files.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        for batch in batches:
            for piece in pieces(batch):
                texts, found = piece.column("text"), [[] for _ in range(piece.num_rows)]
                for rule, pattern in patterns:
                    for row in np.flatnonzero(pc.match_substring_regex(texts, rule.hint)):
                        found[row] += spans(texts[row].as_py(), rule, pattern)
                found = [sorted(own, key=lambda s: s["start"]) for own in found]
                yield pa.RecordBatch.from_arrays([piece.column("blob"), pa.array(found, kind)], ["blob", "spans"])

    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))
    # Keyed by blob and document, the copies of a text do not meet in one task.
    texts = blobs.join(unseen, ["blob", "of"], "left_semi").select("blob", "text")
    found = texts.mapInArrow(search, f"blob string, spans {SPANS}").withColumn("rules", F.lit(now))
    found.write.mode("append").parquet(ledger)
    known = spark.read.parquet(ledger).where((F.col("rules") == now) & (F.size("spans") > 0))
    known = known.groupBy("blob").agg(F.first("spans").alias("spans"))  # one row, also after two scans at once
    return own.join(known, "blob", "left").select("document", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def listed(found: F.Column) -> F.Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def number(kind: str) -> F.Column:
    """How many spans are of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def scanned_documents(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """The secrets in every document, with counts and a digest of those that the base rules find.

    Name a ``ledger`` folder to have a later run scan only new texts; without
    one, every text is scanned.
    """
    found = scan(tables.read(spark, root, "documents"), ledger or shared_dir(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["kind"].isin(*(rule.kind for rule in BASE)))
    counts = [number(rule.kind).alias(f"n_{rule.kind}") for rule in BASE]
    return found.select("document.doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
