"""Near-duplicate documents by weighted MinHash signatures over word shingles.

A document is the multiset of its five-word shingles, and two documents are
near duplicates if the multisets overlap by 0.8 or more (shared occurrences
over occurrences in either).  Signatures follow the BagMinHash scheme, whose
slots agree with exactly that probability.  Documents that agree in a band of
slots are compared shingle by shingle, and verified pairs are joined into
classes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm import tables
from labspark.llm.words import letters_and_digits, owners, pieces, split_words

GOLDEN, MIX_1, MIX_2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
#: How far below the threshold the share of equal slots may lie before a pair is left out.
AGREEMENT_MARGIN = 0.3
#: About how many shingle occurrences a block of documents has, 8 bytes each.
BLOCK = 1 << 18
#: About how many bytes of text are turned into shingles at once; that takes some tens of times as much memory.
PIECE = 4 << 20


class Bags(NamedTuple):
    """The distinct shingles of some texts and how often each occurs, ordered by text and shingle."""

    text: np.ndarray
    shingle: np.ndarray
    count: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """The finalizer of the splitmix64 generator: 64 well-mixed bits."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array, width: int = 5) -> Bags:
    """Runs of ``width`` lower-cased words as 48-bit hashes; a shorter text is one shingle, one without words none."""
    words = split_words(letters_and_digits(texts))
    numbers = np.array([xxhash.xxh64_intdigest(w) for w in words.distinct.to_pylist()], np.uint64)
    word, text, starts, ends = numbers[words.codes], owners(words.offsets), words.offsets[:-1], words.offsets[1:]
    hashed = np.zeros(len(word), np.uint64)
    for step in range(width):  # a polynomial in the words from here on; those of the next text count as 0
        hashed *= MIX_1
        hashed[: len(word) - step] += word[step:]
    last = np.maximum(starts, ends - width)
    for row in np.flatnonzero((ends - starts < width) & (ends > starts)):
        hashed[starts[row]] = xxhash.xxh64_intdigest(word[starts[row] : ends[row]].tobytes())
    whole = np.arange(len(word)) <= last[text]
    # Sorting one number is many times faster than two: the text's index above 48 bits of the shingle's hash.
    keys, count = np.unique((text[whole].astype(np.uint64) << np.uint64(48)) | (mixed(hashed[whole]) >> np.uint64(16)), return_counts=True)
    return Bags((keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), count)


def signatures(bags: Bags, texts: int, slots: int) -> np.ndarray:
    """A row of ``slots`` numbers for each text; a slot of two texts is equal with the probability of their overlap.

    Every shingle has a random sequence of points in time for each unit of its
    count, each point in a random slot; a slot keeps its earliest.  Units are
    gathered into ranges 0-1, 1-2, 2-4, 4-8 and so on with one sequence each, whose
    points fall on a random unit and count if the shingle occurs that often.
    Points are drawn in order of time, only until every slot of a text is filled.
    """
    parts = []
    low = 0
    while len(bags.count) and low < bags.count.max():
        of = np.flatnonzero(bags.count > low)
        parts.append((of, np.full(len(of), low), np.full(len(of), max(low, 1))))
        low = max(1, 2 * low)
    found = np.full(texts * slots, np.inf)
    if not parts:
        return found.reshape(texts, slots)
    of, low, width = (np.concatenate(x) for x in zip(*parts, strict=True))
    text, count = bags.text[of], bags.count[of]
    seed = mixed(bags.shingle[of] + mixed(low.astype(np.uint64) + GOLDEN))
    drawn = np.zeros(len(of), np.uint64)

    def gap(i: np.ndarray) -> np.ndarray:
        uniform = ((mixed(seed[i] + drawn[i] * GOLDEN) >> np.uint64(11)).astype(float) + 0.5) / 2**53
        return -np.log(uniform) / width[i]

    total = np.bincount(text, count, texts)
    until = slots * (np.log(slots) + 2) / np.maximum(total, 1)
    time = gap(np.arange(len(of)))
    active = np.flatnonzero(time <= until[text])
    while len(active):
        points = mixed(~seed[active] + drawn[active] * GOLDEN)
        unit = low[active] + ((points >> np.uint64(32)) * width[active].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        slot = (points & np.uint64(0xFFFFFFFF)) % np.uint64(slots)
        counts = unit < count[active]
        np.minimum.at(found, (text[active] * slots + slot.astype(np.int64))[counts], time[active][counts])
        drawn[active] += np.uint64(1)
        time[active] += gap(active)
        active = active[time[active] <= until[text[active]]]
        if not len(active):
            open_texts = np.isinf(found.reshape(texts, slots)).any(1) & (total > 0)
            until[open_texts] *= 2
            active = np.flatnonzero(open_texts[text] & (time <= until[text]))
            while open_texts.any() and not len(active):
                until[open_texts] *= 2
                active = np.flatnonzero(open_texts[text] & (time <= until[text]))
    return found.reshape(texts, slots)


def occurrences(texts: pa.Array) -> list[bytes]:
    """For each text a sorted array of 48-bit numbers, one for each occurrence of a shingle.

    The first occurrences of a shingle in two texts have the same number, and so
    have the second ones, so two multisets overlap as these sets do.
    """
    bags = shingles(texts)
    nth = (np.arange(int(bags.count.sum())) - np.repeat(np.cumsum(bags.count) - bags.count, bags.count)).astype(np.uint64)
    text, numbers = np.repeat(bags.text, bags.count), mixed(np.repeat(bags.shingle, bags.count) + nth * GOLDEN) >> np.uint64(16)
    numbers = np.sort((text.astype(np.uint64) << np.uint64(48)) | numbers) & np.uint64((1 << 48) - 1)
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    return [numbers[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]


def overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """For each of the ``others``, the occurrences shared with ``one`` over those in either; none is empty."""
    sizes = np.array([len(other) for other in others])
    numbers = np.concatenate(others)
    there = one[np.minimum(np.searchsorted(one, numbers), len(one) - 1)] == numbers
    shared = np.add.reduceat(there, np.cumsum(sizes) - sizes, dtype=np.int64)
    return shared / (len(one) + sizes - shared)


def links_across(members: pd.DataFrame, least: float) -> pd.DataFrame:
    """Pairs of ``members`` of one band's group that join all its classes which have near duplicates in each other.

    Every ``centre`` is compared with each ``member`` of another class, likeliest
    first; once a pair is found, the two classes are one and need no more pairs.
    A pair is left to the first band that it shares, and two rows that are both
    ``minor`` (outside the group's largest class) to the smaller one as centre.
    """
    found = []
    members = members.sort_values(["band", "row"])
    bands = members["band"].to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(bands)) + 1), len(bands)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        group = members.iloc[start:end]
        row, name, member, minor = (group[c].to_numpy() for c in ("row", "name", "member", "minor"))
        sketch, own_bands = (np.stack([x if c == "bands" else np.frombuffer(x, np.uint16) for x in group[c]]) for c in ("sketch", "bands"))
        numbers = [np.frombuffer(x, np.uint64) for x in group["numbers"]]
        size, name = np.array([len(x) for x in numbers]), name.copy()
        for i in np.flatnonzero(group["centre"].to_numpy()):
            todo = np.flatnonzero(member & (name != name[i]) & (~minor | (row > row[i])))
            todo = todo[np.minimum(size[todo], size[i]) >= least * np.maximum(size[todo], size[i])]
            todo = todo[own_bands[i][(own_bands[todo] == own_bands[i]).argmax(1)] == bands[start]]
            agree = (sketch[todo] == sketch[i]).mean(1)
            todo = todo[np.argsort(-agree, kind="stable")[: np.count_nonzero(agree >= least - AGREEMENT_MARGIN)]]
            together = 8
            while len(todo):
                now, todo = todo[:together], todo[together:]
                near = now[overlaps(numbers[i], [numbers[j] for j in now]) >= least]
                if len(near):
                    found.append(np.stack([np.full(len(near), row[i]), row[near]]))
                    name[np.isin(name, name[near])] = name[i]
                    todo = todo[name[todo] != name[i]]
                together *= 2
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def signed(documents: DataFrame, columns: Sequence[str], bands: int, rows: int) -> DataFrame:
    """Per document its ``bag`` (a 128-bit digest of the multiset) and its ``bands`` (hashed groups of slots)."""
    kept = documents.select(tables.packed(documents, columns).alias("document"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, limit=PIECE):
                bags, n = shingles(piece.column("text")), piece.num_rows
                slots = signatures(bags, n, bands * rows).view(np.uint64).reshape(n, bands, rows)
                keys = np.broadcast_to(mixed(np.arange(bands, dtype=np.uint64) + GOLDEN), (n, bands))
                for row in range(rows):
                    keys = mixed(keys * MIX_2 + slots[:, :, row])
                cuts = np.searchsorted(bags.text, np.arange(n + 1))
                digests = [
                    xxhash.xxh3_128_digest(bags.shingle[a:b].tobytes() + bags.count[a:b].tobytes()) if b > a else None
                    for a, b in zip(cuts, cuts[1:], strict=False)
                ]
                lists = pa.ListArray.from_arrays(np.arange(0, n * bands + 1, bands, dtype=np.int32), keys.view(np.int64).ravel())
                short = mixed(slots.reshape(n, -1)).astype(np.uint16)
                sketches = pa.array([row.tobytes() for row in short], pa.binary())
                total = pa.array(np.bincount(bags.text, bags.count, n).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("document"), piece.column("text"), pa.array(digests, pa.binary()), lists, sketches, total],
                    ["document", "text", "bag", "bands", "sketch", "total"],
                )

    kind = kept.schema["document"].dataType.simpleString()
    found = kept.mapInArrow(sign, f"document {kind}, text string, bag binary, bands array<bigint>, sketch binary, total long")
    return tables.stored(found.withColumn("row", F.monotonically_increasing_id()), "signed")


def components(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (``a``, ``b``): per linked ``row`` its ``name``, one of the component's rows.

    Every round renames each node to whichever of itself and its neighbours
    comes first in a random order, which merges a constant share of the nodes
    and keeps connected nodes connected, until no link is left.
    """
    names = links.select(F.explode(F.array("a", "b")).alias("row")).distinct().withColumn("name", F.col("row"))
    round_number = 0
    while not links.isEmpty():
        order = F.xxhash64("to", F.lit(round_number))
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        around = both.select(F.col("col.a").alias("of"), F.explode(F.array("col.a", "col.b")).alias("to"))
        first = around.groupBy("of").agg(F.min(F.struct(order.alias("order"), "to")).alias("first"))
        first = tables.stored(first.select("of", F.col("first.to").alias("to")), "names")
        to_a, to_b = (first.select(F.col("of").alias(x), F.col("to").alias(f"to_{x}")) for x in "ab")
        links = links.join(to_a, "a").join(to_b, "b").where("to_a != to_b")
        links = links.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct()
        links = tables.stored(links, "links")
        names = names.join(first, F.col("name") == F.col("of"), "left").select("row", F.coalesce("to", "name").alias("name"))
        names = tables.stored(names, "names")
        round_number += 1
    return names


def links_between_classes(members: DataFrame, bags: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links (``a``, ``b``) that join all classes with near duplicates in each other, in the groups of all bands.

    ``members`` has a row per ``band`` and ``row`` with ``total`` and the class ``name``.
    A group is a grid of blocks: members are spread over its columns, those
    outside the largest class also over its rows as centres, so that each centre
    meets each member in one block.  Small groups share a task.
    """
    volumes = members.groupBy("band", "name").agg(F.sum("total").alias("volume")).groupBy("band")
    spans = volumes.agg(F.max(F.struct("volume", "name")).alias("major"), F.sum("volume").alias("volume"), F.count("*").alias("classes"))
    spans = tables.stored(spans.where("classes > 1"), "spans")
    buckets = 1 + (spans.agg(F.sum("volume")).first()[0] or 0) // BLOCK
    placed = (
        members.join(spans, "band")
        .withColumn("minor", F.col("name") != F.col("major.name"))
        .withColumn("columns", F.ceil(F.col("volume") / BLOCK).cast("int"))
        .withColumn("rows", F.ceil((F.col("volume") - F.col("major.volume")) / BLOCK).cast("int"))
        .withColumn("own_x", F.pmod(F.xxhash64("row"), "columns").cast("int"))
        .withColumn("own_y", F.pmod(F.xxhash64("row", F.lit(1)), "rows").cast("int"))
    )
    as_member = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda y: F.struct(F.col("own_x").alias("x"), y.alias("y")))
    as_centre = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda x: F.struct(x.alias("x"), F.col("own_y").alias("y")))
    cells = F.when(F.col("minor"), F.array_union(as_member, as_centre)).otherwise(as_member)
    blocks = placed.select("*", F.inline(cells)).select(
        F.pmod(F.xxhash64("band"), F.lit(buckets)).alias("bucket"),
        *("x", "y", "band", "row", "name", "minor"),
        (F.col("x") == F.col("own_x")).alias("member"),
        (F.col("minor") & (F.col("y") == F.col("own_y"))).alias("centre"),
    )
    blocks = blocks.join(bags.select("row", "sketch", "bands"), "row").join(sets, "row")
    return blocks.groupBy("bucket", "x", "y").applyInPandas(lambda block: links_across(block, least), "a long, b long")


def near_duplicates(
    documents: DataFrame, least: float = 0.8, columns: Sequence[str] = ("doc_id",), bands: int = 24, rows: int = 4
) -> DataFrame:
    """Gather the documents whose texts are near duplicates, directly or through others.

    Returns a row per input row: ``document`` (a struct of ``columns``, which
    must have ``doc_id``), ``text``, ``class_id`` (the smallest id of its class)
    and ``kept``, true for one document of each class.  Case and punctuation
    do not count.  A null text, or one without letters or digits, is alone in
    its class.  An empty table gives no rows.

    With 24 bands of 4 slots, a pair at the threshold of 0.8 is missed with a
    probability of 0.000003.  Texts with equal multisets are represented by one.
    In each band's groups, one member is compared with all others first, which
    merges most copies.  In groups that still span several classes, all members
    outside the largest class are then compared with every member of another
    class, so no link between classes is missed, while pairs of copies are never
    all listed.  Large groups are cut into blocks, and every pair of blocks is a task's work.
    Pairs whose sizes differ too much are left out, and so are those of which
    fewer than half of the slots agree, seven standard deviations below what
    the threshold gives; the others are compared shingle by shingle.
    """
    signs = signed(documents, columns, bands, rows)
    bags = signs.where("bag is not null").groupBy("bag").agg(F.min(F.struct("row", "bands", "sketch", "total")).alias("own"))
    bags = tables.stored(bags.select("bag", "own.*"), "bags")
    members = bags.select("row", "total", F.explode("bands").alias("band"))
    groups = members.groupBy("band").agg(F.min("row").alias("hub"), F.count("*").alias("size")).where("size > 1")
    members = tables.stored(members.join(groups.select("band", "hub"), "band"), "candidates")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, limit=PIECE):
                numbers = pa.array(occurrences(piece.column("text")), pa.binary())
                yield pa.RecordBatch.from_arrays([piece.column("row"), numbers], ["row", "numbers"])

    texts = signs.select("row", "text").join(members.select("row").distinct(), "row", "left_semi")
    sets = tables.stored(texts.mapInArrow(number, "row long, numbers binary"), "occurrences")

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16) for c in ("left", "right"))
            agree = (left == right).reshape(batch.num_rows, -1).mean(1) if batch.num_rows else np.zeros(0)
            yield batch.select(["a", "b"]).filter(pa.array(agree >= least - AGREEMENT_MARGIN))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(*([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(c)] for c in ("left", "right")), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([bool(overlaps(a, [b])[0] >= least) for a, b in both], pa.bool_()))

    pairs = members.where("row != hub").select(F.col("hub").alias("a"), F.col("row").alias("b")).distinct()
    for side, sketch in (("a", "left"), ("b", "right")):
        pairs = pairs.join(bags.select(F.col("row").alias(side), F.col("sketch").alias(sketch), F.col("total").alias(f"{side}_total")), side)
    pairs = pairs.where(F.least("a_total", "b_total") >= least * F.greatest("a_total", "b_total")).select("a", "b", "left", "right")
    pairs = tables.stored(pairs.mapInArrow(promising, "a bigint, b bigint"), "pairs")
    for side, numbers in (("a", "left"), ("b", "right")):
        pairs = pairs.join(sets.select(F.col("row").alias(side), F.col("numbers").alias(numbers)), side)
    links = tables.stored(pairs.select("a", "b", "left", "right").mapInArrow(similar, "a bigint, b bigint"), "links")

    linked = components(links)
    named = members.join(linked, "row", "left").select("band", "row", "total", F.coalesce("name", "row").alias("name"))
    new = tables.stored(links_between_classes(named, bags, sets, least), "links")
    names = components(links.union(new))
    named = signs.join(bags.select("bag", F.col("row").alias("first")), "bag", "left")
    named = named.join(names.withColumnRenamed("row", "first"), "first", "left")
    named = named.select("document", "text", "row", F.coalesce("name", "first", "row").alias("name"))
    classes = named.groupBy("name").agg(F.min(F.struct("document.doc_id", "row")).alias("least"))
    return named.join(classes, "name").select(
        "document", "text", F.col("least.doc_id").alias("class_id"), (F.col("row") == F.col("least.row")).alias("kept")
    )


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to, and whether it stays for its class."""
    found = near_duplicates(tables.read(spark, root, "documents"))
    return found.select("document.doc_id", "class_id", "kept")
