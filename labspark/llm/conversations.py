"""Repairing the structure of conversations with the cheapest edits.

A repaired conversation is an optional system turn followed by pairs of a user
and an assistant turn, or it is empty.  Rows pass once, in order; for each kind
of turn that may come next, the cheapest edits so far are kept as a linked node
that shares its earlier edits with the others.  Nodes know their ancestors at
distances of 1, 2, 4, ... and a hash of all edits up to them, so two equally
cheap lists of edits are compared by a search for their first difference.
"""

from __future__ import annotations

import hashlib
import os
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.llm import tables

WHITE = " \t\n\x0b\x0c\r"
#: What may come next: from each state, the initials of the roles allowed there and the state that follows.
NEXT = {
    "start": {"s": "system", "u": "asked"},
    "system": {"u": "asked"},
    "asked": {"a": "answered"},
    "answered": {"u": "asked"},
}
ROLES = {"u": "user", "a": "assistant"}
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3
SETTLED_ROWS = 1024
EDITS = "turn long, edit string, role string, text string, fault string, illegal boolean, cost int"


class Node:
    """The last of some edits, linked to those before it."""

    __slots__ = ("hash", "letter", "parent", "size", "ups")

    def __init__(self, parent: Node | None, letter: str):
        self.parent, self.letter = parent, letter
        self.size, self.hash, self.ups = (0, 0, []) if parent is None else (parent.size + 1, None, None)

    def linked(self) -> Node:
        """This node, once it and all before it know their hash and their ancestors; only comparisons need these."""
        node, new = self, []
        while node.ups is None:
            new.append(node)
            node = node.parent
        for node in reversed(new):
            node.hash = (node.parent.hash * 1_000_003 + ord(node.letter)) % ((1 << 61) - 1)
            node.ups = [node.parent]
            while len(node.ups[-1].ups) >= len(node.ups):
                node.ups.append(node.ups[-1].ups[len(node.ups) - 1])
        return self

    def ancestor(self, size: int) -> Node:
        """The node at which only ``size`` edits had been made."""
        node = self
        while node.size > size:
            node = node.ups[(node.size - size).bit_length() - 1]
        return node

    def letters(self) -> str:
        """All edits up to this one."""
        node, letters = self, []
        while node.parent is not None:
            letters.append(node.letter)
            node = node.parent
        return "".join(reversed(letters))


def precedes(left: Node, right: Node) -> bool:
    """Whether the edits of ``left`` come before those of ``right`` in ASCII order."""
    size = min(left.size, right.size)
    a, b = left.linked().ancestor(size), right.linked().ancestor(size)
    for up in range(len(a.ups) - 1, -1, -1):
        if up < len(a.ups) and a.ups[up].hash != b.ups[up].hash:
            a, b = a.ups[up], b.ups[up]
    first = (a, b) if a.letter != b.letter else None
    while a is not b and a.size:  # equal hashes may hide an earlier difference, so look at the letters up to a shared node
        a, b = a.parent, b.parent
        if a.letter != b.letter:
            first = (a, b)
    return first[0].letter < first[1].letter if first else left.size < right.size


class Repair:
    """The cheapest edits of one conversation whose rows arrive in order."""

    def __init__(self):
        self.best = {"start": (0, Node(None, ""))}
        self.rows, self.state, self.seen, self.before, self.limit = deque(), "start", set(), None, SETTLED_ROWS

    @staticmethod
    def offer(best: dict, state: str, cost: int, parent: Node, letter: str) -> None:
        """Take these edits for ``state`` if they are cheaper than the present ones, or as cheap and first in order."""
        if state in best and best[state][0] < cost:
            return
        node = Node(parent, letter)
        if state not in best or cost < best[state][0] or precedes(node, best[state][1]):
            best[state] = (cost, node)

    def insert(self) -> None:
        """Consider new turns at this place."""
        for state in NEXT:
            if state in self.best:
                cost, node = self.best[state]
                for initial, following in NEXT[state].items():
                    if initial in ROLES:
                        self.offer(self.best, following, cost + COSTS["I"], node, "I")

    def add(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """Take one row; yields edited rows once nothing later can change them."""
        stripped, same = text.rstrip(WHITE), hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
        fault = "blank" if not stripped else "duplicate" if same in self.seen else "truncated" if stripped[-1] not in ".!?" else None
        self.seen.add(same)
        initial = role[:1]
        illegal = self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        gone = fault in ("blank", "duplicate")
        self.rows.append((turn, None, None, fault, illegal) if gone else (turn, role, text, fault, illegal))
        self.insert()
        best, extra = {}, TRUNCATED if fault == "truncated" else 0
        for state, (cost, node) in self.best.items():
            self.offer(best, state, cost + COSTS["D"], node, "D")
            if gone:
                continue
            for other, following in NEXT[state].items():
                if other == initial:
                    self.offer(best, following, cost + extra, node, "K")
                elif other in ROLES:
                    self.offer(best, following, cost + COSTS["R"] + extra, node, "R")
        self.best = best
        if "answered" in best:  # from there, one deletion at most replaces what only the earlier states allow
            least = best["answered"][0]
            for state, more in (("start", COSTS["D"]), ("system", 0)):
                if state in best and best[state][0] > least + more:
                    del best[state]
        if len(self.rows) >= self.limit:
            yield from self.settle()

    def settle(self) -> Iterator[tuple]:
        """Yield the rows up to where the remaining lists of edits part, and forget them."""
        letters = {state: node.letters() for state, (_, node) in self.best.items()}
        shared = os.path.commonprefix(list(letters.values()))
        yield from self.edited(shared)
        root = Node(None, "")
        for state, (cost, _) in self.best.items():
            node = root
            for letter in letters[state][len(shared) :]:
                node = Node(node, letter)
            self.best[state] = (cost, node)
        self.limit = max(SETTLED_ROWS, 2 * len(self.rows))

    def edited(self, letters: str) -> Iterator[tuple]:
        """The next rows with these edits applied; a deleted row has no role and text."""
        for letter in letters:
            turn, role, text, fault, illegal = (None, None, "", None, False) if letter == "I" else self.rows.popleft()
            if letter in "IR":
                role = next(ROLES[i] for i in NEXT[self.state] if i in ROLES)
            if letter == "D":
                role = text = None
            else:
                self.state = NEXT[self.state][role[0]]
            yield turn, letter, role, text, fault, illegal, COSTS[letter] + (TRUNCATED if fault == "truncated" and letter != "D" else 0)

    def finish(self) -> Iterator[tuple]:
        """The rest of the conversation."""
        self.insert()
        ends = [self.best[state] for state in ("start", "answered") if state in self.best]
        cost, node = ends[0]
        for other, rival in ends[1:]:
            if other < cost or (other == cost and precedes(rival, node)):
                cost, node = other, rival
        yield from self.edited(node.letters())


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """The rows of sorted batches, each with whether its conversation is a new one."""
    last, first = None, True
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            for row in batch.slice(start, 256).to_pylist():
                yield first or row["conv_id"] != last, row
                last, first = row["conv_id"], False


def in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 4096, most_text: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == most or size > most_text:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def repaired(conversations: DataFrame) -> DataFrame:
    """Repair every conversation; one row for each edit, in order.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows
    are taken by turn (nulls first, ties by role and text), and a null role or
    text as one space.  Returns ``conv_id``, ``turn`` (null for an inserted
    row), ``edit`` (K keep, R give another role, D delete, I insert), the
    repaired ``role`` and ``text`` (null for a deleted row), ``fault`` (blank,
    duplicate, truncated or null), ``illegal`` (the row's role could not follow
    the one before it) and ``cost``.  Of equally cheap edits, the first in ASCII
    order are taken.  The rows of a conversation lie together and in order
    within one partition, so keep it that way (:func:`audited`) or sort again.

    Rows stream through a task: a conversation of any length needs memory only
    for a digest of each row and the edits that are still open.
    """
    own = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    ordered = own.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    result = f"conv_id {id_type}, {EDITS}"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            current, conv_id = None, None
            for new, row in grouped(batches):
                if new:
                    if current is not None:
                        yield from ((conv_id, *edit) for edit in current.finish())
                    current, conv_id = Repair(), row["conv_id"]
                yield from ((conv_id, *edit) for edit in current.add(row["turn"], row["role"], row["text"]))
            if current is not None:
                yield from ((conv_id, *edit) for edit in current.finish())

        yield from in_batches(edits(), schema)

    schema = tables.arrow_schema(result)
    return ordered.mapInArrow(repair, result)


AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def audited(edits: DataFrame) -> DataFrame:
    """One row for each conversation that :func:`repaired` returned.

    ``gaps`` counts the turns missing between the first and the last, ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` the faulty rows; ``audit`` has
    the letters of all edits and ``repaired_sha256`` the digest of the repaired
    ``role:text`` rows, joined by newlines.
    """
    result = f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, {AUDIT}"
    schema = tables.arrow_schema(result)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            conv_id, counts = None, None
            for new, row in grouped(batches):
                if new:
                    if counts is not None:
                        yield conv_id, *closed()
                    conv_id, digest, letters, turns, lines = row["conv_id"], hashlib.sha256(), [], [], 0
                    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)

                    def closed(counts=counts, digest=digest, letters=letters, turns=turns) -> tuple:
                        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
                        return gaps, *counts.values(), "".join(letters), digest.hexdigest()

                letters.append(row["edit"])
                if row["fault"]:
                    counts[row["fault"]] += 1
                counts["illegal"] += row["illegal"]
                counts["cost"] += row["cost"]
                if row["turn"] is not None:
                    turns[:] = [turns[0], row["turn"], turns[2] + (row["turn"] != turns[1])] if turns else [row["turn"], row["turn"], 1]
                if row["edit"] != "D":
                    digest.update(f"{chr(10) if lines else ''}{row['role']}:{row['text']}".encode())
                    lines += 1
            if counts is not None:
                yield conv_id, *closed()

        yield from in_batches(rows(), schema)

    return edits.mapInArrow(audit, result)
