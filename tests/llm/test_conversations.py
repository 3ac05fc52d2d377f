"""Conversation repair against a search of all edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest

from labspark.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Try every list of edits with up to two new turns at each place."""
    best = None
    for letters in itertools.product("DKR", repeat=len(rows)):
        for new in itertools.product(("", "I", "II"), repeat=len(rows) + 1):
            audit = new[0] + "".join(a + b for a, b in zip(letters, new[1:], strict=True))
            made, cost, left = "", 0, iter(rows)
            for letter in audit:
                initial, fault = next(left) if letter != "I" else ("", "")
                if letter != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"K": 0, "R": 3, "D": 4, "I": 3}[letter] + (3 if fault == "truncated" and letter != "D" else 0)
                if letter in "IR":
                    initial = "a" if made.endswith("u") else "u"
                made += initial if letter != "D" else ""
            else:
                if re.fullmatch("(s?(ua)+)?", made) and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


@pytest.mark.parametrize("size", [1, 2, 3])
def test_edits_are_the_cheapest_and_first_in_order(size):
    kinds = [("user", "Yes."), ("assistant", "No."), ("system", "Be kind."), ("user", "And"), ("tool", " ")]
    for case in itertools.product(range(len(kinds)), repeat=size):
        repair, rows = conversations.Repair(), []
        for place, kind in enumerate(case):
            role, text = kinds[kind]
            list(repair.add(place, role, f"{place}{text}" if text.strip() else text))
            rows.append((role[0], "blank" if not text.strip() else "" if text.endswith(".") else "truncated"))
        edits = list(repair.finish())
        assert (sum(e[-1] for e in edits), "".join(e[1] for e in edits)) == cheapest(rows)


def test_rows_of_a_long_conversation_are_released_early():
    whole, streamed = conversations.Repair(), conversations.Repair()
    whole.limit, streamed.limit = 10**9, 8
    rows = [(i, ("user", "assistant", "system", "user")[i * i % 7 % 4], f"{i % 2900}{'.' * (i % 3)}") for i in range(3000)]
    early = [edit for row in rows for edit in streamed.add(*row)]
    late = [edit for row in rows for edit in whole.add(*row)]
    assert len(early) > 1500 and not late
    assert early + list(streamed.finish()) == list(whole.finish())


def test_equal_hashes_do_not_hide_a_difference():
    root = conversations.Node(None, "")
    left, right = conversations.Node(root, "K"), conversations.Node(root, "D")
    left.linked().hash = right.linked().hash = 7
    left, right = conversations.Node(left, "K"), conversations.Node(right, "K")
    assert conversations.precedes(right, left) and not conversations.precedes(left, right)


def test_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 0, "user", "Hi.", "x"), (1, 5, "assistant", "Ho.", "x"),
        (2, None, None, None, None), (3, 1, "user", "Well? \n", None), (3, None, "system", "Be kind.", None),
    ]
    edits = conversations.repaired(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: tuple(r)[1:] for r in conversations.audited(edits).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (4, 0, 1, 0, 1, 4, "KDK", digest("user:Hi.\nassistant:Ho.")),
        2: (0, 1, 0, 0, 0, 4, "D", digest("")),
        3: (0, 0, 0, 0, 0, 3, "KKI", digest("system:Be kind.\nuser:Well? \n\nassistant:")),
    }


def test_no_conversations(spark):
    assert conversations.audited(conversations.repaired(spark.createDataFrame([], SCHEMA))).count() == 0
