"""Quality rules against plain Python counts, and verdicts on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from labspark.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, words string, common string"


def measures(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines and words in repeated runs of eight."""
    text = text or ""
    words, lines, places = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if x.strip(" \t\v\f\r")], {}
    for at in range(len(words) - 7):
        places.setdefault(tuple(words[at : at + 8]), []).append(at)
    repeated = {at + k for ats in places.values() if len(ats) > 1 for at in ats for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def texts() -> dict[int, tuple[str | None, str | None]]:
    rng, common = random.Random(3), ["the", "of", "and", "to", "in", "was", "that", "is"]

    def prose(n: int) -> str:
        return " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("aeinorst", k=6)) for _ in range(n))

    found = {i: (prose(rng.randint(60, 300)), "en") for i in range(80)}
    run = prose(9)
    return found | {
        100: (" ".join(w.upper() + "!!" for w in prose(100).split()), "en"),
        101: (f"{prose(40)} {run}\n{prose(40)} {run} {run}", "en"),
        102: ("so " * 50, "en"),
        103: (None, "en"),
        104: ("", None),
        105: ("a\n\n \na\nb 日本 😀 #| \v", "xx"),
        106: (prose(30_000), "en"),
        107: (" ".join("".join(rng.choices("xyzqk", k=6)) for _ in range(100)), "en"),
    }


def test_measures_and_verdicts(spark, texts):
    rows = [(i, text, lang, "x", None) for i, (text, lang) in texts.items()]
    found = quality_rules.judged(spark.createDataFrame(rows + rows[:1], SCHEMA), columns=["doc_id", "words", "common"]).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        own = measures(texts[row.document.doc_id][0])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == own
        assert row.base_failed == (own[0] < 20 or 100 * own[4] > 30 * own[0])
    assert {r.document.doc_id for r in found if r.base_failed} == {102, 103, 104, 105}
    assert {r.document.doc_id for r in found if not r.kept} == {100, 102, 103, 104, 105, 107}


def test_distance_of_histograms(spark):
    rows = [([1, 1], [5, 5]), ([1, 0], [0, 3]), ([3, 1], [1, 3]), ([0, 0], [1, 1])]
    found = spark.createDataFrame(rows, "a array<long>, b array<long>").select(quality_rules.distance("a", "b").alias("d"))
    assert [round(r.d, 4) for r in found.collect()] == [0.0, 1.0, 0.4344, 0.0]


def test_no_documents(spark):
    assert quality_rules.judged(spark.createDataFrame([], SCHEMA)).count() == 0
