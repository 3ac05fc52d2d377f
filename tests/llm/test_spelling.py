"""Spelling variants against a comparison of all pairs of words, on words made up for the test."""

from __future__ import annotations

import random

import pytest

from labspark.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    cut = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[cut + (len(a) == len(b)) :] == b[cut + 1 :]


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(600)}
    return {word: rng.randint(1, 40) for word in sorted(words)} | {"a" * 3000: 3, "a" * 2999: 9}


@pytest.mark.parametrize("block", [40, 20_000])  # with 40, most halves are shared by more words than a block holds
def test_variants_equal_a_comparison_of_all_pairs(spark, counts, block):
    rows = spark.createDataFrame([(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("",)], "word string")
    found = {r.word: tuple(r)[1:] for r in spelling.variants(rows, block=block).collect()}
    kept = {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    near = {a: [b for b in kept if one_edit(a, b)] for a in kept}
    best = {a: min(bs, key=lambda b: (-kept[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if kept[b] >= 2 * kept[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    assert found == {a: (form.get(a), root(a), n, len(near[a]), kept.get(form.get(a))) for a, n in kept.items()}


def test_words_are_runs_of_latin_letters(spark):
    texts = spark.createDataFrame([(1, "It's ÉTÉ-été x2y 日本"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.words_of(texts).collect()] == ["it", "s", "ÉtÉ", "été", "x", "y"]


def test_no_words_have_no_variants(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0
