"""Splitting Arrow columns of text into words, a bounded piece at a time.

Texts are split and their words numbered in C++ (``pyarrow.compute``), so that
Python code only ever touches the distinct words of a piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII characters that are neither letters nor digits, once A-Z are lower-cased.
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PIECE_BYTES = 16 << 20


class Words(NamedTuple):
    """The words of some texts: text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``, indexes into ``distinct``."""

    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``limit`` bytes, 512 at least for each text; a longer text is a slice of its own."""
    size = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    group = np.cumsum(np.maximum(size, 512)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(size)] if len(size) else [0]
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> Words:
    """Runs of characters other than ASCII white space; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    filled = np.asarray(pc.not_equal(words, ""))
    before = np.concatenate([[0], np.cumsum(filled)])
    ends = np.asarray(lists.offsets) - lists.offsets[0].as_py() if len(lists) else np.zeros(1, np.int64)
    numbered = words.filter(pa.array(filled)).dictionary_encode()
    return Words(np.asarray(numbered.indices), numbered.dictionary, before[ends])


def letters_and_digits(texts: pa.Array) -> pa.Array:
    """Lower-cased texts with every run of other ASCII characters made one space."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), NOT_IN_WORDS, " ")


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def unfolded(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where to find the items of each word in turn, if word ``c`` has ``sizes[c]`` items in one flat array."""
    first, count = np.cumsum(sizes) - sizes, sizes[codes]
    return np.arange(int(count.sum())) + np.repeat(first[codes] - (np.cumsum(count) - count), count)
