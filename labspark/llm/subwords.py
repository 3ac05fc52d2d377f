"""Subword ids of texts by a public tokenizer that lower-cases and drops white space.

Such a tokenizer treats every word by itself, so only the distinct words of a
piece of text are tokenized, and a bounded cache keeps them for the next piece.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from labspark.llm.words import split_words, unfolded

#: Words whose lower case and character classes are the same to Python and to the tokenizer.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
#: How the tokenizer splits such a word before it applies its merges.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
CACHED = 600_000


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Subwords:
    """The tokenizer of one vocabulary file; each process keeps one for each file."""

    loaded: dict[str, Subwords] = {}

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.cache: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> Subwords:
        if path not in cls.loaded:
            cls.loaded[path] = cls(path)
        return cls.loaded[path]

    def part(self, part: str) -> bytes:
        found = self.cache.get(part)
        if found is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.tokenizer.model.tokenize(letters)]
            found = self.cache[part] = np.array(ids, np.uint16).tobytes()
        return found

    def word(self, word: str) -> bytes:
        """The ids of one word as 16-bit integers."""
        found = self.cache.get(word)
        if found is None:
            if PLAIN.fullmatch(word) and "<|" not in word:
                found = b"".join([self.part(p) for p in PARTS.findall(word.lower())])
            else:
                found = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint16).tobytes()
            self.cache[word] = found
        return found

    def encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts in one array, how many each word has, and where each text begins and ends among the words."""
        if len(self.cache) > CACHED:
            self.cache.clear()
        words = split_words(texts)
        own = [self.word(w) for w in words.distinct.to_pylist()]
        sizes = np.array([len(ids) // 2 for ids in own], np.int64)
        flat = np.frombuffer(b"".join(own), np.uint16)
        return flat[unfolded(words.codes, sizes)], sizes[words.codes], words.offsets

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text begins and ends in it."""
        ids, sizes, offsets = self.encode_words(texts)
        return ids, np.concatenate([[0], np.cumsum(sizes)])[offsets]


def default_vocabulary() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
