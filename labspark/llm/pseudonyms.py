"""Replacing personal data by pseudonyms of the same format.

Numbers and dates are permuted within the values that their format allows, by
a keyed Feistel network.  One value always gets the same pseudonym, so what
belonged together across documents still does, and only the key's holder
could undo it.  Numbers that fail their format's own test (a checksum, a
calendar) are no personal data and stay as they are.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from math import isqrt, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm import tables
from labspark.llm.words import pieces

ROUNDS = 8
LETTERS = "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # to the end of 2099
#: The session setting that holds the secret key.
KEY_SETTING = "spark.labspark.pseudonymKey"


def permuted(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of the numbers below ``size``.

    The number is two digits of a mixed base; each round adds a keyed hash of
    one digit to the other.  A result of ``size`` or more is permuted again.
    """
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)

    def noise(step: int, half: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{size}:{step}:{half}".encode(), key=key, digest_size=32).digest())

    while True:
        left, right = divmod(value, right_size)
        for step in range(0, ROUNDS, 2):
            left = (left + noise(step, right)) % left_size
            right = (right + noise(step + 1, left)) % right_size
        value = left * right_size + right
        if value < size:
            return value


def rewritten(text: str, key: bytes) -> str:
    """Digits become digits and ASCII letters letters of the same case; everything else stays."""
    kinds = [(i, "0123456789" if c.isdigit() else LETTERS if c.islower() else LETTERS.upper()) for i, c in enumerate(text) if c.isalnum()]
    value = 0
    for i, symbols in kinds:
        value = value * len(symbols) + symbols.index(text[i])
    value, out = permuted(value, prod(len(s) for _, s in kinds), key), list(text)
    for i, symbols in reversed(kinds):
        value, digit = divmod(value, len(symbols))
        out[i] = symbols[digit]
    return "".join(out)


def check_digit(digits: str) -> str:
    """The Luhn check digit that follows ``digits``."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(sum(doubled) + sum(int(d) for d in digits[-2::-2])) % 10)


def refilled(text: str, digits: str) -> str:
    """``text`` with its digits replaced in turn, separators kept."""
    left = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(left), text)


def card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"[^0-9]", "", text)
    if not 13 <= len(digits) <= 19 or len(set(digits)) == 1 or check_digit(digits[:-1]) != digits[-1]:
        return None
    body = rewritten(digits[:-1], key)
    return refilled(text, body + check_digit(body))


def bank_account(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    number = lambda account: int("".join(str(int(c, 36)) for c in account[4:] + account[:4]))
    if number(plain) % 97 != 1:
        return None
    body = rewritten(plain[4:], key)
    new = iter(f"{plain[:2]}{98 - number(f'{plain[:2]}00{body}') % 97:02d}{body}")
    return "".join(c if c == " " else next(new) for c in text)


def phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"[^0-9]", "", text)
    if not 10 <= len(digits) <= 15:
        return None
    # The last nine digits are the same with and without a country code, which has up to three digits and stays.
    kept = max(len(digits) - 9, 3 if text[0] == "+" and digits[0] not in "17" else 1)
    return refilled(text, digits[:kept] + rewritten(digits[kept:], key))


def social_number(text: str, key: bytes) -> str | None:
    area, group, serial = (int(p) for p in text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    value = permuted((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, key)
    return f"{areas[value // 9999 // 99]:03d}-{value // 9999 % 99 + 1:02d}-{value % 9999 + 1:04d}"


def address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(str(b) for b in permuted(int.from_bytes(bytes(parts)), 1 << 32, key).to_bytes(4))


def date(text: str, key: bytes) -> str | None:
    numbers, separator = [int(p) for p in re.split(r"[-/.]", text)], re.search(r"[-/.]", text)[0]
    year_first = len(text.split(separator)[0]) == 4
    year, month, day = numbers if year_first else numbers[::-1]
    swapped = month > 12  # month first, as in 12/31/1999
    try:
        place = dt.date(year, *((day, month) if swapped else (month, day))).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= place < DAYS:
        return None
    new = dt.date.fromordinal(FIRST_DAY + permuted(place, DAYS, key))
    width = min(len(p) for p in text.split(separator))  # 1 as in 7.3.2021
    parts = [f"{new.year}", f"{new.month:0{width}d}", f"{new.day:0{width}d}"]
    parts = [parts[0], *parts[:0:-1]] if swapped else parts
    return separator.join(parts if year_first else parts[::-1])


def mailbox(text: str, key: bytes) -> str | None:
    name, _, host = text.rpartition("@")
    return f"{rewritten(name, key)}@{host}" if name.isascii() else None


#: Not joined to a word; a hyphen may join a number to another one.
START, END = r"(?<!\w)(?<![^\W\d_]-)", r"(?!\w|-[^\W\d_])"
#: A date may be joined to a time, as in 2024-02-29T10:00.
DATE_END = r"(?:(?=[Tt][0-9]{2}|[_-][0-9]{1,2}:[0-9])|(?![\w/-]|\.[0-9]))"
#: Phone numbers in groups of 3, 3 and 4 digits, with a country code, or with a leading 0 and an area code or in pairs.
PHONES = (
    r"(?<![\w-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    r"(?<!\w)\+(?!0\.)[0-9](?:[ ./()-]{0,3}[0-9]){9,14}(?!\w)",
    r"(?<![\w.,/+-])(?:\(0[1-9][0-9]{0,3}\) ?|0[1-9][0-9]{0,3}[ /-])[0-9]{3,8}(?:[ -][0-9]{3,8}){0,2}(?![\w-])",
    r"(?<![\w.,/+-])0[1-9](?:([ .-])[0-9]{2})(?:\1[0-9]{2}){3}(?![\w-])",
)
#: Patterns in the order in which they claim a place in a text, each with what replaces a match; None keeps it.
#: Cards in their usual groups come first, so that a short number beside one does not become part of it.  Then
#: any groups of four digits or more, and at the start of a row of numbers, any groups at all: a valid
#: checksum turns up by chance somewhere in most lists of small numbers.
FORMATS: tuple[tuple[str, str, Callable[[str, bytes], str | None]], ...] = (
    ("mailbox", r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9.+_-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", mailbox),
    ("bank_account", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", bank_account),
    ("date", r"(?<![\w./-])(?:[0-9]{4}([/-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2[0-9]{4})" + DATE_END, date),
    ("address", r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])", address),
    ("social_number", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", social_number),
    ("card", START + r"(?:[0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))" + END, card),
    ("card", START + r"[0-9]{4,15}(?:[ -][0-9]{4,15}){0,3}(?:[ -][0-9]{1,3})?" + END, card),
    ("card", START + r"(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}" + END, card),
    ("phone", "|".join(PHONES), phone),
)


def pseudonymize(documents: DataFrame, key: str, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Replace mailboxes, bank accounts, dates, network addresses, social, card and phone numbers in every text.

    Returns a row per input row: ``document`` (a struct of ``columns``),
    ``text`` and ``replaced``, how many values were replaced.  Texts without
    any stay as they are, null and empty ones too.  ``key`` is the secret; the
    same key gives the same pseudonyms in every run.
    """
    kept = documents.select(tables.packed(documents, columns).alias("document"), "text")
    keys = {name: hashlib.blake2b(name.encode(), key=hashlib.sha256(key.encode()).digest()).digest() for name, *_ in FORMATS}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(keys[name], re.compile(pattern), replace) for name, pattern, replace in FORMATS]

        def replaced(text: str) -> tuple[str, int]:
            found: dict[int, tuple[int, str]] = {}
            taken = bytearray(len(text))
            for own_key, pattern, replace in patterns:
                at = 0
                while match := pattern.search(text, at):
                    start, at = match.start(), match.start() + 1
                    # What follows a value may look like a part of it, so shorter matches are tried too.
                    for end in [match.end(), *(start + i for i in range(len(match[0]) - 1, 0, -1) if match[0][i] in " -")]:
                        if any(taken[start:end]) or not pattern.fullmatch(text, start, end):
                            continue
                        new = replace(text[start:end], own_key)
                        if new is not None:
                            taken[start:end] = b"1" * (end - start)
                            found[start], at = (end, new), end
                            break
            out, at = [], 0
            for start, (end, new) in sorted(found.items()):
                out += text[at:start], new
                at = end
            return "".join([*out, text[at:]]), len(found)

        for batch in batches:
            for piece in pieces(batch):
                texts = piece.column("text")
                hits = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, r"@|[0-9][0-9 ./()-]*[0-9]"), False))
                counts, new = np.zeros(len(texts), np.int32), []
                for row in hits:
                    text, counts[row] = replaced(texts[row].as_py())
                    new.append(text)
                changed = np.zeros(len(texts), bool)
                changed[hits] = True
                out = pc.replace_with_mask(texts, pa.array(changed), pa.array(new, texts.type))
                yield pa.RecordBatch.from_arrays([piece.column("document"), out, pa.array(counts)], ["document", "text", "replaced"])

    kind = kept.schema["document"].dataType.simpleString()
    return kept.mapInArrow(run, f"document {kind}, text string, replaced int")


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with pseudonyms for personal data, under the session's key (or one for trials)."""
    key = spark.conf.get(KEY_SETTING, "trial key, not secret")
    return pseudonymize(tables.read(spark, root, "documents"), key).select("document.doc_id", "text", "replaced")
