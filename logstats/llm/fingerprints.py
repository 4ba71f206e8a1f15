"""Merkle fingerprints of texts: a hash tree over pieces of paragraphs, paragraphs and sections.

Leaves are runs of words of one paragraph (line). They end after words whose own hash says so, every eighth on average, so an
inserted or deleted word changes the leaf around it and no other. Every character of the text lies in one leaf. A
paragraph's hash covers its leaves, a section's hash the paragraphs up to an empty line, and the root the sections. Equal
roots mean equal texts; where the trees differ, a comparison descends only into the branches that differ.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = re.compile(r"\w+\W*|\W+")
_LONGEST = 32  # words of a leaf, if no hash ends it before
_DIGITS = 8  # hex digits of each branch and leaf in the fingerprint


def _hash(data: bytes, size: int = 16) -> bytes:
    return blake2b(data, digest_size=size).digest()


def _leaves(paragraph: str) -> Iterator[bytes]:
    """The pieces of a paragraph in UTF-8, which joined give it back."""
    piece: list[bytes] = []
    for word in _WORD.findall(paragraph):
        data = word.encode("utf-8", "surrogatepass")
        piece.append(data)
        if not crc32(data) & 7 or len(piece) == _LONGEST:
            yield b"".join(piece)
            piece = []
    if piece:
        yield b"".join(piece)


def fingerprint(text: str | None) -> str:
    """``root:sections``; null counts as the empty text, which has no sections.

    A section is its hash and its paragraphs after ``;``, a paragraph its hash and those of its leaves; sections are parted by ``/``. The root
    covers whole hashes; below it, each is cut to 8 hex digits.
    """
    short = lambda h: h.hex()[:_DIGITS]
    sections, roots, branch, shown = [], [], [], []

    def close() -> None:
        roots.append(_hash(b"s" + b"".join(branch)))
        sections.append(";".join([short(roots[-1]), *shown]))
        branch.clear()
        shown.clear()

    for paragraph in (text or "").splitlines(keepends=True):
        leaves = [_hash(leaf) for leaf in _leaves(paragraph)]
        branch.append(_hash(b"p" + b"".join(leaves)))
        shown.append("".join(map(short, [branch[-1], *leaves])))
        if paragraph.isspace():
            close()
    if branch:
        close()
    return _hash(b"r" + b"".join(roots)).hex() + ":" + "/".join(sections)


def _sections(print_: str) -> list[str]:
    return [s for s in print_.partition(":")[2].split("/") if s]


def _leaf_hashes(paragraph: str) -> list[str]:
    return [paragraph[i : i + _DIGITS] for i in range(_DIGITS, len(paragraph), _DIGITS)]


def _paragraphs(sections: Counter[str]) -> Counter[str]:
    found: Counter[str] = Counter()
    for section, times in sections.items():
        for paragraph in section.split(";")[1:]:
            found[paragraph] += times
    return found


def _n_leaves(paragraphs: Counter[str]) -> int:
    return sum((len(p) // _DIGITS - 1) * times for p, times in paragraphs.items())


def likeness(a: str, b: str) -> float:
    """Share of leaves that two fingerprints have in common, of the one with more; 1 for equal roots only.

    Equal sections are set aside first, then equal paragraphs; only the leaves of the others are compared one by one.
    """
    if a.partition(":")[0] == b.partition(":")[0]:
        return 1.0
    x, y = Counter(_sections(a)), Counter(_sections(b))
    most = max(_n_leaves(_paragraphs(x)), _n_leaves(_paragraphs(y)))
    p, q = _paragraphs(x - y), _paragraphs(y - x)
    p, q = p - q, q - p
    split = lambda paragraphs: Counter(leaf for text in paragraphs.elements() for leaf in _leaf_hashes(text))
    common = _n_leaves(_paragraphs(x)) - _n_leaves(p) + (split(p) & split(q)).total()
    return min(common / max(most, 1), 1 - 1e-9)


def edited_paragraphs(a: str, b: str) -> list[int]:
    """Numbers, from 0, of the paragraphs of ``a`` that have no counterpart in ``b``; sections that ``b`` has too are skipped whole."""
    x, y = _sections(a), _sections(b)
    rest = _paragraphs(Counter(y) - Counter(x))
    same, found, number = Counter(x) & Counter(y), [], 0
    for section in x:
        paragraphs = section.split(";")[1:]
        if same[section] > 0:
            same[section] -= 1
        else:
            for i, paragraph in enumerate(paragraphs, number):
                if rest[paragraph] > 0:
                    rest[paragraph] -= 1
                else:
                    found.append(i)
        number += len(paragraphs)
    return found


def fingerprint_column(text: Column) -> Column:
    """``fingerprint`` of a string column."""

    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype=object)

    return prints(text)


def likeness_column(a: Column, b: Column) -> Column:
    """``likeness`` of two columns of fingerprints."""

    @F.pandas_udf("double")
    def alike(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness(p, q) for p, q in zip(x, y)], dtype=float)

    return alike(a, b)


def first_edit_column(a: Column, b: Column) -> Column:
    """The first of the ``edited_paragraphs`` of two columns of fingerprints; null if there is none."""

    @F.pandas_udf("bigint")
    def first(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([next(iter(edited_paragraphs(p, q)), None) for p, q in zip(x, y)], dtype="Int64")

    return first(a, b)
