"""Finds licence notices and identifier tags in texts.

An Aho-Corasick automaton looks for the phrases of known notices in the text's words. Tags such as
``SPDX-License-Identifier: MIT OR Apache-2.0`` carry an expression, which a shunting-yard parser turns into the
licences it names and the ways in which they can be chosen.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import Any

import ahocorasick
from pyspark.sql import DataFrame

from logstats.llm.texts import map_texts

#: Licence names: a text that has one of these phrases mentions the licence.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Wording of notices and of licence texts.
NOTICES = {
    "licensed under the apache license": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
    "bsd 2 clause license": "bsd",
    "bsd 3 clause license": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "boost software license": "boost",
    "eclipse public license": "epl",
    "artistic license": "artistic",
    "gnu free documentation license": "gfdl",
    "creative commons zero": "cc0",
    "cc0 1 0 universal": "cc0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "server side public license": "sspl",
    "business source license": "busl",
}
#: A tag's expression ends with its line; comment signs that close it are not part of it.
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]+)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9+:-]+(?:\.[A-Za-z0-9+:-]+)*")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def expression_start(text: str) -> str:
    """The longest start of ``text`` that can be an expression, as other words may follow it on its line."""
    end, depth, operand = 0, 0, True
    for token in _TOKEN.finditer(text):
        word = token[0].lower()
        if operand != (word == "(" or word not in _PRECEDENCE and word != ")"):
            break
        depth += (word == "(") - (word == ")")
        if depth < 0:
            break
        operand = word == "(" or word in _PRECEDENCE
        if not operand and depth == 0:
            end = token.end()
    return text[:end]


def expression_names(text: str) -> set[str] | None:
    """The licences that an expression names, however many choices it offers; None for malformed expressions."""

    def joined(operator: str, left: set, right: set) -> set | None:
        if operator == "with":
            return {f"{min(left)} with {min(right)}"} if len(left) == len(right) == 1 else None
        small, large = sorted((left, right), key=len)
        large |= small  # in place, so that long expressions take linear time
        return large

    return _parse(text, lambda name: {name}, joined)


def _parse(text: str, single: Callable[[str], Any], joined: Callable[[str, Any, Any], Any]) -> Any:
    """Evaluate an expression: ``single`` gives a name's value, ``joined`` that of an operator, or None if it has none."""
    output: list = []
    operators: list[str] = []

    def apply() -> bool:
        operator = operators.pop()
        if operator == "(" or len(output) < 2:
            return False
        right, left = output.pop(), output.pop()
        output.append(joined(operator, left, right))
        return output[-1] is not None

    operand = True  # what may come next
    for token in _TOKEN.findall(text):
        word = token.lower()
        if word == "(" and operand:
            operators.append(word)
        elif word == ")" and not operand:
            while operators and operators[-1] != "(":
                if not apply():
                    return None
            if not operators:
                return None
            operators.pop()
        elif word in _PRECEDENCE and not operand:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[word]:
                if not apply():
                    return None
            operators.append(word)
            operand = True
        elif word not in _PRECEDENCE and word not in "()" and operand:
            output.append(single(word))
            operand = False
        else:
            return None
    while operators:
        if not apply():
            return None
    return output[0] if len(output) == 1 and not operand else None


class LicenceScanner:
    """Looks for phrases of words, given as ``{phrase: label}``, and for identifier tags."""

    def __init__(self, names: Mapping[str, str] = NAMES, notices: Mapping[str, str] = NOTICES) -> None:
        self._automaton = ahocorasick.Automaton()
        phrases: dict[str, list] = {}
        for kind, table in (("name", names), ("notice", notices)):
            for phrase, label in table.items():
                phrases.setdefault(phrase, []).append((kind, label))
        for phrase, found in phrases.items():
            self._automaton.add_word(f" {phrase} ", (len(phrase) + 1, found))
        self._automaton.make_automaton()

    def scan(self, text: str | None) -> tuple:
        """``(words, places of names, first place, last place, labels of names, all labels, tag expressions, score)``.

        Words are runs of ASCII letters and digits and of other characters beyond ASCII; A-Z count as a-z. Places are
        word numbers from 0.
        """
        text = text or ""
        words = text.encode("utf-8", "replace").translate(_WORD_BYTES).split()
        # One character for each byte; the automaton then sees phrases between single spaces.
        line = b" ".join([b"", *words, b""]).decode("latin-1")
        places, named, labels, notices = [], set(), set(), []
        counted, at = 0, 0
        for end, (length, found) in self._automaton.iter(line):
            start = end - length
            for kind, label in found:
                if kind == "name":
                    labels.add(label)
                    counted, at = (counted + line.count(" ", at, start), start) if start >= at else (line.count(" ", 0, start), start)
                    places.append(counted)
                    named.add(label)
                else:
                    notices.append((start, -end, label))
        reached = 0
        for start, end, label in sorted(notices):
            if -end > reached:  # else a longer notice says more precisely what this one does
                labels.add(label)
                reached = -end
        expressions = []
        for match in _TAG.finditer(text) if "icense-" in text or "ICENSE-" in text else ():
            expression = expression_start(re.split(r"\*/|-->|#", match[1])[0].strip())
            found = expression_names(expression)
            if found:
                expressions.append(expression)
                labels.update(found)
        score = 1.0 if expressions else 0.9 if notices else 0.6 if places else 0.0
        return len(words), len(places), min(places, default=None), max(places, default=None), sorted(named), sorted(labels), expressions, score


def scan_licences(
    docs: DataFrame, names: Mapping[str, str] = NAMES, notices: Mapping[str, str] = NOTICES, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Licence findings of every whole text of ``docs``, one row for each of its rows.

    Returns ``(id, n_words, n_names, first_word, last_word, names, labels, expressions, score)``: the places where a
    phrase of ``names`` stands (how many, the first and the last as word numbers), the distinct labels of those, the distinct
    labels of names, notices and tags together, the well-formed tag expressions in order, and how certain the finding is. Null
    texts count as empty.
    """
    fields = "n_words bigint, n_names bigint, first_word bigint, last_word bigint, names array<string>, labels array<string>, expressions array<string>, score double"

    def load():
        scanner = LicenceScanner(names, notices)
        return lambda texts: list(zip(*map(scanner.scan, texts))) or [[]] * 8

    return map_texts(docs, id_col, text_col, fields, load)
