"""Licence scans: which licences a text names, and under which terms its identifier tags put it.

One Aho-Corasick automaton finds licence names, notices, words that grant a licence, and identifier tags
such as ``SPDX-License-Identifier:``. The expression behind a tag is read by a shunting-yard parser that
evaluates it while it parses: ``or`` leaves the choice of the lighter terms, ``and`` imposes the heavier,
and ``with`` an exception makes strong copyleft weak.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorecraft.sources.tables import read_table

OBLIGATIONS = ["permissive", "weak copyleft", "copyleft", "restricted"]
"""Terms from light to heavy."""

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
"""Names whose places are counted."""

NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "isc license": "isc",
    "boost software license": "bsl",
    "sil open font license": "ofl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons zero": "cc0",
    "cc0 1 0": "cc0",
}
"""Further names, and opening words of licence texts that do not name themselves."""

GRANTS = ["licensed under", "released under", "distributed under", "available under", "published under",
          "under the terms of", "subject to the terms of", "governed by"]
TAGS = ["spdx license identifier", "license identifier", "license expression"]

OBLIGATION_OF = {
    "0bsd": 0, "apache": 0, "bsd": 0, "bsl": 0, "cc-by": 0, "cc0": 0, "isc": 0, "mit": 0, "ofl": 0, "unlicense": 0, "zlib": 0,
    "cc-by-sa": 1, "epl": 1, "eupl": 1, "lgpl": 1, "mpl": 1,
    "agpl": 2, "gfdl": 2, "gpl": 2,
    "cc-by-nc": 3, "cc-by-nd": 3,
}
"""Place in OBLIGATIONS of each licence family. Identifiers are the family and a version, as in GPL-3.0-only."""

GRANT_REACH = 8
"""Words between a granting phrase and the licence name it can refer to."""
TAGGED, GRANTED, NAMED = 1.0, 0.9, 0.5
"""Score of a text by its best evidence: a valid tag, a granted licence, a licence only named."""

# Letters, digits and all bytes beyond ASCII form words; A-Z become a-z and other bytes blanks.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_TOKEN = re.compile(rb"[ \t:=\"'*#/]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}


class Terms(NamedTuple):
    """Licences of an expression and the obligation it leaves."""

    labels: frozenset[str]
    obligation: int


class Phrase(NamedTuple):
    kind: str
    label: str
    words: int


def family(identifier: str) -> str | None:
    """Licence family of an identifier: the longest known name that it is or that a hyphen follows."""
    name = identifier.lower().rstrip("+")
    while name and name not in OBLIGATION_OF:
        name = name.rpartition("-")[0]
    return name or None


def combine(operator: str, left: Terms | str, right: Terms | str) -> Terms | None:
    """Value of ``left operator right``; an operand that is a text is an identifier not looked up yet."""
    if operator == "with":
        terms = _terms(left)
        named = isinstance(right, str) and "exception" in right.lower()
        return Terms(terms.labels, 1 if terms.obligation == 2 else terms.obligation) if terms and named else None
    a, b = _terms(left), _terms(right)
    if a is None or b is None:
        return None
    return Terms(a.labels | b.labels, (min if operator == "or" else max)(a.obligation, b.obligation))


def _terms(operand: Terms | str | None) -> Terms | None:
    if not isinstance(operand, str):
        return operand
    label = family(operand)
    return Terms(frozenset([label]), OBLIGATION_OF[label]) if label else None


def evaluate(data: bytes, start: int = 0) -> tuple[Terms | None, int]:
    """Terms of the licence expression at ``start`` and where it ends.

    The expression ends before the first token that cannot continue it. The terms are None if there is
    none, an identifier is unknown, a parenthesis stays open or an operator lacks an operand.
    """
    values: list[Terms | str | None] = []
    operators: list[str] = []

    def apply() -> None:
        right, left = values.pop(), values.pop()
        values.append(combine(operators.pop(), left, right))

    at, operand_next, depth = start, True, 0
    while token := _TOKEN.match(data, at):
        word = token[1].decode("ascii")
        binds = _BINDS.get(word.lower())
        if operand_next != (binds is None and word != ")"):
            break
        if word == "(":
            operators.append(word)
            depth += 1
        elif word == ")":
            if not depth:
                break
            while operators[-1] != "(":
                apply()
            operators.pop()
            depth -= 1
        elif binds:
            while operators and _BINDS.get(operators[-1], 0) >= binds:
                apply()
            operators.append(word.lower())
            operand_next = True
        else:
            values.append(word.rstrip("."))
            operand_next = False
        at = token.end()
    if operand_next or depth:
        return None, at
    while operators:
        apply()
    return _terms(values[0]), at


@cache
def _automaton() -> ahocorasick.Automaton:
    """Finds all phrases as whole words in a text whose words are set between single blanks."""
    found: dict[str, Phrase] = {}
    for kind, phrases in (("tag", dict.fromkeys(TAGS, "")), ("grant", dict.fromkeys(GRANTS, "")), ("notice", NOTICES), ("base", BASE_PHRASES)):
        found |= {p: Phrase(kind, label, len(p.split())) for p, label in phrases.items()}
    automaton = ahocorasick.Automaton()
    for phrase, value in found.items():
        automaton.add_word(f" {phrase} ", value)
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None) -> tuple:
    """The columns of ``scan_licences`` after doc_id, for one text."""
    data = (text or "").encode("utf-8")
    folded = data.translate(_FOLDED)
    words = folded.split()
    plain = b" ".join([b"", *words, b""]).decode("latin-1")
    places, base, labels, expressions = [], set(), set(), 0
    score, obligation, granted = 0.0, -1, -GRANT_REACH - 1
    done = seen = read_to = 0
    ends = None
    for end, phrase in _automaton().iter(plain):
        seen += plain.count(" ", done, end)
        done = end
        first = seen - phrase.words  # blanks before the last one, less the words between, are words before
        if phrase.kind == "grant":
            granted = seen
        elif phrase.kind == "tag":
            if ends is None:
                inside = np.frombuffer(folded + b" ", np.uint8) != 32
                ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
            start = int(ends[seen - 1])
            if start >= read_to:  # tags within an expression that was read are part of it
                terms, read_to = evaluate(data, start)
                if terms:
                    labels |= terms.labels
                    expressions, score, obligation = expressions + 1, TAGGED, max(obligation, terms.obligation)
        else:
            labels.add(phrase.label)
            if phrase.kind == "base":
                places.append(first)
                base.add(phrase.label)
            score = max(score, GRANTED if first - granted <= GRANT_REACH else NAMED)
            obligation = max(obligation, OBLIGATION_OF[phrase.label])
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), score, OBLIGATIONS[obligation] if obligation >= 0 else None, expressions)


RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, obligation string, n_expressions long")


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences named by every text.

    ``n_base`` counts the places of BASE_PHRASES, ``first_word`` and ``last_word`` are the first and last of
    them (null if none). ``labels`` are all licences found, ``obligation`` the heaviest terms among them.
    ``score`` is 0 without a licence. Null and empty texts have no words. Repeated rows give repeated
    results, and other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")),
                            ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                            ("obligation", pa.string()), ("n_expressions", pa.int64())])
        for batch in batches:
            if batch.num_rows:
                columns = zip(*(scan_text(t.as_py()) for t in batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, RESULT)


def scan_documents(spark: SparkSession, base: str) -> DataFrame:
    """Scan all documents for licences."""
    return scan_licences(read_table(spark, base, "documents"))
