"""Licences that texts name: notice phrases, identifier tags and the expressions behind them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that stand consecutively in a text, and the licence they name.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
NAMES = {
    "affero general public license": "agpl",
    "artistic license": "artistic",
    "boost software license": "boost",
    "bsd license": "bsd",
    "cc by": "cc",
    "creative commons": "cc",
    "eclipse public license": "epl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
}
# Opening words of the licences' own texts, which often stand without their names.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "this program is free software you can redistribute it and or modify it": "gpl",
}
# Tags followed by a licence expression, as words.
TAGS = ("spdx license identifier", "license expression")
_TAG = re.compile(rb"(?:spdx-license-identifier|license-expression)[ \t]*:")

# How far a licence reaches: 0 no conditions, 1 keep the notice, 2 share changes to the work itself,
# 3 share works built on it, 4 also when they are only used over a network, 5 terms unknown.
REACH = {
    "unlicense": 0, "cc0": 0, "0bsd": 0,
    "mit": 1, "apache": 1, "bsd": 1, "isc": 1, "boost": 1, "zlib": 1,
    "mpl": 2, "epl": 2, "lgpl": 2, "artistic": 2,
    "gpl": 3, "cc": 3,
    "agpl": 4,
}
UNKNOWN = ("other", 5)
_ALIASES = {"bsl": "boost"}

# A text's score is that of its best evidence.
TAG_SCORE, NOTICE_SCORE, NAME_SCORE = 1.0, 0.9, 0.6

_PRECEDENCE = {b"or": 1, b"and": 2, b"with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)")
# Upper-case letters become lower-case ones; ASCII characters other than digits and letters become spaces.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def _named(identifier: bytes) -> tuple[frozenset[str], int]:
    """Label and reach of a licence identifier such as ``gpl-2.0-only``, known by its part before the first hyphen."""
    family = identifier.split(b"-")[0].rstrip(b".+").decode()
    family = _ALIASES.get(family, family)
    label, reach = (family, REACH[family]) if family in REACH else UNKNOWN
    return frozenset([label]), reach


def evaluate(expression: bytes, at: int = 0) -> tuple[frozenset[str], int] | None:
    """Labels and reach of the lower-case licence expression that starts at ``at``; None if none does.

    A shunting-yard parser: ``with`` binds closer than ``and``, which binds
    closer than ``or``. Of licences joined by ``or`` the one that reaches
    least may be chosen; those joined by ``and`` hold together; an exception
    named by ``with`` lets a licence reach no further than the work itself.
    The expression ends where the text stops to be one. Operators and
    brackets left open there are dropped."""
    values: list[tuple[frozenset[str], int]] = []
    pending: list[bytes] = []
    depth, wants_value = 0, True

    def apply() -> None:
        operator = pending.pop()
        if operator == b"(":
            return
        (labels, reach), (more, other) = values[-2:]
        if operator == b"with":
            joined = labels, min(reach, 2) if reach == 3 else reach
        else:
            joined = labels | more, min(reach, other) if operator == b"or" else max(reach, other)
        values[-2:] = [joined]

    while found := _TOKEN.match(expression, at):
        token, at = found[1], found.end()
        if wants_value:
            if token == b"(":
                pending.append(token)
                depth += 1
            elif token == b")" or token in _PRECEDENCE:
                break
            else:
                values.append(_named(token))
                wants_value = False
        elif token in _PRECEDENCE:
            while pending and _PRECEDENCE.get(pending[-1], 0) >= _PRECEDENCE[token]:
                apply()
            pending.append(token)
            wants_value = True
        elif token == b")" and depth:
            while pending[-1] != b"(":
                apply()
            pending.pop()
            depth -= 1
        else:
            break
    while wants_value and pending:
        wants_value = pending.pop() == b"("
    while pending:
        apply()
    return values[0] if values else None


@lru_cache(maxsize=1)
def _phrases() -> ahocorasick.Automaton:
    """All phrases between spaces, each with its number of words, its kind and its label."""
    automaton = ahocorasick.Automaton()
    for kind, phrases in (("base", BASE_PHRASES), ("name", NAMES), ("notice", NOTICES), ("tag", dict.fromkeys(TAGS))):
        for phrase, label in phrases.items():
            automaton.add_word(f" {phrase} ", (phrase.count(" ") + 1, kind, label))
    automaton.make_automaton()
    return automaton


def scan(text: str | None) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, reach, score`` of one text."""
    data = (text or "").encode()
    words = data.translate(_WORDS).split()
    spaced = b" ".join([b"", *words, b""]).decode("latin-1")  # one character for each byte
    starts, base, labels, score = [], set(), {}, 0.0
    before, counted, has_tag = 0, 0, False
    for end, (length, kind, label) in _phrases().iter(spaced):
        before += spaced.count(" ", counted, end)
        counted = end
        if kind == "tag":
            has_tag = True
            continue
        if kind == "base":
            starts.append(before - length)
            base.add(label)
        labels[label] = REACH[label]
        score = max(score, NOTICE_SCORE if kind == "notice" else NAME_SCORE)
    reach = max(labels.values(), default=None)
    if has_tag:
        lowered = data.lower()
        for tag in _TAG.finditer(lowered):
            terms = evaluate(lowered, tag.end())
            if terms:
                labels |= dict.fromkeys(terms[0], terms[1])
                reach = max(reach or 0, terms[1])
                score = TAG_SCORE
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), reach, score,
    )


_FOUND = pa.schema(
    [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
     ("base_labels", pa.string()), ("labels", pa.string()), ("reach", pa.int32()), ("score", pa.float64())]
)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in every whole text of ``docs``.

    Words are runs of ASCII letters and digits and of other characters
    outside ASCII, compared in lower case. Returns the id, ``n_words``;
    ``n_base``, ``first_word`` and ``last_word`` (number, first and last
    start of the :data:`BASE_PHRASES`, counted in words from 0; null if there
    are none) and ``base_labels``; ``labels`` (those of all phrases, notices
    and tagged expressions), ``reach`` (see :data:`REACH`; what the text's
    licences demand together, null without any) and ``score`` (0 without a
    licence, 1 for a tagged expression). Labels are distinct, sorted and
    joined by commas.

    A null text counts as empty and has no words. Repeated rows are all
    returned; other columns are ignored; an empty table gives no rows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(scan(text.as_py()) for text in batch.column(1))) if batch.num_rows else [[] for _ in _FOUND]
            columns = [pa.array(values, field.type) for values, field in zip(found, _FOUND)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, *_FOUND.names])

    chosen = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    schema = f"`{id_col}` long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, reach int, score double"
    return chosen.mapInArrow(find, schema)
