"""Licence statements in texts: notice phrases, identifier tags and their expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from munitab.llm.batches import text_slices

# Notice phrases in plain lower-case words, and the label each stands for.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
MORE_PHRASES = {
    "released under the mit license": "mit",
    "apache license version 2 0": "apache-2.0",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "dedicated to the public domain": "public-domain",
}
TAG = "spdx license identifier"
# How much each licence restricts reuse, by the start of its name: 0 free, 1 all reserved.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0,
    "mit": 0.2, "bsd": 0.2, "isc": 0.2, "apache": 0.2,
    "cc-by-nc": 0.9, "cc-by-nd": 0.9, "cc-by-sa": 0.6, "cc-by": 0.3,
    "lgpl": 0.5, "mpl": 0.5, "epl": 0.5, "agpl": 0.9, "gpl": 0.8,
    "reserved": 1.0,
}
UNKNOWN = 0.7
_WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
_EXPRESSION = re.compile(r"spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def restriction(name: str) -> float:
    """Restriction of one licence name; unknown names count as rather strict."""
    return next((v for start, v in RESTRICTION.items() if name.startswith(start)), UNKNOWN)


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """(restriction, licence names) of an and/or/with expression in lower case.

    With ``or`` the reader may choose the freer side, with ``and`` both bind, and
    ``with`` adds an exception that loosens its licence.  Operators and brackets
    are ordered by a shunting-yard pass.  The part that can be read counts: text
    after the expression is ignored, and null stands for none at all.
    """
    values: list[tuple[float, set[str]]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left[0] * 0.75, left[1]))
        else:
            values.append(((min if operator == "or" else max)(left[0], right[0]), left[1] | right[1]))

    operand = True
    for token in _TOKEN.findall(expression):
        if token == "(" and operand:
            waiting.append(token)
        elif token == ")" and not operand and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif token in _PRECEDENCE and not operand:
            while waiting and _PRECEDENCE.get(waiting[-1], 0) >= _PRECEDENCE[token]:
                apply()
            waiting.append(token)
            operand = True
        elif token not in _PRECEDENCE and token not in "()" and operand:
            values.append((restriction(token), {token}))
            operand = False
        else:
            break
    if operand:  # an operator or bracket without a right side
        while waiting and waiting[-1] in ("(", *_PRECEDENCE):
            if waiting.pop() != "(":
                break
    while waiting and len(values) > 1:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[-1] if values else None


def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *MORE_PHRASES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _scan(text: str | None, automaton) -> tuple:
    lower = (text or "").translate(_LOWER) if text and not text.isascii() else (text or "").lower()
    words = _WORD.findall(lower)
    plain = f" {' '.join(words)} "
    base, labels, base_labels, strict = [], set(), set(), [0.0]
    end = blanks = 0
    for last, phrase in automaton.iter(plain):
        # The blanks up to a phrase's end number its last word.
        blanks += plain.count(" ", end, last + 1)
        end = last + 1
        if phrase in BASE_PHRASES:
            base.append(blanks - 2 - phrase.count(" "))
            base_labels.add(BASE_PHRASES[phrase])
        elif phrase == TAG:
            for expression in _EXPRESSION.findall(lower) if "tag" not in labels else ():
                if value := evaluate(expression):
                    strict.append(value[0])
                    labels |= value[1]
            labels.add("tag")
        else:
            labels.add(MORE_PHRASES[phrase])
            strict.append(restriction(MORE_PHRASES[phrase]))
    labels |= base_labels
    strict += map(restriction, base_labels)
    return (len(words), len(base), min(base, default=None), max(base, default=None),
            ",".join(sorted(base_labels)), ",".join(sorted(labels)), max(strict))


COLUMNS = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,"
           " base_labels string, labels string, score double")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of every text (doc_id, text), one row per document.

    Texts are read as plain words (letters, digits and all non-ASCII signs, A-Z
    lower-cased), so line breaks and punctuation do not hide a phrase.  n_base,
    first_word and last_word count and locate the base phrases; ``labels`` adds
    further phrases, ``tag`` for a licence identifier tag and the names in its
    expression; ``score`` is the strictest restriction found, 0 without any.
    Null and empty texts have no words.
    """
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for doc_ids, texts in text_slices(batches):
            columns = zip(*((i, *_scan(t, automaton)) for i, t in zip(doc_ids, texts)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select("doc_id", "text").mapInArrow(scan, COLUMNS)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of the whole documents table."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
