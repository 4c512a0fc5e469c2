"""Licence terms in texts: notice phrases, identifier tags and their expressions.

One Aho-Corasick automaton finds every notice phrase and every
``SPDX-License-Identifier`` tag in a single pass over a text's words.  The
expression behind a tag is evaluated with a shunting-yard parser: ``or`` lets
the reader choose the milder terms, ``and`` binds to both, ``with`` adds an
exception that softens the licence.

``score`` is the strictest obligation found, from 0 (no terms) to 1.

Defined results: a null text is empty and has no words, labels or score; a tag
without a known licence adds nothing; an expression counts up to the first word
that doesn't belong in it; repeated rows are scanned alike, texts of any length in
full; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plantflow.llm.workers import prepare_workers

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "creative commons zero": "cc0",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: How much each family of licences asks of those who reuse a text.
OBLIGATION = {"cc0": 0.0, "unlicense": 0.0, "mit": 0.1, "bsd": 0.1, "isc": 0.1, "zlib": 0.1, "bsl": 0.1, "apache": 0.2,
              "cc-by": 0.3, "epl": 0.5, "mpl": 0.5, "lgpl": 0.6, "gpl": 0.8, "agpl": 0.9, "licenseref": 0.9,
              "all-rights-reserved": 1.0}
EXCEPTION = 0.5
BINDS = {"or": 1, "and": 2, "with": 3}
SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80))
TO_SPACE = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


def family(identifier: str) -> str | None:
    """The label of a licence identifier such as ``gpl-2.0-only``; None if it names no known licence.

    After the family come words and a version, which some licences lack;
    ``licenseref-`` starts a name of the author's own.
    """
    name = identifier.lower().rstrip("+")
    if name.startswith("licenseref-"):
        return "licenseref"
    return next((f for f in OBLIGATION if name == f or re.fullmatch(re.escape(f) + r"-([a-z]+-)*\d[\w.-]*", name)), None)


def evaluate(expression: str) -> tuple[float, set[str]]:
    """Obligation and labels of a licence expression, read as far as it is valid."""
    values: list[tuple[float, set[str]]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        (right, more), (left, labels) = values.pop(), values.pop()
        if operator == "with":
            values.append((left * EXCEPTION, labels))
        else:
            values.append(((min if operator == "or" else max)(left, right), labels | more))

    operand_next = True
    for token in re.findall(r"[\w.+-]+|[()]|\S", expression.lower()):
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and waiting[-1:] == ["with"] and re.match(r"\w", token):
            values.append((0.0, set()))
            operand_next = False
        elif operand_next and family(token):
            label = family(token)
            values.append((OBLIGATION[label], {label}))
            operand_next = False
        elif not operand_next and token in BINDS:
            while waiting and waiting[-1] != "(" and BINDS[waiting[-1]] >= BINDS[token]:
                apply()
            waiting.append(token)
            operand_next = True
        elif not operand_next and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand_next and waiting and waiting[-1] != "(":
        waiting.pop()
    while waiting:
        if waiting[-1] == "(" or len(values) < 2:
            waiting.pop()
        else:
            apply()
    return values[-1] if values else (0.0, set())


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*PHRASES, *NOTICES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None, phrases: ahocorasick.Automaton) -> tuple:
    """The fields of ``SCHEMA`` after the id."""
    raw = (text or "").encode().lower()
    words = raw.translate(TO_SPACE).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, score = [], set(), set(), 0.0
    tagged = False
    for end, phrase in phrases.iter(line):
        if phrase in PHRASES:
            starts.append(end - len(phrase) - 1)
            base.add(PHRASES[phrase])
        elif phrase in NOTICES:
            labels.add(NOTICES[phrase])
        else:
            tagged = True
    if tagged:
        for expression in re.findall(r"spdx-license-identifier:[ \t]*([^\r\n]*)", raw.decode()):
            value, found = evaluate(expression)
            score = max(score, value)
            labels |= found
    score = max([score, *(OBLIGATION[x] for x in base | labels if x in OBLIGATION)])
    places = [line.count(" ", 0, p) for p in (min(starts), max(starts))] if starts else [None, None]
    return (len(words), len(starts), *places, ",".join(sorted(base)), ",".join(sorted(base | labels)), score)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrases = automaton()
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    for batch in batches:
        rows = [(i, *scan(t, phrases)) for i, t in zip(*(c.to_pylist() for c in batch.columns))]
        columns = list(zip(*rows)) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence terms of every document (``doc_id``, ``text``)."""
    prepare_workers(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_scan_batches, SCHEMA)


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence terms each document states, and how strict they are."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
