"""Licence scan: notice phrases, licence names and identifier tags in whole texts.

One Aho-Corasick automaton finds all phrases in a single pass over the words of
a text.  Where an identifier tag stands, its expression (``MIT OR (GPL-2.0-only
WITH Classpath-exception-2.0)``) is read by a shunting-yard parser.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Further notices and their labels.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "apache license version 2 0": "apache-2.0",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "general public license version 3": "gpl-3.0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc0 1 0 universal": "cc0",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
TAG = "spdx license identifier"
PERMISSIVE = {"mit", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "zlib", "unlicense", "cc0-1.0", "0bsd", "cc-by-4.0"}
LINKING_EXCEPTIONS = {"classpath-exception-2.0", "gcc-exception-3.1", "llvm-exception"}

# All bytes but letters, digits and those of non-ASCII characters become spaces; A-Z are lower-cased.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_EXPRESSION = re.compile(r"spdx-license-identifier[^\S\r\n]*:([^\r\n]*)", re.IGNORECASE)
_PIECE = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def evaluate(expression: str) -> tuple[set[str], bool] | None:
    """The licences that an expression names and whether it allows permissive use; None if it names none.

    Reading stops where the expression ends and other text begins.  Missing
    operands and unmatched parentheses are passed over.
    """
    names: set[str] = set()
    values: list[tuple[str, bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        if operator != "(" and len(values) > 1:
            (right, right_free), (left, left_free) = values.pop(), values.pop()
            free = {"or": left_free or right_free, "and": left_free and right_free}.get(operator, left_free or right in LINKING_EXCEPTIONS)
            values.append((left, free))

    operand_next = True
    for piece in _PIECE.findall(expression):
        piece = piece.lower()
        if piece in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[piece]:
                apply()
            waiting.append(piece)
            operand_next = True
        elif piece == "(":
            waiting.append(piece)
        elif piece == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if waiting:
                waiting.pop()
        elif not operand_next:
            break
        else:
            piece = piece.rstrip(".")
            if not (waiting and waiting[-1] == "with"):
                names.add(piece)
            values.append((piece, piece in PERMISSIVE))
            operand_next = False
    while waiting:
        apply()
    return (names, values[-1][1]) if names else None


def _automaton() -> ahocorasick.Automaton:
    phrases = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **NOTICES, TAG: ""}:
        phrases.add_word(f" {phrase} ", phrase)
    phrases.make_automaton()
    return phrases


def _scan(text: str, phrases: ahocorasick.Automaton) -> tuple:
    words = text.encode("utf-8", "surrogatepass").translate(_FOLD).split()
    line = b" " + b" ".join(words) + b" "
    found = list(phrases.iter(line.decode("latin-1")))
    if not found:
        return len(words), 0, None, None, "", "", 0.0, None
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    base = [(end - len(phrase) - 1, phrase) for end, phrase in found if phrase in BASE_PHRASES]
    starts = np.searchsorted(spaces, [start for start, _ in base])
    base_labels = {BASE_PHRASES[phrase] for _, phrase in base}
    labels = base_labels | {NOTICES[phrase] for _, phrase in found if phrase in NOTICES}
    score, permissive = (0.9 if labels - base_labels else 0.6 if labels else 0.0), None
    if any(phrase == TAG for _, phrase in found):
        for match in _EXPRESSION.finditer(text):
            if read := evaluate(match[1]):
                labels |= read[0]
                score, permissive = 1.0, read[1] and permissive is not False
    first, last = (int(starts.min()), int(starts.max())) if base else (None, None)
    return len(words), len(base), first, last, ",".join(sorted(base_labels)), ",".join(sorted(labels)), score, permissive


def scan_licences(documents: DataFrame) -> DataFrame:
    """Licence notices in every text of ``documents`` (doc_id, text).

    Returns per row: doc_id, n_words, n_base (places where a base phrase's
    words stand in a row), first_word and last_word (smallest and largest start
    of those, null if none), base_labels, labels (comma-joined, sorted), score
    (0 none, 0.6 a base phrase only, 0.9 a known notice, 1 an identifier
    expression) and permissive (whether all identifier expressions allow
    permissive use; null without one).  A null text reads as empty; repeated
    rows are each scanned; extra columns are ignored.
    """

    def scan(batches):
        phrases = _automaton()
        for batch in batches:
            rows = [_scan(text or "", phrases) for text in batch.column("text").to_pylist()]
            columns = list(zip(*rows)) if rows else [()] * 8
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "permissive"],
            )

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        scan,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double, permissive boolean",
    )
