"""License tags and notices in documents.

One Aho-Corasick automaton over normalised words finds notice phrases and the
tags that introduce a licence expression; a shunting-yard parser evaluates the
expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
from pyspark.sql import DataFrame

from voltbill.llm.frames import map_texts

# Phrases that name a license family.
FAMILY_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Notices that name one license, by its public identifier in lower case.
NOTICE_PHRASES = {
    "apache license version 2 0": "apache-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "isc license": "isc",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by nc sa 4 0": "cc-by-nc-sa-4.0",
    "cc by nd 4 0": "cc-by-nd-4.0",
    "all rights reserved": "proprietary",
    # From the texts of notices that are often pasted without their titles.
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under the apache license version 2 0": "apache-2.0",
    "either version 2 of the license or at your option any later version": "gpl-2.0",
    "either version 3 of the license or at your option any later version": "gpl-3.0",
}

# The words of the tag that introduces an expression such as "MIT OR Apache-2.0".
TAG_PHRASE = "spdx license identifier"
_TAG = re.compile(rb"spdx[^0-9a-z\x80-\xff]+license[^0-9a-z\x80-\xff]+identifier[\x20\t]*:?([^\n]*)")

# How freely a text under the license may be used, from 0 to 1; by longest prefix.
OPENNESS = {
    "mit": 1.0, "isc": 1.0, "bsd": 1.0, "apache": 1.0, "cc0": 1.0, "unlicense": 1.0, "0bsd": 1.0, "zlib": 1.0,
    "cc-by": 0.9, "mpl": 0.7, "epl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.6, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.1, "proprietary": 0.0,
}
UNKNOWN_OPENNESS = 0.5

# All ASCII but digits and lower-case letters parts words.
_PARTING = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else 32 for c in range(256))
_LEXEMES = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def openness(license_id: str) -> float:
    """How freely texts under one license may be used; unknown ones get the middle."""
    for size in range(len(license_id), 0, -1):
        if license_id[:size] in OPENNESS:
            return OPENNESS[license_id[:size]]
    return UNKNOWN_OPENNESS


def parse_expression(text: str) -> tuple[set[str], float] | None:
    """The licenses in an expression, and how freely it lets a text be used.

    ``or`` offers the better of two licenses, ``and`` binds to the worse, and
    ``with`` adds an exception to the license before it.  Names are lower-cased.
    What follows a complete expression is ignored.  None if none can be read.
    """
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> bool:
        operator = operators.pop()
        if operator == "(" or len(values) < 2:
            return False
        (right, b), (left, a) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, a))
        else:
            values.append((left | right, max(a, b) if operator == "or" else min(a, b)))
        return True

    expect_name = True
    for word in _LEXEMES.findall(text.lower()):
        if word == "(" and expect_name:
            operators.append(word)
        elif word == ")" and not expect_name:
            while operators and operators[-1] != "(":
                if not apply():
                    return None
            if not operators:
                break
            operators.pop()
        elif word in _BINDS and not expect_name:
            while operators and operators[-1] != "(" and _BINDS[operators[-1]] >= _BINDS[word]:
                if not apply():
                    return None
            operators.append(word)
            expect_name = True
        elif expect_name and word not in _BINDS and word not in "()":
            values.append(({word.rstrip(".-")}, openness(word)))
            expect_name = False
        else:
            break
    while operators:
        if not apply():
            return None
    return values[0] if len(values) == 1 else None


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrases, kind in ((FAMILY_PHRASES, "family"), (NOTICE_PHRASES, "notice"), ({TAG_PHRASE: ""}, "tag")):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (kind, label, len(phrase) + 1))
    found.make_automaton()
    return found


def scan(texts: Iterable[bytes]) -> Iterator[tuple]:
    """Words, family notices and licenses of each text; see ``scan_licenses``."""
    automaton = _automaton()
    for text in texts:
        lowered = text.lower()
        words = lowered.translate(_PARTING).split()
        tape = f" {b' '.join(words).decode('latin-1')} "
        starts: list[int] = []
        families: set[str] = set()
        labels: set[str] = set()
        tagged = False
        for end, (kind, label, size) in automaton.iter(tape):
            if kind == "family":
                starts.append(end - size)
                families.add(label)
            elif kind == "notice":
                labels.add(label)
            else:
                tagged = True
        terms = [openness(label) for label in labels | families]
        if tagged:
            for match in _TAG.finditer(lowered):
                if parsed := parse_expression(match[1].decode("utf-8", "replace")):
                    labels |= parsed[0]
                    terms.append(parsed[1])
        first, last = (tape.count(" ", 0, at) for at in (min(starts), max(starts))) if starts else (None, None)
        yield (
            len(words), len(starts), first, last,
            ",".join(sorted(families)), ",".join(sorted(labels | families)), min(terms, default=UNKNOWN_OPENNESS),
        )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """License notices in each row of ``docs``.

    Returns ``id_col``, ``n_words``, ``n_base`` (places where a family phrase
    stands), ``first_word`` and ``last_word`` (the word numbers, from 0, where
    the first and last of them start; null without any), ``base_labels`` (the
    families), ``labels`` (with single licenses from notices and tagged
    expressions), both sorted and comma-joined, and ``score``: how freely the
    most restrictive notice lets the text be used, 0.5 if unknown.  A null text
    counts as empty.  Other columns are ignored.
    """
    return map_texts(
        docs, scan,
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
        id_col,
    )
