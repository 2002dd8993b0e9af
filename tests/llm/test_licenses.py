import re

import pytest

from voltbill.llm import licenses


def slow_scan(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    found = []
    for phrase, label in phrases.items():
        own = phrase.encode().split()
        found += [(k, label) for k in range(len(words)) if words[k : k + len(own)] == own]
    at = [k for k, _ in found]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


TEXTS = [
    None, "", "MIT License", "mit-license, mit license mit LICENSE", "permit license", "Émit license", "the mit license apache license",
    "GNU General\nPublic  License v3. Apache License, Version 2.0", "x" * 50_000 + " mit license", "MIT_License2", "mit É license",
    "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause\nmit license",
]


def test_base_columns_equal_a_plain_search(docs):
    found = {r.doc_id: tuple(r)[1:6] for r in licenses.scan_licenses(docs(*enumerate(TEXTS))).collect()}
    assert found == {k: slow_scan(t) for k, t in enumerate(TEXTS)}


def test_names_end_at_punctuation_and_notices_need_no_title(docs):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = ["SPDX-License-Identifier: MIT,Apache-2.0\nmit license", 'x = "SPDX-License-Identifier: MIT"', notice]
    assert [r.labels for r in licenses.scan_licenses(docs(*enumerate(texts))).orderBy("doc_id").collect()] == ["mit"] * 3


def test_labels_hold_notices_and_expressions(docs):
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs(*enumerate(TEXTS), (None, "isc license"))).collect()}
    assert rows[11].labels == "bsd-3-clause,gpl-2.0-only,mit"
    assert rows[7].labels == "apache,apache-2.0,gpl"
    assert rows[None].labels == "isc"
    assert (rows[0].labels, rows[0].score) == ("", 0.5)


@pytest.mark.parametrize(
    ("text", "names", "score"),
    [
        ("MIT", {"mit"}, 1.0), ("MIT OR GPL-3.0", {"mit", "gpl-3.0"}, 1.0), ("MIT AND GPL-3.0 */", {"mit", "gpl-3.0"}, 0.4),
        ("GPL-2.0 WITH Classpath-exception-2.0 OR AGPL-3.0", {"gpl-2.0", "agpl-3.0"}, 0.4),
        ("MIT OR GPL-3.0 AND AGPL-3.0", {"mit", "gpl-3.0", "agpl-3.0"}, 1.0),
        ("(MIT OR GPL-3.0) AND AGPL-3.0", {"mit", "gpl-3.0", "agpl-3.0"}, 0.3),
    ],
)
def test_expressions(text, names, score):
    assert licenses.parse_expression(text) == (names, score)


@pytest.mark.parametrize("text", ["", "OR", "(MIT", "MIT OR", "()", "AND MIT", ")"])
def test_broken_expressions(text):
    assert licenses.parse_expression(text) is None
