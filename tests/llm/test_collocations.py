import random
import re
from collections import Counter

import pytest

from voltbill.llm import collocations


def slow_collocations(rows, max_words=3, least=10, top=2000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = tuple(re.findall("[^ \t]+", piece))
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, words[i : i + size]) for i in range(len(words) - size + 1))
    kept = []
    candidates = {p: n for p, n in counts.items() if n >= least and len(p[1]) > 1}
    longest = Counter()
    for (lang, words), n in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = lang, words[i : i + size]
                longest[inner] = max(longest[inner], n)
    for (lang, words), a in candidates.items():
        if 100 * longest[lang, words] < 50 * a:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[lang, words[:k]], counts[lang, words[k:]]
                cuts.append((1000000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            kept.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(kept):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.fixture(scope="module")
def made_up_rows():
    r = random.Random(21)
    words = ["the", "of", "Cat", "sat", "New", "York", "city", "É", "x\x00", "a\x1cb"] + [f"w{k}" for k in range(30)]
    rows = [("en", None), (None, ""), ("en", " . \t ;"), ("fr", "one two " * 40)]
    for _ in range(400):
        text = []
        while len(text) < r.randrange(60):
            text += r.choice([["new", "york", "city"], ["Sat", "on"], [r.choice(words)], [r.choice(words)]])
            text[-1] += r.choice(["", "", "", "", ".", ", ", "\n", "\r\n", "\t"])
        rows.append((r.choice(["en", "de", "und", None]), " ".join(text)))
    return rows


@pytest.mark.parametrize("shard_words", [50, 1 << 20])
def test_phrases_equal_those_of_a_plain_count(spark, made_up_rows, monkeypatch, shard_words):
    monkeypatch.setattr(collocations, "_SHARD_WORDS", shard_words)
    docs = spark.createDataFrame(made_up_rows, "lang string, text string")
    found = collocations.collocations(docs).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == slow_collocations(made_up_rows)


def test_longer_phrases_and_short_lists(spark, made_up_rows):
    docs = spark.createDataFrame(made_up_rows, "lang string, text string")
    found = collocations.collocations(docs, max_words=4, min_count=5, top=7).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == slow_collocations(made_up_rows, 4, 5, 7)


def test_no_rows_and_very_long_texts(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
    rows = [("en", "a b " * 600_000), ("en", " ".join(f"w{i}" for i in range(400_000)))]
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert sorted((r["phrase"], r["a"]) for r in found) == [("a b a", 599_999), ("b a b", 599_999)]
