import random
from itertools import combinations

import pytest

from voltbill.llm import ngram_join


def slow_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def slow_groups(rows):
    sets = [slow_set(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            parent[root(a)] = root(b)
    least = {}
    for k, (i, _) in enumerate(rows):
        least[root(k)] = min(least.get(root(k), i), i, key=lambda x: (x is None, x or 0))
    return sorted(((i, len(sets[k]), least[root(k)]) for k, (i, _) in enumerate(rows)), key=str)


def made_up_rows():
    r = random.Random(11)
    words = [f"w{k}" for k in range(200)] + ["É", "İ", "a b"]
    passage = [r.choice(words) for _ in range(30)]
    rows = [(None, "alone " * 9), (1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "oNE"), (5, "one two"), (5, "one two")]
    for base in range(30):
        text = [r.choice(words) for _ in range(r.choice([3, 6, 40, 300]))]
        if base % 3 == 0:
            text[len(text) // 2 : len(text) // 2] = passage
        for copy in range(8):
            own = list(text)
            for _ in range(copy // 2 + (copy > 5) * len(own) // 40):
                own[r.randrange(len(own))] = r.choice(words)
            rows.append((100 + base * 10 + copy, " ".join(own)))
    return rows


def test_groups_equal_those_of_all_pairs(docs):
    rows = made_up_rows()
    found = ngram_join.similar_documents(docs(*rows)).collect()
    assert sorted(map(tuple, found), key=str) == slow_groups(rows)


def test_groups_survive_small_slices_and_cells(docs, monkeypatch):
    monkeypatch.setattr(ngram_join, "_SLICE_SETS", 3)
    monkeypatch.setattr(ngram_join, "_CELL_SETS", 5)
    r = random.Random(4)
    text = [f"w{r.randrange(500)}" for _ in range(120)]
    rows = []
    for i in range(40):
        own = list(text)
        for _ in range(r.randrange(4)):
            own[r.randrange(len(own))] = "edit%d" % r.randrange(9)
        rows.append((i, " ".join(own)))
    found = ngram_join.similar_documents(docs(*rows)).collect()
    assert sorted(map(tuple, found), key=str) == slow_groups(rows)


def test_a_text_in_blocks_has_the_same_ngrams(monkeypatch):
    text = " ".join(f"w{i % 700}" for i in range(5000)).encode()
    whole = ngram_join.shingle_set(text)
    monkeypatch.setattr(ngram_join, "_TEXT_BLOCK", 100)
    assert (ngram_join.shingle_set(text) == whole).all() and len(whole) == 700


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_words(docs, rows):
    assert [tuple(r) for r in ngram_join.similar_documents(docs(*rows)).orderBy("doc_id").collect()] == [(i, 0, i) for i, _ in rows]


def test_a_very_long_text_and_its_near_copy(docs):
    words = [f"w{i}" for i in range(300_000)]
    edited = words[:150_000] + ["edit"] + words[150_000:]
    found = ngram_join.similar_documents(docs((1, " ".join(words)), (2, " ".join(edited)), (3, "x " * 500_000))).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {1: 1, 2: 1, 3: 3}
