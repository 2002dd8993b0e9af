import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from voltbill.llm import periodic_runs


def slow_runs(words, least=12):
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i >= q and j - i + q >= least:
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def found_runs(words, least=12):
    ids = np.array(words, np.int64)
    return [tuple(r) for r in periodic_runs.find_runs(ids, least).tolist()]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 12))
def test_runs_equal_those_of_every_period(words, least):
    assert found_runs(words, max(2, least)) == slow_runs(words, max(2, least))


def test_runs_of_planted_repetitions():
    r = random.Random(8)
    for _ in range(150):
        words = [r.randrange(r.choice([3, 30, 3000])) for _ in range(r.randrange(300))]
        for _ in range(r.randrange(4)):
            period = [r.randrange(3000) for _ in range(r.randrange(1, 40))]
            part = (period * r.randrange(2, 6))[: r.randrange(2 * len(period), 6 * len(period) + 1)]
            at = r.randrange(len(words) + 1)
            words[at:at] = part
        assert found_runs(words) == slow_runs(words)


def test_the_grammar_spells_the_text():
    r = random.Random(9)
    for _ in range(50):
        ids = np.array([r.randrange(4) for _ in range(r.randrange(1, 200))])
        rules, left = periodic_runs.replace_pairs(ids)
        base = int(ids.max()) + 1

        def spell(symbol):
            return [symbol] if symbol < base else [w for part in rules[symbol - base] for w in spell(part)]

        assert [w for symbol in left for w in spell(symbol)] == ids.tolist()
        pairs = [p for p in zip(left, left[1:]) if p[0] != p[1]]
        assert len(set(pairs)) == len(pairs)


def test_texts_and_odd_rows(docs):
    rows = [(1, "so it goes " * 5), (2, None), (3, " \n"), (None, "one two"), (5, "é\x0b" * 12 + "end"), (5, "é " * 12 + "end")]
    found = {(r["doc_id"], r["collapsed"], tuple(map(tuple, r["runs"]))) for r in periodic_runs.periodic_runs(docs(*rows)).collect()}
    assert found == {
        (1, "so it goes", ((0, 15, 3),)), (2, "", ()), (3, "", ()), (None, "one two", ()), (5, "é end", ((0, 12, 1),)),
    }
    assert periodic_runs.periodic_runs(docs()).count() == 0


def test_very_long_texts():
    once = found_runs(list(range(300_000)))
    assert once == [] and found_runs(list(range(70_000)) * 3) == [(0, 210_000, 70_000)]
    assert found_runs([7] * 200_000) == [(0, 200_000, 1)]
