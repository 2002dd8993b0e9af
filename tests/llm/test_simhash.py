import random
from itertools import combinations

import xxhash

from voltbill.llm import simhash


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows):
    prints = [(i, slow_fingerprint(t)) for i, t in rows]
    parent = list(range(len(rows)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in combinations(range(len(rows)), 2):
        if (prints[a][1] ^ prints[b][1]).bit_count() <= 4:
            parent[root(a)] = root(b)
    least = {}
    for k, (i, _) in enumerate(prints):
        least[root(k)] = min(least.get(root(k), i), i, key=lambda x: (x is None, x or 0))
    return sorted(((i, f"{p:016x}", least[root(k)]) for k, (i, p) in enumerate(prints)), key=str)


def made_up_rows():
    r = random.Random(3)
    words = [f"w{k}" for k in range(300)] + ["É", "İ", "ẞ"]
    rows = [(None, "alone " * 9), (1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "oNE"), (5, "one two"), (5, "one two")]
    for base in range(25):
        text = [r.choice(words) for _ in range(r.choice([3, 40, 400]))]
        for copy in range(6):
            own = list(text)
            for _ in range(copy):
                own[r.randrange(len(own))] = r.choice(words)
            rows.append((100 + base * 10 + copy, " ".join(own)))
    return rows


def test_groups_equal_those_of_all_pairs(docs):
    rows = made_up_rows()
    found = simhash.near_duplicates(docs(*rows)).collect()
    assert sorted(map(tuple, found), key=str) == slow_groups(rows)


def test_shard_search_connects_what_is_close():
    r = random.Random(5)
    centres = [r.getrandbits(64) for _ in range(6)]
    points = list({c ^ sum(1 << b for b in r.sample(range(64), r.randrange(9))) for c in centres for _ in range(80)})
    signed = [p - (1 << 64) if p >> 63 else p for p in points]

    def components(edges):
        parent = {p: p for p in signed}

        def root(p):
            while parent[p] != p:
                p = parent[p]
            return p

        for a, b in edges:
            parent[root(a)] = root(b)
        return {frozenset(q for q in signed if root(q) == root(p)) for p in signed}

    close = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert components(simhash.shard_links(signed, 4)) == components(close)


def test_large_shards_are_split(docs, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 3)
    rows = made_up_rows()
    found = simhash.near_duplicates(docs(*rows)).collect()
    assert sorted(map(tuple, found), key=str) == slow_groups(rows)


def test_one_row_of_each_group_stays(docs):
    rows = made_up_rows()
    frame = docs(*rows)
    kept = simhash.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted({g for _, _, g in slow_groups(rows)}, key=str)
    assert simhash.drop_near_duplicates(docs()).count() == 0
