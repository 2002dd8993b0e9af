import random

from voltbill.llm import string_tiling


def slow_tiles(a, b, least):
    """Greedy string tiling by comparing all positions."""
    free_a, free_b, total = [True] * len(a), [True] * len(b), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and free_a[i + n] and free_b[j + n] and a[i + n] == b[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return total
        total += n
        free_a[i : i + n], free_b[j : j + n] = [False] * n, [False] * n


def test_tiles_cover_as_much_as_those_of_all_positions():
    r = random.Random(4)
    for _ in range(60):
        a = [r.randrange(1, 5) for _ in range(r.randrange(1, 30))]
        b = a[10:] + a[:10] + [r.randrange(1, 5) for _ in range(r.randrange(9))]
        tiles = string_tiling.greedy_tiles(string_tiling._Tokens(a), string_tiling._Tokens(b), 3)
        assert all(a[i : i + n] == b[j : j + n] for i, j, n in tiles)
        assert len({k for i, _, n in tiles for k in range(i, i + n)}) == sum(n for _, _, n in tiles)
        assert abs(sum(n for _, _, n in tiles) - slow_tiles(a, b, 3)) <= 3  # ties may fall differently


def test_reordered_passages_are_found(spark, docs):
    passage = " ".join(f"word{k}" for k in range(24))
    first, second = passage.split()[:12], passage.split()[12:]
    benchmark = spark.createDataFrame([(7, passage), (7, passage), (8, "too short"), (9, None), (10, "")], "item_id int, text string")
    filler = " ".join(f"other{k}" for k in range(3000))
    frame = docs(
        (1, f"{filler} {passage.upper()}! {filler}"), (2, " ".join([*second, "x", *first])), (3, " ".join(passage.split()[::2])),
        (4, None), (5, ""), (6, "too short"), (2, " ".join([*second, "x", *first])), (None, passage), (8, filler),
    )
    found = string_tiling.contaminated(frame, benchmark).collect()
    assert sorted(((r.doc_id, r.item_id, r.coverage, r.tiles) for r in found), key=str) == [
        (1, 7, 1.0, 1), (2, 7, 1.0, 2), (2, 7, 1.0, 2), (None, 7, 1.0, 1)
    ]
    kept = string_tiling.drop_contaminated(frame, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 8]
    assert kept.columns == frame.columns
    assert string_tiling.contaminated(frame, benchmark.limit(0)).count() == 0


def test_blocks_of_the_benchmark_give_the_same_result(spark, docs, monkeypatch):
    passages = [(k, " ".join(f"p{k}w{j}" for j in range(12))) for k in range(20)]
    benchmark = spark.createDataFrame(passages, "item_id int, text string")
    frame = docs(*[(k, f"before {t} after") for k, t in passages])
    monkeypatch.setattr(string_tiling, "BLOCK_WORDS", 50)
    found = string_tiling.contaminated(frame, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(20)]
