import random

from voltbill.llm import byte_bpe, token_fertility


def slow_counts(text):
    words = text.split()
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split(b"\n") if line.split()]
    return (
        len(words), sum(len(w.decode()) for w in words), sum(text.count(bytes([c])) for c in b"#*$%&|<>"),
        sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated),
    )


def test_counts_equal_plain_ones():
    texts = ["", " \n ", "a b c a b c", "a a a a", "a b c d a b c", "é\u3000x #*$ %&|<>\n\n é\né\n é", "x y\nx y\n x y", "a b c"]
    for text in texts:
        assert token_fertility.text_counts(text.encode()) == slow_counts(text.encode())


def test_texts_outside_their_language_band_go(docs):
    words = "the house stands near river and people walk along with their dogs every morning before work starts again".split()
    r = random.Random(7)
    usual = [(k, " ".join(r.choices(words, k=90))) for k in range(40)]
    odd = [(100, " ".join(f"x{j}%%%q#{j * j}zz" for j in range(70))), (101, None), (102, "short"), (103, "same words here " * 40)]
    ranks = byte_bpe.read_ranks()
    found = {r.doc_id: r for r in token_fertility.quality(docs(*usual, *odd), ranks).collect()}
    assert {k for k, row in found.items() if row.base_failed} == {101, 102, 103}
    assert not found[100].base_failed and not found[100].kept
    assert all(found[k].kept for k, _ in usual)
    assert token_fertility.quality(docs(), ranks).count() == 0


def test_very_long_white_space():
    measure = token_fertility.Fertility(byte_bpe.read_ranks())
    assert measure.encode("a" + " " * 60_000 + "b") == measure.quick("a" + " " * 60_000 + "b")
    assert measure.measure(b" " * 1_000_000)[0] >= 1
