import random

import tiktoken

from voltbill.llm import byte_bpe

PIECES = ["a", "b", " ", "  ", "\n", "\t", "\r", "é", "the", " the", "aa", "\x1c", "\x85", "　", "\xa0", " ", "1", "²",
          "'s", "'", "😀", "́", "!!!", "中", "ing", "​", "THE", "<|endoftext|>"]


def test_ids_equal_those_of_the_published_tokenizer(docs):
    r = random.Random(1)
    texts = ["".join(r.choices(PIECES, k=r.randrange(60))) for _ in range(3000)] + ["a" * 3000, " " * 400 + "x", None]
    ranks = byte_bpe.read_ranks()
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs(*enumerate(texts)), ranks, with_decoded=True)
    rows = encoded.collect()
    assert {row.doc_id: row.token_ids for row in rows} == {i: own.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {row.doc_id: bytes(row.decoded).decode() for row in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert byte_bpe.encode_texts(docs(), ranks).count() == 0


def test_merges_that_make_an_earlier_pair():
    # Merging "ab" makes the pair "ab" + "a", whose rank is lower.
    tokens = [bytes([b]) for b in range(256)] + [b"aba", b"ab", b"bb"]
    ranks = {t: i for i, t in enumerate(tokens)}
    own = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    r = random.Random(2)
    words = ["".join(r.choices("ab", k=r.randrange(1, 12))) for _ in range(500)]
    found = byte_bpe.replay_merges([w.encode() for w in words], byte_bpe.MergeTable(ranks))
    assert found == [own.encode_ordinary(w) for w in words]
