import random
import zlib

from voltbill.llm import toxicity


def made_up_texts(n=1200):
    """Texts of invented words; some contain invented insults, and are labelled toxic."""
    r = random.Random(8)
    words = ["".join(r.choices("bdfgklmnprst", k=2)) + r.choice("aeiou") * 2 + r.choice("xyz") for _ in range(400)]
    rows = []
    for k in range(n):
        text = r.choices(words, k=60)
        toxic = k % 5 == 0
        if toxic:
            text.insert(r.randrange(60), r.choice(["gronkel", "Blaffert" + r.choice(["en", "ig", "ung", "s"])]))
        rows.append((k, " ".join(text), int(toxic)))
    return rows


def test_scores_tell_held_out_texts_apart(spark, docs):
    rows = made_up_texts()
    frame = docs(*[(k, t) for k, t, _ in rows], (None, "no id"), (5000, None), (5001, ""))
    labels = spark.createDataFrame([(k, y) for k, _, y in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    grammar = toxicity.learn_grammar(frame, toxicity.outside_fold(labels))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, grammar).collect()}
    assert len(scores) == len(rows) + 3
    held_out = [(scores[k] >= toxicity.REJECT_FROM, y) for k, _, y in rows if zlib.crc32(str(k).encode()) % 4 == 2]
    assert len(held_out) > 200
    assert sum(found == bool(y) for found, y in held_out) / len(held_out) > 0.97
    assert scores[5000] == scores[5001] < toxicity.REJECT_FROM
    kept = toxicity.drop_toxic(frame, grammar)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, s in scores.items() if s < toxicity.REJECT_FROM}


def test_clauses_carry_their_own_weight():
    grammar = toxicity.Grammar(frozenset({"gronkel$"}))
    texts = ["you gronkel", "a gronkel", "never a gronkel", "he said gronkel", "a stone. you", "i will hurt you", ""]
    aimed, plain, negated, reported, none, threat, empty = grammar.scores(t.encode() for t in texts)
    assert aimed > plain > negated >= reported > none == empty
    assert threat > none


def test_without_labels_there_are_no_insults(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.learn_grammar(docs((1, "text")), labels).stems == frozenset()
    assert toxicity.score_toxicity(docs(), toxicity.Grammar(frozenset())).count() == 0
