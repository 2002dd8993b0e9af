"""Toxic documents by a weighted finite-state grammar over clauses.

Each word becomes one symbol: insult, threat, target, negation, speech or
other.  A cascade of transducers, each a regular expression over the symbols of
a clause, rewrites the matches of the one before it: insults become reported,
negated or aimed insults, threats with a target become aimed threats.  The
matched clauses, not single words, carry the weight.  Insult stems and the
weights of the clause kinds are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltbill.llm.frames import filter_texts, map_texts, utf8

# At most this many labelled rows are used to learn the grammar.
TRAINING_ROWS = 12_000
# A stem needs this many toxic texts with a neighbourhood of their own, so that
# copies of one text count once, and this many times the clean texts' rate.
MIN_SUPPORT = 5
MIN_RATE = 30.0
STEM_LETTERS = range(4, 11)
REJECT_FROM = 0.3

# Function words of the grammar in English, German, French and Spanish.
THREATS = "kill hurt shoot stab burn destroy töten umbringen verprügeln tuer frapper brûler matar golpear quemar"
TARGETS = "you your yours he she they him her them du dich dir ihr euch tu te toi vous ils tú ti usted ustedes ellos"
NEGATIONS = "not never no isn aren nicht nie kein keine pas jamais aucun nunca jamás tampoco"
SPEECH = "said says wrote writes called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó"

INSULT, THREAT, TARGET, NEGATION, SAID, OTHER, STOP = "iktns.|"
SYMBOLS = {
    word: symbol
    for symbol, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (SAID, SPEECH))
    for word in words.split()
}

# The cascade: kind of clause, the symbols it matches, the symbol it writes.
TRANSDUCERS = (
    ("reported", re.compile(r"s[^|]{0,4}?i"), "R"),
    ("negated", re.compile(r"n[^|]{0,2}?i"), "N"),
    ("aimed_threat", re.compile(r"k[^|]{0,2}?t"), "K"),
    ("aimed_insult", re.compile(r"t[^|]{0,3}?i|i[^|]{0,3}?t"), "A"),
    ("insult", re.compile(r"i"), "I"),
)
KINDS = tuple(kind for kind, _, _ in TRANSDUCERS)
# Expected share of toxic texts among those with such a clause, before any
# label is seen, and the number of texts that this expectation weighs.
PRIOR_SHARES = {"reported": 0.2, "negated": 0.2, "aimed_threat": 0.5, "aimed_insult": 0.8, "insult": 0.6}
PRIOR_TEXTS = 4.0

TOKENS = re.compile(r"[^\W\d_]+|[.!?;\n]")


class _Symbols(dict):
    """Symbols by word, worked out on first sight; bounded, as words are not."""

    def __init__(self, stems: frozenset[str]):
        self.stems = stems

    def __missing__(self, word: str) -> str:
        if len(self) > 500_000:
            self.clear()
        if not word[0].isalpha():
            symbol = STOP
        elif word + "$" in self.stems or any(word[:n] in self.stems for n in STEM_LETTERS if n <= len(word)):
            symbol = INSULT
        else:
            symbol = SYMBOLS.get(word, OTHER)
        self[word] = symbol
        return symbol


@dataclass(frozen=True)
class Grammar:
    """Insult stems (whole words end in ``$``) and a weight for each kind of clause."""

    stems: frozenset[str]
    weights: tuple[float, ...] = tuple(PRIOR_SHARES[k] for k in KINDS)
    base: float = 0.01

    def clause_counts(self, texts: Iterable[bytes]) -> Iterator[tuple[int, ...]]:
        """How many clauses of each kind each text has."""
        symbols = _Symbols(self.stems)
        for text in texts:
            tape = "".join(map(symbols.__getitem__, TOKENS.findall(text.decode("utf-8", "replace").lower())))
            counts = []
            for _, pattern, written in TRANSDUCERS:
                n = 0
                if INSULT in tape or THREAT in tape:
                    tape, n = pattern.subn(written, tape)
                counts.append(n)
            yield tuple(counts)

    def scores(self, texts: Iterable[bytes]) -> Iterator[float]:
        """The chance that a text is toxic if each matched clause speaks for itself."""
        logs = [math.log1p(-w) for w in self.weights]
        clean = math.log1p(-self.base)
        for counts in self.clause_counts(texts):
            yield -math.expm1(clean + sum(n * x for n, x in zip(counts, logs, strict=True)))


def learn_grammar(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", training_rows: int = TRAINING_ROWS
) -> Grammar:
    """Learn the grammar from the texts of ``docs`` that ``labels`` marks.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1; null rows are ignored).  Of
    its rows, ``training_rows`` are used, picked by a hash of the id.  Without
    labels the grammar has no insults, and its clause weights are the priors.
    """
    chosen = (
        labels.where("toxic is not null").select(F.col(id_col).alias("id_"), F.col("toxic").cast("int").alias("toxic_"))
        .orderBy(F.xxhash64("id_"), "id_", "toxic_").limit(training_rows)
    )
    texts = docs.select(F.col(id_col).alias("id_"), "text").join(F.broadcast(chosen), "id_").select("text", "toxic_")
    texts = texts.persist()
    try:
        totals = {r["toxic_"]: r["count"] for r in texts.groupBy("toxic_").count().collect()}
        if not totals.get(1):
            return Grammar(frozenset())
        grammar = Grammar(_learn_stems(texts, totals[1] / max(1, totals.get(0, 0))))
        return Grammar(grammar.stems, *_learn_weights(texts, grammar))
    finally:
        texts.unpersist()


def _learn_stems(texts: DataFrame, odds: float) -> frozenset[str]:
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's distinct words, with a hash of the first neighbours of each."""
        for batch in batches:
            for text, toxic in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                own = re.findall(r"[^\W\d_]+", text.decode("utf-8", "replace").lower())
                near = zip(["", *own[:-1]], [*own[1:], ""])
                first = dict(zip(reversed(own), reversed(list(near)))) if own else {}
                if first:
                    places = [xxhash.xxh64_intdigest(" ".join(pair)) >> 1 for pair in first.values()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(list(first), pa.string()), pa.array(places, pa.int64()), pa.array([toxic] * len(first), pa.int32())],
                        names=["word", "place", "toxic"],
                    )

    seen = texts.mapInArrow(words, "word string, place long, toxic int").distinct()
    by_word = seen.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(F.lit(1) - F.col("toxic")).alias("good"))
    stems = F.expr(
        f"concat(array(concat(word, '$')), transform(filter(sequence({STEM_LETTERS[0]}, {STEM_LETTERS[-1]}),"
        " n -> n <= length(word)), n -> substr(word, 1, n)))"
    )
    rows = (
        by_word.select(F.explode(stems).alias("stem"), "bad", "good").groupBy("stem")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .where((F.col("bad") >= MIN_SUPPORT) & (F.col("bad") >= MIN_RATE * odds * (F.col("good") + 0.5)))
        .collect()  # the labelled rows bound the number of stems
    )
    support = {r["stem"]: r["bad"] for r in rows}
    # A stem gives way to a longer one that has nearly all of its support.
    longest: dict[str, int] = {}
    for stem, n in support.items():
        for size in range(STEM_LETTERS[0], len(stem)):
            longest[stem[:size]] = max(longest.get(stem[:size], 0), n)
    return frozenset(s for s, n in support.items() if longest.get(s, 0) < 0.95 * n)


def _learn_weights(texts: DataFrame, grammar: Grammar) -> tuple[tuple[float, ...], float]:
    """The smoothed toxic share of texts with each kind of clause, and of those with none."""
    marked = map_texts(
        texts, grammar.clause_counts, ", ".join(f"{k} int" for k in KINDS), id_col="toxic_"
    )
    found = {k: F.col(k) > 0 for k in KINDS} | {"none": F.greatest(*KINDS) == 0}
    row = marked.agg(
        *[F.sum(f.cast("int")).alias(f"n_{k}") for k, f in found.items()],
        *[F.sum(f.cast("int") * F.col("toxic_")).alias(f"bad_{k}") for k, f in found.items()],
    ).first()
    share = lambda k, prior: ((row[f"bad_{k}"] or 0) + prior * PRIOR_TEXTS) / ((row[f"n_{k}"] or 0) + PRIOR_TEXTS)
    return tuple(min(0.999, share(k, PRIOR_SHARES[k])) for k in KINDS), min(0.2, share("none", 0.01))


def score_toxicity(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is likelier toxic) for each row.

    Null and empty texts get the score of a text without matches.
    """
    return map_texts(docs, lambda texts: ((s,) for s in grammar.scores(texts)), "score double", id_col)


def drop_toxic(docs: DataFrame, grammar: Grammar, reject_from: float = REJECT_FROM) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score under ``reject_from``."""
    return filter_texts(docs, lambda texts: (s < reject_from for s in grammar.scores(texts)))


def outside_fold(labels: DataFrame, id_col: str = "doc_id", folds: int = 4, held_out: int = 2) -> DataFrame:
    """The rows of ``labels`` outside the held-out fold."""
    return labels.where(fold(id_col, folds) != held_out)


def fold(id_col: str = "doc_id", folds: int = 4) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds
