"""Quality rules on repetition, symbols and how well a public vocabulary fits a text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltbill.llm.byte_bpe import PATTERN, Encoder, MergeTable
from voltbill.llm.frames import map_texts
from voltbill.session import bounded_broadcast, stage

SYMBOLS = b"#*$%&|<>"
_LONG_SPACE = re.compile(r"\s{50000}")
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
WINDOW_WORDS = 3

# Measures of a text's tokens.  Each language's band reaches this many
# interquartile ranges to both sides of its quartiles.
MEASURES = ("chars_per_token", "fallback_share", "entropy")
BAND_RANGES = 3.0
# No band is narrower than this to each side, so that uniform corpora keep their texts.
LEAST_MARGIN = {"chars_per_token": 0.1, "fallback_share": 0.05, "entropy": 0.08}

# Bands of up to this many languages go to every task; beyond that, texts are dealt by language.
MOST_LANGUAGES = 10_000


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated windows.

    Words are parted by ASCII white space.  A line repeats if it has a word and
    equals an earlier line.  A word counts as repeated if it lies in a run of
    three words that occurs twice or more in the text.
    """
    words = text.split()
    solid = b"".join(words)
    chars = len(solid.decode("utf-8", "replace"))
    symbols = len(solid) - len(solid.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(words), chars, symbols, len(lines) - len(set(lines)), _repeated_words(words)


def _repeated_words(words: list[bytes]) -> int:
    if len(words) <= WINDOW_WORDS:
        return 0
    numbers: dict[bytes, int] = {}
    windows = ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    for shift in range(1, WINDOW_WORDS):
        if shift > 1 and len(words) > 2_000_000:  # keep the numbers of windows within 64 bits
            windows = np.unique(windows, return_inverse=True)[1]
        windows = windows[:-1] * len(numbers) + ids[shift:]
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice)
    return int(np.count_nonzero(np.convolve(starts, np.ones(WINDOW_WORDS, np.int64))))


class Fertility:
    """Measures how a vocabulary splits texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.patient = ranks, None
        self.quick = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.partial = np.zeros(max(ranks.values()) + 1, bool)
        self.partial[[rank for token, rank in ranks.items() if not _is_text(token)]] = True

    def encode(self, text: str) -> list[int]:
        """The ids of a text.

        The library's own splitting fails on very long white space, so such a text is
        encoded by merge replay, which gives the same ids.
        """
        if not _LONG_SPACE.search(text):
            return self.quick(text)
        self.patient = self.patient or Encoder(MergeTable(self.ranks))
        return next(self.patient.encode([text]))

    def measure(self, text: bytes) -> tuple[float, float, float]:
        """Characters per token, the share of tokens that are pieces of a
        character, and the tokens' entropy as a share of the most possible."""
        decoded = text.decode("utf-8", "replace")
        ids = np.array(self.encode(decoded), np.int64)
        n = len(ids)
        if n < 2:
            return float(len(decoded)), 0.0, 1.0
        order = np.sort(ids)
        counts = np.diff(np.flatnonzero(np.concatenate([[True], order[1:] != order[:-1], [True]])))
        entropy = np.log2(n) - (counts * np.log2(counts)).sum() / n
        return len(decoded) / n, float(np.count_nonzero(self.partial[ids]) / n), float(entropy / np.log2(n))


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


def quality(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Judge each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Returns ``doc_id``, the counts of ``text_counts``, ``base_failed`` (too few
    words, or too many of them repeated), the token ``MEASURES`` and ``kept``:
    false if the base rules fail or a measure lies outside its language's band.
    Bands are worked out from all texts of a language that pass the base rules.
    Null texts count as empty and fail; a null language is one of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def rows(texts: Iterable[bytes]) -> Iterator[tuple]:
        fertility = Fertility(shared.value)
        return ((*text_counts(text), *fertility.measure(text)) for text in texts)

    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    keyed = docs.select(F.struct("doc_id", F.coalesce("lang", F.lit("")).alias("lang")).alias("own"), "text")
    schema = ", ".join([*(f"{c} long" for c in columns), *(f"{m} double" for m in MEASURES)])
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    measured = stage(
        map_texts(keyed, rows, schema, "own").select("own.*", *columns, failed.alias("base_failed"), *MEASURES),
        "measures",
    )
    quartiles = measured.where("not base_failed").groupBy("lang").agg(
        *[F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_q") for m in MEASURES]
    )
    quartiles = bounded_broadcast(quartiles, MOST_LANGUAGES)
    inside = F.lit(True)
    for m in MEASURES:
        low, high = F.col(f"{m}_q")[0], F.col(f"{m}_q")[1]
        margin = F.greatest(BAND_RANGES * (high - low), F.lit(LEAST_MARGIN[m]))
        inside = inside & F.col(m).between(low - margin, high + margin)
    return measured.join(quartiles, "lang", "left").select(
        "doc_id", *columns, "base_failed", *MEASURES, (~F.col("base_failed") & inside).alias("kept")
    )
