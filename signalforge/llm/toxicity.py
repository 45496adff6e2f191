"""Toxicity scores from a weighted lexicon that is learned from labelled texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from signalforge.llm.common import bounded_sample, held_out
from signalforge.sources.tables import read_table

LABELLED_ROWS = 20_000
LEXICON_SIZE = 2_000
STEM_LENGTHS = range(4, 9)
#: Standard errors by which a term's log odds must exceed ``LEAST_WEIGHT`` to enter the lexicon.
CERTAINTY = 3.0
LEAST_WEIGHT = 1.0
#: Phrases in which words of the lexicon are harmless.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "white trash bag", "pathetic fallacy", "sore loser rule", "pond scum")

#: Letters of other scripts, and digits, that are drawn like these Latin letters; and characters without width.
HOMOGLYPHS = {
    "a": "аαɑ4", "b": "Ьв8", "c": "сϲ", "d": "ԁ", "e": "еєε3", "g": "ɡ", "h": "һ", "i": "іιı1", "j": "ј", "k": "кκ",
    "m": "м", "n": "п", "o": "оοσ0", "p": "рρ", "q": "ԛ", "s": "ѕ5", "t": "тτ7", "u": "υ", "v": "ν", "w": "ԝω", "x": "хχ", "y": "уγ",
}
WIDTHLESS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
LATIN = {c: latin for latin, drawn in HOMOGLYPHS.items() for c in drawn} | dict.fromkeys(WIDTHLESS, "")
LOOKALIKE = re.compile(f"[{''.join(LATIN)}]")
#: Signs count as letters only where a word goes on after them.
SIGN = re.compile(r"[@$!](?=\w)")
SIGN_LETTERS = {"@": "a", "$": "s", "!": "i"}
WORD = re.compile(r"[^\W_]+")


def fold(text: str | None) -> str:
    """A text in lower case, with look-alike letters, digits and signs read as the letters they stand for."""
    lettered = SIGN.sub(lambda m: SIGN_LETTERS[m[0]], (text or "").lower())
    return LOOKALIKE.sub(lambda m: LATIN[m[0]], lettered)


def terms(folded: str) -> set[str]:
    """What the lexicon may hold of a text: beginnings of words (`` idio``) and whole words (`` idiot ``)."""
    own = set(WORD.findall(folded))
    return {f" {w[:k]}" for w in own for k in STEM_LENGTHS if k <= len(w)} | {f" {w} " for w in own}


class Lexicon:
    """Weighted terms in an Aho-Corasick automaton, with the curve that turns a weight per length into a score."""

    def __init__(self, weights: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS, slope: float = 1.0, offset: float = -2.0):
        self.weights, self.exceptions, self.slope, self.offset = weights, tuple(exceptions), slope, offset
        self.automaton = ahocorasick.Automaton()
        for term in {t.strip() for t in weights}:
            self.automaton.add_word(term, (len(term), weights.get(f" {term}", 0.0), weights.get(f" {term} ", 0.0)))
        for phrase in filter(None, map(fold, self.exceptions)):
            self.automaton.add_word(phrase, (len(phrase), 0.0, None))
        self.automaton.make_automaton()

    def __reduce__(self):
        return Lexicon, (self.weights, self.exceptions, self.slope, self.offset)

    def density(self, text: str | None) -> float:
        """Weight of the toxic words, the heaviest term of each counted once, over the fourth root of the text's length."""
        if not len(self.automaton):
            return 0.0
        folded = f" {fold(text)} "
        found: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (length, beginning, whole) in self.automaton.iter(folded):
            start = end - length + 1
            if folded[start - 1].isalnum():
                continue
            if whole is None:
                harmless.append((start, end))
                continue
            weight = beginning if folded[end + 1].isalnum() else max(beginning, whole)
            if weight > found.get(start, 0.0):
                found[start] = weight
        for start, end in harmless:
            for k in [k for k in found if start <= k <= end]:
                del found[k]
        return sum(found.values()) / folded.count(" ") ** 0.25

    def score(self, text: str | None) -> float:
        """Calibrated probability that the text is toxic."""
        return float(1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * math.log1p(self.density(text)) + self.offset)))))


def _fit_curve(densities: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over log densities, by Newton's method with a slight pull to zero."""
    x, line = np.column_stack([np.log1p(densities), np.ones(len(densities))]), np.zeros(2)
    for _ in range(30):
        odds = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (toxic - odds) - 0.1 * line
        line = line + np.linalg.solve((x * (odds * (1 - odds))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return float(max(line[0], 0.0)), float(line[1])


def fit_lexicon(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", most: int = LABELLED_ROWS, exceptions: Iterable[str] = EXCEPTIONS) -> Lexicon:
    """Learn a lexicon from at most ``most`` labelled rows, picked by the hash of their key.

    A term's weight is the lower bound of its log odds between toxic and clean texts, counted once per
    text, copies of a text counting once. Four fifths of the sample give the weights and the rest the
    curve, so chance terms do not flatter it. Without labelled rows nothing is toxic.
    """
    marked = labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).where("toxic is not null")
    marks = bounded_sample(marked, "key", most).dropDuplicates(["key"])
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(marks), "key")
    texts = texts.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(5)))

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for rows in batches:
            for t, label in zip(rows["text"], rows["toxic"]):
                counts[int(label > 0)].update({"", *terms(fold(t))})
        yield pd.DataFrame([(t, counts[1][t], counts[0][t]) for t in counts[1]], columns=["term", "toxic", "clean"])
        yield pd.DataFrame([(t, 0, n) for t, n in counts[0].items() if t not in counts[1]], columns=["term", "toxic", "clean"])

    distinct = texts.where("part > 0").dropDuplicates(["text"])
    counted = distinct.select("text", "toxic").mapInPandas(count_terms, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 2 or term = ''")
    totals = counted.where("term = ''").first()
    if totals is None:
        return Lexicon({}, exceptions)
    weight = F.expr(
        f"""ln((toxic + 0.5) / ({totals.toxic} - toxic + 0.5)) - ln((clean + 0.5) / ({totals.clean} - clean + 0.5))
        - {CERTAINTY} * sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))"""
    )
    chosen = counted.where("term != ''").withColumn("weight", weight).where(F.col("weight") >= LEAST_WEIGHT)
    weights = {r.term: r.weight for r in chosen.orderBy(F.desc(F.col("weight") * F.col("toxic")), "term").limit(LEXICON_SIZE).collect()}
    lexicon = Lexicon(weights, exceptions)
    apart = texts.where("part = 0").select("toxic", density(F.col("text"), lexicon).alias("density")).collect()
    if len({r.toxic > 0 for r in apart}) < 2:
        return lexicon
    curve = _fit_curve(np.array([r.density for r in apart]), np.array([float(r.toxic > 0) for r in apart]))
    return Lexicon(weights, exceptions, *curve)


def density(text: Column, lexicon: Lexicon) -> Column:
    """Lexicon weight per length of a text column."""

    @pandas_udf("double")
    def compute(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.density, na_action=None).astype("float64")

    return compute(text)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Probability that a text column is toxic; null and empty texts get that of a text without toxic words."""

    @pandas_udf("double")
    def compute(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.score, na_action=None).astype("float64")

    return compute(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths; ``held_out`` marks the last fifth."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    lexicon = fit_lexicon(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
