"""Language identification: averaged embeddings of hashed subwords under a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window

from signalforge.llm.common import held_out
from signalforge.sources.tables import read_table

BUCKETS = 4096
UNKNOWN = "und"
#: Labelled rows of each language that the model learns from, so that a rare language counts like a common one.
ROWS_PER_LANGUAGE = 1000
LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
BYTES_AT_ONCE = 1 << 20
#: Confidence that is never rejected. Below one half, so that texts in two languages pass.
MOST_NEEDED = 0.4


def subword_shares(text: str | None) -> np.ndarray | None:
    """Share of each hash bucket among the three-byte pieces of the text's words; None without a letter.

    Case is folded and everything but letters separates words; pieces reach over one word's edge, so
    beginnings and ends of words count as such.
    """
    if not text or not any(map(str.isalpha, text)):
        return None
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY) + b" ", dtype=np.uint8)
    counts = np.zeros(BUCKETS)
    for k in range(0, len(raw) - 2, BYTES_AT_ONCE):
        part = raw[k : k + BYTES_AT_ONCE + 2].astype(np.uint32)
        first, middle, last = part[:-2], part[1:-1], part[2:]
        codes = (first << 16 | middle << 8 | last)[middle != 32]
        counts += np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    return (counts / max(counts.sum(), 1)).astype(np.float32)


def packed_shares(shares: np.ndarray) -> bytes:
    """The buckets that occur and their shares: a short text has few of them."""
    found = np.flatnonzero(shares)
    return found.astype(np.uint16).tobytes() + shares[found].tobytes()


def unpack_shares(packed: bytes, into: np.ndarray) -> None:
    """Write what :func:`packed_shares` gave into a row of zeros."""
    count = len(packed) // 6
    into[np.frombuffer(packed, np.uint16, count)] = np.frombuffer(packed, np.float32, count, 2 * count)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` and ``bias`` give a language's logit from subword shares, already scaled to calibrated confidence."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    least_confidence: float

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Likeliest language, its probability, and whether the text is accepted as a language at all."""
        shares = subword_shares(text)
        if shares is None or not self.languages:
            return UNKNOWN, 0.0, False
        odds = _softmax((shares @ self.weights + self.bias)[None])[0]
        best = int(odds.argmax())
        return self.languages[best], float(odds[best]), bool(odds[best] >= self.least_confidence)


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def train(shares: np.ndarray, labels: np.ndarray, languages: list[str], size: int = 16, epochs: int = 40, rate: float = 0.5) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent, then calibrate on every fifth row.

    One temperature is chosen by likelihood on the rows set apart. The rejection limit is the confidence
    that all but one in a thousand of the rightly classified ones reach, ``MOST_NEEDED`` at most.
    """
    random = np.random.default_rng(0)
    apart = np.arange(len(labels)) % 5 == 4 if len(labels) >= 50 else np.zeros(len(labels), bool)
    learned, y = np.flatnonzero(~apart), np.eye(len(languages), dtype=np.float32)[labels]
    embed = random.normal(0, 0.1, (shares.shape[1], size)).astype(np.float32)
    output, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    parameters = [embed, output, bias]
    squares = [np.full_like(p, 1e-6) for p in parameters]
    for _ in range(epochs):
        for rows in np.array_split(learned[random.permutation(len(learned))], max(1, len(learned) // 64)):
            x = shares[rows]
            hidden = x @ embed
            error = (_softmax(hidden @ output + bias) - y[rows]) / len(rows)
            slopes = [x.T @ (error @ output.T), hidden.T @ error, error.sum(axis=0)]
            for p, square, slope in zip(parameters, squares, slopes):
                square += slope * slope
                p -= rate * slope / np.sqrt(square)
    weights = embed @ output
    check, truth = (shares[apart], labels[apart]) if apart.any() else (shares, labels)
    logits, rows = check @ weights + bias, np.arange(len(truth))
    loss = {t: -np.log(_softmax(logits / t)[rows, truth] + 1e-12).mean() for t in np.geomspace(0.25, 8, 21)}
    temperature = min(loss, key=loss.get)
    odds = _softmax(logits / temperature)
    right = odds.max(axis=1)[odds.argmax(axis=1) == truth]
    limit = min(MOST_NEEDED, float(np.quantile(right, 0.001))) if len(right) else MOST_NEEDED
    return LanguageModel(languages, weights / temperature, bias / temperature, limit)


def sample_of_each(rows: DataFrame, key: str, group: str, most: int) -> DataFrame:
    """Rows of at most ``most`` keys of each group, picked by the hash of the key, so every run picks the same ones.

    Keys of large groups are thinned out by their hash first, to about twice ``most``; only what is left is ranked.
    """
    keys = rows.where(F.col(key).isNotNull() & F.col(group).isNotNull()).select(key, group)
    hashed = F.xxhash64(F.col(key))
    sizes = keys.groupBy(group).agg(F.count_distinct(key).alias("size"))
    few = keys.join(F.broadcast(sizes), group).where(F.pmod(hashed, F.lit(1 << 30)) * F.col("size") <= F.lit(float(1 << 30)) * (2 * most + 20)).select(key, group).distinct()
    rank = F.row_number().over(Window.partitionBy(group).orderBy(hashed, key))
    picked = few.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")
    return rows.join(F.broadcast(picked), [key, group], "left_semi")


def fit_language_model(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", most: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``most`` labelled rows of each language, picked by the hash of their key; whole texts are read.

    Only subword shares reach the driver, packed, so its memory is bounded by ``most`` for each language. Rows without a
    label or a letter teach nothing; without any such row every text is rejected.
    """

    @pandas_udf("binary")
    def shares_of(texts: pd.Series) -> pd.Series:
        return pd.Series([None if (s := subword_shares(t)) is None else packed_shares(s) for t in texts], dtype=object)

    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    sample = sample_of_each(labelled, "key", "language", most)
    rows = sorted(sample.select("key", "language", shares_of("text").alias("shares")).where("shares is not null").collect())
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    languages = sorted({r.language for r in rows})
    shares = np.zeros((len(rows), BUCKETS), np.float32)
    for row, into in zip(rows, shares):
        unpack_shares(row.shares, into)
    return train(shares, np.array([languages.index(r.language) for r in rows]), languages)


def detected(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language``, ``score`` (0 to 1) and ``accepted`` for a text column.

    Texts that are null or have no letter are ``und`` with score 0, and rejected.
    """

    @pandas_udf("language string, score double, accepted boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.classify(t) for t in texts], columns=["language", "score", "accepted"])

    return classify(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the other third."""
    docs = read_table(spark, tables_dir, "documents")
    apart = held_out(F.col("doc_id"), 3, 1)
    model = fit_language_model(docs.where(~apart))
    found = docs.select("doc_id", apart.alias("held_out"), detected(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")
