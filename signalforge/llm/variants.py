"""Spelling variants: words one letter apart, and the much commoner word that each of them stands for.

Near words are found by exact signatures. One changed letter leaves two of a word's three sections as they
are, and changes the letters of the third, seen as a set of (letter, how many before it), in two places at
most. That set is cut into three parts, so one part is equal in both words. It and the two whole sections
make a signature, near words share at least one, and each pair that does is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from signalforge.llm.common import text_bytes
from signalforge.session import materialize

#: Differences between the letter sets of near words, and so many parts of the set less one.
MOST_DIFFERENCES = 2
WORDS_AT_ONCE = 1 << 19


def count_words(texts: DataFrame, text: str = "text", min_length: int = 7) -> DataFrame:
    """(``word``, ``n``) for runs of at least ``min_length`` Latin letters; A to Z are lower-cased, others stay."""
    letters = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def rows_of(seen: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series(list(seen), dtype=object), "n": list(seen.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for rows in batches:
            for one in rows["text"]:
                seen.update(letters.findall(one.lower().decode()))
                if len(seen) > WORDS_AT_ONCE:
                    yield rows_of(seen)
                    seen = Counter()
        yield rows_of(seen)

    whole = texts.select(text_bytes(F.col(text)).alias("text"))
    return whole.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_parts(letters: str) -> list[str]:
    """The set of (letter, how many of it came before) of some letters, cut into one part more than may differ."""
    parts, before, times = [""] * (MOST_DIFFERENCES + 1), "", 0
    for letter in sorted(letters):
        times = times + 1 if letter == before else 0
        before = letter
        parts[(ord(letter) + times) % len(parts)] += letter
    return parts


def signatures(word: str) -> list[int]:
    """Numbers of which two words one letter apart share at least one; others seldom do.

    A longer and a shorter near word are cut at the same places only if both go by the shorter one's length,
    so each word is cut by its own length and by one less.
    """
    found = []
    for length in (len(word) - 1, len(word)):
        outer = length // 3
        inner, last = length - outer, len(word) - outer
        for side, same, changed in ((0, word[:inner], word[inner:]), (1, word[:outer] + " " + word[last:], word[outer:last]), (2, word[len(word) - inner :], word[: len(word) - inner])):
            for k, part in enumerate(letter_parts(changed)):
                found.append(xxhash.xxh64_intdigest(f"{length} {side} {k} {same} {part}") - 2**63)
    return found


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``n``, ``near``, ``near_n``): both directions of each pair of ``words`` exactly one inserted, deleted or
    replaced letter apart. ``words`` has distinct ``word`` of three letters or more, and ``n``."""

    @pandas_udf("array<long>")
    def signed(column: pd.Series) -> pd.Series:
        return pd.Series([signatures(word) for word in column], dtype=object)

    signed_words = words.select("word", "n", F.explode(signed("word")).alias("signature"))
    other = signed_words.select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = signed_words.join(other, "signature").where("word < near AND levenshtein(word, near, 1) = 1").drop("signature").distinct()
    one_way = materialize(pairs)
    return one_way.unionByName(one_way.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): the end of the chain of ``form`` from each ``word``. Chains have no rings, as counts grow
    along them. Each round doubles the steps taken, so a few are enough."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(roots.select("root"), "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(texts: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2, commoner: int = 10) -> DataFrame:
    """Every word of ``texts`` that has ``min_length`` letters and occurs ``min_count`` times: ``word``, ``form``, ``root``, ``n``,
    ``n_near`` and ``form_n``.

    ``form`` is the commonest of the ``n_near`` words one letter apart, the first in code-point order of equals, if it
    is at least ``commoner`` times as common; else null. ``root`` is where following forms ends, the word itself
    without one. Null and empty texts have no words, repeated rows count each time, other columns are ignored.
    """
    words = materialize(count_words(texts, text, min_length).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = F.expr(f"-best.less >= {commoner} * n")
    forms = materialize(near.select("word", "n_near", F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")))
    found = words.join(forms, "word", "left").join(last_forms(forms.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
