"""Phrases whose words stand together more often than their parts would suggest, counted by sorting suffixes.

The words that follow each place of a text, up to the longest phrase, are its suffix. Suffixes are sent to the
task of their leading words and sorted there by a quicksort that splits them in three by one word at a time. Those
equal in their first words form a part, whose size is that phrase's count, and parts that are too small are left
unsorted. Two counts of all texts beforehand, of words and of word pairs, tell which suffixes can matter at all.
The second one also gives the suffixes of two words, so that a pair is not sent again from each text that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalforge.llm.common import text_bytes
from signalforge.session import materialize
from signalforge.sources.tables import read_table

MOST_WORDS = 4
BYTES_AT_ONCE = 1 << 23
WORDS_PER_BUCKET = 2_000_000
#: Size of a filter of codes. With more frequent codes than bits it lets more rows through, and results stay the same.
FILTER_BITS = 1 << 27
_BITS_PER_ROW = 1 << 15
#: Breaks become newlines, tabs become spaces and A to Z lower case; no other byte changes.
_READ = bytes.maketrans(b".,;:!?\n\v\f\r\t" + bytes(range(65, 91)), b"\n" * 10 + b" " + bytes(range(97, 123)))
#: Gives two words another place in the filter of pairs than the same words in reverse.
_FACTOR = 3
_BREAK = 1


class Words:
    """Consecutive words of texts in one language: ``names`` of distinct words, and their place there for each word.

    A break between pieces of text has place 1, and no word has place 0.
    """

    def __init__(self, lang: str, texts: list[bytes]):
        known, found = {b"": 0, b"\n": _BREAK}, []
        place = known.setdefault
        for text in texts:  # one at a time: only distinct words of a block are held
            parts = text.translate(_READ).replace(b"\n", b" \n ").split(b" ")
            found += [np.array([place(w, len(known)) for w in parts], np.int32), [_BREAK]]
        places = np.concatenate([*found, [_BREAK] * MOST_WORDS]).astype(np.int64)
        self.lang, self.names, self.places = lang, list(known), places[places > 0]

    def codes(self) -> np.ndarray:
        """A 32-bit code of each distinct word, other ones in other languages. A few words share theirs."""
        seed = xxhash.xxh32_intdigest(self.lang)
        return np.array([xxhash.xxh32_intdigest(name, seed) for name in self.names], np.uint64)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[Words]:
    for rows in batches:
        for lang, texts in rows.groupby("lang")["text"]:
            block, size = [], 0
            for text in texts:
                if block and size + len(text) > BYTES_AT_ONCE:
                    yield Words(lang, block)
                    block, size = [], 0
                block.append(text)
                size += len(text)
            yield Words(lang, block)


def _filter_of(codes: DataFrame) -> np.ndarray:
    """A bit for each possible code of column ``code`` modulo ``FILTER_BITS``, as bytes of eight bits."""
    place = F.pmod("code", F.lit(FILTER_BITS))
    row, bit = F.floor(place / _BITS_PER_ROW).alias("row"), F.pmod(place, F.lit(_BITS_PER_ROW)).alias("bit")
    bits = np.zeros((FILTER_BITS // _BITS_PER_ROW, _BITS_PER_ROW // 8), np.uint8)
    for found in codes.select(row, bit).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        bits[found.row] = np.frombuffer(found.bits, np.uint8)
    return bits.ravel()


def _has(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes & np.uint64(FILTER_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_words(texts: DataFrame) -> DataFrame:
    """(``lang``, ``phrase``, ``code``, ``n``) of each distinct word of ``texts`` (``lang``, ``text`` as bytes)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in _read(batches):
            n = np.bincount(words.places, minlength=len(words.names))
            yield pd.DataFrame({"lang": words.lang, "phrase": words.names, "code": words.codes().view(np.int64), "n": n})[2:].astype({"lang": object})

    counted = texts.mapInPandas(count, "lang string, phrase binary, code long, n long")
    return counted.groupBy("lang", "phrase", "code").agg(F.sum("n").alias("n"))


def shared_codes(words: DataFrame, min_count: int) -> DataFrame:
    """Each ``code`` that a word of ``min_count`` occurrences shares with another word of ``words``."""
    users = words.groupBy("code").agg(F.count("*").alias("users"), F.max("n").alias("n"))
    return users.where((F.col("users") > 1) & (F.col("n") >= min_count)).select("code")


def frequent_pairs(texts: DataFrame, frequent_words: np.ndarray, min_count: int) -> DataFrame:
    """(``first``, ``second``, ``n``): the codes of word pairs that occur ``min_count`` times. Words of one code count as one."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent_words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in _read(batches):
            codes = words.codes()
            usable = _has(sent.value, codes)
            usable[:2] = False
            places = words.places
            both = usable[places[:-1]] & usable[places[1:]]
            pairs, n = np.unique(codes[places[:-1][both]] << 32 | codes[places[1:][both]], return_counts=True)
            yield pd.DataFrame({"pair": pairs.view(np.int64), "n": n})

    counted = texts.mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return counted.select(F.shiftrightunsigned("pair", 32).alias("first"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("second"), "n")


def named_pairs(pairs: DataFrame, words: DataFrame, shared: DataFrame) -> DataFrame:
    """(``lang``, ``phrase``, ``n``) of ``pairs`` of ``words``, without words that the filter of ``shared`` codes lets through."""
    place = F.pmod("code", F.lit(FILTER_BITS)).alias("place")
    clear = words.select("lang", "phrase", "code", place).join(shared.select(place).distinct(), "place", "left_anti")
    first = clear.select("lang", F.col("code").alias("first"), F.col("phrase").cast("string").alias("left"))
    second = clear.select(F.col("code").alias("second"), F.col("phrase").cast("string").alias("right"))
    return pairs.join(first, "first").join(second, "second").select("lang", F.concat_ws(" ", "left", "right").cast("binary").alias("phrase"), "n")


def suffixes(texts: DataFrame, frequent_words: np.ndarray, pairs: np.ndarray, shared: np.ndarray) -> DataFrame:
    """(``lang``, ``phrase``, ``n``): suffixes of three words and more as far as all their pairs may be frequent, and such
    pairs with a word of a ``shared`` code, which :func:`named_pairs` leaves out. Equal ones of a block of texts are one row."""
    sent_words, sent_pairs, sent_shared = map(texts.sparkSession.sparkContext.broadcast, (frequent_words, pairs, shared))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in _read(batches):
            codes, places = words.codes(), words.places
            usable = _has(sent_words.value, codes)
            usable[:2] = False
            joined = usable[places[:-1]] & usable[places[1:]]
            joined[joined] = _has(sent_pairs.value, codes[places[:-1][joined]] * _FACTOR + codes[places[1:][joined]])
            start = np.flatnonzero(joined)
            columns, going = [places[start], places[start + 1]], np.ones(len(start), bool)
            unclear = _has(sent_shared.value, codes)
            unclear = unclear[columns[0]] | unclear[columns[1]]
            yield _merged(words, [column[unclear] for column in columns])
            for k in range(2, MOST_WORDS):
                going[going] = joined[start[going] + k - 1]
                columns.append(np.where(going, places[start + k], 0))
            long = columns[2] > 0
            yield _merged(words, [column[long] for column in columns])

    return texts.mapInPandas(cut, "lang string, phrase binary, n long")


def _merged(words: Words, columns: list[np.ndarray]) -> pd.DataFrame:
    """Distinct rows of ``columns``, places of words, as phrases with their number. Place 0 is no word."""
    row = columns[0]
    for column in columns[1:]:
        row = np.unique(row << 32 | column, return_inverse=True)[1]
    _, first, n = np.unique(row, return_index=True, return_counts=True)
    names = np.array(words.names, object)
    # The name of place 0 is empty, and no word ends in a space.
    phrases = [b" ".join(row).rstrip(b" ") for row in zip(*(names[column[first]] for column in columns))]
    return pd.DataFrame({"lang": words.lang, "phrase": phrases, "n": n}).astype({"lang": object})


def equal_parts(suffixes: np.ndarray, n: np.ndarray, shortest: int, least: int) -> Iterator[tuple[int, int, int]]:
    """(row, words, size) for each group of ``suffixes`` that are equal in their first words, if they number ``least``.

    Suffixes are rows of numbers, 0 after their last word, and each counts ``n`` times. The rows of a part are split by
    the word at one depth: less than that of a middle row, equal, or greater. Only equal ones go a word deeper. A part
    of less than ``least`` can't hold a group of that size, so it is left as it is.
    """
    waiting = [(np.arange(len(suffixes)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if not len(rows) or n[rows].sum() < least:
            continue
        words = suffixes[rows, depth]
        middle = words[len(words) // 2]
        waiting += [(rows[words < middle], depth), (rows[words > middle], depth)]
        equal = rows[words == middle]
        if middle and (size := int(n[equal].sum())) >= least:
            if depth + 1 >= shortest:
                yield int(equal[0]), depth + 1, size
            if depth + 1 < suffixes.shape[1]:
                waiting.append((equal, depth + 1))


def count_phrases(suffixes: DataFrame, min_count: int, buckets: int) -> DataFrame:
    """(``lang``, ``phrase``, ``n``) of the phrases of two words and more that occur ``min_count`` times.

    Suffixes go by their first three words, so a pair that is everywhere is spread over the words that follow it, and
    pairs have rows of their own. Equal suffixes are merged before they are sorted.
    """
    pair = F.size(F.split("phrase", " ")) == 2
    bucket = F.pmod(F.xxhash64("lang", F.substring_index("phrase", " ", 3)), F.lit(buckets)) * 2 + pair.cast("int")
    dealt = suffixes.withColumn("phrase", F.col("phrase").cast("string")).withColumn("bucket", bucket).repartition("lang", "bucket")
    merged = dealt.groupBy("lang", "bucket", "phrase").agg(F.sum("n").alias("n"))

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        names, places = [phrase.split(" ") for phrase in rows["phrase"]], {}
        table = np.zeros((len(names), max(map(len, names))), np.int64)
        for row, words in enumerate(names):
            table[row, : len(words)] = [places.setdefault(w, len(places) + 1) for w in words]
        found = equal_parts(table, rows["n"].to_numpy(), min(3, table.shape[1]), min_count)
        return pd.DataFrame([(rows["lang"].iloc[0], " ".join(names[row][:length]), size) for row, length, size in found], columns=["lang", "phrase", "n"], dtype=object)

    return merged.groupBy("lang", "bucket").applyInPandas(sort, "lang string, phrase string, n long")


def score_phrases(counts: DataFrame) -> DataFrame:
    """``a``, ``l``, ``r`` and ``score`` of each phrase of two words and more in ``counts`` (``lang``, ``phrase``, ``n``).

    ``counts`` also has every part of a phrase. A phrase is cut in two where that gives the lowest score,
    2,000,000 times its count over the sum of its parts' counts, rounded down; the first such cut of equals.
    """
    words = F.split("phrase", " ")
    cuts = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where("size(words) > 1")
    cuts = cuts.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
    for side, part in (("l", F.expr("slice(words, 1, k)")), ("r", F.expr("slice(words, k + 1, size(words))"))):
        cuts = cuts.withColumn("part", F.array_join(part, " ")).join(counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias(side)), ["lang", "part"])
    score = F.expr("(CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0))) DIV CAST(l + r AS DECIMAL(19, 0))").alias("score")
    lowest = F.min(F.struct(score, "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covered_phrases(counts: DataFrame, percent: int) -> DataFrame:
    """(``lang``, ``phrase``) of those that stand inside a longer phrase at least ``percent`` of the time."""
    words = F.split("phrase", " ").alias("words")
    longer = counts.select("lang", "n", words).where("size(words) > 2").withColumn("length", F.explode(F.expr("sequence(2, size(words) - 1)")))
    inner = longer.withColumn("at", F.explode(F.expr("sequence(1, size(words) - length + 1)"))).select("lang", F.expr("array_join(slice(words, at, length), ' ')").alias("phrase"), "n")
    most = inner.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    return most.join(counts, ["lang", "phrase"]).where(F.col("most") * 100 >= F.col("n") * percent).select("lang", "phrase")


def collocations(texts: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 30, covered_percent: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to four words in each language: ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l``
    and ``r`` (counts of its parts), ``n`` (words of the language) and ``score``, as :func:`score_phrases` defines it.

    Words are lower-cased from A to Z and end at spaces and tabs; phrases also at ``. , ; : ! ?`` and line ends. A phrase
    needs ``min_count`` occurrences, and is left out if a longer one holds ``covered_percent`` of them. Equal scores go by
    count, then by phrase. A null language is ``und``, null and empty texts have no words, repeated rows count each time.
    """
    read = texts.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), text_bytes(F.col(text)).alias("text"))
    words = materialize(count_words(read))
    totals = materialize(words.groupBy("lang").agg(F.sum("n").alias("n")))
    frequent = words.where(F.col("n") >= min_count)
    frequent_words = _filter_of(frequent)
    shared = materialize(shared_codes(words, min_count))
    pairs = materialize(frequent_pairs(read, frequent_words, min_count))
    pair_codes = pairs.select((F.col("first") * _FACTOR + F.col("second")).alias("code"))
    buckets = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // WORDS_PER_BUCKET
    sorted_later = suffixes(read, frequent_words, _filter_of(pair_codes), _filter_of(shared)).unionByName(named_pairs(pairs, frequent, shared))
    phrases = materialize(count_phrases(sorted_later, min_count, buckets))
    counts = phrases.unionByName(frequent.select("lang", F.col("phrase").cast("string").alias("phrase"), "n"))
    kept = score_phrases(counts).join(covered_phrases(phrases, covered_percent), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
