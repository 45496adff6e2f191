"""Log-likelihood of texts under a class-based bigram model whose classes are found by exchange."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalforge.llm.common import held_out, text_bytes
from signalforge.session import materialize
from signalforge.sources.tables import read_table

#: Words that the exchange moves one by one; endings that stand for all other words meanwhile; classes.
WORDS, ENDINGS, CLASSES = 800, 200, 32
ENDING_BYTES = 3
#: Commonest words, whose counts and classes every task holds; those of all others are joined.
SHARED_WORDS = 100_000
TOKENS_AT_ONCE = 1 << 20
SMOOTHING = 0.5
#: Added to the class of a token whose word is still to be joined.
RARE = 128
#: End of a text, counted as a token of its own. No word is empty.
END = b""


@dataclass(frozen=True)
class FirstClasses:
    """Classes found by exchange: of the commonest words, of the commonest endings, and of all other words.

    ``log_near[c, k]`` is how likely a word of class k stands before one of class c, and ``log_near[CLASSES + c, k]``
    how likely after one.
    """

    words: dict[bytes, int]
    endings: dict[bytes, int]
    rest: int
    log_near: np.ndarray

    def of(self, word: bytes) -> int:
        return self.words[word] if word in self.words else self.endings.get(word[-ENDING_BYTES:], self.rest)


def count_words(docs: DataFrame) -> DataFrame:
    """(``word``, ``n``) over all texts, summed in each task first; the end of each text counts as ``END``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for rows in batches:
            for text in rows["text"]:
                seen.update(text.lower().split())
            seen[END] += len(rows)
            if len(seen) > TOKENS_AT_ONCE:
                yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                seen = Counter()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def exchange(pairs: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Class of each item: items move one at a time to the class that gives the class bigrams most likelihood.

    ``pairs[i, j]`` counts how often item j follows item i. Stops when a sweep moves nothing.
    """

    def gain(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    own = np.arange(len(pairs)) % classes
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member
    steps = member.T @ after
    each = np.arange(classes)
    for _ in range(sweeps):
        moved = False
        for item in range(len(pairs)):
            if not (after[item].any() or before[item].any()):
                continue
            old, self_pairs = own[item], pairs[item, item]
            follows, precedes = after[item].copy(), before[item].copy()
            follows[old] -= self_pairs
            precedes[old] -= self_pairs
            steps[old] -= follows
            steps[:, old] -= precedes
            steps[old, old] -= self_pairs
            base, diagonal = gain(steps), steps[each, each]
            better = (gain(steps + follows) - base).sum(axis=1) + (gain(steps + precedes[:, None]) - base).sum(axis=0)
            better += gain(diagonal + follows + precedes + self_pairs) + gain(diagonal) - gain(diagonal + follows) - gain(diagonal + precedes)
            left, right = steps.sum(axis=1), steps.sum(axis=0)
            better -= gain(left + follows.sum() + self_pairs) - gain(left) + gain(right + precedes.sum() + self_pairs) - gain(right)
            new = int(better.argmax()) if better.max() > better[old] + 1e-6 else old
            steps[new] += follows
            steps[:, new] += precedes
            steps[new, new] += self_pairs
            if new != old:
                moved, own[item] = True, new
                for table, column in ((after, pairs[:, item]), (before, pairs[item])):
                    table[:, old] -= column
                    table[:, new] += column
        if not moved:
            break
    return own


def count_pairs(docs: DataFrame, items: dict[bytes, int], endings: dict[bytes, int], size: int) -> np.ndarray:
    """How often each item follows each other one, over all texts; a text follows the end of another."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, waiting = np.zeros(size * size, np.int64), []
        rest = size - 1

        def add() -> None:
            nonlocal total
            own = np.array(waiting, np.int64)
            total += np.bincount(own[:-1] * size + own[1:], minlength=size * size)

        waiting.append(items[END])
        for rows in batches:
            for text in rows["text"]:
                waiting += [items[w] if w in items else endings.get(w[-ENDING_BYTES:], rest) for w in text.lower().split()]
                waiting.append(items[END])
                if len(waiting) > TOKENS_AT_ONCE:
                    add()
                    waiting = [items[END]]
        add()
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"pair": filled, "n": total[filled]})

    counted = docs.select("text").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return pairs.reshape(size, size)


def first_classes(training: DataFrame, counted: DataFrame) -> FirstClasses:
    """Cluster the commonest words and endings by exchange. Only tables of fixed size reach the driver."""
    commonest = [bytes(r.word) for r in counted.where(F.col("word") != F.lit(END)).orderBy(F.desc("n"), "word").limit(WORDS - 1).collect()]
    items = {w: k for k, w in enumerate([END, *commonest])}
    named = counted.sparkSession.createDataFrame([(bytearray(w),) for w in items], "word binary")
    ending = F.expr(f"substring(word, greatest(length(word) - {ENDING_BYTES} + 1, 1), {ENDING_BYTES})")
    groups = counted.join(F.broadcast(named), "word", "left_anti").groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"))
    endings = {bytes(r.ending): WORDS + k for k, r in enumerate(groups.orderBy(F.desc("n"), "ending").limit(ENDINGS).collect())}
    pairs = count_pairs(training, items, endings, WORDS + ENDINGS + 1)
    own = exchange(pairs, CLASSES)
    member = np.eye(CLASSES)[own]
    steps = member.T @ pairs @ member
    near = []
    for table in (steps, steps.T):
        share = (table.sum(axis=0) + SMOOTHING) / (table.sum() + SMOOTHING * CLASSES)
        near.append(np.log((table + share) / (table.sum(axis=1, keepdims=True) + 1)).T)
    return FirstClasses({w: int(own[k]) for w, k in items.items()}, {e: int(own[k]) for e, k in endings.items()}, int(own[-1]), np.concatenate(near))


def count_neighbours(docs: DataFrame, first: FirstClasses) -> DataFrame:
    """(``word``, ``near``): neighbours of every word that the exchange did not move itself, as packed longs.

    A long is ``n * 2 * CLASSES + c`` for n times before a word of class c, or after one of class ``c - CLASSES``.
    Each task sums up first, and a word's counts travel together, which keeps the shuffle small.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, tokens = {END: 0}, [0]

        def counts() -> pd.DataFrame:
            own, moved = np.array(tokens, np.int64), np.array([w not in first.words for w in numbers])
            classes = np.array([first.of(w) for w in numbers], np.int64)[own]
            before, after = own[:-1] * 2 * CLASSES + classes[1:], own[1:] * 2 * CLASSES + CLASSES + classes[:-1]
            codes, n = np.unique(np.concatenate([before[moved[own[:-1]]], after[moved[own[1:]]]]), return_counts=True)
            packed = (n * 2 * CLASSES + codes % (2 * CLASSES)).astype(np.int64).tobytes()
            ends = 8 * np.searchsorted(codes // (2 * CLASSES), np.arange(len(numbers)), side="right")
            parts = [(w, packed[a:b]) for w, a, b in zip(numbers, [0, *ends.tolist()], ends.tolist()) if b > a]
            return pd.DataFrame(parts, columns=["word", "near"])

        for rows in batches:
            for text in rows["text"]:
                tokens += [numbers.setdefault(w, len(numbers)) for w in text.lower().split()]
                tokens.append(0)
                if len(tokens) > TOKENS_AT_ONCE:
                    yield counts()
                    numbers, tokens = {END: 0}, [0]
        yield counts()

    return docs.select("text").mapInPandas(count, "word binary, near binary")


def classify_words(counted: DataFrame, neighbours: DataFrame, first: FirstClasses) -> DataFrame:
    """(``word``, ``n``, ``class``) for every word: the class under which its neighbours are likeliest.

    The commonest words and the end of a text keep the class that the exchange gave them.
    """

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            each = [b"".join(parts) for parts in rows["near"]]
            packed = np.frombuffer(b"".join(each), np.int64)
            row = np.repeat(np.arange(len(each)), [len(e) // 8 for e in each])
            counts = np.bincount(row * 2 * CLASSES + packed % (2 * CLASSES), packed // (2 * CLASSES), len(each) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            yield pd.DataFrame({"word": rows["word"], "n": counts[:, CLASSES:].sum(axis=1).astype(np.int64), "class": (counts @ first.log_near).argmax(axis=1)})

    kept = counted.sparkSession.createDataFrame([(bytearray(w), k) for w, k in first.words.items()], "word binary, class int")
    found = neighbours.groupBy("word").agg(F.collect_list("near").alias("near")).mapInPandas(classify, "word binary, n long, class int")
    return counted.join(F.broadcast(kept), "word").select("word", "n", "class").unionByName(found)


def classed_texts(texts: DataFrame, words: DataFrame, first: FirstClasses) -> DataFrame:
    """``texts`` with ``classes`` (a byte for each token) instead of ``text``, ``n_known`` and ``own``, the sum of the
    tokens' smoothed log10 counts. Words that training never saw take the class of their ending."""
    common = words.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toArrow()
    numbers = {w: k for k, w in enumerate(common["word"].to_pylist())}
    counts, class_of = common["n"].to_numpy(), common["class"].to_numpy().astype(np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast((numbers, np.log10(counts + SMOOTHING), class_of))

    def encode(text: bytes) -> tuple[int, float, bytes, list[bytes]]:
        numbers, log_count, class_of = shared.value
        tokens = [*text.lower().split(), END]
        own = np.fromiter((numbers.get(w, -1) for w in tokens), np.int64, len(tokens))
        known = own >= 0
        classes = np.empty(len(tokens), np.uint8)
        classes[known] = class_of[own[known]]
        rare = [tokens[k] for k in np.flatnonzero(~known)]
        classes[~known] = [first.of(w) + RARE for w in rare]
        return int(known.sum()), float(log_count[own[known]].sum()), classes.tobytes(), rare

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = pd.DataFrame([encode(t) for t in rows["text"]], columns=["n_known", "own", "classes", "rare"])
            yield pd.concat([rows[["key", "trains"]], found], axis=1)

    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            whole = []
            for classes, found in zip(rows["classes"], rows["found"]):
                own = np.frombuffer(classes, np.uint8)
                places, own = np.flatnonzero(own >= RARE), own % RARE
                if found is not None:
                    codes = np.asarray(found, np.int64)
                    own[places[codes // CLASSES]] = codes % CLASSES
                whole.append(own.tobytes())
            yield rows.drop(columns="found").assign(classes=whole)

    kind = f"key {dict(texts.dtypes)['key']}, trains boolean, n_known long, own double, classes binary"
    rows = materialize(texts.select("key", "trains", "text").mapInPandas(encoded, f"{kind}, rare array<binary>").withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.posexplode("rare").alias("place", "word")).join(words, "word", "left")
    joined = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_own"), F.count("n").alias("rare_known"),
        F.collect_list(F.col("place").cast("long") * CLASSES + F.col("class")).alias("found"),
    )
    n_known, own = F.col("n_known") + F.coalesce("rare_known", F.lit(0)), F.col("own") + F.coalesce("rare_own", F.lit(0.0))
    return rows.join(joined, "row", "left").select("key", "trains", n_known.alias("n_known"), own.alias("own"), "classes", "found").mapInPandas(put, kind)


def count_steps(classed: DataFrame) -> np.ndarray:
    """How often each class follows each other one; a text follows the end of another."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for rows in batches:
            for classes in rows["classes"]:
                own = np.frombuffer(classes, np.uint8).astype(np.int64)
                total += np.bincount(np.roll(own, 1) * CLASSES + own, minlength=len(total))
        yield pd.DataFrame({"step": np.arange(len(total)), "n": total})

    steps = np.zeros(CLASSES * CLASSES)
    for r in classed.select("classes").mapInPandas(count, "step int, n long").groupBy("step").agg(F.sum("n").alias("n")).collect():
        steps[r.step] = r.n
    return steps.reshape(CLASSES, CLASSES)


def log_likelihood(docs: DataFrame, trains: F.Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with its ``key`` and log10 probabilities of its text.

    ``score`` is the class model's, ``base_score`` that of a smoothed unigram model; both learn from all rows
    where ``trains`` holds. In the class model P(word | word before) = P(class | class before) P(word | class), and
    every training word has the class that suits its own neighbours. ``n_tokens`` counts the text's words and its
    end, ``n_known`` those that occur in training, ``train_tokens`` all training tokens. Perplexity is 10 to the
    power of -score / n_tokens. Null texts are empty: only their end is a token.
    """
    texts = docs.select(F.col(key).alias("key"), text_bytes(F.col(text)).alias("text"), trains.alias("trains"))
    training = texts.where("trains")
    counted = materialize(count_words(training))
    first = first_classes(training, counted)
    words = materialize(classify_words(counted, count_neighbours(training, first), first).where("n > 0"))
    class_n, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        class_n[r["class"]], class_words[r["class"]] = r.n, r.words
    classed = materialize(classed_texts(texts, words, first))
    steps = count_steps(classed.where("trains"))
    share = (class_n + SMOOTHING) / (class_n + SMOOTHING).sum()
    log_step = np.log10((steps + CLASSES * share) / (steps.sum(axis=1, keepdims=True) + CLASSES)) - np.log10(class_n + SMOOTHING * (class_words + 1))
    whole = float(np.log10(class_n.sum() + SMOOTHING * (class_words.sum() + 1)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            each = [np.frombuffer(c, np.uint8) for c in rows["classes"]]
            sums = np.array([log_step[np.roll(c, 1), c].sum() for c in each], float)
            n_tokens = np.array([len(c) for c in each], np.int64)
            yield pd.DataFrame({"key": rows["key"], "n_tokens": n_tokens, "n_known": rows["n_known"], "base": rows["own"] - n_tokens * whole, "score": rows["own"] + sums})

    scored = classed.mapInPandas(score, f"key {dict(docs.dtypes)[key]}, n_tokens long, n_known long, base double, score double")
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(int(class_n.sum())).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from four fifths of them; ``held_out`` marks the last fifth."""
    docs = read_table(spark, tables_dir, "documents")
    apart = held_out(F.col("doc_id"), 5, 1)
    return log_likelihood(docs, ~apart).withColumn("held_out", apart)
