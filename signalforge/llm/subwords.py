"""Subword tokens of texts by byte-pair merges, found while reading on, and texts back from tokens.

A token is final as soon as enough bytes after it are known. How many that takes is computed from the merge
list, so words of any length are encoded in a window of fixed size.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from signalforge.llm.common import unused_name
from signalforge.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: A worker keeps the tokens of so many short runs of text, and then forgets all at once.
KNOWN_RUNS, KNOWN_LENGTH = 1_500_000, 40
TOKENS_AT_ONCE = 1 << 16
RUNS_AT_ONCE, TEXTS_AT_ONCE = 4096, 500
_RUN = re.compile(r"\S+", re.ASCII)


class MergeList:
    """A merge list in order of priority, over tokens that are numbers.

    ``priorities[left, right]`` is a place in ``joined``, the lowest first; ``sizes`` counts the symbols of tokens.
    Every token has one merge, and its parts are symbols or come from earlier merges.
    """

    def __init__(self, merges: list[tuple[str, str]], ids: dict[str, int]):
        self.priorities: dict[tuple[int, int], int] = {}
        self.joined: list[int] = []
        self.sizes: dict[int, int] = {}
        first_part: dict[int, int] = {}
        reach: dict[int, int] = {}
        self.lookahead = 0
        for priority, (left, right) in enumerate(merges):
            a, b, whole = ids[left], ids[right], ids[left + right]
            if whole in self.sizes:
                raise ValueError(f"merge list out of order at {left!r} {right!r}")
            # What follows a text can only change a merge of the last token that is the same with and without
            # it. That takes away this token, `a`, and only a later merge can take away the one before it, by
            # joining it to a token that begins with `a`. The longest such chain is how far a change reaches.
            start, most = b, 0
            while start is not None:
                most, start = max(most, reach.get(start, 0)), first_part.get(start)
            reach[a] = max(reach.get(a, 0), self.sizes.setdefault(a, 1) + most)
            self.lookahead = max(self.lookahead, reach[a])
            self.priorities[a, b] = priority
            self.joined.append(whole)
            self.sizes[whole] = self.sizes[a] + self.sizes.setdefault(b, 1)
            first_part[whole] = a
        self.window = 2 * (self.lookahead + max(self.sizes.values(), default=1))

    def merge(self, symbols: Iterable[int]) -> list[int]:
        """``symbols`` with the pair of the highest priority joined, the leftmost first, until none is left."""
        tokens, priority_of, none = list(symbols), self.priorities.get, len(self.joined)
        found = [priority_of(pair, none) for pair in zip(tokens, tokens[1:])]
        while found and (first := min(found)) < none:
            k = found.index(first)
            tokens[k] = self.joined[first]
            del tokens[k + 1], found[k]
            if k:
                found[k - 1] = priority_of((tokens[k - 1], tokens[k]), none)
            if k < len(found):
                found[k] = priority_of((tokens[k], tokens[k + 1]), none)
        return tokens

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """The same tokens as :meth:`merge`, each given out once what follows can't change it any more."""
        waiting: list[int] = []
        for symbol in symbols:
            waiting.append(symbol)
            if len(waiting) == self.window:
                final = 0
                for token in self.merge(waiting):
                    if final + self.sizes.get(token, 1) > self.window - self.lookahead:
                        break
                    final += self.sizes.get(token, 1)
                    yield token
                del waiting[:final]
        yield from self.merge(waiting)


class Vocabulary:
    """What a tokenizer file (the JSON format of the tokenizers library) says, made ready once for all tasks.

    ``sent`` holds plain values only. A Python worker reads a broadcast value once, so the tokens it has found for
    short runs of text, kept in ``known``, also serve its later tasks.
    """

    def __init__(self, description: str):
        from tokenizers import Tokenizer

        rules, library = json.loads(description), Tokenizer.from_str(description)
        model, added = rules["model"], rules["added_tokens"]
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only added tokens that stand for themselves are supported")
        merges = MergeList([tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]], model["vocab"])
        self.sent = {
            "merges": vars(merges),
            "ids": model["vocab"],
            "end": model.get("end_of_word_suffix") or "",
            "added": {t["content"]: t["id"] for t in added},
            "normalizer": library.normalizer,
            "splitter": library.pre_tokenizer,
            "known": {},
        }


class Encoder:
    """Turns texts into the token numbers of a :class:`Vocabulary`, of which it gets ``sent``.

    The file's own rules for normal forms and for cutting texts into words are applied by the tokenizers
    library. White space ends a word in all of them, so a text is read run by run.
    """

    def __init__(self, sent: dict):
        self.merges = MergeList.__new__(MergeList)
        vars(self.merges).update(sent["merges"])
        self.ids, self.end, self.added, self.known = sent["ids"], sent["end"], sent["added"], sent["known"]
        self.normalizer, self.splitter = sent["normalizer"], sent["splitter"]
        self.cut = re.compile("|".join(map(re.escape, self.added)) or "(?!)")

    def _word(self, word: str) -> Iterable[int]:
        symbols = [self.ids[c] for c in word]
        symbols[-1] = self.ids[word[-1] + self.end]
        return self.merges.stream(symbols) if len(symbols) > self.merges.window else self.merges.merge(symbols)

    def _encode_runs(self, runs: list[str]) -> None:
        """Put the tokens of ``runs``, which hold no special token, into ``known``, as 32-bit numbers in bytes."""
        normal = self.normalizer.normalize_str(" ".join(runs))
        ends = [*accumulate(len(part) + 1 for part in normal.split(" "))]
        if len(ends) > len(runs) > 1:  # some run holds a rarer kind of white space
            for run in runs:
                self._encode_runs([run])
            return
        found, k = [[] for _ in runs], 0
        for word, (start, _) in self.splitter.pre_tokenize_str(normal):
            while len(runs) > 1 and start >= ends[k]:
                k += 1
            found[k] += self._word(word)
        self.known.update((run, array("i", tokens).tobytes()) for run, tokens in zip(runs, found))

    def _encode_special(self, run: str) -> bytes:
        found, start = b"", 0
        for special in [*self.cut.finditer(run), None]:
            if part := run[start : special and special.start()]:
                self._encode_runs([part])
                found += self.known[part]
            if special:
                found += array("i", [self.added[special[0]]]).tobytes()
                start = special.end()
        return found

    def encode(self, text: str) -> np.ndarray:
        found, known, runs = [], self.known, map(itemgetter(0), _RUN.finditer(text))
        while block := list(islice(runs, RUNS_AT_ONCE)):
            if len(known) > KNOWN_RUNS:
                known.clear()
            new = [run for run in dict.fromkeys(block) if run not in known]
            special = [run for run in new if self.cut.search(run)] if self.cut.search(text) else []
            known.update([(run, self._encode_special(run)) for run in special])
            if plain := [run for run in new if run not in known] if special else new:
                self._encode_runs(plain)
            found += [known[run] for run in block]
            for run in new:
                if len(run) > KNOWN_LENGTH:
                    del known[run]
        return np.frombuffer(b"".join(found), np.int32)


class Decoder:
    """Turns token numbers back into text; a character is given out once all of its bytes have come.

    ``written``: tokens as the vocabulary writes them, with a space between any two. This is what the library
    gives for a file that names no decoder. Otherwise the bytes that the tokens stand for, a space at word ends.
    """

    def __init__(self, sent: dict, written: bool = True):
        end = sent["end"]
        # Visible characters of Latin-1 stand for their own byte; the other bytes are written from U+0100 on.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in own)}

        def plain(token: str) -> bytes:
            word = token.removesuffix(end) if end else token
            return bytes(byte[c] for c in word) + b" " * (word != token)

        texts = {i: t.encode() if written else plain(t) for t, i in sent["ids"].items()}
        self.pieces = texts | {i: t.encode() for t, i in sent["added"].items()}
        self.between = b" " if written else b""

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        state, before = codecs.getincrementaldecoder("utf-8")("replace"), b""
        for i in ids:
            yield state.decode(before + self.pieces[i])
            before = self.between
        yield state.decode(b"", True)

    def decode(self, ids: np.ndarray) -> str:
        """All of :meth:`stream` at once, a block of tokens at a time."""
        state, found = codecs.getincrementaldecoder("utf-8")("replace"), []
        for k in range(0, len(ids), TOKENS_AT_ONCE):
            block = self.between.join([self.pieces[i] for i in ids[k : k + TOKENS_AT_ONCE].tolist()])
            found.append(state.decode(self.between * bool(k) + block))
        return "".join(found) + state.decode(b"", True)


def with_tokens(texts: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "ids", back: str | None = None) -> DataFrame:
    """``texts`` with the token numbers of column ``text`` as ``into``, an array of int; a null text has none.

    Texts are encoded whole, strings of special tokens included, and nothing is added around them. ``back`` names
    a column for the text decoded from the tokens, as the vocabulary writes it. Other columns and repeated rows stay.
    """
    sent = texts.sparkSession.sparkContext.broadcast(vocabulary.sent)

    @pandas_udf("ids array<int>, back string")
    def encode(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = Encoder(sent.value), Decoder(sent.value) if back else None
        for column in columns:
            for k in range(0, len(column), TEXTS_AT_ONCE):
                ids = [encoder.encode(t) for t in column[k : k + TEXTS_AT_ONCE]]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "back": pd.Series([decoder and decoder.decode(i) for i in ids], dtype=object)})

    found = unused_name(texts, "found")
    encoded = texts.withColumn(found, encode(F.coalesce(F.col(text), F.lit(""))))
    return encoded.withColumns({into: F.col(found)["ids"]} | ({back: F.col(found)["back"]} if back else {})).drop(found)


def with_text(tokens: DataFrame, vocabulary: Vocabulary, ids: str = "ids", into: str = "text", written: bool = False) -> DataFrame:
    """``tokens`` with the text of the token numbers in column ``ids`` as ``into``; null is read as no tokens."""
    sent = tokens.sparkSession.sparkContext.broadcast(vocabulary.sent)

    @pandas_udf("string")
    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(sent.value, written)
        for column in columns:
            yield pd.Series([decoder.decode(i) for i in column], dtype=object)

    return tokens.withColumn(into, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary in a tokenizer file; by default the word-level merges in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return Vocabulary(file.read())


def digest(text: Column) -> Column:
    """SHA-256 of a text column in UTF-8 as lower-case hexadecimal digits."""
    return F.sha2(text.cast("binary"), 256)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of the token numbers and of the text decoded from them."""
    vocabulary = read_vocabulary(vocabulary_path)
    return with_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary, back="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )
