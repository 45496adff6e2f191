"""Benchmark passages in documents, found by Wu-Manber search over words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from signalforge.llm.common import text_bytes, unused_name
from signalforge.session import materialize
from signalforge.sources.tables import read_table

WINDOW_WORDS = 10
ITEM_BYTES_AT_ONCE = 32 << 20
#: Lower-cases A-Z and turns all ASCII characters but letters and digits into spaces.
WORD_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, in lower case."""
    return text.translate(WORD_BYTES).split()


def passage_tables(items: Iterable[tuple[object, bytes]], window_words: int = WINDOW_WORDS) -> dict:
    """Wu-Manber tables for the word windows of test items, one set of tables per window length.

    The last two words of a text window say how far the search may jump before any passage could end
    (the shifts); where they end a passage, they lead to the few passages ending so, which are compared
    word by word. Windows of one word are looked up by that word alone.
    """
    windows: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(dict)
    for item, text in items:
        words = words_of(text)
        length = min(window_words, len(words))
        for k in range(len(words) - length + 1 if words else 0):
            windows[length].setdefault(tuple(words[k : k + length]), set()).add(item)
    tables = {}
    for length, passages in windows.items():
        block = min(2, length)
        shifts: dict[tuple[bytes, ...], int] = {}
        endings: dict[tuple[bytes, ...], list] = defaultdict(list)
        for passage, items_of in passages.items():
            for end in range(block, length + 1):
                part = passage[end - block : end]
                shifts[part] = min(shifts.get(part, length), length - end)
            endings[passage[-block:]].append((passage, items_of))
        tables[length] = block, shifts, dict(endings)
    return tables


def search(tables: dict, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
    """Merged spans of words (end exclusive) inside occurring passages, and the items that the passages are from."""
    spans: list[tuple[int, int]] = []
    items: set = set()
    for length, (block, shifts, endings) in tables.items():
        end, total, jump = length, len(words), length - block + 1
        while end <= total:
            last = tuple(words[end - block : end])
            step = shifts.get(last, jump)
            if step:
                end += step
                continue
            window = tuple(words[end - length : end])
            for passage, items_of in endings[last]:
                if window == passage:
                    spans.append((end - length, end))
                    items |= items_of
            end += 1
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged, items


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[object, bytes]]]:
    """Test items in blocks of bounded size, so that no more than one block passes through the driver at once."""
    block, size = [], 0
    for item, content in items.select(F.col(item_id), text_bytes(F.col(text))).toLocalIterator():
        block.append((item, bytes(content)))
        size += len(content)
        if size >= ITEM_BYTES_AT_ONCE:
            yield block
            block, size = [], 0
    if block:
        yield block


def passage_hits(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window_words: int = WINDOW_WORDS, found: str = "hits") -> DataFrame:
    """``docs`` with a struct column ``found``: ``n_words``, ``spans`` (of words, end exclusive) and ``items``.

    A passage is any ``window_words`` consecutive words of an item, or the whole item if it is shorter. Null
    and empty texts have no words and no hits; items without words match nothing. The items are searched
    in blocks: beyond the first, hits are written and added up, and the documents read again.
    """
    kind = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"

    def hits_of(tables: Broadcast) -> Column:
        @pandas_udf(kind)
        def hits(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for t in texts:
                words = words_of(t)
                spans, ids = search(tables.value, words)
                rows.append((len(words), [{"start": a, "end": b} for a, b in spans], sorted(map(str, ids))))
            return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

        return hits(text_bytes(F.col(text)))

    share = docs.sparkSession.sparkContext.broadcast
    result = None
    for block in item_blocks(items, item_id, item_text):
        hits = hits_of(share(passage_tables(block, window_words)))
        if result is None:
            result = docs.withColumn(found, hits)
            continue
        more = unused_name(result, "more")
        result = materialize(result).withColumn(more, hits).withColumn(found, F.expr(_joined(found, more))).drop(more)
    if result is None:
        result = docs.withColumn(found, hits_of(share({})))
    return result


def _joined(one: str, other: str) -> str:
    """SQL for the hits of two blocks of items together; touching and overlapping spans become one."""
    return f"""named_struct(
        'n_words', `{one}`.n_words,
        'spans', aggregate(array_sort(concat(`{one}`.spans, `{other}`.spans)), cast(array() as array<struct<start: bigint, end: bigint>>),
            (done, s) -> if(size(done) > 0 and s.start <= element_at(done, -1).end,
                concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(s.end, element_at(done, -1).end)))),
                concat(done, array(s)))),
        'items', array_sort(array_union(`{one}`.items, `{other}`.items)))"""


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and which items those are."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    hits = passage_hits(docs.select("doc_id", "text"), items)
    n_hit = F.expr("aggregate(hits.spans, 0L, (n, s) -> n + s.end - s.start)")
    return hits.select(
        "doc_id", "hits.n_words", n_hit.alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
