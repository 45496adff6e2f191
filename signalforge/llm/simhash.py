"""Near-duplicate documents by SimHash: 64-bit fingerprints, a Gray-ordered index and connected groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from signalforge.llm.common import text_bytes, unused_name
from signalforge.session import materialize
from signalforge.sources.tables import read_table

BITS = 64
FANOUT = 8
SEED = 42
FINGERPRINTS_PER_BUCKET = 20_000
PAIRS_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of one text: a bit is set where over half of the shingle hashes have it; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), PAIRS_AT_ONCE):
        part = hashes[k : k + PAIRS_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a long. Words are split at ASCII white space after lower-casing A-Z."""

    @pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return compute(text_bytes(text))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _upper_nodes(mask: np.ndarray, pattern: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One node for each run of ``FANOUT`` nodes: the bits on which all below agree, and their values."""
    starts = np.arange(0, len(mask), FANOUT)
    every, either = np.bitwise_and.reduceat(pattern, starts), np.bitwise_or.reduceat(pattern, starts)
    shared = np.bitwise_and.reduceat(mask, starts) & ~(every ^ either)
    return shared, every & shared


def _join_groups(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of each pair; ``root`` holds the smallest member of each group."""
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, above := root[root]):
            root[:] = above


def group_codes(codes: np.ndarray, max_distance: int) -> np.ndarray:
    """For distinct codes, the index of one member of each code's group of chained near codes.

    The codes, in Gray order, are the leaves of a tree whose nodes keep the bits their leaves share. Pairs
    of nodes are followed from the root down and dropped as soon as the shared bits differ too often, which
    rules out all pairs of leaves below them.
    """
    order = np.argsort(gray_rank(codes))
    levels = [(np.full(len(codes), np.uint64(2**BITS - 1)), codes[order])]
    while len(levels[-1][0]) > 1:
        levels.append(_upper_nodes(*levels[-1]))
    root = np.arange(len(codes))
    steps = np.arange(FANOUT)
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, left, right = waiting.pop()
        if level == 0:
            _join_groups(root, left, right)
            continue
        if len(left) > PAIRS_AT_ONCE:
            waiting += [(level, left[k : k + PAIRS_AT_ONCE], right[k : k + PAIRS_AT_ONCE]) for k in range(0, len(left), PAIRS_AT_ONCE)]
            continue
        mask, pattern = levels[level - 1]
        a = np.broadcast_to((left * FANOUT)[:, None, None] + steps[:, None], (len(left), FANOUT, FANOUT)).ravel()
        b = np.broadcast_to((right * FANOUT)[:, None, None] + steps, (len(left), FANOUT, FANOUT)).ravel()
        real = (a <= b) & (b < len(mask)) if level > 1 else (a < b) & (b < len(mask))
        a, b = a[real], b[real]
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b]) <= max_distance
        waiting.append((level - 1, a[near], b[near]))
    found = np.empty_like(order)
    found[order] = order[root]
    return found


def near_links(codes: DataFrame, max_distance: int) -> DataFrame:
    """Links (``code``, ``other``) that connect every two codes of at most ``max_distance`` differing bits.

    ``codes`` has one distinct long column ``code``. Two near codes agree in at least one of
    ``max_distance + 1`` blocks of bits, so each code goes once for each block to the bucket of that
    block's value. A bucket yields at most one link for each of its codes, never all pairs.
    """
    width = -(-BITS // (max_distance + 1))
    buckets = max(1, codes.count() // FINGERPRINTS_PER_BUCKET)
    bits_of_block = F.expr(f"shiftrightunsigned(shiftleft(code, block * {width}), {BITS - width})")
    dealt = codes.select("code", F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("block")).select(
        "code", "block", F.pmod(F.xxhash64(bits_of_block), F.lit(buckets)).alias("bucket")
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        turn = np.uint64(int(rows["block"].iloc[0]) * width)
        own = rows["code"].to_numpy().view(np.uint64)
        turned = own if turn == 0 else (own << turn) | (own >> (np.uint64(BITS) - turn))
        first = group_codes(turned, max_distance)
        linked = first != np.arange(len(own))
        return pd.DataFrame({"code": own[linked].view(np.int64), "other": own[first[linked]].view(np.int64)})

    return dealt.groupBy("block", "bucket").applyInPandas(link, "code long, other long")


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` with the smallest ``other`` of each ``code`` as ``least``. It is aggregated and joined back, so
    the links of a code with very many never have to meet in one task, as they would in a window."""
    return links.join(links.groupBy("code").agg(F.min("other").alias("least")), "code")


def connected_groups(links: DataFrame) -> DataFrame:
    """(``code``, ``root``) for every linked code; ``root`` is the smallest code reachable from it.

    Alternates two steps until nothing changes: hang larger neighbours on the smallest neighbour, then
    hang everything smaller on it too. The number of rounds grows with the logarithm of a group's size.
    """
    edges, before = materialize(links), None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("code"), F.col("code").alias("other")))
        outward = _with_least(both).where("other > code").select(F.col("other").alias("code"), F.least("code", "least").alias("other"))
        inward = _with_least(outward.distinct())
        edges = materialize(
            inward.select("code", F.col("least").alias("other"))
            .unionByName(inward.where("other != least").select(F.col("other").alias("code"), F.col("least").alias("other")))
            .distinct()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("code", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("other", "root")
        before = state


def near_duplicate_groups(docs: DataFrame, key: str, text: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row for each row of ``docs``: ``key``, ``code`` (its SimHash) and ``component_id``.

    ``component_id`` is the smallest key of all rows that chains of near fingerprints reach, the row itself
    included. Null and empty texts have fingerprint 0 and are linked like any other; rows with a null key
    are grouped but never name a group, unless all keys of it are null. Other columns are ignored.
    """
    coded = materialize(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("code")))
    distinct = materialize(coded.groupBy("code").agg(F.min("key").alias("first_key")))
    roots = connected_groups(near_links(distinct.select("code"), max_distance))
    grouped = distinct.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    names = grouped.groupBy("root").agg(F.min("first_key").alias("component_id"))
    return coded.join(grouped.join(names, "root").select("code", "component_id"), "code").select(F.col("key").alias(key), "code", "component_id")


def hex_code(code: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(code), 16, "0"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), "doc_id")
    return groups.select("doc_id", hex_code(F.col("code")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key.

    Rows are told apart by key and text, so repeated rows count once, and rows without a key stay if
    nothing near them has one.
    """
    row = unused_name(docs, "row")
    named = docs.withColumn(row, F.concat_ws(":", F.coalesce(F.lpad(F.hex(key), 16, "0"), F.lit("none")), F.sha2(text_bytes(F.col(text)), 256)))
    groups = near_duplicate_groups(named, row, text, shingle_words, max_distance)
    kept = groups.where(F.col(row) == F.col("component_id")).select(row).distinct()
    return named.join(kept, row, "left_semi").dropDuplicates([row]).select(*docs.columns)
