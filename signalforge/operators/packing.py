"""Next-fit packing of a whole file in its own order, without a task that reads all of it.

What a shard of lines does to the packing depends on one number, the tokens in the block that is open when the
shard begins. So each shard is reduced to a table that gives, for every such number, the tokens in the block open at
its end and the blocks begun meanwhile. Tables of neighbouring shards are chained into one, level by level, which
tells each shard how it is entered. Then all shards are packed at the same time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalforge.operators.training import MAX_BLOCK_TOKENS, count_tokens
from signalforge.session import materialize

SHARD_LINES = 5000
#: Tables that are chained in one task.
TABLES_AT_ONCE = 500
_TABLE = "shard long, used array<int>, begun array<long>"


def _next_blocks(counts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Running token total before each example, and where the block after one that begins at each example begins."""
    total = np.concatenate([[0], np.cumsum(counts)])
    each = np.arange(len(counts))
    return total, np.maximum(np.searchsorted(total, total[:-1] + limit, side="right") - 1, each + 1)


def shard_table(counts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """(tokens in the open block at the end, blocks begun) for each number of tokens in the open block at the start.

    The last place, ``limit + 1``, stands for a block that takes no more, be it too long or not there yet.
    """
    total, following = _next_blocks(counts, limit)
    size = len(counts)
    used, begun = np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64)
    for start in range(size - 1, -1, -1):
        after = following[start]
        last = after == size
        used[start] = min(total[size] - total[start], limit + 1) if last else used[after]
        begun[start] = 1 if last else begun[after] + 1
    entered = np.arange(limit + 2)
    first = np.maximum(np.searchsorted(total, limit - entered, side="right") - 1, 0)
    return np.where(first == size, entered + total[size], used[first]).astype(np.int32), begun[first]


def _chained(tables: pd.DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    used, begun = np.arange(limit + 2), np.zeros(limit + 2, np.int64)
    for row in tables.sort_values("shard").itertuples():
        begun, used = begun + row.begun[used], row.used[used]
    return used.astype(np.int32), begun


def shard_entries(tables: DataFrame, limit: int) -> DataFrame:
    """(``shard``, ``used``, ``block``): tokens in the block that is open when each shard begins, and its number."""
    ends = tables.agg(F.min("shard"), F.max("shard")).first()
    group = F.floor(F.col("shard") / TABLES_AT_ONCE).cast("long")

    def walk(tables: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        used, block = (above["used"].iloc[0], above["block"].iloc[0]) if len(above) else (limit + 1, -1)
        found = []
        for row in tables.sort_values("shard").itertuples():
            found.append((row.shard, used, block))
            used, block = row.used[used], block + row.begun[used]
        return pd.DataFrame(found, columns=["shard", "used", "block"])

    def chain(tables: pd.DataFrame) -> pd.DataFrame:
        used, begun = _chained(tables, limit)
        return pd.DataFrame({"shard": [tables["shard"].iloc[0] // TABLES_AT_ONCE], "used": [used], "begun": [begun]})

    if ends[0] is None or ends[0] // TABLES_AT_ONCE == ends[1] // TABLES_AT_ONCE:
        above = tables.sparkSession.createDataFrame([], "shard long, used long, block long")
    else:
        above = shard_entries(materialize(tables.groupBy(group).applyInPandas(chain, _TABLE)), limit)
    return tables.groupBy(group).cogroup(above.groupBy("shard")).applyInPandas(walk, "shard long, used long, block long")


def pack_in_order(examples: DataFrame, order: Sequence[str] = ("line_no", "example_id"), max_tokens: int = MAX_BLOCK_TOKENS, tokenizer=None) -> DataFrame:
    """``examples`` packed next-fit in ``order`` into blocks of at most ``max_tokens`` tokens, one row for each block.

    An example joins the open block unless that has one already and would grow too long. An exact fit stays, a
    longer example is a block of its own, and repeated rows are kept. ``text`` has the block's texts, each followed by a
    newline that counts no token. The first of ``order`` is a line number. How the input is split changes nothing.
    """
    shard = F.floor(F.col(order[0]) / SHARD_LINES).cast("long").alias("shard")
    counted = count_tokens(examples.select(*order, "text"), tokenizer=tokenizer)
    by_size = [*order, "n_tokens"]  # examples of one place in the file go by their size, so both passes agree

    def reduce(lines: pd.DataFrame) -> pd.DataFrame:
        used, begun = shard_table(lines.sort_values(by_size)["n_tokens"].to_numpy(), max_tokens)
        return pd.DataFrame({"shard": [lines["shard"].iloc[0]], "used": [used], "begun": [begun]})

    def place(lines: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
        lines = lines.sort_values([*by_size, "text"])
        counts = lines["n_tokens"].to_numpy()
        total, following = _next_blocks(counts, max_tokens)
        begins = np.zeros(len(counts) + 1, np.int64)
        start = max(np.searchsorted(total, max_tokens - entry["used"].iloc[0], side="right") - 1, 0)
        while start < len(counts):
            begins[start] = 1
            start = following[start]
        blocks = lines.assign(block_id=entry["block"].iloc[0] + np.cumsum(begins[:-1])).groupby("block_id")
        parts = blocks.agg(shard=("shard", "first"), n_examples=("shard", "size"), n_tokens=("n_tokens", "sum"), text=("text", lambda t: "".join(f"{x}\n" for x in t)))
        return parts.reset_index().astype({"text": object})

    tables = materialize(counted.select(shard, *by_size).groupBy("shard").applyInPandas(reduce, _TABLE))
    lines = counted.select(shard, *by_size, "text").groupBy("shard")
    parts = lines.cogroup(shard_entries(tables, max_tokens).groupBy("shard")).applyInPandas(
        place, "block_id long, shard long, n_examples long, n_tokens long, text string"
    )
    texts = F.transform(F.array_sort(F.collect_list(F.struct("shard", "text"))), lambda part: part["text"])
    return parts.groupBy("block_id").agg(
        F.sum("n_examples").alias("n_examples"), F.sum("n_tokens").alias("n_tokens"), F.array_join(texts, "").alias("text")
    ).select("block_id", "n_examples", "n_tokens", (F.col("n_tokens") > max_tokens).alias("oversized"), "text")
