"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_remainder(key: Column, divisor: int) -> Column:
    """crc32 of the key written as text, modulo ``divisor``: a stable way to set rows apart. Null for a null key."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(divisor))


def held_out(key: Column, divisor: int, remainder: int) -> Column:
    """True for the rows kept away from training; a row without a key never trains."""
    return F.coalesce(key_remainder(key, divisor) == remainder, F.lit(True))


def text_bytes(text: Column) -> Column:
    """The text as UTF-8 bytes, with null as the empty text."""
    return F.coalesce(text, F.lit("")).cast("binary")


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Rows of at most ``most`` keys, picked by the hash of the key, so every run picks the same ones.

    The picked keys are few by construction, so they are broadcast and the other columns are never shuffled.
    """
    hashed = F.xxhash64(F.col(key))
    picked = rows.where(F.col(key).isNotNull()).select(key).orderBy(hashed, F.col(key)).limit(most)
    return rows.join(F.broadcast(picked), key, "left_semi")


def unused_name(df: DataFrame, wish: str) -> str:
    """A column name that ``df`` does not have yet."""
    while wish.lower() in {c.lower() for c in df.columns}:
        wish += "_"
    return wish


#: Items that :func:`running` takes at once: parts of the array, and parts of those. Appending to an array and cutting
#: from it both copy all of it, so short arrays keep the time linear.
PARTS = (8192, 64)


def running(items: Column, start: int, step: Callable[[Column, Column], Column]) -> Column:
    """For each item of an array the whole number that the items before it lead to, from ``start`` on.

    ``step`` takes the number before an item and the item, and gives the number after it.
    """

    def empty(kind: str, at: Column) -> Column:
        return F.struct(at.alias("at"), F.array().cast(kind).alias("before"))

    def added(at: Column, before: Column, new: Column) -> Column:
        return F.struct(at.alias("at"), F.array_append(before, new).alias("before"))

    def run(some: Column, at: Column, sizes: tuple[int, ...], use: Callable[[Column, Column], Column]) -> Column:
        if not sizes:
            return F.aggregate(some, empty("array<int>", at), lambda done, item: added(step(done.at, item), done.before, done.at), lambda done: use(done.at, done.before))
        starts = F.sequence(F.lit(0), F.greatest(F.size(some) - 1, F.lit(0)), F.lit(sizes[0]))
        return F.aggregate(
            F.transform(starts, lambda k: F.slice(some, k + 1, sizes[0])), empty("array<array<int>>", at),
            lambda done, part: run(part, done.at, sizes[1:], lambda at, new: added(at, done.before, new)),
            lambda done: use(done.at, F.flatten(done.before)),
        )

    return run(items, F.lit(start), PARTS, lambda at, before: before)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]
