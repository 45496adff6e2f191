"""Groups of texts that share most of their wording, found by bands of smallest shingle hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from signalforge.llm.common import text_bytes
from signalforge.llm.simhash import connected_groups
from signalforge.session import materialize

SHINGLE_WORDS = 5
#: Texts are linked if they agree in all hashes of a band. Two that share 80 % of their shingles do so with a
#: probability of 99.7 %, two that share 30 % with 0.2 %.
BANDS, HASHES_PER_BAND = 32, 8
SHINGLES_AT_ONCE = 4096
_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 2**63, BANDS * HASHES_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _random.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_codes(text: bytes) -> list[int]:
    """One code for each band; none for a text without words. Case and white space do not count."""
    words = text.lower().split()
    if not words:
        return []
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    size = min(SHINGLE_WORDS, len(hashes))
    shingles = sum(hashes[k : len(hashes) - size + 1 + k] * PLACES[k] for k in range(size))
    least = np.full(len(FACTORS), np.uint64(2**64 - 1))
    for k in range(0, len(shingles), SHINGLES_AT_ONCE):
        np.minimum(least, (FACTORS[:, None] * shingles[k : k + SHINGLES_AT_ONCE]).min(axis=1), out=least)
    return [xxhash.xxh64_intdigest(band.tobytes(), k) - 2**63 for k, band in enumerate(least.reshape(BANDS, -1))]


def text_code(text: Column) -> Column:
    """The same long for texts that are equal but for case and outer spaces."""
    return F.xxhash64(F.lower(F.trim(text)))


def copy_groups(texts: DataFrame, text: str = "text") -> DataFrame:
    """(``code``, ``root``) for every :func:`text_code` whose text shares most of its wording with another one.

    ``root`` is the smallest code of the group. Each text is linked to one other in each band, never to all.
    """

    @pandas_udf("array<long>")
    def bands(column: pd.Series) -> pd.Series:
        return pd.Series([band_codes(t) for t in column], dtype=object)

    coded = materialize(texts.select(text_code(F.col(text)).alias("code"), bands(text_bytes(F.col(text))).alias("bands")))
    dealt = coded.select("code", F.explode("bands").alias("band"))
    shared = dealt.groupBy("band").agg(F.min("code").alias("other"), F.max("code").alias("most")).where("other < most")
    return connected_groups(dealt.join(shared, "band").where("code > other").select("code", "other").distinct())
