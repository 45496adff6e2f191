"""Exact nearest vectors by inner product, with vectors grouped around pivots."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window

from signalforge.session import materialize
from signalforge.sources.tables import read_table

PIVOTS = 64
ROWS_PER_CELL_PART = 20_000
QUERIES_AT_ONCE = 1024
#: Whole numbers up to here are exact as doubles, and so are their sums of products.
EXACT = float(1 << 53)


def usable(vector: Column) -> Column:
    """True for vectors that are neither null nor hold a null, an infinity or a NaN."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; components that a shorter vector lacks count as 0."""
    rows = np.zeros((len(vectors), width))
    for k, v in enumerate(vectors):
        rows[k, : len(v)] = v
    return rows


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers as longs; beyond a long's range, the nearest long."""
    largest = (np.abs(left).max(initial=0) * np.abs(right).max(initial=0)) * max(1, left.shape[1])
    if largest < EXACT:
        return (left @ right.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in left], dtype=object) @ np.array([[int(x) for x in row] for row in right], dtype=object).T
    return np.clip(exact, 1 - 2**63, 2**63 - 1).astype(np.int64)


def nearest_by_product(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``queries`` holds, itself left out.

    Components are scaled and rounded down to whole numbers first. Returns ``query``, ``rank`` (from 1), ``key``
    and ``score``, ties going to the smaller key. Vectors that are null or hold null or non-finite components
    take no part, nor do rows without a key; a shorter vector is filled up with zeros.

    Each vector joins the cell of its nearest pivot. A cell's summary (its pivot, its radius and the distances
    of its ``k + 1`` innermost members) bounds every inner product from both sides, so a query goes only to the
    cells that may hold one of its ``k`` best. Data stay in their cell, large cells being split, and each part
    is solved on its own; only the best of each part are ranked together.
    """
    held = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"), queries.alias("asks")).where(F.col("id").isNotNull() & usable(F.col("v")))
    whole = held.select("id", "asks", whole_numbers(F.col("v"), scale).alias("v"))
    width = whole.agg(F.max(F.size("v"))).first()[0] or 1
    pivots = _matrix(pd.Series([r.v for r in whole.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()], dtype=object), width)

    @pandas_udf("cell int, distance double")
    def nearest_pivot(rows: pd.Series) -> pd.DataFrame:
        x = _matrix(rows, width)
        squares = (x * x).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(axis=1)
        cell = squares.argmin(axis=1)
        return pd.DataFrame({"cell": cell.astype(np.int32), "distance": np.linalg.norm(x - pivots[cell], axis=1)})

    celled = materialize(whole.withColumn("near", nearest_pivot("v")).select("id", "asks", "v", "near.cell", "near.distance"))
    inner = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    innermost = celled.select("cell", "distance").withColumn("n", inner).where(F.col("n") <= k + 1).groupBy("cell").agg(F.sort_array(F.collect_list("distance")).alias("innermost"))
    sizes = celled.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius"))
    summary = sorted(sizes.join(innermost, "cell").collect())
    cells = np.array([s.cell for s in summary], dtype=np.int64)
    radius = np.array([s.radius for s in summary])
    parts = {s.cell: 1 + s.n // ROWS_PER_CELL_PART for s in summary}
    members = np.concatenate([np.full(len(s.innermost), c) for c, s in enumerate(summary)]) if summary else np.zeros(0, np.int64)
    reach = np.concatenate([s.innermost for s in summary]) if summary else np.zeros(0)

    @pandas_udf("array<int>")
    def cells_to_visit(rows: pd.Series) -> pd.Series:
        x = _matrix(rows, width)
        length = np.linalg.norm(x, axis=1)[:, None]
        centre = x @ pivots[cells].T
        slack = 1e-9 * (1 + length * (np.linalg.norm(pivots[cells], axis=1) + radius))
        floors = centre[:, members] - length * reach - slack[:, members]
        enough = np.sort(floors, axis=1)[:, -(k + 1)] if floors.shape[1] > k else np.full(len(x), -np.inf)
        visits = centre + length * radius + slack >= enough[:, None]
        return pd.Series([cells[v].astype(np.int32) for v in visits], dtype=object)

    part_of = F.element_at(F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]), F.col("cell")) if parts else F.lit(1)
    data = celled.select("cell", F.pmod(F.xxhash64("id"), part_of).cast("int").alias("part"), "id", "v", F.lit(False).alias("asks"))
    asking = celled.where("asks").select("id", "v", F.explode(cells_to_visit("v")).alias("cell"))
    asking = asking.select("cell", F.explode(F.sequence(F.lit(0), (part_of - 1).cast("int"))).alias("part"), "id", "v", F.lit(True).alias("asks"))

    def solve(_: tuple, asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query": [], "id": [], "score": []}, dtype="int64")]
        if len(there):
            there = there.sort_values("id")
            ids, x = there["id"].to_numpy(), _matrix(there["v"], width)
            for at in range(0, len(asked), QUERIES_AT_ONCE):
                some = asked.iloc[at : at + QUERIES_AT_ONCE]
                own = some["id"].to_numpy()
                for query, scores in zip(own, inner_products(_matrix(some["v"], width), x)):
                    others = np.flatnonzero(ids != query)
                    if len(others) > k:
                        others = others[scores[others] >= np.partition(scores[others], -k)[-k]]
                    order = others[np.argsort(-scores[others], kind="stable")[:k]]
                    found.append(pd.DataFrame({"query": query, "id": ids[order], "score": scores[order]}))
        return pd.concat(found)

    kind = dict(vectors.dtypes)[key]
    best = asking.groupBy("cell", "part").cogroup(data.groupBy("cell", "part")).applyInPandas(solve, f"query {kind}, id {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, among all, of each vector whose id is divisible by 100."""
    found = nearest_by_product(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", "vec_id", "score")
