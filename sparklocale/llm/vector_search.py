"""Exact top-k search by inner product, dimension block by dimension block.

Queries meet all other rows in tiles of bounded size.  Within a tile the vectors lie in
vertical layout, one row per dimension.  Scores are added up over blocks of dimensions.
After each block, what the remaining dimensions can still add is bounded by the product of
the remaining lengths (Cauchy-Schwarz), and candidates that can't reach any query's
present k-th best score are compacted away.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklocale.session import materialize

DIMENSIONS = 16
QUERIES, ROWS = 1_000, 4_000

FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``, each component as floor(scale * component).

    Rows without an id or vector, or with a null or non-finite component, are left out.
    Of rows that share a ``vec_id`` the smallest vector stands for all.
    """
    infinite = F.lit(float("inf"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    rounded = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    return vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(usable).groupBy("vec_id").agg(F.min(rounded).alias("v"))


def best_in_tile(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query its k best rows of the tile; ties go to the smaller ``vec_id``.

    All values are whole numbers, so sums in double precision are exact up to 2**53.
    """
    found = []
    for width, rows in rows.groupby(rows["v"].map(len)):
        own = queries[queries["v"].map(len) == width]
        if own.empty:
            continue
        rows = rows.sort_values("vec_id")
        names, ids = own["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        q, c = np.stack(own["v"].tolist()), np.stack(rows["v"].tolist()).T.copy()
        # Widest-spread dimensions first: they tell candidates apart soonest.
        order = np.argsort(-c.std(axis=1), kind="stable")
        q, c = q[:, order], c[order]
        score = np.zeros((len(q), c.shape[1]))
        score[names[:, None] == ids] = -np.inf
        for at in range(0, width, DIMENSIONS):
            to = at + DIMENSIONS
            score += q[:, at:to] @ c[at:to]
            if to < width and c.shape[1] > k:
                rest = np.linalg.norm(q[:, to:], axis=1)[:, None] * np.linalg.norm(c[to:], axis=0)
                sure = np.partition(score - rest, -k, axis=1)[:, -k][:, None]
                alive = (score + rest >= sure - 1e-6).any(axis=0)
                if alive.mean() < 0.9:
                    score, c, ids = score[:, alive], c[:, alive], ids[alive]
        # Ids are in order, so a stable sort leaves ties to the smaller one.
        top = np.argsort(-score, axis=1, kind="stable")[:, :k]
        best = np.take_along_axis(score, top, axis=1)
        real = np.isfinite(best)
        found.append(pd.DataFrame({"query_id": np.repeat(names, real.sum(axis=1)), "vec_id": ids[top][real], "score": best[real].astype("int64")}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's k best rows.

    ``vectors`` comes from ``whole_vectors``; ``is_query`` is a condition on ``vec_id``.
    A row is never its own result.  Vectors of different lengths don't meet.
    """
    vectors = materialize(vectors)
    n_rows, n_queries = vectors.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    row_tiles, query_tiles = -(-n_rows // ROWS) or 1, -(-n_queries // QUERIES) or 1
    tile = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = vectors.where(is_query).withColumn("q", tile(query_tiles, 1)).withColumn("r", every(row_tiles))
    rows = vectors.withColumn("r", tile(row_tiles, 2)).withColumn("q", every(query_tiles))
    near = queries.groupBy("q", "r").cogroup(rows.groupBy("q", "r")).applyInPandas(lambda a, b: best_in_tile(a, b, k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_k(whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")), F.col("vec_id") % 20 == 0)
