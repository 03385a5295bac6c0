"""Retrieval inputs: overlapping text chunks and exact cosine nearest neighbours."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chunk_documents(docs: DataFrame, size: int = 512, overlap: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fixed-size character chunks starting every ``size - overlap`` code points, over the whole text."""
    if not 0 <= overlap < size:
        raise ValueError("overlap must be in [0, size)")
    step = size - overlap
    rows = docs.filter(F.col(text_col).isNotNull() & (F.length(text_col) > 0))
    starts = F.sequence(F.lit(0), F.length(text_col) - 1, F.lit(step))
    ex = rows.select(id_col, text_col, F.posexplode(starts).alias("chunk_index", "start"))
    return ex.select(
        id_col,
        F.col("chunk_index").cast("int").alias("chunk_index"),
        F.col("start").cast("int").alias("start"),
        F.substring(F.col(text_col), F.col("start") + 1, size).alias("chunk"),
    )


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and lengths of the rows that have a direction, by ascending id."""
    table = table.sort_by("vid")
    flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    v = flat.astype(np.float64).reshape(len(table), -1)
    length = np.linalg.norm(v, axis=1)
    ok = np.isfinite(length) & (length > 0)
    return table["vid"].to_numpy()[ok], v[ok], length[ok]


def _first_in_group(groups: np.ndarray, most: int) -> np.ndarray:
    """Which entries are among the first ``most`` of their group; ``groups`` need not be sorted."""
    order = np.argsort(groups, kind="stable")
    place = np.arange(len(order))
    new = np.append(True, np.diff(groups[order]) != 0)[: len(order)]
    kept = np.zeros(len(order), bool)
    kept[order] = place - np.maximum.accumulate(np.where(new, place, 0)) < most
    return kept


def nearest_in_block(queries: pa.Table, stored: pa.Table, k: int, step: int = 512, width: int = 64) -> pa.Table:
    """The ``k`` stored vectors most similar to each query, other than itself; ties to the smaller id.

    Products in single precision leave a few candidates for each query, with room
    for their rounding. Those are compared again in double precision.
    """
    (qid, q, qn), (cid, c, cn) = _vectors(queries), _vectors(stored)
    found = [(qid[:0], cid[:0], qn[:0])]
    if len(qid) and len(cid):
        # A query leaves out the rows with its own id; of equal vectors, only the first can be among the nearest.
        most = k + int(np.unique(cid, return_counts=True)[1].max())
        same = np.unique(c.view(np.dtype((np.void, c.itemsize * c.shape[1]))).ravel(), return_inverse=True)[1].ravel()
        first = _first_in_group(same, most)
        cid, c, cn = cid[first], c[first], cn[first]
        unit = np.zeros((-(-len(cid) // width) * width, c.shape[1]), np.float32)
        unit[: len(cid)] = c / cn[:, None]
        slack = np.float32(4 * (c.shape[1] + 8) * 2.0**-24)
        for at in range(0, len(qid), step):
            part = slice(at, at + step)
            near = (q[part] / qn[part, None]).astype(np.float32) @ unit.T
            near[:, len(cid):] = -2
            # The largest values of as many runs of columns are a lower bound for the last one wanted.
            tops = near.reshape(len(near), -1, width).max(axis=2)
            bound = np.partition(tops, -most, axis=1)[:, -most] - slack if tops.shape[1] > most else np.full(len(near), -1.5, np.float32)
            i, j = np.divmod(np.flatnonzero(near >= np.maximum(bound, -1.5)[:, None]), near.shape[1])
            i, j = (x[qid[part][i] != cid[j]] for x in (i, j))
            exact = np.empty(len(i))
            for some in (slice(x, x + 65536) for x in range(0, len(i), 65536)):
                exact[some] = np.einsum("ij,ij->i", q[part][i[some]], c[j[some]]) / (qn[part][i[some]] * cn[j[some]])
            order = np.lexsort((j, -exact, i))
            i, j, exact = i[order], j[order], exact[order]
            kept = _first_in_group(i, k)
            found.append((qid[part][i[kept]], cid[j[kept]], exact[kept]))
    return pa.table(dict(zip(("query_id", "vec_id", "similarity"), map(np.concatenate, zip(*found)))))


def retrieve_top_k(vectors: DataFrame, k: int = 5, block_rows: int = 32768, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """For every vector, the ``k`` most cosine-similar other vectors (ties to the smaller id).

    Exact: vectors are dealt into blocks of about ``block_rows``, and each pair of
    blocks is one group that ``nearest_in_block`` compares, so at most ``k`` rows
    per query and block leave a task. A final per-query top-``k`` merges the
    blocks. Zero-length vectors and missing vectors have no similarity and are
    never retrieved.
    """
    vectors = vectors.filter(F.col(vec_col).isNotNull() & (F.size(vec_col) > 0))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n = vectors.count()
    blocks = max(1, math.ceil(n / block_rows), min(math.ceil(n / 1024), math.ceil(math.sqrt(2 * cores))))
    base = vectors.select(F.col(id_col).alias("vid"), F.col(vec_col).alias("v"), (F.abs(F.xxhash64(id_col)) % blocks).cast("int").alias("blk"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = base.select("vid", "v", F.col("blk").alias("qb"), every.alias("cb")).repartition(blocks * blocks, "qb", "cb")
    stored = base.select("vid", "v", F.col("blk").alias("cb"), every.alias("qb")).repartition(blocks * blocks, "qb", "cb")

    def nearest(asked: pa.Table, known: pa.Table) -> pa.Table:
        return nearest_in_block(asked, known, k)

    partial = queries.groupBy("qb", "cb").cogroup(stored.groupBy("qb", "cb")).applyInArrow(nearest, "query_id long, vec_id long, similarity double")
    w = Window.partitionBy("query_id").orderBy(F.desc("similarity"), F.asc("vec_id"))
    ranked = partial.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "similarity").orderBy("query_id", "rank")
