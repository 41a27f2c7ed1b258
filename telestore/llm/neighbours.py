"""Approximate nearest neighbours by multi-index hashing.

A rotation learnt from a sample turns vectors into binary codes whose
Hamming distance follows the angle between them.  Codes are cut into
substrings and each substring has an index.  By the pigeonhole principle a
code within Hamming radius r of a query agrees with it in some substring up
to r / m bits, so probing the m indexes finds every code in the radius.  The
codes found are ranked by their original vectors.

Vectors are held in blocks, each with its own index, and queries in blocks
too; every query block meets every vector block.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telestore.llm.storing import stored
from telestore.sources.tables import table_path

#: Vectors that the rotation is learnt from at most, picked by a hash of their id.
SAMPLE_ROWS = 20_000
SUBSTRING_BITS = 8
#: Share of differing bits up to which every code is found; two codes of unrelated vectors differ in half of theirs.
RADIUS = 0.44
#: Codes to rank for each neighbour asked for, at least.
LEAST_CODES = 40
ROTATION_STEPS = 30
INDEX_ROWS = 40_000
QUERY_ROWS = 4_000


def learn_rotation(vectors: np.ndarray, n_bits: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection to ``n_bits`` real values whose signs are the code.

    Principal axes, turned so that the values lie close to the corners of
    the cube that their signs stand for.
    """
    mean = vectors.mean(0)
    centred = vectors - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :n_bits]
    flat = centred @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1], axes.shape[1])))
    for _ in range(ROTATION_STEPS):
        u, _, v = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    return mean, axes @ turn


def codes(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """One byte per substring of SUBSTRING_BITS bits."""
    return np.packbits((vectors - mean) @ projection >= 0, axis=1)


@cache
def probes(radius: int) -> np.ndarray:
    """All differences of a substring of up to ``radius`` bits."""
    return np.array([sum(1 << b for b in flipped) for r in range(radius + 1) for flipped in combinations(range(SUBSTRING_BITS), r)])


class MultiIndex:
    """Codes indexed by each of their substrings."""

    def __init__(self, all_codes: np.ndarray):
        self.codes = all_codes
        self.order = [np.argsort(column, kind="stable") for column in all_codes.T]
        self.starts = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(all_codes.T, self.order, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Row and distance of every code within Hamming ``radius``."""
        hit = np.zeros(len(self.codes), bool)
        for value, order, starts in zip(code, self.order, self.starts, strict=True):
            for p in probes(radius // len(code)) ^ int(value):
                hit[order[starts[p]:starts[p + 1]]] = True
        rows = np.flatnonzero(hit)
        kind = np.uint64 if len(code) % 8 == 0 else np.uint8
        distance = np.bitwise_count(self.codes.view(kind)[rows] ^ code.view(kind)).sum(1)
        return rows[distance <= radius]


def search_block(query_ids, queries, ids, vectors, mean, projection, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of a block for each query: query id, vector id, inner product.

    Where a radius holds too few codes it grows, up to the whole block.
    """
    n_bits = projection.shape[1]
    index, query_codes = MultiIndex(codes(vectors, mean, projection)), codes(queries, mean, projection)
    found = []
    for q, vector, code in zip(query_ids, queries, query_codes, strict=True):
        radius = int(RADIUS * n_bits)
        while True:
            rows = index.within(code, min(radius, n_bits))
            rows = rows[ids[rows] != q]
            if len(rows) >= LEAST_CODES * k or radius >= n_bits:
                break
            radius += len(code)
        if len(rows) > k:
            rough = vectors[rows] @ vector
            rows = rows[rough >= np.partition(rough, len(rough) - k)[len(rough) - k] - 1e-9 * (1 + np.abs(rough).max())]
        scores = (vectors[rows] * vector).sum(1)
        best = np.lexsort((ids[rows], -scores))[:k]
        found.append((np.full(len(best), q), ids[rows[best]], scores[best]))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of the vectors that have a direction: no null or non-finite part, not all zero."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(good)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query its ``k`` nearest vectors by inner product, itself left out.

    Both tables hold vec_id, unique, and embedding, all of one length.
    Returns query_id, rank from 1, vec_id and score, ties going to the
    smaller vec_id.  Every vector is indexed; only the rotation is learnt
    from a sample.  Unusable vectors take no part; other columns are ignored.
    """
    base, asked = usable(vectors), usable(queries)
    sample = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select(F.col("embedding").cast("array<float>")).toArrow()
    spark = vectors.sparkSession
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    matrix = _matrix(sample.column(0)).astype(np.float64)
    shared = spark.sparkContext.broadcast(learn_rotation(matrix, matrix.shape[1] // SUBSTRING_BITS * SUBSTRING_BITS or matrix.shape[1]))
    n_index, n_query = (max(1, -(-df.count() // size)) for df, size in ((base, INDEX_ROWS), (asked, QUERY_ROWS)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = base.withColumn("v", part(n_index)).withColumn("q", every(n_query))
    right = asked.withColumn("q", part(n_query)).withColumn("v", every(n_index))

    def search(rows: pa.Table, questions: pa.Table) -> pa.Table:
        if not rows.num_rows or not questions.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        q, v, s = search_block(questions.column("vec_id").to_numpy(), _matrix(questions.column("embedding")), rows.column("vec_id").to_numpy(),
                               _matrix(rows.column("embedding")), *shared.value, k)
        return pa.table({"query_id": q, "vec_id": v, "score": s})

    near = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return stored(near, "near-vectors").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
