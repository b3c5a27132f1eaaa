"""Nearest vectors by inner product, found by counting collisions on single random projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.session import materialize
from pulsekit.sources.tables import read_table

BLOCK_ROWS = 16_384
PROJECTIONS = 48
# Half the width of a window at search radius 1. A vector within the radius lies in one window with
# probability 0.79, so it collides with the query at least MIN_COLLISIONS times in 48 with 0.94.
HALF_WIDTH = 1.25
MIN_COLLISIONS = 34
RADII = np.array([0.3, 1.15, 1.3, 1.5, 2.0])
ROUNDING = 1e-5


class _Block:
    """Index of one block of vectors: for every projection the positions sorted by projected value.

    Vectors are scaled into the unit ball and get one more coordinate that puts them on its surface;
    the nearest of these to a query of length one is then the one with the largest inner product.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.longest = longest
        scaled = self.vectors / longest
        height = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
        self.directions = np.random.default_rng(17).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
        projected = np.column_stack([scaled, height]) @ self.directions
        self.order = np.argsort(projected, axis=0).T.copy()
        self.values = np.sort(projected, axis=0).T.copy()
        self.light = self.vectors.astype(np.float32)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query up to ``k`` ids and inner products, best first, ties by id."""
        lengths = np.linalg.norm(queries, axis=1)
        centres = (queries / lengths[:, None]) @ self.directions[:-1]
        reach = HALF_WIDTH * RADII
        low, high = (
            np.stack([np.searchsorted(v, c[:, None] + side * reach) for v, c in zip(self.values, centres.T)], axis=2) for side in (-1, 1)
        )
        return [self._search(*query, k) for query in zip(query_ids, queries, lengths, low, high)]

    def _search(self, query_id: int, query: np.ndarray, length: float, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Widen the windows around the query's projections from radius to radius, counting only what they gain.

        A vector is verified once it has collided often enough. The search ends when ``k`` verified
        vectors lie within the radius, or when everything has been verified.
        """
        counts = np.zeros(len(self.ids), np.uint8)
        open_ = self.ids != query_id
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.float32)
        light = query.astype(np.float32)
        slack = ROUNDING * self.longest * length
        for step, radius in enumerate((*RADII, None)):
            if radius is None:
                new = np.flatnonzero(open_)
            else:
                gained = ((low[step], high[step]),) if step == 0 else ((low[step], low[step - 1]), (high[step - 1], high[step]))
                for starts, ends in gained:
                    for order, start, end in zip(self.order, starts.tolist(), ends.tolist()):
                        counts[order[start:end]] += 1
                new = np.flatnonzero((counts >= MIN_COLLISIONS) & open_)
            open_[new] = False
            found, scores = np.concatenate([found, new]), np.concatenate([scores, self.light.take(new, axis=0) @ light])
            if radius is not None and np.count_nonzero(scores >= (1 - radius**2 / 2) * self.longest * length) >= k:
                break
        if len(found) > k:  # single precision leaves out only what can't be among the best
            found = found[scores >= np.partition(scores, -k)[-k] - slack]
        exact = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -exact))[:k]
        return self.ids[found[best]], exact[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``. A query never finds the rows that carry its own id.
    Vectors that are null, empty, zero or hold a null or non-finite component take no part, nor do rows
    without id or with another length than most. Fewer than ``k`` candidates are all returned.

    All vectors are indexed, in blocks of bounded size chosen by row and not by value, and the queries
    stream through each block's index. Every block returns its ``k`` best, which Spark merges.
    """
    valid = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x <> 0)"
    )
    rows = materialize(valid(vectors).withColumn("row", F.monotonically_increasing_id()))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    count, longest, width = rows.agg(F.count("*"), F.max(norm), F.mode(F.size("embedding"))).first()
    blocks = -(-count // BLOCK_ROWS) or 1
    same = F.size("embedding") == (width or 0)
    stored = rows.where(same).select(F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("query"), "vec_id", "embedding")
    asked = valid(queries).where(same).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("query"), "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, parts, index = None, [], [], None
        for batch in batches:
            keys = batch["block"].to_numpy() * 2 + batch["query"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
            for start, end in zip(edges[:-1], edges[1:]):
                part = batch.slice(start, end - start)
                matrix = part["embedding"].flatten().to_numpy().reshape(part.num_rows, -1)
                if part["block"][0].as_py() != block:
                    block, ids, parts, index = part["block"][0].as_py(), [], [], None
                if not part["query"][0].as_py():
                    ids.append(part["vec_id"].to_numpy())
                    parts.append(matrix)
                    continue
                if not parts:
                    continue
                index = index or _Block(np.concatenate(ids), np.concatenate(parts), longest)
                asked_ids = part["vec_id"].to_numpy()
                found = index.nearest(asked_ids, matrix, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked_ids, [len(f[0]) for f in found])), *(pa.array(np.concatenate([f[i] for f in found])) for i in (0, 1))],
                    ["query_id", "vec_id", "score"],
                )

    by_block = stored.union(asked).repartition("block").sortWithinPartitions("block", "query")
    found = by_block.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth of them."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
