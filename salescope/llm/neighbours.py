"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree splits space by hyperplanes halfway between two random vectors of a part, down to
leaves of about ``LEAF`` sample vectors. The forest is grown on a sample of at most ``SAMPLE``
vectors and then holds every vector of the table. A query descends all trees at once through
one priority queue, ordered by how far the query is from the wrong side of the hyperplanes it
crossed, until its leaves hold as many sample vectors as ``SHARE`` of the sample, those found
by several trees counted each time. All vectors of these leaves are ranked by exact distance.
Queries are searched in blocks, each against all vectors.

Equal vectors are equally far from any query, so that only the first of them can be among its
nearest: those with the ``NEAREST`` + 1 smallest ids are compared.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm import tables

NEAREST = 10
TREES = 12
LEAF = 64
SAMPLE = 50_000
#: Of the sample; vectors without clusters need this much for a recall of 0.9.
SHARE = 1.0
LEAST = 5000
QUERIES_AT_ONCE = 2000


class Tree(NamedTuple):
    """Nodes in arrays; a child below 0 is the leaf -1 - child."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    sizes: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        at = np.zeros(len(vectors), np.int64) if len(self.normals) else np.full(len(vectors), -1)
        while len(inner := np.flatnonzero(at >= 0)):
            node = at[inner]
            right = np.einsum("ij,ij->i", vectors[inner], self.normals[node]) > self.offsets[node]
            at[inner] = self.children[node, right.astype(np.int64)]
        return -1 - at


def grow_tree(sample: np.ndarray, seed: int) -> Tree:
    random = np.random.default_rng(seed)
    normals, offsets, children, sizes = [], [], [], []

    def leaf(rows: np.ndarray) -> int:
        sizes.append(len(rows))
        return -len(sizes)

    root = [np.arange(len(sample)), None, 0]
    parts = [root]
    while parts:
        rows, parent, side = parts.pop()
        split = None
        if len(rows) > LEAF:
            for _ in range(3):
                a, b = sample[random.choice(rows, 2, replace=False)]
                right = sample[rows] @ (b - a) > (b - a) @ (a + b) / 2
                if 0.05 < right.mean() < 0.95:
                    split = a, b, right
                    break
        if split:
            a, b, right = split
            norm = np.linalg.norm(b - a)
            normals.append((b - a) / norm)
            offsets.append((b - a) @ (a + b) / 2 / norm)
            children.append([0, 0])
            made = len(normals) - 1
            parts += [[rows[~right], made, 0], [rows[right], made, 1]]
        else:
            made = leaf(rows)
        if parent is not None:
            children[parent][side] = made
    return Tree(np.array(normals).reshape(-1, sample.shape[1]), np.array(offsets), np.array(children).reshape(-1, 2), np.array(sizes))


def search(forest: list[Tree], query: np.ndarray, enough: float) -> list[tuple[int, int]]:
    """The leaves (tree, leaf) to look into, nearest first, until they hold ``enough``."""
    queue = [(-np.inf, k, 0 if len(tree.normals) else -1) for k, tree in enumerate(forest)]
    sides = [tree.normals @ query - tree.offsets for tree in forest]
    found, held = [], 0
    while queue and held < enough:
        distance, k, node = heapq.heappop(queue)
        while node >= 0:
            margin = sides[k][node]
            near = int(margin > 0)
            heapq.heappush(queue, (max(distance, abs(margin)), k, int(forest[k].children[node, 1 - near])))
            node = int(forest[k].children[node, near])
        found.append((k, -1 - node))
        held += forest[k].sizes[-1 - node]
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that have a place in space: not null, not
    zero, without null or non-finite components, and as long as most others (the shorter length
    in a tie). Rows with the same vec_id count as one, the smallest of their vectors."""
    embedding = F.col("embedding").cast("array<double>")
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = vectors.select("vec_id", embedding.alias("embedding")).where(
        "vec_id IS NOT NULL AND embedding IS NOT NULL").where(~odd & F.exists("embedding", lambda x: x != 0))
    usual = found.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    found = found.where(F.size("embedding") == (usual.length if usual else 0))
    return found.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


_RESULT = "query_id long, rank int, vec_id long, score double"


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.empty((0, 0))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEAREST) -> DataFrame:
    """Each query's nearest vectors other than its own row, by Euclidean distance.

    vectors and queries: vec_id and embedding, as ``usable`` gives them, all of one length.
    Returns query_id, rank (from 1), vec_id and score (the distance); ties go to the smaller
    vec_id. A query gets all other vectors if there are fewer than ``count``."""
    first = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = vectors.withColumn("place", F.row_number().over(first)).where(F.col("place") <= count + 1).drop("place")
    vectors = tables.stored(vectors, "vectors")
    nothing = vectors.sparkSession.createDataFrame([], _RESULT)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    if not sample.num_rows:
        return nothing
    sample = _matrix(sample.column(0).combine_chunks())
    forest = [grow_tree(sample, seed) for seed in range(TREES)]
    enough = max(LEAST, SHARE * len(sample))

    def compare(asked: np.ndarray, asked_ids: np.ndarray):
        """Each query's nearest among a task's vectors that lie in the query's leaves."""
        opened = [np.zeros((len(asked), len(tree.sizes)), bool) for tree in forest]
        for row, query in enumerate(asked):
            for k, leaf in search(forest, query, enough):
                opened[k][row, leaf] = True

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0), np.empty(0, np.int64))] * len(asked)
            for batch in tables.slices(batches):
                ids, points = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"))
                leaves = [tree.leaves(points) for tree in forest]
                for row, query in enumerate(asked):
                    near = np.any([opened[k][row][leaves[k]] for k in range(TREES)], axis=0) & (ids != asked_ids[row])
                    distances = np.concatenate([best[row][0], np.sqrt(((points[near] - query) ** 2).sum(axis=1))])
                    found = np.concatenate([best[row][1], ids[near]])
                    order = np.lexsort((found, distances))[:count]
                    best[row] = distances[order], found[order]
            sizes = [len(found) for _, found in best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(asked_ids, sizes)), pa.array(np.concatenate([found for _, found in best])),
                 pa.array(np.concatenate([distances for distances, _ in best]))], ["query_id", "vec_id", "score"])

        return run

    path = tables.new_folder(vectors.sparkSession, "neighbours")
    blocks = 1 + queries.count() // QUERIES_AT_ONCE
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "embedding").toArrow()
        if asked.num_rows:
            run = compare(_matrix(asked.column("embedding").combine_chunks()), asked.column("vec_id").to_numpy())
            found = vectors.mapInArrow(run, "query_id long, vec_id long, score double")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            found.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
    return vectors.sparkSession.read.schema(_RESULT).parquet(path) if queries.limit(1).count() else nothing


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every hundredth one."""
    vectors = usable(tables.read(spark, root, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
