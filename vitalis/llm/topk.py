"""Exact top-k search by inner product over KD-trees, one for each shard of the vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, written

SCALE = 1024
TOP = 10
QUERY_EVERY = 100
LEAF = 64
SHARD_VECTORS = 8192
BLOCK_QUERIES = 512
FOUND = "query_row long, query_id long, vec_id long, score long"


@dataclass
class KDTree:
    """Vectors in tree order, and for each node its range of them, children and tight bounding box."""

    points: np.ndarray
    order: np.ndarray
    ranges: list[tuple[int, int]]
    children: list[tuple[int, int] | None]
    low: np.ndarray
    high: np.ndarray


def build_tree(points: np.ndarray, leaf: int = LEAF) -> KDTree:
    """Split at the median of the widest side of each box until at most ``leaf`` vectors are left.

    Equal values may lie on both sides of a split, so ties never stop it.
    """
    order = np.arange(len(points))
    ranges, children, low, high = [(0, len(points))], [], [], []
    for begin, end in ranges:  # grows while it is read
        own = points[order[begin:end]]
        low.append(own.min(axis=0))
        high.append(own.max(axis=0))
        if end - begin <= leaf or not (high[-1] > low[-1]).any():
            children.append(None)
            continue
        half = (end - begin) // 2
        order[begin:end] = order[begin:end][np.argpartition(own[:, (high[-1] - low[-1]).argmax()], half)]
        children.append((len(ranges), len(ranges) + 1))
        ranges += [(begin, begin + half), (begin + half, end)]
    return KDTree(points[order], order, ranges, children, np.array(low), np.array(high))


def search_tree(
    tree: KDTree, ids: np.ndarray, rows: np.ndarray, query: np.ndarray, bounds: np.ndarray, own_row: int, top: int, kth: int | None
) -> list[tuple[int, int]]:
    """Best (score, -id) of the tree's vectors for a query, leaving out the row ``own_row``.

    ``ids`` and ``rows`` are in tree order and ``bounds`` has each box's highest
    possible score.  Boxes are opened best first.  ``kth`` is a score that ``top``
    other vectors are known to reach; with the kth best found here it ends the
    search at the first box that cannot reach it.  Ties go to smaller ids, so a
    box that can only equal the kth score is still opened.
    """
    best: list[tuple[int, int]] = []
    boxes = [(-int(bounds[0]), 0)]
    while boxes:
        bound, node = heapq.heappop(boxes)
        if (kth is not None and -bound < kth) or (len(best) == top and -bound < best[0][0]):
            break
        if tree.children[node] is not None:
            for child in tree.children[node]:
                heapq.heappush(boxes, (-int(bounds[child]), child))
            continue
        begin, end = tree.ranges[node]
        scores = tree.points[begin:end] @ query
        least = max(x for x in (kth, best[0][0] if len(best) == top else None, scores.min()) if x is not None)
        for k in np.flatnonzero(scores >= least):
            if rows[begin + k] != own_row:
                found = (int(scores[k]), -int(ids[begin + k]))
                if len(best) < top:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
    return best


def _column(rows: pa.StructArray, name: str) -> np.ndarray:
    """A field of packed rows; vectors come as one row each."""
    values = dict(zip((f.name for f in rows.type), rows.flatten(), strict=True))[name]
    if name == "vector":
        return values.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    return values.to_numpy(zero_copy_only=False)


def _products_in(*vectors: np.ndarray) -> type:
    """Double precision where every inner product is exact in it, else Python's integers."""
    peak = max((max(abs(int(v.min())), abs(int(v.max()))) for v in vectors if v.size), default=0)
    return np.float64 if peak**2 * max(1, vectors[0].shape[1]) < 2**52 else object


def _search(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """Search every (shard, block of queries) row; one output row per neighbour found."""
    names = [field.split()[0] for field in FOUND.split(", ")]
    for batch in batches:
        for k in range(len(batch)):
            stored, asked = batch["points"][k].values, batch["queries"][k].values
            points, queries = _column(stored, "vector"), _column(asked, "vector")
            tree = build_tree(points)
            kind = _products_in(points, queries)
            queries, low, high = queries.astype(kind), tree.low.astype(kind), tree.high.astype(kind)
            tree.points = tree.points.astype(kind)
            ids, rows = _column(stored, "vec_id")[tree.order], _column(stored, "row")[tree.order]
            bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
            found = []
            for x, query, bound in zip(asked.to_pylist(), queries, bounds, strict=True):
                near = search_tree(tree, ids, rows, query, bound, x["row"], top, x["kth"])
                found += [(x["row"], x["vec_id"], -name, score) for score, name in near]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)


def top_inner_products(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` rows with the highest inner product for every query row, exactly.

    ``vectors`` has ``vec_id`` and ``vector`` (an array of long integers); rows for
    which ``is_query`` holds are queries against every row but themselves.  Rows are
    dealt into shards by hash, and queries into blocks; each shard's tree meets each
    block once.  The first shard goes alone: its kth scores then bound the search of
    all others.  At most ``top`` rows for each query and shard leave a task.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.  Ties go to the
    smaller ``vec_id``; equal vectors and repeated ids are rows of their own; rows
    with a null id or vector take no part; vectors meet those of equal length only;
    fewer rows than ``top`` give fewer results.  Scores must fit a long.
    """
    rows = written(
        vectors.where("vec_id is not null and vector is not null").select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long"),
            "vector",
            F.size("vector").alias("dimensions"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        ),
        "topk",
    )
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_shards, n_blocks = (max(1, -(-n // size)) for n, size in ((total, SHARD_VECTORS), (asked, BLOCK_QUERIES)))

    def dealt(parts: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(parts))

    shards = rows.groupBy("dimensions", dealt(n_shards, 1).alias("shard")).agg(
        F.collect_list(F.struct("row", "vec_id", "vector")).alias("points")
    )

    def search(shards: DataFrame, queries: DataFrame, parts: int) -> DataFrame:
        blocks = queries.groupBy("dimensions", dealt(n_blocks, 2).alias("block")).agg(
            F.collect_list(F.struct("row", "vec_id", "vector", "kth")).alias("queries")
        )
        pairs = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(
            blocks, ["dimensions", "block"]
        )
        spread = pairs.repartition(parts, "dimensions", "shard", "block")
        return spread.select("points", "queries").mapInArrow(lambda batches: _search(batches, top), FOUND)

    queries = rows.where("asks")
    first = written(search(shards.where("shard = 0"), queries.withColumn("kth", F.lit(None).cast("long")), n_blocks), "topk")
    reached = first.groupBy(F.col("query_row").alias("row")).agg(F.when(F.count("*") >= top, F.min("score")).alias("kth"))
    others = search(shards.where("shard > 0"), queries.join(reached, "row", "left"), min(4 * n_shards * n_blocks, 20_000))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best matches among all ``embeddings`` for every hundredth one, by inner product of scaled integers."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    vectors = read_table(spark, root, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % QUERY_EVERY == 0)
