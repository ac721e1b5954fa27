"""Exact search for the highest inner products with two cover trees.

Stored vectors are dealt into blocks and queries into groups; every block meets every
group in one task. There, both sides are indexed by cover trees, and a pair of nodes is
skipped if the product of their centres plus what their covering radii allow stays below
the worst k-th score of the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A node of so many vectors is scanned at once; larger ones are always split, so LEAF x LEAF scores are held at most.
LEAF = 1024
#: Numbers in the vectors of a block, and of a group of queries, at most on average.
BLOCK = 1 << 24
#: So many blocks at least, for machines to share the work.
LEAST_BLOCKS = 32


@dataclass
class Node:
    """Vectors within ``radius`` of ``centre``; a leaf holds ``rows``, others ``children``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Index ``points``; each level's children cover half their parent's radius.

    Centres are taken from the points not yet covered, so they lie further apart than what
    they cover. Where distances are so alike that centres cover next to nothing, the rest is
    halved along the line to its farthest point until it fits into leaves.
    """
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows[0]]
    away = np.linalg.norm(points[rows] - centre, axis=1)
    node = Node(centre, float(away.max()), rows)
    if len(rows) <= LEAF:
        return node
    left, lonely = rows, 0
    while len(left) > LEAF and lonely < 4 and node.radius:
        near = np.linalg.norm(points[left] - points[left[0]], axis=1) <= node.radius / 2
        if near.sum() < len(rows) // 16:
            lonely += 1
            left = np.roll(left, -1)
            continue
        node.children.append(cover_tree(points, left[near]))
        left = left[~near]
    if len(left):
        node.children += halved(points, left)
    return node


def halved(points: np.ndarray, rows: np.ndarray) -> list[Node]:
    """Leaves of at most ``LEAF`` of the ``rows``, neighbours together as far as one line can tell."""
    centre = points[rows].mean(axis=0)
    away = np.linalg.norm(points[rows] - centre, axis=1)
    if len(rows) <= LEAF:
        return [Node(centre, float(away.max()), np.sort(rows))]
    along = np.argsort(points[rows] @ (points[rows[away.argmax()]] - centre), kind="stable")
    middle = len(rows) // 2
    return halved(points, rows[along[:middle]]) + halved(points, rows[along[middle:]])


def top_k(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best points but itself, ties to the smaller id.

    Missing places have score -inf. Vectors hold whole numbers whose products are exact in
    the arrays' type.
    """
    order = np.argsort(ids, kind="stable")  # rows of a leaf then stand in the order of ids
    points, ids = points[order], ids[order]
    scores = np.full((len(queries), k), -np.inf)
    found = np.zeros((len(queries), k), np.int64)
    stack = [(cover_tree(queries), cover_tree(points))]
    while stack:
        asked, held = stack.pop()
        most = (float(asked.centre @ held.centre) + asked.radius * np.linalg.norm(held.centre)
                + held.radius * np.linalg.norm(asked.centre) + asked.radius * held.radius)
        if most + 1e-4 * abs(most) + 1 < scores[asked.rows, -1].min():
            continue
        if asked.children and (not held.children or asked.radius >= held.radius):
            stack += [(child, held) for child in asked.children]
        elif held.children:
            # The most promising child last, so it is searched first.
            stack += [(asked, child) for child in sorted(held.children, key=lambda c: float(asked.centre @ c.centre))]
        else:
            merge_best(scores, found, asked.rows, queries, query_ids, np.sort(held.rows), points, ids)
    return scores, found


def merge_best(scores: np.ndarray, found: np.ndarray, rows: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
               columns: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
    """Put the points of one leaf, in the order of ids, among the best so far of another leaf's queries."""
    k = scores.shape[1]
    got = queries[rows] @ points[columns].T
    got[query_ids[rows][:, None] == ids[columns]] = -np.inf
    better = got.max(axis=1) >= scores[rows, -1]  # an equal score may have a smaller id
    rows, got = rows[better], got[better]
    if not len(rows):
        return
    if len(columns) > k:
        # Points above the k-th score, and of those equal to it the first ones.
        last = np.partition(got, -k, axis=1)[:, -k, None]
        above, equal = got > last, got == last
        room = k - above.sum(axis=1, keepdims=True)
        best = np.nonzero(above | (equal & (np.cumsum(equal, axis=1, dtype=np.int32) <= room)))[1].reshape(-1, k)
    else:
        best = np.broadcast_to(np.arange(len(columns)), got.shape)
    merged = np.concatenate([scores[rows], np.take_along_axis(got, best, 1)], axis=1)
    names = np.concatenate([found[rows], ids[columns][best]], axis=1)
    best = np.lexsort((names, -merged), axis=1)[:, :k]
    scores[rows], found[rows] = np.take_along_axis(merged, best, 1), np.take_along_axis(names, best, 1)


def matrix(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    """floor(``scale`` x component) of vectors of one length, a row each."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    out = np.empty(len(flat))
    np.multiply(flat, scale, out=out, dtype=float)
    return np.floor(out, out=out).reshape(len(vectors), -1)


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: float = 64.0) -> DataFrame:
    """The ``k`` stored vectors of highest inner product for each query: query_id, rank, id, score.

    Components become floor(``scale`` x component), so scores are exact whole numbers as long
    as they stay below 2**53. A query's own row is no candidate; ties go to the smaller id; a
    query with fewer candidates gets all. Vectors that are null, empty, or hold a null or
    non-finite component take no part, and only vectors of equal length meet.
    """
    def whole(df: DataFrame) -> DataFrame:
        fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where((F.size(vector_col) > 0) & fine).select(
            F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("width"), F.col(vector_col).alias("vector"))

    def parts(df: DataFrame) -> int:
        return -(-(df.agg(F.sum(F.col("width").cast("long"))).first()[0] or 0) // BLOCK)

    stored, asked = whole(vectors), whole(queries)
    blocks, groups = max(LEAST_BLOCKS, parts(stored)), max(1, parts(asked))

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)).cast("array<long>")))

    def meet(held: pa.Table, asking: pa.Table) -> pa.Table:
        ids, query_ids = held["id"].to_numpy(), asking["id"].to_numpy()
        row, place = np.zeros((2, 0), np.int64)
        scores, found = np.zeros((0, k)), np.zeros((0, k), np.int64)
        if len(ids) and len(query_ids):
            points, wanted = matrix(held["vector"], scale), matrix(asking["vector"], scale)
            # No sum on the way to a product is larger than the product of the lengths.
            if np.linalg.norm(points, axis=1).max() * np.linalg.norm(wanted, axis=1).max() < 1 << 24:
                points, wanted = points.astype(np.float32), wanted.astype(np.float32)
            scores, found = top_k(wanted, query_ids, points, ids, k)
            row, place = np.nonzero(scores > -np.inf)
        return pa.table({"query_id": query_ids[row], "id": found[row, place], "score": scores[row, place].astype("int64")})

    keys = ["width", "block", "group"]
    best = dealt(stored, "block", blocks, "group", groups).groupBy(*keys).cogroup(
        dealt(asked, "group", groups, "block", blocks).groupBy(*keys)).applyInArrow(
        meet, "query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
