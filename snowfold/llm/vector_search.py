"""Exact top-k inner products with a cover tree on either side.

Vectors are dealt into blocks, and every block of queries meets every block of candidates in a task
of its own. There a cover tree over the queries and one over the candidates are walked together: a
pair of nodes is dropped when no inner product between their members can reach the worst kth score
that the node's queries hold already.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowfold.llm.tables import stored

BLOCK = 8192
LEAF = 64
#: Stands for "no candidate yet"; scores are kept above it.
NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """Members lie within ``radius`` of ``center``; either children or a leaf's rows."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Nodes whose children cover them with balls of half the radius or less."""
    rows = np.arange(len(points)) if rows is None else rows
    center = points[rows].mean(axis=0)
    distance = np.linalg.norm(points[rows] - center, axis=1)
    node = Node(center, float(distance.max()), rows)
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, owner, count = np.full(len(rows), np.inf), np.zeros(len(rows), int), 0
    pick = int(distance.argmax())
    # More centers than an eighth of the members means that they lie too evenly for a cover to help.
    while nearest.max() > node.radius / 2 and count <= len(rows) // 8:
        away = np.linalg.norm(points[rows] - points[rows[pick]], axis=1)
        closer = away < nearest
        nearest[closer], owner[closer] = away[closer], count
        count, pick = count + 1, int(np.minimum(nearest, away).argmax())
    if nearest.max() <= node.radius / 2:
        node.children = [cover_tree(points, rows[owner == i]) for i in range(count) if (owner == i).any()]
    return node


def highest_product(q: Node, c: Node) -> float:
    """No member of q has a larger inner product with a member of c, whatever the rounding."""
    q_length, c_length = float(np.linalg.norm(q.center)), float(np.linalg.norm(c.center))
    slack = 1 + 1e-9 * (q_length + q.radius) * (c_length + c.radius)
    return float(q.center @ c.center) + q.radius * c_length + c.radius * q_length + q.radius * c.radius + slack


def exact_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; those beyond 64 bits are the largest or smallest score."""
    close = queries.astype(float) @ points.astype(float).T
    longest = np.linalg.norm(queries.astype(float), axis=1).max() * np.linalg.norm(points.astype(float), axis=1).max()
    if longest < 2**52:
        return close.astype(np.int64)
    scores = np.maximum(queries @ points.T, NONE + 1)
    return np.where(close >= 2.0**63, np.iinfo(np.int64).max, np.where(close <= -(2.0**63), NONE + 1, scores))


def search_block(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
    """(query row, candidate row, score) of every query's k best in this block, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    points, ids = points[order], ids[order]
    best_score = np.full((len(queries), k), NONE)
    best_row = np.full((len(queries), k), len(ids))
    tick, top = 0, (cover_tree(queries.astype(float)), cover_tree(points.astype(float)))
    heap = [(-highest_product(*top), tick, *top)]
    while heap:
        reach, _, q, c = heapq.heappop(heap)
        worst = best_score[q.rows, -1].min()
        if worst > NONE and -reach < worst:
            continue
        if q.children or c.children:
            split_query = q.children and (not c.children or q.radius >= c.radius)
            for a, b in [(x, c) for x in q.children] if split_query else [(q, x) for x in c.children]:
                tick += 1
                heapq.heappush(heap, (-highest_product(a, b), tick, a, b))
            continue
        for at in range(0, len(c.rows), 4096):
            part = c.rows[at : at + 4096]
            scores = exact_products(queries[q.rows], points[part])
            scores[query_ids[q.rows][:, None] == ids[part][None, :]] = NONE
            all_scores = np.hstack([best_score[q.rows], scores])
            all_rows = np.hstack([best_row[q.rows], np.broadcast_to(part, scores.shape)])
            ranked = np.lexsort((all_rows, ~all_scores), axis=1)[:, :k]
            best_score[q.rows] = np.take_along_axis(all_scores, ranked, 1)
            best_row[q.rows] = np.take_along_axis(all_rows, ranked, 1)
    query_row, rank = np.nonzero(best_score > NONE)
    return query_row, order[best_row[query_row, rank]], best_score[query_row, rank]


def top_products(
    vectors: DataFrame, queries: DataFrame, *, k: int = 5, scale: float = 256, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k highest integer inner products of every query.

    Each component x counts as floor(scale * x), held in 64 bits like the scores. Vectors that are null or hold a null or
    non-finite component take no part, nor do null keys. A candidate with the query's own key is
    the query itself. Rows that share a key are one item, whose score is the best of them. All
    vectors must have the same length.
    """
    cells = F.transform(F.col("v"), lambda x: F.floor(x.cast("double") * float(scale)))
    usable = "id is not null and v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"

    def whole(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).where(usable).select("id", cells.alias("v"))

    rows, asked = stored(whole(vectors), "vectors"), stored(whole(queries), "queries")
    blocks, query_blocks = (max(1, -(-df.count() // BLOCK)) for df in (rows, asked))
    # Positions deal rows evenly, however often a key or a vector repeats.
    place = F.monotonically_increasing_id()
    left = asked.withColumn("q", place % query_blocks).withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = rows.withColumn("c", (place % blocks).cast("int")).withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))

    def meet(asked_part: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if asked_part.empty or part.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        q, p = (np.stack(x.v.to_numpy()).astype(np.int64) for x in (asked_part, part))
        query_ids, ids = asked_part.id.to_numpy(), part.id.to_numpy()
        # Repeated keys may fill several places of a query, so a block that has them gives as many more.
        spare = int(part.id.value_counts().iloc[0])
        a, b, score = search_block(q, query_ids, p, ids, k * spare)
        found = pd.DataFrame({"query_id": query_ids[a], "vec_id": ids[b], "score": score})
        return found.groupby(["query_id", "vec_id"], as_index=False).score.max()

    met = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(meet, "query_id long, vec_id long, score long")
    single = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = single.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
