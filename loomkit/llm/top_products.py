"""Exact top-k search by inner product among vectors bucketed by length.

Vectors of similar length form a bucket. A query's k-th best product so far,
divided by its own length and the bucket's largest, is the least cosine that
still counts there. Above 1 the bucket is skipped; a high cosine leaves only
vectors whose coordinate at the query's strongest one lies in a narrow
range; else vectors too short for the threshold are left out. What remains is
verified by exact products.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.llm.vectors import is_finite, matrix

BLOCK = 20_000  # vectors or queries that one task compares at once
COORDINATE_COSINE = 0.6  # from here on a coordinate prunes more than length
EXACT = 2.0 ** 53  # whole numbers below this are exact as doubles
RESULT = "query_id long, vec_id long, score long"


class Bucket:
    """Vectors by decreasing length, searched for one query at a time."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        lengths = np.sqrt((rows ** 2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.rows, self.lengths = ids[order], rows[order], lengths[order]
        self.units = self.rows / np.maximum(self.lengths, 1e-300)[:, None]
        self.largest = np.abs(rows).max(initial=0)
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray | slice:
        """Rows that can reach a product of ``least`` with ``query``."""
        size = math.sqrt((query ** 2).sum())
        if least <= 0 or not size:
            return slice(None)
        least *= 1 - 1e-9  # room for rounding
        cosine = least / (size * max(self.lengths[0], 1e-300))
        if cosine > 1:
            return slice(0)
        if cosine < COORDINATE_COSINE:
            return slice(int(np.searchsorted(-self.lengths, -least / size, side="right")))
        strongest = int(np.abs(query).argmax())
        if strongest not in self.sorted:
            order = np.argsort(self.units[:, strongest])
            self.sorted[strongest] = order, self.units[order, strongest]
        order, values = self.sorted[strongest]
        # Two unit vectors are at least as far apart as their angles to one axis.
        angle, reach = math.acos(max(-1, min(1, query[strongest] / size))), math.acos(cosine)
        low, high = math.cos(min(math.pi, angle + reach)), math.cos(max(0.0, angle - reach))
        return order[slice(*np.searchsorted(values, [low - 1e-9, high + 1e-9]))]

    def top(self, query_id: int, query: np.ndarray, least: float, k: int) -> tuple[list, list]:
        """Ids and scores of the k best products of at least ``least``."""
        at = self.candidates(query, least)
        ids, rows = self.ids[at], self.rows[at]
        if self.largest * np.abs(query).max(initial=0) * len(query) < EXACT:
            scores = (rows @ query).astype(np.int64)
        else:  # whole numbers of any size, held to the range of a long
            whole = [[int(x) for x in row] for row in rows]
            products = [sum(a * int(b) for a, b in zip(row, query)) for row in whole]
            scores = np.array([max(-2 ** 63, min(2 ** 63 - 1, p)) for p in products], np.int64)
        keep = ids != query_id
        ids, scores = ids[keep], scores[keep]
        if len(ids) > 4 * k:
            enough = np.partition(scores, -k)[-k]
            ids, scores = ids[scores >= enough], scores[scores >= enough]
        best = np.lexsort((ids, ~scores))[:k]
        return ids[best].tolist(), scores[best].tolist()


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k highest inner products of each row of ``queries`` with the rows
    of ``vectors`` that have another id: query_id, rank (from 1), vec_id,
    score. Each component x counts as floor(``scale`` * x); equal scores rank
    by the smaller id.

    Vectors that are null or hold null or non-finite components, and rows
    without an id, take no part. Of vectors of unequal size the shorter
    counts as ending in zeros. Repeated ids are rows of their own."""
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col)
        whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
        return (df.filter(is_finite(vector) & F.col(id_col).isNotNull())
                .select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("vector")))

    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    # Buckets are a tenth apart in length, so there are few of them, and large
    # ones are dealt over several blocks.
    found = (usable(vectors).withColumn("size", size)
             .withColumn("bucket", F.floor(F.log(F.greatest("size", F.lit(1.0))) * 10)))
    asked = usable(queries).withColumn("size", size)
    buckets = (found.groupBy("bucket").agg(F.count("*").alias("n"), F.max("size").alias("longest"))
               .orderBy(F.desc("bucket")).collect())
    n_asked = asked.count()
    parts, dealt, blocks = max(1, math.ceil(n_asked / BLOCK)), [], 0
    for b in buckets:
        dealt.append((b.bucket, blocks, math.ceil(b.n / BLOCK), b.longest))
        blocks += dealt[-1][2]
    spark = vectors.sparkSession
    dealt = F.broadcast(spark.createDataFrame(
        dealt, "bucket long, first_block int, blocks int, longest double"))
    found = found.join(dealt, "bucket").select(
        "vec_id", "vector", (F.col("first_block") + F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        .cast("int").alias("block"))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    longest = dealt.select("longest", F.explode(F.sequence(
        "first_block", F.col("first_block") + F.col("blocks") - 1)).alias("block"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = [], [], []
        if left.num_rows and right.num_rows:
            rows, against = matrix(left["vector"]), matrix(right["vector"])
            width = max(rows.shape[1], against.shape[1])
            rows, against = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (rows, against))
            bucket = Bucket(left["vec_id"].to_numpy(), rows)
            least = right["least"].to_numpy()
            for query_id, query, at_least in zip(right["vec_id"].to_pylist(), against, least):
                ids, scores = bucket.top(query_id, query, at_least, k)
                out[0].extend([query_id] * len(ids))
                out[1].extend(ids)
                out[2].extend(scores)
        return pa.table([pa.array(c, pa.int64()) for c in out],
                        names=["query_id", "vec_id", "score"])

    def search(rows: DataFrame, queries: DataFrame, last_block: int) -> DataFrame:
        """Best products of every query in the blocks up to ``last_block``
        that hold vectors long enough for its threshold."""
        spread = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
        sent = (queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last_block))))
                .join(F.broadcast(longest), "block")
                .filter(F.col("size") * F.col("longest") * (1 + 1e-9) >= F.col("least")))
        return (rows.select("block", "vec_id", "vector", spread).groupBy("block", "part")
                .cogroup(sent.select("block", "part", "vec_id", "vector", "least")
                         .groupBy("block", "part"))
                .applyInArrow(compare, RESULT))

    # The first block has the longest vectors; it gives a first threshold.
    none = F.lit(float("-inf"))
    start = search(found.filter("block = 0"), asked.withColumn("least", none), 0)
    kth = F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(none)
    thresholds = start.groupBy(F.col("query_id").alias("vec_id")).agg(kth.alias("least"))
    asked = (asked.join(thresholds, "vec_id", "left")
             .withColumn("least", F.coalesce("least", none)))
    return best_per_query(search(found, asked, max(0, blocks - 1)), k)


def best_per_query(scored: DataFrame, k: int) -> DataFrame:
    """The first k rows of each query by score, then id, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
