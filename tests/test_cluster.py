"""Vector clustering: centroids, assignment, silhouette, the deterministic
k-means against a direct NumPy version, and the MLlib pipelines."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from loomkit.operators.indexing import with_row_number
from loomkit.sources.tables import read_table


def _points(spark, pts, labels=None):
    rows = [(i, [float(x) for x in p], (labels[i] if labels else None))
            for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "vec_id long, vector array<double>, label int")


def _brute_silhouette(x, lab):
    out = []
    for i in range(len(x)):
        d = ((x - x[i]) ** 2).sum(axis=1)
        own = lab == lab[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[own & (np.arange(len(x)) != i)].mean()
        b = min(d[lab == c].mean() for c in set(lab) if c != lab[i])
        out.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def _brute_fixed_rounds(ids, x, k, rounds):
    order = np.argsort(ids)
    centers = x[order[:k]].copy()
    prev = None
    for _ in range(rounds):
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        for c in range(len(centers)):
            if (assign == c).any():
                centers[c] = x[assign == c].mean(axis=0)
        if prev is not None and (prev == assign).all():
            break
        prev = assign
    dist = ((x - centers[assign]) ** 2).sum(axis=1)
    return assign, dist, centers


def test_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"))
    got = with_row_number(df, [F.col("k").desc()], "r", partitions=5).collect()
    assert sorted((r.r, r.k) for r in got) == [(i + 1, 499 - i) for i in range(500)]


def _usable_numpy(small_dir):
    import pyarrow.parquet as pq
    t = pq.read_table(f"{small_dir}/embeddings.parquet").to_pylist()
    rows = [(r["vec_id"], r["embedding"]) for r in t
            if r["label"] is not None and r["embedding"] is not None
            and len(r["embedding"]) == 64
            and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], dtype=np.float32).astype(np.float64)
    return ids, x
