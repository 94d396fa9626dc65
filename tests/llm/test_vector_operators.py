"""Vector operators against brute force, with odd rows."""

import math

import numpy as np

from loomkit.llm.near_vectors import near_vectors
from loomkit.llm.top_products import top_products

SCHEMA = "vec_id long, embedding array<float>, label int"


def _vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.05).tolist(), i % 2) for i in range(150)]
    rows += [(150, rows[0][1], 0), (151, rows[0][1], None), (152, None, 0), (153, [0.0] * 16, 0),
             (154, [math.nan] * 16, 0), (155, [None] * 16, 0)]
    return rows


def test_top_products_match_brute_force(spark):
    rows = _vectors()
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in top_products(df, df.filter("vec_id % 50 = 0"), k=5)
           .orderBy("query_id", "rank").collect()]
    whole = {i: np.floor(256 * np.float32(v).astype(float)) for i, v, _ in rows
             if v and None not in v and not math.isnan(v[0])}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert got == sorted(want)
    assert top_products(df.limit(0), df).count() == 0


def test_near_vectors_match_brute_force(spark):
    rows = _vectors()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    usable = [(i, np.float32(v).astype(float), label) for i, v, label in rows
              if label is not None and v and None not in v and not math.isnan(v[0]) and any(v)]
    links, group = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    for _ in range(3):
        links = dict.fromkeys(links, 0)
        for i, a, x in usable:
            for j, b, y in usable:
                if i != j and x == y and a @ b / math.sqrt((a @ a) * (b @ b)) >= 0.93:
                    links[i] += 1
                    group[i] = group[j] = min(group[i], group[j])
    assert got == {i: (links[i], group[i], group[i] == i) for i in links}
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
