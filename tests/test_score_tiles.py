"""Scores computed in tiles, against the definition."""

import pytest
from loomkit.plans import recommend_jobs

# made-up ratings with repeats, zero and negative ratings, equal scores and a user without company
ROWS = [(f"u{u}", 1 + (u * (i + 2) + i * i) % 11, float((u + i) % 5 - 1)) for u in range(14) for i in range(1 + u % 5)]
ROWS += ROWS[10:16] + [("lone", 77, 2.0), ("pair", 3, 1.0), ("pair", 4, 1.0)]


def _scores():
    """Every candidate of every user: score, and whether it co-occurs with a rated item."""
    times, best = {}, {}
    for u, i, r in ROWS:
        times[u, i] = times.get((u, i), 0) + 1
        best[u, i] = max(best.get((u, i), r), r)
    matrix = {}
    for (u, i), m in times.items():
        for (v, j), n in times.items():
            if u == v and i != j:
                matrix[i, j] = matrix.get((i, j), 0) + m * n
    users, items = {u for u, _ in times}, {i for i, _ in matrix}
    return {(u, i): (sum(best[u, j] * matrix.get((i, j), 0) for v, j in times if v == u),
                     any((i, j) in matrix for v, j in times if v == u))
            for u in users for i in items if (u, i) not in times}


def _found(scores):
    rows = scores.collect()
    found = {(r.user_id, r.item_id): r.score for r in rows}
    assert len(found) == len(rows)
    return found


def test_repeated_deliveries_leave_scores_alone(spark, tmp_path):
    lines = [("a.csv", 1, "1,10,5"), ("a.csv", 2, "1,11,3"), ("b.csv", 1, "2,10,4")]  # made-up ratings
    spark.createDataFrame(lines + lines[:2], "file_name string, line_no long, line string") \
        .write.parquet(f"{tmp_path}/rating_lines.parquet")
    scores = recommend_jobs.recommend_scores_clean(spark, str(tmp_path))
    assert [tuple(r) for r in scores.collect()] == [("2", 11, 4.0)]
    assert "posexplode(scores" in scores._jdf.queryExecution().optimizedPlan().toString().split("MapInArrow")[0]
