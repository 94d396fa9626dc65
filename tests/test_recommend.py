"""Recommender: rating-line validation, co-occurrence and scores on small
hand-made ratings."""

import pytest
from pyspark.sql import functions as F

from loomkit.functions.text import plain_decimal
from loomkit.operators import recommend as R
from loomkit.plans import recommend_jobs
from loomkit.session import scratch_path
from loomkit.sources import ratings as RL
from loomkit.sources.scores import read_scores, write_scores

RATINGS = "user_id string, item_id bigint, rating double"


def _ratings(spark, rows):
    return spark.createDataFrame(rows, RATINGS)


F2 = [("1", 101, 5.0), ("1", 102, 3.0), ("2", 101, 2.0), ("2", 102, 4.0), ("2", 103, 1.5),
      ("3", 103, 4.0), ("3", 104, 2.0), ("4", 105, 5.0)]
F3 = [("1", 7, 2.0), ("1", 7, 4.0), ("1", 8, 1.0), ("2", 7, 3.0), ("2", 9, 1.0),
      ("3", 500, 1.0), ("3", 500, 1.0)]


def test_cooccurrence_small(spark):
    got = sorted(tuple(r) for r in R.item_cooccurrence(_ratings(spark, F2)).collect())
    half = {(101, 102): 2, (101, 103): 1, (102, 103): 1, (103, 104): 1}
    want = sorted([(i, j, c) for (i, j), c in half.items()] +
                  [(j, i, c) for (i, j), c in half.items()])
    assert got == want


def test_scores_small_with_zeros(spark):
    got = sorted(tuple(r) for r in R.recommend(_ratings(spark, F2)).collect())
    assert got == [("1", 103, 8.0), ("1", 104, 0.0), ("2", 104, 1.5),
                   ("3", 101, 4.0), ("3", 102, 4.0),
                   ("4", 101, 0.0), ("4", 102, 0.0), ("4", 103, 0.0), ("4", 104, 0.0)]


def test_repeated_ratings_count_and_max_rating(spark):
    r = _ratings(spark, F3)
    cooc = sorted(tuple(x) for x in R.item_cooccurrence(r).collect())
    assert cooc == [(7, 8, 2), (7, 9, 1), (8, 7, 2), (9, 7, 1)]
    got = sorted(tuple(x) for x in R.recommend(r).collect())
    assert got == [("1", 9, 4.0), ("2", 8, 6.0), ("3", 7, 0.0), ("3", 8, 0.0), ("3", 9, 0.0)]


def test_item_pairs_multiplicity(spark):
    r = _ratings(spark, [("u", 1, 1.0), ("u", 1, 1.0), ("u", 2, 1.0), ("v", 1, 1.0)])
    got = sorted(tuple(x) for x in R.item_pairs(r).collect())
    assert got == [("u", 1, 2), ("u", 1, 2), ("u", 2, 1), ("u", 2, 1)]


def test_batch_users_path_equals_matrix_path(spark, small_dir):
    ratings = recommend_jobs.parse_rating_lines(spark, small_dir)
    users = ratings.select("user_id").distinct().orderBy("user_id").limit(25)
    via_w = R.recommend(ratings, users=users)
    via_c = R.recommend(ratings, cooc=R.item_cooccurrence(ratings)) \
        .join(users, "user_id", "left_semi")
    a = sorted((r.user_id, r.item_id, round(r.score, 6)) for r in via_w.collect())
    b = sorted((r.user_id, r.item_id, round(r.score, 6)) for r in via_c.collect())
    assert a == b and a


def test_nonzero_and_top_recommendations(spark):
    r = _ratings(spark, F2)
    nz = sorted(tuple(x) for x in R.nonzero_scores(r).collect())
    assert nz == [("1", 103, 8.0), ("2", 104, 1.5), ("3", 101, 4.0), ("3", 102, 4.0)]
    top = R.top_per_key(R.nonzero_scores(r), "user_id",
                        [F.col("score").desc(), F.col("item_id").asc()], 1)
    assert sorted((x.user_id, x.item_id) for x in top.collect()) == \
        [("1", 103), ("2", 104), ("3", 101)]


def test_user_ids_are_strings(spark):
    r = _ratings(spark, [("01", 1, 1.0), ("01", 2, 1.0), ("1", 1, 1.0)])
    got = sorted(tuple(x) for x in R.recommend(r).collect())
    assert got == [("1", 2, 1.0)]


def test_rating_line_validation(spark):
    # made-up raw rating lines covering each way a line can be malformed
    lines = [("user_id,item_id,rating", "bad_item"), ("", "blank"), (" \r", "blank"),
             ("1,2", "too_few_fields"), ("1,2,,", "too_few_fields"),
             ("1,007,4", None), ("1, 7,4", "bad_item"), ("1,7x,4", "bad_item"),
             ("1,2147483648,4", "bad_item"), ("1,-2147483648,4", None),
             ("1,7, 4.5", None), ("1,7,4.50\r", None), ("1,7,NaN", "bad_rating"),
             ("1,7,n/a", "bad_rating"), ("1,7,", "too_few_fields"), ("1,7,,5", "bad_rating"),
             ("1,7,1e400", "bad_rating"), ("1,7,.5", None), ("1,7,5.", None),
             ("1,7,4,1700000000", None), (",7,4", None), ("1,7,\r", "bad_rating"),
             ("1,10000099\r,4", "bad_item")]
    df = spark.createDataFrame([("f", i, line) for i, (line, _) in enumerate(lines)],
                               "file_name string, line_no long, line string")
    got = {r.line_no: r.reason for r in RL.with_validation(df).collect()}
    assert [got[i] for i in range(len(lines))] == [reason for _, reason in lines]
    parsed = {r.line_no: (r.user_id, r.item_id, r.rating)
              for r in RL.parse_rating_lines(df).collect()}
    assert parsed[5] == ("1", 7, 4.0)
    assert parsed[20] == ("", 7, 4.0)


def test_strict_loader_names_bad_line(spark):
    df = spark.createDataFrame([("ok.csv", 1, "1,2,3"), ("bad.csv", 4, "x")],
                               "file_name string, line_no long, line string")
    with pytest.raises(RL.MalformedRatingLine, match="bad.csv:4"):
        RL.require_all_valid(df)


def test_plain_decimal_round_trip(spark):
    values = [0.0, 1.0, 2.5, 1e7, 12345678.9, 1.5e-4, 1e-10, 123456789012.0, -3.25e8,
              0.1 + 0.2, 9.999999e22]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = [r[0] for r in df.select(plain_decimal("x")).collect()]
    for v, s in zip(values, out):
        assert "E" not in s and float(s) == v
        if v == int(v) and abs(v) < 1e15:
            assert s.endswith(".0")


def test_score_file_round_trip(spark):
    scores = spark.createDataFrame([("u1", 5, 1e7), ("u,2", 6, 0.0), ("u3", 7, 2.5e-5)],
                                   "user_id string, item_id bigint, score double")
    path = scratch_path(spark, "scores-test")
    write_scores(scores, path)
    back = sorted(tuple(r) for r in read_scores(spark, path).collect())
    assert back == sorted(tuple(r) for r in scores.collect())
    with pytest.raises(FileExistsError):
        write_scores(scores, path)


def test_diff_scores(spark):
    e = spark.createDataFrame([("1", 1, 1.0), ("1", 1, 1.0), ("2", 2, 2.0)],
                              "user_id string, item_id bigint, score double")
    a = spark.createDataFrame([("1", 1, 1.0), ("2", 2, 3.0)],
                              "user_id string, item_id bigint, score double")
    got = sorted(tuple(r) for r in R.diff_scores(e, a).collect())
    assert got == [("actual_only", "2", 2, 3.0), ("expected_only", "1", 1, 1.0),
                   ("expected_only", "2", 2, 2.0)]
    assert R.diff_scores(e, e).count() == 0


def test_matrix_lines(spark):
    cooc = R.item_cooccurrence(_ratings(spark, F2))
    lines = sorted(r.value for r in R.cooccurrence_lines(R.cooccurrence_rows(cooc)).collect())
    assert lines[0] == "101\t102,2/103,1"


def test_read_rating_text_files(spark):
    from loomkit.sources.ratings import read_ratings
    path = scratch_path(spark, "rating-text")
    # made-up rating file with a header and a short line
    spark.createDataFrame([("user,item,rating",), ("7,1,4.5",), ("8,2",), ("8,3,2",)],
                          "value string").coalesce(1).write.text(path)
    got = sorted(tuple(r) for r in read_ratings(spark, path).collect())
    assert got == [("7", 1, 4.5), ("8", 3, 2.0)]


# Made-up rating files with every way to end a line, blank lines and a short one.
FILES = {"a.csv": b"1,2,3\r\n\r\n4,5,1\rx\n\n7,1,2", "b.csv": b"", "c.csv": b"\n",
         "d.csv": "é,1,2\n".encode() * 3000 + b"8,2\n"}


@pytest.mark.parametrize("split_bytes", ["7", "1000", "134217728"])
def test_lines_keep_their_numbers_however_files_are_split(spark, tmp_path, split_bytes):
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content)
    if split_bytes == "7":
        (tmp_path / "d.csv").write_bytes(b"8,2\n" * 9)
    conf = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        rows = RL.read_rating_lines(spark, str(tmp_path), text=True).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    got = sorted((r.file_name.rsplit("/")[-1], r.line_no, r.line) for r in rows)
    want = []
    for file in sorted(tmp_path.iterdir()):
        text = file.read_bytes().decode().replace("\r\n", "\n").replace("\r", "\n")
        lines = text.removesuffix("\n").split("\n") if text else []
        want += [(file.name, i, line) for i, line in enumerate(lines, 1)]
    assert got == want


def test_strict_load_of_text_files_names_the_line(spark, tmp_path):
    (tmp_path / "d.csv").write_bytes(FILES["d.csv"])
    with pytest.raises(RL.MalformedRatingLine, match=r"d\.csv:3001 "):
        RL.read_ratings(spark, str(tmp_path), strict=True)
    assert RL.read_ratings(spark, str(tmp_path)).count() == 3000


def test_score_file_keeps_carriage_returns(spark, tmp_path):
    scores = spark.createDataFrame([("a\rb", 5, 3.0)], "user_id string, item_id bigint, score double")
    write_scores(scores, str(tmp_path / "scores"))
    assert [tuple(r) for r in read_scores(spark, str(tmp_path / "scores")).collect()] == [("a\rb", 5, 3.0)]


@pytest.mark.parametrize("broadcast_cells", [R.BROADCAST_MATRIX_CELLS, 0])
def test_hot_keys_are_split_and_scores_agree(spark, broadcast_cells):
    # made-up ratings: user "hot" rates every item, the others rate a few
    rows = [("hot", i, 1.0 + i % 3) for i in range(1, 31)]
    rows += [(f"u{k}", i, 2.0) for k in range(6) for i in (k + 1, k + 2)]
    r = _ratings(spark, rows)
    v = R.user_item_counts(r).select("user_id", F.col("item_id").alias("j"), "r")
    assert [k.user_id for k in R._hot_keys(v, "user_id", 4).collect()] == ["hot"]
    got = {(x.user_id, x.item_id): x.score
           for x in R.recommend(r, broadcast_cells=broadcast_cells).collect()}
    # brute force from the definition
    m, rating = {}, {}
    for u, i, s in rows:
        m[(u, i)] = m.get((u, i), 0) + 1
        rating[(u, i)] = max(rating.get((u, i), s), s)
    users = {u for u, _ in m}
    items = {i for _, i in m}
    cooc = {}
    for u in users:
        mine = [i for (w, i) in m if w == u]
        for i in mine:
            for j in mine:
                if i != j:
                    cooc[(i, j)] = cooc.get((i, j), 0) + m[(u, i)] * m[(u, j)]
    cands = {i for i, _ in cooc}
    want = {}
    for u in users:
        for i in cands:
            if (u, i) in m:
                continue
            want[(u, i)] = sum(rating[(u, j)] * cooc.get((i, j), 0)
                               for j in items if (u, j) in m)
    assert got == want


def test_ratings_of_a_hot_item_are_dealt_over_copies_of_its_row(spark):
    v = spark.createDataFrame([(f"u{k}", 1, 1.0) for k in range(80)] + [("u0", 2, 1.0)],
                              "user_id string, j int, r double")
    c = spark.createDataFrame([(1, 2, 5), (1, 3, 6), (2, 1, 5)], "j int, item_id int, cnt long")
    ratings, cells = R._salted(v, c, 8, "j", "user_id")
    per_salt = {(r.j, r.salt): r["count"] for r in ratings.groupBy("j", "salt").count().collect()}
    assert len(per_salt) > 5 and max(per_salt.values()) < 30 and sum(per_salt.values()) == 81
    met = ratings.join(cells, ["j", "salt"]).select("user_id", "j", "item_id").collect()
    assert len(met) == len(set(met)) == 80 * 2 + 1


def test_large_basket_is_cut_without_losing_pairs(spark):
    from loomkit.operators.recommend import _half_pairs
    ui = spark.createDataFrame([("u", i, 1 + i % 2) for i in range(40)] + [("v", 1, 1), ("v", 2, 3)],
                               "user_id string, item_id int, m long")
    got = sorted(tuple(r) for r in _half_pairs(ui, basket_part=7).collect())
    want = sorted([("u", i, j, (1 + i % 2) * (1 + j % 2)) for j in range(40) for i in range(j)]
                  + [("v", 1, 2, 3)])
    assert got == want


def _lines(spark):
    # made-up rating lines, one of them malformed
    return spark.createDataFrame(
        [("r/a.csv", 1, "1,101,5.0"), ("r/a.csv", 2, "1,102,3.0"), ("r/b.csv", 1, "2,102,4.0"),
         ("r/b.csv", 2, "2,103,1.5"), ("r/b.csv", 3, "2,pear,1.5")],
        "file_name string, line_no int, line string")


def test_recommend_job_writes_scores_and_sets_bad_lines_aside(spark):
    out, bad = scratch_path(spark, "scores"), scratch_path(spark, "bad-lines")
    recommend_jobs.run_recommend(_lines(spark), out, quarantine_dir=bad)
    got = sorted(tuple(r) for r in read_scores(spark, out).collect())
    assert got == [("1", 103, 3.0), ("2", 101, 4.0)]
    assert [(r.file_name, r.line_no) for r in spark.read.parquet(bad).collect()] == [("r/b.csv", 3)]
    with pytest.raises(FileExistsError):
        recommend_jobs.run_recommend(_lines(spark), out)
    with pytest.raises(FileExistsError):
        recommend_jobs.run_rating_quarantine(_lines(spark), bad)


def test_matrix_job_writes_one_line_per_item(spark):
    out = scratch_path(spark, "matrix")
    recommend_jobs.run_cooccurrence_matrix(_lines(spark), out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == [
        "101\t102,1", "102\t101,1/103,1", "103\t102,1"]
    with pytest.raises(FileExistsError):
        recommend_jobs.run_cooccurrence_matrix(_lines(spark), out)


def _holdout_rows():
    """Made-up ratings with many equal scores, repeated lines and users of one item."""
    rows = [("f1", 10 * u + i, f"u{u}", 1 + (u * (i + 2) + i * i) % 9, 1.0 + i % 3)
            for u in range(12) for i in range(1 + u % 5)]
    return rows + rows[20:30] + [("f2", 1, "u3", 4, 5.0), ("f2", 1, "u3", 4, 5.0), ("f0", 999, "u4", 8, 1.0),
                                 ("f9", 1, "lone", 77, 2.0), ("f9", 2, "lone", 76, 2.0)]


def _brute_ranks(rows):
    ranks = {}
    users = {r[2] for r in rows if len({s[3] for s in rows if s[2] == r[2]}) > 1}
    hidden = {u: max((f, n, i) for f, n, v, i, _ in rows if v == u)[2] for u in users}
    left = [r for r in rows if hidden.get(r[2]) != r[3]]
    times, best = {}, {}
    for _, _, u, i, r in left:
        times[u, i] = times.get((u, i), 0) + 1
        best[u, i] = max(best.get((u, i), 0), r)
    for u, h in hidden.items():
        scores = {}
        for (v, i), m in times.items():
            for (w, j), n in times.items():
                if v == w and i != j and (u, j) in best and (u, i) not in best:
                    scores[i] = scores.get(i, 0) + best[u, j] * m * n
        order = sorted(scores, key=lambda i: (-scores[i], i))
        ranks[u] = (h, order.index(h) + 1 if h in scores else None)
    return ranks


@pytest.mark.parametrize("copies", [1, 3])
def test_holdout_ranks_match_sorted_scores(spark, tmp_path, copies):
    rows = _holdout_rows() * copies
    ratings = spark.createDataFrame(rows, "file_name string, line_no long, user_id string, item_id long, rating double")
    want = _brute_ranks(rows)
    ranks = recommend_jobs.holdout_ranks(ratings)
    assert {r.user_id: (r.item_id, r.rank) for r in ranks.collect()} == want
    assert any(rank is None for _, rank in want.values())
    for k in (1, 10):
        got = recommend_jobs.top_share(ranks, k).first()
        hits = sum(rank is not None and rank <= k for _, rank in want.values())
        assert (got.users, got.share) == (len(want), hits / len(want))
    lines = ratings.selectExpr("file_name", "line_no", "concat_ws(',', user_id, item_id, rating) AS line")
    assert recommend_jobs.run_recommender_test(lines, str(tmp_path / "test")) == hits / len(want)
    assert recommend_jobs.top_share(ranks.limit(0)).first().share is None


def test_matrix_changes_spread_one_user_over_tasks(spark):
    # made-up basket: user u has 60 items, 40 of them with new rows
    rows = [("u", i, 1 + i % 3, 1 if i < 40 else None) for i in range(60)] + [("v", 7, 2, 2), ("v", 8, 1, None)]
    baskets = spark.createDataFrame(rows, "user_id string, item_id long, m long, dm long")

    def matrix(m):
        return {(i, j): sum(m(a) * m(b) for a in rows for b in rows
                            if a[0] == b[0] and (a[1], b[1]) == (i, j)) for i in range(60) for j in range(60) if i != j}

    now, before = matrix(lambda r: r[2]), matrix(lambda r: r[2] - (r[3] or 0))
    want = {pair: n - before[pair] for pair, n in now.items() if n != before[pair]}
    for part in (7, 2000):
        got = R.cooccurrence_changes(baskets, part).collect()
        assert {(r.item_id, r.other_id): r.cnt for r in got} == want and len(got) == len(want)
    tasks = R.changed_pairs(baskets, 7).filter("i >= 10").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1


def test_unrated_candidates_take_little_room(spark, tmp_path):
    ratings = spark.range(4000).selectExpr(
        "CAST(id % 2000 AS string) AS user_id", "id * 7919 % 1500 AS item_id", "1.0D AS rating")
    R.unrated_candidates(ratings).write.parquet(str(tmp_path / "unrated"))
    found = spark.read.parquet(str(tmp_path / "unrated"))
    rows = 2000 * 1500 - 4000
    assert found.count() == found.distinct().count() == rows
    assert found.join(ratings, ["user_id", "item_id"], "left_semi").isEmpty()
    assert sum(f.stat().st_size for f in (tmp_path / "unrated").glob("*.parquet")) < rows / 2


def test_few_weights_leave_a_large_matrix_in_place(spark, monkeypatch):
    monkeypatch.setattr(R, "BROADCAST_MATRIX_CELLS", 1)
    matrix = spark.createDataFrame([(1, 2, 3), (2, 1, 3), (1, 3, 1), (3, 1, 1)], "item_id long, other_id long, cnt long")
    weights = spark.createDataFrame([("a", 2, 2.0), ("a", 3, 0.5), ("b", 1, 1.0)], "user_id string, item_id long, r double")
    got = R.matrix_products(weights, matrix)
    assert sorted(map(tuple, got.collect())) == [("a", 1, 6.5), ("b", 2, 3.0), ("b", 3, 1.0)]
    # Only the sums are shuffled.
    plan = got._jdf.queryExecution().sparkPlan().toString() + got._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" not in plan and "SortMergeJoin" not in plan
