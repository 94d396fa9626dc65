"""Word counting: tokenizing, stop words, counts, common words, ranking and
count files, on small hand-made corpora."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from loomkit.functions.text import tweet_tokens, words
from loomkit.operators import sketches
from loomkit.operators import words as W
from loomkit.plans import text_jobs
from loomkit.session import scratch_path
from loomkit.sources.counts import parse_count_lines, read_word_counts, write_word_counts
from loomkit.sources.stoplists import split_stop_words, verbatim_stop_words


def _lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "text string")


def _stops(spark, ws):
    return spark.createDataFrame([(w,) for w in ws], "word string")


def test_top_common_words_small_corpora(spark):
    a = _lines(spark, ["the cat saw the dog", "The cat ran. cat", "dog bird The"])
    b = _lines(spark, ["The dog and the cat", "dog dog cat ran", "fish"])
    stop = _stops(spark, ["the", "and", "saw"])
    got = [tuple(r) for r in text_jobs.top_common_words_result(a, b, stop).collect()]
    assert got == [(1, "cat", 2), (2, "dog", 2), (3, "The", 1)]


def test_common_words_swap_keeps_min(spark):
    a = spark.createDataFrame([("x", 3), ("y", 1)], "word string, cnt bigint")
    b = spark.createDataFrame([("x", 2), ("z", 5)], "word string, cnt bigint")
    ab = W.common_words(a, b).collect()
    ba = W.common_words(b, a).collect()
    assert [tuple(r) for r in ab] == [("x", 3, 2, 2)]
    assert [tuple(r) for r in ba] == [("x", 2, 3, 2)]


def test_word_split_delimiters(spark):
    df = _lines(spark, [" A  b\tC. ", "", "   ", "a\x0bb", "a\xa0b", "x\fy\rz\nw", None])
    got = [r[0] for r in df.select(words("text")).collect()]
    assert got == [["A", "b", "C."], [], [], ["a\x0bb"], ["a\xa0b"], ["x", "y", "z", "w"], []]


def test_split_words_positions(spark):
    df = spark.createDataFrame([(1, "a b  a"), (2, ""), (3, " z ")], "line_id long, text string")
    got = sorted(tuple(r) for r in W.split_words(df).collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, "a"), (3, 0, "z")]


def test_drop_stopwords_is_case_sensitive(spark):
    rows = spark.createDataFrame([(1, 0, "The"), (1, 1, "the"), (1, 2, "the.")],
                                 "line_id long, pos int, word string")
    got = sorted(tuple(r) for r in W.drop_stopwords(rows, _stops(spark, ["the"])).collect())
    assert got == [(1, 0, "The"), (1, 2, "the.")]


def test_tweet_tokenizer(spark):
    df = _lines(spark, [" A  b\tC. ", "The CAT  sat ", "", "   ", "a\x0bb", "a\xa0b", None,
                        "ΟΔΟΣ"])
    got = [r[0] for r in df.select(tweet_tokens("text")).collect()]
    assert got == [["", "a", "", "b", "c."], ["the", "cat", "", "sat"], [""], [], ["a", "b"],
                   ["a\xa0b"], [], ["οδος"]]


def test_stop_list_readers(spark):
    # made-up stop-list lines with blanks, repeats, case and padding
    lines = spark.createDataFrame([("the and",), ("",), ("The",), ("the",), ("  or ",)],
                                  "line string")
    assert sorted(r.word for r in split_stop_words(lines).collect()) == ["The", "and", "or", "the"]
    assert sorted(r.word for r in verbatim_stop_words(lines).collect()) == \
        ["", "  or ", "The", "the", "the and"]


def test_top_k_ties_and_short_input(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "word string, cnt bigint")
    got = [tuple(r) for r in W.top_k(counts, 20).select("rank", "word", "cnt").collect()]
    assert got == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_top_k_per_group(spark):
    counts = spark.createDataFrame(
        [("x", "a", 1), ("x", "b", 3), ("x", "c", 3), ("y", "a", 9)],
        "corpus string, word string, cnt bigint")
    got = sorted(tuple(r) for r in W.top_k_per_group(counts, ["corpus"], 2)
                 .select("corpus", "rank", "word", "cnt").collect())
    assert got == [("x", 1, "b", 3), ("x", 2, "c", 3), ("y", 1, "a", 9)]


def test_common_to_all_and_pairs(spark):
    counts = spark.createDataFrame(
        [("p", "w", 4), ("q", "w", 2), ("r", "w", 7), ("p", "v", 1), ("q", "v", 1)],
        "corpus string, word string, cnt bigint")
    assert [tuple(r) for r in W.words_common_to_all(counts, counts).collect()] == [("w", 2)]
    # A corpus with nothing but stop words or blanks has no word in common.
    corpora = spark.createDataFrame([("p",), ("q",), ("r",), ("blank",)], "corpus string")
    assert W.words_common_to_all(counts, corpora).count() == 0
    pairs = sorted(tuple(r) for r in W.common_words_all_pairs(counts).collect())
    assert pairs == [("p", "q", 1, "w", 2), ("p", "q", 2, "v", 1),
                     ("p", "r", 1, "w", 4), ("q", "r", 1, "w", 2)]


def test_common_words_of_pairs_match_brute_force(spark):
    pick = random.Random(2)
    # made-up counts with many ties; group "tiny" shares fewer words than are asked for
    counts = {g: {f"w{i}": 1 + pick.randrange(40) // (1 + i // 30) for i in range(150) if pick.random() < share}
              for g, share in [("a", 0.9), ("b", 0.8), ("c", 0.5), ("tiny", 0.03)]}
    table = spark.createDataFrame([(g, w, n) for g, c in counts.items() for w, n in c.items()]
                                  + [(None, "w1", 99)], "corpus string, word string, cnt long")
    want = []
    for x, y in itertools.combinations(counts, 2):
        shared = sorted((-min(counts[x][w], counts[y][w]), w) for w in counts[x].keys() & counts[y].keys())
        want += [(x, y, rank, w, -n) for rank, (n, w) in enumerate(shared[:8], 1)]
    for first_look in (1, 12, 200):
        got = W.common_words_all_pairs(table, 8, first_look=first_look).collect()
        assert sorted(map(tuple, got)) == want


def test_count_lines_parsing(spark):
    # made-up count lines, including malformed ones
    lines = spark.createDataFrame(
        [("f", 1, "5\tcat"), ("f", 2, "5 cat"), ("f", 3, ""), ("f", 4, "x12\tcat"),
         ("f", 5, "3000000000\tbig word"), ("f", 6, "99999999999999999999\tover"),
         ("f", 7, "7\t"), ("f", 8, "007\ta\tb"), ("f", 9, "4\tend\r")],
        "file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in parse_count_lines(lines).collect())
    assert got == [("f", 1, 5, "cat"), ("f", 5, 3000000000, "big word"),
                   ("f", 8, 7, "a\tb"), ("f", 9, 4, "end\r")]


def test_word_count_file_round_trip(spark):
    counts = spark.createDataFrame(
        [('"q', 1), ("a,b", 2), ("v\x0bt", 3), ("n\xa0b", 4), ("😀x", 5)],
        "word string, cnt bigint")
    path = scratch_path(spark, "counts-test")
    write_word_counts(counts, path)
    back = sorted(tuple(r) for r in read_word_counts(spark, path).collect())
    assert back == sorted(tuple(r) for r in counts.collect())
    try:
        write_word_counts(counts, path)
        raised = False
    except FileExistsError:
        raised = True
    assert raised


def test_top_common_words_job_writes_one_ranked_file(spark):
    a = _lines(spark, ["b b a a c", "c"])
    b = _lines(spark, ["a b c c c"])
    stop_lists = spark.createDataFrame([("wordcount", 1, "zzz")],
                                       "list_name string, line_no int, line string")
    out = scratch_path(spark, "top-common")
    text_jobs.run_top_common_words(a, b, stop_lists, out)
    local = out[len("file:"):] if out.startswith("file:") else out
    parts = [f for f in os.listdir(local) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(local, parts[0]), encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["2\tc", "1\ta", "1\tb"]


def test_approx_distinct_within_bound(spark, small_dir):
    exact = {r[0]: r[1] for r in text_jobs.word_counts_per_corpus(spark, small_dir)
             .groupBy("corpus").count().collect()}
    est = {r[0]: r[1] for r in text_jobs.approx_distinct_words_per_corpus(spark, small_dir)
           .collect()}
    assert set(exact) == set(est)
    for corpus, n in exact.items():
        assert abs(est[corpus] - n) <= 0.05 * n


def test_frequent_items_bounds(spark):
    rows = [("a", "w%d" % (i % 7)) for i in range(700)] + [("a", "rare%d" % i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, word string").repartition(3)
    found = sketches.frequent_items(df, "g", "word", 0.02).first()
    assert found.n == 1000
    counts = {i["item"]: i["count"] for i in found["items"]}
    for k in range(7):
        assert 100 <= counts[f"w{k}"] <= 102


def test_approx_top_common_of_very_unequal_corpora(spark):
    # 40 words shared by a small corpus and one 60 times as large
    small = [("s", f"w{i}") for i in range(40) for _ in range(50 - i)]
    large = [("l", f"w{i}") for i in range(40) for _ in range(10 + 5 * i)]
    large += [("l", f"only{i % 5000}") for i in range(70_000)]
    df = spark.createDataFrame(small + large, "g string, word string").repartition(4)
    exact = {f"w{i}": min(50 - i, 10 + 5 * i) for i in range(40)}
    best = sorted(exact.items(), key=lambda x: (-x[1], x[0]))[:5]
    got = sketches.approx_top_common(df, "g", "s", "l", k=5)
    assert [(r.word, r.cnt) for r in got.collect()] == best
    assert "Pandas" not in got._jdf.queryExecution().toString()
    assert sketches.approx_top_common(df, "g", "s", "missing", k=5).count() == 0


def test_approx_top_common_words_guarantees(spark, small_dir):
    exact = text_jobs.common_words_all(spark, small_dir).select("word", "cnt").collect()
    exact_cnt = {r.word: r.cnt for r in exact}
    got = text_jobs.approx_top_common_words(spark, small_dir).collect()
    assert len(got) <= 20
    kept = text_jobs.word_counts_per_corpus(spark, small_dir) \
        .filter(F.col("corpus").isin("annals", "letters")) \
        .groupBy("corpus").agg(F.sum("cnt").alias("n")).collect()
    e = 0.001 * min(r.n for r in kept)
    for r in got:
        assert r.word in exact_cnt
        assert abs(r.cnt - exact_cnt[r.word]) <= e
    ordered = sorted(exact_cnt.values(), reverse=True)
    if len(ordered) >= 20:
        t20 = ordered[19]
        must = {w for w, c in exact_cnt.items() if c > t20 + 2 * e}
        assert must <= {r.word for r in got}


def test_command_line_job(spark, small_dir):
    from loomkit.__main__ import main
    out = scratch_path(spark, "cli-top")
    main(["top-common-words", "--lines", os.path.join(small_dir, "corpus_lines.parquet"),
          "--stop-lists", os.path.join(small_dir, "stop_lists.parquet"), "--out", out])
    lines = spark.read.text(out).collect()
    want = text_jobs.top_common_words(spark, small_dir).collect()
    assert [r.value for r in lines] == [f"{r.cnt}\t{r.word}" for r in want]


def test_count_file_jobs(spark):
    # made-up corpora of a few words
    lines = spark.createDataFrame([("a", "x x y the"), ("b", "x y y y")], "corpus string, text string")
    stops = spark.createDataFrame([("wordcount", "the")], "list_name string, line string")
    out = scratch_path(spark, "counts")
    text_jobs.run_word_counts_per_corpus(lines, stops, out)
    for corpus, want in (("a", ["1\ty", "2\tx"]), ("b", ["1\tx", "3\ty"])):
        assert sorted(r.value for r in spark.read.text(f"{out}/corpus={corpus}").collect()) == want
    with pytest.raises(FileExistsError):
        text_jobs.run_word_counts_per_corpus(lines, stops, out)

    files = spark.createDataFrame(
        [("counts/a/part-0", 1, "2\tx"), ("counts/a/part-0", 2, "1\ty"),
         ("counts/b/part-0", 1, "1\tx"), ("counts/b/part-1", 1, "3\ty"),
         ("counts/b/part-1", 2, "9\tz")], "file_name string, line_no int, line string")
    top = scratch_path(spark, "top")
    text_jobs.run_common_words_from_count_files(files, "counts/a/", "counts/b/", top)
    assert [r.value for r in spark.read.text(top).collect()] == ["1\tx", "1\ty"]
    with pytest.raises(FileExistsError):
        text_jobs.run_common_words_from_count_files(files, "counts/a/", "counts/b/", top)
