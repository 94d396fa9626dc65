"""Command-line batch jobs.

    python -m loomkit top-common-words --lines corpus_lines.parquet \\
        --corpus-a annals --corpus-b letters --stop-lists stop_lists.parquet --out OUT
    python -m loomkit recommend --ratings rating_lines.parquet --out OUT [--strict]

Inputs are Parquet tables or folders of text files (``--text``); every job
but the download of data files refuses an output folder that already exists.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.plans import cluster_jobs, link_jobs, recommend_jobs, text_jobs
from loomkit.sources.ratings import read_rating_lines


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("loomkit").getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        from loomkit.session import ensure_checkpoint_dir
        ensure_checkpoint_dir(spark)
    return spark


def _raw_lines(spark: SparkSession, path: str, text: bool) -> DataFrame:
    return read_rating_lines(spark, path, text)


def _corpus(spark: SparkSession, args, name: str | None, path: str | None) -> DataFrame:
    if path:
        return spark.read.text(path).withColumnRenamed("value", "text")
    return spark.read.parquet(args.lines).filter(F.col("corpus") == name)


def _stop_lists(spark: SparkSession, path: str, text: bool) -> DataFrame:
    if text:
        return spark.read.text(path).select(F.lit("wordcount").alias("list_name"),
                                            F.lit(0).alias("line_no"),
                                            F.col("value").alias("line"))
    return spark.read.parquet(path)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="loomkit")
    sub = p.add_subparsers(dest="job", required=True)

    t = sub.add_parser("top-common-words", help="top k words two corpora share")
    t.add_argument("--lines", help="corpus_lines Parquet table")
    t.add_argument("--corpus-a", default=text_jobs.CORPUS_A)
    t.add_argument("--corpus-b", default=text_jobs.CORPUS_B)
    t.add_argument("--text-a", help="text files of corpus A instead of --lines")
    t.add_argument("--text-b", help="text files of corpus B instead of --lines")
    t.add_argument("--stop-lists", required=True)
    t.add_argument("--stop-text", action="store_true", help="stop list is a text file")
    t.add_argument("-k", type=int, default=text_jobs.TOP_K)
    t.add_argument("--out", required=True)

    w = sub.add_parser("word-counts", help="count<TAB>word folders per corpus")
    w.add_argument("--lines", required=True)
    w.add_argument("--stop-lists", required=True)
    w.add_argument("--out", required=True)

    c = sub.add_parser("common-from-count-files", help="top shared words of count files")
    c.add_argument("--count-lines", required=True)
    c.add_argument("--prefix-a", required=True)
    c.add_argument("--prefix-b", required=True)
    c.add_argument("--out", required=True)

    r = sub.add_parser("recommend", help="item-based recommendation scores")
    r.add_argument("--ratings", required=True)
    r.add_argument("--text", action="store_true", help="ratings are text files")
    r.add_argument("--out", required=True)
    r.add_argument("--users", help="comma-separated user ids to score")
    r.add_argument("--nonzero-only", action="store_true")
    r.add_argument("--dedupe", action="store_true", help="drop repeated file deliveries")
    r.add_argument("--quarantine", help="folder for malformed lines")
    r.add_argument("--strict", action="store_true", help="fail on any malformed line")

    m = sub.add_parser("matrix", help="co-occurrence matrix as text lines")
    m.add_argument("--ratings", required=True)
    m.add_argument("--text", action="store_true")
    m.add_argument("--out", required=True)

    h = sub.add_parser("harvest-links", help="link manifest of fetched pages")
    h.add_argument("--pages", required=True)
    h.add_argument("--suffix", default=link_jobs.DATA_SUFFIX)
    h.add_argument("--out", required=True)

    d = sub.add_parser("download-data-files", help="fetch listed data files that are missing")
    d.add_argument("--pages", required=True)
    d.add_argument("--fetched", required=True, help="Parquet table of earlier downloads")
    d.add_argument("--tasks", type=int, default=link_jobs.TASKS, help="downloads at a time")
    d.add_argument("--out", required=True, help="folder of the files; may hold earlier ones")

    k = sub.add_parser("cluster-posts", help="word vectors, clusters and silhouette of posts")
    k.add_argument("--tweets", required=True, help="Parquet table with row_id and text")
    k.add_argument("--stop-lists", required=True)
    k.add_argument("-k", type=int, default=cluster_jobs.K, help="number of clusters")
    k.add_argument("--out", required=True)

    args = p.parse_args(argv)
    spark = _session()
    if args.job == "top-common-words":
        text_jobs.run_top_common_words(
            _corpus(spark, args, args.corpus_a, args.text_a),
            _corpus(spark, args, args.corpus_b, args.text_b),
            _stop_lists(spark, args.stop_lists, args.stop_text), args.out, args.k)
    elif args.job == "word-counts":
        text_jobs.run_word_counts_per_corpus(spark.read.parquet(args.lines),
                                             spark.read.parquet(args.stop_lists), args.out)
    elif args.job == "common-from-count-files":
        text_jobs.run_common_words_from_count_files(spark.read.parquet(args.count_lines),
                                                    args.prefix_a, args.prefix_b, args.out)
    elif args.job == "recommend":
        lines = _raw_lines(spark, args.ratings, args.text)
        if args.strict:
            recommend_jobs.run_recommend_strict(lines, args.out)
        else:
            users = (spark.createDataFrame([(u,) for u in args.users.split(",")], "user_id string")
                     if args.users else None)
            recommend_jobs.run_recommend(lines, args.out, users=users,
                                         include_zero=not args.nonzero_only,
                                         dedupe=args.dedupe, quarantine_dir=args.quarantine)
    elif args.job == "matrix":
        recommend_jobs.run_cooccurrence_matrix(_raw_lines(spark, args.ratings, args.text),
                                               args.out)
    elif args.job == "harvest-links":
        link_jobs.run_harvest_links(spark.read.parquet(args.pages), args.out, args.suffix)
    elif args.job == "download-data-files":
        report = link_jobs.run_download_data_files(
            spark.read.parquet(args.pages), spark.read.parquet(args.fetched), args.out, tasks=args.tasks)
        report.filter("error IS NOT NULL").select("href", "error").show(100, truncate=False)
    elif args.job == "cluster-posts":
        cluster_jobs.run_tweet_clustering(spark.read.parquet(args.tweets),
                                          spark.read.parquet(args.stop_lists), args.out, k=args.k)


if __name__ == "__main__":
    main()
