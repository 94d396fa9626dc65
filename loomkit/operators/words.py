"""Word counting over text corpora: tokenize, drop stop words, count,
join two corpora on shared words and rank.

Counting is a hash aggregate with a map-side partial step, so a hot word or
a large corpus is combined before the shuffle. Top-k per group uses a
row-number filter that Spark turns into a partial group limit below the
shuffle, so each task forwards at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.functions.text import words
from loomkit.session import broadcast_if_small, ensure_checkpoint_dir


def split_words(df: DataFrame, text_col: str = "text",
                keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per whitespace-delimited word: ``keep`` columns, 0-based
    ``pos`` and ``word``. Case and punctuation are kept."""
    return df.select(*keep, F.posexplode(words(text_col)).alias("pos", "word"))


def drop_stopwords(word_rows: DataFrame, stop_words: DataFrame,
                   word_col: str = "word") -> DataFrame:
    """Rows whose word equals no stop word, compared case-sensitively.

    A left anti join; the stop list is broadcast only once its size is
    proven small."""
    stop = stop_words.select(F.col("word").alias(word_col)).distinct()
    return (word_rows.join(broadcast_if_small(stop), on=word_col, how="left_anti")
            .select(*word_rows.columns))


def word_counts(word_rows: DataFrame, by: Sequence[str] = (),
                word_col: str = "word") -> DataFrame:
    """Occurrences per ``by`` columns and word, as ``cnt``."""
    return (word_rows.groupBy(*by, word_col)
            .agg(F.count(F.lit(1)).alias("cnt")))


def counted_words(lines: DataFrame, stop_words: DataFrame, by: Sequence[str] = (),
                  text_col: str = "text") -> DataFrame:
    """Tokenize lines, drop stop words and count per ``by`` and word."""
    rows = lines.select(*by, F.explode(words(text_col)).alias("word"))
    return word_counts(drop_stopwords(rows, stop_words), by)


def common_words(counts_a: DataFrame, counts_b: DataFrame) -> DataFrame:
    """Words counted in both inputs: ``word, cnt_a, cnt_b, cnt`` where cnt
    is the smaller count. An inner join, so one-sided words are absent."""
    a = counts_a.select("word", F.col("cnt").alias("cnt_a"))
    b = counts_b.select("word", F.col("cnt").alias("cnt_b"))
    return (a.join(b, "word")
            .select("word", "cnt_a", "cnt_b", F.least("cnt_a", "cnt_b").alias("cnt")))


def common_words_tagged(word_rows: DataFrame, tag_col: str, a, b) -> DataFrame:
    """Common words of two tagged word streams in one aggregation.

    ``word_rows`` holds ``tag_col`` and ``word`` for both sides; each word
    is counted per side with conditional counts, so both corpora are read
    in one scan and shuffled once, with no join. Returns
    ``word, cnt_a, cnt_b, cnt``."""
    tag = F.col(tag_col)
    counts = (word_rows.filter(tag.isin(a, b)).groupBy("word")
              .agg(F.count(F.when(tag == a, 1)).alias("cnt_a"),
                   F.count(F.when(tag == b, 1)).alias("cnt_b")))
    return (counts.filter((F.col("cnt_a") > 0) & (F.col("cnt_b") > 0))
            .select("word", "cnt_a", "cnt_b", F.least("cnt_a", "cnt_b").alias("cnt")))


def rank_order(cnt_col: str = "cnt", word_col: str = "word") -> list:
    """Count descending, then word ascending (byte order equals code-point
    order for UTF-8)."""
    return [F.col(cnt_col).desc(), F.col(word_col).asc()]


def top_k(df: DataFrame, k: int = 20, order: Sequence | None = None,
          rank_col: str = "rank") -> DataFrame:
    """Global top k rows with a 1-based rank. Planned as a bounded
    take-ordered per task and a final merge of at most k rows per task."""
    order = list(order) if order is not None else rank_order()
    best = df.orderBy(*order).limit(k)
    return top_k_per_group(best, [], k, order, rank_col)


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int,
                    order: Sequence | None = None, rank_col: str = "rank") -> DataFrame:
    """Top k rows of every group by ``order``, ranked 1..k within the group."""
    order = list(order) if order is not None else rank_order()
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter(F.col(rank_col) <= k)


def words_common_to_all(counts: DataFrame, groups: DataFrame,
                        group_col: str = "corpus") -> DataFrame:
    """Words counted in every group, with their smallest count. ``groups``
    names all groups, those without any counted word included; then no word
    is common to all."""
    n_groups = groups.select(group_col).distinct().count()
    return (counts.groupBy("word")
            .agg(F.count(F.lit(1)).alias("n"), F.min("cnt").alias("cnt"))
            .filter(F.col("n") == n_groups)
            .select("word", "cnt"))


def _with_later(df: DataFrame, sorted_array: str) -> DataFrame:
    """``first`` and ``second`` for every two elements of an array, in order."""
    return (df.select(sorted_array, F.posexplode(sorted_array).alias("_at", "first"))
            .select("first", F.explode(F.slice(sorted_array, F.col("_at") + 2, F.size(sorted_array)))
                    .alias("second")))


def _shared(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
    """``corpus_a, corpus_b, word, cnt`` (the smaller count) of rows ``name_a, word,
    cnt_a`` and ``name_b, word, cnt_b`` that meet on some columns."""
    return a.join(b, on).select(
        F.least("name_a", "name_b").alias("corpus_a"), F.greatest("name_a", "name_b").alias("corpus_b"),
        "word", F.least("cnt_a", "cnt_b").alias("cnt"))


def common_words_all_pairs(counts: DataFrame, k: int = 20, group_col: str = "corpus",
                           first_look: int = 200) -> DataFrame:
    """Top k shared words for every pair of groups (first before second in
    code-point order): ``corpus_a, corpus_b, rank, word, cnt``.

    The ``first_look`` most frequent words of each group come first. Once a pair
    shares k of them, only words at least as frequent as the last of these can
    still reach its top k, so no others are looked up. A pair is looked up from
    the group with fewer words, so pairs that share little stay cheap, too."""
    ensure_checkpoint_dir(counts.sparkSession)
    pair = ["corpus_a", "corpus_b"]
    counts = (counts.filter(F.col(group_col).isNotNull())
              .select(F.col(group_col).alias("name_a"), "word", F.col("cnt").alias("cnt_a")).checkpoint())
    mirrored = {"name_a": "name_b", "cnt_a": "cnt_b"}
    frequent = top_k_per_group(counts, ["name_a"], first_look, rank_order("cnt_a")).drop("rank")
    seen = _shared(frequent, frequent.withColumnsRenamed(mirrored), ["word"]).filter("corpus_a < corpus_b")
    # Both orders of a pair met, so each of its words is there twice.
    bounds = (top_k_per_group(seen.distinct(), pair, k).filter(F.col("rank") == k)
              .select(*pair, F.col("cnt").alias("bound")))
    by_size = (counts.groupBy("name_a").agg(F.count("*").alias("words"))
               .agg(F.sort_array(F.collect_list(F.struct("words", "name_a"))).alias("groups")))
    partners = (_with_later(by_size, "groups")
                .select(F.col("first.name_a").alias("name_a"), F.col("second.name_a").alias("name_b"))
                .withColumns({"corpus_a": F.least("name_a", "name_b"), "corpus_b": F.greatest("name_a", "name_b")})
                .join(bounds, pair, "left").groupBy("name_a")
                .agg(F.collect_list(F.struct("name_b", F.coalesce("bound", F.lit(0)).alias("bound")))
                     .alias("partners")))
    wanted = (counts.join(broadcast_if_small(partners.checkpoint()), "name_a")
              .select("name_a", "word", "cnt_a", F.explode(F.filter(
                  "partners", lambda p: p["bound"] <= F.col("cnt_a"))).alias("partner"))
              .select("name_a", "word", "cnt_a", "partner.name_b"))
    found = _shared(wanted, counts.withColumnsRenamed(mirrored), ["name_b", "word"])
    return top_k_per_group(found, pair, k).select(*pair, F.col("rank").cast("int"), "word", "cnt")


def vocabulary_overlap(counts: DataFrame, groups: DataFrame, group_col: str = "corpus") -> DataFrame:
    """How alike every two groups are: ``corpus_a, corpus_b`` (in code-point
    order), ``shared_words`` and ``similarity``, the sum over shared words of the
    smaller share that the word has of its group's ``counts``: 0 without shared
    words, 1 for equal shares, whatever the sizes.

    ``groups`` names all groups, those without any counted word included. A word
    is gathered with the groups that have it, one entry each, and sums start
    before the shuffle, so only one row per pair and task is moved."""
    total = counts.groupBy(group_col).agg(F.sum("cnt").alias("total"))
    shares = counts.join(broadcast_if_small(total), group_col)
    holders = shares.groupBy("word").agg(F.sort_array(F.collect_list(F.struct(
        F.col(group_col).alias("name"), (F.col("cnt") / F.col("total")).alias("share")))).alias("holders"))
    found = (_with_later(holders, "holders")
             .groupBy(F.col("first.name").alias("corpus_a"), F.col("second.name").alias("corpus_b"))
             .agg(F.count("*").alias("shared_words"),
                  F.sum(F.least("first.share", "second.share")).alias("similarity")))
    names = groups.agg(F.sort_array(F.collect_set(group_col)).alias("names"))
    pairs = _with_later(names, "names").toDF("corpus_a", "corpus_b")
    # Rounding must not lift equal corpora above 1.
    return pairs.join(found, ["corpus_a", "corpus_b"], "left").select(
        "corpus_a", "corpus_b", F.coalesce("shared_words", F.lit(0)).alias("shared_words"),
        F.least(F.coalesce("similarity", F.lit(0.0)), F.lit(1.0)).alias("similarity"))
