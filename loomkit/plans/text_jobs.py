"""Word-count jobs over ``corpus_lines``, ``stop_lists`` and ``count_lines``.

Corpus A / B default to the corpora ``annals`` and ``letters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import sketches, words as W
from loomkit.operators.dedup import first_per_key
from loomkit.session import scratch_path
from loomkit.sources.counts import (parse_count_lines, read_word_counts,
                                    write_word_counts)
from loomkit.sources.files import require_absent
from loomkit.sources.stoplists import cluster_stop_words, wordcount_stop_words
from loomkit.sources.tables import read_table

CORPUS_A = "annals"
CORPUS_B = "letters"
TOP_K = 20


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def _wordcount_stops(spark: SparkSession, folder: str) -> DataFrame:
    return wordcount_stop_words(read_table(spark, folder, "stop_lists"))


def _corpus_counts(spark: SparkSession, folder: str) -> DataFrame:
    return W.counted_words(_lines(spark, folder).select("corpus", "text"),
                           _wordcount_stops(spark, folder), by=["corpus"])


# --- stop lists -------------------------------------------------------------

def stop_words_split(spark: SparkSession, folder: str) -> DataFrame:
    """The word-count stop list, split on whitespace, distinct entries."""
    return _wordcount_stops(spark, folder)


def stop_words_verbatim(spark: SparkSession, folder: str) -> DataFrame:
    """The clustering stop list, one verbatim entry per distinct line."""
    return cluster_stop_words(read_table(spark, folder, "stop_lists"))


STOP_WORDS_SPLIT_SQL = r"""
SELECT DISTINCT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
FROM stop_lists WHERE list_name = 'wordcount'
"""

STOP_WORDS_VERBATIM_SQL = """
SELECT DISTINCT line AS word FROM stop_lists WHERE list_name = 'cluster'
"""


# --- tokens -----------------------------------------------------------------

def split_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of every corpus line with its 0-based position."""
    return W.split_words(_lines(spark, folder), keep=["line_id"]) \
        .select("line_id", F.col("pos").cast("int"), "word")


def drop_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all corpus lines minus the word-count stop list."""
    rows = W.split_words(_lines(spark, folder), keep=["line_id"])
    return W.drop_stopwords(rows, _wordcount_stops(spark, folder)) \
        .select("line_id", F.col("pos").cast("int"), "word")


_WORDS_CTE = r"""
stops AS (
  SELECT DISTINCT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
  FROM stop_lists WHERE list_name = 'wordcount'),
toks AS (
  SELECT line_id, corpus, unnest(w) AS word,
         CAST(unnest(generate_series(0, len(w) - 1)) AS INTEGER) AS pos
  FROM (SELECT line_id, corpus, regexp_extract_all(text, '[^ \t\n\r\f]+') AS w
        FROM corpus_lines)),
kept AS (SELECT * FROM toks WHERE word NOT IN (SELECT word FROM stops)),
counts AS (SELECT corpus, word, count(*) AS cnt FROM kept GROUP BY corpus, word)
"""

SPLIT_WORDS_SQL = r"""
SELECT line_id, CAST(unnest(generate_series(0, len(w) - 1)) AS INTEGER) AS pos,
       unnest(w) AS word
FROM (SELECT line_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS w FROM corpus_lines)
"""

DROP_STOPWORDS_SQL = "WITH" + _WORDS_CTE + "SELECT line_id, pos, word FROM kept"


# --- counts -----------------------------------------------------------------

def word_counts_per_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Non-stop word counts of each corpus."""
    return _corpus_counts(spark, folder).select("corpus", "word", "cnt")


def run_word_counts_per_corpus(lines: DataFrame, stop_lists: DataFrame,
                               out_dir: str) -> None:
    """Count each corpus and write one folder per corpus
    (``out_dir/corpus=<name>/``) of ``count<TAB>word`` lines."""
    require_absent(lines.sparkSession, out_dir)
    counts = W.counted_words(lines.select("corpus", "text"),
                             wordcount_stop_words(stop_lists), by=["corpus"])
    (counts.select("corpus", F.concat(F.col("cnt").cast("string"), F.lit("\t"),
                                      F.col("word")).alias("value"))
     .write.mode("errorifexists").partitionBy("corpus").text(out_dir))


WORD_COUNTS_PER_CORPUS_SQL = "WITH" + _WORDS_CTE + "SELECT corpus, word, cnt FROM counts"


def common_words_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of both corpora A and B with both counts and the smaller."""
    return common_words_of(_lines(spark, folder), _wordcount_stops(spark, folder),
                           CORPUS_A, CORPUS_B)


def common_words_of(lines: DataFrame, stop_words: DataFrame, corpus_a: str,
                    corpus_b: str) -> DataFrame:
    """Common non-stop words of two corpora of ``corpus_lines``: one scan of
    both corpora, one aggregation with a count per corpus."""
    both = lines.filter(F.col("corpus").isin(corpus_a, corpus_b))
    rows = W.drop_stopwords(both.select("corpus", F.explode(W.words("text")).alias("word")),
                            stop_words)
    return W.common_words_tagged(rows, "corpus", corpus_a, corpus_b)


COMMON_WORDS_ALL_SQL = "WITH" + _WORDS_CTE + f"""
SELECT a.word, a.cnt AS cnt_a, b.cnt AS cnt_b, least(a.cnt, b.cnt) AS cnt
FROM counts a JOIN counts b ON a.word = b.word
WHERE a.corpus = '{CORPUS_A}' AND b.corpus = '{CORPUS_B}'
"""


def _ranked(df: DataFrame) -> DataFrame:
    return df.select(F.col("rank").cast("int"), "word", "cnt")


def top_common_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 words corpora A and B share most, by the smaller count."""
    return _ranked(W.top_k(common_words_all(spark, folder), TOP_K))


def top_common_words_result(corpus_a: DataFrame, corpus_b: DataFrame,
                            stop_words: DataFrame, k: int = TOP_K) -> DataFrame:
    """The pipeline on two corpora of ``text`` lines and a stop-word table."""
    tagged = (corpus_a.select(F.lit("a").alias("_side"), "text")
              .unionByName(corpus_b.select(F.lit("b").alias("_side"), "text")))
    rows = W.drop_stopwords(tagged.select("_side", F.explode(W.words("text")).alias("word")),
                            stop_words)
    return _ranked(W.top_k(W.common_words_tagged(rows, "_side", "a", "b"), k))


def run_top_common_words(corpus_a: DataFrame, corpus_b: DataFrame,
                         stop_lists: DataFrame, out_dir: str,
                         k: int = TOP_K) -> DataFrame:
    """Batch job: top k common words of two corpora, written as one
    ``count<TAB>word`` file in rank order. Refuses an existing ``out_dir``."""
    require_absent(corpus_a.sparkSession, out_dir)
    result = top_common_words_result(corpus_a, corpus_b,
                                     wordcount_stop_words(stop_lists), k)
    write_word_counts(result, out_dir, single_file=True, order_col="rank")
    return result


TOP_COMMON_WORDS_SQL = "WITH" + _WORDS_CTE + f"""
, common AS (
  SELECT a.word, least(a.cnt, b.cnt) AS cnt
  FROM counts a JOIN counts b ON a.word = b.word
  WHERE a.corpus = '{CORPUS_A}' AND b.corpus = '{CORPUS_B}')
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM common ORDER BY cnt DESC, word LIMIT {TOP_K}
"""


def top_words_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent non-stop words over all corpus lines."""
    counts = W.counted_words(_lines(spark, folder).select("text"),
                             _wordcount_stops(spark, folder))
    return _ranked(W.top_k(counts, TOP_K))


TOP_WORDS_OVERALL_SQL = "WITH" + _WORDS_CTE + f"""
, total AS (SELECT word, sum(cnt)::BIGINT AS cnt FROM counts GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM total ORDER BY cnt DESC, word LIMIT {TOP_K}
"""


def top_words_per_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent non-stop words of each corpus."""
    top = W.top_k_per_group(_corpus_counts(spark, folder), ["corpus"], TOP_K)
    return top.select("corpus", F.col("rank").cast("int"), "word", "cnt")


TOP_WORDS_PER_CORPUS_SQL = "WITH" + _WORDS_CTE + f"""
SELECT corpus, rank, word, cnt FROM (
  SELECT corpus, word, cnt,
         CAST(row_number() OVER (PARTITION BY corpus ORDER BY cnt DESC, word) AS INTEGER) AS rank
  FROM counts) WHERE rank <= {TOP_K}
"""


def words_common_to_all_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Words found in every corpus with their smallest count."""
    return W.words_common_to_all(_corpus_counts(spark, folder),
                                 read_table(spark, folder, "corpus_lines"))


WORDS_COMMON_TO_ALL_CORPORA_SQL = "WITH" + _WORDS_CTE + """
SELECT word, min(cnt) AS cnt FROM counts GROUP BY word
HAVING count(*) = (SELECT count(DISTINCT corpus) FROM corpus_lines)
"""


def top_common_words_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 shared words for every pair of corpora."""
    return W.common_words_all_pairs(_corpus_counts(spark, folder), TOP_K)


TOP_COMMON_WORDS_ALL_PAIRS_SQL = "WITH" + _WORDS_CTE + f"""
, pairs AS (
  SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, a.word, least(a.cnt, b.cnt) AS cnt
  FROM counts a JOIN counts b ON a.word = b.word AND a.corpus < b.corpus)
SELECT corpus_a, corpus_b, rank, word, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY corpus_a, corpus_b
                                    ORDER BY cnt DESC, word) AS INTEGER) AS rank
  FROM pairs) WHERE rank <= {TOP_K}
"""


def corpus_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """How alike every two corpora are over their whole vocabulary."""
    return W.vocabulary_overlap(_corpus_counts(spark, folder), _lines(spark, folder).select("corpus"))


CORPUS_SIMILARITY_SQL = "WITH" + _WORDS_CTE + """
, names AS (SELECT DISTINCT corpus FROM corpus_lines),
shares AS (SELECT corpus, word, cnt / sum(cnt) OVER (PARTITION BY corpus) AS share FROM counts),
found AS (SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, count(*) AS shared_words,
                 sum(least(a.share, b.share)) AS similarity
          FROM shares a JOIN shares b ON a.word = b.word AND a.corpus < b.corpus GROUP BY 1, 2)
SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, coalesce(shared_words, 0) AS shared_words,
       coalesce(similarity, 0.0) AS similarity
FROM names a JOIN names b ON a.corpus < b.corpus
LEFT JOIN found ON corpus_a = a.corpus AND corpus_b = b.corpus
"""


# --- approximate ------------------------------------------------------------

def approx_distinct_words_per_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-stop words per corpus."""
    lines = _lines(spark, folder).select("corpus", "text")
    rows = lines.select("corpus", F.explode(W.words("text")).alias("word"))
    kept = W.drop_stopwords(rows, _wordcount_stops(spark, folder))
    estimates = sketches.approx_distinct(kept, ["corpus"], "word", "distinct_words")
    corpora = read_table(spark, folder, "corpus_lines").select("corpus").distinct()
    return (corpora.join(estimates, "corpus", "left")
            .withColumn("distinct_words", F.coalesce("distinct_words", F.lit(0.0))))


def approx_top_common_words(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 common words of corpora A and B, counting only the words that a
    sketch of bounded size finds frequent (error at most 0.001 of the smaller
    corpus)."""
    lines = _lines(spark, folder).filter(F.col("corpus").isin(CORPUS_A, CORPUS_B))
    rows = lines.select("corpus", F.explode(W.words("text")).alias("word"))
    kept = W.drop_stopwords(rows, _wordcount_stops(spark, folder))
    return sketches.approx_top_common(kept, "corpus", CORPUS_A, CORPUS_B,
                                      k=TOP_K, rel_error=0.001)


# --- count files ------------------------------------------------------------

def read_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed counts from ``count<TAB>word`` lines; malformed lines dropped."""
    return parse_count_lines(read_table(spark, folder, "count_lines")) \
        .select("file_name", "line_no", "cnt", "word")


_COUNT_LINES_CTE = r"""
valid AS (
  SELECT file_name, line_no,
         TRY_CAST(regexp_extract(line, '^([0-9]+)\t', 1) AS BIGINT) AS cnt,
         regexp_extract(line, '^[0-9]+\t((?s).+)$', 1) AS word
  FROM count_lines
  WHERE regexp_matches(line, '^[0-9]+\t(?s).+$'))
"""

READ_COUNT_LINES_SQL = "WITH" + _COUNT_LINES_CTE + \
    "SELECT file_name, line_no, cnt, word FROM valid WHERE cnt IS NOT NULL"


def _count_file_corpus(col: str = "file_name"):
    return F.get(F.split(F.col(col), "/"), 1)


def merge_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Total count per corpus and word over all earlier count runs."""
    valid = parse_count_lines(read_table(spark, folder, "count_lines"))
    return (valid.groupBy(_count_file_corpus().alias("corpus"), "word")
            .agg(F.sum("cnt").alias("cnt")))


MERGE_COUNT_FILES_SQL = "WITH" + _COUNT_LINES_CTE + """
SELECT split_part(file_name, '/', 2) AS corpus, word, sum(cnt)::BIGINT AS cnt
FROM valid WHERE cnt IS NOT NULL GROUP BY 1, 2
"""


def common_words_from_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 shared words of two sets of earlier count files."""
    return common_words_from_counts(read_table(spark, folder, "count_lines"),
                                    f"counts/{CORPUS_A}/", f"counts/{CORPUS_B}/")


def common_words_from_counts(count_lines: DataFrame, prefix_a: str, prefix_b: str,
                             k: int = TOP_K) -> DataFrame:
    valid = parse_count_lines(count_lines)
    a = (valid.filter(F.col("file_name").startswith(prefix_a))
         .groupBy("word").agg(F.sum("cnt").alias("cnt")))
    b = (valid.filter(F.col("file_name").startswith(prefix_b))
         .groupBy("word").agg(F.sum("cnt").alias("cnt")))
    return _ranked(W.top_k(W.common_words(a, b), k))


def run_common_words_from_count_files(count_lines: DataFrame, prefix_a: str,
                                      prefix_b: str, out_dir: str,
                                      k: int = TOP_K) -> DataFrame:
    """Batch job: join two sets of count files and write the top k shared
    words as one ``count<TAB>word`` file in rank order."""
    require_absent(count_lines.sparkSession, out_dir)
    result = common_words_from_counts(count_lines, prefix_a, prefix_b, k)
    write_word_counts(result, out_dir, single_file=True, order_col="rank")
    return result


COMMON_WORDS_FROM_COUNT_FILES_SQL = "WITH" + _COUNT_LINES_CTE + f"""
, a AS (SELECT word, sum(cnt) AS cnt FROM valid
        WHERE cnt IS NOT NULL AND starts_with(file_name, 'counts/{CORPUS_A}/') GROUP BY word),
b AS (SELECT word, sum(cnt) AS cnt FROM valid
      WHERE cnt IS NOT NULL AND starts_with(file_name, 'counts/{CORPUS_B}/') GROUP BY word),
common AS (SELECT a.word, least(a.cnt, b.cnt)::BIGINT AS cnt FROM a JOIN b ON a.word = b.word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM common ORDER BY cnt DESC, word LIMIT {TOP_K}
"""


def word_count_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write corpus A's counts as ``count<TAB>word`` lines to a new folder
    under the checkpoint folder and read them back."""
    counts = word_counts_per_corpus(spark, folder) \
        .filter(F.col("corpus") == CORPUS_A).select("word", "cnt")
    path = scratch_path(spark, "word-counts")
    write_word_counts(counts, path)
    return read_word_counts(spark, path)


WORD_COUNT_FILE_ROUNDTRIP_SQL = "WITH" + _WORDS_CTE + \
    f"SELECT word, cnt FROM counts WHERE corpus = '{CORPUS_A}'"



def dedupe_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of files loaded more than once, kept from the first load only
    (smallest line_id per file and line number)."""
    return first_per_key(_lines(spark, folder), ["file_name", "line_no"], ["line_id"])


DEDUPE_CORPUS_FILES_SQL = """
SELECT line_id, corpus, file_name, line_no, text FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY line_id) AS rn
  FROM corpus_lines) WHERE rn = 1
"""


def corpus_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus file: rows, times it was loaded (rows numbered 1), words
    and words left after the stop list; shows which volumes dominate a
    corpus and which were loaded twice."""
    lines = _lines(spark, folder).select("corpus", "file_name", "line_no",
                                         W.words("text").alias("w"))
    stop_list = [r.word for r in _wordcount_stops(spark, folder).collect()]
    kept = F.size(F.filter("w", lambda x: ~x.isin(stop_list))) if stop_list else F.size("w")
    per_line = lines.select("corpus", "file_name", "line_no", F.size("w").alias("n"), kept.alias("k"))
    return per_line.groupBy("corpus", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line_no") == 1, 1)).alias("loads"),
        F.sum("n").cast("bigint").alias("words"),
        F.sum("k").cast("bigint").alias("kept_words"))


CORPUS_FILE_REPORT_SQL = r"""
WITH stops AS (
  SELECT DISTINCT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
  FROM stop_lists WHERE list_name = 'wordcount'),
per_line AS (
  SELECT line_id, corpus, file_name, line_no, regexp_extract_all(text, '[^ \t\n\r\f]+') AS w
  FROM corpus_lines),
toks AS (SELECT line_id, unnest(w) AS word FROM per_line),
kept AS (SELECT line_id, count(*) AS k FROM toks
         WHERE word NOT IN (SELECT word FROM stops) GROUP BY line_id)
SELECT corpus, file_name, count(*) AS lines,
       count(*) FILTER (WHERE line_no = 1) AS loads,
       sum(len(w))::BIGINT AS words, coalesce(sum(k), 0)::BIGINT AS kept_words
FROM per_line LEFT JOIN kept USING (line_id) GROUP BY corpus, file_name
"""


TOP_PER_FILE = 10


def top_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent non-stop words of each corpus file (count
    descending, then word); boilerplate volumes show the same words."""
    counts = W.counted_words(_lines(spark, folder).select("corpus", "file_name", "text"),
                             _wordcount_stops(spark, folder), by=["corpus", "file_name"])
    top = W.top_k_per_group(counts, ["corpus", "file_name"], TOP_PER_FILE)
    return top.select("corpus", "file_name", F.col("rank").cast("int"), "word", "cnt")


TOP_WORDS_PER_FILE_SQL = r"""
WITH stops AS (
  SELECT DISTINCT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
  FROM stop_lists WHERE list_name = 'wordcount'),
toks AS (SELECT corpus, file_name, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
         FROM corpus_lines),
counts AS (SELECT corpus, file_name, word, count(*) AS cnt FROM toks
           WHERE word NOT IN (SELECT word FROM stops) GROUP BY 1, 2, 3)
SELECT corpus, file_name, rank, word, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY corpus, file_name
                                    ORDER BY cnt DESC, word) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 10
"""
