"""Recommendation jobs over raw ``rating_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import recommend as R
from loomkit.operators.score_tiles import SAME_SCORE
from loomkit.session import broadcast_if_small, ensure_checkpoint_dir, scratch_path
from loomkit.sources import ratings as RL
from loomkit.sources.files import require_absent
from loomkit.sources.scores import read_scores, write_scores
from loomkit.sources.tables import read_table

TOP_ITEMS = 10


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_lines")


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return RL.parse_rating_lines(_lines(spark, folder))


# --- loading ----------------------------------------------------------------

def parse_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings of the well-formed lines."""
    return _ratings(spark, folder)


def rating_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines with the reason they were set aside."""
    return RL.quarantine_rating_lines(_lines(spark, folder))


def run_rating_quarantine(lines: DataFrame, out_dir: str) -> None:
    """Write the malformed lines to their own Parquet table."""
    require_absent(lines.sparkSession, out_dir)
    RL.quarantine_rating_lines(lines).write.mode("errorifexists").parquet(out_dir)


def rating_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded and set-aside line counts per rating file."""
    return RL.rating_file_report(_lines(spark, folder))


def dedupe_rating_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Each (file, line) once, dropping repeated file deliveries."""
    return RL.dedupe_deliveries(_lines(spark, folder))


_VALID_CTE = r"""
split AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM rating_lines),
checked AS (
  SELECT *, f[1] AS user_id,
         CASE WHEN regexp_matches(f[2], '^[+-]?[0-9]+$') THEN TRY_CAST(f[2] AS HUGEINT) END AS item,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3
  FROM split),
typed AS (
  SELECT *, CASE WHEN regexp_matches(t3, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 THEN TRY_CAST(t3 AS DOUBLE) END AS rating
  FROM checked),
reasoned AS (
  SELECT file_name, line_no, line, user_id, CAST(item AS BIGINT) AS item_id, rating,
    CASE WHEN regexp_matches(line, '^[\x00-\x20]*$') THEN 'blank'
         WHEN len(f) < 3 THEN 'too_few_fields'
         WHEN item IS NULL OR item < -2147483648 OR item > 2147483647 THEN 'bad_item'
         WHEN rating IS NULL OR NOT isfinite(rating) THEN 'bad_rating'
    END AS reason
  FROM typed),
valid AS (SELECT file_name, line_no, user_id, item_id, rating FROM reasoned WHERE reason IS NULL)
"""

PARSE_RATING_LINES_SQL = "WITH" + _VALID_CTE + "SELECT * FROM valid"

RATING_LINE_QUARANTINE_SQL = "WITH" + _VALID_CTE + \
    "SELECT file_name, line_no, line, reason FROM reasoned WHERE reason IS NOT NULL"

RATING_FILE_REPORT_SQL = "WITH" + _VALID_CTE + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS invalid,
       count(*) FILTER (WHERE line_no = 1) AS deliveries
FROM reasoned GROUP BY file_name
"""

DEDUPE_RATING_DELIVERIES_SQL = """
SELECT DISTINCT file_name, line_no, line FROM rating_lines
"""


# --- matrix -----------------------------------------------------------------

def user_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_baskets(_ratings(spark, folder))


def item_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return R.item_pairs(_ratings(spark, folder))


def item_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return R.item_cooccurrence(_ratings(spark, folder))


def cooccurrence_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.cooccurrence_rows(R.item_cooccurrence(_ratings(spark, folder)))


def run_cooccurrence_matrix(lines: DataFrame, out_dir: str) -> None:
    """First recommender job: write the matrix as
    ``item<TAB>other,cnt/other,cnt/...`` lines."""
    require_absent(lines.sparkSession, out_dir)
    rows = R.cooccurrence_rows(R.item_cooccurrence(RL.parse_rating_lines(lines)))
    R.cooccurrence_lines(rows).write.mode("errorifexists").text(out_dir)


def user_rating_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_rating_vectors(_ratings(spark, folder))


def top_cooccurring_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's ten most co-occurring items, ties to the smaller id."""
    cooc = R.item_cooccurrence(_ratings(spark, folder))
    top = R.top_per_key(cooc, "item_id", [F.col("cnt").desc(), F.col("other_id").asc()],
                        TOP_ITEMS)
    return top.select("item_id", F.col("rank").cast("int"), "other_id", "cnt")


_MATRIX_CTE = _VALID_CTE + """,
m AS (SELECT user_id, item_id, count(*) AS m, max(rating) AS r FROM valid GROUP BY 1, 2),
c AS (SELECT a.item_id, b.item_id AS other_id, sum(a.m * b.m)::BIGINT AS cnt
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2)
"""

ITEM_COOCCURRENCE_SQL = "WITH" + _MATRIX_CTE + "SELECT item_id, other_id, cnt FROM c"

TOP_COOCCURRING_ITEMS_SQL = "WITH" + _MATRIX_CTE + f"""
SELECT item_id, rank, other_id, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, other_id)
                 AS INTEGER) AS rank FROM c) WHERE rank <= {TOP_ITEMS}
"""

ITEM_PAIRS_SQL = "WITH" + _MATRIX_CTE + """
SELECT a.user_id, a.item_id, b.item_id AS other_id
FROM m a JOIN m b ON a.user_id = b.user_id AND a.item_id <> b.item_id,
     range(a.m * b.m)
"""


# --- scores -----------------------------------------------------------------

def unrated_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return R.unrated_candidates(_ratings(spark, folder))


def nonzero_scores(spark: SparkSession, folder: str) -> DataFrame:
    return R.nonzero_scores(_ratings(spark, folder))


def recommend_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every unrated candidate of every user, zeros included."""
    return R.recommend(_ratings(spark, folder))


def recommend_scores_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Scores after dropping repeated deliveries of rating files."""
    return R.recommend(RL.parse_rating_lines(RL.dedupe_deliveries(_lines(spark, folder))))


def top_recommendations_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's ten best unrated items, ties to the smaller item id."""
    top = R.top_scores(_ratings(spark, folder), TOP_ITEMS)
    return top.select("user_id", F.col("rank").cast("int"), "item_id", "score")


def run_recommend(lines: DataFrame, out_dir: str, users: DataFrame | None = None,
                  include_zero: bool = True, dedupe: bool = False,
                  quarantine_dir: str | None = None) -> None:
    """Recommender job: malformed lines are left out (and written to
    ``quarantine_dir`` when given), scores go to ``out_dir`` as
    ``user<TAB>item,score`` lines. Refuses an existing output folder."""
    spark = lines.sparkSession
    require_absent(spark, out_dir)
    if quarantine_dir:
        run_rating_quarantine(lines, quarantine_dir)
    if dedupe:
        lines = RL.dedupe_deliveries(lines)
    scores = R.recommend(RL.parse_rating_lines(lines), users, include_zero)
    write_scores(scores, out_dir)


def run_recommend_strict(lines: DataFrame, out_dir: str) -> None:
    """The recommender with strict input: any malformed line fails the job
    before anything is written."""
    require_absent(lines.sparkSession, out_dir)
    RL.require_all_valid(lines)
    write_scores(R.recommend(RL.parse_rating_lines(lines)), out_dir)


def recommend_scores_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Scores when every line is well-formed; otherwise raises, naming the
    file and line number of a malformed line."""
    lines = _lines(spark, folder)
    RL.require_all_valid(lines)
    return R.recommend(RL.parse_rating_lines(lines))


_SCORES_CTE = _MATRIX_CTE + """,
cand AS (SELECT DISTINCT item_id FROM c),
users AS (SELECT DISTINCT user_id FROM m),
grid AS (SELECT user_id, item_id FROM users, cand
         EXCEPT SELECT user_id, item_id FROM m),
s AS (SELECT m.user_id, c.item_id, sum(m.r * c.cnt) AS score
      FROM m JOIN c ON c.other_id = m.item_id GROUP BY 1, 2),
scores AS (SELECT g.user_id, g.item_id, coalesce(s.score, 0.0) AS score
           FROM grid g LEFT JOIN s ON g.user_id = s.user_id AND g.item_id = s.item_id)
"""

UNRATED_CANDIDATES_SQL = "WITH" + _SCORES_CTE + "SELECT user_id, item_id FROM grid"

RECOMMEND_SCORES_SQL = "WITH" + _SCORES_CTE + "SELECT user_id, item_id, score FROM scores"

NONZERO_SCORES_SQL = "WITH" + _SCORES_CTE + """
SELECT s.user_id, s.item_id, s.score FROM s JOIN grid g
  ON g.user_id = s.user_id AND g.item_id = s.item_id
"""

TOP_RECOMMENDATIONS_PER_USER_SQL = "WITH" + _SCORES_CTE + f"""
, nz AS (SELECT s.user_id, s.item_id, s.score FROM s JOIN grid g
           ON g.user_id = s.user_id AND g.item_id = s.item_id)
SELECT user_id, rank, item_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)
                 AS INTEGER) AS rank FROM nz) WHERE rank <= {TOP_ITEMS}
"""

RECOMMEND_SCORES_CLEAN_SQL = "WITH" + _SCORES_CTE.replace(
    "FROM rating_lines),", "FROM (SELECT DISTINCT file_name, line_no, line FROM rating_lines)),", 1) + \
    "SELECT user_id, item_id, score FROM scores"


# --- score files ------------------------------------------------------------

def score_roundtrip(scores: DataFrame) -> DataFrame:
    """Write scores to a new folder under the checkpoint folder and read
    them back."""
    spark = scores.sparkSession
    path = scratch_path(spark, "scores")
    write_scores(scores, path)
    return read_scores(spark, path)


USER_BASKETS_SQL = "WITH" + _VALID_CTE + \
    "SELECT user_id, list_sort(list(item_id)) AS items FROM valid GROUP BY user_id"

USER_RATING_VECTORS_SQL = "WITH" + _MATRIX_CTE + """
SELECT user_id, map_from_entries(list({'k': item_id, 'v': r} ORDER BY item_id)) AS ratings
FROM m GROUP BY user_id
"""

COOCCURRENCE_ROWS_SQL = "WITH" + _MATRIX_CTE + """
SELECT item_id, map_from_entries(list({'k': other_id, 'v': cnt} ORDER BY other_id)) AS neighbors
FROM c GROUP BY item_id
"""


def rating_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user with valid lines: lines, distinct items, smallest and largest
    rating, and the number of files the lines came from; heavy or bursty
    accounts stand out before they dominate the co-occurrence matrix."""
    ratings = _ratings(spark, folder)
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("item_id").alias("items"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.countDistinct("file_name").alias("files"))


RATING_USER_ACTIVITY_SQL = "WITH" + _VALID_CTE + """
SELECT user_id, count(*) AS lines, count(DISTINCT item_id) AS items,
       min(rating) AS min_rating, max(rating) AS max_rating,
       count(DISTINCT file_name) AS files
FROM valid GROUP BY user_id
"""


# --- how good the recommendations are ---------------------------------------

def holdout_ranks(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, rank``: where the item that each user rated last would
    stand among the user's recommendations if all ratings of it by that user were
    unknown; null where it has no score. Users with a single item are left out.

    ``ratings`` has ``file_name`` and ``line_no``, which say what came last. No list
    of recommendations is sorted: the hidden items are scored first, one matrix
    cell per known rating, and then each user's better items are counted."""
    spark = ratings.sparkSession
    hidden = (ratings.groupBy("user_id")
              .agg(F.max(F.struct("file_name", "line_no", "item_id")).alias("last"),
                   F.min("item_id").alias("least"), F.max("item_id").alias("greatest"))
              .filter("least < greatest").select("user_id", F.col("last.item_id").alias("item_id")))
    ensure_checkpoint_dir(spark)
    hidden = hidden.checkpoint()
    known = (R.user_item_counts(ratings.select("user_id", "item_id", "rating"))
             .join(hidden, ["user_id", "item_id"], "left_anti").checkpoint())
    matrix = R.cooccurrence_from_counts(known).checkpoint()

    cells = broadcast_if_small(matrix, R.BROADCAST_MATRIX_CELLS)
    hidden_scores = (known.select("user_id", F.col("item_id").alias("other_id"), "r").join(hidden, "user_id")
                     .join(cells, ["item_id", "other_id"])
                     .groupBy("user_id", F.col("item_id").alias("mark_item"))
                     .agg(F.sum(F.col("r") * F.col("cnt")).alias("mark_score")))
    ranks = R.better_counts(known, matrix, hidden_scores).select("user_id", (F.col("better") + 1).alias("rank"))
    return hidden.join(ranks, "user_id", "left").select("user_id", "item_id", "rank")


def top_share(ranks: DataFrame, k: int = TOP_ITEMS) -> DataFrame:
    """``users`` tested, and the ``share`` whose hidden item ranks in the top ``k``."""
    hits = F.count_if(F.col("rank") <= k)
    return ranks.agg(F.count("*").alias("users"), F.try_divide(hits, F.count("*")).alias("share"))


def recommender_holdout_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The rank of every user's hidden last item."""
    return holdout_ranks(_ratings(spark, folder))


def run_recommender_test(lines: DataFrame, out_dir: str, k: int = TOP_ITEMS) -> float | None:
    """Test the recommender on raw rating lines: writes ``ranks/`` and
    ``top_share/`` under a new folder and returns the share of tested users
    whose hidden item is among the first ``k``; None without such users."""
    require_absent(lines.sparkSession, out_dir)
    holdout_ranks(RL.parse_rating_lines(lines)).write.parquet(f"{out_dir}/ranks")
    share = top_share(lines.sparkSession.read.parquet(f"{out_dir}/ranks"), k)
    share.write.parquet(f"{out_dir}/top_share")
    return share.first()["share"]


RECOMMENDER_HOLDOUT_RANKS_SQL = "WITH" + _VALID_CTE + f""",
hidden AS (SELECT user_id, item_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) AS back
    FROM valid)
  WHERE back = 1 AND user_id IN (SELECT user_id FROM valid GROUP BY 1 HAVING count(DISTINCT item_id) > 1)),
m AS (SELECT user_id, item_id, count(*) AS m, max(rating) AS r FROM valid
      WHERE (user_id, item_id) NOT IN (SELECT (user_id, item_id) FROM hidden) GROUP BY 1, 2),
c AS (SELECT a.item_id, b.item_id AS other_id, sum(a.m * b.m) AS cnt
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2),
s AS (SELECT m.user_id, c.item_id, sum(m.r * c.cnt) AS score
      FROM m JOIN c ON c.other_id = m.item_id
      WHERE (m.user_id, c.item_id) NOT IN (SELECT (user_id, item_id) FROM m) GROUP BY 1, 2)
SELECT h.user_id, h.item_id,
       CASE WHEN own.score IS NOT NULL THEN 1 + (
         SELECT count(*) FROM s WHERE s.user_id = h.user_id AND s.item_id <> h.item_id
           AND CASE WHEN abs(s.score - own.score) <= {SAME_SCORE} * abs(own.score) THEN s.item_id < h.item_id
                    ELSE s.score > own.score END) END AS rank
FROM hidden h LEFT JOIN s own ON own.user_id = h.user_id AND own.item_id = h.item_id
"""
