"""Posts as headerless, fully quoted CSV: the input format of the
clustering job. The text is read by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.sources.files import require_absent

POST_FIELDS = ["polarity", "tweet_ref", "posted", "query", "user_name", "text"]

# Quotes inside values are doubled; backslashes are ordinary characters.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "header": "false", "lineSep": "\n"}


def write_posts_csv(posts: DataFrame, path: str, fields: list[str] | None = None) -> None:
    """Write one quoted CSV record per row. A null is an empty field, an empty
    string a pair of quotes."""
    require_absent(posts.sparkSession, path)
    cols = fields or POST_FIELDS + ["row_id"]
    quoted = [F.concat(F.lit('"'), F.replace(F.col(c).cast("string"), F.lit('"'), F.lit('""')),
                       F.lit('"')) for c in cols]
    record = F.concat_ws(",", *[F.coalesce(q, F.lit("")) for q in quoted])
    posts.select(record.alias("value")).write.mode("errorifexists").text(path)


def read_posts_csv(spark: SparkSession, path: str, n_fields: int = 7) -> DataFrame:
    """Read quoted CSV records by position into string columns ``_c0``..;
    quoted values may span lines."""
    schema = ", ".join(f"_c{i} string" for i in range(n_fields))
    return (spark.read.schema(schema)
            .options(**_CSV_OPTIONS, multiLine="true", mode="PERMISSIVE",
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
            .csv(path))


def read_csv_text(spark: SparkSession, path: str, column: int = 5,
                  escape: str = "\\") -> DataFrame:
    """Scan headerless quoted CSV and keep one column, by position, as
    ``text``. Short records give null text."""
    raw = spark.read.options(header="false", quote='"', escape=escape).csv(path)
    name = f"_c{column}"
    if name not in raw.columns:
        return raw.select(F.lit(None).cast("string").alias("text"))
    return raw.select(F.col(name).alias("text"))
