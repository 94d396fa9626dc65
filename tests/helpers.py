import datetime
import math

import duckdb

TABLES = ["corpus_lines", "stop_lists", "rating_lines", "tweets", "web_pages",
          "fetched_files", "count_lines", "embeddings"]


def norm(v):
    """Comparable form of a value: rounded doubles, UTC timestamps, tuples."""
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    return v


def bag(rows):
    return sorted(repr(norm(tuple(r))) for r in rows)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
