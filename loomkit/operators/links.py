"""Link harvesting from fetched pages, and download bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.functions.links import flat_file_name, hrefs
from loomkit.operators.dedup import first_per_key
from loomkit.operators.indexing import with_row_number


def extract_links(pages: DataFrame, suffix: str = ".csv.gz", html_col: str = "html",
                  keep: tuple = ("page_id",)) -> DataFrame:
    """One row per double-quoted href ending in ``suffix``: ``keep`` columns,
    0-based ``pos`` within the page and ``href``, verbatim."""
    return (pages.filter(F.col(html_col).isNotNull())
            .select(*keep, F.posexplode(hrefs(html_col, suffix)).alias("pos", "href"))
            .withColumn("pos", F.col("pos").cast("int")))


def link_manifest(links: DataFrame, url_col: str = "href") -> DataFrame:
    """Add the flat ``file_name`` each link would be saved under."""
    return links.withColumn("file_name", flat_file_name(url_col))


def _snapshots(pages: DataFrame) -> DataFrame:
    """Successful fetches: status 200 with a body."""
    return pages.filter((F.col("status") == 200) & F.col("html").isNotNull()) \
        .select("page_id", "url", "fetched_at", "html")


def link_changes(pages: DataFrame, suffix: str = ".csv.gz") -> DataFrame:
    """``page_id, url, href, change`` for every link that one successful fetch of
    a url has and the fetch before it has not (``added``), or the other way
    round (``removed``). Repeats and order of links within a page do not count.

    Snapshots are numbered in one global order and joined to the number before,
    so a url that is fetched all day spreads over many tasks."""
    links = _snapshots(pages).select("url", "fetched_at", "page_id",
                                     F.array_distinct(hrefs("html", suffix)).alias("links"))
    numbered = with_row_number(links, ["url", "fetched_at", "page_id"], "n")
    before = numbered.select("url", (F.col("n") + 1).alias("n"), F.col("links").alias("earlier"))
    tagged = lambda found, change: F.transform(
        found, lambda href: F.struct(href.alias("href"), F.lit(change).alias("change")))
    changes = F.concat(tagged(F.array_except("links", "earlier"), "added"),
                       tagged(F.array_except("earlier", "links"), "removed"))
    return (numbered.join(before, ["url", "n"]).select("page_id", "url", F.explode(changes).alias("c"))
            .select("page_id", "url", "c.href", "c.change"))


def latest_snapshots(pages: DataFrame) -> DataFrame:
    """Newest successful fetch (status 200 with a body) of each url; ties
    go to the larger page_id."""
    ok = _snapshots(pages)
    return first_per_key(ok, ["url"], ["fetched_at", "page_id"], latest=True)


def latest_downloads(fetched: DataFrame) -> DataFrame:
    """Newest successful download of each url; ties go to the larger
    size, then the larger md5."""
    ok = fetched.filter(F.col("size_bytes").isNotNull()) \
        .select("url", "file_name", "fetched_at", "size_bytes", "md5")
    return first_per_key(ok, ["url"], ["fetched_at", "size_bytes", "md5"], latest=True)


def name_collisions(manifest: DataFrame) -> DataFrame:
    """File names that two or more distinct hrefs map to, with those hrefs
    in ascending order."""
    pairs = manifest.select("href", "file_name").distinct()
    return (pairs.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_hrefs"),
                 F.sort_array(F.collect_list("href")).alias("hrefs"))
            .filter(F.col("n_hrefs") >= 2))


def links_to_fetch(snapshots: DataFrame, fetched: DataFrame,
                   suffix: str = ".csv.gz") -> DataFrame:
    """Absolute links on the given page snapshots with no successful download
    record yet: ``href, file_name``, one row per distinct link."""
    links = extract_links(snapshots, suffix).select("href").distinct()
    absolute = links.filter(F.col("href").startswith("http://")
                            | F.col("href").startswith("https://"))
    done = fetched.filter(F.col("size_bytes").isNotNull()) \
        .select(F.col("url").alias("href")).distinct()
    return link_manifest(absolute.join(done, "href", "left_anti"))
