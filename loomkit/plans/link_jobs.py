"""Link-harvesting jobs over ``web_pages`` and ``fetched_files``."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import links as L
from loomkit.operators.downloads import TASKS, download_files, http_chunks
from loomkit.sources.files import require_absent
from loomkit.sources.tables import read_table

DATA_SUFFIX = ".csv.gz"


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_pages")


def harvest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every double-quoted .csv.gz link of every fetched page, with the flat
    file name it would be saved under."""
    links = L.extract_links(_pages(spark, folder), DATA_SUFFIX)
    return L.link_manifest(links).select("page_id", "pos", "href", "file_name")


def run_harvest_links(pages: DataFrame, out_dir: str, suffix: str = DATA_SUFFIX) -> None:
    """Write the link manifest of ``pages`` as a Parquet table."""
    require_absent(pages.sparkSession, out_dir)
    (L.link_manifest(L.extract_links(pages, suffix))
     .select("page_id", "pos", "href", "file_name")
     .write.mode("errorifexists").parquet(out_dir))


def page_links_any_suffix(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Every double-quoted href ending in ``suffix`` (all of them for '')."""
    return L.extract_links(_pages(spark, folder), suffix).select("page_id", "pos", "href")


def link_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """The flat file name of every distinct downloaded url."""
    urls = read_table(spark, folder, "fetched_files").select(F.col("url")).distinct()
    return L.link_manifest(urls, "url").select("url", "file_name")


def link_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """File names that several distinct harvested links would overwrite."""
    return L.name_collisions(harvest_links(spark, folder))


def latest_page_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return L.latest_snapshots(_pages(spark, folder))


def page_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Data-file links that came or went between fetches of a page."""
    return L.link_changes(_pages(spark, folder), DATA_SUFFIX)


def latest_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return L.latest_downloads(read_table(spark, folder, "fetched_files"))


def new_links_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute data-file links on the newest page snapshots that have not
    been downloaded successfully yet."""
    snaps = L.latest_snapshots(_pages(spark, folder))
    return L.links_to_fetch(snaps, read_table(spark, folder, "fetched_files"), DATA_SUFFIX)


def run_download_data_files(pages: DataFrame, fetched: DataFrame, out_dir: str,
                            fetch: Callable[[str], Iterable[bytes]] = http_chunks,
                            tasks: int = TASKS) -> DataFrame:
    """Download the data files that the newest snapshots of ``pages`` list and
    that neither ``fetched`` nor ``out_dir`` has yet, and report each link's outcome.
    The same folder serves later runs (see ``download_files``)."""
    links = L.links_to_fetch(L.latest_snapshots(pages), fetched, DATA_SUFFIX)
    return download_files(links, fetch, out_dir, tasks)


_LINKS_CTE = r"""
links AS (
  SELECT page_id, CAST(unnest(generate_series(0, len(h) - 1)) AS INTEGER) AS pos,
         unnest(h) AS href
  FROM (SELECT page_id, regexp_extract_all(html, 'href="([^"]*\.csv\.gz)"', 1) AS h
        FROM web_pages WHERE html IS NOT NULL)),
manifest AS (SELECT *, replace(substring(href, 7), '/', '_') AS file_name FROM links)
"""

HARVEST_LINKS_SQL = "WITH" + _LINKS_CTE + "SELECT page_id, pos, href, file_name FROM manifest"

PAGE_LINKS_ANY_SUFFIX_SQL = """
SELECT page_id, CAST(unnest(generate_series(0, len(h) - 1)) AS INTEGER) AS pos,
       unnest(h) AS href
FROM (SELECT page_id, regexp_extract_all(html, 'href="([^"]*)"', 1) AS h
      FROM web_pages WHERE html IS NOT NULL)
"""

LINK_FILE_NAMES_SQL = """
SELECT DISTINCT url, replace(substring(url, 7), '/', '_') AS file_name FROM fetched_files
"""

LINK_NAME_COLLISIONS_SQL = "WITH" + _LINKS_CTE + """
, pairs AS (SELECT DISTINCT href, file_name FROM manifest)
SELECT file_name, count(*) AS n_hrefs, list_sort(list(href)) AS hrefs
FROM pairs GROUP BY file_name HAVING count(*) >= 2
"""

LATEST_PAGE_SNAPSHOTS_SQL = """
SELECT page_id, url, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM web_pages WHERE status = 200 AND html IS NOT NULL) WHERE rn = 1
"""

LATEST_DOWNLOADS_SQL = """
SELECT url, file_name, fetched_at, size_bytes, md5 FROM (
  SELECT *, row_number() OVER (PARTITION BY url
            ORDER BY fetched_at DESC, size_bytes DESC, md5 DESC NULLS LAST,
                     file_name DESC NULLS LAST) AS rn
  FROM fetched_files WHERE size_bytes IS NOT NULL) WHERE rn = 1
"""

NEW_LINKS_TO_FETCH_SQL = r"""
WITH snaps AS (
  SELECT page_id, html FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM web_pages WHERE status = 200 AND html IS NOT NULL) WHERE rn = 1),
links AS (SELECT DISTINCT unnest(regexp_extract_all(html, 'href="([^"]*\.csv\.gz)"', 1)) AS href
          FROM snaps)
SELECT href, replace(substring(href, 7), '/', '_') AS file_name FROM links
WHERE (starts_with(href, 'http://') OR starts_with(href, 'https://'))
  AND href NOT IN (SELECT url FROM fetched_files WHERE size_bytes IS NOT NULL)
"""

PAGE_LINK_CHANGES_SQL = r"""
WITH snaps AS (
  SELECT page_id, url, list_distinct(regexp_extract_all(html, 'href="([^"]*\.csv\.gz)"', 1)) AS links,
         lag(page_id) OVER w AS earlier
  FROM web_pages WHERE status = 200 AND html IS NOT NULL
  WINDOW w AS (PARTITION BY url ORDER BY fetched_at, page_id)),
links AS (SELECT page_id, unnest(links) AS href FROM snaps)
SELECT s.page_id, s.url, l.href, 'added' AS change FROM snaps s JOIN links l ON l.page_id = s.page_id
WHERE s.earlier IS NOT NULL AND (s.earlier, l.href) NOT IN (SELECT (page_id, href) FROM links)
UNION ALL
SELECT s.page_id, s.url, l.href, 'removed' FROM snaps s JOIN links l ON l.page_id = s.earlier
WHERE (s.page_id, l.href) NOT IN (SELECT (page_id, href) FROM links)
"""
