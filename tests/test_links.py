"""Link harvesting and download bookkeeping on hand-made pages."""

import datetime
import hashlib
import os

import pytest

from loomkit.functions.links import escape_regex, href_pattern
from loomkit.operators import links as L
from loomkit.operators.downloads import download_files, http_chunks
from loomkit.plans import link_jobs

# made-up page bodies for the tests
PAGE = ('<a href="http://x.org/a/l.csv.gz">a</a> <a href="http://x.org/b/r.csv.gz">b</a>\n'
        "<a href='http://x.org/s.csv.gz'>single</a> <a href=\"http://x.org/U.CSV.GZ\">u</a>"
        ' <a href="http://x.org/c.csv.gz.sha256">c</a> <a href="/rel/d.csv.gz">d</a>'
        ' <a href="https://x.org/a/l.csv.gz">e</a> <a href="">empty</a>')


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, html string")


def test_extract_links_in_order(spark):
    got = [tuple(r) for r in L.extract_links(_pages(spark, [(1, PAGE), (2, None)]))
           .orderBy("page_id", "pos").collect()]
    assert got == [(1, 0, "http://x.org/a/l.csv.gz"), (1, 1, "http://x.org/b/r.csv.gz"),
                   (1, 2, "/rel/d.csv.gz"), (1, 3, "https://x.org/a/l.csv.gz")]


def test_any_suffix_includes_empty_values(spark):
    got = [r.href for r in L.extract_links(_pages(spark, [(1, PAGE)]), "").orderBy("pos").collect()]
    assert "" in got and len(got) == 7


def test_manifest_names(spark):
    links = spark.createDataFrame([("http://x.org/a/l.csv.gz",), ("https://x.org/a/l.csv.gz",),
                                   ("abc",), ("/rel/éé/d",)], "href string")
    got = {r.href: r.file_name for r in L.link_manifest(links).collect()}
    assert got == {"http://x.org/a/l.csv.gz": "_x.org_a_l.csv.gz",
                   "https://x.org/a/l.csv.gz": "__x.org_a_l.csv.gz", "abc": "", "/rel/éé/d": "é_d"}


def test_collisions(spark):
    manifest = L.link_manifest(spark.createDataFrame(
        [("http://a/b_c",), ("http://a_b/c",), ("http://a/b_c",), ("http://q/r",)], "href string"))
    got = [tuple(r) for r in L.name_collisions(manifest).collect()]
    assert got == [("_a_b_c", 2, ["http://a/b_c", "http://a_b/c"])]


def test_escape_regex():
    assert escape_regex(".csv.gz") == "\\.csv\\.gz"
    assert href_pattern("") == 'href="([^"]*)"'


def test_latest_snapshots_and_downloads(spark):
    t1 = datetime.datetime(2026, 3, 1, 0, 0)
    t2 = datetime.datetime(2026, 3, 2, 0, 0)
    pages = spark.createDataFrame(
        [(1, "u", t1, 200, "old"), (2, "u", t2, 200, "new"), (3, "u", t2, 200, "newer id"),
         (4, "u", datetime.datetime(2026, 3, 3), 500, None), (5, "v", t1, 404, "x")],
        "page_id long, url string, fetched_at timestamp, status int, html string")
    got = [(r.url, r.page_id) for r in L.latest_snapshots(pages).collect()]
    assert got == [("u", 3)]
    fetched = spark.createDataFrame(
        [("f", "u", t2, 10, "aa"), ("f", "u", t2, 12, "ab"), ("f", "u", t2, 12, "ab"),
         ("f", "u", datetime.datetime(2026, 3, 5), None, None)],
        "file_name string, url string, fetched_at timestamp, size_bytes long, md5 string")
    got = [(r.url, r.size_bytes, r.md5) for r in L.latest_downloads(fetched).collect()]
    assert got == [("u", 12, "ab")]


def test_links_to_fetch(spark):
    snaps = _pages(spark, [(1, PAGE)])
    fetched = spark.createDataFrame(
        [("x", "http://x.org/a/l.csv.gz", datetime.datetime(2026, 3, 1), 5, "m"),
         ("y", "http://x.org/b/r.csv.gz", datetime.datetime(2026, 3, 1), None, None)],
        "file_name string, url string, fetched_at timestamp, size_bytes long, md5 string")
    got = sorted(r.href for r in L.links_to_fetch(snaps, fetched).collect())
    assert got == ["http://x.org/b/r.csv.gz", "https://x.org/a/l.csv.gz"]


def _links(spark, *hrefs):
    return L.link_manifest(spark.createDataFrame([(h,) for h in hrefs], "href string"))


def _made_up_fetch(log, fail=(), stop=()):
    """A download without a network that notes each link it is asked for."""
    def fetch(href):
        with open(log, "a") as f:
            f.write(href + "\n")
        yield href[:4].encode()
        if href in fail:
            raise OSError("connection lost")
        if href in stop:
            os._exit(1)  # as if the machine went down in the middle of a file
        yield href[4:].encode()
    return fetch


def test_downloads_go_on_after_failures_and_stops(spark, tmp_path):
    hrefs = [f"http://h/{i}.csv.gz" for i in range(12)]
    # Both are saved as _h_a_b.csv.gz.
    hrefs += ["http://h/a/b.csv.gz", "http://h/a_b.csv.gz"]
    log, out = str(tmp_path / "log"), str(tmp_path / "data")
    todo = _links(spark, *hrefs)
    with pytest.raises(Exception):
        download_files(todo, _made_up_fetch(log, stop=hrefs[7:8]), out, tasks=2)
    stored = [f for f in (tmp_path / "data" / "files").rglob("*") if f.is_file()]
    before = open(log).read().split()
    assert stored and hrefs[7] in before
    done = {f.read_text() for f in stored}
    assert done <= set(hrefs) - {hrefs[7]}

    first = {r.href: r for r in download_files(todo, _made_up_fetch(log, fail=hrefs[7:8]), out, 2).collect()}
    again = open(log).read().split()[len(before):]
    assert not done & set(again) and len(again) == len(set(again)) == len(hrefs) - len(done)
    assert first[hrefs[7]].size_bytes is None and "connection lost" in first[hrefs[7]].error

    last = download_files(todo, _made_up_fetch(log), out, 2).collect()
    assert open(log).read().split()[len(before) + len(again):] == hrefs[7:8]
    assert {r.href for r in last} == set(hrefs) and len(last) == len(hrefs)
    for r in last:
        assert (r.size_bytes, r.md5, r.error) == (len(r.href), hashlib.md5(r.href.encode()).hexdigest(), None)
        assert open(r.path).read() == r.href and r.path.endswith(r.file_name)


def test_download_job_reads_urls(spark, tmp_path):
    source = tmp_path / "x.csv.gz"
    source.write_bytes(b"x" * 3_000_000)
    got = download_files(_links(spark, source.as_uri(), "file:///absent.csv.gz"), http_chunks, str(tmp_path / "d"))
    assert sorted((r.size_bytes or 0, r.error is None) for r in got.collect()) == [(0, False), (3_000_000, True)]


def test_download_job_takes_missing_files_only(spark, tmp_path):
    at = datetime.datetime(2026, 3, 1)
    pages = spark.createDataFrame([(1, "u", at, 200, '<a href="http://h/a.csv.gz"> <a href="http://h/b.csv.gz">')],
                                  "page_id long, url string, fetched_at timestamp, status int, html string")
    fetched = spark.createDataFrame([("http://h/a.csv.gz", 5)], "url string, size_bytes long")
    got = link_jobs.run_download_data_files(pages, fetched, str(tmp_path / "d"),
                                            _made_up_fetch(str(tmp_path / "log")))
    assert [(r.href, r.file_name) for r in got.collect()] == [("http://h/b.csv.gz", "_h_b.csv.gz")]


def test_read_csv_text_by_position(spark):
    from loomkit.session import scratch_path
    from loomkit.sources.tweets_csv import read_csv_text
    path = scratch_path(spark, "posts-raw")
    # made-up headerless post records, one short and one with doubled quotes
    lines = ['"0","1","d","q","u1","The CAT  sat "', '"0","2","d","q","u2","cats, dogs"',
             '"0","3","d","q","u3",""', '"0","4","d","q","u4","say ""hi"" now"', '"0","5"']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    got = [r.text for r in read_csv_text(spark, path).collect()]
    assert got[:3] == ["The CAT  sat ", "cats, dogs", None]
    assert got[3] in ('"say ""hi"" now"', 'say ""hi"" now') and got[4] is None
    quoted = [r.text for r in read_csv_text(spark, path, escape='"').collect()]
    assert quoted[3] == 'say "hi" now'


def test_null_is_an_empty_csv_field(spark, tmp_path):
    from loomkit.sources.tweets_csv import write_posts_csv
    rows = spark.createDataFrame([(None, "", 'a "b"')], "x string, y string, z string")
    write_posts_csv(rows, str(tmp_path / "csv"), ["x", "y", "z"])
    assert [r.value for r in spark.read.text(str(tmp_path / "csv")).collect()] == [',"","a ""b"""']


def test_harvest_job_writes_the_manifest_once(spark, tmp_path):
    pages = spark.createDataFrame([(1, '<a href="d/x.csv.gz">x</a> <a href="y.html">y</a>')],
                                  "page_id long, html string")
    out = str(tmp_path / "links")
    link_jobs.run_harvest_links(pages, out)
    assert [(r.page_id, r.href) for r in spark.read.parquet(out).collect()] == [(1, "d/x.csv.gz")]
    with pytest.raises(FileExistsError):
        link_jobs.run_harvest_links(pages, out)
