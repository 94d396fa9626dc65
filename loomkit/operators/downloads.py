"""Downloading listed files into a folder that is its own record.

A file is written under a temporary name and moved to its place when it is
complete. That one move both stores the file and records the download, so no
stop, lost executor or repeated attempt can part the two: what has a place is
never fetched again, and all else is.
"""

from __future__ import annotations

import hashlib
import re
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from loomkit.session import ensure_checkpoint_dir

DOWNLOADS = ("href string, file_name string, size_bytes bigint, md5 string, path string, "
             "error string")
TASKS = 16
CHUNK_BYTES = 1 << 20
MD5_DIGITS = 32
NAME_BYTES = 200  # kept of a long file name, from its end


def http_chunks(url: str, timeout: float = 60) -> Iterator[bytes]:
    """The body of ``url``, piece by piece."""
    with urllib.request.urlopen(url, timeout=timeout) as response:
        while chunk := response.read(CHUNK_BYTES):
            yield chunk


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` and its path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def _stored(files: fs.FileSystem, place: str) -> fs.FileInfo | None:
    """The newest complete file in ``place``."""
    found = files.get_file_info(fs.FileSelector(place, allow_not_found=True))
    return max((f for f in found if f.is_file), key=lambda f: f.mtime_ns or 0, default=None)


def _download(files: fs.FileSystem, root: str, href: str, name: str,
              fetch: Callable[[str], Iterable[bytes]]) -> fs.FileInfo:
    """Fetch one link unless it has a file already."""
    place = f"{root}/files/{hashlib.sha256(href.encode()).hexdigest()}"
    found = _stored(files, place)
    if found is None:
        unfinished = f"{root}/unfinished/{uuid.uuid4().hex}"
        files.create_dir(f"{root}/unfinished")
        digest = hashlib.md5()
        try:
            with files.open_output_stream(unfinished) as out:
                for chunk in fetch(href):
                    digest.update(chunk)
                    out.write(chunk)
        except Exception:
            files.delete_file(unfinished)
            raise
        files.create_dir(place)
        short = name.encode()[-NAME_BYTES:].decode(errors="ignore")
        files.move(unfinished, f"{place}/{digest.hexdigest()}{short}")
        found = _stored(files, place)
    return found


def download_files(links: DataFrame, fetch: Callable[[str], Iterable[bytes]], folder: str,
                   tasks: int = TASKS) -> DataFrame:
    """Fetch every link of ``links`` (distinct href, with the file_name to save
    it under) into ``folder`` on shared storage, ``tasks`` at a time, and report
    href, file_name, size_bytes, md5, path and error, one row per link.

    ``fetch(href)`` gives the file's bytes in pieces. If it raises, the link's
    row has the error instead of size, md5 and path, and the other links go on.
    Run again with the same folder, after a stop at any moment, the job fetches only
    what has no complete file there. Each link has a directory of its own below
    ``files``, so links that share a file name keep both files; a file's name
    starts with its MD5."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _store(folder)
        for batch in batches:
            for href, name in zip(*(batch.column(c).to_pylist() for c in ("href", "file_name"))):
                try:
                    f = _download(files, root, href, name, fetch)
                    done = f.size, f.base_name[:MD5_DIGITS], f.path, None
                except Exception as error:  # reported in the link's row
                    done = None, None, None, f"{type(error).__name__}: {error}"
                types = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip((href, name, *done), types)],
                    names=["href", "file_name", "size_bytes", "md5", "path", "error"])

    ensure_checkpoint_dir(links.sparkSession)
    # Later uses of the report read it from storage and start no new attempts.
    return (links.select("href", "file_name").repartition(tasks, "href")
            .mapInArrow(run, DOWNLOADS).checkpoint())
