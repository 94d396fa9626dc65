"""Helpers for the Python side of the operators: whole texts in, columns
out, and what a worker process keeps between tasks."""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file in ``folder`` (default: the folder in
    the environment variable TOKENIZER_DIR). They travel with the tasks,
    so executors need no copy of the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def kept_in_worker(key: Hashable, build: Callable):
    """``build()``, made once per Python worker process.

    Spark reuses worker processes but loads a task's functions anew, so
    loaded vocabularies and memos live in a module of their own."""
    name = "loomkit_worker_state"
    module = sys.modules.setdefault(name, types.ModuleType(name))
    if key not in module.__dict__:
        module.__dict__[key] = build()
    return module.__dict__[key]


def text_slices(batch: pa.RecordBatch, at: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose column ``at`` holds about ``SLICE_BYTES`` of text or
    a single longer one, so that few texts are Python strings at a time."""
    sizes = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(docs: DataFrame, columns: Callable[[list[str]], dict], schema: str,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One output row per document: its id and the columns that
    ``columns(texts)`` makes of a batch of whole texts. A null text counts
    as empty; other columns of ``docs`` are not read."""
    source = docs.select(F.col(id_col).alias("doc_id"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    out = StructType.fromDDL(schema)
    full = StructType([source.schema["doc_id"], *out.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                made = columns(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(_array(made[f.name]) for f in out.fields)],
                    names=["doc_id", *out.names])

    return source.mapInArrow(run, full)


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
