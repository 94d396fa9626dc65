"""Language-model scores of whole texts with stupid backoff.

All texts together are the training corpus. Runs of up to three tokens are
counted per batch of documents. Each batch deals its counts over buckets by a
hash of the run, a bucket adds them up over all batches, and each batch gets
back the totals of exactly the runs it holds. A document does not count for
itself: it is scored by what the others hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.token_counts import SPACE, WORD
from loomkit.llm.workers import kept_in_worker, text_slices
from loomkit.session import scratch_path

BACKOFF = 0.4
ORDER = 3  # tokens in the longest runs that are counted
ID_BITS = 21  # of each token in the code of a run, so that three fit in a long
BATCH_TOKENS = 3_000_000  # in one batch of documents
START = 1  # the id of the vocabulary's begin token stands before each text
MEMO_LETTERS = 4_000_000  # in the words whose ids a worker remembers
ENCODED = "doc_id long, n_tokens long, ids binary"
COUNTS = "batch long, bucket long, runs binary, n binary"
TOTALS = "batch long, bucket long, n binary"
SCORES = "doc_id long, n_tokens long, log_score double, mean_log_score double"


class WordIds(dict):
    """Token ids (little-endian 32-bit) of each word with the spaces before it."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.reset()

    def reset(self) -> None:
        self.clear()
        self[" "] = np.uint32(self.processor.piece_to_id(SPACE)).tobytes()
        self.letters = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """START and the ids of each text."""
        words = [WORD.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if self.letters > MEMO_LETTERS:
            self.reset()
        new = list(set().union(*words).difference(self))
        ids = self.processor.encode([w[1:] for w in new], num_threads=1)
        self.update((w, np.array(i, np.uint32).tobytes()) for w, i in zip(new, ids))
        self.letters += sum(map(len, new))
        start = np.uint32(START).tobytes()
        return [np.frombuffer(start + b"".join(map(self.__getitem__, w)), np.uint32) for w in words]


def _to_planes(values: np.ndarray) -> bytes:
    """The first byte of every number, then every second byte and so on: what
    is zero in all of them costs next to nothing in a compressed shuffle."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _from_planes(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _runs(ids: np.ndarray, length: int) -> np.ndarray:
    """Codes of all runs of ``length`` neighbouring tokens; those of longer
    runs are greater."""
    n = max(0, len(ids) - length + 1)
    codes = ids[:n] + 1
    for k in range(1, length):
        codes = (codes << ID_BITS) | (ids[k:k + n] + 1)
    return codes


def _token_ids(table: pa.Table) -> list[np.ndarray]:
    return [_from_planes(ids.as_py(), np.uint32).astype(np.int64) for ids in table["ids"]]


def _counted(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of up to ORDER tokens in some texts, ascending, and how often
    each occurs."""
    found = [np.unique(np.concatenate([_runs(i, length) for i in ids]), return_counts=True)
             for length in range(1, ORDER + 1)]
    return tuple(map(np.concatenate, zip(*found)))


def _dealt(runs: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts ``runs`` bucket by bucket, and each run's bucket."""
    mixed = runs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    bucket = (mixed % np.uint64(buckets)).astype(np.int64)
    return np.argsort(bucket, kind="stable"), bucket


def _encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_tokens and ids (START first) of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept_in_worker(("lm words", hash(model)), lambda: WordIds(model))
        for part in (p for batch in batches for p in text_slices(batch, 1)):
            ids = words.encode(part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(i) - 1 for i in ids], pa.int64()),
                 pa.array(map(_to_planes, ids), pa.binary())], names=["doc_id", "n_tokens", "ids"])

    return docs.mapInArrow(run, ENCODED)


def _add_up(table: pa.Table) -> pa.Table:
    """A bucket's totals over all batches, for each batch in its own order."""
    runs = [_from_planes(r.as_py(), np.int64) for r in table["runs"]]
    n = np.concatenate([_from_planes(c.as_py(), np.int64) for c in table["n"]])
    _, at = np.unique(np.concatenate(runs), return_inverse=True)
    totals = np.bincount(at, n).astype(np.int64)[at]
    ends = np.cumsum([len(r) for r in runs])[:-1]
    return pa.table([table["batch"], table["bucket"],
                     pa.array(map(_to_planes, np.split(totals, ends)), pa.binary())],
                    names=["batch", "bucket", "n"])


def score_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_tokens, log_score (natural logarithm of its
    text's score) and mean_log_score (per token; null without tokens).

    A token scores its share among what follows the two tokens before it in
    all other documents; if it never does there, ``BACKOFF`` times its share
    among what follows the one before it; then ``BACKOFF`` times that of all
    tokens, where a token that is nowhere else counts ``BACKOFF``.
    Null texts count as empty and score 0. Repeated rows are documents of
    their own. Token ids are written once to the shared scratch folder."""
    spark = docs.sparkSession
    path = scratch_path(spark, "token-ids")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Rows are numbered in the file, so that a rerun task deals them alike.
    (_encoded(texts, model).withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))
    encoded = spark.read.parquet(path)
    all_tokens = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    batches = math.ceil(all_tokens / BATCH_TOKENS) or 1
    dealt = encoded.select("doc_id", "ids", F.pmod(F.xxhash64("row"), F.lit(batches)).alias("batch"))

    def count(table: pa.Table) -> pa.Table:
        runs, n = _counted(_token_ids(table))
        order, bucket = _dealt(runs, batches)
        held, sizes = np.unique(bucket, return_counts=True)
        ends = np.cumsum(sizes)[:-1]
        return pa.table({"batch": np.full(len(held), table["batch"][0].as_py()), "bucket": held,
                         "runs": pa.array(map(_to_planes, np.split(runs[order], ends)), pa.binary()),
                         "n": pa.array(map(_to_planes, np.split(n[order], ends)), pa.binary())})

    def score(table: pa.Table, buckets: pa.Table) -> pa.Table:
        texts = _token_ids(table)
        runs, _ = _counted(texts)
        totals = np.empty(len(runs), np.int64)
        totals[_dealt(runs, batches)[0]] = np.concatenate(
            [_from_planes(n.as_py(), np.int64) for n in buckets.sort_by("bucket")["n"]])

        def elsewhere(codes: np.ndarray) -> np.ndarray:
            """How often each code of a text occurs in the other documents."""
            own, at, n = np.unique(codes, return_inverse=True, return_counts=True)
            return (totals[np.searchsorted(runs, own)] - n)[at]

        scores, lengths = [], []
        for ids in texts:
            codes = [_runs(ids, length) for length in range(1, ORDER + 1)]
            seen = np.split(elsewhere(np.concatenate(codes)), np.cumsum([len(c) for c in codes])[:-1])
            others = max(1, all_tokens - len(ids) + 1)
            share = np.where(seen[0] > 0, seen[0], BACKOFF)[1:] / others
            for before, now in zip(seen, seen[1:]):
                # The first tokens have too few before them for long runs.
                tail = share[len(share) - len(now):]
                tail[:] = np.where(now > 0, now / np.maximum(before[:len(now)], 1), BACKOFF * tail)
            scores.append(float(np.log(share).sum()))
            lengths.append(len(share))
        return pa.table([table["doc_id"], pa.array(lengths, pa.int64()), pa.array(scores, pa.float64()),
                         pa.array([s / n if n else None for s, n in zip(scores, lengths)], pa.float64())],
                        names=["doc_id", "n_tokens", "log_score", "mean_log_score"])

    counts = dealt.groupBy("batch").applyInArrow(count, COUNTS)
    totals = counts.groupBy("bucket").applyInArrow(_add_up, TOTALS)
    return dealt.groupBy("batch").cogroup(totals.groupBy("batch")).applyInArrow(score, SCORES)
