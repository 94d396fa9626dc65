"""Best-fit packing of tokenized documents into training sequences.

Documents become token ids with a closing id, cut only where they exceed a
sequence. Each packing task places pieces as they arrive: a fixed number of
sequences is open, a bitset marks which amounts of free space occur among
them, and a piece goes where it leaves the least. When all are open and none
fits, the fullest is closed for a new one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomkit.llm.workers import kept_in_worker, text_slices

SEQUENCE = 2048
OPEN_SEQUENCES = 4096
# One packing task takes about this many tokens, so that the open sequences
# left at its end are few beside those it fills.
TASK_TOKENS = 50_000_000
# Where the ids travel along, so many of them are sorted in memory at a time.
TASK_IDS = 5_000_000
MEMO_LETTERS = 4_000_000  # in the words whose ids a worker remembers
# Words that the tokenizer's normalizer and splitter only put in lower case.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class WordIds(dict):
    """Token ids (little-endian 32-bit) of text between spaces.

    The tokenizer drops white space and never merges across it. Plain words
    go straight to its merge model, all else through the whole tokenizer."""

    def __init__(self, vocabulary: bytes):
        super().__init__({"": b""})
        self.letters_held = 0
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_truncation()
        self.merge = self.tokenizer.model.tokenize
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        # How byte-level vocabularies write bytes as characters.
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.packed = [i.to_bytes(4, "little") for i in range(size)]

    def __missing__(self, word: str) -> bytes:
        if self.letters_held > MEMO_LETTERS:
            self.clear()
            self.letters_held = 0
        self.letters_held += len(word)
        bare = word.rstrip(".,")
        if PLAIN.fullmatch(bare) and len(word) - len(bare) < 2:
            letters = bare.lower()
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.merge(letters)]
            if len(word) > len(bare):
                ids += [t.id for t in self.merge(word[-1])]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = packed = b"".join([self.packed[i] for i in ids])
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def tokenized_pieces(docs: DataFrame, vocabulary: bytes, length: int = SEQUENCE,
                     with_ids: bool = False, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Each document's token ids and a closing 0, in pieces of at most
    ``length``: doc_id, piece, start, length, ids_crc32 and, if asked for,
    ids (binary, little-endian 32-bit). A null or empty text is the closing
    0 alone."""
    source = docs.select(F.col(id_col).alias("doc_id"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    schema += ", ids binary" if with_ids else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept_in_worker(("word ids", hash(vocabulary)), lambda: WordIds(vocabulary))
        for batch in batches:
            for part in text_slices(batch, 1):
                rows = []
                for doc, text in zip(*(c.to_pylist() for c in part.columns)):
                    ids = words.encode(text) + bytes(4)
                    for piece, at in enumerate(range(0, len(ids), 4 * length)):
                        cut = ids[at:at + 4 * length]
                        rows.append((doc, piece, at // 4, len(cut) // 4, zlib.crc32(cut), cut))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                     *(pa.array(c, pa.int64()) for c in columns[2:5]),
                     *([pa.array(columns[5], pa.binary())] if with_ids else [])],
                    names=["doc_id", "piece", "start", "length", "ids_crc32",
                           *(["ids"] if with_ids else [])])

    return source.mapInArrow(run, schema)


class OpenSequences:
    """A bounded set of sequences being filled, found by free space."""

    def __init__(self, length: int, most: int):
        self.length, self.most, self.count, self.started = length, most, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(length + 1)]
        self.occurs = 0  # bit f is set while some open sequence has f free

    def place(self, size: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``size`` tokens."""
        fits = self.occurs >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.count == self.most:
                self._take((self.occurs & -self.occurs).bit_length() - 1)
            free, sequence = self.length, self.started
            self.started += 1
        if free > size:
            self.by_free[free - size].append(sequence)
            self.occurs |= 1 << (free - size)
            self.count += 1
        return sequence, self.length - free

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.occurs &= ~(1 << free)
        self.count -= 1
        return sequence


def pack_pieces(pieces: DataFrame, tasks: int, length: int = SEQUENCE,
                open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` (with a column ``length`` of at most that many tokens) with
    sequence_id and offset. Pieces are dealt over ``tasks`` tasks by a hash of
    document and piece, so one long document does not fill a task, and are
    placed in hash order, within each block of rows the longest first: a rerun
    task gives the same sequences."""
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = (pieces.withColumn("_order", order).repartition(tasks, "_order")
             .sortWithinPartitions("_order", "doc_id", "piece")
             .withColumn("_task", F.spark_partition_id()).drop("_order"))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(length, open_sequences)
        for whole in batches:
            for first in range(0, whole.num_rows, 2 * open_sequences):
                batch = whole.slice(first, 2 * open_sequences)
                sizes = batch.column(batch.schema.get_field_index("length")).to_numpy()
                longest_first = np.argsort(-sizes, kind="stable")
                places = np.empty((len(sizes), 2), np.int64)
                places[longest_first] = [bins.place(s) for s in sizes[longest_first].tolist()]
                base = batch.column(batch.num_columns - 1)[0].as_py() << 40
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(places[:, 0] + base), pa.array(places[:, 1])],
                    names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return dealt.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, vocabulary: bytes, length: int = SEQUENCE,
                   with_ids: bool = True, text_col: str = "text") -> DataFrame:
    """Tokenize ``docs`` and pack all pieces: one row per piece with its ids,
    its sequence and its offset there. Offsets in a sequence leave no gap."""
    # Every token takes at least a byte of text, and mostly three or more.
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    pieces = tokenized_pieces(docs, vocabulary, length, with_ids, text_col=text_col)
    return pack_pieces(pieces, max(1, round(size / 3 / (TASK_IDS if with_ids else TASK_TOKENS))), length)
