"""Byte-level BPE encoding and decoding of whole texts.

The pieces that a text splits into are merged with a segment tree over their
byte positions. Each leaf holds the rank of the pair that starts there, so
the root gives the leftmost pair of lowest rank; a merge then updates the
three leaves it touches and their ancestors. Many pieces of similar length
are merged side by side, one tree per row of a matrix; a few, such as a long
text without spaces, one after the other.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array

import numpy as np
import regex
from pyspark.sql import DataFrame

from loomkit.llm.workers import kept_in_worker, map_texts

# The split pattern that the published rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space, without the control characters that re's \s adds.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Cuts that no match of the pattern crosses: words with at most one space
# before them, and longer runs of white space.
CHUNK = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
BLANK_RUN = re.compile(r"\s\s")
MEMO_LETTERS = 4_000_000  # in the chunks whose ids a worker remembers
SIDE_BY_SIDE = 32  # pieces from which on a matrix of trees is faster
NONE = np.iinfo(np.int64).max


def cut_chunks(text: str) -> list[str]:
    """``text`` in chunks that can be split and merged on their own."""
    if "\0" in text or BLANK_RUN.search(text):
        return CHUNK.findall(text)
    # Single blanks only: a space opens a chunk, a line end is one.
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and number."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines.splitlines() if line)}


class ByteBpe:
    """Encoder and decoder of one rank table, with a memo of chunks."""

    def __init__(self, lines: bytes, pattern: str = PATTERN):
        self.ranks = read_ranks(lines)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)])
        # Every way to cut a token into two tokens, as sorted pair codes.
        pairs = {(left << 32) | right: rank for token, rank in self.ranks.items()
                 for i in range(1, len(token))
                 if (left := self.ranks.get(token[:i])) is not None
                 and (right := self.ranks.get(token[i:])) is not None}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.memo: dict[str, bytes] = {}
        self.letters = 0

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens; NONE where they do not merge."""
        codes = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        return np.where((self.pairs[at] == codes) & (left >= 0) & (right >= 0),
                        self.merged[at], NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids (little-endian 32-bit) of each piece, by repeated merges
        of the leftmost pair of lowest rank. The trees are as wide as the
        longest piece needs."""
        count, depth = len(pieces), max(1, (max(map(len, pieces)) - 1).bit_length())
        width = 1 << depth
        lengths = np.array([len(p) for p in pieces])
        # Token at each live position, -1 elsewhere; two columns of margin
        # stand for "no neighbour".
        tokens = np.full((count, width + 2), -1, np.int64)
        joined = np.frombuffer(b"".join(pieces), np.uint8)
        tokens[:, :width][np.arange(width) < lengths[:, None]] = self.bytes[joined]
        after = np.tile(np.minimum(np.arange(width + 2) + 1, width), (count, 1))
        before = np.tile(np.arange(width + 2) - 1, (count, 1))
        before[:, 0] = width + 1
        ranks = self.pair_ranks(tokens[:, :width], tokens[:, 1:width + 1])
        # A leaf is rank and position in one number: the least is leftmost.
        tree = np.full((count, 2 * width), NONE, np.int64)
        tree[:, width:] = np.where(ranks == NONE, NONE, (ranks << depth) | np.arange(width))
        for level in range(depth - 1, -1, -1):
            nodes = slice(1 << level, 2 << level)
            below = tree[:, 2 << level:4 << level]
            tree[:, nodes] = np.minimum(below[:, ::2], below[:, 1::2])
        rows = np.flatnonzero(tree[:, 1] != NONE)
        while len(rows):
            best = tree[rows, 1]
            here = best & (width - 1)
            gone = after[rows, here]
            then, prior = after[rows, gone], before[rows, here]
            tokens[rows, here] = best >> depth
            tokens[rows, gone] = -1
            after[rows, here] = then
            before[rows, then] = here
            left = np.stack([prior, here])
            right = np.stack([here, then])
            ranks = self.pair_ranks(tokens[rows, left], tokens[rows, right])
            leaves = np.stack([prior, here, gone])
            values = np.full(leaves.shape, NONE, np.int64)
            values[:2] = np.where(ranks == NONE, NONE, (ranks << depth) | left)
            # Without a prior token the first update repeats that of ``here``.
            none = prior >= width
            leaves[0, none], values[0, none] = here[none], values[1, none]
            nodes = leaves + width
            tree[rows, nodes] = values
            for _ in range(depth):
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] != NONE]
        live = tokens >= 0
        ids = tokens[live].astype("<u4").tobytes()
        ends = (4 * np.cumsum(live.sum(1))).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def merge_alone(self, piece: bytes) -> bytes:
        """As ``merge``, for one piece: time grows with its length times the
        logarithm of it."""
        size, depth = len(piece), max(1, (len(piece) - 1).bit_length())
        width = 1 << depth
        start = self.bytes[np.frombuffer(piece, np.uint8)]
        ranks = self.pair_ranks(start[:-1], start[1:])
        levels = [np.full(width, NONE, np.int64)]
        levels[0][:size - 1] = np.where(ranks == NONE, NONE, (ranks << depth) | np.arange(size - 1))
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        # The root is entry 1, the nodes below entry n are 2n and 2n + 1.
        tree = array("q", b"".join([bytes(8), *(level.tobytes() for level in reversed(levels))]))
        tokens = array("q", start.astype(np.int64).tobytes())
        after, before = array("q", range(1, size + 1)), array("q", range(-1, size - 1))

        def leaf(left: int, right: int) -> int:
            if left < 0 or right == size:
                return NONE
            rank = self.ranks.get(self.tokens[tokens[left]] + self.tokens[tokens[right]])
            return NONE if rank is None else (rank << depth) | left

        while (best := tree[1]) != NONE:
            here = best & (width - 1)
            gone, prior = after[here], before[here]
            then = after[gone]
            tokens[here], tokens[gone], after[here] = best >> depth, -1, then
            if then < size:
                before[then] = here
            for at, value in ((gone, NONE), (here, leaf(here, then)), (prior, leaf(prior, here))):
                if at < 0:
                    continue
                node = at + width
                while tree[node] != value:
                    tree[node] = value
                    if node == 1:
                        break
                    value = min(value, tree[node ^ 1])
                    node >>= 1
        ids = np.frombuffer(tokens, np.int64)
        return ids[ids >= 0].astype("<u4").tobytes()

    def learn(self, chunks: set[str]) -> None:
        """Add the ids of ``chunks`` to the memo."""
        split = {chunk: [p.encode() for p in self.split(chunk)] for chunk in chunks}
        ids: dict[bytes, bytes] = {}
        by_depth: dict[int, list[bytes]] = {}
        for piece in {p for pieces in split.values() for p in pieces}:
            if (rank := self.ranks.get(piece)) is not None:  # a token as it stands
                ids[piece] = rank.to_bytes(4, "little")
            else:
                by_depth.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        for depth, pieces in by_depth.items():
            at_once = max(1, 1 << max(0, 18 - depth))
            for start in range(0, len(pieces), at_once):
                group = pieces[start:start + at_once]
                ids.update(zip(group, self.merge(group) if len(group) >= SIDE_BY_SIDE
                               else map(self.merge_alone, group)))
        self.memo.update((chunk, b"".join([ids[p] for p in pieces]))
                         for chunk, pieces in split.items())
        self.letters += sum(map(len, chunks))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        chunks = [cut_chunks(text) for text in texts]
        if self.letters > MEMO_LETTERS:
            self.memo.clear()
            self.letters = 0
        self.learn(set().union(*chunks).difference(self.memo))
        return [b"".join(map(self.memo.__getitem__, c)) for c in chunks]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, rank_lines: bytes, pattern: str = PATTERN,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id and ``ids``, its token ids as little-endian
    unsigned 32-bit integers. Null and empty texts give no ids."""

    def columns(texts: list[str]) -> dict:
        return {"ids": _coder(rank_lines, pattern).encode(texts)}

    return map_texts(docs, columns, "ids binary", id_col, text_col)


def round_trip_digests(docs: DataFrame, rank_lines: bytes, pattern: str = PATTERN,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_tokens, and the SHA-256 of its ids (as
    ``encode_documents`` gives them) and of the bytes they decode to, without
    moving either out of the task. Null texts count as empty."""

    def columns(texts: list[str]) -> dict:
        coder = _coder(rank_lines, pattern)
        ids = coder.encode(texts)
        return {"n_tokens": [len(i) // 4 for i in ids],
                "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(coder.decode(i)).hexdigest() for i in ids]}

    return map_texts(docs, columns, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                     id_col, text_col)


def _coder(rank_lines: bytes, pattern: str) -> ByteBpe:
    return kept_in_worker(("byte bpe", hash(rank_lines), pattern),
                          lambda: ByteBpe(rank_lines, pattern))
