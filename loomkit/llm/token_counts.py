"""Counts of a SentencePiece model's tokens in whole texts.

Vocabulary strings that the model encodes as one token when they stand
alone are found once, up front. Words among them count one token each
without running the model; only the other words are merged, once per
distinct word and worker.
"""

from __future__ import annotations

import re

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.workers import kept_in_worker, map_texts

SPACE = "▁"  # how the vocabulary writes a space
# A word with the spaces before it. No vocabulary string holds a space after
# another character, so no merge ever reaches across these cuts.
WORD = re.compile(" +[^ ]*")
MEMO_LETTERS = 4_000_000  # in the words whose counts a worker remembers


def whole_tokens(model: bytes) -> frozenset[str]:
    """Words, each with one space before it, that encode as a single token."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("this vocabulary has tokens that span words")
    words = [p[1:] for p in pieces if p.startswith(SPACE) and SPACE not in p[1:] and len(p) > 1]
    # A lone trailing space is the vocabulary's space token itself.
    return frozenset({" "} | {" " + w for w, ids in zip(words, processor.encode(words))
                              if len(ids) == 1})


class WordTokens(dict):
    """Token count of each word seen; besides those that are whole tokens, of
    about ``MEMO_LETTERS`` letters at most between two batches."""

    def __init__(self, model: bytes, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole = whole
        self.letters = 0
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        words = [WORD.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if self.letters > MEMO_LETTERS:
            self.clear()
            self.letters = 0
            self.update(dict.fromkeys(self.whole, 1))
        rest = list(set().union(*words).difference(self))
        # The model puts one space before every text, hence the cut.
        self.update(zip(rest, map(len, self.encode([w[1:] for w in rest], num_threads=1))))
        self.letters += sum(map(len, rest))
        return [sum(map(self.__getitem__, w)) for w in words]


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit
    (n_tokens > ``limit``), as the SentencePiece library counts them, without
    begin or end tokens. Null texts count as empty: no bytes, no tokens."""
    whole = whole_tokens(model)

    def columns(texts: list[str]) -> dict:
        words = kept_in_worker(("word tokens", hash(model)), lambda: WordTokens(model, whole))
        return {"n_bytes": [len(t.encode()) for t in texts],
                "n_tokens": words.count(texts)}

    counts = map_texts(docs, columns, "n_bytes long, n_tokens long", id_col, text_col)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
