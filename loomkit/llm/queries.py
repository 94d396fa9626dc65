"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm import byte_bpe, licenses, lm_scores, packing, secret_scan, shingle_join
from loomkit.llm import sharding, token_counts, toxicity
from loomkit.llm import near_vectors as lattice
from loomkit.llm import top_products as top_k
from loomkit.llm.workers import tokenizer_file
from loomkit.sources.tables import read_table


def _span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each credential pattern, a
    digest of those spans, and all spans as text."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    of_kind = lambda kind: F.filter("secrets", lambda s: s.kind == kind)
    base = F.filter("secrets", lambda s: s.kind != "novel")
    return found.select(
        "doc_id",
        *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(_span_list(base), 256).alias("base_sha256"),
        _span_list(F.col("secrets")).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"),
                                  licenses.known_notices(spark))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, marking those over 4096 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"),
                                     tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"),
                                  tokenizer_file("word_bpe_49k.json"), with_ids=False)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_bpe.round_trip_digests(read_table(spark, folder, "documents"),
                                       tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with the rest."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k.top_products(vectors, vectors.filter("vec_id % 50 = 0"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors with the same label."""
    return lattice.near_vectors(read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a classifier that never sees the labels
    of a third of them, which are marked as held out."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = toxicity.train(docs, labels.filter(~toxicity.held_out(F.col("doc_id"))))
    scores = toxicity.score_texts(docs, model)
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the other documents predict each document's tokens."""
    return lm_scores.score_documents(read_table(spark, folder, "documents"),
                                     tokenizer_file("piece_bpe_32k.model"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their
    five-word shingles."""
    return shingle_join.similarity_groups(read_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with the size and digest of its
    text. Shards hold equally many rows; adding a shard deals all rows anew."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
