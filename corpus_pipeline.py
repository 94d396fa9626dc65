"""Prepares a corpus for training: drops toxic documents and near copies,
masks secrets and packs what is left into token sequences.

Each stage takes (spark, docs, folder) and works on all documents that the
stage before it kept. ``run`` writes every stage's result as Parquet and reads
it again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm import packing, secret_scan, shingle_join, toxicity
from loomkit.llm.workers import tokenizer_file
from loomkit.session import scratch_path
from loomkit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject. It is trained
    on the labels of ``folder``. Rows without an id are scored like others."""
    model = toxicity.train(read_table(spark, folder, "documents"),
                           read_table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id.
    Repeated rows are copies, too; different texts that share an id are not.
    Documents without any words are kept."""
    # Rows are numbered in a file, so that later reads see the same numbers.
    path = scratch_path(spark, "numbered-documents")
    number = "_".join(["row_number", *docs.columns])  # no column has this name
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = (shingle_join.similarity_groups(rows.select(number, "text"), id_col=number)
              .filter("n_shingles > 0").select(F.col("doc_id").alias(number), "component_id"))
    members = groups.join(rows.select(number, "doc_id"), number)
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", number)
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{number}")
    copies = groups.join(first, number, "left_anti").select(number)
    return rows.join(copies, number, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts and n_chars made to
    fit."""
    masked = secret_scan.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, in pieces placed in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of all documents in ``folder`` that pass every stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
