"""One function per corpus query over a folder of tables.

Each takes the session and a folder holding ``<table>.parquet`` and applies
one operator to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatscope.llm.mixing import planned_copies
from threatscope.llm.near_duplicates import near_duplicate_groups
from threatscope.llm.nearest import nearest
from threatscope.llm.packing import pack_documents
from threatscope.llm.piece_encoding import encode_and_decode
from threatscope.llm.repeated_lines import drop_repeated_lines
from threatscope.llm.token_counts import count_tokens
from threatscope.llm.tokenizer_alignment import align_tokenizers
from threatscope.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from threatscope.llm.vocabulary import tokenizer_file
from threatscope.llm.whitening import whiten
from threatscope.sources.tables import load


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2 and 1 takes of each document."""
    planned = planned_copies(load(spark, data_dir, "documents"))
    return planned.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses as repeats, and a digest of the rest."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal and nearly equal texts that each document belongs to."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, by a model that never saw the labels of a fifth of them."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model learnt from the labelled documents outside the held-out fifth."""
    labels = load(spark, data_dir, "labels").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
    return learn_toxicity(load(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return count_tokens(load(spark, data_dir, "documents"), tokenizer_file())


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    same = F.translate(F.coalesce("text", F.lit("")), "▁", " ") == F.col("decoded")
    return encode_and_decode(docs, tokenizer_file()).select("doc_id", "piece_ids", same.alias("round_trip"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1024 tokens."""
    packed = pack_documents(load(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=1024)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the 16 main directions of all distinct vectors, as 64ths shifted to positive numbers."""
    entry = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = load(spark, data_dir, "embeddings").where(entry).select("vec_id", whole.alias("x"))
    return whiten(vectors, components=16).drop("x")


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer lie over each other in every document."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokenizers(
        load(spark, data_dir, "documents"),
        tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"),
        groups=digest,
    ).withColumnRenamed("groups", "groups_sha256")
