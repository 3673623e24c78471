"""Prepare a corpus for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder of the tables, and returns a DataFrame. ``run`` writes each result as
Parquet to the shared checkpoint folder and reads it again for the next stage,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatscope.llm.columns import staged
from threatscope.llm.mixing import mix_sources
from threatscope.llm.near_duplicates import drop_near_duplicates
from threatscope.llm.piece_encoding import encode_pieces
from threatscope.llm.repeated_lines import drop_repeated_lines
from threatscope.llm.runs import toxicity_model
from threatscope.llm.toxicity import score_toxicity
from threatscope.llm.vocabulary import tokenizer_file
from threatscope.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return score_toxicity(docs, toxicity_model(spark, sf_dir)).where("score < 0.5").drop("score")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others have too."""
    kept = drop_repeated_lines(docs)
    length = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ids of their pieces."""
    return encode_pieces(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_copies),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
