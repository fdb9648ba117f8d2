"""The corpus pipeline: from raw documents to packed training windows.

Each stage takes what its predecessor kept. Toxic documents go first, then copies, then near
copies, then documents that hold benchmark items; the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.decontamination import benchmark_matches
from carestar.llm.exact_dedup import exact_duplicates
from carestar.llm.near_dedup import near_duplicates
from carestar.llm.packing import pack_documents
from carestar.llm.toxicity import score_toxicity
from carestar.session import scratch_path
from carestar.sources.feeds import table_path

TOXIC_FROM = 0.5
# Shorter benchmark items are phrases of ordinary prose; holding one is no leak.
LEAK_WORDS = 8


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id isn't among ``dropped``; one without an id stays.

    The ids grow with the corpus, so they are merged with it, never broadcast.
    """
    return docs.join(dropped.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as clean, learned from the table of labels."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "toxic")
    scores = score_toxicity(docs, docs.select("doc_id", "text").join(labels, "doc_id", "left"))
    return _without(docs, scores.where(F.col("score") >= TOXIC_FROM))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, phrases of a few words aside."""
    found = benchmark_matches(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _without(docs, found.where(F.col("item_words") >= LEAK_WORDS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document's pieces, with their places in the training windows."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
