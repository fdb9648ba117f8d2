"""Text-preparation queries over the tables of a data folder.

Each function takes (spark, data_dir), applies one operator to a whole table and returns
its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.decontamination import benchmark_matches
from carestar.llm.exact_dedup import exact_duplicates
from carestar.llm.infilling import fill_in_middle, original_text
from carestar.llm.language_id import identify_languages
from carestar.llm.licences import find_licences
from carestar.llm.main_text import main_texts
from carestar.llm.near_dedup import near_duplicates
from carestar.llm.packing import pack_documents
from carestar.llm.pseudonyms import pseudonymise
from carestar.llm.secrets import KINDS, find_secrets
from carestar.llm.toxicity import score_toxicity
from carestar.sources.feeds import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, white space aside."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in windows of 2048 tokens, with a checksum of their ids."""
    return pack_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=3, percent=85)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity; a third of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    examples = docs.where(~held_out).select("doc_id", "text").join(labels, "doc_id", "left")
    return score_toxicity(docs, examples).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the number of edited words."""
    return benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, counted and listed; hidden ones are in ``spans`` only."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    listed = F.array_sort(F.concat("plain", "hidden"), lambda a, b: F.when(
        a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1)).otherwise(
        F.array_position(F.lit(list(KINDS)), a["kind"]) - F.array_position(F.lit(list(KINDS)), b["kind"])).cast("int"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written(F.col("plain")), 256).alias("base_sha256"),
                        written(listed).alias("spans"))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents, one row per notice."""
    return find_licences(_table(spark, data_dir, "documents"))


def pseudonymise_corpus(spark: SparkSession, data_dir: str, key: str = "clinic corpus") -> DataFrame:
    """Every document with pseudonyms in place of personal numbers, dates and addresses."""
    return pseudonymise(_table(spark, data_dir, "documents"), key)


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, with its length in characters."""
    return main_texts(_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def rearrange_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with checksums of it and of the text restored from it."""
    found = fill_in_middle(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text("output", "form"), 256).alias("restored_sha256"))
