"""From raw documents to packed training sequences, stage by stage.

Low-quality documents and lines go first, then exact and near copies; the rest
is mixed to the sources' target weights and packed.  Each stage takes the session, the
documents that the one before it kept, and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agencyledger.llm import exact_duplicates, jobs, mixing, near_duplicates, packing, quality_rules
from agencyledger.session import new_run_folder
from agencyledger.sources.tables import table_path


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return quality_rules.clean_documents(docs).withColumn("n_chars", length)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate component."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their targets."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and place in the sequences."""
    return packing.pack_documents(docs, jobs.tokenizer("byte_bpe_50k.json"))


STAGES = [("quality rules", clean), ("exact duplicates", drop_copies), ("near duplicates", drop_near_copies),
          ("source mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
