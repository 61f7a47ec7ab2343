"""Each corpus operator over a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agencyledger.llm import exact_duplicates as exact
from agencyledger.llm import (infilling, mixing, near_duplicates, nearest, packing, personal_data, quality_rules,
                              token_files, toxicity, url_filter, whitening)
from agencyledger.session import new_run_folder
from agencyledger.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def tokenizer(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    found = mixing.copies_by_row(mixing.mix_copies(read(spark, folder, "documents")))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    found = packing.pack_documents(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                        "sequence_id", "offset")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    return exact.exact_duplicates(read(spark, folder, "documents")).drop("key")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files, read them back and give each document's place and checksum."""
    target = new_run_folder(spark, "token_files")
    token_files.write_token_files(read(spark, folder, "documents"), target, tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.judge_quality(read(spark, folder, "documents")).drop("clean_text")


URL_RULES = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
             url_filter.Rule("example.com", "/de/", "block"), url_filter.Rule("org", "/fr/", "allow")]


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return url_filter.judge_urls(read(spark, folder, "pages"), URL_RULES)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of training to measure it."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    weights = toxicity.fit_toxicity(docs, read(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every document: counts and places."""
    docs = read(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs))

    def places(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("base", _of_kind(kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(places("base"), 256).alias("base_sha256"),
                        places("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def run_whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight strongest components, decorrelated and of unit variance."""
    found = whitening.whiten(read(spark, folder, "embeddings"), components=8, scale=1024)
    return found.select("vec_id", "component", "n", F.col("deviation").try_cast("bigint").alias("deviation"), "whitened",
                        "explained", "identity_error", F.col("deviation").alias("exact_deviation"))


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for infilling, with checksums of the example and of the text rebuilt from it."""
    found = infilling.fill_in_middle(read(spark, folder, "documents"))
    return found.select(
        "doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def run_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows of the highest inner product for every fiftieth embedding."""
    return nearest.top_matches(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)
