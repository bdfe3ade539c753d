"""The operators applied to whole tables of a folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (
    decontamination,
    exact,
    extraction,
    infilling,
    language_model,
    packing,
    passages,
    periodic,
    pii,
    quality,
    sharding,
    simhash,
    token_files,
)
from keelson.sources.tables import new_run_dir, read_input


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the one of 256 shards that each belongs to."""
    shards = [f"shard-{k:03d}" for k in range(256)]
    return sharding.assign_shards(read_input(spark, tables_dir, "documents"), ["doc_id"], shards)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    docs = read_input(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048, end_id=0)


def store_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token-id files and listed from what those files hold."""
    path = f"{new_run_dir(spark, 'token-files')}/documents"
    docs = read_input(spark, tables_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path)


def find_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with what they share with the benchmark's items, in windows of ten words."""
    docs = read_input(spark, tables_dir, "documents")
    return decontamination.find_test_items(docs, read_input(spark, tables_dir, "benchmark"), window=10, keep=["doc_id"])


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the near-duplicate group of their three-word SimHash fingerprints."""
    docs = read_input(spark, tables_dir, "documents")
    return simhash.near_duplicates(docs, shingle=3, distance=2, keep=["doc_id"])


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their quality measures and whether they are good enough to train on."""
    judged = quality.judge_quality(read_input(spark, tables_dir, "documents"), keep=["doc_id"])
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, "base_failed", "kept", "good_probability")


# The key of trial runs; in production, spark.keelson.surrogateKey holds a secret of your own.
SURROGATE_KEY = "keelson"


def surrogate_key(spark: SparkSession) -> str:
    """The key that decides which surrogates personal data gets."""
    return spark.conf.get("spark.keelson.surrogateKey", SURROGATE_KEY)


def replace_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, surrogate_key(spark))


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return extraction.extract_text(read_input(spark, tables_dir, "pages"), keep=["page_id", "url"])


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with what is left of them once passages of earlier documents are removed."""
    cut = passages.remove_repeats(read_input(spark, tables_dir, "documents"), window=13, keep=["doc_id"])
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of all documents under a language model of nine tenths of them."""
    return language_model.score_texts(read_input(spark, tables_dir, "documents").select("doc_id", "text"))


def group_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the group of equal texts that each belongs to."""
    return exact.exact_duplicates(read_input(spark, tables_dir, "documents"), keep=["doc_id"])


def runs_report(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with their longest periodic run and digests of all runs and of what is left."""
    found = periodic.find_runs(docs, repeats=4, shortest=6, keep=["doc_id"])
    # Longest first; of equals the one that starts first, then the one of the shorter period.
    key = F.transform("runs", lambda run: F.struct(-run["length"], run["start"], run["period"]))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    found = found.withColumns({"_first": F.array_min(key), "_lines": F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")})
    length, period = -F.col("_first.col1"), F.col("_first.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("_first.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("_lines", 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut into prefix, middle and suffix, with digests of the result and of the text rebuilt from it."""
    docs = infilling.infill_texts(read_input(spark, tables_dir, "documents"), seed="7", rate=100, keep=["doc_id"])
    restored = infilling.restored_text(F.col("infilled_text"), F.col("form"))
    return docs.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("infilled_text", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
