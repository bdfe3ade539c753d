"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept. ``run`` writes every stage's result
to the shared folder before the next one reads it, so a stopped or lost task never
repeats earlier stages. Set ``spark.keelson.surrogateKey`` to a secret before a run whose texts
leave the house: it decides how personal data is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.decontamination import find_test_items
from keelson.llm.jobs import surrogate_key, tokenizer_file
from keelson.llm.packing import pack_documents
from keelson.llm.pii import replace_personal_data
from keelson.llm.quality import judge_quality
from keelson.llm.simhash import near_duplicates
from keelson.sources.tables import new_run_dir, read_input, stage


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    return near_duplicates(docs, shingle=3, distance=2).where("is_first").select(*docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = read_input(spark, tables_dir, "benchmark")
    return find_test_items(docs, benchmark, window=10).where("not contaminated").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters anew."""
    replaced = replace_personal_data(docs, surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048, end_id=0)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_test_items),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the result is the packed pieces."""
    folder = new_run_dir(spark, "pipeline")
    docs = read_input(spark, tables_dir, "documents")
    for k, (_, function) in enumerate(STAGES):
        docs = stage(function(spark, docs, tables_dir), f"{folder}/stage-{k}")
    return docs
