"""From raw documents to packed training sequences.

Documents in no known language go, one of each group of near-duplicates
stays, passages that earlier documents hold are cut out, documents with
benchmark items go, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.llm.decontaminate import remove_contaminated
from watershed.llm.language import fit_languages, identify_language
from watershed.llm.packing import TOKENIZER, pack_documents
from watershed.llm.simhash import near_duplicates
from watershed.llm.substring_dedup import remove_repeated_passages
from watershed.llm.tokens import tokenizer_path
from watershed.session import new_run_dir, read_raw


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    judged = identify_language(docs, fit_languages(docs))
    return judged.where(~F.col("lang_rejected")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; documents of which nothing is left go."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    changed = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return remove_contaminated(docs, read_raw(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_raw(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
