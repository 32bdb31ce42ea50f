"""From raw documents to token files: the stages that prepare a training corpus, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.llm.decontamination import without_leaks
from tickstream.llm.language_id import with_known_language
from tickstream.llm.mixing import mixed_documents
from tickstream.llm.near_duplicates import without_near_duplicates
from tickstream.llm.token_files import read_token_files, write_token_files
from tickstream.session import run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return with_known_language(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights; words that are taken again come as further rows."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return what they hold of each document."""
    target = run_folder(spark, "token-files")
    write_token_files(docs, target)
    return read_token_files(spark, target, with_ids=False)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the ``documents`` table of ``folder``; each writes a table that the next one reads."""
    target = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
