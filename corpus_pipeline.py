"""Builds a training corpus from a table of documents, stage by stage.

Each stage reads what the one before it kept, as Parquet below the shared
folder, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import decontaminate, mixing, quality, simhash, token_store
from meridian.llm.labelled import training_rows
from meridian.llm.queries import QUALITY_BAR, tokenizer_file
from meridian.session import work_path
from meridian.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train_quality(training_rows(docs, read_table(spark, data_dir, "labels"), "quality", F.lit(True), 20_000))
    return docs.filter(quality.quality_score("text", model) >= QUALITY_BAR)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat passages of benchmark items."""
    return decontaminate.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their share of words."""
    return mixing.repeat_copies(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token ids and list the stored documents."""
    return token_store.tokenize(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's result."""
    docs, folder = read_table(spark, data_dir, "documents"), work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
