"""Prepare a corpus for language-model training: filter, deduplicate, clean and pack documents.

Each stage takes (spark, docs, data_dir) and works on everything that the stage before
it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontamination, near_duplicates, packing, personal_data, quality
from ledgerlens.llm.storage import saved
from ledgerlens.llm.tokens import default_tokenizer
from ledgerlens.session import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(table_path(data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage or a paraphrase of one."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind."""
    return personal_data.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and pack their tokens into sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data redaction", redact_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage starts from the written rows of the last."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
