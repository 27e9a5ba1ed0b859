"""Token counts of whole documents, without building their ids.

The tokenizer is compiled to a transducer (see :mod:`ledgerlens.llm.token_transducer`), which
emits numbers of tokens only. Each document is counted where it is read; nothing is shuffled.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.token_transducer import token_counter
from ledgerlens.session import table_path

#: Documents with more tokens than this do not fit into one training sequence.
SEQUENCE_TOKENS = 2048


def word_tokenizer() -> str:
    """Path of the lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_count(text: str, tokenizer: str) -> Column:
    """Number of tokens of a text column; null and empty texts have none."""

    def counted(texts: pa.Array) -> pa.Array:
        counts = [np.zeros(0, np.int64), *token_counter(tokenizer).counts(texts)]
        return pa.array(np.concatenate(counts), pa.int64())

    return F.arrow_udf(counted, "bigint")(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                          limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """For every row of ``documents``: its UTF-8 bytes, its tokens, and whether they exceed ``limit``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                        token_count("text", tokenizer or word_tokenizer()).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
