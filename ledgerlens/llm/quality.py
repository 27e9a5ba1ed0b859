"""Text quality: logistic regression over hashed word n-grams.

The model is trained online with follow-the-regularised-leader updates on a
bounded sample of labelled documents, and scores every document with one sparse
dot product. Only the text is an input of a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.features import hashed_features, labelled_sample
from ledgerlens.llm.ftrl import FtrlWeights, sigmoid, training_order
from ledgerlens.session import limit_batches, table_path

BITS = 18
ORDER = 2
#: At most so many labelled documents are used for training.
MAX_TRAIN_DOCS = 10_000
#: Poor documents are rarer, so each counts as so many in training.
POOR_WEIGHT = 3.0
#: Documents with a lower score are rejected.
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """Weights of the hashed features and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        parts = [sigmoid(f.dot(self.weights) + self.intercept)
                 for f in hashed_features(texts, BITS, ORDER, unit_length=True)]
        return np.concatenate([np.zeros(0), *parts])


def fit(texts: pa.Array, good: np.ndarray, alpha: float = 0.5) -> QualityModel:
    """Train on texts labelled good (1) or poor (0)."""
    rows = [row for f in hashed_features(texts, BITS, ORDER, unit_length=True) for row in f.rows()]
    learner, intercept = FtrlWeights(1 << BITS, alpha), FtrlWeights(1, alpha)
    for i in training_order(len(rows)):
        buckets, values = rows[i]
        weights, base = learner.at(buckets), intercept.at(slice(None))
        error = sigmoid((weights * values).sum() + base) - good[i]
        error *= 1.0 if good[i] else POOR_WEIGHT
        learner.update(buckets, weights, error * values)
        intercept.update(slice(None), base, error)
    return QualityModel(learner.at(slice(None)), float(intercept.at(slice(None))[0]))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAIN_DOCS) -> QualityModel:
    """Fit a model on at most ``max_docs`` rows of ``labels`` (doc_id, quality) and their texts.

    Without any labelled document every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", max_docs)
    model = fit(sample["text"], sample["__label"].to_numpy())
    del sample
    pa.default_memory_pool().release_unused()
    return model


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score of a text from 0 to 1; higher means better. Null texts score as empty ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that never serve for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with their columns unchanged."""
    limit_batches(docs.sparkSession)
    model = train(docs, labels)
    return docs.where(quality_score(model, F.col("text")) >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its id was held out of training.

    Every row of ``documents`` gives one row, repeated ids included; an empty or null
    text has the score of a text without words.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
