"""Toxicity severity: cumulative-link ordinal regression over sparse text features.

One weight vector serves all grades; ordered thresholds cut its score into the
grades 0 (clean) to 3. The labels only say whether a document is toxic, so the
grade of a toxic training document is the tercile of its share of words that lean
towards toxic documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.features import Features, hashed_features, labelled_sample
from ledgerlens.llm.ftrl import FtrlWeights, sigmoid, training_order
from ledgerlens.session import table_path

BITS = 20
STEMS = (4, 5)
GRADES = 3
#: Features whose chi-square statistic against the label is lower get no weight.
MIN_CHI_SQUARE = 20.0
#: At most so many labelled documents are used for training.
MAX_TRAIN_DOCS = 10_000


def text_features(texts: pa.Array):
    return hashed_features(texts, BITS, 1, unit_length=False, stems=STEMS)


@dataclass
class SeverityModel:
    """Shared weights, the ordered thresholds between the grades, and the decision cut-off."""

    weights: np.ndarray
    thresholds: np.ndarray
    cutoff: float = 0.5

    def exceeds(self, texts: pa.Array) -> np.ndarray:
        """Probability, per text, of a grade above 0, 1 and 2 (rows never increase)."""
        parts = [sigmoid(f.dot(self.weights)[:, None] - self.thresholds) for f in text_features(texts)]
        return np.concatenate([np.zeros((0, len(self.thresholds))), *parts])


def informative(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """Per bucket: 1 if it leans towards toxic documents, -1 towards clean ones, 0 if neither."""
    seen = np.zeros((2, 1 << BITS))
    for (buckets, _), label in zip(rows, toxic, strict=True):
        seen[int(label), buckets] += 1
    docs = np.array([(toxic == 0).sum(), (toxic == 1).sum()], float)
    both, n = seen.sum(axis=0), docs.sum()
    spread = both * (n - both) * docs[0] * docs[1]
    lean = seen[1] * docs[0] - seen[0] * docs[1]
    chi_square = np.divide(n * lean * lean, spread, out=np.zeros_like(lean), where=spread > 0)
    return np.where(chi_square >= MIN_CHI_SQUARE, np.sign(lean), 0).astype(np.int8)


def severity_grades(shares: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grade 0 for clean documents, 1 to 3 for toxic ones by the tercile of their share."""
    if not (toxic == 1).any():
        return np.zeros(len(toxic), np.int64)
    cuts = np.quantile(shares[toxic == 1], np.arange(1, GRADES) / GRADES)
    return np.where(toxic == 1, 1 + np.searchsorted(cuts, shares, "left"), 0)


def best_cutoff(chances: np.ndarray, toxic: np.ndarray) -> float:
    """The cut-off with the fewest wrong decisions; the middle one of several."""
    if len(np.unique(toxic)) < 2:
        return 0.5
    cuts = np.linspace(0.01, 0.99, 99)
    clean, bad = np.sort(chances[toxic == 0]), np.sort(chances[toxic == 1])
    errors = np.searchsorted(bad, cuts) + len(clean) - np.searchsorted(clean, cuts)
    return float(np.median(cuts[errors == errors.min()]))


def fit(texts: pa.Array, toxic: np.ndarray, alpha: float = 0.1) -> SeverityModel:
    """Train on texts labelled toxic (1) or clean (0)."""
    rows = [row for f in text_features(texts) for row in f.rows()]
    lean = informative(rows, toxic)
    grades = severity_grades(np.array([(lean[b] > 0).sum() / max(len(b), 1) for b, _ in rows]), toxic)
    rows = [(b[lean[b] != 0], v[lean[b] != 0]) for b, v in rows]
    learner = FtrlWeights(1 << BITS, alpha, l1=1.0)
    thresholds = np.arange(2.0, GRADES + 2)
    for done, i in enumerate(training_order(len(rows), 40_000)):
        buckets, values = rows[i]
        weights = learner.at(buckets)
        # Chances of staying below each threshold, and of the grade itself.
        below = np.concatenate([[0.0], sigmoid(thresholds - (weights * values).sum()), [1.0]])
        low, high = below[grades[i]], below[grades[i] + 1]
        learner.update(buckets, weights, (1.0 - low - high) * values)
        chance, step = max(high - low, 1e-9), 0.05 / (1 + done / 10_000)
        if grades[i] < GRADES:
            thresholds[grades[i]] += step * min(high * (1 - high) / chance, 1.0)
        if grades[i] > 0:
            thresholds[grades[i] - 1] -= step * min(low * (1 - low) / chance, 1.0)
        thresholds = np.maximum.accumulate(thresholds)
    weights = learner.at(slice(None))
    levels = np.array([(weights[b] * v).sum() for b, v in rows])
    return SeverityModel(weights, thresholds, best_cutoff(sigmoid(levels - thresholds[0]), toxic))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAIN_DOCS) -> SeverityModel:
    """Fit a model on at most ``max_docs`` rows of ``labels`` (doc_id, toxic) and their texts."""
    sample = labelled_sample(docs, labels, "toxic", max_docs)
    model = fit(sample["text"], sample["__label"].to_numpy())
    del sample
    pa.default_memory_pool().release_unused()
    return model


def toxicity(model: SeverityModel, text: Column) -> Column:
    """Struct of the expected severity (0 to 3) and the probability of any toxicity."""

    @F.arrow_udf("severity double, probability double")
    def score(texts: pa.Array) -> pa.Array:
        exceeds = model.exceeds(texts)
        return pa.StructArray.from_arrays([pa.array(exceeds.sum(axis=1)), pa.array(exceeds[:, 0])],
                                          ["severity", "probability"])

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, its nearest grade, and whether it is toxic.

    Every row of ``documents`` gives one row, repeated ids included; an empty or null
    text is scored as a text without words.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = train(docs, labels)
    scored = docs.select("doc_id", toxicity(model, F.col("text")).alias("found"))
    return scored.select("doc_id", F.col("found.severity").alias("severity"),
                         F.col("found.probability").alias("probability"),
                         F.round("found.severity").cast("int").alias("grade"),
                         (F.col("found.probability") >= model.cutoff).alias("toxic"))
