"""Graded quality of texts: ordinal regression on hashed text features.

All grades share one weight per feature and differ by ordered thresholds, so a text has one
score, and from it the probability of each grade or better, and an expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovalrank.llm import spans
from ovalrank.llm.tables import read_table

#: Hashed features.
FEATURES = 1 << 18

#: Rated texts that the model is fitted on, chosen by a hash of their id.
TRAINING_TEXTS = 6000

_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_SIGNS = spans.NOT_BLANK & ~_WORD & ~np.isin(np.arange(256), list(b".,;:?'\"-()"))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, as flat indices and where each text's start.

    A feature is a word (A-Z as a-z, without punctuation), a run of signs such as ``%%``,
    how much of a text its distinct words make up, or how many signs it has for its words.
    Null and empty texts have none.
    """
    keys = []
    for kind, inside in enumerate((_WORD, _SIGNS)):
        found = spans.Words(texts, inside)
        row = np.repeat(np.arange(len(texts)), np.diff(found.first))
        bucket = (found.hashes(spans.LOWER_CODES) + np.uint64(kind)) & np.uint64(FEATURES - 1)
        keys.append(np.unique(row * FEATURES + bucket.astype(np.int64)))
        if kind == 0:
            total = np.diff(found.first)
            distinct = np.bincount(keys[0] // FEATURES, minlength=len(texts))
            rows = np.flatnonzero(total >= 20)
            keys.append(rows * FEATURES + 10 * distinct[rows] // total[rows])
        else:
            rows = np.flatnonzero(np.diff(found.first))
            share = np.diff(found.first)[rows] / np.maximum(total[rows], 1)
            keys.append(rows * FEATURES + 20 + np.searchsorted([0.01, 0.05, 0.2, 0.5], share))
    keys = np.unique(np.concatenate(keys))
    return keys % FEATURES, np.searchsorted(keys, np.arange(len(texts) + 1) * FEATURES)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    """``weights`` by feature and ascending ``thresholds``, one between each grade and the next."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, texts: pa.Array) -> np.ndarray:
        """Probability of grade 1 or better, 2 or better and so on, one column each."""
        features, first = text_features(texts)
        return _sigmoid(_sums(self.weights[features], first)[:, None] - self.thresholds)


def fit_grades(features: np.ndarray, first: np.ndarray, grades: np.ndarray, n_grades: int,
               passes: int = 600, penalty: float = 3e-4, least_texts: int = 4) -> GradeModel:
    """Maximum likelihood of the cumulative-link model, with a penalty that keeps few weights.

    Proximal AdaGrad: each pass uses all texts. Features of fewer than ``least_texts`` texts
    get no weight. The thresholds stay in order.
    """
    n = len(grades)
    row = np.repeat(np.arange(n), np.diff(first))
    common = np.bincount(features, minlength=FEATURES)[features] >= least_texts
    names, features = np.unique(features[common], return_inverse=True)
    first = np.concatenate([[0], np.cumsum(np.bincount(row[common], minlength=n))])
    row = row[common]
    weights, squares = np.zeros(len(names)), np.full(len(names), 1e-8)
    share = np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / max(n, 1)
    share = np.clip(share, 1e-3, 1 - 1e-3)
    thresholds, t_squares = np.log(share / (1 - share)), np.full(n_grades - 1, 1e-8)
    for _ in range(passes if n else 0):
        score = _sums(weights[features], first)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low, high = _sigmoid(edges[grades] - score), _sigmoid(edges[grades + 1] - score)
        low[grades == 0], high[grades == n_grades - 1] = 0, 1
        inside = np.maximum(high - low, 1e-9)
        slope = np.bincount(features, (1 - high - low)[row], minlength=len(names)) / n
        up = np.bincount(grades, -high * (1 - high) / inside, minlength=n_grades)[:-1] / n
        down = np.bincount(grades, low * (1 - low) / inside, minlength=n_grades)[1:] / n
        squares += slope ** 2
        step = 0.1 / np.sqrt(squares)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        t_squares += (up + down) ** 2
        thresholds = np.maximum.accumulate(thresholds - 0.1 * (up + down) / np.sqrt(t_squares))
    out = np.zeros(FEATURES)
    out[names] = weights
    return GradeModel(out, thresholds)


def train_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, id_col: str = "doc_id", text_col: str = "text",
                 grade_col: str = "grade", texts: int = TRAINING_TEXTS) -> GradeModel:
    """Fit the model on ``texts`` rated documents at most; only their hashed features are collected.

    Ratings are whole numbers from 0 to ``n_grades`` - 1; others and nulls are skipped, as are
    ratings without a document. Without ratings every weight is 0.
    """
    chosen = (ratings.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade"))
              .where(F.col("grade").between(0, n_grades - 1)).orderBy(F.xxhash64("id"), "grade").limit(texts))

    def features(batches):
        for batch in spans.slabs(batches, 1):
            found, first = text_features(batch.column(1))
            lists = pa.ListArray.from_arrays(first.astype(np.int32), found.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["grade", "features"])

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
            .select("grade", "text").mapInArrow(features, "grade int, features array<int>").toArrow())
    lists = rows["features"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
    return fit_grades(lists.flatten().to_numpy().astype(np.int64), first, rows["grade"].to_numpy().astype(np.int64), n_grades)


def grade_texts(docs: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``at_least``, the probability of each grade from 1 on or better.

    Whole texts count. A null text is graded as an empty one. Columns of these two names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("expected_grade", "at_least")]
    at = kept.index(text_col)
    rows = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = rows.select("*", F.lit(0.0).alias("expected_grade"), F.array(F.lit(0.0)).alias("at_least")).schema

    def grade(batches):
        for batch in spans.slabs(batches, at):
            tail = model.at_least(batch.column(at))
            lists = pa.ListArray.from_arrays((np.arange(len(tail) + 1) * tail.shape[1]).astype(np.int32), tail.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tail.sum(axis=1)), lists], [*kept, "expected_grade", "at_least"])

    return rows.mapInArrow(grade, schema)


def _model(spark, docs: DataFrame, folder: str) -> GradeModel:
    """Grades from the ``labels`` table: 0 toxic, 1 of poor quality, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return train_grades(docs, read_table(spark, folder, "labels").select("doc_id", grade.alias("grade")), 3)


def graded_documents(spark, folder: str) -> DataFrame:
    """Expected grade of each text of ``documents``, and whether it is more likely good than not."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return grade_texts(docs, _model(spark, docs, folder)).select(
        "doc_id", "expected_grade", F.col("at_least")[0].alias("p_not_toxic"), F.col("at_least")[1].alias("p_good"),
        (F.col("at_least")[1] >= 0.5).alias("kept"))


def keep_good_documents(spark, docs: DataFrame, folder: str, rated: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is more likely good than not.

    The model learns from the labelled rows of ``rated``, by default ``docs`` itself.
    """
    return grade_texts(docs, _model(spark, docs if rated is None else rated, folder)).where(F.col("at_least")[1] >= 0.5).select(*docs.columns)
