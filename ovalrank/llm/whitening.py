"""Whitening of embeddings: projections on the leading principal components, each with variance 1.

Spark adds up the covariance over all distinct vectors. Its leading eigenvalues are found by
slicing the spectrum: the signs in an LDLᵀ factorization of the shifted covariance tell how many
eigenvalues lie above the shift. Bisection isolates each eigenvalue that way, Rayleigh quotient
iteration finds it to full precision, and two more counts prove its number.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovalrank.llm.tables import read_table, stored

#: Entries are counted in steps of 1 / STEPS.
STEPS = 256

#: Entries from this size on count as not finite, so that sums stay exact.
LIMIT = float(1 << 40)


def eigenvalues_above(a: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric matrix ``a`` are greater than ``shift``.

    Sylvester's law: as many as the factor D of ``a - shift * I`` has. Rows are pivoted by the
    largest entry left (Bunch and Parlett), so D has blocks of one or two rows.
    """
    m = a - shift * np.eye(len(a))
    above = 0
    while len(m):
        diagonal = np.abs(np.diagonal(m))
        r = int(diagonal.argmax())
        off = np.abs(m)
        np.fill_diagonal(off, 0.0)
        p, q = divmod(int(off.argmax()), len(m))
        if diagonal[r] == 0 and off[p, q] == 0:
            break
        rows = [r] if diagonal[r] >= 0.6404 * off[p, q] else [p, q]  # (1 + sqrt(17)) / 8 bounds the growth
        block = m[np.ix_(rows, rows)]
        above += int(block[0, 0] > 0) if len(rows) == 1 else 1  # such a pair has one eigenvalue of either sign
        rest = np.delete(np.arange(len(m)), rows)
        side = m[np.ix_(rest, rows)]
        m = m[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
        m = (m + m.T) / 2
    return above


def _refine(a: np.ndarray, low: float, high: float, found: np.ndarray, scale: float, seed: int) -> tuple[float, np.ndarray] | None:
    """Eigenvalue between ``low`` and ``high`` and its vector, at a right angle to ``found``; None if it ended elsewhere."""
    own = np.eye(len(a))
    vector = np.random.default_rng(seed).standard_normal(len(a))
    shift, best = (low + high) / 2, None
    for step in range(40):
        try:
            vector = np.linalg.solve(a - shift * own, vector)
        except np.linalg.LinAlgError:  # the shift is the eigenvalue itself
            vector = np.linalg.solve(a - (shift + 1e-15 * scale) * own, vector)
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ a @ vector)
        error = float(np.linalg.norm(a @ vector - value * vector))
        if best is not None and error >= best[0] and error < 1e-11 * scale:
            break
        best = (error, value, vector)
        if step >= 2:
            shift = value
    slack = 1e-12 * scale if high - low < 1e-12 * scale else 0.0
    return (best[1], best[2]) if low - slack <= best[1] <= high + slack and best[0] < 1e-11 * scale else None


def leading_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance matrix, falling, and their unit vectors as rows.

    Components without variance are left out. Equal eigenvalues get any vectors at right angles.
    """
    scale = float(np.abs(a).sum(axis=1).max()) if len(a) else 0.0
    values, vectors = np.zeros(0), np.zeros((0, len(a)))
    known = {1e-12 * scale: eigenvalues_above(a, 1e-12 * scale), scale * (1 + 1e-9): 0} if scale > 0 else {0.0: 0}
    for number in range(1, min(k, max(known.values())) + 1):
        while True:
            low = max(s for s, above in known.items() if above >= number)
            high = min(s for s, above in known.items() if above < number)
            alone = known[low] == number and known[high] == number - 1
            if alone or high - low < 1e-12 * scale:
                if (pair := _refine(a, low, high, vectors, scale, number)) is not None:
                    break
                if high - low < 1e-13 * scale:
                    raise ArithmeticError(f"component {number} can't be told from its neighbours")
            middle = (low + high) / 2
            known[middle] = eigenvalues_above(a, middle)
        value, slack = pair[0], 1e-11 * scale
        if not eigenvalues_above(a, value + slack) < number <= eigenvalues_above(a, value - slack):
            raise ArithmeticError(f"eigenvalue {value} isn't number {number}")
        values, vectors = np.append(values, value), np.vstack([vectors, pair[1]])
    return values, vectors


@dataclass
class Whitening:
    """Number and sums of the distinct vectors, eigenvalues, unit vectors as rows, total variance, and how exact it is."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    variance: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of ``x``."""
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ (self.vectors / np.sqrt(self.values)[:, None]).T

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """Squared distance of each row from the mean, times n squared, as an exact whole number."""
        most = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        if most * most * len(self.sums) < 1 << 63:
            return ((self.n * x - np.array(self.sums)) ** 2).sum(axis=1)
        return ((self.n * x.astype(object) - np.array(self.sums, dtype=object)) ** 2).sum(axis=1)


def stepped(vector: Column) -> Column:
    """Entries as whole steps, rounded down; null if the vector or an entry is null or not finite."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LIMIT))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long")))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed_products(fit: DataFrame, width: int, transform) -> np.ndarray:
    """Sum over all rows of the products of their transformed entries, added up in each task first."""

    def products(batches):
        total = 0.0
        for batch in batches:
            y = transform(_matrix(batch.column(0), width))
            total = total + y.T @ y
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "v"])

    rows = fit.select("x").mapInArrow(products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    i, j, v = (rows[c].to_numpy() for c in ("i", "j", "v"))
    out = np.zeros((i.max(initial=-1) + 1,) * 2)
    out[i, j] = out[j, i] = v
    return out


def fit_whitening(vectors: DataFrame, components: int, vector_col: str = "embedding") -> Whitening | None:
    """Components of all distinct vectors in steps, each counted once; None if there is no vector.

    Unusable vectors (see ``stepped``) don't count, nor do those of another length than most.
    """
    fit = stored(vectors.select(stepped(F.col(vector_col)).alias("x")).where("size(x) > 0").distinct(), "distinct_vectors")
    most = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if most is None:
        return None
    width, n = most["width"], most["count"]
    fit = fit.where(F.size("x") == width)

    def add(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(_matrix(batch.column(0), width).sum(axis=0))], ["i", "s"])

    sums = fit.select("x").mapInArrow(add, "i int, s long").groupBy("i").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
    sums = [int(r["s"]) for r in sorted(sums.collect())]
    mean = np.array([s / n for s in sums])
    covariance = _summed_products(fit, width, lambda x: x - mean) / n
    model = Whitening(n, sums, *leading_components(covariance, components), float(np.trace(covariance)))
    if len(model.values):
        check = _summed_products(fit, width, model.project) / n
        model.identity_error = float(np.abs(check - np.eye(len(check))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: (id, component, n, deviation, whitened, explained, identity_error).

    Components are numbered from 1, the one with the most variance first. ``explained`` is its part
    of all variance. ``deviation`` is the vector's squared distance from the mean in steps, times n
    squared. Repeated ids and vectors keep their rows. Vectors that are all equal have no components.
    """
    rows = vectors.select(F.col(id_col).alias("id"), stepped(F.col(vector_col)).alias("x"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    if model is None or not len(model.values):
        rows, model = rows.limit(0), Whitening(1, [0], np.ones(1), np.ones((1, 1)), 1.0)
    width, k = len(model.sums), len(model.values)

    def project(batches):
        for batch in batches:
            x = _matrix(batch.column(1), width)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * k, model.project(x).ravel())
            exact = model.deviations(x)
            exact = pa.array(map(Decimal, exact.tolist()) if exact.dtype == object else exact).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), exact, lists], ["id", "deviation", "whitened"])

    explained = F.array(*[F.lit(float(v / model.variance)) for v in model.values])
    return (rows.where(F.size("x") == width).mapInArrow(project, schema)
            .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """The vectors of ``embeddings`` on their four leading components, each with variance 1."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return whiten(vectors, fit_whitening(vectors, 4)).withColumn("deviation", F.col("deviation").try_cast("long"))
