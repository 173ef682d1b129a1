"""Outcome probabilities of two independent scores, as Spark column expressions.

Both the win, lose and tie probabilities of Poisson scores and the margin distribution
of negative binomial scores combine two probability vectors per match. They are written
with NumPy in Arrow-batched pandas UDFs, which work on many matches at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

# Probabilities in one array of a call; bounds its memory.
BLOCK_SIZE = 500_000


def _series_end(mu: np.ndarray) -> np.ndarray:
    """Last value of a Poisson score worth summing: tail beyond it is below 1e-16."""
    return np.ceil(mu + 12.0 * np.sqrt(mu) + 30.0).astype(np.int64)


def _poisson_pmf(mu: np.ndarray, n: int) -> np.ndarray:
    """P(K = k) for k = 0..n-1, a row per mean; a point mass at 0 when the mean is 0."""
    k = np.arange(n)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n)))])
    with np.errstate(divide="ignore", invalid="ignore"):
        dens = np.exp(k * np.log(mu)[:, None] - mu[:, None] - log_factorial)
    return np.where(mu[:, None] > 0, dens, k == 0)


def outcomes(mu1: np.ndarray, mu2: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Win, lose and tie probability of each match, from its finite means and lead.

    They sum P(Y = n) times the chance that X lies above, below or at n - lead.
    """
    out = np.zeros((len(mu1), 3))
    mu1, mu2 = np.maximum(mu1, 0.0), np.maximum(mu2, 0.0)
    # Matches with series of like length share a block.
    ends = 1 << np.ceil(np.log2(_series_end(np.maximum(mu1, mu2)) + 1)).astype(np.int64)
    blocks = [at[lo:lo + max(1, BLOCK_SIZE // end)] for end in np.unique(ends) for at in [np.flatnonzero(ends == end)]
              for lo in range(0, len(at), max(1, BLOCK_SIZE // end))]
    for at in blocks:
        n = int(ends[at[0]])
        px, py = _poisson_pmf(mu1[at], n), _poisson_pmf(mu2[at], n)
        # Column 0 stands for values below 0, the last one for those beyond the series.
        edge = np.zeros((len(at), 1))
        px = np.hstack([edge, px, edge])
        # Each tail is summed from its far end, so that small chances keep their digits.
        below = np.hstack([edge, np.cumsum(px, axis=1)[:, :-1]])
        above = np.hstack([np.cumsum(px[:, ::-1], axis=1)[:, ::-1][:, 1:], edge])
        x = np.clip(np.arange(n)[None, :] - lead[at, None] + 1, 0, n + 1)
        out[at] = np.column_stack([(py * np.take_along_axis(t, x, 1)).sum(axis=1) for t in (above, below, px)])
    return np.clip(out, 0.0, 1.0)


@F.pandas_udf(StructType().add("win", DoubleType()).add("lose", DoubleType()).add("tie", DoubleType()))
def _outcomes(mu1: pd.Series, mu2: pd.Series, lead: pd.Series) -> pd.DataFrame:
    known = (np.isfinite(mu1.to_numpy(float)) & np.isfinite(mu2.to_numpy(float)) & lead.notna().to_numpy())
    out = np.zeros((len(mu1), 3))
    out[known] = outcomes(mu1[known].to_numpy(float), mu2[known].to_numpy(float), lead[known].to_numpy(np.int64))
    return pd.DataFrame(out, columns=["win", "lose", "tie"])


def skellam_outcomes(mu1: Column, mu2: Column, lead: Column | None = None) -> Column:
    """Struct(win, lose, tie) for D = X - Y + lead, X ~ Poisson(mu1), Y ~ Poisson(mu2).

    win = P(D >= 1), lose = P(D <= -1), tie = P(D = 0); all are 0 where a mean or the lead is unknown.
    """
    return _outcomes(mu1.cast("double"), mu2.cast("double"), (lead if lead is not None else F.lit(0)).cast("int"))


def _nb_pmf(size: float, mean: float, n: int) -> np.ndarray:
    """Negative binomial pmf on 0..n-1, with success probability size / (size + mean)."""
    p = size / (size + mean)
    k = np.arange(n, dtype=float)
    lg = np.array([math.lgamma(v + size) - math.lgamma(v + 1.0) for v in k]) - math.lgamma(size)
    with np.errstate(divide="ignore"):
        logq = math.log1p(-p) if p < 1.0 else -np.inf
    return np.exp(lg + size * math.log(p) + k * logq) if p < 1.0 else (k == 0).astype(float)


def _nb_length(size: float, mean: float, tol: float = 1e-17) -> int:
    """Length after which the negative binomial pmf stays below ``tol``."""
    var = mean + mean * mean / size
    n = int(mean + 40.0 * math.sqrt(var) + 50)
    pmf = _nb_pmf(size, mean, n)
    mode = int(np.argmax(pmf))
    above = np.nonzero(pmf[mode:] >= tol)[0]
    return mode + (int(above[-1]) + 2 if len(above) else 1)


def margin_probabilities(size_a: float, size_b: float, max_margin: int):
    """Pandas UDF: (mean_a, mean_b) -> array of P(X - Y = k), k = -max..max.

    X ~ NB(size_a, mean_a), Y ~ NB(size_b, mean_b) independent. Each probability is
    the full series over Y, cut only where the terms fall below 1e-15.
    """

    @F.pandas_udf(ArrayType(DoubleType()))
    def margins(mean_a: pd.Series, mean_b: pd.Series) -> pd.Series:
        out = []
        for ma, mb in zip(mean_a.to_numpy(), mean_b.to_numpy()):
            if not (np.isfinite(ma) and np.isfinite(mb)) or ma < 0 or mb < 0:
                out.append(None)
                continue
            na = max(_nb_length(size_a, ma), max_margin + 2)
            nb = max(_nb_length(size_b, mb), max_margin + 2)
            px = _nb_pmf(size_a, ma, na)
            py = _nb_pmf(size_b, mb, nb)
            # corr[j] = sum_y px[y + k] py[y] with k = j - (nb - 1).
            corr = np.correlate(px, py, mode="full")
            zero = nb - 1
            ks = np.arange(-max_margin, max_margin + 1) + zero
            vals = np.where((ks >= 0) & (ks < len(corr)), corr[np.clip(ks, 0, len(corr) - 1)], 0.0)
            out.append(vals.tolist())
        return pd.Series(out)

    return margins
