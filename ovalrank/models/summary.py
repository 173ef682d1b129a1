"""Model summaries and likelihood-ratio comparisons of fitted count models."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "competition string, statistic string, term string, value double"
COMPARE_SCHEMA = ("competition string, model string, n_params int, loglik double, aic double,"
                  " bic double, deviance double, chisq double, df int, p_value double")


def chi2_sf(x: float, k: int) -> float:
    """P(chi-square with k degrees of freedom > x), via the regularized gamma function."""
    if x <= 0:
        return 1.0
    a, z = k / 2.0, x / 2.0
    if z < a + 1:
        # Series for the lower regularized gamma P(a, z).
        term = total = 1.0 / a
        n = a
        for _ in range(10_000):
            n += 1
            term *= z / n
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-z + a * math.log(z) - math.lgamma(a)))
    # Continued fraction for the upper regularized gamma Q(a, z).
    b = z + 1 - a
    c = 1e300
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-z + a * math.log(z) - math.lgamma(a)) * h


def normal_sf2(z: float) -> float:
    """Two-sided normal tail probability."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def model_summary(spark: SparkSession, fit, frame: DataFrame, coefs: DataFrame) -> DataFrame:
    """Counts, log-likelihood, AIC, BIC, residual quartiles, sds and fixed-effect tests.

    Standard errors come from the Hessian of the Laplace objective in the fixed
    effects (the last Newton stencil). Pearson residuals use the conditional modes
    of all random effects and are summarized with Spark's percentile aggregate.
    """
    rows = []
    for comp, st in fit.stats.items():
        c = fit.params[comp]
        dz = fit.designs[comp]
        k = int(st["n_params"])
        ll = float(st["loglik"])
        n = float(st["n_rows"])
        rows += [(comp, "n_rows", None, n), (comp, "n_params", None, float(k)),
                 (comp, "loglik", None, ll), (comp, "aic", None, -2 * ll + 2 * k),
                 (comp, "bic", None, -2 * ll + k * math.log(max(n, 1.0))),
                 (comp, "deviance", None, -2 * ll), (comp, "iterations", None, float(st["iterations"])),
                 (comp, "converged", None, 1.0 if st["converged"] else 0.0),
                 (comp, "n_offense", None, float(dz.n_o)), (comp, "n_defense", None, float(dz.n_d))]
        for term, sd in zip(("offense", "defense", "game_id"), c.sd):
            rows.append((comp, "sd", term, abs(float(sd))))
            rows.append((comp, "variance", term, float(sd) ** 2))
        hess = st.get("hessian")
        cov = None
        if hess is not None and len(hess) >= dz.p:
            try:
                cov = 2.0 * np.linalg.inv(hess)
            except np.linalg.LinAlgError:
                cov = None
        from ovalrank.models.poisson_mixed import fixed_label

        for j, name in enumerate(dz.fixed_names):
            label = fixed_label(name)
            est = float(c.beta[j])
            rows.append((comp, "estimate", label, est))
            if cov is not None and cov[j, j] > 0:
                se = math.sqrt(cov[j, j])
                rows += [(comp, "std_error", label, se), (comp, "z", label, est / se),
                         (comp, "p_value", label, normal_sf2(est / se)),
                         (comp, "ci_low", label, est - 1.959963984540054 * se),
                         (comp, "ci_high", label, est + 1.959963984540054 * se)]
        if cov is not None and dz.p > 1:
            d = np.sqrt(np.clip(np.diag(cov)[:dz.p], 1e-300, None))
            corr = cov[:dz.p, :dz.p] / np.outer(d, d)
            for i in range(dz.p):
                for j in range(i + 1, dz.p):
                    rows.append((comp, "correlation",
                                 f"{fixed_label(dz.fixed_names[i])}:{fixed_label(dz.fixed_names[j])}",
                                 float(corr[i, j])))
    table = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    return table.unionByName(residual_quartiles(frame, coefs))


def residual_quartiles(frame: DataFrame, coefs: DataFrame) -> DataFrame:
    """Min, quartiles and max of Pearson residuals (y - mu) / sqrt(mu) per competition."""
    fixed = coefs.where(F.col("type") == "fixed")
    icpt = fixed.where(F.col("factor") == "(Intercept)").select(
        "competition", F.col("estimate").alias("b0"))
    fld = fixed.where(F.col("factor") != "(Intercept)").select(
        "competition", F.regexp_replace("factor", "^field", "").alias("field"),
        F.col("estimate").alias("bf"))
    rnd = coefs.where(F.col("type") == "random")
    off = rnd.where(F.col("factor") == "offense").select(
        "competition", F.col("level").alias("team"), F.col("estimate").alias("bo"))
    dfn = rnd.where(F.col("factor") == "defense").select(
        "competition", F.col("level").alias("opponent"), F.col("estimate").alias("bd"))
    gam = rnd.where(F.col("factor") == "game_id").select(
        "competition", F.col("level").alias("game_id"), F.col("estimate").alias("bg"))
    j = (frame.join(icpt, "competition").join(fld, ["competition", "field"], "left")
         .join(off, ["competition", "team"], "left").join(dfn, ["competition", "opponent"], "left")
         .join(gam, ["competition", "game_id"], "left"))
    eta = F.col("b0") + F.coalesce("bf", F.lit(0.0)) + F.coalesce("bo", F.lit(0.0)) \
        + F.coalesce("bd", F.lit(0.0)) + F.coalesce("bg", F.lit(0.0))
    r = j.select("competition", ((F.col("gs") - F.exp(eta)) / F.exp(eta / 2)).alias("res"))
    q = r.groupBy("competition").agg(
        F.min("res").alias("min"), F.percentile("res", 0.25).alias("q1"),
        F.percentile("res", 0.5).alias("median"), F.percentile("res", 0.75).alias("q3"),
        F.max("res").alias("max"))
    return q.select("competition", F.lit("scaled_residual").alias("statistic"), F.inline(F.array(*[
        F.struct(F.lit(n).alias("term"), F.col(n).alias("value"))
        for n in ("min", "q1", "median", "q3", "max")])))


def compare_models(spark: SparkSession, fits: dict) -> DataFrame:
    """Likelihood-ratio test of nested fits, in the order given (smaller first)."""
    rows = []
    names = list(fits)
    comps = set.intersection(*[set(f.stats) for f in fits.values()])
    for comp in sorted(comps):
        prev = None
        for name in names:
            f = fits[name]
            st = f.stats[comp]
            k = int(st["n_params"])
            ll = float(st["loglik"])
            n = float(st["n_rows"])
            chisq = df = p = None
            if prev is not None:
                chisq = max(0.0, 2 * (ll - prev[1]))
                df = k - prev[0]
                p = chi2_sf(chisq, df) if df > 0 else None
            rows.append((comp, name, k, ll, -2 * ll + 2 * k, -2 * ll + k * math.log(max(n, 1.0)),
                         -2 * ll, chisq, df, p))
            prev = (k, ll)
    return spark.createDataFrame(rows, COMPARE_SCHEMA)
