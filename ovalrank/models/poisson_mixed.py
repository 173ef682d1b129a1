"""Weighted Poisson mixed model per competition, fitted by the Laplace approximation.

Model: log mean of a scoring row = fixed effects (intercept at the competition's
baseline field, offsets for the other fields, optional extra categorical terms) +
offense[team] + defense[opponent] + game[game], each random intercept normal with its
own standard deviation. Estimates maximize the Laplace-approximated marginal
likelihood over the fixed effects and the three standard deviations (Breslow and
Clayton 1993; Bates et al. 2015); random effects are reported at their conditional
modes.

Fitting runs in two stages, every pass over the games being one Spark job shared by
all competitions:

1. Newton steps on the penalized likelihood in (beta, team effects), game effects
   eliminated inside each pass. The standard deviations follow the spread of the effects
   (Schall 1991), which brings them close to the maximum with one candidate a pass.
2. Newton steps on the Laplace objective in (beta, sds). Its gradient and Hessian
   come from central differences over a stencil of candidate parameter sets; all
   candidates of a stencil are evaluated together, each with its own team modes
   re-converged from the centre's.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovalrank.models.engine import Candidate, Design, PassRunner, build_games

SEP = "\x00"
# The first stage keeps sds above the one and ends once they move by less than the other.
SD_FLOOR, SD_SETTLED = 0.01, 3e-4
# It only finds a start, so it need not settle.
FIRST_PASSES = 15
# After a Newton step this short only the objective at its end is worked out: what is left is far shorter.
LAST_STEP = 2e-4
COEF_SCHEMA = "competition string, factor string, type string, level string, estimate double"


@dataclass
class FitResult:
    """Outcome of one fit over many competitions."""

    spark: SparkSession
    designs: dict
    params: dict  # competition -> Candidate at the optimum
    stats: dict  # competition -> dict of diagnostics
    runner: PassRunner
    fixed_terms: list

    def coefficients(self, with_games: bool = True) -> DataFrame:
        """Long coefficient table: fixed, random (team and game modes) and sd rows."""
        rows = []
        for comp, c in self.params.items():
            dz = self.designs[comp]
            for j, name in enumerate(dz.fixed_names):
                label = fixed_label(name)
                rows.append((comp, label, "fixed", label, float(c.beta[j])))
            off = dz.offense[int(dz.offense_baseline):]
            dfn = dz.defense[int(dz.defense_baseline):]
            # The objective is even in each sd; modes use the signed value, sd rows |sd|.
            so, sd_, sg = (float(x) for x in c.sd)
            for t, u in zip(off, c.uo):
                rows.append((comp, "offense", "random", t, so * float(u)))
            for t, u in zip(dfn, c.ud):
                rows.append((comp, "defense", "random", t, sd_ * float(u)))
            for term, val in zip(("offense", "defense", "game_id"), (so, sd_, sg)):
                rows.append((comp, term, "sd", term, abs(val)))
            if "family" in c.extra:
                pz, alpha = (x if x > 1e-10 else 0.0 for x in c.extra["family"])
                rows.append((comp, "pz", "structural", "pz", float(pz)))
                rows.append((comp, "alpha", "structural", "alpha", float(alpha)))
        table = self.spark.createDataFrame(rows, COEF_SCHEMA)
        if with_games and self.runner.use_game and self.params:
            modes = self.runner.game_modes(self.params).select(
                "competition", F.lit("game_id").alias("factor"), F.lit("random").alias("type"),
                F.col("game_id").alias("level"), F.col("mode").alias("estimate"))
            table = table.unionByName(modes)
        return table

    def diagnostics(self) -> DataFrame:
        rows = [(comp, int(s["iterations"]), int(s["passes"]), bool(s["converged"]),
                 float(s["laplace_deviance"]), float(s["loglik"]), int(s["n_rows"]),
                 int(s["n_params"]))
                for comp, s in self.stats.items()]
        return self.spark.createDataFrame(
            rows, "competition string, iterations int, passes int, converged boolean,"
                  " laplace_deviance double, loglik double, n_rows long, n_params int")


def fixed_label(name: str) -> str:
    """R-style coefficient name: '(Intercept)' or term + level, e.g. fieldoffense_home."""
    if name == "(Intercept)":
        return name
    term, level = name.split(SEP, 1)
    return f"{term}{level}"


def build_designs(frame: DataFrame, competitions: DataFrame, extra_fixed: list[str],
                  team_baseline: bool = False) -> dict[str, Design]:
    """Level tables per competition from the distinct levels of the frame.

    Only distinct levels leave the executors (their number follows the teams). The
    baseline field comes from the competition settings; if it is absent from the
    data the alphabetically first field is the baseline. Extra categorical terms
    take their lowest level as baseline.
    """
    parts = [F.struct(F.lit("o").alias("k"), F.lit("").alias("t"), F.col("team").alias("lv")),
             F.struct(F.lit("d").alias("k"), F.lit("").alias("t"), F.col("opponent").alias("lv")),
             F.struct(F.lit("f").alias("k"), F.lit("field").alias("t"),
                      F.col("field").alias("lv"))]
    for term in extra_fixed:
        parts.append(F.struct(F.lit("f").alias("k"), F.lit(term).alias("t"),
                              F.col(term).cast("string").alias("lv")))
    lv = frame.select("competition", F.inline(F.array(*parts))).distinct()
    base = {r["competition"]: r["baseline_field"]
            for r in competitions.select("competition", "baseline_field").collect()}
    found: dict[str, dict] = {}
    for r in lv.collect():
        d = found.setdefault(r["competition"], {"o": set(), "d": set(), "f": {}})
        if r["k"] == "f":
            d["f"].setdefault(r["t"], set()).add(r["lv"])
        else:
            d[r["k"]].add(r["lv"])
    designs = {}
    for comp, d in found.items():
        names = ["(Intercept)"]
        for term in ["field"] + extra_fixed:
            levels = d["f"].get(term, set())
            if term == "field":
                b = base.get(comp)
                levels_sorted = sorted(levels)
                baseline = b if b in levels else (levels_sorted[0] if levels_sorted else None)
            else:
                levels_sorted = sorted(levels, key=_numeric_key)
                baseline = levels_sorted[0] if levels_sorted else None
            names += [f"{term}{SEP}{x}" for x in levels_sorted if x != baseline]
        designs[comp] = Design(comp, names, sorted(d["o"]), sorted(d["d"]),
                               offense_baseline=team_baseline, defense_baseline=team_baseline)
    return designs


def _numeric_key(x: str):
    try:
        return (0, float(x), x)
    except (TypeError, ValueError):
        return (1, 0.0, str(x))


def _start(dz: Design, mean_y: float, sd0: float) -> Candidate:
    beta = np.zeros(dz.p)
    beta[0] = np.log(max(mean_y, 1e-3))
    return Candidate(beta, np.array([sd0, sd0, sd0]), np.zeros(dz.n_o), np.zeros(dz.n_d))


def fit_poisson_mixed(spark: SparkSession, frame: DataFrame, competitions: DataFrame,
                      extra_fixed: list[str] | None = None, sd_start: float = 0.2,
                      max_outer: int = 30, step: float = 1e-3,
                      laplace_stage: bool = True, outer_tol: float = 2e-5,
                      family: str | None = None,
                      zero_start: tuple[float, float] = (0.02, 0.05)) -> FitResult:
    """Fit the model for every competition in ``frame`` at once.

    ``frame`` has competition, game_id, field, team, opponent, gs and weight, plus
    any ``extra_fixed`` categorical columns. ``laplace_stage=False`` stops after
    optimizing the standard deviations with the fixed effects kept at their
    penalized-likelihood values (the faster, approximate first stage).
    """
    extra_fixed = extra_fixed or []
    designs = build_designs(frame, competitions, extra_fixed)
    stats_rows = frame.groupBy("competition").agg(
        (F.sum(F.col("gs") * F.col("weight")) / F.sum("weight")).alias("mean_y"),
        F.max("gs").alias("max_y"), F.count(F.lit(1)).alias("n")).collect()
    mean_y = {r["competition"]: r["mean_y"] for r in stats_rows}
    max_y = int(max([r["max_y"] or 0 for r in stats_rows] + [0]))
    games = build_games(frame, designs, extra_fixed, spark, sum(r["n"] for r in stats_rows))
    runner = PassRunner(spark, games, designs, True, max_y, family)
    cur = {c: _start(designs[c], mean_y[c], sd_start) for c in designs}
    n_extra = 2 if family == "zinb" else 0
    if n_extra:
        for cand in cur.values():
            cand.extra["family"] = zero_start
    passes: dict[str, int] = {c: 0 for c in designs}

    # Stage 1: joint Newton in (beta, team effects), each sd following the spread of its effects.
    # Zero probability, dispersion and the sd of games explain the same spread, so these three take
    # Newton steps of their own, on the objective with the other terms as they are.
    def shaped(cand: Candidate, x: np.ndarray) -> Candidate:
        return Candidate(cand.beta, np.array([*cand.sd[:2], x[0]]), cand.uo, cand.ud, {"family": (min(x[1] ** 2, 0.999), x[2] ** 2)})

    active = set(cur)
    for _ in range(FIRST_PASSES):
        if not active:
            break
        shapes = {c: np.array([cur[c].sd[2], *np.sqrt(cur[c].extra["family"])]) for c in active} if n_extra else {}
        res = runner.run({c: [shaped(cur[c], x) for x in _stencil(shapes[c], step)] if n_extra else [cur[c]] for c in active},
                         joint=True, spread=True)
        for c in list(active):
            passes[c] += 1
            dz = designs[c]
            delta = _cap(res[(c, 0)].step, 1.0)
            cc = cur[c]
            cc.beta = cc.beta - delta[:dz.p]
            cc.uo = cc.uo - delta[dz.p:dz.p + dz.n_o]
            cc.ud = cc.ud - delta[dz.p + dz.n_o:]
            if np.max(np.abs(delta)) < 0.1:
                sd = np.clip(cc.sd * np.sqrt(np.clip(res[(c, 0)].spread, 0.1, 10.0)), SD_FLOOR, None)
                # The effects themselves stay as they are.
                cc.uo, cc.ud = cc.uo * cc.sd[0] / sd[0], cc.ud * cc.sd[1] / sd[1]
                if n_extra:
                    devs = [res[(c, k)].dev for k in range(10)]
                    shape = np.clip(shapes[c] - _cap(_pd_solve(*_slopes(devs, 3, step)), 0.1), SD_FLOOR, None)
                    sd[2], cc.extra["family"] = shape[0], (min(shape[1] ** 2, 0.999), shape[2] ** 2)
                moved = max(np.max(np.abs(sd - cc.sd)), np.max(np.abs(shape - shapes[c])) if n_extra else 0.0)
                cc.sd = sd
                if moved < SD_SETTLED and np.max(np.abs(delta)) < 1e-2:
                    active.discard(c)

    # Stage 2: Newton on the Laplace objective over psi = (beta, sds) or sds only.
    def psi_of(c: str, cand: Candidate) -> np.ndarray:
        core = np.concatenate([cand.beta, cand.sd]) if laplace_stage else cand.sd.copy()
        if n_extra:
            pz, alpha = cand.extra["family"]
            core = np.concatenate([core, np.sqrt([pz, alpha])])
        return core

    # First-order prediction of the team modes at a new parameter point, from the
    # modes of the last accepted stencil: u(psi) ~ u0 + J (psi - psi0). It starts
    # each candidate's Newton iteration much closer, saving passes.
    sensitivity: dict[str, tuple] = {}

    def cand_of(c: str, psi: np.ndarray, base: Candidate) -> Candidate:
        dz = designs[c]
        uo, ud = base.uo.copy(), base.ud.copy()
        if c in sensitivity:
            psi0, u0, jac = sensitivity[c]
            u = u0 + jac @ (psi - psi0)
            uo, ud = u[:dz.n_o].copy(), u[dz.n_o:].copy()
        extra = {}
        if n_extra:
            # Squares can reach 0, where the slope in the root vanishes: a maximum at the border is an ordinary one.
            extra["family"] = (min(psi[-2] ** 2, 0.999), psi[-1] ** 2)
            psi = psi[:-2]
        if laplace_stage:
            return Candidate(psi[:dz.p].copy(), psi[dz.p:].copy(), uo, ud, extra)
        return Candidate(base.beta.copy(), psi.copy(), uo, ud, extra)

    best_dev = {c: np.inf for c in designs}
    best = {c: cur[c] for c in designs}
    best_psi = {c: psi_of(c, cur[c]) for c in designs}
    center = dict(best_psi)
    iters = {c: 0 for c in designs}
    converged = {c: False for c in designs}
    last_step = {c: None for c in designs}
    loglik = {c: np.nan for c in designs}
    last_hess: dict[str, np.ndarray] = {}
    escapes = {c: 0 for c in designs}
    trust = {c: 1.0 for c in designs}
    closing: set[str] = set()
    n_fixed_psi = {c: designs[c].p if laplace_stage else 0 for c in designs}
    active = set(designs)
    for _ in range(max_outer):
        if not active:
            break
        cands = {c: [cand_of(c, x, best[c]) for x in ([center[c]] if c in closing else _stencil(center[c], step))] for c in active}
        devs, lls = _converge_modes(runner, designs, cands, not laplace_stage, passes)
        for c in list(active):
            iters[c] += 1
            P = len(center[c])
            f = devs[c]
            f0 = f[0]
            if not np.isfinite(f0) or f0 > best_dev[c] + 1e-9 + 1e-13 * abs(f0):
                # Reject: go back halfway toward the best point.
                if last_step[c] is None or np.max(np.abs(last_step[c])) < 1e-10:
                    converged[c] = np.isfinite(best_dev[c])
                    active.discard(c)
                    continue
                trust[c] = trust[c] / 4.0
                last_step[c] = last_step[c] / 2.0
                center[c] = best_psi[c] + last_step[c]
                closing.discard(c)
                continue
            best_dev[c] = f0
            best[c] = cands[c][0]
            best_psi[c] = center[c].copy()
            loglik[c] = lls[c][0]
            if c in closing:
                converged[c] = True
                active.discard(c)
                continue
            u_of = [np.concatenate([k.uo, k.ud]) for k in cands[c]]
            jac = np.column_stack([(u_of[1 + 2 * i] - u_of[2 + 2 * i]) / (2 * step)
                                   for i in range(P)])
            sensitivity[c] = (center[c].copy(), u_of[0], jac)
            hess, grad = _slopes(f, P, step)
            last_hess[c] = hess
            delta = -_pd_solve(hess, grad)
            # Trust region: the objective is far from quadratic in the sds away from
            # the optimum, so long steps are cut before they are tried.
            radius = trust[c] * np.where(np.arange(P) < n_fixed_psi[c], 0.3, 0.1)
            scale = np.max(np.abs(delta) / radius)
            if scale > 1.0:
                delta = delta / scale
            else:
                trust[c] = min(1.0, trust[c] * 2.0)
            if np.max(np.abs(delta)) < outer_tol:
                # Parameters that enter as squares are also level at 0 where 0 is no maximum.
                curve, axes = np.linalg.eigh(0.5 * (hess + hess.T))
                if curve[0] < -1e-2 * max(1.0, abs(curve[-1])) and escapes[c] < len(center[c]):
                    escapes[c] += 1
                    last_step[c] = 0.05 * axes[:, 0]
                    center[c] = center[c] + last_step[c]
                    continue
                converged[c] = True
                active.discard(c)
                continue
            if np.max(np.abs(delta)) < LAST_STEP and np.linalg.eigvalsh(hess)[0] > 0:
                closing.add(c)
            last_step[c] = delta
            center[c] = center[c] + delta
    stats = {}
    n_rows = {r["competition"]: r["n"] for r in stats_rows}
    for c in designs:
        dz = designs[c]
        stats[c] = {"iterations": iters[c], "passes": passes[c], "converged": converged[c],
                    "laplace_deviance": best_dev[c], "loglik": loglik[c],
                    "n_rows": n_rows.get(c, 0), "n_params": dz.p + 3 + n_extra,
                    "hessian": last_hess.get(c) if laplace_stage else None}
    return FitResult(spark, designs, best, stats, runner, ["field"] + extra_fixed)


def _converge_modes(runner: PassRunner, designs: dict, cands: dict, fit_beta: bool,
                    passes: dict, tol: float = 1e-8, max_passes: int = 12):
    """Newton on the team modes of every candidate until all have converged.

    Returns per competition the Laplace deviance and log-likelihood of each candidate.
    """
    active = {c: list(range(len(v))) for c, v in cands.items()}
    devs = {c: [np.inf] * len(v) for c, v in cands.items()}
    lls = {c: [np.nan] * len(v) for c, v in cands.items()}
    for left in range(max_passes, -1, -1):
        todo = {c: [cands[c][k] for k in ks] for c, ks in active.items() if ks}
        if not todo:
            break
        res = runner.run(todo, joint=fit_beta)
        for c in todo:
            passes[c] += 1
            dz = designs[c]
            still = []
            for at, k in enumerate(active[c]):
                found, cand = res[(c, at)], cands[c][k]
                delta = _cap(found.step, 1.0)
                # Candidates that did not reach the tolerance are scored at their last point.
                if np.max(np.abs(delta)) < tol or not left:
                    devs[c][k], lls[c][k] = found.dev, found.loglik
                    continue
                still.append(k)
                if fit_beta:
                    cand.beta = cand.beta - delta[:dz.p]
                    delta = delta[dz.p:]
                cand.uo = cand.uo - delta[:dz.n_o]
                cand.ud = cand.ud - delta[dz.n_o:]
            active[c] = still
    return devs, lls


def _stencil(center: np.ndarray, step: float) -> list[np.ndarray]:
    """The point itself, one step up and down in each number, and one up in each pair."""
    moves = np.eye(len(center)) * step
    return [center.copy(), *[center + sign * m for m in moves for sign in (1.0, -1.0)],
            *[center + a + b for a, b in combinations(moves, 2)]]


def _slopes(f: list[float], P: int, step: float) -> tuple[np.ndarray, np.ndarray]:
    """Hessian and gradient from the values at the points of a stencil over P numbers."""
    up, down = np.array(f[1:1 + 2 * P:2]), np.array(f[2:2 + 2 * P:2])
    hess = np.diag((up - 2 * f[0] + down) / step ** 2)
    for k, (i, j) in enumerate(combinations(range(P), 2), 1 + 2 * P):
        hess[i, j] = hess[j, i] = (f[k] - up[i] - up[j] + f[0]) / step ** 2
    return hess, (up - down) / (2 * step)


def _cap(delta: np.ndarray, limit: float) -> np.ndarray:
    m = np.max(np.abs(delta)) if len(delta) else 0.0
    return delta * (limit / m) if m > limit else delta


def _pd_solve(H: np.ndarray, g: np.ndarray) -> np.ndarray:
    """Solve with the Hessian made positive definite (eigenvalues floored)."""
    w, V = np.linalg.eigh(0.5 * (H + H.T))
    floor = max(1e-8, 1e-6 * float(np.max(np.abs(w))) if len(w) else 1e-8)
    w = np.where(w < floor, np.maximum(np.abs(w), floor), w)
    return V @ ((V.T @ g) / w)


FIXED_SCHEMA = "competition string, factor string, level string, estimate double"


def fit_poisson_fixed(spark: SparkSession, frame: DataFrame, competitions: DataFrame,
                      max_iter: int = 60, tol: float = 1e-10,
                      bound: float = 30.0) -> tuple[DataFrame, dict]:
    """Weighted Poisson regression with teams as unshrunk fixed effects, no game term.

    log mean = intercept + field + offense[team] + defense[opponent]; the baseline
    levels are the competition's baseline field and the alphabetically first team on
    each side. Newton's method runs on all competitions at once, one Spark pass per
    step. Rows of the same sides and field have one mean, so their weighted sums say all
    that the fit needs, and a step works over pairs of teams, not games. A competition whose information matrix is singular (rank-deficient design)
    or whose estimates run off to infinity (no finite maximum, e.g. a team that never
    scores) gives no rows; the returned dict says which and why.
    """
    cells = frame.groupBy("competition", "field", "team", "opponent").agg(
        (F.sum(F.col("gs") * F.col("weight")) / F.sum("weight")).alias("gs"), F.sum("weight").alias("weight"))
    cells = cells.withColumn("game_id", F.to_json(F.array("field", "team", "opponent"))).persist()
    designs = build_designs(cells, competitions, [], team_baseline=True)
    stats_rows = cells.groupBy("competition").agg(
        (F.sum(F.col("gs") * F.col("weight")) / F.sum("weight")).alias("m"), F.count(F.lit(1)).alias("n")).collect()
    mean_y = {r["competition"]: r["m"] for r in stats_rows}
    games = build_games(cells, designs, [], spark, sum(r["n"] for r in stats_rows))
    cells.unpersist()
    runner = PassRunner(spark, games, designs, False, 0)
    cur = {}
    for c, dz in designs.items():
        cand = _start(dz, mean_y[c] or 1.0, 1.0)
        cand.sd = np.array([1.0, 1.0, 0.0])
        cur[c] = cand
    status = {c: "running" for c in designs}
    active = set(designs)
    for _ in range(max_iter):
        if not active:
            break
        res = runner.run({c: [cur[c]] for c in active}, joint=True)
        for c in list(active):
            dz = designs[c]
            found = res[(c, 0)]
            if found.low <= 1e-9 * max(found.high, 1e-300):
                status[c] = "rank_deficient"
                active.discard(c)
                continue
            delta = _cap(found.step, 2.0)
            cc = cur[c]
            cc.beta = cc.beta - delta[:dz.p]
            cc.uo = cc.uo - delta[dz.p:dz.p + dz.n_o]
            cc.ud = cc.ud - delta[dz.p + dz.n_o:]
            params = np.concatenate([cc.beta, cc.uo, cc.ud])
            if np.max(np.abs(params)) > bound:
                status[c] = "no_finite_maximum"
                active.discard(c)
            elif np.max(np.abs(delta)) < tol:
                status[c] = "converged"
                active.discard(c)
    for c in active:
        status[c] = "no_finite_maximum"
    rows = []
    for c, st in status.items():
        if st != "converged":
            continue
        dz, cc = designs[c], cur[c]
        for j, name in enumerate(dz.fixed_names):
            label = fixed_label(name)
            rows.append((c, label, label, float(cc.beta[j])))
        for t, val in zip(dz.offense[1:], cc.uo):
            rows.append((c, "offense", t, float(val)))
        for t, val in zip(dz.defense[1:], cc.ud):
            rows.append((c, "defense", t, float(val)))
    games.unpersist()
    return spark.createDataFrame(rows, FIXED_SCHEMA), status
