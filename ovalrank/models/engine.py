"""Distributed pieces of the count-model fits.

The model for scoring row i of a competition is

    log mu_i = x_i' beta + s_o * uo[team_i] + s_d * ud[opponent_i] + s_g * ug[game_i]

with spherical random effects u ~ N(0, I). Games are many and teams few, so a pass
over the data works game by game: each game's effect is solved exactly by a
one-dimensional Newton iteration and then eliminated. What is left of a game is a small
gradient and Hessian in the linear predictors of its own rows. Games between the same
sides on the same field share their design, so these are summed per design first; their
number follows the pairs of teams, not the games.

A second step adds up the designs of one competition and some of its candidate parameter
sets, and solves for the Newton step of their team effects. Only these steps and the
objectives reach the Spark driver. Every competition, and several candidate parameter
sets, share a pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACK_SCHEMA = "competition string, width int, designs binary, design_of binary, y binary, v binary, game_ids array<string>"
PASS_SCHEMA = "competition string, part int, width int, designs binary, sums binary, scalars binary"
STEP_SCHEMA = ("competition string, k int, step binary, dev double, loglik double, low double, high double,"
               " spread array<double>")
MODE_SCHEMA = "competition string, game_id string, mode double"
# Numbers in one array of the game kernel; bounds the memory of a call.
KERNEL_SIZE = 200_000
# Target games per task of a pass.
GAMES_PER_TASK = 20_000
# Numbers in the dense team matrices that one task solves at a time.
SOLVE_SIZE = 500_000

# Scalar slots of a pass: half deviance (without constants), sum of log game
# precisions, sum of weighted log(y!), number of games, sum of squared game modes, sum
# of the games' own variances.
S_HALFDEV, S_LOGDG, S_LOGFACT, S_GAMES, S_SQUARES, S_VARIANCE = range(6)


@dataclass
class Design:
    """Level tables of one competition, held on the Spark driver (team-sized)."""

    competition: str
    fixed_names: list[str]
    offense: list[str]
    defense: list[str]
    offense_baseline: bool = False
    defense_baseline: bool = False

    @property
    def p(self) -> int:
        return len(self.fixed_names)

    @property
    def n_o(self) -> int:
        return len(self.offense) - int(self.offense_baseline)

    @property
    def n_d(self) -> int:
        return len(self.defense) - int(self.defense_baseline)

    @property
    def n(self) -> int:
        return self.p + self.n_o + self.n_d


@dataclass
class Candidate:
    """One parameter set of one competition: beta, sds and team modes."""

    beta: np.ndarray
    sd: np.ndarray
    uo: np.ndarray
    ud: np.ndarray
    extra: dict = field(default_factory=dict)


def log_factorial_table(max_y: int) -> np.ndarray:
    """log(k!) for k = 0..max_y as a cumulative sum of logs."""
    return np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, max_y + 1)))])


def np_lgamma(x: np.ndarray) -> np.ndarray:
    """log Gamma for positive arrays (Stirling series after shifting by 8)."""
    x = np.asarray(x, dtype=float)
    z = x + 8.0
    inv = 1.0 / z
    inv2 = inv * inv
    series = inv * (1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 * (1 / 1680 - inv2 / 1188))))
    prod = x.copy()
    for i in range(1, 8):
        prod = prod * (x + i)
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + series - np.log(prod)


def row_terms(eta, y, family, value=True):
    """Per-row negative log-likelihood and its first and second derivatives in eta.

    ``family`` is None for Poisson (without the log y! constant, summed separately)
    or (pz, alpha) arrays of shape (K, 1) for the zero-inflated negative binomial
    with variance mu + alpha mu^2 and constant zero probability pz. Either may be 0:
    no extra zeros, or Poisson counts. The second
    derivative is floored at a small positive value, keeping each Newton step a
    descent step where the zero mixture is locally concave. Without ``value`` only the
    derivatives are worked out.
    """
    mu = np.exp(np.minimum(eta, 700.0))
    if family is None:
        return (mu - y * eta if value else None), mu - y, mu
    pz, alpha = family
    spread = 1.0 + alpha * mu
    g1 = (mu - y) / spread
    g2 = (1.0 + alpha * y) * mu / spread ** 2
    nll = None
    if value:
        # log((y + r - 1)! / (r - 1)!) - y log r with r = 1 / alpha, as a sum that also holds for alpha = 0.
        steps = np.log1p(alpha * np.arange(int(y.max(initial=0)))[None, :])
        rising = np.concatenate([np.zeros((len(alpha), 1)), np.cumsum(steps, axis=1)], axis=1)[:, y.astype(np.int64)]
        log_spread = np.log1p(alpha * mu)
        lnb0 = -np.where(alpha > 0, log_spread / np.where(alpha > 0, alpha, 1.0), mu)
        nll = -(np.log1p(-pz) + rising - y * log_spread + lnb0 + y * eta - np_lgamma(y + 1.0))
    zero = np.flatnonzero(y == 0)
    if len(zero):
        m0, s0 = mu[:, zero], spread[:, zero]
        lnb0 = -np.where(alpha > 0, np.log1p(alpha * m0) / np.where(alpha > 0, alpha, 1.0), m0)
        with np.errstate(divide="ignore"):
            mix0 = np.logaddexp(np.log(pz), np.log1p(-pz) + lnb0)
        q = np.exp(np.log1p(-pz) + lnb0 - mix0)
        f1 = -m0 / s0
        f2 = -m0 / s0 ** 2
        g1[:, zero] = -q * f1
        g2[:, zero] = -(q * f2 + q * (1 - q) * f1 * f1)
        if value:
            nll[:, zero] = -mix0
    return nll, g1, np.maximum(g2, 1e-10 * mu + 1e-300)


def _solve_games(a, y, v, sg, family=None, start=None, max_iter=60):
    """Exact conditional mode of each game effect given the other terms.

    ``a`` is (K, games, rows): the linear predictor without the game term for K candidate
    parameter sets; ``sg`` their game sds. Newton's method on each game's convex
    one-dimensional problem, all games and candidates at once.
    """
    K, G, r = a.shape
    u = np.zeros((K, G)) if start is None else np.repeat(start, K, axis=0)
    if not np.any(sg):
        return np.zeros((K, G))
    sgc = sg[:, None]
    lim = np.where(sg != 0.0, 2.0 / np.maximum(np.abs(sg), 1e-300), np.inf)[:, None]
    # After a full Newton step this short the error is far below rounding.
    short = 1e-8 if family is None else 1e-12
    if family is None:
        mass, points = (v * np.exp(np.minimum(a, 700.0))).sum(axis=2), (v * y).sum(axis=1)
    for _ in range(max_iter):
        if family is None:
            d2 = mass * np.exp(np.minimum(sgc * u, 700.0))
            d1 = d2 - points
        else:
            _, d1, d2 = row_terms((a + (sgc * u)[:, :, None]).reshape(K, G * r), y.ravel(), family, value=False)
            d1, d2 = ((v * d.reshape(K, G, r)).sum(axis=2) for d in (d1, d2))
        # Limit the change of the linear predictor per step; exp() overshoots.
        step = np.clip((sgc * d1 + u) / (sgc * sgc * d2 + 1.0), -lim, lim)
        u -= step
        if np.max(np.abs(step)) < short:
            break
    return u


def _unpacked(row) -> tuple[np.ndarray, ...]:
    """Designs (U, rows, 2 + fixed terms), design of each game, scores and weights (games, rows)."""
    r, design_of = row.width, np.frombuffer(row.design_of, np.int32)
    return (np.frombuffer(row.designs, np.int32).reshape(design_of.max() + 1, r, -1), design_of,
            np.frombuffer(row.y).reshape(-1, r), np.frombuffer(row.v).reshape(-1, r))


def _predictors(st: dict, ks: slice, designs: np.ndarray) -> np.ndarray:
    """Linear predictor of each design row without the game term, per candidate: (K, U, rows)."""
    zero = np.zeros((len(st["beta"][ks]), 1))
    beta, uo, ud = (np.hstack([st[x][ks], zero]) for x in ("beta", "uo", "ud"))
    so, sd = st["sd"][ks, 0, None, None], st["sd"][ks, 1, None, None]
    return (beta[:, :1, None] + beta[:, designs[:, :, 2:]].sum(axis=3) + so * uo[:, designs[:, :, 0]]
            + sd * ud[:, designs[:, :, 1]])


def _family(st: dict, ks: slice):
    return (st["extra"][ks, 0:1], st["extra"][ks, 1:2]) if st["family"] == "zinb" else None


def design_sums(row, st: dict, ks: slice) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the games of each design, for the candidates ``ks``.

    Returns (K, numbers, U): the gradient in the linear predictors of the design's rows, then the
    upper triangle of their Hessian with the game effect eliminated; and the scalars (K, 3). With ``spread``
    there are three more scalars and a second triangle: what uncertain team effects add to the variance of game effects.
    """
    designs, design_of, y, v = _unpacked(row)
    U, r = designs.shape[:2]
    predictors = _predictors(st, ks, designs)
    K = len(predictors)
    sg = st["sd"][ks, 2] if st["use_game"] else np.zeros(K)
    family = _family(st, ks)
    pairs = [(i, j) for i in range(r) for j in range(i, r)]
    spreads = st.get("spread", False)
    sums = np.zeros((K, r + (1 + spreads) * len(pairs), U))
    scal = np.zeros((K, 6 if spreads else 3))
    size = max(1, KERNEL_SIZE // (K * r))
    for lo in range(0, len(y), size):
        of, yy, vv = design_of[lo:lo + size], y[lo:lo + size], v[lo:lo + size]
        a = predictors[:, of]
        G = len(yy)
        # The candidates lie close together, so the first one's modes start the others.
        first = _solve_games(a[:1], yy, vv, sg[:1], family and tuple(x[:1] for x in family))
        ug = _solve_games(a, yy, vv, sg, family, first) if K > 1 else first
        nll, d1, d2 = row_terms((a + (sg[:, None] * ug)[:, :, None]).reshape(K, G * r), yy.ravel(), family)
        nll, e, w = (vv * x.reshape(K, G, r) for x in (nll, d1, d2))
        dg = sg[:, None] ** 2 * w.sum(axis=2) + 1.0
        parts = [e[:, :, i] for i in range(r)]
        for i, j in pairs:
            lost = (sg[:, None] ** 2) * w[:, :, i] * w[:, :, j] / dg
            parts.append(w[:, :, i] - lost if i == j else -lost)
        if spreads:
            parts += [(sg[:, None] ** 2) * w[:, :, i] * w[:, :, j] / dg ** 2 for i, j in pairs]
        for m, part in enumerate(parts):
            for k in range(K):
                sums[k, m] += np.bincount(of, part[k], U)
        scal[:, S_HALFDEV] += nll.sum(axis=(1, 2)) + 0.5 * (ug * ug).sum(axis=1)
        scal[:, S_LOGDG] += np.log(dg).sum(axis=1)
        if spreads:
            scal[:, S_GAMES:] += np.column_stack([np.full(K, G), (ug * ug).sum(axis=1), (1.0 / dg).sum(axis=1)])
        if family is None and st["use_game"]:
            scal[:, S_LOGFACT] += float((vv * st["lfact"][yy.astype(np.int64)]).sum())
    return sums, scal


def team_steps(st: dict, ks: slice, rows) -> list[tuple]:
    """Newton step, objective and log-likelihood of each candidate in ``ks`` from the design sums of its games.

    The step is in the team effects, or in (beta, team effects) if ``joint``. With ``spread`` each
    candidate also tells how the spread of each kind of effect compares with what its sd explains:
    the sum of squared modes over the number of effects less their remaining variances (Schall 1991).
    """
    p, n_o, n = st["p"], st["n_o"], st["n"]
    K = len(st["beta"][ks])
    spreads = st.get("spread", False)
    own, half = np.zeros((2, K, 1 + spreads, (n + 1) ** 2))
    g, scal = np.zeros((K, n + 1)), np.zeros((K, 6 if spreads else 3))
    for row in rows:
        r = row.width
        sums = np.frombuffer(row.sums)
        U = len(sums) // K // (r + (1 + spreads) * r * (r + 1) // 2)
        sums = sums.reshape(K, -1, U)
        designs = np.frombuffer(row.designs, np.int32).reshape(U, r, -1).astype(np.int64)
        scal += np.frombuffer(row.scalars).reshape(K, -1)
        # Columns of each row's entries; baselines go to a spare last column.
        o, d, fx = designs[:, :, 0], designs[:, :, 1], designs[:, :, 2:]
        cols = [np.zeros_like(o), *np.moveaxis(np.where(fx >= 0, fx, n), 2, 0), np.where(o >= 0, p + o, n), np.where(d >= 0, p + n_o + d, n)]
        cells = [(i, j) for i in range(r) for j in range(r)]
        triangle = {ij: r + m for m, ij in enumerate((i, j) for i in range(r) for j in range(i, r))}
        both = [triangle[min(i, j), max(i, j)] for i, j in cells]
        places = lambda pairs: np.concatenate([c1[:, i] * (n + 1) + c2[:, j] for c1, c2 in pairs for i, j in cells])
        crossed = list(combinations(cols, 2))
        at, at_own, at_crossed = np.concatenate([c.T.ravel() for c in cols]), places(zip(cols, cols)), places(crossed)
        for k in range(K):
            g[k] += np.bincount(at, np.tile(sums[k, :r].ravel(), len(cols)), n + 1)
            for m in range(1 + spreads):
                cell = sums[k, np.add(both, m * r * (r + 1) // 2)].ravel()
                own[k, m] += np.bincount(at_own, np.tile(cell, len(cols)), (n + 1) ** 2)
                half[k, m] += np.bincount(at_crossed, np.tile(cell, len(crossed)), (n + 1) ** 2)
    # The matrices are symmetric, so each pair of different terms was added on one side only.
    half = half.reshape(K, -1, n + 1, n + 1)
    full = (own.reshape(half.shape) + half + half.transpose(0, 1, 3, 2))[:, :, :n, :n]
    H, g = full[:, 0], g[:, :n]
    out = []
    for k in range(K):
        sd, uo, ud = st["sd"][ks][k], st["uo"][ks][k], st["ud"][ks][k]
        scale = np.concatenate([np.ones(p), np.full(n_o, sd[0]), np.full(n - p - n_o, sd[1])])
        Hk, gk = H[k] * scale[:, None] * scale[None, :], g[k] * scale
        low = high = dev = loglik = math.nan
        spread = []
        if st["use_game"]:
            u = np.concatenate([uo, ud])
            Hk[p:, p:] += np.eye(n - p)
            gk[p:] += u
            sign, logdet = np.linalg.slogdet(Hk[p:, p:])
            logdet = logdet if sign > 0 else math.inf
            half = scal[k, S_HALFDEV] + 0.5 * float(u @ u)
            dev = 2.0 * half + scal[k, S_LOGDG] + logdet
            loglik = -(half + scal[k, S_LOGFACT]) - 0.5 * (scal[k, S_LOGDG] + logdet)
            if spreads:
                spread = _spread(Hk[p:, p:], (full[k, 1] * scale[:, None] * scale)[p:, p:], uo, ud, scal[k])
        else:
            w = np.linalg.eigvalsh(0.5 * (Hk + Hk.T))
            low, high = float(w[0]), float(w[-1])
        if not st["joint"]:
            Hk, gk = Hk[p:, p:], gk[p:]
        try:
            step = np.linalg.solve(Hk, gk)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(Hk, gk, rcond=None)[0]
        out.append((st["competition"], ks.start + k, step, dev, loglik, low, high, spread))
    return out


def _spread(H: np.ndarray, shared: np.ndarray, uo: np.ndarray, ud: np.ndarray, scal: np.ndarray) -> list[float]:
    """Squared modes over explained effects for offense, defense and games; 1 where the sd fits its effects."""
    try:
        cov = np.linalg.inv(H)
    except np.linalg.LinAlgError:
        return [1.0, 1.0, 1.0]
    left = np.diag(cov)
    parts = [(uo @ uo, len(uo) - left[:len(uo)].sum()), (ud @ ud, len(ud) - left[len(uo):].sum()),
             (scal[S_SQUARES], scal[S_GAMES] - scal[S_VARIANCE] - (cov * shared).sum())]
    return [float(squares / explained) if explained > 1e-9 else 1.0 for squares, explained in parts]


def _packed(batches):
    """Games of one competition and row count as plain arrays, with each different design once."""
    for pdf in batches:
        for (comp, r), sub in pdf.groupby(["competition", pdf["y"].map(len)], sort=False):
            one = lambda c, kind: np.concatenate(sub[c].to_numpy()).astype(kind).reshape(len(sub), r, -1)
            rows = np.concatenate([one("o", np.int32), one("d", np.int32), one("fx", np.int32)], axis=2)
            designs, design_of = np.unique(rows.reshape(len(sub), -1), axis=0, return_inverse=True)
            yield pd.DataFrame({
                "competition": [comp], "width": [r], "designs": [designs.tobytes()],
                "design_of": [design_of.astype(np.int32).tobytes()], "y": [one("y", float).tobytes()],
                "v": [one("v", float).tobytes()], "game_ids": [sub["game_id"].to_numpy()]})


def build_games(frame: DataFrame, designs: dict[str, Design], extra_fixed: list[str],
                spark: SparkSession, n_rows: int) -> DataFrame:
    """Games with their scoring rows encoded as arrays, many games of a competition per row.

    Level indices come from small per-competition tables. Each design row holds the
    offense, the defense and the fixed-effect column of each categorical fixed term (-1
    for a baseline level). Games between the same teams lie together, so that a task has
    few different designs. The result is persisted because every pass of the fit reads it.
    """
    lv_rows, fx_rows = [], []
    for comp, dz in designs.items():
        for i, t in enumerate(dz.offense):
            lv_rows.append((comp, "o", t, i - (1 if dz.offense_baseline else 0)))
        for i, t in enumerate(dz.defense):
            lv_rows.append((comp, "d", t, i - (1 if dz.defense_baseline else 0)))
        for j, name in enumerate(dz.fixed_names):
            if j == 0:
                continue
            term, level = name.split("\x00", 1)
            fx_rows.append((comp, term, level, j))
    levels = spark.createDataFrame(lv_rows, "competition string, kind string, level string, idx int")
    lo = levels.where("kind = 'o'").select("competition", F.col("level").alias("team"),
                                           F.col("idx").alias("o"))
    ld = levels.where("kind = 'd'").select("competition", F.col("level").alias("opponent"),
                                           F.col("idx").alias("d"))
    fixed_terms = ["field"] + extra_fixed
    fxt = spark.createDataFrame(fx_rows or [("", "", "", 0)],
                                "competition string, term string, level string, idx int")
    g = frame.join(F.broadcast(lo), ["competition", "team"]).join(F.broadcast(ld), ["competition", "opponent"])
    fx_cols = []
    for term in fixed_terms:
        tt = fxt.where(F.col("term") == term).select(
            F.col("competition").alias("_fc"), F.col("level").alias(f"_{term}_lv"),
            F.col("idx").alias(f"_{term}_fx"))
        g = g.join(F.broadcast(tt), (F.col("competition") == F.col("_fc"))
                   & (F.col(term).cast("string") == F.col(f"_{term}_lv")), "left").drop("_fc")
        fx_cols.append(F.coalesce(F.col(f"_{term}_fx"), F.lit(-1)))
    g = g.select("competition", "game_id", "o", "d", F.array(*fx_cols).alias("fx"),
                 F.col("gs").cast("double").alias("y"), F.col("weight").cast("double").alias("v"))
    games = g.groupBy("competition", "game_id").agg(
        F.array_sort(F.collect_list(F.struct("o", "d", "fx", "y", "v"))).alias("r"))
    # Enough tasks to spread the work, few enough that per-task overhead stays small.
    parts = max(-(-n_rows // (2 * GAMES_PER_TASK)), min(spark.sparkContext.defaultParallelism, -(-n_rows // 4000)), 1)
    games = games.select(
        "competition", "game_id",
        F.transform("r", lambda s: s["o"]).alias("o"),
        F.transform("r", lambda s: s["d"]).alias("d"),
        F.flatten(F.transform("r", lambda s: s["fx"])).alias("fx"),
        F.transform("r", lambda s: s["y"]).alias("y"),
        F.transform("r", lambda s: s["v"]).alias("v"),
    ).repartitionByRange(parts, "competition", "o", "d", "game_id").sortWithinPartitions("competition", "o", "d")
    games = games.mapInPandas(_packed, PACK_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    games.count()
    return games


class PassRunner:
    """Runs passes over the persisted games for many competitions and candidates."""

    def __init__(self, spark: SparkSession, games: DataFrame, designs: dict[str, Design],
                 use_game: bool, max_y: int, family: str | None = None):
        self.spark = spark
        self.games = games
        self.designs = designs
        self.use_game = use_game
        self.family = family
        self.lfact = log_factorial_table(max(0, max_y))
        self.passes = 0

    def _state(self, cands: dict[str, list[Candidate]], joint: bool = False, spread: bool = False) -> dict:
        st = {}
        for comp, lst in cands.items():
            dz = self.designs[comp]
            st[comp] = {
                "competition": comp, "p": dz.p, "n": dz.n, "n_o": dz.n_o, "joint": joint, "spread": spread,
                "use_game": self.use_game, "lfact": self.lfact, "family": self.family,
                "slice": max(1, min(16, SOLVE_SIZE // (dz.n + 1) ** 2)),
                "beta": np.array([c.beta for c in lst]), "sd": np.array([c.sd for c in lst], dtype=float),
                "uo": np.array([c.uo for c in lst]), "ud": np.array([c.ud for c in lst]),
                "extra": np.array([c.extra.get("family", (0.0, 1.0)) for c in lst], dtype=float),
            }
        return st

    def run(self, cands: dict[str, list[Candidate]], joint: bool = False, spread: bool = False) -> dict[tuple[str, int], tuple]:
        """One pass: per (competition, candidate) the row of ``team_steps``."""
        bstate = self.spark.sparkContext.broadcast(self._state(cands, joint, spread))

        def summed(batches):
            for pdf in batches:
                for row in pdf.itertuples():
                    st = bstate.value[row.competition]
                    for part, lo in enumerate(range(0, len(st["beta"]), st["slice"])):
                        sums, scal = design_sums(row, st, slice(lo, lo + st["slice"]))
                        yield pd.DataFrame({"competition": [row.competition], "part": [part], "width": [row.width], "designs": [row.designs],
                                            "sums": [sums.tobytes()], "scalars": [scal.tobytes()]})

        def solved(pdf):
            st = bstate.value[pdf["competition"].iloc[0]]
            lo = int(pdf["part"].iloc[0]) * st["slice"]
            steps = pd.DataFrame(team_steps(st, slice(lo, lo + st["slice"]), pdf.itertuples()),
                                 columns=["competition", "k", "step", "dev", "loglik", "low", "high", "spread"])
            return steps.assign(step=steps["step"].map(np.ndarray.tobytes))

        tasks = min(2 * self.spark.sparkContext.defaultParallelism, sum(map(len, cands.values())))
        out = (self.games.where(F.col("competition").isin(list(cands))).drop("game_ids")
               .mapInPandas(summed, PASS_SCHEMA).repartition(tasks, "competition", "part")
               .groupBy("competition", "part").applyInPandas(solved, STEP_SCHEMA).toPandas())
        bstate.unpersist()
        self.passes += 1
        out["step"] = out["step"].map(np.frombuffer)
        return {(row.competition, row.k): row for row in out.itertuples()}

    def game_modes(self, cands: dict[str, Candidate]) -> DataFrame:
        """Conditional modes of the game effects (log scale), as a distributed table."""
        bstate = self.spark.sparkContext.broadcast(
            self._state({c: [v] for c, v in cands.items()}))

        def modes(batches):
            for pdf in batches:
                for row in pdf.itertuples():
                    st = bstate.value[row.competition]
                    designs, design_of, y, v = _unpacked(row)
                    a = _predictors(st, slice(0, 1), designs)[:, design_of]
                    u = _solve_games(a, y, v, st["sd"][:, 2], _family(st, slice(0, 1)))
                    yield pd.DataFrame({"competition": row.competition, "game_id": row.game_ids, "mode": st["sd"][0, 2] * u[0]})

        return self.games.where(F.col("competition").isin(list(cands))).mapInPandas(modes, MODE_SCHEMA)
