"""The Poisson mixed fit against a dense, brute-force Laplace objective in NumPy.

The brute force keeps every random effect (teams and games) in one dense vector,
finds the conditional mode by Newton's method and takes the full log-determinant,
so it shares no code with the distributed fit. At the fitted parameters its value
must equal the fit's objective, and its gradient must vanish.
"""

from __future__ import annotations

import numpy as np
import pytest

from ovalrank.models.poisson_mixed import fit_poisson_mixed


def _synthetic(seed=7, teams=8, games=70):
    rng = np.random.default_rng(seed)
    off = rng.normal(0, 0.25, teams)
    dfn = rng.normal(0, 0.2, teams)
    gam = rng.normal(0, 0.15, games)
    rows = []
    for g in range(games):
        h, a = rng.choice(teams, 2, replace=False)
        w = int(rng.integers(1, 3))
        for team, opp, field in ((h, a, "offense_home"), (a, h, "defense_home")):
            eta = 3.0 + (0.1 if field == "offense_home" else 0.0) + off[team] + dfn[opp] + gam[g]
            y = float(rng.poisson(np.exp(eta)))
            rows.append(("c", f"g{g}", field, f"T{team}", f"T{opp}", y, float(w)))
    return rows


def _dense_laplace(rows, beta, sd):
    teams = sorted({r[3] for r in rows} | {r[4] for r in rows})
    ti = {t: i for i, t in enumerate(teams)}
    games = sorted({r[1] for r in rows})
    gi = {g: i for i, g in enumerate(games)}
    T, G = len(teams), len(games)
    n = 2 * T + G
    Z = np.zeros((len(rows), n))
    X = np.zeros((len(rows), 2))
    y = np.array([r[5] for r in rows])
    v = np.array([r[6] for r in rows])
    for i, r in enumerate(rows):
        X[i] = [1.0, 1.0 if r[2] == "offense_home" else 0.0]
        Z[i, ti[r[3]]] = sd[0]
        Z[i, T + ti[r[4]]] = sd[1]
        Z[i, 2 * T + gi[r[1]]] = sd[2]
    u = np.zeros(n)
    for _ in range(100):
        mu = np.exp(X @ beta + Z @ u)
        g = Z.T @ (v * (mu - y)) + u
        H = Z.T @ (Z * (v * mu)[:, None]) + np.eye(n)
        step = np.linalg.solve(H, g)
        u -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    eta = X @ beta + Z @ u
    mu = np.exp(eta)
    H = Z.T @ (Z * (v * mu)[:, None]) + np.eye(n)
    half = np.sum(v * (mu - y * eta)) + 0.5 * u @ u
    return 2 * half + np.linalg.slogdet(H)[1]


@pytest.fixture(scope="module")
def fitted(spark):
    rows = _synthetic()
    frame = spark.createDataFrame(
        rows, "competition string, game_id string, field string, team string, opponent string,"
              " gs double, weight double")
    comps = spark.createDataFrame([("c", "defense_home")], "competition string, baseline_field string")
    return rows, fit_poisson_mixed(spark, frame, comps)


def test_objective_matches_dense_laplace(fitted):
    rows, fit = fitted
    c = fit.params["c"]
    dense = _dense_laplace(rows, c.beta, np.abs(c.sd))
    assert fit.stats["c"]["converged"]
    assert abs(dense - fit.stats["c"]["laplace_deviance"]) < 1e-6


def test_fitted_parameters_are_stationary(fitted):
    """A Newton step on the dense objective from the fit moves no parameter by 1e-4."""
    rows, fit = fitted
    c = fit.params["c"]
    psi = np.concatenate([c.beta, c.sd])

    def f(p):
        return _dense_laplace(rows, p[:2], p[2:])

    h = 1e-4
    n = len(psi)
    grad = np.zeros(n)
    hess = np.zeros((n, n))
    for i in range(n):
        ei = np.eye(n)[i] * h
        grad[i] = (f(psi + ei) - f(psi - ei)) / (2 * h)
        for j in range(n):
            ej = np.eye(n)[j] * h
            hess[i, j] = (f(psi + ei + ej) - f(psi + ei - ej) - f(psi - ei + ej)
                          + f(psi - ei - ej)) / (4 * h * h)
    step = np.linalg.solve(hess, grad)
    assert np.max(np.abs(step)) < 1e-4, step


def test_modes_follow_the_sign_of_the_sd(fitted):
    _, fit = fitted
    c = fit.params["c"]
    co = {(r.factor, r.level): r.estimate for r in fit.coefficients(with_games=False).collect()}
    dz = fit.designs["c"]
    assert abs(co[("offense", dz.offense[0])] - c.sd[0] * c.uo[0]) < 1e-12
    assert co[("defense", "defense")] >= 0


def test_coefficient_table_shape(fitted):
    _, fit = fitted
    co = fit.coefficients()
    kinds = {(r.factor, r.type) for r in co.select("factor", "type").distinct().collect()}
    assert ("(Intercept)", "fixed") in kinds and ("fieldoffense_home", "fixed") in kinds
    assert {("offense", "random"), ("defense", "random"), ("game_id", "random")} <= kinds
    assert {("offense", "sd"), ("defense", "sd"), ("game_id", "sd")} <= kinds
    assert co.where("factor = 'game_id' and type = 'random'").count() == 70


def _dense_glm(rows):
    """Weighted Poisson maximum likelihood by dense Newton, baselines dropped."""
    offs = sorted({r[3] for r in rows})
    defs = sorted({r[4] for r in rows})
    cols = ["(Intercept)", "fieldoffense_home"] + [("o", t) for t in offs[1:]] + [("d", t) for t in defs[1:]]
    X = np.zeros((len(rows), len(cols)))
    for i, r in enumerate(rows):
        X[i, 0] = 1
        X[i, 1] = 1.0 if r[2] == "offense_home" else 0.0
        if r[3] != offs[0]:
            X[i, cols.index(("o", r[3]))] = 1
        if r[4] != defs[0]:
            X[i, cols.index(("d", r[4]))] = 1
    y = np.array([r[5] for r in rows])
    v = np.array([r[6] for r in rows])
    b = np.zeros(len(cols))
    b[0] = np.log(y.mean())
    for _ in range(100):
        mu = np.exp(X @ b)
        step = np.linalg.solve(X.T @ (X * (v * mu)[:, None]), X.T @ (v * (y - mu)))
        b += step
        if np.max(np.abs(step)) < 1e-13:
            break
    return dict(zip(cols, b))


def test_fixed_effects_fit_matches_dense_glm(spark):
    from ovalrank.models.poisson_mixed import fit_poisson_fixed

    rows = _synthetic(seed=3)
    frame = spark.createDataFrame(
        rows, "competition string, game_id string, field string, team string, opponent string,"
              " gs double, weight double")
    # A second competition where one team never scores: no finite maximum.
    bad = [("z", "g1", "offense_home", "A", "B", 0.0, 1.0), ("z", "g1", "defense_home", "B", "A", 3.0, 1.0),
           ("z", "g2", "offense_home", "A", "C", 0.0, 1.0), ("z", "g2", "defense_home", "C", "A", 2.0, 1.0),
           ("z", "g3", "offense_home", "B", "C", 4.0, 1.0), ("z", "g3", "defense_home", "C", "B", 1.0, 1.0)]
    frame = frame.unionByName(spark.createDataFrame(bad, frame.schema))
    comps = spark.createDataFrame([("c", "defense_home"), ("z", "defense_home")],
                                  "competition string, baseline_field string")
    table, status = fit_poisson_fixed(spark, frame, comps)
    assert status["c"] == "converged" and status["z"] != "converged"
    got = {(r.factor, r.level): r.estimate for r in table.collect()}
    assert not any(k for k in got if k[0] not in ("(Intercept)", "fieldoffense_home", "offense", "defense"))
    ref = _dense_glm(rows)
    for key, val in ref.items():
        k = (key, key) if isinstance(key, str) else (("offense" if key[0] == "o" else "defense"), key[1])
        assert abs(got[k] - val) <= 1e-6 * max(1.0, abs(val)), (k, got[k], val)
    assert len(got) == len(ref)


def _dense_zero_inflated(rows, psi):
    """Dense Laplace objective of the zero-inflated negative binomial; psi = (beta, sds, pz, alpha)."""
    from math import lgamma

    beta, sd, pz, alpha = psi[:2], psi[2:5], psi[5], psi[6]
    teams, games = sorted({r[3] for r in rows}), sorted({r[1] for r in rows})
    n = 2 * len(teams) + len(games)
    X, Z = np.zeros((len(rows), 2)), np.zeros((len(rows), n))
    y, v = np.array([r[5] for r in rows]), np.array([r[6] for r in rows])
    for i, r in enumerate(rows):
        X[i] = [1.0, float(r[2] == "offense_home")]
        Z[i, teams.index(r[3])], Z[i, len(teams) + teams.index(r[4])] = sd[0], sd[1]
        Z[i, 2 * len(teams) + games.index(r[1])] = sd[2]
    r = 1 / alpha
    known = np.array([lgamma(k + r) - lgamma(r) - lgamma(k + 1) for k in y])

    def loglik(eta):
        mu = np.exp(eta)
        count = known + r * np.log(r / (r + mu)) + y * np.log(mu / (r + mu))
        return np.where(y == 0, np.log(pz + (1 - pz) * np.exp(count)), np.log(1 - pz) + count)

    u, h = np.zeros(n), 1e-4
    for _ in range(60):
        eta = X @ beta + Z @ u
        slope = (loglik(eta + h) - loglik(eta - h)) / (2 * h)
        curve = -(loglik(eta + h) - 2 * loglik(eta) + loglik(eta - h)) / h ** 2
        H = Z.T @ (Z * (v * np.maximum(curve, 0))[:, None]) + np.eye(n)
        step = np.linalg.solve(H, u - Z.T @ (v * slope))
        u -= step
        if np.max(np.abs(step)) < 1e-9:
            break
    return -2 * np.sum(v * loglik(X @ beta + Z @ u)) + u @ u + np.linalg.slogdet(H)[1]


def test_zero_inflated_fit_reaches_the_dense_maximum(spark):
    """Made-up scores with extra zeros and spread; and plain Poisson scores, where both limits are 0."""
    rng = np.random.default_rng(3)
    plain = [r for r in _synthetic(games=120)]
    spread = [(*r[:5], 0.0 if rng.random() < 0.1 else float(rng.poisson(r[5] * rng.gamma(5, 1 / 5))), r[6]) for r in plain]
    frame = spark.createDataFrame([("z", *r[1:]) for r in spread] + plain, "competition string, game_id string, field string,"
                                  " team string, opponent string, gs double, weight double")
    comps = spark.createDataFrame([("c", "defense_home"), ("z", "defense_home")], "competition string, baseline_field string")
    fit = fit_poisson_mixed(spark, frame, comps, family="zinb")
    assert fit.stats["z"]["converged"] and fit.stats["c"]["converged"]
    assert max(s["iterations"] for s in fit.stats.values()) <= 4
    assert fit.params["c"].extra["family"] == pytest.approx((0, 0), abs=2e-3)
    found = fit.params["z"]
    psi = np.array([*found.beta, *np.abs(found.sd), *found.extra["family"]])
    assert 0.05 < psi[5] < 0.2 and 0.1 < psi[6] < 0.4
    best = _dense_zero_inflated(spread, psi)
    assert best == pytest.approx(fit.stats["z"]["laplace_deviance"], abs=1e-2)
    for i, move in enumerate([0.02, 0.02, 0.03, 0.03, 0.03, 0.01, 0.02]):
        for sign in (1, -1):
            other = psi.copy()
            other[i] = max(other[i] + sign * move, 1e-4) if i > 1 else other[i] + sign * move
            assert _dense_zero_inflated(spread, other) > best - 1e-3


def test_a_pass_sums_games_of_the_same_sides(spark):
    """What a pass hands on follows the pairs of teams, not the games; games may have any number of rows."""
    from ovalrank.models.engine import Candidate, PassRunner, build_games, design_sums
    from ovalrank.models.poisson_mixed import build_designs

    rows = _synthetic(teams=4, games=900)
    rows = [r for i, r in enumerate(rows) if i % 50] + [("c", "g7", "offense_home", "T0", "T3", 9.0, 1.0)]
    frame = spark.createDataFrame(rows, "competition string, game_id string, field string, team string, opponent string,"
                                        " gs double, weight double")
    comps = spark.createDataFrame([("c", "defense_home")], "competition string, baseline_field string")
    designs = build_designs(frame, comps, [])
    games = build_games(frame, designs, [], spark, 4000)
    beta, sd = np.array([3.0, 0.1]), np.array([0.2, 0.3, 0.25])
    runner = PassRunner(spark, games, designs, True, 1000)
    at = Candidate(beta, sd, np.zeros(4), np.zeros(4))
    for _ in range(12):
        found = runner.run({"c": [at]})["c", 0]
        at.uo, at.ud = at.uo - found.step[:4], at.ud - found.step[4:]
    assert found.dev == pytest.approx(_dense_laplace(rows, beta, sd), abs=1e-6)
    state = runner._state({"c": [at]})["c"]
    packed = games.toPandas()
    widths = {r.width: design_sums(r, state, slice(0, 1))[0].shape[2] for r in packed.itertuples()}
    assert widths[2] <= 12 and set(widths) >= {1, 2, 3}


def test_fixed_effects_fit_works_over_pairs_of_teams(spark, monkeypatch):
    """Ten times the games between the same teams leave the fit with as many rows as before, and the same estimates."""
    from ovalrank.models import poisson_mixed

    seen, build = [], poisson_mixed.build_games

    def counted(frame, *args):
        seen.append(frame.count())
        return build(frame, *args)

    monkeypatch.setattr(poisson_mixed, "build_games", counted)
    rows = _synthetic(seed=5, teams=5)
    more = [(r[0], f"{r[1]}-{i}", *r[2:]) for r in rows for i in range(10)]
    comps = spark.createDataFrame([("c", "defense_home")], "competition string, baseline_field string")
    found = []
    for part in (rows, more):
        frame = spark.createDataFrame(part, "competition string, game_id string, field string, team string, opponent string,"
                                            " gs double, weight double")
        table, _ = poisson_mixed.fit_poisson_fixed(spark, frame, comps)
        found.append({(r.factor, r.level): r.estimate for r in table.collect()})
    assert seen[0] == seen[1] <= 40
    assert found[0] == pytest.approx(found[1], abs=1e-8) and len(found[0]) == 10


def test_first_stage_ends_close_to_the_maximum(spark, fitted):
    """Few costly steps are left, since the sds have followed the spread of the effects before."""
    rows, fit = fitted
    assert fit.stats["c"]["converged"]
    assert fit.stats["c"]["iterations"] <= 4
    found = fit.runner.run({"c": [fit.params["c"]]}, joint=True, spread=True)["c", 0]
    assert np.allclose(found.spread, 1.0, atol=0.1)
