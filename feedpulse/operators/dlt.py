"""Damped local trend (DLT) model with additive seasonality -- the per-series kernel.

Model, for hour ``t`` with global slope ``g``, damping ``theta``, period ``m`` and
regression term ``r(t) = x(t) . beta``::

    pred(t) = g*t + l(t-1) + theta*b(t-1) + s(t) + r(t)
    l(t)    = rl*(y(t) - g*t - s(t) - r(t)) + (1 - rl)*(l(t-1) + theta*b(t-1))
    b(t)    = rb*(l(t) - l(t-1)) + (1 - rb)*theta*b(t-1)
    s(t+m)  = rs*(y(t) - g*t - l(t) - r(t)) + (1 - rs)*s(t)

with Student-t noise (5 degrees of freedom). For fixed smoothing weights
``(rl, rb, rs)`` the one-step errors are affine in the initial level, slope and
seasonal states, in ``g`` and in ``beta``. The fit therefore runs the recursion
once per unit input (all weight candidates at once, vectorised) and solves the
linear part by penalised least squares. Weights are ranked by their multi-step
error: from the start of each of the last three weeks' days, the states forecast
the next day without updates, which is also affine in the parameters. One-step
error alone rewards a level that chases every hour, whose last value then
biases a whole week of forecasts. The best weights are refined by iteratively reweighted least
squares for the Student-t likelihood (a maximum a posteriori fit under the
coefficient priors). The estimates follow the model
above; they are not bit-identical to any particular MCMC or Stan-based library.

This module is plain NumPy; Spark calls it once per (series, model, fold) group.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass, field

import numpy as np

# Candidate smoothing weights searched for every fit.
LEVEL_WEIGHTS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 0.7)
SLOPE_WEIGHTS = (0.001, 0.01, 0.1, 0.3)
SEASON_WEIGHTS = (0.01, 0.05, 0.1, 0.2, 0.4)
NU = 5.0
# Smoothing weights are chosen by their errors of forecasting VALIDATION_LEAD hours
# ahead from the start of each of the last VALIDATION_ORIGINS periods (days) of training.
VALIDATION_ORIGINS = 21
VALIDATION_LEAD = 24


@dataclass(frozen=True)
class DltConfig:
    """One model configuration.

    ``penalty`` shrinks regression coefficients: 'fixed_ridge' uses a normal prior
    with the scale ``sd(y) / sd(x)``, 'auto_ridge' picks that scale by generalised
    cross-validation, 'lasso' uses a Laplace prior of the same scale, None no
    shrinkage. ``prior_sd`` replaces the scale by a fixed normal prior ``N(0,
    prior_sd)`` and ``sign='+'`` constrains the coefficients to be >= 0.
    """

    name: str
    damped_factor: float = 0.8
    regressors: tuple = ()
    penalty: str | None = "fixed_ridge"
    prior_sd: float | None = None
    sign: str = "free"
    period: int = 24


@dataclass
class DltFit:
    config: DltConfig
    n: int
    level_smoothing: float
    slope_smoothing: float
    seasonality_smoothing: float
    params: np.ndarray
    coefficients: np.ndarray
    sigma: float
    loglik: float
    k: int
    fitted: np.ndarray
    level: float
    slope: float
    season: np.ndarray = field(repr=False)


def _run(z: np.ndarray, init_level: np.ndarray, init_slope: np.ndarray, init_season: np.ndarray,
         theta: float, rl: np.ndarray, rb: np.ndarray, rs: np.ndarray, origins=(), lead: int = 0):
    """Run the recursion for arrays of inputs; returns one-step errors and final states.

    ``z`` is ``(n, K)``; states are ``(C, K)`` / ``(C, K, m)``; weights ``(C, 1)``.
    With ``origins`` it also returns the errors of forecasting ``lead`` steps from
    each origin with the states held there (no updates), shaped
    ``(C, len(origins) * lead, K)``; like the one-step errors they are affine in
    the inputs.
    """
    n = z.shape[0]
    level, slope = init_level.copy(), init_slope.copy()
    # seasons stored as (m, C, K) so the state of one slot is contiguous
    season = np.ascontiguousarray(np.moveaxis(init_season, -1, 0))
    m = season.shape[0]
    errors = np.empty((n, level.shape[0], level.shape[1]))
    slots = {o: i for i, o in enumerate(origins)}
    ahead = np.empty((len(slots) * lead, level.shape[0], level.shape[1]))
    damps = theta * np.cumsum(theta ** np.arange(lead))
    keep_l, keep_b, keep_s = 1.0 - rl, (1.0 - rb) * theta, 1.0 - rs
    for t in range(n):
        if t in slots:
            base = slots[t] * lead
            for h in range(lead):
                ahead[base + h] = z[t + h] - level - damps[h] * slope - season[(t + h) % m]
        s = season[t % m]
        carried = level + theta * slope
        zt = z[t]
        errors[t] = zt - carried - s
        new_level = rl * (zt - s) + keep_l * carried
        slope = rb * (new_level - level) + keep_b * slope
        season[t % m] = rs * (zt - new_level) + keep_s * s
        level = new_level
    return np.moveaxis(errors, 0, 1), level, slope, np.moveaxis(season, 0, -1), np.moveaxis(ahead, 0, 1)


def _design(y: np.ndarray, x: np.ndarray, m: int):
    """Unit inputs: column 0 the data, then level, slope, m seasons, global slope, regressors."""
    n = len(y)
    r = x.shape[1]
    k = 1 + 2 + m + 1 + r
    z = np.zeros((n, k))
    z[:, 0] = y
    z[:, 3 + m] = -np.arange(n, dtype=float)
    if r:
        z[:, 4 + m:] = -x
    l0 = np.zeros(k)
    b0 = np.zeros(k)
    s0 = np.zeros((k, m))
    l0[1] = 1.0
    b0[2] = 1.0
    for j in range(m):
        s0[3 + j, j] = 1.0
    return z, l0, b0, s0


def validation_origins(n: int, m: int, lead: int) -> list[int]:
    """Start hours of the forecasts that rank the smoothing weights: one per
    period, the last ``lead`` hours before the end, up to ``VALIDATION_ORIGINS``
    of them, leaving at least two periods before the first so the seasonal
    states have been updated."""
    out = []
    o = n - lead
    while o >= 2 * m and len(out) < VALIDATION_ORIGINS:
        out.append(o)
        o -= m
    return sorted(out)


def _t_loglik(e: np.ndarray, sigma: float) -> float:
    c = math.lgamma((NU + 1) / 2) - math.lgamma(NU / 2) - 0.5 * math.log(NU * math.pi) - math.log(sigma)
    return float(np.sum(c - (NU + 1) / 2 * np.log1p((e / sigma) ** 2 / NU)))


def _solve(a: np.ndarray, e0: np.ndarray, w: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """argmin_p sum w (e0 + a p)^2 + sum ridge p^2, with column scaling."""
    scale = np.sqrt(np.maximum((a * a).sum(axis=0), 1e-12))
    a_s = a / scale
    aw = a_s * w[:, None]
    g = aw.T @ a_s + np.diag(ridge / scale**2) + 1e-9 * np.eye(a.shape[1])
    h = aw.T @ e0
    return -np.linalg.solve(g, h) / scale


def fit_dlt(y, x=None, config: DltConfig = DltConfig("dlt"), hour0: int = 0) -> DltFit:
    """Fit the model to ``y`` (hourly values, gaps already filled) and regressors ``x``."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    m = config.period
    x = np.zeros((n, 0)) if x is None or len(config.regressors) == 0 else np.asarray(x, dtype=float).reshape(n, -1)
    r = x.shape[1]
    z, l0, b0, s0 = _design(y, x, m)
    grid = np.array([(a, b, c) for a in LEVEL_WEIGHTS for b in SLOPE_WEIGHTS for c in SEASON_WEIGHTS])
    cands = grid.shape[0]
    theta = config.damped_factor
    lead = min(VALIDATION_LEAD, max(n // 4, m))
    origins = validation_origins(n, m, lead)
    run = _run(
        z,
        np.tile(l0, (cands, 1)),
        np.tile(b0, (cands, 1)),
        np.tile(s0, (cands, 1, 1)),
        theta,
        grid[:, :1],
        grid[:, 1:2],
        grid[:, 2:3],
        origins=origins,
        lead=lead,
    )
    errors = run[0]
    e0 = errors[:, :, 0]
    a = errors[:, :, 1:]
    if origins:
        ahead = run[4]
        v0, va = ahead[:, :, 0], ahead[:, :, 1:]
    else:
        v0, va = e0, a

    def multi_step_sse(c: int, p: np.ndarray) -> float:
        e = v0[c] + va[c] @ p
        return float(e @ e)

    p_count = a.shape[2]
    beta_idx = np.arange(p_count - r, p_count)

    y_sd = float(np.std(y)) or 1.0
    x_sd = np.std(x, axis=0) if r else np.zeros(0)
    x_sd = np.where(x_sd > 0, x_sd, 1.0)
    base_scale = y_sd / x_sd

    def ridge_for(sigma2: float, tau: np.ndarray, beta: np.ndarray | None = None) -> np.ndarray:
        ridge = np.zeros(p_count)
        if r == 0:
            return ridge
        if config.penalty == "lasso" and config.prior_sd is None:
            b = np.abs(beta) if beta is not None else tau
            ridge[beta_idx] = sigma2 / (tau * np.maximum(b, 1e-6 * tau))
        elif config.penalty is not None or config.prior_sd is not None:
            ridge[beta_idx] = sigma2 / tau**2
        return ridge

    tau = np.full(r, config.prior_sd) if config.prior_sd is not None else base_scale.copy()

    # Pass 1: least squares for every weight candidate at once.
    a_t = np.swapaxes(a, 1, 2)
    ata = a_t @ a
    ate = (a_t @ e0[:, :, None])[:, :, 0]
    ete = (e0 * e0).sum(axis=1)
    sse = np.empty(cands)
    held = np.empty(cands)
    for c in range(cands):
        scale = np.sqrt(np.maximum(np.diag(ata[c]), 1e-12))
        g = ata[c] / np.outer(scale, scale) + 1e-9 * np.eye(p_count)
        sigma2 = max(ete[c] / n, 1e-12)
        g = g + np.diag(ridge_for(sigma2, tau) / scale**2)
        p = -np.linalg.solve(g, ate[c] / scale) / scale
        sse[c] = ete[c] + 2 * p @ ate[c] + p @ ata[c] @ p
        held[c] = multi_step_sse(c, p)
    best = np.argsort(held)[:3]

    # Pass 2: Student-t reweighting on the best candidates.
    chosen = None
    for c in best:
        ac, ec = a[c], e0[c]
        w = np.ones(n)
        sigma = math.sqrt(max(sse[c] / n, 1e-12))
        p = np.zeros(p_count)
        fixed_zero = np.zeros(p_count, dtype=bool)
        if config.penalty == "auto_ridge" and r and config.prior_sd is None:
            tau = _gcv_scale(ac, ec, base_scale, beta_idx, sigma)
        for _ in range(8):
            ridge = ridge_for(sigma**2, tau, p[beta_idx] if r else None)
            ridge[fixed_zero] = 1e12
            p = _solve(ac, ec, w, ridge)
            if config.sign == "+" and r:
                neg = np.zeros(p_count, dtype=bool)
                neg[beta_idx] = p[beta_idx] < 0
                if neg.any():
                    fixed_zero |= neg
                    ridge[fixed_zero] = 1e12
                    p = _solve(ac, ec, w, ridge)
                    p[fixed_zero] = 0.0
            e = ec + ac @ p
            sigma = math.sqrt(max(float(np.sum(w * e * e) / n), 1e-12))
            w = (NU + 1) / (NU + (e / sigma) ** 2)
        e = ec + ac @ p
        ll = _t_loglik(e, sigma)
        score = multi_step_sse(c, p)
        if chosen is None or score < chosen[0]:
            chosen = (score, c, p, sigma, ll)
    _, c, p, sigma, ll = chosen
    rl, rb, rs = grid[c]
    coef = p[beta_idx] if r else np.zeros(0)
    if config.sign == "+":
        coef = np.maximum(coef, 0.0)
    # Final states and in-sample one-step predictions with the chosen parameters.
    level, slope, season = p[0], p[1], p[2 : 2 + m].copy()
    g = p[2 + m]
    reg = x @ coef if r else np.zeros(n)
    fitted = np.empty(n)
    for t in range(n):
        j = t % m
        carried = level + theta * slope
        fitted[t] = g * t + carried + season[j] + reg[t]
        zt = y[t] - g * t - reg[t]
        new_level = rl * (zt - season[j]) + (1 - rl) * carried
        slope = rb * (new_level - level) + (1 - rb) * theta * slope
        season[j] = rs * (zt - new_level) + (1 - rs) * season[j]
        level = new_level
    k = 3 + p_count + 1
    return DltFit(config, n, float(rl), float(rb), float(rs), p, coef, sigma, ll, k, fitted, level, slope, season)


def _gcv_scale(a: np.ndarray, e0: np.ndarray, base: np.ndarray, beta_idx: np.ndarray, sigma: float) -> np.ndarray:
    """Prior scale of the coefficients chosen by generalised cross-validation."""
    n = len(e0)
    best = None
    for f in (0.01, 0.1, 1.0, 10.0, 100.0):
        tau = base * f
        ridge = np.zeros(a.shape[1])
        ridge[beta_idx] = sigma**2 / tau**2
        scale = np.sqrt(np.maximum((a * a).sum(axis=0), 1e-12))
        a_s = a / scale
        g = a_s.T @ a_s + np.diag(ridge / scale**2) + 1e-9 * np.eye(a.shape[1])
        p = -np.linalg.solve(g, a_s.T @ e0) / scale
        dof = float(np.trace(np.linalg.solve(g, a_s.T @ a_s)))
        e = e0 + a @ p
        score = n * float(e @ e) / max(n - dof, 1.0) ** 2
        if best is None or score < best[0]:
            best = (score, tau)
    return best[1]


def seasonality_by_hour(fit: DltFit, hour0: int) -> list[float]:
    """Final seasonal terms in hour-of-day order, for a 24-hour period."""
    m = fit.config.period
    t_next = fit.n
    out = []
    for h in range(m):
        # the state used at future time t is season[t % m]; hour of day of t is (hour0 + t) % m
        t = t_next + ((h - hour0 - t_next) % m)
        out.append(float(fit.season[t % m]))
    return out


def forecast(fit: DltFit, x_future=None, horizon: int | None = None, draws: int = 1000, seed: int = 0, lower_q: float = 0.05, upper_q: float = 0.95):
    """Point forecast, components and a predictive band from simulated paths.

    Each path adds Student-t noise at every step and feeds it back through the
    state updates, so the band widens with the horizon. The point forecast is
    the noise-free path; the band is widened if needed to contain it.
    """
    cfg = fit.config
    m = cfg.period
    r = len(fit.coefficients)
    if x_future is None or r == 0:
        h = horizon if horizon is not None else (0 if x_future is None else len(x_future))
        reg = np.zeros(h)
    else:
        x_future = np.asarray(x_future, dtype=float).reshape(-1, r)
        h = len(x_future)
        reg = x_future @ fit.coefficients
    theta = cfg.damped_factor
    g = fit.params[2 + m]
    rl, rb, rs = fit.level_smoothing, fit.slope_smoothing, fit.seasonality_smoothing
    trend = np.empty(h)
    seas = np.empty(h)
    level, slope = fit.level, fit.slope
    for i in range(h):
        t = fit.n + i
        trend[i] = g * t + level + theta * slope
        seas[i] = fit.season[t % m]
        level, slope = level + theta * slope, theta * slope
    pred = trend + seas + reg
    if draws <= 0 or h == 0:
        return pred, pred.copy(), pred.copy(), trend, seas, reg
    rng = np.random.default_rng(seed)
    lv = np.full(draws, fit.level)
    sl = np.full(draws, fit.slope)
    se = np.tile(fit.season, (draws, 1))
    paths = np.empty((draws, h))
    for i in range(h):
        t = fit.n + i
        j = t % m
        base = g * t + reg[i]
        carried = lv + theta * sl
        yv = base + carried + se[:, j] + fit.sigma * rng.standard_t(NU, draws)
        paths[:, i] = yv
        zt = yv - base
        new_level = rl * (zt - se[:, j]) + (1 - rl) * carried
        sl = rb * (new_level - lv) + (1 - rb) * theta * sl
        se[:, j] = rs * (zt - new_level) + (1 - rs) * se[:, j]
        lv = new_level
    lower = np.minimum(np.quantile(paths, lower_q, axis=0), pred)
    upper = np.maximum(np.quantile(paths, upper_q, axis=0), pred)
    return pred, lower, upper, trend, seas, reg


def stable_seed(*parts) -> int:
    """A seed that depends only on the group's key, not on where it runs."""
    return zlib.crc32("|".join(str(p) for p in parts).encode())
