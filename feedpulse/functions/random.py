"""Repeatable random draws keyed by the data, not by the partitioning.

``rand(seed)`` depends on how rows are spread over tasks. Here every draw is a
hash of ``(seed, salt, key columns)``, so the same seed gives the same numbers on
any cluster layout, retry or partition count. Each kind of draw uses its own salt.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_TWO_53 = float(2**53)


def hash_uniform(seed: int, salt: str, *keys: str | Column) -> Column:
    """A uniform double in (0, 1) from the 53 high bits of ``xxhash64``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def _log_choose(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(a + 1) - math.lgamma(b + 1) - math.lgamma(a - b + 1) for a, b in zip(n.tolist(), k.tolist())], dtype=np.float64)


def binomial_from_uniform_np(n: np.ndarray, p: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Binomial(n, p) draws by inverting the CDF at ``u``, exact at every size.

    The draw uses the smaller of ``p`` and ``1 - p`` and mirrors the result. The CDF
    is summed by a vectorised pmf recursion. It starts ten standard deviations below
    the mean, where the CDF is still below the resolution of ``u``.
    """
    n = np.asarray(n, dtype=np.int64)
    p = np.clip(np.nan_to_num(np.asarray(p, dtype=np.float64), nan=0.0), 0.0, 1.0)
    u = np.asarray(u, dtype=np.float64)
    flip = p > 0.5
    q = np.where(flip, 1.0 - p, p)
    out = np.zeros(n.shape, dtype=np.int64)
    drawn = (n > 0) & (q > 0)
    if drawn.any():
        nd, qd, ud = n[drawn], q[drawn], u[drawn]
        k = np.maximum(0, np.floor(nd * qd - 10 * np.sqrt(nd * qd * (1 - qd)))).astype(np.int64)
        log_pmf = k * np.log(qd) + (nd - k) * np.log1p(-qd)
        late = k > 0
        log_pmf[late] += _log_choose(nd[late], k[late])
        pmf = np.exp(log_pmf)
        cdf = pmf.copy()
        odds = qd / (1.0 - qd)
        active = (ud > cdf) & (k < nd)
        while active.any():
            idx = np.nonzero(active)[0]
            pmf[idx] *= (nd[idx] - k[idx]) / (k[idx] + 1.0) * odds[idx]
            k[idx] += 1
            cdf[idx] += pmf[idx]
            # Past the mean, a term too small to change the sum ends the search.
            active[idx] = (ud[idx] > cdf[idx]) & (k[idx] < nd[idx]) & ((k[idx] < nd[idx] * qd[idx]) | (pmf[idx] > 1e-18))
        out[drawn] = k
    return np.where(flip, n - out, out)


@functools.lru_cache(maxsize=20_000)
def _binomial_shares(n: int, p: float) -> tuple[int, np.ndarray]:
    """``k`` and the chances of ``k, k + 1, ...`` successes, without those too small to change a sum of 1."""
    if p in (0.0, 1.0):
        return int(n * p), np.ones(1)
    k = np.arange(n)
    logs = n * math.log1p(-p) + np.r_[0.0, np.cumsum(np.log((n - k) / (k + 1)) + math.log(p) - math.log1p(-p))]
    kept = np.flatnonzero(logs > -45)
    shares = np.exp(logs[kept])
    return int(kept[0]), shares / shares.sum()


def binomial_counts(rng: np.random.Generator, n: np.ndarray, p: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How many draws gave 0, 1, 2, ... if each Binomial(n, p) is drawn ``times`` times.

    Few draws are made one by one. For many of one kind, the number of draws with each result is
    drawn instead, so the time depends on the kinds and not on the number of draws.
    """
    many = times > 100
    out = np.bincount(rng.binomial(np.repeat(n[~many], times[~many]), np.repeat(p[~many], times[~many])), minlength=int(n.max(initial=0)) + 1)
    for own_n, own_p, own_times in zip(n[many].tolist(), p[many].tolist(), times[many].tolist()):
        first, shares = _binomial_shares(own_n, own_p)
        out[first : first + len(shares)] += rng.multinomial(own_times, shares)
    return out


@pandas_udf(T.LongType())
def binomial_draw(n: pd.Series, p: pd.Series, u: pd.Series) -> pd.Series:
    """Arrow-batched Binomial(n, p) draw at the hash uniform ``u``."""
    return pd.Series(binomial_from_uniform_np(n.fillna(0).to_numpy(), p.to_numpy(dtype="float64", na_value=0.0), u.to_numpy(dtype="float64")))
