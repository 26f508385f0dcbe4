import itertools
import math
import statistics

import numpy as np
from pyspark.sql import functions as F

from feedpulse.functions.random import binomial_counts, binomial_from_uniform_np
from feedpulse.operators import power as ops
from feedpulse.plans import power as plans
from tests.oracle import assert_same


def test_distribution_oracles(spark, sf001):
    assert assert_same(plans.views_distribution(spark, sf001), sf001, plans.VIEWS_DISTRIBUTION_SQL) > 0
    assert assert_same(plans.ctr_distribution(spark, sf001), sf001, plans.CTR_DISTRIBUTION_SQL) > 0
    assert assert_same(plans.arm_size(spark, sf001), sf001, plans.ARM_SIZE_SQL) == 1


def test_binomial_draws_match_moments():
    rng = np.random.default_rng(3)
    for n, p in [(5, 0.3), (40, 0.05), (400, 0.3), (3000, 0.9), (10, 1.0), (0, 0.5), (7, 0.0)]:
        u = rng.random(20000)
        k = binomial_from_uniform_np(np.full(20000, n), np.full(20000, p), u)
        assert k.min() >= 0 and k.max() <= n
        mean, var = n * p, n * p * (1 - p)
        assert abs(k.mean() - mean) <= 4 * math.sqrt(var / 20000) + 1e-9
        if var > 0:
            assert abs(k.var() - var) <= 0.1 * var


def test_resample_is_layout_free_and_follows_distribution(spark, sf001):
    views, ctr = plans._distributions(spark, sf001, plans.START, plans.END)
    a = ops.resample_arms(spark, views, ctr, 20, 5)
    n = ops.arm_size(views).first()["arm_size"]
    assert a.count() == 2 * 20 * n
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = ops.resample_arms(spark, views.repartition(2), ctr.repartition(5), 20, 5)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a.collect()) == sorted(b.collect())
    total = a.count()
    shares = {r.views: r["count"] / total for r in a.groupBy("views").count().collect()}
    for r in views.collect():
        if r.p >= 0.01:
            assert abs(shares.get(r.views, 0) - r.p) <= 4 * math.sqrt(r.p * (1 - r.p) / total)


def test_uplift_and_likes(spark, sf001):
    likes = plans.draw_likes(spark, sf001, replicates=20)
    rows = likes.join(plans.apply_uplift(spark, sf001, replicates=20).select("replicate", "arm", "unit", "views_before"), ["replicate", "arm", "unit"])
    elig = rows.where((F.col("arm") == "B") & (F.col("views_before") >= 50))
    n_e = elig.count()
    changed = elig.where(F.col("views") > F.col("views_before")).count()
    assert abs(changed / n_e - 0.9) <= 4 * math.sqrt(0.09 / n_e)
    assert rows.where((F.col("arm") == "A") & (F.col("views") != F.col("views_before"))).count() == 0
    assert likes.where((F.col("likes") < 0) | (F.col("likes") > F.col("views"))).count() == 0


def test_power_without_uplift_is_near_alpha(spark, sf001):
    r = plans.power_job(spark, sf001, replicates=2000, reach=0.0).first()
    assert r.replicates == 2000 and abs(r.power - 5.0) <= 1.5


def test_large_binomial_draws_are_exact():
    import math

    import numpy as np

    from feedpulse.functions.random import binomial_from_uniform_np

    n, p = 3000, 0.04
    cdf = np.cumsum([math.exp(math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)) for k in range(400)])
    u = np.linspace(0.001, 0.999, 997)
    assert (binomial_from_uniform_np(np.full(997, n), np.full(997, p), u) == np.searchsorted(cdf, u)).all()
    assert (binomial_from_uniform_np(np.array([10**6, 5, 0]), np.array([0.5, 1.0, 0.3]), np.full(3, 0.5)) == [500_000, 5, 0]).all()


def test_power_curve_matches_enumerated_distributions(spark):
    views, ctr = {0: 5, 3: 2, 50: 2, 80: 1}, {0.0: 3, 0.1: 4, 0.55: 2, 1.7: 1}
    dist = lambda name, kind, d: spark.createDataFrame([(k, n, n / 10) for k, n in d.items()], f"{name} {kind}, users long, p double")
    got = {(r.uplift, r.multiple): r for r in ops.power_curve(dist("views", "long", views), dist("ctr", "double", ctr), uplifts=(1, 20), multiples=(1, 40)).collect()}
    assert len(got) == 4

    def moments(v_dist):
        """Mean and variance of likes from the probability of every number of likes."""
        likes = {}
        for (v, p), (c, n) in itertools.product(v_dist.items(), ctr.items()):
            q = min(c, 1)
            for k in range(v + 1):
                likes[k] = likes.get(k, 0) + p * n / 10 * math.comb(v, k) * q**k * (1 - q) ** (v - k)
        mean = sum(k * p for k, p in likes.items())
        return mean, sum((k - mean) ** 2 * p for k, p in likes.items())

    plain, normal = {v: n / 10 for v, n in views.items()}, statistics.NormalDist()
    for (g, k), r in got.items():
        lifted = {}
        for v, p in plain.items():
            for gain, share in ((0, 0.1), (g, 0.45), (2 * g, 0.45)) if v >= 50 else ((0, 1),):
                lifted[v + gain] = lifted.get(v + gain, 0) + p * share
        (ma, va), (mb, vb), n = moments(plain), moments(lifted), 5 * k
        e, z = (mb - ma) / math.sqrt((va + vb) / n), normal.inv_cdf(0.975)
        want = (n, ma, mb, va, vb, 100 * (normal.cdf(e - z) + normal.cdf(-e - z)))
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(tuple(r)[2:], want)), (g, k)
    none = ops.power_curve(dist("views", "long", {0: 10}), dist("ctr", "double", ctr)).collect()
    assert len(none) == 20 and all(r.power is None for r in none)


def test_power_of_a_billion_users_matches_exact_moments(spark):
    users = 10**9
    views = spark.createDataFrame([(v, int(p * users), p) for v, p in [(0, 0.3), (7, 0.4), (50, 0.2), (400, 0.1)]], "views long, users long, p double")
    ctr = spark.createDataFrame([(0.0, 1, 0.25), (0.2, 2, 0.5), (1.5, 1, 0.25)], "ctr double, users long, p double")
    arms = ops.resample_arms(spark, views, ctr, 2000, 5, counted=True)
    likes = ops.draw_likes(ops.apply_uplift(arms, reach=0.07, seed=5), 5)
    assert likes.groupBy("replicate", "arm").agg(F.sum("users").alias("n")).where(F.col("n") != users // 2).count() == 0
    got = ops.estimate_power(likes, users // 2, 2000).first()
    want = ops.power_curve(views, ctr, (1,), (1,), reach=0.07).first().power
    assert 20 < want < 80 and abs(got.power - want) <= 4 * math.sqrt(want * (100 - want) / 2000)


def test_counted_binomial_draws_match_their_chances():
    n, p, times = np.array([0, 6, 6, 40]), np.array([0.5, 0.3, 1.0, 0.2]), np.array([500, 100_000, 700, 90])
    got = binomial_counts(np.random.default_rng(4), n, p, times)
    assert got.sum() == times.sum() and len(got) == 41
    for k in range(41):
        chances = [math.comb(a, k) * b**k * (1 - b) ** (a - k) if k <= a else 0 for a, b in zip(n.tolist(), p.tolist())]
        mean, var = (sum(t * c * f for t, c, f in zip(times.tolist(), chances, own)) for own in ([1] * 4, [1 - c for c in chances]))
        assert abs(got[k] - mean) <= 5 * math.sqrt(var) + 1
