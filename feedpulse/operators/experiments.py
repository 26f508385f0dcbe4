"""A/B test analysis of click-through rate (likes over views).

Per-user CTR is computed once and every test branches from it. Arms are
``exp_group`` values; ``a`` is the control, ``b`` the treatment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, gender_label, in_days, is_like, is_view, ratio
from feedpulse.operators.hypothesis import mann_whitney_test, welch_from_moments, welch_test
from feedpulse.session import materialize, ship_package

# Spark's xxhash64 starts from seed 42 and feeds each argument's hash into the
# next one as its seed. This long hashes to 0 under seed 42, so placing it first
# makes the following column hash with seed 0, the standard xxHash64 default.
XXHASH_SEED_ZERO_PREFIX = -365884300664092260
# 2**64 mod 50 is 16; in general 2**64 mod m turns a signed hash into the
# unsigned residue.
_TWO_64 = 2**64


def user_ctr(feed: DataFrame, start, end, arms=(1, 2), by: tuple[str, ...] = ()) -> DataFrame:
    """``(exp_group, user_id, likes, views, ctr)`` over the window; ``ctr`` is NULL
    without views and may exceed 1."""
    return (
        feed.where(in_days("time", start, end) & F.col("exp_group").isin(*arms))
        .groupBy(*by, "exp_group", "user_id")
        .agg(F.count_if(is_like()).cast("long").alias("likes"), F.count_if(is_view()).cast("long").alias("views"))
        .withColumn("ctr", ratio("likes", "views"))
    )


def group_sizes(ctr: DataFrame) -> DataFrame:
    return ctr.groupBy("exp_group").agg(
        F.count("*").alias("users"), F.count_if(F.col("views") > 0).cast("long").alias("users_with_views")
    )


def pooled_ctr(ctr: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Total likes over total views per arm."""
    return (
        ctr.groupBy(*by, "exp_group")
        .agg(F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views"))
        .withColumn("ctr", ratio("likes", "views"))
    )


def smoothed_ctr(ctr: DataFrame, alpha: float = 5.0, by: tuple[str, ...] = ()) -> DataFrame:
    """``(likes + alpha * g) / (views + alpha)`` with ``g`` the pooled CTR of the
    user's own arm; the per-arm table holds one row per arm."""
    g = pooled_ctr(ctr, by).select(*by, "exp_group", F.col("ctr").alias("_g"))
    return ctr.join(g if by else F.broadcast(g), [*by, "exp_group"]).select(
        *by,
        "exp_group",
        "user_id",
        "likes",
        "views",
        ((F.col("likes") + F.lit(alpha) * F.col("_g")) / (F.col("views") + F.lit(alpha))).alias("smoothed_ctr"),
    )


def user_bucket(user_id: str = "user_id", buckets: int = 50):
    """Unsigned xxHash64 (seed 0) of the 8-byte id, modulo ``buckets``."""
    h = F.xxhash64(F.lit(XXHASH_SEED_ZERO_PREFIX), F.col(user_id).cast("long"))
    wrap = _TWO_64 % buckets
    return F.pmod(F.pmod(h, F.lit(buckets)) + F.when(h < 0, F.lit(wrap)).otherwise(F.lit(0)), F.lit(buckets)).cast("int")


def bucket_ctr(ctr: DataFrame, buckets: int = 50, by: tuple[str, ...] = ()) -> DataFrame:
    """Pooled CTR per arm and user-hash bucket."""
    return (
        ctr.groupBy(*by, "exp_group", user_bucket("user_id", buckets).alias("bucket"))
        .agg(
            F.count("*").alias("users"),
            F.sum("likes").cast("long").alias("likes"),
            F.sum("views").cast("long").alias("views"),
        )
        .withColumn("bucket_ctr", ratio("likes", "views"))
    )


def histogram(df: DataFrame, value: str, bins: int = 20, group: str = "exp_group") -> DataFrame:
    """Equal-width histogram of ``value`` per group over the pooled range.

    The range is two scalars fetched from one aggregate; every group gets all
    ``bins`` rows, empty ones with 0.
    """
    vals = df.where(F.col(value).isNotNull())
    lo, hi = vals.agg(F.min(value), F.max(value)).first()
    schema = f"{group} int, bin int, low double, high double, users long"
    if lo is None:
        return df.sparkSession.createDataFrame([], schema)
    width = (hi - lo) / bins
    if hi == lo:
        idx = F.lit(1)
    else:
        idx = F.least(F.floor((F.col(value) - F.lit(lo)) / F.lit(hi - lo) * bins) + 1, F.lit(bins)).cast("int")
    counts = vals.groupBy(group, idx.alias("bin")).agg(F.count("*").alias("users"))
    grid = vals.select(group).distinct().select(group, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [group, "bin"], "left").select(
        F.col(group).cast("int").alias(group),
        F.col("bin").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("low"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("high"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
    )


def _weighted_sums(alike: Iterator[pa.RecordBatch], replicates: int, by: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Likes and views per (replicate, arm) over the groups of equal users in one task."""
    sums: dict[tuple, np.ndarray] = {}
    keys = [*by, "exp_group"]
    for batch in alike:
        for *arm, likes, views, users, seed in zip(*(batch.column(c).to_pylist() for c in (*keys, "likes", "views", "users", "seed"))):
            weights = np.random.Generator(np.random.Philox(key=seed % 2**64)).poisson(users, replicates)
            sums.setdefault(tuple(arm), np.zeros((2, replicates), dtype=np.int64))
            sums[tuple(arm)] += np.outer([likes, views], weights)
    for arm, (likes, views) in sums.items():
        types = [pa.string()] * len(by) + [pa.int32()]
        columns = [pa.array([k] * replicates, t) for k, t in zip(arm, types)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.arange(1, replicates + 1), pa.int32()), pa.array(likes), pa.array(views)], names=[*keys, "replicate", "likes", "views"])


def poisson_bootstrap(ctr: DataFrame, replicates: int = 2000, seed: int = 7, by: tuple[str, ...] = ()) -> DataFrame:
    """Pooled CTR per (replicate, arm) with an independent Poisson(1) weight per
    (replicate, user).

    Users of an arm with equal likes and views are interchangeable, and the weights of
    ``k`` of them add up to one Poisson(k) number. So only the distinct (likes, views)
    pairs are drawn for, which hardly grow in number with the users. They are dealt over
    all tasks, and each task returns one sum per replicate and arm. A pair's numbers depend
    on the seed and the pair alone: the same on any partitioning. ``by`` are text columns.
    """
    ship_package(ctr.sparkSession)
    alike = ctr.groupBy(*by, F.col("exp_group").cast("int").alias("exp_group"), "likes", "views").agg(F.count("*").alias("users"))
    keyed = alike.withColumn("seed", F.xxhash64(F.lit(int(seed)), *by, "exp_group", "likes", "views"))
    dealt = keyed.repartition(ctr.sparkSession.sparkContext.defaultParallelism, "seed")
    schema = "".join(f"{c} string, " for c in by) + "exp_group int, replicate int, likes long, views long"
    sums = dealt.mapInArrow(partial(_weighted_sums, replicates=replicates, by=by), schema)
    return sums.groupBy(*by, "replicate", "exp_group").agg(ratio(F.sum("likes"), F.sum("views")).alias("ctr"))


def bootstrap_difference(boot: DataFrame, a=1, b=2, level: float = 0.95, by: tuple[str, ...] = ()) -> DataFrame:
    """Control minus treatment CTR per replicate, its central interval and range."""
    per_rep = boot.groupBy(*by, "replicate").agg(
        F.max(F.when(F.col("exp_group") == a, F.col("ctr"))).alias("_a"),
        F.max(F.when(F.col("exp_group") == b, F.col("ctr"))).alias("_b"),
    ).where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    tail = (1.0 - level) / 2.0
    diff = F.col("_a") - F.col("_b")
    q = per_rep.groupBy(*by).agg(
        F.count("*").alias("replicates"),
        F.avg(diff).alias("mean_diff"),
        F.percentile(diff, [tail, 1.0 - tail]).alias("_q"),
        F.min(diff).alias("min_diff"),
        F.max(diff).alias("max_diff"),
    )
    return q.select(
        *by,
        "replicates",
        "mean_diff",
        F.col("_q")[0].alias("low"),
        F.col("_q")[1].alias("high"),
        "min_diff",
        "max_diff",
        ((F.col("_q")[0] > 0) | (F.col("_q")[1] < 0)).alias("excludes_zero"),
    )


def experiment_report(
    ctr: DataFrame, a=1, b=2, alpha: float = 0.05, smoothing: float = 5.0, buckets: int = 50, replicates: int = 2000, seed: int = 7,
    by: tuple[str, ...] = ()
) -> DataFrame:
    """One row per method: Welch and Mann-Whitney on raw, smoothed and bucket CTR,
    and the bootstrap interval; p-values are raw (no multiple-testing correction).
    With ``by`` (text columns without nulls) every such segment is tested on its own."""
    smooth = smoothed_ctr(ctr, smoothing, by)
    bucketed = bucket_ctr(ctr, buckets, by)

    def from_test(name: str, test: DataFrame, stat: str) -> DataFrame:
        return test.select(
            *by,
            F.lit(name).alias("method"),
            F.col(stat).cast("double").alias("statistic"),
            F.col("p_value"),
            F.lit(None).cast("double").alias("low"),
            F.lit(None).cast("double").alias("high"),
        )

    rows = [
        from_test("welch_raw", welch_test(ctr, "ctr", "exp_group", a, b, by), "t"),
        from_test("mann_whitney_raw", mann_whitney_test(ctr, "ctr", "exp_group", a, b, by), "u"),
        from_test("welch_smoothed", welch_test(smooth, "smoothed_ctr", "exp_group", a, b, by), "t"),
        from_test("welch_bucket", welch_test(bucketed, "bucket_ctr", "exp_group", a, b, by), "t"),
        from_test("mann_whitney_bucket", mann_whitney_test(bucketed, "bucket_ctr", "exp_group", a, b, by), "u"),
        bootstrap_difference(poisson_bootstrap(ctr, replicates, seed, by), a, b, by=by).select(
            *by,
            F.lit("bootstrap").alias("method"),
            F.col("mean_diff").alias("statistic"),
            F.lit(None).cast("double").alias("p_value"),
            "low",
            "high",
        ),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    significant = F.when(
        F.col("method") == "bootstrap", (F.col("low") > 0) | (F.col("high") < 0)
    ).otherwise(F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))
    return out.withColumn("significant", significant)


METHODS = ["welch_raw", "mann_whitney_raw", "welch_smoothed", "welch_bucket", "mann_whitney_bucket", "bootstrap"]


def experiment_segments(feed: DataFrame, start, end, a=1, b=2, **options) -> DataFrame:
    """:func:`experiment_report` for every OS (as stored, null included) and gender at once.

    One row per segment and method, with the number of users per arm. The bootstrap's mean difference
    stands in ``mean_diff``; where an arm has no values, statistic and significant are null. All segments
    go through the same aggregations, so their number adds rows but no jobs.
    """
    # A null OS leaves its field out of the text, so segments join like any other key.
    labelled = feed.withColumn("segment", F.to_json(F.struct("os", gender_label().alias("gender"))))
    ctr = materialize(user_ctr(labelled, start, end, (a, b), by=("segment",)))
    users = lambda arm: F.count_if(F.col("exp_group") == arm)
    sizes = ctr.groupBy("segment").agg(users(a).alias("users_a"), users(b).alias("users_b"), *[F.count_if((F.col("exp_group") == arm) & F.col("ctr").isNotNull()).alias(n) for arm, n in ((a, "n_a"), (b, "n_b"))])
    rows = sizes.withColumn("method", F.explode(F.array(*map(F.lit, METHODS))))
    found = rows.join(experiment_report(ctr, a, b, by=("segment",), **options), ["segment", "method"], "left")
    boot, both = F.col("method") == "bootstrap", (F.col("n_a") > 0) & (F.col("n_b") > 0)
    known = F.when(boot, F.col("low").isNotNull()).otherwise(F.col("p_value").isNotNull())
    segment = F.from_json("segment", "os string, gender string")
    return found.select(
        segment["os"].alias("os"), segment["gender"].alias("gender"), "method", "users_a", "users_b", F.when(~boot & both, F.col("statistic")).alias("statistic"), "p_value",
        F.when(boot, F.col("statistic")).alias("mean_diff"), "low", "high", F.when(known, F.col("significant")).alias("significant"))


SCORECARD_METRICS = ["views", "likes", "active_days", "messages", "retained"]


def scorecard_users(feed: DataFrame, messages: DataFrame, start, end, return_days: int = 7) -> DataFrame:
    """``(exp_group, user_id)`` with the user's views, likes and active days in that group, the messages
    they sent in the window, and ``retained``, 1 if they have any feed row in the days after it.

    Events are reduced to one row per group, user and day before the joins.
    """
    days = feed.where(in_days("time", start, end)).groupBy("exp_group", "user_id", F.to_date("time").alias("day")).agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    users = days.groupBy("exp_group", "user_id").agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"), F.count("*").alias("active_days"))
    sent = messages.where(in_days("time", start, end)).groupBy("user_id").agg(F.count("*").alias("messages"))
    after = as_date(end) + dt.timedelta(days=1)
    back = feed.where(in_days("time", after, after + dt.timedelta(days=return_days - 1))).select("user_id").distinct().withColumn("retained", F.lit(1))
    return users.join(sent, "user_id", "left").join(back, "user_id", "left").fillna(0, ["messages", "retained"]).select("exp_group", "user_id", *SCORECARD_METRICS)


def scorecard(users: DataFrame, control: int = 1, alpha: float = 0.05) -> DataFrame:
    """Every other group against ``control`` on each metric: means, uplift and Welch's test, with
    ``significant`` at ``alpha`` divided by the number of tests made.

    One aggregation gives the moments of all groups; what follows has one row per group and metric.
    """
    moments = [x for c in SCORECARD_METRICS for x in (F.avg(c).alias(f"mean_{c}"), F.var_samp(c).alias(f"var_{c}"))]
    groups = users.groupBy("exp_group").agg(F.count("*").alias("users"), *moments)
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"mean_{c}").alias("mean"), F.col(f"var_{c}").alias("var")) for c in SCORECARD_METRICS]))
    long = groups.select("exp_group", "users", rows)
    base = long.where(F.col("exp_group") == control).select("metric", F.col("users").alias("control_users"), F.col("mean").alias("control_mean"), F.col("var").alias("control_var"))
    t, _, p_value = welch_from_moments(*map(F.col, ["control_users", "users", "control_mean", "mean", "control_var", "var"]))
    tested = long.where(F.col("exp_group") != control).join(F.broadcast(base), "metric", "left").withColumn("t", t).withColumn("p_value", p_value)
    tests = F.count("p_value").over(Window.partitionBy())
    return tested.select(
        "exp_group", "metric", "users", F.coalesce("control_users", F.lit(0)).cast("long").alias("control_users"), "mean", "control_mean", (ratio("mean", "control_mean") - 1).alias("uplift"), "t", "p_value",
        F.coalesce(F.col("p_value") < alpha / tests, F.lit(False)).alias("significant"))
