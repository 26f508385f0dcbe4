"""Power of a planned A/B test, estimated by resampling observed user behaviour.

The observed week gives two distributions: views per user and daily CTR per
user-day. Each replicate draws two arms of ``n`` simulated users from them,
plants the expected uplift in arm B, draws likes, and runs a Welch test; power is
the percentage of replicates that detect the effect.

Arms come in two forms. Listed ones have a row for every simulated user: replicates x
2n rows, generated by ``spark.range`` across all tasks, whose draws are hashes of
(seed, salt, replicate, arm, unit). Distribution lookups are equi-joins against a small
inverse-CDF table.

Counted ones have a row for every arm, which tells how many users share the same views
and CTR. How many users a step changes is drawn for all alike at once, which has the
same distribution as drawing each user. So the time of many replicates depends on how
many different values were observed and not on the number of users. Every arm has its
own random generator, seeded by (seed, salt, replicate, arm).

Both give the same draws on any layout.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import in_days, is_like, is_view
from feedpulse.functions.random import binomial_counts, binomial_draw, hash_uniform
from feedpulse.functions.stats import erfc
from feedpulse.operators.hypothesis import welch_test
from feedpulse.session import ship_package

CELLS = 1 << 16
BROADCAST_ROWS = 2_000_000
KEYS = ["replicate", "arm", "unit"]
#: Kinds of users, or users, that a task simulates.
TASK_UNITS = 2_000_000


def _with_share(dist: DataFrame, count_col: str) -> DataFrame:
    # A distribution has one row per distinct value: its size is bounded by the
    # value support, not by the number of events, so one window over it is cheap.
    return dist.withColumn("p", F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


def views_distribution(feed: DataFrame, start, end) -> DataFrame:
    """``(views, users, p)``: how many users had each weekly view count."""
    per_user = feed.where(in_days("time", start, end)).groupBy("user_id").agg(
        F.count_if(is_view()).cast("long").alias("views")
    )
    return _with_share(per_user.groupBy("views").agg(F.count("*").alias("users")), "users")


def ctr_distribution(feed: DataFrame, start, end) -> DataFrame:
    """``(ctr, users, p)``: daily per-user CTR floored to 0.01 in integer arithmetic,
    counted in user-days; days without views are dropped."""
    per_day = (
        feed.where(in_days("time", start, end))
        .groupBy(F.to_date("time").alias("d"), "user_id")
        .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"))
        .where(F.col("views") > 0)
    )
    ctr = (F.expr("(likes * 100) div views") / 100.0).alias("ctr")
    return _with_share(per_day.groupBy(ctr).agg(F.count("*").alias("users")), "users")


def arm_size(views_dist: DataFrame) -> DataFrame:
    """Users observed and half of them (rounded down) per simulated arm."""
    return views_dist.agg(F.sum("users").cast("long").alias("users")).select(
        "users", F.expr("users div 2").alias("arm_size")
    )


def inverse_cdf_table(dist: DataFrame, value_col: str, weight_col: str = "users", cells: int = CELLS) -> DataFrame:
    """Lookup table for inverse-CDF sampling by equi-join.

    Value ``i`` owns ``[lo_i, hi_i)`` of (0, 1); the table lists it under every
    one of ``cells`` equal cells it overlaps, so a uniform ``u`` finds its value
    by joining on ``floor(u * cells)`` and keeping the row with ``lo <= u < hi``.
    The table has at most ``cells + values`` rows.
    """
    order = Window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = dist.select(value_col, weight_col).withColumn("_cum", F.sum(weight_col).over(order)).withColumn(
        "_tot", F.sum(weight_col).over(Window.partitionBy())
    )
    lo = ((F.col("_cum") - F.col(weight_col)) / F.col("_tot")).alias("_lo")
    hi = (F.col("_cum") / F.col("_tot")).alias("_hi")
    bounds = cum.select(F.col(value_col).alias("_value"), lo, hi)
    first = F.floor(F.col("_lo") * cells).cast("int")
    last = F.least(F.ceil(F.col("_hi") * cells).cast("int") - 1, F.lit(cells - 1))
    return bounds.select("_value", "_lo", "_hi", F.explode(F.sequence(first, F.greatest(first, last))).alias("_cell"))


def draw_from(df: DataFrame, table: DataFrame, u: str, out: str, cells: int = CELLS) -> DataFrame:
    """Replace uniform column ``u`` by the drawn value ``out``.

    The lookup table is broadcast when its row count (checked) fits; otherwise
    the same equi-join runs as a shuffle join.
    """
    side = F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
    keyed = df.withColumn("_cell", F.floor(F.col(u) * cells).cast("int"))
    joined = keyed.join(side, "_cell").where((F.col(u) >= F.col("_lo")) & (F.col(u) < F.col("_hi")))
    return joined.withColumnRenamed("_value", out).drop("_cell", "_lo", "_hi", u)


def simulated_units(spark: SparkSession, n: int, replicates: int) -> DataFrame:
    """``replicates x 2 x n`` rows keyed by (replicate, arm, unit), spread over tasks."""
    total = replicates * 2 * n
    parts = max(spark.sparkContext.defaultParallelism, total // TASK_UNITS + 1)
    ids = spark.range(0, total, 1, parts)
    return ids.select(
        (F.floor(F.col("id") / (2 * n)) + 1).cast("int").alias("replicate"),
        F.when(F.floor(F.col("id") / n) % 2 == 0, F.lit("A")).otherwise(F.lit("B")).alias("arm"),
        (F.col("id") % n + 1).alias("unit"),
    )


def _draw_by_arm(arms: DataFrame, seed: int, salt: str, columns: str, draw: Callable[..., tuple[np.ndarray, ...]]) -> DataFrame:
    """Counted arms whose ``columns`` (a DDL of arrays) are ``draw(generator, arm, *arrays)``."""
    ship_package(arms.sparkSession)
    names = [column.split()[0] for column in columns.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replicates, labels, *arrays = batch.columns
            drawn = []
            for i, (replicate, arm) in enumerate(zip(replicates.to_pylist(), labels.to_pylist())):
                rng = np.random.default_rng([seed % 2**64, zlib.crc32(salt.encode()), replicate, ord(arm)])
                drawn.append(draw(rng, arm, *(a[i].values.to_numpy() for a in arrays)))
            if drawn:
                ends = np.cumsum([0, *(len(own[0]) for own in drawn)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([replicates, labels, *(pa.ListArray.from_arrays(ends, np.concatenate(own)) for own in zip(*drawn))], ["replicate", "arm", *names])

    return arms.mapInArrow(rows, f"replicate int, arm string, {columns}")


def _resample_counted(spark: SparkSession, views_dist: DataFrame, ctr_dist: DataFrame, n: int, replicates: int, seed: int) -> DataFrame:
    views, views_p = np.array(views_dist.select("views", "p").orderBy("views").collect()).T  # one row for each distinct value
    ctr, ctr_p = np.array(ctr_dist.select("ctr", "p").orderBy(F.desc("p"), "ctr").collect()).T

    def draw(rng: np.random.Generator, arm: str) -> tuple[np.ndarray, ...]:
        users = rng.multinomial(rng.multinomial(n, views_p), ctr_p)
        own_views, own_ctr = np.nonzero(users)
        return views[own_views].astype(np.int64), ctr[own_ctr], users[own_views, own_ctr]

    parts = max(spark.sparkContext.defaultParallelism, 2 * replicates * min(n, len(views) * len(ctr)) // TASK_UNITS + 1)
    arms = spark.range(0, 2 * replicates, 1, parts).select(F.expr("id div 2 + 1").cast("int").alias("replicate"), F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("arm"))
    return _draw_by_arm(arms, seed, "arms", "views array<long>, ctr array<double>, users array<long>", draw)


def resample_arms(spark: SparkSession, views_dist: DataFrame, ctr_dist: DataFrame, replicates: int = 100, seed: int = 1, counted: bool = False) -> DataFrame:
    """Two arms of ``n`` units per replicate with views and CTR drawn independently
    (with replacement, probability ``p``) from the observed distributions.

    ``counted`` arms have one row each, with arrays of views, CTR and the number of users who share
    them. The other steps take either form.
    """
    n = arm_size(views_dist).first()["arm_size"] or 0
    if counted:
        if n == 0 or replicates <= 0 or ctr_dist.isEmpty():
            return spark.createDataFrame([], "replicate int, arm string, views array<long>, ctr array<double>, users array<long>")
        return _resample_counted(spark, views_dist, ctr_dist, n, replicates, seed)
    if n == 0 or replicates <= 0:
        return spark.createDataFrame([], "replicate int, arm string, unit bigint, views bigint, ctr double")
    units = simulated_units(spark, n, replicates)
    units = units.select(
        *KEYS,
        hash_uniform(seed, "views", *KEYS).alias("_uv"),
        hash_uniform(seed, "ctr", *KEYS).alias("_uc"),
    )
    with_views = draw_from(units, inverse_cdf_table(views_dist, "views"), "_uv", "views")
    drawn = draw_from(with_views, inverse_cdf_table(ctr_dist, "ctr"), "_uc", "ctr")
    return drawn.select(F.col("replicate").cast("int"), "arm", F.col("unit").cast("long"), F.col("views").cast("long"), F.col("ctr").cast("double"))


def apply_uplift(arms: DataFrame, min_views: int = 50, reach: float = 0.9, p_second: float = 0.5, seed: int = 1) -> DataFrame:
    """In arm B, units with at least ``min_views`` gain 1 or 2 views with probability ``reach``."""
    if "users" in arms.columns:
        def gain_views(rng: np.random.Generator, arm: str, views: np.ndarray, ctr: np.ndarray, users: np.ndarray) -> tuple[np.ndarray, ...]:
            loyal = np.flatnonzero((views >= min_views) & (arm == "B"))
            gained = rng.binomial(users[loyal], reach)
            twice, left = rng.binomial(gained, p_second), users.copy()
            left[loyal] -= gained
            return np.r_[views, views[loyal] + 1, views[loyal] + 2], np.r_[ctr, ctr[loyal], ctr[loyal]], np.r_[left, gained - twice, twice]

        return _draw_by_arm(arms, seed, "uplift", "views array<long>, ctr array<double>, users array<long>", gain_views)
    eligible = (F.col("arm") == "B") & (F.col("views_before") >= min_views)
    gain = F.when(hash_uniform(seed, "second", *KEYS) < F.lit(p_second), F.lit(2)).otherwise(F.lit(1))
    hit = hash_uniform(seed, "reach", *KEYS) < F.lit(reach)
    return arms.withColumnRenamed("views", "views_before").select(
        *KEYS,
        "views_before",
        F.when(eligible & hit, F.col("views_before") + gain).otherwise(F.col("views_before")).cast("long").alias("views"),
        "ctr",
    )


def draw_likes(arms: DataFrame, seed: int = 1) -> DataFrame:
    """``likes ~ Binomial(views, min(ctr, 1))`` per unit (Arrow-batched draw).

    Counted arms give a row for each number of likes, with the ``users`` who have it.
    """
    if "users" in arms.columns:
        def count_likes(rng: np.random.Generator, arm: str, views: np.ndarray, ctr: np.ndarray, users: np.ndarray) -> tuple[np.ndarray, ...]:
            having = binomial_counts(rng, views, np.minimum(ctr, 1.0), users)
            return np.flatnonzero(having), having[having > 0]

        drawn = _draw_by_arm(arms, seed, "likes", "likes array<long>, users array<long>", count_likes)
        return drawn.select("replicate", "arm", F.inline(F.arrays_zip("likes", "users")))
    ship_package(arms.sparkSession)
    q = F.least(F.col("ctr"), F.lit(1.0))
    return arms.withColumn("likes", binomial_draw(F.col("views"), q, hash_uniform(seed, "likes", *KEYS)))


def estimate_power(likes: DataFrame, n: int, replicates: int, alpha: float = 0.05) -> DataFrame:
    """Percent of replicates whose Welch test on likes (A against B) has ``p < alpha``."""
    tests = welch_test(likes, "likes", "arm", "A", "B", by=("replicate",), times="users" if "users" in likes.columns else None)
    return tests.agg(
        F.lit(replicates).cast("long").alias("replicates"),
        F.lit(n).cast("long").alias("arm_size"),
        (F.avg(F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)).cast("double")) * 100.0).alias("power"),
    )


def power_curve(
    views_dist: DataFrame, ctr_dist: DataFrame, uplifts=(1, 2, 5, 10, 20), multiples=(1, 2, 4, 8), alpha: float = 0.05,
    min_views: int = 50, reach: float = 0.9, p_second: float = 0.5
) -> DataFrame:
    """Power of the planned test for each uplift (views gained) and arm size, without simulation.

    Likes are binomial in views and CTR, so their mean and variance follow from the first two moments
    of both distributions: E[L] = E[V] E[C] and E[L^2] = E[V] (E[C] - E[C^2]) + E[V^2] E[C^2]. A user
    with at least ``min_views`` gains ``g`` views with probability ``reach``, or ``2 g`` with share
    ``p_second`` of it, which shifts the moments of V by sums over those users. One aggregation over
    the distinct view counts and CTR steps serves every setting, however many users there are. The
    test is taken as normal. ``power`` is null for empty arms and for likes that never vary.
    """
    v, p, loyal = F.col("views").cast("double"), F.col("p"), F.col("views") >= min_views
    q = F.least(F.col("ctr"), F.lit(1.0))
    part = lambda x: F.coalesce(F.sum(F.when(loyal, p * x)), F.lit(0.0))
    moments = views_dist.agg(F.sum(p * v).alias("v1"), F.sum(p * v * v).alias("v2"), part(F.lit(1.0)).alias("l0"), part(v).alias("l1"), F.expr("sum(users) div 2").alias("half"))
    moments = moments.crossJoin(F.broadcast(ctr_dist.agg(F.sum(p * q).alias("c1"), F.sum(p * q * q).alias("c2"))))  # one row each
    settings = moments.withColumn("uplift", F.explode(F.array(*map(F.lit, uplifts)))).withColumn("multiple", F.explode(F.array(*map(F.lit, multiples))))

    gain, gain_sq = (1 + p_second) * F.col("uplift"), (1 + 3 * p_second) * F.col("uplift") * F.col("uplift")
    b1 = F.col("v1") + reach * gain * F.col("l0")
    b2 = F.col("v2") + reach * (2 * gain * F.col("l1") + gain_sq * F.col("l0"))
    mean = lambda v1: v1 * F.col("c1")
    var = lambda v1, v2: v1 * (F.col("c1") - F.col("c2")) + v2 * F.col("c2") - mean(v1) * mean(v1)
    found = settings.select(
        "uplift", "multiple", F.coalesce(F.col("half") * F.col("multiple"), F.lit(0)).cast("long").alias("arm_size"),
        mean(F.col("v1")).alias("mean_a"), mean(b1).alias("mean_b"), var(F.col("v1"), F.col("v2")).alias("var_a"), var(b1, b2).alias("var_b"))
    spread, z = F.col("var_a") + F.col("var_b"), NormalDist().inv_cdf(1 - alpha / 2)
    effect = (F.col("mean_b") - F.col("mean_a")) / F.sqrt(spread / F.col("arm_size"))
    below = lambda x: erfc(-x / 2**0.5) / 2
    return found.withColumn("power", F.when((F.col("arm_size") > 0) & (spread > 0), 100 * (below(effect - z) + below(-effect - z))))
