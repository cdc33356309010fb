"""Exact nearest-rank quantiles per group without sorting a whole group in one task.

Spark's exact ``percentile`` keeps every value of a group in memory, and a window
partitioned by the group sorts it in one task; both fail when one group holds a large
share of the data.  Here a Greenwald-Khanna sketch (``percentile_approx``) first brackets
each target rank: with relative accuracy ``1/accuracy`` the values at ranks
``p -/+ margin`` enclose the exact answer.  Only the values inside that bracket (about
``2 * margin * n`` per group, plus ties, pre-aggregated to (value, count)) are ranked
exactly, on top of an exact count of the values below the bracket.

The nearest-rank ``p``-quantile is the smallest value ``v`` such that at least
``p * n`` of the group's values are ``<= v``, i.e. the value at rank ``ceil(p * n)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 20_000
MARGIN = 5.0 / ACCURACY


def _join_groups(left: DataFrame, right: DataFrame, groups: list[str], how: str = "inner") -> DataFrame:
    """Join on the group columns, with null as a group of its own."""
    other = right.withColumnsRenamed({g: f"_other_{i}" for i, g in enumerate(groups)})
    same = [F.col(g).eqNullSafe(F.col(f"_other_{i}")) for i, g in enumerate(groups)]
    return left.join(other, same, how).drop(*(f"_other_{i}" for i in range(len(groups))))


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group: ``n``, ``max``, and one column per probability.

    Rows with a null value are ignored; null groups count like others.  ``names`` defaults to ``q0``, ``q1``, ...
    Two passes over the data: the sketch, then one bracket pass for all probabilities,
    in which each row is credited to probability ``i`` either as "below the bracket"
    (a null value that sorts first, so the running count starts from it) or with its
    own value when it lies inside the bracket.
    """
    groups = list(groups)
    k = len(probs)
    names = list(names) if names is not None else [f"q{i}" for i in range(k)]
    data = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_v"))
    lows = [max(0.0, p - MARGIN) for p in probs]
    highs = [min(1.0, p + MARGIN) for p in probs]
    stats = data.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", lows + highs, ACCURACY).alias("_b"),
    )
    bounds = stats.select(
        *groups,
        "_n",
        "_max",
        F.array(*[F.col("_b")[i] for i in range(k)]).alias("_lo"),
        F.array(*[F.col("_b")[k + i] for i in range(k)]).alias("_hi"),
        # ceil(n * p) in integer arithmetic, p in units of 1e-6.
        F.array(
            *[
                F.greatest(F.lit(1).cast("long"), F.expr(f"(_n * {round(p * 1_000_000)} + 999999) div 1000000"))
                for p in probs
            ]
        ).alias("_r"),
    )
    credit = F.explode(
        F.filter(
            F.transform(
                F.sequence(F.lit(0), F.lit(k - 1)),
                lambda i: F.struct(
                    i.alias("i"),
                    F.when(F.col("_v") >= F.col("_lo")[i], F.col("_v")).alias("v"),
                    (F.col("_v") < F.col("_lo")[i]).alias("below"),
                    (F.col("_v") <= F.col("_hi")[i]).alias("inside"),
                ),
            ),
            lambda c: c["below"] | c["inside"],
        )
    ).alias("_c")
    credited = _join_groups(data, bounds.select(*groups, "_lo", "_hi"), groups).select(*groups, credit)
    counts = credited.groupBy(*groups, F.col("_c.i").alias("_i"), F.col("_c.v").alias("_bv")).agg(
        F.count(F.lit(1)).alias("_cnt")
    )
    running = Window.partitionBy(*groups, "_i").orderBy(F.col("_bv").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = _join_groups(counts.withColumn("_cum", F.sum("_cnt").over(running)), bounds.select(*groups, "_r"), groups)
    target = F.col("_r")[F.col("_i")]
    picked = ranked.where(
        F.col("_bv").isNotNull() & (F.col("_cum") >= target) & (F.col("_cum") - F.col("_cnt") < target)
    )
    wide = picked.groupBy(*groups).agg(*[F.max(F.when(F.col("_i") == i, F.col("_bv"))).alias(names[i]) for i in range(k)])
    return _join_groups(bounds.select(*groups, F.col("_n").alias("n"), F.col("_max").alias("max")), wide, groups, "left")


def nearest_rank(p: float, n: int) -> int:
    """Rank of the nearest-rank ``p``-quantile among ``n`` values (1-based)."""
    return max(1, -(-n * round(p * 1_000_000) // 1_000_000))
