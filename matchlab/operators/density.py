"""Gaussian kernel density of recovery times, as a table.

The exploration compares how long teams took to win the ball back before
goals and before all shots. Rather than drawing curves, this returns 512
evenly spaced density points per cohort.

Plan: values are first aggregated to ``(cohort, value, weight)``, so repeated
recovery times cost one row; per-cohort statistics (count, deviation,
quartiles, range) are one aggregate whose result has one row per cohort and
is broadcast; each distinct value then contributes to the fixed 512 grid
points and a grouped average (with map-side partial aggregation) sums the
kernels. Work grows with the number of distinct values times 512.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID_POINTS = 512
CUT = 3.0  # the grid extends this many bandwidths beyond the data


def bandwidth_nrd0(n, sd, iqr, first_abs):
    """Silverman's rule of thumb as a Column: ``0.9 * min(sd, IQR/1.34) * n^-0.2``.

    When that minimum is 0 it falls back to the first non-zero of the
    deviation, the absolute value (all values then equal) and 1.
    """
    lo = F.least(sd, iqr / F.lit(1.34))
    lo = (F.when(lo != 0, lo)
          .when(sd != 0, sd)
          .when(first_abs != 0, first_abs)
          .otherwise(F.lit(1.0)))
    return F.lit(0.9) * lo * F.pow(n.cast("double"), F.lit(-0.2))


def kernel_density(values: DataFrame, cohort: str = "cohort", value: str = "x",
                   points: int = GRID_POINTS) -> DataFrame:
    """Density table ``(cohort, point, x, density, bandwidth)``.

    ``values`` has one row per observation. Cohorts with fewer than two
    non-null values give no rows.
    """
    v = values.select(F.col(cohort).alias("cohort"), F.col(value).cast("double").alias("v")) \
        .where(F.col("v").isNotNull())
    stats = (v.groupBy("cohort")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.stddev_samp("v").alias("sd"),
                  F.percentile("v", F.lit(0.25)).alias("q1"),
                  F.percentile("v", F.lit(0.75)).alias("q3"),
                  F.min("v").alias("lo"), F.max("v").alias("hi"),
                  F.abs(F.first("v")).alias("first_abs"))
             .where(F.col("n") >= 2))
    stats = stats.withColumn(
        "bw", bandwidth_nrd0(F.col("n"), F.col("sd"), F.col("q3") - F.col("q1"), F.col("first_abs")))
    stats = (stats
             .withColumn("from_x", F.col("lo") - F.lit(CUT) * F.col("bw"))
             .withColumn("step", (F.col("hi") - F.col("lo") + F.lit(2 * CUT) * F.col("bw"))
                         / F.lit(points - 1))
             .select("cohort", "n", "bw", "from_x", "step"))
    weighted = v.groupBy("cohort", "v").agg(F.count(F.lit(1)).alias("w"))
    # One row per cohort: a proven, tiny broadcast.
    spread = (weighted.join(F.broadcast(stats), "cohort")
              .select("cohort", "v", "w", "n", "bw", "from_x", "step",
                      F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")))
    x = F.col("from_x") + F.col("point") * F.col("step")
    z = (x - F.col("v")) / F.col("bw")
    kernel = F.col("w") * F.exp(F.lit(-0.5) * z * z) / F.sqrt(F.lit(2.0 * 3.141592653589793))
    return (spread
            .groupBy("cohort", "point")
            .agg(F.first(x).alias("x"),
                 (F.sum(kernel) / (F.first("n") * F.first("bw"))).alias("density"),
                 F.first("bw").alias("bandwidth"))
            .select("cohort", F.col("point").cast("int"), "x", "density", "bandwidth"))


def recovery_density(shots: DataFrame) -> DataFrame:
    """Density of recovery time before all shots (``shot``) and before goals (``goal``)."""
    cohorts = F.array(
        F.lit("shot"),
        F.when(F.col("is_goal") == 1, F.lit("goal")))
    values = (shots.where(F.col("recovery_time").isNotNull())
              .select(F.explode(cohorts).alias("cohort"), F.col("recovery_time").alias("x"))
              .where(F.col("cohort").isNotNull()))
    return kernel_density(values)
