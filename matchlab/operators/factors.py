"""What goes with victory: single metrics, and combinations of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .metrics import METRIC_COLUMNS

# Means that were summed in another order may differ by this much and still be equal.
SAME = 1e-9
CONDITIONS = 3


def winning_factors(classification: DataFrame) -> DataFrame:
    """How well each metric separates the winner of a match from its loser.

    One row per metric, also without any decided match. ``winner_higher`` is the share of
    matches in which the winner has the larger value, equal values counting half, and
    ``effect_size`` the mean difference in standard deviations. A match counts for a
    metric if both sides have a value. All metrics come from one aggregate.
    """
    won = classification.where(F.col("result") == "win")
    gap = {m: F.col(f"{m}_team").cast("double") - F.col(f"{m}_adv").cast("double") for m in METRIC_COLUMNS}
    facts = won.agg(*[F.struct(
        F.lit(m).alias("metric"), F.count(d).alias("matches"), F.avg((F.signum(d) + 1) / 2).alias("winner_higher"),
        F.avg(d).alias("mean_difference"), F.stddev_samp(d).alias("deviation")).alias(m) for m, d in gap.items()])
    return facts.select(F.inline(F.array(*METRIC_COLUMNS))).select(
        "metric", "matches", "winner_higher", "mean_difference",
        F.when(F.col("deviation") > 0, F.col("mean_difference") / F.col("deviation")).alias("effect_size"))


def _subsets(items: Column, n: int) -> Column:
    """All sub-lists of up to ``n`` of ``items`` in their order, the empty one included."""
    return F.aggregate(items, F.array(F.array().cast("array<string>")), lambda found, item: F.concat(
        found, F.transform(F.filter(found, lambda f: F.size(f) < n), lambda f: F.concat(f, F.array(item)))))


def winning_combinations(classification: DataFrame, n: int = CONDITIONS) -> DataFrame:
    """Win rates of sides that are above or below their opponent in up to ``n`` metrics at once.

    ``gain`` tells what a combination adds: its win rate less the best one among the
    combinations with one condition fewer (for a single condition, the rate of all sides).

    Sides are first counted by all the conditions they meet. At most ``3 ** 9`` such
    patterns exist, so combinations are formed from a small table however many matches there are.
    """
    def met(metric: str) -> Column:
        d = F.col(f"{metric}_team") - F.col(f"{metric}_adv")
        return F.when(d > SAME, f"{metric} higher").when(d < -SAME, f"{metric} lower")

    patterns = (classification.where("result is not null")
                .select(F.array_compact(F.array(*map(met, sorted(METRIC_COLUMNS)))).alias("met"), (F.col("result") == "win").cast("long").alias("won"))
                .groupBy("met").agg(F.count("*").alias("sides"), F.sum("won").alias("wins")))
    found = (patterns.select(F.explode(_subsets(F.col("met"), n)).alias("combination"), "sides", "wins")
             .groupBy("combination").agg(F.sum("sides").alias("sides"), F.sum("wins").alias("wins"))
             .withColumn("win_rate", F.col("wins") / F.col("sides")))
    fewer = F.transform("combination", lambda dropped: F.filter("combination", lambda c: c != dropped))
    best = (found.select("combination", F.explode(fewer).alias("rest"))
            .join(found.select(F.col("combination").alias("rest"), F.col("win_rate").alias("rest_rate")), "rest")
            .groupBy("combination").agg(F.max("rest_rate").alias("rest_rate")))
    return found.join(best, "combination").select(
        F.array_join("combination", ", ").alias("conditions"), "sides", "wins", "win_rate", (F.col("win_rate") - F.col("rest_rate")).alias("gain"))
