"""A team's form: its metrics in the matches before a given one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .metrics import METRIC_COLUMNS

FORM_MATCHES = 5


def listed_sides(latest: DataFrame) -> DataFrame:
    """Two rows per listed match, home and away, with the team as the listing names it."""
    return latest.select("match_id", "match_date", F.inline(F.array(*[F.struct(
        F.lit(side).alias("side"), F.col(f"{side}_team.{side}_team_id").alias("team_id"),
        F.col(f"{side}_team.{side}_team_name").alias("team_name")) for side in ("home", "away")])))


def team_form(latest: DataFrame, metrics: DataFrame, n: int = FORM_MATCHES) -> DataFrame:
    """Mean metrics of each side over its team's last ``n`` matches before that day.

    ``latest`` holds the newest listing of every match, scheduled ones too, and ``metrics`` the
    team metrics of matches that were played. Matches of the same day never count,
    so no result of a day can leak into its own forecasts. Ties in date go to the larger
    match id. ``matches`` is the number found; without any, the means are null.

    Matches are first gathered by team and day. Days with matches are numbered, and a
    window over the ``n`` numbers before a day then holds all that can count.
    """
    sides = listed_sides(latest)
    played = F.struct("match_date", "match_id", *METRIC_COLUMNS)
    known = sides.join(metrics.withColumn("_played", F.lit(True)), ["match_id", "team_name"], "left")
    days = (known.where("team_id is not null and match_date is not null").groupBy("team_id", "match_date")
            .agg(F.collect_list(F.when(F.col("_played"), played)).alias("held")))
    order = Window.partitionBy("team_id").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("number", F.coalesce(F.sum((F.size("held") > 0).cast("int")).over(order), F.lit(0)))
    before = Window.partitionBy("team_id").orderBy("number").rangeBetween(-n, -1)
    last = F.slice(F.reverse(F.array_sort(F.flatten(F.collect_list("held").over(before)))), 1, n)
    form = days.select("team_id", "match_date", last.alias("last"))

    def mean(metric: str) -> Column:
        values = F.filter(F.transform("last", lambda m: m[metric].cast("double")), lambda v: v.isNotNull())
        return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / F.size(values)).alias(metric)

    return sides.join(form, ["team_id", "match_date"], "left").select(
        "match_id", "side", "team_id", "team_name", F.coalesce(F.size("last"), F.lit(0)).cast("long").alias("matches"), *map(mean, METRIC_COLUMNS))
