"""Scores of predictions as grouped aggregates.

A prediction table holds one row per scored row with a ``label`` (class
name), a ``prediction`` and one probability column per class
(``p_loss``, ``p_draw``, ``p_win``), plus whatever grouping columns the caller
names (fold, learner, task). Every measure is computed for all groups in the
same job.

Rank measures (the AUC variants and Spearman's rho) need, for every score,
how many rows of each class score lower. Rows are first collapsed to distinct
scores with per-class counts; the running counts are then taken in two
levels: a running sum over at most ``RANK_BUCKETS`` value buckets per group,
plus a running sum inside each bucket. Buckets are cut at quantiles, so they hold
about equally many scores however these are spread, and no group's scores are
ever sorted in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import RESULT_CLASSES

RANK_BUCKETS = 256
# Values drawn for each bucket to find where to cut.
RANK_DRAWS = 64
LOG_LOSS_FLOOR = 1e-15

CLASSIFICATION_MEASURES = ("brier", "rps", "log_loss", "auc_aunu", "accuracy", "mcc")
NOTEBOOK_MEASURES = ("brier", "rps", "log_loss", "auc_aunu", "accuracy", "mcc",
                     "kappa", "auc_aunp", "auc_au1u")
ALL_CLASSIFICATION_MEASURES = ("brier", "rps", "log_loss", "auc_aunu", "accuracy", "mcc",
                               "kappa", "auc_aunp", "auc_au1u", "auc_au1p")
REGRESSION_MEASURES = ("rmse", "spearman")

# Direction, best and worst value of every built-in measure.
MEASURE_RANGES = {
    "brier": (True, 0.0, 2.0),
    "rps": (True, 0.0, 1.0),
    "log_loss": (True, 0.0, math.inf),
    "auc_aunu": (False, 1.0, 0.0),
    "auc_aunp": (False, 1.0, 0.0),
    "auc_au1u": (False, 1.0, 0.0),
    "auc_au1p": (False, 1.0, 0.0),
    "accuracy": (False, 1.0, 0.0),
    "mcc": (False, 1.0, -1.0),
    "kappa": (False, 1.0, -1.0),
    "rmse": (True, 0.0, math.inf),
    "spearman": (False, 1.0, -1.0),
}


def prob_cols(classes: Sequence[str] = RESULT_CLASSES) -> list[str]:
    return [f"p_{c}" for c in classes]


def most_probable(classes: Sequence[str] = RESULT_CLASSES) -> Column:
    """Most probable class; ties go to the earlier class in ``classes``."""
    best = F.lit(classes[0])
    best_p = F.col(f"p_{classes[0]}")
    for c in classes[1:]:
        p = F.col(f"p_{c}")
        best = F.when(p > best_p, F.lit(c)).otherwise(best)
        best_p = F.greatest(best_p, p)
    return best


def _indicator(label: str, cls: str) -> Column:
    return F.when(F.col(label) == F.lit(cls), 1.0).otherwise(0.0)


def _simple_aggs(classes: Sequence[str], label: str, pred: str) -> dict[str, Column]:
    k = len(classes)
    sq = sum(((F.col(f"p_{c}") - _indicator(label, c)) ** 2 for c in classes), F.lit(0.0))
    cum_terms = []
    cp, cy = F.lit(0.0), F.lit(0.0)
    for c in classes:
        cp = cp + F.col(f"p_{c}")
        cy = cy + _indicator(label, c)
        cum_terms.append((cp - cy) ** 2)
    rps = sum(cum_terms, F.lit(0.0)) / F.lit(float(k - 1))
    p_truth = F.lit(None).cast("double")
    for c in classes:
        p_truth = F.when(F.col(label) == F.lit(c), F.col(f"p_{c}")).otherwise(p_truth)
    return {
        "brier": F.avg(sq),
        "rps": F.avg(rps),
        "log_loss": F.avg(-F.log(F.greatest(p_truth, F.lit(LOG_LOSS_FLOOR)))),
        "accuracy": F.avg((F.col(label) == F.col(pred)).cast("double")),
    }


def _margins(classes: Sequence[str], label: str, pred: str) -> list[Column]:
    out = [F.count(F.lit(1)).cast("double").alias("_n"),
           F.sum((F.col(label) == F.col(pred)).cast("double")).alias("_c")]
    for i, c in enumerate(classes):
        out.append(F.sum(_indicator(label, c)).alias(f"_t{i}"))
        out.append(F.sum(F.when(F.col(pred) == F.lit(c), 1.0).otherwise(0.0)).alias(f"_q{i}"))
    return out


def _margin_measures(k: int) -> dict[str, Column]:
    n, c = F.col("_n"), F.col("_c")
    tq = sum((F.col(f"_t{i}") * F.col(f"_q{i}") for i in range(k)), F.lit(0.0))
    qq = sum((F.col(f"_q{i}") ** 2 for i in range(k)), F.lit(0.0))
    tt = sum((F.col(f"_t{i}") ** 2 for i in range(k)), F.lit(0.0))
    mcc_div = F.sqrt((n * n - qq) * (n * n - tt))
    kappa_div = n * n - tq
    return {
        "mcc": F.when(mcc_div != 0, (c * n - tq) / mcc_div),
        "kappa": F.when(kappa_div != 0, (c * n - tq) / kappa_div),
    }


def with_rank_buckets(df: DataFrame, group: Sequence[str], value: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Cut the values of each group into at most ``buckets`` consecutive buckets, as column ``_bucket``.

    The cuts are quantiles of values chosen by their hash, so they are the same
    whenever Spark computes them. ``df`` must hold one row per (group, value).
    """
    group = list(group)
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    share = F.pmod(F.xxhash64(value), F.lit(1 << 30)) / float(1 << 30)
    drawn = df.join(sizes, group, "inner").where(share * F.col("_rows") < buckets * RANK_DRAWS)
    held = drawn.groupBy(*group).agg(F.array_sort(F.collect_list(value)).alias("_drawn"))
    edges = held.select(*group, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.lit(buckets - 1)),
        lambda k: F.get(F.col("_drawn"), F.floor(k * F.size("_drawn") / buckets).cast("int")))).alias("_edges"))
    number = F.size(F.filter("_edges", lambda edge: edge <= F.col(value)))
    return df.join(edges, group, "left").withColumn("_bucket", F.coalesce(number, F.lit(0))).drop("_edges")


def running_below(df: DataFrame, group: Sequence[str], value: str, counts: Sequence[str],
                  buckets: int = RANK_BUCKETS) -> DataFrame:
    """For every distinct ``value`` row, the sums of ``counts`` over rows of the
    same group with a strictly smaller value (columns ``<count>_below``).

    ``df`` must hold one row per (group, value). Offsets of the buckets come from a
    running sum over the bucket totals and the rest from a running sum inside the bucket.
    """
    group = list(group)
    with_b = with_rank_buckets(df, group, value, buckets)
    totals = with_b.groupBy(*group, "_bucket").agg(*[F.sum(c).alias(f"_bt_{c}") for c in counts])
    over_buckets = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_bucket", *[
        F.coalesce(F.sum(f"_bt_{c}").over(over_buckets), F.lit(0)).alias(f"_off_{c}") for c in counts])
    inside = Window.partitionBy(*group, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    out = with_b.join(offsets, [*group, "_bucket"], "inner")
    for c in counts:
        out = out.withColumn(f"{c}_below",
                             F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0)))
    return out.drop("_bucket", *[f"_off_{c}" for c in counts])


def exact_percentiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float]) -> dict[str, list[float] | None]:
    """Percentiles of each column, between the two nearest values; None for a column without values.

    Values are placed by ``running_below``, and only those at the wanted places are
    gathered, so no task holds all values of a column.
    """
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in columns])))
    counted = long.where("_value is not null").groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_n"))
    placed = running_below(counted, ["_column"], "_value", ["_n"])
    sizes = {r["_column"]: r["n"] for r in counted.groupBy("_column").agg(F.sum("_n").alias("n")).collect()}
    wanted = {c: sorted({edge(share * (n - 1)) for share in shares for edge in (math.floor, math.ceil)}) for c, n in sizes.items()}
    if not wanted:
        return dict.fromkeys(columns)
    places = F.create_map(*[x for c, at in wanted.items() for x in (F.lit(c), F.array(*[F.lit(k).cast("long") for k in at]))])
    hit = F.filter(places[F.col("_column")], lambda k: (k >= F.col("_n_below")) & (k < F.col("_n_below") + F.col("_n")))
    found = {(r["_column"], r["place"]): r["_value"] for r in placed.select("_column", "_value", F.explode(hit).alias("place")).collect()}

    def between(c: str, place: float) -> float:
        low, high = math.floor(place), math.ceil(place)
        return found[c, low] if low == high else (high - place) * found[c, low] + (place - low) * found[c, high]

    return {c: [between(c, share * (sizes[c] - 1)) for share in shares] if c in sizes else None for c in columns}


def _auc_table(pred: DataFrame, group: Sequence[str], classes: Sequence[str], label: str) -> DataFrame:
    """Per group: pairwise numerators ``_a{j}{k}`` = sum over class-j rows of
    (class-k rows scored lower by p_j) + half the ties."""
    k = len(classes)
    long = pred.select(*group, F.col(label).alias("_y"), F.inline(F.array(*[
        F.struct(F.lit(j).alias("_j"), F.col(f"p_{c}").alias("_s")) for j, c in enumerate(classes)])))
    counted = long.groupBy(*group, "_j", "_s").agg(*[
        F.sum(F.when(F.col("_y") == F.lit(c), 1).otherwise(0)).alias(f"_n{i}")
        for i, c in enumerate(classes)])
    below = running_below(counted, [*group, "_j"], "_s", [f"_n{i}" for i in range(k)])
    pair_aggs = []
    for j in range(k):
        for m in range(k):
            if j == m:
                continue
            term = F.when(F.col("_j") == j, F.col(f"_n{j}") * (F.col(f"_n{m}_below") + 0.5 * F.col(f"_n{m}")))
            pair_aggs.append(F.sum(term).cast("double").alias(f"_a{j}{m}"))
    return below.groupBy(*group).agg(*pair_aggs)


def _auc_measures(k: int) -> dict[str, Column]:
    n = F.col("_n")
    t = [F.col(f"_t{i}") for i in range(k)]
    present = F.lit(True)
    for ti in t:
        present = present & (ti > 0)
    ovr = []
    for j in range(k):
        num = sum((F.col(f"_a{j}{m}") for m in range(k) if m != j), F.lit(0.0))
        ovr.append(num / (t[j] * (n - t[j])))
    pair = {(j, m): F.col(f"_a{j}{m}") / (t[j] * t[m]) for j in range(k) for m in range(k) if j != m}
    aunu = sum(ovr, F.lit(0.0)) / F.lit(float(k))
    aunp = sum((t[j] / n * ovr[j] for j in range(k)), F.lit(0.0))
    au1u = sum(pair.values(), F.lit(0.0)) / F.lit(float(k * (k - 1)))
    au1p = sum((t[j] / n * v for (j, _), v in pair.items()), F.lit(0.0)) / F.lit(float(k - 1))
    return {name: F.when(present, expr) for name, expr in
            {"auc_aunu": aunu, "auc_aunp": aunp, "auc_au1u": au1u, "auc_au1p": au1p}.items()}


def classification_scores(pred: DataFrame, group: Sequence[str],
                          measures: Sequence[str] = CLASSIFICATION_MEASURES,
                          classes: Sequence[str] = RESULT_CLASSES,
                          label: str = "label", prediction: str = "prediction",
                          custom: Sequence[Measure] = ()) -> DataFrame:
    """One row per group: ``n`` and one column per requested measure."""
    group = list(group)
    k = len(classes)
    simple = _simple_aggs(classes, label, prediction)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [simple[m].alias(m) for m in measures if m in simple]
    aggs += _margins(classes, label, prediction)
    aggs += [m.aggregate(classes, label, prediction).alias(m.id) for m in custom]
    base = pred.groupBy(*group).agg(*aggs)
    derived = {**_margin_measures(k)}
    needs_auc = any(m.startswith("auc_") for m in measures)
    if needs_auc:
        base = base.join(_auc_table(pred, group, classes, label), group, "left")
        derived.update(_auc_measures(k))
    cols = [*group, "n"]
    for m in measures:
        cols.append(derived[m].alias(m) if m in derived else F.col(m))
    cols += [F.col(m.id) for m in custom]
    return base.select(*cols)


# --- Regression -----------------------------------------------------------------------

def _average_ranks(df: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """Average rank of each distinct ``value`` within the group: ``(group..., value, name)``.

    Ties share the mean of their ranks.
    """
    distinct = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = running_below(distinct, group, value, ["_cnt"]).withColumn(
        name, F.col("_cnt_below") + (F.col("_cnt") + 1) / 2.0)
    return ranked.select(*group, value, name)


def regression_scores(pred: DataFrame, group: Sequence[str],
                      measures: Sequence[str] = REGRESSION_MEASURES,
                      label: str = "label", prediction: str = "prediction",
                      custom: Sequence[Measure] = ()) -> DataFrame:
    """One row per group: ``n``, root mean squared error, Spearman's rho and ``custom`` measures."""
    group = list(group)
    base = pred.select(*group, F.col(label).cast("double").alias("_y"),
                       F.col(prediction).cast("double").alias("_f"))
    out = base.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("_f") - F.col("_y")) ** 2)).alias("rmse"))
    if "spearman" in measures:
        ranks = (base
                 .join(_average_ranks(base, group, "_y", "_ry"), [*group, "_y"], "inner")
                 .join(_average_ranks(base, group, "_f", "_rf"), [*group, "_f"], "inner"))
        rho = ranks.groupBy(*group).agg(
            F.covar_samp("_ry", "_rf").alias("_cov"),
            F.stddev_samp("_ry").alias("_sy"), F.stddev_samp("_rf").alias("_sf"))
        rho = rho.select(*group, F.when((F.col("_sy") > 0) & (F.col("_sf") > 0),
                                        F.col("_cov") / (F.col("_sy") * F.col("_sf"))).alias("spearman"))
        out = out.join(rho, group, "left")
    if custom:
        own = pred.groupBy(*group).agg(*[m.aggregate((), label, prediction).alias(m.id) for m in custom])
        out = out.join(own, group, "left")
    return out.select(*group, "n", *measures, *[m.id for m in custom])


# --- User-defined measures ---------------------------------------------------------------

@dataclass(frozen=True)
class Measure:
    """A named score computed as one aggregate over a prediction table.

    ``fn(classes, label, prediction)`` returns an aggregate ``Column`` over the
    table's columns (``label``, ``prediction`` and ``p_<class>``).
    """
    id: str
    name: str
    minimize: bool
    best: float
    worst: float
    fn: Callable[[Sequence[str], str, str], Column]
    kind: str = "classif"  # or "regr", for predictions of a number

    def aggregate(self, classes: Sequence[str], label: str, prediction: str) -> Column:
        return self.fn(classes, label, prediction)


_REGISTRY: dict[str, Measure] = {}


def make_measure(id: str, name: str, minimize: bool, best: float, worst: float,
                 fn: Callable[[Sequence[str], str, str], Column], kind: str = "classif") -> Measure:
    """Register a measure so every benchmark of its kind computes it next to the built-ins."""
    m = Measure(id, name, minimize, best, worst, fn, kind)
    _REGISTRY[id] = m
    MEASURE_RANGES[id] = (minimize, best, worst)
    return m


def registered_measures(kind: str = "classif") -> list[Measure]:
    return [m for m in _REGISTRY.values() if m.kind == kind]


def unregister_measure(id: str) -> None:
    _REGISTRY.pop(id, None)


def true_class_probability(classes: Sequence[str], label: str, prediction: str) -> Column:
    """Mean probability given to the true class."""
    p = F.lit(None).cast("double")
    for c in classes:
        p = F.when(F.col(label) == F.lit(c), F.col(f"p_{c}")).otherwise(p)
    return F.avg(p)


# --- Reshaping and display ----------------------------------------------------------------

def unpivot_scores(wide: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Wide scores (one column per measure) to long ``(keys..., measure, value)``; nulls kept."""
    return wide.unpivot(list(keys), list(measures), "measure", "value")


# Display names of the score measures; any other measure keeps its own name.
MEASURE_DISPLAY_NAMES = {
    "kappa": "Cohen's kappa",
    "log_loss": "Logarithmic loss",
    "accuracy": "Accuracy",
    "auc_aunu": "AUC",
    "brier": "Brier score",
    "mcc": "Matthews correlation coefficient",
}


def display_name(measure: str | Column) -> Column:
    c = F.col(measure) if isinstance(measure, str) else measure
    out = c
    for key, shown in MEASURE_DISPLAY_NAMES.items():
        out = F.when(c == F.lit(key), F.lit(shown)).otherwise(out)
    return out


def label_measures(long: DataFrame, measure: str = "measure") -> DataFrame:
    """Add ``display``: the measure's display name; unknown measures pass through."""
    return long.withColumn("display", display_name(measure))


def leaderboard(per_fold: DataFrame, keys: Sequence[str], measures: Sequence[str],
                folds: int) -> DataFrame:
    """Mean of per-fold scores per key and measure; null unless all ``folds`` folds have a value.

    ``per_fold`` is wide (one column per measure) with the key columns and a
    fold column; missing folds and null scores both void the mean.
    """
    long = unpivot_scores(per_fold, [*keys, "fold"], measures)
    return (long.groupBy(*keys, "measure")
            .agg(F.avg("value").alias("_mean"), F.count("value").alias("folds"))
            .select(*keys, "measure",
                    F.when(F.col("folds") == folds, F.col("_mean")).alias("value"),
                    "folds"))
