"""Cross-validated fitting, tuning and comparison of learners.

The model table is checkpointed once (to the shared checkpoint folder), so
the event pipeline behind it runs once however many models are fitted.
Folds come from the match-id hash (:mod:`matchlab.operators.resampling`),
so a match's two rows never straddle training and test. Tuning is a seeded
random search, defaults first, scored by inner cross-validation on the
training rows only, then a refit on all of them.

Fits of different (learner, fold) cells are independent Spark jobs; they are
submitted from a small thread pool so the cluster runs several at once. A
failing learner is reported with its error text and the others go on.
"""

from __future__ import annotations

import json
import logging
import math
import traceback
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import RESULT_CLASSES, any_null, fold_of
from ..operators import measures as M
from ..operators.resampling import DEFAULT_SEED, INNER_FOLDS, OUTER_FOLDS, scaling_stats, scale_columns
from ..session import ensure_checkpoint_dir
from .frame import LABEL, TARGET, assemble, fit_prep, label_index, probability_columns
from .learners import Learner, with_classes

log = logging.getLogger(__name__)

KEYS = ("match_id", "team_name")


@dataclass
class Task:
    """A model table, its target and its features."""
    id: str
    table: DataFrame
    target: str
    features: list[str]
    kind: str = "classif"
    classes: tuple[str, ...] = RESULT_CLASSES
    keys: tuple[str, ...] = KEYS

    def labelled(self) -> DataFrame:
        return self.table.where(F.col(self.target).isNotNull())


# Rows per partition of a checkpointed model table. Iterative fitters run one
# Spark job per iteration, so a small table in many partitions pays the task
# overhead many times over; a large one keeps enough partitions to spread.
ROWS_PER_PARTITION = 50_000


def persist_table(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The frame is cached while it is counted and written, so its plan runs
    once; the checkpoint keeps one partition per ``ROWS_PER_PARTITION`` rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        rows = cached.count()
        parts = max(1, math.ceil(rows / ROWS_PER_PARTITION))
        sized = cached.coalesce(parts) if parts < cached.rdd.getNumPartitions() else cached
        return sized.checkpoint(eager=True)
    finally:
        cached.unpersist()


@dataclass
class Fitted:
    """A learner fitted on some rows, with the preprocessing fitted on the same rows."""
    learner: Learner
    task: Task
    prep: Any
    model: Any
    params: dict[str, Any] = field(default_factory=dict)

    def predict(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Predictions for ``df``: ``keep`` columns, then class probabilities and
        the most probable class, or a numeric ``prediction``."""
        keep = list(dict.fromkeys([*self.task.keys, *keep]))
        data = assemble(df, self.prep, keep)
        out = self.model.transform(data)
        if self.task.kind == "classif":
            probs = probability_columns("probability", self.task.classes)
            scored = out.select(*keep, *probs)
            return scored.withColumn("prediction", M.most_probable(self.task.classes))
        return out.select(*keep, F.col("prediction").cast("double").alias("prediction"))


def fit_learner(learner: Learner, task: Task, train: DataFrame, params: dict[str, Any],
                seed: int = DEFAULT_SEED) -> Fitted:
    """Fit preprocessing and ``learner`` on ``train`` (rows with a target)."""
    rows = train.where(F.col(task.target).isNotNull())
    if learner.complete_rows:
        rows = rows.where(~any_null(task.features))
    prep = fit_prep(rows, task.features, scale=learner.scale)
    if task.kind == "classif":
        data = assemble(rows.withColumn(LABEL, label_index(task.target, task.classes)), prep, [LABEL])
        data = with_classes(data, len(task.classes))
    else:
        data = assemble(rows.withColumn(TARGET, F.col(task.target).cast("double")), prep, [TARGET])
    data = data.persist()
    try:
        model = learner.fit(data, params, len(task.classes), seed)
    finally:
        data.unpersist()
    return Fitted(learner, task, prep, model, dict(params))


# --- Tuning ---------------------------------------------------------------------------------

def candidates(learner: Learner, n: int, seed: int = DEFAULT_SEED) -> list[dict[str, Any]]:
    """``n`` parameter sets: the defaults first, then seeded random draws."""
    rng = np.random.default_rng(seed)
    out = [learner.defaults()]
    while len(out) < max(n, 1):
        out.append({**{k: p.draw(rng) for k, p in learner.space.items()}, **learner.fixed})
    return out


def _score_column(task: Task) -> str:
    return "brier" if task.kind == "classif" else "rmse"


def _fold_scores(task: Task, preds: DataFrame, group: Sequence[str]) -> DataFrame:
    if task.kind == "classif":
        return M.classification_scores(preds.withColumnRenamed(task.target, "label"), group,
                                       ["brier"], task.classes)
    return M.regression_scores(preds.withColumnRenamed(task.target, "label"), group, ["rmse"])


@dataclass
class Trial:
    candidate: int
    params: dict[str, Any]
    score: float | None


def tune(learner: Learner, task: Task, train: DataFrame, n_candidates: int = 10,
         seed: int = DEFAULT_SEED, inner_folds: int = INNER_FOLDS,
         parallelism: int = 4) -> tuple[dict[str, Any], list[Trial]]:
    """Seeded random search scored by inner cross-validation on ``train``.

    Inner folds use ``md5('<seed+1>:' || match_id)``. A candidate's score is
    the mean of its per-fold Brier scores (RMSE for regression); the lowest
    wins, ties to the earlier candidate. ``parallelism`` candidates are fitted at once.
    """
    train = train.withColumn("_inner", fold_of("match_id", seed + 1, inner_folds))
    present = sorted(r["_inner"] for r in train.select("_inner").distinct().collect())

    def attempt(i: int, params: dict[str, Any]) -> Trial:
        try:
            parts = []
            for j in present:
                fitted = fit_learner(learner, task, train.where(F.col("_inner") != j), params, seed)
                parts.append(fitted.predict(train.where(F.col("_inner") == j), [task.target, "_inner"]))
            preds = parts[0]
            for p in parts[1:]:
                preds = preds.unionByName(p)
            scored = _fold_scores(task, preds, ["_inner"]).agg(
                F.avg(_score_column(task)).alias("s")).first()["s"]
        except Exception as exc:
            log.warning("candidate %s of %s failed: %s", i, learner.id, exc)
            scored = None
        return Trial(i, params, scored)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        trials = list(pool.map(attempt, *zip(*enumerate(candidates(learner, n_candidates, seed)))))
    scored_trials = [t for t in trials if t.score is not None]
    if not scored_trials:
        return learner.defaults(), trials
    best = min(scored_trials, key=lambda t: (t.score, t.candidate))
    return best.params, trials


def trials_frame(spark: SparkSession, trials: list[Trial], chosen: int | None) -> DataFrame:
    rows = [(t.candidate, json.dumps(t.params, sort_keys=True), t.score, t.candidate == chosen)
            for t in trials]
    return spark.createDataFrame(rows, "candidate int, params string, mean_brier double, chosen boolean")


def tune_and_fit(learner: Learner, task: Task, train: DataFrame, n_candidates: int,
                 seed: int = DEFAULT_SEED) -> Fitted:
    params = learner.defaults()
    if learner.tuned and n_candidates > 1:
        params, _ = tune(learner, task, train, n_candidates, seed)
    return fit_learner(learner, task, train, params, seed)


# --- Cross-validation --------------------------------------------------------------------------

@dataclass
class CellResult:
    learner_id: str
    fold: int
    predictions: DataFrame | None
    error: str | None


def with_folds(task: Task, seed: int = DEFAULT_SEED, k: int = OUTER_FOLDS) -> DataFrame:
    return task.labelled().withColumn("fold", fold_of("match_id", seed, k))


def _cell(learner: Learner, task: Task, table: DataFrame, fold: int, n_candidates: int,
          seed: int) -> CellResult:
    try:
        train = table.where(F.col("fold") != fold)
        test = table.where(F.col("fold") == fold)
        if learner.complete_rows:
            test = test.where(~any_null(task.features))
        fitted = tune_and_fit(learner, task, train, n_candidates, seed)
        preds = fitted.predict(test, ["fold", task.target])
        return CellResult(learner.id, fold, preds, None)
    except Exception as exc:
        log.warning("%s failed on fold %s: %s", learner.id, fold, exc)
        return CellResult(learner.id, fold, None, f"{type(exc).__name__}: {exc}".strip()
                          or traceback.format_exc(limit=1))


def cross_validate(learners: Sequence[Learner], task: Task, n_candidates: int = 1,
                   seed: int = DEFAULT_SEED, folds: int = OUTER_FOLDS,
                   parallelism: int = 4) -> dict[str, tuple[DataFrame | None, str | None]]:
    """Out-of-fold predictions of every learner: ``{learner_id: (predictions, error)}``.

    Every labelled row is predicted once, by the model of the fold that left
    it out. Each learner's predictions are checkpointed, so later scoring
    reads them back instead of refitting.
    """
    table = persist_table(with_folds(task, seed, folds))
    present = sorted(r["fold"] for r in table.select("fold").distinct().collect())
    cells = [(lr, f) for lr in learners for f in present]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(lambda c: _cell(c[0], task, table, c[1], n_candidates, seed), cells))
    out: dict[str, tuple[DataFrame | None, str | None]] = {}
    for lr in learners:
        mine = [r for r in results if r.learner_id == lr.id]
        errors = [r.error for r in mine if r.error]
        if errors:
            out[lr.id] = (None, errors[0])
            continue
        preds = mine[0].predictions
        for r in mine[1:]:
            preds = preds.unionByName(r.predictions)
        try:
            out[lr.id] = (persist_table(preds), None)
        except Exception as exc:
            out[lr.id] = (None, f"{type(exc).__name__}: {exc}")
    return out


def _registered(task: Task, measures: Sequence[str]) -> list[M.Measure]:
    """Measures that users registered for this kind of task, besides those asked for."""
    return [m for m in M.registered_measures(task.kind) if m.id not in measures]


def score_predictions(task: Task, preds: DataFrame, group: Sequence[str],
                      measures: Sequence[str]) -> DataFrame:
    """One row per group with the measures asked for and the registered ones."""
    labelled = preds.withColumnRenamed(task.target, "label")
    custom = _registered(task, measures)
    if task.kind == "classif":
        return M.classification_scores(labelled, group, measures, task.classes, custom=custom)
    return M.regression_scores(labelled, group, measures, custom=custom)


def compare(spark: SparkSession, learners: Sequence[Learner], task: Task,
            measures: Sequence[str], n_candidates: int = 1, seed: int = DEFAULT_SEED,
            folds: int = OUTER_FOLDS, parallelism: int = 4) -> DataFrame:
    """Mean per-fold score per (learner_id, measure), with the error text of failed learners.

    A mean covers the folds that have test rows; a null fold score voids it. The
    predictions of all learners are scored together.
    """
    results = cross_validate(learners, task, n_candidates, seed, folds, parallelism)
    names = [*measures, *[m.id for m in _registered(task, measures)]]
    every = None
    for name, (preds, _) in results.items():
        if preds is not None:
            own = preds.withColumn("learner_id", F.lit(name))
            every = own if every is None else every.unionByName(own)
    means = {}
    if every is not None:
        per_fold = score_predictions(task, every, ["learner_id", "fold"], measures)
        whole = [F.when(F.count(m) == F.count(F.lit(1)), F.avg(m)).cast("double").alias(m) for m in names]
        means = {row["learner_id"]: row for row in per_fold.groupBy("learner_id").agg(*whole).collect()}
    rows = [(lr.id, m, means[lr.id][m] if lr.id in means else None,
             None if lr.id in means else results[lr.id][1] or "no rows to predict") for lr in learners for m in names]
    return spark.createDataFrame(rows, "learner_id string, measure string, value double, error string")


def out_of_fold(learner: Learner, task: Task, n_candidates: int = 1, seed: int = DEFAULT_SEED,
                folds: int = OUTER_FOLDS, parallelism: int = 4) -> DataFrame:
    """Out-of-fold predictions of one learner, with ``label`` in place of the target."""
    preds, error = cross_validate([learner], task, n_candidates, seed, folds, parallelism)[learner.id]
    if preds is None:
        raise RuntimeError(f"{learner.id} failed: {error}")
    cols = [*task.keys, "fold", F.col(task.target).alias("label"), "prediction"]
    if task.kind == "classif":
        cols += [f"p_{c}" for c in task.classes]
    return preds.select(*cols)


# --- Holdout comparison ----------------------------------------------------------------------------

def holdout_compare(spark: SparkSession, learners: Sequence[Learner], tasks: Sequence[Task],
                    measures: Sequence[str], seed: int = DEFAULT_SEED, parallelism: int = 4,
                    scale_tasks: Sequence[str] = ()) -> DataFrame:
    """Score every learner on every task with one shared holdout split.

    Test rows are those whose match hash is 0 mod 3. Tasks named in
    ``scale_tasks`` have their features standardised on the training part.
    """
    jobs = []
    for task in tasks:
        table = task.labelled().withColumn("_test", (fold_of("match_id", seed, 3) == 0))
        if task.id in scale_tasks:
            stats = scaling_stats(table.where(~F.col("_test")), task.features)
            table = scale_columns(table, stats)
        table = persist_table(table)
        for lr in learners:
            jobs.append((task, table, lr))

    def run(job):
        task, table, lr = job
        names = [*measures, *[m.id for m in _registered(task, measures)]]
        try:
            fitted = fit_learner(lr, task, table.where(~F.col("_test")), lr.defaults(), seed)
            preds = fitted.predict(table.where(F.col("_test")), [task.target]).withColumn("fold", F.lit(0))
            sc = score_predictions(task, preds, ["fold"], measures).first()
            return [(task.id, lr.id, m, None if sc is None or sc[m] is None else float(sc[m]), None) for m in names]
        except Exception as exc:
            return [(task.id, lr.id, m, None, f"{type(exc).__name__}: {exc}") for m in names]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = [r for rs in pool.map(run, jobs) for r in rs]
    return spark.createDataFrame(
        rows, "task_id string, learner_id string, measure string, value double, error string")
