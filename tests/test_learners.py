"""Learner laws on a small model table with a planted signal, built by the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlab.functions.columns import fold_of
from matchlab.learning import benchmark as B
from matchlab.learning import learners as L
from matchlab.operators import measures as M
from matchlab.learning.learners import classification_learners, notebook_learners, regression_learners

CLASSES = ("loss", "draw", "win")


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    rows = []
    for m in range(45):
        s = float(rng.normal())
        for side, sign in (("home", 1.0), ("away", -1.0)):
            x1 = sign * s + float(rng.normal(scale=0.3))
            label = "win" if x1 > 0.4 else "loss" if x1 < -0.4 else "draw"
            x2 = None if (m % 9 == 0 and side == "home") else float(rng.normal())  # a few gaps
            rows.append((1000 + m, f"team {side}", label, float(round(x1 * 3)), x1, x2, 1.0, float(sign * s)))
    rows.append((2000, "no result", None, 0.0, 0.1, None, 1.0, 0.0))  # unlabelled row
    schema = ("match_id bigint, team_name string, result string, shots double, x1 double, x2 double, "
              "constant double, goal_difference double")
    return spark.createDataFrame(rows, schema)


def _check_laws(preds, table, k_folds):
    rows = preds.collect()
    labelled = table.where(F.col("result").isNotNull()).count()
    assert len(rows) == labelled
    assert len({(r["match_id"], r["team_name"]) for r in rows}) == labelled
    expected_fold = {r["match_id"]: r["f"] for r in table.select("match_id", fold_of("match_id", 8080, k_folds).alias("f")).collect()}
    for r in rows:
        ps = [r[f"p_{c}"] for c in CLASSES]
        assert all(0.0 <= p <= 1.0 for p in ps)
        assert math.isclose(sum(ps), 1.0, abs_tol=1e-9)
        best = max(range(3), key=lambda i: (ps[i], -i))
        assert r["prediction"] == CLASSES[best]
        assert r["fold"] == expected_fold[r["match_id"]]


FAST = ["rf", "glm", "naive.bayes", "rf.cit", "rf.regularized", "rf.extra", "adaboost.m1", "adaboost.samme", "svm", "xgboost"]


@pytest.mark.parametrize("learner_id", FAST)
def test_classifier_laws(spark, planted, learner_id):
    learner = classification_learners(trees=20)[learner_id]
    task = B.Task("t", planted, "result", ["shots", "x1", "x2", "constant"])
    _check_laws(B.out_of_fold(learner, task, folds=3, parallelism=3), planted, 3)


@pytest.mark.parametrize("name", ["linear_discriminant", "neural_net", "decision_tree", "boosted_stumps",
                                  "adaboost_stumps"])
def test_notebook_classifier_laws(spark, planted, name):
    learner = notebook_learners(trees=20)[name]
    task = B.Task("t", planted, "result", ["shots", "x1", "x2", "constant"])
    _check_laws(B.out_of_fold(learner, task, folds=3, parallelism=3), planted, 3)


def test_elastic_net_beats_the_prior(spark, planted):
    task = B.Task("t", planted, "result", ["shots", "x1", "x2", "constant"])
    preds = B.out_of_fold(classification_learners()["glm"], task, folds=3, parallelism=3)
    acc = preds.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    prior = max(planted.where(F.col("result").isNotNull()).groupBy("result").count().collect(),
                key=lambda r: r["count"])["count"] / planted.where(F.col("result").isNotNull()).count()
    assert acc > prior + 0.15


@pytest.mark.parametrize("learner_id", ["glm", "svm", "xgboost", "rf", "rf.cit", "rf.regularized", "rf.extra"])
def test_regressor_predictions_are_finite(spark, planted, learner_id):
    learner = regression_learners(trees=20)[learner_id]
    task = B.Task("t", planted, "goal_difference", ["shots", "x1", "x2", "constant"], kind="regr")
    rows = B.out_of_fold(learner, task, folds=3, parallelism=3).collect()
    assert len(rows) == planted.count()
    assert all(math.isfinite(r["prediction"]) for r in rows)


def _check_grouped_forest(spark, planted, monkeypatch, learner_id, kind):
    """No fit exceeds the limit, all trees are grown, and each has one vote."""
    monkeypatch.setattr(L, "FIT_ROWS", 300)
    learner = (classification_learners if kind == "classif" else regression_learners)(trees=7)[learner_id]
    task = B.Task("t", planted, "result" if kind == "classif" else "goal_difference", ["shots", "x1", "x2"], kind=kind)
    fitted = B.fit_learner(learner, task, planted, learner.defaults())
    sizes = [trees for _, trees in fitted.model.parts]
    assert sum(sizes) == 7 and max(sizes) * task.labelled().count() <= 300
    columns = [f"p_{c}" for c in CLASSES] if kind == "classif" else ["prediction"]

    def rows(model):
        return np.array([[r[c] for c in columns] for r in B.Fitted(learner, task, fitted.prep, model).predict(planted).orderBy("match_id", "team_name").collect()])

    groups = [rows(L.StoredForest(kind, [part], 3, fitted.model.feature_map)) for part in fitted.model.parts]
    assert not np.allclose(groups[0], groups[1])
    assert np.allclose(rows(fitted.model), np.average(groups, axis=0, weights=sizes))


def test_random_forest_grows_in_groups_of_trees(spark, planted, monkeypatch):
    _check_grouped_forest(spark, planted, monkeypatch, "rf", "classif")


def test_random_forest_regression_grows_in_groups_of_trees(spark, planted, monkeypatch):
    _check_grouped_forest(spark, planted, monkeypatch, "rf", "regr")


def test_screened_forest_grows_in_groups_of_trees(spark, planted, monkeypatch):
    _check_grouped_forest(spark, planted, monkeypatch, "rf.cit", "classif")


def test_screened_forest_regression_grows_in_groups_of_trees(spark, planted, monkeypatch):
    _check_grouped_forest(spark, planted, monkeypatch, "rf.cit", "regr")


def test_pruned_forest_grows_in_groups_of_trees(spark, planted, monkeypatch):
    _check_grouped_forest(spark, planted, monkeypatch, "rf.regularized", "classif")


def test_pruned_forest_regression_grows_in_groups_of_trees(spark, planted, monkeypatch):
    _check_grouped_forest(spark, planted, monkeypatch, "rf.regularized", "regr")


@pytest.mark.parametrize("task", ["classif", "regr"])
def test_forests_do_not_send_grown_trees_to_the_executors(task):
    assert L._forest(task, numTrees=500).getCacheNodeIds()


def test_features_tried_and_cuts_are_two_settings(spark, planted):
    """Their product alone does not decide the model."""
    task = B.Task("t", planted, "result", ["shots", "x1", "x2", "constant", "goal_difference"])
    learner = classification_learners(trees=20)["rf.extra"]
    found = []
    for mtry, cuts in ((4, 5), (5, 4), (4, 5)):
        fitted = B.fit_learner(learner, task, planted, {**learner.defaults(), "mtry": mtry, "cuts": cuts})
        forest = fitted.model.model
        assert forest.getFeatureSubsetStrategy() == str(mtry)
        assert max(tree.depth for tree in forest.trees) > 1
        found.append([tuple(r) for r in fitted.predict(planted).orderBy("match_id", "team_name").collect()])
    assert found[0] == found[2] != found[1]


def test_holdout_comparison_scores_every_learner_on_every_table(spark, planted):
    tasks = [B.Task(name, planted, "result", ["shots", "x1", "constant"]) for name in ("plain", "scaled")]
    learners = [notebook_learners(trees=20)[name] for name in ("naive_bayes", "decision_tree")]
    rows = B.holdout_compare(spark, learners, tasks, ["brier", "accuracy"], scale_tasks=("scaled",)).collect()
    assert {(r["task_id"], r["learner_id"], r["measure"]) for r in rows} == {
        (t.id, lr.id, m) for t in tasks for lr in learners for m in ("brier", "accuracy")}
    assert all(r["error"] is None and 0 <= r["value"] <= 2 for r in rows)


def test_registered_measures_appear_in_every_comparison(spark, planted):
    M.make_measure("sure", "Mean probability of the true class", False, 1.0, 0.0, M.true_class_probability)
    M.make_measure("bias", "Mean error", True, 0.0, 9.0, lambda classes, label, prediction: F.avg(F.col(prediction) - F.col(label)), kind="regr")
    try:
        classes = B.Task("t", planted, "result", ["shots", "x1"])
        numbers = B.Task("t", planted, "goal_difference", ["shots", "x1"], kind="regr")
        bayes, line = classification_learners()["naive.bayes"], regression_learners()["glm"]
        for rows, expected in (
            (B.compare(spark, [bayes], classes, ["brier"], folds=3), {"brier", "sure"}),
            (B.holdout_compare(spark, [bayes], [classes], ["brier"]), {"brier", "sure"}),
            (B.compare(spark, [line], numbers, ["rmse"], folds=3), {"rmse", "bias"}),
        ):
            found = {r["measure"]: r["value"] for r in rows.collect()}
            assert found.keys() == expected and None not in found.values()
    finally:
        M.unregister_measure("sure")
        M.unregister_measure("bias")


def test_tuning_is_seeded_and_picks_the_lowest_score(spark, planted):
    learner = classification_learners()["glm"]
    task = B.Task("t", planted, "result", ["shots", "x1", "x2", "constant"])
    best, trials = B.tune(learner, task, planted.where(F.col("result").isNotNull()), n_candidates=3)
    again = [t.params for t in B.tune(learner, task, planted.where(F.col("result").isNotNull()), n_candidates=3)[1]]
    assert [t.params for t in trials] == again
    assert trials[0].params == learner.defaults()
    scored = [t for t in trials if t.score is not None]
    assert best == min(scored, key=lambda t: (t.score, t.candidate)).params


def test_failed_learner_is_reported(spark, planted):
    class Broken(type(classification_learners()["glm"])):
        def fit(self, data, params, k, seed):
            raise ValueError("made-up failure for the test")
    task = B.Task("t", planted, "result", ["shots", "x1"])
    out = B.compare(spark, [Broken("broken", "classif"), classification_learners()["naive.bayes"]], task,
                    ["brier", "accuracy"], folds=3, parallelism=2).collect()
    broken = [r for r in out if r["learner_id"] == "broken"]
    assert broken and all(r["value"] is None and "made-up failure" in r["error"] for r in broken)
    assert all(r["error"] is None for r in out if r["learner_id"] == "naive.bayes")
