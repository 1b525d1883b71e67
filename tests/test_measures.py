"""Scores, folds, scaling and density on small prediction tables built by the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlab.operators import measures as M
from matchlab.operators.density import kernel_density
from matchlab.operators.resampling import holdout_split, kfold_assignment, standardize, warn_empty_folds

ROWS = [("win", .1, .2, .7), ("win", .2, .5, .3), ("draw", .3, .4, .3),
        ("loss", .6, .3, .1), ("loss", .3, .2, .5), ("win", .2, .2, .6)]
SCHEMA = "fold int, label string, p_loss double, p_draw double, p_win double"


def _preds(spark, rows):
    return spark.createDataFrame([(0,) + r for r in rows], SCHEMA).withColumn("prediction", M.most_probable())


def test_classification_measures(spark):
    r = M.classification_scores(_preds(spark, ROWS), ["fold"], M.ALL_CLASSIFICATION_MEASURES).first()
    want = {"brier": 0.456667, "rps": 0.16, "log_loss": 0.783760, "accuracy": 0.666667,
            "kappa": 0.478261, "mcc": 0.5, "auc_aunu": 0.856944, "auc_aunp": 0.8625,
            "auc_au1u": 0.847222, "auc_au1p": 0.847222}
    for k, v in want.items():
        assert math.isclose(r[k], v, abs_tol=1e-6), (k, r[k], v)


def test_pairwise_aucs_differ_with_repeated_rows(spark):
    rows = ROWS + [r for r in ROWS if r[0] == "loss"]
    r = M.classification_scores(_preds(spark, rows), ["fold"], ["auc_au1u", "auc_au1p"]).first()
    assert math.isclose(r["auc_au1u"], 0.847222, abs_tol=1e-6)
    assert math.isclose(r["auc_au1p"], 0.854167, abs_tol=1e-6)


def test_rps_depends_on_class_order(spark):
    preds = _preds(spark, ROWS)
    r = M.classification_scores(preds, ["fold"], ["rps"], classes=("draw", "loss", "win")).first()
    assert math.isclose(r["rps"], 0.159167, abs_tol=1e-6)


def test_absent_class_gives_null_auc(spark):
    rows = [r for r in ROWS if r[0] != "draw"]
    r = M.classification_scores(_preds(spark, rows), ["fold"], ["auc_aunu", "brier"]).first()
    assert r["auc_aunu"] is None and r["brier"] is not None


def test_regression_measures(spark):
    df = spark.createDataFrame([(0, float(a), b) for a, b in
                                zip([2, -2, 0, 0, 1, -1], [1.5, -1.0, 0.5, -0.5, 0.5, -1.5])],
                               "fold int, label double, prediction double")
    r = M.regression_scores(df, ["fold"]).first()
    assert math.isclose(r["rmse"], 0.612372, abs_tol=1e-6)
    assert math.isclose(r["spearman"], 0.897059, abs_tol=1e-6)


def test_rank_buckets_do_not_change_auc(spark):
    rng = np.random.default_rng(1)
    rows = [(["loss", "draw", "win"][int(rng.integers(0, 3))],) + tuple(float(p) for p in rng.dirichlet([1, 1, 1]))
            for _ in range(300)]
    preds = _preds(spark, rows)
    a = M.classification_scores(preds, ["fold"], ["auc_aunu"]).first()["auc_aunu"]
    labels = np.array([r[0] for r in rows])
    probs = np.array([r[1:] for r in rows])
    brute = []
    for j, c in enumerate(["loss", "draw", "win"]):
        pos, neg = probs[labels == c, j], probs[labels != c, j]
        wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        brute.append(wins / (len(pos) * len(neg)))
    assert math.isclose(a, float(np.mean(brute)), abs_tol=1e-12)


def test_ranks_of_scores_piled_near_the_ends(spark):
    """Buckets stay even although nearly all scores lie within a millionth of 0 or 1."""
    rng = np.random.default_rng(4)
    scores = np.unique(np.concatenate([rng.random(9000) * 1e-6, 1 - rng.random(9000) * 1e-6, rng.random(50)]))
    rows = spark.createDataFrame([("a", float(x), 2) for x in scores] + [("b", 0.5, 3)], "g string, x double, n int")
    sizes = [r["count"] for r in M.with_rank_buckets(rows, ["g"], "x", 32).groupBy("g", "_bucket").count().collect()]
    assert max(sizes) < 2 * len(scores) / 32
    below = {(r["g"], r["x"]): r["n_below"] for r in M.running_below(rows, ["g"], "x", ["n"], 32).collect()}
    assert below == {**{("a", float(x)): 2 * k for k, x in enumerate(scores)}, ("b", 0.5): 0}


def test_exact_percentiles(spark):
    rng = np.random.default_rng(6)
    rows = [(float(x), None, float(x // 3) if x > -1 else None) for x in rng.normal(size=501).round(1) * 7]
    df = spark.createDataFrame(rows, "x double, empty double, ties double")
    shares = [k / 20 for k in range(21)]
    found = M.exact_percentiles(df, ["x", "empty", "ties"], shares)
    for name, at in (("x", 0), ("ties", 2)):
        values = [r[at] for r in rows if r[at] is not None]
        assert np.allclose(found[name], np.quantile(values, shares), atol=1e-12)
    assert found["empty"] is None
    assert M.exact_percentiles(df.limit(0), ["x"], shares) == {"x": None}


def test_leaderboard_voids_missing_folds(spark):
    wide = spark.createDataFrame([("t", "l", 0, 1.0), ("t", "l", 1, 3.0), ("t", "m", 0, 2.0),
                                  ("t", "m", 1, None)], "task_id string, learner_id string, fold int, brier double")
    got = {r["learner_id"]: (r["value"], r["folds"])
           for r in M.leaderboard(wide, ["task_id", "learner_id"], ["brier"], 2).collect()}
    assert got == {"l": (2.0, 2), "m": (None, 1)}


def test_display_names_and_learner_ids(spark):
    from matchlab.functions.columns import clean_learner_id
    df = spark.createDataFrame([("kappa", "classif.glmnet.tuned"), ("rps", "classif.lda"), ("Kappa", "rf")],
                               "measure string, learner string")
    got = df.select(M.display_name("measure").alias("d"), clean_learner_id("learner").alias("l")).collect()
    assert [tuple(r) for r in got] == [("Cohen's kappa", "glmnet"), ("rps", "lda"), ("Kappa", "rf")]


def test_folds_keep_matches_together(spark):
    table = spark.createDataFrame([(m, t) for m in range(40) for t in ("a", "b")], "match_id bigint, team_name string")
    folds = kfold_assignment(table, report_empty=False)
    per_match = folds.groupBy("match_id").agg(F.count_distinct("fold").alias("f"),
                                              F.count_distinct("inner_fold").alias("i"))
    assert per_match.where("f > 1 or i > 1").count() == 0
    again = kfold_assignment(table.repartition(7), report_empty=False)
    assert sorted(map(tuple, folds.collect())) == sorted(map(tuple, again.collect()))
    split = holdout_split(table).groupBy("match_id").agg(F.count_distinct("split").alias("s"))
    assert split.where("s > 1").count() == 0


def test_empty_outer_and_inner_folds_are_reported(spark):
    rows = spark.createDataFrame([(0, 0), (0, 1), (1, 1)], "fold int, inner_fold int")
    assert warn_empty_folds(rows, 3, 2) == ["fold 2 of 3 has no rows", "inner fold 0 of 2 has no rows when fold 0 is held out"]


def test_standardize_gives_mean_zero_unit_sd(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, None), (2, 2.0, 5.0, 1.0), (3, 6.0, 5.0, 3.0)],
                               "k int, x double, constant double, gaps double")
    out = standardize(df, ["x", "constant", "gaps"])
    stats = out.agg(F.avg("x"), F.stddev_samp("x"), F.max("constant"), F.count("gaps")).first()
    assert abs(stats[0]) < 1e-12 and math.isclose(stats[1], 1.0) and stats[2] == 0.0 and stats[3] == 2


def test_density_bandwidth_and_values(spark):
    values = [0.0, 2.0, 6.0, 10.0]
    df = spark.createDataFrame([("c", v) for v in values], "cohort string, x double")
    rows = kernel_density(df).orderBy("point").collect()
    assert len(rows) == 512
    bw = rows[0]["bandwidth"]
    assert math.isclose(bw, 2.799551, abs_tol=1e-6)
    for r in (rows[0], rows[200], rows[511]):
        brute = np.mean(np.exp(-0.5 * ((r["x"] - np.array(values)) / bw) ** 2) / math.sqrt(2 * math.pi)) / bw
        assert math.isclose(r["density"], brute, rel_tol=1e-12)
    at0 = np.mean(np.exp(-0.5 * ((0 - np.array(values)) / bw) ** 2) / math.sqrt(2 * math.pi)) / bw
    assert math.isclose(at0, 0.066871, abs_tol=1e-6)
    assert math.isclose(rows[0]["x"], -3 * bw) and math.isclose(rows[511]["x"], 10 + 3 * bw)


@pytest.mark.parametrize("n", [1])
def test_density_skips_cohorts_with_one_value(spark, n):
    df = spark.createDataFrame([("c", 1.0)] * n, "cohort string, x double")
    assert kernel_density(df).count() == 0
