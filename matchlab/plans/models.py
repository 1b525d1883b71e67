"""Model jobs over a folder of feed tables: predictions, tuning and comparisons.

Every job builds its model table from the feeds with :mod:`matchlab.plans.tables`,
so its work grows with the data. Budgets that multiply the number of fits
(tuning candidates, forest sizes) are parameters; the defaults below keep a
full comparison to a few hundred small fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import any_null, clean_learner_id
from ..operators import measures as M
from ..operators import resampling
from ..operators.inputs import MODEL_FEATURES
from ..operators.metrics import RECEIPT_METRIC_COLUMNS
from ..operators.resampling import DEFAULT_SEED
from . import tables
from ..learning import benchmark as B
from ..learning import explain, forecast, kept
from ..session import shared_dir
from ..sources.written import fingerprint
from ..learning.learners import classification_learners, notebook_learners, regression_learners

# Tuning candidates per tuned learner and outer fold in the registered jobs
# (defaults first, then seeded random draws).
TUNING_CANDIDATES = 3
PARALLELISM = 8
# The same for jobs that tune a single model.
SINGLE_CANDIDATES = 10


def classification_task(spark: SparkSession, data_dir: str) -> B.Task:
    return B.Task("classification", tables.classification_input(spark, data_dir), "result",
                  list(MODEL_FEATURES))


def regression_task(spark: SparkSession, data_dir: str) -> B.Task:
    return B.Task("regression", tables.regression_input(spark, data_dir), "goal_difference",
                  list(MODEL_FEATURES), kind="regr")


def match_task(spark: SparkSession, data_dir: str) -> B.Task:
    feats = [f"{m}_{s}" for s in ("home", "away") for m in RECEIPT_METRIC_COLUMNS]
    table = tables.match_input(spark, data_dir).withColumn("team_name", F.lit(None).cast("string"))
    return B.Task("match", table, "result", feats, classes=("away", "draw", "home"))


def team_only_task(spark: SparkSession, data_dir: str) -> B.Task:
    return B.Task("team_only", tables.team_only_input(spark, data_dir), "result",
                  ["home", *RECEIPT_METRIC_COLUMNS])


# --- Out-of-fold predictions of single learners ------------------------------------------

def class_predictions(spark: SparkSession, data_dir: str, learner_id: str = "glm",
                      n_candidates: int = 1) -> DataFrame:
    """Out-of-fold class probabilities of one classifier (defaults unless ``n_candidates`` > 1)."""
    learner = classification_learners()[learner_id]
    return B.out_of_fold(learner, classification_task(spark, data_dir), n_candidates,
                         parallelism=PARALLELISM)


def regression_predictions(spark: SparkSession, data_dir: str, learner_id: str = "glm",
                           n_candidates: int = 1) -> DataFrame:
    """Out-of-fold goal-difference predictions of one regressor."""
    learner = regression_learners()[learner_id]
    return B.out_of_fold(learner, regression_task(spark, data_dir), n_candidates,
                         parallelism=PARALLELISM)


def _classifier(spark, data_dir, learner, n_candidates=1, complete_rows=False) -> DataFrame:
    task = classification_task(spark, data_dir)
    if complete_rows:
        learner.complete_rows = True
        task.table = task.table.where(~any_null(task.features))
    return B.out_of_fold(learner, task, n_candidates, parallelism=PARALLELISM)


def _regressor(spark, data_dir, learner, n_candidates=1) -> DataFrame:
    return B.out_of_fold(learner, regression_task(spark, data_dir), n_candidates,
                         parallelism=PARALLELISM)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest of 500 trees, untuned."""
    return _classifier(spark, data_dir, classification_learners()["rf"])


def screened_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest on features passing a family-wise corrected test, untuned."""
    return _classifier(spark, data_dir, classification_learners()["rf.cit"])


def pruned_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest refit on the features the first forest found important, untuned."""
    return _classifier(spark, data_dir, classification_learners()["rf.regularized"])


def random_cut_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-cut forest tuned over features per split and cuts per feature."""
    return _classifier(spark, data_dir, classification_learners()["rf.extra"], TUNING_CANDIDATES)


def adaboost_m1(spark: SparkSession, data_dir: str) -> DataFrame:
    """AdaBoost.M1 tuned over vote rule, rounds and depth."""
    return _classifier(spark, data_dir, classification_learners()["adaboost.m1"], TUNING_CANDIDATES)


def adaboost_samme(spark: SparkSession, data_dir: str) -> DataFrame:
    """SAMME AdaBoost tuned over rounds and depth."""
    return _classifier(spark, data_dir, classification_learners()["adaboost.samme"], TUNING_CANDIDATES)


def adaboost_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """AdaBoost of stumps, Freund votes, ten rounds."""
    return _classifier(spark, data_dir, notebook_learners()["adaboost_stumps"])


def elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial elastic net tuned over mixing and strength."""
    return _classifier(spark, data_dir, classification_learners()["glm"], TUNING_CANDIDATES)


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes (the Laplace setting has no effect on numeric features)."""
    return _classifier(spark, data_dir, classification_learners()["naive.bayes"])


def kernel_map_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel SVM tuned over kernel, cost and gamma."""
    return _classifier(spark, data_dir, classification_learners()["svm"], TUNING_CANDIDATES)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class gradient boosting tuned over rate, depth and sampling."""
    return _classifier(spark, data_dir, classification_learners()["xgboost"], TUNING_CANDIDATES)


def boosted_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class gradient boosting of depth-one trees."""
    return _classifier(spark, data_dir, notebook_learners()["boosted_stumps"])


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A single classification tree."""
    return _classifier(spark, data_dir, notebook_learners()["decision_tree"])


def linear_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear discriminant analysis on rows without missing features."""
    return _classifier(spark, data_dir, notebook_learners()["linear_discriminant"], complete_rows=True)


def neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hidden layer of three units, softmax output."""
    return _classifier(spark, data_dir, notebook_learners()["neural_net"])


def screened_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regressor(spark, data_dir, regression_learners()["rf.cit"])


def random_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regressor(spark, data_dir, regression_learners()["rf"])


def pruned_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regressor(spark, data_dir, regression_learners()["rf.regularized"])


def random_cut_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regressor(spark, data_dir, regression_learners()["rf.extra"], TUNING_CANDIDATES)


def elastic_net_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regressor(spark, data_dir, regression_learners()["glm"], TUNING_CANDIDATES)


def kernel_map_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regressor(spark, data_dir, regression_learners()["svm"], TUNING_CANDIDATES)


def boosted_trees_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regressor(spark, data_dir, regression_learners()["xgboost"], TUNING_CANDIDATES)


# --- Comparisons -----------------------------------------------------------------------------

def run_classification(spark: SparkSession, data_dir: str, n_candidates: int = TUNING_CANDIDATES, trees: int = 500,
                       seed: int = DEFAULT_SEED, folds: int = resampling.OUTER_FOLDS) -> DataFrame:
    """Ten classifiers, seven tuned, by cross-validation with six measures."""
    learners = list(classification_learners(trees).values())
    return B.compare(spark, learners, classification_task(spark, data_dir),
                     M.CLASSIFICATION_MEASURES, n_candidates, seed, folds, parallelism=PARALLELISM)


def run_regression(spark: SparkSession, data_dir: str, n_candidates: int = TUNING_CANDIDATES, trees: int = 500,
                   seed: int = DEFAULT_SEED, folds: int = resampling.OUTER_FOLDS) -> DataFrame:
    """Seven regressors, four tuned, by cross-validation with rmse and Spearman."""
    learners = list(regression_learners(trees).values())
    return B.compare(spark, learners, regression_task(spark, data_dir),
                     M.REGRESSION_MEASURES, n_candidates, seed, folds, parallelism=PARALLELISM)


def _model_folder(spark: SparkSession, data_dir: str, seed: int, *settings: object) -> str:
    """Folder of models for these input files, this seed and these settings."""
    read = fingerprint(spark, [f"{data_dir}/matches.parquet", f"{data_dir}/match_events.parquet"])
    return shared_dir(spark, "models", read, f"seed-{seed}", *map(str, settings))


def kept_models(spark: SparkSession, data_dir: str, learner_ids: Sequence[str] | None = None, n_candidates: int = SINGLE_CANDIDATES,
                seed: int = DEFAULT_SEED, folds: int = resampling.OUTER_FOLDS) -> DataFrame:
    """Keep every fold's model of the chosen classifiers (default: all ten) for later use."""
    learners = classification_learners()
    return kept.keep_models(spark, classification_task(spark, data_dir), [learners[i] for i in learner_ids or learners],
                            _model_folder(spark, data_dir, seed, f"folds-{folds}", n_candidates), n_candidates, seed, folds, PARALLELISM)


def fetch_model(spark: SparkSession, data_dir: str, learner_id: str, fold: int, n_candidates: int = SINGLE_CANDIDATES,
                seed: int = DEFAULT_SEED, folds: int = resampling.OUTER_FOLDS) -> B.Fitted | None:
    """The model that :func:`kept_models` kept for this learner and fold; None if there is none."""
    return kept.fetch(spark, f"{_model_folder(spark, data_dir, seed, f'folds-{folds}', n_candidates)}/{learner_id}/{fold}")


def notebook_benchmark(spark: SparkSession, data_dir: str, trees: int = 500) -> DataFrame:
    """Fourteen untuned classifiers on four model tables, one holdout split, nine measures."""
    cls = classification_task(spark, data_dir)
    scaled = B.Task("standardized", cls.table, cls.target, cls.features)
    tasks = [cls, match_task(spark, data_dir), team_only_task(spark, data_dir), scaled]
    return B.holdout_compare(spark, list(notebook_learners(trees).values()), tasks,
                             M.NOTEBOOK_MEASURES, parallelism=PARALLELISM,
                             scale_tasks=("standardized",))


def results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classification comparison as a long table with short ids and display names."""
    scores = run_classification(spark, data_dir)
    return scores.select(clean_learner_id("learner_id").alias("learner_id"),
                         M.display_name("measure").alias("measure_name"), "value")


def tune_learner(spark: SparkSession, data_dir: str, learner_id: str = "glm",
                 n_candidates: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Random-search trials of one tuned classifier on all labelled rows; the chosen one is refit."""
    learner = classification_learners()[learner_id]
    task = classification_task(spark, data_dir)
    table = B.persist_table(task.labelled())
    best, trials = B.tune(learner, task, table, n_candidates, seed)
    scored = [t for t in trials if t.score is not None]
    chosen = min(scored, key=lambda t: (t.score, t.candidate)).candidate if scored else None
    B.fit_learner(learner, task, table, best, seed)
    return B.trials_frame(spark, trials, chosen)


def predict(spark: SparkSession, data_dir: str, learner_id: str = "glm", fold: int = 0,
            seed: int = DEFAULT_SEED) -> DataFrame:
    """Score every model-table row (unlabelled ones too) with the model fitted outside ``fold``."""
    learner = classification_learners()[learner_id]
    task = classification_task(spark, data_dir)
    table = B.persist_table(task.table.withColumn("fold", resampling.outer_fold(seed)))
    fitted = B.fit_learner(learner, task, table.where(F.col("fold") != fold), learner.defaults(), seed)
    preds = fitted.predict(table, ["fold", "result"])
    return preds.select("match_id", "team_name", "fold", F.col("result").alias("label"), "prediction",
                        *[f"p_{c}" for c in task.classes])


# --- Forecasts -----------------------------------------------------------------------------------

def _forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_table(tables.latest_matches(spark, data_dir), tables.team_form(spark, data_dir))


def match_forecast(spark: SparkSession, data_dir: str, n_candidates: int = SINGLE_CANDIDATES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Home, draw and away probabilities of every scheduled match from both sides' form."""
    return forecast.forecast(_forecast_table(spark, data_dir), classification_learners()["glm"], n_candidates, seed)


def forecast_backtest(spark: SparkSession, data_dir: str, n_candidates: int = SINGLE_CANDIDATES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Error of the forecasts of every past year, made from earlier years only."""
    return forecast.backtest(_forecast_table(spark, data_dir), classification_learners()["glm"], n_candidates, seed)


# --- Resampling and scaling of the model table --------------------------------------------------

def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer and inner folds of every classification model-table row."""
    return resampling.kfold_assignment(tables.classification_input(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or test split of every classification model-table row."""
    return resampling.holdout_split(tables.classification_input(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification model table with every feature scaled to mean 0, sample sd 1."""
    table = B.persist_table(tables.classification_input(spark, data_dir))
    return resampling.standardize(table, list(MODEL_FEATURES)).select(
        "match_id", "team_name", "result", *MODEL_FEATURES)


# --- Explanations ----------------------------------------------------------------------------

# The explained model uses the flags and the side's own nine metrics; the
# effects are reported for the venue flag and the nine metrics.
EXPLAIN_MODEL_FEATURES = ["women", "home", *[f"{m}_team" for m in
                                             ("avg_recovery_time", "avg_player_possession", "shots",
                                              "expulsions", "passes", "passes_success_rate", "corners",
                                              "fouls", "avg_team_possession")]]
EXPLAINED_FEATURES = EXPLAIN_MODEL_FEATURES[1:]


def explained_model(spark: SparkSession, data_dir: str, n_candidates: int = 1, fold: int = 0,
                    seed: int = DEFAULT_SEED):
    """Elastic-net classifier fitted on the labelled rows outside ``fold``, and the
    whole (checkpointed) model table it is explained against. The model is kept, so
    later explanations of the same input fetch it."""
    task = B.Task("classification", tables.classification_input(spark, data_dir), "result",
                  list(EXPLAIN_MODEL_FEATURES))
    table = B.persist_table(task.table.withColumn("fold", resampling.outer_fold(seed)))
    fitted = kept.kept_or_fitted(spark, _model_folder(spark, data_dir, seed, "explained", n_candidates, fold), lambda: B.tune_and_fit(
        classification_learners()["glm"], task, table.where(F.col("fold") != fold), n_candidates, seed))
    return fitted, table


def first_row_key(table: DataFrame) -> dict:
    """Key of the row with the smallest (match_id, team_name)."""
    row = table.select("match_id", "team_name").orderBy("match_id", "team_name").first()
    return {"match_id": row["match_id"], "team_name": row["team_name"]}


def ale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulated local effects of ten features on each class probability."""
    fitted, table = explained_model(spark, data_dir)
    return explain.ale(fitted, table, EXPLAINED_FEATURES)


def ice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual conditional expectation curves of ten features."""
    fitted, table = explained_model(spark, data_dir)
    return explain.ice(fitted, table, EXPLAINED_FEATURES)


def local_surrogate(spark: SparkSession, data_dir: str, key: dict | None = None) -> DataFrame:
    """Weighted sparse linear explanation of one row (default: the first row)."""
    fitted, table = explained_model(spark, data_dir)
    return explain.local_surrogate(fitted, table, key or first_row_key(table))


def shapley(spark: SparkSession, data_dir: str, key: dict | None = None,
            samples: int = explain.SHAPLEY_SAMPLES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sampled Shapley contributions to one row's probabilities (default: the first row)."""
    fitted, table = explained_model(spark, data_dir)
    return explain.shapley(fitted, table, key or first_row_key(table), samples, seed)


def feature_interactions(spark: SparkSession, data_dir: str, n_candidates: int = SINGLE_CANDIDATES,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """How strongly each feature of the explained model acts through others."""
    fitted, table = explained_model(spark, data_dir, n_candidates, seed=seed)
    return explain.interactions(fitted, table, EXPLAIN_MODEL_FEATURES)


def explain_model(spark: SparkSession, data_dir: str, n_candidates: int = SINGLE_CANDIDATES,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """All four explanations of the first fold's tuned elastic net, as one long table.

    The tuned model is fitted once, kept and reused by every method.
    """
    fitted, table = explained_model(spark, data_dir, n_candidates, seed=seed)
    key = first_row_key(table)
    a = explain.ale(fitted, table, EXPLAINED_FEATURES).select(
        F.lit("ale").alias("method"), "feature", "class", F.col("upper_edge").alias("x"),
        F.col("ale").alias("value"))
    i = explain.ice(fitted, table, EXPLAINED_FEATURES).select(
        F.lit("ice").alias("method"), "feature", "class", F.col("grid_value").alias("x"),
        F.col("probability").alias("value"))
    s = explain.local_surrogate(fitted, table, key).select(
        F.lit("local_surrogate").alias("method"), "feature", "class", F.lit(None).cast("double").alias("x"),
        F.col("effect").alias("value"))
    sh = explain.shapley(fitted, table, key, seed=seed).select(
        F.lit("shapley").alias("method"), "feature", "class", F.lit(None).cast("double").alias("x"),
        F.col("phi").alias("value"))
    return a.unionByName(i).unionByName(s).unionByName(sh)
