"""Learners: Spark ML estimators, and compositions of them where MLlib lacks a method.

Every learner fits on a distributed training frame with a ``features``
vector and either a class index (``label_index``, classification) or a
numeric ``target`` (regression), and returns a model whose ``transform``
adds ``probability`` (a vector over the classes) or ``prediction``.

Methods MLlib does not ship are built from its parts:

* screened forest: ANOVA / F tests select features (family-wise corrected),
  then a forest on 63.2% subsamples without replacement;
* pruned forest: a forest, then a second forest on the features the first
  found important;
* random-cut forest: columns count how many of a few random points a feature's
  value exceeds; each split tries some of them and cuts at one of its points;
* AdaBoost (Breiman, Freund, SAMME): rounds of weighted decision trees,
  the weights a column, votes from an aggregate of the weighted error;
* linear discriminant analysis: class means and the pooled covariance from
  one aggregate each, scored as a softmax of linear expressions;
* kernel support vector machine: an explicit feature map (identity,
  polynomial, random Fourier or random sigmoid features) feeding one linear
  machine per class, solved by Newton steps that are weighted least-squares
  fits; a multinomial logistic fit turns the margins into probabilities;
* gradient boosting for several classes: one binary boosted model per class,
  probabilities normalised.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LogisticRegression,
    MultilayerPerceptronClassifier, NaiveBayes, RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.feature import UnivariateFeatureSelector
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, shared_dir
from .frame import FEATURES, LABEL, TARGET

# --- Parameter spaces ------------------------------------------------------------------


@dataclass(frozen=True)
class IntParam:
    lo: int
    hi: int
    default: int

    def draw(self, rng: np.random.Generator) -> int:
        return int(rng.integers(self.lo, self.hi + 1))


@dataclass(frozen=True)
class FloatParam:
    lo: float
    hi: float
    default: float

    def draw(self, rng: np.random.Generator) -> float:
        return float(rng.uniform(self.lo, self.hi))


@dataclass(frozen=True)
class Choice:
    values: tuple
    default: Any

    def draw(self, rng: np.random.Generator) -> Any:
        return self.values[int(rng.integers(0, len(self.values)))]


@dataclass
class Learner:
    """A learner id, its task, its search space and fixed settings."""
    id: str
    task: str                      # "classif" or "regr"
    space: dict[str, Any] = field(default_factory=dict)
    fixed: dict[str, Any] = field(default_factory=dict)
    scale: bool = False            # standardise features on the training rows first
    complete_rows: bool = False    # fit only on rows without missing features

    @property
    def tuned(self) -> bool:
        return bool(self.space)

    def defaults(self) -> dict[str, Any]:
        return {**{k: p.default for k, p in self.space.items()}, **self.fixed}

    def fit(self, data: DataFrame, params: dict[str, Any], k: int, seed: int):
        raise NotImplementedError


# --- Model wrappers ------------------------------------------------------------------------

def _uniq(prefix: str) -> str:
    _uniq.n += 1
    return f"_{prefix}{_uniq.n}"


_uniq.n = 0


def _probs_from(model, df: DataFrame, features: str | Column, k: int) -> tuple[DataFrame, str]:
    """Run a probabilistic MLlib model on ``features``; returns the frame and the
    name of an array column holding its k class probabilities."""
    fcol, raw, prob, pred, arr = (_uniq(x) for x in ("f", "r", "p", "q", "a"))
    d = df.withColumn(fcol, features if isinstance(features, Column) else F.col(features))
    model = model.copy()
    model.setFeaturesCol(fcol).setPredictionCol(pred)
    if hasattr(model, "setProbabilityCol"):
        model.setProbabilityCol(prob).setRawPredictionCol(raw)
    out = model.transform(d)
    return (out.withColumn(arr, vector_to_array(F.col(prob)))
            .drop(fcol, raw, prob, pred), arr)


class SingleModel:
    """An MLlib classifier behind an optional feature map."""

    def __init__(self, model, k: int, feature_map=None):
        self.model, self.k, self.feature_map = model, k, feature_map

    def transform(self, df: DataFrame) -> DataFrame:
        feats = self.feature_map(F.col(FEATURES)) if self.feature_map else F.col(FEATURES)
        out, arr = _probs_from(self.model, df, feats, self.k)
        return out.withColumn("probability", array_to_vector(F.col(arr))).drop(arr)


class RegressionModel:
    """An MLlib regressor (or several, averaged) behind optional feature maps."""

    def __init__(self, members: list[tuple[Any, Any]]):
        self.members = members

    def transform(self, df: DataFrame) -> DataFrame:
        preds = []
        for model, fmap in self.members:
            fcol, pcol = _uniq("f"), _uniq("y")
            feats = fmap(F.col(FEATURES)) if fmap else F.col(FEATURES)
            m = model.copy()
            m.setFeaturesCol(fcol).setPredictionCol(pcol)
            df = m.transform(df.withColumn(fcol, feats)).drop(fcol)
            preds.append(pcol)
        mean = sum((F.col(p) for p in preds), F.lit(0.0)) / F.lit(float(len(preds)))
        return df.withColumn("prediction", mean).drop(*preds)


class StoredForest:
    """A forest whose trees lie in the shared folder, as the driver could not hold them all.

    ``parts`` are the folders of its groups of trees, each with its number of trees. One group
    at a time is read and adds its votes to the rows.
    """

    def __init__(self, task: str, parts: list[tuple[str, int]], k: int, feature_map=None):
        self.task, self.parts, self.k, self.feature_map = task, parts, k, feature_map

    def transform(self, df: DataFrame) -> DataFrame:
        ensure_checkpoint_dir(df.sparkSession)
        names, mapped, votes = df.columns, _uniq("f"), _uniq("v")
        classify = self.task == "classif"
        kind = RandomForestClassificationModel if classify else RandomForestRegressionModel
        df = df.withColumn(votes, F.array_repeat(F.lit(0.0), self.k if classify else 1))
        for path, trees in self.parts:
            model = kind.load(path).setFeaturesCol(mapped).setPredictionCol("" if classify else "_vote")
            if classify:
                model.setRawPredictionCol("").setProbabilityCol("_vote")
            scored = model.transform(df.withColumn(mapped, self.feature_map(F.col(FEATURES)) if self.feature_map else F.col(FEATURES)))
            vote = vector_to_array(F.col("_vote")) if classify else F.array("_vote")
            added = F.zip_with(votes, vote, lambda total, v: total + v * float(trees))
            cached = scored.select(*names, added.alias(votes)).persist()
            df = cached.checkpoint(eager=True)
            cached.unpersist()
        mean = F.transform(votes, lambda v: v / float(sum(trees for _, trees in self.parts)))
        out = array_to_vector(mean).alias("probability") if classify else mean[0].alias("prediction")
        return df.select(*names, out)


# --- Feature maps as column expressions ------------------------------------------------------

def slice_map(indices: Sequence[int]):
    idx = [int(i) for i in indices]

    def fmap(v: Column) -> Column:
        a = vector_to_array(v)
        return array_to_vector(F.array(*[a[i] for i in idx]))
    return fmap


def cut_map(features: np.ndarray, cuts: np.ndarray):
    """One column per row of ``cuts``: how many of them lie below the value of its feature?"""
    def above(a: Column, j: Column, points: Column) -> Column:
        return F.size(F.filter(points, lambda point: F.get(a, j.cast("int")) > point)).cast("double")
    return lambda v: _mapped_array(v, lambda a: F.zip_with(
        _constant(features.astype(float).tolist()), _constant(cuts.tolist()), lambda j, points: above(a, j, points)))


def linear_combo(a: Column, w: np.ndarray) -> Column:
    return sum((a[j] * F.lit(float(w[j])) for j in range(len(w)) if w[j] != 0), F.lit(0.0))


def _constant(values: list) -> Column:
    """Numbers (or rows of numbers) as one array constant, however many there are."""
    kind = "array<array<double>>" if isinstance(values[0], list) else "array<double>"
    return F.from_json(F.lit(json.dumps(values)), kind)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _mapped_array(v: Column, change) -> Column:
    """``change`` applied to the values of a vector, which are unpacked only once."""
    return array_to_vector(F.transform(F.array(vector_to_array(v)), change)[0])


def kernel_map(kind: str, gamma: float, p: int, seed: int, dims: int = 64):
    """Explicit feature map of a kernel on standardised features."""
    rng = np.random.default_rng(seed)
    if kind == "linear":
        return None
    if kind == "polynomial":
        pairs = [(i, j) for i in range(p) for j in range(i, p)]

        def poly(v: Column) -> Column:
            first, second = (_constant([float(pair[side]) for pair in pairs]) for side in (0, 1))
            return _mapped_array(v, lambda a: F.concat(
                F.transform(a, lambda x: x * math.sqrt(gamma)),
                F.zip_with(first, second, lambda i, j: F.get(a, i.cast("int")) * F.get(a, j.cast("int")) * gamma)))
        return poly
    if kind == "radial":
        w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dims, p))
        b = rng.uniform(0.0, 2.0 * math.pi, size=dims)
        return lambda v: _mapped_array(v, lambda a: F.zip_with(
            _constant(w.tolist()), _constant(b.tolist()), lambda row, shift: F.cos(_dot(a, row) + shift) * math.sqrt(2.0 / dims)))
    if kind == "sigmoid":
        w = rng.normal(0.0, 1.0, size=(dims, p))
        return lambda v: _mapped_array(v, lambda a: F.transform(
            _constant(w.tolist()), lambda row: F.tanh(_dot(a, row) * gamma) / math.sqrt(dims)))
    raise ValueError(f"unknown kernel {kind!r}")


# --- Shared helpers ------------------------------------------------------------------------

def with_classes(data: DataFrame, k: int) -> DataFrame:
    """Attach nominal metadata so every model knows all ``k`` classes,
    even when a training fold lacks one."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": k, "name": LABEL}}
    return data.withColumn(LABEL, F.col(LABEL).alias(LABEL, metadata=meta))


def n_features(data: DataFrame) -> int:
    return len(data.select(FEATURES).first()[0])


def _selected_by_test(data: DataFrame, task: str, alpha: float = 0.05) -> list[int]:
    """Features whose ANOVA (classification) or F test (regression) against the
    target is significant after family-wise correction; at least the best one."""
    label = LABEL if task == "classif" else TARGET
    label_type = "categorical" if task == "classif" else "continuous"

    def select(mode: str, threshold: float) -> list[int]:
        sel = UnivariateFeatureSelector(featuresCol=FEATURES, labelCol=label, outputCol="_sel",
                                        selectionMode=mode)
        sel.setFeatureType("continuous").setLabelType(label_type).setSelectionThreshold(threshold)
        return list(sel.fit(data).selectedFeatures)

    return select("fwe", alpha) or select("numTopFeatures", 1)


def _important(importances: np.ndarray) -> list[int]:
    keep = [i for i, v in enumerate(importances) if v > 0]
    return keep or [int(np.argmax(importances))]


def _forest(task: str, **kw):
    """A forest whose rows remember their nodes; else every level would send all trees grown so far to the executors."""
    if task == "classif":
        return RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, cacheNodeIds=True, **kw)
    return RandomForestRegressor(featuresCol=FEATURES, labelCol=TARGET, cacheNodeIds=True, **kw)


def _wrap(task: str, members: list[tuple[Any, Any]], k: int):
    if task == "classif":
        return SingleModel(members[0][0], k, members[0][1])
    return RegressionModel(members)


# --- Forests -------------------------------------------------------------------------------

# Most rows times trees of one fit. An unpruned tree has about a node for every row, and the
# driver holds all nodes of a fit.
FIT_ROWS = 200_000


def _tree_groups(est, data: DataFrame) -> Iterator[Any]:
    """Fit the forest ``est`` in groups of trees that the driver can hold, and give one group after the other."""
    trees = est.getNumTrees()
    fits = math.ceil(trees / max(1, FIT_ROWS // max(1, data.count())))
    if fits == 1:
        yield est.fit(data)
        return
    if est.getFeatureSubsetStrategy() == "auto":  # which would mean all features for a group of one tree
        est = est.copy().setFeatureSubsetStrategy("sqrt" if isinstance(est, RandomForestClassifier) else "onethird")
    seeds = np.random.default_rng(est.getSeed()).integers(0, 2 ** 31, fits)
    for i, seed in enumerate(seeds):
        yield est.copy().setNumTrees(trees // fits + (i < trees % fits)).setSeed(int(seed)).fit(data)


def _grown(task: str, est, data: DataFrame, k: int, fmap=None):
    """The fitted forest ``est`` on mapped features. If it takes more than one fit, its trees are kept in the shared folder."""
    if fmap is not None:
        mapped = _uniq("fm")
        est, data = est.copy().setFeaturesCol(mapped), data.withColumn(mapped, fmap(F.col(FEATURES)))
    parts, folder = [], shared_dir(data.sparkSession, "forests", uuid.uuid4().hex)
    for group in _tree_groups(est, data):
        if group.getNumTrees == est.getNumTrees():
            return _wrap(task, [(group, fmap)], k)
        parts.append((f"{folder}/{len(parts)}", group.getNumTrees))
        group.save(parts[-1][0])
    return StoredForest(task, parts, k, fmap)


class RandomForest(Learner):
    def fit(self, data, params, k, seed):
        est = _forest(self.task, numTrees=params["trees"], maxDepth=params["max_depth"],
                      featureSubsetStrategy="auto", seed=seed)
        return _grown(self.task, est, data, k)


class ScreenedForest(Learner):
    def fit(self, data, params, k, seed):
        fmap = slice_map(_selected_by_test(data, self.task))
        est = _forest(self.task, numTrees=params["trees"], maxDepth=params["max_depth"],
                      bootstrap=False, subsamplingRate=0.632, featureSubsetStrategy="auto", seed=seed)
        return _grown(self.task, est, data, k, fmap)


class PrunedForest(Learner):
    def fit(self, data, params, k, seed):
        est = _forest(self.task, numTrees=params["trees"], maxDepth=params["max_depth"],
                      featureSubsetStrategy="auto", seed=seed)
        importances = sum(group.featureImportances.toArray() * group.getNumTrees for group in _tree_groups(est, data))
        fmap = slice_map(_important(importances))
        return _grown(self.task, est.copy().setSeed(seed + 1), data, k, fmap)


class RandomCutForest(Learner):
    """A forest that splits at random points instead of the best ones.

    Every feature gets ``draws`` columns, each with ``cuts`` random points within its
    range. A split tries ``mtry`` of all columns, drawn anew for each node, and cuts at
    the best of their points. So ``mtry`` says how many features a split may
    choose from, and ``cuts`` how finely each of them can be cut.
    """

    def fit(self, data, params, k, seed):
        p = n_features(data)
        arr = vector_to_array(F.col(FEATURES))
        row = data.select(*[F.min(arr[j]).alias(f"lo{j}") for j in range(p)],
                          *[F.max(arr[j]).alias(f"hi{j}") for j in range(p)]).first()
        rng = np.random.default_rng(seed)
        shape = (params["draws"], params["cuts"])
        cuts = np.concatenate([rng.uniform(row[f"lo{j}"], row[f"hi{j}"], shape) for j in range(p)])
        fmap = cut_map(np.repeat(np.arange(p), params["draws"]), cuts)
        est = _forest(self.task, numTrees=params["trees"], maxDepth=params["max_depth"], bootstrap=False,
                      featureSubsetStrategy=str(min(params["mtry"], p)), seed=seed)
        return _grown(self.task, est, data, k, fmap)


# --- AdaBoost ------------------------------------------------------------------------------

class AdaModel:
    """Weighted vote of trees; a class's probability is its share of the votes."""

    def __init__(self, trees: list, votes: list[float], k: int):
        self.trees, self.votes, self.k = trees, votes, k

    def transform(self, df: DataFrame) -> DataFrame:
        preds = []
        for t in self.trees:
            m = t.copy()
            pc = _uniq("t")
            m.setFeaturesCol(FEATURES).setPredictionCol(pc).setProbabilityCol("").setRawPredictionCol("")
            df = m.transform(df)
            preds.append(pc)
        total = float(sum(self.votes))
        shares = [sum((F.when(F.col(pc) == F.lit(float(c)), F.lit(v)).otherwise(0.0)
                       for pc, v in zip(preds, self.votes)), F.lit(0.0)) / F.lit(total)
                  for c in range(self.k)]
        return df.withColumn("probability", array_to_vector(F.array(*shares))).drop(*preds)


class AdaBoost(Learner):
    """AdaBoost.M1 (Breiman or Freund votes) or SAMME (Zhu) on weighted trees.

    The row weights live in a column; each round's weighted error is one
    aggregate. Every few rounds the weighted frame is checkpointed to the
    shared checkpoint folder, so lineage stays short and a lost executor
    recomputes at most a few rounds.
    """
    checkpoint_every = 5

    def fit(self, data, params, k, seed):
        rule = params.get("rule", "Freund")
        rounds, depth = int(params["rounds"]), int(params["depth"])
        spark = data.sparkSession
        d = data.select(FEATURES, LABEL, F.lit(1.0).alias("_w"))
        trees, votes = [], []
        for r in range(rounds):
            tree = DecisionTreeClassifier(featuresCol=FEATURES, labelCol=LABEL, weightCol="_w",
                                          maxDepth=depth, seed=seed + r, predictionCol="_tp",
                                          probabilityCol="_tprob", rawPredictionCol="_traw").fit(d)
            scored = tree.transform(d).withColumn("_miss", (F.col("_tp") != F.col(LABEL)).cast("double"))
            e = scored.agg((F.sum(F.col("_w") * F.col("_miss")) / F.sum("_w")).alias("e")).first()["e"]
            if e is None or e <= 0.0:
                if not trees:
                    trees.append(tree)
                    votes.append(1.0)
                break
            ratio = math.log((1.0 - e) / e)
            vote = {"Breiman": ratio / 2.0, "Freund": ratio, "Zhu": ratio + math.log(k - 1)}[rule]
            if vote <= 0:
                if not trees:
                    trees.append(tree)
                    votes.append(1.0)
                break
            trees.append(tree)
            votes.append(vote)
            d = scored.select(FEATURES, LABEL,
                              (F.col("_w") * F.exp(F.lit(vote) * F.col("_miss"))).alias("_w"))
            if (r + 1) % self.checkpoint_every == 0:
                ensure_checkpoint_dir(spark)
                cached = d.persist()
                d = cached.checkpoint(eager=True)
                cached.unpersist()
        return AdaModel(trees, votes, k)


# --- Linear models ---------------------------------------------------------------------------

class ElasticNet(Learner):
    def fit(self, data, params, k, seed):
        if self.task == "classif":
            est = LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, family="multinomial",
                                     elasticNetParam=params["alpha"], regParam=params["s"], maxIter=100)
        else:
            est = LinearRegression(featuresCol=FEATURES, labelCol=TARGET,
                                   elasticNetParam=params["alpha"], regParam=params["s"], maxIter=100)
        return _wrap(self.task, [(est.fit(data), None)], k)


class GaussianNaiveBayes(Learner):
    def fit(self, data, params, k, seed):
        model = NaiveBayes(featuresCol=FEATURES, labelCol=LABEL, modelType="gaussian").fit(data)
        return SingleModel(model, k)


class LinearDiscriminantModel:
    def __init__(self, w: np.ndarray, b: np.ndarray, present: np.ndarray):
        self.w, self.b, self.present = w, b, present

    def transform(self, df: DataFrame) -> DataFrame:
        a = vector_to_array(F.col(FEATURES))
        k = len(self.b)
        logits = [linear_combo(a, self.w[c]) + F.lit(float(self.b[c])) if self.present[c] else None
                  for c in range(k)]
        live = [z for z in logits if z is not None]
        top = F.greatest(*live) if len(live) > 1 else live[0]
        exps = [F.exp(z - top) if z is not None else F.lit(0.0) for z in logits]
        total = sum(exps, F.lit(0.0))
        return df.withColumn("probability", array_to_vector(F.array(*[e / total for e in exps])))


class LinearDiscriminant(Learner):
    """Gaussian classes with one pooled covariance (divided by rows minus classes).

    Class counts and sums are one grouped aggregate; the cross-product matrix
    is one aggregate of p(p+1)/2 sums. Only these p-by-p statistics reach the
    driver, where the pseudo-inverse is taken.
    """

    def fit(self, data, params, k, seed):
        p = n_features(data)
        a = vector_to_array(F.col(FEATURES))
        per_class = {int(r[LABEL]): r for r in data.groupBy(LABEL).agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(a[j]).alias(f"s{j}") for j in range(p)]).collect()}
        cross = data.agg(*[F.sum(a[i] * a[j]).alias(f"x{i}_{j}") for i in range(p) for j in range(i, p)]).first()
        xx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                xx[i, j] = xx[j, i] = cross[f"x{i}_{j}"]
        n = sum(r["n"] for r in per_class.values())
        mus = np.zeros((k, p))
        counts = np.zeros(k)
        for c, r in per_class.items():
            counts[c] = r["n"]
            mus[c] = np.array([r[f"s{j}"] for j in range(p)]) / r["n"]
        within = xx - sum(counts[c] * np.outer(mus[c], mus[c]) for c in range(k))
        dof = max(n - int((counts > 0).sum()), 1)
        inv = np.linalg.pinv(within / dof)
        w = mus @ inv
        priors = counts / n
        b = np.array([-0.5 * mus[c] @ inv @ mus[c] + (math.log(priors[c]) if priors[c] > 0 else 0.0)
                      for c in range(k)])
        return LinearDiscriminantModel(w, b, counts > 0)


class NeuralNet(Learner):
    def fit(self, data, params, k, seed):
        p = n_features(data)
        model = MultilayerPerceptronClassifier(featuresCol=FEATURES, labelCol=LABEL,
                                               layers=[p, params["hidden"], k], maxIter=params["iterations"],
                                               seed=seed).fit(data)
        return SingleModel(model, k)


class DecisionTree(Learner):
    def fit(self, data, params, k, seed):
        model = DecisionTreeClassifier(featuresCol=FEATURES, labelCol=LABEL, maxDepth=params["max_depth"],
                                       minInstancesPerNode=params["min_leaf"], seed=seed).fit(data)
        return SingleModel(model, k)


# --- Kernel machines -----------------------------------------------------------------------------

SOLVER_STEPS = 25
# Residuals beyond this many standard deviations count linearly, not squared.
HUBER = 1.35


def _least_squares(data: DataFrame, features: str, label: str, weight: str, reg: float):
    """Ridge fit by normal equations: one pass over the rows."""
    return LinearRegression(featuresCol=features, labelCol=label, weightCol=weight, regParam=reg,
                            solver="normal", standardization=False).fit(data)


def _with_prediction(model, df: DataFrame, features: str, name: str) -> DataFrame:
    return model.copy().setFeaturesCol(features).setPredictionCol(name).transform(df)


def fit_margins(data: DataFrame, features: str, k: int, cost: float) -> list:
    """One linear machine with squared hinge loss per class.

    A Newton step on that loss is a least-squares fit to the rows inside the
    margin. It is repeated until the loss of no class changes; the best step counts.
    """
    for c in range(k):
        data = data.withColumn(f"_y{c}", F.when(F.col(LABEL) == c, 1.0).otherwise(-1.0))
    machines, best, left = [None] * k, [(math.inf, None)] * k, set(range(k))
    for _ in range(SOLVER_STEPS):
        scored = data
        for c in left:
            if machines[c] is None:
                scored = scored.withColumn(f"_m{c}", F.lit(0.0))
            else:
                scored = _with_prediction(machines[c], scored, features, f"_m{c}")
            scored = scored.withColumn(f"_gap{c}", F.greatest(1 - F.col(f"_y{c}") * F.col(f"_m{c}"), F.lit(0.0)))
            scored = scored.withColumn(f"_in{c}", (F.col(f"_gap{c}") > 0).cast("double"))
        sums = scored.agg(*[F.sum(f"_in{c}").alias(f"n{c}") for c in left],
                          *[F.sum(F.col(f"_gap{c}") ** 2).alias(f"loss{c}") for c in left]).first()
        for c in sorted(left):
            size = 0.0 if machines[c] is None else float(machines[c].coefficients.norm(2)) ** 2
            loss = cost * sums[f"loss{c}"] + size
            if machines[c] is not None:
                if loss >= best[c][0] * (1 - 1e-6):
                    left.remove(c)
                    continue
                best[c] = (loss, machines[c])
            if not sums[f"n{c}"]:
                left.remove(c)
                continue
            machines[c] = _least_squares(scored, features, f"_y{c}", f"_in{c}", 1.0 / (cost * sums[f"n{c}"]))
        if not left:
            break
    return [model for _, model in best]


def fit_robust(data: DataFrame, features: str, cost: float):
    """Linear fit with Huber loss, by least squares with smaller weights for far rows.

    The first fit's residuals set the distance from which a row counts as far.
    """
    weighted = data.withColumn("_weight", F.lit(1.0))
    total, near, before, model = data.count(), None, math.inf, None
    for _ in range(SOLVER_STEPS):
        model = _least_squares(weighted, features, TARGET, "_weight", 1.0 / (cost * total))
        far = _with_prediction(model, data, features, "_fit").withColumn("_far", F.abs(F.col(TARGET) - F.col("_fit")))
        if near is None:
            # The median distance of normal residuals is 0.6745 standard deviations.
            near = HUBER * far.agg(F.percentile_approx("_far", 0.5, 1000)).first()[0] / 0.6745
            if near <= 0:
                break
        weighted = far.withColumn("_weight", F.when(F.col("_far") > near, near / F.col("_far")).otherwise(1.0))
        huber = F.when(F.col("_far") > near, 2 * near * F.col("_far") - near ** 2).otherwise(F.col("_far") ** 2)
        total, loss = weighted.agg(F.sum("_weight"), F.sum(huber)).first()
        loss = cost * loss + float(model.coefficients.norm(2)) ** 2
        if loss >= before * (1 - 1e-4):
            break
        before = loss
    return model


class KernelMachine(Learner):
    """Maximum-margin machines (or a robust regression) on an explicit kernel feature map."""

    def fit(self, data, params, k, seed):
        fmap = kernel_map(params["kernel"], params["gamma"], n_features(data), seed)
        label = TARGET if self.task == "regr" else LABEL
        # Every solver step is a pass over the mapped rows, so the map is evaluated once.
        mapped = (data.select(label, (fmap(F.col(FEATURES)) if fmap else F.col(FEATURES)).alias("_mapped"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            if self.task == "regr":
                return RegressionModel([(fit_robust(mapped, "_mapped", params["cost"]), fmap)])
            machines = fit_margins(mapped, "_mapped", k, params["cost"])
            calib = LogisticRegression(featuresCol="_margins", labelCol=LABEL, family="multinomial",
                                       regParam=1e-4, maxIter=100).fit(_margins_of(machines, mapped))
            return KernelModel(fmap, machines, calib, k)
        finally:
            mapped.unpersist()


def _margins_of(machines: list, df: DataFrame) -> DataFrame:
    """The margin of every class as the vector ``_margins``."""
    names = [f"_m{c}" for c in range(len(machines))]
    for name, machine in zip(names, machines):
        df = _with_prediction(machine, df, "_mapped", name)
    return df.withColumn("_margins", array_to_vector(F.array(*names))).drop(*names)


class KernelModel:
    def __init__(self, fmap, machines, calib, k):
        self.fmap, self.machines, self.calib, self.k = fmap, machines, calib, k

    def transform(self, df: DataFrame) -> DataFrame:
        mapped = df.withColumn("_mapped", self.fmap(F.col(FEATURES)) if self.fmap else F.col(FEATURES))
        out, arr = _probs_from(self.calib, _margins_of(self.machines, mapped), "_margins", self.k)
        return out.withColumn("probability", array_to_vector(F.col(arr))).drop(arr, "_mapped", "_margins")


# --- Gradient boosting ------------------------------------------------------------------------------

def _gbt_kwargs(params: dict[str, Any]) -> dict[str, Any]:
    col = params.get("colsample_bytree", 1.0)
    return dict(stepSize=params["eta"], minInfoGain=params.get("gamma", 0.0),
                maxDepth=int(params["max_depth"]),
                minInstancesPerNode=max(1, int(round(params.get("min_child_weight", 1)))),
                featureSubsetStrategy="all" if col >= 1.0 else str(max(col, 0.05)),
                maxIter=int(params["rounds"]))


class PerClassModel:
    def __init__(self, models: list, k: int):
        self.models, self.k = models, k

    def transform(self, df: DataFrame) -> DataFrame:
        arrays = []
        for m in self.models:
            if isinstance(m, float):
                col = _uniq("c")
                df = df.withColumn(col, F.array(F.lit(1.0 - m), F.lit(m)))
            else:
                df, col = _probs_from(m, df, FEATURES, 2)
            arrays.append(col)
        raw = [F.greatest(F.col(a)[1], F.lit(1e-12)) for a in arrays]
        total = sum(raw, F.lit(0.0))
        return (df.withColumn("probability", array_to_vector(F.array(*[r / total for r in raw])))
                .drop(*arrays))


class BoostedTrees(Learner):
    """One binary gradient-boosted model per class (or a regressor), probabilities normalised."""

    def fit(self, data, params, k, seed):
        kw = _gbt_kwargs(params)
        if self.task == "regr":
            model = GBTRegressor(featuresCol=FEATURES, labelCol=TARGET, seed=seed, **kw).fit(data)
            return RegressionModel([(model, None)])
        present = {int(r[LABEL]) for r in data.select(LABEL).distinct().collect()}
        models = []
        for c in range(k):
            if c not in present:
                models.append(0.0)
                continue
            if len(present) == 1:
                models.append(1.0)
                continue
            yc = data.withColumn("_yc", (F.col(LABEL) == F.lit(float(c))).cast("double"))
            models.append(GBTClassifier(featuresCol=FEATURES, labelCol="_yc", seed=seed + c, **kw).fit(yc))
        return PerClassModel(models, k)


# --- Catalogue ------------------------------------------------------------------------------------

DEEP = 30  # depth of unpruned forest trees, the deepest that Spark ML grows
FOREST_TREES = 500
SVM_SPACE = {"kernel": Choice(("linear", "polynomial", "radial", "sigmoid"), "radial"),
             "cost": FloatParam(0.001, 100.0, 0.001), "gamma": FloatParam(0.001, 1.0, 0.001)}


def classification_learners(trees: int = FOREST_TREES) -> dict[str, Learner]:
    """The ten classifiers of the cross-validated comparison, by learner id."""
    return {
        "rf": RandomForest("rf", "classif", fixed={"trees": trees, "max_depth": DEEP}),
        "rf.cit": ScreenedForest("rf.cit", "classif", fixed={"trees": trees, "max_depth": DEEP}),
        "rf.regularized": PrunedForest("rf.regularized", "classif", fixed={"trees": trees, "max_depth": DEEP}),
        "rf.extra": RandomCutForest("rf.extra", "classif",
                                    space={"mtry": IntParam(4, 7, 4), "cuts": IntParam(1, 5, 1)},
                                    fixed={"trees": trees, "draws": 32, "max_depth": DEEP}),
        "adaboost.m1": AdaBoost("adaboost.m1", "classif",
                                space={"rule": Choice(("Breiman", "Freund"), "Breiman"),
                                       "rounds": IntParam(1, 100, 100), "depth": IntParam(1, 30, 30)}),
        "adaboost.samme": AdaBoost("adaboost.samme", "classif",
                                   space={"rounds": IntParam(1, 100, 100), "depth": IntParam(1, 30, 30)},
                                   fixed={"rule": "Zhu"}),
        "glm": ElasticNet("glm", "classif",
                          space={"alpha": FloatParam(0.0, 1.0, 1.0), "s": FloatParam(0.0, 1.0, 0.01)}),
        "naive.bayes": GaussianNaiveBayes("naive.bayes", "classif",
                                          space={"laplace": Choice((0, 1), 0)}),
        "svm": KernelMachine("svm", "classif", space=dict(SVM_SPACE), scale=True),
        "xgboost": BoostedTrees("xgboost", "classif",
                                space={"eta": FloatParam(0.05, 0.3, 0.3), "gamma": FloatParam(0.0, 1.0, 0.0),
                                       "max_depth": IntParam(3, 10, 6),
                                       "min_child_weight": FloatParam(0.0, 7.0, 1.0),
                                       "colsample_bytree": FloatParam(0.5, 1.0, 1.0)},
                                fixed={"rounds": 20}),
    }


def regression_learners(trees: int = FOREST_TREES) -> dict[str, Learner]:
    """The seven regressors of the goal-difference comparison, by learner id."""
    return {
        "rf.cit": ScreenedForest("rf.cit", "regr", fixed={"trees": trees, "max_depth": DEEP}),
        "rf": RandomForest("rf", "regr", fixed={"trees": trees, "max_depth": DEEP}),
        "rf.regularized": PrunedForest("rf.regularized", "regr", fixed={"trees": trees, "max_depth": DEEP}),
        "rf.extra": RandomCutForest("rf.extra", "regr",
                                    space={"mtry": IntParam(4, 7, 4), "cuts": IntParam(1, 5, 1)},
                                    fixed={"trees": trees, "draws": 32, "max_depth": DEEP}),
        "glm": ElasticNet("glm", "regr",
                          space={"alpha": FloatParam(0.0, 1.0, 1.0), "s": FloatParam(0.0, 1.0, 0.01)}),
        "svm": KernelMachine("svm", "regr", space=dict(SVM_SPACE), scale=True),
        "xgboost": BoostedTrees("xgboost", "regr",
                                space={"eta": FloatParam(0.01, 0.3, 0.3), "gamma": FloatParam(0.0, 1.0, 0.0),
                                       "max_depth": IntParam(6, 10, 6),
                                       "min_child_weight": FloatParam(0.0, 7.0, 0.0),
                                       "colsample_bytree": FloatParam(0.0, 1.0, 1.0)},
                                fixed={"rounds": 20}),
    }


def notebook_learners(trees: int = FOREST_TREES) -> dict[str, Learner]:
    """The fourteen untuned classifiers of the holdout comparison, by name."""
    c = classification_learners(trees)
    untuned = {}
    for name, key in [("random_forest", "rf"), ("screened_forest", "rf.cit"),
                      ("pruned_forest", "rf.regularized"), ("random_cut_forest", "rf.extra"),
                      ("adaboost_m1", "adaboost.m1"), ("elastic_net", "glm"),
                      ("naive_bayes", "naive.bayes"), ("kernel_map_svm", "svm"),
                      ("boosted_trees", "xgboost")]:
        base = c[key]
        untuned[name] = type(base)(name, "classif", fixed=base.defaults(), scale=base.scale)
    untuned["boosted_stumps"] = BoostedTrees("boosted_stumps", "classif",
                                             fixed={"eta": 0.1, "max_depth": 1, "rounds": 20})
    untuned["decision_tree"] = DecisionTree("decision_tree", "classif", fixed={"max_depth": 5, "min_leaf": 7})
    untuned["adaboost_stumps"] = AdaBoost("adaboost_stumps", "classif",
                                          fixed={"rule": "Freund", "rounds": 10, "depth": 1})
    untuned["linear_discriminant"] = LinearDiscriminant("linear_discriminant", "classif")
    untuned["neural_net"] = NeuralNet("neural_net", "classif", fixed={"hidden": 3, "iterations": 200},
                                      scale=True)
    return untuned
