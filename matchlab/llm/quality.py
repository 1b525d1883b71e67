"""Text quality from a sparse ensemble of rules.

Small trees over text statistics suggest rules, each a path of comparisons. A
logistic model with a lasso penalty keeps the few that matter, and the result is
one Spark column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlab.llm.common import saved

# Labelled rows that the model is fitted on at most, taken by hash of the id.
TRAIN_ROWS = 20_000
TREES, DEPTH = 20, 3
PENALTY = 0.002

Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Named statistics of a text; null counts as empty."""
    body = F.coalesce(text, F.lit(""))
    words = F.split(F.trim(body), r"\s+")
    chars, n_words = F.greatest(F.length(body), F.lit(1)), F.size(words)
    return {
        "chars": F.length(body).cast("double"),
        "word_length": chars / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "capitals": F.regexp_count(body, F.lit("[A-Z]")) / chars,
        "symbols": F.regexp_count(body, F.lit(r"[#$%&*|!<>{}\\^~=_]")) / n_words,
        "stops": F.regexp_count(body, F.lit("[.,;:?]")) / n_words,
        "digits": F.regexp_count(body, F.lit("[0-9]")) / chars,
        "lines": F.regexp_count(body, F.lit("\n")) / n_words,
    }


@dataclass(frozen=True)
class RuleModel:
    """Log-odds of good text: ``base`` plus the weight of every rule that holds.

    A rule is a tuple of (statistic, whether above, threshold), all of which must hold.
    """

    base: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Probability from columns named as the statistics."""
        total = reduce(lambda a, b: a + b, [F.when(rule_holds(r), F.lit(w)).otherwise(0.0) for r, w in self.rules], F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def rule_holds(rule: Rule) -> Column:
    return F.expr(" and ".join(f"{name} {'>' if above else '<='} {at!r}D" for name, above, at in rule))


def _paths(node, names: list[str], path: Rule = ()) -> list[Rule]:
    """Every path from the root of a fitted tree, inner nodes included."""
    found = [path] if path else []
    if node.subtreeDepth():
        name, at = names[node.split().featureIndex()], node.split().threshold()
        found += _paths(node.leftChild(), names, (*path, (name, False, at)))
        found += _paths(node.rightChild(), names, (*path, (name, True, at)))
    return found


def fit_rules(train: DataFrame, names: list[str], label_col: str = "label") -> RuleModel:
    """Rules and weights from rows of statistics with a 0/1 label.

    Without rows the score is 0.5; with one label only it is that label's share,
    smoothed by one row of each.
    """
    n, good = train.agg(F.count("*"), F.coalesce(F.sum(label_col), F.lit(0))).first()
    if not 0 < good < n:
        share = (good + 1) / (n + 2)
        return RuleModel(math.log(share / (1 - share)), ())
    rows = saved(train.select(F.col(label_col).cast("double").alias("label"), *names, array_to_vector(F.array(*names)).alias("features")))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(rows)
    rules = sorted({path for tree in forest.trees for path in _paths(tree._java_obj.rootNode(), names)}, key=repr)
    flags = F.array(*[rule_holds(r).cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=50).fit(saved(rows.select("label", array_to_vector(flags).alias("features"))))
    kept = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w)
    return RuleModel(float(lasso.intercept), kept)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Quality score of every document, learned from ``labels`` (id and 0/1 label).

    Returns the id column and ``score``, from 0 to 1. At most ``TRAIN_ROWS`` labelled
    rows are learned from; null labels and ids are left out. Null and empty texts are
    scored by their statistics, like any other. Repeated rows are scored each. Other
    columns are left out.
    """
    statistics = text_statistics(F.col(text_col))
    table = saved(docs.select(F.col(id_col).alias("id"), *[c.alias(n) for n, c in statistics.items()]))
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
              .orderBy(F.xxhash64("id")).limit(TRAIN_ROWS))
    model = fit_rules(table.join(F.broadcast(marked), "id"), list(statistics))
    return table.select(F.col("id").alias(id_col), model.score().alias("score"))
