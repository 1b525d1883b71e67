"""Turning model-table rows into training frames, and predictions back into columns.

Missing feature values are filled with the training rows' means (0 for a
column with no values), so no fit fails and no row is dropped. The fill
values, like scaling statistics, are one aggregate row fitted on training
rows only and applied as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = "features"
LABEL = "label_index"
TARGET = "target"


@dataclass
class Prep:
    """Fitted preprocessing: fill values and optional scaling per feature."""
    features: list[str]
    fill: dict[str, float]
    scale: dict[str, tuple[float, float]] = field(default_factory=dict)

    def columns(self) -> list[Column]:
        out = []
        for c in self.features:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.fill[c]))
            if c in self.scale:
                mu, sd = self.scale[c]
                x = (x - F.lit(mu)) / F.lit(sd)
            out.append(x.alias(c))
        return out


def fit_prep(train: DataFrame, features: Sequence[str], scale: bool = False) -> Prep:
    """Means (and deviations when ``scale``) of the training rows, in one aggregate."""
    aggs = [F.avg(F.col(c).cast("double")).alias(f"mu_{i}") for i, c in enumerate(features)]
    if scale:
        aggs += [F.stddev_samp(F.col(c).cast("double")).alias(f"sd_{i}") for i, c in enumerate(features)]
    row = train.agg(*aggs).first()
    fill = {c: (row[f"mu_{i}"] if row[f"mu_{i}"] is not None else 0.0) for i, c in enumerate(features)}
    sc = {}
    if scale:
        for i, c in enumerate(features):
            sd = row[f"sd_{i}"]
            sc[c] = (fill[c], sd if sd not in (None, 0.0) else 1.0)
    return Prep(list(features), fill, sc)


def assemble(df: DataFrame, prep: Prep, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus a ``features`` vector of the prepared features."""
    keep = [c for c in keep if c not in prep.features]
    filled = df.select(*keep, *prep.columns())
    return VectorAssembler(inputCols=prep.features, outputCol=FEATURES,
                           handleInvalid="keep").transform(filled).select(*keep, FEATURES)


def label_index(label: str, classes: Sequence[str]) -> Column:
    """Index of the label in ``classes`` as a double; null for unknown labels."""
    out = F.lit(None).cast("double")
    for i, c in enumerate(classes):
        out = F.when(F.col(label) == F.lit(c), F.lit(float(i))).otherwise(out)
    return out


def probability_columns(prob: str | Column, classes: Sequence[str]) -> list[Column]:
    """``p_<class>`` columns from a probability vector, clipped to [0, 1] and
    renormalised so they sum to 1."""
    arr = vector_to_array(F.col(prob) if isinstance(prob, str) else prob)
    raw = [F.least(F.greatest(F.coalesce(arr[i], F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
           for i in range(len(classes))]
    total = sum(raw, F.lit(0.0))
    uniform = F.lit(1.0 / len(classes))
    return [F.when(total > 0, r / total).otherwise(uniform).alias(f"p_{c}")
            for r, c in zip(raw, classes)]
