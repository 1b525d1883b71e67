"""Folds, holdout splits and feature scaling of model tables.

Folds come from a hash of the match id, not from a random generator, so a
match's two rows always share a fold, and the assignment is the same on any
partitioning, after any recomputation and in any engine with md5.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import fold_hash, fold_of

log = logging.getLogger(__name__)

DEFAULT_SEED = 8080
OUTER_FOLDS = 5
INNER_FOLDS = 3


def outer_fold(seed: int = DEFAULT_SEED, k: int = OUTER_FOLDS, key: str = "match_id") -> Column:
    return fold_of(key, seed, k)


def inner_fold(seed: int = DEFAULT_SEED, k: int = INNER_FOLDS, key: str = "match_id") -> Column:
    """Inner folds use the next seed, so they cut across the outer folds."""
    return fold_of(key, seed + 1, k)


def kfold_assignment(model_table: DataFrame, seed: int = DEFAULT_SEED,
                     k_outer: int = OUTER_FOLDS, k_inner: int = INNER_FOLDS,
                     report_empty: bool = True) -> DataFrame:
    """Outer and inner fold of every model-table row, by match."""
    out = model_table.select("match_id", "team_name",
                             outer_fold(seed, k_outer).alias("fold"),
                             inner_fold(seed, k_inner).alias("inner_fold"))
    if report_empty:
        warn_empty_folds(out, k_outer, k_inner)
    return out


def warn_empty_folds(assigned: DataFrame, k_outer: int, k_inner: int) -> list[str]:
    """Log a warning for every fold without rows, inner folds of each training set included.

    Returns the warnings. Only the numbers of the folds in use reach the driver.
    """
    seen = {(r["fold"], r["inner_fold"]) for r in assigned.select("fold", "inner_fold").distinct().collect()}
    empty = [f"fold {f} of {k_outer} has no rows" for f in range(k_outer) if all(fold != f for fold, _ in seen)]
    empty += [f"inner fold {j} of {k_inner} has no rows when fold {f} is held out"
              for f in range(k_outer) for j in range(k_inner) if not any(fold != f and inner == j for fold, inner in seen)]
    for text in empty:
        log.warning(text)
    return empty


def holdout_split(model_table: DataFrame, seed: int = DEFAULT_SEED, test_share_folds: int = 3,
                  key: str = "match_id") -> DataFrame:
    """``train`` or ``test`` per row: test where the match hash mod 3 is 0 (a third)."""
    h = fold_hash(key, seed) % F.lit(test_share_folds)
    return model_table.select(
        "match_id", "team_name",
        F.when(h == 0, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def scaling_stats(source: DataFrame, features: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample deviation of each feature over its non-null values.

    Like fitting Spark ML's ``StandardScaler``, this runs one aggregate and
    brings its single row (two numbers per feature) to the driver.
    """
    row = source.agg(*[F.avg(F.col(c).cast("double")).alias(f"mu_{c}") for c in features],
                     *[F.stddev_samp(F.col(c).cast("double")).alias(f"sd_{c}") for c in features]).first()
    return {c: (row[f"mu_{c}"], row[f"sd_{c}"]) for c in features}


def scale_columns(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Apply fitted scaling: ``(x - mean) / sd``; 0 where the deviation is 0 or undefined."""
    cols = []
    for c in df.columns:
        if c in stats:
            mu, sd = stats[c]
            x = F.col(c).cast("double")
            if sd is None or sd == 0 or mu is None:
                scaled = F.when(x.isNotNull(), F.lit(0.0))
            else:
                scaled = (x - F.lit(mu)) / F.lit(sd)
            cols.append(scaled.alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def standardize(df: DataFrame, features: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Scale ``features`` to mean 0 and sample standard deviation 1.

    Statistics come from ``fit_on`` (default: ``df`` itself) over non-null
    values. Nulls stay null; a column with zero or undefined deviation
    becomes 0 where not null.
    """
    return scale_columns(df, scaling_stats(fit_on if fit_on is not None else df, features))
