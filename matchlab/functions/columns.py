"""Column expressions shared by the jobs.

Everything here builds a ``Column`` from built-in Spark SQL functions, so the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed writes the literal string "NULL" for some missing names.
NULL_SENTINEL = "NULL"

# Clock strings look like HH:mm:ss.SSS.
CLOCK_PATTERN = r"^(\d{2}):(\d{2}):(\d{2})\.(\d{3})$"

# Class labels of the match result, in the order used for probabilities,
# cumulative scores and tie-breaking.
RESULT_CLASSES = ("loss", "draw", "win")

# Cards that send a player off.
EXPULSION_CARDS = ("Red Card", "Second Yellow")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(c: str | Column) -> Column:
    """The string ``"NULL"`` becomes a real null; any other value, ``"null"`` included, stays."""
    c = col(c)
    return F.when(c == F.lit(NULL_SENTINEL), F.lit(None).cast("string")).otherwise(c)


def clock_ms(c: str | Column) -> Column:
    """Milliseconds of an ``HH:mm:ss.SSS`` clock string; null if absent or malformed."""
    c = col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, CLOCK_PATTERN, i).cast("bigint")

    total = part(1) * 3_600_000 + part(2) * 60_000 + part(3) * 1_000 + part(4)
    return F.when(c.rlike(CLOCK_PATTERN), total)


def seconds(ms: str | Column) -> Column:
    """Whole milliseconds as a double number of seconds."""
    return col(ms).cast("double") / F.lit(1000.0)


def to_ms(seconds_col: str | Column) -> Column:
    """Inverse of :func:`seconds` for values that hold whole milliseconds."""
    return F.round(col(seconds_col) * 1000).cast("bigint")


def first_item(c: str | Column) -> Column:
    """First list item; null for a null or empty list."""
    return F.try_element_at(col(c), F.lit(1))


def second_item(c: str | Column) -> Column:
    return F.try_element_at(col(c), F.lit(2))


def last_item(c: str | Column) -> Column:
    """Last list item; null for a null or empty list."""
    return F.try_element_at(col(c), F.lit(-1))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def fold_hash(key: str | Column, seed: int | str) -> Column:
    """Integer from the first eight hex digits of ``md5('<seed>:' || key)``.

    It depends only on the seed and the key, so folds are the same on any
    partitioning and in any engine that has md5.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def fold_of(key: str | Column, seed: int | str, k: int) -> Column:
    return (fold_hash(key, seed) % F.lit(k)).cast("int")


def result_label(own: str | Column, other: str | Column,
                 labels: tuple[str, str, str] = ("win", "loss", "draw")) -> Column:
    """Win, loss or draw label from own and other score; null if either is null."""
    own, other = col(own), col(other)
    win, loss, draw = labels
    return (F.when(own.isNull() | other.isNull(), F.lit(None).cast("string"))
            .when(own > other, F.lit(win))
            .when(own < other, F.lit(loss))
            .otherwise(F.lit(draw)))


def women_flag(gender: str | Column) -> Column:
    """1 when the side's gender is ``female``, else 0."""
    return F.coalesce((col(gender) == F.lit("female")).cast("int"), F.lit(0))


def neutral_by_suffix(competition_name: str | Column, suffix: str = "World Cup") -> Column:
    """Neutral-venue guess: the competition name ends with ``suffix``."""
    return F.coalesce(F.endswith(col(competition_name), F.lit(suffix)), F.lit(False))


def neutral_by_name(competition_name: str | Column, name: str = "FIFA World Cup") -> Column:
    """Neutral-venue guess used by the per-team table: the name equals ``name``."""
    return F.coalesce(col(competition_name) == F.lit(name), F.lit(False))


def home_flag(is_home: str | Column, neutral: Column) -> Column:
    """1 for the home side unless the venue is neutral; 0 for the away side."""
    return F.when(col(is_home) & ~neutral, 1).otherwise(0).cast("int")


def clean_learner_id(c: str | Column) -> Column:
    """Strip a leading ``classif.`` and then an optional trailing ``.tuned``."""
    return F.regexp_replace(col(c), r"^classif\.(.*?)(\.tuned)?$", "$1")


def any_null(cols: Iterable[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond
