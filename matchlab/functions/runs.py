"""Run ids, spans and running totals over an ordered event log.

These helpers take caller-named key columns, so they work on any log that
has a partition key and a total order within it. Every window is partitioned
by the caller's key; nothing is computed over one global, unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def ordered(partition: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*partition).orderBy(*order)


def running(partition: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Frame from the partition's first row to the current row."""
    return ordered(partition, order).rowsBetween(UNBOUNDED, Window.currentRow)


def changed(keys: Sequence[str], w: WindowSpec) -> Column:
    """True where any key differs from the previous row's value (null equals null)."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | ~F.col(k).eqNullSafe(F.lag(k).over(w))
    return cond


def run_start(keys: Sequence[str], w: WindowSpec, first_row_marker: str) -> Column:
    """1 on the first row of each run of equal ``keys``, else 0.

    ``first_row_marker`` is a never-null column; its lag is null only on the
    partition's first row.
    """
    first = F.lag(first_row_marker).over(w).isNull()
    return F.when(first | changed(keys, w), 1).otherwise(0)


def run_id(start: Column, partition: Sequence[str], order: Sequence[str]) -> Column:
    """Run number from 1 within the partition, rising at each start (rleid)."""
    return F.sum(start).over(running(partition, order)).cast("bigint")


def span(value: str, group: Sequence[str]) -> Column:
    """Largest minus smallest ``value`` over the group, nulls ignored."""
    w = Window.partitionBy(*group)
    return F.max(value).over(w) - F.min(value).over(w)
