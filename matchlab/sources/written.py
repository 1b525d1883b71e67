"""Tables that are written once for an input and read by every later job.

A table is bucketed by match, so jobs that group or order events within a match read it
without a shuffle. Its name holds a fingerprint of the input files: changed
input gives another table, never an old one.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir

# Part of every table's name; a new number is due when the columns or rules of a table change.
LAYOUT = 1


# Input per bucket, and shuffled rows per task that makes them. The windows over a match sort its
# rows several times over, so a task needs some fifty times as much memory as it reads.
BUCKET_BYTES = 8 << 20
# The same in rows, as files of rows that are much alike are far smaller than the rows.
BUCKET_ROWS = 100_000


def _files(spark: SparkSession, paths: Sequence[str]) -> list[tuple[str, int, int]]:
    """Name, size and time of all files below ``paths``."""
    seen = []
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
        while files.hasNext():
            file = files.next()
            seen.append((str(file.getPath()), file.getLen(), file.getModificationTime()))
    return seen


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash of the names, sizes and times of all files below ``paths``."""
    return hashlib.md5("\n".join(sorted(f"{name} {size} {time}" for name, size, time in _files(spark, paths))).encode()).hexdigest()


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def written_table(spark: SparkSession, name: str, inputs: Sequence[str], build: Callable[[], DataFrame],
                  order: Sequence[str] = ()) -> DataFrame:
    """The table ``name`` for these input files; ``build`` makes it if it isn't there yet.

    It has as many buckets as a shuffle has partitions, and more for many bytes or rows, so a
    bucket stays small however many matches there are. Rows that ``build`` has dealt by
    ``match_id`` go to their buckets without another shuffle. The files lie in a new
    folder below ``spark.checkpoint.dir``.
    """
    table = f"matchlab_{name}_{LAYOUT}_{fingerprint(spark, inputs)}"
    if not spark.catalog.tableExists(table):
        read = sum(size for _, size, _ in _files(spark, inputs))
        rows = sum(spark.read.parquet(path).count() for path in inputs)
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(read / BUCKET_BYTES), math.ceil(rows / BUCKET_ROWS))
        with _settings(spark, {"spark.sql.shuffle.partitions": str(buckets),
                               "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(BUCKET_BYTES)}):
            writer = build().write.format("parquet").bucketBy(buckets, "match_id").sortBy("match_id", *order)
            writer.option("path", shared_dir(spark, "tables", f"{name}-{uuid.uuid4().hex}")).saveAsTable(table)
    return spark.table(table)
