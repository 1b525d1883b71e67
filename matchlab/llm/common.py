"""Helpers shared by the training-data jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.session import ensure_checkpoint_dir, shared_dir

# Bytes that end a word map to a blank; A-Z map to a-z. Digits, letters and
# every byte of a non-ASCII character stay, so a word is a run of those.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def saved(df: DataFrame) -> DataFrame:
    """The same rows read back from the shared checkpoint folder.

    Later steps neither recompute them nor depend on the executors that did.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``saved``, but as a compressed table of columns.

    For large intermediate tables of which later steps read some columns only.
    The rows may come back in other partitions.
    """
    path = shared_dir(df.sparkSession, f"rows-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job in the shared folder; each can go once it is used."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """The same rows read back, as ``stored`` does."""
        path = shared_dir(self.spark, f"rows-{uuid.uuid4().hex}")
        df.write.option("compression", "zstd").parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = table, path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of tables that this object stored and no later step reads."""
        for table in tables:
            _, path = self.paths.pop(id(table))
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def plain_words(text: str | None) -> list[bytes]:
    """Words of letters and digits, A-Z lower-cased, as UTF-8; none for null."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def id_share(id_col: str, parts: int) -> Column:
    """Stable part number of a row from its id alone; 0 where the id is null."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts, F.lit(0))


def slices(texts: Iterable[str | None], size: int) -> Iterator[list[str]]:
    """Runs of consecutive texts of about ``size`` characters; null counts as empty."""
    run, held = [], 0
    for text in texts:
        run.append(text or "")
        held += len(run[-1])
        if held >= size:
            yield run
            run, held = [], 0
    if run:
        yield run
