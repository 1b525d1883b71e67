"""Dated snapshots of the flat match and event tables.

Each table is stored as Parquet partitioned by ``snapshot_date``. Writing a
date replaces only that date's partition (dynamic partition overwrite); other
dates stay. Reading a date filters on the partition column, so Spark prunes
every other date's files before the scan.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_TABLES = ("matches", "events")
_DATE = re.compile(r"^\d{8}$")


def _check_date(snapshot_date: str) -> str:
    if not _DATE.match(snapshot_date or ""):
        raise ValueError(f"snapshot_date must be YYYYMMDD, got {snapshot_date!r}")
    return snapshot_date


def snapshot_path(root: str, table: str) -> str:
    if table not in SNAPSHOT_TABLES:
        raise ValueError(f"unknown snapshot table {table!r}")
    return os.path.join(root, table)


def write_snapshot(df: DataFrame, root: str, table: str, snapshot_date: str) -> None:
    """Write ``df`` as ``table`` under ``snapshot_date``, replacing only that date."""
    _check_date(snapshot_date)
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (df.withColumn("snapshot_date", F.lit(snapshot_date))
         .write.mode("overwrite").partitionBy("snapshot_date")
         .parquet(snapshot_path(root, table)))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def snapshot_dates(spark: SparkSession, root: str, table: str) -> list[str]:
    """Dates written for ``table`` (read from the partition folder names)."""
    path = snapshot_path(root, table)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    dates = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot_date="):
            dates.append(name.split("=", 1)[1])
    return sorted(dates)


def read_snapshot(spark: SparkSession, root: str, table: str, snapshot_date: str) -> DataFrame:
    """Rows written for ``snapshot_date``; a date never written is an error."""
    _check_date(snapshot_date)
    if snapshot_date not in snapshot_dates(spark, root, table):
        raise FileNotFoundError(f"no {table} snapshot for {snapshot_date} under {root}")
    return (spark.read.parquet(snapshot_path(root, table))
            .where(F.col("snapshot_date").cast("string") == F.lit(snapshot_date))
            .drop("snapshot_date"))
