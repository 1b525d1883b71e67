"""Readers of the competition, match and event feeds.

Two layouts are supported, both read with the declared schemas of
:mod:`matchlab.sources.schemas`:

* Parquet tables ``<dir>/competitions.parquet``, ``<dir>/matches.parquet``,
  ``<dir>/match_events.parquet`` and ``<dir>/lineups.parquet`` (what the analysis jobs use);
* the open event-data feed's JSON files: ``competitions.json``,
  ``matches/<competition_id>/<season_id>.json`` and ``events/<match_id>.json``,
  each one JSON array. Event files carry no match id of their own; it is taken
  from the file name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import DDL, MATCH_EVENTS_FIELDS

TABLES = ("competitions", "matches", "match_events", "lineups")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the feed tables as Parquet, read with its declared schema."""
    if name not in DDL:
        raise ValueError(f"unknown feed table {name!r}; expected one of {TABLES}")
    return spark.read.schema(DDL[name]).parquet(table_path(data_dir, name))


def read_competitions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "competitions")


def read_matches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matches")


def read_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_events")


def read_lineups_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lineups")


# --- JSON feed layout -------------------------------------------------------

def read_competitions_json(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Competition seasons from ``competitions.json``."""
    return (spark.read.schema(DDL["competitions"])
            .json(os.path.join(feed_dir, "competitions.json"), multiLine=True))


def read_matches_json(spark: SparkSession, feed_dir: str,
                      competitions: DataFrame | None = None) -> DataFrame:
    """Matches from ``matches/*/*.json``, optionally limited to given seasons.

    ``competitions`` selects seasons by ``(competition_id, season_id)`` with a
    semi join, so only the listed seasons' matches are kept.
    """
    matches = (spark.read.schema(DDL["matches"])
               .json(os.path.join(feed_dir, "matches", "*", "*.json"), multiLine=True))
    if competitions is None:
        return matches
    keys = competitions.select(
        F.col("competition_id").alias("_cid"), F.col("season_id").alias("_sid")).distinct()
    return (matches
            .join(keys, (F.col("competition.competition_id") == F.col("_cid"))
                  & (F.col("season.season_id") == F.col("_sid")), "left_semi"))


def read_events_json(spark: SparkSession, feed_dir: str,
                     matches: DataFrame | None = None) -> DataFrame:
    """Events from ``events/<match_id>.json``, tagged with the file's match id.

    Late deliveries named ``<match_id>_patch.json`` are read as well. With
    ``matches`` given, only events of those matches are kept (semi join).
    """
    ddl = ", ".join(f for f in MATCH_EVENTS_FIELDS
                    if not f.startswith(("match_id ", "source_file ")))
    raw = (spark.read.schema(ddl)
           .json(os.path.join(feed_dir, "events", "*.json"), multiLine=True))
    name = F.col("_metadata.file_name")
    events = (raw
              .withColumn("source_file", F.concat(F.lit("events/"), name))
              .withColumn("match_id",
                          F.regexp_extract(name, r"^(\d+)", 1).cast("bigint")))
    if matches is None:
        return events
    return events.join(matches.select("match_id").distinct(), "match_id", "left_semi")
