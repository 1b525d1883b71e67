"""Streaming and incremental jobs over a folder of feed files.

Each job runs the feed over every file present in ``data_dir`` (the stream
stops when it has caught up) into a store under the shared checkpoint
folder, then reads the table it maintains. Running a job again takes in only
files that arrived since; a stopped run resumes from its checkpoint.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir
from ..sources import feeds
from ..streaming import feed


def store_for(spark: SparkSession, data_dir: str, root: str | None = None) -> feed.FeedStore:
    """The store of the feed reading ``data_dir``: one per input folder."""
    key = hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    return feed.FeedStore(root or shared_dir(spark, "feeds", key))


def _run_events(spark: SparkSession, data_dir: str, root: str | None) -> feed.FeedStore:
    store = store_for(spark, data_dir, root)
    feed.run_event_feed(spark, data_dir, store)
    return store


def event_feed_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Flat event table built by the event stream: once per event, late rows included."""
    store = _run_events(spark, data_dir, root)
    matches = feeds.read_matches_table(spark, data_dir)
    return feed.flat_events(spark, store, matches).select(
        "id", "match_id", "event_index", "period", "type_name", "elapsed_time")


def live_team_metrics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Team metrics kept current by the event stream, matches touched by late rows recomputed."""
    store = _run_events(spark, data_dir, root)
    return feed.team_metrics(spark, store, feeds.read_matches_table(spark, data_dir))


def live_match_score(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Goals per match and acting team from the event stream, copies counted once."""
    store = _run_events(spark, data_dir, root)
    return feed.match_goals(spark, store, feeds.read_matches_table(spark, data_dir))


def incremental_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Featured events refreshed only for matches with new rows; per-match event and phase counts."""
    store = _run_events(spark, data_dir, root)
    return feed.feature_summary(spark, store, feeds.read_matches_table(spark, data_dir))


def listing_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current listing row per match after merging every listing version seen."""
    store = store_for(spark, data_dir, root)
    feed.listing_stream(spark, data_dir, store).awaitTermination()
    return feed.current_listing(spark, store)
