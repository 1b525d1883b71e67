"""The event and listing feeds, fed in arrival order, end where the batch jobs are.

The input files are cut from the sf0.001 tables in order of arrival time;
a file of re-delivered copies is added, and the feed is stopped and resumed
between files.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from matchlab.operators.cleaning import compile_events, latest_matches
from matchlab.plans import streams, tables
from matchlab.sources import feeds
from matchlab.streaming import feed

from .conftest import sf_dir


def _prepare(src: str) -> tuple[str, list]:
    events = pq.read_table(os.path.join(src, "match_events.parquet"))
    events = events.take(pc.sort_indices(events, sort_keys=[("ingested_at", "ascending")]))
    n = events.num_rows
    parts = [events.slice(0, n // 3), events.slice(n // 3, n // 3), events.slice(2 * (n // 3))]
    copies = events.slice(n // 2, 50)
    work = tempfile.mkdtemp(prefix="feed-input-")
    pq.write_table(pq.read_table(os.path.join(src, "matches.parquet")), os.path.join(work, "matches.parquet"))
    return work, parts + [copies]


def test_event_feed_resumes_and_matches_batch(spark):
    src = sf_dir("sf0.001")
    work, parts = _prepare(src)
    store = feed.FeedStore(tempfile.mkdtemp(prefix="feed-store-"))
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(work, f"match_events_{i}.parquet"))
        feed.run_event_feed(spark, work, store, max_files=1)
    feed.run_event_feed(spark, work, store)  # nothing new: nothing changes
    matches = feeds.read_matches_table(spark, src)
    streamed = feed.flat_events(spark, store, matches)
    batch = compile_events(feeds.read_events_table(spark, src), matches).select(*streamed.columns)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    live = feed.team_metrics(spark, store, matches)
    whole = tables.team_metrics(spark, src).select(*live.columns)
    assert live.exceptAll(whole).count() == 0 and whole.exceptAll(live).count() == 0


def test_listing_upsert_keeps_the_newest_version(spark):
    src = sf_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="listing-store-")
    got = streams.listing_upsert(spark, src, root)
    again = streams.listing_upsert(spark, src, root)
    want = latest_matches(feeds.read_matches_table(spark, src)).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert again.count() == got.count()


def test_feeds_read_tables_stored_as_folders(spark, tmp_path):
    src = sf_dir("sf0.001")
    for name in ("matches", "match_events"):
        feeds.read_table(spark, src, name).repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    root = tempfile.mkdtemp(prefix="feed-store-")
    events = tables.compile_events(spark, src)
    got = streams.event_feed_stream(spark, str(tmp_path), root)
    want = events.select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    live = streams.live_team_metrics(spark, str(tmp_path), root)
    whole = tables.team_metrics(spark, src).select(*live.columns)
    assert live.exceptAll(whole).count() == 0 and whole.exceptAll(live).count() == 0
    goals = events.where("type_name = 'Shot' and shot_outcome_name = 'Goal'").count()
    assert sum(row["goals"] for row in streams.live_match_score(spark, str(tmp_path), root).collect()) == goals
    assert sum(row["events"] for row in streams.incremental_features(spark, str(tmp_path), root).collect()) == events.count()
    listing = streams.listing_upsert(spark, str(tmp_path), root)
    newest = latest_matches(feeds.read_matches_table(spark, src)).select(*listing.columns)
    assert listing.exceptAll(newest).count() == 0 and newest.exceptAll(listing).count() == 0
