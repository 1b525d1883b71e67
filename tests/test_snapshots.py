"""Dated snapshots round-trip and replace only their own date."""

from __future__ import annotations

import tempfile

import pytest

from matchlab.plans import tables
from matchlab.sources.snapshots import read_snapshot, snapshot_dates, write_snapshot


def test_snapshot_round_trip_and_overwrite(spark):
    root = tempfile.mkdtemp(prefix="snapshots-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "match_id bigint, v string")
    write_snapshot(first, root, "matches", "20240101")
    write_snapshot(first.limit(1), root, "matches", "20240102")
    write_snapshot(spark.createDataFrame([(3, "c")], "match_id bigint, v string"), root, "matches", "20240101")
    assert snapshot_dates(spark, root, "matches") == ["20240101", "20240102"]
    assert [tuple(r) for r in read_snapshot(spark, root, "matches", "20240101").collect()] == [(3, "c")]
    assert read_snapshot(spark, root, "matches", "20240102").count() == 1
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, root, "matches", "20991231")


def test_each_input_folder_has_its_own_snapshots(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir, small_dir):
        loaded = tables.load_snapshot(spark, folder).agg({"events": "sum"}).first()[0]
        assert loaded == tables.compile_events(spark, folder).count()
