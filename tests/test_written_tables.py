"""Written tables are reused for the same input only, and read without a shuffle of events."""

from __future__ import annotations

import re
import shutil

from matchlab.operators import cleaning, metrics, possession
from matchlab.plans import tables
from matchlab.sources import feeds, written

from .conftest import rows_of_spark


def test_team_metrics_read_written_events_without_a_shuffle(spark, small_dir):
    written = tables.team_metrics(spark, small_dir)
    flat = cleaning.compile_events(feeds.read_events_table(spark, small_dir), feeds.read_matches_table(spark, small_dir))
    assert rows_of_spark(written) == rows_of_spark(metrics.team_metrics(possession.add_possession_features(flat)))
    plan = written._jdf.queryExecution().executedPlan().toString()
    assert "match_events.parquet" not in plan
    # Only rows that are already summed up by match and team may move.
    scans = re.findall(r"Exchange hashpartitioning\(match_id[^\n]*\n[^\n]*(?:Project|Filter|Scan)", plan)
    assert not scans, plan


def test_new_input_gives_a_new_table(spark, small_dir, odd_dir, tmp_path):
    for folder in (small_dir, odd_dir):
        for name in ("matches", "match_events"):
            shutil.copyfile(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
        found = tables.compile_events(spark, str(tmp_path))
        fresh = cleaning.compile_events(feeds.read_events_table(spark, folder), feeds.read_matches_table(spark, folder))
        assert found.count() == fresh.count()
        assert found.inputFiles() == tables.compile_events(spark, str(tmp_path)).inputFiles()


def test_a_larger_input_gets_more_buckets_not_larger_ones(spark, small_dir, tmp_path, monkeypatch):
    for name in ("matches", "match_events"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    read = sum(file.stat().st_size for file in tmp_path.iterdir())
    monkeypatch.setattr(written, "BUCKET_BYTES", read // 20)
    found = tables.featured_events(spark, str(tmp_path))
    details = {row["col_name"]: row["data_type"] for row in spark.sql(
        f"DESCRIBE EXTENDED matchlab_featured_events_{written.LAYOUT}_{written.fingerprint(spark, tables._inputs(str(tmp_path)))}").collect()}
    assert int(details["Num Buckets"]) >= 20 > int(before)
    assert rows_of_spark(found) == rows_of_spark(tables.featured_events(spark, small_dir))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_many_rows_in_small_files_get_more_buckets(spark, small_dir, tmp_path, monkeypatch):
    for name in ("matches", "match_events"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    events = feeds.read_events_table(spark, str(tmp_path)).count()
    monkeypatch.setattr(written, "BUCKET_ROWS", events // 20)
    found = tables.compile_events(spark, str(tmp_path))
    details = {row["col_name"]: row["data_type"] for row in spark.sql(
        f"DESCRIBE EXTENDED matchlab_events_{written.LAYOUT}_{written.fingerprint(spark, tables._inputs(str(tmp_path)))}").collect()}
    assert int(details["Num Buckets"]) >= 20
    assert rows_of_spark(found) == rows_of_spark(tables.compile_events(spark, small_dir))
