"""Streaming ingestion of the event and listing feeds, with per-match refresh.

Event files are read as a Structured Streaming file source with the declared
schema. Each micro-batch is handled by ``foreachBatch``:

1. the batch is flattened and its exact copies dropped; rows whose id is
   already stored for the same match are dropped too (an anti join against
   the stored rows of the touched match buckets only), so copies arriving in
   different batches are kept once;
2. the new rows are written to the raw table under ``(bucket, batch_id)``
   with dynamic partition overwrite, so re-running a batch after a failure
   replaces its own output instead of adding to it;
3. every derived table (featured events, team metrics, goals) is recomputed
   for the matches that received rows, from all stored rows of those
   matches: features depend only on one match's events, so late rows are
   folded in exactly. Other matches' rows are left as they are.

Derived tables are partitioned by a hash bucket of ``match_id``; a refresh
rewrites only the buckets it touched. The stream's checkpoint and all tables
live under one root folder on shared storage, so a stopped stream resumes
where it left off. Listing versions are merged the same way: the newest
``last_updated`` per match wins, older or repeated versions change nothing.
Which matches are listed is applied when the tables are read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import null_sentinel
from ..operators.cleaning import FLAT_EVENT_COLUMNS, add_clocks, flatten_events, latest_matches
from ..operators.metrics import METRIC_COLUMNS, team_metric_table
from ..operators.possession import MAKE_FEATURES_COLUMNS, add_possession_features
from ..session import ensure_checkpoint_dir
from ..sources.schemas import DDL

BUCKETS = 64


def bucket_of(col: str = "match_id", buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


class FeedStore:
    """Folder layout of one streaming deployment."""

    def __init__(self, root: str, buckets: int = BUCKETS):
        self.root, self.buckets = root, buckets

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    raw = property(lambda self: self.path("raw_events"))
    featured = property(lambda self: self.path("featured_events"))
    metrics = property(lambda self: self.path("team_metrics"))
    goals = property(lambda self: self.path("goals"))
    listing = property(lambda self: self.path("listing"))

    def checkpoint(self, stream: str) -> str:
        return self.path(os.path.join("_checkpoints", stream))


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and any(
        s.getPath().getName().startswith("bucket=") for s in fs.listStatus(jpath))


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if _exists(spark, path) else None


def _materialise(df: DataFrame) -> DataFrame:
    """Cut lineage (via the shared checkpoint folder) before overwriting a table
    the plan reads from."""
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def _overwrite_buckets(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (df.sortWithinPartitions("match_id")
         .write.mode("overwrite").partitionBy(*partition_cols).parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _touched_buckets(ids: DataFrame) -> list[int]:
    """Buckets of the touched matches; at most ``BUCKETS`` numbers reach the driver."""
    return sorted(r["bucket"] for r in ids.select("bucket").distinct().collect())


def _replace_matches(spark: SparkSession, path: str, fresh: DataFrame, ids: DataFrame,
                     buckets: list[int]) -> None:
    """Replace the rows of the touched matches in a bucketed table."""
    old = _read(spark, path)
    merged = fresh
    if old is not None:
        kept = (old.where(F.col("bucket").isin(buckets))
                .join(ids.select("match_id"), "match_id", "left_anti"))
        merged = kept.unionByName(fresh)
    _overwrite_buckets(_materialise(merged), path, ["bucket"])


# --- Event feed -----------------------------------------------------------------------------------

def ingest_batch(batch: DataFrame, batch_id: int, store: FeedStore) -> DataFrame:
    """Store the batch's new distinct events; returns the touched match ids (with bucket)."""
    spark = batch.sparkSession
    flat = (flatten_events(batch).where(F.col("match_id").isNotNull())
            .distinct().withColumn("bucket", bucket_of(buckets=store.buckets)))
    flat = _materialise(flat)
    ids = flat.select("match_id", "bucket").distinct()
    buckets = _touched_buckets(ids)
    stored = _read(spark, store.raw)
    new = flat
    if stored is not None:
        seen = (stored.where(F.col("bucket").isin(buckets) & (F.col("batch_id") != batch_id))
                .select("match_id", "id"))
        new = flat.join(seen, ["match_id", "id"], "left_anti")
    _overwrite_buckets(new.withColumn("batch_id", F.lit(batch_id)), store.raw, ["bucket", "batch_id"])
    return ids


def refresh_matches(spark: SparkSession, store: FeedStore, ids: DataFrame) -> None:
    """Recompute featured events, team metrics and goals of the given matches."""
    buckets = _touched_buckets(ids)
    raw = spark.read.parquet(store.raw).where(F.col("bucket").isin(buckets))
    events = raw.join(ids.select("match_id"), "match_id", "left_semi").drop("batch_id", "bucket")
    flat = add_clocks(events.distinct()).select(*FLAT_EVENT_COLUMNS)
    featured = _materialise(add_possession_features(flat).withColumn("bucket", bucket_of(buckets=store.buckets)))
    _replace_matches(spark, store.featured, featured, ids, buckets)
    metrics = team_metric_table(featured).withColumn("bucket", bucket_of(buckets=store.buckets))
    _replace_matches(spark, store.metrics, metrics, ids, buckets)
    goals = (featured.where(F.col("team_id").isNotNull())
             .groupBy("match_id", "team_id")
             .agg(F.sum(F.when((F.col("type_name") == "Shot") & (F.col("shot_outcome_name") == "Goal"), 1)
                        .otherwise(0)).cast("bigint").alias("goals"))
             .withColumn("bucket", bucket_of(buckets=store.buckets)))
    _replace_matches(spark, store.goals, goals, ids, buckets)


def _arriving(spark: SparkSession, table: str, data_dir: str, file_pattern: str, max_files: int | None) -> DataFrame:
    """A feed table as a stream of files.

    The pattern names entries of ``data_dir``. Each is one file, or a folder of
    files as Spark writes a table, whose files may bear any name.
    """
    reader = spark.readStream.schema(DDL[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(data_dir, file_pattern))


def event_stream(spark: SparkSession, events_dir: str, store: FeedStore,
                 file_pattern: str = "match_events*.parquet", max_files: int | None = None):
    """Start the event feed over the Parquet files in ``events_dir``.

    Processes every file present (``availableNow``), in arrival order, then
    stops; run it again later to take in new files. Returns the query.
    """
    source = _arriving(spark, "match_events", events_dir, file_pattern, max_files)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ids = ingest_batch(batch, batch_id, store)
        refresh_matches(batch.sparkSession, store, ids)

    return (source.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", store.checkpoint("events"))
            .trigger(availableNow=True).start())


def run_event_feed(spark: SparkSession, events_dir: str, store: FeedStore, **kw) -> None:
    event_stream(spark, events_dir, store, **kw).awaitTermination()


# --- Readers --------------------------------------------------------------------------------------

def _listed(df: DataFrame, matches: DataFrame) -> DataFrame:
    return df.join(matches.select("match_id").where(F.col("match_id").isNotNull()), "match_id", "left_semi")


def flat_events(spark: SparkSession, store: FeedStore, matches: DataFrame) -> DataFrame:
    """The flat event table of listed matches, from everything ingested so far."""
    raw = spark.read.parquet(store.raw).drop("batch_id", "bucket")
    return add_clocks(_listed(raw, matches).distinct()).select(*FLAT_EVENT_COLUMNS)


def featured_events(spark: SparkSession, store: FeedStore, matches: DataFrame) -> DataFrame:
    return _listed(spark.read.parquet(store.featured), matches).drop("bucket")


def team_metrics(spark: SparkSession, store: FeedStore, matches: DataFrame) -> DataFrame:
    return _listed(spark.read.parquet(store.metrics), matches).select("match_id", "team_name", *METRIC_COLUMNS)


def match_goals(spark: SparkSession, store: FeedStore, matches: DataFrame) -> DataFrame:
    return _listed(spark.read.parquet(store.goals), matches).select("match_id", "team_id", "goals")


def feature_summary(spark: SparkSession, store: FeedStore, matches: DataFrame) -> DataFrame:
    """Per match: featured event count and number of offensive phases."""
    return (featured_events(spark, store, matches)
            .select(*MAKE_FEATURES_COLUMNS)
            .groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("offensive_phase").alias("phases")))


# --- Listing feed ---------------------------------------------------------------------------------

LISTING_COLUMNS = ["match_id", "last_updated", "match_status", "home_score", "away_score"]


def upsert_listing_batch(batch: DataFrame, store: FeedStore) -> None:
    """Merge listing versions: per match the largest ``last_updated`` wins."""
    spark = batch.sparkSession
    fresh = (latest_matches(batch).select(*LISTING_COLUMNS)
             .withColumn("bucket", bucket_of(buckets=store.buckets)))
    fresh = _materialise(fresh)
    buckets = _touched_buckets(fresh)
    old = _read(spark, store.listing)
    merged = fresh
    if old is not None:
        merged = old.where(F.col("bucket").isin(buckets)).unionByName(fresh)
    newest = (merged.groupBy("match_id", "bucket")
              .agg(F.max_by(F.struct(*[c for c in LISTING_COLUMNS if c != "match_id"]),
                            F.col("last_updated")).alias("v"))
              .select("match_id", "v.*", "bucket"))
    _overwrite_buckets(_materialise(newest), store.listing, ["bucket"])


def listing_stream(spark: SparkSession, matches_dir: str, store: FeedStore,
                   file_pattern: str = "matches*.parquet", max_files: int | None = None):
    return (_arriving(spark, "matches", matches_dir, file_pattern, max_files).writeStream
            .foreachBatch(lambda batch, batch_id: upsert_listing_batch(batch, store))
            .option("checkpointLocation", store.checkpoint("listing"))
            .trigger(availableNow=True).start())


def current_listing(spark: SparkSession, store: FeedStore) -> DataFrame:
    return (spark.read.parquet(store.listing).select(*LISTING_COLUMNS)
            .withColumn("match_status", null_sentinel("match_status")))
