"""End-to-end jobs that write tables: tagging through the cache, and indexing.

``run_tagging`` is the whole tagging job: strict scan of the change log,
current listings, a cache decision per enabled flag, ordered tag lists, a
guarded overwrite of the tagged table partitioned by feed, the run's misses
appended to the cache, and hit statistics.  ``refresh_tagging`` follows later
deliveries of the log and decides only new and changed listings.  Everything
the jobs reuse is materialized before the cache changes, so recomputation never
re-asks the classifier or reads the updated cache.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.operators import flags as FL, ranking, versions as V
from flagstone.plans import cache_tagging as CT
from flagstone.plans.listings import arrival_key
from flagstone.plans.search import new_index_points
from flagstone.sources.listing_log import scan_listing_log
from flagstone.sources.tables import materialize, merge_into, overwrite_table, replace_keys, write_table

TAGS = "lp_custom_filter_tags"
INDEX_BUCKETS = 64


@dataclass
class TaggingRun:
    tagged: DataFrame      # the rows of the run, all scanned columns plus the tag list
    decisions: DataFrame   # one row per listing and enabled flag: value, hit, similarity
    stats: DataFrame       # flag, hits, misses, hit_rate
    new_entries: DataFrame  # cache rows appended by the run
    wrote: bool            # False when no rows resulted and the table was left as it was


def _tag(current: DataFrame, columns: list[str], cache: DataFrame, flag_config: DataFrame,
         classify: Callable[[DataFrame], DataFrame] | None, run_time: dt.datetime | None,
         batch_id: int | None, may_be_unclear: bool = False) -> TaggingRun:
    """Decide ranked listings against the cache; nothing is written but checkpoints."""
    all_flags = FL.load_flags(flag_config)
    enabled = FL.enabled_flags(all_flags)
    results = CT.decide_flags(current, cache, enabled, classify, may_be_unclear)
    decisions = materialize(CT.decision_frame(results))
    decided = {name: replace(r, decisions=decisions.where(F.col("flag") == name)) for name, r in results.items()}
    tagged = materialize(CT.tag_frame(current, decided, enabled).select(*columns, TAGS))
    stats = materialize(CT.hit_stats(decisions, [f.flag for f in all_flags]))
    entries = CT.new_cache_entries(results, enabled, run_time or dt.datetime.now().replace(microsecond=0), batch_id)
    # a microsecond per arrival: among equally similar entries the earlier one wins in later runs as well
    age = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.col("arrival") / 1_000_000).cast("decimal(18, 6)"))
    entries = materialize(entries.withColumn("created_at", F.col("created_at") + age))
    return TaggingRun(tagged=tagged, decisions=decisions, stats=stats, new_entries=entries, wrote=False)


def run_tagging(spark: SparkSession, log_path: str, flag_config: DataFrame, cache_path: str,
                table: str, table_path: str | None = None, feed: str | None = None,
                cutoff=V.DEFAULT_CUTOFF, classify: Callable[[DataFrame], DataFrame] | None = None,
                run_time: dt.datetime | None = None, batch_id: int | None = None,
                retry_table: str | None = None, retry_path: str | None = None) -> TaggingRun:
    """Tag the current listings of ``feed`` (every feed when None) and write the table.

    ``cache_path`` is a Parquet folder of cache entries (the flag-cache
    schema); the run reads it once and appends its misses.

    With ``retry_table``, the classifier may answer null.  Such answers stay
    out of the cache, and the table is replaced by the listings and flags that
    the run left undecided, with the prompts to ask again.
    """
    scan = scan_listing_log(spark, log_path)
    cache = spark.read.parquet(cache_path)
    run = _tag(CT.ranked_current(scan, feed, cutoff), scan.columns, cache, flag_config, classify,
               run_time, batch_id, may_be_unclear=retry_table is not None)
    run.wrote = overwrite_table(run.tagged, table, [V.PROVIDER], table_path, materialized=True)
    if retry_table is not None:
        write_table(run.decisions.where(F.col("feature_value").isNull()).select(
            V.PROVIDER, V.LISTING_ID, V.LISTING_KEY, V.CHANGE_ID, "flag", "feature_text", "prompt"),
            retry_table, retry_path, mode="overwrite")
    run.new_entries.select(*cache.columns).write.mode("append").parquet(cache_path)
    return run


@dataclass
class RefreshRun(TaggingRun):
    removed: DataFrame     # keys of the listings that left the table


def refresh_tagging(spark: SparkSession, log_path: str, flag_config: DataFrame, cache_path: str,
                    table: str, feed: str | None = None, cutoff=V.DEFAULT_CUTOFF,
                    classify: Callable[[DataFrame], DataFrame] | None = None,
                    run_time: dt.datetime | None = None, batch_id: int | None = None) -> RefreshRun:
    """Bring the table of an earlier run up to date with the change log.

    A listing whose current version (``change_id``) is the one in the table
    keeps its tags.  New and changed listings are decided in one arrival
    order, against the cache as the earlier runs left it, and listings that
    are no longer current are removed.  Only partitions with a change are
    rewritten, and without changes nothing is asked or written.

    Tags follow the log only: after a change of the flag configuration, use
    `run_tagging`.  Misses join the cache last, so a run that was cut off can
    be repeated; at worst it asks its questions again.
    """
    scan = scan_listing_log(spark, log_path)
    current = materialize(V.current_listings(scan, cutoff, feed=feed))
    stored = spark.table(table).select(*V.PROPERTY_KEY, V.CHANGE_ID)
    if feed is not None:
        stored = stored.where(F.col(V.PROVIDER) == feed)
    old = stored.select(*[F.col(c).alias(f"_{c}") for c in stored.columns])
    same_key = F.col(V.PROVIDER).eqNullSafe(F.col(f"_{V.PROVIDER}")) & F.col(V.LISTING_ID).eqNullSafe(F.col(f"_{V.LISTING_ID}"))
    changed = current.join(old, same_key & (F.col(V.CHANGE_ID) == F.col(f"_{V.CHANGE_ID}")), "left_anti")
    removed = materialize(old.join(current.select(*V.PROPERTY_KEY), same_key, "left_anti").select(
        *[F.col(f"_{c}").alias(c) for c in V.PROPERTY_KEY]))
    ranked = ranking.with_position(changed, arrival_key(changed), "arrival_rank")
    cache = spark.read.parquet(cache_path)
    run = _tag(ranked, scan.columns, cache, flag_config, classify, run_time, batch_id)
    keys = run.tagged.select(*V.PROPERTY_KEY).unionByName(removed)
    run.wrote = not keys.isEmpty()
    if run.wrote:
        replace_keys(table, keys, run.tagged, V.PROPERTY_KEY)
        run.new_entries.select(*cache.columns).write.mode("append").parquet(cache_path)
    return RefreshRun(**vars(run), removed=removed)


def index_table_rows(points: DataFrame, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Index rows with their hash bucket, the partition column of the index table."""
    return points.withColumn("bucket", F.pmod(F.xxhash64("point_id"), F.lit(buckets)).cast("int"))


def create_index(spark: SparkSession, table: str, path: str, points: DataFrame | None = None,
                 buckets: int = INDEX_BUCKETS) -> None:
    """Create the index table (partitioned by point-id bucket) if it does not exist."""
    if spark.catalog.tableExists(table):
        return
    empty = spark.createDataFrame(
        [], "point_id string, lp_listing_id string, text string, vector array<float>")
    rows = index_table_rows(points if points is not None else empty, buckets)
    rows.write.format("parquet").partitionBy("bucket").option("path", path).saveAsTable(table)


def upsert_index(spark: SparkSession, table: str, path: str, points: DataFrame,
                 buckets: int = INDEX_BUCKETS) -> None:
    """Insert or replace points by id; only the buckets the points fall in are rewritten."""
    if not spark.catalog.tableExists(table):
        create_index(spark, table, path, points, buckets)
        return
    merge_into(table, index_table_rows(points, buckets), ["point_id"])


def build_search_index(spark: SparkSession, log_path: str, table: str, path: str,
                       feed: str | None = None, cutoff=V.DEFAULT_CUTOFF,
                       encoder_factory=None) -> DataFrame:
    """Render, embed and upsert the current listings of a feed into the index table."""
    from flagstone.operators.encoders import HashedTokenEncoder
    from flagstone.sources.listing_log import read_listing_log
    log = read_listing_log(spark, log_path)
    current = V.current_listings(log, cutoff, feed=feed)
    points = materialize(new_index_points(current, encoder_factory or HashedTokenEncoder))
    upsert_index(spark, table, path, points)
    return spark.table(table).select("point_id", "lp_listing_id", "text", "vector")


