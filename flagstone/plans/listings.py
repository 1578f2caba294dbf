"""Listing change-log queries: versions, current listings, paging and feed health.

Each query takes a session and the folder holding the tables
(``<data_dir>/<table>.parquet``) and returns a lazy DataFrame.  The constants
ending in ``_SQL`` state the same results in plain SQL over views named after
the tables; the test suite runs them in DuckDB as independent checks.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.operators import history, ranking, versions as V
from flagstone.session import data_table
from flagstone.sources.listing_log import scan_listing_log as _scan

DEFAULT_FEED = "mls-harbor"
DEFAULT_CUTOFF = V.DEFAULT_CUTOFF
DEFAULT_PAGE_SIZE = 10_000
# Property ids of the lookup report: a hot re-posted listing, two ordinary
# ones and one without rows.
DEFAULT_LOOKUP_IDS = ("L-9990000001", "L-0000000007", "L-0000000123", "L-0000999999")


def listing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_table(spark, data_dir, "listing_versions")


def scan_listing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tagging scan of the log: declared schema, deny-list columns dropped."""
    return _scan(spark, os.path.join(data_dir, "listing_versions.parquet"))


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with each delivered version once."""
    return V.drop_repeated_whole_rows(listing_log(spark, data_dir))


def max_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest modification time and version count per listing key."""
    return V.max_version(listing_log(spark, data_dir))


MAX_VERSION_SQL = """
SELECT lp_provider_id, lp_listing_id, max(event_modification_timestamp) AS max_event_ts,
       count(DISTINCT change_id) AS version_rows
FROM listing_versions GROUP BY lp_provider_id, lp_listing_id
"""


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions tied at their key's latest time, whatever their status."""
    return V.latest_versions(listing_log(spark, data_dir)).select(
        V.CHANGE_ID, V.PROVIDER, V.LISTING_KEY, V.LISTING_ID, V.STATUS, V.MODIFIED)


LATEST_VERSIONS_SQL = """
WITH v AS (SELECT * FROM listing_versions
           WHERE lp_provider_id IS NOT NULL AND lp_listing_id IS NOT NULL),
m AS (SELECT lp_provider_id, lp_listing_id, max(event_modification_timestamp) AS mts
      FROM v GROUP BY 1, 2)
SELECT DISTINCT v.change_id, v.lp_provider_id, v.lp_listing_id, v.listing_id,
       v.lp_listing_status, v.event_modification_timestamp
FROM v JOIN m ON v.lp_provider_id = m.lp_provider_id AND v.lp_listing_id = m.lp_listing_id
 AND v.event_modification_timestamp = m.mts
"""


def filter_feed(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Keys of a feed whose latest version is after the cutoff and active."""
    return V.qualifying_keys(listing_log(spark, data_dir), cutoff, feed=feed)


FILTER_FEED_SQL = """
WITH v AS (SELECT * FROM listing_versions WHERE lp_provider_id IS NOT NULL
           AND lp_listing_id IS NOT NULL AND event_modification_timestamp IS NOT NULL),
m AS (SELECT lp_provider_id, lp_listing_id, max(event_modification_timestamp) AS mts
      FROM v GROUP BY 1, 2)
SELECT DISTINCT m.lp_provider_id, m.lp_listing_id, m.mts AS event_modification_timestamp
FROM m JOIN v ON v.lp_provider_id = m.lp_provider_id AND v.lp_listing_id = m.lp_listing_id
 AND v.event_modification_timestamp = m.mts
WHERE m.lp_provider_id = 'mls-harbor' AND m.mts > TIMESTAMP '2024-04-10 00:00:00'
  AND v.lp_listing_status = 'ACTIVE'
"""


def filter_any_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct versions with an element in a doorman-relevant feature array."""
    log = listing_log(spark, data_dir)
    return V.drop_repeated_rows(
        log.where(V.any_nonempty(V.DOORMAN_FIELDS)).select(V.CHANGE_ID, V.PROVIDER, V.LISTING_KEY))


FILTER_ANY_NONEMPTY_SQL = """
SELECT DISTINCT change_id, lp_provider_id, lp_listing_id FROM listing_versions
WHERE coalesce(len(security_features), 0) > 0 OR coalesce(len(building_features), 0) > 0
"""


def current_listings(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                     cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Current version of each listing of a feed that is new, active and has features."""
    log = listing_log(spark, data_dir).select(*V.CURRENT_COLUMNS)
    return V.current_listings(log, cutoff, feed=feed)


def current_listings_all_feeds(spark: SparkSession, data_dir: str,
                               cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Current listings of every feed at once, by the same rules."""
    log = listing_log(spark, data_dir).select(*V.CURRENT_COLUMNS)
    return V.current_listings(log, cutoff, feed=None)


_CURRENT_SQL_TEMPLATE = """
WITH v AS (SELECT * FROM listing_versions WHERE lp_provider_id IS NOT NULL
           AND lp_listing_id IS NOT NULL AND event_modification_timestamp IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY change_id) = 1),
m AS (SELECT lp_provider_id, lp_listing_id, max(event_modification_timestamp) AS mts
      FROM v GROUP BY 1, 2),
k AS (SELECT DISTINCT m.lp_provider_id, m.lp_listing_id, m.mts FROM m JOIN v
      ON v.lp_provider_id = m.lp_provider_id AND v.lp_listing_id = m.lp_listing_id
      AND v.event_modification_timestamp = m.mts
      WHERE {feed_test} m.mts > TIMESTAMP '2024-04-10 00:00:00' AND v.lp_listing_status = 'ACTIVE'),
c AS (SELECT v.* FROM v JOIN k ON v.lp_provider_id = k.lp_provider_id
      AND v.lp_listing_id = k.lp_listing_id AND v.event_modification_timestamp = k.mts
      WHERE coalesce(len(v.security_features), 0) > 0 OR coalesce(len(v.building_features), 0) > 0)
SELECT change_id, lp_provider_id, listing_id, lp_listing_id, lp_listing_status,
       event_modification_timestamp, lp_processed_timestamp, interior_features,
       exterior_features, lot_features, community_features, pool_features,
       security_features, building_features
FROM c QUALIFY row_number() OVER (PARTITION BY lp_provider_id, listing_id
  ORDER BY event_modification_timestamp DESC, lp_processed_timestamp DESC NULLS FIRST,
           change_id DESC) = 1
"""
CURRENT_LISTINGS_SQL = _CURRENT_SQL_TEMPLATE.format(feed_test="m.lp_provider_id = 'mls-harbor' AND")
CURRENT_LISTINGS_ALL_FEEDS_SQL = _CURRENT_SQL_TEMPLATE.format(feed_test="")


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last version per feed and property id over the whole log."""
    log = listing_log(spark, data_dir).select(
        V.PROVIDER, V.LISTING_ID, V.CHANGE_ID, V.LISTING_KEY, V.MODIFIED, V.PROCESSED)
    return V.keep_last(log)


DEDUP_KEEP_LAST_SQL = """
SELECT lp_provider_id, listing_id, change_id, lp_listing_id, event_modification_timestamp,
       lp_processed_timestamp
FROM listing_versions QUALIFY row_number() OVER (PARTITION BY lp_provider_id, listing_id
  ORDER BY event_modification_timestamp DESC, lp_processed_timestamp DESC NULLS FIRST,
           change_id DESC) = 1
"""


def lookup_listings(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                    listing_ids: Sequence[str] = DEFAULT_LOOKUP_IDS) -> DataFrame:
    """Every stored version of the given property ids of one feed."""
    log = listing_log(spark, data_dir).select(*V.CURRENT_COLUMNS)
    return V.lookup_listings(log, feed, listing_ids)


LOOKUP_LISTINGS_SQL = """
SELECT change_id, lp_provider_id, listing_id, lp_listing_id, lp_listing_status,
       event_modification_timestamp, lp_processed_timestamp, interior_features,
       exterior_features, lot_features, community_features, pool_features,
       security_features, building_features
FROM listing_versions WHERE lp_provider_id = 'mls-harbor'
  AND listing_id IN ('L-9990000001', 'L-0000000007', 'L-0000000123', 'L-0000999999')
"""


def arrival_key(df: DataFrame) -> list:
    """Order in which listings reach the cache: time, processing time (nulls last), id."""
    return [F.col(V.MODIFIED).asc(), F.col(V.PROCESSED).asc_nulls_last(), F.col(V.CHANGE_ID).asc()]


def with_arrival_rank(current: DataFrame, name: str = "arrival_rank") -> DataFrame:
    return ranking.with_position(current, arrival_key(current), name)


def arrival_order(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                  cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Rank of each current listing in cache arrival order."""
    ranked = with_arrival_rank(current_listings(spark, data_dir, feed, cutoff))
    return ranked.select(V.PROVIDER, V.LISTING_ID, V.CHANGE_ID, "arrival_rank")


ARRIVAL_ORDER_SQL = f"""
SELECT lp_provider_id, listing_id, change_id,
       row_number() OVER (ORDER BY event_modification_timestamp, lp_processed_timestamp NULLS LAST,
                          change_id) AS arrival_rank
FROM ({CURRENT_LISTINGS_SQL})
"""


def page(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
         cutoff: dt.datetime = DEFAULT_CUTOFF, page_number: int = 0,
         page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of a feed's current listings in listing-key order."""
    current = current_listings(spark, data_dir, feed, cutoff)
    rows = ranking.page(current, [F.col(V.LISTING_KEY).asc(), F.col(V.CHANGE_ID).asc()],
                        page_number, page_size)
    return rows.select("position", V.PROVIDER, V.LISTING_ID, V.LISTING_KEY, V.CHANGE_ID)


PAGE_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY lp_listing_id, change_id) AS position,
         lp_provider_id, listing_id, lp_listing_id, change_id
  FROM ({CURRENT_LISTINGS_SQL})) WHERE position BETWEEN 1 AND 10000
"""


def late_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions delivered after a newer version of their key."""
    return V.late_versions(listing_log(spark, data_dir))


LATE_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT change_id, lp_provider_id, lp_listing_id, event_modification_timestamp
           FROM listing_versions WHERE lp_provider_id IS NOT NULL AND lp_listing_id IS NOT NULL),
r AS (SELECT *, max(event_modification_timestamp) OVER (PARTITION BY lp_provider_id, lp_listing_id
        ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_seen FROM v)
SELECT change_id, lp_provider_id, lp_listing_id, event_modification_timestamp, newer_seen
FROM r WHERE newer_seen > event_modification_timestamp
"""


def feed_summary(spark: SparkSession, data_dir: str,
                 cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per feed: rows, versions, re-deliveries, listing keys, current listings, late rows."""
    log = listing_log(spark, data_dir)
    late = F.col(V.PROCESSED) > F.col(V.MODIFIED) + F.expr("INTERVAL 1 DAY")
    stats = log.groupBy(V.PROVIDER).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(V.CHANGE_ID).alias("versions"),
        F.countDistinct(V.LISTING_KEY).alias("listing_keys"),
        F.countDistinct(F.when(late, F.col(V.CHANGE_ID))).alias("late_rows"),
    )
    current = (current_listings_all_feeds(spark, data_dir, cutoff)
               .groupBy(V.PROVIDER).agg(F.count(F.lit(1)).alias("current")))
    joined = stats.join(current, stats[V.PROVIDER].eqNullSafe(current[V.PROVIDER]), "left") \
        .select(stats[V.PROVIDER], "rows", "versions", "listing_keys", "late_rows", "current")
    return joined.select(
        V.PROVIDER, F.col("rows").cast("long").alias("rows"), F.col("versions").cast("long").alias("versions"),
        (F.col("rows") - F.col("versions")).cast("long").alias("repeats"),
        F.col("listing_keys").cast("long").alias("listing_keys"),
        F.coalesce(F.col("current"), F.lit(0)).cast("long").alias("current"),
        F.col("late_rows").cast("long").alias("late_rows"))


FEED_SUMMARY_SQL = f"""
WITH s AS (SELECT lp_provider_id, count(*) AS rows, count(DISTINCT change_id) AS versions,
             count(DISTINCT lp_listing_id) AS listing_keys,
             count(DISTINCT CASE WHEN lp_processed_timestamp > event_modification_timestamp
                   + INTERVAL 1 DAY THEN change_id END) AS late_rows
           FROM listing_versions GROUP BY lp_provider_id),
c AS (SELECT lp_provider_id, count(*) AS current FROM ({CURRENT_LISTINGS_ALL_FEEDS_SQL}) GROUP BY 1)
SELECT s.lp_provider_id, s.rows, s.versions, s.rows - s.versions AS repeats, s.listing_keys,
       coalesce(c.current, 0) AS current, s.late_rows
FROM s LEFT JOIN c ON s.lp_provider_id IS NOT DISTINCT FROM c.lp_provider_id
"""

# Status values the log may carry, exactly as delivered.
KNOWN_STATUSES = ("ACTIVE", "CLOSED", "PENDING", "WITHDRAWN", "EXPIRED", "COMING_SOON")


def quarantine_reasons(log: DataFrame) -> DataFrame:
    """Add ``reasons``: the failed checks of each row, alphabetically (empty if none)."""
    checks = [
        F.when(F.col(V.LISTING_ID).isNull(), F.lit("null_listing_id")),
        F.when(F.col(V.LISTING_KEY).isNull(), F.lit("null_listing_key")),
        F.when(F.col(V.PROVIDER).isNull(), F.lit("null_provider")),
        F.when(~F.coalesce(F.col(V.STATUS).isin(list(KNOWN_STATUSES)), F.lit(False)),
               F.lit("unknown_status")),
    ]
    return log.withColumn("reasons", F.array_sort(F.array_compact(F.array(*checks))))


def split_listing_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows unchanged, quarantine of distinct versions with reasons)."""
    checked = quarantine_reasons(log)
    usable = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantine = V.drop_repeated_rows(checked.where(F.size("reasons") > 0))
    return usable, quarantine


def validate_listing_log(spark: SparkSession, data_dir: str,
                         quarantine_path: str | None = None, usable_path: str | None = None) -> DataFrame:
    """Quarantined versions with their reasons; written to ``quarantine_path`` if given.

    ``usable_path`` gets the other rows of the log, unchanged.
    """
    usable, quarantine = split_listing_log(listing_log(spark, data_dir))
    if usable_path is not None:
        usable.write.mode("overwrite").parquet(usable_path)
    if quarantine_path is not None:
        quarantine.write.mode("overwrite").parquet(quarantine_path)
        quarantine = spark.read.parquet(quarantine_path)
    return quarantine.select(V.CHANGE_ID, "reasons")


VALIDATE_LISTING_LOG_SQL = """
SELECT DISTINCT change_id, list_sort(list_filter([
  CASE WHEN listing_id IS NULL THEN 'null_listing_id' END,
  CASE WHEN lp_listing_id IS NULL THEN 'null_listing_key' END,
  CASE WHEN lp_provider_id IS NULL THEN 'null_provider' END,
  CASE WHEN lp_listing_status IS NULL OR lp_listing_status NOT IN
    ('ACTIVE', 'CLOSED', 'PENDING', 'WITHDRAWN', 'EXPIRED', 'COMING_SOON') THEN 'unknown_status' END
  ], lambda x: x IS NOT NULL)) AS reasons
FROM listing_versions
WHERE listing_id IS NULL OR lp_listing_id IS NULL OR lp_provider_id IS NULL
   OR lp_listing_status IS NULL OR lp_listing_status NOT IN
    ('ACTIVE', 'CLOSED', 'PENDING', 'WITHDRAWN', 'EXPIRED', 'COMING_SOON')
"""


def feed_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and modification day: versions, processing delay and the share delivered late.

    Each version counts once; versions without a processing time count as
    versions but not in the delay figures.  Delay is processing time minus
    modification time in hours; ``late_share`` is the share over one day.
    """
    log = V.drop_repeated_rows(listing_log(spark, data_dir).select(
        V.CHANGE_ID, V.PROVIDER, V.MODIFIED, V.PROCESSED))
    delay = F.col(V.PROCESSED) - F.col(V.MODIFIED)  # of zone-free times, so clock changes don't count
    lag = sum(F.extract(F.lit(unit), delay).cast("double") * seconds for unit, seconds in
              (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))) / 3600
    days = log.withColumn("day", F.to_date(V.MODIFIED)).withColumn("lag_hours", lag)
    return days.groupBy(V.PROVIDER, "day").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count("lag_hours").alias("processed"),
        F.avg("lag_hours").alias("mean_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.try_divide(F.count_if(F.col("lag_hours") > 24).cast("double"),
                     F.count("lag_hours").cast("double")).alias("late_share"))


FEED_LAG_REPORT_SQL = """
WITH v AS (SELECT DISTINCT change_id, lp_provider_id, event_modification_timestamp,
                  lp_processed_timestamp FROM listing_versions),
l AS (SELECT *, CAST(event_modification_timestamp AS DATE) AS day,
             (epoch_us(lp_processed_timestamp) - epoch_us(event_modification_timestamp)) / 3.6e9
             AS lag_hours FROM v)
SELECT lp_provider_id, day, count(*) AS versions, count(lag_hours) AS processed,
       avg(lag_hours) AS mean_lag_hours, max(lag_hours) AS max_lag_hours,
       CASE WHEN count(lag_hours) > 0
            THEN count(*) FILTER (WHERE lag_hours > 24) / count(lag_hours) END AS late_share
FROM l GROUP BY 1, 2
"""


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in each listing from version to version, without deliveries that change nothing."""
    return history.listing_changes(listing_log(spark, data_dir))
