"""Version selection over the listing change log.

The log has many versions per listing key ``(lp_provider_id, lp_listing_id)``
and a second key, ``listing_id``, shared by the keys of a re-listed property.
A listing's current version is chosen by these rules:

1. A key's latest time is the greatest ``event_modification_timestamp`` over
   all its versions, before any status test.  A key qualifies when that time
   is after the cutoff and some version tied at it is active.  A key whose
   latest version is closed disappears; there is no fallback.
2. Every version tied at a qualifying key's latest time whose doorman
   features are non-empty is a candidate, whatever its own status.
3. One candidate survives per ``(lp_provider_id, listing_id)``: the greatest
   modification time, then a null processing time above every time, then the
   greatest processing time, then the greatest ``change_id``.

The latest times are hash aggregations over keys and times alone, so a task
never holds the rows that it scans.  Whole rows are then matched by key and time,
which spreads a hot listing with a large share of the rows over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagstone.session import checkpoint_dir

PROVIDER = "lp_provider_id"
LISTING_KEY = "lp_listing_id"
LISTING_ID = "listing_id"
STATUS = "lp_listing_status"
MODIFIED = "event_modification_timestamp"
PROCESSED = "lp_processed_timestamp"
CHANGE_ID = "change_id"
VERSION_KEY = (PROVIDER, LISTING_KEY)
PROPERTY_KEY = (PROVIDER, LISTING_ID)

# Above this many repeated change ids, whole rows are shuffled instead of sending the ids to every task.
REPEATED_BROADCAST_LIMIT = 4_000_000

ACTIVE = "ACTIVE"
DEFAULT_CUTOFF = dt.datetime(2024, 4, 10)
DOORMAN_FIELDS = ("security_features", "building_features")

CURRENT_COLUMNS = (
    CHANGE_ID, PROVIDER, LISTING_ID, LISTING_KEY, STATUS, MODIFIED, PROCESSED,
    "interior_features", "exterior_features", "lot_features", "community_features",
    "pool_features", "security_features", "building_features",
)


def cutoff_literal(cutoff: dt.datetime | str) -> Column:
    """A zone-free timestamp literal, the same in every session time zone."""
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    return F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")


def any_nonempty(columns: Sequence[str]) -> Column:
    """True when at least one array has an element (null and '' elements count)."""
    tests = [F.coalesce(F.size(F.col(c)) > 0, F.lit(False)) for c in columns]
    out = tests[0]
    for test in tests[1:]:
        out = out | test
    return out


def keep_last_order(*leading: Column) -> Column:
    """Ordering struct for 'keep the last version'; the greatest struct wins.

    Greatest modification time, then a null processing time above every
    time, then the greatest processing time, then the greatest change id.
    """
    return F.struct(*leading, F.col(MODIFIED).alias("_m"), F.col(PROCESSED).isNull().alias("_pn"),
                    F.col(PROCESSED).alias("_p"), F.col(CHANGE_ID).alias("_c"))


def _valid_versions(log: DataFrame, feed: str | None) -> DataFrame:
    rows = log.where(F.col(PROVIDER).isNotNull() & F.col(LISTING_KEY).isNotNull()
                     & F.col(MODIFIED).isNotNull())
    if feed is not None:
        rows = rows.where(F.col(PROVIDER) == F.lit(feed))
    return rows


def drop_repeated_rows(log: DataFrame) -> DataFrame:
    """One row per ``change_id``; rows sharing a change id are identical copies."""
    return log.dropDuplicates([CHANGE_ID])


def drop_repeated_whole_rows(log: DataFrame) -> DataFrame:
    """Like `drop_repeated_rows`, for a stored log with all its columns, of which few rows repeat.

    Only the change ids are shuffled to find those that repeat.  Rows with
    other ids stay where they are; the copies alone are brought together.
    """
    checkpoint_dir(log.sparkSession)
    repeated = log.groupBy(CHANGE_ID).count().where(F.col("count") > 1) \
        .select(F.col(CHANGE_ID).alias("_repeated")).checkpoint(eager=True)
    if repeated.count() > REPEATED_BROADCAST_LIMIT:
        return drop_repeated_rows(log)
    same = F.col(CHANGE_ID).eqNullSafe(F.col("_repeated"))
    return log.join(F.broadcast(repeated), same, "left_anti").unionByName(
        drop_repeated_rows(log.join(F.broadcast(repeated), same, "left_semi")))


def max_version(log: DataFrame) -> DataFrame:
    """Latest modification time and number of distinct versions per listing key.

    A null in either key column forms its own group.
    """
    return (log.groupBy(*VERSION_KEY)
            .agg(F.max(MODIFIED).alias("max_event_ts"),
                 F.countDistinct(CHANGE_ID).alias("version_rows")))


def qualifying_keys(log: DataFrame, cutoff, feed: str | None = None,
                    active_status: str = ACTIVE) -> DataFrame:
    """Listing keys whose latest version is after the cutoff and active.

    Rows with a null key or time are ignored.  Rows at or before the cutoff
    cannot be tied at a qualifying key's latest time, so they are filtered
    before the aggregate (the filter reaches the Parquet scan).
    """
    rows = _valid_versions(log, feed).where(F.col(MODIFIED) > cutoff_literal(cutoff))
    # two plain maxima, because Spark sorts whole rows for the maximum of a struct
    active = F.when(F.col(STATUS) == F.lit(active_status), F.col(MODIFIED))
    keys = rows.groupBy(*VERSION_KEY).agg(F.max(MODIFIED).alias(MODIFIED), F.max(active).alias("_active"))
    return keys.where(F.col("_active") == F.col(MODIFIED)).drop("_active")


def latest_versions(log: DataFrame) -> DataFrame:
    """Every distinct version tied at its key's latest modification time."""
    rows = log.where(F.col(PROVIDER).isNotNull() & F.col(LISTING_KEY).isNotNull())
    latest = rows.groupBy(*VERSION_KEY).agg(F.max(MODIFIED).alias(MODIFIED))
    tied = rows.join(latest, [*VERSION_KEY, MODIFIED], "left_semi")
    return drop_repeated_rows(tied)


def current_listings(log: DataFrame, cutoff=DEFAULT_CUTOFF, feed: str | None = None,
                     feature_columns: Sequence[str] = DOORMAN_FIELDS,
                     active_status: str = ACTIVE) -> DataFrame:
    """The current version of each listing (see the module rules); all columns kept.

    ``feed=None`` selects the current listings of every feed at once.
    """
    rows = _valid_versions(log, feed).where((F.col(MODIFIED) > cutoff_literal(cutoff)) & any_nonempty(feature_columns))
    # the keys are the side held in memory, so whole rows needn't be sorted to meet them
    keys = qualifying_keys(log, cutoff, feed, active_status).hint("shuffle_hash")
    return keep_last(rows.join(keys, [*VERSION_KEY, MODIFIED], "left_semi").select(log.columns))


def keep_last(log: DataFrame, key: Sequence[str] = PROPERTY_KEY) -> DataFrame:
    """The last version per key over the whole log (nulls group like values)."""
    columns = log.columns
    best = log.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), keep_last_order()).alias("_row"))
    return best.select("_row.*")


IN_LIST_LIMIT = 1_000


def lookup_listings(log: DataFrame, feed: str, listing_ids: Sequence[str] | DataFrame) -> DataFrame:
    """Every stored version of the given property ids in one feed, any status.

    A short list becomes an IN filter pushed into the scan; a long list or a
    frame of ids (column ``listing_id``) becomes a semi-join.
    """
    rows = log.where(F.col(PROVIDER) == F.lit(feed))
    if isinstance(listing_ids, DataFrame):
        return rows.join(listing_ids.select(LISTING_ID).distinct(), LISTING_ID, "left_semi")
    ids = list(dict.fromkeys(listing_ids))
    if len(ids) <= IN_LIST_LIMIT:
        return rows.where(F.col(LISTING_ID).isin(ids))
    id_frame = log.sparkSession.createDataFrame([(i,) for i in ids], f"{LISTING_ID} string")
    return rows.join(id_frame, LISTING_ID, "left_semi")


def late_versions(log: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Versions delivered after a newer version of the same key was already seen.

    A row is late when an earlier-delivered row (smaller ``change_id``) of its
    key has a strictly greater modification time; ``newer_seen`` is the
    greatest such time.  The running maximum is split into change-id blocks:
    a window inside each (key, block) and a window over each key's block
    maxima, so no task has to hold all versions of a hot key.
    """
    rows = drop_repeated_rows(
        log.where(F.col(PROVIDER).isNotNull() & F.col(LISTING_KEY).isNotNull())
        .select(CHANGE_ID, *VERSION_KEY, MODIFIED))
    rows = rows.withColumn("_block", F.floor(F.col(CHANGE_ID) / F.lit(block_size)))
    in_block = (Window.partitionBy(*VERSION_KEY, "_block").orderBy(CHANGE_ID)
                .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_before_in_block", F.max(MODIFIED).over(in_block))
    blocks = rows.groupBy(*VERSION_KEY, "_block").agg(F.max(MODIFIED).alias("_block_max"))
    earlier_blocks = (Window.partitionBy(*VERSION_KEY).orderBy("_block")
                      .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_before_block", F.max("_block_max").over(earlier_blocks)) \
        .select(*VERSION_KEY, "_block", "_before_block")
    joined = rows.join(blocks, [*VERSION_KEY, "_block"])
    newer = F.greatest(F.col("_before_in_block"), F.col("_before_block"))
    return (joined.withColumn("newer_seen", newer)
            .where(F.col("newer_seen") > F.col(MODIFIED))
            .select(CHANGE_ID, *VERSION_KEY, MODIFIED, "newer_seen"))
