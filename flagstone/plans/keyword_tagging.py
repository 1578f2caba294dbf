"""Tagging current listings with the keyword classifier, without a cache."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.functions import text as TX
from flagstone.operators import flags as FL, versions as V
from flagstone.operators.history import daily_states
from flagstone.operators.keywords import classify_keywords
from flagstone.operators.tags import tag_list
from flagstone.plans.listings import DEFAULT_CUTOFF, DEFAULT_FEED, listing_log
from flagstone.plans.texts import DOORMAN_TEXT_SQL, flag_config

TAGGED_COLUMNS = (V.PROVIDER, V.LISTING_ID, V.LISTING_KEY, V.CHANGE_ID)


def keyword_decisions(current: DataFrame, flags) -> DataFrame:
    """Add one boolean column per flag: the keyword answer to its rendered prompt."""
    out = current
    for f in flags:
        out = out.withColumn(f.flag, classify_keywords(TX.render_template(current, f.prompt_template)))
    return out


def tag_listings_keywords(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                          cutoff: dt.datetime = DEFAULT_CUTOFF, flag: str = "has_doorman") -> DataFrame:
    """Current listings of a feed with the keyword answer for one flag and their tags."""
    config = {f.flag: f for f in FL.load_flags(flag_config(spark, data_dir))}[flag]
    current = V.current_listings(listing_log(spark, data_dir), cutoff, feed=feed)
    decided = keyword_decisions(current, [config])
    return decided.select(*TAGGED_COLUMNS, F.col(flag),
                          tag_list([(flag, F.col(flag))]).alias("lp_custom_filter_tags"))


def _doorman_sql(cutoff_sql: str, feed_sql: str) -> str:
    from flagstone.plans.listings import _CURRENT_SQL_TEMPLATE
    current = _CURRENT_SQL_TEMPLATE.format(feed_test=feed_sql).replace(
        "TIMESTAMP '2024-04-10 00:00:00'", cutoff_sql)
    return f"""
WITH c AS ({current}),
d AS (SELECT *, (lower({DOORMAN_TEXT_SQL}) LIKE '%24/7%' OR lower({DOORMAN_TEXT_SQL}) LIKE '%full-time%')
      AS has_doorman FROM c)
SELECT lp_provider_id, listing_id, lp_listing_id, change_id, has_doorman,
       CASE WHEN has_doorman THEN ['has_doorman'] END AS lp_custom_filter_tags FROM d
"""


TAG_LISTINGS_KEYWORDS_SQL = _doorman_sql("TIMESTAMP '2024-04-10 00:00:00'",
                                         "m.lp_provider_id = 'mls-harbor' AND")


def collect_tags(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Tag lists over every configured flag (enabled or not) for all feeds' current listings."""
    configured = [f for f in FL.load_flags(flag_config(spark, data_dir))
                  if f.relevant_fields is not None and f.prompt_template is not None]
    current = V.current_listings(listing_log(spark, data_dir), cutoff, feed=None)
    decided = keyword_decisions(current, configured)
    return decided.select(V.PROVIDER, V.LISTING_ID,
                          tag_list([(f.flag, F.col(f.flag)) for f in configured])
                          .alias("lp_custom_filter_tags"))


def tag_counts(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per feed and enabled flag: current listings, keyword-tagged listings and their share."""
    enabled = FL.enabled_flags(FL.load_flags(flag_config(spark, data_dir)))
    current = V.current_listings(listing_log(spark, data_dir), cutoff, feed=None)
    decided = keyword_decisions(current, enabled)
    stacked = F.explode(F.array(*[F.struct(F.lit(f.flag).alias("flag"), F.col(f.flag).alias("value"))
                                  for f in enabled]))
    long = decided.select(V.PROVIDER, stacked.alias("d")).select(V.PROVIDER, "d.flag", "d.value")
    counts = long.groupBy(V.PROVIDER, "flag").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("value").alias("tagged"))
    return counts.withColumn("share", F.col("tagged") / F.col("listings"))


EARLY_CUTOFF = dt.datetime(2024, 3, 1)


def tag_changes(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                before: dt.datetime = EARLY_CUTOFF, after: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Listings whose keyword tags differ between a run at ``before`` and one at ``after``.

    ``change`` is 'added' (current only in the later run), 'removed' (only in
    the earlier run) or 'changed' (tags differ); unchanged listings are left
    out.  Null property ids match each other.
    """
    old = tag_listings_keywords(spark, data_dir, feed, before).select(
        V.PROVIDER, V.LISTING_ID, F.col("lp_custom_filter_tags").alias("tags_before"),
        F.lit(True).alias("_old"))
    new = tag_listings_keywords(spark, data_dir, feed, after).select(
        F.col(V.PROVIDER).alias("_p"), F.col(V.LISTING_ID).alias("_l"),
        F.col("lp_custom_filter_tags").alias("tags_after"), F.lit(True).alias("_new"))
    joined = old.join(new, old[V.PROVIDER].eqNullSafe(new["_p"]) & old[V.LISTING_ID].eqNullSafe(new["_l"]),
                      "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
              .when(F.col("_new").isNull(), F.lit("removed"))
              .when(~F.col("tags_before").eqNullSafe(F.col("tags_after")), F.lit("changed")))
    return joined.select(F.coalesce(F.col(V.PROVIDER), F.col("_p")).alias(V.PROVIDER),
                         F.when(F.col("_old").isNotNull(), F.col(V.LISTING_ID)).otherwise(F.col("_l"))
                         .alias(V.LISTING_ID),
                         "tags_before", "tags_after", change.alias("change")) \
        .where(F.col("change").isNotNull())


TAG_CHANGES_SQL = f"""
WITH a AS ({_doorman_sql("TIMESTAMP '2024-03-01 00:00:00'", "m.lp_provider_id = 'mls-harbor' AND")}),
b AS ({TAG_LISTINGS_KEYWORDS_SQL}),
j AS (SELECT coalesce(a.lp_provider_id, b.lp_provider_id) AS lp_provider_id,
             CASE WHEN a.lp_provider_id IS NOT NULL THEN a.listing_id ELSE b.listing_id END AS listing_id,
             a.lp_custom_filter_tags AS tags_before, b.lp_custom_filter_tags AS tags_after,
             CASE WHEN a.lp_provider_id IS NULL THEN 'added' WHEN b.lp_provider_id IS NULL THEN 'removed'
                  WHEN a.lp_custom_filter_tags IS DISTINCT FROM b.lp_custom_filter_tags THEN 'changed' END
             AS change
      FROM a FULL OUTER JOIN b ON a.lp_provider_id IS NOT DISTINCT FROM b.lp_provider_id
       AND a.listing_id IS NOT DISTINCT FROM b.listing_id)
SELECT * FROM j WHERE change IS NOT NULL
"""


TREND_START, TREND_END = dt.date(2024, 1, 1), dt.date(2024, 6, 30)


def tag_trend(spark: SparkSession, data_dir: str, first: dt.date = TREND_START, last: dt.date = TREND_END,
              flag: str = "has_doorman") -> DataFrame:
    """Per feed and day: live listings, how many of them the keyword rules tag with one flag, and their share."""
    config = {f.flag: f for f in FL.load_flags(flag_config(spark, data_dir))}[flag]
    log = listing_log(spark, data_dir)
    answer = classify_keywords(TX.render_template(log, config.prompt_template))
    share = F.when(F.col("live") > 0, F.col("tagged") / F.col("live")).otherwise(F.lit(0.0))
    return daily_states(log, first, last, answer).withColumn("share", share)


TAG_TREND_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
v AS (SELECT DISTINCT change_id, lp_provider_id, lp_listing_id, event_modification_timestamp AS m,
             lp_processed_timestamp AS p, coalesce(lp_listing_status = 'ACTIVE', false) AS live,
             lower({DOORMAN_TEXT_SQL}) LIKE '%24/7%' OR lower({DOORMAN_TEXT_SQL}) LIKE '%full-time%' AS tagged
      FROM listing_versions WHERE lp_provider_id IS NOT NULL AND lp_listing_id IS NOT NULL),
s AS (SELECT day, v.* FROM days JOIN v ON m < day + INTERVAL 1 DAY
      QUALIFY row_number() OVER (PARTITION BY day, lp_provider_id, lp_listing_id
                                 ORDER BY m DESC, p IS NULL DESC, p DESC, change_id DESC) = 1),
c AS (SELECT lp_provider_id, day, count(*) FILTER (live) AS live, count(*) FILTER (live AND tagged) AS tagged
      FROM s GROUP BY 1, 2),
f AS (SELECT DISTINCT lp_provider_id FROM listing_versions WHERE lp_provider_id IS NOT NULL)
SELECT f.lp_provider_id, days.day, coalesce(live, 0) AS live, coalesce(tagged, 0) AS tagged,
       CASE WHEN live > 0 THEN tagged / live ELSE 0 END AS share
FROM f CROSS JOIN days LEFT JOIN c ON c.lp_provider_id = f.lp_provider_id AND c.day = days.day
"""
