"""Text rendering, reply parsing, keyword answers and flag-configuration checks."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.functions import replies, text as TX
from flagstone.functions.ids import uuid5
from flagstone.functions.paths import object_bucket, object_prefix
from flagstone.operators import flags as FL, versions as V
from flagstone.operators.keywords import classify_keywords as keyword_answer
from flagstone.plans.listings import DEFAULT_CUTOFF, DEFAULT_FEED, current_listings, listing_log
from flagstone.session import data_table


def flag_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_table(spark, data_dir, "flag_config")


def feature_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct version and configured flag, the text the semantic cache compares."""
    log = V.drop_repeated_rows(listing_log(spark, data_dir))
    parts = [log.select(V.CHANGE_ID, F.lit(f.flag).alias("flag"),
                        TX.feature_text(log, f.relevant_fields).alias("feature_text"))
             for f in FL.load_flags(flag_config(spark, data_dir)) if f.relevant_fields is not None]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _duck_render(column: str) -> str:
    return (f"coalesce(array_to_string(list_transform({column}, lambda x: coalesce(x, 'None')), ', '),"
            f" 'None')")


def _duck_feature_text(fields, types) -> str:
    lines = []
    for name in fields:
        kind = types.get(name)
        value = "''" if kind is None else (_duck_render(name) if kind == "array" else f"coalesce({name}, 'None')")
        lines.append(f"'{name}: ' || {value}")
    return " || chr(10) || ".join(lines)


_LOG_TYPES = {"pet_policy": "string", "rules_and_regulations": "string",
              **{c: "array" for c in ("security_features", "building_features", "kitchen_features",
                                      "interior_features", "exterior_features", "lot_features",
                                      "community_features", "pool_features")}}
DOORMAN_TEXT_SQL = _duck_feature_text(("security_features", "building_features"), _LOG_TYPES)

FEATURE_TEXT_SQL = f"""
WITH v AS (SELECT * FROM listing_versions QUALIFY row_number() OVER (PARTITION BY change_id) = 1)
SELECT change_id, 'has_doorman' AS flag, {DOORMAN_TEXT_SQL} AS feature_text FROM v
UNION ALL SELECT change_id, 'pets_allowed',
  {_duck_feature_text(("pet_policy", "rules_and_regulations"), _LOG_TYPES)} FROM v
UNION ALL SELECT change_id, 'has_microwave',
  {_duck_feature_text(("kitchen_features", "interior_features"), _LOG_TYPES)} FROM v
"""


def listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct version, the one-line text the search index stores."""
    log = V.drop_repeated_rows(listing_log(spark, data_dir))
    return log.select(V.CHANGE_ID, V.LISTING_KEY, TX.listing_text(log).alias("text"))


LISTING_TEXT_SQL = """
SELECT DISTINCT change_id, lp_listing_id, """ + " || ';' || ".join(
    f"'{label}: ' || {_duck_render(name)}" for name, label in TX.LISTING_TEXT_PARTS) + """ AS text
FROM listing_versions
"""


def render_prompt(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                  cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Each enabled flag's prompt filled with the current listing's values."""
    current = current_listings(spark, data_dir, feed, cutoff)
    parts = [current.select(V.PROVIDER, V.LISTING_ID, F.lit(f.flag).alias("flag"),
                            TX.render_template(current, f.prompt_template).alias("prompt"))
             for f in FL.enabled_flags(FL.load_flags(flag_config(spark, data_dir)))]
    return union_all(parts, "lp_provider_id string, listing_id string, flag string, prompt string")


def union_all(frames: list[DataFrame], schema: str) -> DataFrame:
    """The rows of all frames; without any frame, none in the given schema."""
    if not frames:
        return SparkSession.active().createDataFrame([], schema)
    return functools.reduce(DataFrame.unionByName, frames)


def point_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name-based (version-5, DNS namespace) point ids of the listing keys."""
    keys = listing_log(spark, data_dir).where(F.col(V.LISTING_KEY).isNotNull()) \
        .select(V.LISTING_KEY).distinct()
    return keys.select(V.LISTING_KEY, uuid5(F.col(V.LISTING_KEY)).alias("point_id"))


def model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_table(spark, data_dir, "model_replies")


def parse_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict reading of replies: true only for exactly 'True'."""
    return model_replies(spark, data_dir).select(
        "reply_id", replies.parse_boolean(F.col("reply_text")).alias("value"))


PARSE_BOOLEAN_SQL = """
SELECT reply_id, coalesce(reply_text = 'True', false) AS value FROM model_replies
"""


def parse_boolean_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient reading: true, false or null for unclear replies."""
    return model_replies(spark, data_dir).select(
        "reply_id", replies.parse_boolean_lenient(F.col("reply_text")).alias("value"))


def reply_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and flag: replies, strict yes answers, unclear replies, mean tokens."""
    r = model_replies(spark, data_dir)
    return r.groupBy("model", "flag").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(replies.parse_boolean(F.col("reply_text"))).alias("strict_true"),
        F.count_if(replies.parse_boolean_lenient(F.col("reply_text")).isNull()).alias("unclear"),
        F.avg("completion_tokens").alias("avg_tokens"))


def split_object_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket and key prefix of each distinct manifest path."""
    paths = data_table(spark, data_dir, "copy_manifest").select("source_path").distinct()
    return paths.select("source_path", object_bucket(F.col("source_path")).alias("bucket"),
                        object_prefix(F.col("source_path")).alias("prefix"))


SPLIT_OBJECT_PATH_SQL = """
WITH p AS (SELECT DISTINCT source_path,
  CASE WHEN starts_with(source_path, 's3://') THEN substr(source_path, 6) ELSE source_path END AS rest
  FROM copy_manifest)
SELECT source_path,
  CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, 1, strpos(rest, '/') - 1) END AS bucket,
  CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, strpos(rest, '/') + 1) END AS prefix
FROM p
"""


def classify_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword classifier's answer for each stored cache text."""
    cache = data_table(spark, data_dir, "flag_cache")
    return cache.select("entry_id", keyword_answer(F.col("feature_text")).alias("answer"))


def distinct_feature_texts(spark: SparkSession, data_dir: str, flag: str = "has_doorman") -> DataFrame:
    """Distinct feature texts of a flag over the whole log, with their rows and keys."""
    config = {f.flag: f for f in FL.load_flags(flag_config(spark, data_dir))}[flag]
    log = listing_log(spark, data_dir).where(
        F.col(V.PROVIDER).isNotNull() & F.col(V.LISTING_KEY).isNotNull())
    texts = log.select(V.CHANGE_ID, V.PROVIDER, V.LISTING_KEY,
                       TX.feature_text(log, config.relevant_fields).alias("feature_text"))
    return texts.groupBy("feature_text").agg(
        F.countDistinct(V.CHANGE_ID).alias("n_rows"),
        F.countDistinct(V.PROVIDER, V.LISTING_KEY).alias("n_listings"),
        F.min(V.CHANGE_ID).alias("first_change_id"))


DISTINCT_FEATURE_TEXTS_SQL = f"""
SELECT {DOORMAN_TEXT_SQL} AS feature_text, count(DISTINCT change_id) AS n_rows,
       count(DISTINCT (lp_provider_id, lp_listing_id)) AS n_listings, min(change_id) AS first_change_id
FROM listing_versions WHERE lp_provider_id IS NOT NULL AND lp_listing_id IS NOT NULL
GROUP BY 1
"""


def validate_flag_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems that keep each configured flag from driving tagging."""
    return FL.validate_flag_config(flag_config(spark, data_dir), listing_log(spark, data_dir).columns)


def stale_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache entries of unknown flags or of an older configuration version."""
    return FL.stale_cache_entries(data_table(spark, data_dir, "flag_cache"), flag_config(spark, data_dir))


STALE_CACHE_ENTRIES_SQL = """
SELECT c.entry_id, c.flag, CASE WHEN f.flag IS NULL THEN 'unknown_flag' ELSE 'old_version' END AS reason
FROM flag_cache c LEFT JOIN (SELECT * FROM flag_config WHERE relevant_fields IS NOT NULL) f
  ON c.flag = f.flag
WHERE f.flag IS NULL OR c.config_version <> f.config_version
"""


def cache_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache entries repeating an earlier entry's flag and text.

    The earliest entry (created_at, then entry_id) of each (flag, text) is
    kept; every later one is reported with the kept id and whether its answer
    agrees ('same_answer', safe to drop) or not ('conflicting_answer').
    """
    cache = data_table(spark, data_dir, "flag_cache")
    first = cache.groupBy("flag", "feature_text").agg(
        F.min_by(F.struct("entry_id", "feature_value"), F.struct("created_at", "entry_id")).alias("_k"))
    joined = cache.join(first, ["flag", "feature_text"]).where(F.col("entry_id") != F.col("_k.entry_id"))
    reason = F.when(F.col("feature_value") == F.col("_k.feature_value"), F.lit("same_answer")) \
        .otherwise(F.lit("conflicting_answer"))
    return joined.select("entry_id", "flag", F.col("_k.entry_id").alias("kept_entry_id"),
                         reason.alias("reason"))


CACHE_DUPLICATES_SQL = """
WITH k AS (SELECT flag, feature_text, arg_min(entry_id, (created_at, entry_id)) AS kept,
                  arg_min(feature_value, (created_at, entry_id)) AS kept_value
           FROM flag_cache GROUP BY 1, 2)
SELECT c.entry_id, c.flag, k.kept AS kept_entry_id,
       CASE WHEN c.feature_value = k.kept_value THEN 'same_answer' ELSE 'conflicting_answer' END AS reason
FROM flag_cache c JOIN k ON c.flag = k.flag AND c.feature_text = k.feature_text
WHERE c.entry_id <> k.kept
"""
