"""Tagging through the semantic cache, and reports about the cache.

For each enabled flag, the current listings of a feed arrive in arrival order
(modification time, processing time with nulls last, change id).  Each
listing's feature text is looked up in the flag's cache; hits reuse the most
similar earlier answer, misses ask the classifier and join the cache.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.functions import text as TX
from flagstone.functions.ids import uuid5
from flagstone.operators import flags as FL, semantic_cache as SC, versions as V
from flagstone.operators.classifiers import keyword_classifier
from flagstone.operators.keywords import classify_keywords
from flagstone.operators.tags import flag_map, tag_list
from flagstone.operators.text_similarity import similarity_join
from flagstone.plans.listings import (DEFAULT_CUTOFF, DEFAULT_FEED, arrival_key, listing_log)
from flagstone.plans.texts import flag_config, union_all
from flagstone.operators import ranking
from flagstone.session import data_table

DECISION_COLUMNS = (V.PROVIDER, V.LISTING_ID, "flag", "feature_text", "feature_value",
                    "is_cache_hit", "similarity_score")
SWEEP_THRESHOLDS = (0.80, 0.85, 0.90, 0.95, 0.99)
DECISION_SCHEMA = ("lp_provider_id string, listing_id string, lp_listing_id string, change_id long, arrival long, "
                   "flag string, feature_text string, prompt string, feature_value boolean, is_cache_hit boolean, "
                   "similarity_score double")
ENTRY_SCHEMA = ("entry_id string, flag string, feature_text string, feature_value boolean, vector array<float>, "
                "created_at timestamp_ntz, config_version int, batch_id long, arrival long")


def ranked_current(log: DataFrame, feed: str | None, cutoff) -> DataFrame:
    """Current listings with their dense arrival rank (checkpointed)."""
    current = V.current_listings(log, cutoff, feed=feed)
    return ranking.with_position(current, arrival_key(current), "arrival_rank")


def cache_rows(current: DataFrame, flag: FL.FlagConfig) -> DataFrame:
    """Rows as the cache sees them: key columns, arrival, feature text and prompt."""
    return current.select(
        V.PROVIDER, V.LISTING_ID, V.LISTING_KEY, V.CHANGE_ID,
        F.col("arrival_rank").alias("arrival"),
        TX.feature_text(current, flag.relevant_fields).alias("text"),
        TX.render_template(current, flag.prompt_template).alias("prompt"))


def cache_entries(cache: DataFrame, flag: str) -> DataFrame:
    """A flag's stored entries in the shape the cache compares."""
    return cache.where(F.col("flag") == F.lit(flag)).select(
        "entry_id", F.col("feature_text").alias("text"), F.col("feature_value").alias("value"),
        "created_at")


def decide_flags(current: DataFrame, cache: DataFrame, flags: Sequence[FL.FlagConfig],
                 classify: Callable[[DataFrame], DataFrame] | None = None,
                 may_be_unclear: bool = False) -> dict[str, SC.CacheDecisions]:
    """Cache decisions per enabled flag for ranked current listings.

    With ``may_be_unclear``, the classifier's null answers leave listings
    undecided and stay out of the cache.
    """
    classify = classify or keyword_classifier()
    decide = SC.decide_unless_unclear if may_be_unclear else SC.decide
    out = {}
    for flag in flags:
        out[flag.flag] = decide(cache_rows(current, flag), cache_entries(cache, flag.flag),
                                flag.similarity_threshold, classify)
    return out


def decision_frame(results: dict[str, SC.CacheDecisions]) -> DataFrame:
    """The decisions of all flags in one long frame."""
    frames = [r.decisions.select(V.PROVIDER, V.LISTING_ID, V.LISTING_KEY, V.CHANGE_ID, "arrival",
                                 F.lit(name).alias("flag"), F.col("text").alias("feature_text"),
                                 "prompt", "feature_value", "is_cache_hit", "similarity_score")
              for name, r in results.items()]
    return union_all(frames, DECISION_SCHEMA)


def _inputs(spark: SparkSession, data_dir: str, feed: str | None, cutoff):
    flags = FL.enabled_flags(FL.load_flags(flag_config(spark, data_dir)))
    current = ranked_current(listing_log(spark, data_dir), feed, cutoff)
    cache = data_table(spark, data_dir, "flag_cache")
    return flags, current, cache


def classify_cached(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                    cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Every enabled flag decided for every current listing through the cache."""
    flags, current, cache = _inputs(spark, data_dir, feed, cutoff)
    return decision_frame(decide_flags(current, cache, flags)).select(*DECISION_COLUMNS)


def cache_misses(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                 cutoff: dt.datetime = DEFAULT_CUTOFF, flag: str = "has_doorman") -> DataFrame:
    """The rows that miss the cache: exactly the classifier calls of the run."""
    flags, current, cache = _inputs(spark, data_dir, feed, cutoff)
    chosen = [f for f in flags if f.flag == flag]
    decided = decision_frame(decide_flags(current, cache, chosen))
    return decided.where(~F.col("is_cache_hit")).select(
        "feature_text", V.CHANGE_ID, F.col("arrival").alias("arrival_rank"))


def hit_stats(decisions: DataFrame, all_flags: Sequence[str]) -> DataFrame:
    """Hits, misses and hit rate per flag; 0 for flags without decisions."""
    spark = decisions.sparkSession
    names = spark.createDataFrame([(f,) for f in all_flags], "flag string")
    counts = decisions.groupBy("flag").agg(F.count_if("is_cache_hit").alias("hits"),
                                           F.count_if(~F.col("is_cache_hit")).alias("misses"))
    joined = names.join(counts, "flag", "left")
    hits = F.coalesce(F.col("hits"), F.lit(0)).cast("long")
    misses = F.coalesce(F.col("misses"), F.lit(0)).cast("long")
    rate = F.coalesce(F.try_divide(hits.cast("double"), (hits + misses).cast("double")), F.lit(0.0))
    return joined.select("flag", hits.alias("hits"), misses.alias("misses"), rate.alias("hit_rate"))


def cache_stats(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Hit statistics of one tagging run for every configured flag."""
    all_flags = [f.flag for f in FL.load_flags(flag_config(spark, data_dir))]
    flags, current, cache = _inputs(spark, data_dir, feed, cutoff)
    return hit_stats(decision_frame(decide_flags(current, cache, flags)), all_flags)


def new_cache_entries(results: dict[str, SC.CacheDecisions], flags: Sequence[FL.FlagConfig],
                      run_time: dt.datetime, batch_id: int | None = None) -> DataFrame:
    """Cache rows one run appends: one per miss, with a name-based id and the arrival of its row."""
    versions = {f.flag: f.config_version for f in flags}
    frames = []
    for name, r in results.items():
        frames.append(r.misses.select(
            uuid5(F.concat(F.lit(f"{name}\n{versions[name]}\n"), F.col("text"))).alias("entry_id"),
            F.lit(name).alias("flag"), F.col("text").alias("feature_text"),
            F.col("value").alias("feature_value"),
            F.lit(None).cast("array<float>").alias("vector"),
            V.cutoff_literal(run_time).alias("created_at"),
            F.lit(versions[name]).cast("int").alias("config_version"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.col("first_arrival").alias("arrival")))
    return union_all(frames, ENTRY_SCHEMA)


def store_cache_entries(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                        cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The entries one tagging run appends to the cache."""
    flags, current, cache = _inputs(spark, data_dir, feed, cutoff)
    results = decide_flags(current, cache, flags)
    entries = new_cache_entries(results, flags, dt.datetime.now().replace(microsecond=0))
    return entries.select("entry_id", "flag", "feature_text", "feature_value", "created_at")


def cache_lookup(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                 cutoff: dt.datetime = DEFAULT_CUTOFF, flag: str = "has_doorman") -> DataFrame:
    """Per distinct feature text, the most similar stored entry within the threshold."""
    config, texts, entries, universe = _lookup_universe(spark, data_dir, feed, cutoff, flag)
    pairs = similarity_join(universe, config.similarity_threshold)
    return _best_per_text(texts, entries, pairs)


def _best_per_text(texts: DataFrame, entries: DataFrame, pairs: DataFrame) -> DataFrame:
    best = SC.best_stored_entries(texts, entries.drop("text"), pairs)
    joined = texts.join(best, texts["_tid"] == best["tid"], "left")
    return joined.select(F.col("text").alias("feature_text"), "entry_id",
                         F.col("value").alias("feature_value"), "similarity")


def threshold_sweep(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                    cutoff: dt.datetime = DEFAULT_CUTOFF, flag: str = "has_doorman",
                    thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Hits and misses of one run from an empty cache at several thresholds."""
    config = {f.flag: f for f in FL.load_flags(flag_config(spark, data_dir))}[flag]
    current = ranked_current(listing_log(spark, data_dir), feed, cutoff)
    rows = cache_rows(current, config).withColumn("_gid", SC.vector_key(F.col("text")))
    texts = SC.row_groups(rows).withColumnRenamed("_gid", "_tid").checkpoint(eager=True)
    total = rows.count()
    universe = texts.select(F.col("_tid").alias("tid"), "text", F.lit(True).alias("left"),
                            F.lit(True).alias("right"))
    pairs = similarity_join(universe, min(thresholds)).checkpoint(eager=True)
    # One graph for all thresholds: a text is a node per threshold, numbered by its arrival.
    levels = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), F.lit(float(t)).alias("least")) for i, t in enumerate(thresholds)]))
    node = lambda arrival: F.col(arrival) * len(thresholds) + F.col("at.level")
    arrivals = texts.select(F.col("_tid").alias("tid"), "first_arrival")
    edges = (pairs.join(arrivals.select(F.col("tid").alias("a"), F.col("first_arrival").alias("_fa")), "a")
             .join(arrivals.select(F.col("tid").alias("b"), F.col("first_arrival").alias("_fb")), "b")
             .where(F.col("_fa") < F.col("_fb")).withColumn("at", levels)
             .where(F.col("similarity") >= F.col("at.least"))
             .select(node("_fa").alias("src"), node("_fb").alias("dst")))
    misses, _ = SC.greedy_misses(arrivals.withColumn("at", levels).select(node("first_arrival").alias("tid")), edges)
    found = {r["level"]: r["count"] for r in misses.groupBy(
        F.pmod(F.col("tid").cast("long"), F.lit(len(thresholds))).alias("level")).count().collect()}
    results = [(float(t), total - found.get(i, 0), found.get(i, 0)) for i, t in enumerate(thresholds)]
    return spark.createDataFrame(results, "threshold double, hits long, misses long")


def cache_error_rate(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                     cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per enabled flag, how often a reused answer disagrees with the row's own answer."""
    flags, current, cache = _inputs(spark, data_dir, feed, cutoff)
    decided = decision_frame(decide_flags(current, cache, flags))
    hits = decided.where(F.col("is_cache_hit"))
    wrong = hits.withColumn("_own", classify_keywords(F.col("prompt")))
    counts = wrong.groupBy("flag").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("feature_value") != F.col("_own")).alias("wrong_hits"))
    names = spark.createDataFrame([(f.flag,) for f in flags], "flag string")
    joined = names.join(counts, "flag", "left")
    hits_c = F.coalesce(F.col("hits"), F.lit(0)).cast("long")
    wrong_c = F.coalesce(F.col("wrong_hits"), F.lit(0)).cast("long")
    return joined.select("flag", hits_c.alias("hits"), wrong_c.alias("wrong_hits"),
                         F.coalesce(F.try_divide(wrong_c.cast("double"), hits_c.cast("double")),
                                    F.lit(0.0)).alias("error_rate"))


def flag_value_map(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                   cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per current listing, the map from enabled flag to decided value."""
    flags, current, cache = _inputs(spark, data_dir, feed, cutoff)
    wide = tag_frame(current, decide_flags(current, cache, flags), flags)
    decisions = [(f.flag, F.col(f.flag)) for f in flags]
    n_true = sum((F.col(f.flag).cast("int") for f in flags), F.lit(0))
    return wide.select(V.PROVIDER, V.LISTING_ID, flag_map(decisions).alias("flags"),
                       n_true.cast("int").alias("n_true"))


def tag_frame(current: DataFrame, results: dict[str, SC.CacheDecisions],
              flags: Sequence[FL.FlagConfig]) -> DataFrame:
    """Current listings with one boolean column per flag and their ordered tag list."""
    out = current
    for f in flags:
        values = results[f.flag].decisions.select(
            F.col("arrival").alias("arrival_rank"), F.col("feature_value").alias(f.flag))
        out = out.join(values, "arrival_rank", "left")
    ordered = sorted(flags, key=lambda f: f.declared_order)
    return out.withColumn("lp_custom_filter_tags",
                          tag_list([(f.flag, F.col(f.flag)) for f in ordered]))


def _lookup_universe(spark: SparkSession, data_dir: str, feed, cutoff, flag):
    """Distinct texts and stored entries keyed by word-count vector, and their union."""
    config = {f.flag: f for f in FL.load_flags(flag_config(spark, data_dir))}[flag]
    current = V.current_listings(listing_log(spark, data_dir), cutoff, feed=feed)
    texts = current.select(TX.feature_text(current, config.relevant_fields).alias("text")).distinct() \
        .withColumn("_tid", SC.vector_key(F.col("text")))
    entries = cache_entries(data_table(spark, data_dir, "flag_cache"), flag) \
        .withColumn("_tid", SC.vector_key(F.col("text")))
    universe = (texts.select("_tid", "text", F.lit(True).alias("left"), F.lit(False).alias("right"))
                .unionByName(entries.select("_tid", "text", F.lit(False).alias("left"),
                                            F.lit(True).alias("right")))
                .groupBy("_tid").agg(F.first("text").alias("text"), F.max("left").alias("left"),
                                     F.max("right").alias("right"))
                .withColumnRenamed("_tid", "tid"))
    return config, texts, entries, universe


def cache_lookup_approx(spark: SparkSession, data_dir: str, feed: str = DEFAULT_FEED,
                        cutoff: dt.datetime = DEFAULT_CUTOFF, flag: str = "has_doorman") -> DataFrame:
    """Like the exact lookup, but candidate entries come from SimHash bands."""
    from flagstone.operators.text_lsh import approximate_similarity_join
    config, texts, entries, universe = _lookup_universe(spark, data_dir, feed, cutoff, flag)
    pairs = approximate_similarity_join(universe, config.similarity_threshold)
    return _best_per_text(texts, entries, pairs)


def similar_text_pairs(spark: SparkSession, data_dir: str, flag: str = "has_doorman") -> DataFrame:
    """Pairs of distinct feature texts of the whole log similar enough to share an answer."""
    config = {f.flag: f for f in FL.load_flags(flag_config(spark, data_dir))}[flag]
    log = listing_log(spark, data_dir)
    texts = log.select(TX.feature_text(log, config.relevant_fields).alias("text")).distinct() \
        .withColumn("_gid", SC.vector_key(F.col("text")))
    # Texts with the same words are compared as one, under a short id.
    groups = texts.groupBy("_gid").agg(F.min("text").alias("text")) \
        .withColumn("tid", F.monotonically_increasing_id()).checkpoint(eager=True)
    texts = texts.join(groups.select("_gid", "tid"), "_gid").select("tid", "text").checkpoint(eager=True)
    pairs = similarity_join(groups.select("tid", "text", F.lit(True).alias("left"), F.lit(True).alias("right")),
                            config.similarity_threshold).where(F.col("a") < F.col("b"))
    a = texts.select(F.col("tid").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("tid").alias("b"), F.col("text").alias("text_b"))
    across = pairs.join(a, "a").join(b, "b").select(
        F.least("text_a", "text_b").alias("text_a"), F.greatest("text_a", "text_b").alias("text_b"), "similarity")
    within = a.join(b, F.col("a") == F.col("b")).where(F.col("text_a") < F.col("text_b")).select(
        "text_a", "text_b", F.lit(1.0).alias("similarity"))
    return across.unionByName(within)


def _similar_pairs_sql() -> str:
    from flagstone.plans.texts import DOORMAN_TEXT_SQL
    return f"""
WITH t AS (SELECT DISTINCT {DOORMAN_TEXT_SQL} AS text FROM listing_versions),
w AS (SELECT text, word, count(*) AS c FROM (
        SELECT text, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+')) AS word FROM t)
      GROUP BY 1, 2),
n AS (SELECT text, sum(c * c) AS n FROM w GROUP BY 1),
d AS (SELECT a.text AS text_a, b.text AS text_b, sum(a.c * b.c) AS dot
      FROM w a JOIN w b ON a.word = b.word AND a.text < b.text GROUP BY 1, 2)
SELECT text_a, text_b, dot / sqrt(na.n * nb.n) AS similarity
FROM d JOIN n na ON na.text = d.text_a JOIN n nb ON nb.text = d.text_b
WHERE dot / sqrt(na.n * nb.n) >= 0.95
"""


SIMILAR_TEXT_PAIRS_SQL = _similar_pairs_sql()
