"""Repeated tagging runs, and runs with unclear replies, against a plain sequential cache."""

import datetime as dt
import random
import sys
import uuid

import pytest
from hypothesis import HealthCheck, Phase, given, settings, strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

import sequential_cache as SQ
from flagstone.operators import flags as FL, semantic_cache as SC, versions as V
from flagstone.plans import cache_tagging as CT, jobs
from flagstone.plans.listings import arrival_key

for module in (SQ, sys.modules[__name__]):  # workers can't import them
    cloudpickle.register_pickle_by_value(module)

ROWS = "arrival long, key string, text string, prompt string"
ENTRIES = "entry_id string, text string, value boolean, created_at timestamp_ntz"
WORDS = ["doorman", "gym", "pool", "elevator", "gated", "24", "7"]
text_st = st.lists(st.sampled_from(WORDS), max_size=5).map(" ".join)


def reply(prompt):
    """Made-up model: prompts with a question mark get no clear answer."""
    return None if "?" in prompt else "24" in prompt


def python_classifier(spark, answer):
    """A classifier that calls ``answer`` in the workers, and a counter of its calls."""
    calls = spark.sparkContext.accumulator(0)

    def classify(df):
        def run(batches):
            for batch in batches:
                calls.add(len(batch))
                yield batch.assign(value=[answer(prompt) for prompt in batch["prompt"]])
        return df.mapInPandas(run, T.StructType(df.schema.fields + [T.StructField("value", T.BooleanType())]))
    return classify, calls


def sequential(rows, entries, threshold):
    """One row at a time: (value, hit, score) per key, texts that joined, and distinct questions asked."""
    cache = [(text, value) for _, text, value, _ in sorted(entries, key=lambda e: (e[3], e[0]))]
    out, joined, asked = {}, [], set()
    for _, key, text, prompt in sorted(rows):
        scored = [(SQ.similarity(text, other), value) for other, value in cache]
        best = max((score for score, _ in scored if score >= threshold), default=None)
        if best is not None:
            out[key] = (next(value for score, value in scored if score == best), True, best)
            continue
        asked.add((text, prompt))
        value = reply(prompt)
        out[key] = (value, False, None if value is None else 1.0)
        if value is not None:
            cache.append((text, value))
            joined.append(text)
    return out, joined, asked


def check_unclear(spark, rows, entries, threshold):
    classify, calls = python_classifier(spark, reply)
    result = SC.decide_unless_unclear(spark.createDataFrame(rows, ROWS), spark.createDataFrame(entries, ENTRIES), threshold, classify)
    got = {r.key: (r.feature_value, r.is_cache_hit, r.similarity_score and round(r.similarity_score, 9)) for r in result.decisions.collect()}
    expected, joined, asked = sequential(rows, entries, threshold)
    assert got == {k: (v, hit, score and round(score, 9)) for k, (v, hit, score) in expected.items()}
    assert sorted(r.text for r in result.misses.collect()) == sorted(joined)
    return result, calls.value, asked


@settings(max_examples=6, deadline=None, phases=[Phase.generate], suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.tuples(text_st, st.sampled_from(["", " 24", " ?", " 24?", "??"])), min_size=1, max_size=25),
       stored=st.lists(st.tuples(text_st, st.booleans()), max_size=3),
       threshold=st.sampled_from([0.5, 0.7, 0.9]), seed=st.integers(0, 1000))
def test_unclear_replies_match_sequential_loop(spark, texts, stored, threshold, seed):
    rng = random.Random(seed)
    arrivals = rng.sample(range(1, 200), len(texts))
    rows = [(a, f"k{i}", text, text + more) for i, (a, (text, more)) in enumerate(zip(arrivals, texts))]
    start = dt.datetime(2024, 1, 1)
    entries = [(f"s{i}", text, value, start + dt.timedelta(hours=rng.randint(0, 3))) for i, (text, value) in enumerate(stored)]
    check_unclear(spark, rows, entries, threshold)


def test_many_unclear_questions_of_one_text_need_few_rounds(spark):
    rows = [(k, f"k{k}", "gym pool", f"listing {k}?") for k in range(1, 200)]
    rows += [(200, "clear", "pool gym", "24"), (201, "after", "gym pool", "listing 3?"), (202, "other", "elevator", "24")]
    result, calls, asked = check_unclear(spark, rows, [], 0.9)
    assert result.rounds <= 9 and len(asked) <= calls <= 2 * len(asked)


def written(spark, rows, path):
    rows.write.mode("overwrite").parquet(path)
    return path


@pytest.fixture(scope="module")
def config(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/flag_config.parquet")


def sequential_flag(current, entries, flag):
    """Decide listings in arrival order with the sequential loop, by key."""
    rows = CT.cache_rows(current, flag).collect()
    return SQ.run([(r.arrival, (r.lp_provider_id, r.listing_id), r.text, r.prompt) for r in rows], entries, flag.similarity_threshold)


def test_refresh_decides_only_what_changed(spark, sf0001, config, tmp_path):
    log = spark.read.parquet(f"{sf0001}/listing_versions.parquet")
    second = V.cutoff_literal(dt.datetime(2024, 6, 1))
    early = log.where(F.col(V.PROCESSED).isNull() | (F.col(V.PROCESSED) < second))
    first_log, whole_log = written(spark, early, str(tmp_path / "first")), written(spark, log, str(tmp_path / "whole"))
    cache = written(spark, spark.read.parquet(f"{sf0001}/flag_cache.parquet"), str(tmp_path / "cache"))
    flag, = FL.enabled_flags(FL.load_flags(config))
    stored = [(r.entry_id, r.text, r.value, r.created_at) for r in CT.cache_entries(spark.read.parquet(cache), flag.flag).collect()]
    table = f"refreshed_{uuid.uuid4().hex}"
    classify, calls = python_classifier(spark, SQ.keyword_answer)
    jobs.run_tagging(spark, first_log, config, cache, table, str(tmp_path / "table"), classify=classify)
    before, asked = {(r.lp_provider_id, r.listing_id): r for r in spark.table(table).collect()}, calls.value

    run = jobs.refresh_tagging(spark, whole_log, config, cache, table, classify=classify)
    after = {(r.lp_provider_id, r.listing_id): r for r in spark.table(table).collect()}
    current = V.current_listings(log).collect()
    assert {k: r.change_id for k, r in after.items()} == {(r.lp_provider_id, r.listing_id): r.change_id for r in current}
    fresh = {k for k, r in after.items() if k not in before or before[k].change_id != r.change_id}
    assert fresh and len(fresh) < len(after) and {(r.lp_provider_id, r.listing_id) for r in run.decisions.collect()} == fresh
    assert {tuple(r) for r in run.removed.collect()} == set(before) - set(after) != set()
    assert all(after[k] == before[k] for k in set(after) - fresh)

    # the same by hand: the first run's misses join the cache, then the changed listings arrive
    decided, missed = sequential_flag(CT.ranked_current(early, None, V.DEFAULT_CUTOFF), stored, flag)
    tags = lambda value: [flag.flag] if value else None
    assert {k: r.lp_custom_filter_tags for k, r in before.items()} == {k: tags(v) for k, (v, _, _) in decided.items()}
    answers = {r.feature_text: r.feature_value for r in spark.read.parquet(cache).where(F.col("created_at") > "2025-01-01").collect()}
    more = [(f"new{k:06d}", text, answers[text], dt.datetime(2025, 1, 1)) for k, text in enumerate(missed)]
    keys = spark.createDataFrame(list(fresh), "lp_provider_id string, listing_id string")
    changed = matching(V.current_listings(log), keys)
    decided, missed = sequential_flag(jobs.ranking.with_position(changed, arrival_key(changed), "arrival_rank"), stored + more, flag)
    assert {k: after[k].lp_custom_filter_tags for k in fresh} == {k: tags(v) for k, (v, _, _) in decided.items()}
    assert calls.value - asked == len(missed) == run.new_entries.count()

    # nothing new: nothing is asked, written or changed
    asked = calls.value
    again = jobs.refresh_tagging(spark, whole_log, config, cache, table, classify=classify)
    assert calls.value == asked and not again.wrote and again.decisions.isEmpty()
    assert {(r.lp_provider_id, r.listing_id): r for r in spark.table(table).collect()} == after


def matching(rows, keys):
    other = keys.toDF("_feed", "_listing")
    return rows.join(other, (F.col(V.PROVIDER) == F.col("_feed")) & F.col(V.LISTING_ID).eqNullSafe(F.col("_listing")), "left_semi")
