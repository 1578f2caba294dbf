"""Cache reports at the smallest scale against the sequential loop."""

import datetime as dt

import oracle
import sequential_cache as SQ
from pyspark.sql import functions as F

from flagstone.operators.classifiers import ChatClient, classify_llm
from flagstone.operators import flags as FL
from flagstone.plans import cache_tagging as CT
from flagstone.plans.listings import listing_log
from flagstone.session import data_table


def sequential(spark, data_dir, threshold=None, with_entries=True):
    flag = FL.enabled_flags(FL.load_flags(data_table(spark, data_dir, "flag_config")))[0]
    current = CT.ranked_current(listing_log(spark, data_dir), "mls-harbor", CT.DEFAULT_CUTOFF)
    rows = [(r.arrival, (r.lp_provider_id, r.listing_id), r.text, r.prompt)
            for r in CT.cache_rows(current, flag).collect()]
    entries = [(e.entry_id, e.text, e.value, e.created_at)
               for e in CT.cache_entries(data_table(spark, data_dir, "flag_cache"), flag.flag).collect()]
    return SQ.run(rows, entries if with_entries else [], threshold or flag.similarity_threshold)


def test_classify_cached_and_stats(spark, sf001):
    expected, missed = sequential(spark, sf001)
    got = {(r.lp_provider_id, r.listing_id): (r.feature_value, r.is_cache_hit, r.similarity_score)
           for r in CT.classify_cached(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][:2] == v[:2] and abs(got[k][2] - v[2]) < 1e-9 for k, v in expected.items())
    stats = {r.flag: (r.hits, r.misses, r.hit_rate) for r in CT.cache_stats(spark, sf001).collect()}
    hits = sum(1 for v in expected.values() if v[1])
    assert stats["has_doorman"][:2] == (hits, len(missed))
    assert stats["has_gym"] == (0, 0, 0.0)
    misses = CT.cache_misses(spark, sf001)
    assert sorted(r.feature_text for r in misses.collect()) == sorted(missed)


def test_threshold_sweep_counts(spark, sf0001):
    sweep = {r.threshold: (r.hits, r.misses) for r in CT.threshold_sweep(spark, sf0001).collect()}
    for t in CT.SWEEP_THRESHOLDS:
        expected, missed = sequential(spark, sf0001, threshold=t, with_entries=False)
        assert sweep[t] == (len(expected) - len(missed), len(missed))


def test_cache_lookup_and_approx(spark, sf001):
    flag = "has_doorman"
    entries = [(e.entry_id, e.feature_text, e.feature_value, e.created_at) for e in
               data_table(spark, sf001, "flag_cache").where(F.col("flag") == flag).collect()]
    exact = {r.feature_text: r for r in CT.cache_lookup(spark, sf001).collect()}
    for text, row in exact.items():
        best = None
        for eid, etext, value, created in sorted(entries, key=lambda e: (e[3], e[0])):
            s = SQ.similarity(text, etext)
            if s >= 0.95 and (best is None or s > best[1]):
                best = (eid, s)
        assert (row.entry_id, row.similarity is None) == ((best[0], False) if best else (None, True))
    approx = {r.feature_text: r for r in CT.cache_lookup_approx(spark, sf001).collect()}
    found = [t for t, r in exact.items() if r.entry_id is not None]
    assert sum(1 for t in found if approx[t].entry_id is not None) >= 0.9 * len(found)
    assert all(r.similarity >= 0.95 for r in approx.values() if r.entry_id is not None)


def test_similar_text_pairs_sql(spark, sf0001):
    con = oracle.duckdb_views(sf0001)
    oracle.assert_same(CT.similar_text_pairs(spark, sf0001), con, CT.SIMILAR_TEXT_PAIRS_SQL)


def test_chat_model_is_asked_once_per_row(spark):
    calls = spark.sparkContext.accumulator(0)

    class Counting(ChatClient):
        def reply(self, prompt, max_tokens=300):
            calls.add(1)
            return {"a": "True", "b": "true"}.get(prompt, "False")

    prompts = spark.createDataFrame([(p,) for p in "abc"], "prompt string")
    answered = classify_llm(prompts, Counting)
    assert {r.prompt: r.feature_value for r in answered.collect()} == {"a": True, "b": False, "c": False}
    assert answered.count() == 3 and calls.value == 3


def test_no_flag_gives_empty_frames(spark):
    assert CT.decision_frame({}).count() == 0
    assert CT.new_cache_entries({}, [], dt.datetime(2024, 1, 1)).count() == 0
