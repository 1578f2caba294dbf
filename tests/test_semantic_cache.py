"""The parallel semantic cache against a plain sequential loop."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

import sequential_cache as SQ
from flagstone.operators import semantic_cache as SC
from flagstone.operators.classifiers import keyword_classifier
from flagstone.operators.text_similarity import similarity_join, text_id

ROWS = "arrival long, key string, text string, prompt string"
ENTRIES = "entry_id string, text string, value boolean, created_at timestamp_ntz"


def run_both(spark, rows, entries, threshold, classify=None):
    rdf = spark.createDataFrame(rows, ROWS)
    edf = spark.createDataFrame(entries, ENTRIES)
    result = SC.decide(rdf, edf, threshold, classify or keyword_classifier())
    got = {r.key: (r.feature_value, r.is_cache_hit, r.similarity_score) for r in result.decisions.collect()}
    expected, missed = SQ.run(rows, entries, threshold)
    return got, expected, missed, result


def assert_same(got, expected):
    assert got.keys() == expected.keys()
    for key, (value, hit, score) in expected.items():
        g = got[key]
        assert (g[0], g[1]) == (value, hit), key
        assert abs(g[2] - score) < 1e-9, key


def test_hits_are_not_stored(spark):
    # x misses; y hits x; z is close to y but not to x, and y was never stored: z misses.
    rows = [(1, "x", "a b c d e", "doorman 24/7"), (2, "y", "a b c d e f g", "nothing"),
            (3, "z", "a b c d e f g h i", "doorman full-time"), (4, "w", "a b c d e", "ignored")]
    got, expected, missed, result = run_both(spark, rows, [], 0.8)
    assert_same(got, expected)
    assert got["z"][1] is False and got["y"] == (True, True, got["y"][2])
    assert got["w"] == (True, True, 1.0)
    assert result.misses.count() == 2


def test_stored_entries_win_ties_and_closer_new_entries_take_over(spark):
    t0 = dt.datetime(2024, 1, 1)
    entries = [("e2", "a b c d e f", False, t0 + dt.timedelta(days=1)),
               ("e1", "a b c d e f", True, t0)]
    rows = [(1, "r1", "a b c d e f g", "p"), (2, "r2", "q r s", "doorman 24/7"),
            (3, "r3", "a b c d e f g", "p"), (4, "r4", "a b c d e f g g", "doorman 24/7")]
    got, expected, _, _ = run_both(spark, rows, entries, 0.9)
    assert_same(got, expected)
    assert got["r1"][0] is True  # the earlier-created of two equally similar entries


def test_empty_texts_and_equal_texts(spark):
    rows = [(1, "a", "", "doorman 24/7"), (2, "b", "", "x"), (3, "c", "!!", "x"), (4, "d", "!!", "x")]
    got, expected, _, _ = run_both(spark, rows, [], 0.5)
    assert_same(got, expected)


WORDS = ["doorman", "gym", "pool", "elevator", "gated", "24", "7"]
text_st = st.lists(st.sampled_from(WORDS), min_size=0, max_size=6).map(" ".join)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(text_st, min_size=1, max_size=25),
       stored=st.lists(st.tuples(text_st, st.booleans()), max_size=5),
       threshold=st.sampled_from([0.5, 0.7, 0.9, 1.0]),
       seed=st.integers(0, 1000))
def test_matches_sequential_loop(spark, texts, stored, threshold, seed):
    import random
    rng = random.Random(seed)
    arrivals = rng.sample(range(1, 10 * len(texts) + 1), len(texts))
    rows = [(a, f"k{i}", t, t + (" 24/7 doorman" if i % 3 == 0 else "")) for i, (a, t) in enumerate(zip(arrivals, texts))]
    t0 = dt.datetime(2024, 1, 1)
    entries = [(f"s{i}", t, v, t0 + dt.timedelta(hours=rng.randint(0, 3))) for i, (t, v) in enumerate(stored)]
    got, expected, _, _ = run_both(spark, rows, entries, threshold)
    assert_same(got, expected)


def test_classifier_called_once_per_miss(spark):
    calls = spark.sparkContext.accumulator(0)

    def counting(df):
        def run(batches):
            for b in batches:
                calls.add(len(b))
                yield b.assign(value=b["prompt"].str.contains("24/7"))
        schema = T.StructType(df.schema.fields + [T.StructField("value", T.BooleanType())])
        return df.mapInPandas(run, schema)

    rows = [(i, f"k{i}", " ".join(WORDS[: 1 + i % 5]), "x 24/7" if i % 2 else "x") for i in range(1, 40)]
    got, expected, missed, result = run_both(spark, rows, [], 0.8, counting)
    assert calls.value == len(missed) == sum(1 for v in got.values() if not v[1])


def test_similarity_join_finds_every_pair(spark):
    import itertools
    texts = ["a b c", "a b c d", "a a b", "d e f", "a b c c", "", "x", "x y", "c b a"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("tid", text_id(F.col("text"))) \
        .withColumn("left", F.lit(True)).withColumn("right", F.lit(True))
    for t in (0.5, 0.8, 0.95):
        got = {(r.a, r.b): r.similarity for r in similarity_join(df, t).collect()}
        ids = {r.text: r.tid for r in df.collect()}
        expected = {}
        for x, y in itertools.permutations(texts, 2):
            s = SQ.similarity(x, y)
            if s >= t:
                expected[(ids[x], ids[y])] = s
        assert got.keys() == expected.keys()
        assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.lists(st.sampled_from(WORDS), min_size=0, max_size=12).map(" ".join),
                      min_size=2, max_size=30, unique=True),
       threshold=st.sampled_from([0.6, 0.8, 0.95]), limit=st.sampled_from([1, 4, 64]))
def test_similarity_join_random(spark, texts, threshold, limit):
    import itertools
    df = spark.createDataFrame([(t, i % 2 == 0, i % 3 != 0) for i, t in enumerate(texts)],
                               "text string, left boolean, right boolean") \
        .withColumn("tid", text_id(F.col("text")))
    rows = df.collect()
    got = {(r.a, r.b) for r in similarity_join(df, threshold, signature_limit=limit).collect()}
    expected = {(x.tid, y.tid) for x, y in itertools.permutations(rows, 2)
                if x.left and y.right and SQ.similarity(x.text, y.text) >= threshold}
    assert got == expected


def test_case_and_order_variants_share_one_miss(spark):
    rows = [(1, "a", "Doorman, Gym", "doorman 24/7"), (2, "b", "gym doorman", "x"),
            (3, "c", "GYM; DOORMAN!", "x"), (4, "d", "gym gym doorman", "x"), (5, "e", "", "x"),
            (6, "f", "", "x"), (7, "g", "?", "x")]
    got, expected, missed, result = run_both(spark, rows, [], 0.99)
    assert_same(got, expected)
    assert missed == ["Doorman, Gym", "gym gym doorman", "", "?"]
    assert result.misses.count() == 4
