"""Rebuilding the semantic cache, with made-up entries and flags."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from flagstone.operators.classifiers import keyword_classifier
from flagstone.plans.cache_upkeep import rebuild_cache
from flagstone.sources.tables import table_location

ENTRIES = ("entry_id string, flag string, feature_text string, feature_value boolean, created_at timestamp_ntz, "
           "config_version int, batch_id long")
FLAGS = ("flag string, relevant_fields array<string>, similarity_threshold double, prompt_template string, "
         "enabled boolean, declared_order int, config_version int")
FLAG_ROWS = [("door", ["a", "b"], 0.9, "Doorman?\n{b}|{a}", True, 1, 2), ("pets", ["p.x"], 0.9, "{p.x}", False, 2, 1),
             ("gone", None, None, None, False, 3, 1)]


def test_rebuild(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 1, n)
    old_text = "a: 24/7\nsecond line: x\nb: Gym\nb: later"
    rows = [
        ("e3", "door", "a: x\nb: y", True, day(3), 2, 7), ("e1", "door", "a: x\nb: y", False, day(1), 1, 5),
        ("e2", "door", "a: x\nb: y", True, day(1), 2, 6),          # present answers agree: kept under the earliest id
        ("e4", "door", "a: X\nb: y", True, day(1), 2, None), ("e5", "door", "a: X\nb: y", False, day(2), 2, None),  # conflict
        ("e6", "door", old_text, False, day(1), 1, None),           # outdated
        ("e7", "pets", "no field", True, day(1), 0, None), ("e8", "gone", "a: x", True, day(1), 1, None),
        ("e9", "unknown", "a: x", True, day(1), 1, None), ("e0", "pets", "", None, day(1), 1, None),
    ]
    name, asked = f"cache_{uuid.uuid4().hex[:8]}", []
    spark.createDataFrame(rows, ENTRIES).write.option("path", str(tmp_path / "c0")).saveAsTable(name)
    flags = spark.createDataFrame(FLAG_ROWS, FLAGS)

    def classify(questions):
        asked.extend(r.prompt for r in questions.collect())
        return keyword_classifier()(questions)

    got = {r.entry_id: r for r in rebuild_cache(spark, name, flags, str(tmp_path / "c1"), classify).collect()}
    assert {k: (r.feature_value, r.reasked, r.config_version) for k, r in got.items()} == {
        "e1": (True, False, 2), "e4": (False, True, 2), "e6": (True, True, 2), "e7": (False, True, 1), "e0": (False, True, 1)}
    assert got["e1"].batch_id == 5 and got["e1"].created_at == day(1)
    # a value ends before the next line of another field, and only the first line of a field counts
    assert sorted(asked) == sorted(["Doorman?\ny|X", "Doorman?\nGym\nb: later|24/7\nsecond line: x", "", ""])
    assert table_location(spark, name).endswith("c1")
    stored = {tuple(r) for r in spark.table(name).collect()}
    asked.clear()
    again = rebuild_cache(spark, name, flags, str(tmp_path / "c2"), classify)
    assert again.where("reasked").isEmpty() and not asked
    assert {tuple(r) for r in again.drop("reasked").collect()} == stored
    assert {tuple(r) for r in spark.table(name).collect()} == stored


def test_rebuild_without_entries_or_clear_answers(spark, tmp_path):
    name = f"cache_{uuid.uuid4().hex[:8]}"
    rows = [("e1", "door", "a: x", True, dt.datetime(2024, 1, 1), 1, None)]
    spark.createDataFrame(rows, ENTRIES).write.option("path", str(tmp_path / "c0")).saveAsTable(name)
    flags = spark.createDataFrame(FLAG_ROWS, FLAGS)
    unclear = lambda questions: questions.withColumn("value", F.lit(None).cast("boolean"))
    assert rebuild_cache(spark, name, flags, str(tmp_path / "c1"), unclear).count() == 0
    assert rebuild_cache(spark, name, flags, str(tmp_path / "c2")).count() == 0
    assert spark.table(name).count() == 0
