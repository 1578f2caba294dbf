"""Rendering, ids, reply parsing, object paths and keyword rules on rows built here."""

import uuid

import pytest
from pyspark.sql import functions as F

from flagstone.functions import replies, text as TX
from flagstone.functions.ids import uuid5
from flagstone.functions.paths import object_bucket, object_prefix
from flagstone.operators.keywords import classify_keywords

ARRAYS = "id int, security_features array<string>, building_features array<string>, pet_policy string"


def test_feature_text_rendering(spark):
    df = spark.createDataFrame([
        (1, ["Doorman", None, ""], [], None),
        (2, None, ["Gym", "Gym"], "Cats ok"),
    ], ARRAYS)
    out = dict(df.select("id", TX.feature_text(df, ["security_features", "building_features",
                                                    "pet_policy", "not_a_column"]).alias("t"))
               .rdd.map(tuple).collect())
    assert out[1] == "security_features: Doorman, None, \nbuilding_features: \npet_policy: None\nnot_a_column: "
    assert out[2] == "security_features: None\nbuilding_features: Gym, Gym\npet_policy: Cats ok\nnot_a_column: "


def test_listing_text_rendering(spark):
    schema = ", ".join(f"{c} array<string>" for c, _ in TX.LISTING_TEXT_PARTS)
    df = spark.createDataFrame([(["Elevator", None], None, [], ["Deck"], [" x "], None)], schema)
    (text,) = df.select(TX.listing_text(df)).first()
    assert text == ("Building features: Elevator, None;Lot features: None;Community features: ;"
                    "Exterior features: Deck;Interior features:  x ;Pool features: None")


def test_render_template_keeps_literals_and_fails_on_unknown(spark):
    df = spark.createDataFrame([(1, ["A", "B"], None, None)], ARRAYS)
    template = "Line one.\n  sec: {security_features}\nbld: {building_features} {{literal}}"
    (prompt,) = df.select(TX.render_template(df, template)).first()
    assert prompt == "Line one.\n  sec: A, B\nbld: None {literal}"
    with pytest.raises(KeyError):
        TX.render_template(df, "{no_such_column}")


def test_uuid5_matches_python(spark):
    names = ["HBR-0000000001", "", "ÄÖÜ é", "hbr-0000000001", "HBR-0000000001 "]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.id for r in df.select("name", uuid5(F.col("name")).alias("id")).collect()}
    assert got == {n: str(uuid.uuid5(uuid.NAMESPACE_DNS, n)) for n in names}


# Made-up model replies for the parsing rules.
REPLIES = ["True", "true", " True", "True.", "Yes", "False", "\tFALSE\n", "false ", "",
           None, "True, because the listing says so", " true "]


def test_parse_boolean_strict_and_lenient(spark):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(REPLIES)], "i int, r string")
    rows = df.select("i", replies.parse_boolean(F.col("r")).alias("s"),
                     replies.parse_boolean_lenient(F.col("r")).alias("l")).orderBy("i").collect()
    assert [r.s for r in rows] == [r == "True" for r in REPLIES]
    expected = []
    for r in REPLIES:
        w = r.strip().lower() if r is not None else None
        expected.append(True if w == "true" else False if w == "false" else None)
    assert [r.l for r in rows] == expected


@pytest.mark.parametrize("path,bucket,prefix", [
    ("s3://media/a/b.jpg", "media", "a/b.jpg"),
    ("s3://media/", "media", ""),
    ("S3://media/a.jpg", "S3:", "/media/a.jpg"),
    ("media/a.jpg ", "media", "a.jpg "),
    ("s3://bucket-only", None, None),
    (None, None, None),
])
def test_split_object_path(spark, path, bucket, prefix):
    df = spark.createDataFrame([(path,)], "p string")
    (b, k) = df.select(object_bucket(F.col("p")), object_prefix(F.col("p"))).first()
    assert (b, k) == (bucket, prefix)


@pytest.mark.parametrize("text,answer", [
    ("Doorman 24/7", True), ("FULL-TIME concierge", True), ("Part-Time Doorman", False),
    ("Full‑Time Doorman", False), ("pets allowed", True), ("no pets allowed", False),
    ("carpet, allowed", True), ("Microwave", True), ("Gym", False), ("", False), (None, False),
    ("24/7 Gym", False), ("İ concierge 24/7", True),
])
def test_keyword_rules(spark, text, answer):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(classify_keywords(F.col("t"))).first()[0] is answer
