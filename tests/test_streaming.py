"""Streams over change-log files equal the batch results, across a stop and restart."""

import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

import oracle
import sequential_cache as SQ
from flagstone.functions import text as TX
from flagstone.operators import flags as FL, versions as V
from flagstone.plans import listings as L
from flagstone.streaming import current_listings as CS, tagging as TS


def feed_files(spark, log, source, parts):
    lo, hi = [int(x) for x in log.agg(F.min("change_id"), F.max("change_id")).first()]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        (log.where((F.col("change_id") >= lo + i * step) & (F.col("change_id") < lo + (i + 1) * step))
         .orderBy("change_id").coalesce(1).write.mode("append").parquet(source))
        yield i


def test_current_listings_stream_equals_batch(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/listing_versions.parquet")
    source, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    tag = uuid.uuid4().hex[:8]
    sink = CS.CurrentListingsSink(spark, f"g_{tag}", str(tmp_path / "g"), f"c_{tag}", str(tmp_path / "c"))
    files = feed_files(spark, log, source, 4)
    next(files)
    next(files)
    CS.start(spark, source, ckpt, sink).awaitTermination()
    # Restart after more files arrived, then replay nothing new.
    for _ in files:
        pass
    CS.start(spark, source, ckpt, sink).awaitTermination()
    CS.start(spark, source, ckpt, sink).awaitTermination()
    got = spark.table(f"c_{tag}").select(*CS.OUTPUT_COLUMNS)
    sql = ("SELECT lp_provider_id, listing_id, lp_listing_id, lp_listing_status, "
           "event_modification_timestamp, lp_processed_timestamp, change_id FROM ("
           + L.CURRENT_LISTINGS_ALL_FEEDS_SQL + ")")
    assert oracle.assert_same(got, oracle.duckdb_views(sf0001), sql) > 0
    # Micro-batches gather their rows: no bucket is written in small pieces.
    assert len(got.inputFiles()) <= CS.BUCKETS


def test_tag_stream_equals_sequential(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/listing_versions.parquet")
    stored = spark.read.parquet(f"{sf0001}/flag_cache.parquet")
    flags = FL.load_flags(spark.read.parquet(f"{sf0001}/flag_config.parquet"))
    tag = uuid.uuid4().hex[:8]
    TS.create_cache_table(spark, stored, f"cache_{tag}", str(tmp_path / "cache"))
    tagger = TS.StreamTagger(spark, flags, f"cache_{tag}", f"out_{tag}", str(tmp_path / "out"))
    source, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    files = feed_files(spark, log, source, 3)
    next(files)
    query = TS.start(spark, source, ckpt, tagger, "mls-harbor")
    query.awaitTermination()
    # seen change ids are kept on disk, and other streams of the session aren't affected
    assert "rocksdb" in query.lastProgress.json.lower()
    assert "RocksDB" not in (spark.conf.get(TS.STATE_STORE, None) or "")
    for _ in files:
        pass
    TS.start(spark, source, ckpt, tagger, "mls-harbor").awaitTermination()
    got = {r.change_id: (r.feature_value, r.is_cache_hit, r.similarity_score)
           for r in spark.table(f"out_{tag}").collect()}
    flag = FL.enabled_flags(flags)[0]
    eligible = TS.eligible_rows(log, "mls-harbor").dropDuplicates([V.CHANGE_ID])
    rows = [(r.change_id, r.change_id, r.t, r.p) for r in eligible.select(
        "change_id", TX.feature_text(eligible, flag.relevant_fields).alias("t"),
        TX.render_template(eligible, flag.prompt_template).alias("p")).collect()]
    entries = [(e.entry_id, e.feature_text, e.feature_value, e.created_at)
               for e in stored.where(F.col("flag") == flag.flag).collect()]
    expected, _ = SQ.run(rows, entries, flag.similarity_threshold)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][:2] == v[:2] and abs(got[k][2] - v[2]) < 1e-9
    # A replayed batch writes nothing twice.
    assert spark.table(f"out_{tag}").count() == len(expected)


def tagged_in_batches(spark, path, flags, stored, batches, classify):
    """Answers by change id when the rows come in the given micro-batches."""
    tag = uuid.uuid4().hex[:8]
    TS.create_cache_table(spark, stored, f"cache_{tag}", f"{path}/cache_{tag}")
    tagger = TS.StreamTagger(spark, flags, f"cache_{tag}", f"out_{tag}", f"{path}/out_{tag}", classify)
    for number, batch in enumerate(batches):
        tagger(batch, number)
    return tagger, {r.change_id: r.feature_value for r in spark.table(f"out_{tag}").collect()}


def test_ties_do_not_depend_on_batches_and_a_replay_does_not_ask_again(spark, sf0001, tmp_path):
    stored = spark.read.parquet(f"{sf0001}/flag_cache.parquet").limit(0)
    flag = FL.FlagConfig(flag="has_doorman", relevant_fields=["security_features"], similarity_threshold=0.7,
                         prompt_template="{security_features}", enabled=True, declared_order=1, config_version=1)
    log = spark.read.parquet(f"{sf0001}/listing_versions.parquet").limit(1).drop("change_id", "security_features")
    # made-up features: the third text is equally similar to the first two, whose answers differ
    words = [["a b c d"], ["a b e f"], ["a b c e"]]
    rows = log.crossJoin(spark.createDataFrame(list(enumerate(words, 1)), "change_id long, security_features array<string>"))
    calls = spark.sparkContext.accumulator(0)

    def classify(misses):
        def run(batches):
            for batch in batches:
                calls.add(len(batch))
                yield batch.assign(value=batch["prompt"].str.contains("c d"))
        return misses.mapInPandas(run, T.StructType([*misses.schema.fields, T.StructField("value", T.BooleanType())]))

    part = lambda low, high: rows.where(F.col("change_id").between(low, high))
    splits = [[part(1, 3)], [part(1, 2), part(3, 3)], [part(1, 1), part(2, 2), part(3, 3)]]
    for split in splits:
        tagger, got = tagged_in_batches(spark, tmp_path, [flag], stored, split, classify)
        assert got == {1: True, 2: False, 3: True}
    assert calls.value == 6
    # a stop between the two writes leaves the misses of a batch without its output
    tagger.output_table = f"out_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([], TS.OUTPUT_SCHEMA).write.partitionBy("batch_id").option(
        "path", str(tmp_path / "again")).saveAsTable(tagger.output_table)
    tagger(part(1, 1), 0)
    assert spark.table(tagger.output_table).first().feature_value is True
    assert calls.value == 6
