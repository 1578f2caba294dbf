"""Tagging change-log rows as they stream in, against a cache that grows per batch.

Eligible rows (the feed's active rows with a listing key and doorman
features) are de-duplicated by change id with streaming state, so a
re-delivery in any later micro-batch is ignored.  Each micro-batch is decided
by the semantic cache in change-id order against the stored entries plus the
misses of earlier batches only, then its misses and its tagged rows are
written into partitions named by the batch id.  A replayed batch finds its
output already written and skips, or recomputes the same rows and overwrites
the same partitions.  If it had stored its misses before it stopped, their
answers are used again, so the classifier isn't asked twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.functions import text as TX
from flagstone.operators import flags as FL, semantic_cache as SC, versions as V
from flagstone.operators.classifiers import keyword_classifier
from flagstone.plans.cache_tagging import new_cache_entries
from flagstone.plans.texts import union_all
from flagstone.session import adaptive_queries
from flagstone.sources.listing_log import LISTING_LOG_SCHEMA
from flagstone.sources.tables import dynamic_partition_overwrite, materialize

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

STREAM_BATCH = "stream_batch"
ARRIVAL = "arrival"
OUTPUT_SCHEMA = ("change_id bigint, lp_provider_id string, listing_id string, lp_listing_id string, "
                 "flag string, feature_value boolean, is_cache_hit boolean, similarity_score double, "
                 "batch_id bigint")


def eligible_rows(log: DataFrame, feed: str) -> DataFrame:
    """The feed's active rows with a listing key and a non-empty doorman feature array."""
    return log.where((F.col(V.PROVIDER) == F.lit(feed)) & F.col(V.LISTING_KEY).isNotNull()
                     & (F.col(V.STATUS) == F.lit(V.ACTIVE)) & V.any_nonempty(V.DOORMAN_FIELDS))


def stream_entries(cache: DataFrame, flag: str) -> DataFrame:
    """A flag's entries by age: stored ones by creation, then those of the stream by arrival."""
    return cache.where(F.col("flag") == flag).select(
        "entry_id", F.col("feature_text").alias("text"), F.col("feature_value").alias("value"),
        F.struct(F.coalesce(ARRIVAL, F.lit(-1)).alias(ARRIVAL), "created_at").alias("created_at"))


def remembering(classify: Callable[[DataFrame], DataFrame], answers: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """The classifier, asked only about texts that have no answer in ``answers`` (``text, value``)."""
    def run(misses: DataFrame) -> DataFrame:
        new = classify(misses.join(answers, "text", "left_anti")).select(*misses.columns, "value")
        return new.unionByName(misses.join(answers, "text"))
    return run


class StreamTagger:
    """foreachBatch sink: cache decisions per micro-batch, exactly-once outputs."""

    def __init__(self, spark: SparkSession, flags: list[FL.FlagConfig], cache_table: str,
                 output_table: str, output_path: str,
                 classify: Callable[[DataFrame], DataFrame] | None = None):
        self.flags = FL.enabled_flags(flags)
        self.cache_table = cache_table
        self.output_table = output_table
        self.classify = classify or keyword_classifier()
        if not spark.catalog.tableExists(output_table):
            spark.createDataFrame([], OUTPUT_SCHEMA).write.format("parquet").partitionBy("batch_id") \
                .option("path", output_path).saveAsTable(output_table)

    def done(self, spark: SparkSession, batch_id: int) -> bool:
        return not spark.table(self.output_table).where(F.col("batch_id") == batch_id).isEmpty()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.done(spark, batch_id):
            return
        rows = materialize(batch)
        if rows.isEmpty():
            return
        with adaptive_queries(spark):
            self._tag(spark, rows, batch_id)

    def _tag(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        entries = spark.table(self.cache_table)
        cache = entries.where(F.col(STREAM_BATCH).isNull() | (F.col(STREAM_BATCH) < F.lit(batch_id)))
        answered = entries.where(F.col(STREAM_BATCH) == batch_id)
        outputs, results = [], {}
        for flag in self.flags:
            cache_rows = rows.select(
                V.CHANGE_ID, V.PROVIDER, V.LISTING_ID, V.LISTING_KEY,
                F.col(V.CHANGE_ID).alias("arrival"),
                TX.feature_text(rows, flag.relevant_fields).alias("text"),
                TX.render_template(rows, flag.prompt_template).alias("prompt"))
            answers = answered.where(F.col("flag") == flag.flag).select(
                F.col("feature_text").alias("text"), F.col("feature_value").alias("value"))
            result = SC.decide(cache_rows, stream_entries(cache, flag.flag), flag.similarity_threshold,
                               remembering(self.classify, answers))
            results[flag.flag] = result
            outputs.append(result.decisions.select(
                V.CHANGE_ID, V.PROVIDER, V.LISTING_ID, V.LISTING_KEY, F.lit(flag.flag).alias("flag"),
                "feature_value", "is_cache_hit", "similarity_score",
                F.lit(batch_id).cast("long").alias("batch_id")))
        tagged = materialize(union_all(outputs, OUTPUT_SCHEMA))
        entries = materialize(new_cache_entries(results, self.flags,
                                                dt.datetime.now().replace(microsecond=0), batch_id)
                              .withColumn(STREAM_BATCH, F.lit(batch_id).cast("long")))
        with dynamic_partition_overwrite(spark):
            cache_cols = spark.table(self.cache_table).columns
            entries.select(*cache_cols).write.insertInto(self.cache_table, overwrite=True)
            out_cols = spark.table(self.output_table).columns
            tagged.select(*out_cols).write.insertInto(self.output_table, overwrite=True)


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started within keep their state on the executors' disks, not in their memory.

    A stream takes the setting over when it starts.  One whose checkpoint was
    made with another state store goes on with that one.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def start(spark: SparkSession, source_path: str, checkpoint_path: str, tagger: StreamTagger,
          feed: str, files_per_trigger: int = 1, available_now: bool = True):
    """Start tagging a folder of change-log Parquet files as a stream.

    Every change id ever seen is remembered, so that a re-delivery of any age
    is ignored; this state is kept on disk.
    """
    stream = (spark.readStream.schema(LISTING_LOG_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(source_path))
    rows = eligible_rows(stream, feed).dropDuplicates([V.CHANGE_ID])
    writer = rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(tagger)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(spark):
        return writer.start()


def create_cache_table(spark: SparkSession, stored: DataFrame, table: str, path: str) -> None:
    """A cache table partitioned by stream batch, starting from the stored entries.

    Stored entries carry no stream batch and no arrival (null); each
    micro-batch appends its misses under its own batch id.
    """
    (stored.withColumn(ARRIVAL, F.lit(None).cast("long")).withColumn(STREAM_BATCH, F.lit(None).cast("long"))
     .write.format("parquet").partitionBy(STREAM_BATCH).option("path", path).saveAsTable(table))
