"""Keeping the current-listing table up to date while the change log streams in.

Per group (listing key, property id) a streaming aggregation keeps, in the
query's checkpoint, the latest time, whether an active version is tied
there, and the best version with features at that time.  Re-deliveries and
late versions cannot change a maximum wrongly, so the state is exact for
any split into micro-batches.  Each micro-batch's updated groups are
upserted into a group table; the properties they touch are recomputed from
it by the batch rules and replaced in the current table.  Both tables are
partitioned by a hash bucket of their key, so a micro-batch rewrites only
the buckets it touches.  A replayed micro-batch writes the same rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagstone.operators import versions as V
from flagstone.session import adaptive_queries
from flagstone.sources.listing_log import LISTING_LOG_SCHEMA
from flagstone.sources.tables import merge_into, replace_keys

# Default hash buckets of the group and current tables.  A micro-batch rewrites the
# buckets it touches: more buckets mean smaller rewrites for small batches, and more
# folders to write for large ones.
BUCKETS = 64
GROUP_KEY = (V.PROVIDER, V.LISTING_KEY, V.LISTING_ID)
OUTPUT_COLUMNS = (V.PROVIDER, V.LISTING_ID, V.LISTING_KEY, V.STATUS, V.MODIFIED, V.PROCESSED,
                  V.CHANGE_ID)


def group_states(rows: DataFrame, cutoff, feature_columns=V.DOORMAN_FIELDS) -> DataFrame:
    """Per (key, property id): latest time with its active flag, best row with features."""
    rows = rows.where(F.col(V.PROVIDER).isNotNull() & F.col(V.LISTING_KEY).isNotNull()
                      & F.col(V.MODIFIED).isNotNull() & (F.col(V.MODIFIED) > V.cutoff_literal(cutoff)))
    has_features = V.any_nonempty(feature_columns)
    payload = F.struct(*[F.col(c) for c in OUTPUT_COLUMNS])
    return rows.groupBy(*GROUP_KEY).agg(
        F.max(F.struct(F.col(V.MODIFIED).alias("t"),
                       (F.col(V.STATUS) == F.lit(V.ACTIVE)).alias("active"))).alias("state"),
        F.max_by(F.struct(has_features.alias("has_features"), payload.alias("row")),
                 V.keep_last_order(F.col(V.MODIFIED), has_features)).alias("best"))


def _bucket(buckets: int, *cols: str):
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def _null_safe_semi(df: DataFrame, keys: DataFrame, cols) -> DataFrame:
    cond = None
    for c in cols:
        term = df[c].eqNullSafe(keys[c])
        cond = term if cond is None else cond & term
    return df.join(keys, cond, "left_semi")


def current_from_groups(groups: DataFrame) -> DataFrame:
    """Current rows from group states (the second and third selection steps)."""
    per_key = Window.partitionBy(V.PROVIDER, V.LISTING_KEY)
    g = groups.withColumn("_key_state", F.max("state").over(per_key))
    cand = g.where(F.col("_key_state.active") & (F.col("state.t") == F.col("_key_state.t"))
                   & F.col("best.has_features")).select("best.row.*")
    best = cand.groupBy(V.PROVIDER, V.LISTING_ID).agg(
        F.max_by(F.struct(*[F.col(c) for c in OUTPUT_COLUMNS]), V.keep_last_order()).alias("_r"))
    return best.select("_r.*")


class CurrentListingsSink:
    """foreachBatch sink maintaining the group table and the current table."""

    def __init__(self, spark: SparkSession, groups_table: str, groups_path: str,
                 current_table: str, current_path: str, buckets: int = BUCKETS):
        self.buckets = buckets
        self.groups_table = groups_table
        self.current_table = current_table
        if not spark.catalog.tableExists(groups_table):
            empty = spark.createDataFrame([], self._groups_schema(spark))
            empty.write.format("parquet").partitionBy("bucket").option("path", groups_path) \
                .saveAsTable(groups_table)
        if not spark.catalog.tableExists(current_table):
            schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LISTING_LOG_SCHEMA.fields
                               if f.name in OUTPUT_COLUMNS)
            empty = spark.createDataFrame([], schema).select(*OUTPUT_COLUMNS).withColumn(
                "bucket", F.lit(0).cast("int"))
            empty.write.format("parquet").partitionBy("bucket").option("path", current_path) \
                .saveAsTable(current_table)

    @staticmethod
    def _groups_schema(spark: SparkSession):
        probe = spark.createDataFrame([], LISTING_LOG_SCHEMA)
        return group_states(probe, dt.datetime(1970, 1, 1)).withColumn(
            "bucket", F.lit(0).cast("int")).schema

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        updated = updated.withColumn("bucket", _bucket(self.buckets, V.PROVIDER, V.LISTING_KEY)).checkpoint(eager=True)
        if updated.isEmpty():
            return
        with adaptive_queries(spark):
            self._upsert(spark, updated)

    def _upsert(self, spark: SparkSession, updated: DataFrame) -> None:
        keys = updated.select(V.PROVIDER, V.LISTING_KEY).distinct()
        groups = spark.table(self.groups_table)
        before = _null_safe_semi(groups, keys, [V.PROVIDER, V.LISTING_KEY]).select(V.PROVIDER, V.LISTING_ID)
        properties = before.unionByName(updated.select(V.PROVIDER, V.LISTING_ID)).distinct() \
            .checkpoint(eager=True)
        merge_into(self.groups_table, updated, list(GROUP_KEY), materialized=True)
        groups = spark.table(self.groups_table)
        involved_keys = _null_safe_semi(groups, properties, [V.PROVIDER, V.LISTING_ID]) \
            .select(V.PROVIDER, V.LISTING_KEY).distinct()
        involved = _null_safe_semi(groups, involved_keys, [V.PROVIDER, V.LISTING_KEY])
        fresh = _null_safe_semi(current_from_groups(involved), properties, [V.PROVIDER, V.LISTING_ID])
        fresh = fresh.withColumn("bucket", _bucket(self.buckets, V.PROVIDER, V.LISTING_ID)).checkpoint(eager=True)
        keyed = properties.withColumn("bucket", _bucket(self.buckets, V.PROVIDER, V.LISTING_ID))
        replace_keys(self.current_table, keyed, fresh, [V.PROVIDER, V.LISTING_ID])


def start(spark: SparkSession, source_path: str, checkpoint_path: str, sink: CurrentListingsSink,
          cutoff=V.DEFAULT_CUTOFF, files_per_trigger: int = 1, available_now: bool = True):
    """Start the stream over a folder of change-log Parquet files."""
    stream = (spark.readStream.schema(LISTING_LOG_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(source_path))
    writer = (group_states(stream, cutoff).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
