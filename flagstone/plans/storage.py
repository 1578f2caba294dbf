"""Reports over object-store listings: folder sizes and object existence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.functions.paths import object_bucket, object_prefix
from flagstone.session import data_table

TABLE_BUCKET = "lakehouse-demo-stage"
TABLE_DATA_ROOT = "warehouse/tagged_listings/data/"
MIB = 1024 * 1024


def partition_sizes(listing: DataFrame, bucket: str, root: str) -> DataFrame:
    """File count and bytes per first-level directory below ``root``, largest first.

    ``listing`` has ``bucket``, ``object_key`` and ``size_bytes``; repeated
    objects count once.  Every object counts (zero-size, marker and dot files
    included); objects directly under the root are ignored.
    """
    root = root if root.endswith("/") else root + "/"
    objects = listing.where(F.col("bucket") == F.lit(bucket)) \
        .where(F.col("object_key").startswith(root)) \
        .dropDuplicates(["bucket", "object_key"])
    rest = F.substring(F.col("object_key"), len(root) + 1, 1 << 30)
    below = objects.withColumn("_rest", rest).where(F.instr(F.col("_rest"), "/") > 0)
    with_dir = below.withColumn(
        "prefix", F.concat(F.lit(root), F.substring_index(F.col("_rest"), "/", 1), F.lit("/")))
    sizes = with_dir.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("size_bytes").alias("total_size_bytes"))
    return (sizes.withColumn("total_size_mb", F.col("total_size_bytes") / F.lit(float(MIB)))
            .orderBy(F.col("total_size_bytes").desc()))


def size_totals(report: DataFrame) -> DataFrame:
    """One row of directory, file, byte and MiB totals of a partition-size report."""
    return report.agg(
        F.count(F.lit(1)).alias("total_directory_count"),
        F.coalesce(F.sum("file_count"), F.lit(0)).cast("long").alias("total_file_count"),
        F.coalesce(F.sum("total_size_bytes"), F.lit(0)).cast("long").alias("total_size_bytes"),
        F.coalesce(F.sum("total_size_mb"), F.lit(0.0)).alias("total_size_mb"))


def object_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_table(spark, data_dir, "object_inventory")


def table_size_report(spark: SparkSession, data_dir: str, bucket: str = TABLE_BUCKET,
                      root: str = TABLE_DATA_ROOT) -> DataFrame:
    """Size per first-level directory of the tagged table's data folder."""
    return partition_sizes(object_inventory(spark, data_dir), bucket, root)


TABLE_SIZE_REPORT_SQL = """
WITH o AS (SELECT DISTINCT bucket, object_key, size_bytes FROM object_inventory
           WHERE bucket = 'lakehouse-demo-stage'
             AND starts_with(object_key, 'warehouse/tagged_listings/data/')),
r AS (SELECT *, substr(object_key, 32) AS rest FROM o)
SELECT 'warehouse/tagged_listings/data/' || split_part(rest, '/', 1) || '/' AS prefix,
       count(*) AS file_count, sum(size_bytes) AS total_size_bytes,
       sum(size_bytes) / 1048576.0 AS total_size_mb
FROM r WHERE strpos(rest, '/') > 0 GROUP BY 1
"""


def table_size_totals(spark: SparkSession, data_dir: str, bucket: str = TABLE_BUCKET,
                      root: str = TABLE_DATA_ROOT) -> DataFrame:
    """Directory, file and byte totals of the tagged table's data folder."""
    return size_totals(partition_sizes(object_inventory(spark, data_dir), bucket, root))


TABLE_SIZE_TOTALS_SQL = f"""
SELECT count(*) AS total_directory_count, coalesce(sum(file_count), 0) AS total_file_count,
       coalesce(sum(total_size_bytes), 0) AS total_size_bytes,
       coalesce(sum(total_size_mb), 0) AS total_size_mb
FROM ({TABLE_SIZE_REPORT_SQL})
"""


def object_exists(paths: DataFrame, listing: DataFrame, path_col: str = "source_path") -> DataFrame:
    """For each distinct non-null path, whether the listing holds that object."""
    requested = paths.where(F.col(path_col).isNotNull()).select(path_col).distinct()
    split = requested.select(path_col, object_bucket(F.col(path_col)).alias("_b"),
                             object_prefix(F.col(path_col)).alias("_k"))
    objects = listing.select(F.col("bucket").alias("_b"), F.col("object_key").alias("_k")) \
        .distinct().withColumn("_found", F.lit(True))
    joined = split.join(objects, ["_b", "_k"], "left")
    return joined.select(path_col, F.coalesce(F.col("_found"), F.lit(False)).alias("exists"))


def files_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each requested media path exists in the store's listing."""
    return object_exists(data_table(spark, data_dir, "copy_manifest"), object_inventory(spark, data_dir))


FILES_EXIST_SQL = """
WITH p AS (SELECT DISTINCT source_path,
  CASE WHEN starts_with(source_path, 's3://') THEN substr(source_path, 6) ELSE source_path END AS rest
  FROM copy_manifest WHERE source_path IS NOT NULL),
s AS (SELECT source_path,
  CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, 1, strpos(rest, '/') - 1) END AS bucket,
  CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, strpos(rest, '/') + 1) END AS prefix FROM p)
SELECT source_path, EXISTS (SELECT 1 FROM object_inventory o
  WHERE o.bucket = s.bucket AND o.object_key = s.prefix) AS exists FROM s
"""
