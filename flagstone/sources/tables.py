"""Catalog Parquet tables: partitioned writes, guarded overwrites and key merges.

Plain Parquet tables have no MERGE and cannot be overwritten while being read,
so updates are expressed with dynamic partition overwrite: the rows of the
partitions a change touches are recomputed, materialized in the checkpoint
folder, and then replace exactly those partitions.  Untouched partitions are
never rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagstone.session import checkpoint_dir

WRITE_MODES = ("append", "overwrite", "overwrite_partitions")


class SchemaEvolutionDisabled(ValueError):
    """An append brings columns the table does not have, and evolution is off."""


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Session-wide dynamic partition overwrite, restored afterwards.

    The writer option is ignored by ``insertInto``; the session setting is not.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _partition_cols(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _gathered(df: DataFrame, partition_cols: Sequence[str] | None) -> DataFrame:
    """Bring rows of a partition together, so that it gets few files; large partitions stay split over tasks."""
    return df.hint("rebalance", *[F.col(_quote(c)) for c in partition_cols]) if partition_cols else df


def write_table(df: DataFrame, table: str, path: str | None = None,
                partition_cols: Sequence[str] | None = None, mode: str = "append",
                schema_evolution: bool = False, max_rows_by_file: int = 100_000,
                compression: str = "snappy", dtype: dict[str, str] | None = None) -> None:
    """Write ``df`` as a partitioned Parquet table registered in the catalog.

    ``dtype`` casts columns first (e.g. ``{"bedrooms": "bigint"}``).  An append
    whose frame has columns the table lacks fails, unless ``schema_evolution``
    adds them (earlier rows read them as null).  ``overwrite_partitions``
    replaces only the partitions present in ``df``.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")
    spark = df.sparkSession
    if dtype:
        df = df.withColumns({c: F.col(c).cast(t) for c, t in dtype.items()})
    exists = spark.catalog.tableExists(table)
    if exists and partition_cols is None:
        partition_cols = _partition_cols(spark, table)
    if exists and mode in ("append", "overwrite_partitions"):
        table_columns = set(spark.table(table).columns)
        extra = [f for f in df.schema.fields if f.name not in table_columns]
        if extra and not schema_evolution:
            raise SchemaEvolutionDisabled(
                f"columns {[f.name for f in extra]} are not in {table}; enable schema evolution")
        if extra:
            added = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in extra)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({added})")
    if exists and mode == "overwrite_partitions":
        with dynamic_partition_overwrite(spark):
            order = spark.table(table).columns
            (_gathered(df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in order]),
                       _partition_cols(spark, table))
             .write.option("maxRecordsPerFile", max_rows_by_file).option("compression", compression)
             .insertInto(table, overwrite=True))
        return
    writer = (_gathered(df, partition_cols).write.mode("overwrite" if mode == "overwrite" else "append")
              .format("parquet")
              .option("maxRecordsPerFile", max_rows_by_file)
              .option("compression", compression))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def overwrite_table(df: DataFrame, table: str, partition_cols: Sequence[str] | None = None,
                    path: str | None = None, materialized: bool = False) -> bool:
    """Replace the whole table with ``df``; an empty ``df`` leaves it untouched.

    The input is materialized first, unless it already is, so it may be
    derived from the table itself.  Returns whether a write happened.
    """
    if df.isEmpty():
        return False
    data = df if materialized else materialize(df)
    writer = _gathered(data, partition_cols).write.mode("overwrite").format("parquet")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return True


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds the table's files at present."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").first()["data_type"]


def switch_table(df: DataFrame, table: str, path: str) -> None:
    """Replace the rows of an unpartitioned table by writing them to the new folder ``path`` and pointing the table there.

    ``df`` may be derived from the table.  Readers see the old rows or the new
    ones, never a part, and the old files stay for those who still read them.
    """
    spark = df.sparkSession
    df.select(*spark.table(table).columns).write.parquet(path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_sql_literal(path)}")
    spark.catalog.refreshTable(table)


def replace_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` has rows for."""
    spark = df.sparkSession
    order = spark.table(table).columns
    data = materialize(df.select(*order))
    with dynamic_partition_overwrite(spark):
        _gathered(data, _partition_cols(spark, table)).write.insertInto(table, overwrite=True)


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def merge_into(table: str, source: DataFrame, keys: Sequence[str], materialized: bool = False) -> None:
    """Upsert ``source`` into ``table`` by ``keys`` (null keys match null).

    A key in the source replaces the target row; other target rows stay.
    A key that the source repeats is an error.  Only the partitions the
    source touches are read and rewritten: their surviving
    target rows plus the source rows, materialized, then swapped in by
    dynamic partition overwrite.  The source is materialized first, unless it
    already is.
    """
    spark = source.sparkSession
    source = source if materialized else materialize(source)
    if not source.groupBy(*keys).count().where(F.col("count") > 1).isEmpty():
        raise ValueError(f"the source repeats a key of {', '.join(keys)}")
    target = spark.table(table)
    partition_cols = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    for name in partition_cols:
        values = [row[0] for row in source.select(name).distinct().collect()]  # no more than the table has partitions
        target = target.where(F.col(name).isin([v for v in values if v is not None])
                              | (F.col(name).isNull() if None in values else F.lit(False)))
    if partition_cols:
        touched = source.select(*partition_cols).distinct()
        scope = target.join(touched, _key_match(target, touched, partition_cols), "left_semi")
    else:
        scope = target
    kept = scope.join(source, _key_match(scope, source, keys), "left_anti")
    merged = kept.unionByName(source.select(*target.columns))
    if partition_cols:
        replace_partitions(merged, table)
    else:
        data = materialize(merged)
        data.write.mode("overwrite").insertInto(table, overwrite=True)


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def clear_partitions(spark: SparkSession, table: str, partitions: list[dict]) -> None:
    """Empty the given (non-null) partitions with a static overwrite that writes no rows."""
    if not partitions:
        return
    partition_names = {c.name for c in spark.catalog.listColumns(table) if c.isPartition}
    data_fields = [f for f in spark.table(table).schema.fields if f.name not in partition_names]
    view = f"_empty_{uuid.uuid4().hex}"
    spark.createDataFrame([], T.StructType(data_fields)).createOrReplaceTempView(view)
    select = ", ".join(_quote(f.name) for f in data_fields)
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    spark.conf.set(key, "static")
    try:
        for spec in partitions:
            if any(v is None for v in spec.values()):
                raise ValueError("cannot clear a null partition with a static overwrite")
            where = ", ".join(f"{_quote(k)} = {_sql_literal(v)}" for k, v in spec.items())
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({where}) SELECT {select} FROM {view}")
    finally:
        spark.conf.set(key, previous)
        spark.catalog.dropTempView(view)


def replace_keys(table: str, keys: DataFrame, rows: DataFrame, key_cols: Sequence[str]) -> None:
    """Make ``table`` hold exactly ``rows`` for the given keys (null matches null).

    Target rows of the listed keys are dropped, ``rows`` are added, other
    rows stay; only partitions holding listed keys or new rows are rewritten,
    and a partition left without rows is emptied.
    """
    spark = rows.sparkSession
    target = spark.table(table)
    partition_cols = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    kept = target.join(keys, _key_match(target, keys, key_cols), "left_anti")
    if not partition_cols:
        data = materialize(kept.unionByName(rows.select(*target.columns)))
        data.write.mode("overwrite").insertInto(table, overwrite=True)
        return
    touched = materialize(
        target.join(keys, _key_match(target, keys, key_cols), "left_semi").select(*partition_cols)
        .unionByName(rows.select(*partition_cols)).distinct())
    kept = kept.join(touched, _key_match(kept, touched, partition_cols), "left_semi")
    merged = materialize(kept.unionByName(rows.select(*target.columns)))
    # One row per emptied partition: bounded by the table's partition count.
    emptied = [r.asDict() for r in touched.join(merged.select(*partition_cols).distinct(),
                                                 partition_cols, "left_anti").collect()]
    order = spark.table(table).columns
    with dynamic_partition_overwrite(spark):
        _gathered(merged.select(*order), partition_cols).write.insertInto(table, overwrite=True)
    clear_partitions(spark, table, emptied)
