"""Round trips of the table writers in a scratch folder."""

import glob
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flagstone.sources import tables as TB

SCHEMA = "id long, feed string, value string"


def name():
    return f"t_{uuid.uuid4().hex[:10]}"


def test_write_table_options_and_schema_evolution(spark, tmp_path):
    table = name()
    rows = [(i, None if i % 4 == 0 else f"f{i % 2}", str(i)) for i in range(20)]
    df = spark.createDataFrame(rows, SCHEMA)
    TB.write_table(df, table, path=str(tmp_path / "t"), partition_cols=["feed"], max_rows_by_file=3,
                   compression="gzip", dtype={"id": "int"})
    files = glob.glob(str(tmp_path / "t" / "**" / "*.parquet"), recursive=True)
    assert files and all(pq.ParquetFile(f).metadata.num_rows <= 3 for f in files)
    assert all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "GZIP" for f in files)
    assert any("__HIVE_DEFAULT_PARTITION__" in f for f in files)
    out = spark.table(table)
    assert dict(out.dtypes)["id"] == "int" and out.count() == 20
    TB.write_table(df, table)
    assert spark.table(table).count() == 40
    wider = df.withColumn("extra", F.lit("x"))
    with pytest.raises(TB.SchemaEvolutionDisabled):
        TB.write_table(wider, table)
    assert spark.table(table).count() == 40
    TB.write_table(wider, table, schema_evolution=True)
    result = spark.table(table)
    assert result.count() == 60 and result.where(F.col("extra").isNull()).count() == 40


def test_few_files_per_partition(spark, tmp_path):
    table = name()
    df = spark.range(400).selectExpr("id", "concat('f', id % 3) AS feed", "'x' AS value").repartition(16)

    def files():
        return [len(glob.glob(f"{folder}/*.parquet")) for folder in glob.glob(str(tmp_path / "t" / "feed=*"))]

    TB.write_table(df, table, path=str(tmp_path / "t"), partition_cols=["feed"])
    assert files() == [1, 1, 1]
    TB.replace_partitions(df, table)
    assert files() == [1, 1, 1] and spark.table(table).count() == 400


def test_overwrite_skips_empty_input(spark, tmp_path):
    table = name()
    a = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], SCHEMA)
    assert TB.overwrite_table(a, table, ["feed"], str(tmp_path / "t"))
    b = spark.createDataFrame([(3, "c", "z")], SCHEMA)
    assert TB.overwrite_table(b, table, ["feed"], str(tmp_path / "t"))
    assert not TB.overwrite_table(b.limit(0), table, ["feed"], str(tmp_path / "t"))
    assert [r.id for r in spark.table(table).collect()] == [3]


def test_replace_partitions_and_merge(spark, tmp_path):
    table = name()
    a = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "b", "z")], SCHEMA)
    TB.overwrite_table(a, table, ["feed"], str(tmp_path / "t"))
    TB.replace_partitions(spark.createDataFrame([(4, "b", "new")], SCHEMA), table)
    assert sorted(r.id for r in spark.table(table).collect()) == [1, 4]
    source = spark.createDataFrame([(1, "a", "updated"), (5, "a", "added"), (None, "a", "null key")], SCHEMA)
    for _ in range(2):
        TB.merge_into(table, source, ["feed", "id"])
        rows = sorted((r.id or 0, r.value) for r in spark.table(table).collect())
        assert rows == [(0, "null key"), (1, "updated"), (4, "new"), (5, "added")]


def test_merge_refuses_repeated_keys(spark, tmp_path):
    table = name()
    TB.overwrite_table(spark.createDataFrame([(1, "a", "x")], SCHEMA), table, ["feed"], str(tmp_path / "t"))
    with pytest.raises(ValueError, match="repeats a key"):
        TB.merge_into(table, spark.createDataFrame([(1, "a", "y"), (1, "a", "z")], SCHEMA), ["feed", "id"])
    assert [r.value for r in spark.table(table).collect()] == ["x"]


def test_replace_keys_empties_partitions(spark, tmp_path):
    table = name()
    a = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "b", "z")], SCHEMA)
    TB.overwrite_table(a, table, ["feed"], str(tmp_path / "t"))
    keys = spark.createDataFrame([(2, "b"), (3, "b"), (1, "a")], "id long, feed string")
    TB.replace_keys(table, keys, spark.createDataFrame([(1, "a", "new")], SCHEMA), ["id", "feed"])
    assert [(r.id, r.value) for r in spark.table(table).collect()] == [(1, "new")]


def test_replaced_keys_get_few_files(spark, tmp_path):
    table = name()
    rows = spark.range(400).selectExpr("id", "concat('feed ', id % 4) AS feed", "'x' AS value")
    TB.overwrite_table(rows, table, ["feed"], str(tmp_path / "t"))
    TB.replace_keys(table, rows.select("id", "feed"), rows.repartition(16), ["id", "feed"])
    assert spark.table(table).count() == 400
    assert len(spark.table(table).inputFiles()) == 4
