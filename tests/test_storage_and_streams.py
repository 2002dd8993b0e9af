"""Write steps: batch replacement, resumable runs, restartable streams, workbooks."""

import os
import shutil
import zipfile

from pyspark.sql import functions as F
from rows import meter_frame, price_frame

from voltbill.operators import billing as B
from voltbill.sources.batch_store import BatchStore


def _rows(spark):
    m1, m2 = ("b1", "f1.xlsx"), ("b2", "f2.xlsx")
    return meter_frame(spark, [
        (1, *m1, 2, "S1", "A", "02.01.2024", "0", "10"),
        (2, *m1, 3, "S1", "A", "02.01.2024", "1", "20"),
        (3, *m2, 2, "S2", "B", "02.01.2024", "0", "30"),
        (4, *m2, 3, "S2", "B", "02.01.2024", "1", "40"),
    ])


def _prices(spark):
    return price_frame(spark, [("02.01.2024", "0", "1000"), ("02.01.2024", "1", "2000")])


def test_batch_store_replaces_whole_batches(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "t"))
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "batch string, v int")
    store.write(df)
    store.write(spark.createDataFrame([("a", 9)], "batch string, v int"))
    assert sorted((r.batch, r.v) for r in store.read().collect()) == [("a", 9), ("b", 3)]
    # A batch in scope with no rows becomes empty; others stay untouched.
    store.write(df.limit(0), scope=spark.createDataFrame([("b",)], "batch string"))
    assert sorted((r.batch, r.v) for r in store.read().collect()) == [("a", 9)]


def test_stored_files_grow_with_batches_not_with_tasks(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).selectExpr("concat('b', id % 4) batch", "id v")
    BatchStore(spark, str(tmp_path / "lines")).write(rows)
    assert len(list(tmp_path.glob("lines/data/**/*.parquet"))) == 4
    # Partitions with few rows are written by several tasks at once.
    BatchStore(spark, str(tmp_path / "audit")).write(rows.groupBy("batch").count(), small=True)
    files = list(tmp_path.glob("audit/data/**/*.parquet"))
    assert len(files) == 4 and len({f.name.split("-")[1] for f in files}) > 1


def test_batch_store_keeps_rows_of_batches_outside_the_scope(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "t"))
    df = spark.createDataFrame([("a", 1), ("b", 3)], "batch string, v int")
    store.write(df, scope=spark.createDataFrame([("a",), ("c",)], "batch string"))
    assert sorted((r.batch, r.v) for r in store.read().collect()) == [("a", 1), ("b", 3)]
    assert sorted(r.key for r in store.committed().collect()) == ["a", "b", "c"]


def test_uncommitted_write_is_invisible(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "t"))
    store.write(spark.createDataFrame([("a", 1)], "batch string, v int"))
    # Files of a write that stopped before its commit row was appended.
    spark.createDataFrame([("a", 5)], "batch string, v int").withColumn(
        "version", F.lit("vhalf")
    ).write.mode("append").partitionBy("version", "batch").parquet(store.data_path)
    assert [(r.batch, r.v) for r in store.read().collect()] == [("a", 1)]
