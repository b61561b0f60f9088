"""Committed folders: a replayed batch is skipped, an uncommitted folder is ignored."""

import os
from datetime import date

from adreach.session import small_table
from adreach.sources import versioned


def test_batches_are_committed_once(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    rows = spark.createDataFrame([(1,), (2,)], "x long")
    assert versioned.append_batch(rows, table, 0)
    assert not versioned.append_batch(rows, table, 0)
    assert versioned.append_batch(rows.limit(1), table, 1)
    stored = versioned.read_batches(spark, table, "x long")
    assert sorted((r["x"], r["batch"]) for r in stored.collect()) == [(1, 0), (1, 1), (2, 0)]


def test_uncommitted_folder_is_invisible(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    rows = spark.createDataFrame([(1,)], "x long")
    # A write that stopped before its commit record.
    rows.write.parquet(os.path.join(table, "batch-5-orphan"))
    assert versioned.read_batches(spark, table, "x long").count() == 0
    first = versioned.write_version(rows, os.path.join(scratch_dir, "v"))
    second = versioned.write_version(rows.union(rows), os.path.join(scratch_dir, "v"))
    assert versioned.current_version(spark, os.path.join(scratch_dir, "v")) == second != first
    assert versioned.read_current(spark, os.path.join(scratch_dir, "v"), "x long").count() == 2


def test_snapshot_then_later_batches(spark, scratch_dir):
    from pyspark.sql import functions as F

    table = os.path.join(scratch_dir, "sums")
    for batch, rows in enumerate([[("a", 1), ("b", 2)], [("a", 3)], [("b", 4), ("c", 5)]]):
        versioned.append_batch(spark.createDataFrame(rows, "k string, v long"), table, batch)

    def total(stored):
        return stored.groupBy("k").agg(F.sum("v").alias("v"))

    assert versioned.compact(spark, table, "k string, v long", total) == 2
    versioned.append_batch(spark.createDataFrame([("a", 10)], "k string, v long"), table, 3)
    stored = versioned.read_batches(spark, table, "k string, v long")
    assert sorted(tuple(r) for r in total(stored).collect()) == [("a", 14), ("b", 6), ("c", 5)]
    assert stored.count() == 4  # three snapshot rows and one later batch


def test_small_tables_need_no_python_worker(spark):
    rows = [(1, None, date(2024, 1, 31)), (None, "é", None)]
    table = small_table(spark, rows, "a bigint, b string, c date")
    assert [tuple(r) for r in table.collect()] == rows
    assert small_table(spark, [], "a bigint, b string").collect() == []
    assert "ExistingRDD" not in table._jdf.queryExecution().toString()
