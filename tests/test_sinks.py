"""Stored tables: a plain read gives the rows of the latest run, and nothing is deleted."""

import os

import pytest

from tallyspark.sources import write_table


def _files(folder):
    return {f for _, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")}


def _rows(table):
    return sorted(tuple(r) for r in table.collect())


def test_rerun_replaces_whole_table_without_deleting(spark, tmp_path):
    path = str(tmp_path / "t")
    first = write_table(spark.createDataFrame([(1, "a"), (2, "b")], "id INT, v STRING"), path)
    assert _rows(first) == _rows(spark.read.parquet(path)) == [(1, "a"), (2, "b")]
    before = _files(path)
    second = write_table(spark.createDataFrame([(3, "c")], "id INT, v STRING"), path)
    assert _rows(second) == _rows(spark.read.parquet(path)) == [(3, "c")]
    assert before < _files(path)
    assert second.schema == first.schema
    assert _rows(write_table(second.where("id = 0"), path)) == _rows(spark.read.parquet(path)) == []


def test_partition_rewrite_keeps_other_periods(spark, tmp_path):
    path = str(tmp_path / "payments")
    schema = "customer_id BIGINT, amount INT, payment_year INT"
    write_table(spark.createDataFrame([(1, 10, 2020), (2, 20, 2021)], schema), path, "payment_year")
    before = _files(path)
    again = write_table(spark.createDataFrame([(1, 11, 2020)], schema), path, "payment_year")
    assert _rows(again) == [(1, 11, 2020)]
    assert _rows(spark.read.parquet(path)) == [(1, 11, 2020), (2, 20, 2021)]
    assert before < _files(path)


def test_a_table_can_be_rewritten_from_itself(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(3), path)
    assert _rows(write_table(spark.read.parquet(path).selectExpr("id + 1 AS id"), path)) == [(1,), (2,), (3,)]


def test_files_of_others_are_not_moved(spark, tmp_path):
    path = str(tmp_path / "theirs")
    spark.range(3).write.parquet(path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), path)
    assert spark.read.parquet(path).count() == 3


def test_compaction_keeps_the_current_table_and_prunes_older_batches(spark, tmp_path):
    from tallyspark.streaming.changes import compact_changes, latest, write_batch
    path = str(tmp_path / "changes" / "table")
    schema = "k INT, v STRING"
    cols = ["k", "v"]
    write_batch(spark.createDataFrame([(1, "a"), (2, "b")], schema), path, 0)
    write_batch(spark.createDataFrame([(1, "a2")], schema), path, 1)
    write_batch(spark.createDataFrame([(1, "a2")], schema), path, 1)          # a replayed batch
    before = sorted(tuple(r) for r in latest(spark, path, "k", cols).collect())
    assert before == [(1, "a2"), (2, "b")]
    assert compact_changes(spark, path, "k", cols) == 1
    assert sorted(tuple(r) for r in latest(spark, path, "k", cols).collect()) == before
    write_batch(spark.createDataFrame([(2, "b3"), (3, "c")], schema), path, 2)
    after = latest(spark, path, "k", cols)
    assert sorted(tuple(r) for r in after.collect()) == [(1, "a2"), (2, "b3"), (3, "c")]
    assert "batch_id" in after._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1][:200]
