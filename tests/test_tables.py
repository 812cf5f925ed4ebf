"""Test partitioned tables and scratch directories."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr

from songtide.sources.drills import StoppedWrite, FaultInjectingTable
from songtide.sources.scratch import Scratch, get_shared_folder
from songtide.sources.tables import TableSpec
from tests.builders import list_data_files, day, make_dataframe, collect_sorted_rows

COUNTS_LAYOUT = TableSpec(
    "counts", {"dt": "date", "key": "string", "value": "bigint"}, partition="dt"
)
STORED_ROWS = [(day(1), "a", 1), (day(1), "b", 2), (day(2), "c", 3), (day(3), "d", 4)]


@pytest.fixture
def table(spark, warehouse):
    counts_table = warehouse.table(COUNTS_LAYOUT)
    counts_table.append(make_dataframe(spark, COUNTS_LAYOUT.columns, STORED_ROWS))
    return counts_table


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.table(COUNTS_LAYOUT).read()
    assert df.dtypes == list(COUNTS_LAYOUT.columns.items()) and df.isEmpty()


def test_upsert_replaces_matching_keys_and_preserves_other_partitions(spark, table):
    files_before = list_data_files(table.path)
    table.upsert(
        make_dataframe(
            spark, COUNTS_LAYOUT.columns, [(day(1), "a", 9), (day(4), "e", 5)]
        ),
        ["key"],
    )
    assert collect_sorted_rows(table.read()) == [
        (day(1), "a", 9),
        *STORED_ROWS[1:],
        (day(4), "e", 5),
    ]
    assert {path[:13] for path in files_before - list_data_files(table.path)} == {
        "dt=2024-04-01"
    }


def test_insert_new_adds_each_key_once(spark, table):
    incoming_df = make_dataframe(
        spark, COUNTS_LAYOUT.columns, [(day(1), "a", 9), (day(3), "e", 5)]
    )
    for _ in range(2):
        assert table.insert_new(incoming_df, ["key"]).rows == 2
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS, (day(3), "e", 5)]


def test_recovery_restores_missing_partition_after_interrupted_write(table):
    with pytest.raises(StoppedWrite):
        FaultInjectingTable.of(table).rewrite(
            table.read().withColumn("value", col("value") * 10)
        )
    # Simulate a crash between removing the second partition and moving its replacement into place.
    shutil.rmtree(f"{table.path}/dt={day(2)}")
    assert collect_sorted_rows(table.read(), "value") == [(4,), (10,), (20,)]
    assert collect_sorted_rows(table.read_for_update(), "value") == [
        (10,),
        (20,),
        (30,),
        (40,),
    ]


def test_recovered_write_is_not_reapplied(spark, table):
    with pytest.raises(StoppedWrite):
        FaultInjectingTable.of(table).rewrite(table.read())
    table.upsert(
        make_dataframe(spark, COUNTS_LAYOUT.columns, [(day(3), "d", 9)]), ["key"]
    )
    assert collect_sorted_rows(table.read_for_update()) == [
        *STORED_ROWS[:3],
        (day(3), "d", 9),
    ]


def test_rewrite_leaves_table_unchanged_when_evaluation_fails(table):
    failing_expr = expr("IF(key = 'd', raise_error('made-up failure'), 0L)")
    with pytest.raises(Exception, match="made-up failure"):
        table.rewrite(table.read().withColumn("value", failing_expr))
    assert collect_sorted_rows(table.read_for_update()) == STORED_ROWS


def test_register_enables_sql_queries_and_discovers_new_partitions(spark, table):
    table.register("registered_counts")
    assert spark.sql("SELECT sum(value) FROM registered_counts").first()[0] == 10
    table.upsert(
        make_dataframe(
            spark, COUNTS_LAYOUT.columns, [(day(1), "a", 2), (day(4), "e", 5)]
        ),
        ["key"],
    )
    table.register("registered_counts")
    assert spark.sql("SELECT sum(value) FROM registered_counts").first()[0] == 16


def test_scratch_uses_shared_directory_and_cleans_up_only_its_own_files(spark, scratch):
    other_df = scratch.save(spark.range(3))
    with Scratch(spark) as scoped_scratch:
        data_file = Path(
            urlparse(scoped_scratch.save(spark.range(3)).inputFiles()[0]).path
        )
        assert data_file.exists() and data_file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert not data_file.exists()
    assert other_df.count() == 3


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
