"""Tests for copying historical snapshots into a table. All IDs and titles are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from songtide.sources import tables
from songtide.sources.dataset import DataSet
from tests.builders import (
    list_data_files,
    append_input_rows,
    collect_sorted_rows,
    snapshot,
)
from tests.costs import measured


def generate_history(is_ordered):
    rng = random.Random(1)
    rows = [
        snapshot(rng.randbytes(50).hex(), day_number, subreddit=f"s{rng.randrange(40)}")
        for day_number in range(10)
        for _ in range(500)
    ]
    return [*rows, rows[-1]] if is_ordered else rng.choices(rows, k=len(rows))


def test_date_ordered_history_is_not_shuffled(spark, warehouse, tmp_path):
    dataset = DataSet(
        spark,
        append_input_rows(tmp_path, post_master=generate_history(is_ordered=True)),
    )
    with measured(spark) as metrics:
        master = warehouse.copy_master(dataset)
    assert collect_sorted_rows(master.read()) == collect_sorted_rows(
        dataset.read("post_master")
    )
    assert metrics.shuffled < 20_000


@pytest.mark.parametrize("is_ordered", [True, False])
def test_large_row_group_is_split_into_few_small_sorted_files(
    spark, warehouse, tmp_path, monkeypatch, is_ordered
):
    monkeypatch.setattr(tables, "_ROWS_PER_SORT", 400)
    dataset = DataSet(
        spark, append_input_rows(tmp_path, post_master=generate_history(is_ordered))
    )
    master = warehouse.copy_master(dataset)
    assert collect_sorted_rows(master.read()) == collect_sorted_rows(
        dataset.read("post_master")
    )
    file_names = list_data_files(master.path)
    assert (
        len({name.split("part-")[1][:5] for name in file_names}) == 13
        and len(file_names) < 13 + 10
    )
    for name in file_names:
        communities = (
            pq.ParquetFile(f"{master.path}/{name}").read()["subreddit"].to_pylist()
        )
        assert communities == sorted(communities)
