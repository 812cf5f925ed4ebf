"""Tests that Spark's physical plans contain the optimisations the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from songtide.analytics.posts import current_top_posts
from songtide.functions.dates import is_in_date_range
from songtide.plans.index import all_plans
from songtide.sources.dataset import DataSet
from songtide.sources.records import TRACKS, read_rows
from tests.builders import day, append_input_rows, make_landed_file


@pytest.fixture
def explain(configure, capsys):
    """Return a function that captures a DataFrame's untruncated physical plan."""
    truncation_keys = [
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    ]
    configure(dict.fromkeys(truncation_keys, "5000"))

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "title_parse",
        "catalog_lookup",
        "upsert_preview",
        "weekly_track_chart",
        "track_spread",
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, odd_dir, explain, name
):
    plan = explain(all_plans()[name](spark, odd_dir))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name", ["search_top_hit", "detail_response_flatten", "post_landing_read_quoted"]
)
def test_row_level_transformations_do_not_shuffle(spark, odd_dir, explain, name):
    assert "Exchange" not in explain(all_plans()[name](spark, odd_dir))


@pytest.mark.parametrize(
    "name", ["listing_top_posts", "current_top_posts", "weekly_track_chart"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, explain, name):
    plan = explain(all_plans()[name](spark, odd_dir))
    assert re.search(r"WindowGroupLimit .*, 100?, Partial", plan)


def test_report_prunes_unused_columns(spark, odd_dir, explain):
    plan = explain(all_plans()["post_daily_change"](spark, odd_dir))
    assert "ReadSchema: struct<post_id:string,score:bigint,_meta_dt:date>" in plan


def test_weekly_view_prunes_date_partitions(spark, odd_dir, warehouse, explain):
    master_table = warehouse.copy_master(DataSet(spark, odd_dir))
    plan = explain(current_top_posts(master_table.read(), day(-6)))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2024-03-25[^]]*<= 2024-03-31", plan)


def test_listing_date_filter_is_pushed_down(spark, odd_dir, explain):
    listings_df = DataSet(spark, odd_dir).read("hot_listings")
    plan = explain(listings_df.where(is_in_date_range("fetched_at", day(8), day(8))))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(fetched_at.*LessThan\(fetched_at", plan
    )


def test_sorted_archive_scan_skips_data_for_unrequested_dates(spark, tmp_path):
    for day_offset in range(-10, 20):
        append_input_rows(
            tmp_path,
            post_files=[make_landed_file(day_offset, sub=f"s{n}") for n in range(5)],
        )
    dates = [day(0), day(1), day(7), day(25)]
    files_df = DataSet(spark, str(tmp_path)).landings().posts.files(dates)
    assert len(files_df.collect()) == 15
    scan = files_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 15


def test_lines_and_json_documents_are_parsed_once(spark, odd_dir, explain):
    lines_plan = explain(
        read_rows(DataSet(spark, odd_dir).landings().tracks.files(), TRACKS)
    )
    assert lines_plan.count("split(line_text") == 1
    search_plan = explain(
        all_plans()["search_top_hit"](spark, odd_dir).where("outcome = 'found'")
    )
    assert search_plan.count("parseJson") == 1
