"""Tests that jobs produce the same result when lost shuffle output is recomputed."""

from __future__ import annotations

import threading

import pytest

from songtide.plans import sql
from songtide.plans.index import all_plans
from tests.compare import assert_matches


@pytest.fixture
def losses(spark):
    """Simulate executor loss by periodically dropping all shuffle output.

    Spark aborts a job after a few consecutive failures, so inject at most one per job.
    """
    sc = spark.sparkContext
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss():
        while not stop_event.wait(0.3):
            active_job_ids = set(sc.statusTracker().getActiveJobsIds())
            if active_job_ids and not active_job_ids & affected_job_ids:
                affected_job_ids.update(active_job_ids)
                map_output_tracker.removeOutputsOnExecutor(
                    sc._jsc.sc().env().executorId()
                )

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    yield affected_job_ids
    stop_event.set()
    thread.join()


@pytest.mark.parametrize(
    "name",
    ["daily_run_end_to_end", "playlist_refresh_job", "artist_collaboration_groups"],
)
def test_plan_recovers_from_lost_shuffle_output(
    spark, odd_dir, as_on_a_cluster, losses, name
):
    assert_matches(
        all_plans()[name](spark, odd_dir), sql.build_statement(name), odd_dir
    )
    assert losses
