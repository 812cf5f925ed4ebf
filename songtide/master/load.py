"""Load landed files into the master table: daily, backfill, full and insert-only loads."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from songtide.functions.dates import Days, is_on_days
from songtide.master.audits import validate_days
from songtide.master.snapshots import InvalidRowsError, upsert_snapshots
from songtide.master.staging import stage
from songtide.operators.joins import anti_join, split_by_bloom_filter
from songtide.schemas import MASTER_KEY
from songtide.sources.landing import Landings
from songtide.sources.records import REJECT_COLUMNS
from songtide.sources.scratch import Scratch, materialise
from songtide.sources.tables import TableSpec, Table

log = logging.getLogger(__name__)

QUARANTINE = TableSpec("quarantined_lines", REJECT_COLUMNS, partition="dt")


@dataclass(frozen=True)
class LoadReport:
    """Summary of a completed load."""

    rows_loaded: int
    lines_quarantined: int
    days_rewritten: list[date]


def load_slice(
    landings: Landings,
    master: Table,
    quarantine: Table,
    days: Days = None,
    strict: bool = False,
) -> LoadReport:
    """Upsert the landed rows for ``days`` (all days by default), keyed by post and day.

    Existing rows with no matching landed key are preserved, even within ``days``. Invalid and
    duplicate lines are quarantined; a ``strict`` load raises instead, before writing anything.
    The load is idempotent, so an interrupted load can be completed by rerunning it.
    """
    if strict:
        _raise_on_invalid_days(landings, days)
    with Scratch(master.spark, compression="zstd") as scratch:
        staged = stage(landings, days, scratch)
        existing = master.read_for_update(with_file=True)
        row_count, rewritten_days = upsert_snapshots(
            master, existing, staged.rows, days
        )
        quarantined_count = quarantine_lines(staged.set_aside, quarantine, days)
    log.info(
        "loaded %d rows into %s, rewriting %d days",
        row_count,
        master.path,
        len(rewritten_days),
    )
    return LoadReport(row_count, quarantined_count, rewritten_days)


def insert_missing_rows(
    landings: Landings, master: Table, quarantine: Table, days: Days = None
) -> DataFrame:
    """Insert and return landed rows whose keys are not in the master table. Replaces no rows."""
    existing = master.read_for_update(with_file=True)
    with Scratch(master.spark, compression="zstd") as scratch:
        staged = stage(landings, days, scratch)
        existing_slice = existing.filter(is_on_days("_meta_dt", days))
        candidates = split_by_bloom_filter(
            existing_slice, staged.rows, MASTER_KEY
        ).candidates
        missing = materialise(anti_join(staged.rows, candidates, MASTER_KEY))
        row_count, rewritten_days = upsert_snapshots(master, existing, missing)
        quarantine_lines(staged.set_aside, quarantine, days)
    log.info(
        "added %d late rows to %s, rewriting %d days",
        row_count,
        master.path,
        len(rewritten_days),
    )
    return missing


def quarantine_lines(lines: DataFrame, quarantine: Table, days: Days = None) -> int:
    """Overwrite the quarantine partitions for ``days`` with ``lines`` and return the line count."""
    if count := quarantine.replace(lines, days):
        log.warning("%d landed lines were set aside in %s", count, quarantine.path)
    return count


def _raise_on_invalid_days(landings: Landings, days: Days) -> None:
    if (
        failure := validate_days(landings, days)
        .filter("NOT passes")
        .orderBy("dt")
        .first()
    ):
        raise InvalidRowsError(
            f"{failure.dt} has {failure.bad_post_lines} bad post lines, "
            f"{failure.bad_track_lines} bad track lines and {failure.repeated_keys} repeated keys"
        )
