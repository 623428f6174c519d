"""Job that enforces the data retention policy."""

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.conventions import DEFAULT_AS_OF
from hireloom.operators import retention
from hireloom.session import run_concurrently
from hireloom.sources import expiry
from hireloom.sources.schemas import CANDIDATES, PURGE_REPORT, RESUMES, Table
from hireloom.sources.scratch import resolve_output_dir
from hireloom.sources.tables import Snapshot, read_table, write_table

log = logging.getLogger(__name__)


def _write_if_changed(
    snapshot: Snapshot, purged: DataFrame, change_count: int
) -> DataFrame:
    return (
        snapshot.replace(purged)
        if change_count or not snapshot.version
        else snapshot.read()
    )


def _expire_old_versions(
    purged: DataFrame, out_dir: str, table: Table, find_residual_pii: Callable
) -> list[str]:
    """Expire old table versions and return the paths of any left that still contain purged PII."""
    spark = purged.sparkSession
    return [
        version.path
        for version in expiry.expire_table(spark, out_dir, table)
        if not version.is_removed
        and not find_residual_pii(
            expiry.scan_folders(spark, table, [version.path]), purged
        ).isEmpty()
    ]


def purge_expired_applicants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    retention_days: int = 365,
) -> DataFrame:
    """Erase the contact details and delete the resumes of applicants past the retention period.

    Hired candidates and all other columns are retained, so hiring reports are unaffected. The first
    run reads from ``data_dir`` and purges before writing, so erased values never reach ``out_dir``.
    Later runs read from ``out_dir`` and expire its old table versions. If a version written by
    another run still contains erased values, the job fails with its path until it is removed. The
    counts and those paths are written to ``purge_report``. Returns each record's remaining contact
    details.
    """
    out_dir, cutoff = resolve_output_dir(spark, out_dir), as_of - timedelta(
        retention_days
    )
    candidate_snapshot, resume_snapshot = (
        Snapshot.of(spark, out_dir, table) for table in (CANDIDATES, RESUMES)
    )
    candidates, resumes = (
        (
            snapshot.read()
            if snapshot.version or snapshot.arrivals
            else read_table(spark, data_dir, snapshot.table)
        )
        for snapshot in (candidate_snapshot, resume_snapshot)
    )
    expired = retention.expired_resumes(resumes, candidates, cutoff)
    erased_count = candidates.filter(retention.needs_erasure(cutoff)).count()
    deleted_count = expired.count()
    purged = run_concurrently(
        spark,
        lambda: _write_if_changed(
            candidate_snapshot,
            retention.erase_expired(candidates, cutoff),
            erased_count,
        ),
        lambda: _write_if_changed(
            resume_snapshot, retention.drop_resumes(resumes, expired), deleted_count
        ),
    )
    log.info("erased %d candidates and deleted %d resumes", erased_count, deleted_count)
    unpurged_paths = [
        *_expire_old_versions(
            purged[0], out_dir, CANDIDATES, retention.erased_details_in
        ),
        *_expire_old_versions(
            purged[1], out_dir, RESUMES, retention.deleted_resumes_in
        ),
    ]
    report_cols = map(F.lit, (cutoff, erased_count, deleted_count, unpurged_paths))
    report = (
        spark.range(1, numPartitions=1).select(*report_cols).toDF(*PURGE_REPORT.columns)
    )
    write_table(report, out_dir, PURGE_REPORT)
    if unpurged_paths:
        raise expiry.IncompleteCleanupError(unpurged_paths)
    return retention.contact_details(*purged)
