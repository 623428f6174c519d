"""Jobs that load raw applications into the candidate and stage-history tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators import applications, funnel, publishing, quality
from hireloom.operators.keyed import upsert_by_key, with_upsert_action
from hireloom.operators.ordering import with_global_rank
from hireloom.session import run_concurrently
from hireloom.sources.expiry import expire_table
from hireloom.sources.exports import (
    MALFORMED,
    read_exchange,
    read_report_lines,
    write_exchange,
)
from hireloom.sources.inbox import ingest_new_files
from hireloom.sources.schemas import (
    APPLICATIONS,
    CANDIDATES,
    LOAD_REPORT,
    MALFORMED_RECORDS,
    REJECTED_APPLICATIONS,
    STAGE_TRANSITIONS,
)
from hireloom.sources.scratch import checkpointed, resolve_output_dir
from hireloom.sources.tables import (
    get_source_path,
    read_table,
    table_exists,
    writable_copy,
    writable_snapshot,
    write_table,
)
from hireloom.sources.versions import get_latest_version

log = logging.getLogger(__name__)


def _quarantine(submissions: DataFrame, out_dir: str) -> DataFrame:
    return write_table(
        applications.rejected_submissions(submissions), out_dir, REJECTED_APPLICATIONS
    )


def _append_to_quarantine(submissions: DataFrame, out_dir: str) -> None:
    spark = submissions.sparkSession
    rejected = applications.rejected_submissions(submissions)
    if table_exists(spark, out_dir, REJECTED_APPLICATIONS):
        existing = read_table(spark, out_dir, REJECTED_APPLICATIONS)
        rejected = rejected.join(existing, "submission_id", "left_anti")
    write_table(rejected, out_dir, REJECTED_APPLICATIONS, mode="append")


def _history_entries(submissions: DataFrame) -> DataFrame:
    latest = applications.latest_valid_submissions(submissions, ["stage_dates"])
    return applications.explode_stage_history(latest)


def _upsert_candidates(
    submissions: DataFrame, data_dir: str, out_dir: str
) -> DataFrame:
    spark = submissions.sparkSession
    latest = applications.latest_valid_submissions(submissions)
    snapshot, updates = run_concurrently(
        spark,
        lambda: writable_snapshot(spark, data_dir, out_dir, CANDIDATES),
        lambda: checkpointed(applications.summarize_candidates(latest)),
    )
    existing = snapshot.read()
    merged = snapshot.replace(upsert_by_key(existing, updates, CANDIDATES.key))
    return with_upsert_action(merged, existing.select("id"), updates, CANDIDATES.key)


def _append(submissions: DataFrame, data_dir: str, out_dir: str) -> DataFrame:
    snapshot = writable_snapshot(
        submissions.sparkSession, data_dir, out_dir, STAGE_TRANSITIONS
    )
    existing = snapshot.read()
    max_id = existing.agg(F.max("id")).first()[0] or 0
    new_entries = applications.find_new_history_entries(
        _history_entries(submissions), existing
    )
    new_rows = applications.with_entry_ids(new_entries, after=max_id)
    return snapshot.append(new_rows).filter(F.col("id") > max_id).drop("recorded_at")


def _load_report(
    candidates: DataFrame, history: DataFrame, rejected: DataFrame
) -> DataFrame:
    table_counts = quality.table_counts(
        {
            CANDIDATES.name: candidates,
            STAGE_TRANSITIONS.name: history,
            REJECTED_APPLICATIONS.name: rejected,
        }
    )
    stage_counts = funnel.stage_distribution(candidates)
    report = table_counts.select(F.lit("table"), "*").union(
        stage_counts.select(F.lit("stage"), "*")
    )
    return report.toDF(*LOAD_REPORT.columns)


def validate_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return invalid submissions with all the fields that failed validation.

    The full records are quarantined in ``rejected_applications`` for correction and resubmission.
    """
    submissions = read_table(spark, data_dir, APPLICATIONS)
    rejected = _quarantine(submissions, resolve_output_dir(spark, out_dir))
    return rejected.select("submission_id", "id", "reasons")


def summarize_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the candidate rows that a load would store, without writing anything."""
    submissions = read_table(spark, data_dir, APPLICATIONS)
    return applications.summarize_candidates(
        applications.latest_valid_submissions(submissions)
    )


def explode_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stage dates of each candidate's latest valid submission into history rows."""
    return _history_entries(read_table(spark, data_dir, APPLICATIONS)).drop(
        "recorded_at"
    )


def load_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the candidate and stage-history tables from the applications.

    Each candidate's latest valid submission is loaded and invalid ones are quarantined. Table row
    counts and candidate counts per stage are logged and written to ``load_report``. Every table is
    fully overwritten, so the job is safe to rerun after a failure. Returns the stored candidates.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    submissions = read_table(spark, data_dir, APPLICATIONS)
    latest = with_global_rank(
        applications.latest_valid_submissions(submissions), ["id"]
    )
    entries = applications.numbered_stage_history(latest)
    candidates, history, rejected = run_concurrently(
        spark,
        lambda: write_table(
            applications.summarize_candidates(latest), out_dir, CANDIDATES
        ),
        lambda: write_table(entries, out_dir, STAGE_TRANSITIONS),
        lambda: _quarantine(submissions, out_dir),
    )
    report = write_table(
        _load_report(candidates, history, rejected), out_dir, LOAD_REPORT
    )
    # Safe to collect: one row for each of the three tables and at most seven stage rows.
    for row in report.collect():
        log.info("loaded %s %s: %d rows", *row)
    return candidates


def merge_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and revised applications into the candidates table, replacing matched rows.

    The first run copies the candidates from ``data_dir``; later runs update them in ``out_dir``.
    Returns the merged table with each row's upsert action (inserted, replaced or kept).
    """
    out_dir = resolve_output_dir(spark, out_dir)
    submissions = read_table(spark, data_dir, APPLICATIONS)
    merged, _ = run_concurrently(
        spark,
        lambda: _upsert_candidates(submissions, data_dir, out_dir),
        lambda: _quarantine(submissions, out_dir),
    )
    return merged


def append_stage_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new stage transitions from the applications to the history and return the new rows.

    Only missing transitions are added, so the job is idempotent and a rerun completes an
    interrupted load. The first run copies the history from ``data_dir``.
    """
    submissions = read_table(spark, data_dir, APPLICATIONS)
    return _append(submissions, data_dir, resolve_output_dir(spark, out_dir))


def update_hiring_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_dir: str | None = None,
    report_dir: str | None = None,
    verify: bool = False,
    delivery_format: str = "parquet",
) -> DataFrame:
    """Incrementally ingest new application files and republish the eight reports.

    Intended to run on a schedule. ``delivery_dir`` (default: the applications in ``data_dir``) is
    scanned recursively and each file is ingested once, regardless of its timestamp. A file modified
    after ingestion fails the run. New submissions are upserted into the candidates and appended to
    the stage history in ``out_dir``; the first run copies both tables from ``data_dir``. Invalid
    submissions are appended to ``rejected_applications``. After a failure, the next run completes
    the interrupted batch first. Writes the reports to ``report_dir`` (default: ``out_dir``) and
    returns their records.
    """
    out_dir = resolve_output_dir(spark, out_dir)

    def process_batch(submissions: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: _upsert_candidates(submissions, data_dir, out_dir),
            lambda: _append(submissions, data_dir, out_dir),
            lambda: _append_to_quarantine(submissions, out_dir),
        )

    source_path = delivery_dir or get_source_path(
        data_dir, APPLICATIONS, delivery_format
    )
    is_first_run = get_latest_version(spark, out_dir, CANDIDATES) is None
    ingest_new_files(
        spark,
        source_path,
        APPLICATIONS,
        out_dir,
        process_batch,
        verify,
        delivery_format,
    )
    if is_first_run:
        # The initial copy that seeded the upsert is no longer needed.
        expire_table(spark, out_dir, CANDIDATES)
    tables = map(
        partial(writable_copy, spark, data_dir, out_dir),
        (CANDIDATES, STAGE_TRANSITIONS),
    )
    report_names = publishing.export_reports(*tables, report_dir or out_dir)
    return read_report_lines(spark, report_dir or out_dir, report_names)


def import_candidate_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the CSV and JSON candidate exports in ``data_dir`` using the candidates schema.

    Records that don't match the schema are excluded and written to ``malformed_records``.
    """
    csv_df, json_df = (
        read_exchange(
            spark, data_dir, CANDIDATES.name, CANDIDATES.ddl, file_format
        ).select(F.lit(file_format).alias("file_format"), "*")
        for file_format in ("csv", "json")
    )
    # Readers don't validate pruned columns, so checkpoint to parse the full records once.
    records = checkpointed(csv_df.union(json_df))
    malformed = records.select("file_format", F.col(MALFORMED).alias("record")).dropna()
    if count := write_table(
        malformed, resolve_output_dir(spark, out_dir), MALFORMED_RECORDS
    ).count():
        log.warning("%d exported records don't fit the schema of the candidates", count)
    return records.filter(F.isnull(MALFORMED)).drop(MALFORMED)


def reload_candidate_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the candidates as CSV and JSON Lines, then re-import and return both.

    The round trip is lossless, preserving padding, quotes, newlines and null vs. empty strings.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    candidates = read_table(spark, data_dir, CANDIDATES)
    run_concurrently(
        spark,
        lambda: write_exchange(candidates, out_dir, CANDIDATES.name, "csv"),
        lambda: write_exchange(candidates, out_dir, CANDIDATES.name, "json"),
    )
    return import_candidate_exports(spark, out_dir, out_dir)
