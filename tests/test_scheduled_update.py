"""End-to-end tests for the scheduled job that ingests applications and publishes reports."""

import shutil

import pytest

from hireloom.plans import loading, loading_sql
from hireloom.plans.funnel import export_funnel_reports
from hireloom.sources.deliveries import SourceFileChangedError
from hireloom.sources.schemas import (
    APPLICATIONS,
    CANDIDATES,
    REJECTED_APPLICATIONS,
    STAGE_TRANSITIONS,
)
from hireloom.sources.tables import read_table
from tests.support import (
    assert_same_records,
    add_source_file,
    write_parquet_file,
    records,
    sql_records,
    read_parquet_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def months(awkward_dir):
    applications = read_parquet_rows(awkward_dir, APPLICATIONS)
    return applications[::2], applications[1::2] + applications[:20]


@pytest.fixture(scope="module")
def expected_dir(awkward_dir, months, tmp_path_factory):
    """Build the expected candidates and history by merging and appending both batches in SQL."""
    candidates, history = (
        read_parquet_rows(awkward_dir, t) for t in (CANDIDATES, STAGE_TRANSITIONS)
    )
    for batch in (*months, []):
        step_dir = add_source_file(tmp_path_factory.mktemp("step"), APPLICATIONS, batch)
        add_source_file(
            add_source_file(step_dir, CANDIDATES, candidates),
            STAGE_TRANSITIONS,
            history,
        )
        candidates = sql_records(step_dir, loading_sql.MERGED_CANDIDATES)
        history = history + sql_records(step_dir, loading_sql.APPENDED_HISTORY)
    return step_dir


def update(spark, data_dir, base_dir):
    paths = (f"{base_dir}/{name}" for name in ("tables", "inbox", "reports"))
    return sorted(
        collect_tuples(loading.update_hiring_reports(spark, data_dir, *paths))
    )


def assert_is_up_to_date(spark, base_dir, expected_dir, awkward_dir):
    for table, ignored_col in ((CANDIDATES, ""), (STAGE_TRANSITIONS, "recorded_at")):
        actual_df, expected_df = (
            read_table(spark, path, table)
            for path in (f"{base_dir}/tables", expected_dir)
        )
        assert_same_records(
            records(actual_df.drop(ignored_col)), records(expected_df.drop(ignored_col))
        )
    quarantined_df = read_table(spark, f"{base_dir}/tables", REJECTED_APPLICATIONS)
    assert_same_records(
        records(quarantined_df.select("submission_id", "id", "reasons")),
        sql_records(awkward_dir, loading_sql.REJECTED_SUBMISSIONS),
    )


def test_source_files_are_ingested_exactly_once_even_after_directory_copy(
    spark, awkward_dir, months, expected_dir, tmp_path
):
    base_dir = tmp_path / "home"
    for name, batch in zip(("2026-05/a", "2026-06/a"), months):
        write_parquet_file(base_dir / "inbox" / name, APPLICATIONS, batch)
        published = update(spark, awkward_dir, base_dir)
    assert published == sorted(
        collect_tuples(export_funnel_reports(spark, expected_dir))
    )
    assert_is_up_to_date(spark, base_dir, expected_dir, awkward_dir)

    copy_dir = tmp_path / "copy"
    ignore_reports = shutil.ignore_patterns("reports")
    shutil.copytree(
        base_dir, copy_dir, ignore=ignore_reports, copy_function=shutil.copyfile
    )
    files_before = sorted(copy_dir.glob("tables/[cs]*/*/*"))
    assert update(spark, "no longer needed", copy_dir) == published
    assert sorted(copy_dir.glob("tables/[cs]*/*/*")) == files_before
    assert len(list(copy_dir.glob("reports/*.csv"))) == 8

    write_parquet_file(copy_dir / "inbox" / "2026-05/a", APPLICATIONS, months[0][1:])
    with pytest.raises(SourceFileChangedError, match="2026-05/a"):
        update(spark, awkward_dir, copy_dir)


def test_next_run_recovers_from_failure_between_table_writes(
    spark, awkward_dir, months, expected_dir, tmp_path, monkeypatch
):
    write_parquet_file(tmp_path / "inbox" / "2026-05/a", APPLICATIONS, months[0])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(loading, "_append", None)
        update(spark, awkward_dir, tmp_path)
    write_parquet_file(tmp_path / "inbox" / "2026-06/a", APPLICATIONS, months[1])
    update(spark, awkward_dir, tmp_path)
    assert_is_up_to_date(spark, tmp_path, expected_dir, awkward_dir)
