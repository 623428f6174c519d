"""Tests for the data retention purge. All candidates and resumes are synthetic."""

import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from hireloom.plans.retention import purge_expired_applicants
from hireloom.sources.expiry import IncompleteCleanupError
from hireloom.sources.schemas import CANDIDATES, PURGE_REPORT, RESUMES
from hireloom.sources.tables import read_table
from tests.support import reset_run_state, add_source_file, collect_tuples


@pytest.fixture
def folder(spark, tmp_path):
    last_stages = [(1, "gone", "x", 26), (2, "Hire", "Hired", 1), (3, "Bo", "x", 27)]
    candidates = [
        {"id": n, "name": name, "email": f" {name}@a.example", "phone": name}
        | {"current_stage": stage, "last_stage_date": date(2025, 6, day)}
        for n, name, stage, day in last_stages
    ]
    texts = [
        ("gone@a.example", 26),
        (None, 26),
        ("hire@A.example", 1),
        ("new@a.example", 27),
    ]
    resumes = [
        {"file": f"cv{n}", "text": text, "received_at": datetime(2025, 6, day)}
        for n, (text, day) in enumerate(texts)
    ]
    return add_source_file(
        add_source_file(tmp_path / "in", CANDIDATES, candidates), RESUMES, resumes
    )


def dump_stored_rows(tmp_path):
    return str(
        [
            pq.read_table(file).to_pylist()
            for file in (tmp_path / "out").rglob("*.parquet")
        ]
    )


def test_purge_removes_expired_pii_and_is_idempotent(spark, folder, tmp_path):
    cutoff = date(2025, 6, 27)
    out_dir = str(tmp_path / "out")
    for expected_counts in ((1, 2), (0, 0)):
        assert sorted(
            collect_tuples(purge_expired_applicants(spark, folder, out_dir))
        ) == [
            ("candidates", "1", "Erased Applicant", "", None),
            ("candidates", "2", "Hire", " Hire@a.example", "Hire"),
            ("candidates", "3", "Bo", " Bo@a.example", "Bo"),
            ("resumes", "cv2", None, "hire@A.example", None),
            ("resumes", "cv3", None, "new@a.example", None),
        ]
        assert collect_tuples(read_table(spark, out_dir, PURGE_REPORT)) == [
            (cutoff, *expected_counts, [])
        ]
        reset_run_state()
    assert "gone" not in dump_stored_rows(tmp_path)


def test_subsequent_purge_removes_expired_pii_from_all_files(spark, folder, tmp_path):
    for days in (365, 1):
        purge_expired_applicants(
            spark, folder, str(tmp_path / "out"), retention_days=days
        )
    stored = dump_stored_rows(tmp_path)
    assert "Hire@" in stored and "Bo" not in stored and "new@" not in stored


def test_purge_fails_while_table_version_from_another_run_contains_expired_pii(
    spark, folder, tmp_path
):
    out_dir = str(tmp_path / "out")
    purge_expired_applicants(spark, folder, out_dir)
    stale_paths = [
        str(next((tmp_path / "out" / name).iterdir()))
        for name in ("candidates", "resumes")
    ]
    for _ in range(2):
        reset_run_state()
        with pytest.raises(IncompleteCleanupError) as exc_info:
            purge_expired_applicants(spark, folder, out_dir, retention_days=1)
        assert exc_info.value.paths == stale_paths
        assert collect_tuples(
            read_table(spark, out_dir, PURGE_REPORT), "remaining_paths"
        ) == [(stale_paths,)]
        assert ("Bo",) not in collect_tuples(
            read_table(spark, out_dir, CANDIDATES), "name"
        )
    for path in stale_paths:
        shutil.rmtree(path)
    purge_expired_applicants(spark, folder, out_dir, retention_days=1)
    assert "Bo" not in dump_stored_rows(tmp_path)
