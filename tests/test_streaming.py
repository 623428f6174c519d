"""Test that streaming results are independent of batching, input order and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hireloom.catalog import JOBS
from hireloom.plans.loading import load_candidates
from hireloom.sources import schemas
from hireloom.sources.tables import read_table, write_table
from hireloom.streaming import crawl, hiring, live_table, runner
from hireloom.streaming.live_table import LiveTable
from hireloom.streaming.runner import TriggerConfig, is_first_batch_with
from hireloom.streaming.screening import stream_resume_screening
from tests import brute_force
from tests.statements import STATEMENTS
from tests.support import (
    assert_same_records,
    collect_as_map,
    add_source_file,
    make_df,
    write_parquet_file,
    records,
    sql_records,
    read_parquet_rows,
    collect_tuples,
)

STREAMED_TABLES = {
    "stream_department_funnel": [schemas.STAGE_TRANSITIONS],
    "stream_daily_stage_entries": [schemas.STAGE_TRANSITIONS],
    "stream_stage_moves": [schemas.STAGE_TRANSITIONS],
    "stream_overdue_offers": [schemas.STAGE_TRANSITIONS],
    "stream_source_conversion": [schemas.APPLICATIONS],
    "stream_profile_upserts": [schemas.PROFILE_PAYLOADS],
    "stream_diversity_scores": [schemas.LANGUAGE_PAYLOADS],
    "stream_fetch_health": schemas.RESPONSE_TABLES,
}


def add_source_splits(source, target, tables, *splits):
    for table in tables:
        rows = read_parquet_rows(source, table)
        Random(11).shuffle(rows)
        for split in splits:
            add_source_file(target, table, rows[split::4])


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_sql_after_out_of_order_batches_and_crash(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    candidates = read_parquet_rows(awkward_dir, schemas.CANDIDATES)
    in_dir = add_source_file(tmp_path / "in", schemas.CANDIDATES, candidates)
    out_dir = str(tmp_path / "out")
    write_version = live_table.write_version

    def write_and_crash(rows, folder, table, batch_id, *args):
        written = write_version(rows, folder, table, batch_id, *args)
        if batch_id == 1:
            raise OSError("the machine went down")
        return written

    add_source_splits(awkward_dir, in_dir, STREAMED_TABLES[job], 0, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went down"
    ):
        patch.setattr(live_table, "write_version", write_and_crash)
        JOBS[job](spark, in_dir, out_dir, TriggerConfig(files_per_batch=1))

    add_source_splits(awkward_dir, in_dir, STREAMED_TABLES[job], 2, 3)
    result_df = JOBS[job](spark, in_dir, out_dir, TriggerConfig(files_per_batch=1))
    assert_same_records(records(result_df), sql_records(awkward_dir, STATEMENTS[job]))


def people(person_ids):
    """Generate synthetic rows for the given person IDs, keyed by streaming source table."""
    now = datetime(2026, 1, 1)
    text_fields = dict.fromkeys(
        ("name", "email", "department", "role", "location", "source"), "x"
    )
    event_times = {n: now + timedelta(days=n // 100) for n in person_ids}
    transitions = [
        {
            "candidate_id": n,
            "stage_name": "x",
            "entered_date": ts.date(),
            "recorded_at": ts,
        }
        for n, ts in event_times.items()
    ]
    fetches = [
        {"fetch_id": n, "username": f"u{n}", "fetched_at": now} for n in person_ids
    ]
    application = {"stage_dates": [now.date()], "submitted_at": now, **text_fields}
    return {
        schemas.STAGE_TRANSITIONS: [
            row | {"stage_order": k} for row in transitions for k in (4, 5)
        ],
        schemas.APPLICATIONS: [
            {"submission_id": n, "id": n, **application} for n in person_ids
        ],
        schemas.PROFILE_PAYLOADS: [
            r | {"payload": '{"login": "%(username)s"}' % r} for r in fetches
        ],
        schemas.LANGUAGE_PAYLOADS: [
            r | {"repo_name": "x", "payload": '{"C": 1}'} for r in fetches
        ],
    }


def rows_scanned(rows):
    """Execute a shuffle-free query and return the number of rows decoded by its file scans."""
    rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize(
    "job", sorted(STREAMED_TABLES.keys() - {"stream_fetch_health"})
)
def test_small_incremental_batch_avoids_full_scan_and_rewrite(
    spark, tmp_path, monkeypatch, job
):
    (table,), num_people = STREAMED_TABLES[job], 4_000
    candidates = [{"id": n, "department": "x"} for n in range(num_people + 1)]
    in_dir = add_source_file(tmp_path / "in", schemas.CANDIDATES, candidates)
    for person_ids in (range(num_people), [num_people]):
        add_source_file(in_dir, table, people(person_ids)[table])
        time.sleep(0.01)

    reads = []
    checkpointed = runner.checkpointed
    read = LiveTable.read

    def begin_batch(batch_df):
        reads.clear()
        return checkpointed(batch_df)

    def spy_on(reader):
        return (
            lambda *args, **kwargs: reads.append(reader(*args, **kwargs)) or reads[-1]
        )

    monkeypatch.setattr(runner, "checkpointed", begin_batch)
    monkeypatch.setattr(LiveTable, "read", spy_on(read))
    monkeypatch.setattr(hiring, "read_table", spy_on(read_table))
    JOBS[job](spark, in_dir, str(tmp_path / "out"), TriggerConfig(files_per_batch=1))

    # Exclude the last read, which is the job's result.
    assert sum(map(rows_scanned, reads[:-1])) < num_people / 3
    written_files = (tmp_path / "out").glob("*/v0000000001-*/*.parquet")
    assert (
        0
        < sum(pq.read_metadata(file).num_rows for file in written_files)
        < num_people / 30
    )


def test_is_first_batch_with_handles_clock_moving_backwards(spark):
    df = spark.sql("""
        SELECT key, is_timely, current_timestamp() + make_interval(0, 0, 0, days) AS _batch_time
        FROM VALUES (1, true, 1), (1, false, 0), (2, false, 1), (2, true, 0) t(key, is_timely, days)
    """)
    result_df = df.groupBy("key").agg(
        is_first_batch_with(df.is_timely).alias("is_first")
    )
    assert collect_as_map(result_df, "key", "is_first") == {1: False, 2: True}


def test_stream_reads_appends_and_rejects_overwritten_source(
    spark, awkward_dir, tmp_path
):
    entry = {"candidate_id": 10**15, "entered_date": date(2026, 1, 1)}
    table = schemas.STAGE_TRANSITIONS
    out_dir = str(tmp_path / "out")
    in_dir = add_source_file(tmp_path / "in", table, [entry | {"stage_order": 2}])
    num_candidates = load_candidates(spark, awkward_dir, in_dir).count()
    num_moves = read_table(spark, in_dir, table).count() - num_candidates
    assert hiring.stream_stage_moves(spark, in_dir, out_dir).count() == num_moves

    add_source_file(in_dir, table, [entry | {"stage_order": 0}])
    write_table(
        make_df(spark, table, [entry | {"stage_order": 1}]),
        in_dir,
        table,
        mode="append",
    )
    assert hiring.stream_stage_moves(spark, in_dir, out_dir).count() == num_moves + 1
    write_table(make_df(spark, table, []), in_dir, table)
    with pytest.raises(RuntimeError, match="was replaced"):
        hiring.stream_stage_moves(spark, in_dir, out_dir)


def test_stream_reads_subdirectories_and_rejects_moved_source(spark, tmp_path):
    table = schemas.STAGE_TRANSITIONS
    out_dir = str(tmp_path / "out")
    for day, subdir in ((2, "2026-01/stage_order=0"), (9, "stage_order=1")):
        entry = {"candidate_id": 1, "entered_date": date(2026, 1, day)}
        write_parquet_file(
            tmp_path / "in" / f"{table.name}.parquet" / subdir / "a", table, [entry]
        )
    moves_df = hiring.stream_stage_moves(spark, str(tmp_path / "in"), out_dir)
    assert collect_tuples(moves_df, "stage_order", "days_in_stage") == [(0, 7)]
    with pytest.raises(RuntimeError, match="or moved"):
        hiring.stream_stage_moves(
            spark, shutil.copytree(f"{tmp_path}/in", f"{tmp_path}/copy"), out_dir
        )


def test_overdue_alert_fires_on_event_time_and_clears_on_late_arriving_hire(
    spark, tmp_path
):
    def ingest_and_get_alerts(candidate_id, stage_order, entered_day, recorded_day):
        entry = {
            "candidate_id": candidate_id,
            "stage_order": stage_order,
            "entered_date": date(2026, 1, entered_day),
            "recorded_at": datetime(2026, 1, recorded_day),
        }
        in_dir = add_source_file(tmp_path / "in", schemas.STAGE_TRANSITIONS, [entry])
        alerts_df = hiring.stream_overdue_offers(spark, in_dir, str(tmp_path / "out"))
        return collect_tuples(alerts_df, "candidate_id", "due_date")

    assert ingest_and_get_alerts(1, 5, entered_day=1, recorded_day=1) == []
    assert ingest_and_get_alerts(2, 0, entered_day=15, recorded_day=15) == []
    assert ingest_and_get_alerts(3, 0, entered_day=16, recorded_day=16) == [
        (1, date(2026, 1, 15))
    ]
    assert ingest_and_get_alerts(1, 6, entered_day=15, recorded_day=2) == []


def test_processing_time_trigger_picks_up_new_files_until_stopped(spark, tmp_path):
    def add_transition(stage_order, day):
        entry = {
            "candidate_id": 1,
            "stage_order": stage_order,
            "entered_date": date(2026, 1, day),
        }
        return add_source_file(tmp_path / "in", schemas.STAGE_TRANSITIONS, [entry])

    with ThreadPoolExecutor() as pool:
        trigger = TriggerConfig(interval="1 second")
        future = pool.submit(
            hiring.stream_stage_moves, spark, add_transition(1, 9), pace=trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                add_transition(0, 2)
                # Wait twice: the first call may return on a listing started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
        assert collect_tuples(future.result(), "stage_order", "days_in_stage") == [
            (0, 7)
        ]


def test_stream_rejects_missing_source_and_output_table_without_checkpoint(
    spark, awkward_dir, tmp_path
):
    out_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        hiring.stream_stage_moves(spark, f"{out_dir}/nowhere", out_dir)
    LiveTable(spark, out_dir, hiring.STAGE_MOVES).replace(
        make_df(spark, hiring.STAGE_MOVES, []), 0
    )
    with pytest.raises(RuntimeError, match="no checkpoint"):
        hiring.stream_stage_moves(spark, awkward_dir, out_dir)


def test_invalid_records_are_quarantined(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path)
    hiring.stream_source_conversion(spark, awkward_dir, out_dir)
    quarantined_df = LiveTable(spark, out_dir, hiring.LIVE_REJECTED_APPLICATIONS).read()
    assert_same_records(
        records(quarantined_df.select("submission_id", "id", "reasons")),
        sql_records(awkward_dir, STATEMENTS["validate_applications"]),
    )
    crawl.stream_profile_upserts(spark, awkward_dir, out_dir)
    missing_login = "(if(json_valid(payload), payload, NULL) ->> 'login') IS NULL"
    assert_same_records(
        records(LiveTable(spark, out_dir, crawl.UNUSABLE_PROFILE_PAYLOADS).read()),
        sql_records(
            awkward_dir,
            f"SELECT DISTINCT * FROM profile_payloads WHERE {missing_login}",
        ),
    )


def test_fetch_health_counts_hour_in_session_time_zone_dst_gap(
    spark, awkward_dir, settings
):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    assert_same_records(
        records(crawl.stream_fetch_health(spark, awkward_dir)),
        sql_records(awkward_dir, STATEMENTS["stream_fetch_health"]),
    )


def test_each_resume_is_screened_once_across_restarts(spark, data_dir, tmp_path):
    skills = brute_force.read_default_skills(data_dir)
    in_dir = add_source_file(tmp_path / "in", schemas.SKILL_TAXONOMY, skills)
    out_dir = str(tmp_path / "out")
    for splits in ([0], [1, 2, 3], []):
        add_source_splits(data_dir, in_dir, [schemas.RESUME_FILES], *splits)
        screened_df = stream_resume_screening(
            spark, in_dir, out_dir, TriggerConfig(files_per_batch=2)
        )

    def compute_expected(text):
        if text is None:
            return 0, [], True
        missing_skills = [
            skill for skill in skills if not brute_force.has_skill(text, skill)
        ]
        score = sum(skill["weight"] for skill in skills if skill not in missing_skills)
        return (
            score,
            [s["skill"] for s in missing_skills if s["category"] == "must_have"],
            False,
        )

    assert collect_as_map(
        screened_df, "file", "match_score", "must_have_missing", "failed"
    ) == {
        file: compute_expected(text)
        for file, text in brute_force.read_resume_texts(data_dir).items()
    }
