from collections import Counter
from datetime import date
from random import Random

from hireloom.operators import applications
from hireloom.plans import loading, loading_sql
from hireloom.plans.quality import reconcile_stage_history
from hireloom.sources.schemas import (
    APPLICATIONS,
    CANDIDATES,
    LOAD_REPORT,
    MALFORMED_RECORDS,
    REJECTED_APPLICATIONS,
    STAGE_TRANSITIONS,
)
from hireloom.sources.tables import read_table, read_tables, writable_copy, write_table
from tests.support import (
    assert_same_records,
    add_source_file,
    make_df,
    records,
    sql_records,
    read_parquet_rows,
    collect_tuples,
)


def test_custom_stage_list_truncates_history(spark):
    dates = [date(2026, 1, day) for day in (5, 2, 9)]
    submission = {"id": 1, "stage_dates": dates, "skills": [None, "a"]}
    submissions_df = make_df(spark, APPLICATIONS, [submission])
    summary_df = applications.summarize_candidates(submissions_df, ["In", "Out"])
    assert collect_tuples(
        summary_df, "current_stage", "time_in_pipeline_days", "skills"
    ) == [("Out", -3, "a")]
    history_df = applications.explode_stage_history(submissions_df, ["In", "Out"])
    assert collect_tuples(history_df, "stage_name", "entered_date") == [
        ("In", dates[0]),
        ("Out", dates[1]),
    ]


def test_load_writes_consistent_tables_and_is_idempotent(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path)
    output_tables = (CANDIDATES, STAGE_TRANSITIONS, REJECTED_APPLICATIONS)
    loading.load_candidates(spark, awkward_dir, out_dir)
    first_run = candidates, history, rejected = list(
        map(records, read_tables(spark, out_dir, *output_tables))
    )

    assert len(history) == len(sql_records(awkward_dir, loading_sql.STAGE_HISTORY))
    keys_by_id = {
        row["id"]: (row["candidate_id"], row["stage_order"]) for row in history
    }
    assert len(keys_by_id) == len(history) and sorted(keys_by_id) == sorted(
        keys_by_id, key=keys_by_id.get
    )
    assert set(collect_tuples(reconcile_stage_history(spark, out_dir), "problem")) == {
        ("backwards",)
    }
    assert len(rejected) == len(
        sql_records(awkward_dir, loading_sql.REJECTED_SUBMISSIONS)
    )
    stage_counts = Counter(row["current_stage"] for row in candidates)
    assert set(collect_tuples(read_table(spark, out_dir, LOAD_REPORT))) == {
        *(
            ("table", table.name, len(rows))
            for table, rows in zip(output_tables, first_run)
        ),
        *(("stage", stage, count) for stage, count in stage_counts.items()),
    }

    loading.load_candidates(spark, awkward_dir, out_dir)
    for expected, actual_df in zip(
        first_run, read_tables(spark, out_dir, *output_tables)
    ):
        assert_same_records(records(actual_df), expected)


def test_rejected_submissions_are_quarantined_unchanged(spark, awkward_dir, tmp_path):
    loading.validate_applications(spark, awkward_dir, str(tmp_path))
    quarantined = records(
        read_table(spark, str(tmp_path), REJECTED_APPLICATIONS).drop("reasons")
    )
    submitted = read_parquet_rows(awkward_dir, APPLICATIONS)
    assert quarantined and all(row in submitted for row in quarantined)


def test_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df = loading.merge_applications(spark, awkward_dir, str(tmp_path))
    second_run_df = loading.merge_applications(spark, awkward_dir, str(tmp_path))
    assert set(collect_tuples(first_run_df, "action")) == {
        ("inserted",),
        ("replaced",),
        ("kept",),
    }
    assert set(collect_tuples(second_run_df, "action")) == {("replaced",), ("kept",)}
    stored_df = read_table(spark, str(tmp_path), CANDIDATES)
    assert_same_records(records(stored_df), records(first_run_df.drop("action")))


def test_rerun_completes_partial_append(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path)
    pending_rows = sql_records(awkward_dir, loading_sql.APPENDED_HISTORY)
    existing_rows = records(
        writable_copy(spark, awkward_dir, out_dir, STAGE_TRANSITIONS)
    )
    write_table(
        make_df(spark, STAGE_TRANSITIONS, pending_rows[::2]),
        out_dir,
        STAGE_TRANSITIONS,
        mode="append",
    )

    appended_df = loading.append_stage_history(spark, awkward_dir, out_dir)
    assert sorted(collect_tuples(appended_df, *STAGE_TRANSITIONS.key)) == sorted(
        (row["candidate_id"], row["stage_order"]) for row in pending_rows[1::2]
    )
    assert loading.append_stage_history(spark, awkward_dir, out_dir).isEmpty()
    stored_by_id = {
        row["id"]: row for row in records(read_table(spark, out_dir, STAGE_TRANSITIONS))
    }
    assert len(stored_by_id) == len(existing_rows) + len(pending_rows)
    assert all(stored_by_id[row["id"]] == row for row in existing_rows)


def test_special_characters_round_trip_through_csv_and_json(spark, tmp_path):
    # Generate random text from characters that commonly break CSV and JSON parsers.
    rng = Random(9)
    characters = "a ,\"\\\r\n\t#'\x00\x1a\x85\u2028\ufeff😀"
    string_cols = [
        name for name, dtype in CANDIDATES.types.items() if dtype == "string"
    ]

    def generate_text():
        return "".join(rng.choices(characters, k=rng.choice([0, 1, 2, 3, 8, 200])))

    rows = [
        {
            "id": candidate_id,
            **{name: generate_text() for name in rng.sample(string_cols, 7)},
        }
        for candidate_id in range(10_000)
    ]
    folder = add_source_file(tmp_path, CANDIDATES, rows)
    assert_same_records(
        records(loading.reload_candidate_exports(spark, folder)),
        sql_records(folder, loading_sql.RELOADED_CANDIDATES),
    )


def test_import_reports_malformed_records(spark, tmp_path):
    folder = add_source_file(tmp_path, CANDIDATES, [{"id": 1, "name": "Ada"}])
    loading.reload_candidate_exports(spark, folder, folder)
    # These synthetic records deliberately violate the schema.
    bad_csv = "two" + "," * 14
    bad_json = '{"id": 3, "applied_date": "soon"}'
    header = ",".join(CANDIDATES.columns)
    (tmp_path / "candidates.csv" / "more.csv").write_text(f"{header}\n{bad_csv}\n")
    (tmp_path / "candidates.json" / "more.json").write_text(f"{bad_json}\n")

    loaded_df = loading.import_candidate_exports(spark, folder, folder)
    assert sorted(collect_tuples(loaded_df, "file_format", "id")) == [
        ("csv", 1),
        ("json", 1),
    ]
    malformed = collect_tuples(read_table(spark, folder, MALFORMED_RECORDS))
    assert sorted(malformed) == [("csv", bad_csv), ("json", bad_json)]
