"""Check hand-computed results on synthetic rows to catch bugs shared by a job and its SQL."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from hireloom.catalog import JOBS
from hireloom.conventions import DEFAULT_AS_OF
from hireloom.operators import progress
from hireloom.sources import schemas
from tests.support import INPUT_TABLES, add_source_file, make_df, collect_tuples


def days_ago(days):
    return DEFAULT_AS_OF - timedelta(days)


def at(hour):
    return datetime(2026, 6, 20, hour)


def make_rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_stage_transitions(*entries):
    return [
        {
            "candidate_id": candidate_id,
            "stage_name": "x",
            "stage_order": order,
            "entered_date": days_ago(days),
        }
        for candidate_id, order, days in entries
    ]


CANDIDATES = make_rows(
    "id email department source location skills quality_score current_stage applied_date "
    "last_stage_date time_in_pipeline_days",
    (
        1,
        "a@x.example",
        "Eng",
        "Ad",
        "Oslo",
        "Go, sql,go",
        80,
        "Hired",
        days_ago(100),
        days_ago(86),
        14,
    ),
    (
        2,
        " A@x.example",
        "Eng",
        "Ad",
        " oslo",
        "SQL, ",
        79,
        "Applied",
        days_ago(100),
        days_ago(100),
        0,
    ),
    (
        3,
        "c@x.example",
        "Eng",
        "Fair",
        "Lima",
        None,
        90,
        "Applied",
        days_ago(30),
        days_ago(30),
        None,
    ),
    (
        4,
        "n/a",
        "Ops",
        "Fair",
        "Oslo",
        "go",
        None,
        "Hired",
        days_ago(10),
        days_ago(1),
        None,
    ),
    (5, "n/a", "Eng", "Ad", "Rome", "", 39, "Hired", days_ago(99), days_ago(80), 19),
)
FULL_PAGE = [{"name": "copy", "fork": True}] * 97 + [{"size": 1}]
FULL_PAGE += [
    {"name": "one", "description": "é" * 201, "stargazers_count": None},
    {"name": "two"},
]
TABLES = {
    schemas.CANDIDATES: [row | {"role": "Dev", "name": None} for row in CANDIDATES],
    # Candidate 1 skips to stage 2, 5 has a duplicate stage entry, 4 has out-of-order dates,
    # and 9 is missing from the candidates table.
    schemas.STAGE_TRANSITIONS: make_stage_transitions(
        *[
            (1, 0, 100),
            (1, 2, 99),
            (1, 6, 86),
            (2, 0, 100),
            (3, 0, 30),
            (4, 0, 10),
            (4, 1, 12),
        ],
        *[(5, 0, 99), (5, 1, 95), (5, 1, 90), (5, 2, 93), (9, 0, 4), (9, 1, 2)],
    ),
    schemas.GITHUB_PROFILES: make_rows(
        "username location", ("Ada", "OSLO "), ("bo", ""), ("cy", "Lima")
    ),
    schemas.GITHUB_REPOS: make_rows(
        "username repo_name stars", ("Ada", "r", 4), ("Ada", "r", None), ("ada", "s", 9)
    ),
    schemas.GITHUB_LANGUAGES: make_rows(
        "username repo_name language bytes",
        *[("Ada", "r", "Go", 1), ("Ada", "r", "Go", 1), ("Ada", "r", "C", 2)],
        *[("bo", "r", "C", 7), ("cy", "r", "R", None)],
    ),
    schemas.PROFILE_PAYLOADS: make_rows(
        "fetch_id username status payload fetched_at",
        (1, "ada", 200, '{"login": "Ada"}', at(1)),
        (2, "ada", 200, '{"login": "Ada", "followers": 0, "bio": "untracked"}', at(2)),
        (3, "ada", 200, '{"login": "Ada", "followers": null}', at(3)),
        (4, "ada", 200, '{"login": "Ada"}', at(3)),
        *[(5, "gone", 404, None, at(1)), (6, "cut", 200, '{"login": "cu', at(1))],
    ),
    schemas.REPO_PAGES: make_rows(
        "fetch_id username page status payload fetched_at",
        (1, "ada", 1, 200, '[{"name": "stale"}]', at(1)),
        (2, "ada", 1, 200, json.dumps(FULL_PAGE), at(2)),
        *[
            (3, "ada", 2, 403, None, at(2)),
            (4, "ada", 3, 200, '[{"name": "beyond"}]', at(2)),
        ],
    ),
    schemas.LANGUAGE_PAYLOADS: make_rows(
        "username repo_name status", ("ada", "one", 404)
    ),
    schemas.RESUMES: make_rows(
        "file text error received_at",
        ("old", "a@x.example sql", None, at(1)),
        ("new", "A@X.example code.example/ADA ansi-sql, Go", None, at(2)),
        ("go", "c@x.example go going", None, at(1)),
        *[("blank", None, None, at(1)), ("failed", "c@x.example sql", "broken", at(3))],
    ),
    schemas.SKILL_TAXONOMY: make_rows(
        "skill_id job category skill weight keywords",
        (1, "default", "must_have", "SQL", 15, ["sql", "ansi-sql", "sql"]),
        (2, "default", "must_have", "Go", 5, ["go"]),
        *[
            (3, "b", "good_to_have", "Go", 1, ["go", "golang"]),
            (4, "b", "must_have", "Z", 0, []),
        ],
    ),
}

# Job name -> (filter condition, columns to select, *expected rows).
CASES = {
    "check_constraints": (
        "violations > 0",
        "*",
        ("candidates", "not_null", "name", 5, 5),
        ("stage_transitions", "key", "candidate_id,stage_order", 1, 13),
        ("stage_transitions", "foreign_key", "candidate_id", 2, 13),
        ("github_repos", "key", "username,repo_name", 1, 3),
        ("github_repos", "foreign_key", "username", 1, 3),
        ("github_languages", "key", "username,repo_name,language", 1, 5),
    ),
    "time_to_hire": (
        "true",
        "*",
        ("Eng", 2, 16.5, 14, 19),
        ("Ops", 1, None, None, None),
    ),
    "quality_vs_outcome": (
        "true",
        "*",
        ("High (80-100)", 2, 1, 50.0, 14.0),
        ("Low (40-59)", 2, 2, 100.0, 19.0),
        ("Medium (60-79)", 1, 0, 0.0, 0.0),
    ),
    "monthly_trend": (
        "true",
        "*",
        ("2026-03", 3, 2, 66.0),
        ("2026-05", 1, 0, 90.0),
        ("2026-06", 1, 1, None),
    ),
    "department_bottlenecks": (
        "true",
        "*",
        ("Eng", 0, 1, 4.0, 4.0, 4, True),
        ("Eng", 1, 1, 2.0, 2.0, 2, False),
    ),
    "step_conversion": (
        "source = 'Ad' AND stage_order < 3",
        "stage_order reached advanced step_pct",
        *[(0, 3, 2, 66.7), (1, 2, 2, 100.0), (2, 2, 1, 50.0)],
    ),
    "weekly_stage_snapshot": (
        "week_end < '2026-03-23' OR week_end > '2026-06-20'",
        "*",
        *[(date(2026, 3, 22), "Eng", 0, 2), (date(2026, 3, 22), "Eng", 2, 1)],
        *[
            (days_ago(6), "Eng", 0, 2),
            (days_ago(6), "Eng", 2, 1),
            (days_ago(6), "Eng", 6, 1),
        ],
        (days_ago(6), "Ops", 1, 1),
    ),
    "cohort_hire_curves": (
        "horizon_days IN (14, 30)",
        "*",
        *[("2026-03", days, 3, 1, 33.3) for days in (14, 30)],
        *[("2026-05", days, 1, 0, 0.0) for days in (14, 30)],
        *[("2026-06", days, 0, 0, None) for days in (14, 30)],
    ),
    "stage_wait_survival": (
        "true",
        "*",
        *[(0, 2, 5, 1, 0.8), (0, 4, 4, 1, approx(0.6)), (1, 2, 3, 1, approx(2 / 3))],
    ),
    "stalled_candidates": ("true", "*", (3, "Eng", 0, 30, 4)),
    # Candidate 3 has waited longer than 1 did before skipping a stage. Candidate 4 has no
    # comparable history and falls back to the hire rate across all six closed stage intervals.
    "expected_hires": ("true", "*", ("Eng", 0, 1, 0.0), ("Ops", 1, 1, approx(2 / 6))),
    "adjusted_source_yield": (
        "true",
        "*",
        ("Ad", 3, 2, 1.5, approx(4 / 3), 1.0),
        ("Fair", 2, 1, 1.5, approx(2 / 3), -1.0),
    ),
    "fast_track_shortlist": ("true", "rank id", (1, 3)),
    "skill_hire_rates": (
        "true",
        "*",
        ("Eng", "go", 1, 1, 100.0, 2.0),
        ("Eng", "sql", 2, 1, 50.0, 1.0),
        ("Ops", "go", 1, 1, 100.0, 1.0),
    ),
    "frequent_skill_sets": (
        "true",
        "*",
        ("go", 1, 2, 2),
        ("sql", 1, 2, 1),
        ("go, sql", 2, 1, 1),
    ),
    "rolling_source_trend": (
        f"source = 'Ad' AND report_date BETWEEN '{days_ago(73)}' AND '{days_ago(71)}'",
        "applications applications_28d hires_28d conversion_28d_pct",
        *[(0, 3, 2, 66.7), (0, 1, 1, 100.0), (0, 0, 0, None)],
    ),
    "repeat_applications": ("true", "*", (2, 2, 1, "Hired", 0)),
    "normalize_repos": (
        "true",
        "position repo_name description stars forks",
        *[(1, "one", "é" * 200, None, 0), (2, "two", "", 0, 0)],
    ),
    "recent_repos": (
        "true",
        "username position repo_name",
        ("ada", 1, "one"),
        ("ada", 2, "two"),
    ),
    "pending_fetches": (
        "true",
        "*",
        *[("cut", "profile", ""), ("ada", "page", "2"), ("ada", "languages", "two")],
    ),
    "profile_history": (
        "true",
        "version followers valid_from valid_to",
        *[(1, 0, at(1), at(3)), (2, None, at(3), at(3)), (3, 0, at(3), None)],
    ),
    "language_totals": (
        "username <> 'bo'",
        "*",
        *[("Ada", "C", 2, 0.5, 1), ("Ada", "Go", 2, 0.5, 2), ("cy", "R", 0, 0.0, 1)],
    ),
    # Ada: 60% of (4 + 2) plus 40% of (10 + 60). bo: 40% of 5.
    "top_developers_by_language": (
        "true",
        "*",
        ("C", 1, "Ada", 32, 2),
        ("C", 2, "bo", 2, 7),
    ),
    "skill_supply_by_location": (
        "true",
        "*",
        ("oslo", "c", 1, 0, 0),
        ("oslo", "go", 1, 2, 2),
    ),
    "match_score_vs_outcome": ("true", "*", (0, 1, 0, 0.0), (20, 2, 1, 50.0)),
    "screening_cutoff_curve": (
        "cutoff_pct IN (25, 30, 105)",
        "*",
        *[(25, 3, 1, 100.0, 100.0), (30, 2, 1, 66.7, 100.0)],
    ),
    "candidate_dossier": (
        "id IN (2, 3, 4)",
        "*",
        (2, "Applied", "new", 20, "Ada", 2, 4),
        (3, "Applied", "go", 5, None, None, None),
        (4, "Hired", None, None, None, None, None),
    ),
    "shortlist_per_job": (
        "true",
        "job rank file must_have_missing",
        *[
            ("default", 1, "new", []),
            ("default", 2, "old", ["Go"]),
            ("default", 3, "go", ["SQL"]),
        ],
        *[("b", 1, "go", ["Z"]), ("b", 2, "new", ["Z"])],
    ),
    "best_job_per_resume": (
        "true",
        "*",
        *[("new", "b", 100.0, "default", 100.0), ("go", "b", 100.0, "default", 25.0)],
        *[("old", "default", 75.0, None, None), ("blank", None, None, None, None)],
    ),
    "skill_gap_report": (
        "true",
        "skill_id matched missing sole_gap",
        *[(1, 2, 2, 1), (2, 2, 2, 1), (3, 2, 2, 0), (4, 0, 4, 4)],
    ),
    "keyword_audit": (
        "skill_id <> 2",
        "keyword resumes_hit sole_hits",
        *[("sql", 2, 1), ("ansi-sql", 1, 0), ("go", 2, 2), ("golang", 0, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("by_hand")
    for table in INPUT_TABLES:
        add_source_file(folder, table, TABLES.get(table, []))

    def run_job(job):
        condition, columns, *_ = CASES[job]
        return collect_tuples(
            JOBS[job](spark, str(folder)).filter(condition), *columns.split()
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {job: pool.submit(run_job, job) for job in CASES}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_rows(results, job):
    assert sorted(results[job].result(), key=repr) == sorted(CASES[job][2:], key=repr)


def test_expected_hires_is_null_without_closed_cases(spark):
    candidates = make_df(spark, schemas.CANDIDATES, CANDIDATES)
    transitions = make_df(
        spark, schemas.STAGE_TRANSITIONS, make_stage_transitions((3, 0, 30))
    )
    forecast = progress.expected_hires(candidates, transitions, DEFAULT_AS_OF)
    assert collect_tuples(forecast) == [("Eng", 0, 1, None)]
