"""Tests for physical plan properties that determine whether a job scales to large inputs."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from hireloom.catalog import JOBS
from tests.statements import STATEMENTS
from tests.support import assert_scales

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(spark, awkward_dir, settings, capsys):
    """Return a function that gets a job's physical plan, simulating inputs with many splits."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "512",
            "spark.sql.maxMetadataStringLength": 999,
        }
    )

    def explain_job(job):
        JOBS[job](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job", [job for job in STATEMENTS if "out_dir" not in JOBS[job].__annotations__]
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(plan_of, job):
    plan = plan_of(job)
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan)
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in child_node


@pytest.mark.parametrize(
    "job",
    ["match_skills", "screen_resumes", "best_job_per_resume", "match_score_vs_outcome"],
)
def test_each_text_is_searched_once(plan_of, job):
    assert plan_of(job).count("regexp_extract_all(") == 1


@pytest.mark.parametrize("job", ["match_skills", "screen_resumes", "extract_pdf_text"])
def test_screening_needs_no_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


@pytest.mark.parametrize(
    "job", ["normalize_profiles", "normalize_repos", "repo_language_shares"]
)
def test_responses_are_parsed_once_and_partially_aggregated_before_single_shuffle(
    plan_of, job
):
    plan = plan_of(job)
    assert plan.count("from_json(") == plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*partial_max_by", plan)


@pytest.mark.parametrize(
    "job", ["fast_track_shortlist", "top_developers_by_language", "shortlist_per_job"]
)
def test_shortlists_apply_window_group_limit_before_shuffle(plan_of, job):
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(job))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("time_to_hire")
    assert "EqualTo(current_stage,Hired)" in plan
    assert (
        "struct<department:string,current_stage:string,time_in_pipeline_days:int>"
        in plan
    )


def test_jobs_without_sql_have_scalable_plans(spark, sample_dir, checked_inner_plans):
    jobs = sorted(JOBS.keys() - STATEMENTS.keys() - {"import_candidate_exports"})
    session = spark.newSession()
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda job: assert_scales(JOBS[job](session, sample_dir)), jobs))
