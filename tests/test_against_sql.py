"""Compare job output with the reference SQL on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hireloom.catalog import JOBS
from tests.statements import STATEMENTS
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_records,
    records,
    sql_records,
)

SORTED_RESULTS = {
    "funnel_conversion",
    "time_to_hire",
    "source_roi",
    "stage_bottlenecks",
    "offer_acceptance",
    "quality_vs_outcome",
    "department_stage_heatmap",
    "monthly_trend",
    "stage_distribution",
    "rank_resumes",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, checked_inner_plans):
    """Yield the input folder and a future per selected job. Small jobs run faster concurrently."""
    folder = request.getfixturevalue(f"{request.param}_dir")
    session = spark.newSession()
    if request.param == "awkward":
        for name, value in CLUSTER_LIKE_SETTINGS.items():
            session.conf.set(name, value)
    tests = (test for test in request.session.items if test.module is request.module)
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)

    def run_job(job):
        return records(JOBS[job](session, folder))

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield folder, {job: pool.submit(run_job, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(runs, job):
    folder, futures = runs
    expected = sql_records(folder, STATEMENTS[job])
    assert_same_records(futures[job].result(), expected, ordered=job in SORTED_RESULTS)
