from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hireloom.operators import estimates
from hireloom.plans import estimates as jobs
from hireloom.sources.schemas import (
    CANDIDATES,
    GITHUB_PROFILES,
    GITHUB_REPOS,
    STAGE_TRANSITIONS,
)
from hireloom.sources.tables import read_table
from tests import brute_force
from tests.support import records, read_parquet_rows, collect_tuples


@pytest.fixture(params=["large_sample", "sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_reach_is_within_three_percent(spark, folder):
    ids_by_group = defaultdict(list)
    for row in read_parquet_rows(folder, STAGE_TRANSITIONS):
        day = row["entered_date"]
        for period in (f"{day:%Y-%m}", f"{day.year}-Q{(day.month + 2) // 3}", "all"):
            ids_by_group[period, row["stage_order"]].append(row["candidate_id"])
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(jobs.approx_funnel_reach(spark, folder))
    } == {
        group: (len(ids), pytest.approx(len(set(ids)), rel=0.03, abs=2))
        for group, ids in ids_by_group.items()
    }


def test_approx_reach_ignores_duplicates_and_row_order(spark, large_sample_dir):
    original_df = read_table(spark, large_sample_dir, STAGE_TRANSITIONS).coalesce(1)
    duplicated_df = (
        original_df.union(original_df).repartition(5).sortWithinPartitions(F.desc("id"))
    )
    expected_df, actual_df = (
        estimates.approx_funnel_reach(df).drop("entries")
        for df in (original_df, duplicated_df)
    )
    assert sorted(collect_tuples(expected_df)) == sorted(collect_tuples(actual_df))


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    days_by_group = defaultdict(list)
    for row in read_parquet_rows(folder, CANDIDATES):
        if row["current_stage"] == "Hired" and row["time_in_pipeline_days"] is not None:
            days_by_group[row["department"], row["location"]].append(
                row["time_in_pipeline_days"]
            )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(jobs.approx_hiring_time_percentiles(spark, folder))
    }
    assert actual.keys() == days_by_group.keys()
    for group, (hires, *values) in actual.items():
        sorted_days = sorted(days_by_group[group])
        assert hires == len(sorted_days) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in sorted_days
            assert bisect_left(sorted_days, value) / hires <= quantile + 0.005
            assert bisect_right(sorted_days, value) / hires >= quantile - 0.005


def test_reports_common_skills_and_excludes_rare_skills(spark, folder):
    counts = Counter(
        skill
        for row in read_parquet_rows(folder, CANDIDATES)
        for skill in brute_force.parse_skills(row)
    )
    reported = dict(collect_tuples(jobs.approx_common_skills(spark, folder)))
    total = counts.total()
    assert {
        skill for skill in counts if counts[skill] >= 0.002 * total
    } <= reported.keys()
    for skill, estimate in reported.items():
        assert counts[skill] >= 0.001 * total
        assert estimate == pytest.approx(counts[skill], abs=0.0005 * total)


def test_developer_percentiles_are_monotonic_and_within_one_point(spark, folder):
    latest_stars = defaultdict(dict)
    for row in sorted(
        read_parquet_rows(folder, GITHUB_REPOS), key=lambda row: row["id"]
    ):
        latest_stars[row["username"]][row["repo_name"]] = row["stars"] or 0
    actual = records(jobs.approx_developer_standing(spark, folder))
    assert {
        (row["username"], row["total_stars"], row["followers"]) for row in actual
    } == {
        (
            row["username"],
            sum(latest_stars[row["username"]].values()),
            row["followers"] or 0,
        )
        for row in read_parquet_rows(folder, GITHUB_PROFILES)
    }
    percentile_cols = {
        "total_stars": "stars_percentile",
        "followers": "followers_percentile",
    }
    for metric_col, percentile_col in percentile_cols.items():
        values = sorted(row[metric_col] for row in actual)
        pairs = sorted({(row[metric_col], row[percentile_col]) for row in actual})
        assert len(pairs) == len(set(values))
        assert pairs == sorted(pairs, key=lambda pair: pair[1])
        for value, percentile in pairs:
            assert abs(percentile - 100 * bisect_left(values, value) / len(values)) <= 1
