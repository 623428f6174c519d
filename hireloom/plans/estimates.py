"""Approximate aggregation jobs that accept a small, bounded error to run in a single cheap pass."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import estimates
from hireloom.sources.schemas import (
    CANDIDATES,
    GITHUB_PROFILES,
    GITHUB_REPOS,
    STAGE_TRANSITIONS,
)
from hireloom.sources.tables import read_table, read_tables


def approx_funnel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct candidate counts for each stage by month, by quarter and overall."""
    return estimates.approx_funnel_reach(read_table(spark, data_dir, STAGE_TRANSITIONS))


def approx_hiring_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail percentiles of days to hire by department and location."""
    return estimates.approx_hiring_time_percentiles(
        read_table(spark, data_dir, CANDIDATES)
    )


def approx_common_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate the skills that applicants commonly list from the long tail of rare ones."""
    return estimates.approx_common_skills(read_table(spark, data_dir, CANDIDATES))


def approx_developer_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each developer's percentile rank by stars and followers, to within one point."""
    profiles, repos = read_tables(spark, data_dir, GITHUB_PROFILES, GITHUB_REPOS)
    return estimates.approx_developer_standing(profiles, repos)
