"""Jobs that help sourcers find developers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireloom.conventions import DEFAULT_AS_OF
from hireloom.operators import language_mix, linkage, sourcing
from hireloom.sources.schemas import (
    CANDIDATES,
    DEVELOPER_TABLES,
    GITHUB_LANGUAGES,
    GITHUB_PROFILES,
    SOURCED_DEVELOPERS,
)
from hireloom.sources.tables import read_tables


def top_developers_by_language(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, size: int = 20
) -> DataFrame:
    """Rank the top-scoring developers within each primary programming language."""
    profiles, repos, languages = read_tables(spark, data_dir, *DEVELOPER_TABLES)
    return sourcing.top_developers_by_language(profiles, repos, languages, as_of, size)


def skill_supply_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare developer and applicant counts by location and language to find sourcing gaps."""
    tables = read_tables(spark, data_dir, CANDIDATES, GITHUB_PROFILES, GITHUB_LANGUAGES)
    return sourcing.skill_supply_by_location(*tables)


def similar_developers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """For each developer, find up to ``count`` others with a similar language mix."""
    profiles, languages = read_tables(
        spark, data_dir, GITHUB_PROFILES, GITHUB_LANGUAGES
    )
    return language_mix.similar_developers(profiles, languages, count)


def segment_developers(
    spark: SparkSession, data_dir: str, segments: int = 8
) -> DataFrame:
    """Cluster developers by language mix into segments, one per sourcer."""
    profiles, languages = read_tables(
        spark, data_dir, GITHUB_PROFILES, GITHUB_LANGUAGES
    )
    return language_mix.segment_developers(profiles, languages, segments)


def link_candidates_to_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each candidate to a likely developer profile, with match evidence and confidence."""
    tables = read_tables(spark, data_dir, CANDIDATES, GITHUB_PROFILES, GITHUB_LANGUAGES)
    return linkage.link_candidates_to_developers(*tables)


def link_candidates_to_sourced_developers(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Match candidates to previously sourced developers to avoid duplicate outreach."""
    tables = read_tables(spark, data_dir, CANDIDATES, SOURCED_DEVELOPERS)
    return linkage.link_candidates_to_sourced_developers(*tables)
