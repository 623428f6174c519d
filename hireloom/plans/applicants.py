"""Jobs that analyse the applicant pool."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireloom.conventions import DEFAULT_AS_OF
from hireloom.operators import applicants, identity, skill_sets
from hireloom.sources.schemas import CANDIDATES, STAGE_TRANSITIONS
from hireloom.sources.tables import read_table, read_tables


def fast_track_shortlist(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, size: int = 20
) -> DataFrame:
    """Select the top-rated active candidates without an offer for each role."""
    return applicants.fast_track_shortlist(
        read_table(spark, data_dir, CANDIDATES), as_of, size
    )


def skill_hire_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listed skill's hire rate with the department's overall hire rate."""
    return applicants.skill_hire_rates(read_table(spark, data_dir, CANDIDATES))


def frequent_skill_sets(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Find frequent skill combinations among applicants, with their hire counts."""
    return skill_sets.frequent_skill_sets(
        read_table(spark, data_dir, CANDIDATES), min_percent
    )


def rolling_source_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily series of volume and conversion per source over a rolling 28-day window."""
    return applicants.rolling_source_trend(read_table(spark, data_dir, CANDIDATES))


def repeat_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """List repeat applications with the days since the previous one and the stage it reached."""
    return applicants.repeat_applications(read_table(spark, data_dir, CANDIDATES))


def candidate_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group candidates into connected components linked by shared emails or phone numbers."""
    return identity.candidate_identity_groups(read_table(spark, data_dir, CANDIDATES))


def person_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel by distinct person instead of application, and report double counting."""
    return identity.person_funnel(
        *read_tables(spark, data_dir, CANDIDATES, STAGE_TRANSITIONS)
    )


def adjusted_source_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hiring yield across sources, controlling for department and applicant rating."""
    return applicants.adjusted_source_yield(read_table(spark, data_dir, CANDIDATES))
