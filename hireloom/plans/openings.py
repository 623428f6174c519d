"""Jobs that match all resumes against all job openings."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import openings, resume_language
from hireloom.operators.partitioning import repartition_if_underparallelized
from hireloom.sources.schemas import RESUMES, TALENT_POOL_RESUMES
from hireloom.sources.tables import read_table
from hireloom.sources.taxonomy import read_taxonomy


def _read_resumes_and_taxonomy(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return repartition_if_underparallelized(
        read_table(spark, data_dir, RESUMES)
    ), read_taxonomy(spark, data_dir)


def shortlist_per_job(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Return the top-scoring resumes per opening, with their missing must-have skills."""
    return openings.shortlist_per_job(
        *_read_resumes_and_taxonomy(spark, data_dir), size
    )


def best_job_per_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two best-matching openings for each resume."""
    return openings.best_job_per_resume(*_read_resumes_and_taxonomy(spark, data_dir))


def skill_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resumes missing each skill, and those for which it is the only missing must-have."""
    return openings.skill_gap_report(*_read_resumes_and_taxonomy(spark, data_dir))


def keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resume matches per keyword so unused keywords can be removed from the taxonomy."""
    return openings.keyword_audit(*_read_resumes_and_taxonomy(spark, data_dir))


def assign_interview_slots(
    spark: SparkSession, data_dir: str, slots: int = 25
) -> DataFrame:
    """Assign each opening's interview slots by stable matching, at most one per applicant."""
    return openings.assign_interview_slots(
        *_read_resumes_and_taxonomy(spark, data_dir), slots
    )


def suggest_taxonomy_keywords(
    spark: SparkSession,
    data_dir: str,
    job: str | None = None,
    count: int = 10,
    longest_phrase: int = 3,
    min_resumes: int = 5,
    min_lift: float = 1.5,
    min_evidence: float = 15.1,
) -> DataFrame:
    """Suggest new keywords from phrases that co-occur with each skill, optionally for one job."""
    resumes, taxonomy = _read_resumes_and_taxonomy(spark, data_dir)
    if job is not None:
        taxonomy = taxonomy.filter(taxonomy["job"] == job)
    return resume_language.suggest_taxonomy_keywords(
        resumes, taxonomy, count, longest_phrase, min_resumes, min_lift, min_evidence
    )


def suggest_keywords_from_talent_pool(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Suggest keywords from talent pool resumes, which are not tailored to a specific opening.

    Their authors describe skills in their own words, using synonyms that screening misses.
    """
    resumes = repartition_if_underparallelized(
        read_table(spark, data_dir, TALENT_POOL_RESUMES)
    )
    return resume_language.suggest_taxonomy_keywords(
        resumes, read_taxonomy(spark, data_dir), count
    )
