"""Jobs that train models on historical data and generate predictions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from hireloom.conventions import DEFAULT_AS_OF, DEFAULT_JOB
from hireloom.operators import forecast, predictions, resume_language
from hireloom.operators.partitioning import repartition_if_underparallelized
from hireloom.sources.schemas import CANDIDATES, RESUMES, STAGE_TRANSITIONS
from hireloom.sources.tables import read_table, read_tables
from hireloom.sources.taxonomy import read_job_skills

# By default, models train on prior years and predict for the reporting year.
DEFAULT_CUTOFF = DEFAULT_AS_OF.replace(month=1, day=1)
# By default, the forecast covers the last four weeks so it can be backtested against actuals.
DEFAULT_LAST_KNOWN = DEFAULT_AS_OF - timedelta(days=28)


def predict_hire(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each recent applicant's hire probability from features known at application time."""
    return predictions.predict_hire(read_table(spark, data_dir, CANDIDATES), cutoff)


def predict_time_to_hire(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the typical time to hire, in days, for each recent applicant."""
    return predictions.predict_time_to_hire(
        read_table(spark, data_dir, CANDIDATES), cutoff
    )


def predict_offer_acceptance(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each recent offer's acceptance probability to identify at-risk offers."""
    candidates, transitions = read_tables(
        spark, data_dir, CANDIDATES, STAGE_TRANSITIONS
    )
    return predictions.predict_offer_acceptance(candidates, transitions, cutoff)


def forecast_applications(
    spark: SparkSession,
    data_dir: str,
    last_known: date = DEFAULT_LAST_KNOWN,
    recent_weeks: int = forecast.RECENT_WEEKS,
) -> DataFrame:
    """Forecast each department's daily applications for the four weeks after ``last_known``.

    Level and trend are fitted on the preceding ``recent_weeks``, weekly seasonality on all weeks.
    """
    candidates = read_table(spark, data_dir, CANDIDATES)
    return forecast.forecast_applications(
        candidates, last_known, recent_weeks=recent_weeks
    )


def learn_skill_weights(
    spark: SparkSession, data_dir: str, job: str = DEFAULT_JOB
) -> DataFrame:
    """Compare each skill's configured weight with its estimated effect on the odds of a hire."""
    candidates, resumes = read_tables(spark, data_dir, CANDIDATES, RESUMES)
    skills = read_job_skills(spark, data_dir, job)
    return predictions.learn_skill_weights(
        candidates, repartition_if_underparallelized(resumes), skills
    )


def route_resumes_to_departments(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict a department for each recent resume using only its text."""
    candidates, resumes = read_tables(spark, data_dir, CANDIDATES, RESUMES)
    return resume_language.route_resumes_to_departments(
        candidates, repartition_if_underparallelized(resumes), cutoff
    )
