"""Jobs that analyze candidate progression through the hiring stages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireloom.conventions import DEFAULT_AS_OF
from hireloom.operators import progress, stage_chain
from hireloom.sources.schemas import CANDIDATES, STAGE_TRANSITIONS
from hireloom.sources.tables import read_table, read_tables


def _read_hiring_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, CANDIDATES, STAGE_TRANSITIONS)


def department_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait times per department and stage, and flag each department's slowest stage."""
    return progress.department_bottlenecks(*_read_hiring_tables(spark, data_dir))


def step_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stage-to-stage conversion rates per department and source."""
    return progress.step_conversion(*_read_hiring_tables(spark, data_dir))


def weekly_stage_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconstruct candidate counts per department and stage as of each past Sunday."""
    return progress.weekly_stage_snapshot(*_read_hiring_tables(spark, data_dir), as_of)


def cohort_hire_curves(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute 14/30/60/90-day hire rates per monthly cohort, avoiding bias against recent ones."""
    return progress.cohort_hire_curves(*_read_hiring_tables(spark, data_dir), as_of)


def stage_wait_survival(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for time in stage, right-censoring ongoing waits."""
    return progress.stage_wait_survival(
        read_table(spark, data_dir, STAGE_TRANSITIONS), as_of
    )


def stalled_candidates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return active candidates whose wait exceeds the p90 for their department and stage."""
    return progress.stalled_candidates(*_read_hiring_tables(spark, data_dir), as_of)


def stage_hire_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate eventual hire probability per stage, including skips and backward transitions."""
    return stage_chain.stage_hire_probabilities(*_read_hiring_tables(spark, data_dir))


def expected_hires(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the expected number of hires from currently active candidates."""
    return progress.expected_hires(*_read_hiring_tables(spark, data_dir), as_of)
