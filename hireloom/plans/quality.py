"""Jobs that run data quality checks on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import quality
from hireloom.sources.schemas import CANDIDATES, STAGE_TRANSITIONS
from hireloom.sources.tables import read_table, read_tables


def _read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = (constraints.table for constraints in quality.STORED_TABLE_CONSTRAINTS)
    return {table.name: read_table(spark, data_dir, table) for table in tables}


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the five stored tables."""
    return quality.table_counts(_read_stored_tables(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, unique-key and foreign-key violations, which Parquet does not prevent."""
    return quality.check_constraints(_read_stored_tables(spark, data_dir))


def reconcile_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate's stage-history errors and mismatches with the candidates table."""
    candidates, transitions = read_tables(
        spark, data_dir, CANDIDATES, STAGE_TRANSITIONS
    )
    return quality.reconcile_stage_history(candidates, transitions)
