"""Jobs for the hiring reports and the dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import funnel, measures, publishing
from hireloom.session import run_concurrently
from hireloom.sources import filesystem
from hireloom.sources.exports import read_report_lines
from hireloom.sources.schemas import CANDIDATES, DASHBOARD_MEASURES, STAGE_TRANSITIONS
from hireloom.sources.scratch import resolve_output_dir
from hireloom.sources.tables import publish_table, read_table, read_tables, write_table


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many candidates entered each stage, as a share of all applicants."""
    return funnel.funnel_conversion(
        *read_tables(spark, data_dir, CANDIDATES, STAGE_TRANSITIONS)
    )


def time_to_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean, minimum and maximum days to hire per department."""
    return funnel.time_to_hire(read_table(spark, data_dir, CANDIDATES))


def source_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applicants, hires and candidate quality per sourcing channel."""
    return funnel.source_roi(read_table(spark, data_dir, CANDIDATES))


def stage_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days elapsed between consecutive stages."""
    return funnel.stage_bottlenecks(read_table(spark, data_dir, STAGE_TRANSITIONS))


def offer_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many offers resulted in a hire per department."""
    return funnel.offer_acceptance(read_table(spark, data_dir, CANDIDATES))


def quality_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hire rate by candidate quality tier (high, medium and low)."""
    return funnel.quality_vs_outcome(read_table(spark, data_dir, CANDIDATES))


def department_stage_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate counts by department and funnel stage."""
    candidates, transitions = read_tables(
        spark, data_dir, CANDIDATES, STAGE_TRANSITIONS
    )
    return funnel.department_stage_heatmap(candidates, transitions)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applications, hires and mean rating by application month."""
    return funnel.monthly_trend(read_table(spark, data_dir, CANDIDATES))


def stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate counts by current stage."""
    return funnel.stage_distribution(read_table(spark, data_dir, CANDIDATES))


def export_funnel_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each of the eight hiring reports as a single sorted CSV file named after the report.

    Existing reports are overwritten. Returns the written records, read back from the files.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    candidates, transitions = read_tables(
        spark, data_dir, CANDIDATES, STAGE_TRANSITIONS
    )
    report_names = publishing.export_reports(candidates, transitions, out_dir)
    return read_report_lines(spark, out_dir, report_names)


def conversion_rate(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the percentage of candidates hired, overall or by any candidate columns."""
    return measures.conversion_rate(read_table(spark, data_dir, CANDIDATES), by)


def weighted_time_to_hire(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the experience-weighted days per candidate, overall or by any candidate columns."""
    return measures.weighted_time_to_hire(read_table(spark, data_dir, CANDIDATES), by)


def refresh_dashboard_measures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``dashboard_measures`` with precomputed aggregates for every dashboard slice."""
    aggregates = measures.dashboard_measures(read_table(spark, data_dir, CANDIDATES))
    return write_table(
        aggregates, resolve_output_dir(spark, out_dir), DASHBOARD_MEASURES
    )


def publish_dashboard_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the candidate, stage transition and measure tables for external tools.

    Each is written to ``<out_dir>/<name>.parquet`` as plain Parquet, and is swapped in only once
    complete. Returns one row per candidate, joined from the published tables as a dashboard would.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    if filesystem.full_uri(spark, out_dir) == filesystem.full_uri(spark, data_dir):
        raise ValueError("publish to another folder than the one that is read")
    candidates, transitions = read_tables(
        spark, data_dir, CANDIDATES, STAGE_TRANSITIONS
    )
    published = run_concurrently(
        spark,
        lambda: publish_table(candidates, out_dir, CANDIDATES),
        lambda: publish_table(transitions, out_dir, STAGE_TRANSITIONS),
        lambda: publish_table(
            measures.dashboard_measures(candidates), out_dir, DASHBOARD_MEASURES
        ),
    )
    return measures.candidate_overview(*published)
