"""Dashboard conversion rate and weighted time to hire, for one grouping or the full cube."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.hiring import applied_month, is_hired, format_month
from hireloom.functions.numbers import percent
from hireloom.operators.joins import salted_left_join

DASHBOARD_DIMENSIONS = ("department", "source", "location", "month")

# Days are weighted 1.2 instead of 1 for candidates with five or more years of experience. Weights
# are stored as integer tenths so that sums are exact and independent of partitioning.
SENIOR_YEARS = 5
SENIOR_WEIGHT = 12
BASE_WEIGHT = 10

_TOTALS = ("candidates", "hires", "weighted_days")


def _aggregate_totals(candidates: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    weight = F.when(F.col("experience_years") >= SENIOR_YEARS, SENIOR_WEIGHT).otherwise(
        BASE_WEIGHT
    )
    return candidates.groupBy(*by).agg(
        F.count("*").alias("candidates"),
        F.count_if(is_hired()).alias("hires"),
        F.sum(F.col("time_in_pipeline_days").cast("bigint") * weight).alias(
            "weighted_days"
        ),
    )


def _conversion_rate() -> Column:
    return F.zeroifnull(percent("hires", "candidates")).alias("conversion_rate")


def _weighted_time() -> Column:
    return F.try_divide("weighted_days", F.col("candidates") * BASE_WEIGHT).alias(
        "weighted_tth"
    )


def conversion_rate(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the percentage of candidates hired per ``by`` group, or 0 with no candidates."""
    return _aggregate_totals(candidates, by).select(*by, _conversion_rate())


def weighted_time_to_hire(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return mean experience-weighted days in the pipeline per ``by`` group, including non-hires."""
    return _aggregate_totals(candidates, by).select(*by, _weighted_time())


def dashboard_measures(candidates: DataFrame) -> DataFrame:
    """Compute both measures for every combination of dashboard filters; an unset filter is null.

    The data is pre-aggregated to the finest grain so the cube's 16x expansion avoids the raw rows.
    """
    pre_aggregated = _aggregate_totals(
        candidates, ["department", "source", "location", applied_month().alias("month")]
    ).withColumn("month", format_month("month"))
    sum_exprs = [F.sum(name).alias(name) for name in _TOTALS]
    # A cube over empty input has no rows, so add a row of zeros to guarantee a grand total.
    zero_row = candidates.sparkSession.sql("SELECT 0L AS candidates, 0L AS hires")
    return (
        pre_aggregated.cube(*DASHBOARD_DIMENSIONS)
        .agg(*sum_exprs)
        .unionByName(zero_row, allowMissingColumns=True)
        .groupBy(*DASHBOARD_DIMENSIONS)
        .agg(*sum_exprs)
        .select(
            *DASHBOARD_DIMENSIONS, "candidates", _conversion_rate(), _weighted_time()
        )
    )


def candidate_overview(
    candidates: DataFrame, transitions: DataFrame, measures: DataFrame
) -> DataFrame:
    """Summarise each candidate's current stage, transitions and department conversion rate.

    Includes every id that appears in either ``candidates`` or ``transitions``.
    """
    department_rates = measures.filter(
        "coalesce(source, location, month) IS NULL"
    ).selectExpr("department", "conversion_rate AS department_conversion_rate")
    current = candidates.selectExpr("id AS candidate_id", "department", "current_stage")
    transition_stats = transitions.groupBy("candidate_id").agg(
        F.count("*").alias("transitions"),
        F.max("entered_date").alias("last_entered_date"),
    )
    return (
        salted_left_join(
            current, department_rates, "department", spread_by="candidate_id"
        )
        .join(transition_stats, "candidate_id", "full")
        .fillna({"transitions": 0})
        .select(
            *current.columns,
            "transitions",
            "last_entered_date",
            "department_conversion_rate"
        )
    )
