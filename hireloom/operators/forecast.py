"""A short-range forecast of daily applications per department."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.sources.scratch import checkpointed

# Default lookback window, in weeks, for estimating level and trend.
RECENT_WEEKS = 8
# Prior weight: at this many rows, a department's weekday pattern is weighted equally with the
# company-wide pattern.
WEEKDAY_PRIOR = 2_000


def forecast_applications(
    candidates: DataFrame,
    cutoff_date: date,
    days: int = 28,
    recent_weeks: int = RECENT_WEEKS,
) -> DataFrame:
    """Forecast ``days`` ahead from data up to ``cutoff_date``, returning predictions and actuals.

    The forecast is the product of the department's recent weekly level, the company's linear trend
    and the weekday's share of a week. Trend and weekday seasonality are pooled, because counts for
    small departments are mostly noise. All terms are computed from daily counts per department.
    """
    daily_counts = checkpointed(
        candidates.groupBy("department", F.col("applied_date").alias("day")).agg(
            F.count("*").alias("actual")
        )
    )
    history = (
        daily_counts.filter(F.col("day") <= F.lit(cutoff_date))
        .withColumn("weeks_ago", F.floor(F.datediff(F.lit(cutoff_date), "day") / 7))
        .withColumn("weekday", F.weekday("day"))
    )

    # The oldest week may be incomplete, so exclude it unless it is the only one.
    num_weeks = min(
        recent_weeks, max(history.agg(F.max("weeks_ago")).first()[0] or 0, 1)
    )
    midpoint = (num_weeks - 1) / 2
    recent_count = F.when(F.col("weeks_ago") < num_weeks, F.col("actual")).otherwise(0)
    # The least-squares slope of the weekly totals, as a fraction of their mean.
    slope = F.try_divide(
        F.sum(recent_count * (midpoint - F.col("weeks_ago"))),
        F.sum(recent_count) * (num_weeks**2 - 1) / 12,
    )
    growth_rate = history.agg(F.zeroifnull(slope)).scalar()

    company_share = F.sum("actual") / history.agg(F.sum("actual")).scalar()
    company_seasonality = history.groupBy("weekday").agg(
        company_share.alias("company_share")
    )
    department_counts = history.groupBy("department", "weekday").agg(
        F.sum("actual").alias("own_count")
    )
    horizon = F.sequence(
        F.lit(cutoff_date + timedelta(1)), F.lit(cutoff_date + timedelta(days))
    )
    weeks_from_midpoint = F.ceil(F.datediff("day", F.lit(cutoff_date)) / 7) + midpoint
    weekday_share = (F.col("own_count") + WEEKDAY_PRIOR * F.col("company_share")) / (
        F.col("all_count") + WEEKDAY_PRIOR
    )
    trend = F.greatest(1 + growth_rate * weeks_from_midpoint, F.lit(0.0))
    return (
        history.groupBy("department")
        .agg(
            (F.sum(recent_count) / num_weeks).alias("level"),
            F.sum("actual").alias("all_count"),
        )
        .withColumn("day", F.explode(horizon))
        .withColumn("weekday", F.weekday("day"))
        .join(company_seasonality, "weekday", "left")
        .join(department_counts, ["department", "weekday"], "left")
        .join(daily_counts, ["department", "day"], "left")
        .fillna(0)
        .select(
            "department",
            F.col("day").alias("forecast_date"),
            "actual",
            (F.col("level") * trend * weekday_share).alias("predicted"),
        )
    )
