"""Applicant pool analytics: shortlists, listed skills, source trends and repeat applications."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.conventions import HIRED, OFFERED
from hireloom.functions.contacts import normalise_email
from hireloom.functions.hiring import (
    HIGH_QUALITY_THRESHOLD,
    is_hired,
    normalised_skills,
    quality_tier,
)
from hireloom.functions.numbers import percent, rounded_percent
from hireloom.operators.keyed import top_per_group
from hireloom.operators.ordering import range_partition_and_sort, with_lag_and_lead


def fast_track_shortlist(
    candidates: DataFrame, as_of: date, size: int = 20, active_days: int = 30
) -> DataFrame:
    """Return each role's top high-quality candidates with a recent stage change and no offer yet."""
    qualified_df = candidates.filter(
        (F.col("quality_score") >= HIGH_QUALITY_THRESHOLD)
        & ~F.col("current_stage").isin(OFFERED, HIRED)
        & F.col("last_stage_date").between(as_of - timedelta(days=active_days), as_of)
    )
    group_cols = ["department", "role"]
    shortlist_df = top_per_group(
        qualified_df, group_cols, [F.desc("quality_score"), "applied_date", "id"], size
    )
    return shortlist_df.select(
        *group_cols,
        "rank",
        "id",
        "name",
        "quality_score",
        "current_stage",
        "applied_date"
    )


def adjusted_source_yield(candidates: DataFrame) -> DataFrame:
    """Compare each source's hires with those expected from its department and quality tier mix.

    A source can look good just by supplying a department with a high hire rate. ``yield_ratio``
    controls for this, and a ``z_score`` beyond about ±2 indicates a significant difference.
    """
    strata_df = candidates.groupBy(
        "source", "department", quality_tier().alias("tier")
    ).agg(F.count("*").alias("applicants"), F.count_if(is_hired()).alias("hired"))
    stratum_window = Window.partitionBy("department", "tier")
    rate = F.col("rate")
    applicants = F.col("applicants")
    hired = F.sum("hired")
    expected = F.sum(applicants * rate)
    binomial_stddev = F.sqrt(F.sum(applicants * rate * (1 - rate)))
    return (
        strata_df.withColumn(
            "rate", hired.over(stratum_window) / F.sum(applicants).over(stratum_window)
        )
        .groupBy("source")
        .agg(
            F.sum(applicants).alias("applicants"),
            hired.alias("hired"),
            expected.alias("expected_hires"),
            F.try_divide(hired, expected).alias("yield_ratio"),
            F.try_divide(hired - expected, binomial_stddev).alias("z_score"),
        )
    )


def skill_hire_rates(candidates: DataFrame) -> DataFrame:
    """Return the hire rate per department and skill, and its ``lift`` over the department's rate."""
    applicants = F.count("*")
    hires = F.count_if(is_hired())
    baseline_df = candidates.groupBy("department").agg(
        percent(hires, applicants).alias("usual")
    )
    return (
        candidates.withColumn("skill", F.explode(normalised_skills()))
        .groupBy("department", "skill")
        .agg(
            applicants.alias("candidates"),
            hires.alias("hired"),
            percent(hires, applicants).alias("hire_rate_pct"),
        )
        .join(baseline_df, "department")
        .withColumn("lift", F.try_divide("hire_rate_pct", "usual"))
        .drop("usual")
    )


def rolling_source_trend(candidates: DataFrame) -> DataFrame:
    """Return trailing 28-day applications and conversion rate per source and calendar day."""
    daily_df = candidates.groupBy(
        "source", F.col("applied_date").alias("report_date")
    ).agg(F.count("*").alias("applications"), F.count_if(is_hired()).alias("hires"))
    calendar = candidates.agg(
        F.sequence(F.min("applied_date"), F.max("applied_date"))
    ).scalar()
    date_spine_df = (
        candidates.select("source")
        .distinct()
        .withColumn("calendar", calendar)
        .select("source", F.explode_outer("calendar").alias("report_date"))
    )
    rolling_window = (
        Window.partitionBy("source").orderBy("report_date").rowsBetween(-27, 0)
    )
    return (
        date_spine_df.join(daily_df, ["source", "report_date"], "left")
        .fillna(0)
        .select(
            "source",
            "report_date",
            "applications",
            F.sum("applications").over(rolling_window).alias("applications_28d"),
            F.sum("hires").over(rolling_window).alias("hires_28d"),
        )
        .withColumn(
            "conversion_28d_pct", rounded_percent("hires_28d", "applications_28d")
        )
    )


def repeat_applications(candidates: DataFrame) -> DataFrame:
    """Return repeat applications by normalised email, with the previous application's stage."""
    lag_cols = ["id", "current_stage", "applied_date"]
    with_email_df = candidates.select(
        normalise_email("email").alias("mailbox"), *lag_cols
    ).dropna(subset="mailbox")
    sorted_df = range_partition_and_sort(
        with_email_df, ["mailbox", "applied_date", "id"]
    )
    return (
        with_lag_and_lead(sorted_df, "mailbox", lag_cols)
        .filter(F.col("position") > 1)
        .select(
            "id",
            F.col("position").cast("int").alias("attempt"),
            F.col("previous.id").alias("previous_id"),
            F.col("previous.current_stage").alias("previous_stage"),
            F.datediff("applied_date", "previous.applied_date").alias(
                "days_since_previous"
            ),
        )
    )
