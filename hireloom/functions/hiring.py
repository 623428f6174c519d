"""Column expressions for candidates and hiring stages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.conventions import HIRED, STAGES
from hireloom.functions.expressions import constant

HIGH_QUALITY_THRESHOLD = 80
MEDIUM_QUALITY_THRESHOLD = 60


def is_hired() -> Column:
    return F.col("current_stage") == HIRED


def stage_name(stage_order: Column | str, stages: Sequence[str] = STAGES) -> Column:
    """Return the name of the stage at index ``stage_order``, or null if it is out of range."""
    return F.get(constant(list(stages), "array<string>"), stage_order)


def quality_tier() -> Column:
    """Bucket ``quality_score`` into tiers. Null scores and scores below 40 also count as low."""
    score = F.col("quality_score")
    return (
        F.when(score >= HIGH_QUALITY_THRESHOLD, "High (80-100)")
        .when(score >= MEDIUM_QUALITY_THRESHOLD, "Medium (60-79)")
        .otherwise("Low (40-59)")
    )


def applied_month() -> Column:
    """Truncate ``applied_date`` to the month. Group by this and format afterwards."""
    return F.trunc("applied_date", "month")


def format_month(date_col: Column | str) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def normalised_skills() -> Column:
    """Parse ``skills`` into distinct, trimmed, lowercase values, or an empty array if none."""
    skills = F.split(F.lower(F.coalesce("skills", F.lit(""))), ",")
    return F.array_except(
        F.transform(skills, lambda skill: F.trim(skill)), F.array(F.lit(""))
    )
