"""Hiring funnel reports, each sorted in its published order.

Labels are not normalised, so a misspelt department appears as a separate row.

Candidate reports sum additive counters, and stage reports use per-candidate stage aggregates. Both
can be precomputed, so all reports together need one pass over the history and two over the
candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.conventions import HIRED, OFFERED
from hireloom.functions.hiring import (
    applied_month,
    is_hired,
    format_month,
    quality_tier,
)
from hireloom.functions.numbers import round_one_decimal, rounded_percent
from hireloom.session import run_concurrently
from hireloom.sources.scratch import checkpointed

_DIMENSIONS = ("department", "source", "current_stage", "quality_tier", "month")
_COUNTERS = ("applicants", "rating", "with_rating", "days", "with_days")


def _to_counter_rows(candidates: DataFrame) -> DataFrame:
    """Add dimension and counter columns to candidates. No-op if the counters already exist."""
    if set(candidates.columns).issuperset(_COUNTERS):
        return candidates
    days = F.col("time_in_pipeline_days")
    return candidates.withColumns(
        {
            "quality_tier": quality_tier(),
            "month": applied_month(),
            "applicants": F.lit(1),
            "rating": F.col("quality_score"),
            "with_rating": F.isnotnull("quality_score").cast("int"),
            "with_days": days.isNotNull().cast("int"),
            **dict.fromkeys(("days", "fewest_days", "most_days"), days),
        }
    )


def _aggregate_counters(candidates: DataFrame) -> DataFrame:
    min_max = F.min("fewest_days").alias("fewest_days"), F.max("most_days").alias(
        "most_days"
    )
    sums = [F.sum(counter).alias(counter) for counter in _COUNTERS]
    return _to_counter_rows(candidates).groupBy(*_DIMENSIONS).agg(*sums, *min_max)


def _count_applicants(condition: Column | bool = True) -> Column:
    return F.zeroifnull(F.sum(F.when(F.lit(condition), F.col("applicants"))))


def _mean(counter: str, condition: Column | bool = True) -> Column:
    total, count = (
        F.sum(F.when(F.lit(condition), F.col(c))) for c in (counter, f"with_{counter}")
    )
    return round_one_decimal(F.try_divide(total, count))


def _aggregate_stage_entries(transitions: DataFrame) -> DataFrame:
    """Aggregate entry counts and epoch-day statistics per candidate, stage order and stage name."""
    epoch_day = F.unix_date("entered_date")
    return transitions.groupBy("candidate_id", "stage_order", "stage_name").agg(
        F.count("*").alias("entries"),
        F.sum(epoch_day).alias("day_sum"),
        F.min(epoch_day).alias("first_day"),
        F.max(epoch_day).alias("last_day"),
    )


def _stages_reached(transitions: DataFrame) -> DataFrame:
    """Deduplicate transitions to one row per candidate and stage name."""
    return transitions.groupBy("candidate_id", "stage_name").agg(
        F.min("stage_order").alias("stage_order")
    )


def funnel_conversion(candidates: DataFrame, transitions: DataFrame) -> DataFrame:
    """Count the candidates who entered each stage, with their percentage of all applicants."""
    applicants = _to_counter_rows(candidates).agg(_count_applicants()).scalar()
    return (
        _stages_reached(transitions)
        .groupBy("stage_name")
        .agg(
            F.count("*").alias("candidates_at_stage"),
            F.min("stage_order").alias("stage_order"),
        )
        .withColumn("pct_of_total", rounded_percent("candidates_at_stage", applicants))
        .orderBy("stage_order", "stage_name")
        .drop("stage_order")
    )


def time_to_hire(candidates: DataFrame) -> DataFrame:
    """Report days from application to hire for each department with hires, slowest first."""
    return (
        _to_counter_rows(candidates)
        .filter(is_hired())
        .groupBy("department")
        .agg(
            _count_applicants().alias("hired_count"),
            _mean("days").alias("avg_days_to_hire"),
            F.min("fewest_days").alias("fastest_hire"),
            F.max("most_days").alias("slowest_hire"),
        )
        .orderBy(F.desc_nulls_last("avg_days_to_hire"), "department")
    )


def source_roi(candidates: DataFrame) -> DataFrame:
    """Report volume, hire rate and candidate quality per source, highest conversion first."""
    applicants = _count_applicants()
    hires = _count_applicants(is_hired())
    return (
        _to_counter_rows(candidates)
        .groupBy("source")
        .agg(
            applicants.alias("total_applicants"),
            hires.alias("total_hired"),
            rounded_percent(hires, applicants).alias("hire_conversion_pct"),
            _mean("rating").alias("avg_quality_score"),
            _mean("rating", is_hired()).alias("avg_hired_quality"),
        )
        .orderBy(F.desc("hire_conversion_pct"), "source")
    )


def stage_bottlenecks(transitions: DataFrame) -> DataFrame:
    """Report days between stages, over all pairs of a candidate's entries in consecutive stages.

    The pairs are never materialised. Given n1 entries whose epoch days sum to s1 in one stage, and
    n2 and s2 in the next, there are n1 * n2 pairs totalling n1 * s2 - n2 * s1 days. After
    aggregation, a candidate with millions of entries therefore costs no more than any other.
    """
    return _days_between_stages(_aggregate_stage_entries(transitions))


def _days_between_stages(stage_stats: DataFrame) -> DataFrame:
    # The window frame has one row per stage name logged for the candidate's next stage order.
    next_stage_window = (
        Window.partitionBy("candidate_id")
        .orderBy(F.col("stage_order").cast("bigint"))
        .rangeBetween(1, 1)
    )
    next_stages = F.collect_list(
        F.struct("stage_name", "entries", "day_sum", "last_day")
    )
    stage_pairs = stage_stats.withColumn("onward", next_stages.over(next_stage_window))
    stage_pairs = stage_pairs.withColumn("to", F.explode("onward"))

    def multiply_as_decimal(day_sum: str, entries: str) -> Column:
        return F.col(day_sum).cast("decimal(19,0)") * F.col(entries)

    pair_count = F.sum(F.col("entries") * F.col("to.entries"))
    total_days = F.sum(
        multiply_as_decimal("to.day_sum", "entries")
        - multiply_as_decimal("day_sum", "to.entries")
    )
    return (
        stage_pairs.groupBy(
            F.col("stage_name").alias("from_stage"),
            F.col("to.stage_name").alias("to_stage"),
        )
        .agg(
            pair_count.alias("transitions"),
            round_one_decimal(total_days.cast("double") / pair_count).alias(
                "avg_days_in_stage"
            ),
            F.max(F.col("to.last_day") - F.col("first_day")).alias("max_days_in_stage"),
            F.min("stage_order").alias("stage_order"),
        )
        .orderBy("stage_order", "from_stage", "to_stage")
        .drop("stage_order")
    )


def offer_acceptance(candidates: DataFrame) -> DataFrame:
    """Report each department's offer acceptance rate, or null if it made no offers."""
    offers = _count_applicants(F.col("current_stage").isin(OFFERED, HIRED))
    hires = _count_applicants(is_hired())
    return (
        _to_counter_rows(candidates)
        .groupBy("department")
        .agg(
            offers.alias("total_offered"),
            hires.alias("total_accepted"),
            rounded_percent(hires, offers).alias("acceptance_rate_pct"),
        )
        .orderBy(F.desc_nulls_last("acceptance_rate_pct"), "department")
    )


def quality_vs_outcome(candidates: DataFrame) -> DataFrame:
    """Report hire rate and average days in the pipeline per recruiter-rated quality tier."""
    applicants = _count_applicants()
    hires = _count_applicants(is_hired())
    return (
        _to_counter_rows(candidates)
        .groupBy("quality_tier")
        .agg(
            applicants.alias("total_candidates"),
            hires.alias("hired"),
            rounded_percent(hires, applicants).alias("hire_rate_pct"),
            _mean("days").alias("avg_pipeline_days"),
        )
        .orderBy("quality_tier")
    )


def department_stage_heatmap(
    candidates: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Count the candidates who entered each stage per department. Zero counts are omitted."""
    departments = candidates.select(F.col("id").alias("candidate_id"), "department")
    return (
        _stages_reached(transitions)
        .join(departments, "candidate_id")
        .groupBy("department", "stage_name")
        .agg(
            F.count("*").alias("candidate_count"),
            F.min("stage_order").alias("stage_order"),
        )
        .orderBy("department", "stage_order", "stage_name")
        .drop("stage_order")
    )


def monthly_trend(candidates: DataFrame) -> DataFrame:
    """Report applications, hires and mean rating, all attributed to the month of application."""
    return (
        _to_counter_rows(candidates)
        .groupBy("month")
        .agg(
            _count_applicants().alias("applications"),
            _count_applicants(is_hired()).alias("hires"),
            _mean("rating").alias("avg_quality"),
        )
        .withColumn("month", format_month("month"))
        .orderBy("month")
    )


def stage_distribution(candidates: DataFrame) -> DataFrame:
    """Count candidates by current stage, highest count first."""
    return (
        candidates.groupBy("current_stage")
        .agg(F.count("*").alias("candidates"))
        .orderBy(F.desc("candidates"), "current_stage")
    )


def funnel_reports(
    candidates: DataFrame, transitions: DataFrame
) -> dict[str, DataFrame]:
    """Build the eight published reports, keyed by output file name."""
    counters, stage_stats = run_concurrently(
        candidates.sparkSession,
        lambda: checkpointed(_aggregate_counters(candidates)),
        lambda: checkpointed(_aggregate_stage_entries(transitions)),
    )
    return {
        "01_funnel_conversion_rates": funnel_conversion(counters, stage_stats),
        "02_avg_time_to_hire_by_department": time_to_hire(counters),
        "03_source_roi_analysis": source_roi(counters),
        "04_stage_bottleneck_duration": _days_between_stages(stage_stats),
        "05_offer_acceptance_rate_by_dept": offer_acceptance(counters),
        "06_quality_score_vs_outcome": quality_vs_outcome(counters),
        "07_department_stage_heatmap": department_stage_heatmap(
            candidates, stage_stats
        ),
        "08_monthly_application_trend": monthly_trend(counters),
    }
