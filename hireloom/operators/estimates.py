"""Approximate dashboard metrics over large histories, computed from bounded-size summaries."""

from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.expressions import constant
from hireloom.functions.hiring import is_hired, normalised_skills, format_month
from hireloom.sources.scratch import checkpointed

# 2^15 registers give a standard error of about 0.6%.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000
# Number of evenly spaced quantiles used to estimate a developer's percentile rank.
PERCENTILE_RANK_STEPS = 400


def approx_funnel_reach(transitions: DataFrame) -> DataFrame:
    """Estimate distinct candidates per stage for each month, each quarter and 'all'.

    The log is read once into a HyperLogLog sketch per month; longer periods merge the sketches.
    """
    monthly_sketches = transitions.groupBy(
        F.trunc("entered_date", "month").alias("month"), "stage_order"
    ).agg(
        F.count("*").alias("entries"),
        F.hll_sketch_agg("candidate_id", SKETCH_BITS).alias("ids"),
    )
    periods = F.array(
        format_month("month"), F.date_format("month", "yyyy-'Q'Q"), F.lit("all")
    )
    merged_sketch = F.hll_union_agg("ids")
    # An unmerged sketch's estimate depends on update order. Merging it with itself makes the
    # estimate depend only on the set of ids.
    estimate = F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period", "stage_order")
        .agg(F.sum("entries").alias("entries"), estimate.alias("approx_candidates"))
    )


def approx_hiring_time_percentiles(candidates: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of days to hire, per department and location."""
    percentiles = (50, 90, 99)
    days = F.percentile_approx(
        "time_in_pipeline_days", [rank / 100 for rank in percentiles], QUANTILE_ACCURACY
    )
    return (
        candidates.filter(is_hired() & F.isnotnull("time_in_pipeline_days"))
        .groupBy("department", "location")
        .agg(
            F.count("*").alias("hires"),
            *[
                days[index].alias(f"p{rank}_days")
                for index, rank in enumerate(percentiles)
            ],
        )
    )


def approx_common_skills(candidates: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the skills that account for at least ``min_share`` of all skill occurrences.

    Counts are partially aggregated before the shuffle. This takes one pass, whereas a sketch and a
    recount would take two. The counts are therefore exact, but callers shouldn't depend on that.
    """
    counts = checkpointed(
        candidates.select(F.explode(normalised_skills()).alias("skill"))
        .groupBy("skill")
        .agg(F.count("*").alias("approx_candidates"))
    )
    total_count = counts.agg(F.sum("approx_candidates")).scalar()
    return counts.filter(F.col("approx_candidates") >= total_count * min_share)


def _percent_below(column: str, quantiles: list[int]) -> Column:
    """Return the percentage of sorted ``quantiles`` below ``column``, using binary search."""
    boundaries = sorted(set(quantiles))

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            fraction_below = (
                bisect_right(quantiles, boundaries[low - 1]) / len(quantiles)
                if low
                else 0
            )
            return f"{100 * fraction_below}D"
        mid = (low + high) // 2
        return f"IF({column} > {boundaries[mid]}L, {build_search_sql(mid + 1, high)}, {build_search_sql(low, mid)})"

    return F.expr(build_search_sql(0, len(boundaries)))


def approx_developer_standing(profiles: DataFrame, repos: DataFrame) -> DataFrame:
    """Estimate each developer's percentile rank by stars and by followers, without a global sort.

    Repositories are deduplicated, keeping the latest star count.
    """
    stars = (
        repos.groupBy("username", "repo_name")
        .agg(F.max_by("stars", "id").alias("stars"))
        .groupBy("username")
        .agg(F.sum("stars").alias("total_stars"))
    )
    metrics = {"total_stars": "stars_percentile", "followers": "followers_percentile"}
    developers = checkpointed(
        profiles.join(stars, "username", "left").select("username", *metrics).fillna(0)
    )
    probabilities = [
        (step + 0.5) / PERCENTILE_RANK_STEPS for step in range(PERCENTILE_RANK_STEPS)
    ]
    ranks = constant(probabilities, "array<double>")
    quantiles = developers.agg(
        *[
            F.percentile_approx(metric, ranks, QUANTILE_ACCURACY).alias(metric)
            for metric in metrics
        ]
    ).first()
    return developers.withColumns(
        {
            name: _percent_below(metric, quantiles[metric] or [])
            for metric, name in metrics.items()
        }
    )
