"""Developer scores from 0 to 100: activity, language diversity and their weighted average.

Repositories and languages are aggregated per developer before being joined to the profiles.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Activity: (points per unit, maximum points) for repositories, stars and forks.
ACTIVITY_POINTS = {
    "repo_count": (2.0, 25),
    "total_stars": (0.5, 25),
    "total_forks": (1.0, 20),
}

# Recency: (maximum days since the last push, points), followed by the fallback values.
RECENCY_POINTS = ((30, 30), (90, 20), (365, 10))
STALE_PUSH_POINTS = 3
UNPARSEABLE_PUSH_POINTS = 5

# Diversity: points for the number of languages, and for how evenly the code is spread over them.
POINTS_PER_LANGUAGE = 5
MAX_LANGUAGE_POINTS = 40
EVENNESS_POINTS = 60

# Weights for the overall score.
ACTIVITY_WEIGHT = 0.6
DIVERSITY_WEIGHT = 0.4

SCORES = ("activity_score", "diversity_score", "overall_score")


def _round_half_even(score: Column) -> Column:
    """Round half to even, removing floating-point noise first so that ties are preserved."""
    return F.rint(F.rint(score * 1e9) / 1e9).cast("int")


def repo_rollup(profiles: DataFrame, repos: DataFrame) -> DataFrame:
    """Aggregate repository count, stars, forks and the maximum ``pushed_at`` string per profile."""
    totals = repos.groupBy("username").agg(
        F.count("*").alias("repo_count"),
        F.sum("stars").alias("total_stars"),
        F.sum("forks").alias("total_forks"),
        F.max("pushed_at").alias("last_push"),
    )
    return profiles.select("username").join(totals, "username", "left").fillna(0)


def recency_score(rollup: DataFrame, as_of: date) -> DataFrame:
    """Add ``recency_score`` based on the age of ``last_push``; future dates count as recent."""
    push_date = F.regexp_substr(
        "last_push", F.lit(r"\A(?!0000)\d{4}-\d\d-\d\d")
    ).try_cast("date")
    score = F.when(F.coalesce("last_push", F.lit("")) == "", 0)
    score = score.when(F.isnull("_age"), UNPARSEABLE_PUSH_POINTS)
    for max_age_days, points in RECENCY_POINTS:
        score = score.when(F.col("_age") <= max_age_days, points)
    return (
        rollup.withColumn("_age", F.datediff(F.lit(as_of), push_date))
        .withColumn("recency_score", score.otherwise(STALE_PUSH_POINTS))
        .drop("_age")
    )


def activity_score(profiles: DataFrame, repos: DataFrame, as_of: date) -> DataFrame:
    """Return each profile's ``activity_score`` with its repository totals and recency score."""
    points = F.col("recency_score") + sum(
        F.least(F.col(name) * weight, F.lit(cap))
        for name, (weight, cap) in ACTIVITY_POINTS.items()
    )
    rollup = recency_score(repo_rollup(profiles, repos), as_of)
    return rollup.withColumn("activity_score", _round_half_even(points))


def language_totals(languages: DataFrame) -> DataFrame:
    """Return the total bytes, share and rank of each language in a developer's code."""
    totals = languages.groupBy("username", "language").agg(
        F.zeroifnull(F.sum("bytes")).alias("total_bytes")
    )
    rank_window = Window.partitionBy("username").orderBy(
        F.desc("total_bytes"), "language"
    )
    user_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide("total_bytes", F.sum("total_bytes").over(user_window))
    return totals.withColumns(
        {
            "share": F.zeroifnull(share),
            "language_rank": F.row_number().over(rank_window),
        }
    )


def language_entropy(languages: DataFrame) -> DataFrame:
    """Return the language count, main language and entropy of each developer with language rows.

    A language with zero bytes is included in the count but contributes no entropy.
    """
    entropy_term = F.when(
        F.col("share") > 0, F.col("share") * F.log2("share")
    ).otherwise(0.0)
    by_user = language_totals(languages).groupBy("username")
    return by_user.agg(
        F.count("*").cast("int").alias("lang_count"),
        F.sum("total_bytes").alias("total_bytes"),
        F.min_by("language", "language_rank").alias("main_language"),
        F.max("total_bytes").alias("main_language_bytes"),
        F.abs(F.sum(entropy_term)).alias("entropy"),
    ).withColumn(
        "normalized_entropy",
        F.zeroifnull(F.try_divide("entropy", F.log2("lang_count"))),
    )


def diversity_score(developers: DataFrame, languages: DataFrame) -> DataFrame:
    """Add ``diversity_score`` and its input metrics; developers without code score 0."""
    count_points = F.least(
        F.col("lang_count") * POINTS_PER_LANGUAGE, F.lit(MAX_LANGUAGE_POINTS)
    )
    evenness_points = _round_half_even(F.col("normalized_entropy") * EVENNESS_POINTS)
    score = F.when(F.col("total_bytes") > 0, count_points + evenness_points).otherwise(
        0
    )
    language_stats = language_entropy(languages)
    return (
        developers.join(language_stats, "username", "left")
        .fillna(0, subset=language_stats.columns)
        .withColumn("diversity_score", score)
    )


def score_breakdown(
    profiles: DataFrame, repos: DataFrame, languages: DataFrame, as_of: date
) -> DataFrame:
    """Return all three scores and their input metrics for each profile."""
    score = (
        F.col("activity_score") * ACTIVITY_WEIGHT
        + F.col("diversity_score") * DIVERSITY_WEIGHT
    )
    component_scores = diversity_score(
        activity_score(profiles, repos, as_of), languages
    )
    return component_scores.withColumn("overall_score", _round_half_even(score))


def developer_scores(
    profiles: DataFrame, repos: DataFrame, languages: DataFrame, as_of: date
) -> DataFrame:
    """Build the scores table: one row per profile, with the run timestamp."""
    return score_breakdown(profiles, repos, languages, as_of).select(
        "username", *SCORES, F.localtimestamp().alias("computed_at")
    )
