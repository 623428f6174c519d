"""Join resumes to candidates on the email address extracted from the resume text.

An agency's email address can be shared by a large fraction of candidates, which skews the join key.
Operators that only need counts pre-aggregate by mailbox; row-level operators use a salted join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.contacts import (
    first_email,
    extract_profile_login,
    normalise_email,
)
from hireloom.functions.expressions import with_pushdown_barrier
from hireloom.functions.hiring import is_hired
from hireloom.functions.numbers import rounded_percent
from hireloom.operators.joins import salted_left_join
from hireloom.operators.keyed import latest_per_key
from hireloom.operators.scoring import repo_rollup
from hireloom.operators.screening import match_score, filter_readable_resumes
from hireloom.sources.scratch import checkpointed
from hireloom.sources.taxonomy import Skill


def with_mailbox(resumes: DataFrame) -> DataFrame:
    """Return readable resumes with their first email, lowercased, as the ``mailbox`` join key."""
    return filter_readable_resumes(resumes).withColumn(
        "mailbox", with_pushdown_barrier(F.lower(first_email("text")))
    )


def latest_per_mailbox(resumes: DataFrame, *columns: str) -> DataFrame:
    """Return ``(mailbox, file, *columns)`` for the latest resume from each ``mailbox``."""
    with_email = resumes.filter(F.isnotnull("mailbox")).select(
        "mailbox", "received_at", "file", *columns
    )
    return latest_per_key(with_email, ["mailbox"], ["received_at", "file"]).drop(
        "received_at"
    )


def outcomes_per_mailbox(candidates: DataFrame) -> DataFrame:
    """Count candidates and hires per mailbox."""
    return candidates.groupBy(normalise_email("email").alias("mailbox")).agg(
        F.count("*").alias("candidates"), F.count_if(is_hired()).alias("hired")
    )


def _outcomes_by_score(
    candidates: DataFrame,
    resumes: DataFrame,
    skills: Sequence[Skill],
    group_expr: Column,
) -> DataFrame:
    """Count candidates and hires, grouped by an expression on the latest ``match_score``."""
    scores = latest_per_mailbox(
        match_score(with_mailbox(resumes), skills), "match_score"
    )
    return (
        outcomes_per_mailbox(candidates)
        .join(scores, "mailbox")
        .groupBy(group_expr)
        .agg(F.sum("candidates").alias("candidates"), F.sum("hired").alias("hired"))
    )


def match_score_vs_outcome(
    candidates: DataFrame,
    resumes: DataFrame,
    skills: Sequence[Skill],
    band_width: int = 10,
) -> DataFrame:
    """Compute the hire rate per score band, using each candidate's latest resume."""
    band = F.col("match_score") - F.col("match_score") % band_width
    bands = _outcomes_by_score(candidates, resumes, skills, band.alias("score_band"))
    return bands.withColumn("hire_rate_pct", rounded_percent("hired", "candidates"))


def screening_cutoff_curve(
    candidates: DataFrame,
    resumes: DataFrame,
    skills: Sequence[Skill],
    step_percent: int = 5,
) -> DataFrame:
    """Compute the share of candidates and hires that would pass each match percentage cutoff."""
    max_score = max(sum(skill.weight for skill in skills), 1)
    steps = F.floor(F.col("match_score") * 100.0 / (max_score * step_percent)).cast(
        "int"
    )
    bands = checkpointed(
        _outcomes_by_score(candidates, resumes, skills, steps.alias("steps"))
    )
    cutoffs_met = F.sequence(
        F.lit(0), F.col("steps") * step_percent, F.lit(step_percent)
    )

    def percent_of_total(name: str) -> Column:
        return rounded_percent(name, bands.agg(F.sum(name)).scalar())

    return (
        bands.withColumn("cutoff_pct", F.explode(cutoffs_met))
        .groupBy("cutoff_pct")
        .agg(F.sum("candidates").alias("candidates"), F.sum("hired").alias("hired"))
        .withColumns(
            {
                "candidates_kept_pct": percent_of_total("candidates"),
                "hires_kept_pct": percent_of_total("hired"),
            }
        )
    )


def candidate_dossier(
    candidates: DataFrame,
    resumes: DataFrame,
    skills: Sequence[Skill],
    profiles: DataFrame,
    repos: DataFrame,
) -> DataFrame:
    """Enrich each candidate with their latest resume's score and linked developer profile."""
    with_login = with_mailbox(resumes).withColumn(
        "login", F.lower(extract_profile_login("text"))
    )
    latest = checkpointed(
        latest_per_mailbox(match_score(with_login, skills), "match_score", "login")
    )
    unique_profiles = profiles.groupBy(F.lower("username")).agg(
        F.min("username").alias("username")
    )
    developers = repo_rollup(unique_profiles, repos).select(
        F.lower("username").alias("login"), "username", "repo_count", "total_stars"
    )
    enriched_resumes = salted_left_join(latest, developers, "login", spread_by="file")
    keyed_candidates = candidates.select(
        "id", "current_stage", normalise_email("email").alias("mailbox")
    )
    return salted_left_join(
        keyed_candidates, enriched_resumes, "mailbox", spread_by="id"
    ).drop("mailbox", "login")
