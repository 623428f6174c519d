"""Developer sourcing: top developers per language, and supply versus applicants per location."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.hiring import is_hired, normalised_skills
from hireloom.functions.text import normalise_label
from hireloom.operators.keyed import top_per_group
from hireloom.operators.scoring import score_breakdown


def top_developers_by_language(
    profiles: DataFrame,
    repos: DataFrame,
    languages: DataFrame,
    as_of: date,
    top_n: int = 20,
) -> DataFrame:
    """Return the ``top_n`` highest-scoring developers for each main language (by bytes of code)."""
    developers = (
        score_breakdown(profiles, repos, languages, as_of)
        .filter(F.col("main_language_bytes") > 0)
        .withColumnsRenamed(
            {"main_language": "language", "main_language_bytes": "language_bytes"}
        )
    )
    order = [F.desc("overall_score"), F.desc("language_bytes"), "username"]
    return top_per_group(developers, ["language"], order, top_n).select(
        "language", "rank", "username", "overall_score", "language_bytes"
    )


def languages_written(languages: DataFrame) -> DataFrame:
    """Return distinct ``(username, language)`` pairs with code, normalised to match skill names."""
    nonempty = languages.filter(F.col("bytes") > 0)
    return nonempty.select(
        "username", normalise_label("language").alias("language")
    ).distinct()


def skill_supply_by_location(
    candidates: DataFrame, profiles: DataFrame, languages: DataFrame
) -> DataFrame:
    """Count the developers who use each language and the applicants who list it, per location."""
    location = normalise_label("location").alias("location")
    supply = (
        profiles.select("username", location)
        .filter(F.col("location") != "")
        .join(languages_written(languages), "username")
        .groupBy("location", "language")
        .agg(F.count("*").alias("developers"))
    )
    applicants = (
        candidates.select(
            location, F.explode(normalised_skills()).alias("language"), "current_stage"
        )
        .groupBy("location", "language")
        .agg(F.count("*").alias("applicants"), F.count_if(is_hired()).alias("hired"))
    )
    return supply.join(applicants, ["location", "language"], "left").fillna(0)
