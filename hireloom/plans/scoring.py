"""Jobs that score developers and explain their scores."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.conventions import DEFAULT_AS_OF
from hireloom.operators import crawl, scoring
from hireloom.operators.keyed import upsert_by_key, with_upsert_action
from hireloom.operators.ordering import with_global_rank
from hireloom.plans.crawl import ingest_developers
from hireloom.session import run_concurrently
from hireloom.sources.schemas import (
    DEVELOPER_TABLES,
    GITHUB_LANGUAGES,
    GITHUB_PROFILES,
    GITHUB_REPOS,
    GITHUB_SCORES,
    RESPONSE_TABLES,
)
from hireloom.sources.scratch import checkpointed, resolve_output_dir
from hireloom.sources.tables import (
    empty_table,
    read_table,
    read_tables,
    table_exists,
    write_table,
)

log = logging.getLogger(__name__)


def developer_activity(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each developer's activity score with the underlying totals and most recent push."""
    profiles, repos = read_tables(spark, data_dir, GITHUB_PROFILES, GITHUB_REPOS)
    return scoring.activity_score(profiles, repos, as_of)


def language_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each developer's code size by language, with each language's share and rank."""
    return scoring.language_totals(read_table(spark, data_dir, GITHUB_LANGUAGES))


def language_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each developer's diversity score with the underlying language count and entropy."""
    profiles, languages = read_tables(
        spark, data_dir, GITHUB_PROFILES, GITHUB_LANGUAGES
    )
    return scoring.diversity_score(profiles, languages).select(
        "username", "lang_count", "entropy", "normalized_entropy", "diversity_score"
    )


def score_developers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Score every stored developer, overwrite ``github_scores`` and return it.

    An empty profiles table likely indicates a failed crawl, so existing scores are left unchanged.
    """
    profiles, repos, languages = read_tables(spark, data_dir, *DEVELOPER_TABLES)
    if profiles.isEmpty():
        log.warning(
            "there are no profiles to score; the stored scores are left as they are"
        )
        return empty_table(spark, GITHUB_SCORES)
    scores = scoring.developer_scores(profiles, repos, languages, as_of)
    return write_table(scores, resolve_output_dir(spark, out_dir), GITHUB_SCORES)


def ingest_and_score_developers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest a crawl, score its developers and rank them by descending overall score.

    Scoring reads the ingested tables. If the job fails after ingestion, run ``score_developers`` on
    ``out_dir`` to resume without reparsing the responses.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    ingest_developers(spark, data_dir, out_dir)
    scores = score_developers(spark, out_dir, out_dir, as_of).drop("computed_at")
    ranked = with_global_rank(scores, [F.desc("overall_score"), "username"])
    return ranked.select(*scores.columns, "rank")


def rescore_refetched_developers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert scores for newly crawled developers into ``github_scores``; other rows are unchanged.

    If ``out_dir`` has no scores yet, the stored developers are scored first. ``computed_at`` is set
    to the run time for every fetched developer, even if their scores are unchanged. Returns the
    table with each row's previous overall score and upsert action (inserted, replaced or kept).
    """
    out_dir = resolve_output_dir(spark, out_dir)

    def read_or_initialize_scores() -> DataFrame:
        if table_exists(spark, out_dir, GITHUB_SCORES):
            return read_table(spark, out_dir, GITHUB_SCORES)
        scores = scoring.developer_scores(
            *read_tables(spark, data_dir, *DEVELOPER_TABLES), as_of
        )
        return write_table(scores, out_dir, GITHUB_SCORES)

    def score_crawled_developers() -> DataFrame:
        crawled_tables = crawl.ingest_developers(
            *read_tables(spark, data_dir, *RESPONSE_TABLES)
        )
        return checkpointed(scoring.developer_scores(*crawled_tables, as_of))

    existing, updates = run_concurrently(
        spark, read_or_initialize_scores, score_crawled_developers
    )
    merged = write_table(
        upsert_by_key(existing, updates, GITHUB_SCORES.key), out_dir, GITHUB_SCORES
    )
    previous = existing.select(
        "username", F.col("overall_score").alias("previous_overall_score")
    )
    result = with_upsert_action(
        merged.drop("computed_at"), previous, updates, GITHUB_SCORES.key
    )
    unchanged_score = F.when(F.col("action") == "kept", F.col("overall_score"))
    previous_score = F.coalesce("previous_overall_score", unchanged_score)
    return result.withColumn("previous_overall_score", previous_score)
