"""Live tables for a running crawl, updated as responses arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.payloads import (
    LANGUAGES_SCHEMA,
    LOGIN_SCHEMA,
    PROFILE_SCHEMA,
    REPO_NAMES_SCHEMA,
    with_parsed_body,
)
from hireloom.operators import crawl, scoring
from hireloom.operators.keyed import union_all, upsert_by_key
from hireloom.session import run_concurrently
from hireloom.sources.schemas import (
    GITHUB_PROFILES,
    LANGUAGE_PAYLOADS,
    PROFILE_PAYLOADS,
    REPO_PAGES,
    Table,
)
from hireloom.sources.scratch import resolve_output_dir
from hireloom.streaming.live_table import LiveTable
from hireloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    read_stream,
    run_batches,
)

LIVE_PROFILES = Table(
    "live_profiles",
    f"{GITHUB_PROFILES.ddl}, fetched_at timestamp_ntz, fetch_id bigint",
    key=("username",),
)
UNUSABLE_PROFILE_PAYLOADS = Table(
    "live_unusable_profile_payloads", PROFILE_PAYLOADS.ddl, key=("fetch_id",)
)
REPO_LANGUAGES = Table(
    "live_repo_languages",
    "username string, repo_name string, body map<string,bigint>",
    key=("username", "repo_name"),
)
DIVERSITY_SCORES = Table(
    "live_diversity_scores",
    "username string, lang_count int, total_bytes bigint, diversity_score int",
    key=("username",),
)
FETCH_HEALTH = Table(
    "live_fetch_health",
    "endpoint string, hour_start timestamp_ntz, attempts bigint, usable bigint, timeouts bigint, "
    "rate_limited bigint, not_found bigint, other_failures bigint",
    key=("endpoint", "hour_start"),
)

_OUTCOMES = ("usable", "timeouts", "rate_limited", "not_found", "other_failures")
_ENDPOINTS = {
    "profile": (PROFILE_PAYLOADS, LOGIN_SCHEMA),
    "repos": (REPO_PAGES, REPO_NAMES_SCHEMA),
    "languages": (LANGUAGE_PAYLOADS, LANGUAGES_SCHEMA),
}


def stream_profile_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each developer's latest profile, ignoring stale responses that arrive late.

    The state store holds the latest response per login, so batches need no target table lookup.
    Responses without a profile are quarantined unchanged in a separate table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    profiles = LiveTable(spark, out_dir, LIVE_PROFILES)
    quarantine = LiveTable(spark, out_dir, UNUSABLE_PROFILE_PAYLOADS)

    def upsert_profiles(batch_df: DataFrame, batch_id: int) -> None:
        valid, invalid = (
            batch_df.filter(predicate("login")).select("response.*")
            for predicate in (F.isnotnull, F.isnull)
        )
        run_concurrently(
            spark,
            lambda: profiles.upsert(
                crawl.profile_rows(with_parsed_body(valid, PROFILE_SCHEMA)), batch_id
            ),
            lambda: quarantine.upsert(invalid, batch_id),
        )

    responses = with_parsed_body(
        read_stream(spark, data_dir, PROFILE_PAYLOADS, out_dir, pace), LOGIN_SCHEMA
    )
    login = F.col("body.login")
    response = F.struct(*PROFILE_PAYLOADS.columns)
    latest_responses = responses.groupBy(
        login.alias("login"),
        F.when(login.isNull(), F.col("fetch_id")).alias("failed_fetch"),
    ).agg(F.max_by(response, F.struct(*crawl.FETCH_ORDER)).alias("response"))
    run_batches(latest_responses, upsert_profiles, out_dir, LIVE_PROFILES, pace)
    return profiles.read().drop("fetch_id")


def stream_diversity_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each developer's diversity score as language responses arrive.

    The state store holds the latest response per repository. Each batch upserts the changed
    repositories and recomputes scores only for their owners.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    scores = LiveTable(spark, out_dir, DIVERSITY_SCORES)
    repos = LiveTable(spark, out_dir, REPO_LANGUAGES, ranged_by="username")

    def update_scores(batch_df: DataFrame, batch_id: int) -> None:
        owners = batch_df.select("username").distinct()
        owner_repos = upsert_by_key(
            repos.read(batch_id, keys=owners), batch_df, REPO_LANGUAGES.key
        )
        languages = owner_repos.select(
            "username", F.explode("body").alias("language", "bytes")
        )
        run_concurrently(
            spark,
            lambda: repos.upsert(batch_df, batch_id),
            lambda: scores.upsert(scoring.diversity_score(owners, languages), batch_id),
        )

    responses = read_stream(spark, data_dir, LANGUAGE_PAYLOADS, out_dir, pace)
    latest_responses = (
        with_parsed_body(responses, LANGUAGES_SCHEMA)
        .filter(F.isnotnull("body"))
        .groupBy(*REPO_LANGUAGES.key)
        .agg(F.max_by("body", F.struct(*crawl.FETCH_ORDER)).alias("body"))
    )
    run_batches(latest_responses, update_scores, out_dir, DIVERSITY_SCORES, pace)
    return scores.read()


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly request outcome counts per endpoint, deduplicating redelivered responses."""
    out_dir = resolve_output_dir(spark, out_dir)
    health = LiveTable(spark, out_dir, FETCH_HEALTH)

    def update_outcome_counts(batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.select(
            *FETCH_HEALTH.key,
            F.lit(1).alias("attempts"),
            *[(F.col("outcome") == name).cast("int").alias(name) for name in _OUTCOMES],
        )
        health.replace(health.plus(deltas, batch_id), batch_id)

    status = F.col("status")
    outcome = (
        F.when(status.isNull(), "timeouts")
        .when(status == crawl.RATE_LIMITED, "rate_limited")
        .when(status == crawl.NOT_FOUND, "not_found")
        .when((status == crawl.OK) & F.isnotnull("body"), "usable")
        .otherwise("other_failures")
    )
    # Avoid date_trunc: it converts via the session time zone, where DST can skip an hour.
    midnight = F.to_date("fetched_at").cast("timestamp_ntz")
    hour_start = F.timestamp_add("HOUR", F.hour("fetched_at"), midnight)
    endpoint_streams = (
        with_parsed_body(
            read_stream(spark, data_dir, table, out_dir, pace), body_schema
        ).select(
            F.lit(endpoint).alias("endpoint"),
            "fetch_id",
            hour_start.alias("hour_start"),
            outcome.alias("outcome"),
        )
        for endpoint, (table, body_schema) in _ENDPOINTS.items()
    )
    attempts = deduplicate_stream(union_all(endpoint_streams))
    run_batches(attempts, update_outcome_counts, out_dir, FETCH_HEALTH, pace)
    return health.read()
