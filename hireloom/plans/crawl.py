"""Jobs that process the raw API responses from a developer crawl."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators import crawl
from hireloom.operators.joins import broadcast_if_small
from hireloom.operators.keyed import upsert_by_key
from hireloom.session import run_concurrently
from hireloom.sources.schemas import (
    DEVELOPER_TABLES,
    GITHUB_LANGUAGES,
    GITHUB_PROFILES,
    GITHUB_REPOS,
    LANGUAGE_PAYLOADS,
    PENDING_FETCHES,
    PROFILE_PAYLOADS,
    REPO_PAGES,
    RESPONSE_TABLES,
    SKIPPED_USERNAMES,
)
from hireloom.sources.scratch import cached, checkpointed, resolve_output_dir
from hireloom.sources.tables import (
    read_table,
    read_tables,
    writable_snapshot,
    write_table,
)

log = logging.getLogger(__name__)


def normalize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse profile responses, keeping the latest profile for each login."""
    profiles = crawl.normalize_profiles(read_table(spark, data_dir, PROFILE_PAYLOADS))
    return profiles.select(*GITHUB_PROFILES.columns)


def flatten_repo_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten repository pages into one row per raw item, including forks and unnamed items."""
    items = crawl.flatten_repo_pages(read_table(spark, data_dir, REPO_PAGES))
    return items.select(
        "username", "position", "repo.name", "repo.fork", "repo.updated_at"
    )


def normalize_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pages into repository rows, flagging the ten per user whose languages are indexed."""
    repos = crawl.normalize_repos(
        crawl.repo_listings(read_table(spark, data_dir, REPO_PAGES))
    )
    return repos.withColumn("is_recent", F.col("position") <= crawl.RECENT_REPOS)


def recent_repos(
    spark: SparkSession, data_dir: str, count: int = crawl.RECENT_REPOS
) -> DataFrame:
    """List each crawled developer's most recently updated repositories."""
    recent = crawl.recent_repos(normalize_repos(spark, data_dir), count)
    return recent.select("username", "position", "repo_name", "language", "updated_at")


def repo_language_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse language responses into byte counts and percentages per repository and language."""
    return crawl.repo_language_shares(read_table(spark, data_dir, LANGUAGE_PAYLOADS))


def _report_skipped(profile_payloads: DataFrame, out_dir: str) -> None:
    skipped = write_table(
        crawl.skipped_usernames(profile_payloads), out_dir, SKIPPED_USERNAMES
    )
    log.info(
        "%d usernames have no profile; see %s", skipped.count(), SKIPPED_USERNAMES.name
    )


def ingest_developers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the profile, repository and language tables from a crawl's responses.

    Usernames without a profile are written to ``skipped_usernames``. Every table is overwritten, so
    an interrupted job is safe to rerun. Returns an ingestion summary for each developer.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    profile_payloads, repo_pages, language_payloads = read_tables(
        spark, data_dir, *RESPONSE_TABLES
    )
    with cached(crawl.parsed_profiles(profile_payloads)):
        fetched = crawl.ingest_developers(
            profile_payloads, repo_pages, language_payloads
        )
        *written, _ = run_concurrently(
            spark,
            lambda: write_table(fetched.profiles, out_dir, GITHUB_PROFILES),
            lambda: write_table(fetched.repos, out_dir, GITHUB_REPOS),
            lambda: write_table(fetched.languages, out_dir, GITHUB_LANGUAGES),
            lambda: _report_skipped(profile_payloads, out_dir),
        )
    return crawl.ingest_summary(crawl.DeveloperTables(*written))


def upsert_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert crawled profiles into the stored table, replacing matched rows in full.

    No profiles are deleted. The first run copies them from ``data_dir``. Returns the updated table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    snapshot, fetched = run_concurrently(
        spark,
        lambda: writable_snapshot(spark, data_dir, out_dir, GITHUB_PROFILES),
        lambda: checkpointed(normalize_profiles(spark, data_dir)),
    )
    return snapshot.replace(
        upsert_by_key(snapshot.read(), fetched, GITHUB_PROFILES.key)
    )


def merge_developer_crawl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a newer crawl into the three stored developer tables.

    A fetched developer's rows replace all existing rows for that login. The first run copies the
    tables from ``data_dir``. Every table is overwritten, so an interrupted job is safe to rerun.
    Returns each repository's change status: added, removed, replaced or kept.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    *snapshots, fetched = run_concurrently(
        spark,
        *[
            partial(writable_snapshot, spark, data_dir, out_dir, table)
            for table in DEVELOPER_TABLES
        ],
        lambda: crawl.ingest_developers(
            *read_tables(spark, data_dir, *RESPONSE_TABLES)
        ),
    )
    logins = broadcast_if_small(fetched.profiles.select("username"))
    stored = [snapshot.read() for snapshot in snapshots]
    write_tasks = [
        partial(
            snapshot.replace, crawl.replace_rows_for_logins(existing, updates, logins)
        )
        for snapshot, existing, updates in zip(snapshots, stored, fetched)
    ]
    merged = crawl.DeveloperTables(*run_concurrently(spark, *write_tasks))
    return crawl.repo_changes(crawl.DeveloperTables(*stored).repos, merged, logins)


def pending_fetches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the requests needed to resume an interrupted crawl to ``pending_fetches``."""
    pending = crawl.pending_fetches(*read_tables(spark, data_dir, *RESPONSE_TABLES))
    return write_table(pending, resolve_output_dir(spark, out_dir), PENDING_FETCHES)


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each profile's company, location, repo count and followers."""
    return crawl.profile_history(read_table(spark, data_dir, PROFILE_PAYLOADS))
