"""Transform raw API responses into developer profiles, repositories and languages.

A request may be retried many times, so the latest response with a valid body is used. It is
selected by aggregation, so a frequently polled account shuffles only one row per task.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.expressions import matching_labels
from hireloom.functions.numbers import round_one_decimal_exact
from hireloom.functions.payloads import (
    LANGUAGES_SCHEMA,
    LOGIN_SCHEMA,
    PROFILE_SCHEMA,
    REPO_NAMES_SCHEMA,
    REPO_PAGE_SCHEMA,
    parse_count_field,
    with_parsed_body,
)
from hireloom.operators.keyed import latest_per_key
from hireloom.operators.ordering import range_partition_and_sort, with_lag_and_lead
from hireloom.sources.schemas import GITHUB_PROFILES, GITHUB_REPOS
from hireloom.sources.scratch import checkpointed

# Crawl limits: up to 3 pages of 100 repositories, and languages for the 10 most recent.
PER_PAGE = 100
MAX_PAGES = 3
RECENT_REPOS = 10
DESCRIPTION_LENGTH = 200

OK = 200
RATE_LIMITED = 403
NOT_FOUND = 404
FETCH_ORDER = ("fetched_at", "fetch_id")
TRACKED_PROFILE_FIELDS = ("company", "location", "public_repos", "followers")


class DeveloperTables(NamedTuple):
    profiles: DataFrame
    repos: DataFrame
    languages: DataFrame


def _latest_body(condition: Column | bool = True) -> Column:
    """Aggregate to the latest valid body of the rows matching ``condition``, or null if none."""
    return F.max_by(
        "body", F.when(F.isnotnull("body") & condition, F.struct(*FETCH_ORDER))
    )


def _is_terminal_response() -> Column:
    """Check whether a response needs no retry: it has a valid body or a 404 status."""
    return F.isnotnull("body") | F.col("status").eqNullSafe(NOT_FOUND)


def profile_rows(parsed: DataFrame) -> DataFrame:
    """Extract profiles from responses with a login, adding ``requested`` and fetch metadata."""
    count_fields = ("public_repos", "followers", "following")
    return parsed.filter(F.isnotnull("body.login")).select(
        F.col("body.login").alias("username"),
        "body.name",
        "body.bio",
        *[parse_count_field(f"body.{field}").alias(field) for field in count_fields],
        "body.created_at",
        "body.location",
        "body.company",
        F.col("username").alias("requested"),
        *FETCH_ORDER,
    )


def parsed_profiles(profile_payloads: DataFrame) -> DataFrame:
    """Parse profile payloads into ``body``. Cache the result to avoid reparsing on each use."""
    return with_parsed_body(profile_payloads, PROFILE_SCHEMA).drop("payload")


def normalize_profiles(profile_payloads: DataFrame) -> DataFrame:
    """Return the latest profile per login, with the ``requested`` username and fetch metadata."""
    responses = profile_rows(parsed_profiles(profile_payloads))
    return latest_per_key(responses, ["username"], FETCH_ORDER)


def skipped_usernames(profile_payloads: DataFrame) -> DataFrame:
    """Return requested usernames that never yielded a profile, with the last attempt's status."""
    return (
        parsed_profiles(profile_payloads)
        .groupBy("username")
        .agg(
            F.max_by("status", F.struct(*FETCH_ORDER)).alias("last_status"),
            F.count("body.login").alias("profiles"),
        )
        .filter("profiles = 0")
        .drop("profiles")
    )


def _assemble_listings(
    repo_pages: DataFrame,
    body_schema: str,
    per_page: int,
    max_pages: int,
    transform_item: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Combine each username's pages into ``items``, listing pending pages in ``open_pages``.

    A page is included if all earlier pages are full, and is pending until it has a terminal
    response. ``transform_item`` is applied to each item before the pages are sorted and shuffled.
    """
    page_numbers = range(1, max_pages + 1)
    on_page = {number: F.col("page") == number for number in page_numbers}
    parsed = with_parsed_body(
        repo_pages.filter(F.col("page").between(1, max_pages)), body_schema
    )
    if transform_item:
        parsed = parsed.withColumn("body", F.transform("body", transform_item))
    pages = parsed.groupBy("username").agg(
        *[_latest_body(on_page[n]).alias(f"body_{n}") for n in page_numbers],
        *[
            F.bool_or(on_page[n] & _is_terminal_response()).alias(f"answered_{n}")
            for n in page_numbers
        ],
    )
    is_included = F.lit(True)
    bodies = []
    is_pending = {}
    for number in page_numbers:
        bodies.append(F.when(is_included, F.col(f"body_{number}")))
        is_pending[str(number)] = is_included & ~F.col(f"answered_{number}")
        is_included &= F.array_size(f"body_{number}") >= per_page
    return pages.select(
        "username",
        F.flatten(F.array_compact(F.array(*bodies))).alias("items"),
        matching_labels(is_pending).alias("open_pages"),
    )


def _is_non_fork_repo(item: Column) -> Column:
    return item["name"].isNotNull() & ~item["fork"].eqNullSafe(True)


def repo_listings(
    repo_pages: DataFrame, per_page: int = PER_PAGE, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Concatenate pages into ``(username, items)``, stopping at a gap or after a partial page.

    Descriptions are truncated. Forks and unnamed items become nulls, which still count towards a
    full page.
    """

    def prune_item(item: Column) -> Column:
        description = F.substring(
            F.coalesce(item["description"], F.lit("")), 1, DESCRIPTION_LENGTH
        )
        return F.when(
            _is_non_fork_repo(item), item.withField("description", description)
        )

    return _assemble_listings(
        repo_pages, REPO_PAGE_SCHEMA, per_page, max_pages, prune_item
    ).drop("open_pages")


def flatten_repo_pages(
    repo_pages: DataFrame, per_page: int = PER_PAGE, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Explode all items, including forks, to ``(username, position, repo)``, numbered from 1."""
    items = _assemble_listings(
        repo_pages, REPO_PAGE_SCHEMA, per_page, max_pages
    ).select("username", F.posexplode_outer("items").alias("position", "repo"))
    return items.filter(F.isnotnull("position")).withColumn(
        "position", F.col("position") + 1
    )


def _non_fork_repos() -> Column:
    """Filter ``items`` to repositories that have a name and aren't forks."""
    return F.filter("items", _is_non_fork_repo)


def normalize_repos(listings: DataFrame) -> DataFrame:
    """Return one row per non-fork repository, with its 1-based ``position`` after filtering."""
    owner_columns = [name for name in listings.columns if name != "items"]
    return listings.select(
        *owner_columns, F.posexplode(_non_fork_repos()).alias("index", "repo")
    ).select(
        *owner_columns,
        (F.col("index") + 1).alias("position"),
        F.col("repo.name").alias("repo_name"),
        "repo.description",
        "repo.language",
        parse_count_field("repo.stargazers_count").alias("stars"),
        parse_count_field("repo.forks_count").alias("forks"),
        parse_count_field("repo.open_issues_count").alias("open_issues"),
        parse_count_field("repo.size").alias("size_kb"),
        "repo.created_at",
        "repo.updated_at",
        "repo.pushed_at",
    )


def recent_repos(repos: DataFrame, limit: int = RECENT_REPOS) -> DataFrame:
    """Return each developer's first ``limit`` repositories; the API sorts by most recent update."""
    return repos.filter(F.col("position") <= limit)


def latest_language_responses(language_payloads: DataFrame) -> DataFrame:
    """Return each repository's latest language-to-bytes map as ``body``, with fetch metadata."""
    responses = with_parsed_body(language_payloads, LANGUAGES_SCHEMA).filter(
        F.isnotnull("body")
    )
    repo_key = ["username", "repo_name"]
    return latest_per_key(responses.drop("status", "payload"), repo_key, FETCH_ORDER)


def _language_rows(responses: DataFrame) -> DataFrame:
    total_bytes = F.aggregate(
        F.map_values("body"), F.lit(0.0), lambda acc, size: acc + size
    )
    percentage = F.col("bytes") * 100.0 / F.greatest("total", F.lit(1.0))
    return (
        responses.withColumn("total", total_bytes)
        .select(
            "username",
            "repo_name",
            "total",
            F.explode("body").alias("language", "bytes"),
        )
        .withColumn("percentage", round_one_decimal_exact(percentage))
        .drop("total")
    )


def repo_language_shares(language_payloads: DataFrame) -> DataFrame:
    """Return each language's byte count and percentage of total bytes per repository."""
    return _language_rows(latest_language_responses(language_payloads))


def ingest_developers(
    profile_payloads: DataFrame, repo_pages: DataFrame, language_payloads: DataFrame
) -> DeveloperTables:
    """Build the profile, repository and language tables from a crawl.

    Listings and languages are joined on the requested username, then keyed by the canonical login
    from the API, so a difference in case doesn't orphan a developer's repositories.
    """
    rename_map = {"username": "requested"}
    listings = repo_listings(repo_pages).withColumnsRenamed(rename_map)
    developers = checkpointed(
        normalize_profiles(profile_payloads).join(listings, "requested", "left")
    )
    repos = normalize_repos(developers.select("username", "requested", "items"))
    responses = latest_language_responses(language_payloads).withColumnsRenamed(
        rename_map
    )
    languages = _language_rows(
        recent_repos(repos).join(responses, ["requested", "repo_name"])
    )
    # A listing is exploded within one task, so these ids increase in listing order.
    row_id = F.monotonically_increasing_id()
    return DeveloperTables(
        developers.select(*GITHUB_PROFILES.columns),
        repos.drop("requested", "position").withColumn("id", row_id),
        languages.withColumn("id", row_id),
    )


def ingest_summary(tables: DeveloperTables) -> DataFrame:
    """Return each developer's reported profile counts alongside the ingested row counts."""
    summary = tables.profiles.select("username", "public_repos", "followers")
    for name, df in {
        "repos_saved": tables.repos,
        "language_entries": tables.languages,
    }.items():
        counts = df.groupBy("username").agg(F.count("*").alias(name))
        summary = summary.join(counts, "username", "left").fillna({name: 0})
    return summary


def replace_rows_for_logins(
    existing: DataFrame, incoming: DataFrame, logins: DataFrame
) -> DataFrame:
    """Replace all ``existing`` rows for ``logins`` with ``incoming`` rows, assigning new ids."""
    retained = existing.join(logins, "username", "left_anti")
    if "id" in existing.columns:
        next_id = F.zeroifnull(existing.agg(F.max("id")).scalar()) + 1
        incoming = incoming.withColumn("id", F.col("id") + next_id)
    return retained.unionByName(incoming)


def repo_changes(
    repos_before: DataFrame, merged: DeveloperTables, logins: DataFrame
) -> DataFrame:
    """Compare row counts and stars per repository before and after merging the ``logins`` crawl."""
    repo_key = list(GITHUB_REPOS.key)
    stats_before, stats_after = (
        df.groupBy(*repo_key).agg(
            F.count("*").alias(f"rows_{suffix}"),
            F.max("stars").alias(f"stars_{suffix}"),
        )
        for suffix, df in (("before", repos_before), ("after", merged.repos))
    )
    language_bytes = merged.languages.groupBy(*repo_key).agg(
        F.sum("bytes").alias("language_bytes")
    )
    action = (
        F.when(F.isnull("fetched"), "kept")
        .when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_after") == 0, "removed")
        .otherwise("replaced")
    )
    count_columns = ["rows_before", "rows_after"]
    return (
        stats_before.join(stats_after, repo_key, "full")
        .join(language_bytes, repo_key, "left")
        .join(logins.withColumn("fetched", F.lit(True)), "username", "left")
        .fillna(0, [*count_columns, "language_bytes"])
        .withColumn("action", action)
        .select(
            *repo_key,
            "action",
            *count_columns,
            "stars_before",
            "stars_after",
            "language_bytes",
        )
    )


def pending_fetches(
    profile_payloads: DataFrame, repo_pages: DataFrame, language_payloads: DataFrame
) -> DataFrame:
    """Return ``(username, kind, target)`` for each required request with no terminal response."""
    users = (
        with_parsed_body(profile_payloads, LOGIN_SCHEMA)
        .groupBy("username")
        .agg(
            F.bool_or(_is_terminal_response()).alias("answered"),
            _latest_body()["login"].isNotNull().alias("exists"),
        )
        .join(
            _assemble_listings(repo_pages, REPO_NAMES_SCHEMA, PER_PAGE, MAX_PAGES),
            "username",
            "left",
        )
    )
    recent_names = F.array_distinct(F.slice(_non_fork_repos(), 1, RECENT_REPOS)["name"])
    targets_by_kind = F.create_map(
        F.lit("profile"),
        F.when(~F.col("answered"), F.array(F.lit(""))),
        F.lit("page"),
        F.when(F.col("exists"), F.coalesce("open_pages", F.array(F.lit("1")))),
        F.lit("languages"),
        F.when(F.col("exists"), recent_names),
    )
    required_requests = users.select(
        "username", F.explode(targets_by_kind).alias("kind", "targets")
    ).select("username", "kind", F.explode("targets").alias("target"))
    language_requests = (
        with_parsed_body(language_payloads, LANGUAGES_SCHEMA)
        .groupBy("username", F.col("repo_name").alias("target"))
        .agg(F.bool_or(_is_terminal_response()).alias("answered"))
    )
    return (
        required_requests.join(language_requests, ["username", "target"], "left")
        .filter((F.col("kind") != "languages") | ~F.col("answered").eqNullSafe(True))
        .select("username", "kind", "target")
    )


def profile_history(
    profile_payloads: DataFrame, tracked_fields: Sequence[str] = TRACKED_PROFILE_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 profile history, with a new version when ``tracked_fields`` change."""
    responses = profile_rows(parsed_profiles(profile_payloads))
    timeline = range_partition_and_sort(
        responses.select("username", *FETCH_ORDER, *tracked_fields).distinct(),
        ["username", *FETCH_ORDER],
    )
    changes = (
        with_lag_and_lead(timeline, "username", tracked_fields)
        .filter(~F.col("previous").eqNullSafe(F.struct(*tracked_fields)))
        .select(*timeline.columns)
    )
    return with_lag_and_lead(checkpointed(changes), "username", ["fetched_at"]).select(
        "username",
        F.col("position").cast("int").alias("version"),
        *tracked_fields,
        F.col("fetched_at").alias("valid_from"),
        F.col("following.fetched_at").alias("valid_to"),
    )
