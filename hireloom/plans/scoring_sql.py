"""Developer scoring queries in DuckDB SQL."""

from hireloom.plans.crawl_sql import INGESTED_TABLES
from hireloom.plans.progress_sql import AS_OF


def _activity(profiles: str, repos: str) -> str:
    return rf"""
    WITH totals AS (
        SELECT username, count(repo_name) AS repo_count,
               coalesce(sum(stars), 0)::BIGINT AS total_stars,
               coalesce(sum(forks), 0)::BIGINT AS total_forks, max(pushed_at) AS last_push
        FROM {profiles} LEFT JOIN {repos} USING (username) GROUP BY 1
    ), aged AS (
        SELECT *, {AS_OF} - try_cast(regexp_extract(last_push, '^\d{{4}}-\d\d-\d\d') AS DATE) AS age
        FROM totals
    )
    SELECT * EXCLUDE (age),
           CASE WHEN coalesce(last_push, '') = '' THEN 0 WHEN age IS NULL THEN 5
                WHEN age > 365 THEN 3 WHEN age > 90 THEN 10 WHEN age > 30 THEN 20 ELSE 30
           END AS recency_score,
           round_even(least(2 * repo_count, 25) + least(total_stars / 2, 25)
                      + least(total_forks, 20) + recency_score, 0)::INT AS activity_score
    FROM aged
    """


def _language_totals(languages: str) -> str:
    return f"""
    SELECT *, coalesce(total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY username), 0), 0)
                  AS share,
           row_number() OVER (PARTITION BY username ORDER BY total_bytes DESC, language)::INT
               AS language_rank
    FROM (SELECT username, language, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
          FROM {languages} GROUP BY ALL)
    """


def diversity_sql(profiles: str, languages: str) -> str:
    return f"""
    SELECT * EXCLUDE (has_code),
           if(lang_count > 1, entropy / log2(greatest(lang_count, 2)), 0) AS normalized_entropy,
           if(has_code,
              least(5 * lang_count, 40) + round_even(round(60 * normalized_entropy, 9), 0),
              0)::INT AS diversity_score
    FROM (SELECT username, count(language)::INT AS lang_count, max(share) > 0 AS has_code,
                 coalesce(sum(share * log2(1 / nullif(share, 0))), 0) AS entropy
          FROM {profiles} LEFT JOIN ({_language_totals(languages)}) USING (username) GROUP BY 1)
    """


def _scores_sql(profiles: str, repos: str, languages: str) -> str:
    return f"""
    SELECT username, activity_score, diversity_score,
           (6 * activity_score + 4 * diversity_score + 5) // 10 AS overall_score
    FROM ({_activity(profiles, repos)}) JOIN ({diversity_sql(profiles, languages)}) USING (username)
    """


DEVELOPER_ACTIVITY = _activity("github_profiles", "github_repos")

LANGUAGE_TOTALS = _language_totals("github_languages")

LANGUAGE_DIVERSITY = diversity_sql("github_profiles", "github_languages")

DEVELOPER_SCORES = _scores_sql("github_profiles", "github_repos", "github_languages")

_CRAWLED_SCORES = f"WITH {INGESTED_TABLES} {_scores_sql('new_profiles', 'new_repos', 'new_languages')}"

RANKED_CRAWLED_SCORES = f"""
SELECT *, row_number() OVER (ORDER BY overall_score DESC, username) AS rank FROM ({_CRAWLED_SCORES})
"""

RESCORED_DEVELOPERS = f"""
WITH stored AS ({DEVELOPER_SCORES}), crawled AS ({_CRAWLED_SCORES})
SELECT crawled.*, stored.overall_score AS previous_overall_score,
       if(stored.username IS NULL, 'inserted', 'replaced') AS action
FROM crawled LEFT JOIN stored ON stored.username = crawled.username
UNION ALL
SELECT *, overall_score, 'kept' FROM stored ANTI JOIN crawled USING (username)
"""
