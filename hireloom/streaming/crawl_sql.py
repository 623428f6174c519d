"""DuckDB SQL for the expected contents of the live crawl tables after all responses arrive."""

from hireloom.plans.crawl_sql import (
    LATEST_PROFILES,
    REPO_LANGUAGE_SHARES,
    valid_responses,
)
from hireloom.plans.scoring_sql import diversity_sql

CURRENT_PROFILES = f"SELECT * EXCLUDE (fetch_id, requested) FROM ({LATEST_PROFILES})"

DIVERSITY_SCORES = f"""
WITH developers AS (SELECT DISTINCT username FROM ({valid_responses("language_payloads")})),
code AS ({REPO_LANGUAGE_SHARES})
SELECT username, lang_count,
       (SELECT coalesce(sum(bytes), 0)::BIGINT FROM code WHERE code.username = scored.username)
           AS total_bytes,
       diversity_score
FROM ({diversity_sql("developers", "code")}) scored
"""

FETCH_HEALTH = """
SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (status = 200 AND json_valid(payload)) AS usable,
       count(*) FILTER (status IS NULL) AS timeouts,
       count(*) FILTER (status = 403) AS rate_limited,
       count(*) FILTER (status = 404) AS not_found,
       attempts - usable - timeouts - rate_limited - not_found AS other_failures
FROM (SELECT 'profile' AS endpoint, fetch_id, status, payload, fetched_at FROM profile_payloads
      UNION SELECT 'repos', fetch_id, status, payload, fetched_at FROM repo_pages
      UNION SELECT 'languages', fetch_id, status, payload, fetched_at FROM language_payloads)
GROUP BY 1, 2
"""
