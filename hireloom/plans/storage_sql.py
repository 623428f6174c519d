"""Expected on-disk row counts after a table refresh, in DuckDB SQL."""

from hireloom.plans.crawl_sql import INGESTED_TABLES
from hireloom.plans.loading_sql import LOADED_CANDIDATES, STAGE_HISTORY

REFRESHED_ROWS_PER_OWNER = f"""
WITH {INGESTED_TABLES}
SELECT table_name, owner, count(*) AS rows_on_disk FROM (
    SELECT 'candidates' AS table_name, id::VARCHAR AS owner FROM ({LOADED_CANDIDATES})
    UNION ALL SELECT 'stage_transitions', candidate_id::VARCHAR FROM ({STAGE_HISTORY})
    UNION ALL SELECT 'github_profiles', username FROM new_profiles
    UNION ALL SELECT 'github_repos', username FROM new_repos
    UNION ALL SELECT 'github_languages', username FROM new_languages
) GROUP BY ALL
"""
