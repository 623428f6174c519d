"""Developer sourcing queries in DuckDB SQL."""

from hireloom.plans.applicants_sql import LISTED_SKILLS
from hireloom.plans.funnel_sql import HIRES
from hireloom.plans.scoring_sql import DEVELOPER_SCORES, LANGUAGE_TOTALS

TOP_DEVELOPERS_BY_LANGUAGE = f"""
SELECT language,
       row_number() OVER (PARTITION BY language
                          ORDER BY overall_score DESC, total_bytes DESC, username)::INT AS rank,
       username, overall_score, total_bytes AS language_bytes
FROM ({LANGUAGE_TOTALS}) JOIN ({DEVELOPER_SCORES}) USING (username)
WHERE language_rank = 1 AND total_bytes > 0
QUALIFY rank <= 20
"""

SKILL_SUPPLY_BY_LOCATION = f"""
WITH supply AS (
    SELECT lower(trim(location, ' ')) AS place, lower(trim(language, ' ')) AS language,
           count(DISTINCT username) AS developers
    FROM github_profiles JOIN github_languages USING (username)
    WHERE bytes > 0 AND place <> '' GROUP BY 1, 2
)
SELECT place AS location, language, developers, count(id) AS applicants, {HIRES} AS hired
FROM supply LEFT JOIN ({LISTED_SKILLS}) listed
  ON lower(trim(listed.location, ' ')) = place AND skill = language
GROUP BY 1, 2, 3
"""
