"""DuckDB reference queries for the applicant pool jobs."""

from hireloom.plans.funnel_sql import HIRES, rounded_ratio
from hireloom.plans.progress_sql import AS_OF

LISTED_SKILLS = """
SELECT DISTINCT * FROM (
    SELECT id, department, location, current_stage,
           lower(trim(unnest(string_split(skills, ',')), ' ')) AS skill
    FROM candidates
) WHERE skill <> ''
"""

FAST_TRACK_SHORTLIST = f"""
SELECT department, role,
       row_number() OVER (PARTITION BY department, role
                          ORDER BY quality_score DESC, applied_date, id)::INT AS rank,
       id, name, quality_score, current_stage, applied_date
FROM candidates
WHERE quality_score >= 80 AND current_stage NOT IN ('Offered', 'Hired')
  AND last_stage_date BETWEEN {AS_OF} - 30 AND {AS_OF}
QUALIFY rank <= 20
"""

SKILL_HIRE_RATES = f"""
SELECT * EXCLUDE (usual), hire_rate_pct / nullif(usual, 0) AS lift
FROM (SELECT department, skill, count(*) AS candidates, {HIRES} AS hired,
             100 * {HIRES} / count(*) AS hire_rate_pct
      FROM ({LISTED_SKILLS}) GROUP BY 1, 2)
JOIN (SELECT department, 100 * {HIRES} / count(*) AS usual FROM candidates GROUP BY 1)
USING (department)
"""

FREQUENT_SKILL_SETS = f"""
WITH RECURSIVE listed AS ({LISTED_SKILLS}), holders AS (
    SELECT id, current_stage, []::VARCHAR[] AS members FROM candidates
    UNION ALL
    SELECT id, holders.current_stage, list_append(members, skill)
    FROM holders JOIN listed USING (id) WHERE skill > coalesce(members[-1], '')
    QUALIFY 100 * count(*) OVER (PARTITION BY members, skill) >= (SELECT count(*) FROM candidates)
)
SELECT array_to_string(members, ', ') AS skill_set, len(members)::INT AS set_size,
       count(*) AS candidates, {HIRES} AS hired
FROM holders WHERE len(members) > 0 GROUP BY members
"""

ROLLING_SOURCE_TREND = f"""
WITH calendar AS (
    SELECT source, unnest((SELECT generate_series(min(applied_date), max(applied_date),
                                                  INTERVAL 1 DAY) FROM candidates))::DATE AS day
    FROM (SELECT DISTINCT source FROM candidates)
)
SELECT *, {rounded_ratio("100 * hires_28d", "applications_28d")} AS conversion_28d_pct
FROM (SELECT calendar.source, day AS report_date,
             count(*) FILTER (applied_date = day) AS applications,
             count(id) AS applications_28d, {HIRES} AS hires_28d
      FROM calendar LEFT JOIN candidates
        ON candidates.source = calendar.source AND applied_date BETWEEN day - 27 AND day
      GROUP BY 1, 2)
"""

REPEAT_APPLICATIONS = """
SELECT id, (row_number() OVER same)::INT AS attempt, lag(id) OVER same AS previous_id,
       lag(current_stage) OVER same AS previous_stage,
       (applied_date - lag(applied_date) OVER same)::INT AS days_since_previous
FROM candidates WHERE contains(email, '@')
WINDOW same AS (PARTITION BY lower(trim(email, ' ')) ORDER BY applied_date, id)
QUALIFY attempt > 1
"""

ADJUSTED_SOURCE_YIELD = f"""
SELECT source, count(*) AS applicants, {HIRES} AS hired, fsum(chance) AS expected_hires,
       hired / nullif(expected_hires, 0) AS yield_ratio,
       (hired - expected_hires) / nullif(sqrt(fsum(chance * (1 - chance))), 0) AS z_score
FROM (SELECT *, avg((current_stage = 'Hired')::INT) OVER (
          PARTITION BY department, (quality_score >= 80) IS TRUE, (quality_score >= 60) IS TRUE
      ) AS chance FROM candidates)
GROUP BY source
"""
