"""DuckDB SQL queries for resume screening across all job openings."""

from hireloom.plans.screening_sql import KEYWORD_HITS, SKILL_MATCHES

JOB_SCORES = f"""
SELECT file, job, sum(weight)::INT AS match_score, max_score, list(skill_id) AS matched,
       100 * sum(weight) / max_score AS match_pct
FROM ({SKILL_MATCHES})
JOIN (SELECT job, sum(weight)::INT AS max_score FROM skill_taxonomy GROUP BY 1) USING (job)
GROUP BY file, job, max_score HAVING match_score > 0
"""

SHORTLIST_PER_JOB = f"""
SELECT job, rank, file, match_score, max_score,
       (SELECT coalesce(list(skill ORDER BY skill_id), []) FROM skill_taxonomy s
        WHERE s.job = best.job AND category = 'must_have' AND NOT list_contains(matched, skill_id))
           AS must_have_missing
FROM (SELECT *, row_number() OVER (PARTITION BY job ORDER BY match_score DESC, file)::INT AS rank
      FROM ({JOB_SCORES}) QUALIFY rank <= 50) best
"""

BEST_JOB_PER_RESUME = f"""
SELECT file, jobs[1] AS best_job, fits[1] AS best_pct, jobs[2] AS second_job, fits[2] AS second_pct
FROM resumes LEFT JOIN (
    SELECT file, list(job ORDER BY match_pct DESC, job) AS jobs,
           list(match_pct ORDER BY match_pct DESC) AS fits
    FROM ({JOB_SCORES}) GROUP BY 1
) USING (file)
WHERE error IS NULL
"""

SKILL_GAP_REPORT = f"""
WITH gaps AS (
    SELECT skill_id, category,
           count(*) FILTER (category = 'must_have') OVER (PARTITION BY file, job) AS lacking
    FROM (SELECT file, unnest((SELECT list(skill_id) FROM skill_taxonomy)) AS skill_id
          FROM resumes WHERE error IS NULL)
    JOIN skill_taxonomy USING (skill_id) ANTI JOIN ({SKILL_MATCHES}) USING (file, skill_id)
)
SELECT skill_id, job, s.category, skill,
       (SELECT count(*) FROM resumes WHERE error IS NULL) - count(lacking) AS matched,
       count(lacking) AS missing,
       count(*) FILTER (s.category = 'must_have' AND lacking = 1) AS sole_gap
FROM skill_taxonomy s LEFT JOIN gaps USING (skill_id) GROUP BY 1, 2, 3, 4
"""

KEYWORD_AUDIT = f"""
WITH listed AS (
    SELECT DISTINCT *
    FROM (SELECT skill_id, unnest(keywords) AS keyword, job, skill FROM skill_taxonomy)
), hits AS (
    SELECT skill_id, keyword, count(*) OVER (PARTITION BY skill_id, file) AS together
    FROM listed JOIN ({KEYWORD_HITS}) USING (keyword)
)
SELECT skill_id, keyword, job, skill, count(together) AS resumes_hit,
       count(*) FILTER (together = 1) AS sole_hits
FROM listed LEFT JOIN hits USING (skill_id, keyword) GROUP BY ALL
"""
