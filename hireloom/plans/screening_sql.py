"""Resume screening queries for the default job in DuckDB SQL."""

from hireloom.functions.contacts import EMAIL_PATTERN
from hireloom.plans.funnel_sql import HIRES, rounded_ratio

_EMAIL = f"nullif(regexp_extract(text, '{EMAIL_PATTERN}'), '')"
_SPACE = r"\t-\r\x{85}\pZ"


def _mark_word_boundaries(text_expr: str) -> str:
    """Build SQL that inserts word boundary markers so a substring search matches whole words."""
    marked_expr = (
        rf"regexp_replace({text_expr}, '([^\pL\pN_])', chr(2) || '\1' || chr(1), 'g')"
    )
    return f"chr(1) || {marked_expr} || chr(2)"


KEYWORD_HITS = f"""
SELECT file, keyword
FROM (SELECT file, {_mark_word_boundaries("lower(text)")} AS haystack FROM resumes WHERE error IS NULL)
JOIN (SELECT DISTINCT keyword, {_mark_word_boundaries("keyword")} AS needle
      FROM (SELECT unnest(keywords) AS keyword FROM skill_taxonomy))
  ON contains(haystack, needle)
"""

SKILL_MATCHES = f"""
SELECT file, skill_id, job, category, skill, weight,
       arg_min(keyword, list_position(keywords, keyword)) AS keyword
FROM ({KEYWORD_HITS}) JOIN skill_taxonomy ON list_contains(keywords, keyword)
GROUP BY file, skill_id, job, category, skill, weight
"""

DEFAULT_JOB_MATCHES = (
    f"SELECT * EXCLUDE (job) FROM ({SKILL_MATCHES}) WHERE job = 'default'"
)

CONTACTS = rf"""
SELECT file,
       CASE WHEN error IS NOT NULL THEN 'ERROR'
            WHEN length(line) BETWEEN 1 AND 59
             AND NOT regexp_matches(line, '@|http|www|\p{{Nd}}{{5}}')
            THEN line ELSE 'Unknown Candidate' END AS name,
       if(error IS NULL, {_EMAIL}, NULL) AS email
FROM (SELECT *, regexp_replace(regexp_extract(text, '[^{_SPACE}][^\r\n]*'), '[{_SPACE}]+$', '')
                    AS line
      FROM resumes)
"""


def _skill_list_sql(category: str, negation: str) -> str:
    return f"""
    (SELECT coalesce(list(skill ORDER BY skill_id), []) FROM skill_taxonomy
     WHERE job = 'default' AND category = '{category}' AND error IS NULL
       AND {negation} list_contains(coalesce(matched, []), skill_id))
    """


MATCH_RECORDS = f"""
WITH scored AS (
    SELECT file, error, list(skill_id) FILTER (skill_id IS NOT NULL) AS matched,
           coalesce(sum(weight), 0)::INT AS match_score,
           if(error IS NULL,
              (SELECT coalesce(sum(weight), 0) FROM skill_taxonomy WHERE job = 'default'), 0)::INT
               AS max_score
    FROM resumes LEFT JOIN ({DEFAULT_JOB_MATCHES}) USING (file) GROUP BY file, error
)
SELECT file, name, email, match_score, max_score,
       coalesce(round_even(1000 * match_score / nullif(max_score, 0), 0) / 10, 0) AS match_pct,
       {_skill_list_sql("must_have", "")} AS must_have_matched,
       {_skill_list_sql("must_have", "NOT")} AS must_have_missing,
       {_skill_list_sql("good_to_have", "")} AS good_to_have_matched,
       {_skill_list_sql("good_to_have", "NOT")} AS good_to_have_missing,
       error
FROM scored JOIN ({CONTACTS}) USING (file)
"""

RESUME_RANKING = f"""
SELECT row_number() OVER (ORDER BY match_pct DESC, file) AS rank, file, match_score, match_pct,
       len(must_have_matched) || '/' || len(must_have_matched || must_have_missing)
           AS must_have_coverage,
       len(good_to_have_matched) || '/' || len(good_to_have_matched || good_to_have_missing)
           AS good_to_have_coverage
FROM ({MATCH_RECORDS}) ORDER BY rank
"""

_CANDIDATE_RESUMES = rf"""
SELECT id, current_stage, file, match_score, login
FROM candidates LEFT JOIN (
    SELECT file, lower({_EMAIL}) AS address, coalesce(earned, 0)::INT AS match_score,
           nullif(regexp_extract(text, 'code\.example/([A-Za-z0-9-]+)', 1), '') AS login
    FROM resumes
    LEFT JOIN (SELECT file, sum(weight) AS earned FROM ({DEFAULT_JOB_MATCHES}) GROUP BY 1)
    USING (file)
    WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY received_at DESC, file DESC) = 1
) ON address = lower(trim(email, ' '))
"""

MATCH_SCORE_VS_OUTCOME = f"""
SELECT match_score // 10 * 10 AS score_band, count(*) AS candidates, {HIRES} AS hired,
       {rounded_ratio(f"100 * {HIRES}", "count(*)")} AS hire_rate_pct
FROM ({_CANDIDATE_RESUMES}) WHERE file IS NOT NULL GROUP BY 1
"""

SCREENING_CUTOFF_CURVE = f"""
SELECT *, {rounded_ratio("100 * candidates", "max(candidates) OVER ()")} AS candidates_kept_pct,
       {rounded_ratio("100 * hired", "max(hired) OVER ()")} AS hires_kept_pct
FROM (SELECT cutoff_pct, count(*) AS candidates, {HIRES} AS hired
      FROM (SELECT *, unnest(range(0, 101, 5))::INT AS cutoff_pct FROM ({_CANDIDATE_RESUMES}))
      WHERE 100 * match_score >= cutoff_pct * (
          SELECT greatest(sum(weight), 1) FROM skill_taxonomy WHERE job = 'default')
      GROUP BY 1)
"""

CANDIDATE_DOSSIER = f"""
WITH developers AS (
    SELECT username, count(repo_name) AS repo_count, coalesce(sum(stars), 0)::BIGINT AS total_stars
    FROM github_profiles LEFT JOIN github_repos USING (username) GROUP BY 1
    QUALIFY username = min(username) OVER (PARTITION BY lower(username))
)
SELECT * EXCLUDE (login)
FROM ({_CANDIDATE_RESUMES}) LEFT JOIN developers ON lower(username) = lower(login)
"""

FILE_INVENTORY = r"""
SELECT path, regexp_extract(path, '(?s)^(.*)/', 1) AS folder, octet_length(content) AS size_bytes,
       CASE WHEN NOT regexp_matches(lower(path), '\.(txt|md|pdf)$') THEN 'unsupported'
            WHEN contains(path, '/') THEN 'in_subfolder' ELSE 'screened' END AS status,
       count(*) OVER same AS copies, min(path) OVER same AS first_path
FROM resume_files WINDOW same AS (PARTITION BY content)
"""
