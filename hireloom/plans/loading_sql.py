"""DuckDB SQL queries for the results of the application load jobs."""

from hireloom.conventions import STAGES

STAGE_NAMES = str(list(STAGES))

CURRENT_SUBMISSIONS = """
SELECT * FROM applications
WHERE COLUMNS(['id', 'name', 'email', 'department', 'role', 'location', 'source']) IS NOT NULL
  AND len(stage_dates) > 0 AND list_count(stage_dates) = len(stage_dates)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC, submission_id DESC) = 1
"""

REJECTED_SUBMISSIONS = """
SELECT DISTINCT submission_id, id, list_filter([
    if(id IS NULL, 'id', NULL), if(name IS NULL, 'name', NULL), if(email IS NULL, 'email', NULL),
    if(department IS NULL, 'department', NULL), if(role IS NULL, 'role', NULL),
    if(location IS NULL, 'location', NULL), if(source IS NULL, 'source', NULL),
    if(len(stage_dates) > 0 AND list_count(stage_dates) = len(stage_dates), NULL, 'stage_dates')
], lambda reason: reason IS NOT NULL) AS reasons
FROM applications WHERE len(reasons) > 0
"""

LOADED_CANDIDATES = f"""
SELECT id, name, email, phone, department, role, location, source, experience_years,
       if(skills IS NULL, NULL, coalesce(list_aggregate(skills, 'string_agg', ', '), '')) AS skills,
       quality_score, {STAGE_NAMES}[len(stage_dates[:7])] AS current_stage,
       stage_dates[1] AS applied_date, stage_dates[:7][-1] AS last_stage_date,
       (last_stage_date - applied_date)::INT AS time_in_pipeline_days
FROM ({CURRENT_SUBMISSIONS})
"""

STAGE_HISTORY = f"""
SELECT id AS candidate_id, {STAGE_NAMES}[place + 1] AS stage_name, place::INT AS stage_order,
       stage_dates[place + 1] AS entered_date
FROM (SELECT *, unnest(range(len(stage_dates[:7]))) AS place FROM ({CURRENT_SUBMISSIONS}))
"""

APPENDED_HISTORY = f"""
SELECT (SELECT coalesce(max(id), 0) FROM stage_transitions)
           + row_number() OVER (ORDER BY candidate_id, stage_order) AS id, *
FROM ({STAGE_HISTORY}) ANTI JOIN stage_transitions USING (candidate_id, stage_order)
"""

MERGED_CANDIDATES = f"""
WITH loaded AS ({LOADED_CANDIDATES})
SELECT *, if(id IN (SELECT id FROM candidates), 'replaced', 'inserted') AS action FROM loaded
UNION ALL
SELECT *, 'kept' FROM candidates ANTI JOIN loaded USING (id)
"""

RELOADED_CANDIDATES = "SELECT unnest(['csv', 'json']) AS file_format, * FROM candidates"
