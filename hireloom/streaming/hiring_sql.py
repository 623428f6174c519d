"""DuckDB SQL for the expected contents of the live hiring tables after all rows arrive."""

from hireloom.plans.funnel_sql import (
    DEPARTMENT_STAGE_HEATMAP,
    rounded_mean,
    rounded_ratio,
)
from hireloom.plans.loading_sql import CURRENT_SUBMISSIONS
from hireloom.plans.progress_sql import STAGE_ENTRIES

DEPARTMENT_FUNNEL = f"""
SELECT * EXCLUDE (headcount), {rounded_ratio("100 * candidate_count", "headcount")} AS pct_of_department
FROM ({DEPARTMENT_STAGE_HEATMAP})
JOIN (SELECT department, count(*) AS headcount FROM candidates GROUP BY 1) USING (department)
"""

DAILY_STAGE_ENTRIES = """
SELECT entered_date, stage_order, count(*) AS entries,
       count(*) FILTER (first_logged - entered_date > 7) AS late_entries,
       sum(copies - 1)::BIGINT AS repeats
FROM (SELECT candidate_id, stage_order, entered_date, min(recorded_at)::DATE AS first_logged,
             count(*) AS copies
      FROM stage_transitions GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""

STAGE_MOVES = f"""
SELECT candidate_id, a.stage_order, a.entered AS entered_date, b.entered AS left_date,
       (b.entered - a.entered)::INT AS days_in_stage
FROM ({STAGE_ENTRIES}) a JOIN ({STAGE_ENTRIES}) b USING (candidate_id)
WHERE b.stage_order = a.stage_order + 1
"""

OVERDUE_OFFERS = """
SELECT candidate_id, offered_date, offered_date + 14 AS due_date, hired_date
FROM (SELECT candidate_id, min(entered_date) FILTER (stage_order = 5) AS offered_date,
             min(entered_date) FILTER (stage_order = 6) AS hired_date
      FROM stage_transitions GROUP BY 1)
WHERE due_date < (SELECT max(recorded_at)::DATE FROM stage_transitions)
  AND (hired_date IS NULL OR hired_date > due_date)
"""

SOURCE_CONVERSION = f"""
SELECT source, count(*) AS total_applicants, count(*) FILTER (len(stage_dates) >= 7) AS total_hired,
       {rounded_ratio("100 * total_hired", "total_applicants")} AS hire_conversion_pct,
       {rounded_mean("quality_score")} AS avg_quality_score
FROM ({CURRENT_SUBMISSIONS}) GROUP BY source
"""
