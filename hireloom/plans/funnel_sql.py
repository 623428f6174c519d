"""DuckDB SQL queries for the hiring reports and dashboard measures."""


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL that rounds an integer ratio exactly to one decimal, half away from zero."""
    num = f"({numerator})::HUGEINT"
    denom = f"nullif({denominator}, 0)::HUGEINT"
    return (
        f"(sign({num}) * ((abs({num}) * 20 + {denom}) // (2 * {denom})))::DOUBLE / 10"
    )


def rounded_mean(expr: str) -> str:
    return rounded_ratio(f"sum({expr})", f"count({expr})")


HIRES = "count(*) FILTER (current_stage = 'Hired')"

FUNNEL_CONVERSION = f"""
SELECT stage_name, reached AS candidates_at_stage,
       {rounded_ratio("100 * reached", "(SELECT count(*) FROM candidates)")} AS pct_of_total
FROM (SELECT stage_name, count(DISTINCT candidate_id) AS reached, min(stage_order) AS place
      FROM stage_transitions GROUP BY ALL)
ORDER BY place, stage_name
"""

TIME_TO_HIRE = f"""
SELECT department, count(*) AS hired_count, {rounded_mean("days")} AS avg_days_to_hire,
       min(days) AS fastest_hire, max(days) AS slowest_hire
FROM (SELECT department, time_in_pipeline_days AS days
      FROM candidates WHERE current_stage = 'Hired')
GROUP BY department ORDER BY avg_days_to_hire DESC NULLS LAST, department
"""

SOURCE_ROI = f"""
SELECT source, count(*) AS total_applicants, {HIRES} AS total_hired,
       {rounded_ratio(f"100 * {HIRES}", "count(*)")} AS hire_conversion_pct,
       {rounded_mean("quality_score")} AS avg_quality_score,
       {rounded_mean("if(current_stage = 'Hired', quality_score, NULL)")} AS avg_hired_quality
FROM candidates GROUP BY source ORDER BY hire_conversion_pct DESC, source
"""

STAGE_BOTTLENECKS = f"""
WITH logged AS (
    SELECT candidate_id, stage_order, stage_name, entered_date, count(*) AS copies
    FROM stage_transitions GROUP BY ALL
), pairs AS (
    SELECT a.stage_name AS from_stage, b.stage_name AS to_stage, a.stage_order,
           b.entered_date - a.entered_date AS days, a.copies * b.copies AS copies
    FROM logged a JOIN logged b USING (candidate_id) WHERE b.stage_order - a.stage_order = 1
)
SELECT from_stage, to_stage, sum(copies)::BIGINT AS transitions,
       {rounded_ratio("sum(days * copies)", "sum(copies)")} AS avg_days_in_stage,
       max(days)::INT AS max_days_in_stage
FROM pairs GROUP BY from_stage, to_stage ORDER BY min(stage_order), from_stage, to_stage
"""

OFFER_ACCEPTANCE = f"""
SELECT *, {rounded_ratio("100 * total_accepted", "total_offered")} AS acceptance_rate_pct
FROM (SELECT department, count(*) FILTER (current_stage IN ('Offered', 'Hired')) AS total_offered,
             {HIRES} AS total_accepted
      FROM candidates GROUP BY department)
ORDER BY acceptance_rate_pct DESC NULLS LAST, department
"""

QUALITY_VS_OUTCOME = f"""
SELECT if(quality_score >= 80, 'High (80-100)',
          if(quality_score >= 60, 'Medium (60-79)', 'Low (40-59)')) AS quality_tier,
       count(*) AS total_candidates, {HIRES} AS hired,
       {rounded_ratio(f"100 * {HIRES}", "count(*)")} AS hire_rate_pct,
       {rounded_mean("time_in_pipeline_days")} AS avg_pipeline_days
FROM candidates GROUP BY 1 ORDER BY 1
"""

DEPARTMENT_STAGE_HEATMAP = """
SELECT department, stage_name, count(DISTINCT candidate_id) AS candidate_count
FROM stage_transitions JOIN candidates ON candidates.id = candidate_id
GROUP BY 1, 2 ORDER BY department, min(stage_order), stage_name
"""

MONTHLY_TREND = f"""
SELECT strftime(applied_date, '%Y-%m') AS month, count(*) AS applications, {HIRES} AS hires,
       {rounded_mean("quality_score")} AS avg_quality
FROM candidates GROUP BY 1 ORDER BY 1
"""

STAGE_DISTRIBUTION = """
SELECT current_stage, count(*) AS candidates FROM candidates GROUP BY 1 ORDER BY 2 DESC, 1
"""

_CONVERSION = f"coalesce(100 * {HIRES} / nullif(count(*), 0), 0) AS conversion_rate"
_WEIGHTED_TIME = """
sum(time_in_pipeline_days * if(experience_years >= 5, 1.2, 1.0))::DOUBLE / count(*) AS weighted_tth
"""

CONVERSION_RATE = f"SELECT {_CONVERSION} FROM candidates"

WEIGHTED_TIME_TO_HIRE = f"SELECT {_WEIGHTED_TIME} FROM candidates"

DASHBOARD_MEASURES = f"""
SELECT department, source, location, month, count(*) AS candidates, {_CONVERSION}, {_WEIGHTED_TIME}
FROM (SELECT *, strftime(applied_date, '%Y-%m') AS month FROM candidates)
GROUP BY CUBE (department, source, location, month)
"""

CANDIDATE_OVERVIEW = f"""
SELECT coalesce(id, candidate_id) AS candidate_id, department, current_stage,
       coalesce(transitions, 0) AS transitions, last_entered_date,
       conversion_rate AS department_conversion_rate
FROM candidates
JOIN (SELECT department, {_CONVERSION} FROM candidates GROUP BY department) USING (department)
FULL JOIN (SELECT candidate_id, count(*) AS transitions, max(entered_date) AS last_entered_date
           FROM stage_transitions GROUP BY candidate_id) ON id = candidate_id
"""
