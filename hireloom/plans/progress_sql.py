"""DuckDB SQL queries for stage-history analysis."""

from hireloom.conventions import DEFAULT_AS_OF
from hireloom.plans.funnel_sql import rounded_ratio

AS_OF = f"DATE '{DEFAULT_AS_OF}'"

STAGE_ENTRIES = """
SELECT candidate_id, stage_order, min(entered_date) AS entered FROM stage_transitions GROUP BY ALL
"""

_COMPLETED_WAITS = f"""
SELECT department, a.stage_order, (b.entered - a.entered)::INT AS days
FROM ({STAGE_ENTRIES}) a JOIN ({STAGE_ENTRIES}) b USING (candidate_id)
JOIN candidates ON id = candidate_id
WHERE b.stage_order = a.stage_order + 1 AND b.entered >= a.entered
"""

DEPARTMENT_BOTTLENECKS = f"""
SELECT *, avg_days = max(avg_days) OVER (PARTITION BY department) AS is_bottleneck
FROM (SELECT department, stage_order, count(*) AS candidates, avg(days) AS avg_days,
             median(days) AS median_days, max(days) AS max_days
      FROM ({_COMPLETED_WAITS}) GROUP BY ALL)
"""

STALLED_CANDIDATES = f"""
WITH usual AS (
    SELECT department, stage_order, list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS usual_days
    FROM ({_COMPLETED_WAITS}) GROUP BY 1, 2
), standing AS (
    SELECT id, department, stage_order, ({AS_OF} - entered)::INT AS waiting_days
    FROM ({STAGE_ENTRIES}) JOIN candidates ON id = candidate_id
    QUALIFY stage_order = max(stage_order) OVER (PARTITION BY id)
)
SELECT * FROM standing JOIN usual USING (department, stage_order)
WHERE stage_order < 6 AND waiting_days > usual_days AND waiting_days <= 60
"""

STEP_CONVERSION = f"""
WITH steps AS (
    SELECT department, source, progress, unnest(range(6))::INT AS stage_order
    FROM (SELECT candidate_id, max(stage_order) AS progress FROM stage_transitions GROUP BY 1)
    JOIN candidates ON id = candidate_id
)
SELECT *, {rounded_ratio("100 * advanced", "reached")} AS step_pct
FROM (SELECT department, source, stage_order, count(*) AS reached,
             count(*) FILTER (progress > stage_order) AS advanced
      FROM steps WHERE progress >= stage_order GROUP BY 1, 2, 3)
"""

WEEKLY_STAGE_SNAPSHOT = f"""
WITH days AS (
    SELECT unnest(generate_series(min(entered_date), {AS_OF}, INTERVAL 1 DAY))::DATE AS week_end
    FROM stage_transitions
), standing AS (
    SELECT week_end, candidate_id, max(stage_order) AS stage_order
    FROM days JOIN ({STAGE_ENTRIES}) ON entered <= week_end
    WHERE dayname(week_end) = 'Sunday' GROUP BY ALL
)
SELECT week_end, department, stage_order, count(*) AS candidates
FROM standing JOIN candidates ON id = candidate_id GROUP BY ALL
"""

COHORT_HIRE_CURVES = f"""
WITH horizons AS (
    SELECT id, applied_date, unnest([14, 30, 60, 90]) AS horizon_days FROM candidates
), timed AS (
    SELECT strftime(applied_date, '%Y-%m') AS month, horizon_days,
           applied_date + horizon_days <= {AS_OF} AS is_eligible,
           EXISTS (FROM stage_transitions t WHERE t.candidate_id = h.id AND t.stage_order = 6
                   AND t.entered_date <= applied_date + horizon_days) AS in_time
    FROM horizons h
)
SELECT *, {rounded_ratio("100 * hired", "eligible")} AS hire_rate_pct
FROM (SELECT month, horizon_days, count(*) FILTER (is_eligible) AS eligible,
             count(*) FILTER (is_eligible AND in_time) AS hired
      FROM timed GROUP BY 1, 2)
"""

STAGE_WAIT_SURVIVAL = f"""
WITH entries AS (SELECT * FROM ({STAGE_ENTRIES}) WHERE entered <= {AS_OF}),
waits AS (
    SELECT a.stage_order, (coalesce(b.entered, {AS_OF}) - a.entered)::INT AS days,
           b.entered IS NOT NULL AS moved
    FROM entries a LEFT JOIN entries b
      ON a.candidate_id = b.candidate_id AND b.stage_order = a.stage_order + 1
    WHERE a.stage_order BETWEEN 0 AND 5
), events AS (
    SELECT stage_order, days AS wait_days,
           (SELECT count(*) FROM waits o WHERE o.stage_order = w.stage_order AND o.days >= w.days)
               AS at_risk,
           count(*) AS advanced
    FROM waits w WHERE moved AND days >= 0 GROUP BY stage_order, days
)
SELECT *, product(1 - advanced / at_risk) OVER (PARTITION BY stage_order ORDER BY wait_days)
    AS still_waiting
FROM events
"""

EXPECTED_HIRES = f"""
WITH entries AS (SELECT * FROM ({STAGE_ENTRIES}) WHERE entered <= {AS_OF}),
stays AS (
    SELECT department, stage_order, {AS_OF} - entered AS age,
           (SELECT min(b.entered) FROM entries b
            WHERE b.candidate_id = a.candidate_id AND b.stage_order > a.stage_order)
               - entered AS days,
           candidate_id IN (SELECT candidate_id FROM entries WHERE stage_order = 6) AS hired
    FROM entries a JOIN candidates ON id = candidate_id WHERE stage_order < 6
), past AS (SELECT * FROM stays WHERE age > 60)
SELECT department, stage_order, count(*) AS open_candidates, sum(coalesce(
    (SELECT avg(hired::INT) FROM past
     WHERE past.department = waiting.department AND past.stage_order = waiting.stage_order
       AND (past.days IS NULL OR past.days > waiting.age)),
    (SELECT avg(hired::INT) FROM past
     WHERE past.stage_order = waiting.stage_order
       AND (past.days IS NULL OR past.days > waiting.age)),
    (SELECT avg(hired::INT) FROM past)
)) AS expected_hires
FROM stays waiting WHERE days IS NULL AND age <= 60 GROUP BY 1, 2
"""
