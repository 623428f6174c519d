"""DuckDB SQL queries for data quality checks on the stored tables."""

from hireloom.plans.loading_sql import STAGE_NAMES

_KEYS = {
    "candidates": "id",
    "stage_transitions": "candidate_id,stage_order",
    "github_profiles": "username",
    "github_repos": "username,repo_name",
    "github_languages": "username,repo_name,language",
}
_REQUIRED = {
    "candidates": "name email department role location source current_stage applied_date "
    "last_stage_date",
    "stage_transitions": "candidate_id stage_name stage_order entered_date",
    "github_repos": "username repo_name",
    "github_languages": "username repo_name language",
}
_PARENTS = {
    "stage_transitions": ("candidate_id", "SELECT id FROM candidates"),
    "github_repos": ("username", "SELECT username FROM github_profiles"),
    "github_languages": ("username", "SELECT username FROM github_profiles"),
}
_CHECKS = [
    *(
        (table, "not_null", column, f"count(*) - count({column})")
        for table, columns in _REQUIRED.items()
        for column in columns.split()
    ),
    *(
        (table, "key", key, f"count(*) - count(DISTINCT ({key}))")
        for table, key in _KEYS.items()
    ),
    *(
        (
            table,
            "foreign_key",
            column,
            f"count(*) FILTER ({column} NOT IN ({parent_keys_sql}))",
        )
        for table, (column, parent_keys_sql) in _PARENTS.items()
    ),
]

TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in _KEYS
)

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
    f"{violations_expr} AS violations, count(*) AS row_count FROM {table}"
    for table, rule, column, violations_expr in _CHECKS
)

HISTORY_PROBLEMS = f"""
WITH entries AS (
    SELECT candidate_id, stage_order, min(entered_date) AS entered, count(*) AS logged
    FROM stage_transitions GROUP BY ALL
), ends AS (
    SELECT * FROM entries QUALIFY stage_order = max(stage_order) OVER (PARTITION BY candidate_id)
)
SELECT candidate_id, 'orphan' AS problem FROM ends ANTI JOIN candidates ON id = candidate_id
UNION SELECT candidate_id, 'repeated_stage' FROM entries WHERE logged > 1
UNION SELECT candidate_id, 'gap'
      FROM (SELECT candidate_id, unnest(range(stage_order)) AS stage_order FROM ends)
      ANTI JOIN entries USING (candidate_id, stage_order)
UNION SELECT candidate_id, 'backwards' FROM entries a JOIN entries b USING (candidate_id)
      WHERE b.stage_order = a.stage_order + 1 AND b.entered < a.entered
UNION SELECT id, 'no_history' FROM candidates ANTI JOIN ends ON id = candidate_id
UNION SELECT id, 'days_mismatch' FROM candidates
      WHERE time_in_pipeline_days <> last_stage_date - applied_date
UNION SELECT id, 'date_mismatch' FROM candidates JOIN ends ON id = candidate_id
      WHERE last_stage_date <> entered
UNION SELECT id, 'stage_mismatch' FROM candidates JOIN ends ON id = candidate_id
      WHERE stage_order NOT BETWEEN 0 AND 6 OR current_stage <> {STAGE_NAMES}[stage_order + 1]
"""
