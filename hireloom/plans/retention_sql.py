"""DuckDB SQL query for the contact details retained after a purge."""

from hireloom.conventions import DEFAULT_AS_OF
from hireloom.functions.contacts import EMAIL_PATTERN

_CUTOFF = f"DATE '{DEFAULT_AS_OF}' - 365"

RETAINED_CONTACT_DETAILS = f"""
WITH people AS (
    SELECT *, last_stage_date < {_CUTOFF} AND current_stage <> 'Hired' AS expired FROM candidates
), files AS (
    SELECT *, nullif(regexp_extract(text, '{EMAIL_PATTERN}'), '') AS address FROM resumes
)
SELECT 'candidates' AS table_name, id::VARCHAR AS record_key,
       if(expired, 'Erased Applicant', name) AS name, if(expired, '', email) AS email,
       if(expired, NULL, phone) AS phone
FROM people
UNION ALL
SELECT 'resumes', file, NULL, address, NULL FROM files
WHERE received_at >= {_CUTOFF}
   OR lower(address) IN (SELECT lower(trim(email, ' ')) FROM people WHERE NOT expired)
"""
