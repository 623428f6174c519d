"""Domain constants shared by all jobs."""

from datetime import date

# Hiring stages in funnel order. A stage's order is its index in this tuple.
STAGES = (
    "Applied",
    "Screened",
    "Tech Round 1",
    "Tech Round 2",
    "Managerial",
    "Offered",
    "Hired",
)
OFFERED = "Offered"
HIRED = "Hired"
OFFERED_ORDER = STAGES.index(OFFERED)
HIRED_ORDER = STAGES.index(HIRED)

MUST_HAVE = "must_have"
GOOD_TO_HAVE = "good_to_have"
SKILL_CATEGORIES = (MUST_HAVE, GOOD_TO_HAVE)
DEFAULT_JOB = "default"

# Default reporting date. It is fixed so that reruns are reproducible.
DEFAULT_AS_OF = date(2026, 6, 27)
