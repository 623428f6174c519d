"""Transform raw submissions into candidate rows and stage history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.conventions import STAGES
from hireloom.functions.expressions import matching_labels
from hireloom.functions.hiring import stage_name
from hireloom.operators.joins import prefilter_by_keys
from hireloom.operators.keyed import latest_per_key
from hireloom.operators.ordering import with_global_rank
from hireloom.sources.schemas import CANDIDATES, STAGE_TRANSITIONS
from hireloom.sources.scratch import checkpointed

REQUIRED_FIELDS = ("id", "name", "email", "department", "role", "location", "source")
SUBMISSION_ORDER = ("submitted_at", "submission_id")


def _rejection_reasons() -> Column:
    dates = F.col("stage_dates")
    has_invalid_dates = (
        dates.isNull() | (F.size(dates) == 0) | F.exists(dates, F.isnull)
    )
    null_checks = {field: F.isnull(field) for field in REQUIRED_FIELDS}
    return matching_labels({**null_checks, "stage_dates": has_invalid_dates})


def rejected_submissions(applications: DataFrame) -> DataFrame:
    """Return distinct invalid submissions, with the failing fields listed in ``reasons``."""
    with_reasons = applications.withColumn("reasons", _rejection_reasons())
    return with_reasons.filter(F.size("reasons") > 0).distinct()


def is_valid() -> Column:
    """Check that a submission has all required fields, at least one date and no null dates."""
    return F.size(_rejection_reasons()) == 0


def valid_submissions(applications: DataFrame) -> DataFrame:
    return applications.filter(is_valid())


def latest_valid_submissions(
    applications: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid submission for each candidate.

    Pass ``columns`` to shuffle only those, plus the key and ordering columns.
    """
    valid = valid_submissions(applications)
    if columns:
        valid = valid.select("id", *SUBMISSION_ORDER, *columns)
    return latest_per_key(valid, ["id"], SUBMISSION_ORDER)


def summarize_candidates(
    submissions: DataFrame, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Build one candidate row per submission, with its first and last dates and current stage."""
    last_order = F.least(F.size("stage_dates"), F.lit(len(stages))) - 1
    first_date = F.get("stage_dates", 0)
    last_date = F.get("stage_dates", last_order)
    return submissions.withColumns(
        {
            "skills": F.array_join("skills", ", "),
            "current_stage": stage_name(last_order, stages),
            "applied_date": first_date,
            "last_stage_date": last_date,
            "time_in_pipeline_days": F.datediff(last_date, first_date),
        }
    ).select(*CANDIDATES.columns)


def explode_stage_history(
    submissions: DataFrame, stages: Sequence[str] = STAGES, carried: Sequence[str] = ()
) -> DataFrame:
    """Explode stage dates into history entries, using the submission time as ``recorded_at``.

    Dates beyond the last stage are dropped.
    """
    entries = submissions.select(
        F.col("id").alias("candidate_id"),
        F.posexplode(F.slice("stage_dates", 1, len(stages))).alias(
            "stage_order", "entered_date"
        ),
        F.col("submitted_at").alias("recorded_at"),
        *carried,
    )
    name = stage_name("stage_order", stages).alias("stage_name")
    return entries.select("candidate_id", name, "stage_order", *entries.columns[2:])


def numbered_stage_history(ranked_submissions: DataFrame) -> DataFrame:
    """Build stage history with ids derived from the submission's ``rank`` and the stage order."""
    entries = explode_stage_history(ranked_submissions, carried=["rank"])
    return entries.withColumn(
        "id", (F.col("rank") - 1) * len(STAGES) + F.col("stage_order") + 1
    )


def with_entry_ids(entries: DataFrame, after: int = 0) -> DataFrame:
    """Assign deterministic, consecutive ids to history entries, starting at ``after + 1``."""
    ranked = with_global_rank(entries, STAGE_TRANSITIONS.key, "id")
    return ranked.withColumn("id", F.col("id") + after)


def find_new_history_entries(entries: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return entries whose candidate and stage order aren't stored yet, ignoring name and date."""
    join_keys = list(STAGE_TRANSITIONS.key)
    entries = checkpointed(entries)
    existing = prefilter_by_keys(transitions, entries.select("candidate_id").distinct())
    # An anti join would shuffle every existing row; pre-aggregating reduces a hot key to a few rows.
    counts = existing.groupBy(*join_keys).count()
    return (
        entries.join(counts, join_keys, "left")
        .filter(F.isnull("count"))
        .select(*entries.columns)
    )
