"""Erase applicants' personal data after the retention period without affecting hiring reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.contacts import first_email, normalise_email
from hireloom.functions.hiring import is_hired
from hireloom.operators.joins import broadcast_if_small, salted_left_join
from hireloom.sources.scratch import checkpointed

# Replacement values for an expired candidate's contact details.
ERASED_VALUES = {"name": "Erased Applicant", "email": "", "phone": None}


def is_expired(cutoff: date) -> Column:
    return (F.col("last_stage_date") < cutoff) & ~is_hired()


def _is_erased() -> Column:
    return F.array(*ERASED_VALUES) == F.array(
        *[F.lit(value).cast("string") for value in ERASED_VALUES.values()]
    )


def needs_erasure(cutoff: date) -> Column:
    """Return a predicate for expired candidates whose contact details are not fully erased."""
    return is_expired(cutoff) & ~_is_erased()


def erase_expired(candidates: DataFrame, cutoff: date) -> DataFrame:
    """Erase contact details of non-hired candidates whose last stage date is before ``cutoff``."""
    expired = is_expired(cutoff)
    return candidates.withColumns(
        {
            name: F.when(expired, replacement).otherwise(F.col(name))
            for name, replacement in ERASED_VALUES.items()
        }
    )


def expired_resumes(
    resumes: DataFrame, candidates: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ``file`` of each resume received before ``cutoff`` with no retained candidate."""
    retained_mailboxes = (
        candidates.filter(~is_expired(cutoff))
        .groupBy(normalise_email("email").alias("mailbox"))
        .agg(F.count("*").alias("senders"))
    )
    old_resumes = resumes.filter(F.to_date("received_at") < cutoff)
    keyed_resumes = checkpointed(
        old_resumes.select(
            "file", normalise_email(first_email("text")).alias("mailbox")
        )
    )
    unmatched = salted_left_join(
        keyed_resumes, retained_mailboxes, "mailbox", spread_by="file"
    ).filter(F.isnull("senders"))
    return checkpointed(unmatched.select("file"))


def drop_resumes(resumes: DataFrame, files: DataFrame) -> DataFrame:
    return resumes.join(broadcast_if_small(files), "file", "left_anti")


def erased_details_in(earlier: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return rows of an ``earlier`` version that still contain details erased in ``candidates``."""
    return earlier.filter(~_is_erased()).join(
        candidates.filter(_is_erased()), "id", "left_semi"
    )


def deleted_resumes_in(earlier: DataFrame, resumes: DataFrame) -> DataFrame:
    """Return files in an ``earlier`` version that have since been deleted from ``resumes``."""
    return earlier.select("file").join(resumes, "file", "left_anti")


def contact_details(candidates: DataFrame, resumes: DataFrame) -> DataFrame:
    """List the contact details in each candidate and resume record for auditing."""
    candidate_contacts = candidates.selectExpr(
        "'candidates' AS table_name", "string(id) AS record_key", *ERASED_VALUES
    )
    resume_contacts = resumes.select(
        F.lit("resumes").alias("table_name"),
        F.col("file").alias("record_key"),
        first_email("text").alias("email"),
    )
    return candidate_contacts.unionByName(resume_contacts, allowMissingColumns=True)
