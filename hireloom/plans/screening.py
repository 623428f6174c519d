"""Jobs that read resumes and screen them against the skills for a job opening.

Skills for ``job`` come from the taxonomy table in ``data_dir``, falling back to the built-in skills
if the table doesn't exist. ``resume_path`` specifies drop folders or files to read instead of a
stored table. A ``manifest`` lists either drop folders or the files in a single drop folder.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.conventions import DEFAULT_JOB
from hireloom.operators import documents, inventory, outcomes, publishing, screening
from hireloom.operators.partitioning import repartition_if_underparallelized
from hireloom.sources.exports import MALFORMED, read_exchange, write_exchange
from hireloom.sources.resume_folder import (
    Locations,
    read_file_digests,
    read_resume_files,
)
from hireloom.sources.schemas import (
    CANDIDATES,
    GITHUB_PROFILES,
    GITHUB_REPOS,
    INVENTORY_REPORT,
    RESUME_INVENTORY,
    RESUMES,
)
from hireloom.sources.scratch import resolve_output_dir
from hireloom.sources.tables import read_table, read_tables, write_table
from hireloom.sources.taxonomy import read_job_skills

log = logging.getLogger(__name__)

MATCHES_EXPORT = "resume_matches"


def _read_stored_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underparallelized(read_table(spark, data_dir, RESUMES))


def read_resumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume_path: Locations = None,
    parse_pdfs: bool = False,
    manifest: str | None = None,
) -> DataFrame:
    """Decode resume files into the ``resumes`` table so downstream jobs avoid small-file reads."""
    files = read_resume_files(spark, data_dir, resume_path, manifest)
    texts = documents.resume_texts(files, parse_pdfs)
    resumes = write_table(texts, resolve_output_dir(spark, out_dir), RESUMES)
    return resumes.select("file", "text", F.isnotnull("error").alias("failed"), "error")


def inventory_resume_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume_path: Locations = None,
    manifest: str | None = None,
) -> DataFrame:
    """List every file in the drop folders with its screening status, and identify duplicates.

    The status is 'screened', 'in_subfolder' or 'unsupported'. Duplicates are byte-identical files.
    Overwrites ``resume_inventory``. File and byte counts per status are logged and written to
    ``inventory_report``. The drop folders are not modified.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    files = read_file_digests(spark, data_dir, resume_path, manifest)
    inventory_df = write_table(
        inventory.file_inventory(files), out_dir, RESUME_INVENTORY
    )
    report = write_table(
        inventory.inventory_totals(inventory_df), out_dir, INVENTORY_REPORT
    )
    # Safe to collect: the report has at most three rows, one per status.
    for row in report.collect():
        log.info("%s: %d files of %d bytes, among them %d copies of %d bytes", *row)
    return inventory_df


def extract_pdf_text(
    spark: SparkSession,
    data_dir: str,
    resume_path: Locations = None,
    manifest: str | None = None,
) -> DataFrame:
    """Extract the text of each PDF resume in page order, recording an error for corrupt files."""
    files = read_resume_files(spark, data_dir, resume_path, manifest)
    return documents.extract_pdf_text(files).drop("received_at")


def extract_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the candidate's name and email from each resume."""
    with_names = screening.extract_name(read_table(spark, data_dir, RESUMES))
    return screening.extract_email(with_names).select("file", "name", "email")


def match_skills(
    spark: SparkSession, data_dir: str, job: str = DEFAULT_JOB
) -> DataFrame:
    """List the skills found in each resume, with the matching keyword for each skill."""
    resumes = _read_stored_resumes(spark, data_dir)
    return screening.match_skills(resumes, read_job_skills(spark, data_dir, job))


def screen_resumes(
    spark: SparkSession,
    data_dir: str,
    job: str = DEFAULT_JOB,
    resume_path: Locations = None,
    manifest: str | None = None,
) -> DataFrame:
    """Build each resume's match record: contact details, score, and matched and missing skills."""
    if resume_path or manifest:
        files = read_resume_files(spark, data_dir, resume_path, manifest)
        resumes = documents.resume_texts(files, parse_pdfs=True)
    else:
        resumes = _read_stored_resumes(spark, data_dir)
    return screening.screen_resumes(resumes, read_job_skills(spark, data_dir, job))


def match_json(
    spark: SparkSession,
    data_dir: str,
    job: str = DEFAULT_JOB,
    resume_path: Locations = None,
    manifest: str | None = None,
) -> DataFrame:
    """Serialize each match record to JSON, keyed by file name, for a queue or an API."""
    return publishing.match_json(
        screen_resumes(spark, data_dir, job, resume_path, manifest)
    )


def screen_resumes_to_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    job: str = DEFAULT_JOB,
    resume_path: Locations = None,
    manifest: str | None = None,
) -> DataFrame:
    """Publish the match records as JSON lines in ``resume_matches.json``; read them back."""
    out_dir = resolve_output_dir(spark, out_dir)
    matches = screen_resumes(spark, data_dir, job, resume_path, manifest)
    write_exchange(matches, out_dir, MATCHES_EXPORT, "json")
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in matches.dtypes)
    return read_exchange(spark, out_dir, MATCHES_EXPORT, ddl, "json").drop(MALFORMED)


def rank_resumes(
    spark: SparkSession, data_dir: str, job: str = DEFAULT_JOB, top: int | None = None
) -> DataFrame:
    """Rank all resumes by match percentage and report their coverage of each skill category."""
    coverage = screening.skill_coverage(screen_resumes(spark, data_dir, job)).select(
        "file",
        "match_score",
        "match_pct",
        "must_have_coverage",
        "good_to_have_coverage",
    )
    return screening.rank_resumes(coverage, top)


def rank_resume_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    job: str = DEFAULT_JOB,
    resume_path: Locations = None,
    manifest: str | None = None,
) -> DataFrame:
    """Screen a folder of resumes and export the ranking as CSV, overwriting the previous export.

    PDFs are screened on their extracted text. Unreadable files appear in the ranking as errors.
    Nothing is written if no resumes are found.
    """
    files = read_resume_files(spark, data_dir, resume_path, manifest)
    resumes = documents.resume_texts(files, parse_pdfs=True)
    matches = screening.screen_resumes(resumes, read_job_skills(spark, data_dir, job))
    ranked = screening.rank_resumes(matches)
    if ranked.isEmpty():
        source = resume_path or manifest or data_dir
        log.warning("found no resumes in %s; no ranking is written", source)
    else:
        publishing.export_ranking(ranked, resolve_output_dir(spark, out_dir))
    return publishing.ranking_sheet(ranked)


def screen_pdf_resumes(
    spark: SparkSession, data_dir: str, job: str = DEFAULT_JOB
) -> DataFrame:
    """Build match records for PDF resumes only, including the error for unreadable files."""
    skills = read_job_skills(spark, data_dir, job)
    return screening.screen_resumes(extract_pdf_text(spark, data_dir), skills)


def match_score_vs_outcome(
    spark: SparkSession, data_dir: str, job: str = DEFAULT_JOB
) -> DataFrame:
    """Evaluate screening quality by comparing hire rates across match score bands."""
    candidates = read_table(spark, data_dir, CANDIDATES)
    resumes = _read_stored_resumes(spark, data_dir)
    skills = read_job_skills(spark, data_dir, job)
    return outcomes.match_score_vs_outcome(candidates, resumes, skills)


def screening_cutoff_curve(
    spark: SparkSession, data_dir: str, job: str = DEFAULT_JOB
) -> DataFrame:
    """Compute the percentage of candidates and hires retained at each score cutoff."""
    candidates = read_table(spark, data_dir, CANDIDATES)
    resumes = _read_stored_resumes(spark, data_dir)
    skills = read_job_skills(spark, data_dir, job)
    return outcomes.screening_cutoff_curve(candidates, resumes, skills)


def candidate_dossier(
    spark: SparkSession, data_dir: str, job: str = DEFAULT_JOB
) -> DataFrame:
    """Join each candidate's stage, resume score and GitHub metrics into one row."""
    candidates, profiles, repos = read_tables(
        spark, data_dir, CANDIDATES, GITHUB_PROFILES, GITHUB_REPOS
    )
    resumes = _read_stored_resumes(spark, data_dir)
    skills = read_job_skills(spark, data_dir, job)
    return outcomes.candidate_dossier(candidates, resumes, skills, profiles, repos)
