"""Export reports and screening results as CSV and JSON."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators.funnel import funnel_reports
from hireloom.operators.screening import SKILL_LISTS
from hireloom.session import run_concurrently
from hireloom.sources.exports import write_listing_csv, write_report_csv

RANKING_EXPORT = "candidate_match_ranking"
MISSING_EMAIL = "N/A"

# Maps each exported ranking column to its CSV header.
RANKING_HEADINGS = {
    "rank": "Rank",
    "file": "File",
    "name": "Candidate Name",
    "email": "Email",
    "match_score": "Match Score",
    "max_score": "Max Score",
    "match_pct": "Match %",
    "must_have_matched": "Must-Have Matched",
    "must_have_missing": "Must-Have Missing",
    "good_to_have_matched": "Good-to-Have Matched",
    "good_to_have_missing": "Good-to-Have Missing",
}


def export_reports(
    candidates: DataFrame, transitions: DataFrame, out_dir: str
) -> list[str]:
    """Write the eight hiring reports concurrently as ``<name>.csv`` and return their names."""
    reports = funnel_reports(candidates, transitions)
    write_tasks = [
        partial(write_report_csv, report, out_dir, name)
        for name, report in reports.items()
    ]
    run_concurrently(candidates.sparkSession, *write_tasks)
    return list(reports)


def ranking_sheet(ranked: DataFrame) -> DataFrame:
    """Flatten ranked match records for spreadsheet export."""
    skill_strings = {name: F.array_join(name, "; ") for name in SKILL_LISTS}
    return (
        ranked.withColumns(skill_strings)
        .fillna({"email": MISSING_EMAIL})
        .select(*RANKING_HEADINGS)
    )


def export_ranking(ranked: DataFrame, out_dir: str) -> None:
    """Write ranked match records as CSV with recruiter-facing column headers."""
    sheet = ranking_sheet(ranked).withColumnsRenamed(RANKING_HEADINGS)
    write_listing_csv(sheet, out_dir, RANKING_EXPORT)


def match_json(matches: DataFrame) -> DataFrame:
    """Serialize matches to JSON as ``(file, record)`` rows, preserving arrays and null fields."""
    record = F.to_json(F.struct(*matches.columns), {"ignoreNullFields": "false"})
    return matches.select("file", record.alias("record"))
