"""Streaming job that screens resume files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.conventions import DEFAULT_JOB
from hireloom.operators import documents, screening
from hireloom.sources.resume_folder import filter_resume_files
from hireloom.sources.schemas import RESUME_FILES, Table
from hireloom.sources.scratch import resolve_output_dir
from hireloom.sources.tables import conform_to_schema, get_source_path, read_table
from hireloom.sources.taxonomy import read_job_skills
from hireloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)

SCREENED_RESUMES = Table(
    "live_screened_resumes",
    "file string, match_score int, must_have_missing array<string>, failed boolean",
)


def stream_resume_screening(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    job: str = DEFAULT_JOB,
) -> DataFrame:
    """Append each new resume's score and missing must-have skills to a table.

    The query is stateless and needs no shuffle. Spark's file sink guarantees exactly-once output.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    files = filter_resume_files(
        read_stream(spark, data_dir, RESUME_FILES, out_dir, pace)
    )
    skills = read_job_skills(spark, data_dir, job)
    matches = screening.screen_resumes(documents.resume_texts(files), skills)
    results = conform_to_schema(
        matches.withColumn("failed", F.isnotnull("error")), SCREENED_RESUMES
    )
    writer = results.writeStream.format("parquet").option(
        "path", get_source_path(out_dir, SCREENED_RESUMES)
    )
    run_stream(spark, writer, out_dir, SCREENED_RESUMES, pace)
    return read_table(spark, out_dir, SCREENED_RESUMES)
