"""Command-line interface: ``python -m hireloom JOB --data-dir FOLDER``, plus per-job options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from hireloom.catalog import JOBS
from hireloom.session import build_session
from hireloom.sources.deliveries import SourceFileChangedError
from hireloom.sources.expiry import IncompleteCleanupError
from hireloom.sources.tables import ConcurrentWriteError
from hireloom.streaming.runner import TriggerConfig


def _parse_date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


# argparse settings for each job parameter. A job exposes only the options in its signature.
_OPTIONS = {
    "data_dir": {"required": True, "help": "folder that holds the input tables"},
    "out_dir": {
        "required": True,
        "help": "folder for the tables and files that the job writes",
    },
    "resume_path": {
        "nargs": "+",
        "help": "resume folders or files to read instead of a table",
    },
    "manifest": {
        "help": "Parquet table or .txt file of the folder's paths, or of folders"
    },
    "delivery_dir": {
        "help": "folder to which applications are delivered, at any depth"
    },
    "delivery_format": {
        "choices": ["parquet", "json"],
        "help": "format of the delivered files",
    },
    "report_dir": {"help": "folder for the reports, if not that of the tables"},
    "verify": {
        "action": "store_true",
        "help": "reread taken files even if their times are equal",
    },
    "tables": {"nargs": "+", "help": "names of the tables to look at, if not all"},
    "keep": {
        "type": int,
        "help": "replaced versions of each table to spare for running readers",
    },
    "parse_pdfs": {
        "action": "store_true",
        "help": "read PDFs instead of listing them as errors",
    },
    "job": {"help": "the job opening in the taxonomy whose skills are used"},
    "as_of": {"type": _parse_date, "help": "reporting date, as YYYY-MM-DD or 'today'"},
    "cutoff": {
        "type": _parse_date,
        "help": "learn from the rows before this date, predict the others",
    },
    "last_known": {"type": _parse_date, "help": "the last day to learn from"},
    "by": {"nargs": "+", "help": "candidate columns to slice by"},
    "top": {"type": int, "help": "keep only this many of the best"},
    "size": {"type": int, "help": "length of each list"},
    "count": {"type": int, "help": "results for each developer or skill"},
    "slots": {"type": int, "help": "interview slots for each opening"},
    "segments": {"type": int, "help": "number of pools"},
    "min_percent": {
        "type": float,
        "help": "share of all candidates that makes a set frequent",
    },
    "recent_weeks": {"type": int, "help": "weeks from which level and trend are taken"},
    "longest_phrase": {"type": int, "help": "the most words in a proposed keyword"},
    "min_resumes": {
        "type": int,
        "help": "resumes that must hold a proposal and its skill",
    },
    "min_lift": {
        "type": float,
        "help": "how much likelier a proposal must make its skill",
    },
    "min_evidence": {
        "type": float,
        "help": "the G statistic that a proposal must reach",
    },
    "retention_days": {
        "type": int,
        "help": "days for which contact details and resumes are kept",
    },
    "interval": {"help": "keep watching for files this often, such as '1 minute'"},
    "files_per_batch": {"type": int, "help": "the most files in one batch"},
}


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable, option_specs: Mapping
) -> None:
    parameters = dict(inspect.signature(job).parameters)
    del parameters["spark"]
    if parameters.pop("pace", None):
        parameters |= inspect.signature(TriggerConfig).parameters
    for name, parameter in parameters.items():
        option = {"default": parameter.default, **option_specs[name]}
        if parameter.default and not option.get("required"):
            option["help"] += " (default: %(default)s)"
        parser.add_argument(f"--{name.replace('_', '-')}", **option)


def build_parser(
    program: str = "hireloom",
    description: str = "Recruiting analytics on Spark.",
    jobs: Mapping[str, Callable] = JOBS,
    extra_options: Mapping[str, dict] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(command=job)
        _add_job_options(subparser, job, {**_OPTIONS, **(extra_options or {})})
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    options = vars(parser.parse_args(argv))
    job = options.pop("command")
    save_dir = options.pop("save")
    show_rows = options.pop("show")
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("interval"), options.pop("files_per_batch")
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hireloom").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = job(spark, **options)
    except (
        SourceFileChangedError,
        IncompleteCleanupError,
        ConcurrentWriteError,
    ) as error:
        parser.exit(1, f"{error}\n")
    if save_dir:
        result.write.parquet(save_dir)
        result = spark.read.parquet(save_dir)
    if show_rows:
        result.show(show_rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    run(build_parser(), argv)
