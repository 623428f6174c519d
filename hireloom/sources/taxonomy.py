"""The weighted skill taxonomy used for resume screening."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.conventions import DEFAULT_JOB, GOOD_TO_HAVE, MUST_HAVE
from hireloom.sources.schemas import SKILL_TAXONOMY
from hireloom.sources.tables import read_table, table_exists

log = logging.getLogger(__name__)


class Skill(NamedTuple):
    """A skill whose ``weight`` counts once if a resume matches any lowercase ``keywords`` entry."""

    skill_id: int
    category: str
    skill: str
    weight: int
    keywords: list[str]


# Default taxonomy: the skills, weights and keywords for a recruiting analytics role, with
# 80 must-have and 20 good-to-have points.
BUILT_IN_SKILLS = (
    Skill(
        1,
        MUST_HAVE,
        "Excel",
        15,
        [
            "excel",
            "spreadsheet",
            "vlookup",
            "pivot table",
            "pivot tables",
            "xlookup",
            "conditional formatting",
        ],
    ),
    Skill(
        2,
        MUST_HAVE,
        "SQL",
        15,
        [
            "sql",
            "mysql",
            "postgresql",
            "sqlite",
            "t-sql",
            "pl/sql",
            "database queries",
            "relational database",
        ],
    ),
    Skill(
        3,
        MUST_HAVE,
        "Power BI",
        12,
        [
            "power bi",
            "powerbi",
            "dax",
            "power query",
            "data visualization",
            "bi dashboards",
        ],
    ),
    Skill(
        4,
        MUST_HAVE,
        "Data Visualization",
        8,
        [
            "tableau",
            "data visualization",
            "dashboard",
            "charts",
            "reporting",
            "data studio",
            "looker",
        ],
    ),
    Skill(
        5,
        MUST_HAVE,
        "Automation",
        10,
        [
            "automation",
            "power automate",
            "automate",
            "workflow automation",
            "rpa",
            "scripting",
            "copilot",
            "co-pilot",
        ],
    ),
    Skill(
        6,
        MUST_HAVE,
        "AI / ML Basics",
        8,
        [
            "artificial intelligence",
            "machine learning",
            "ai",
            "ml",
            "nlp",
            "deep learning",
            "neural network",
        ],
    ),
    Skill(
        7,
        MUST_HAVE,
        "Analytical Skills",
        7,
        [
            "analytical",
            "problem solving",
            "problem-solving",
            "data analysis",
            "data-driven",
            "quantitative",
            "statistical",
        ],
    ),
    Skill(
        8,
        MUST_HAVE,
        "Technical Mindset",
        5,
        [
            "coding",
            "programming",
            "developer",
            "engineer",
            "technical",
            "software development",
        ],
    ),
    Skill(
        9,
        GOOD_TO_HAVE,
        "Agent-Based Systems",
        6,
        [
            "agentic",
            "agent-based",
            "autonomous agent",
            "multi-agent",
            "langchain",
            "llm agents",
        ],
    ),
    Skill(
        10,
        GOOD_TO_HAVE,
        "Data Pipelines",
        5,
        [
            "data pipeline",
            "etl",
            "data engineering",
            "airflow",
            "data integration",
            "api",
            "apis",
            "rest api",
        ],
    ),
    Skill(
        11,
        GOOD_TO_HAVE,
        "Python",
        5,
        [
            "python",
            "pandas",
            "numpy",
            "flask",
            "fastapi",
            "django",
            "jupyter",
        ],
    ),
    Skill(
        12,
        GOOD_TO_HAVE,
        "TA Analytics",
        4,
        [
            "talent acquisition",
            "talent analytics",
            "recruitment analytics",
            "hr tech",
            "ats",
            "applicant tracking",
            "talent intelligence",
            "sourcing",
            "hiring metrics",
            "time to hire",
            "time-to-hire",
        ],
    ),
)


def read_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Read the taxonomy table, falling back to the built-in skills under the default job."""
    if table_exists(spark, folder, SKILL_TAXONOMY):
        return read_table(spark, folder, SKILL_TAXONOMY)
    log.info(
        "%s has no %s table; using the built-in skills", folder, SKILL_TAXONOMY.name
    )
    rows = [{"job": DEFAULT_JOB, **skill._asdict()} for skill in BUILT_IN_SKILLS]
    return spark.createDataFrame(rows, SKILL_TAXONOMY.ddl)


def collect_job_skills(
    taxonomy: DataFrame, job: str = DEFAULT_JOB, max_skills: int = 100_000
) -> list[Skill]:
    """Collect a job's skills in ``skill_id`` order. Each match record already lists this many."""
    rows = (
        taxonomy.where(F.col("job") == job).select(*Skill._fields).take(max_skills + 1)
    )
    if len(rows) > max_skills:
        raise ValueError(
            f"job {job!r} has over {max_skills} skills; is the taxonomy corrupt?"
        )
    if not rows:
        log.warning("the taxonomy has no skills for job %r, so nothing will match", job)
    return sorted(Skill(*row) for row in rows)


def read_job_skills(
    spark: SparkSession, folder: str, job: str = DEFAULT_JOB
) -> list[Skill]:
    return collect_job_skills(read_taxonomy(spark, folder), job)
