"""Resume screening against the skills for one job.

A resume is a row of ``(file, text, error)``. Its text is searched once and never shuffled; scores
and skill lists are derived from the small set of matched keywords.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.conventions import SKILL_CATEGORIES
from hireloom.functions.contacts import candidate_name, first_email
from hireloom.functions.expressions import constant, with_pushdown_barrier
from hireloom.functions.keywords import find_keywords
from hireloom.functions.numbers import percent
from hireloom.operators.ordering import with_global_rank
from hireloom.sources.scratch import cached
from hireloom.sources.taxonomy import Skill

FAILED_NAME = "ERROR"
SKILL_LISTS = tuple(
    f"{category}_{state}"
    for category in SKILL_CATEGORIES
    for state in ("matched", "missing")
)
MATCH_RECORD = (
    "file",
    "name",
    "email",
    "match_score",
    "max_score",
    "match_pct",
    *SKILL_LISTS,
)

_SKILLS_TYPE = (
    "array<struct<skill_id bigint, category string, skill string, weight int, "
    "keywords array<string>>>"
)


def filter_readable_resumes(resumes: DataFrame) -> DataFrame:
    return resumes.filter(F.isnull("error"))


def extract_name(resumes: DataFrame) -> DataFrame:
    """Add the candidate's ``name``, extracted from the first line on a best-effort basis."""
    name = F.when(F.isnull("error"), candidate_name("text")).otherwise(FAILED_NAME)
    return resumes.withColumn("name", name)


def extract_email(resumes: DataFrame) -> DataFrame:
    """Add ``email``, the first email address found in the text."""
    return resumes.withColumn("email", F.when(F.isnull("error"), first_email("text")))


def with_keyword_hits(resumes: DataFrame, skills: Sequence[Skill]) -> DataFrame:
    """Add ``hits``, the skill keywords found in each text. Failed resumes have no hits."""
    keywords = (keyword for skill in skills for keyword in skill.keywords)
    text = F.when(F.isnull("error"), F.col("text"))
    return resumes.withColumn(
        "hits", with_pushdown_barrier(find_keywords(text, keywords))
    )


def filter_skills_by_hits(skills: Sequence[Skill], hit: bool = True) -> Column:
    """Return the skills with a keyword in ``hits``, or the unmatched skills if ``hit`` is false."""
    skill_array = constant([skill._asdict() for skill in skills], _SKILLS_TYPE)
    return F.filter(
        skill_array, lambda skill: F.arrays_overlap(skill["keywords"], "hits") == hit
    )


def match_skills(resumes: DataFrame, skills: Sequence[Skill]) -> DataFrame:
    """Return one row per resume and matched skill, with the skill's first matching keyword."""
    matched = with_keyword_hits(filter_readable_resumes(resumes), skills).select(
        "file", "hits", F.inline(filter_skills_by_hits(skills))
    )
    matched_keyword = F.get(F.array_intersect("keywords", "hits"), 0)
    return matched.withColumn("keyword", matched_keyword).drop("hits", "keywords")


def _with_scores(resume_hits: DataFrame, skills: Sequence[Skill]) -> DataFrame:
    score = F.aggregate(
        filter_skills_by_hits(skills),
        F.lit(0),
        lambda acc, skill: acc + skill["weight"],
    )
    max_score = F.when(
        F.isnull("error"), sum(skill.weight for skill in skills)
    ).otherwise(0)
    return resume_hits.withColumns(
        {"match_score": score, "max_score": max_score}
    ).withColumn(
        "match_pct", F.zeroifnull(F.bround(percent("match_score", "max_score"), 1))
    )


def _with_skill_lists(resume_hits: DataFrame, skills: Sequence[Skill]) -> DataFrame:
    columns = {}
    for category in SKILL_CATEGORIES:
        category_skills = [skill for skill in skills if skill.category == category]
        missing = filter_skills_by_hits(category_skills, hit=False)["skill"]
        columns[f"{category}_matched"] = filter_skills_by_hits(category_skills)["skill"]
        columns[f"{category}_missing"] = F.when(F.isnull("error"), missing).otherwise(
            F.array()
        )
    return resume_hits.withColumns(columns)


def match_score(resumes: DataFrame, skills: Sequence[Skill]) -> DataFrame:
    """Add ``match_score``, ``max_score`` and ``match_pct``; all are 0 for a failed resume."""
    return _with_scores(with_keyword_hits(resumes, skills), skills).drop("hits")


def skill_gaps(resumes: DataFrame, skills: Sequence[Skill]) -> DataFrame:
    """Add each category's matched and missing skills; all four are empty for a failed resume."""
    return _with_skill_lists(with_keyword_hits(resumes, skills), skills).drop("hits")


def screen_resumes(resumes: DataFrame, skills: Sequence[Skill]) -> DataFrame:
    """Return the full match record for every resume, retaining failed resumes with their error."""
    with_hits = with_keyword_hits(extract_email(extract_name(resumes)), skills)
    return _with_skill_lists(_with_scores(with_hits, skills), skills).select(
        *MATCH_RECORD, "error"
    )


def skill_coverage(matches: DataFrame) -> DataFrame:
    """Add each category's coverage, such as '4/8' for four skills matched out of eight."""
    coverage = {}
    for category in SKILL_CATEGORIES:
        matched = F.size(f"{category}_matched")
        missing = F.size(f"{category}_missing")
        coverage[f"{category}_coverage"] = F.concat_ws("/", matched, matched + missing)
    return matches.withColumns(coverage)


def rank_resumes(matches: DataFrame, top: int | None = None) -> DataFrame:
    """Prepend ``rank`` (1..n) by match percentage, then file name; ``top`` keeps the top N rows."""
    order = [F.desc("match_pct"), F.asc("file")]
    if top is not None:
        matches = matches.orderBy(*order).limit(top)
    # Sorting samples its input first; without the cache every text would be searched twice.
    with cached(matches):
        return with_global_rank(matches, order)
