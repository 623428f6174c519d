"""Screen resumes against all job openings at once.

Each resume is scanned once for the keywords of every job. Later steps join and aggregate on the
matched keywords, so a resume is only paired with jobs that share a keyword with it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.conventions import MUST_HAVE
from hireloom.functions.expressions import with_pushdown_barrier
from hireloom.functions.keywords import (
    WORD_CHARACTERS,
    extract_at_word_starts,
    find_keywords,
)
from hireloom.functions.numbers import percent
from hireloom.operators.joins import salted_left_join
from hireloom.operators.keyed import top_per_group
from hireloom.operators.partitioning import repartition_for_fanout
from hireloom.operators.screening import filter_readable_resumes
from hireloom.sources.scratch import checkpointed

# Up to this many distinct keywords are compiled into one regex, which is sent with every task.
MAX_COMPILED_KEYWORDS = 20_000

_PROPOSALS_PER_CHECKPOINT = 4


def _is_must_have() -> Column:
    return F.col("category") == MUST_HAVE


def _hits_by_join(resumes: DataFrame, keywords: DataFrame) -> DataFrame:
    """Find hits by joining each possible start position to the keywords on their first word."""

    def extract_first_word(column: str) -> Column:
        return F.regexp_extract(column, rf"(?s)\A(?:[{WORD_CHARACTERS}]+|.)", 0).alias(
            "word"
        )

    def is_match(keyword: Column) -> Column:
        next_character = F.substring("ahead", F.length(keyword) + 1, 1)
        return F.startswith("ahead", keyword) & next_character.rlike(
            f"[^{WORD_CHARACTERS}]"
        )

    max_length = keywords.agg(F.max(F.length("keyword"))).first()[0]
    lookaheads = extract_at_word_starts(
        F.concat(F.lower("text"), F.lit(" ")), f".{{1,{max_length + 1}}}"
    )
    snippets = resumes.select("file", F.explode(lookaheads).alias("ahead"))
    keyword_index = keywords.groupBy(extract_first_word("keyword")).agg(
        F.collect_list("keyword").alias("begun")
    )
    hits = (
        salted_left_join(
            snippets.select("*", extract_first_word("ahead")),
            keyword_index,
            "word",
            spread_by="file",
        )
        .select("file", F.explode(F.filter("begun", is_match)).alias("keyword"))
        .groupBy("file")
        .agg(F.collect_set("keyword").alias("hits"))
    )
    return resumes.join(hits, "file", "left").withColumn(
        "hits", F.coalesce("hits", F.array())
    )


def resume_keywords(
    resumes: DataFrame,
    taxonomy: DataFrame,
    *carried: str,
    max_compiled: int | None = None,
) -> DataFrame:
    """Return ``file``, the ``carried`` columns and the keyword ``hits`` of each readable resume."""
    max_compiled = MAX_COMPILED_KEYWORDS if max_compiled is None else max_compiled
    keywords = taxonomy.select(F.explode("keywords").alias("keyword")).distinct()
    vocabulary = [row.keyword for row in keywords.limit(max_compiled + 1).collect()]
    if len(vocabulary) > max_compiled:
        return _hits_by_join(filter_readable_resumes(resumes), keywords).select(
            "file", *carried, "hits"
        )
    hits = with_pushdown_barrier(find_keywords("text", vocabulary))
    return filter_readable_resumes(resumes).select("file", *carried, hits.alias("hits"))


def _with_job_totals(taxonomy: DataFrame) -> DataFrame:
    job_window = Window.partitionBy("job")
    return taxonomy.withColumns(
        {
            "max_score": F.sum("weight").over(job_window).cast("int"),
            "must_haves": F.count_if(_is_must_have()).over(job_window),
        }
    )


def _skill_keywords(taxonomy: DataFrame) -> DataFrame:
    return taxonomy.withColumn("keyword", F.explode(F.array_distinct("keywords")))


def _keyword_matches(
    hits: DataFrame, taxonomy: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one row per resume, skill and matched keyword.

    The only shuffle happens before the explode, while each resume is still one small row. All later
    per-resume steps reuse that partitioning.
    """
    partitioned = repartition_for_fanout(hits, "file")
    exploded = partitioned.select("file", F.explode_outer("hits").alias("keyword"))
    return exploded.join(_skill_keywords(_with_job_totals(taxonomy)), "keyword", how)


def job_scores(
    hits: DataFrame, taxonomy: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Return each resume's score and unrounded ``match_pct`` for jobs where it scores above zero.

    With ``keep_unmatched``, every resume appears, if only in a row with a null job.
    """
    weighted_skills = taxonomy.filter(F.col("weight") > 0)
    return (
        _keyword_matches(hits, weighted_skills, "left" if keep_unmatched else "inner")
        .select("file", "job", "max_score", "skill_id", "weight")
        .distinct()
        .groupBy("file", "job", "max_score")
        .agg(F.sum("weight").cast("int").alias("match_score"))
        .withColumn("match_pct", percent("match_score", "max_score"))
    )


def shortlist_per_job(
    resumes: DataFrame, taxonomy: DataFrame, size: int = 50
) -> DataFrame:
    """Return the top ``size`` resumes per job, with their missing must-have skills."""
    hits = checkpointed(resume_keywords(resumes, taxonomy))
    shortlist = top_per_group(
        job_scores(hits, taxonomy), ["job"], [F.desc("match_score"), "file"], size
    )
    required = F.when(_is_must_have(), F.struct("skill_id", "skill", "keywords"))
    jobs = taxonomy.groupBy("job").agg(
        F.sort_array(F.collect_list(required)).alias("required")
    )
    missing = F.filter(
        "required", lambda skill: ~F.arrays_overlap(skill["keywords"], "hits")
    )
    return (
        shortlist.join(hits, "file")
        .join(jobs, "job")
        .withColumn("must_have_missing", missing["skill"])
        .select("job", "rank", "file", "match_score", "max_score", "must_have_missing")
    )


def best_job_per_resume(resumes: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the two best-matching jobs per readable resume, with nulls if fewer match."""
    scores = job_scores(
        resume_keywords(resumes, taxonomy), taxonomy, keep_unmatched=True
    )
    resume_window = Window.partitionBy("file").orderBy(
        F.desc_nulls_last("match_pct"), "job"
    )
    return (
        scores.select(
            "file",
            F.col("job").alias("best_job"),
            F.col("match_pct").alias("best_pct"),
            F.lead("job").over(resume_window).alias("second_job"),
            F.lead("match_pct").over(resume_window).alias("second_pct"),
            F.row_number().over(resume_window).alias("choice"),
        )
        .filter("choice = 1")
        .drop("choice")
    )


def skill_gap_report(resumes: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count, per skill, the resumes that have it, lack it, and lack it but no other must-have.

    Individual gaps are never materialised. A near miss is a resume with all but one of a job's
    must-haves, so a skill's ``sole_gap`` is the job's near misses minus those that have the skill.
    """
    must_haves_matched = F.count_if(_is_must_have()).over(
        Window.partitionBy("file", "job")
    )
    skill_counts = (
        _keyword_matches(resume_keywords(resumes, taxonomy), taxonomy)
        .select("file", "job", "must_haves", "skill_id", "category")
        .distinct()
        .withColumn(
            "is_one_short",
            _is_must_have() & (must_haves_matched == F.col("must_haves") - 1),
        )
        .groupBy("skill_id")
        .agg(
            F.count("*").alias("matched"),
            F.count_if("is_one_short").alias("short_holders"),
        )
    )
    missing_count = filter_readable_resumes(resumes).agg(F.count("*")).scalar() - F.col(
        "matched"
    )
    # Each near miss is counted once per matched must-have, so divide to get the number of resumes.
    near_miss_count = F.call_function(
        "div", F.col("short_holdings"), F.col("must_haves") - 1
    )
    sole_gap = (
        F.when(~_is_must_have(), 0)
        .when(F.col("must_haves") == 1, F.col("missing"))
        .otherwise(near_miss_count - F.col("short_holders"))
    )
    return (
        _with_job_totals(taxonomy)
        .join(skill_counts, "skill_id", "left")
        .fillna({"matched": 0, "short_holders": 0})
        .withColumn(
            "short_holdings", F.sum("short_holders").over(Window.partitionBy("job"))
        )
        .withColumn("missing", missing_count)
        .withColumn("sole_gap", sole_gap)
        .select(
            "skill_id", "job", "category", "skill", "matched", "missing", "sole_gap"
        )
    )


def keyword_audit(resumes: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count matching resumes per skill and keyword, and those where it is the skill's only hit."""
    is_sole_hit = F.count("*").over(Window.partitionBy("file", "skill_id")) == 1
    hit_counts = (
        _keyword_matches(resume_keywords(resumes, taxonomy), taxonomy)
        .withColumn("is_sole", is_sole_hit)
        .groupBy("skill_id", "keyword")
        .agg(
            F.count("*").alias("resumes_hit"), F.count_if("is_sole").alias("sole_hits")
        )
    )
    return (
        _skill_keywords(taxonomy)
        .select("skill_id", "keyword", "job", "skill")
        .join(hit_counts, ["skill_id", "keyword"], "left")
        .fillna({"resumes_hit": 0, "sole_hits": 0})
    )


def assign_interview_slots(
    resumes: DataFrame, taxonomy: DataFrame, slots: int = 25
) -> DataFrame:
    """Compute a stable matching of resumes to jobs with ``slots`` each, by deferred acceptance.

    In each round, every job invites its best remaining resumes, and each invited resume withdraws
    from the jobs ranked below its best invitation. This repeats until no resume has more than one
    invitation. A job never needs more resumes than the total number of slots across all jobs, so
    each ranking is truncated to that length up front.
    """
    job_order = [F.desc("match_pct"), "file"]
    scores = job_scores(resume_keywords(resumes, taxonomy), taxonomy)
    total_slots = slots * taxonomy.select("job").distinct().count()
    pairs = top_per_group(
        scores.select("file", "job", "match_pct"), ["job"], job_order, total_slots
    )

    is_invited = (
        F.row_number().over(Window.partitionBy("job").orderBy(*job_order)) <= slots
    )
    preferred_jobs_window = (
        Window.partitionBy("file")
        .orderBy(F.desc("match_pct"), "job")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_withdrawn = F.count_if("invited").over(preferred_jobs_window) > 0
    pairs = pairs.drop("rank").withColumn("withdrawn", F.lit(False))
    while True:
        for _ in range(_PROPOSALS_PER_CHECKPOINT):
            pairs = pairs.filter("NOT withdrawn").withColumn("invited", is_invited)
            pairs = pairs.withColumn("withdrawn", is_withdrawn)
        pairs = checkpointed(pairs)
        if pairs.filter("invited AND withdrawn").isEmpty():
            return pairs.filter("invited").select("file", "job", "match_pct")
