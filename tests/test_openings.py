from collections import Counter

import pytest
from pyspark.sql import functions as F

from hireloom.operators import openings, resume_language
from hireloom.plans import openings as jobs
from hireloom.plans import openings_sql
from hireloom.sources.schemas import RESUMES, SKILL_TAXONOMY
from hireloom.sources.tables import read_tables
from tests import brute_force
from tests.support import (
    assert_same_records,
    collect_as_map,
    make_df,
    records,
    sql_records,
    read_parquet_rows,
    collect_tuples,
)


def test_keyword_hits_are_unchanged_when_taxonomy_exceeds_compile_limit(
    spark, awkward_dir
):
    resumes_df, taxonomy_df = read_tables(spark, awkward_dir, RESUMES, SKILL_TAXONOMY)

    def collect_hits(**options):
        hits_df = openings.resume_keywords(resumes_df, taxonomy_df, **options)
        return collect_as_map(
            hits_df.withColumn("hits", F.sort_array("hits")), "file", "hits"
        )

    assert collect_hits(max_compiled=3) == collect_hits()


@pytest.mark.parametrize("slots", [2, 25])
def test_interview_slots_match_greedy_assignment(spark, data_dir, slots):
    pairs_sql = f"SELECT file, job, match_pct FROM ({openings_sql.JOB_SCORES}) ORDER BY 3 DESC, 1, 2"
    expected, filled_slots = {}, Counter()
    for pair in sql_records(data_dir, pairs_sql):
        if pair["file"] not in expected and filled_slots[pair["job"]] < slots:
            expected[pair["file"]] = pair
            filled_slots[pair["job"]] += 1
    assigned_df = jobs.assign_interview_slots(spark, data_dir, slots)
    assert_same_records(records(assigned_df), list(expected.values()))


def test_suggests_cooccurring_phrase_once_and_excludes_names(spark):
    # Synthetic resumes: both 'query plans' and one candidate's name co-occur with the skill.
    texts = ["Ada Byron\nsql server, and query plans; teamwork"] * 30
    texts += ["Bo\nquery plans, teamwork"] * 4 + ["Cy\ngardening, teamwork"] * 60
    resumes_df = make_df(
        spark, RESUMES, [{"file": str(n), "text": t} for n, t in enumerate(texts)]
    )
    # Use far more skills than any single job has; only the first appears in the resumes.
    keywords = {"SQL": ["sql server"]} | {
        f"skill {n}": [f"word{n}"] for n in range(10_050)
    }
    rows = [{"skill": skill, "keywords": words} for skill, words in keywords.items()]
    taxonomy_df = make_df(spark, SKILL_TAXONOMY, rows)
    suggestions_df = resume_language.suggest_taxonomy_keywords(resumes_df, taxonomy_df)
    assert collect_tuples(
        suggestions_df, "skill", "rank", "phrase", "resumes", "new_matches"
    ) == [("SQL", 1, "query plans", 30, 4)]


def test_suggestions_exclude_existing_keywords_and_do_not_overcount(spark, data_dir):
    taxonomy = read_parquet_rows(data_dir, SKILL_TAXONOMY)
    texts = [
        row["text"]
        for row in read_parquet_rows(data_dir, RESUMES)
        if row["error"] is None
    ]
    for row in records(jobs.suggest_taxonomy_keywords(spark, data_dir)):
        assert all(row["phrase"] not in skill["keywords"] for skill in taxonomy)
        document_frequency = sum(
            brute_force.holds(text, row["phrase"]) for text in texts
        )
        assert row["resumes"] + row["new_matches"] <= document_frequency


def test_talent_pool_suggestions_match_additional_resumes(spark, large_sample_dir):
    suggestions = records(
        jobs.suggest_keywords_from_talent_pool(spark, large_sample_dir)
    )
    assert len({row["skill"] for row in suggestions if row["new_matches"] > 0}) > 10
