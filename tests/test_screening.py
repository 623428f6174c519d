"""Tests for reading and screening resumes. All resumes are synthetic."""

import csv
import json
from random import Random

import pytest
from pyspark.sql import functions as F

from hireloom.functions.contacts import candidate_name, first_email
from hireloom.functions.keywords import find_keywords
from hireloom.functions.text import decode_utf8
from hireloom.operators import documents, publishing, screening
from hireloom.plans import screening as jobs
from hireloom.sources.resume_folder import DropFolders
from hireloom.sources.schemas import RESUME_FILES, RESUMES
from hireloom.sources.tables import read_table
from hireloom.sources.taxonomy import BUILT_IN_SKILLS
from tests import brute_force
from tests.support import (
    assert_same_records,
    collect_as_map,
    make_df,
    records,
    read_parquet_rows,
    collect_tuples,
)


def make_resumes_df(spark, texts):
    return make_df(spark, RESUMES, [{"file": text, "text": text} for text in texts])


def apply_to_texts(spark, column_fn, texts):
    return collect_as_map(
        make_resumes_df(spark, texts).withColumn("out", column_fn("text")),
        "text",
        "out",
    )


@pytest.fixture
def drop_folder(awkward_dir, tmp_path):
    """Write the edge-case resume files to disk and return their directory."""
    for row in read_parquet_rows(awkward_dir, RESUME_FILES):
        path = tmp_path / "drop box" / row["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"])
    return str(tmp_path / "drop box")


def test_candidate_name_uses_first_line_only_if_valid(spark):
    valid = {"\n  Ada B \r\nx": "Ada B", "x" * 59: "x" * 59, "WWW Smith": "WWW Smith"}
    invalid = [
        "x" * 60,
        "Flat 12345",
        "Flat １２３４５",
        "a@b\nAda",
        "http",
        "www",
        " \n",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid, "Unknown Candidate")
    assert apply_to_texts(spark, candidate_name, expected) == expected


def test_first_email_is_extracted_quickly_even_after_very_long_token(spark):
    expected = {
        "to A.b+c@Mail.example, d@e.example": "A.b+c@Mail.example",
        "a@b@c.example": "b@c.example",
        "a@b.c": None,
        "x" * 1_000_000 + " z@y.example": "z@y.example",
    }
    assert apply_to_texts(spark, first_email, expected) == expected


def test_keywords_match_whole_words_only(spark):
    expected = {"data visualization": 20, "SQL sql mysql": 15, "ML/AI": 8}
    expected["filler " * 50_000 + "sql"] = 15
    expected |= dict.fromkeys(
        ["excellent", "dashboards", "sql_server", "éai", "power\nbi"], 0
    )
    scores_df = screening.match_score(make_resumes_df(spark, expected), BUILT_IN_SKILLS)
    assert collect_as_map(scores_df, "file", "match_score") == expected
    assert set(collect_tuples(scores_df, "max_score")) == {(100,)}


def test_every_built_in_keyword_matches_its_skill(spark):
    pairs = {
        (word.upper(), skill.skill)
        for skill in BUILT_IN_SKILLS
        for word in skill.keywords
    }
    resumes_df = make_resumes_df(spark, {word for word, _ in pairs})
    assert len(pairs) == 88
    assert pairs <= set(
        collect_tuples(
            screening.match_skills(resumes_df, BUILT_IN_SKILLS), "file", "skill"
        )
    )


def test_skill_coverage_splits_taxonomy_into_matched_and_missing(spark):
    gaps_df = screening.skill_gaps(
        make_resumes_df(spark, ["excel, sql, ats"]), BUILT_IN_SKILLS
    )
    (row,) = records(screening.skill_coverage(gaps_df))
    assert row["must_have_matched"] == ["Excel", "SQL"]
    assert row["good_to_have_missing"] == [
        "Agent-Based Systems",
        "Data Pipelines",
        "Python",
    ]
    assert (row["must_have_coverage"], row["good_to_have_coverage"]) == ("2/8", "1/4")


@pytest.mark.parametrize("alphabet", ["ab +", "abcdefghijk .-_\\]^é日😀𝒳"])
def test_single_pass_keyword_search_matches_brute_force(spark, alphabet):
    rng = Random(7)

    def generate_strings(count, max_length):
        lengths = (rng.randint(1, max_length) for _ in range(count))
        return {"".join(rng.choices(alphabet, k=length)) for length in lengths}

    keywords = generate_strings(150, 4)
    texts = generate_strings(400, 40)
    actual = apply_to_texts(
        spark, lambda text: F.sort_array(find_keywords(text, keywords)), texts
    )
    assert actual == {
        text: sorted(word for word in keywords if brute_force.holds(text, word))
        for text in texts
    }


def test_decode_utf8_drops_only_invalid_bytes(spark):
    rng = Random(3)
    boundary_bytes = (
        b"a\x00\x7f\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xdf\xe0\xed\xef\xf0\xf4\xf5\xff"
    )
    contents = {
        bytes(rng.choices(boundary_bytes, k=rng.randrange(9))) for _ in range(20_000)
    }
    files_df = make_df(
        spark, RESUME_FILES, [{"content": content} for content in contents]
    )
    decoded = collect_as_map(
        files_df.withColumn("text", decode_utf8("content")), "content", "text"
    )
    assert decoded == {content: content.decode(errors="ignore") for content in contents}


def test_ranking_breaks_ties_by_code_point_and_keeps_top_n(spark):
    matches_df = screening.match_score(
        make_resumes_df(spark, ["a", "B", "sql"]), BUILT_IN_SKILLS
    )
    assert collect_tuples(
        screening.rank_resumes(matches_df, top=2), "rank", "file"
    ) == [(1, "sql"), (2, "B")]


def test_landed_files_are_extracted_into_resumes_table(spark, data_dir, tmp_path):
    expected = brute_force.read_resume_texts(data_dir)
    resumes_df = jobs.read_resumes(spark, data_dir, str(tmp_path))
    assert collect_as_map(resumes_df, "file", "text", "failed") == {
        file: (text, text is None) for file, text in expected.items()
    }
    assert (
        collect_as_map(read_table(spark, str(tmp_path), RESUMES), "file", "text")
        == expected
    )


def test_reading_drop_folder_matches_landing_table(
    spark, awkward_dir, drop_folder, monkeypatch
):
    monkeypatch.setattr("hireloom.sources.listing._NAMES_PER_PAGE", 50)
    monkeypatch.setattr("hireloom.sources.listing._BATCH_BYTES", 100_000)
    folder_rows = records(
        jobs.read_resumes(spark, awkward_dir, resume_path=drop_folder)
    )
    assert {"_", "."} <= {row["file"][0] for row in folder_rows}
    assert "" in {row["text"] for row in folder_rows}
    assert_same_records(folder_rows, records(jobs.read_resumes(spark, awkward_dir)))


def test_ranking_matches_brute_force_and_is_published_in_order(
    spark, data_dir, tmp_path
):
    skills, texts = brute_force.read_default_skills(
        data_dir
    ), brute_force.read_resume_texts(data_dir)
    texts |= brute_force.read_pdf_texts(data_dir)
    scores = {
        file: sum(
            skill["weight"] for skill in skills if brute_force.has_skill(text, skill)
        )
        for file, text in texts.items()
    }
    ranking = records(jobs.rank_resume_folder(spark, data_dir, str(tmp_path)))
    assert [row["file"] for row in ranking] == sorted(
        scores, key=lambda file: (-scores[file], file)
    )
    for rank, row in enumerate(ranking, start=1):
        text = texts[row["file"]]
        missing = [
            skill["skill"]
            for skill in skills
            if skill["category"] == "must_have"
            and not brute_force.has_skill(text, skill)
        ]
        assert (row["rank"], row["match_score"]) == (rank, scores[row["file"]])
        assert row["email"] == (brute_force.first_email(text) or "N/A")
        assert row["must_have_missing"] == ("" if text is None else "; ".join(missing))
        assert (row["name"] == "ERROR") == (text is None)

    published = []
    for part in sorted((tmp_path / "candidate_match_ranking.csv").glob("part-*.csv")):
        with part.open(encoding="utf-8", newline="") as file:
            header, *lines = csv.reader(file)
        assert header == list(publishing.RANKING_HEADINGS.values())
        published += lines
    assert published == [[str(value) for value in row.values()] for row in ranking]


def test_file_deleted_after_listing_produces_error_row(spark, tmp_path):
    (tmp_path / "here.txt").write_text("Ada\nsql")
    (tmp_path / "gone.txt").write_text("Bo")
    listing = DropFolders.at(spark, str(tmp_path))
    (tmp_path / "gone.txt").unlink()
    files_df = listing.resume_files()
    matches_df = screening.screen_resumes(
        documents.resume_texts(files_df), BUILT_IN_SKILLS
    )
    assert collect_as_map(matches_df, "file", "name", "match_score") == {
        "here.txt": ("Ada", 15),
        "gone.txt": ("ERROR", 0),
    }


@pytest.mark.parametrize("folder", ["missing", "."])
def test_nothing_is_written_without_resumes(spark, tmp_path, folder):
    (tmp_path / "photo.png").write_bytes(b"sql")
    ranking_df = jobs.rank_resume_folder(
        spark, str(tmp_path), str(tmp_path / "out"), resume_path=str(tmp_path / folder)
    )
    assert ranking_df.isEmpty() and not (tmp_path / "out").exists()


def test_single_file_with_any_extension_produces_one_json_record(spark, tmp_path):
    (tmp_path / "ada.rtf").write_text("Ada Byron\nSQL and Python")
    folder = str(tmp_path)
    jobs.screen_resumes_to_json(spark, folder, folder, resume_path=f"{folder}/ada.rtf")
    parts = (tmp_path / "resume_matches.json").glob("part-*")
    (record,) = [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]
    assert (record["name"], record["email"], record["match_pct"]) == (
        "Ada Byron",
        None,
        20.0,
    )
    assert (record["must_have_matched"], record["good_to_have_matched"]) == (
        ["SQL"],
        ["Python"],
    )
    json_df = jobs.match_json(spark, folder, resume_path=f"file:{folder}/ada.rtf")
    assert json.loads(collect_as_map(json_df, "file", "record")["ada.rtf"]) == record
