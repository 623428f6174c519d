"""Test developer ingestion and scoring using synthetic API responses."""

import json
from collections import defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from hireloom.functions.numbers import round_one_decimal_exact
from hireloom.functions.payloads import LANGUAGES_SCHEMA, with_parsed_body
from hireloom.operators import crawl, scoring
from hireloom.plans import crawl as crawl_jobs
from hireloom.plans import crawl_sql, scoring_sql
from hireloom.plans import scoring as scoring_jobs
from hireloom.sources import schemas
from hireloom.sources.tables import read_table
from tests.support import (
    assert_same_records,
    collect_as_map,
    make_df,
    records,
    sql_records,
    collect_tuples,
)

TODAY = date(2026, 6, 27)


def responses(spark, table, rows):
    fetches = (
        {
            "fetch_id": fetch_id,
            "fetched_at": datetime(2026, 6, 1),
            "username": "ada",
            **row,
        }
        for fetch_id, row in enumerate(rows)
    )
    return make_df(spark, table, fetches)


def make_profiles_df(spark, usernames):
    return make_df(
        spark, schemas.GITHUB_PROFILES, [{"username": name} for name in usernames]
    )


def test_body_is_null_unless_payload_is_a_single_valid_json_value(spark):
    valid = '{"C": 1, "a]\\"}": 20}'
    malformed = [valid[:length] for length in range(len(valid))]
    malformed += [
        valid + suffix for suffix in ("x", "}", "]", "]}", ",", valid, f",{valid}")
    ]
    malformed += ["{'C': 1}", '{"C": NaN}', '{"C": 01}', '{"C": 1,}', "{C: 1}", None]
    rows = [{"payload": payload} for payload in [valid, " {}\n", *malformed]]
    parsed = with_parsed_body(
        responses(spark, schemas.LANGUAGE_PAYLOADS, rows), LANGUAGES_SCHEMA
    )
    assert collect_tuples(parsed.filter("body IS NOT NULL"), "payload") == [
        (valid,),
        (" {}\n",),
    ]


def test_missing_count_defaults_to_zero_and_explicit_null_is_preserved(spark):
    body = '{"login": "Ada", "followers": null, "following": 3, "owner": {"public_repos": null}}'
    payloads = responses(
        spark, schemas.PROFILE_PAYLOADS, [{"payload": body}, {"payload": "{}"}]
    )
    columns = ("username", "requested", "public_repos", "followers", "following")
    assert collect_tuples(crawl.normalize_profiles(payloads), *columns) == [
        ("Ada", "ada", 0, None, 3)
    ]


def test_pagination_stops_at_partial_or_missing_page_or_after_three_pages(spark):
    page_sizes = {
        "short": {1: 100, 2: 40, 3: 100},
        "missing": {1: 100, 3: 100},
        "long": {1: 100, 2: 100, 3: 100, 4: 100},
        "headless": {2: 100},
    }
    pages = [
        {
            "username": username,
            "page": page,
            "payload": json.dumps([{"fork": True}] * size),
        }
        for username, listing in page_sizes.items()
        for page, size in listing.items()
    ]
    items = crawl.flatten_repo_pages(responses(spark, schemas.REPO_PAGES, pages))
    counts = collect_as_map(items.groupBy("username").count(), "username", "count")
    assert counts == {"short": 140, "missing": 100, "long": 300}


def test_percentage_rounding_matches_python_round_on_ties(spark):
    shares = spark.range(2001).withColumn(
        "pct", round_one_decimal_exact(F.col("id") / 20)
    )
    assert collect_as_map(shares, "id", "pct") == {
        n: round(n / 20, 1) for n in range(2001)
    }


def test_recency_bands(spark):
    points_by_age = {-1: 30, 30: 30, 31: 20, 90: 20, 91: 10, 365: 10, 366: 3}
    expected = {
        f"{TODAY - timedelta(age)}T23:59:59Z": points
        for age, points in points_by_age.items()
    }
    expected |= {
        "unknown": 5,
        "2026-02-30": 5,
        "2026-6-1": 5,
        "0000-01-01": 5,
        "": 0,
        None: 0,
    }
    rollup = spark.createDataFrame([(push,) for push in expected], "last_push string")
    assert (
        collect_as_map(
            scoring.recency_score(rollup, TODAY), "last_push", "recency_score"
        )
        == expected
    )


def test_activity_score_rounds_half_to_even_and_is_capped(spark):
    recent = {"pushed_at": str(TODAY)}
    repos = [
        {"username": "one", "stars": 1, **recent},
        {"username": "three", "stars": 3, **recent},
    ]
    repos += [{"username": "busy", "stars": 9, "forks": 9, **recent}] * 13
    expected = {"one": 32, "three": 34, "busy": 100, "idle": 0}
    scores = scoring.activity_score(
        make_profiles_df(spark, expected),
        make_df(spark, schemas.GITHUB_REPOS, repos),
        TODAY,
    )
    assert collect_as_map(scores, "username", "activity_score") == expected


def test_diversity_score_for_known_language_mixes(spark):
    mixes = {
        (100,): 5,
        (50, 50): 70,
        (90, 10): 38,
        (50, 50, 0): 53,
        (0, 0): 0,
        (4, 2, 1, 1): 72,
    }
    languages = [
        {"username": str(mix), "language": str(index), "bytes": size}
        for mix in mixes
        for index, size in enumerate(mix)
    ]
    expected = {str(mix): score for mix, score in mixes.items()} | {"no code": 0}
    scores = scoring.diversity_score(
        make_profiles_df(spark, expected),
        make_df(spark, schemas.GITHUB_LANGUAGES, languages),
    )
    assert collect_as_map(scores, "username", "diversity_score") == expected


def test_ingestion_preserves_listing_order_and_reports_skipped_users(
    spark, awkward_dir, tmp_path
):
    out_dir = str(tmp_path)
    crawl_jobs.ingest_developers(spark, awkward_dir, out_dir)

    def group_repos_by_user(rows, order_by):
        repos_by_user = defaultdict(list)
        for row in sorted(rows, key=lambda row: row[order_by]):
            repos_by_user[row["username"]].append((row["repo_name"], row["stars"]))
        return repos_by_user

    ingest_ctes = f"WITH {crawl_sql.INGESTED_TABLES}"
    repos = records(read_table(spark, out_dir, schemas.GITHUB_REPOS))
    assert len({row["id"] for row in repos}) == len(repos)
    assert group_repos_by_user(repos, "id") == group_repos_by_user(
        sql_records(awkward_dir, f"{ingest_ctes} FROM new_repos"), "position"
    )
    assert_same_records(
        records(read_table(spark, out_dir, schemas.GITHUB_LANGUAGES).drop("id")),
        sql_records(awkward_dir, f"{ingest_ctes} FROM new_languages"),
    )
    skipped_query = f"""
        SELECT username FROM profile_payloads EXCEPT
        SELECT username FROM ({crawl_sql.valid_responses("profile_payloads")})
        WHERE (body ->> 'login') IS NOT NULL
    """
    assert_same_records(
        records(
            read_table(spark, out_dir, schemas.SKIPPED_USERNAMES).select("username")
        ),
        sql_records(awkward_dir, skipped_query),
    )


def test_scores_match_reference_sql_and_share_one_timestamp(spark, data_dir):
    scores = scoring_jobs.score_developers(spark, data_dir)
    assert_same_records(
        records(scores.drop("computed_at")),
        sql_records(data_dir, scoring_sql.DEVELOPER_SCORES),
    )
    assert len(set(collect_tuples(scores, "computed_at"))) <= 1


def test_run_without_profiles_preserves_existing_scores(
    spark, awkward_dir, empty_dir, tmp_path
):
    before = records(scoring_jobs.score_developers(spark, awkward_dir, str(tmp_path)))
    scoring_jobs.score_developers(spark, empty_dir, str(tmp_path))
    assert_same_records(
        records(read_table(spark, str(tmp_path), schemas.GITHUB_SCORES)), before
    )


def test_scoring_can_restart_from_ingested_tables(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path)
    ranked = scoring_jobs.ingest_and_score_developers(spark, awkward_dir, out_dir)
    rescored = scoring_jobs.score_developers(spark, out_dir, out_dir)
    assert_same_records(
        records(rescored.drop("computed_at")), records(ranked.drop("rank"))
    )


def test_rescoring_preserves_unaffected_rows_and_is_repeatable(
    spark, awkward_dir, tmp_path
):
    out_dir = str(tmp_path)
    stored = scoring_jobs.score_developers(spark, awkward_dir, out_dir)
    old = {row["username"]: row for row in records(stored)}
    rescored = scoring_jobs.rescore_refetched_developers(spark, awkward_dir, out_dir)
    new = {
        row["username"]: row
        for row in records(read_table(spark, out_dir, schemas.GITHUB_SCORES))
    }
    actions = collect_as_map(rescored, "username", "action")
    assert set(actions.values()) == {"inserted", "replaced", "kept"}
    assert all(new[name] == old[name] for name in actions if actions[name] == "kept")

    scoring_jobs.rescore_refetched_developers(spark, awkward_dir, out_dir)
    rerun_rows = records(read_table(spark, out_dir, schemas.GITHUB_SCORES))
    assert len(rerun_rows) == len(new)
    for row in rerun_rows:
        before = new[row["username"]]
        assert row | {"computed_at": before["computed_at"]} == before
        assert (row["computed_at"] > before["computed_at"]) == (
            actions[row["username"]] != "kept"
        )


def test_crawl_merge_is_idempotent_and_scores_match_rescoring(
    spark, awkward_dir, tmp_path
):
    def merge_and_read_tables():
        crawl_jobs.merge_developer_crawl(spark, awkward_dir, str(tmp_path))
        tables = [
            records(read_table(spark, str(tmp_path), t))
            for t in schemas.DEVELOPER_TABLES
        ]
        for rows in tables[1:]:
            assert len({row.pop("id") for row in rows}) == len(rows)
        return tables

    for first, second in zip(merge_and_read_tables(), merge_and_read_tables()):
        assert_same_records(second, first)
    scores = scoring_jobs.score_developers(spark, str(tmp_path)).drop("computed_at")
    rescored = scoring_jobs.rescore_refetched_developers(spark, awkward_dir)
    assert_same_records(records(scores), records(rescored.select(*scores.columns)))


def test_profile_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first = records(crawl_jobs.upsert_profiles(spark, awkward_dir, str(tmp_path)))
    second = records(crawl_jobs.upsert_profiles(spark, awkward_dir, str(tmp_path)))
    assert_same_records(second, first)
