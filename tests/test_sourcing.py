import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hireloom.operators import language_mix, linkage
from hireloom.plans import sourcing as jobs
from hireloom.sources.schemas import (
    CANDIDATES,
    GITHUB_LANGUAGES,
    GITHUB_PROFILES,
    RESUMES,
    SOURCED_DEVELOPERS,
)
from tests import brute_force
from tests.support import (
    collect_as_map,
    make_df,
    records,
    read_parquet_rows,
    collect_tuples,
)


@pytest.fixture(params=["large_sample", "sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_approximate_neighbors_are_nearly_as_similar_as_exact_neighbors(spark, folder):
    names, _, byte_counts = brute_force.language_byte_vectors(folder)
    unit_vectors = byte_counts / np.linalg.norm(byte_counts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, 0)
    index = {name: i for i, name in enumerate(names)}
    neighbors = defaultdict(dict)
    suggestions = sorted(collect_tuples(jobs.similar_developers(spark, folder)))
    for username, rank, neighbor, similarity in suggestions:
        assert similarity == pytest.approx(
            cosines[index[username], index[neighbor]], abs=1e-12
        )
        assert 0 < similarity <= min(neighbors[username].values(), default=1)
        neighbors[username][neighbor] = similarity
        assert rank == len(neighbors[username]) <= 5
    exact_sums = np.sort(cosines, axis=1)[:, -5:].sum(axis=1)
    num_near_exact = sum(
        sum(neighbors[name].values()) >= 0.95 * exact_sums[index[name]]
        for name in names
    )
    assert num_near_exact >= 0.98 * len(names)
    assert all(bool(neighbors[name]) == (exact_sums[index[name]] > 0) for name in names)


def make_developer_dfs(spark, byte_counts):
    """Build profile and language DataFrames from a developer-by-language byte count matrix."""
    developers, languages = np.nonzero(byte_counts)
    columns = {"username": developers.astype(str), "language": languages.astype(str)}
    df = spark.createDataFrame(
        pa.table(columns | {"bytes": byte_counts[developers, languages]})
    )
    return df.select("username").distinct(), df


@pytest.mark.parametrize(
    ("developers", "written", "languages", "evenness"),
    [(30_000, 8, 40, 20), (60_000, 5, 60, 10)],
)
def test_approximate_neighbors_stay_accurate_at_scale_with_diverse_language_mixes(
    spark, developers, written, languages, evenness
):
    rng = np.random.default_rng(1)
    byte_counts = np.zeros((developers, languages), np.int64)
    byte_counts[:, :written] = rng.dirichlet([evenness] * written, developers) * 1e6
    byte_counts = rng.permuted(byte_counts, axis=1)
    unit_vectors = byte_counts / np.linalg.norm(byte_counts, axis=1, keepdims=True)
    neighbors_df = language_mix.similar_developers(
        *make_developer_dfs(spark, byte_counts)
    )
    sums = collect_as_map(
        neighbors_df.groupBy("username").sum("similarity"),
        "username",
        "sum(similarity)",
    )
    exact_sums = (
        np.partition(unit_vectors @ unit_vectors[n], -6)[-6:].sum() - 1
        for n in range(1_000)
    )
    assert (
        np.mean([sums[str(n)] >= 0.95 * exact for n, exact in enumerate(exact_sums)])
        >= 0.95
    )


def test_segmentation_separates_developers_by_rarest_of_thousands_of_languages(spark):
    # Two clusters, each with 1,100 common languages and one rare language. Each has one extra
    # developer who uses only the rare language and a language unique to that developer.
    byte_counts = np.zeros((14, 2_206), np.int64)
    for cluster in (0, 1):
        rows = slice(6 * cluster, 6 * cluster + 6)
        offset = 1_103 * cluster
        byte_counts[rows, offset], byte_counts[rows, offset + 1 : offset + 1_101] = (
            10**6,
            1,
        )
        byte_counts[6 * cluster : 6 * cluster + 4, offset + 1_101] = 999_999
        byte_counts[12 + cluster, offset + 1_101 : offset + 1_103] = 999_999, 10**6
    segments_df = language_mix.segment_developers(
        *make_developer_dfs(spark, byte_counts), segments=2
    )
    assert brute_force.group_keys_by_label(
        collect_as_map(segments_df, "username", "segment")
    ) == {
        frozenset(map(str, [*range(6 * cluster, 6 * cluster + 6), 12 + cluster]))
        for cluster in (0, 1)
    }
    with pytest.raises(RuntimeError, match="did not settle"):
        language_mix.segment_developers(
            *make_developer_dfs(spark, byte_counts), segments=2, max_passes=0
        )


def test_segmentation_converges_and_beats_main_language_baseline(spark, folder):
    names, languages, byte_counts = brute_force.language_byte_vectors(folder)
    actual = collect_as_map(
        jobs.segment_developers(spark, folder), "username", "main_language", "segment"
    )
    main_langs = [languages[row.argmax()] for row in byte_counts]
    assert {name: actual[name][0] for name in actual} == dict(zip(names, main_langs))
    if not names:
        return

    shares = byte_counts / byte_counts.sum(axis=1, keepdims=True)

    def compute_sq_distances(labels):
        groups, assignments = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [shares[assignments == group].mean(axis=0) for group in range(len(groups))]
        )
        sq_distances = ((shares[:, None, :] - centroids) ** 2).sum(axis=2)
        return sq_distances[np.arange(len(assignments)), assignments], sq_distances.min(
            axis=1
        )

    segments = [actual[name][1] for name in names]
    top_langs = [language for language, _ in Counter(sorted(main_langs)).most_common(7)]
    assigned_dist, nearest_dist = compute_sq_distances(segments)
    baseline_dist, _ = compute_sq_distances(
        [top_langs.index(lang) if lang in top_langs else 7 for lang in main_langs]
    )
    assert set(segments) <= set(range(8))
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.98
    assert assigned_dist.sum() <= baseline_dist.sum() + 1e-9
    assert len(set(zip(map(bytes, shares), segments))) == len(set(map(bytes, shares)))


def test_discriminative_attributes_raise_or_lower_link_confidence(spark):
    # Synthetic records: twenty whose attributes match in both sources, followed by the test cases.
    words = [first + second for first in "abcd" for second in "vwxyz"]
    people = [(f"{word} person", word, word) for word in words]
    cases = {
        ("BYRON, Adá", "Oslo", None): "ada2",
        ("Bo K. Bee", "Rome", "Go"): "bee",
        ("王伟", "Xian", "C"): "wang",
        ("Cy Dee", "Rome", None): "cy-dee7",
        ("Ed Eff", "Kyiv", "Go"): "stranger",
    }
    developers = dict(zip(words, people)) | {
        "ada1": ("Ada Byron", "Lima", None),
        "ada2": ("Ada Byron", " oslo, Norway", None),
        "bee": ("Bo Bee", "Rome area", "go"),
        "wang": ("王伟", "Xian", "C"),
        "cy-dee7": (None, None, None),
        "stranger": ("Ed Eff", "Lima", "R"),
    }
    applicants = enumerate([*people, *cases, ("No Body", "Oslo", "Go")])
    candidates = [
        dict(zip(("id", "name", "location", "skills"), (n, *a))) for n, a in applicants
    ]
    rows = [
        {
            "username": login,
            "name": name,
            "location": city,
            "language": language,
            "bytes": 9,
        }
        for login, (name, city, language) in developers.items()
    ]
    links_df = linkage.link_candidates_to_developers(
        make_df(spark, CANDIDATES, candidates),
        make_df(spark, GITHUB_PROFILES, rows),
        make_df(spark, GITHUB_LANGUAGES, [row for row in rows if row["language"]]),
    )
    actual = sorted(collect_tuples(links_df, "id", "username", "confidence"))[
        len(people) :
    ]
    assert [username for _, username, _ in actual] == list(cases.values())
    *matching, unknown, conflicting = (confidence for *_, confidence in actual)
    assert conflicting < 0.1 and 0.8 < unknown < min(matching) <= max(matching) < 1


def test_very_common_name_avoids_join_explosion_and_has_low_confidence(spark):
    same_name_df = spark.range(100_000).selectExpr(
        "id",
        "string(id) AS username",
        "'Jo Doe' AS name",
        "'Oslo' AS location",
        "'' AS email",
    )
    links_df = linkage.link_candidates_to_developers(
        same_name_df.withColumn("skills", F.lit("Go")),
        same_name_df,
        make_df(spark, GITHUB_LANGUAGES, []),
    )
    count, max_confidence = links_df.agg(F.count("*"), F.max("confidence")).first()
    assert count == 100_000 and max_confidence < 0.001


def test_high_confidence_links_match_profile_urls_in_resumes(spark, large_sample_dir):
    login_by_email = {}
    for row in read_parquet_rows(large_sample_dir, RESUMES):
        if url_match := re.search(r"code\.example/([A-Za-z0-9-]+)", row["text"] or ""):
            login_by_email[(brute_force.first_email(row["text"]) or "none").lower()] = (
                url_match[1].lower()
            )
    emails = {
        row["id"]: row["email"].lower()
        for row in read_parquet_rows(large_sample_dir, CANDIDATES)
    }
    email_counts = Counter(emails.values())
    logins = {
        row["username"].lower()
        for row in read_parquet_rows(large_sample_dir, GITHUB_PROFILES)
    }
    ground_truth = {
        candidate_id: login_by_email[email]
        for candidate_id, email in emails.items()
        if login_by_email.get(email) in logins and email_counts[email] == 1
    }
    is_correct = [
        row["username"].lower() == ground_truth[row["id"]]
        for row in records(jobs.link_candidates_to_developers(spark, large_sample_dir))
        if row["confidence"] > 0.8 and row["id"] in ground_truth
    ]
    assert len(is_correct) > 300 and np.mean(is_correct) > 0.95
    assert sum(is_correct) > 0.5 * len(ground_truth)


def test_sourced_developer_links_match_public_emails(spark, large_sample_dir):
    candidates, developers = (
        read_parquet_rows(large_sample_dir, t) for t in (CANDIDATES, SOURCED_DEVELOPERS)
    )
    emails = {row["id"]: row["email"].strip().lower() for row in candidates}
    public_emails = {
        row["username"]: row["email"].lower() for row in developers if row["email"]
    }
    links = [
        (public_emails[row["username"]], emails[row["id"]])
        for row in records(
            jobs.link_candidates_to_sourced_developers(spark, large_sample_dir)
        )
        if row["confidence"] > 0.8 and row["username"] in public_emails
    ]
    correct = [public_email for public_email, email in links if public_email == email]
    shared_emails = set(public_emails.values()) & set(emails.values())
    assert len(correct) > 0.85 * len(links) and len(set(correct)) > 0.4 * len(
        shared_emails
    )


def test_empty_input_produces_no_links(spark, empty_dir):
    assert jobs.link_candidates_to_developers(spark, empty_dir).isEmpty()
