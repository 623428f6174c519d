import re
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hireloom.llm import jobs, rtree
from hireloom.llm.jaccard_join import JaccardJoin, SimilarityConfig, jaccard_join
from hireloom.llm.jaccard_join_sql import NEAR_DUPLICATE_GROUPS
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_records, records, sql_records, collect_tuples


def shingle_set(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
    return frozenset(tuple(words[i : i + shingle_size]) for i in starts)


def generate_overlapping_texts():
    """Generate edit chains, a near-duplicate cluster, texts sharing passages, and short texts."""
    generator = TextGenerator(1)
    texts = list(EDGE_CASE_TEXTS)
    for length in (12, 40, 64, 130, 600):
        texts.append(generator.text(length))
        for _ in range(12):
            texts.append(
                generator.edited(texts[-1], generator.randrange(2 + length // 60))
            )
    base_text = generator.text(150)
    passages = [generator.text(generator.randint(5, 90)) for _ in range(8)]
    texts += [generator.edited(base_text, generator.randrange(5)) for _ in range(150)]
    texts += [
        " ".join([*generator.sample(passages, 3), generator.text(n % 9)])
        for n in range(150)
    ]
    texts += [" ".join(generator.choices("aAbÉé", k=n % 9)) for n in range(100)]
    long_text = generator.text(60_000)
    return [*texts, long_text, generator.edited(long_text, 300), None, ""]


@pytest.mark.parametrize(
    ("rule", "node_shingles"),
    [(SimilarityConfig(4, 0.85), 15_000), (SimilarityConfig(2, 0.5), 400_000)],
)
def test_pairs_and_components_match_brute_force(spark, rule, node_shingles):
    texts = generate_overlapping_texts()
    shingle_sets = [shingle_set(text, rule.words) for text in texts]
    edges = {}
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and Fraction(overlap, len(left) + len(right) - overlap) >= rule.ratio
        ):
            edges[a, b] = overlap / (len(left) + len(right) - overlap)
    component_ids = {
        n: min(component)
        for component in brute_force.components(edges)
        for n in component
    }
    degrees = Counter(vertex for edge in edges for vertex in edge)

    join_result = jaccard_join(
        with_conflicting_columns(make_documents_df(spark, texts)), rule, node_shingles
    )
    expected = [
        (n, len(shingles), component_ids.get(n, n), degrees[n])
        for n, shingles in enumerate(shingle_sets)
    ]
    assert sorted(collect_tuples(join_result.components(count_links=True))) == expected
    assert sorted(collect_tuples(join_result.components())) == [
        row[:3] for row in expected
    ]
    canonical_ids = set(map(shingle_sets.index, shingle_sets))
    assert sorted(collect_tuples(join_result.pairs())) == [
        (*edge, jaccard)
        for edge, jaccard in edges.items()
        if canonical_ids.issuperset(edge)
    ]


def test_threshold_is_inclusive_and_repeated_rows_count_as_duplicates(spark):
    words = [f"w{n}" for n in range(14)]
    full_text, at_threshold, below_threshold = (
        " ".join(words[:count]) for count in (14, 12, 9)
    )
    docs_df = make_documents_df(
        spark,
        {7: full_text, -3: at_threshold, 5: below_threshold, 9: None, None: full_text},
    )
    join_result = jaccard_join(docs_df.union(docs_df.filter("doc_id > 6")))
    actual = Counter(collect_tuples(join_result.components(count_links=True)))
    assert actual == {
        (7, 10, -3, 3): 2,
        (None, 10, -3, 3): 1,
        (-3, 8, -3, 3): 1,
        (5, 5, 5, 0): 1,
        (9, 0, 9, 0): 2,
    }


def test_near_duplicate_cluster_shuffles_each_text_about_once(spark, monkeypatch):
    shuffle_counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(self, assignments_df, *args):
        shuffle_counts[-1] += assignments_df.count()
        return original_verified(self, assignments_df, *args)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    generator = TextGenerator(2)
    base_text = generator.text(400)
    for size in (500, 2_000):
        shuffle_counts.append(0)
        docs_df = make_documents_df(
            spark, [generator.edited(base_text, 3) for _ in range(size)]
        )
        components_df = jaccard_join(docs_df, node_shingles=80_000).components()
        assert collect_tuples(components_df.groupBy("component_id").count()) == [
            (0, size)
        ]
    assert (
        shuffle_counts[1] < 4.5 * shuffle_counts[0] and shuffle_counts[1] < 1.5 * 2_000
    )


def test_large_cell_is_not_replicated_for_each_small_neighbor(spark):
    generator = TextGenerator(3)
    base_text = generator.text(150)
    join_result = jaccard_join(
        make_documents_df(spark, [generator.edited(base_text, 1) for _ in range(700)])
    )
    points_df = join_result.points.withColumn("cell", F.least("doc_id", F.lit(40)))
    cell_pairs_df = spark.range(41).selectExpr("id AS cell_a", "40L AS cell_b")
    skewed_join = replace(join_result, points=points_df, cell_pairs=cell_pairs_df)
    assert skewed_join._seats().count() < 2 * 700
    assert collect_tuples(skewed_join.components().groupBy("component_id").count()) == [
        (0, 700)
    ]


@pytest.mark.parametrize("size", [100, 3_000, 60_000])
def test_rtree_prunes_unrelated_sets_of_any_size(size):
    hash_sets = np.random.default_rng(2).integers(0, 2**63, (40, size))
    points = np.array(
        [
            rtree.count_vector(hashes, rtree.choose_group_count(size))
            for hashes in hash_sets
        ]
    )
    assert not rtree.candidate_pair_mask(points, points, Fraction(4, 5)).any()


def test_empty_input_returns_no_components(spark):
    assert jaccard_join(make_documents_df(spark, [])).components().isEmpty()


def test_rtree_candidates_match_jaccard_upper_bound_filter():
    rng = np.random.default_rng(1)
    threshold = Fraction(4, 5)
    centroids = rng.poisson(rng.uniform(1, 9, (12, 1)), (12, rtree.GROUPS))
    left, right = (
        rng.choice(centroids, n) + rng.poisson(0.4, (n, rtree.GROUPS)) for n in (150, 9)
    )
    for other in (right, left):
        max_overlap = np.minimum(left[:, None], other).sum(axis=2)
        expected_mask = 5 * max_overlap >= 4 * (
            left.sum(axis=1)[:, None] + other.sum(axis=1) - max_overlap
        )
        expected_mask = np.triu(expected_mask, 1) if other is left else expected_mask
        assert 0 < expected_mask.mean() < 0.2
        assert (
            rtree.candidate_pair_mask(left, other, threshold) == expected_mask
        ).all()


def test_job_matches_reference_sql(spark, sample_dir, as_on_a_cluster):
    result_df = jobs.group_near_duplicates(spark, sample_dir)
    assert_same_records(
        records(result_df), sql_records(sample_dir, NEAR_DUPLICATE_GROUPS)
    )
