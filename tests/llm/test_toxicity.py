"""Tests for the toxicity classifier. The toxic words are synthetic."""

import zlib
from collections import Counter
from math import exp, log

import numpy as np
import pytest

from hireloom.llm import jobs, toxicity
from hireloom.llm.tables import LABELS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import (
    collect_as_map,
    make_df,
    records,
    read_parquet_rows,
    collect_tuples,
)


def make_labels_df(spark, labels):
    return make_df(
        spark, LABELS, [{"doc_id": doc_id, "toxic": label} for doc_id, label in labels]
    )


def test_ngrams_are_character_based_and_ignore_case_and_punctuation():
    assert list(toxicity.ngram_buckets("ZÖRK,you")) == list(
        toxicity.ngram_buckets("zörk you")
    )
    assert [len(toxicity.ngram_buckets(text)) for text in ("", "日本語", "abcde")] == [
        0,
        1,
        6,
    ]


def test_detects_toxic_word_in_long_text_and_scores_edge_cases_low(spark):
    generator = TextGenerator(1)
    texts = [
        generator.text(40) + " zorkwit" * (n % 4 == 0) for n in range(120)
    ] + EDGE_CASE_TEXTS
    labels = [(n, int(n % 4 == 0)) for n in range(120)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (120, 0),
    ]
    train_df = with_conflicting_columns(make_documents_df(spark, texts))
    model = toxicity.train_classifier(
        train_df, make_labels_df(spark, labels), max_fit_rows=80
    )

    long_text = generator.text(200_000)
    test_df = make_documents_df(
        spark, [f"{long_text} ZORKWIT!", long_text, *EDGE_CASE_TEXTS]
    )
    scored_df = toxicity.score_toxicity(
        with_conflicting_columns(test_df.union(test_df)), model
    )
    expected = [(n, int(n == 0)) for n in range(2 + len(EDGE_CASE_TEXTS))]
    assert sorted(collect_tuples(scored_df, "doc_id", "predicted")) == sorted(
        2 * expected
    )
    assert toxicity.score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(("marks", "score"), [([], 1 / 3), ([(0, 1)], 0.6)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, marks, score):
    docs_df = make_documents_df(spark, ["some words", None])
    model = toxicity.train_classifier(docs_df, make_labels_df(spark, marks))
    scores = collect_as_map(toxicity.score_toxicity(docs_df, model), "doc_id", "score")
    assert scores == pytest.approx({0: score, 1: score})


def test_log_count_ratios_and_scores_match_reference(spark):
    generator = TextGenerator(2)
    labels = [int(n % 3 == 0) for n in range(60)]
    texts = [generator.text(15) + " zorkwit" * label for label in labels]
    bucket_sets = [set(toxicity.ngram_buckets(text).tolist()) for text in texts]
    clean_counts, toxic_counts = (
        Counter(
            bucket
            for buckets, label in zip(bucket_sets, labels)
            if label == target
            for bucket in buckets
        )
        for target in (0, 1)
    )
    toxic_fraction = (toxic_counts.total() + 1) / (
        toxic_counts.total() + clean_counts.total() + 2
    )
    seen_buckets = sorted(clean_counts | toxic_counts)
    expected = [
        log(
            (toxic_counts[b] / toxic_fraction + 1)
            / (clean_counts[b] / (1 - toxic_fraction) + 1)
        )
        for b in seen_buckets
    ]
    train_df = spark.createDataFrame(list(zip(texts, labels)), "text string, label int")
    ratios, tiers = toxicity.LogCountRatios(toxicity.count_ngrams(train_df)).of(
        np.array(seen_buckets)
    )
    assert ratios == pytest.approx(expected)

    docs_df = make_documents_df(spark, texts)
    labels_df = make_labels_df(spark, enumerate(labels))
    model = toxicity.train_classifier(docs_df, labels_df)
    assert np.flatnonzero(model.weights).tolist() == seen_buckets
    for tier in set(tiers):
        coefficients = (model.weights[seen_buckets] / ratios)[tiers == tier]
        assert coefficients == pytest.approx(coefficients[0], rel=1e-5)
    margins = (
        model.intercept + sum(float(model.weights[b]) for b in buckets)
        for buckets in bucket_sets
    )
    assert collect_as_map(
        toxicity.score_toxicity(docs_df, model), "doc_id", "score"
    ) == pytest.approx({n: 1 / (1 + exp(-margin)) for n, margin in enumerate(margins)})
    sparse_model = toxicity.train_classifier(docs_df, labels_df, min_evidence=20)
    assert 0 < np.count_nonzero(sparse_model.weights) < 30


def test_small_training_sample_includes_minority_class(spark):
    generator = TextGenerator(3)
    docs_df = make_documents_df(
        spark, [generator.text(9) + " zorkwit" * (n < 3) for n in range(3_000)]
    )
    labels_df = make_labels_df(spark, [(n, int(n < 3)) for n in range(3_000)])
    model = toxicity.train_classifier(docs_df, labels_df, max_fit_rows=20)
    scores = collect_as_map(toxicity.score_toxicity(docs_df, model), "doc_id", "score")
    assert set(sorted(scores, key=scores.get)[-3:]) == {0, 1, 2}


def test_score_at_decision_threshold_predicts_toxic(spark):
    constant_model = toxicity.ToxicityModel.constant(0.0)
    assert collect_tuples(
        toxicity.score_toxicity(make_documents_df(spark, ["words"]), constant_model)
    ) == [(0, 0.5, 1)]


def test_held_out_auc_recall_and_false_positive_rate_meet_thresholds(
    spark, large_sample_dir
):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_parquet_rows(large_sample_dir, LABELS)
    }
    rows = records(jobs.score_toxicity(spark, large_sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    held_out = [
        (true_labels.get(row["doc_id"]), row["score"])
        for row in rows
        if row["held_out"]
    ]
    clean_scores, toxic_scores = (
        np.array([score for label, score in held_out if label == n]) for n in (0, 1)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.93
    assert np.mean(toxic_scores >= 0.5) > 0.8 and np.mean(clean_scores >= 0.5) < 0.02
