from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hireloom.operators import forecast, predictions, resume_language
from hireloom.plans import predictions as jobs
from hireloom.sources.schemas import CANDIDATES, RESUMES
from hireloom.sources.tables import read_table
from tests import brute_force
from tests.support import (
    collect_as_map,
    make_df,
    records,
    sql_records,
    read_parquet_rows,
    collect_tuples,
)

CUTOFF = jobs.DEFAULT_CUTOFF
LAST_KNOWN = jobs.DEFAULT_LAST_KNOWN


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def area_under_curve(labels, scores):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


@pytest.fixture(scope="module")
def candidates(large_sample_dir):
    return pd.DataFrame(read_parquet_rows(large_sample_dir, CANDIDATES))


def test_hire_model_beats_quality_score_baseline(spark, large_sample_dir, candidates):
    train = candidates[candidates.applied_date < CUTOFF]
    predicted = jobs.predict_hire(spark, large_sample_dir).toPandas().merge(candidates)
    assert len(predicted) == len(candidates) - len(train)
    matured = predicted[predicted.applied_date < date(2026, 4, 1)]
    prior = (train.current_stage == "Hired").mean()
    assert log_loss(matured.hired, matured.hire_probability) < 0.9 * log_loss(
        matured.hired, prior
    )
    baseline_auc = area_under_curve(matured.hired, matured.quality_score.fillna(0))
    assert (
        area_under_curve(matured.hired, matured.hire_probability) > baseline_auc + 0.05
    )


def test_time_to_hire_model_beats_median_baseline(spark, large_sample_dir, candidates):
    train = candidates[
        (candidates.applied_date < CUTOFF) & (candidates.current_stage == "Hired")
    ]
    hires = jobs.predict_time_to_hire(spark, large_sample_dir).toPandas().dropna()
    baseline_mae = (
        (hires.actual_days - train.time_in_pipeline_days.median()).abs().mean()
    )
    assert (hires.actual_days - hires.predicted_days).abs().mean() < 0.7 * baseline_mae


def test_offer_acceptance_model_beats_historical_rate_baseline(spark, large_sample_dir):
    (historical,) = sql_records(
        large_sample_dir,
        f"""
        SELECT avg(accepted::INT) AS rate FROM (
            SELECT bool_or(stage_order = 6) AS accepted FROM stage_transitions GROUP BY candidate_id
            HAVING min(entered_date) FILTER (stage_order = 5) < DATE '{CUTOFF}')
        """,
    )
    offers = jobs.predict_offer_acceptance(spark, large_sample_dir).toPandas()
    matured = offers[offers.offered_date < date(2026, 6, 1)]
    baseline_loss = log_loss(matured.accepted, historical["rate"])
    assert log_loss(matured.accepted, matured.accept_probability) < 0.94 * baseline_loss


def test_all_recent_candidates_get_predictions_in_valid_range(spark, data_dir):
    candidate_rows = read_parquet_rows(data_dir, CANDIDATES)
    recent_ids = {row["id"] for row in candidate_rows if row["applied_date"] >= CUTOFF}
    hire_probs = collect_as_map(
        jobs.predict_hire(spark, data_dir), "id", "hire_probability"
    )
    predicted_days = collect_as_map(
        jobs.predict_time_to_hire(spark, data_dir), "id", "predicted_days"
    )
    accept_probs = collect_as_map(
        jobs.predict_offer_acceptance(spark, data_dir), "id", "accept_probability"
    )
    assert hire_probs.keys() == predicted_days.keys() == recent_ids
    assert all(0 < prob < 1 for prob in [*hire_probs.values(), *accept_probs.values()])
    assert all(0 <= days < np.inf for days in predicted_days.values())


def test_post_cutoff_labels_do_not_leak_into_predictions(spark, sample_dir):
    candidates_df = read_table(spark, sample_dir, CANDIDATES)
    all_hired = F.when(F.col("applied_date") >= CUTOFF, "Hired").otherwise(
        F.col("current_stage")
    )
    original_probs, relabeled_probs = (
        collect_as_map(predictions.predict_hire(df, CUTOFF), "id", "hire_probability")
        for df in (candidates_df, candidates_df.withColumn("current_stage", all_hired))
    )
    assert relabeled_probs == pytest.approx(original_probs, abs=1e-9)


def test_constant_training_label_yields_smoothed_constant_prediction(spark):
    hire = {"current_stage": "Hired", "time_in_pipeline_days": 9}
    rows = [
        {"id": n, "applied_date": CUTOFF + timedelta(n), **hire} for n in (-2, -1, 0)
    ]
    candidates_df = make_df(spark, CANDIDATES, rows)
    assert collect_tuples(predictions.predict_hire(candidates_df, CUTOFF)) == [
        (0, True, 0.75)
    ]
    assert collect_tuples(predictions.predict_time_to_hire(candidates_df, CUTOFF)) == [
        (0, 9, pytest.approx(9))
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir, candidates):
    counts = Counter(zip(candidates.department, candidates.applied_date))
    rows = records(jobs.forecast_applications(spark, large_sample_dir))
    train = candidates[candidates.applied_date <= LAST_KNOWN]
    assert len(rows) == 28 * train.department.nunique()
    error = naive_error = 0
    for row in rows:
        department = row["department"]
        day = row["forecast_date"]
        last_same_weekday = LAST_KNOWN - timedelta((LAST_KNOWN - day).days % 7)
        assert row["actual"] == counts[department, day]
        error += abs(row["actual"] - row["predicted"])
        naive_error += abs(row["actual"] - counts[department, last_same_weekday])
    assert error < 0.9 * naive_error


def test_forecast_extrapolates_linear_monday_trend_exactly(spark):
    monday = date(2026, 1, 5)
    rows = [
        {"department": "Sales", "applied_date": monday + timedelta(weeks=week)}
        for week in range(12)
        for _ in range(20 + 3 * week)
    ]
    sunday = monday + timedelta(weeks=12, days=-1)
    forecast_df = forecast.forecast_applications(
        make_df(spark, CANDIDATES, rows), sunday, days=8
    )
    predicted = [
        value
        for _, value in sorted(
            collect_tuples(forecast_df, "forecast_date", "predicted")
        )
    ]
    assert predicted == pytest.approx([56, 0, 0, 0, 0, 0, 0, 59])


def test_forecasts_are_never_negative_or_missing(spark, data_dir):
    forecasts = collect_tuples(jobs.forecast_applications(spark, data_dir), "predicted")
    assert all(0 <= value < np.inf for (value,) in forecasts)


def test_odds_ratios_match_newtons_method_solution(spark, data_dir):
    skills = brute_force.read_default_skills(data_dir)
    features_by_email = {}
    resumes = read_parquet_rows(data_dir, RESUMES)
    for row in sorted(resumes, key=lambda row: (row["received_at"], row["file"])):
        if row["error"] is None and (email := brute_force.first_email(row["text"])):
            features_by_email[email.lower()] = [
                brute_force.has_skill(row["text"], skill) for skill in skills
            ]
    examples = [
        [row["current_stage"] == "Hired", True, *features_by_email[email]]
        for row in read_parquet_rows(data_dir, CANDIDATES)
        if (email := row["email"].strip(" ").lower()) in features_by_email
    ]
    learned = collect_as_map(
        jobs.learn_skill_weights(spark, data_dir), "skill_id", "matched", "odds_ratio"
    )
    assert len(learned) == len(skills)
    if not examples:
        return

    hired = np.array(examples, float)[:, 0]
    features = np.array(examples, float)[:, 1:]
    ridge = np.diag([0] + [0.01 * len(hired)] * len(skills))
    weights = np.zeros(len(ridge))
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - hired) + ridge @ weights
        )
    assert learned == {
        skill["skill_id"]: (column.sum(), pytest.approx(np.exp(weight), rel=1e-6))
        for skill, column, weight in zip(skills, features.T[1:], weights[1:])
    }


@pytest.mark.parametrize("sample", ["sample_dir", "large_sample_dir"])
def test_routing_beats_majority_class_baseline(spark, request, sample):
    input_dir = request.getfixturevalue(sample)
    routed = jobs.route_resumes_to_departments(spark, input_dir).toPandas().dropna()
    baseline_accuracy = routed.known_department.value_counts(normalize=True).max()
    assert (
        routed.known_department == routed.predicted_department
    ).mean() > baseline_accuracy + 0.3


def test_all_recent_resumes_are_routed_and_labeled_from_latest_application(
    spark, data_dir
):
    rows = sorted(
        read_parquet_rows(data_dir, CANDIDATES),
        key=lambda r: (r["applied_date"], r["id"]),
    )
    department_by_email = {
        row["email"].strip(" ").lower(): row["department"] for row in rows
    }
    routed_df = jobs.route_resumes_to_departments(spark, data_dir)
    assert collect_as_map(routed_df, "file", "known_department") == {
        row["file"]: (email := brute_force.first_email(row["text"]))
        and department_by_email.get(email.lower())
        for row in read_parquet_rows(data_dir, RESUMES)
        if row["error"] is None and row["received_at"].date() >= CUTOFF
    }
    assert {
        name for (name,) in collect_tuples(routed_df, "predicted_department")
    } <= set(department_by_email.values())


def test_rare_predictive_skill_increases_hire_probability(spark):
    def make_candidate(candidate_id, skills, stage="Applied", days=-1):
        day = CUTOFF + timedelta(days)
        return {
            "id": candidate_id,
            "skills": skills,
            "current_stage": stage,
            "applied_date": day,
        }

    rows = [
        make_candidate(n, f"common {n % 400}", "Hired" * (n < 800))
        for n in range(16_000)
    ]
    rows += [make_candidate(-n, "rare", "Hired") for n in range(3, 33)]
    rows += [make_candidate(-1, "rare", days=1), make_candidate(-2, "common 7", days=1)]
    predictions_df = predictions.predict_hire(make_df(spark, CANDIDATES, rows), CUTOFF)
    hire_probs = collect_as_map(predictions_df, "id", "hire_probability")
    assert hire_probs[-1] > 2 * hire_probs[-2]


def test_routing_predicts_each_of_many_departments_from_its_rarest_word(spark):
    def make_word(number):
        return "".join(chr(ord("a") + int(digit)) for digit in str(number))

    # Synthetic resumes: 24,000 words shared by two departments each, plus one unique word apiece.
    applicants = [
        {"id": n, "email": f"{n}@a.example", "department": f"D{n}"} for n in range(600)
    ]
    shared = [
        " ".join(make_word(n // 2 * 80 + k) for k in range(80)) for n in range(600)
    ]
    texts = {
        f"past {n}": (f"{n}@a.example\n{shared[n]} z{make_word(n)}", 2025)
        for n in range(600)
    }
    texts |= {f"D{n}": (f"Senior z{make_word(n)} engineer", 2026) for n in range(600)}
    resumes = [
        {"file": file, "text": text, "received_at": datetime(year, 6, 1)}
        for file, (text, year) in texts.items()
    ]
    routed_df = resume_language.route_resumes_to_departments(
        make_df(spark, CANDIDATES, applicants), make_df(spark, RESUMES, resumes), CUTOFF
    )
    assert collect_as_map(routed_df, "file", "predicted_department") == {
        f"D{n}": f"D{n}" for n in range(600)
    }
