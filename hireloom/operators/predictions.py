"""Models that predict hire probability, time to hire and offer acceptance.

Each model trains on rows before a cutoff date and scores rows on or after it, which prevents label
leakage. All are ridge-regularized linear models. Every categorical value and skill, however rare,
is included in a sparse vector through feature hashing.
"""

import math
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.conventions import HIRED_ORDER, OFFERED_ORDER
from hireloom.functions.expressions import constant
from hireloom.functions.hiring import is_hired, normalised_skills
from hireloom.functions.numbers import clamp
from hireloom.functions.text import normalise_label
from hireloom.operators.outcomes import (
    latest_per_mailbox,
    outcomes_per_mailbox,
    with_mailbox,
)
from hireloom.operators.screening import with_keyword_hits
from hireloom.sources.scratch import checkpointed
from hireloom.sources.taxonomy import Skill

# Number of hash buckets (coefficients) per distinct categorical value or skill, chosen to keep
# hash collisions low.
COEFFICIENTS_PER_TERM = 3
# Ridge penalty on the summed loss. It is constant, so regularization weakens as the training set
# grows.
RIDGE = 20.0
PROBABILITY_MARGIN = 1e-6

_CATEGORICAL_FEATURES = ("department", "role", "location", "source")
_FEATURES = (*_CATEGORICAL_FEATURES, "skills", "experience_years", "quality_score")


class ModelLimits(NamedTuple):
    """Feature ranges used to clamp likely data errors, and the maximum number of hash buckets."""

    rating: tuple[int, int] = (40, 100)
    experience_years: tuple[int, int] = (0, 20)
    days_to_offer: tuple[int, int] = (0, 90)
    coefficients: int = 1 << 20


def _numeric_features(limits: ModelLimits) -> list[Column]:
    """Return numeric features, clamped and scaled to be comparable to categorical features."""
    return [
        (clamp(F.coalesce("quality_score", F.lit(70)), *limits.rating) - 70) / 5,
        (clamp(F.coalesce("experience_years", F.lit(5)), *limits.experience_years) - 5)
        / 2,
        F.isnull("quality_score").cast("double"),
        F.isnull("experience_years").cast("double"),
    ]


def _predict(
    candidates: DataFrame,
    is_past: Column,
    label: Column,
    family: str,
    limits: ModelLimits,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Train on rows matching ``is_past`` and return the rest with a ``prediction`` of ``label``.

    Features are the attributes known at application time, plus ``extra``. Predictions are clamped
    to the range of the training labels.
    """
    categorical_terms = F.array(
        *[
            F.concat(F.lit(f"{name},"), normalise_label(name))
            for name in _CATEGORICAL_FEATURES
        ]
    )
    numeric_cols = [*_numeric_features(limits), *extra]
    features_df = candidates.withColumns(
        {
            "terms": F.concat(categorical_terms, normalised_skills()),
            "numbers": array_to_vector(F.array(*numeric_cols)),
        }
    )
    inference_df = features_df.filter(~is_past)
    train_df = features_df.withColumn("label", label.cast("double"))
    train_df = train_df.filter(is_past & F.isnotnull("label"))
    train_df = checkpointed(train_df.select("terms", "numbers", "label"))
    num_rows, lower_bound, upper_bound, label_stddev = train_df.agg(
        F.count("*"), F.min("label"), F.max("label"), F.stddev_pop("label")
    ).first()
    if lower_bound == upper_bound:
        # The labels have no variance, so predict a constant (Laplace-smoothed for probabilities).
        constant_label = upper_bound or 0.0
        baseline = (
            (constant_label * num_rows + 1) / (num_rows + 2)
            if family == "binomial"
            else constant_label
        )
        return inference_df.withColumn("prediction", F.lit(baseline))

    terms = train_df.select(F.explode("terms").alias("term"))
    num_terms = terms.agg(F.approx_count_distinct("term")).first()[0]
    num_features = min(
        COEFFICIENTS_PER_TERM * max(num_terms, 1_000), limits.coefficients
    )
    encoders = (
        HashingTF(inputCol="terms", outputCol="term_counts", numFeatures=num_features),
        VectorSizeHint(
            inputCol="numbers", size=len(numeric_cols), handleInvalid="optimistic"
        ),
        VectorAssembler(inputCols=["numbers", "term_counts"], outputCol="features"),
    )

    def encode_features(df: DataFrame) -> DataFrame:
        for encoder in encoders:
            df = encoder.transform(df)
        # Clear the assembler's per-feature metadata so it isn't serialized with every task.
        return df.withMetadata("features", {})

    estimator_params = {"standardization": False, "maxIter": 30}
    if family == "binomial":
        estimator = LogisticRegression(regParam=RIDGE / num_rows, **estimator_params)
        prediction_col = vector_to_array(F.col("probability"))[1]
        lower_bound = PROBABILITY_MARGIN
        upper_bound = 1 - PROBABILITY_MARGIN
    else:
        # Spark divides the penalty by the standard deviation of the labels.
        penalty = RIDGE / num_rows * label_stddev
        estimator = LinearRegression(
            regParam=penalty, solver="l-bfgs", **estimator_params
        )
        prediction_col = F.col("prediction")
    predictions = estimator.fit(encode_features(train_df)).transform(
        encode_features(inference_df)
    )
    return predictions.withColumn(
        "prediction", clamp(prediction_col, lower_bound, upper_bound)
    )


def predict_hire(
    candidates: DataFrame, cutoff: date, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Predict the hire probability for candidates who applied on or after ``cutoff``."""
    is_past = F.col("applied_date") < cutoff
    predictions = _predict(candidates, is_past, is_hired(), "binomial", limits)
    return predictions.select(
        "id", is_hired().alias("hired"), F.col("prediction").alias("hire_probability")
    )


def predict_time_to_hire(
    candidates: DataFrame, cutoff: date, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Predict days to hire for candidates who applied on or after ``cutoff``.

    Durations are long-tailed, so the model is fitted on a log scale and predicts a typical duration
    rather than the mean.
    """
    actual_days = F.when(is_hired(), F.col("time_in_pipeline_days"))
    log_days = F.log1p(F.when(actual_days < 0, 0).otherwise(actual_days))
    predictions = _predict(
        candidates, F.col("applied_date") < cutoff, log_days, "gaussian", limits
    )
    return predictions.select(
        "id",
        actual_days.alias("actual_days"),
        F.expm1("prediction").alias("predicted_days"),
    )


def predict_offer_acceptance(
    candidates: DataFrame,
    transitions: DataFrame,
    cutoff: date,
    limits: ModelLimits = ModelLimits(),
) -> DataFrame:
    """Predict the acceptance probability for offers made on or after ``cutoff``."""
    order = F.col("stage_order")
    offers = (
        transitions.filter(order.isin(OFFERED_ORDER, HIRED_ORDER))
        .groupBy(F.col("candidate_id").alias("id"))
        .agg(
            F.min(F.when(order == OFFERED_ORDER, F.col("entered_date"))).alias(
                "offered_date"
            ),
            F.bool_or(order == HIRED_ORDER).alias("accepted"),
        )
    )
    days_to_offer = clamp(
        F.datediff("offered_date", "applied_date"), *limits.days_to_offer
    )
    predictions = _predict(
        checkpointed(
            candidates.select("id", "applied_date", *_FEATURES).join(offers, "id")
        ),
        is_past=F.col("offered_date") < cutoff,
        label=F.col("accepted"),
        family="binomial",
        limits=limits,
        extra=[days_to_offer / 3, F.log1p(days_to_offer) * 8],
    )
    return predictions.select(
        "id",
        "offered_date",
        "accepted",
        F.col("prediction").alias("accept_probability"),
    )


def learn_skill_weights(
    candidates: DataFrame,
    resumes: DataFrame,
    skills: Sequence[Skill],
    penalty: float = 0.005,
) -> DataFrame:
    """Return each skill's configured weight and its fitted odds ratio for being hired.

    The model minimizes mean log loss plus ``penalty`` times the squared coefficients. Candidates
    with the same skills are pre-aggregated into weighted rows, which gives the same optimum.
    """
    keywords = constant([skill.keywords for skill in skills], "array<array<string>>")
    skill_flags = F.transform(
        keywords, lambda terms: F.arrays_overlap(terms, "hits").cast("int")
    )
    resume_skills = with_keyword_hits(with_mailbox(resumes), skills).withColumn(
        "held", skill_flags
    )
    skill_set_counts = checkpointed(
        outcomes_per_mailbox(candidates)
        .join(latest_per_mailbox(resume_skills, "held"), "mailbox")
        .groupBy("held")
        .agg(F.sum("candidates").alias("candidates"), F.sum("hired").alias("hired"))
    )
    num_candidates, num_hired, *match_counts = skill_set_counts.selectExpr(
        "sum(candidates)",
        "sum(hired)",
        *[
            f"zeroifnull(sum(held[{index}] * candidates))"
            for index in range(len(skills))
        ],
    ).first()

    odds_ratios = [None] * len(skills)
    if skills and num_hired not in (None, 0, num_candidates):
        not_hired = F.col("candidates") - F.col("hired")
        outcomes = F.stack(F.lit(2), F.lit(1.0), "hired", F.lit(0.0), not_hired)
        train_df = skill_set_counts.select(
            array_to_vector("held").alias("features"), outcomes.alias("label", "people")
        )
        # Double the penalty because Spark's ridge term is half the sum of squared coefficients.
        model = LogisticRegression(
            weightCol="people",
            regParam=2 * penalty,
            standardization=False,
            maxIter=500,
            tol=1e-14,
        ).fit(train_df.filter("people > 0"))
        odds_ratios = [
            math.exp(coefficient) for coefficient in model.coefficients.toArray()
        ]

    records = [
        {**skill._asdict(), "matched": count, "odds_ratio": odds_ratio}
        for skill, count, odds_ratio in zip(skills, match_counts, odds_ratios)
    ]
    schema = "struct<skill_id bigint, skill string, weight int, matched bigint, odds_ratio double>"
    single_row_df = candidates.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(F.inline(constant(records, f"array<{schema}>")))
