"""Model each department's hiring process as an absorbing Markov chain."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.conventions import HIRED_ORDER
from hireloom.operators.progress import join_candidates


def stage_moves(candidates: DataFrame, transitions: DataFrame) -> DataFrame:
    """Count stage-to-stage transitions per department, up to each candidate's first hire.

    ``next_order`` is null at the end of a history. Histories are deduplicated by day and stage
    order, so their length is bounded by the date range regardless of how many rows were logged.
    """
    window = Window.partitionBy("candidate_id").orderBy("entered_date", "stage_order")
    is_hire = F.col("stage_order") == HIRED_ORDER
    earlier_hires = F.count_if(is_hire).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    steps = (
        transitions.select("candidate_id", "entered_date", "stage_order")
        .distinct()
        .select(
            "candidate_id",
            "stage_order",
            F.when(~is_hire, F.lead("stage_order").over(window)).alias("next_order"),
            earlier_hires.alias("earlier_hires"),
        )
        .where("earlier_hires = 0")
    )
    return (
        join_candidates(steps, candidates, "department")
        .groupBy("department", "stage_order", "next_order")
        .agg(F.count("*").alias("moves"))
    )


def stage_hire_probabilities(
    candidates: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Compute each stage's eventual hire probability from the department's observed transitions.

    Spark aggregates the histories into transition counts. This leaves one linear system per
    department, with one unknown per stage order, which is solved exactly.
    """

    def solve_hire_probabilities(transition_counts: pd.DataFrame) -> pd.DataFrame:
        visits = transition_counts.groupby("stage_order")["moves"].sum()
        stages = visits.index
        outgoing = transition_counts.dropna(subset="next_order")
        transition_matrix = np.zeros((len(stages), len(stages)))
        source_idx = stages.get_indexer(outgoing["stage_order"])
        transition_matrix[source_idx, stages.get_indexer(outgoing["next_order"])] = (
            outgoing["moves"]
        )
        transition_matrix /= visits.to_numpy()[:, None]

        # The probability is exactly 1 once hired and 0 if a hire is unreachable; solve the rest.
        is_hire = can_reach_hire = stages == HIRED_ORDER
        for _ in stages:
            can_reach_hire = can_reach_hire | (transition_matrix @ can_reach_hire > 0)
        unknown = np.flatnonzero(can_reach_hire & ~is_hire)
        probabilities = is_hire.astype(float)
        coefficients = (
            np.eye(len(unknown)) - transition_matrix[np.ix_(unknown, unknown)]
        )
        probabilities[unknown] = np.linalg.solve(
            coefficients, transition_matrix[unknown] @ is_hire
        )
        return pd.DataFrame(
            {
                "department": transition_counts["department"].iloc[0],
                "stage_order": stages,
                "visits": visits.to_numpy(),
                "hire_probability": probabilities.clip(max=1.0),
            }
        )

    return (
        stage_moves(candidates, transitions)
        .groupBy("department")
        .applyInPandas(
            solve_hire_probabilities,
            "department string, stage_order int, visits bigint, hire_probability double",
        )
    )
