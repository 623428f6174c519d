from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from hireloom.plans.progress import stage_hire_probabilities
from hireloom.sources.schemas import CANDIDATES, STAGE_TRANSITIONS
from tests.support import read_parquet_rows, collect_tuples


def test_hire_probabilities_match_fixed_point_iteration(spark, data_dir):
    departments = {
        row["id"]: row["department"] for row in read_parquet_rows(data_dir, CANDIDATES)
    }
    entries = defaultdict(set)
    transition_counts = defaultdict(Counter)
    for row in read_parquet_rows(data_dir, STAGE_TRANSITIONS):
        entries[row["candidate_id"]].add((row["entered_date"], row["stage_order"]))
    for candidate_id in entries.keys() & departments.keys():
        path = [order for _, order in sorted(entries[candidate_id])]
        path = path[: path.index(6) + 1] if 6 in path else path
        for stage, next_stage in pairwise([*path, None]):
            transition_counts[departments[candidate_id], stage][
                departments[candidate_id], next_stage
            ] += 1

    probs, previous_probs = defaultdict(float), None
    while probs != previous_probs:
        previous_probs = dict(probs)
        for state, outgoing in transition_counts.items():
            new_prob = (
                sum(count * probs[target] for target, count in outgoing.items())
                / outgoing.total()
            )
            probs[state] = 1.0 if state[1] == 6 else new_prob

    assert {
        row[:2]: row[2:]
        for row in collect_tuples(stage_hire_probabilities(spark, data_dir))
    } == {
        state: (outgoing.total(), pytest.approx(probs[state], abs=1e-12))
        for state, outgoing in transition_counts.items()
    }
