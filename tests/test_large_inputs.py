"""Jobs that switch execution plans for large inputs must return the same rows with either plan."""

import pytest

from hireloom.catalog import JOBS
from hireloom.operators import identity, joins, openings, skill_sets
from tests.support import assert_same_records, records


@pytest.mark.parametrize(
    "job",
    [
        "candidate_identity_groups",
        "frequent_skill_sets",
        "keyword_audit",
        "append_stage_history",
    ],
)
def test_large_input_plan_matches_default_plan(spark, awkward_dir, monkeypatch, job):
    expected = records(JOBS[job](spark, awkward_dir))
    monkeypatch.setattr(identity, "MAX_FINISHING_EDGES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(openings, "MAX_COMPILED_KEYWORDS", 0)
    monkeypatch.setattr(skill_sets, "MAX_INLINED_SKILLS", 0)
    assert_same_records(records(JOBS[job](spark, awkward_dir)), expected)
