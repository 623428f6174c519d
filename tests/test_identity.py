import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from hireloom.operators.identity import connected_components
from hireloom.plans.applicants import candidate_identity_groups, person_funnel
from hireloom.sources.schemas import CANDIDATES, STAGE_TRANSITIONS
from tests import brute_force
from tests.support import collect_as_map, read_parquet_rows, collect_tuples


@pytest.mark.parametrize("max_finishing_edges", [0, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, max_finishing_edges
):
    rng = Random(5)
    edges = [*pairwise(range(200)), *((1_000, leaf) for leaf in range(1_001, 1_300))]
    edges += [tuple(rng.sample(range(2_000, 2_300), 2)) for _ in range(160)]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    component_by_node = collect_as_map(
        connected_components(edges_df, max_finishing_edges), "node", "component"
    )
    assert brute_force.group_keys_by_label(component_by_node) == brute_force.components(
        edges
    )


def people(folder):
    """Return the sets of candidate IDs connected by a shared email or phone number."""
    edges = []
    for row in read_parquet_rows(folder, CANDIDATES):
        email = row["email"].strip(" ").lower()
        phone = re.sub("[^0-9]", "", row["phone"] or "")
        identifiers = [row["id"], email if "@" in email else "", phone]
        edges += [
            (row["id"], identifier) for identifier in identifiers if identifier != ""
        ]
    return {
        frozenset(node for node in nodes if isinstance(node, int))
        for nodes in brute_force.components(edges)
    }


def test_identity_groups_link_candidates_with_shared_contacts(spark, data_dir):
    groups = collect_as_map(
        candidate_identity_groups(spark, data_dir), "id", "group_id", "group_size"
    )
    group_ids = {
        candidate_id: group_id for candidate_id, (group_id, _) in groups.items()
    }
    sizes = Counter(group_ids.values())
    assert brute_force.group_keys_by_label(group_ids) == people(data_dir)
    assert all(
        group_ids[group_id] == group_id and sizes[group_id] == n
        for group_id, n in groups.values()
    )


def test_person_funnel_counts_each_person_once_per_stage(spark, data_dir):
    transitions = read_parquet_rows(data_dir, STAGE_TRANSITIONS)
    identity_groups = people(data_dir)
    expected = []
    for order in range(7):
        reached_ids = {
            row["candidate_id"] for row in transitions if row["stage_order"] >= order
        }
        if counts := [
            len(ids & reached_ids) for ids in identity_groups if ids & reached_ids
        ]:
            expected.append((order, sum(counts), len(counts)))
    funnel_df = person_funnel(spark, data_dir)
    assert (
        collect_tuples(funnel_df, "stage_order", "applications", "people") == expected
    )
