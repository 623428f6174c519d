"""Identity resolution: group candidate rows into people by shared emails and phone numbers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.conventions import HIRED_ORDER, STAGES
from hireloom.functions.contacts import normalise_email, normalise_phone
from hireloom.functions.hiring import stage_name
from hireloom.functions.numbers import rounded_percent
from hireloom.operators.joins import salted_left_join
from hireloom.sources.scratch import checkpointed

# Graphs with at most this many edges (a few tens of megabytes) are solved in a single task.
MAX_FINISHING_EDGES = 500_000


def _local_connected_components(edges: DataFrame) -> DataFrame:
    """Find a small graph's connected components in one task, using hooking and pointer jumping."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.concat_arrays(
            [batch[side] for side in ("a", "b") for batch in batches]
        )
        encoded = endpoints.dictionary_encode()
        nodes = encoded.dictionary
        pairs = encoded.indices.to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[pairs[0]] != root[pairs[1]]).any():
            np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "component": nodes.take(root)})

    node_type = dict(edges.dtypes)["a"]
    return edges.coalesce(1).mapInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )


def connected_components(
    edges: DataFrame, max_local_edges: int | None = None, seed: int = 0
) -> DataFrame:
    """Return ``(node, component)`` for every node in the edge list ``(a, b)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the
    neighbour with the lowest hash, which removes a constant fraction of the nodes regardless of
    topology, so even a long chain takes a logarithmic number of iterations.
    """
    if max_local_edges is None:
        max_local_edges = MAX_FINISHING_EDGES
    edges = checkpointed(edges.select("a", "b"))
    if edges.count() <= max_local_edges:
        return _local_connected_components(edges)

    def get_priority(node: str) -> Column:
        return F.struct(
            F.xxhash64(node, F.lit(seed)).alias("hash"), F.col(node).alias("node")
        )

    leaders = checkpointed(
        edges.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(
            F.min(F.least(get_priority("a"), get_priority("b")))["node"].alias("leader")
        )
    )
    with_leader_a = salted_left_join(
        edges, leaders.toDF("a", "leader_a"), "a", spread_by="b"
    )
    with_leaders = salted_left_join(
        checkpointed(with_leader_a), leaders.toDF("b", "leader_b"), "b", spread_by="a"
    )
    endpoints = ["leader_a", "leader_b"]
    contracted_edges = (
        with_leaders.select(
            F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
        )
        .filter("a <> b")
        .distinct()
    )
    leader_components = connected_components(
        contracted_edges, max_local_edges, seed + 1
    )
    return salted_left_join(
        leaders, leader_components.toDF("leader", "component"), "leader", "node"
    ).select("node", F.coalesce("component", "leader").alias("component"))


def candidate_identity_groups(candidates: DataFrame) -> DataFrame:
    """Return ``(id, group_id, group_size)`` per candidate; ``group_id`` is the lowest member id.

    Graph nodes are contacts, not candidates: an email address, falling back to the phone number.
    Candidates sharing an email map to one node, and contacts sharing a phone form a star graph.
    """
    candidate_nodes = candidates.select(
        "id",
        F.coalesce(normalise_email("email"), normalise_phone("phone")).alias("node"),
        normalise_phone("phone").alias("phone"),
    )
    group_aggs = [
        F.min("group_id").alias("group_id"),
        F.sum("group_size").alias("group_size"),
    ]
    contacts = checkpointed(
        candidate_nodes.filter(F.isnotnull("node"))
        .groupBy("node", "phone")
        .agg(F.min("id").alias("group_id"), F.count("*").alias("group_size"))
    )
    phone_contacts = contacts.filter(F.isnotnull("phone")).select(
        F.col("node").alias("a"), "phone"
    )
    hubs = (
        phone_contacts.groupBy("phone")
        .agg(F.min("a").alias("b"), F.count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    edges = salted_left_join(phone_contacts, hubs, "phone", spread_by="a").filter(
        "a <> b"
    )

    # Most contacts are isolated nodes with a single candidate; filter them out here.
    shared_contacts = checkpointed(
        contacts.groupBy("node")
        .agg(*group_aggs)
        .join(connected_components(edges), "node", "left")
        .filter(F.isnotnull("component") | (F.col("group_size") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = shared_contacts.groupBy("component").agg(*group_aggs)
    node_groups = salted_left_join(
        shared_contacts.select("node", "component"), groups, "component", "node"
    )
    return salted_left_join(
        candidate_nodes, node_groups, "node", spread_by="id"
    ).select(
        "id",
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def person_funnel(candidates: DataFrame, transitions: DataFrame) -> DataFrame:
    """Count the applications and distinct people that reached or passed each stage."""
    progress = transitions.groupBy(F.col("candidate_id").alias("id")).agg(
        F.least(F.max("stage_order"), F.lit(HIRED_ORDER)).alias("progress")
    )
    stage_counts = [
        F.count_if(F.col("progress") >= order) for order in range(len(STAGES))
    ]
    applications = F.sum("applications")
    people = F.count("*")
    return (
        candidate_identity_groups(candidates)
        .join(progress, "id")
        .groupBy("group_id")
        .agg(F.array(*stage_counts).alias("reached"))
        .select(F.posexplode("reached").alias("stage_order", "applications"))
        .filter("applications > 0")
        .groupBy("stage_order", stage_name("stage_order").alias("stage_name"))
        .agg(
            applications.alias("applications"),
            people.alias("people"),
            rounded_percent(applications - people, applications).alias(
                "double_counted_pct"
            ),
        )
        .orderBy("stage_order")
    )
