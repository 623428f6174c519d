"""Detect faults in conversations and repair them with minimum-cost edits.

Spark sorts the rows, classifies their faults and applies the edits. Python receives only one symbol
per row, from which ``turn_edits`` plans the edits. Long conversations are split into segments. The
segments' cost matrices are multiplied in a tree reduction, and the optimal boundary states are
propagated back down. Each segment is then edited independently, with the same result as editing
the whole conversation.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hireloom.functions.expressions import with_pushdown_barrier
from hireloom.llm.batches import map_batches, map_values
from hireloom.llm.expressions import or_empty
from hireloom.llm.turn_edits import (
    END,
    SOUND,
    START,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    EditPlanner,
    find_min_cost_path,
    apply_turn_edits,
    multiply,
)
from hireloom.operators.joins import broadcast_if_small, salted_left_join
from hireloom.operators.ordering import with_global_rank
from hireloom.sources.scratch import checkpointed

SEGMENT_ROWS = 1_024

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_MATRIX_DDL = "array<array<array<double>>>"


def _classify_fault(text: Column, is_duplicate: Column) -> Column:
    last_char = F.right(F.btrim(text, F.lit(_WHITESPACE)), F.lit(1))
    return (
        F.when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )


def _role_initial(row: Column) -> Column:
    return F.left(row["role"], F.lit(1))


def _encode_turn_symbols(is_last_segment: Column) -> Column:
    def encode_symbol(row: Column, fault: Column) -> Column:
        initial = F.when(
            _role_initial(row).isin("s", "u", "a"), _role_initial(row)
        ).otherwise("?")
        status = F.when(fault.isNull(), SOUND).when(fault == "truncated", TRUNCATED)
        # All rows that must be deleted share one symbol, which produces longer runs.
        return F.coalesce(F.concat(initial, status), F.lit(f"?{UNUSABLE}"))

    end_marker = F.array_compact(F.array(F.when(is_last_segment, END)))
    return F.concat(F.zip_with("rows", "faults", encode_symbol), end_marker)


def _segment_short_conversations(rows: DataFrame) -> DataFrame:
    """Group each short conversation into a single segment."""
    dedup_keys = F.transform("rows", lambda row: F.struct(row["text"], row["role"]))

    def classify_row(row: Column, index: Column) -> Column:
        return _classify_fault(
            row["text"], F.array_position("said", F.col("said")[index]) <= index
        )

    return (
        rows.repartition("key")
        .groupBy("key", "conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows")
        )
        .withColumn("said", with_pushdown_barrier(dedup_keys))
        .withColumn("faults", with_pushdown_barrier(F.transform("rows", classify_row)))
        .withColumns(
            {
                "segment": F.lit(0).cast("bigint"),
                "previous": F.lit(None).cast("struct<turn: bigint, role: string>"),
                "symbols": _encode_turn_symbols(F.lit(True)),
                "entry": F.lit(START),
                "exit": F.lit(START),
            }
        )
    )


def _with_boundary_states(parts: DataFrame, max_part: int, fan_in: int) -> DataFrame:
    """Derive ``entry`` and ``exit`` states from each ``part``'s ``matrix``, up to ``max_part``."""
    if max_part == 0:
        return parts.select(
            "key", "part", F.lit(START).alias("entry"), F.lit(START).alias("exit")
        )
    groups = checkpointed(
        parts.groupBy("key", F.expr(f"part div {fan_in}").alias("part")).agg(
            F.sort_array(F.collect_list(F.struct("part", "matrix"))).alias("below")
        )
    )
    product = map_values(
        lambda matrices: reduce(multiply, matrices), _MATRIX_DDL, "below.matrix"
    )
    parent_states = _with_boundary_states(
        groups.withColumn("matrix", product), max_part // fan_in, fan_in
    )

    def propagate_states(
        part_ids: list[int], matrices: list, entry_state: int, exit_state: int
    ) -> list[tuple]:
        _, states = find_min_cost_path(matrices, entry_state, exit_state)
        return [
            (part_id, *state_pair)
            for part_id, state_pair in zip(part_ids, pairwise(states))
        ]

    ddl = "array<struct<part: bigint, entry: int, exit: int>>"
    child_states = map_values(
        propagate_states, ddl, "below.part", "below.matrix", "entry", "exit"
    )
    return groups.join(parent_states, ["key", "part"]).select(
        "key", F.inline(child_states)
    )


def _segment_long_conversations(
    rows: DataFrame, planner: EditPlanner, segment_rows: int
) -> DataFrame:
    """Split long conversations every ``segment_rows`` rows, even among ties or duplicate rows."""
    sort_keys = ["key", "turn", "role", "text", "copy"]
    ranked = with_global_rank(
        rows.withColumn("copy", F.spark_partition_id()), sort_keys
    )
    ranked = ranked.withColumn(
        "said", F.sha2(F.to_json(F.struct("key", "role", "text")), 256)
    )
    occurrences = ranked.groupBy("said").agg(
        F.min("rank").alias("first"), F.count("*").alias("n")
    )
    classified_row = F.struct(
        "rank",
        F.struct("turn", "role", "text").alias("row"),
        _classify_fault(F.col("text"), F.col("rank") > F.col("first")).alias("fault"),
    )
    parts = checkpointed(
        salted_left_join(ranked, occurrences.where("n > 1"), "said", "rank")
        .groupBy("key", "conv_id", F.expr(f"rank div {segment_rows}").alias("part"))
        .agg(F.sort_array(F.collect_list(classified_row)).alias("held"))
        .selectExpr(
            "key", "conv_id", "part", "held.row AS rows", "held.fault AS faults"
        )
    )
    part_ranges = parts.groupBy("key").agg(
        F.min("part").alias("first"), F.max("part").alias("last")
    )
    last_row = F.element_at("rows", -1).dropFields("text").alias("previous")
    previous_rows = parts.select("key", (F.col("part") + 1).alias("part"), last_row)
    segments = salted_left_join(parts, part_ranges, "key", "part").withColumns(
        {
            "segment": F.expr("part - first"),
            "symbols": _encode_turn_symbols(F.expr("part = last")),
        }
    )

    def compute_cost_matrix(symbols: list[str]) -> list:
        return reduce(
            multiply, (planner.power(*factor) for factor in planner.factors(symbols))
        )

    matrices = segments.withColumn(
        "matrix", map_values(compute_cost_matrix, _MATRIX_DDL, "symbols")
    )
    boundary_states = _with_boundary_states(
        matrices, ranked.count() // segment_rows, segment_rows
    )
    return segments.join(
        boundary_states.join(previous_rows, ["key", "part"], "left"), ["key", "part"]
    )


def _apply_edits(
    segments: DataFrame, planner: EditPlanner, is_split: bool
) -> DataFrame:
    def plan_edits(symbols: list[str], entry_state: int, exit_state: int) -> tuple:
        cost, audit = planner.plan(symbols, entry_state, exit_state)
        return cost, audit, list(apply_turn_edits(symbols, audit, entry_state))

    def build_turn(edit: Column) -> Column:
        row = F.get("rows", edit["row"])
        return F.struct(
            row["turn"].alias("turn"),
            F.coalesce(edit["role"], row["role"]).alias("role"),
            or_empty(row["text"]).alias("text"),
        )

    def get_previous(index: Column, field: str) -> Column:
        return F.when(index > 0, F.get("rows", index - 1)[field]).otherwise(
            F.col("previous")[field]
        )

    def count_missing_turns(row: Column, index: Column) -> Column:
        return F.greatest(
            row["turn"].cast("decimal(20)") - get_previous(index, "turn") - 1, F.lit(0)
        )

    def is_invalid_transition(row: Column, index: Column) -> Column:
        return ~F.concat(
            F.left(get_previous(index, "role"), F.lit(1)), _role_initial(row)
        ).isin(*_VALID_ROLE_TRANSITIONS)

    def count_faults(fault_type: str) -> Column:
        return (
            F.size(F.filter("faults", lambda fault: fault == fault_type))
            .cast("bigint")
            .alias(fault_type)
        )

    gaps = F.aggregate(
        F.transform("rows", count_missing_turns),
        F.lit(0).cast("bigint"),
        lambda acc, gap: F.try_add(acc, gap.try_cast("bigint")),
    )
    ddl = "struct<cost: bigint, audit: string, turns: array<struct<row: int, role: string>>>"
    return segments.withColumn(
        "plan", map_values(plan_edits, ddl, "symbols", "entry", "exit")
    ).select(
        "conv_id",
        "segment",
        F.lit(is_split).alias("is_split"),
        gaps.alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        F.size(F.filter("rows", is_invalid_transition)).cast("bigint").alias("illegal"),
        "plan.cost",
        "plan.audit",
        F.transform("plan.turns", build_turn).alias("turns"),
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` so that their roles alternate.

    Returns one row per ``conv_id`` and 0-based ``segment``. ``is_split`` marks conversations with
    more than ``segment_rows`` rows; sum their counts and concatenate their audits and turns in
    segment order to get the full result.

    - ``gaps``: the count of missing turn numbers between rows; null on bigint overflow.
    - ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` (not ending in '.', '!'
      or '?'): row counts by first matching fault. Blank and duplicate rows are always deleted.
    - ``illegal``: the count of adjacent row pairs whose role initials are not su, ua or au.
    - ``cost`` and ``audit``: the minimum-cost edit sequence, as K(eep), R(erole), D(elete) and
      I(nsert an empty turn). Ties are broken by the audit's ASCII order.
    - ``turns``: the repaired ``role`` and ``text``, with their source ``turn``.

    Rows are sorted by turn, nulls first, with ties broken by role and text, so a repeated row counts
    as a duplicate. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Texts are never truncated, empty input returns no rows, and other columns are
    dropped.
    """
    if segment_rows < 2:
        raise ValueError("a segment needs room for two rows")
    planner = EditPlanner(costs)
    rows = turns.select(
        or_empty(F.col("conv_id").cast("string")).alias("key"),
        "conv_id",
        F.col("turn").cast("bigint"),
        *(or_empty(name).alias(name) for name in ("role", "text")),
    )
    row_counts = rows.groupBy("key").count()
    long_keys = checkpointed(
        row_counts.where(F.col("count") > segment_rows).select("key")
    )
    if long_keys.isEmpty():
        return _apply_edits(_segment_short_conversations(rows), planner, is_split=False)
    long_keys = broadcast_if_small(long_keys)
    unsplit_segments = _segment_short_conversations(
        rows.join(long_keys, "key", "left_anti")
    )
    split_segments = _segment_long_conversations(
        rows.join(long_keys, "key", "left_semi"), planner, segment_rows
    )
    return _apply_edits(unsplit_segments, planner, is_split=False).union(
        _apply_edits(split_segments, planner, is_split=True)
    )


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode repaired segments back into rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are renumbered consecutively from 0. ``source_turn`` is the original turn number, or null
    for an inserted turn. A conversation with no remaining turns produces no rows.
    """
    split_segments = checkpointed(segments.where("is_split"))
    turn_count = F.size("turns")
    running_window = Window.partitionBy("id").orderBy("part")
    start_offsets = split_segments.select(
        F.col("conv_id").alias("id"),
        F.col("segment").alias("part"),
        turn_count.alias("size"),
    ).withColumn("start", F.sum("size").over(running_window) - F.col("size"))
    segments_with_offsets = split_segments.join(
        start_offsets, F.expr("conv_id <=> id AND segment = part")
    )
    return (
        segments_with_offsets.select("conv_id", "start", "turns")
        .union(segments.where("NOT is_split").select("conv_id", F.lit(0), "turns"))
        .select("conv_id", "start", F.posexplode("turns").alias("offset", "row"))
        .selectExpr(
            "conv_id",
            "start + offset AS turn",
            "row.role",
            "row.text",
            "row.turn AS source_turn",
        )
    )


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Return the total counts, full ``audit`` and ``repaired_sha256`` for each conversation.

    The digest covers the repaired turns as ``role:text`` lines. Partial SHA-256 digests cannot be
    merged, so the segments of a split conversation are streamed through one task in small batches.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    serialized = segments.withColumn("text", F.array_join(lines, "\n")).drop("turns")
    unsplit_report = serialized.where(~F.col("is_split")).select(
        "conv_id", *COUNT_COLUMNS, "audit", F.sha2("text", 256).alias("repaired_sha256")
    )
    schema = unsplit_report.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def aggregate_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_segments in groupby(rows, key=lambda row: row["conv_id"]):
            totals, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for segment in conv_segments:
                audits.append(segment["audit"])
                for name in COUNT_COLUMNS:
                    totals[name] += 2**63 if segment[name] is None else segment[name]
                if segment["text"]:
                    digest.update(separator + segment["text"])
                    separator = b"\n"
            report = {name: count for name, count in totals.items() if count < 2**63}
            report |= {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **report}], arrow_schema
            )

    split_segments = serialized.where("is_split").withColumn(
        "text", F.col("text").cast("binary")
    )
    sorted_segments = split_segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return unsplit_report.union(
        map_batches(sorted_segments, aggregate_segments, schema)
    )
