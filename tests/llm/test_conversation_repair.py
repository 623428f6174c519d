"""Tests for conversation repair. All turns are synthetic, and most are deliberately malformed."""

from itertools import product
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hireloom.llm import turn_edits
from hireloom.llm.conversation_repair import repair_conversations, build_repair_report
from hireloom.llm.tables import CONVERSATIONS
from hireloom.llm.turn_edits import END, EditCosts, EditPlanner
from tests.llm import plain
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_scales, make_df, records, collect_tuples

SYMBOLS = ["s.", "u.", "a.", "?.", "st", "ut", "at", "?t", "?x"]


def brute_force_repair(symbols, costs=EditCosts()):
    rows = [(None, symbol[0], "") for symbol in symbols]
    faults = [
        {".": None, "t": "truncated", "x": "blank"}[symbol[1]] for symbol in symbols
    ]
    return plain.find_min_cost_repair(rows, faults, *costs)[:2]


def make_conversations_df(spark, turns):
    return make_df(
        spark, CONVERSATIONS, [dict(zip(CONVERSATIONS.columns, row)) for row in turns]
    )


def test_planner_matches_brute_force_for_all_short_conversations():
    planner = EditPlanner()
    for symbols in (
        sequence for size in range(5) for sequence in product(SYMBOLS, repeat=size)
    ):
        assert planner.plan([*symbols, END]) == brute_force_repair(symbols)


@given(
    st.lists(st.tuples(st.sampled_from(SYMBOLS), st.integers(1, 13)), max_size=4),
    st.builds(EditCosts, *[st.integers(1, 5)] * 3, st.integers(0, 4)),
)
def test_planner_matches_brute_force_for_long_runs(runs, costs):
    symbols = [symbol for symbol, length in runs for _ in range(length)]
    assert EditPlanner(costs).plan([*symbols, END]) == brute_force_repair(
        symbols, costs
    )


def test_matrix_multiplications_are_logarithmic_in_run_length_and_cached(monkeypatch):
    calls, multiply = [], turn_edits.multiply
    monkeypatch.setattr(
        turn_edits, "multiply", lambda *args: calls.append(1) or multiply(*args)
    )
    planner = EditPlanner()
    for _ in range(2):
        assert planner.plan(["u."] * 1_000_000 + [END]) == (1_500_000, "KR" * 500_000)
    assert len(calls) == 19


def test_repair_tracks_source_turn_numbers(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello!"),
        (1, 2, "user", " \n"),
        (1, 5, "user", "Why? "),
        (1, 5, "user", "Why? "),
        (1, 6, "assistant", "Because"),
    ]
    (repaired,) = records(repair_conversations(make_conversations_df(spark, turns)))
    assert [tuple(turn.values()) for turn in repaired.pop("turns")] == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (1, "assistant", "Hello!"),
        (5, "user", "Why? "),
        (6, "assistant", "Because"),
    ]
    assert list(repaired.values()) == [1, 0, False, 2, 1, 1, 1, 3, 14, "KIKDKDK"]


@pytest.mark.parametrize("segment_rows", [7, 1_024])
def test_edge_case_repairs_match_reference_regardless_of_segment_size(
    spark, segment_rows
):
    rng = Random(3)
    roles = ["user", "assistant"] * 3 + ["system", "tool", "agent", "User", "", None]
    edge_case_texts = [
        None,
        "",
        " \t",
        "ok.",
        "ok.",
        "\xa0",
        "é😀?\r\n",
        "long " * 50_000,
    ]
    turns = [
        (
            conv_id,
            rng.choice([None, *range(-1, size)]),
            rng.choice(roles),
            rng.choice([rng.choice(edge_case_texts), f"{n}.", f"{n}!", str(n)]),
        )
        for conv_id, size in [
            (None, 12),
            (-1, 150),
            *((n, n % 14 + 1) for n in range(40)),
        ]
        for n in range(size)
    ]
    turns += [(100, None, "user", "same.")] * 30 + [
        (101, n, "user", "") for n in range(20)
    ]
    turns_df = with_conflicting_columns(make_conversations_df(spark, turns))
    segments_df = repair_conversations(turns_df, segment_rows=segment_rows)
    assert_scales(build_repair_report(segments_df))
    actual = {
        conv_id: tuple(fields)
        for conv_id, *fields in collect_tuples(build_repair_report(segments_df))
    }
    assert actual == plain.build_repair_reports(turns)
    assert (
        segments_df.agg(F.max(F.length(F.translate("audit", "I", "")))).first()[0]
        <= segment_rows
    )


def test_gap_count_is_null_on_bigint_overflow(spark):
    turns = [(1, -(2**63), "user", "a."), (1, 2**63 - 1, "assistant", "b.")]
    report_df = build_repair_report(
        repair_conversations(make_conversations_df(spark, turns))
    )
    assert collect_tuples(report_df, "gaps", "audit") == [(None, "KK")]


def test_empty_input_returns_empty_report(spark):
    assert (
        collect_tuples(
            build_repair_report(repair_conversations(make_conversations_df(spark, [])))
        )
        == []
    )
