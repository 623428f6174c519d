"""Tests for the repaired and deduplicated tables used downstream. All turns are synthetic."""

from collections import Counter

from hireloom.llm import jobs
from hireloom.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
)
from hireloom.llm.tables import CONVERSATIONS, DOCUMENTS
from tests.support import collect_as_map, add_source_file, make_df, collect_tuples

INPUT_TURNS = [
    (3, "user", "One?"),
    (4, "user", "One?"),
    (7, "user", "Two."),
    (9, "user", "Three?"),
]
REPAIRED_TURNS = [
    (0, "user", "One?", 3),
    (1, "assistant", "", None),
    (2, "user", "Two.", 7),
    (3, "assistant", "Three?", 9),
]


def make_turns(*conv_ids):
    rows = [(conv_id, *row) for conv_id in conv_ids for row in INPUT_TURNS]
    return [dict(zip(CONVERSATIONS.columns, row)) for row in rows]


def test_repaired_turns_are_numbered_across_segments(spark):
    turns_df = make_df(spark, CONVERSATIONS, [*make_turns(1, None), {"conv_id": 2}])
    actual = collect_tuples(
        explode_repaired_turns(repair_conversations(turns_df, segment_rows=3))
    )
    assert Counter(actual) == Counter(
        (conv_id, *row) for conv_id in (1, None) for row in REPAIRED_TURNS
    )


def test_written_repaired_conversations_can_be_formatted(spark, tmp_path):
    input_dir = add_source_file(tmp_path / "in", CONVERSATIONS, make_turns(1))
    output_dir = str(tmp_path / "out")
    repaired_df = jobs.write_repaired_conversations(spark, input_dir, output_dir)
    assert sorted(collect_tuples(repaired_df)) == [
        (1, *row[:3]) for row in REPAIRED_TURNS
    ]
    assert jobs.format_conversations(spark, output_dir).count() == 1


def test_empty_input_returns_no_repaired_turns(spark):
    assert (
        collect_tuples(
            explode_repaired_turns(
                repair_conversations(make_df(spark, CONVERSATIONS, []))
            )
        )
        == []
    )


def test_deduplication_keeps_first_document_per_text_unchanged(spark, tmp_path):
    texts = ["a  b", "a\tb", None, "", "a b "]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    deduplicated_df = jobs.write_distinct_documents(
        spark, add_source_file(tmp_path, DOCUMENTS, rows)
    )
    assert collect_as_map(deduplicated_df, "doc_id", "text") == {
        0: "a  b",
        2: None,
        4: "a b ",
    }
