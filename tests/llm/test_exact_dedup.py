"""Tests for exact deduplication. All texts are synthetic."""

import re
from array import array
from collections import Counter, defaultdict
from hashlib import sha256
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hireloom.llm import exact_dedup, jobs
from hireloom.llm.exact_dedup import find_exact_duplicates, drop_exact_duplicates
from hireloom.llm.exact_dedup_sql import EXACT_DUPLICATE_GROUPS
from hireloom.llm.radix_trie import RadixTrie, Terminal
from hireloom.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_records,
    assert_scales,
    make_df,
    records,
    sql_records,
    collect_tuples,
)


def reference_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        canonical_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        digest = sha256(text.encode()).hexdigest()
        expected.update(
            (member_id, canonical_id, len(ids), member_id == canonical_id, digest)
            for member_id in ids
        )
    return expected


def table(spark, rows):
    return make_df(
        spark, DOCUMENTS, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )


@given(
    st.lists(st.text("ab\0", max_size=5)),
    st.sampled_from(["", "x" * 63, "x" * 400]),
    st.sampled_from([0, 2_000, 10**9]),
)
def test_trie_retains_or_spills_all_copies_of_each_string(
    suffixes, shared_prefix, max_bytes
):
    texts = [f"{shared_prefix}{suffix}".encode() for suffix in suffixes]
    trie, spilled = RadixTrie(), []
    for doc_id, text in enumerate(texts):
        terminal = Terminal((), doc_id, 1, array("q", [doc_id]))
        if not trie.insert(text, terminal):
            spilled.append((text, terminal))
        while trie.weight > max_bytes and (evicted := trie.spill()):
            subtree = list(evicted)
            prefix = commonprefix([text for text, _ in subtree])
            assert not any(text.startswith(prefix) for text, _ in trie)
            spilled += subtree
    retained = dict(iter(trie))
    assert bool(retained) == bool(texts)
    assert trie.weight <= max_bytes or len(retained) == 1
    for text, terminal in retained.items():
        assert (terminal.owner, terminal.copies) == (
            texts.index(text),
            texts.count(text),
        )
    assert not any(text in retained for text, _ in spilled)
    entries = [*retained.items(), *spilled]
    actual = sorted(
        (doc_id, text) for text, terminal in entries for doc_id in terminal.members
    )
    assert actual == list(enumerate(texts))


def test_edge_case_groups_match_reference(spark, as_on_a_cluster):
    long_text = TextGenerator(1).text(600_000)
    separators = [" ", " \t\x0b\x0c\r\n ", "\n", "\xa0", "\x1c"]
    texts = [*EDGE_CASE_TEXTS, " ", " a b", "A b", *(f"a{sep}b" for sep in separators)]
    rows = [
        *enumerate(
            [*texts, *texts, long_text, f"{long_text}.", long_text.replace(" ", "\n")]
        )
    ]
    rows += [
        (3, "x"),
        (3, "other"),
        (None, "x"),
        (None, "alone"),
        (2**63 - 1, "x"),
        (-5, "a b"),
    ]
    result_df = find_exact_duplicates(with_conflicting_columns(table(spark, rows)))
    assert_scales(result_df)
    assert Counter(collect_tuples(result_df)) == reference_dedup(rows)


@pytest.mark.parametrize("trie_bytes", [20_000, exact_dedup.TRIE_BYTES])
def test_hash_collisions_and_spills_do_not_affect_result(
    spark, monkeypatch, trie_bytes
):
    generator = TextGenerator(2)
    texts = [generator.text(generator.randint(1, 30)) for _ in range(150)]
    rows = list(enumerate(generator.choices(texts, k=500)))
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("bigint"))
    result_df = find_exact_duplicates(
        table(spark, rows).repartition(3), trie_bytes=trie_bytes
    )
    assert Counter(collect_tuples(result_df)) == reference_dedup(rows)


def test_skewed_group_is_split_across_tasks(spark, monkeypatch):
    checkpoints = []
    original_checkpointed = exact_dedup.checkpointed
    monkeypatch.setattr(
        exact_dedup,
        "checkpointed",
        lambda df: checkpoints.append(original_checkpointed(df)) or checkpoints[-1],
    )
    docs_df = spark.range(9_000, numPartitions=10).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'same', string(id div 2)) AS text"
    )
    assert Counter(collect_tuples(find_exact_duplicates(docs_df))) == reference_dedup(
        collect_tuples(docs_df)
    )
    assert checkpoints[0].agg(F.max(F.size("members"))).first()[0] < 3_000 / 2


def test_dedup_keeps_first_document_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, ["a b", "a  b", "c", "a b"], lang="xx")
    assert set(collect_tuples(drop_exact_duplicates(docs_df), "doc_id", "lang")) == {
        (0, "xx"),
        (2, "xx"),
    }
    assert drop_exact_duplicates(docs_df, fold_spaces=False).count() == 3


def test_empty_input_returns_no_groups(spark):
    assert collect_tuples(find_exact_duplicates(make_documents_df(spark, []))) == []


def test_job_matches_reference_sql(spark, sample_dir):
    actual = records(jobs.group_exact_duplicates(spark, sample_dir))
    assert_same_records(actual, sql_records(sample_dir, EXACT_DUPLICATE_GROUPS))
    assert not all(row["kept"] for row in actual)
