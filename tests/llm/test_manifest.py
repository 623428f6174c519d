"""Tests for the Merkle manifest. All rows are synthetic; some are deliberately tampered with."""

from collections import Counter

import pytest

from hireloom.llm import jobs
from hireloom.llm.manifest import (
    build_manifest,
    verify_rows,
    get_root_hash,
    find_unlisted_rows,
)
from hireloom.llm.tables import DOCUMENTS
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import (
    collect_as_map,
    add_source_file,
    make_df,
    records,
    collect_tuples,
)


def tampered(row):
    return row | {"n_chars": 7} if (row["doc_id"] or 0) % 5 == 1 else row


def assert_proofs_match_reference(spark, rows, **options):
    original_df, tampered_df = (
        make_df(spark, DOCUMENTS, data) for data in (rows, map(tampered, rows))
    )
    manifest_df = build_manifest(with_conflicting_columns(original_df), **options)
    actual = collect_tuples(
        verify_rows(manifest_df, with_conflicting_columns(tampered_df))
    )
    actual = [(*row[:4], tuple(row[4]), *row[5:]) for row in actual]
    assert Counter(actual) == Counter(plain.build_merkle_proofs(rows, tampered))


@pytest.mark.parametrize("levels_per_step", [1, 2, 8])
def test_proofs_match_in_memory_merkle_tree(spark, levels_per_step):
    lang_counts = {None: 3, "": 1, "de": 17, "en": 8, "é": 2, "～": 5, "😀": 4}
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, "-", "1:x"]
    rows = [
        {
            "doc_id": (37 * n) % 101 - 9,
            "lang": lang,
            "text": texts[n % len(texts)],
            "source": "s",
        }
        for n, lang in enumerate(langs)
    ]
    rows += [
        rows[5],
        rows[6],
        {"doc_id": 500, "text": "a"},
        {"doc_id": 500},
        {"doc_id": None},
    ]
    assert_proofs_match_reference(spark, rows, levels_per_step=levels_per_step)


def test_handles_group_larger_than_cte_recursion_row_limit(
    spark, settings, as_on_a_cluster
):
    settings(
        {"spark.sql.cteRecursionRowLimit": "1000", "spark.sql.shuffle.partitions": "1"}
    )
    rows = [
        {"doc_id": n, "lang": "en" if n % 9 else "fr", "text": "t"}
        for n in range(7_000)
    ]
    assert_proofs_match_reference(spark, rows)


@pytest.mark.parametrize("count", [1, 3])
def test_single_leaf_or_subtree_root_becomes_root(spark, count):
    assert_proofs_match_reference(
        spark, [{"doc_id": n + 1, "text": "t"} for n in range(count)]
    )


def test_empty_input_returns_no_nodes_or_proofs(spark):
    manifest_df = build_manifest(make_documents_df(spark, []))
    assert (
        collect_tuples(manifest_df)
        == collect_tuples(verify_rows(manifest_df, make_documents_df(spark, ["x"])))
        == []
    )


def test_stored_manifest_detects_updated_deleted_and_inserted_rows(spark, tmp_path):
    rows = [{"doc_id": n, "text": f"text {n}", "lang": "ab"[n % 2]} for n in range(5)]
    manifest_df = jobs.write_manifest(
        spark, add_source_file(tmp_path / "a", DOCUMENTS, rows), str(tmp_path)
    )
    nodes_by_id = {node["node"]: node for node in records(manifest_df)}
    for node in filter(lambda node: node["parent"], nodes_by_id.values()):
        child_hashes = (node[column].hex() for column in ("before", "hash", "after"))
        assert nodes_by_id[node["parent"]]["hash"].hex() == plain.sha256_concat(
            *child_hashes
        )

    updated_rows = [rows[0] | {"text": "edited"}, *rows[2:], {"doc_id": 9}]
    proofs_df = jobs.verify_documents(
        spark, add_source_file(tmp_path / "b", DOCUMENTS, updated_rows), str(tmp_path)
    )
    assert collect_as_map(proofs_df, "doc_id", "verified") == {
        n: n >= 2 for n in range(5)
    }
    assert sorted(
        collect_tuples(
            find_unlisted_rows(manifest_df, make_df(spark, DOCUMENTS, updated_rows)),
            "doc_id",
        )
    ) == [
        (0,),
        (9,),
    ]


def test_trusted_root_detects_manifest_rebuilt_from_tampered_rows(spark):
    published_root = get_root_hash(build_manifest(make_documents_df(spark, ["a", "b"])))
    tampered_df = make_documents_df(spark, ["a", "edited"])
    rebuilt_manifest_df = build_manifest(tampered_df)
    for root, is_verified in (
        (published_root, False),
        (get_root_hash(rebuilt_manifest_df), True),
    ):
        proofs_df = verify_rows(
            rebuilt_manifest_df, tampered_df, trusted_root=root.upper()
        )
        assert (
            collect_tuples(proofs_df, "root", "verified") == [(root, is_verified)] * 2
        )
