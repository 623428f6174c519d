from hashlib import sha256

import pytest

from hireloom.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_as_map, collect_tuples


def compute_trees(spark, texts):
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    trees = collect_as_map(fingerprint_documents(docs_df), "doc_id", "tree")
    return [trees[doc_id] for doc_id in sorted(trees)]


def generate_lines(seed, count):
    generator = TextGenerator(seed)
    return [generator.text(8) + "\n" for _ in range(count)]


def test_root_and_section_hashes_are_derived_from_child_hashes(spark):
    def hash_node(level, content):
        return sha256(f"{level}:{content}".encode()).hexdigest()

    paragraphs = [
        *generate_lines(1, 30),
        "before a blank line\n\n",
        *generate_lines(2, 30),
        "the end",
    ]
    section_hashes, current_section = [], ""
    for paragraph in paragraphs:
        current_section += (leaf_hash := hash_node("paragraph", paragraph))
        if leaf_hash[0] in "01" or paragraph.endswith(("\n\n", "the end")):
            section_hashes.append(hash_node("section", current_section))
            current_section = ""
    (tree,) = compute_trees(spark, ["".join(paragraphs)])
    assert [section["hash"] for section in tree["sections"]] == section_hashes
    assert tree["root"] == hash_node("document", "".join(section_hashes))


def test_roots_match_iff_texts_match_and_leaves_cover_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "x\n",
        "\nx",
        "\r\n\r",
        "a\nb\n",
        "b\na\n",
        "One. Two. " * 100,
    ]
    texts += ["z" * 1_000_000, "z" * 999_999 + "y", "l\n" * 50_000, "end \x85"]
    trees = compute_trees(spark, texts)
    coalesced_texts = [text or "" for text in texts]
    roots = [tree["root"] for tree in trees]
    assert list(map(roots.index, roots)) == list(
        map(coalesced_texts.index, coalesced_texts)
    )
    for text, tree in zip(coalesced_texts, trees):
        leaves = [
            leaf for section in tree["sections"] for leaf in section["paragraphs"]
        ]
        assert sum(leaf["chars"] for leaf in leaves) == len(text)


def test_insertion_preserves_other_section_hashes(spark):
    lines = generate_lines(3, 200)
    trees = compute_trees(spark, ["".join(lines), "".join(["new\n", *lines])])
    before, after = (
        {section["hash"] for section in tree["sections"]} for tree in trees
    )
    assert len(before) > 10 and len(before - after) <= 1


def test_similarity_is_fraction_of_text_in_shared_paragraphs(spark):
    rows = [
        ("aaa\nb\n", "aaa\nccccc\n", 0.5),
        (None, "", 1.0),
        ("a", "", 0.0),
        ("a", "b", 0.0),
    ]
    pairs_df = spark.createDataFrame(rows, "old string, new string, expected double")
    similarity = tree_similarity(
        build_merkle_tree("old"), build_merkle_tree("new")
    ).alias("found")
    assert all(
        actual == pytest.approx(expected)
        for actual, expected in collect_tuples(pairs_df, similarity, "expected")
    )


def test_similarity_matches_weighted_dice_over_lines(spark):
    generator = TextGenerator(5)
    line_pool = [f"{generator.text(generator.randint(1, 5))}\n" for _ in range(12)]
    pairs = [
        [generator.choices(line_pool, k=generator.randint(1, 30)) for _ in "ab"]
        for _ in range(200)
    ]

    def weighted_dice(left, right):
        return 2 * len("".join(left & right)) / len("".join([*left, *right]))

    rows = [(*map("".join, pair), weighted_dice(*map(set, pair))) for pair in pairs]
    pairs_df = spark.createDataFrame(rows, "old string, new string, expected double")
    similarity = tree_similarity(
        build_merkle_tree("old"), build_merkle_tree("new")
    ).alias("found")
    assert all(
        actual == pytest.approx(expected)
        for actual, expected in collect_tuples(pairs_df, similarity, "expected")
    )


def test_locate_edits_returns_added_and_removed_paragraphs(spark):
    lines = generate_lines(4, 100)
    edited_lines = [*lines[:40], "changed\n", *lines[41:90], "inserted\n", *lines[90:]]
    old = {1: "".join(lines), 2: "same", 3: "gone", 5: None}
    new = {1: "".join(edited_lines), 2: "same", 4: "born", 5: ""}
    before_df, after_df = (
        fingerprint_documents(make_documents_df(spark, version))
        for version in (old, new)
    )
    edits = collect_tuples(
        locate_edits(before_df.union(before_df), after_df),
        "doc_id",
        "change",
        "start",
        "chars",
    )
    versions = {"removed": old, "added": new}
    assert sorted(
        (n, change, versions[change][n][start - 1 :][:length])
        for n, change, start, length in edits
    ) == [
        (1, "added", "changed\n"),
        (1, "added", "inserted\n"),
        (1, "removed", lines[40]),
        (3, "removed", "gone"),
        (4, "added", "born"),
    ]


def test_empty_input_returns_no_trees(spark):
    assert compute_trees(spark, []) == []
