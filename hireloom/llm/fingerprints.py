"""Merkle fingerprints of documents, with built-in functions only.

The leaves are paragraphs: lines with the line breaks after them, so a text is exactly its leaves
in a row. To locate edits in text that lost its breaks, a long line is also cut at a sentence end.
A section is a run of paragraphs that ends at a blank line, or after a paragraph whose hash says so,
about one in eight. As content decides the borders, an insertion leaves distant sections alone. A
section hashes its paragraphs' hashes, and the root hashes the sections'.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.expressions import with_pushdown_barrier
from hireloom.llm.expressions import indices, let, or_empty, total

_PARAGRAPH_PATTERN = r"(?:[^\n]{1,60}+[^\n]*?(?:[.!?] |。|\n|\z)|\n)[\r\n]*+"
_HASH_DIGITS = 64


def _hash_node(level: str, content: Column) -> Column:
    """The level is hashed too, so that no paragraph can pose as a section."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _build_leaf(paragraph: Column) -> Column:
    return F.struct(
        _hash_node("paragraph", paragraph).alias("hash"),
        F.length(paragraph).alias("chars"),
    )


def _build_section(leaves: Column) -> Column:
    digest = _hash_node("section", F.array_join(leaves["hash"], ""))
    return F.struct(digest.alias("hash"), leaves.alias("paragraphs"))


def _split_into_sections(paragraphs: Column, leaves: Column) -> Column:
    def closes(at: Column) -> Column:
        blank_line = paragraphs[at].endswith("\n\n") | paragraphs[at].endswith("\n\r\n")
        return (leaves[at]["hash"] < "2") | blank_line | (at == F.size(leaves) - 1)

    def cut(lasts: Column) -> Column:
        def section(last: Column, number: Column) -> Column:
            before = F.coalesce(F.get(lasts, number - 1), F.lit(-1))
            return let(F.slice(leaves, before + 2, last - before), _build_section)

        return F.transform(lasts, section)

    return let(F.filter(indices(F.size(leaves)), closes), cut)


def build_merkle_tree(text: Column | str) -> Column:
    """A struct of the ``root`` and the ``sections``, each a ``hash`` and its ``paragraphs``.

    A paragraph is a ``hash`` and its length in ``chars``. A null text is empty and has no sections.
    """

    def with_root(sections: Column) -> Column:
        root = _hash_node("document", F.array_join(sections["hash"], ""))
        return F.struct(root.alias("root"), sections.alias("sections"))

    sections = let(
        F.regexp_extract_all(or_empty(text), F.lit(_PARAGRAPH_PATTERN), 0),
        lambda lines: let(
            F.transform(lines, _build_leaf),
            lambda leaves: _split_into_sections(lines, leaves),
        ),
    )
    return let(sections, with_root)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id`` and the ``tree`` of its whole text. Roots are equal just if texts are.

    A null text is empty. Repeated rows all stay, an empty table gives no rows, and other columns
    are dropped.
    """
    return docs.select(
        "doc_id", with_pushdown_barrier(build_merkle_tree("text")).alias("tree")
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """How alike two trees are, from 0 to 1: the share of their text in paragraphs that both have.

    Equal roots give 1, also for empty texts. A repeated paragraph counts once.
    """

    def leaves(tree: Column) -> Column:
        # As strings they are intersected by hashing; structs would be compared pair by pair.
        paragraphs = F.flatten(tree["sections"]["paragraphs"])
        spelled = F.transform(
            paragraphs, lambda one: F.concat(one["hash"], one["chars"])
        )
        return F.array_distinct(spelled)

    def chars(spelled: Column) -> Column:
        start = F.lit(_HASH_DIGITS + 1)
        return total(
            F.transform(spelled, lambda one: F.substr(one, start).cast("bigint"))
        )

    def dice(both: Column) -> Column:
        return 2 * chars(F.array_intersect(both[0], both[1])) / chars(F.flatten(both))

    differing = let(F.array(leaves(left), leaves(right)), dice)
    return F.when(left["root"] == right["root"], 1.0).otherwise(differing)


def _find_unmatched_paragraphs(trees: DataFrame, others: DataFrame) -> DataFrame:
    """Descend from differing roots through differing sections to differing paragraphs."""

    def changed_sections(ours: DataFrame, theirs: DataFrame) -> DataFrame:
        roots = theirs.select("doc_id", "tree.root")
        before = Window.partitionBy("doc_id", "root").orderBy("section")
        chars = total("content.paragraphs.chars")
        return (
            ours.select("doc_id", "tree.*")
            .join(roots, ["doc_id", "root"], "left_anti")
            .dropDuplicates(["doc_id", "root"])
            .select(
                "doc_id", "root", F.posexplode("sections").alias("section", "content")
            )
            .withColumn("offset", F.sum(chars).over(before) - chars)
            .select("doc_id", "root", "section", "offset", "content.*")
        )

    ours = changed_sections(trees, others)
    theirs = changed_sections(others, trees)
    their_leaves = theirs.select("doc_id", F.explode("paragraphs.hash").alias("hash"))
    before = Window.partitionBy("doc_id", "root", "section").orderBy("paragraph")
    start = F.col("offset") + F.sum("leaf.chars").over(before) - F.col("leaf.chars") + 1
    return (
        ours.join(theirs.select("doc_id", "hash"), ["doc_id", "hash"], "left_anti")
        .select("*", F.posexplode("paragraphs").alias("paragraph", "leaf"))
        .select("doc_id", "section", "paragraph", start.alias("start"), "leaf.*")
        .join(their_leaves, ["doc_id", "hash"], "left_anti")
        .drop("hash")
    )


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Where two versions of a corpus differ, from their stored fingerprints alone.

    There is a row for each paragraph that only one version of a document has: ``doc_id``, its
    ``section`` and ``paragraph`` from 0, its ``start`` from 1 and ``chars`` in that version, and
    the ``change``, which is ``removed`` or ``added``. Paragraphs that only moved are no edits.
    Repeated rows count once.
    """
    removed = _find_unmatched_paragraphs(old, new).withColumn(
        "change", F.lit("removed")
    )
    return removed.unionByName(
        _find_unmatched_paragraphs(new, old).withColumn("change", F.lit("added"))
    )
