"""Exact deduplication by full-text comparison in radix tries.

1. Each task combines duplicates map-side in a trie, so a text is shuffled once with all its ids.
2. Texts are partitioned by length and content hash. Each partition inserts their bytes into a trie
   whose terminals keep the smallest id. Hashes are used only for partitioning, never for equality.
3. A trie that exceeds its memory limit spills subtrees. These are checkpointed with the task's
   output in the shared directory and deduplicated in a later pass.

Heavily duplicated texts are salted across partitions, and their terminals merged in a final trie.
"""

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hireloom.llm.batches import BATCH_BYTES, map_batches
from hireloom.llm.expressions import or_empty
from hireloom.llm.radix_trie import ENTRY_BYTES, RadixTrie, Terminal
from hireloom.llm.tables import exclude_documents
from hireloom.operators.joins import broadcast_if_small, estimate_salt_counts_and_total
from hireloom.operators.keyed import union_all
from hireloom.sources.scratch import checkpointed

TRIE_BYTES = 64 << 20

# ``key`` is a hash of the text's length and content. ``salt`` is null unless the key is salted.
# ``digest`` is set only on finalized terminals.
_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "salt": pa.int32(),
        "owner": pa.int64(),
        "copies": pa.int64(),
        "members": pa.list_(pa.int64()),
        "text": pa.binary(),
        "digest": pa.binary(),
    }
)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<! ))", " ")


def _batches_to_entries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bytes, Terminal]]:
    for batch in batches:
        columns = (batch[name].to_pylist() for name in _ENTRY_SCHEMA.names[:6])
        for key, salt, owner, copies, members, text in zip(*columns):
            yield text, Terminal((key, salt), owner, copies, array("q", members))


def _entries_to_batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Convert ``(terminal, text, digest)`` tuples to Arrow batches of bounded size."""
    rows, size_bytes = [], 0
    for terminal, text, digest in entries:
        members = terminal.members.tolist()
        rows.append(
            (*terminal.route, terminal.owner, terminal.copies, members, text, digest)
        )
        size_bytes += len(text or b"") + 8 * len(members) + ENTRY_BYTES
        if size_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), _ENTRY_SCHEMA)
            rows, size_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _ENTRY_SCHEMA)


def _combine_local_duplicates(
    entries: Iterable[tuple], trie_bytes: int
) -> Iterator[tuple]:
    """Combine duplicates map-side, flushing the trie whenever it exceeds ``trie_bytes``."""
    trie = RadixTrie()
    for entry in entries:
        if trie.weight > trie_bytes:
            yield from ((terminal, text, None) for text, terminal in trie)
            trie = RadixTrie()
        trie.insert(*entry)
    yield from ((terminal, text, None) for text, terminal in trie)


def _deduplicate_partition(
    entries: Iterable[tuple], trie_bytes: int
) -> Iterator[tuple]:
    """Deduplicate a partition, yielding spilled entries first and then the finalized terminals."""
    trie = RadixTrie()
    for text, terminal in entries:
        if not trie.insert(text, terminal):
            yield terminal, text, None
        while trie.weight > trie_bytes and (spilled := trie.spill()):
            yield from ((terminal, text, None) for text, terminal in spilled)
    for text, terminal in trie:
        _, salt = terminal.route
        yield terminal, None if salt is None else text, hashlib.sha256(text).digest()


def _map_trie_entries(entries: DataFrame, func: partial) -> DataFrame:
    return map_batches(
        entries,
        lambda batches: _entries_to_batches(func(_batches_to_entries(batches))),
        from_arrow_schema(_ENTRY_SCHEMA),
    )


def _build_terminals(entries: DataFrame, weight: int, trie_bytes: int) -> DataFrame:
    """Return one terminal per text and salt. ``weight`` (total bytes) sets the partition count."""
    min_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    finalized, is_spilled = [], F.isnull("digest")
    while True:
        n_partitions = max(min_partitions, 2 * weight // max(trie_bytes, BATCH_BYTES))
        # Repartition spilled texts by a new hash on each pass, in case their keys collide.
        partition_key = F.hash(F.lit(len(finalized)), "text") if finalized else "key"
        partitioned = entries.repartition(n_partitions, partition_key, "salt")
        pass_output = checkpointed(
            _map_trie_entries(
                partitioned, partial(_deduplicate_partition, trie_bytes=trie_bytes)
            )
        )
        finalized.append(pass_output.where(~is_spilled))
        entries = pass_output.where(is_spilled)
        # Every partition finalizes at least one text per pass, so the loop terminates.
        if not (weight := _total_size_bytes(entries)):
            return union_all(finalized)


def _entry_size_bytes() -> Column:
    return F.octet_length("text").cast("bigint") + ENTRY_BYTES


def _total_size_bytes(entries: DataFrame) -> int:
    return entries.agg(F.sum(_entry_size_bytes())).first()[0] or 0


def _merge_salted_groups(terminals: DataFrame, trie_bytes: int) -> DataFrame:
    """Add ``keep_id`` and ``group_size``, aggregated across all terminals of a salted text."""
    # The terminals are checkpointed, so these ids are stable across evaluations.
    with_ids = terminals.withColumn("part", F.monotonically_increasing_id())
    salted = with_ids.where(F.isnotnull("salt")).withColumn("members", F.array("part"))
    if not (size_bytes := _total_size_bytes(salted)):
        return terminals.selectExpr("*", "owner AS keep_id", "copies AS group_size")
    salted = salted.withColumn("salt", F.lit(None).cast("int"))
    merged = _build_terminals(salted, size_bytes, trie_bytes).selectExpr(
        "explode(members) AS part", "owner AS keep_id", "copies AS group_size"
    )
    return (
        with_ids.join(broadcast_if_small(merged), "part", "left")
        .withColumn("keep_id", F.coalesce("keep_id", "owner"))
        .withColumn("group_size", F.coalesce("group_size", "copies"))
    )


def find_exact_duplicates(
    docs: DataFrame, fold_spaces: bool = True, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared byte for byte, after ``collapse_whitespace`` if ``fold_spaces`` is set. The
    digest is computed from the same bytes. Each duplicate group keeps its smallest id.
    ``trie_bytes`` limits memory per task, but longer texts are still compared in full. The texts
    are read twice and shuffled once.

    Null text is treated as empty. Duplicate rows are each counted and get the same result. A null
    id is kept only if every id in its group is null. Empty input returns no rows. Other columns are
    dropped.
    """
    text = (
        collapse_whitespace(or_empty("text")) if fold_spaces else or_empty("text")
    ).cast("binary")
    keyed = docs.select(
        F.col("doc_id").cast("bigint").alias("owner"), text.alias("text")
    )
    keyed = keyed.withColumn("key", F.xxhash64(F.octet_length("text"), "text"))
    n_salts, size_bytes = estimate_salt_counts_and_total(
        keyed, "key", _entry_size_bytes()
    )
    # All copies in one task get the same salt, so a retried task can combine them differently.
    entries = keyed.withColumn("task", F.spark_partition_id()).withColumns(
        {
            "salt": F.when(n_salts > 1, F.col("task") % n_salts),
            "copies": F.lit(1),
            "members": F.array_compact(F.array("owner")),
        }
    )
    combined = _map_trie_entries(
        entries, partial(_combine_local_duplicates, trie_bytes=trie_bytes // 4)
    )
    groups = _merge_salted_groups(
        _build_terminals(combined, size_bytes, trie_bytes), trie_bytes
    )
    null_ids = F.array_repeat(
        F.lit(None), (F.col("copies") - F.size("members")).cast("int")
    )
    return groups.withColumn("doc_id", F.explode(F.concat("members", null_ids))).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, fold_spaces: bool = True, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Drop ids whose text also appears under a smaller id. All columns are preserved."""
    groups = find_exact_duplicates(docs, fold_spaces, trie_bytes)
    return exclude_documents(docs, groups.where("NOT kept"))
