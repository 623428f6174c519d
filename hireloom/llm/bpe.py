"""Byte-level BPE tokenization with chunk-level deduplication.

Texts are split by content-defined chunking with a rolling hash, so a passage gets the same chunk
boundaries in every document that contains it. Chunks that occur at least twice in the corpus are
found by shuffling their hashes, encoded once, and joined back to the texts that contain them. Each
document's chunk tokens are then concatenated, and every chunk boundary is re-encoded in an
expanding window until the new tokens match the old ones at both edges.

The result is identical to encoding the whole text.
"""

import json
import re
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.batches import TextTransform, map_batches, map_texts, extract_texts
from hireloom.operators.joins import (
    is_broadcastable,
    salted_left_join,
    estimate_salt_counts_and_total,
    prefilter_by_keys,
)
from hireloom.sources.scratch import checkpointed

CHUNK_BYTES = 512

_WINDOW_BYTES = 32
_BYTE_HASHES = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)

# Split pattern of the byte-level pre-tokenizer. BPE merges never cross these boundaries.
_PRE_TOKEN_PATTERN = (
    r"(?>'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s"
)

# A space followed by a byte that cannot start whitespace is a pre-token boundary in any context.
_WORD_START_PATTERN = re.compile(rb" [^\s\x1c-\x1f\xc2\xe1-\xe3]")

# tiktoken's regex overflows the stack on a million consecutive whitespace characters.
_MAX_FAST_BYTES = 100_000


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int], str]:
    """Load ``Codec`` arguments from a ``tokenizer.json``, which need only exist on the driver."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    is_supported = (
        model["type"] == "BPE"
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError(f"the ids of {path} are not in the order of its merges")

    # The file stores printable bytes as themselves and maps the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
    )
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return ranks, special_tokens, tokenizer_json


class Codec:
    """Encodes and decodes UTF-8 text chunks. Special tokens in the text map to their ids."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        special_tokens: dict[str, int],
        tokenizer_json: str,
    ):
        self._fast = tiktoken.Encoding(
            "bpe",
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or r"(?!)")
        self._definition = tokenizer_json
        self.word_starts = {
            rank for token, rank in ranks.items() if _WORD_START_PATTERN.match(token)
        }
        self.decode = self._fast.decode_bytes
        self.kind = np.min_scalar_type(self._fast.max_token_value)

    def encode(self, data: bytes) -> list[int]:
        text = data.decode()
        if len(data) > _MAX_FAST_BYTES:
            tokenizer = tokenizers.Tokenizer.from_str(self._definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer.encode(text, add_special_tokens=False).ids
        if self._special.search(text):
            return self._fast.encode(text, allowed_special="all")
        return self._fast.encode_ordinary(text)


def split_into_chunks(data: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[bytes]:
    """Split into content-defined chunks of about ``chunk_bytes``, on UTF-8 character boundaries."""
    byte_values = np.frombuffer(data, np.uint8)
    prefix_sums = _BYTE_HASHES.take(byte_values).cumsum(dtype=np.uint32)
    rolling_hashes = prefix_sums[_WINDOW_BYTES:] - prefix_sums[:-_WINDOW_BYTES]
    boundaries = [0]
    for pos in (
        np.flatnonzero(rolling_hashes < (1 << 32) // chunk_bytes) + _WINDOW_BYTES
    ).tolist():
        if pos - boundaries[-1] > chunk_bytes // 4 and data[pos] & 0xC0 != 0x80:
            boundaries.append(pos)
    return [
        data[start:stop]
        for start, stop in pairwise([*boundaries, len(data)])
        if stop > start
    ]


def merge_chunk_tokens(codec: Codec, chunks: list[list[int]]) -> list[int]:
    """Merge per-chunk token ids into the ids of the whole text, re-encoding at chunk boundaries.

    Each re-encoded window runs from one word start to another. Word starts are pre-token boundaries
    in any context, so tokens outside the windows are already correct and re-encoding fixes the rest.
    """
    ids: list[int] = []
    for chunk in chunks:
        ids += chunk

    def find_word_start(pos: int, direction: int, limit: int) -> int:
        while pos != limit:
            pos += direction
            if pos != limit and ids[pos] in codec.word_starts:
                break
        return pos

    merged_ids, merged_end = [], 0
    for boundary in accumulate(map(len, chunks[:-1])):
        if boundary <= merged_end:
            continue
        start = boundary
        stop = boundary
        left_matches = False
        right_matches = False
        while not (left_matches and right_matches):
            start = start if left_matches else find_word_start(start, -1, merged_end)
            stop = stop if right_matches else find_word_start(stop, +1, len(ids))
            reencoded_ids = codec.encode(codec.decode(ids[start:stop]))
            left_matches = start == merged_end or reencoded_ids[0] == ids[start]
            right_matches = stop == len(ids) or reencoded_ids[-1] == ids[stop - 1]
        merged_ids += ids[merged_end:start] + reencoded_ids
        merged_end = stop
    return merged_ids + ids[merged_end:]


def _hash_chunk(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) - (1 << 63)


def _pack_ids(ids: list[int]) -> bytes:
    return np.fromiter(ids, "<u4", len(ids)).tobytes()


def _with_text_key(docs: DataFrame) -> DataFrame:
    """Add a hash of the text as the join ``key``, since ``doc_id`` may be null or unreliable."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("key"))


def find_repeated_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return distinct ``(key, digest)`` pairs linking texts to chunks that repeat in the corpus."""

    def hash_chunks(texts: list[str]) -> Iterator[tuple]:
        return (
            (list(map(_hash_chunk, split_into_chunks(text.encode(), chunk_bytes))),)
            for text in texts
        )

    text_digests = map_texts(
        _with_text_key(docs).drop("doc_id"),
        lambda: hash_chunks,
        "digests array<bigint>",
    )
    occurrences = checkpointed(text_digests).select(
        "key", F.explode("digests").alias("digest")
    )
    repeated_digests = occurrences.groupBy("digest").count().filter("count > 1")
    return checkpointed(
        salted_left_join(occurrences, repeated_digests, "digest", "key")
        .dropna()
        .drop("count")
        .distinct()
    )


def encode_repeated_chunks(
    docs: DataFrame,
    repeated_chunks: DataFrame,
    vocabulary: Broadcast,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``(digest, tokens)`` per repeated chunk, encoded from one text that contains it."""
    assignments = repeated_chunks.groupBy("digest").agg(F.min("key").alias("key"))
    assignments = checkpointed(
        assignments.groupBy("key").agg(F.collect_list("digest").alias("digests"))
    )
    source_docs = prefilter_by_keys(_with_text_key(docs), assignments.select("key"))
    texts = source_docs.select("key", "text").dropDuplicates(["key"])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or Codec(*vocabulary.value)
            encoded = {}
            for text, digests in zip(
                extract_texts(batch), batch["digests"].to_pylist()
            ):
                chunks = {
                    _hash_chunk(chunk): chunk
                    for chunk in split_into_chunks(text.encode(), chunk_bytes)
                }
                for digest in chunks.keys() & digests:
                    encoded[digest] = np.array(
                        codec.encode(chunks[digest]), codec.kind
                    ).tobytes()
            if encoded:
                yield pa.record_batch(
                    {"digest": list(encoded), "tokens": list(encoded.values())}
                )

    return map_batches(
        texts.join(assignments, "key"), encode_batches, "digest bigint, tokens binary"
    )


def _colocate_with_chunks(
    docs: DataFrame, repeated_chunks: DataFrame, encoded_chunks: DataFrame
) -> DataFrame:
    """Return all documents, each after the ``digest`` and ``tokens`` rows of its repeated chunks.

    Heavily duplicated texts are salted across tasks, with their chunks replicated for each salt.
    """
    docs, keys = _with_text_key(docs), checkpointed(
        repeated_chunks.select("key").distinct()
    )
    unmatched_docs = docs.filter("false")
    if is_broadcastable(keys):
        unmatched_docs, docs = (
            docs.join(F.broadcast(keys), "key", how) for how in ("anti", "semi")
        )
    salt_count, _ = estimate_salt_counts_and_total(docs, "key", F.lit(0))
    chunks = salted_left_join(
        repeated_chunks, encoded_chunks, "digest", spread_by="key"
    ).dropna()
    return (
        chunks.withColumn("salt", F.explode(F.sequence(F.lit(0), salt_count - 1)))
        .unionByName(
            docs.withColumn("salt", F.pmod(F.hash("doc_id"), salt_count)), True
        )
        .repartition("key", "salt")
        .sortWithinPartitions("key", F.isnull("digest"))
        .unionByName(unmatched_docs, allowMissingColumns=True)
    )


def _encode_text(
    codec: Codec, token_cache: Mapping[int, bytes], chunk_bytes: int, text: str
) -> tuple[list[int], int]:
    """Return the text's token ids and the number of its bytes covered by cached chunks."""
    encoded_chunks, reused_bytes = [], 0
    for chunk in split_into_chunks(text.encode(), chunk_bytes):
        cached_tokens = token_cache and token_cache.get(_hash_chunk(chunk))
        ids = cached_tokens and np.frombuffer(cached_tokens, codec.kind).tolist()
        # Guard against hash collisions: reuse cached tokens only if they decode to this chunk.
        is_cache_hit = bool(ids) and codec.decode(ids) == chunk
        encoded_chunks.append(ids if is_cache_hit else codec.encode(chunk))
        reused_bytes += is_cache_hit * len(chunk)
    return merge_chunk_tokens(codec, encoded_chunks), reused_bytes


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``ids`` and ``reused_bytes``.

    ``ids`` is a binary column of little-endian uint32 values, the format that trainers memory-map.
    ``with_decoded`` adds the ``decoded`` text in the same pass, for auditing a tokenizer. Each
    repeated chunk is encoded once, however many there are. If few texts contain repeated chunks,
    only those texts are shuffled.

    No tokens are added, and texts are never truncated or padded. Null text is treated as empty and
    has no tokens. Duplicate rows are kept, empty input returns no rows, and other columns are
    dropped.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path)
    )
    repeated_chunks = find_repeated_chunks(docs, chunk_bytes)
    encoded_chunks = encode_repeated_chunks(
        docs, repeated_chunks, vocabulary, chunk_bytes
    )

    def make_encoder() -> TextTransform:
        codec, token_cache, last_key = Codec(*vocabulary.value), {}, None

        def encode_texts(texts: list[str], *chunk_columns: list) -> Iterator[tuple]:
            nonlocal token_cache, last_key
            for text, key, digest, tokens in zip(texts, *chunk_columns):
                if key != last_key:
                    token_cache, last_key = {}, key
                if tokens:
                    token_cache[digest] = tokens
                ids, reused_bytes = (
                    ([], None)
                    if tokens
                    else _encode_text(codec, token_cache, chunk_bytes, text)
                )
                decoded = (
                    [codec.decode(ids).decode(errors="replace")] if with_decoded else []
                )
                yield len(ids), _pack_ids(ids), reused_bytes, *decoded

        return encode_texts

    output_ddl = (
        "n_tokens bigint, ids binary, reused_bytes bigint"
        + with_decoded * ", decoded string"
    )
    colocated = _colocate_with_chunks(docs, repeated_chunks, encoded_chunks).drop(
        "salt"
    )
    encoded_rows = map_texts(
        colocated, make_encoder, output_ddl, "key", "digest", "tokens"
    )
    return encoded_rows.filter(F.isnotnull("reused_bytes"))


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed ``ids`` into ``(doc_id, text)`` rows.

    Null ids decode to empty text, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = encoded_docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, special_tokens, _ = vocabulary.value
        id_to_bytes = {rank: token for token, rank in ranks.items()}
        id_to_bytes |= {rank: token.encode() for token, rank in special_tokens.items()}
        for batch in batches:
            texts = []
            for packed_ids in batch["ids"].to_pylist():
                tokens = map(
                    id_to_bytes.get, np.frombuffer(packed_ids or b"", "<u4").tolist()
                )
                texts.append(b"".join(filter(None, tokens)).decode(errors="replace"))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    rows = encoded_docs.select(F.col("doc_id").cast("bigint"), "ids")
    return rows.mapInArrow(decode_batches, "doc_id bigint, text string")
