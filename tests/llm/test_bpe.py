from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hireloom.llm import bpe, jobs
from hireloom.llm.tables import DOCUMENTS
from hireloom.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_as_map, records, read_parquet_rows, collect_tuples


@pytest.fixture(scope="module")
def path():
    return jobs.resolve_tokenizer_path(jobs.BPE_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_chunk_boundaries_are_stable_across_offsets():
    generator = TextGenerator(1, "é 日 ba ce di fo")
    passage = generator.text(4_000)
    texts = [f"{generator.text(length)} {passage}" for length in (3, 500)]
    first_chunks, second_chunks = (
        bpe.split_into_chunks(text.encode()) for text in texts
    )
    assert "".join(chunk.decode() for chunk in first_chunks) == texts[0]
    assert len(first_chunks) > 20 and len(set(first_chunks) - set(second_chunks)) <= 2


def test_merged_chunk_tokens_match_reference_for_arbitrary_splits(path, library):
    rng = Random(2)
    codec = bpe.Codec(*bpe.read_vocabulary(path))
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\xa0",
        "　",
        "\x1c",
        "\x85",
        "'",
        "s",
        "ll",
        "the",
    ]
    fragments += [
        "ing",
        "19",
        "!",
        ".",
        "é",
        "я",
        "日",
        "😀",
        "—",
        "<|endoftext|>",
        "<|",
        "|>",
    ]
    for _ in range(6_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 25)))
        boundaries = sorted(
            {0, len(text), *rng.choices(range(len(text)), k=rng.randrange(9))}
        )
        chunks = [
            codec.encode(text[start:stop].encode())
            for start, stop in zip(boundaries, boundaries[1:])
        ]
        assert bpe.merge_chunk_tokens(codec, chunks) == library.encode(text).ids


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_edge_case_texts_round_trip_and_reuse_repeated_chunks(
    spark, path, library, monkeypatch, as_on_a_cluster, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    generator = TextGenerator(3)
    passage = generator.text(2_000)
    texts = [f"{generator.text(50 * n)} {passage}" for n in range(3)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|> b",
        "日本" * 30_000,
        " " * 1_100_000 + "x",
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    docs_df = docs_df.union(docs_df.filter("doc_id < 5"))
    rows = records(bpe.encode_documents(docs_df, path, True))
    assert len(rows) == len(texts) + 5
    chunks = [bpe.split_into_chunks((text or "").encode()) for text in texts]
    chunk_counts = Counter(
        chunk for doc_chunks in chunks + chunks[:5] for chunk in doc_chunks
    )
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = library.encode(text).ids
        assert (row["n_tokens"], row["ids"], row["decoded"]) == (
            len(ids),
            packed(ids),
            text,
        )
        assert row["reused_bytes"] == sum(
            len(c) for c in chunks[row["doc_id"]] if chunk_counts[c] > 1
        )
        assert row["reused_bytes"] > 0.8 * len(passage) or row["doc_id"] >= 3

    vocabulary = spark.sparkContext.broadcast(bpe.read_vocabulary(path))
    encoded_df = bpe.encode_repeated_chunks(
        docs_df, bpe.find_repeated_chunks(docs_df), vocabulary
    )
    assert encoded_df.count() == sum(count > 1 for count in chunk_counts.values())


def test_heavily_duplicated_text_is_reused_without_partition_skew(
    spark, path, as_on_a_cluster
):
    docs_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'again', string(id)) text"
    )
    duplicates_df = bpe.encode_documents(docs_df, path).filter("reused_bytes = 5")
    rows_per_partition = Counter(collect_tuples(duplicates_df, F.spark_partition_id()))
    assert (
        rows_per_partition.total() == 1_000 and max(rows_per_partition.values()) < 500
    )


def test_ignores_cached_tokens_on_hash_collision(path, library):
    codec = bpe.Codec(*bpe.read_vocabulary(path))
    colliding_cache = {
        bpe._hash_chunk(b"right"): np.array(
            codec.encode(b"wrong"), codec.kind
        ).tobytes()
    }
    assert bpe._encode_text(codec, colliding_cache, bpe.CHUNK_BYTES, "right") == (
        library.encode("right").ids,
        0,
    )


def test_decoding_matches_reference_for_truncated_and_unknown_ids(spark, path, library):
    id_sequences = [
        [],
        [31373, 50256, 995],
        library.encode("😀").ids[:1],
        [31373, 9_999_999],
    ]
    rows = [*enumerate(map(packed, id_sequences)), (-1, None)]
    decoded_df = bpe.decode_documents(
        spark.createDataFrame(rows, "doc_id int, ids binary"), path
    )
    expected_texts = (
        library.decode(ids, skip_special_tokens=False) for ids in id_sequences
    )
    assert sorted(collect_tuples(decoded_df)) == [(-1, ""), *enumerate(expected_texts)]


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, path):
    assert bpe.encode_documents(make_documents_df(spark, []), path).isEmpty()
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.read_vocabulary(jobs.resolve_tokenizer_path("word_bpe_49k.json"))


def test_encoding_audit_matches_reference_on_sample_data(spark, sample_dir, library):
    rows = read_parquet_rows(sample_dir, DOCUMENTS)
    encodings = library.encode_batch(
        [row["text"] for row in rows], add_special_tokens=False
    )
    audit_df = jobs.audit_encoding(spark, sample_dir)
    assert collect_as_map(
        audit_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == {
        row["doc_id"]: (
            len(encoding),
            sha256(packed(encoding.ids)).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )
        for row, encoding in zip(rows, encodings)
    }
