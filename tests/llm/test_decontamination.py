import re
from collections import Counter
from random import Random

import pytest

from hireloom.llm import decontamination, jobs
from hireloom.llm.tables import BENCHMARK, DOCUMENTS
from hireloom.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import (
    collect_as_map,
    add_source_file,
    make_df,
    read_parquet_rows,
    collect_tuples,
)


def make_benchmark_df(spark, texts):
    return make_df(
        spark, BENCHMARK, [{"item_id": n, "text": t} for n, t in enumerate(texts)]
    )


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("longest", [1, 31, 71])
def test_simhash_is_bitwise_majority_of_feature_hashes(spark, longest):
    rng = Random(1)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(longest + 9)]
    rows = [
        (hashes, start, window)
        for start in (0, 9)
        for window in range(1, longest + 1, 2)
    ]
    windows_df = spark.createDataFrame(
        rows, "features array<bigint>, start int, window int"
    )
    hashed_df = decontamination.with_simhash(windows_df, longest=longest)
    for _, start, window, fingerprint in collect_tuples(hashed_df):
        bit_counts = [
            sum(h >> bit & 1 for h in hashes[start : start + window])
            for bit in range(64)
        ]
        assert [fingerprint >> bit & 1 for bit in range(64)] == [
            2 * n > window for n in bit_counts
        ]


@pytest.mark.parametrize("compact", [False, True])
def test_hamming_join_finds_all_pairs_within_radius(spark, compact):
    rng = Random(2)
    schema = "id int, window int, fingerprint bigint"
    index_hashes = [rng.getrandbits(64) for _ in range(600)]
    query_hashes = [
        h ^ sum(1 << bit for bit in rng.sample(range(64), 7)) for h in index_hashes
    ]
    windows_df, index_df = (
        spark.createDataFrame(
            [(n, 11, h - 2**63) for n, h in enumerate(hashes)], schema
        )
        for hashes in (query_hashes, index_hashes)
    )
    index_df = index_df.withColumnRenamed("id", "other")
    pairs_df = decontamination.join_by_hamming_distance(
        windows_df, index_df, 7, compact
    )
    assert set(collect_tuples(pairs_df.filter("distance <= 7"), "id", "other")) == {
        (n, n) for n in range(600)
    }


def test_finds_all_verbatim_leaks_and_most_edited_leaks(spark):
    generator = TextGenerator(3)
    items = [generator.text(length) for length in [*range(5, 70), 150, 400]]
    items += ["which of the following is true " + generator.text(20) for _ in range(5)]
    passages = [item for item in items for _ in range(6)]
    num_verbatim = len(passages)
    passages += [
        generator.edited(item, edits) for item in items for edits in (1, 1, 1, 2, 4)
    ]
    texts = [
        f"{generator.text(n % 13)} {p.upper()}, {generator.text(9)}"
        for n, p in enumerate(passages)
    ]

    shingle_sets = [shingles(item) for item in items]
    item_freq = Counter(
        shingle for item_shingles in shingle_sets for shingle in item_shingles
    )

    def weighted_containment(text, item):
        return sum(1 / item_freq[s] for s in item & text) / sum(
            1 / item_freq[s] for s in item
        )

    expected = {
        (doc_id, item_id): score
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(shingle_sets)
        if (score := weighted_containment(doc_shingles, item_shingles)) >= 0.8
    }
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    actual = {
        (doc_id, item_id): (score, position)
        for doc_id, item_id, score, position in collect_tuples(leaks_df)
    }
    assert [actual[n, n // 6] for n in range(num_verbatim)] == [
        (1.0, n % 13) for n in range(num_verbatim)
    ]
    assert all(
        score == pytest.approx(expected[pair]) for pair, (score, _) in actual.items()
    )
    assert len(actual) - num_verbatim >= 0.9 * (len(expected) - num_verbatim) > 100


@pytest.mark.parametrize("max_index_rows", [500, 30])
def test_handles_edge_cases_with_compact_or_partitioned_index(spark, max_index_rows):
    generator = TextGenerator(4)
    item = generator.text(30)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generator.text(60_000)} {item} {item}",
        " ".join(item.split()[:15]),
    ]
    docs_df, benchmark_df = make_documents_df(spark, texts), make_benchmark_df(
        spark, [item, *EDGE_CASE_TEXTS]
    )
    docs_df, benchmark_df = (
        with_conflicting_columns(df.union(df)) for df in (docs_df, benchmark_df)
    )
    leaks_df = decontamination.find_leaks(
        docs_df, benchmark_df, max_index_rows=max_index_rows
    )
    searchable_ids = [
        n for n, text in enumerate(EDGE_CASE_TEXTS) if any(map(str.isalnum, text or ""))
    ]
    self_matches = [(n, n + 1, 1.0, 0) for n in searchable_ids]
    assert sorted(collect_tuples(leaks_df)) == [
        *self_matches,
        (len(EDGE_CASE_TEXTS), 0, 1.0, 60_000),
    ]
    unsearchable_ids = {
        n - 1
        for (n,) in collect_tuples(
            decontamination.find_unsearchable_items(benchmark_df)
        )
    }
    assert unsearchable_ids == set(range(len(EDGE_CASE_TEXTS))) - set(searchable_ids)


@pytest.mark.parametrize(("longest", "sizes"), [(1, {1}), (107, {25, 47, 71, 107})])
def test_window_size_grows_with_item_length_up_to_max(spark, longest, sizes):
    generator = TextGenerator(6)
    items = [generator.text(length) for length in (30, 52, 76, 112, 300)]
    texts = [
        f"{generator.text(n)} {item} {generator.text(9)}"
        for item in items
        for n in range(6)
    ]
    docs_df = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, items)
    assert {
        size
        for (size,) in collect_tuples(
            decontamination._prepare_items(benchmark_df, longest), "window"
        )
    } == sizes
    leaks_df = decontamination.find_leaks(
        docs_df, benchmark_df, max_window_words=longest
    )
    assert sorted(collect_tuples(leaks_df)) == [
        (n, n // 6, 1.0, n % 6) for n in range(len(texts))
    ]


def test_finds_short_items_and_items_in_unsegmented_scripts(spark):
    # The questions are synthetic test data.
    items = [
        "Who wrote Don Quixote?",
        "谁写了这本书？它是哪一年出版的？",
        "pi",
        "to be",
        "ใครเขียนหนังสือ",
    ]
    texts = [
        "She asked who wrote Don Quixote, and left.",
        "第三题谁写了这本书，它是哪一年出版的请回答",
        "a pi day",
        "or not to be",
        "ถามว่าใครเขียนหนังสือนี้",
        "Who wrote Don Juan? A pie, to bed. 谁写了那封信？",
    ]
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert sorted(collect_tuples(leaks_df)) == [
        (n, n, 1.0, position) for n, position in enumerate([2, 3, 1, 2, 6])
    ]


def test_scans_documents_once_for_large_benchmark(spark, tmp_path):
    generator = TextGenerator(5)
    items = [generator.text(generator.randint(14, 59)) for _ in range(40_000)]
    rows = [
        {"doc_id": n, "text": f"{generator.text(90)} {items[n * 999]}"}
        for n in range(40)
    ]
    docs_df = read_table(spark, add_source_file(tmp_path, DOCUMENTS, rows), DOCUMENTS)
    leaks_df = decontamination.find_leaks(docs_df, make_benchmark_df(spark, items))
    assert (
        leaks_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )
    assert sorted(collect_tuples(leaks_df)) == [
        (n, n * 999, 1.0, 90) for n in range(40)
    ]


@pytest.mark.parametrize(("texts", "items"), [([], ["a b c d e"]), (["a b c d e"], [])])
def test_empty_input_returns_no_leaks(spark, texts, items):
    docs_df = make_documents_df(spark, texts)
    leaks_df = decontamination.find_leaks(docs_df, make_benchmark_df(spark, items))
    assert collect_tuples(decontamination.flag_contaminated(docs_df, leaks_df)) == [
        (0, False, 0, 0)
    ] * len(texts)


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    item_shingles = [
        shingles(row["text"]) for row in read_parquet_rows(sample_dir, BENCHMARK)
    ]
    shingles_by_doc = {
        row["doc_id"]: shingles(row["text"])
        for row in read_parquet_rows(sample_dir, DOCUMENTS)
    }
    flagged = collect_as_map(
        jobs.flag_benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
    )
    assert any(flagged.values())
    assert flagged == {
        doc_id: any(
            len(item & doc_shingles) >= 0.8 * len(item) for item in item_shingles
        )
        for doc_id, doc_shingles in shingles_by_doc.items()
    }
