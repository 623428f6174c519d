import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from hireloom.llm import jobs, language_id
from hireloom.llm.language_id import Parser
from hireloom.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import (
    collect_as_map,
    make_df,
    records,
    read_parquet_rows,
    collect_tuples,
)


def test_automaton_phrase_counts_match_greedy_longest_match():
    rng = Random(1)
    samples = [bytes(rng.choices(b"ab c", k=size)) for size in (1, 30, 3_000)] + [
        b"a" * 500
    ]
    texts = [
        bytes(rng.choices(b"aaab cd", k=size)) for size in (1, 7, 255, 256, 257, 2_000)
    ]
    texts += [b"a" * 9_000, samples[2] * 2, bytes(rng.choices(b"ab c", k=60_000))]

    def count_phrases_naive(sample, text):
        count, phrase = 0, b""
        for i in range(len(text)):
            phrase += text[i : i + 1]
            if i == 0 or phrase not in sample:
                count, phrase = count + 1, phrase[-1:]
        return count

    actual = language_id.count_phrases(
        [Parser.of("", sample) for sample in samples], texts
    )
    assert actual.tolist() == [
        [count_phrases_naive(sample, text) for sample in samples] for text in texts
    ]


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    latin = TextGenerator(1)
    greek = TextGenerator(2, "κα λο μη νι πε ρω")
    train_df = make_documents_df(
        spark, [latin.text(80) for _ in range(60)] + EDGE_CASE_TEXTS, lang="la"
    )
    train_df = train_df.union(
        make_documents_df(spark, [greek.text(80) for _ in range(5)], lang="el")
    )
    train_df = train_df.union(make_documents_df(spark, ["123"], lang="xx")).union(
        make_documents_df(spark, ["abc"])
    )
    parsers = language_id.train_parsers(with_conflicting_columns(train_df))
    assert [parser.lang for parser in parsers] == ["el", "la"]

    texts = [
        latin.text(5).upper(),
        f"{latin.text(5_000)} {greek.text(300_000)}",
        "qqq www xxx",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, None, "", "12 -- 34"])
    )
    predictions = language_id.identify_languages(docs_df, parsers)
    predictions = collect_as_map(
        predictions, "doc_id", "lang_pred", "score", "phrase_bytes"
    )
    assert [predictions[n][0] for n in (0, 1)] == ["la", "el"] and predictions[0][
        1
    ] > 0.99
    assert predictions[2][2] < 1.5 < 3 < predictions[0][2]
    assert {predictions[n] for n in (3, 4, 5)} == {("und", 0.0, 0.0)}


def test_automaton_supports_state_ids_beyond_16_bits(spark):
    generator = TextGenerator(7)
    train_df = make_documents_df(
        spark, [generator.text(80) for _ in range(900)], lang="la"
    )
    (parser,) = language_id.train_parsers(train_df, sample_bytes=100_000)
    assert len(parser.table) > 2**16
    sample = generator.text(20_000).encode()
    assert language_id.count_phrases(
        [Parser.of("la", sample)], [sample[-200:]]
    ).tolist() == [[1]]


def test_ties_resolve_to_first_language_and_duplicate_rows_are_preserved(spark):
    parsers = [Parser.of(lang, b"same") for lang in "ab"]
    docs_df = make_documents_df(spark, ["same"])
    predictions_df = language_id.identify_languages(docs_df.union(docs_df), parsers)
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_filter_evaluates_rows_independently_without_shuffle(spark):
    generator = TextGenerator(3)
    parsers = [Parser.of("la", TextGenerator(4).text(4_000).encode())]
    known_rows = [
        (1, generator.text(40)),
        (None, generator.text(40)),
        (2, generator.text(400_000)),
    ]
    unknown_rows = [
        (1, "文字 " * 20),
        (None, "qqq www"),
        (3, None),
        (4, ""),
        (5, "12 34"),
    ]
    rows = [
        {"doc_id": n, "text": text}
        for n, text in known_rows + unknown_rows + known_rows[:1]
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS, rows))
    filtered_df = language_id.filter_known_languages(docs_df, parsers)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(collect_tuples(filtered_df, "doc_id", "text")) == Counter(
        known_rows + known_rows[:1]
    )
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert language_id.filter_known_languages(
        make_documents_df(spark, []), parsers
    ).isEmpty()


@pytest.mark.parametrize("unlearned", ["de", "en", "es", "fr"])
def test_filter_drops_unseen_language_in_same_script(spark, sample_dir, unlearned):
    docs_df = make_df(spark, DOCUMENTS, read_parquet_rows(sample_dir, DOCUMENTS))
    parsers = language_id.train_parsers(docs_df.filter(docs_df.lang != unlearned))
    retained_counts = Counter(
        collect_tuples(language_id.filter_known_languages(docs_df, parsers), "lang")
    )
    for key, count in Counter(collect_tuples(docs_df, "lang")).items():
        # Allow some tolerance: a few documents are partly in a language other than their label.
        assert (
            retained_counts[key] / count < 0.05
            if key == (unlearned,)
            else retained_counts[key] / count > 0.995
        )


@pytest.mark.parametrize(("labels", "copies"), [("a", 0), ("ab", 0), ("a", 300)])
def test_filter_keeps_clean_and_short_texts_despite_redundant_labels_and_duplicates(
    spark, labels, copies
):
    known_generator = TextGenerator(5)
    unknown_generator = TextGenerator(6, "ba ce di fo gu ah ej ik ol um an el ir os ut")
    train_texts = [known_generator.text(80) for _ in range(200)] + [
        known_generator.text(80)
    ] * copies
    rows = [
        {"doc_id": n, "text": t, "lang": labels[n % len(labels)]}
        for n, t in enumerate(train_texts)
    ]
    parsers = language_id.train_parsers(make_df(spark, DOCUMENTS, rows))
    known_texts = [
        known_generator.text(size)
        for size in (1, 2, 3, 5, 10, 100, 2_000)
        for _ in range(10)
    ]
    # The checksum is synthetic test data.
    known_texts.append(
        f"{known_generator.text(3)} {known_generator.randbytes(64).hex()}"
    )
    docs_df = make_documents_df(
        spark, known_texts + [unknown_generator.text(300) for _ in range(10)]
    )
    filtered_df = language_id.filter_known_languages(docs_df, parsers)
    assert collect_as_map(filtered_df, "doc_id", "text") == dict(enumerate(known_texts))


def test_filter_keeps_document_mixing_known_languages(spark):
    latin = TextGenerator(1)
    greek = TextGenerator(2, "κα λο μη νι πε ρω")
    train_df = make_documents_df(spark, [latin.text(80) for _ in range(60)], lang="la")
    train_df = train_df.union(
        make_documents_df(spark, [greek.text(80) for _ in range(60)], lang="el")
    )
    mixed_df = make_documents_df(spark, [f"{latin.text(300)} {greek.text(150)}"])
    assert (
        language_id.filter_known_languages(
            mixed_df, language_id.train_parsers(train_df)
        ).count()
        == 1
    )


def test_language_is_undetermined_without_training_data(spark):
    parsers = language_id.train_parsers(make_documents_df(spark, []))
    predictions_df = language_id.identify_languages(
        make_documents_df(spark, ["words"]), parsers
    )
    assert collect_tuples(predictions_df, "lang_pred") == [("und",)]
    assert language_id.identify_languages(
        make_documents_df(spark, []), parsers
    ).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample_dir, DOCUMENTS)
    }
    rows = records(jobs.identify_languages(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert len(rows) == len(true_labels) and np.mean(is_correct) > 0.98
