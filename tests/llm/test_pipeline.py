"""Tests for the corpus pipeline. The corpus and the credential it contains are synthetic."""

import pytest

import corpus_pipeline
from hireloom.llm import bpe, jobs
from hireloom.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_as_map, add_source_file, collect_tuples


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    generator = TextGenerator(1)
    benchmark_item = generator.text(25)
    fake_token = "9f2c41d7be03a85c6e19f4d2a7b08c35e61d94fa"
    clean_texts = {n: generator.text(200) for n in range(30)} | {
        30: generator.text(50_000)
    }
    text_with_secret = (
        f'{generator.text(60)} token = "{fake_token}" {generator.text(60)}'
    )
    texts = clean_texts | {
        40: None,
        41: "12345",
        42: "文字 " * 50,
        43: clean_texts[0],
        44: generator.edited(clean_texts[1], 2),
        45: f"{generator.text(80)} {benchmark_item} {generator.text(80)}",
        46: text_with_secret,
    }
    rows = [
        {"doc_id": n, "text": t, "lang": "xx" if n < 25 else None}
        for n, t in texts.items()
    ]
    data_dir = add_source_file(tmp_path, DOCUMENTS, rows + rows[:3])
    add_source_file(tmp_path, BENCHMARK, [{"item_id": 0, "text": benchmark_item}])

    encoded_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    decoded_df = bpe.decode_documents(
        encoded_df, jobs.resolve_tokenizer_path(jobs.BPE_FILE)
    )
    assert collect_as_map(decoded_df, "doc_id", "text") == clean_texts | {
        46: text_with_secret.replace(fake_token, "[SECRET]")
    }
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() for df in stage_dfs] == [38, 33, 32, 32]
    assert all(dict(df.dtypes) == DOCUMENTS.types for df in stage_dfs)
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_tuples(stage_dfs[-1], "text", "n_chars")
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_drop_stage(doc_id):
        return lambda spark, docs_df, _: started_stages.append(
            doc_id
        ) or docs_df.filter(f"doc_id <> {doc_id}")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(f"stage{n}", make_drop_stage(n)) for n in range(3)]
    )
    data_dir = add_source_file(tmp_path, DOCUMENTS, [{"doc_id": n} for n in range(4)])
    argv = [
        "run",
        "--data-dir",
        data_dir,
        "--out-dir",
        f"{data_dir}/out",
        "--show",
        "0",
    ]
    corpus_pipeline.main(argv)
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(argv)

    # Remove the success marker to simulate an interruption during the second stage.
    (tmp_path / "out/stage1/_SUCCESS").unlink()
    corpus_pipeline.main([*argv, "--resume"])
    result_df = corpus_pipeline.run_stages(
        spark, data_dir, f"{data_dir}/out", resume=True
    )
    assert started_stages == [0, 1, 2, 1, 2] and collect_tuples(
        result_df, "doc_id"
    ) == [(3,)]


def test_empty_input_returns_empty_output(spark, tmp_path):
    add_source_file(tmp_path, BENCHMARK, [])
    assert corpus_pipeline.run(
        spark, add_source_file(tmp_path, DOCUMENTS, [])
    ).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_duplicates_and_extra_columns(
    spark, tmp_path, name, stage
):
    data_dir = add_source_file(tmp_path, BENCHMARK, [{}])
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    result_df = stage(spark, with_conflicting_columns(docs_df.union(docs_df)), data_dir)
    ids_with_letters = [
        n for n, text in enumerate(EDGE_CASE_TEXTS) if any(map(str.isalpha, text or ""))
    ]
    expected_ids = (
        ids_with_letters if name == "language_id" else range(len(EDGE_CASE_TEXTS))
    )
    rows_per_id = 1 if name == "near_duplicates" else 2
    assert sorted(row[0] for row in collect_tuples(result_df)) == sorted(
        rows_per_id * list(expected_ids)
    )
