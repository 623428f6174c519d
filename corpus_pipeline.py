"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages but the last return the ``documents`` schema and drop any other columns. Every stage
processes full texts of any length and returns an empty DataFrame for empty input.

Usage: ``python corpus_pipeline.py run --data-dir FOLDER --out-dir FOLDER [--resume]``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom import cli
from hireloom.llm import bpe, decontamination, jobs, language_id, secret_scan
from hireloom.llm.batches import limit_arrow_batch_size
from hireloom.llm.jaccard_join import jaccard_join
from hireloom.llm.tables import BENCHMARK, DOCUMENTS, exclude_documents
from hireloom.operators.joins import broadcast_if_small
from hireloom.sources import filesystem
from hireloom.sources.scratch import checkpointed, resolve_output_dir
from hireloom.sources.tables import conform_to_schema, read_table

log = logging.getLogger("hireloom.llm.pipeline")


def _conform_documents(docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    return conform_to_schema(docs, DOCUMENTS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the documents written in one of the corpus's labeled languages.

    Texts that are null or contain no letters are also dropped. A null ``lang`` alone does not drop
    a document, and the language filter is skipped if the corpus has no labels. Duplicate rows are
    kept or dropped together, and a text that ties between two languages is kept.
    """
    docs = _conform_documents(docs)
    parsers = language_id.train_parsers(docs)
    if not parsers:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language_id.filter_known_languages(docs, parsers)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents match if the Jaccard similarity of their five-word shingles is at least 0.8. Duplicate
    rows are reduced to one. Texts that are null or contain no words never match and are kept.
    """
    docs = _conform_documents(docs)
    row_counts = (
        jaccard_join(docs).components().groupBy("doc_id", "component_id").count()
    )
    duplicates = checkpointed(row_counts.filter("doc_id <> component_id OR count > 1"))
    unique_docs = exclude_documents(docs, duplicates)
    repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    The similarity threshold of 0.8 is inclusive. Null or empty texts and rows with a null id are
    kept. Rows that share an id are dropped together.
    """
    docs = conform_to_schema(docs, DOCUMENTS)
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, BENCHMARK))
    return exclude_documents(docs, leaks)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``.

    All rows are kept, including duplicates, and null texts stay null. A tied vote in the forest
    classifier counts as a secret.
    """
    forest = jobs.train_secret_forest(spark, sf_dir)
    redacted = secret_scan.redact_secrets(conform_to_schema(docs, DOCUMENTS), forest)
    n_chars = F.coalesce(F.length("text").cast("bigint"), "n_chars")
    return redacted.withColumn("n_chars", n_chars)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and return ``doc_id``, ``n_tokens`` and the packed token ``ids``.

    Null texts are treated as empty. Each input row produces one output row, including duplicates
    and rows with a null id.
    """
    limit_arrow_batch_size(spark)
    return bpe.encode_documents(docs, jobs.resolve_tokenizer_path(jobs.BPE_FILE)).drop(
        "reused_bytes"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run_stages(
    spark: SparkSession, data_dir: str, out_dir: str, resume: bool = False
) -> DataFrame:
    """Run all stages on the input documents and return the output of the last stage.

    Each output is written to ``<out_dir>/<stage>`` and read back, so losing an executor recomputes
    at most one stage. ``resume`` continues an interrupted run after its last completed stage, which
    is only correct if the inputs are unchanged. Without it, existing stage output raises an error.
    """
    docs = read_table(spark, data_dir, DOCUMENTS)
    existing_stages = [
        name for name, _ in STAGES if filesystem.exists(spark, f"{out_dir}/{name}")
    ]
    if existing_stages and not resume:
        raise FileExistsError(
            f"{out_dir} holds an earlier run; resume it or take a new folder"
        )
    for name, stage in STAGES:
        stage_dir = f"{out_dir}/{name}"
        # Once a stage runs, all downstream output is stale.
        resume = resume and filesystem.exists(spark, f"{stage_dir}/_SUCCESS")
        if name not in existing_stages:
            stage(spark, docs, data_dir).write.parquet(stage_dir)
        elif not resume:
            with filesystem.swapped_in(spark, out_dir, name) as staging_dir:
                stage(spark, docs, data_dir).write.parquet(staging_dir)
        docs = spark.read.parquet(filesystem.escape_glob(stage_dir))
        log.info(
            "%s: %d rows%s",
            name,
            docs.count(),
            " from the earlier run" if resume else "",
        )
    return docs


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages from scratch, writing to a new directory on shared storage by default."""
    return run_stages(spark, sf_dir, resolve_output_dir(spark, out_dir))


def main(argv: Sequence[str] | None = None) -> None:
    options = {
        "resume": {"action": "store_true", "help": "go on with a run that was stopped"}
    }
    description = "From raw documents to training tokens."
    cli.run(
        cli.build_parser("corpus_pipeline", description, {"run": run_stages}, options),
        argv,
    )


if __name__ == "__main__":
    main()
