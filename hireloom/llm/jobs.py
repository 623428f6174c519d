"""Jobs that run the corpus operators on the tables in a data directory."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from hireloom.llm import (
    bpe,
    chat,
    conversation_repair,
    decontamination,
    exact_dedup,
    fingerprints,
    language_id,
    licenses,
    manifest,
    secret_scan,
    token_counts,
    toxicity,
)
from hireloom.llm.batches import limit_arrow_batch_size
from hireloom.llm.jaccard_join import SimilarityConfig, jaccard_join
from hireloom.llm.secret_examples import generate_starter_findings
from hireloom.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    SECRET_FINDINGS,
    in_fold,
)
from hireloom.operators.partitioning import repartition_if_underparallelized
from hireloom.sources.scratch import resolve_output_dir
from hireloom.sources.tables import read_table, table_exists, write_table

log = logging.getLogger(__name__)

BPE_FILE = "byte_bpe_50k.json"
UNIGRAM_FILE = "piece_bpe_32k.model"


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of ``name`` under the ``TOKENIZER_DIR`` environment variable's directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the tokenizer's path, or set TOKENIZER_DIR to the folder of {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def train_secret_forest(spark: SparkSession, data_dir: str) -> secret_scan.SecretForest:
    """Train the secret classifier on the starter findings plus any findings in ``data_dir``."""
    findings = generate_starter_findings(spark)
    if table_exists(spark, data_dir, SECRET_FINDINGS):
        findings = findings.unionByName(read_table(spark, data_dir, SECRET_FINDINGS))
    return secret_scan.train_forest(findings)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return repartition_if_underparallelized(read_table(spark, data_dir, DOCUMENTS))


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, BENCHMARK))
    return decontamination.flag_contaminated(docs, leaks)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A fifth is held out of training for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = toxicity.train_classifier(
        docs, read_table(spark, data_dir, LABELS).filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training, with its loss mask."""
    return chat.format_chats(
        chat.turns_to_messages(read_table(spark, data_dir, CONVERSATIONS))
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every document's Merkle tree, to compare with a later version of the corpus."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, DOCUMENTS))


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram model."""
    model = token_counts.load_unigram_model(
        tokenizer or resolve_tokenizer_path(UNIGRAM_FILE)
    )
    return token_counts.count_tokens(_read_documents(spark, data_dir), model)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A quarter is held out of training for evaluation."""
    held_out = in_fold(2, 4)
    parsers = language_id.train_parsers(
        read_table(spark, data_dir, DOCUMENTS).filter(~held_out)
    )
    predictions = language_id.identify_languages(
        _read_documents(spark, data_dir), parsers
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every candidate credential and whether the classifier predicts it to be a secret."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return secret_scan.scan_secrets(docs, train_secret_forest(spark, data_dir))


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    words: int = 4,
    threshold: float = 0.85,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    index = jaccard_join(
        _read_documents(spark, data_dir), SimilarityConfig(words, threshold)
    )
    return index.components(count_links)


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE."""
    return bpe.encode_documents(
        _read_documents(spark, data_dir), tokenizer or resolve_tokenizer_path(BPE_FILE)
    )


def audit_encoding(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of both to compare between runs."""
    path = tokenizer or resolve_tokenizer_path(BPE_FILE)
    return bpe.encode_documents(
        _read_documents(spark, data_dir), path, with_decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "reused_bytes",
    )


def repair_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation so its roles alternate, with an audit of violations and edits."""
    return conversation_repair.repair_conversations(
        read_table(spark, data_dir, CONVERSATIONS)
    )


def write_repaired_conversations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the repaired turns to the ``conversations`` table, ready for formatting."""
    turns = conversation_repair.explode_repaired_turns(
        repair_conversations(spark, data_dir)
    )
    return write_table(turns, resolve_output_dir(spark, out_dir), CONVERSATIONS)


def write_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents' Merkle tree to the ``manifest`` table, for verifying copies."""
    nodes = manifest.build_manifest(read_table(spark, data_dir, DOCUMENTS))
    log.info("the root to publish is %s", manifest.get_root_hash(nodes))
    return write_table(nodes, resolve_output_dir(spark, out_dir), manifest.MANIFEST)


def verify_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str, root: str | None = None
) -> DataFrame:
    """Verify that each row in a stored manifest is present and unchanged in the documents."""
    nodes = read_table(spark, manifest_dir, manifest.MANIFEST)
    return manifest.verify_rows(
        nodes, read_table(spark, data_dir, DOCUMENTS), trusted_root=root
    )


def group_exact_duplicates(
    spark: SparkSession, data_dir: str, trie_bytes: int = exact_dedup.TRIE_BYTES
) -> DataFrame:
    """Map each document to the first one with the same text, ignoring whitespace differences."""
    return exact_dedup.find_exact_duplicates(
        _read_documents(spark, data_dir), trie_bytes=trie_bytes
    )


def write_distinct_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trie_bytes: int = exact_dedup.TRIE_BYTES,
) -> DataFrame:
    """Write the first document per distinct text to the ``documents`` table for downstream jobs."""
    limit_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, DOCUMENTS)
    deduplicated = exact_dedup.drop_exact_duplicates(docs, trie_bytes=trie_bytes)
    return write_table(deduplicated, resolve_output_dir(spark, out_dir), DOCUMENTS)
