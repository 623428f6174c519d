"""Table definitions and document filters for a text corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.operators.joins import broadcast_if_small
from hireloom.sources.schemas import Table
from hireloom.sources.scratch import checkpointed

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    key=("doc_id",),
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int", key=("doc_id",))
BENCHMARK = Table("benchmark", "item_id bigint, text string", key=("item_id",))
CONVERSATIONS = Table(
    "conversations",
    "conv_id bigint, turn bigint, role string, text string",
    ("conv_id", "turn"),
)
SECRET_FINDINGS = Table(
    "secret_findings",
    "path string, before string, candidate string, after string, is_secret boolean",
)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Assignment is stable across runs and tools."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``, broadcasting a small set of excluded IDs to avoid a shuffle."""
    excluded_ids = broadcast_if_small(checkpointed(excluded_docs.select("doc_id")))
    return docs.join(excluded_ids, "doc_id", "left_anti")
