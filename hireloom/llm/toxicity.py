"""A toxicity classifier on character n-grams (based on Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each n-gram is scaled by its naive Bayes
log-count ratio between toxic and clean texts, and a logistic regression is fitted on the result.

There are millions of n-grams and few labels, so n-grams with the same ratio sign and similar
evidence share a coefficient. This lets the model learn how to weight rare n-grams without dropping
any. Training features use leave-one-out ratios, matching how unseen texts are scored.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.batches import (
    COMPRESSED_DDL,
    TextTransform,
    broadcast_parts,
    compressed,
    decompress_parts,
    distinct,
    map_batches,
    map_texts,
    extract_texts,
)
from hireloom.operators.joins import broadcast_if_small
from hireloom.operators.keyed import union_all
from hireloom.sources.scratch import checkpointed

NGRAM_SIZES = (5, 6, 7)

_BUCKET_BITS = 22
BUCKETS = 1 << _BUCKET_BITS
_BUCKETS_PER_PART = BUCKETS // 256
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A tier encodes the ratio's sign and a level: a log2 bin (width 0.5) of the likelihood-ratio statistic.
_TIERS = 128

# N-grams can land in the lowest tiers by chance, adding noise that grows with text length. For texts
# over _LONG_TEXT_FACTOR times the mean length, their contribution is scaled down to that length.
_WEAK_TIERS, _LONG_TEXT_FACTOR = 16, 4

_ASCII_WORD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


class ToxicityModel(NamedTuple):
    """Per-bucket weights, premultiplied by their log-count ratios, and an ``is_weak`` mask."""

    weights: np.ndarray
    is_weak: np.ndarray
    intercept: float
    long_text_ngrams: float = 1.0

    @classmethod
    def constant(cls, log_odds: float) -> "ToxicityModel":
        return cls(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, bool), log_odds)


def _downweight_weak_features(
    values: np.ndarray, is_weak: np.ndarray, long_text_ngrams: float
) -> np.ndarray:
    return values * np.where(
        is_weak, long_text_ngrams / max(len(values), long_text_ngrams, 1), 1
    )


def ngram_buckets(text: str) -> np.ndarray:
    """Hash every n-gram occurrence to a bucket, ignoring case and treating ASCII punctuation as spaces."""
    normalised = f" {text.lower()} ".encode().translate(_ASCII_WORD_TABLE).decode()
    code_points = np.frombuffer(normalised.encode("utf-32-le"), np.uint32)
    hashes = code_points * _HASH_MULTIPLIER
    ngram_hashes = []
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


def _count_ngram_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies per class and bucket, in compressed parts."""
    counts = np.zeros((2, BUCKETS), np.int32)
    for batch in batches:
        for text, label in zip(extract_texts(batch), batch["label"].to_pylist()):
            np.add.at(counts[label], distinct(ngram_buckets(text)), np.int32(1))
    for offset in range(0, BUCKETS, _BUCKETS_PER_PART):
        if (part := counts[:, offset : offset + _BUCKETS_PER_PART]).any():
            compressed_counts = pa.compress(part.tobytes(), "zstd", asbytes=True)
            yield pa.record_batch({"first": [offset], "counts": [compressed_counts]})


def _sum_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for offset, compressed_counts in zip(*batch.to_pydict().values()):
            part = np.frombuffer(
                pa.decompress(compressed_counts, 8 * _BUCKETS_PER_PART, "zstd"),
                np.int32,
            )
            sums[offset] = sums.get(offset, np.int64(0)) + part.reshape(2, -1)
    for offset, counts in sums.items():
        yield compressed(
            {"first": [offset], "counts": [counts.astype(np.float32).tobytes()]}
        )


def count_ngrams(labelled_df: DataFrame) -> Broadcast:
    """Compute and broadcast each bucket's document frequency in clean and toxic texts."""
    partial_counts = map_batches(
        labelled_df, _count_ngram_buckets, "first long, counts binary"
    ).repartition("first")
    return broadcast_parts(
        partial_counts.mapInArrow(_sum_partial_counts, COMPRESSED_DDL)
    )


class LogCountRatios:
    """Log-count ratios from ``count_ngrams``, zeroed where evidence is below ``min_evidence``."""

    def __init__(self, broadcast_counts: Broadcast, min_evidence: float = 0.0):
        self.counts = np.zeros((2, BUCKETS), np.float32)
        self.min_evidence = min_evidence
        for offset, part in decompress_parts(broadcast_counts):
            counts = np.frombuffer(part, np.float32).reshape(2, -1)
            self.counts[:, offset : offset + _BUCKETS_PER_PART] = counts
        totals = self.counts.sum(axis=1, dtype=np.float64, keepdims=True) + 1
        self.total = totals.sum()
        self.shares = totals / totals.sum()

    def of(
        self, buckets: np.ndarray, held_out_label: int | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the buckets' ratios and tiers, leaving out one text with ``held_out_label`` if set."""
        counts = self.counts.take(buckets, axis=1).astype(np.float64)
        if held_out_label is not None:
            counts[held_out_label] = np.maximum(counts[held_out_label] - 1, 0)
        clean_rates, toxic_rates = rates = counts / self.shares
        observed_to_expected = np.divide(
            rates, counts.sum(axis=0), out=np.ones_like(rates), where=counts > 0
        )
        evidence = np.maximum(
            2 * (counts * np.log(observed_to_expected)).sum(axis=0), 0
        )
        ratios = np.log((toxic_rates + 1) / (clean_rates + 1)) * (
            evidence >= self.min_evidence
        )
        levels = np.minimum(2 * np.log2(1 + evidence), _TIERS // 2 - 1).astype(np.intp)
        return ratios, 2 * levels + (ratios > 0)


def _tier_coefficient_matrix() -> np.ndarray:
    """Build the matrix that accumulates fitted per-level increments into tier coefficients.

    A level missing from the sample thus builds on the coefficient of the level below. Weak evidence
    is very common, so the increments of the low levels are scaled down.
    """
    level, sign = np.divmod(np.arange(_TIERS), 2)
    cumulative_mask = (level <= level[:, None]) & (sign == sign[:, None])
    return cumulative_mask * np.minimum(2 ** (level / 2) / 32, 1)


def _stratified_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to half of ``max_rows`` per class, with a ``weight`` that restores class priors."""
    class_sizes = labels.agg(
        *[F.count_if(F.col("label") == label) for label in (0, 1)]
    ).first()
    sample_sizes = [
        min(class_size, max(max_rows // 2, 1)) for class_size in class_sizes
    ]
    return union_all(
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
        .withColumn(
            "weight",
            F.lit(
                sample_size
                and class_size / sum(class_sizes) / (sample_size / sum(sample_sizes))
            ),
        )
        for label, (class_size, sample_size) in enumerate(
            zip(class_sizes, sample_sizes)
        )
    )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_fit_rows: int = 20_000,
    penalty: float = 30.0,
    min_evidence: float = 0.0,
) -> ToxicityModel:
    """Train on documents whose ``toxic`` value in ``labels`` is 0 or 1; other labels are ignored.

    Ratios are computed over all labelled documents. The regression, with an L2 ``penalty``, is
    fitted on a stratified sample of at most ``max_fit_rows`` documents. Every observed n-gram gets
    a weight unless its likelihood-ratio statistic is below ``min_evidence``.

    A document with several labels takes the highest, and duplicate document rows each count. Null
    texts are treated as empty. If either class is missing, as with empty input, the model predicts
    the smoothed fraction of toxic labels for every text. Other columns are ignored.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg(F.max("toxic").cast("int").alias("label"))
    docs = docs.select("doc_id", "text")
    labels = checkpointed(labels.join(docs, "doc_id", "left_semi"))

    def join_texts(selected_labels: DataFrame) -> DataFrame:
        return docs.join(broadcast_if_small(selected_labels), "doc_id").drop("doc_id")

    broadcast_counts = count_ngrams(join_texts(labels))
    ratio_lookup = LogCountRatios(broadcast_counts, min_evidence)
    long_text_ngrams = _LONG_TEXT_FACTOR * ratio_lookup.total / max(labels.count(), 1)

    def init_task() -> TextTransform:
        ratio_lookup = LogCountRatios(broadcast_counts, min_evidence)
        tier_matrix = _tier_coefficient_matrix()

        def sum_by_tier(text: str, label: int) -> tuple:
            ratios, tiers = ratio_lookup.of(distinct(ngram_buckets(text)), label)
            ratios = _downweight_weak_features(
                ratios, tiers < _WEAK_TIERS, long_text_ngrams
            )
            return label, np.bincount(tiers, ratios, _TIERS) @ tier_matrix

        return lambda texts, batch_labels: map(sum_by_tier, texts, batch_labels)

    sampled_df = join_texts(checkpointed(_stratified_sample(labels, max_fit_rows)))
    features_df = checkpointed(
        map_texts(sampled_df, init_task, "label int, sums array<double>", "label")
    )
    n_clean, n_toxic = features_df.agg(
        *[F.count_if(F.col("label") == label) for label in (0, 1)]
    ).first()
    if not (n_clean and n_toxic):
        return ToxicityModel.constant(np.log((n_toxic + 0.5) / (n_clean + 1)))

    # Every iteration is a Spark job, so coalesce to a few large partitions to reduce task overhead.
    train_df = features_df.coalesce((n_clean + n_toxic) // 5_000 + 1)
    lr_model = LogisticRegression(
        regParam=penalty / (n_clean + n_toxic),
        weightCol="weight",
        standardization=False,
        tol=1e-5,
    ).fit(train_df.withColumn("features", array_to_vector("sums")))
    model = ToxicityModel.constant(lr_model.intercept)._replace(
        long_text_ngrams=long_text_ngrams
    )
    coefficients = _tier_coefficient_matrix() @ lr_model.coefficients.toArray()
    for offset in range(0, BUCKETS, _BUCKETS_PER_PART):
        ratios, tiers = ratio_lookup.of(
            buckets := np.arange(offset, offset + _BUCKETS_PER_PART)
        )
        model.weights[buckets], model.is_weak[buckets] = (
            ratios * coefficients[tiers],
            tiers < _WEAK_TIERS,
        )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the full text's ``score`` from 0 to 1, and ``predicted`` for each row.

    ``predicted`` is 1 for scores of at least 0.5. Null and empty texts are scored with no features.
    Duplicate rows are preserved, empty input returns no rows, and other columns are dropped.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def init_task() -> TextTransform:
        weights, is_weak, intercept, long_text_ngrams = broadcast_model.value

        def compute_margin(text: str) -> tuple[float]:
            buckets = distinct(ngram_buckets(text))
            return (
                intercept
                + _downweight_weak_features(
                    weights.take(buckets), is_weak.take(buckets), long_text_ngrams
                ).sum(),
            )

        return lambda texts: map(compute_margin, texts)

    score = 1 / (1 + F.exp(-F.col("margin")))
    return map_texts(docs.select("doc_id", "text"), init_task, "margin double").select(
        "doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )
