"""Nearest-neighbour search and clustering of developers by their programming language mix."""

import itertools
import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.expressions import constant
from hireloom.operators.joins import broadcast_if_small
from hireloom.operators.keyed import top_per_group
from hireloom.operators.ordering import with_global_rank
from hireloom.operators.partitioning import repartition_for_fanout
from hireloom.operators.scoring import language_totals
from hireloom.sources.scratch import checkpointed

log = logging.getLogger(__name__)

# The neighbour search continues until TARGET_AUDIT_PASS_RATE of a random sample of developers have
# neighbours whose total similarity is at least MIN_SIMILARITY_RATIO of the exact baseline.
AUDIT_SAMPLE_SIZE = 500
TARGET_AUDIT_PASS_RATE = 0.98
MIN_SIMILARITY_RATIO = 0.95

# K-means has converged when at most this fraction of the developers would change segment.
CONVERGENCE_THRESHOLD = 0.01

# Dot products are summed as fixed-point integers so that identical mixes get identical sums.
_FIXED_POINT_SCALE = 1 << 50


def language_shares(profiles: DataFrame, languages: DataFrame) -> DataFrame:
    """Return each language's positive ``share`` of code and rank, per developer in ``profiles``."""
    shares = language_totals(languages.filter(F.col("bytes") > 0))
    return shares.join(profiles, "username", "left_semi")


def _collect_language_mix() -> Column:
    """Aggregate a developer's languages and shares into an array, largest share first."""
    return F.sort_array(
        F.collect_list(F.struct("language_rank", "language", "share"))
    ).alias("mix")


def _aggregate_language_mixes(shares: DataFrame) -> DataFrame:
    return shares.groupBy("username").agg(_collect_language_mix())


def _assign_blocking_keys(mixes: DataFrame) -> DataFrame:
    """Return one row per developer and blocking key, so that similar mixes sort close together.

    Each developer gets a coarse key per language, ordered by its share, and one fine key built from
    their top languages and bucketed shares. Fine keys find close matches in a large population;
    coarse keys cover unusual mixes.
    """

    def make_blocking_key(label: Column, sort_value: Column) -> Column:
        return F.struct(label.alias("label"), sort_value.alias("place"))

    def get_top_entry(index: int) -> Column:
        entry = F.get("mix", index)
        return F.when(entry["share"] >= 0.1, entry)

    def bucket_share(index: int) -> Column:
        return F.floor(get_top_entry(index)["share"] * 8).cast("string")

    first, second, third = (get_top_entry(index)["language"] for index in range(3))
    fine_key = make_blocking_key(
        F.array(first, second, bucket_share(1), third, bucket_share(2)),
        F.col("mix")[0]["share"],
    )
    coarse_keys = F.transform(
        "mix", lambda x: make_blocking_key(F.array(x["language"]), x["share"])
    )
    return mixes.select("*", F.inline(F.array_append(coarse_keys, fine_key)))


def _assign_minhash_keys(mixes: DataFrame, seeds: range) -> DataFrame:
    """Return one row per developer and seed, keyed by their languages in weighted MinHash order.

    All developers use the same hash values, so more similar mixes share a longer key prefix and
    sort closer together.
    """

    def hash_entry(entry: Column) -> Column:
        uniform = (
            F.pmod(F.xxhash64("seed", entry["language"]), F.lit(_FIXED_POINT_SCALE))
            + 0.5
        ) / _FIXED_POINT_SCALE
        return F.struct(
            -F.ln(uniform) / entry["share"] ** 2, entry["language"].alias("language")
        )

    sorted_languages = F.sort_array(F.transform("mix", hash_entry))["language"]
    label = F.array_prepend(sorted_languages, F.col("seed").cast("string"))
    seeded = mixes.withColumn("seed", F.explode(constant(list(seeds), "array<int>")))
    return seeded.withColumns({"label": label, "place": F.col("mix")[0]["share"]})


def _to_unit_vectors(mixes: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the ``username``, ``languages`` and L2-normalised ``weights`` of each mix."""
    squared_norm = F.aggregate(
        "mix.share", F.lit(0.0), lambda acc, share: acc + share * share
    )
    weights = F.transform("mix.share", lambda share: share / F.sqrt(squared_norm))
    return mixes.select(
        *extra_cols,
        "username",
        F.col("mix.language").alias("languages"),
        weights.alias("weights"),
    )


def _find_neighbours_in_blocks(
    keyed_mixes: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Sort by blocking key and find each developer's top ``k`` in equal, overlapping blocks."""

    def find_nearest_in_block(block: pa.Table) -> pa.Table:
        usernames = block["username"].combine_chunks().dictionary_encode()
        language_lists = block["languages"].combine_chunks()
        languages = language_lists.flatten().dictionary_encode()
        row_idx = np.repeat(
            usernames.indices.to_numpy(), language_lists.value_lengths().to_numpy()
        )
        vectors = np.zeros((len(usernames.dictionary), len(languages.dictionary)))
        vectors[row_idx, languages.indices.to_numpy()] = (
            block["weights"].combine_chunks().flatten()
        )

        similarities = vectors @ vectors.T
        np.fill_diagonal(similarities, 0.0)
        effective_k = min(k, len(vectors))
        neighbour_idx = np.argpartition(similarities, -effective_k, axis=1)[
            :, -effective_k:
        ].ravel()
        query_idx = np.repeat(np.arange(len(vectors)), effective_k)
        return pa.table(
            {
                "username": usernames.dictionary.take(query_idx),
                "neighbor": usernames.dictionary.take(neighbour_idx),
                "similarity": similarities[query_idx, neighbour_idx].clip(max=1.0),
            }
        )

    ranked = with_global_rank(keyed_mixes, ["label", "place", "username"], "seat")
    positions = (F.col("seat"), F.col("seat") + block_size // 8)
    block_ids = F.array_distinct(
        F.array(*[F.floor(pos / block_size) for pos in positions])
    )
    return (
        repartition_for_fanout(
            _to_unit_vectors(ranked, F.explode(block_ids).alias("block")), "block"
        )
        .groupBy("block")
        .applyInArrow(
            find_nearest_in_block, "username string, neighbor string, similarity double"
        )
        .filter("similarity > 0")
    )


def _compute_exact_baseline(mixes: DataFrame, k: int) -> DataFrame:
    """Sum the top ``k`` similarities (``best_sum``) by brute force for a random sample."""
    sampled_mixes = mixes.orderBy(F.xxhash64("username")).limit(AUDIT_SAMPLE_SIZE)
    sample = _to_unit_vectors(sampled_mixes).toArrow()
    vocabulary = pc.unique(pc.list_flatten(sample["languages"]))

    def to_dense(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        col_idx = pc.index_in(pc.list_flatten(rows["languages"]), vocabulary).fill_null(
            len(vocabulary)
        )
        vectors = np.zeros((len(rows), len(vocabulary) + 1))
        row_idx = np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["languages"])
        )
        vectors[row_idx, col_idx.to_numpy()] = pc.list_flatten(rows["weights"])
        return vectors[:, :-1]

    def find_top_similarities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Keep k + 1 results because each developer's best match is the self-match.
        queries = to_dense(sample)
        top_scores = np.zeros((len(sample), k + 1))
        for batch in batches:
            for start in range(0, len(batch), 2_000):
                similarities = np.hstack(
                    [top_scores, queries @ to_dense(batch.slice(start, 2_000)).T]
                )
                top_scores = np.partition(similarities, -k - 1, axis=1)[:, -k - 1 :]
        usernames = (
            sample["username"]
            .combine_chunks()
            .take(np.arange(top_scores.size) // (k + 1))
        )
        yield pa.record_batch({"username": usernames, "similarity": top_scores.ravel()})

    scores = _to_unit_vectors(mixes).mapInArrow(
        find_top_similarities, "username string, similarity double"
    )
    top_k = top_per_group(scores, ["username"], [F.desc("similarity")], k + 1).filter(
        "rank > 1"
    )
    return checkpointed(
        top_k.groupBy("username").agg(F.sum("similarity").alias("best_sum"))
    )


def _audit_pass_rate(neighbours: DataFrame, baseline: DataFrame) -> float:
    audited = neighbours.join(F.broadcast(baseline), "username", "left_semi")
    sums = audited.groupBy("username").agg(F.sum("similarity").alias("found_sum"))
    passes_audit = F.zeroifnull("found_sum") >= MIN_SIMILARITY_RATIO * F.col("best_sum")
    pass_rate = baseline.join(sums, "username", "left").agg(
        F.avg(passes_audit.cast("int"))
    )
    return pass_rate.fillna(1.0).first()[0]


def similar_developers(
    profiles: DataFrame,
    languages: DataFrame,
    k: int = 5,
    block_size: int = 384,
    max_expansions: int = 10,
) -> DataFrame:
    """Find up to ``k`` developers with the most similar language mix for each developer.

    Cosine similarities are exact, but neighbours come from an approximate sorted-neighbourhood
    search, audited against a brute-force search on a sample. Until the audit passes, the search is
    expanded with a growing number of new sort orders, using three times the block size. The cost of
    each order is linear in the number of developers, however many share a language. Raises
    ``RuntimeError`` if the audit still fails after ``max_expansions``.
    """
    mixes = _aggregate_language_mixes(language_shares(profiles, languages))
    mixes = checkpointed(repartition_for_fanout(mixes, "username"))
    baseline = _compute_exact_baseline(mixes, k)
    pairs = _find_neighbours_in_blocks(_assign_blocking_keys(mixes), k, block_size)
    for attempt in itertools.count(1):
        grouped = pairs.repartition("username").groupBy("username", "neighbor")
        deduplicated = grouped.agg(F.max("similarity").alias("similarity"))
        order = [F.desc("similarity"), "neighbor"]
        top_k = checkpointed(top_per_group(deduplicated, ["username"], order, k))
        if (pass_rate := _audit_pass_rate(top_k, baseline)) >= TARGET_AUDIT_PASS_RATE:
            return top_k.select("username", "rank", "neighbor", "similarity")
        if attempt > max_expansions:
            raise RuntimeError(
                f"only {pass_rate:.0%} of the developers have good neighbours"
            )
        log.info(
            "%.0f%% of the developers have good neighbours; searching on",
            100 * pass_rate,
        )
        keyed_mixes = _assign_minhash_keys(
            mixes, range(2 * attempt**2, 2 * (attempt + 1) ** 2)
        )
        pairs = top_k.drop("rank").union(
            _find_neighbours_in_blocks(keyed_mixes, k, 3 * block_size)
        )


def _assign_nearest_centroid(assignments: DataFrame, segments: int) -> DataFrame:
    """Add ``nearest``, the segment whose current centroid is closest to each developer.

    Centroids stay in a DataFrame with one row per language, so any number of languages works.
    """
    sizes = dict(assignments.groupBy("segment").count().collect())
    nonempty_segments = [i for i in range(segments) if i in sizes]
    shares = assignments.select("username", "segment", F.inline("mix"))

    def compute_mean_share(segment_id: int) -> Column:
        total_share = F.sum(
            F.when(F.col("segment") == segment_id, F.col("share")).otherwise(0.0)
        )
        return (total_share / sizes[segment_id]).alias(f"at_{segment_id}")

    centroids = checkpointed(
        shares.groupBy("language").agg(*map(compute_mean_share, nonempty_segments))
    )
    squared_norms = centroids.agg(
        *[F.sum(F.col(f"at_{i}") ** 2) for i in nonempty_segments]
    ).first()

    def compute_distance(segment_id: int, squared_norm: float) -> Column:
        # Omit the developer's own squared norm, which is the same for every centroid.
        dot_product = F.sum(
            (F.col("share") * F.col(f"at_{segment_id}") * _FIXED_POINT_SCALE).cast(
                "bigint"
            )
        )
        return F.struct(
            (squared_norm - 2 * dot_product / _FIXED_POINT_SCALE).alias("far"),
            F.lit(segment_id).alias("number"),
        )

    return (
        shares.join(broadcast_if_small(centroids), "language")
        .groupBy("username", "segment")
        .agg(
            _collect_language_mix(),
            F.array_min(
                F.array(*map(compute_distance, nonempty_segments, squared_norms))
            )["number"].alias("nearest"),
        )
    )


def segment_developers(
    profiles: DataFrame,
    languages: DataFrame,
    segments: int = 8,
    max_passes: int = 1_000,
) -> DataFrame:
    """Cluster developers into ``segments`` sourcing pools by language mix, using k-means.

    Starts with one cluster for each of the most common main languages and one for the rest, so it
    needs no random seed and never does worse than that simple grouping. Raises ``RuntimeError`` if
    it does not converge within ``max_passes``.
    """
    mixes = checkpointed(
        _aggregate_language_mixes(language_shares(profiles, languages))
    )
    main_language = F.col("mix")[0]["language"].alias("main_language")
    language_counts = (
        mixes.groupBy(main_language).count().orderBy(F.desc("count"), "main_language")
    )
    top_languages = [
        row.main_language for row in language_counts.limit(segments - 1).collect()
    ]
    position = F.array_position(constant(top_languages, "array<string>"), main_language)
    assignments = mixes.withColumn(
        "segment", F.pmod(position - 1, F.lit(segments)).cast("int")
    )
    num_developers, passes = mixes.count(), 0
    while num_developers:
        reassigned = checkpointed(_assign_nearest_centroid(assignments, segments))
        if (
            reassigned.filter("nearest <> segment").count()
            <= CONVERGENCE_THRESHOLD * num_developers
        ):
            break
        if (passes := passes + 1) > max_passes:
            raise RuntimeError(f"the segments did not settle in {max_passes} passes")
        assignments = reassigned.select(
            "username", "mix", F.col("nearest").alias("segment")
        )
    return assignments.select("username", main_language, "segment")
