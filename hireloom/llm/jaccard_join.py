"""Exact Jaccard similarity self-join of documents on their word shingles.

Documents with identical shingle sets are deduplicated first. Each remaining set is indexed as a
point (its count vector) in an R-tree whose upper nodes are rows of a DataFrame:

1. Similar sets must share some of their rarest shingles (prefix filtering). Sets that share too
   few with other sets are not indexed. The rest are partitioned into nodes of bounded size, by
   their most frequent prefix shingle and by set size.
2. Nodes that share a prefix shingle become candidate pairs, unless the upper bound on overlap
   given by their bounding boxes is too low.
3. A task traverses the subtrees of a node pair and verifies the remaining candidate set pairs.

Each task emits only a spanning forest, so the pairs in a large near-duplicate cluster are never
materialised. They need not all be compared either: the nodes of a skewed cell are first linked
through a few shared representatives, and node pairs within the same component are then skipped.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.llm import rtree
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
from hireloom.llm.expressions import total
from hireloom.llm.tables import exclude_documents
from hireloom.operators.identity import connected_components
from hireloom.operators.joins import (
    broadcast_if_small,
    salted_left_join,
    estimate_salt_counts_and_total,
    prefilter_by_keys,
)
from hireloom.operators.keyed import top_per_group
from hireloom.operators.partitioning import repartition_for_fanout
from hireloom.sources.scratch import checkpointed

# Average node weight. A document's weight is its shingle count plus a fixed overhead, which caps a
# node at about a thousand documents.
NODE_SHINGLES = 400_000
_DOCUMENT_WEIGHT = 400

# A cell is skewed if each of its nodes would be paired with more nodes than this.
_SKEW_THRESHOLD_NODES = 3
_REPRESENTATIVES = 16

_SKETCH_PARTS, _PART_COUNTERS = 256, 1 << 14
_SKETCH_COUNTERS = _SKETCH_PARTS * _PART_COUNTERS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in ``words`` and the Jaccard ``threshold`` at which documents match."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer words
        than the shingle length yields a single shingle.
        """
        words = text.encode().lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.words, len(words))
        shingles = hashes[: len(words) - width + 1]
        for offset in range(1, width):
            shingles = (
                shingles * _HASH_MULTIPLIER + hashes[offset : offset + len(shingles)]
            )
        return distinct(shingles.view(np.int64))


def _min_overlap(size: int, ratio: Fraction) -> int:
    return -(-size * ratio.numerator // ratio.denominator)


def _prefix_extension(size: int) -> int:
    """Return the extra prefix length. Each extra shingle adds one to the required prefix overlap."""
    return 3 + size // 32


def _build_frequency_sketch(docs: DataFrame, config: SimilarityConfig) -> Broadcast:
    """Broadcast a fixed-size sketch of shingle frequencies, used to order shingles by rarity.

    The order does not affect the matches, but a good one keeps boilerplate out of the prefixes.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_SKETCH_COUNTERS, np.uint32)
        for batch in batches:
            shingles = np.concatenate(
                [config.shingles(text) for text in extract_texts(batch)]
            )
            np.add.at(counters, _counter_index(shingles), np.uint32(1))
        if counters.any():
            parts = counters.clip(max=255).astype(np.uint8).reshape(_SKETCH_PARTS, -1)
            yield pa.record_batch(
                {"part": range(len(parts)), "counts": list(map(bytes, parts))}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*batch.to_pydict().values()):
                sums[part] = sums.get(part, np.uint32(0)) + np.frombuffer(
                    counts, np.uint8
                )
        for part, counts in sums.items():
            yield compressed({"part": [part], "counts": [counts.tobytes()]})

    parts = map_batches(docs, count_shingles, "part bigint, counts binary").repartition(
        "part"
    )
    return broadcast_parts(parts.mapInArrow(merge_counts, COMPRESSED_DDL))


def _read_frequencies(sketch: Broadcast) -> np.ndarray:
    frequencies = np.zeros((_SKETCH_PARTS, _PART_COUNTERS), np.uint32)
    for part, counts in decompress_parts(sketch):
        frequencies[part] = np.frombuffer(counts, np.uint32)
    return frequencies.ravel()


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 32) & (_SKETCH_COUNTERS - 1)


def _summarise_shingle_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``digest``, ``size``, ``point`` and ``prefix`` (rarest shingles) of each row's
    shingle set, and the prefix overlap ``needed`` for a match."""
    sketch = _build_frequency_sketch(docs, config)
    ratio = config.ratio

    def summarise(text: str, frequencies: np.ndarray) -> tuple:
        shingles = config.shingles(text)
        size = len(shingles)
        overlap = _min_overlap(len(shingles), ratio)
        by_rarity = np.sort(
            frequencies.take(_counter_index(shingles)).astype(np.int64) << 31
            | np.arange(size)
        )
        prefix = shingles[
            by_rarity[: size - overlap + _prefix_extension(size)] & (2**31 - 1)
        ]
        min_shared = min(_prefix_extension(overlap), overlap)
        return (
            xxhash.xxh3_128_digest(shingles),
            size,
            rtree.count_vector(shingles),
            prefix,
            min_shared,
        )

    def make_transform() -> TextTransform:
        frequencies = _read_frequencies(sketch)
        return lambda texts: (summarise(text, frequencies) for text in texts)

    schema = (
        "digest binary, size bigint, point array<int>, prefix array<bigint>, needed int"
    )
    return map_texts(docs, make_transform, schema)


def _build_point_index(sets: DataFrame) -> DataFrame:
    """Return the sets that pass the prefix filter, with their ``cell`` and ``probes`` shingles."""
    postings = sets.select("doc_id", F.explode("prefix").alias("shingle"))
    shared_counts = checkpointed(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    shared_shingles = (
        postings.join(shared_counts, "shingle")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    # A match shares at least ``needed`` of these, so the last ``needed - 1`` need not be probed.
    n_probes = F.size("shared") - F.col("needed") + 1
    cell = F.xxhash64(F.element_at("shared", -1), F.floor(F.log2("size")))
    return (
        sets.join(shared_shingles, "doc_id")
        .filter(n_probes > 0)
        .withColumns({"cell": cell, "probes": F.slice("shared", 1, n_probes)})
        .select("doc_id", "digest", "size", "point", "cell", "probes")
    )


def _total_weight() -> Column:
    return F.sum(F.col("size") + _DOCUMENT_WEIGHT)


def _find_cell_pairs(points: DataFrame) -> DataFrame:
    """Return the distinct pairs of cells that share a probe shingle."""
    probes = (
        points.withColumn("shingle", F.explode("probes"))
        .select("cell", "shingle")
        .distinct()
    )
    probes = checkpointed(probes)
    n_salts, _ = estimate_salt_counts_and_total(probes, "shingle", F.lit(0))
    salted = probes.withColumn("salt", F.pmod("cell", n_salts).cast("int"))
    replicated = probes.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        salted.withColumnRenamed("cell", "cell_a")
        .join(replicated.withColumnRenamed("cell", "cell_b"), ["shingle", "salt"])
        .filter("cell_a <= cell_b")
        .select("cell_a", "cell_b")
        .distinct()
    )


def _assign_nodes(points: DataFrame, node_shingles: int) -> DataFrame:
    """Add a ``node`` column by hash-partitioning each ``(cell, crowd)`` group evenly."""
    points = points.withColumn("group", F.xxhash64("cell", "crowd"))
    node_counts = points.groupBy("group").agg(
        F.ceil(_total_weight() / node_shingles).alias("parts")
    )
    bucket = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    large_groups = broadcast_if_small(checkpointed(node_counts.filter("parts > 1")))
    return points.join(large_groups, "group", "left").withColumn(
        "node", F.xxhash64("group", bucket)
    )


def _find_node_pairs(
    points: DataFrame, cell_pairs: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the node pairs ``(a, b)`` that may contain a new match.

    ``b`` is the lighter node and ``weight`` is its weight. Self-pairs are included.
    """
    upper_corner = ", ".join(f"max(point[{dim}])" for dim in range(rtree.GROUPS))
    bounding_boxes = points.groupBy("cell", "crowd", "group", "node").agg(
        F.expr(f"array({upper_corner})"), F.min("size"), F.max("size"), F.count("*")
    )
    bounding_boxes = checkpointed(bounding_boxes)
    groups = bounding_boxes.select("cell", "crowd", "group").distinct()

    def add_suffix(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
        return df.toDF(*(f"{column}_{suffix}" for column in columns or df.columns))

    nodes = bounding_boxes.drop("cell", "crowd")
    columns = ("group", "node", "corner", "least", "most", "sets")
    minima = F.zip_with("corner_a", "corner_b", lambda a, b: F.least(a, b))
    max_overlap = F.least(total(minima), "most_a", "most_b")
    weighted_nodes = [
        F.expr(
            f"struct(sets_{node} * (most_{node} + {_DOCUMENT_WEIGHT}) weight, {node} node)"
        )
        for node in "ab"
    ]
    lighter = F.least(*weighted_nodes)
    heavier = F.greatest(*weighted_nodes)
    return (
        cell_pairs.join(add_suffix(groups, "a"), "cell_a")
        .join(add_suffix(groups, "b"), "cell_b")
        .filter("(crowd_a = crowd_b) IS NOT TRUE")
        .join(add_suffix(nodes, "a", *columns), "group_a")
        .join(add_suffix(nodes, "b", *columns), "group_b")
        .withColumnsRenamed({"node_a": "a", "node_b": "b"})
        .filter("cell_a < cell_b OR a < b OR (a = b AND sets_a > 1)")
        .filter(
            rtree.meets_jaccard_threshold(
                max_overlap, F.col("least_a"), F.col("least_b"), ratio
            )
        )
        .select(heavier["node"], lighter["node"], lighter["weight"])
        .toDF("a", "b", "weight")
    )


def _find_skewed_cells(
    points: DataFrame, cell_pairs: DataFrame, node_shingles: int
) -> DataFrame:
    """Return each skewed ``cell`` and its ``hub``, the heaviest cell it is paired with."""
    # A cell that fills at most half a node causes no skew, whatever it is paired with.
    heavy_cells = points.groupBy(F.col("cell").alias("hub")).agg(
        _total_weight().alias("weight")
    )
    heavy_cells = broadcast_if_small(
        checkpointed(heavy_cells.filter(2 * F.col("weight") > node_shingles))
    )
    symmetric_pairs = cell_pairs.union(
        cell_pairs.filter("cell_a < cell_b").select("cell_b", "cell_a")
    )
    return (
        symmetric_pairs.toDF("cell", "hub")
        .join(heavy_cells, "hub")
        .groupBy("cell")
        .agg(
            F.max_by("hub", F.struct("weight", "hub")).alias("hub"),
            F.sum(F.ceil(F.col("weight") / node_shingles)).alias("nodes"),
        )
        .filter(F.col("nodes") > _SKEW_THRESHOLD_NODES)
        .drop("nodes")
    )


def _forest_to_edges(forest: DataFrame) -> DataFrame:
    return forest.filter("representative <> root").selectExpr(
        "representative AS a", "root AS b"
    )


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity index over a corpus, which returns matches as pairs or connected components.

    ``members`` holds each row's ``doc_id``, ``n_shingles``, ``representative`` (the smallest id
    with an identical set) and ``copies`` (the number of rows with that set). ``points`` holds the
    sets that may have a match.
    """

    rule: SimilarityConfig
    node_shingles: int
    docs: DataFrame
    members: DataFrame
    points: DataFrame
    cell_pairs: DataFrame

    def _seats(self, clusters: DataFrame | None = None) -> DataFrame:
        """Assign sets to tiles, each comparing a node with itself or with nodes outside its cluster.

        Small candidate nodes share a ``tile``, to avoid shuffling a full node once for each of them.
        """
        if clusters is None:
            points = self.points.withColumn("crowd", F.lit(None).cast("bigint"))
        else:
            points = self.points.join(broadcast_if_small(clusters), "doc_id", "left")
        points = _assign_nodes(points, self.node_shingles)
        pair_nodes = F.explode(F.array_distinct(F.array("a", "b")))
        is_cross_node = F.col("a") != F.col("b")
        running_weight = F.sum("weight").over(
            Window.partitionBy("a", is_cross_node).orderBy("b")
        )
        bucket = F.when(
            is_cross_node,
            F.floor(2 * (running_weight - F.col("weight")) / self.node_shingles),
        )
        return (
            _find_node_pairs(points, self.cell_pairs, self.rule.ratio)
            .withColumn("tile", F.concat_ws(" ", "a", bucket))
            .select("tile", "a", pair_nodes.alias("node"))
            .distinct()
            .join(points.select("node", "doc_id"), "node")
            .selectExpr("tile", "node = a AS on_left", "doc_id")
        )

    def _verified(
        self, assignments: DataFrame, build_output: Callable[..., dict], schema: str
    ) -> DataFrame:
        config = self.rule
        ratio = self.rule.ratio
        assignments = checkpointed(assignments.distinct())

        def verify_tile(tile: pa.Table) -> pa.Table:
            sets = [config.shingles(text) for text in extract_texts(tile)]
            on_left = tile["on_left"].to_numpy(zero_copy_only=False)
            left, right = np.flatnonzero(on_left), np.flatnonzero(~on_left)
            left_sets = [sets[i] for i in left]
            right_sets = [sets[i] for i in right]
            if not right_sets:
                right, right_sets = left, left_sets
            a, b, jaccard = rtree.find_similar_sets(left_sets, right_sets, ratio)
            return pa.table(build_output(tile, left[a], right[b], jaccard))

        texts = prefilter_by_keys(
            self.docs, assignments.select("doc_id")
        ).dropDuplicates(["doc_id"])
        tiles = repartition_for_fanout(assignments.join(texts, "doc_id"), "tile")
        return tiles.groupBy("tile").applyInArrow(verify_tile, schema)

    def _forest(self, assignments: DataFrame, count_links: bool = False) -> DataFrame:
        if count_links:
            copies = self.members.filter("doc_id = representative").select(
                "doc_id", "copies"
            )
            assignments = assignments.join(copies.distinct(), "doc_id")
        else:
            assignments = assignments.withColumn("copies", F.lit(1))
        schema = "representative bigint, root bigint, links bigint"
        return checkpointed(self._verified(assignments, _build_spanning_forest, schema))

    def _crowds(self) -> DataFrame | None:
        """Return ``(doc_id, crowd)`` for the sets in large clusters connected by verified matches.

        Each node of a skewed cell is joined with itself and with a few sets sampled from the cell's
        hub, so its texts are shuffled only once. The node-pair join finds any matches this misses.
        Returns None if no cell is skewed.
        """
        skewed_cells = checkpointed(
            _find_skewed_cells(self.points, self.cell_pairs, self.node_shingles)
        )
        if skewed_cells.isEmpty():
            return None
        points = self.points.select("cell", "doc_id", "size", F.lit(0).alias("crowd"))
        hub_points = points.join(
            broadcast_if_small(skewed_cells.selectExpr("hub AS cell")), "cell", "semi"
        )
        hub_samples = top_per_group(
            hub_points, ["cell"], [F.xxhash64("doc_id", "cell")], _REPRESENTATIVES
        )
        assigned = _assign_nodes(points.join(skewed_cells, "cell"), self.node_shingles)
        node_samples = (
            assigned.selectExpr("hub AS cell", "node")
            .distinct()
            .join(hub_samples, "cell")
        )
        tile_exprs = ["string(node) AS tile", "true AS on_left", "doc_id"]
        forest = self._forest(
            assigned.selectExpr(*tile_exprs).union(node_samples.selectExpr(*tile_exprs))
        )
        clusters = checkpointed(
            connected_components(_forest_to_edges(forest)).toDF("doc_id", "crowd")
        )
        # Small clusters would only fragment the nodes, and their matches are found again anyway.
        weights = (
            clusters.join(points.drop("crowd"), "doc_id")
            .groupBy("crowd")
            .agg(_total_weight())
        )
        weighted = salted_left_join(
            clusters, weights.toDF("crowd", "weight"), "crowd", spread_by="doc_id"
        )
        large_clusters = weighted.filter(2 * F.col("weight") > self.node_shingles)
        return checkpointed(large_clusters.select("doc_id", "crowd"))

    def pairs(self) -> DataFrame:
        """Return ``(a, b, jaccard)`` for every matching pair of representatives, with ``a < b``.

        A near-duplicate cluster has quadratically many pairs; ``components`` avoids building them.
        """

        def build_pairs(
            tile: pa.Table, a: np.ndarray, b: np.ndarray, jaccard: np.ndarray
        ) -> dict:
            pair_ids = tile["doc_id"].to_numpy()[np.stack([a, b])]
            return {
                "a": pair_ids.min(axis=0),
                "b": pair_ids.max(axis=0),
                "jaccard": jaccard,
            }

        return self._verified(
            self._seats(), build_pairs, "a bigint, b bigint, jaccard double"
        )

    def components(self, count_links: bool = False) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest reachable id).

        ``count_links`` adds ``n_links``, the number of other rows a row matches, including those
        with an identical set. This requires comparing all pairs in a near-duplicate cluster, which
        computing only the components avoids.
        """
        clusters = None if count_links else self._crowds()
        forest = self._forest(self._seats(clusters), count_links)
        edges = (
            _forest_to_edges(forest)
            if clusters is None
            else _forest_to_edges(forest).union(clusters)
        )
        labelled = checkpointed(connected_components(edges.filter("a <> b").distinct()))
        min_ids = labelled.groupBy("component").agg(F.min("node").alias("smallest"))
        linked = salted_left_join(labelled, min_ids, "component", spread_by="node")
        linked = linked.selectExpr("node AS representative", "smallest")
        count_columns = []
        if count_links:
            linked = linked.join(
                forest.groupBy("representative").sum("links"), "representative"
            )
            count_columns = [
                (F.zeroifnull("sum(links)") + F.col("copies") - 1).alias("n_links")
            ]
        component_id = F.coalesce("smallest", "representative").alias("component_id")
        joined = self.members.join(checkpointed(linked), "representative", "left")
        return joined.select("doc_id", "n_shingles", component_id, *count_columns)


def _build_spanning_forest(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, _: np.ndarray
) -> dict:
    """Return the component ``root`` and the link count of each matched set in a tile."""
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root = np.arange(len(ids))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    matched = np.flatnonzero(links)
    return {
        "representative": ids[matched],
        "root": ids[root[matched]],
        "links": links[matched].astype(np.int64),
    }


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    node_shingles: int = NODE_SHINGLES,
) -> JaccardJoin:
    """Index ``docs`` for an exact similarity self-join. The texts are scanned three times.

    Whole texts are compared, and the threshold is inclusive. A null or blank text has an empty set
    and matches nothing. Repeated rows count as ordinary duplicates; different texts must have
    different ids. A row with a null id is linked only through a duplicate that has an id. Empty
    input produces no rows, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    summaries = checkpointed(_summarise_shingle_sets(docs, config))
    non_empty = summaries.filter("size > 0")
    duplicate_sets = checkpointed(
        non_empty.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    members = checkpointed(
        summaries.join(duplicate_sets, "digest", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("first", "doc_id").alias("representative"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
        )
    )
    sets = exclude_documents(non_empty, members.filter("doc_id <> representative"))
    points = checkpointed(_build_point_index(sets.filter(F.isnotnull("doc_id"))))
    cell_pairs = checkpointed(_find_cell_pairs(points))
    return JaccardJoin(config, node_shingles, docs, members, points, cell_pairs)
