"""Finding benchmark items inside documents, with built-in functions only.

1. Each item gets a window size that fits its length. Every window of that size in the item gets a
   64-bit SimHash. Documents get one at regular steps, which are so short that any copy of the item
   covers a whole window.
2. Fingerprints are cut into four blocks. Two that differ in at most ``radius`` bits differ in at
   most ``radius // 4`` bits of some block, so an index of those block variants finds every such
   pair by an equi-join (multi-index hashing: Norouzi, Punjani and Fleet, 2012).
3. A pair says where the item would lie in the document. That passage is compared with the item
   exactly, by weighted word shingles.

The corpus is fingerprinted once, whatever the benchmark. Its index is broadcast, so only candidate
passages are shuffled. For a large benchmark the documents' blocks are varied instead, which shrinks
the index, and one that is still too large is joined in partitions.
"""

import logging
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.expressions import constant, with_pushdown_barrier
from hireloom.llm.expressions import indices, or_empty
from hireloom.sources.scratch import checkpointed

log = logging.getLogger(__name__)

MAX_INDEX_ROWS = 4_000_000
MAX_WINDOW_WORDS = 31

_BLOCKS, _BLOCK_BITS = 4, 16

# Window sizes in words, each with the step at which documents are cut into such windows. Beyond
# these, each size is half as large again as the one before, and has the last step.
_STRIDE_BY_WINDOW_SIZE = {
    1: 1,
    2: 1,
    3: 1,
    5: 2,
    7: 3,
    11: 3,
    15: 4,
    19: 5,
    25: 6,
    31: 6,
}

_SHORT_WORD_BYTES = 3

# The scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and the Han ideographs.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3000-\u31FF\u3400-\u9FFF\uF900-\uFAFF"
    r"\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
)
_WORD_PATTERN = rf"(?:[a-z0-9]++|[\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]])++|[\p{{L}}\p{{N}}\p{{M}}]"


def _extract_words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(or_empty(text)), F.lit(_WORD_PATTERN), 0)


def _hash_word_features(words: str) -> Column:
    """A hash per word. Short words are in every text, so they are tied to the word before."""
    return F.transform(
        words,
        lambda word, at: F.when(
            F.octet_length(word) > _SHORT_WORD_BYTES, F.xxhash64(word)
        ).otherwise(F.xxhash64(word, F.get(words, at - 1))),
    )


def _build_shingles(words: str, shingle_words: int) -> Column:
    """The distinct shingles, which are as long as the item if that is shorter than one."""
    width = F.least("item_words", F.lit(shingle_words))
    starts = indices(F.size(words) - width + 1)
    shingles = F.transform(
        starts, lambda at: F.concat_ws(" ", F.slice(words, at + 1, width))
    )
    return F.array_distinct(shingles)


def _get_window_strides(longest: int) -> dict[int, int]:
    """The window sizes up to ``longest`` words, with their steps. All sizes are odd."""
    steps = dict(_STRIDE_BY_WINDOW_SIZE)
    while (last := max(steps)) < longest:
        steps[last * 3 // 2 | 1] = steps[last]
    return {size: step for size, step in steps.items() if size <= longest}


def with_simhash(
    windows: DataFrame,
    opening: str = "features[start]",
    longest: int = MAX_WINDOW_WORDS,
) -> DataFrame:
    """Add the ``fingerprint`` of the ``window`` hashes from ``start`` in ``features``.

    Each bit is set if most of the hashes have it. All 64 bits are counted at once by full adders:
    31 votes give 15 carries, those 7, those 3, and those the one carry that means 16 or more. The
    seats that a smaller window leaves empty vote for and against in turn, and a tie is against.
    ``opening`` is the first hash, and there are seats for a window of ``longest`` words.
    """
    kept = windows.columns
    votes = [opening] + [
        f"IF({seat} < window, coalesce(get(features, start + {seat}), 0), {-(seat % 2)}L)"
        for seat in range(1, 2 ** max(longest, 3).bit_length() - 1)
    ]
    while len(votes) > 1:
        carries = []
        while len(votes) > 1:
            a, b, c, *votes = votes
            votes.append(f"({a} ^ {b} ^ {c})")
            carries.append(f"({a} & {b}) | (({a} ^ {b}) & {c}) AS carry_{len(carries)}")
        windows = windows.selectExpr(*kept, *carries)
        votes = [f"carry_{number}" for number in range(len(carries))]
    return windows.withColumnRenamed(votes[0], "fingerprint")


def _fingerprint_windows(windows: DataFrame, sizes: list[int]) -> DataFrame:
    """A window's first word is hashed alone, so that nothing outside the window counts."""
    opened = windows.withColumn("opening", F.xxhash64(F.get("words", "start")))
    return with_simhash(opened, "opening", max(sizes, default=1))


def _explode_block_keys() -> Column:
    """A row per block of the fingerprint, keyed by window size, block number and block value."""
    keys = [
        F.shiftleft(
            (F.col("window") * _BLOCKS + block).cast("bigint"), _BLOCK_BITS
        ).bitwiseOR(
            F.shiftright("fingerprint", block * _BLOCK_BITS).bitwiseAND(
                (1 << _BLOCK_BITS) - 1
            )
        )
        for block in range(_BLOCKS)
    ]
    return F.explode(F.array(*keys))


def _build_flip_masks(radius: int) -> list[int]:
    bits = [1 << bit for bit in range(_BLOCK_BITS)]
    sizes = range(radius // _BLOCKS + 1)
    return [
        reduce(or_, flipped, 0)
        for size in sizes
        for flipped in combinations(bits, size)
    ]


def _with_key_variants(keyed: DataFrame, radius: int) -> DataFrame:
    flipped = keyed.withColumn(
        "flips", F.explode(constant(_build_flip_masks(radius), "array<bigint>"))
    )
    return flipped.withColumn("key", F.col("key").bitwiseXOR(F.col("flips"))).drop(
        "flips"
    )


def join_by_hamming_distance(
    windows: DataFrame,
    indexed: DataFrame,
    radius: int,
    compact: bool = False,
    broadcast: bool = True,
) -> DataFrame:
    """Join rows of equal ``window`` whose ``fingerprint`` differ in few bits, their ``distance``.

    Every pair within ``radius`` is returned, up to once per block, and so are pairs within twice
    that distance that happen to meet. To ``broadcast`` the index, the caller must bound it. A
    ``compact`` index holds only the blocks and is probed with their variants; the pairs are equal.
    """
    probes, index = (
        rows.withColumn("key", _explode_block_keys()) for rows in (windows, indexed)
    )
    if compact:
        probes = _with_key_variants(probes, radius)
    else:
        index = _with_key_variants(index, radius)
    index = index.withColumnRenamed("fingerprint", "indexed_fingerprint").drop("window")
    distance = F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("indexed_fingerprint"))
    )
    met = probes.join(
        F.broadcast(index) if broadcast else index.hint("shuffle_hash"), "key"
    )
    return met.filter(distance <= 2 * radius).withColumn("distance", distance)


def _with_words(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(
        "item_id", with_pushdown_barrier(_extract_words("text")).alias("words")
    )
    return items.withColumn("item_words", F.size("words")).distinct()


def find_unsearchable_items(benchmark: DataFrame) -> DataFrame:
    """The ``item_id`` of each item that has no letter or digit, and so can be found nowhere."""
    return _with_words(benchmark).filter("item_words = 0").select("item_id")


def _prepare_items(benchmark: DataFrame, longest: int) -> DataFrame:
    """The distinct items, each with the largest window that fits it; null if it has no word."""
    length = F.col("item_words")
    steps = _get_window_strides(longest)
    fitting = F.array(
        *(F.when(length >= size + step - 1, size) for size, step in steps.items())
    )
    return (
        _with_words(benchmark)
        .withColumns(
            {"item": F.xxhash64("item_id", "words"), "window": F.array_max(fitting)}
        )
        .withColumn("n_windows", length - F.col("window") + 1)
    )


def _build_item_windows(items: DataFrame, sizes: list[int]) -> DataFrame:
    """A row per window of each item, with the ``offset`` at which it starts there."""
    windows = items.withColumn("features", _hash_word_features("words")).withColumn(
        "start", F.explode(indices(F.col("n_windows")))
    )
    return _fingerprint_windows(windows, sizes).selectExpr(
        "item", "item_words", "start AS offset", "window", "fingerprint"
    )


def _build_document_windows(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """A row per window of each size, with its ``start`` and the document's ``words``."""
    shapes = constant(
        [{"window": size, "step": _get_window_strides(size)[size]} for size in sizes],
        "array<struct<window: int, step: int>>",
    )
    starts = indices(F.size("words") - F.col("window") + 1, F.col("step"))
    windows = (
        docs.select("doc_id", _extract_words("text").alias("words"))
        .withColumn("features", _hash_word_features("words"))
        .select("*", F.inline(shapes))
        .withColumn("start", F.explode(starts))
    )
    return _fingerprint_windows(windows, sizes).drop("features", "step", "opening")


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, radius: int, max_rows: int
) -> DataFrame:
    """Where items may lie: as many words as the item has, with a margin for inserted ones."""
    n_windows, sizes = items.agg(F.sum("n_windows"), F.collect_set("window")).first()
    blocks = (n_windows or 0) * _BLOCKS
    indexed = checkpointed(_build_item_windows(items, sizes))
    windows = _build_document_windows(docs, sorted(sizes))
    is_broadcast = blocks <= max_rows
    if is_broadcast:
        # Stored variants pay only while the index is small enough for the processor's cache.
        compact = 4 * blocks * len(_build_flip_masks(radius)) > max_rows
        pairs = join_by_hamming_distance(windows, indexed, radius, compact)
    else:
        pairs = join_by_hamming_distance(
            windows.drop("words"), indexed, radius, broadcast=False
        )
    pairs = pairs.withColumns(
        {
            "position": F.expr("start - offset"),
            "support": 2 * radius + 1 - F.col("distance"),
        }
    )
    if not is_broadcast:
        # Only fingerprints were shuffled, so the candidates fetch their words now.
        places = pairs.groupBy("doc_id", "item", "item_words", "position").agg(
            F.sum("support").alias("support")
        )
        texts = docs.select(
            F.col("doc_id").alias("holder"), _extract_words("text").alias("words")
        )
        pairs = places.join(texts, F.expr("doc_id <=> holder"))
    position = F.col("position")
    margin = F.shiftright("item_words", 2)
    first = F.greatest(position - margin, F.lit(0))
    passage = F.slice(
        "words", first + 1, position + F.col("item_words") + margin - first
    )
    return pairs.groupBy(
        "doc_id", "item", "item_words", "position", passage.alias("words")
    ).agg(
        F.sum("support").alias("support"),
        F.max(F.xxhash64(F.get("words", position))).alias("first_word"),
    )


def _compute_shingle_weights(items: DataFrame, width: int) -> DataFrame:
    """Each item's shingles with their share of its weight. Wording common to items weighs less."""
    shingles = items.withColumn(
        "shingle", F.explode(_build_shingles("words", width))
    ).select(
        "item", "item_id", "shingle", F.xxhash64(F.get("words", 0)).alias("opening")
    )
    # Whole numbers keep sums exact, whatever their order.
    weight = F.ceil(1_000_000 / F.count("*")).alias("weight")
    weighted = shingles.join(shingles.groupBy("shingle").agg(weight), "shingle")
    return weighted.join(
        weighted.groupBy("item").agg(F.sum("weight").alias("item_weight")), "item"
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    max_index_rows: int = MAX_INDEX_ROWS,
    max_window_words: int = MAX_WINDOW_WORDS,
) -> DataFrame:
    """``(doc_id, item_id, similarity, position)`` for each item that a document holds.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits in lower case,
    and in scripts without spaces each character is one. ``similarity`` is the share of the item's
    shingle weight in the best item-sized passage, where a shingle weighs one over the number of
    items that have it. An item with too few words is one shingle. ``position`` counts the words
    before the passage, the first one on a tie. Word-for-word copies are always found; edited ones
    are if a window's fingerprint stays near. Windows follow an item's length up to
    ``max_window_words``, and several cover a longer item. Each size in use costs time per word.

    Texts of any length are searched whole. Null and empty ones match nothing, and neither do the
    ``unsearchable_items``, which are counted in the log. Repeated rows count once, an empty table
    gives no rows, and other columns are ignored. An index beyond ``max_index_rows`` isn't
    broadcast, and the texts are then read a second time to verify the candidates. The result is the
    same.
    """
    if max_window_words < 1:
        raise ValueError("a window needs room for a word")
    items = checkpointed(_prepare_items(benchmark, max_window_words))
    if wordless := items.filter("item_words = 0").count():
        log.warning(
            "%d benchmark items have no letter or digit and aren't searched for",
            wordless,
        )
    items = items.filter("item_words > 0")
    passages = _find_candidate_passages(docs, items, radius, max_index_rows)
    # Windows that are a word off are near too, so several passages may hold the same copy.
    best = F.min(
        F.struct(-F.col("similarity"), "is_shifted", -F.col("support"), "position")
    )
    position = F.greatest(best["position"], F.lit(0)).alias("position")
    return (
        passages.withColumn(
            "shingle", F.explode(_build_shingles("words", shingle_words))
        )
        .join(_compute_shingle_weights(items, shingle_words), ["item", "shingle"])
        .withColumn("is_shifted", F.col("first_word") != F.col("opening"))
        .groupBy("doc_id", "item", "item_id", "position", "is_shifted", "support")
        .agg((F.sum("weight") / F.max("item_weight")).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"), position)
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Per document: ``contaminated``, the ``n_items`` it holds and their best ``similarity``."""
    found = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return (
        docs.select("doc_id")
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            "n_items",
            "similarity",
        )
        .fillna(0, ["n_items", "similarity"])
    )
