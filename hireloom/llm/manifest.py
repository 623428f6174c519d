"""Merkle tree manifests for datasets, with an inclusion proof for each row.

Each row is a leaf. Within a group, leaves are sorted by ID and hashed pairwise, level by level, up
to the group's subroot. Subroots are combined the same way into the root. Every node is stored as a
row referencing its parent. A recursive query walks up from each leaf, collecting sibling hashes and
combining them with the row's current hash. The result equals the root hash if nothing changed.

Each recursive step shuffles all proofs, so a step covers several tree levels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.expressions import with_pushdown_barrier
from hireloom.llm.expressions import indices
from hireloom.operators.joins import salted_left_join
from hireloom.operators.keyed import union_all
from hireloom.operators.ordering import with_global_rank
from hireloom.sources.schemas import Table
from hireloom.sources.scratch import checkpointed
from hireloom.sources.tables import conform_to_schema

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS_PER_STEP = 8

# ``before`` holds a left sibling's hash and ``after`` a right sibling's; the other is empty.
# ``landing`` is the ancestor where this node's proof step ends. The root has no landing or parent.
MANIFEST = Table(
    "manifest",
    "node bigint, parent bigint, hash binary, before binary, after binary, landing bigint, "
    "last_leaf bigint, is_subroot boolean, doc_id bigint",
    key=("node",),
)

# A node ID encodes its first leaf and level. Levels above the subroots start at _MAX_LEVELS // 2.
_MAX_LEVELS = 128
_LEAVES_PER_LANE = 1_024

_PROOF_STEP_SQL = """
    step.landing AS node,
    coalesce(below.subroot, step.subroot) AS subroot,
    concat(below.siblings, step.siblings) AS siblings,
    aggregate(
        step.links,
        lower(hex(below.folded)),
        (folded, link) -> sha2(lower(hex(link.before)) || folded || lower(hex(link.after)), 256),
        folded -> unhex(folded)
    ) AS folded
"""

# Without LIMIT ALL, Spark caps a recursive CTE at one million rows.
_PROOF_PATH_SQL = f"""
WITH RECURSIVE climb AS (
    SELECT below.doc_id, below.leaf, below.lane, {_PROOF_STEP_SQL}
    FROM {{claims}} below JOIN {{first_steps}} step ON below.node = step.node
    UNION ALL
    SELECT below.doc_id, below.leaf, below.lane, {_PROOF_STEP_SQL}
    FROM climb below JOIN {{later_steps}} step ON below.node = step.node AND below.lane = step.lane
    WHERE below.node <> {{root}}
)
SELECT * FROM climb LIMIT ALL
"""


def leaf_hash(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash the fields with SHA-256, encoding each as '<UTF-8 length>:<text>', or '-' if null."""
    texts = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
        for t in texts
    ]
    return F.unhex(F.sha2(F.concat(*length_prefixed), 256))


def _to_hex(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def _first_leaf_index(node: Column) -> Column:
    return F.call_function("div", node, F.lit(_MAX_LEVELS))


def _is_leaf() -> Column:
    return F.col("node") % _MAX_LEVELS == 0


def _append_parent_level(levels: Column, level: Column) -> Column:
    children = F.element_at(levels, -1)

    def build_parent(index: Column) -> Column:
        left = children[index]
        right = F.get(children, index + 1)
        pair = F.concat(left["hash"], F.coalesce(right["hash"], F.lit(b"")))
        return F.struct(
            (_first_leaf_index(left["node"]) * _MAX_LEVELS + level).alias("node"),
            F.unhex(F.sha2(_to_hex(pair), 256)).alias("hash"),
            F.coalesce(right["last_leaf"], left["last_leaf"]).alias("last_leaf"),
            F.lit(False).alias("is_subroot"),
            F.lit(None).cast("bigint").alias("doc_id"),
        )

    return F.concat(
        levels, F.array(F.transform(indices(F.size(children), 2), build_parent))
    )


def _build_node_rows(blocks: DataFrame) -> DataFrame:
    """Explode each block's ``levels`` into one row per node, excluding the block's root."""
    levels = F.col("levels")

    def link_level(level: Column, depth: Column) -> Column:
        def link_node(node: Column, index: Column) -> Column:
            is_right = index % 2 == 1
            sibling = F.get(level, index.bitwiseXOR(1))["hash"]
            return F.struct(
                node.alias("own"),
                levels[depth + 1][F.shiftright(index, 1)]["node"].alias("parent"),
                F.coalesce(F.when(is_right, sibling), F.lit(b"")).alias("before"),
                F.coalesce(F.when(~is_right, sibling), F.lit(b"")).alias("after"),
            )

        return F.transform(level, link_node)

    links = F.flatten(F.transform(F.slice(levels, 1, F.size(levels) - 1), link_level))
    blocks_with_root = blocks.withColumn("landing", F.element_at(levels, -1)[0]["node"])
    return conform_to_schema(
        blocks_with_root.select("landing", F.inline(links)).select("*", "own.*"),
        MANIFEST,
    )


def _build_trees(
    nodes: DataFrame, level: int, levels_per_step: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build Merkle trees over ``nodes`` and return their non-root rows and roots (``top``).

    Each input row has a node (``top``), its ``position``, its ``tree`` and that tree's ``width``.
    Each shuffle builds ``levels_per_step`` levels, so block size is bounded for any tree size.
    """
    node_dfs = []
    root_dfs = [nodes.filter("width = 1")]
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    while max_width > 1:
        remaining_levels = F.length(F.bin(F.col("width") - 1))
        level_numbers = F.sequence(
            F.lit(level + 1), level + F.least(remaining_levels, F.lit(levels_per_step))
        )
        blocks = checkpointed(
            nodes.filter("width > 1")
            .groupBy(
                "tree",
                "width",
                F.shiftright("position", levels_per_step).alias("position"),
            )
            .agg(F.array(F.sort_array(F.collect_list("top"))).alias("levels"))
            .withColumn(
                "levels", F.aggregate(level_numbers, "levels", _append_parent_level)
            )
        )
        nodes = blocks.select(
            "tree",
            "position",
            (F.shiftright(F.col("width") - 1, levels_per_step) + 1).alias("width"),
            F.element_at("levels", -1)[0].alias("top"),
        )
        node_dfs.append(_build_node_rows(blocks))
        root_dfs.append(nodes.filter("width = 1"))
        level = level + levels_per_step
        max_width = ((max_width - 1) >> levels_per_step) + 1
    return node_dfs, union_all(root_dfs).select("top")


def build_manifest(
    docs: DataFrame,
    group_col: str = "lang",
    fields: Sequence[str] = LEAF_FIELDS,
    levels_per_step: int = LEVELS_PER_STEP,
) -> DataFrame:
    """Build a Merkle tree over ``docs`` as ``MANIFEST`` rows, shuffling hashes instead of text.

    A parent's hash is the SHA-256 of its children's hex hashes, even if it has only one child. A
    single leaf is its own subroot, and a single subroot is the root. Groups are sorted bytewise.

    Null groups and IDs sort first, and null and empty fields hash differently. Ties on ID are
    broken by hash, and each duplicate row gets its own leaf. Texts are never truncated. Empty
    input produces no nodes. Other columns are ignored.
    """
    hashed = docs.select(
        F.coalesce(
            F.concat(F.lit(":"), F.col(group_col).cast("string")), F.lit("")
        ).alias("tree"),
        F.col("doc_id").cast("bigint"),
        leaf_hash(fields).alias("hash"),
    )
    ranked = with_global_rank(checkpointed(hashed), ["tree", "doc_id", "hash"])
    tree_sizes = ranked.groupBy("tree").agg(
        F.min("rank").alias("first"), F.count("*").alias("width")
    )
    leaves = salted_left_join(ranked, tree_sizes, "tree", "rank").selectExpr(
        "tree",
        "rank - first AS position",
        "width",
        f"struct(rank * {_MAX_LEVELS} node, hash, rank last_leaf, false is_subroot, doc_id) AS top",
    )
    lower_dfs, subroots = _build_trees(leaves, 0, levels_per_step)

    subroots = with_global_rank(subroots, ["top.node"])
    subroot_nodes = subroots.select(
        F.lit("").alias("tree"),
        (F.col("rank") - 1).alias("position"),
        F.lit(subroots.count()).cast("bigint").alias("width"),
        F.col("top").withField("is_subroot", F.lit(True)).alias("top"),
    )
    upper_dfs, root = _build_trees(subroot_nodes, _MAX_LEVELS // 2, levels_per_step)
    root = root.selectExpr(
        "top.*", "NULL parent", "X'' before", "X'' after", "NULL landing"
    )
    return checkpointed(
        union_all([*lower_dfs, *upper_dfs, conform_to_schema(root, MANIFEST)])
    )


def _build_proof_steps(manifest: DataFrame) -> DataFrame:
    """Return the ``links`` from each proof step's start node to its ``landing`` ancestor."""
    nodes = F.col("nodes")
    empty_links = F.array().cast("array<struct<before: binary, after: binary>>")

    def extend_path(path: Column, node: Column) -> Column:
        link = F.struct(node["before"].alias("before"), node["after"].alias("after"))
        extended_links = F.array_append(path["links"], link).alias("links")
        is_next = node["node"] == path["at"]
        return F.when(
            is_next, F.struct(node["parent"].alias("at"), extended_links)
        ).otherwise(path)

    def build_step(start: Column) -> Column:
        path = F.struct(start["node"].alias("at"), empty_links.alias("links"))
        links = F.aggregate(F.concat(F.array(start), "inner"), path, extend_path)[
            "links"
        ]
        return F.struct(start.alias("start"), links.alias("links"))

    def is_inner(node: Column) -> Column:
        return ~node["is_subroot"] & (node["level"] > nodes[0]["level"])

    def append_sibling(siblings: Column, link: Column) -> Column:
        return F.concat(siblings, link["before"], link["after"])

    node_cols = ["node", "parent", "before", "after", "last_leaf", "is_subroot"]
    subroot = F.when(F.col("is_subroot"), F.col("hash")).alias("subroot")
    sortable_node = F.struct(
        (F.col("node") % _MAX_LEVELS).alias("level"), *node_cols, subroot
    )
    start_nodes = F.filter(nodes, lambda node: ~is_inner(node))
    steps = (
        manifest.filter(F.isnotnull("parent"))
        .groupBy("landing")
        .agg(F.sort_array(F.collect_list(sortable_node)).alias("nodes"))
        .withColumn("inner", with_pushdown_barrier(F.filter(nodes, is_inner)))
        .select("landing", F.inline(F.transform(start_nodes, build_step)))
        .select("start.node", "landing", "start.last_leaf", "start.subroot", "links")
    )
    # A single-row manifest has no links, so its leaf maps to itself.
    root_leaf = manifest.filter(F.isnull("parent") & _is_leaf())
    steps = steps.union(
        root_leaf.select("node", "node", "last_leaf", "hash", empty_links)
    )
    return steps.withColumn(
        "siblings", F.aggregate("links", F.lit(b""), append_sibling)
    )


def _recompute_leaf_hashes(
    manifest: DataFrame, docs: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return each manifest leaf with the current hash of its row in ``docs`` as ``folded``."""
    current_hashes = checkpointed(
        docs.select(F.col("doc_id").cast("bigint"), leaf_hash(fields).alias("leaf"))
    )
    unchanged = current_hashes.select(
        "leaf", F.lit(True).alias("is_unchanged")
    ).distinct()
    hash_by_id = current_hashes.groupBy("doc_id").agg(F.min("leaf").alias("changed"))
    leaves = manifest.filter(_is_leaf()).select(
        "node", "doc_id", F.col("hash").alias("leaf")
    )
    joined = salted_left_join(
        salted_left_join(leaves, unchanged, "leaf", "node"),
        hash_by_id,
        "doc_id",
        "node",
    )
    return joined.selectExpr(
        "node", "doc_id", "leaf", "if(is_unchanged, leaf, changed) AS folded"
    )


def get_root_hash(manifest: DataFrame) -> str | None:
    """Return the hex root hash to publish with the dataset, or None for an empty manifest."""
    return manifest.filter(F.isnull("parent")).agg(_to_hex(F.max("hash"))).first()[0]


def verify_rows(
    manifest: DataFrame,
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    trusted_root: str | None = None,
) -> DataFrame:
    """Verify ``docs`` against a manifest, returning one row per leaf.

    ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` (sibling hashes from leaf to root) come
    from the manifest. ``folded_root`` is the root recomputed from the current row and its proof,
    and ``verified`` is true if it equals ``root``. Hashes are hex-encoded. Anyone who can tamper
    with the rows may also be able to rebuild the manifest, so pass an independently published
    ``trusted_root`` to override the manifest's root.

    A deleted row has a null ``folded_root`` and fails verification. For duplicate IDs, a leaf is
    compared with the row that has the same hash, falling back to the smallest hash. Null IDs match
    by hash only. An empty manifest returns no rows, and other columns are ignored.
    """
    root_node, root = (
        manifest.filter(F.isnull("parent")).agg(F.max("node"), F.max("hash")).first()
    )
    steps = checkpointed(_build_proof_steps(manifest))

    # Nodes near the root cover many leaves, so salt the join key with ``lane`` to avoid skew.
    num_salts = 4 * int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first_bucket, last_bucket = (
        F.floor(leaf / _LEAVES_PER_LANE)
        for leaf in (_first_leaf_index(F.col("node")), F.col("last_leaf"))
    )
    salts = F.transform(
        F.sequence(first_bucket, F.least(last_bucket, first_bucket + num_salts - 1)),
        lambda n: n % num_salts,
    )
    leaves = _recompute_leaf_hashes(manifest, docs, fields).withColumns(
        {
            "lane": first_bucket % num_salts,
            "subroot": F.lit(None).cast("binary"),
            "siblings": F.lit(b""),
        }
    )
    proof_paths = manifest.sparkSession.sql(
        _PROOF_PATH_SQL,
        claims=leaves,
        first_steps=steps.filter(_is_leaf()),
        later_steps=checkpointed(
            steps.filter(~_is_leaf()).withColumn("lane", F.explode(salts))
        ),
        root=root_node or 0,
    )
    root = F.lit(root if trusted_root is None else bytes.fromhex(trusted_root)).cast(
        "binary"
    )
    return proof_paths.filter(F.col("node") == F.lit(root_node)).select(
        "doc_id",
        _to_hex("leaf").alias("leaf"),
        _to_hex(F.coalesce("subroot", root)).alias("subroot"),
        _to_hex(root).alias("root"),
        F.regexp_extract_all(_to_hex("siblings"), F.lit(".{64}"), 0).alias("proof"),
        _to_hex("folded").alias("folded_root"),
        F.col("folded").eqNullSafe(root).alias("verified"),
    )


def find_unlisted_rows(
    manifest: DataFrame, docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for new or changed rows whose hash is not in the manifest."""
    manifest_hashes = (
        manifest.filter(_is_leaf()).select(_to_hex("hash").alias("leaf")).distinct()
    )
    current_hashes = docs.select("doc_id", _to_hex(leaf_hash(fields)).alias("leaf"))
    return current_hashes.join(manifest_hashes, "leaf", "left_anti").select(
        "doc_id", "leaf"
    )
