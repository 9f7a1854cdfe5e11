"""Build a Merkle manifest of a corpus: a single root hash, plus an inclusion proof for each document.

Every document is a leaf. Within a group, such as a language, leaves are sorted by id and every 8 consecutive nodes
are hashed into a parent until only the group's subroot remains. Subroots are combined into the root the same way. A
document's proof (the ``witness`` column) lists the sibling hashes on its path to the root, so anyone with the root can
verify one document without access to the others.

The tree is append-only, as in a transparency log. Each appended node starts with an empty proof, which is tracked with
its incomplete subtree. When a sibling group is full, each sibling's proofs are extended with the other siblings'
hashes, and the parent hash is appended one level up. Subtree-aligned blocks of leaves are hashed by separate tasks,
and the block roots form the next tier of blocks, until one root remains.

Proofs are much larger than leaves, so leaf proofs are never shuffled. The bottom-up pass computes only block roots.
In the top-down pass, each block receives its root's proof, rebuilds its subtree and appends that proof to each node's.
"""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from scoutline.functions.large_groups import assign_range_slices, with_running_totals
from scoutline.llm.common import salted_lookup
from scoutline.storage import (
    checkpointed,
    ensure_checkpoint_dir,
    new_results_path,
    write_file,
    write_table,
)

ARITY = 8
# A block is a subtree of this many levels: 4,096 nodes.
BLOCK_LEVELS = 4
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof has one step per level, with the concatenated hex digests of the siblings ``before`` and ``after`` the node.
WITNESS = "array<struct<before: string, after: string>>"
WITNESS_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

MerkleProof = list[tuple[str, str]]


class IncrementalMerkleTree:
    """An append-only Merkle tree that stores only the incomplete sibling group at each level."""

    def __init__(self) -> None:
        self.open_runs: list[list[tuple[str, list[MerkleProof]]]] = []

    def append(self, node: str, proofs: list[MerkleProof], level: int = 0) -> None:
        """Append a subtree root, along with any partial proofs being built for the nodes in that subtree."""
        if level == len(self.open_runs):
            self.open_runs.append([])
        self.open_runs[level].append((node, proofs))
        if len(self.open_runs[level]) == ARITY:
            self._complete_run(level)

    def _complete_run(self, level: int) -> None:
        siblings, self.open_runs[level] = self.open_runs[level], []
        nodes = [node for node, _ in siblings]
        subtree_proofs = []
        for position, (_, proofs) in enumerate(siblings):
            step = "".join(nodes[:position]), "".join(nodes[position + 1 :])
            for proof in proofs:
                proof.append(step)
            subtree_proofs += proofs
        self.append(
            hashlib.sha256("".join(nodes).encode()).hexdigest(),
            subtree_proofs,
            level + 1,
        )

    def close(self, min_levels: int = 0) -> str:
        """Flush incomplete sibling groups and return the root, at least ``min_levels`` above the leaves."""
        level = 0
        while (
            level < max(min_levels, len(self.open_runs) - 1)
            or len(self.open_runs[level]) > 1
        ):
            if self.open_runs[level]:
                self._complete_run(level)
            level += 1
        return self.open_runs[level][0][0]


def hash_block(
    block: pa.Table, levels: int, with_witnesses: bool
) -> tuple[str, list[MerkleProof]]:
    """Return the root hash of a sorted block and each node's proof up to that root.

    A single-block tree uses only the levels it needs. In a multi-block tree, even a partial block is hashed to its
    full height.
    """
    tree, proofs = IncrementalMerkleTree(), []
    for node in block["node"].to_pylist():
        proofs.append([])
        tree.append(node, proofs[-1:] if with_witnesses else [])
    return tree.close(levels if block["size"][0].as_py() > ARITY**levels else 0), proofs


def compute_block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """Return one row per ``tree`` and ``block``, with the block's root hash as ``node``."""

    def compute_root(block: pa.Table) -> pa.Table:
        root, _ = hash_block(block.sort_by("place"), levels, with_witnesses=False)
        return (
            block.select(["tree", "block", "size"])
            .slice(0, 1)
            .append_column("node", pa.array([root]))
        )

    blocks = nodes.select("tree", "block", "size", "place", "node").groupBy(
        "tree", "block"
    )
    return blocks.applyInArrow(
        compute_root, "tree string, block long, size long, node string"
    )


def attach_block_proofs(
    nodes: DataFrame, block_roots: DataFrame, levels: int, extra_cols: Sequence[str]
) -> DataFrame:
    """Add each node's full proof and the ``extra_cols`` of its block root.

    ``block_roots`` has each block's tree, block number, proof and string ``extra_cols``, in that order.
    """

    def build_proofs(block: pa.Table, block_root: pa.Table) -> pa.Table:
        block, (root_row,) = block.sort_by("place"), block_root.to_pylist()
        _, proofs = hash_block(block, levels, with_witnesses=True)
        root_proof = [(step["before"], step["after"]) for step in root_row["witness"]]
        block = block.append_column(
            "witness", pa.array([proof + root_proof for proof in proofs], WITNESS_TYPE)
        )
        for name in extra_cols:
            block = block.append_column(name, pa.repeat(root_row[name], len(block)))
        return block

    block_roots = block_roots.toDF(
        "of_tree", "of_block", "witness", *extra_cols
    ).groupBy("of_tree", "of_block")
    added_fields = StructType.fromDDL(
        ", ".join([f"witness {WITNESS}", *(f"{name} string" for name in extra_cols)])
    )
    schema = StructType([*nodes.schema, *added_fields])
    return (
        nodes.groupBy("tree", "block")
        .cogroup(block_roots)
        .applyInArrow(build_proofs, schema)
    )


def _with_node_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based position in its ``tree`` (``place``) and the tree ``size``, via a distributed sort."""
    # Checkpoint because range partitioning reads its input twice. The unique row id lets duplicates span slices.
    nodes = checkpointed(
        nodes.withColumns({"one": lit(1), "serial": monotonically_increasing_id()})
    )
    order_by = [*order_by, "serial"]
    ranked = with_running_totals(
        assign_range_slices(nodes, ["tree"], order_by), ["tree"], order_by, ["one"]
    )
    position_cols = [
        (col("one_so_far") - 1).alias("place"),
        col("one_total").alias("size"),
    ]
    return ranked.select(*nodes.drop("one", "serial").columns, *position_cols)


def build_merkle_tiers(
    nodes: DataFrame, order_by: Sequence[str]
) -> tuple[list[DataFrame], DataFrame]:
    """Build each ``tree`` from nodes sorted by ``order_by``. Return the block tiers, bottom-up, and the tree roots."""
    block_size = ARITY**BLOCK_LEVELS
    tiers = []
    roots = None
    nodes = _with_node_positions(nodes, order_by)
    while True:
        tiers.append(
            checkpointed(nodes.withColumn("block", expr(f"place div {block_size}")))
        )
        parents = checkpointed(compute_block_roots(tiers[-1], BLOCK_LEVELS))

        finished = parents.filter(col("size") <= block_size).select(
            "tree", "node", lit(len(tiers)).alias("tiers")
        )
        roots = finished if roots is None else roots.unionByName(finished)
        size = expr(f"(size - 1) div {block_size} + 1").alias("size")
        nodes = parents.filter(col("size") > block_size).select(
            "tree", "node", col("block").alias("place"), size
        )
        if nodes.isEmpty():
            return tiers, roots


def propagate_proofs(
    tiers: Sequence[DataFrame], roots: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Propagate each root's ``witness`` and ``extra_cols`` down, and return the bottom tier with full proofs."""
    with_proofs = None
    for height in range(len(tiers), 0, -1):
        parents = roots.filter(col("tiers") == height).select(
            "tree", lit(0).cast("long"), "witness", *extra_cols
        )
        if with_proofs is not None:
            parents = parents.union(
                with_proofs.select("tree", "place", "witness", *extra_cols)
            )
        with_proofs = attach_block_proofs(
            tiers[height - 1], parents, BLOCK_LEVELS, extra_cols
        )
    return with_proofs


def leaf_hash(columns: Sequence[str | Column] = LEAF_COLUMNS) -> Column:
    """Return the SHA-256 of a row's values, each encoded as ``<byte length>:<string value>``, or ``-`` if null."""
    texts = [
        (col(column) if isinstance(column, str) else column).cast("string")
        for column in columns
    ]
    fields = [
        coalesce(concat(octet_length(text), lit(":"), text), lit("-")) for text in texts
    ]
    return sha2(concat(*fields), 256)


def with_merkle_proofs(
    leaves: DataFrame, group_by: str = "lang", order_by: str = "doc_id"
) -> DataFrame:
    """Add the group ``subroot``, overall ``root`` and inclusion proof (``witness``) to rows with a ``leaf`` hash.

    Groups are sorted in byte order and rows by id, both with nulls first, and ties are broken by leaf hash. Duplicate
    rows are separate leaves. A single leaf is its own subroot, and a single subroot is the root. Empty input has no
    root and returns no rows. Other columns are shuffled with the rows, so drop large text columns first. Existing
    columns with the three output names are replaced. Each task holds one block's 4,096 proofs in memory.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    tree_key = coalesce(concat(lit("+"), col(group_by).cast("string")), lit(""))
    row = struct("*").alias("row")
    nodes = leaves.select(
        tree_key.alias("tree"),
        col(order_by).alias("id"),
        col("leaf").alias("node"),
        row,
    )
    tiers, subroots = build_merkle_tiers(nodes, ["id", "node"])

    groups = subroots.select(
        col("tree").alias("group"), "node", "tiers", lit("").alias("tree")
    )
    top_tiers, root = build_merkle_tiers(groups, ["group"])
    root = root.withColumns({"root": col("node"), "witness": array().cast(WITNESS)})
    subroots = propagate_proofs(top_tiers, root, ["root"]).select(
        col("group").alias("tree"),
        "tiers",
        "witness",
        "root",
        col("node").alias("subroot"),
    )

    with_proofs = propagate_proofs(tiers, checkpointed(subroots), ["root", "subroot"])
    columns = {name: col("row")[name] for name in leaves.columns}
    columns |= {name: col(name) for name in ("subroot", "root", "witness")}
    return with_proofs.select(*(column.alias(name) for name, column in columns.items()))


def compute_root_from_proof(
    leaf: str | Column, witness: str | Column = "witness"
) -> Column:
    """Recompute the root hash from a leaf and its inclusion proof."""
    return aggregate(
        witness,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(witness: str | Column = "witness") -> Column:
    """Return the SHA-256 of all sibling hashes in a proof, concatenated bottom-up and left to right."""
    return sha2(
        array_join(
            transform(witness, lambda step: concat(step["before"], step["after"])), ""
        ),
        256,
    )


def build_manifest(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``leaf``, ``subroot``, ``root`` and ``witness``.

    Null and empty values hash differently. Text is hashed map-side, using twice its size in memory, and is never
    shuffled. See ``with_merkle_proofs``.
    """
    return with_merkle_proofs(
        documents.select("doc_id", "lang", leaf_hash().alias("leaf"))
    )


def extend_manifest(manifest: DataFrame, documents: DataFrame) -> DataFrame:
    """Add documents to a manifest without rereading the text of existing ones.

    Equivalent to ``build_manifest`` over all documents, so adding one again creates a duplicate leaf. Either input
    may be empty. Existing proofs are recomputed too, since they are only valid for the previous root.
    """
    new_leaves = documents.select("doc_id", "lang", leaf_hash().alias("leaf"))
    return with_merkle_proofs(
        manifest.select(new_leaves.columns).unionByName(new_leaves)
    )


def verify_documents(documents: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Return each document's ``doc_id`` and whether its proof in the manifest verifies against a trusted ``root``.

    Only the root needs to be trusted: forged proofs fail verification. Changed or unknown documents aren't
    ``verified``. Duplicate rows each get a result, with hot keys salted across tasks. Null ids are checked as usual.
    """
    leaf_checks = manifest.groupBy("leaf").agg(
        bool_or(compute_root_from_proof("leaf") == root).alias("verified")
    )
    row_id = monotonically_increasing_id().alias("serial")
    leaves = checkpointed(documents.select("doc_id", leaf_hash().alias("leaf"), row_id))
    joined = salted_lookup(leaves, leaf_checks, "leaf", spread_by="serial")
    return joined.select("doc_id", col("verified").eqNullSafe(True).alias("verified"))


def audit_documents(documents: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Reconcile a full corpus with its manifest, marking each ``doc_id`` 'intact', 'changed', 'added' or 'missing'.

    Proofs show inclusion but not completeness, so the tree is first rebuilt from the manifest's leaves. Raises
    ``ValueError`` unless it matches the trusted ``root``, which is '' for an empty corpus. The root authenticates the
    leaves, so every difference is detected, but the id reported for a missing leaf comes from the manifest unverified.

    Also returns each id's row counts in the manifest (``listed``) and corpus (``found``). An id is intact only if both
    have the same rows with the same counts. Null ids count as one id, other columns are ignored, and two empty inputs
    return no rows.
    """
    manifest_leaves = manifest.select("doc_id", "lang", "leaf")
    if get_manifest_root(with_merkle_proofs(manifest_leaves)) != root:
        raise ValueError(
            "The manifest's leaves don't give the trusted root: it is incomplete, altered or another's"
        )
    in_manifest = col("is_listed")
    all_leaves = manifest_leaves.select(
        "doc_id", "leaf", lit(True).alias("is_listed")
    ).union(documents.select("doc_id", leaf_hash(), lit(False)))
    status = (
        when(bool_and(col("listed") == col("found")), "intact")
        .when(F.sum("listed") == 0, "added")
        .when(F.sum("found") == 0, "missing")
        .otherwise("changed")
    )
    return (
        all_leaves.groupBy("doc_id", "leaf")
        .agg(
            count_if(in_manifest).alias("listed"), count_if(~in_manifest).alias("found")
        )
        .groupBy("doc_id")
        .agg(
            status.alias("status"),
            F.sum("listed").alias("listed"),
            F.sum("found").alias("found"),
        )
    )


def get_manifest_root(manifest: DataFrame) -> str:
    """Return the root hash stored in a manifest, or '' if it is empty."""
    return "".join(row.root for row in manifest.select("root").take(1))


def write_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the manifest of the documents in ``data_dir`` to ``manifest.parquet``, then its root to ``root.txt``."""
    output_dir = output_dir or new_results_path(spark, "manifest")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    manifest = write_table(build_manifest(documents), f"{output_dir}/manifest.parquet")
    write_file(spark, f"{output_dir}/root.txt", get_manifest_root(manifest))
    return manifest
