import hashlib

import pytest
from pyspark.sql.functions import col, concat, isnull, lit, spark_partition_id, when

from scoutline.llm import manifest
from scoutline.llm.manifest import (
    IncrementalMerkleTree,
    audit_documents,
    build_manifest,
    extend_manifest,
    verify_documents,
    with_merkle_proofs,
    write_manifest,
)
from scoutline.storage import removing_intermediates
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_documents, make_edge_case_documents


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_leaf_hash(row) -> str:
    values = [row[name] for name in manifest.LEAF_COLUMNS]
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def level_by_level(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Build an 8-ary Merkle tree and return its root and each node's proof (sibling hashes, bottom up)."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            index = leaf_index // span
            start = index - index % 8
            proof.append(
                ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + 8]))
            )
        nodes, span = [
            sha256("".join(nodes[start : start + 8]))
            for start in range(0, len(nodes), 8)
        ], span * 8
    return nodes[0], proofs


def reference_manifest(rows) -> list[tuple]:
    """Compute the expected leaf hash, subroot, root and Merkle proof of each row without Spark."""
    languages = sorted(
        {row.lang for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row.doc_id is not None,
            row.doc_id or 0,
            compute_leaf_hash(row),
        ),
    )
    groups = [
        [compute_leaf_hash(row) for row in sorted_rows if row.lang == lang]
        for lang in languages
    ]
    trees = list(map(level_by_level, groups))
    root, subroot_proofs = level_by_level([subroot for subroot, _ in trees])
    return sorted(
        (leaf, subroot, root, proof + subroot_proof)
        for leaves, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for leaf, proof in zip(leaves, proofs)
    )


def collect_manifest_rows(manifest_df) -> list[tuple]:
    return sorted(
        (row.leaf, row.subroot, row.root, list(map(tuple, row.witness)))
        for row in manifest_df.collect()
    )


@pytest.mark.parametrize("size", [1, 2, 7, 8, 9, 63, 64, 65, 72, 73, 512, 513])
def test_incremental_merkle_tree_matches_reference(size):
    nodes = [sha256(str(i)) for i in range(size)]
    tree = IncrementalMerkleTree()
    proofs = [[] for _ in nodes]
    for node, proof in zip(nodes, proofs):
        tree.append(node, [proof])
        assert all(len(run) < 8 for run in tree.open_runs)
    assert (tree.close(), proofs) == level_by_level(nodes)


def test_manifest_matches_reference_with_nested_blocks_and_many_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", 1)
    sizes = {
        None: 1,
        "": 2,
        "B": 8,
        "a": 9,
        "de": 64,
        "en": 65,
        "é": 130,
        "～": 3,
        "😀": 1,
        "z": 17,
    }
    rows = [
        (i * 7 % 131, "text", lang, "web", 4)
        for lang, size in sizes.items()
        for i in range(size)
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    assert collect_manifest_rows(build_manifest(documents)) == reference_manifest(
        documents.collect()
    )


def test_written_manifest_rejects_only_changed_and_unknown_documents(
    spark, sample_dir, tmp_path
):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    manifest_df = write_manifest(spark, sample_dir, str(tmp_path))
    root = (tmp_path / "root.txt").read_text()
    assert collect_manifest_rows(manifest_df) == reference_manifest(documents.collect())

    edited_text = when(col("doc_id") == 3, concat("text", lit(" "))).otherwise(
        col("text")
    )
    changed_df = documents.withColumn("text", edited_text).replace(5, -5, "doc_id")
    verification_df = verify_documents(changed_df, manifest_df, root)
    assert verification_df.count() == documents.count()
    assert sorted(
        row.doc_id for row in verification_df.filter("NOT verified").collect()
    ) == [-5, 3]
    assert (
        verify_documents(documents, manifest_df, sha256("another root"))
        .filter("verified")
        .isEmpty()
    )


def test_extended_manifest_matches_full_rebuild(spark):
    documents = make_edge_case_documents(spark)
    is_existing = col("doc_id").eqNullSafe(5) | isnull("text")
    existing_df = documents.filter(is_existing)
    new_df = documents.filter(~is_existing | isnull("doc_id"))
    extended_df = extend_manifest(build_manifest(existing_df), new_df)
    assert collect_manifest_rows(extended_df) == reference_manifest(
        existing_df.collect() + new_df.collect()
    )


def test_audit_reports_changes_and_rejects_tampered_manifest(spark):
    original_df = make_documents(
        spark,
        [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (4, "d"), (5, None), (None, "e")],
    )
    current_df = make_documents(
        spark, [(1, "a"), (2, "B"), (4, "d"), (5, ""), (6, "f"), (None, "e")]
    )
    manifest_df = build_manifest(original_df).checkpoint()
    root = reference_manifest(original_df.collect())[0][2]

    audit_df = audit_documents(
        current_df.withColumns({"leaf": lit(1), "found": lit(2)}), manifest_df, root
    )

    assert {row.doc_id: row[1:] for row in audit_df.collect()} == {
        1: ("intact", 1, 1),
        2: ("changed", 1, 1),
        3: ("missing", 1, 0),
        4: ("changed", 2, 1),
        5: ("changed", 1, 1),
        6: ("added", 0, 1),
        None: ("intact", 1, 1),
    }
    with pytest.raises(ValueError, match="trusted root"):
        audit_documents(
            current_df, manifest_df.filter("doc_id IS DISTINCT FROM 3"), root
        )
    assert (
        audit_documents(current_df.limit(0), manifest_df.limit(0), "").collect() == []
    )


def test_verification_spreads_duplicate_rows_across_partitions(
    spark, set_conf, leftovers
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = make_documents(spark, [(1, "listed")] * 2_000 + [(2, "unlisted")])
    with removing_intermediates(spark):
        manifest_df = build_manifest(make_documents(spark, [(1, "listed")]))
        verification_df = verify_documents(
            skewed_df, manifest_df, manifest_df.first().root
        )
        tasks = (
            verification_df.withColumn("task", spark_partition_id())
            .groupBy("verified", "task")
            .count()
            .collect()
        )

    verified_counts = [row["count"] for row in tasks if row.verified]
    assert (
        sum(verified_counts) == 2_000
        and max(verified_counts) < 1_000
        and len(tasks) == len(verified_counts) + 1
    )
    assert not leftovers()


def test_handles_edge_case_rows_and_empty_input(spark):
    documents = make_edge_case_documents(spark)
    proofs_df = with_merkle_proofs(
        documents.withColumns({"leaf": manifest.leaf_hash(), "root": lit(1)}).drop(
            "text"
        )
    )

    assert collect_manifest_rows(proofs_df) == reference_manifest(documents.collect())
    assert proofs_df.columns == [
        *documents.drop("text").columns,
        "leaf",
        "root",
        "subroot",
        "witness",
    ]
    verification_rows = verify_documents(
        documents, proofs_df, proofs_df.first().root
    ).collect()
    assert [row.verified for row in verification_rows] == [True] * documents.count()
    assert build_manifest(documents.limit(0)).collect() == []
