import random
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from scoutline.llm.sharding import (
    DOCUMENT_SHARDS_SQL,
    assign_shards,
    document_shards,
    write_document_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, run_sql


def test_manifest_matches_sql(spark, sample_dir, capsys):
    manifest = document_shards(spark, sample_dir)
    assert_no_python_udfs(manifest, capsys)
    assert_same_rows(
        manifest.select("doc_id", "size", "shard", "slot"),
        run_sql(DOCUMENT_SHARDS_SQL, sample_dir),
    )


@pytest.mark.parametrize("shard_count, unit", [(1, 1), (7, 1), (24, 10**13)])
def test_shards_are_contiguous_balanced_and_gapless_with_hot_key(
    spark, shard_count, unit
):
    rng = random.Random(1)
    rows = [(50, 9 * unit)] * 400 + [
        (rng.randrange(100), rng.randint(1, 99) * unit) for _ in range(800)
    ]
    skewed_df = spark.createDataFrame(rows, "doc_id long, size long")
    sharded_rows = (
        assign_shards(skewed_df, col("size"), shard_count)
        .orderBy("shard", "slot")
        .collect()
    )

    assert [(row.doc_id, row.size) for row in sharded_rows] == sorted(rows)
    slots, sizes = Counter(), Counter()
    for row in sharded_rows:
        assert (row.slot, row.byte_offset) == (slots[row.shard], sizes[row.shard])
        slots[row.shard] += 1
        sizes[row.shard] += row.size
    assert all(
        abs(sizes[shard] - sizes.total() / shard_count) <= 99 * unit
        for shard in range(shard_count)
    )


def test_handles_edge_case_rows(spark, tmp_path):
    make_edge_case_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    manifest = document_shards(spark, str(tmp_path))
    assert_same_rows(
        manifest.select("doc_id", "size", "shard", "slot"),
        run_sql(DOCUMENT_SHARDS_SQL, str(tmp_path)),
    )
    checksums = [crc32((text or "").encode()) for _, text in EDGE_CASE_ROWS]
    assert sorted(row.text_crc32 for row in manifest.collect()) == sorted(checksums)

    sharded_df = assign_shards(
        make_edge_case_documents(spark).withColumn("shard", lit("old")),
        col("n_chars"),
        3,
    )
    assert sharded_df.columns == [
        *make_edge_case_documents(spark).columns,
        "shard",
        "slot",
        "byte_offset",
    ]
    assert sharded_df.select("shard", "slot").distinct().count() == len(EDGE_CASE_ROWS)


def test_handles_empty_input(spark):
    assert assign_shards(make_documents(spark, []), col("n_chars")).count() == 0


def test_written_shards_read_back_in_order(spark, tmp_path):
    texts = [generate_text(i, 10 + i) for i in range(60)]
    make_documents(spark, reversed(list(enumerate(texts)))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_document_shards(spark, str(tmp_path), f"{tmp_path}/shards", shard_count=4)
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len(files) == 4
    assert [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ] == texts
