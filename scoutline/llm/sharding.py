"""Split a table into contiguous shards of roughly equal byte size, using only built-in Spark functions.

A row's global offset is a prefix sum of row sizes. An unpartitioned window would run in a single task, so the
rows are range-partitioned instead: each partition computes a local running total and adds the total size of the
preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from scoutline.storage import checkpointed, ensure_checkpoint_dir

SHARD_COUNT = 24
# Per-document storage overhead for the id, in addition to the text.
ID_BYTES = 8

DOCUMENT_SHARDS_SQL = f"""
    WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + {ID_BYTES} AS size FROM documents),
    placed AS (
        SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id, size ROWS UNBOUNDED PRECEDING) - size) * {SHARD_COUNT}
                   // (2 * sum(size) OVER ()))::INTEGER AS shard
        FROM sized)
    SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id, size) - 1 AS slot FROM placed"""


def assign_shards(
    df: DataFrame,
    size: Column,
    shard_count: int = SHARD_COUNT,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``shard``, plus each row's ``slot`` (a consecutive zero-based index) and ``byte_offset`` within it.

    Rows are sorted by ``order_by`` and split into equal byte ranges. Each row is assigned to the shard containing
    its midpoint, so shard sizes deviate from the target by at most the largest row size, and a shard can be empty
    only if a row exceeds the target. Null keys sort last. Ties are broken by size and then input order, so duplicate
    rows get distinct slots. Null or non-positive sizes count as one byte. Existing columns with the same names as
    the added columns are replaced.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be positive")
    ensure_checkpoint_dir(df.sparkSession)
    sort_keys = {f"key_{index}": col(name) for index, name in enumerate(order_by)}
    order = [*(asc_nulls_last(name) for name in sort_keys), "size", "row_id"]

    # Row ids and range boundaries are nondeterministic on recomputation, so checkpoint both before use.
    keyed_df = df.select(
        struct("*").alias("row"),
        *(key.alias(name) for name, key in sort_keys.items()),
        greatest(size.cast("long"), lit(1)).alias("size"),
        monotonically_increasing_id().alias("row_id"),
    ).transform(checkpointed)
    range_df = checkpointed(
        keyed_df.drop("row")
        .repartitionByRange(*order)
        .withColumn("part", spark_partition_id())
    )

    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    global_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = (
        range_df.groupBy("part")
        .agg(F.sum("size").alias("bytes"), count("*").alias("rows"))
        .select(
            "part",
            zeroifnull(F.sum("bytes").over(preceding_window)).alias("bytes_before"),
            zeroifnull(F.sum("rows").over(preceding_window)).alias("rows_before"),
            F.sum("bytes").over(global_window).alias("total_bytes"),
        )
    )

    partition_window = (
        Window.partitionBy("part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("bytes_before") + F.sum("size").over(partition_window) - col("size")
    position = col("rows_before") + row_number().over(partition_window)
    # Use decimals: bytes * shard_count can overflow 64 bits, and doubles could round a row into the wrong shard.
    scaled_midpoint = (2 * col("start") + col("size")).cast(
        "decimal(20, 0)"
    ) * shard_count
    scaled_target = 2 * col("total_bytes")
    sharded_df = (
        range_df.join(broadcast(partition_offsets), "part")
        .withColumns({"start": start, "position": position})
        .withColumn(
            "shard",
            ((scaled_midpoint - scaled_midpoint % scaled_target) / scaled_target).cast(
                "int"
            ),
        )
    )

    # One row per shard, so this is small enough to broadcast, like the partition offsets above.
    offsets = sharded_df.groupBy("shard").agg(
        F.min("start").alias("first_byte"), F.min("position").alias("first_row")
    )
    shard_columns = {
        "shard": col("shard"),
        "slot": col("position") - col("first_row"),
        "byte_offset": col("start") - col("first_byte"),
    }
    return (
        sharded_df.join(broadcast(offsets), "shard")
        .join(keyed_df.select("row_id", "row"), "row_id")
        .select(
            *(
                col("row")[name].alias(name)
                for name in df.columns
                if name.lower() not in shard_columns
            ),
            *(value.alias(name) for name, value in shard_columns.items()),
        )
    )


def write_document_shards(
    spark: SparkSession, data_dir: str, output_dir: str, shard_count: int = SHARD_COUNT
) -> None:
    """Write documents to the new directory ``output_dir``, with one sorted file per ``shard=N`` partition."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    (
        assign_shards(
            documents, zeroifnull(octet_length("text")) + ID_BYTES, shard_count
        )
        .repartitionById(shard_count, "shard")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(output_dir)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of each document's size, checksum, shard and slot across 24 size-balanced shards in id order.

    Null texts count as zero bytes. ``law`` identifies the balancing metric. ``grown_shard``, the assignment after
    adding one shard, is null because changing the shard count moves every boundary. No text is shuffled.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (length(text_bytes).cast("long") + ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(manifest, col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )
