"""Store channels and videos bucketed by channel, so that they are shuffled only once, on write.

The feature job groups all videos by channel and joins them with the channels. When both tables are bucketed by
``channel_id`` with the same bucket count, Spark does both without an exchange. One task reads a whole bucket, so a
skewed channel would cause a straggler. Videos of skewed channels, and videos with a null ``channel_id``, are
therefore stored separately in unbucketed files, which many tasks can read in parallel.

A store is a directory with the tables ``channels``, ``videos``, ``spread_videos`` (unbucketed videos) and
``crowded_channels`` (skewed channel ids). Its ``layout.json`` records the bucket count, so any session can open it
without a shared catalog.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.types import StructType

from scoutline.functions.concurrency import run_concurrently
from scoutline.functions.large_groups import join_skewed_keys
from scoutline.schemas import CHANNELS, VIDEOS
from scoutline.storage import append_files, exists, qualify_path, read_file, write_file


@contextmanager
def _temporary_bucketed_table(
    spark: SparkSession, path: str, schema: StructType, buckets: int
) -> Iterator[str]:
    """Temporarily register a bucketed directory as a table, since bucketing requires a catalog table.

    The table is external, so dropping it does not delete its files.
    """
    table_name = f"scoutline_{uuid.uuid4().hex}"
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
        f"CLUSTERED BY (channel_id) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _insert_bucketed(
    df: DataFrame, path: str, schema: StructType, buckets: int
) -> None:
    # With one partition per bucket, an insert adds one file to each bucket instead of one per task.
    with _temporary_bucketed_table(
        df.sparkSession, path, schema, buckets
    ) as table_name:
        df.select(schema.names).repartition(buckets, "channel_id").write.insertInto(
            table_name
        )


def _insert_videos(videos: DataFrame, store_dir: str, buckets: int) -> None:
    skewed_channels = read_skewed_channels(videos.sparkSession, store_dir)
    keyed_videos = videos.filter(isnotnull("channel_id"))
    unbucketed_videos = join_skewed_keys(
        keyed_videos, skewed_channels, "left_semi"
    ).unionByName(videos.filter(isnull("channel_id")))
    writes = [
        lambda: _insert_bucketed(
            join_skewed_keys(keyed_videos, skewed_channels, "left_anti"),
            f"{store_dir}/videos",
            VIDEOS,
            buckets,
        ),
        lambda: append_files(
            unbucketed_videos.select(VIDEOS.names), f"{store_dir}/spread_videos"
        ),
    ]
    run_concurrently(videos.sparkSession, writes)


def _read_bucket_count(spark: SparkSession, store_dir: str) -> int:
    if not exists(spark, f"{store_dir}/layout.json"):
        raise FileNotFoundError(f"{store_dir} is no finished store of bucketed tables")
    return json.loads(read_file(spark, f"{store_dir}/layout.json"))["buckets"]


def create_store(
    channels: DataFrame,
    videos: DataFrame,
    skewed_channels: DataFrame,
    store_dir: str,
    buckets: int,
) -> None:
    """Write both tables to a new store. Videos of the channel ids in ``skewed_channels`` are left unbucketed."""
    spark = channels.sparkSession
    if any(
        exists(spark, f"{store_dir}/{table}")
        for table in ("channels", "videos", "spread_videos")
    ):
        raise FileExistsError(
            f"{store_dir} already holds bucketed tables; choose another folder"
        )
    skewed_channels.write.parquet(f"{store_dir}/crowded_channels")
    writes = [
        lambda: _insert_bucketed(channels, f"{store_dir}/channels", CHANNELS, buckets),
        lambda: _insert_videos(videos, store_dir, buckets),
    ]
    run_concurrently(spark, writes)
    write_file(spark, f"{store_dir}/layout.json", json.dumps({"buckets": buckets}))


def append_channels(channels: DataFrame, store_dir: str) -> None:
    """Append channels, which must not already be in the store. Only the new rows are shuffled."""
    _insert_bucketed(
        channels,
        f"{store_dir}/channels",
        CHANNELS,
        _read_bucket_count(channels.sparkSession, store_dir),
    )


def append_videos(videos: DataFrame, store_dir: str) -> None:
    """Append videos to the bucketed or unbucketed table, depending on their channel. Only the new rows are shuffled."""
    _insert_videos(
        videos, store_dir, _read_bucket_count(videos.sparkSession, store_dir)
    )


def read_skewed_channels(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema("channel_id string").parquet(
        f"{store_dir}/crowded_channels"
    )


def read_store(
    spark: SparkSession, store_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a store's bucketed channels, bucketed videos and unbucketed videos. No channel is in both video tables."""
    buckets = _read_bucket_count(spark, store_dir)
    tables = []
    for table, schema in {"channels": CHANNELS, "videos": VIDEOS}.items():
        with _temporary_bucketed_table(
            spark, f"{store_dir}/{table}", schema, buckets
        ) as table_name:
            tables.append(spark.table(table_name))
    return *tables, spark.read.schema(VIDEOS).parquet(f"{store_dir}/spread_videos")
