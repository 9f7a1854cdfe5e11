"""Incrementally update features and labels for roster creators as raw response files arrive.

A creator's features depend on three response types, which can arrive out of order and with any delay: channel
details, uploads playlist pages, and video details. A newer response can also remove videos, so no streaming joins
are used. Instead, each micro-batch reduces its responses to *facts*, the latest record for each channel, page and
video, and appends them to a table. It then finds the affected creators and recomputes their features from all of
their facts, exactly as the batch jobs would.

Like features, facts are stored in one directory per batch. They are partitioned by a hash of their key, so a small
batch reads only its own creators' partitions. A frequently polled channel is deduplicated to a single row.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    max_by,
    pmod,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from scoutline.functions.concurrency import run_concurrently
from scoutline.functions.large_groups import BROADCAST_ROWS
from scoutline.operators.features import (
    DEFAULT_AS_OF,
    build_labelled_catalog,
    measure_small_channels,
)
from scoutline.sources.responses import (
    VIDEO_FIGURES,
    VIDEOS_PER_CHANNEL,
    extract_channel_observations,
    traverse_pages,
    join_first_uploads,
    extract_page_observations,
    extract_video_observations,
)
from scoutline.sources.rosters import listed_channels, parse_lines, read_roster
from scoutline.storage import (
    checkpointed,
    ensure_checkpoint_dir,
    exists,
    read_file,
    write_file,
)
from scoutline.streaming import feeds
from scoutline.streaming.landing import quarantine, read_landed_responses

FACT_BUCKETS = 16

# A fact is identified by ``kind``, ``key`` and ``item``. Its payload, if any, is in the column named after its kind:
#   channel   key: channel id     item: ''
#   video     key: channel id     item: video id
#   page      key: playlist id    item: page token
#   owner     key: playlist id    item: id of a channel that has referenced this playlist as its uploads playlist
FACT_KEY = ["kind", "key", "item"]
CHANNEL_FIGURES = [
    "country",
    "created_at",
    "subscriber_count",
    "total_views",
    "video_count",
    "playlist_id",
]


def get_latest_facts(facts: DataFrame) -> DataFrame:
    latest_fact = max_by(struct("recency", "channel", "video", "page"), "recency")
    return (
        facts.groupBy(FACT_KEY)
        .agg(latest_fact.alias("fact"))
        .select(*FACT_KEY, "fact.*")
    )


def extract_facts(responses: DataFrame) -> DataFrame:
    """Extract facts from valid responses, keeping the latest for each channel, video and page."""

    def build_fact_columns(
        kind: str, key: str, item: Column, time_col: str, tiebreaker: Column
    ) -> list[Column]:
        recency = struct(
            col(time_col).alias("time"), "response_id", tiebreaker.alias("place")
        ).alias("recency")
        return [
            lit(kind).alias("kind"),
            col(key).alias("key"),
            item.alias("item"),
            recency,
        ]

    channel = struct(coalesce("title", lit("")).alias("title"), *CHANNEL_FIGURES).alias(
        "channel"
    )
    video = struct(*VIDEO_FIGURES).alias("video")
    fact_dfs = [
        extract_channel_observations(responses).select(
            *build_fact_columns(
                "channel", "channel_id", lit(""), "collected_at", lit(0)
            ),
            channel,
        ),
        extract_video_observations(responses).select(
            *build_fact_columns(
                "video", "channel_id", col("video_id"), "collected_at", -col("item_no")
            ),
            video,
        ),
        extract_page_observations(responses).select(
            *build_fact_columns(
                "page", "playlist_id", col("page_token"), "fetched_at", lit(0)
            ),
            "page",
        ),
    ]
    return get_latest_facts(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), fact_dfs)
    )


def _get_key_bucket(key: str, buckets: int) -> Column:
    return pmod(F.hash(key), lit(buckets))


def store_facts(
    new_facts: DataFrame, batch_id: int, facts_dir: str, buckets: int
) -> DataFrame:
    """Write a batch's facts and the derived playlist owner facts, and return all facts up to this batch.

    Periodically, a batch writes a compacted snapshot of the latest facts instead. Earlier batch directories
    are then no longer read.
    """
    spark = new_facts.sparkSession
    owners = new_facts.filter(isnotnull("channel.playlist_id")).select(
        lit("owner").alias("kind"),
        col("channel.playlist_id").alias("key"),
        col("key").alias("item"),
        "recency",
    )
    facts = new_facts.unionByName(owners, allowMissingColumns=True)
    schema = f"{facts.schema.toDDL()}, bucket int"
    if feeds.is_snapshot_batch(batch_id):
        facts = get_latest_facts(
            facts.unionByName(
                feeds.read_rows_up_to_batch(spark, facts_dir, batch_id - 1, schema),
                True,
            )
        )
    bucketed_facts = facts.withColumn("bucket", _get_key_bucket("key", buckets)).hint(
        "rebalance", "bucket"
    )
    bucketed_facts.write.mode("overwrite").partitionBy("bucket").parquet(
        f"{facts_dir}/batch_id={batch_id}"
    )
    return feeds.read_rows_up_to_batch(spark, facts_dir, batch_id, schema)


def filter_facts_by_keys(facts: DataFrame, keys: DataFrame, buckets: int) -> DataFrame:
    """Prune facts to the partitions containing ``keys``. For small key sets, also semi-join on ``key``.

    Large key sets skip the join to avoid skew, because one key can account for a large share of the facts.
    """
    key_count, bucket_ids = keys.agg(
        count("*"), collect_set(_get_key_bucket("key", buckets))
    ).first()
    facts = facts.filter(col("bucket").isin(bucket_ids))
    return (
        facts.join(broadcast(keys.select("key")), "key", "left_semi")
        if key_count <= BROADCAST_ROWS
        else facts
    )


def find_affected_creators(
    new_facts: DataFrame, facts: DataFrame, roster: DataFrame, buckets: int
) -> DataFrame:
    """Return the id (as ``key``) and niche of each roster channel whose features the new facts may change."""
    kind = col("kind")
    playlists = new_facts.filter(kind == "page").select("key").distinct()
    owners = (
        filter_facts_by_keys(facts, playlists, buckets)
        .filter(kind == "owner")
        .select(col("item").alias("key"))
    )
    affected_keys = (
        new_facts.filter(kind != "page").select("key").unionByName(owners).distinct()
    )
    return checkpointed(
        roster.withColumnRenamed("channel_id", "key").join(
            affected_keys, "key", "left_semi"
        )
    )


def compute_features_from_facts(
    creators: DataFrame, facts: DataFrame, buckets: int, as_of: datetime
) -> DataFrame:
    """Compute catalog rows for the creators from ``find_affected_creators`` that already have a channel fact."""
    kind = col("kind")
    creator_facts = filter_facts_by_keys(facts, creators, buckets)
    channels = checkpointed(
        get_latest_facts(creator_facts.filter(kind == "channel"))
        .join(creators, "key")
        .select(col("key").alias("channel_id"), "channel.*", "niche")
    )
    videos = get_latest_facts(creator_facts.filter(kind == "video")).select(
        col("key").alias("channel_id"), col("item").alias("video_id"), "video.*"
    )
    playlists = channels.select(col("playlist_id").alias("key"))
    pages = get_latest_facts(
        filter_facts_by_keys(facts, playlists, buckets).filter(kind == "page")
    ).select(col("key").alias("playlist_id"), col("item").alias("page_token"), "page")
    uploads = join_first_uploads(
        channels, traverse_pages(pages, last_position=VIDEOS_PER_CHANNEL), videos
    )
    return build_labelled_catalog(channels, measure_small_channels(uploads), as_of)


def maintain_features(
    spark: SparkSession,
    landing_dir: str,
    roster_path: str,
    output_dir: str,
    landed_format: str = "json",
    as_of: datetime = DEFAULT_AS_OF,
    fact_buckets: int = FACT_BUCKETS,
    files_per_batch: int = feeds.FILES_PER_BATCH,
    trigger: Mapping = feeds.UNTIL_CAUGHT_UP,
    retained_batches: int = feeds.RETAINED_BATCHES,
) -> StreamingQuery:
    """Start a stream that updates features and labels for a roster's creators. See ``read_current_features``.

    The table always matches the output of the batch collection and feature jobs on all data received so far. Late
    data is never dropped, and a stopped stream resumes without data loss or duplicates. Corrupt records and failed
    responses are written to ``quarantine`` under ``output_dir``. The roster is a directory of CSV files or a
    ``*.parquet`` table of lines; it must not change for the lifetime of the output. ``fact_buckets`` only takes
    effect on the first run and should scale with the roster: about one bucket per 100,000 creators.
    """
    ensure_checkpoint_dir(spark)
    facts_dir, table_dir, buckets_path = (
        f"{output_dir}/{name}" for name in ("facts", "features", "fact_buckets.txt")
    )
    if not exists(spark, facts_dir):
        write_file(spark, buckets_path, str(fact_buckets))
    buckets = int(read_file(spark, buckets_path))
    roster = checkpointed(
        listed_channels(parse_lines(*read_roster(spark, roster_path))).select(
            "channel_id", "niche"
        )
    )

    def update_features(batch_df: DataFrame, batch_id: int) -> None:
        new_facts = checkpointed(extract_facts(batch_df))
        facts = store_facts(new_facts, batch_id, facts_dir, buckets)
        creators = find_affected_creators(new_facts, facts, roster, buckets)
        feeds.upsert_channel_rows(
            compute_features_from_facts(creators, facts, buckets, as_of),
            batch_id,
            table_dir,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint the batch so that its files are parsed only once across all downstream steps.
        batch_df = checkpointed(batch_df)
        write_quarantine = partial(quarantine, batch_df, f"{output_dir}/quarantine")
        run_concurrently(
            batch_df.sparkSession,
            [write_quarantine, partial(update_features, batch_df, batch_id)],
        )

    for path in (facts_dir, table_dir):
        process_batch = feeds.with_retention(
            process_batch, path, feeds.WHOLE_TABLE_EVERY, retained_batches
        )
    responses = read_landed_responses(
        spark, landing_dir, landed_format, files_per_batch
    )
    return feeds.start_stream(
        feeds.create_batch_writer(responses, process_batch),
        spark,
        f"{output_dir}/progress",
        trigger,
    )


def read_current_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current feature table written by ``maintain_features``, with one row per collected channel."""
    return feeds.read_current_channel_rows(spark, f"{output_dir}/features")
