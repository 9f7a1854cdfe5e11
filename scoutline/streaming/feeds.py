"""Streaming jobs that incrementally update channels, videos, engagement totals, shortlists and registrations.

Each stream reads Parquet files from a landing directory and checkpoints to ``progress_dir``, so it
resumes where it stopped. By default it processes all available files and then terminates; with a
``trigger`` such as ``{"processingTime": "1 minute"}`` it runs until it is stopped. Pass
``landed_format="json"`` to read responses from raw JSON files.

Late rows are never dropped. Streaming state holds one entry per channel or per recently ingested response,
and is stored in RocksDB unless the session configures a state store provider.

Streams that write one directory per batch retain ``retained_batches`` superseded directories for in-flight
readers and delete older ones. Intermediate results are deleted as soon as their batch ends. A stream only
deletes directories that it wrote during the current run.
"""

from collections import deque
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from functools import partial
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoutline.functions.concurrency import run_concurrently
from scoutline.functions.parsing import to_utc_date_string
from scoutline.operators.features import DEFAULT_AS_OF, channel_totals
from scoutline.operators.scoring import load_models
from scoutline.plans.registration import resolve_requests, store_new_creators
from scoutline.plans.serving import get_servable_creators, shortlist_creators
from scoutline.schemas import (
    API_RESPONSES,
    CAMPAIGNS,
    CREATOR_CATALOG,
    REGISTRATION_LOG,
    REGISTRATIONS,
    VIDEOS,
)
from scoutline.sources.responses import (
    get_key_bucket,
    get_latest_channels,
    deduplicate_video_observations,
    extract_video_observations,
)
from scoutline.storage import (
    append_files,
    checkpointed,
    default_settings,
    ensure_checkpoint_dir,
    exists,
    list_folder,
    remove_folder,
    removing_intermediates,
)
from scoutline.streaming.landing import (
    append_if_absent,
    quarantine,
    read_landed_responses,
)

UNTIL_CAUGHT_UP = MappingProxyType({"availableNow": True})
FILES_PER_BATCH = 1_000

# Tables with one row per channel get a full snapshot at this batch interval, and deltas in between.
WHOLE_TABLE_EVERY = 32
RETAINED_BATCHES = 64

STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Evict expired state in the next non-empty batch instead of running a separate no-data batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start_stream(
    writer: DataStreamWriter, spark: SparkSession, progress_dir: str, trigger: Mapping
) -> StreamingQuery:
    """Start a streaming query, defaulting to the RocksDB state store. A resumed query keeps its original store.

    The query copies the session configuration at startup, so the session itself is left unchanged.
    """
    with default_settings(spark, STREAM_SETTINGS):
        return (
            writer.option("checkpointLocation", progress_dir).trigger(**trigger).start()
        )


def create_batch_writer(
    rows: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer that deletes each batch's intermediate results from the checkpoint directory."""

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with removing_intermediates(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    return rows.writeStream.foreachBatch(write_and_clean_up)


# Incrementally updated tables


def with_retention(
    write_batch: Callable, table_dir: str, snapshot_interval: int, retained_batches: int
) -> Callable:
    """Wrap a batch write function so that it deletes its own expired batch directories.

    A batch directory is superseded by the next full snapshot, written every ``snapshot_interval`` batches.
    """
    written_batch_ids = deque()

    def write_and_expire(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, batch_id)
        written_batch_ids.append(batch_id)
        # This batch isn't committed yet, and replaying it requires the previous version of the table.
        oldest_required_id = (batch_id - 1) - (batch_id - 1) % snapshot_interval
        while written_batch_ids[0] < oldest_required_id - max(retained_batches, 0):
            remove_folder(
                rows.sparkSession, f"{table_dir}/batch_id={written_batch_ids.popleft()}"
            )

    return write_and_expire


def get_last_completed_batch(spark: SparkSession, table_dir: str) -> int:
    """Return the ID of the latest batch whose directory has a ``_SUCCESS`` marker."""
    batch_ids = [
        int(name.partition("=")[2])
        for name in list_folder(spark, table_dir)
        if name.startswith("batch_id=")
    ]
    for batch_id in sorted(batch_ids, reverse=True):
        if exists(spark, f"{table_dir}/batch_id={batch_id}/_SUCCESS"):
            return batch_id
    raise FileNotFoundError(f"No batch has been stored in {table_dir} yet")


def is_snapshot_batch(batch_id: int) -> bool:
    """Return whether a batch compacts earlier batches and its own changes into a full snapshot."""
    return batch_id > 0 and batch_id % WHOLE_TABLE_EVERY == 0


def read_rows_up_to_batch(
    spark: SparkSession, table_dir: str, batch_id: int, schema: str | None = None
) -> DataFrame:
    """Read the latest snapshot and subsequent deltas through the given batch. Each row includes its ``batch_id``."""
    batch_ids = range(batch_id - batch_id % WHOLE_TABLE_EVERY, batch_id + 1)
    paths = [f"{table_dir}/batch_id={i}" for i in batch_ids]
    return spark.read.load(paths, "parquet", schema, basePath=table_dir)


def _get_latest_per_channel(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("channel_id").agg(
        max_by(struct("*"), "batch_id").alias("row")
    )
    return latest.select("row.*").drop("batch_id")


def upsert_channel_rows(changed: DataFrame, batch_id: int, table_dir: str) -> None:
    """Upsert a batch's changed rows by ``channel_id``.

    To avoid rewriting the whole table, each batch writes only its delta to a separate directory.
    Periodic full snapshots keep reads cheap. Earlier directories are never modified, and a replayed
    batch overwrites its own directory, so the write is idempotent.
    """
    rows = changed
    if is_snapshot_batch(batch_id):
        existing = read_rows_up_to_batch(changed.sparkSession, table_dir, batch_id - 1)
        rows = _get_latest_per_channel(
            existing.unionByName(changed.withColumn("batch_id", lit(batch_id)))
        )
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def _create_upsert_writer(
    rows: DataFrame, table_dir: str, retained_batches: int
) -> DataStreamWriter:
    upsert = partial(upsert_channel_rows, table_dir=table_dir)
    write_batch = with_retention(upsert, table_dir, WHOLE_TABLE_EVERY, retained_batches)
    return create_batch_writer(rows, write_batch).outputMode("update")


def read_current_channel_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest row for each channel from a table written by ``upsert_channel_rows``."""
    return _get_latest_per_channel(
        read_rows_up_to_batch(
            spark, table_dir, get_last_completed_batch(spark, table_dir)
        )
    )


# Response and video streams


def ingest_channels(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    progress_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = UNTIL_CAUGHT_UP,
    retained_batches: int = RETAINED_BATCHES,
    landed_format: str = "parquet",
) -> StreamingQuery:
    """Upsert each channel's latest valid response, regardless of arrival order. See ``read_current_channel_rows``."""
    responses = read_landed_responses(
        spark, landing_dir, landed_format, files_per_batch
    )
    channels = get_latest_channels(responses).drop("playlist_id")
    return start_stream(
        _create_upsert_writer(channels, table_dir, retained_batches),
        spark,
        progress_dir,
        trigger,
    )


def drop_recent_duplicates(records: DataFrame, remember_for: str) -> DataFrame:
    """Deduplicate records against the keys still held in streaming state, keeping the first occurrence.

    The watermark uses processing time rather than event time, so no record can be late. A key expires between
    one and two times ``remember_for`` after ingestion, which bounds the state size.
    """

    # Unlike batch deduplication, streaming deduplication shuffles every duplicate of a response to one task.
    # Deduplicate within each Arrow batch first to reduce skew.
    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["record_key"].dictionary_encode().indices, return_index=True
            )
            yield batch.take(first_indices)

    corrupt_record_key = sha2(concat_ws("\n", "file_path", "damaged_record"), 256)
    keyed = records.withColumn(
        "record_key", coalesce(col("response_id").cast("string"), corrupt_record_key)
    )
    return (
        keyed.mapInArrow(deduplicate_arrow_batches, keyed.schema)
        .withColumn("landed_at", current_timestamp())
        .withWatermark("landed_at", remember_for)
        .dropDuplicatesWithinWatermark(["record_key"])
        .select(records.columns)
    )


def ingest_videos(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    progress_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = UNTIL_CAUGHT_UP,
    landed_format: str = "parquet",
    quarantine_dir: str | None = None,
    remember_for: str = "1 hour",
) -> StreamingQuery:
    """Append the items of each valid video response exactly once, even with duplicate or late deliveries.

    Recent duplicates are dropped before parsing, using streaming state. The remaining rows are checked against
    their date partition in the table, which catches late duplicates and replayed batches. If ``quarantine_dir``
    is set, corrupt records and failed video responses are quarantined there. See ``read_current_videos``.
    """
    ensure_checkpoint_dir(spark)
    records = read_landed_responses(spark, landing_dir, landed_format, files_per_batch)
    is_video_or_corrupt = (col("endpoint") == "videos") | isnotnull("damaged_record")
    deduplicated = drop_recent_duplicates(
        records.filter(is_video_or_corrupt), remember_for
    )

    def append_items(batch_df: DataFrame) -> None:
        items = extract_video_observations(batch_df).withColumn(
            "fetched_on", to_utc_date_string(col("collected_at"))
        )
        append_if_absent(checkpointed(items), table_dir, ["response_id", "item_no"])

    def write_batch(batch_df: DataFrame, _: int) -> None:
        if quarantine_dir is None:
            append_items(batch_df)
        else:
            # Evaluating the batch updates streaming state, so checkpoint it to evaluate it only once.
            batch_df = checkpointed(batch_df)
            writes = [
                partial(append_items, batch_df),
                partial(quarantine, batch_df, quarantine_dir),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    return start_stream(
        create_batch_writer(deduplicated, write_batch), spark, progress_dir, trigger
    )


def read_stored_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read all observations written by ``ingest_videos``: one row per item of each valid response."""
    paths = [table_dir] if exists(spark, table_dir) else []
    return (
        spark.read.schema(f"response_id bigint, item_no int, {VIDEOS.toDDL()}")
        .parquet(*paths)
        .drop("fetched_on")
    )


def read_current_videos(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest observation of each video written by ``ingest_videos``, with the video table's columns."""
    return deduplicate_video_observations(
        read_stored_observations(spark, table_dir), VIDEOS.names[2:]
    )


def file_responses_by_key(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    progress_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = UNTIL_CAUGHT_UP,
    landed_format: str = "parquet",
    quarantine_dir: str | None = None,
) -> StreamingQuery:
    """Append incoming responses to a table partitioned by endpoint and by a hash of ``request_key``.

    Using this table as ``responses_path`` lets registration and collection prune partitions to the requested
    channels. A replayed batch is appended again, which those jobs handle like any other duplicate delivery.
    If ``quarantine_dir`` is set, corrupt records and failed responses are recorded there.
    """
    ensure_checkpoint_dir(spark)
    records = read_landed_responses(spark, landing_dir, landed_format, files_per_batch)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        responses = batch_df.filter(isnull("damaged_record")).select(
            API_RESPONSES.names
        )
        bucketed = responses.withColumn(
            "key_bucket", get_key_bucket(col("request_key"))
        )
        append_files(bucketed, table_dir, partition_by=["endpoint", "key_bucket"])
        if quarantine_dir:
            quarantine(batch_df, quarantine_dir)

    return start_stream(
        create_batch_writer(records, write_batch), spark, progress_dir, trigger
    )


def track_engagement(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    progress_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = UNTIL_CAUGHT_UP,
    retained_batches: int = RETAINED_BATCHES,
) -> StreamingQuery:
    """Update each channel's totals, engagement and posting rate as videos arrive. See ``read_current_channel_rows``."""
    videos = spark.readStream.load(
        landing_dir, "parquet", VIDEOS, maxFilesPerTrigger=files_per_batch
    )
    totals = channel_totals(videos).select(
        "channel_id",
        "video_rows",
        "total_video_views",
        "total_likes",
        "total_comments",
        "avg_engagement_rate",
        "er_stability",
        "posts_per_week",
    )
    return start_stream(
        _create_upsert_writer(totals, table_dir, retained_batches),
        spark,
        progress_dir,
        trigger,
    )


# Creator and registration request streams


def _find_campaigns_to_recompute(
    previous: DataFrame, batch_creators: DataFrame, shortlists: DataFrame
) -> DataFrame:
    """Find campaigns where an updated, previously shortlisted creator scores lower or misses the batch's shortlist."""
    new_scores = shortlists.select(
        "campaign_id", "channel_id", col("match_score").alias("new_score")
    )
    return (
        previous.join(batch_creators, "channel_id", "left_semi")
        .join(new_scores, ["campaign_id", "channel_id"], "left")
        .filter(isnull("new_score") | (col("new_score") < col("match_score")))
        .select("campaign_id")
    )


def maintain_shortlists(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    progress_dir: str,
    campaigns_path: str,
    models_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = UNTIL_CAUGHT_UP,
    retained_batches: int = RETAINED_BATCHES,
) -> StreamingQuery:
    """Incrementally update each campaign's shortlist as creators arrive. See ``read_current_shortlists``.

    The shortlists always equal ``recommend_creators`` over each creator's latest row. Each batch merges its top
    creators into the previous shortlists. A displaced creator can only re-enter if a shortlisted creator is updated
    and scores lower or becomes ineligible. That campaign's shortlist is then recomputed from all creators seen so
    far, which are stored in the ``creators`` subdirectory of ``table_dir``.
    """
    creators = spark.readStream.load(
        landing_dir, "parquet", CREATOR_CATALOG, maxFilesPerTrigger=files_per_batch
    )
    campaigns = spark.read.schema(CAMPAIGNS).parquet(campaigns_path)
    models = load_models(spark, models_dir, ["match"])
    rank_window = Window.partitionBy("campaign_id").orderBy(
        desc("match_score"), "channel_id"
    )
    creators_dir = f"{table_dir}/creators"

    def build_shortlists(
        candidates: DataFrame, target_campaigns: DataFrame
    ) -> DataFrame:
        shortlists = shortlist_creators(
            get_servable_creators(candidates), target_campaigns, models
        )
        return shortlists.select(
            "campaign_id", "rank", "channel_id", "match_score", "top_n"
        )

    def update_shortlists(batch_df: DataFrame, batch_id: int) -> None:
        latest = max_by(
            struct(*CREATOR_CATALOG.names),
            struct("landed_at", xxhash64(*CREATOR_CATALOG.names)),
        )
        updates = checkpointed(
            batch_df.groupBy("channel_id").agg(latest.alias("row")).select("row.*")
        )
        upsert = partial(upsert_channel_rows, updates, batch_id, creators_dir)
        shortlists, _ = run_concurrently(
            spark, [lambda: checkpointed(build_shortlists(updates, campaigns)), upsert]
        )
        if batch_id > 0:
            previous = spark.read.schema(shortlists.schema).parquet(
                f"{table_dir}/batch_id={batch_id - 1}"
            )
            stale_campaigns = checkpointed(
                _find_campaigns_to_recompute(previous, updates, shortlists)
            )
            unchanged = previous.join(updates, "channel_id", "left_anti")
            merged = shortlists.unionByName(unchanged).withColumn(
                "rank", row_number().over(rank_window)
            )
            shortlists = merged.filter(col("rank") <= col("top_n"))
            if not stale_campaigns.isEmpty():
                all_creators = _get_latest_per_channel(
                    read_rows_up_to_batch(spark, creators_dir, batch_id)
                )
                recomputed = build_shortlists(
                    all_creators,
                    campaigns.join(stale_campaigns, "campaign_id", "left_semi"),
                )
                shortlists = shortlists.join(
                    stale_campaigns, "campaign_id", "left_anti"
                ).unionByName(recomputed)
        shortlists.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    timestamped = creators.withColumn(
        "landed_at", col("_metadata.file_modification_time")
    )
    write_batch = with_retention(update_shortlists, table_dir, 1, retained_batches)
    write_batch = with_retention(
        write_batch, creators_dir, WHOLE_TABLE_EVERY, retained_batches
    )
    return start_stream(
        create_batch_writer(timestamped, write_batch), spark, progress_dir, trigger
    )


def read_current_shortlists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest shortlists written by ``maintain_shortlists``."""
    return spark.read.parquet(
        f"{table_dir}/batch_id={get_last_completed_batch(spark, table_dir)}"
    ).drop("top_n")


def register_arrivals(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    progress_dir: str,
    responses_path: str,
    models_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Register creators in the tables under ``tables_dir`` as requests arrive. See ``read_registered_creators``.

    The tables serve as the stream's state: a late, duplicate or replayed request is rejected because its
    creator already exists. Each batch looks up IDs in a sidecar index instead of scanning the tables, and
    reads the responses available when it runs. If ``responses_path`` is the output of ``file_responses_by_key``,
    response partitions are also pruned to the requested channels, so batch cost depends only on its requests.
    """
    requests = spark.readStream.load(
        landing_dir, "parquet", REGISTRATIONS, maxFilesPerTrigger=files_per_batch
    )
    models = load_models(spark, models_dir)

    def register_batch(batch_df: DataFrame, _: int) -> None:
        responses = spark.read.schema(API_RESPONSES).parquet(responses_path)
        resolved = resolve_requests(batch_df, responses)
        store_new_creators(
            resolved, responses, models, tables_dir, as_of, build_index=True
        )

    return start_stream(
        create_batch_writer(requests, register_batch), spark, progress_dir, trigger
    )


def read_registered_creators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all registered creators, with their accepted request and initial predictions."""
    log = spark.read.schema(REGISTRATION_LOG).parquet(
        f"{tables_dir}/registration_log.parquet"
    )
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{tables_dir}/creator_catalog.parquet"
    )
    return log.join(catalog, "channel_id").select(
        "channel_id",
        "request_id",
        "niche",
        "title",
        "videos_added",
        "avg_engagement_rate",
        "size_band",
        "match_score",
        "predicted_band",
    )
