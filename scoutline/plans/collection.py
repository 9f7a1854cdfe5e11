"""Build and refresh the channel and video tables from rosters and raw API responses."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from scoutline.functions.concurrency import run_concurrently
from scoutline.functions.large_groups import BROADCAST_ROWS, salted_join
from scoutline.operators.profiling import (
    channel_summary_metrics,
    write_json_lines,
    write_with_metrics,
)
from scoutline.schemas import API_RESPONSES, CHANNELS, VIDEOS
from scoutline.sources.responses import (
    VIDEOS_PER_CHANNEL,
    traverse_pages,
    get_latest_channels,
    get_latest_pages,
    get_playlist_uploads,
    filter_responses_by_keys,
    extract_video_observations,
)
from scoutline.sources.rosters import listed_channels, parse_lines, read_roster
from scoutline.storage import (
    checkpointed,
    ensure_checkpoint_dir,
    exists,
    is_same_path,
    new_results_path,
    get_progress_marker_name,
    write_file,
    write_table,
)

logger = logging.getLogger(__name__)

COLLECTION_REPORT = """
    channel_id string, niche string, status string, title string, subscriber_count bigint,
    videos_collected bigint, total_video_views bigint"""


def collect_creators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    roster_dir: str | None = None,
    responses_path: str | None = None,
    per_channel: int = VIDEOS_PER_CHANNEL,
) -> DataFrame:
    """Write the roster's channels and their first ``per_channel`` playlist uploads, and return a per-channel report.

    The roster is read from the CSV files under ``roster_dir``, or from ``roster_lines.parquet`` by default.
    A channel is marked as failed if it has no valid response. In addition to ``channels.parquet``,
    ``videos.parquet`` and the report, the job writes ``skipped_files``, ``failed_channels``, ``niche_totals``
    and ``collection_totals``. Nothing is written if the roster is empty. An interrupted run resumes after its
    last completed stage.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_results_path(spark, "collection")
    roster_path = roster_dir or f"{data_dir}/roster_lines.parquet"
    responses_path = responses_path or f"{data_dir}/api_responses.parquet"
    responses = spark.read.schema(API_RESPONSES).parquet(responses_path)
    marker = get_progress_marker_name(spark, [roster_path, responses_path], per_channel)

    # Stage 1: join the roster to the latest response for each channel.
    listed_path = f"{output_dir}/listed_channels.parquet"
    latest_channels = get_latest_channels(responses).withColumn(
        "status", lit("collected")
    )
    if not exists(spark, f"{listed_path}/{marker}"):
        records, layouts = read_roster(spark, roster_path)
        layouts = checkpointed(layouts)
        roster = listed_channels(parse_lines(records, layouts)).select(
            "channel_id", "niche"
        )
        roster_channels = checkpointed(
            roster.join(latest_channels, "channel_id", "left").fillna(
                {"status": "failed"}
            )
        )
        if roster_channels.isEmpty():
            logger.warning(
                "No readable roster file in %s lists a channel, so nothing was written",
                roster_path,
            )
            return spark.createDataFrame([], COLLECTION_REPORT)
        skipped_files = layouts.filter(isnotnull("reason")).select(
            "file_path", "reason", "data_lines"
        )
        writes = [
            lambda: skipped_files.write.mode("overwrite").json(
                f"{output_dir}/skipped_files"
            ),
            lambda: roster_channels.write.mode("overwrite").parquet(listed_path),
        ]
        run_concurrently(spark, writes)
        write_file(spark, f"{listed_path}/{marker}")
    else:
        roster_channels = spark.read.parquet(listed_path)

    # Stage 2: write the collected channels and their videos.
    videos_path = f"{output_dir}/videos.parquet"
    if not exists(spark, f"{videos_path}/{marker}"):
        collected = roster_channels.filter(col("status") == "collected")
        # For a small roster, filter early to avoid parsing and shuffling other channels' playlists and videos.
        request_keys = collected.select(
            explode(array("channel_id", "playlist_id")).alias("request_key")
        )
        if request_keys.count() <= BROADCAST_ROWS:
            responses = filter_responses_by_keys(responses, request_keys)
        uploads = get_playlist_uploads(
            collected, responses, VIDEOS.names[2:], per_channel
        )
        writes = [
            lambda: write_with_metrics(
                collected.select(CHANNELS.names),
                f"{output_dir}/channels.parquet",
                channel_summary_metrics(),
            ),
            lambda: write_with_metrics(
                uploads.select(VIDEOS.names), videos_path, [count("*").alias("videos")]
            ),
        ]
        channel_metrics, video_metrics = run_concurrently(spark, writes)
        per_channel_mean = {
            "videos_per_channel": video_metrics["videos"]
            / max(channel_metrics["channels"], 1)
        }
        write_json_lines(
            spark,
            f"{output_dir}/collection_totals",
            [channel_metrics | video_metrics | per_channel_mean],
        )
        write_file(spark, f"{videos_path}/{marker}")
    videos = spark.read.schema(VIDEOS).parquet(videos_path)

    # Stage 3: build the reports from the written data.
    video_totals = videos.groupBy("channel_id").agg(
        count("*").alias("videos_collected"),
        F.sum("view_count").alias("total_video_views"),
    )
    report = (
        roster_channels.select(
            "channel_id", "niche", "status", "title", "subscriber_count"
        )
        .join(video_totals, "channel_id", "left")
        .fillna(0, ["videos_collected", "total_video_views"])
        .transform(checkpointed)
    )
    has_failed = col("status") == "failed"
    failed_channels = report.filter(has_failed).select("channel_id", "niche")
    niche_totals = report.rollup("niche").agg(
        count_if(~has_failed).alias("collected"),
        count_if(has_failed).alias("failed"),
        F.sum("videos_collected").alias("videos"),
    )
    writes = [
        lambda: report.write.mode("overwrite").parquet(
            f"{output_dir}/collection_report.parquet"
        ),
        lambda: failed_channels.write.mode("overwrite").json(
            f"{output_dir}/failed_channels"
        ),
        lambda: niche_totals.write.mode("overwrite").json(
            f"{output_dir}/niche_totals", ignoreNullFields=False
        ),
    ]
    run_concurrently(spark, writes)
    logger.info(
        "Wrote channels, videos, failed channels and totals by niche to %s", output_dir
    )
    return report


def find_first_videos_and_missing_pages(
    responses: DataFrame, playlists: DataFrame, per_channel: int
) -> DataFrame:
    """Return each playlist's first ``video_ids`` and, if a missing page truncates them, its ``missing_token``.

    Each page that is referenced but not available gets a single-item placeholder. Normal pagination then reaches
    a placeholder if and only if a page is missing within the first ``per_channel`` positions.
    """
    join_keys = ["playlist_id", "page_token"]
    pages = checkpointed(get_latest_pages(responses))
    next_pages = pages.select(
        "playlist_id", col("page.next_token").alias("page_token")
    ).dropna()
    first_pages = playlists.select("playlist_id", lit("").alias("page_token")).dropna()
    missing_pages = checkpointed(
        next_pages.unionByName(first_pages)
        .distinct()
        .join(pages, join_keys, "left_anti")
    )
    null_string = lit(None).cast("string")
    placeholder = struct(
        null_string.alias("next_token"), array(null_string).alias("video_ids")
    )

    items = traverse_pages(
        pages.unionByName(missing_pages.withColumn("page", placeholder)),
        last_position=per_channel,
    )
    return (
        items.join(
            missing_pages.withColumn("missing_token", col("page_token")),
            join_keys,
            "left",
        )
        .groupBy("playlist_id")
        .agg(
            collect_set("video_id").alias("video_ids"),
            F.max("missing_token").alias("missing_token"),
        )
    )


def collection_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    roster_dir: str | None = None,
    responses_path: str | None = None,
    per_channel: int = VIDEOS_PER_CHANNEL,
) -> DataFrame:
    """Write ``backlog.parquet``, with one row per resource still to be fetched for the roster's channels.

    A channel with no valid response gets a single row. Other channels get a row for the missing page that truncates
    their uploads playlist, and for each video in the first ``per_channel`` positions that has no details. Each row
    identifies the API request to make and counts its previous ``attempts``, successful or not.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_results_path(spark, "backlog")
    responses = spark.read.schema(API_RESPONSES).parquet(
        responses_path or f"{data_dir}/api_responses.parquet"
    )
    roster = listed_channels(
        parse_lines(
            *read_roster(spark, roster_dir or f"{data_dir}/roster_lines.parquet")
        )
    )

    fetched = get_latest_channels(responses).select(
        "channel_id", "playlist_id", lit(True).alias("is_described")
    )
    channels = checkpointed(
        roster.select("channel_id", "niche").join(fetched, "channel_id", "left")
    )
    playlists = find_first_videos_and_missing_pages(responses, channels, per_channel)
    uploads = checkpointed(
        salted_join(
            channels.dropna(subset="playlist_id"),
            playlists,
            "playlist_id",
            "channel_id",
        )
    )

    def build_requests(
        df: DataFrame, endpoint: str, key_col: str, page_token: Column, video_id: Column
    ) -> DataFrame:
        cols = [
            lit(endpoint).alias("endpoint"),
            col(key_col).alias("request_key"),
            page_token.alias("page_token"),
        ]
        return df.select("channel_id", "niche", *cols, video_id.alias("video_id"))

    observed = (
        extract_video_observations(responses)
        .select("channel_id", "video_id")
        .distinct()
    )
    missing_videos = uploads.withColumn("video_id", explode("video_ids")).join(
        observed, observed.columns, "left_anti"
    )
    truncated = uploads.filter(isnotnull("missing_token"))
    empty_str = lit("")
    pending = (
        build_requests(
            channels.filter(isnull("is_described")),
            "channels",
            "channel_id",
            empty_str,
            empty_str,
        )
        .unionByName(
            build_requests(
                truncated,
                "playlist_items",
                "playlist_id",
                col("missing_token"),
                empty_str,
            )
        )
        .unionByName(
            build_requests(
                missing_videos, "videos", "channel_id", empty_str, col("video_id")
            )
        )
    )

    request = struct("endpoint", "request_key", "page_token").alias("request")
    attempts = responses.groupBy(request).agg(
        count_distinct("response_id").alias("attempts")
    )
    # Salt the join to handle skew: any number of channels can share the same missing page.
    backlog = salted_join(
        checkpointed(pending.select("*", request)),
        attempts,
        "request",
        "channel_id",
        "left",
    )
    return write_table(
        backlog.drop("request").fillna(0, "attempts"), f"{output_dir}/backlog.parquet"
    )


def upsert_channels(channels: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the stored channels and record the ``action`` taken for each row.

    New channels are inserted with a null niche. Existing channels keep their niche and are updated unless
    the stored row is at least as recent.
    """
    attributes = struct(
        *(name for name in CHANNELS.names if name not in ("channel_id", "niche"))
    )
    action = (
        when(isnull("stored"), "inserted")
        .when(
            isnull("fresh") | (col("stored.collected_at") >= col("fresh.collected_at")),
            "kept",
        )
        .otherwise("updated")
    )
    return (
        channels.select("channel_id", "niche", attributes.alias("stored"))
        .join(
            updates.select("channel_id", attributes.alias("fresh")),
            "channel_id",
            "full",
        )
        .withColumn("action", action)
        .withColumn(
            "figures",
            when(col("action") == "kept", col("stored")).otherwise(col("fresh")),
        )
        .select("channel_id", "figures.*", "niche", "action")
    )


def upsert_channel_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new API responses into the channel table and record the ``action`` taken for each row.

    Stale responses never overwrite newer data, and niches are preserved. The result is written to
    ``output_dir`` and the source table is not modified, so an interrupted run loses no data.
    """
    output_dir = output_dir or new_results_path(spark, "channels")
    if is_same_path(spark, data_dir, output_dir):
        raise ValueError(
            f"The table in {data_dir} is read while the merged one is written; choose another output_dir"
        )
    channels = spark.read.schema(CHANNELS).parquet(f"{data_dir}/channels.parquet")
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    return write_table(
        upsert_channels(channels, get_latest_channels(responses)),
        f"{output_dir}/channels.parquet",
    )
