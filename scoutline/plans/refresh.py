"""Refresh the stored tables from new API responses and report the resulting shortlist changes."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from scoutline.functions.concurrency import run_concurrently
from scoutline.operators.features import (
    DEFAULT_AS_OF,
    build_labelled_catalog,
    compute_channel_metrics,
    measure_small_channels,
    exclude_channels,
)
from scoutline.operators.scoring import Model, load_models
from scoutline.plans.collection import upsert_channels
from scoutline.plans.serving import (
    RECOMMENDATION,
    get_servable_creators,
    shortlist_creators,
)
from scoutline.schemas import API_RESPONSES, CAMPAIGNS, CHANNELS, VIDEOS
from scoutline.sources.responses import (
    VIDEOS_PER_CHANNEL,
    get_latest_channels,
    get_playlist_uploads,
)
from scoutline.storage import (
    checkpointed,
    ensure_checkpoint_dir,
    is_same_path,
    new_results_path,
    write_table,
)

logger = logging.getLogger(__name__)


def diff_shortlists(old_shortlists: DataFrame, new_shortlists: DataFrame) -> DataFrame:
    """Return one row per campaign and creator on either shortlist, marked 'entered', 'left', 'moved' or 'same'."""
    join_keys = ["campaign_id", "channel_id"]
    old = old_shortlists.select(
        *join_keys, col("rank").alias("old_rank"), col("match_score").alias("old_score")
    )
    new = new_shortlists.select(
        *join_keys, col("rank").alias("new_rank"), col("match_score").alias("new_score")
    )
    change = (
        when(isnull("old_rank"), "entered")
        .when(isnull("new_rank"), "left")
        .when(col("old_rank") != col("new_rank"), "moved")
        .otherwise("same")
    )
    return old.join(new, join_keys, "full").withColumn("change", change)


def _build_shortlists(
    catalog: DataFrame, campaigns: DataFrame, models: list[Model]
) -> DataFrame:
    return shortlist_creators(get_servable_creators(catalog), campaigns, models).select(
        RECOMMENDATION
    )


def recollect_and_rerank(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    responses_path: str | None = None,
    campaigns_path: str | None = None,
    models_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh channels, videos and features from API responses, and return each campaign's shortlist changes.

    Channels are upserted as in ``upsert_channel_stats``. If the responses contain uploads for an inserted or updated
    channel, they replace all of its stored videos; other video rows are unchanged. The old and new shortlists use
    the same models and ``as_of``, so any rank change is caused by the data alone.

    The three tables, ``shortlists.parquet`` and ``shortlist_changes.parquet`` are written to ``output_dir``, which
    can be the next refresh's ``data_dir``. The source tables are not modified, so an interrupted run is safe to retry.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_results_path(spark, "refresh")
    if is_same_path(spark, data_dir, output_dir):
        raise ValueError(
            f"The tables in {data_dir} are read while the new ones are written; choose another output_dir"
        )
    channels = spark.read.schema(CHANNELS).parquet(f"{data_dir}/channels.parquet")
    videos = spark.read.schema(VIDEOS).parquet(f"{data_dir}/videos.parquet")
    responses = spark.read.schema(API_RESPONSES).parquet(
        responses_path or f"{data_dir}/api_responses.parquet"
    )
    campaigns = spark.read.schema(CAMPAIGNS).parquet(
        campaigns_path or f"{data_dir}/campaigns.parquet"
    )
    models = load_models(spark, models_dir or data_dir)

    def refresh_channels() -> tuple[DataFrame, DataFrame]:
        updates = checkpointed(get_latest_channels(responses))
        merged = checkpointed(upsert_channels(channels, updates))
        changed_channels = updates.join(
            merged.filter(col("action") != "kept"), "channel_id", "left_semi"
        )
        uploads = get_playlist_uploads(
            changed_channels, responses, VIDEOS.names[2:], VIDEOS_PER_CHANNEL
        )
        return merged.select(CHANNELS.names), checkpointed(uploads.select(VIDEOS.names))

    # Aggregate the stored videos only once, so channels with unchanged videos keep exactly the same metrics.
    (new_channels, uploads), metrics = run_concurrently(
        spark, [refresh_channels, compute_channel_metrics(videos).checkpoint]
    )
    replaced_ids = checkpointed(uploads.select("channel_id").distinct())
    new_videos = (
        exclude_channels(videos, replaced_ids).unionByName(uploads).select(VIDEOS.names)
    )
    new_metrics = metrics.join(replaced_ids, "channel_id", "left_anti").unionByName(
        measure_small_channels(uploads)
    )

    def build_old_shortlists() -> DataFrame:
        return checkpointed(
            _build_shortlists(
                build_labelled_catalog(channels, metrics, as_of), campaigns, models
            )
        )

    def write_new_shortlists() -> DataFrame:
        catalog = build_labelled_catalog(new_channels, new_metrics, as_of)
        catalog = write_table(catalog, f"{output_dir}/creator_catalog.parquet")
        return write_table(
            _build_shortlists(catalog, campaigns, models),
            f"{output_dir}/shortlists.parquet",
        )

    writes = [
        partial(write_table, new_channels, f"{output_dir}/channels.parquet"),
        partial(write_table, new_videos, f"{output_dir}/videos.parquet"),
    ]
    old_shortlists, new_shortlists, *_ = run_concurrently(
        spark, [build_old_shortlists, write_new_shortlists, *writes]
    )
    logger.info("Wrote the refreshed tables and shortlists to %s", output_dir)
    return write_table(
        diff_shortlists(old_shortlists, new_shortlists),
        f"{output_dir}/shortlist_changes.parquet",
    )
