"""Compute 24 features and rule-based labels for each creator from the stored channels and videos.

Video rows are not deduplicated, and null counts are treated as 0. Sums, means and standard deviations use
partial aggregation before the shuffle, so they are unaffected by skew. Exact medians and view consistency
can't be partially aggregated; see ``compute_channel_metrics`` for how they handle skewed channels.

There is no ground truth for a creator's return to a brand, so both training labels are derived from rules.
"""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc_nulls_last,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    row_number,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from scoutline.functions.large_groups import (
    BROADCAST_ROWS,
    exact_quantile,
    join_skewed_keys,
    assign_range_slices,
    with_running_totals,
)
from scoutline.functions.parsing import MICROSECONDS_PER_DAY
from scoutline.operators.profiling import write_catalog
from scoutline.schemas import CHANNELS, CREATOR_CATALOG, LABELS, VIDEOS
from scoutline.sources.bucketed_tables import (
    create_store,
    read_skewed_channels,
    read_store,
)
from scoutline.storage import (
    checkpointed,
    ensure_checkpoint_dir,
    exists,
    is_same_path,
    new_results_path,
)

logger = logging.getLogger(__name__)

# Fixed default timestamps. Jobs never read the system clock, so runs are reproducible.
DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=UTC)
DEFAULT_CUT_OFF = datetime(2025, 12, 1, tzinfo=UTC)

MAX_LOYALTY = 10.0

# Channels with more video rows than this are treated as skewed keys.
CROWDED_ROWS = 100_000

# Spark's quantile sketch has a relative rank error of at most 1 / accuracy. These two approximate
# quantiles are ten times that distance from 0.5, so they always bound the exact median.
SKETCH_ACCURACY = 10_000
MEDIAN_BRACKET = [0.499, 0.501]

MEDIANS = {"median_views": "view_count", "median_engagement_rate": "engagement_rate"}
VOTES = [
    "vote_engagement",
    "vote_loyalty",
    "vote_consistency",
    "vote_activity",
    "vote_micro",
]


# Per-channel video metrics


def with_engagement_rate(videos: DataFrame) -> DataFrame:
    """Fill null counts with 0 and add each video's likes plus comments per view. The rate isn't capped at 1."""
    rate = (col("like_count").cast("double") + col("comment_count")) / (
        col("view_count") + 1.0
    )
    return videos.fillna(0, ["view_count", "like_count", "comment_count"]).withColumn(
        "engagement_rate", rate
    )


def channel_totals(videos: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the per-channel metrics that support partial aggregation. Also works on a streaming DataFrame."""
    span_micros = unix_micros(F.max("published_at")) - unix_micros(
        F.min("published_at")
    )
    totals = (
        with_engagement_rate(videos.filter(isnotnull("channel_id")))
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("video_rows"),
            F.count("video_id").alias("videos_collected"),
            avg("view_count").alias("avg_views"),
            stddev_samp("view_count").alias("std_views"),
            F.sum("view_count").alias("total_video_views"),
            avg("like_count").alias("avg_likes"),
            F.sum("like_count").alias("total_likes"),
            avg("comment_count").alias("avg_comments"),
            F.sum("comment_count").alias("total_comments"),
            avg("engagement_rate").alias("avg_engagement_rate"),
            stddev_samp("engagement_rate").alias("er_stability"),
            F.count("published_at").alias("dated_videos"),
            floor(span_micros / MICROSECONDS_PER_DAY).alias("span_days"),
            *extra_aggs,
        )
    )
    dated_videos = col("dated_videos")
    rate = col("avg_engagement_rate")
    weeks = greatest(col("span_days") / 7, lit(1.0))
    return totals.withColumns(
        {
            "posts_per_week": when(dated_videos < 2, 0.0).otherwise(
                dated_videos / weeks
            ),
            "view_stability": col("std_views") / (col("avg_views") + 1),
            "er_band": when(rate < 0.02, "low")
            .when(rate < 0.05, "medium")
            .otherwise("high"),
        }
    )


def crowded_channels(videos: DataFrame) -> DataFrame:
    """Return the ids of skewed channels, which have too many rows for one task. Scans only ``channel_id``."""
    ensure_checkpoint_dir(videos.sparkSession)
    row_counts = videos.filter(isnotnull("channel_id")).groupBy("channel_id").count()
    return checkpointed(
        row_counts.filter(col("count") > CROWDED_ROWS).select("channel_id")
    )


def exclude_channels(videos: DataFrame, channel_ids: DataFrame) -> DataFrame:
    """Drop the videos of the given channels. Rows with a null ``channel_id`` are kept."""
    if channel_ids.count() <= BROADCAST_ROWS:
        return videos.join(broadcast(channel_ids), "channel_id", "left_anti")
    skewed_ids = crowded_channels(videos)
    with_channel = videos.filter(isnotnull("channel_id"))
    non_skewed = join_skewed_keys(with_channel, skewed_ids, "left_anti").join(
        channel_ids, "channel_id", "left_anti"
    )
    skewed = join_skewed_keys(
        with_channel,
        skewed_ids.join(channel_ids, "channel_id", "left_anti"),
        "left_semi",
    )
    return non_skewed.unionByName(skewed).unionByName(
        videos.filter(isnull("channel_id"))
    )


def compute_channel_metrics(
    videos: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Compute ``channel_totals``, both exact medians and view consistency for each channel.

    A non-skewed channel's values are collected into one row, while a skewed channel's stay distributed
    across the cluster. Both paths use every row and give the same result. ``only`` optionally restricts
    the computation to the channels it contains.
    """
    skewed = crowded_channels(videos)
    has_skew = not skewed.isEmpty()
    non_skewed = join_skewed_keys(videos, skewed, "left_anti") if has_skew else videos
    if only is not None:
        non_skewed = non_skewed.join(only, "channel_id", "left_semi")
        skewed = skewed.join(only, "channel_id", "left_semi")

    metrics = measure_small_channels(non_skewed)
    if has_skew:
        metrics = metrics.unionByName(
            _compute_skewed_channel_metrics(
                join_skewed_keys(videos, skewed, "left_semi")
            )
        )
    return metrics


def measure_small_channels(videos: DataFrame) -> DataFrame:
    """Compute metrics for non-skewed channels in one shuffle, collecting views and rates alongside the totals."""
    totals = channel_totals(
        videos,
        sort_array(collect_list(col("view_count").cast("double"))).alias("views"),
        sort_array(collect_list("engagement_rate")).alias("rates"),
    )
    views = col("views")
    rates = col("rates")
    row_count = col("video_rows")
    lower_index = floor((row_count - 1) / 2)
    upper_index = floor(row_count / 2)
    return totals.withColumns(
        {
            "median_views": (views[lower_index] + views[upper_index]) / 2,
            "median_engagement_rate": (rates[lower_index] + rates[upper_index]) / 2,
            "view_consistency": size(
                F.filter(views, lambda count: count >= col("avg_views") / 2)
            )
            / row_count,
        }
    ).drop("views", "rates")


def _compute_skewed_channel_metrics(videos: DataFrame) -> DataFrame:
    """Compute metrics for skewed channels in two scans, shuffling only a small fraction of their rows.

    The first scan computes the totals and narrow bounds around each median. The second clamps all values
    to those bounds. Clamping preserves the median but leaves few distinct values, so partial aggregation
    collapses most rows before the shuffle.
    """
    ensure_checkpoint_dir(videos.sparkSession)
    median_bounds = [
        percentile_approx(
            col(column).cast("double"), MEDIAN_BRACKET, SKETCH_ACCURACY
        ).alias(f"{column}_bracket")
        for column in MEDIANS.values()
    ]
    totals = checkpointed(channel_totals(videos, *median_bounds))

    clamped = [
        least(
            greatest(column, get(f"{column}_bracket", 0)), get(f"{column}_bracket", 1)
        ).alias(median)
        for median, column in MEDIANS.items()
    ]
    value_counts = (
        join_skewed_keys(with_engagement_rate(videos), totals)
        .groupBy("channel_id", *clamped)
        .agg(
            F.count("*").alias("rows"),
            count_if(col("view_count") >= col("avg_views") / 2).alias("well_viewed"),
        )
        .unpivot(
            ["channel_id", "rows", "well_viewed"], list(MEDIANS), "measure", "value"
        )
        .groupBy("channel_id", "measure", "value")
        .agg(F.sum("rows").alias("rows"), F.sum("well_viewed").alias("well_viewed"))
    )
    group_keys = ["channel_id", "measure"]
    medians = (
        with_running_totals(
            assign_range_slices(value_counts, group_keys, ["value"]),
            group_keys,
            ["value"],
            ["rows"],
        )
        .groupBy(*group_keys)
        .agg(
            exact_quantile("value", "rows", 0.5).alias("median"),
            (F.sum("well_viewed") / F.sum("rows")).alias("view_consistency"),
        )
        .groupBy("channel_id", "view_consistency")
        .pivot("measure", list(MEDIANS))
        .max("median")
    )
    return totals.join(medians, "channel_id").drop(
        "view_count_bracket", "engagement_rate_bracket"
    )


def recent_videos(
    spark: SparkSession, data_dir: str, per_channel: int = 30
) -> DataFrame:
    """Return each channel's most recently published videos, ranked from 1 with null dates last."""
    videos = spark.read.schema(VIDEOS).parquet(f"{data_dir}/videos.parquet")
    recency_window = Window.partitionBy("channel_id").orderBy(
        desc_nulls_last("published_at"), "video_id"
    )
    return (
        videos.filter(isnotnull("channel_id") & isnotnull("video_id"))
        .groupBy("channel_id", "video_id")
        .agg(F.max("published_at").alias("published_at"))
        # A literal rank limit lets Spark apply the per-channel limit in each task before the shuffle.
        .withColumn("rank", row_number().over(recency_window))
        .filter(col("rank") <= per_channel)
        .select("channel_id", "rank", "video_id", "published_at")
    )


def video_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored video with its engagement rate and null counts filled with 0."""
    videos = spark.read.schema(VIDEOS).parquet(f"{data_dir}/videos.parquet")
    return with_engagement_rate(
        videos.select(
            "video_id", "channel_id", "view_count", "like_count", "comment_count"
        )
    )


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, likes, comments and engagement per channel. Standard deviations are null for a single video."""
    videos = spark.read.schema(VIDEOS).parquet(f"{data_dir}/videos.parquet")
    return compute_channel_metrics(videos).select(
        "channel_id",
        "avg_views",
        "median_views",
        "std_views",
        "total_video_views",
        "avg_likes",
        "total_likes",
        "avg_comments",
        "total_comments",
        "avg_engagement_rate",
        "median_engagement_rate",
        "er_stability",
        "videos_collected",
        "view_stability",
        "er_band",
    )


def approx_channel_medians(
    spark: SparkSession, data_dir: str, accuracy: int = 1_000
) -> DataFrame:
    """Estimate channel medians in one scan with a mergeable sketch. Relative rank error is at most 1 / ``accuracy``."""
    videos = spark.read.schema(VIDEOS).parquet(f"{data_dir}/videos.parquet")
    return (
        with_engagement_rate(videos.filter(isnotnull("channel_id")))
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("video_rows"),
            percentile_approx(col("view_count").cast("double"), 0.5, accuracy).alias(
                "median_views"
            ),
            percentile_approx("engagement_rate", 0.5, accuracy).alias(
                "median_engagement_rate"
            ),
        )
    )


def view_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each channel's videos with at least half of its mean views."""
    videos = (
        spark.read.schema(VIDEOS)
        .parquet(f"{data_dir}/videos.parquet")
        .filter(isnotnull("channel_id"))
        .select("channel_id", zeroifnull("view_count").alias("view_count"))
    )
    skewed = crowded_channels(videos)
    mean = avg("view_count")
    channel_window = Window.partitionBy("channel_id")
    share = count_if(col("view_count") >= col("avg_views") / 2) / F.count("*")
    aggs = [F.count("*").alias("video_rows"), share.alias("view_consistency")]

    has_skew = not skewed.isEmpty()
    non_skewed = join_skewed_keys(videos, skewed, "left_anti") if has_skew else videos
    shares = (
        non_skewed.withColumn("avg_views", mean.over(channel_window))
        .groupBy("channel_id")
        .agg(*aggs)
    )
    if has_skew:
        # A window would shuffle all of a skewed channel's rows to one task, so join its mean back instead.
        means = (
            join_skewed_keys(videos, skewed, "left_semi")
            .groupBy("channel_id")
            .agg(mean.alias("avg_views"))
        )
        shares = shares.unionByName(
            join_skewed_keys(videos, checkpointed(means))
            .groupBy("channel_id")
            .agg(*aggs)
        )
    return shares


def posting_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute videos per week over the whole days between each channel's first and last video (minimum one week)."""
    videos = spark.read.schema(VIDEOS).parquet(f"{data_dir}/videos.parquet")
    return channel_totals(videos).select(
        "channel_id", "dated_videos", "span_days", "posts_per_week"
    )


# Channel-level features


def with_subscriber_view_ratio(creators: DataFrame) -> DataFrame:
    """Add mean views per subscriber. A null subscriber count defaults to 1; without videos the ratio is null."""
    ratio = col("avg_views") / (coalesce("subscriber_count", lit(1)) + 1.0)
    return creators.withColumn(
        "subscriber_view_ratio", when(ratio > MAX_LOYALTY, MAX_LOYALTY).otherwise(ratio)
    )


def with_age_and_size(channels: DataFrame, as_of: datetime) -> DataFrame:
    """Add the size band and the channel age in months (whole days / 30). Age is null without a creation date."""
    days = floor(
        (unix_micros(lit(as_of)) - unix_micros("created_at")) / MICROSECONDS_PER_DAY
    )
    subscribers = zeroifnull("subscriber_count")
    size_band = (
        when(subscribers < 10_000, "nano")
        .when(subscribers < 100_000, "micro")
        .when(subscribers < 1_000_000, "mid")
        .otherwise("mega")
    )
    return channels.withColumns(
        {"channel_age_months": days / 30, "size_band": size_band}
    )


def loyalty_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean views per subscriber for every channel with videos, even those missing from the channels table."""
    videos = spark.read.schema(VIDEOS).parquet(f"{data_dir}/videos.parquet")
    channels = spark.read.schema(CHANNELS).parquet(f"{data_dir}/channels.parquet")
    views = (
        videos.filter(isnotnull("channel_id"))
        .groupBy("channel_id")
        .agg(avg(zeroifnull("view_count")).alias("avg_views"))
    )
    creators = views.join(
        channels.select("channel_id", "subscriber_count"), "channel_id", "left"
    )
    return with_subscriber_view_ratio(creators).drop("subscriber_count")


def channel_base_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the features that don't depend on videos. Numeric nulls become 0 and string nulls become '0'."""
    channels = spark.read.schema(CHANNELS).parquet(f"{data_dir}/channels.parquet")
    columns = [
        "channel_id",
        "title",
        "subscriber_count",
        "total_views",
        "video_count",
        "country",
        "niche",
    ]
    return (
        with_age_and_size(channels, as_of)
        .select(*columns, "channel_age_months", "size_band")
        .fillna(0)
        .fillna("0")
    )


# Labels


def majority_vote(votes: Sequence[str]) -> Column:
    """Return the majority-vote match label. Ties count as a match; if all rules abstain, use the engagement rate."""
    margin = sum(zeroifnull(col(vote) - 0.5) for vote in votes)
    return (
        when(coalesce(*votes).isNull(), col("avg_engagement_rate") > 0.02)
        .otherwise(margin >= 0)
        .cast("int")
    )


def with_match_label(creators: DataFrame) -> DataFrame:
    """Add the votes of five labelling rules (1, 0 or null to abstain) and their majority as ``match_quality``.

    Ties count as a match. If all rules abstain, fall back to the engagement rate. Numeric inputs must not be null.
    """
    rate = col("avg_engagement_rate")
    loyalty = col("subscriber_view_ratio")
    rate_stddev = col("er_stability")
    posts = col("posts_per_week")
    is_consistent = (rate_stddev < 0.02) & (col("view_consistency") > 0.6)
    with_votes = creators.withColumns(
        {
            "vote_engagement": when(rate > 0.04, 1).when(rate < 0.01, 0),
            "vote_loyalty": when(loyalty > 0.3, 1).when(loyalty < 0.05, 0),
            "vote_consistency": when(is_consistent, 1).when(rate_stddev > 0.05, 0),
            "vote_activity": when(posts >= 1, 1).when(posts < 0.25, 0),
            "vote_micro": when((col("size_band") == "micro") & (rate > 0.05), 1),
        }
    )
    return with_votes.withColumn("match_quality", majority_vote(VOTES))


def with_roi_label(creators: DataFrame) -> DataFrame:
    """Add ``roi_points`` (-1 to 6) and the corresponding ``roi_band``. Numeric inputs must not be null."""
    rate = col("avg_engagement_rate")
    loyalty = col("subscriber_view_ratio")
    size_band = col("size_band")
    points = (
        when(rate > 0.05, 2).when(rate > 0.025, 1).otherwise(0)
        + when(loyalty > 0.4, 2).when(loyalty > 0.15, 1).otherwise(0)
        + when(col("view_consistency") > 0.7, 1).otherwise(0)
        + when(size_band == "micro", 1).when(size_band == "mega", -1).otherwise(0)
    )
    band = when(col("roi_points") >= 4, 2).when(col("roi_points") >= 2, 1).otherwise(0)
    return creators.withColumn("roi_points", points).withColumn("roi_band", band)


def fill_missing_labels(catalog: DataFrame) -> DataFrame:
    """Fill null labels using the labelling rules. All other values, including null features, are unchanged."""
    labelled = with_roi_label(
        with_match_label(
            catalog.withColumn("stored", struct(*catalog.columns)).fillna(0)
        )
    )
    stored = {name: col("stored")[name] for name in catalog.columns}
    filled = {name: coalesce(stored[name], name) for name in LABELS.values()}
    return labelled.withColumns(stored | filled).select(catalog.columns)


def match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the match label for each creator in the catalog and return it with each rule's vote."""
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )
    return with_match_label(catalog.fillna(0)).select(
        "channel_id", *VOTES, "match_quality"
    )


def roi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the return-on-investment (ROI) points and band for each creator in the catalog."""
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )
    return with_roi_label(catalog.fillna(0)).select(
        "channel_id", "roi_points", "roi_band"
    )


def label_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and agreement statistics for the five match labelling rules.

    Among the creators a rule votes on, ``overlapping`` counts those where another rule also votes, ``conflicting``
    where another votes the opposite, ``outvoted`` where the label differs from its vote, and ``decisive`` where the
    label would change if only this rule abstained. Stored labels are ignored. The catalog is scanned once.
    """
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )
    label, audits = col("match_quality"), []
    for name in VOTES:
        vote = col(name)
        other_votes = [other for other in VOTES if other != name]
        audit = struct(
            lit(name.removeprefix("vote_")).alias("rule_name"),
            F.count("*").alias("creators"),
            count_if(vote == 1).alias("votes_for"),
            count_if(vote == 0).alias("votes_against"),
            try_divide(F.count(vote), F.count("*")).alias("coverage"),
            count_if(vote.isNotNull() & coalesce(*other_votes).isNotNull()).alias(
                "overlapping"
            ),
            count_if((1 - vote).isin(*map(col, other_votes))).alias("conflicting"),
            count_if(vote != label).alias("outvoted"),
            count_if(vote.isNotNull() & (majority_vote(other_votes) != label)).alias(
                "decisive"
            ),
        )
        audits.append(audit)
    return (
        with_match_label(catalog.fillna(0))
        .agg(array(*audits).alias("rules"))
        .select(inline("rules"))
    )


# Full feature table


def build_labelled_catalog(
    channels: DataFrame, metrics: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one catalog row per channel, with nulls filled. Without videos, metrics are 0 and ``er_band`` is '0'."""
    creators = with_age_and_size(channels, as_of).join(metrics, "channel_id", "left")
    filled = with_subscriber_view_ratio(creators).fillna(0).fillna("0")
    return with_roi_label(with_match_label(filled)).select(CREATOR_CATALOG.names)


def build_creator_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the table of features and labels as ``creator_catalog.parquet``, and report on it in JSON."""
    output_dir = output_dir or new_results_path(spark, "features")
    channels = spark.read.schema(CHANNELS).parquet(f"{data_dir}/channels.parquet")
    videos = spark.read.schema(VIDEOS).parquet(f"{data_dir}/videos.parquet")

    write_catalog(
        build_labelled_catalog(channels, compute_channel_metrics(videos), as_of),
        output_dir,
    )
    logger.info(
        "Wrote the feature table, its summary and its distributions to %s", output_dir
    )
    return spark.read.schema(CREATOR_CATALOG).parquet(
        f"{output_dir}/creator_catalog.parquet"
    )


def build_catalog_from_store(
    spark: SparkSession, store_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the catalog from a store of bucketed tables without shuffling its channels or bucketed videos."""
    channels, videos, skewed_videos = read_store(spark, store_dir)
    skewed = read_skewed_channels(spark, store_dir)
    if skewed.isEmpty():
        return build_labelled_catalog(channels, compute_channel_metrics(videos), as_of)
    # A union would lose the bucketing, so join skewed and non-skewed metrics to their channels separately.
    non_skewed = build_labelled_catalog(
        join_skewed_keys(channels, skewed, "left_anti"),
        compute_channel_metrics(videos),
        as_of,
    )
    metrics = _compute_skewed_channel_metrics(skewed_videos)
    return non_skewed.unionByName(
        build_labelled_catalog(
            join_skewed_keys(channels, skewed, "left_semi"), metrics, as_of
        )
    )


def compact_store(
    spark: SparkSession, store_dir: str, new_store_dir: str, buckets: int
) -> None:
    """Compact a store into a new one with one file per bucket. The source store is not modified.

    Every append adds a file to each bucket, and a channel that becomes skewed through appends stays in its bucket,
    where a single task reads it. Compaction recomputes the skewed channels and stores their videos separately.
    """
    channels, bucketed_videos, skewed_videos = read_store(spark, store_dir)
    videos = bucketed_videos.unionByName(skewed_videos)
    create_store(channels, videos, crowded_channels(videos), new_store_dir, buckets)


def bucketed_creator_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    buckets: int = 0,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the same output as ``build_creator_features``, using bucketed tables to avoid shuffling the inputs.

    If no store exists at ``store_dir``, one is created from the channels and videos in ``data_dir``. ``buckets``
    defaults to the session's shuffle partition count. Later runs read only the store; use ``append_channels``
    and ``append_videos`` to add data, and ``compact_store`` to compact it.
    """
    output_dir = output_dir or new_results_path(spark, "features")
    store_dir = store_dir or f"{output_dir}/store"
    if not exists(spark, f"{store_dir}/layout.json"):
        channels = spark.read.schema(CHANNELS).parquet(f"{data_dir}/channels.parquet")
        videos = spark.read.schema(VIDEOS).parquet(f"{data_dir}/videos.parquet")
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        create_store(channels, videos, crowded_channels(videos), store_dir, buckets)

    write_catalog(build_catalog_from_store(spark, store_dir, as_of), output_dir)
    return spark.read.schema(CREATOR_CATALOG).parquet(
        f"{output_dir}/creator_catalog.parquet"
    )


def refresh_changed_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_path: str | None = None,
    cut_off: datetime = DEFAULT_CUT_OFF,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Recompute the creators with videos collected since ``cut_off`` and upsert them into the feature table.

    ``features_path`` is the table as of the cut-off; if omitted, as on a first run, it is built first. That
    table is not modified and the merged result goes to ``output_dir``, so an interrupted refresh loses no data.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_results_path(spark, "features")
    merged_path = f"{output_dir}/creator_catalog.parquet"
    channels = spark.read.schema(CHANNELS).parquet(f"{data_dir}/channels.parquet")
    videos = spark.read.schema(VIDEOS).parquet(f"{data_dir}/videos.parquet")
    is_new_video = col("collected_at") >= lit(cut_off)

    if features_path is None:
        features_path = f"{output_dir}/catalog_at_cut_off.parquet"
        earlier_videos = videos.filter(isnull("collected_at") | ~is_new_video)
        initial_catalog = build_labelled_catalog(
            channels, compute_channel_metrics(earlier_videos), as_of
        )
        initial_catalog.write.mode("overwrite").parquet(features_path)
    if is_same_path(spark, features_path, merged_path):
        raise ValueError(
            f"{features_path} is read while the merged table is written; choose another output_dir"
        )
    stored = spark.read.schema(CREATOR_CATALOG).parquet(features_path)

    # Channels added since the table was built also count as stale.
    with_new_videos = videos.filter(is_new_video).select("channel_id").distinct()
    up_to_date = stored.join(with_new_videos, "channel_id", "left_anti")
    stale_ids = checkpointed(
        channels.select("channel_id").join(up_to_date, "channel_id", "left_anti")
    )
    # Broadcast a small set of stale ids so that other channels' videos are filtered out before the shuffle.
    if stale_ids.count() <= BROADCAST_ROWS:
        stale_ids = broadcast(stale_ids)

    stale_channels = channels.join(stale_ids, "channel_id", "left_semi")
    recomputed = build_labelled_catalog(
        stale_channels, compute_channel_metrics(videos, only=stale_ids), as_of
    )
    unchanged = stored.join(stale_ids, "channel_id", "left_anti").withColumn(
        "refreshed", lit(False)
    )
    merged = unchanged.unionByName(recomputed.withColumn("refreshed", lit(True)))

    merged.write.mode("overwrite").parquet(merged_path)
    return spark.read.schema(merged.schema).parquet(merged_path)
