"""Profiling and data quality checks for the channel, video and creator catalog tables."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    log10,
    map_from_arrays,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from scoutline.functions.large_groups import (
    exact_quantile,
    assign_range_slices,
    with_running_totals,
)
from scoutline.schemas import CHANNELS, CREATOR_CATALOG, NUMERIC_FEATURES, VIDEOS
from scoutline.storage import write_file

# Maps the video service's category IDs to display names.
CATEGORY_NAMES = {
    "1": "Film & Animation",
    "2": "Autos & Vehicles",
    "10": "Music",
    "15": "Pets & Animals",
    "17": "Sports",
    "19": "Travel & Events",
    "20": "Gaming",
    "22": "People & Blogs",
    "23": "Comedy",
    "24": "Entertainment",
    "25": "News & Politics",
    "26": "Howto & Style",
    "27": "Education",
    "28": "Science & Technology",
    "29": "Nonprofits & Activism",
}

# All values the feature job can produce for each column in the distribution report.
BUILT_VALUES = {
    "size_band": ["nano", "micro", "mid", "mega"],
    "er_band": ["0", "low", "medium", "high"],
    "match_quality": ["0", "1"],
    "roi_band": ["0", "1", "2"],
}


# Metrics observed during a write, which avoids an extra scan


def write_with_metrics(rows: DataFrame, path: str, metrics: Sequence[Column]) -> dict:
    """Overwrite a Parquet table and return the given aggregate metrics for the rows written."""
    observation = Observation()
    rows.observe(observation, *metrics).write.mode("overwrite").parquet(path)
    return observation.get


def write_json_lines(spark: SparkSession, folder: str, records: Sequence[dict]) -> None:
    """Write a few records to a Spark-readable JSON Lines directory without triggering a job."""
    write_file(
        spark,
        f"{folder}/part-00000.json",
        "".join(f"{json.dumps(record)}\n" for record in records),
    )


def channel_summary_metrics() -> list[Column]:
    return [
        F.count("*").alias("channels"),
        F.min("subscriber_count").alias("min_subscribers"),
        F.max("subscriber_count").alias("max_subscribers"),
    ]


def catalog_summary_metrics() -> list[Column]:
    return [
        F.count("*").alias("creators"),
        avg("avg_engagement_rate").alias("mean_engagement_rate"),
        avg("subscriber_view_ratio").alias("mean_subscriber_view_ratio"),
        avg("posts_per_week").alias("mean_posts_per_week"),
    ]


def write_catalog(catalog_df: DataFrame, output_dir: str) -> None:
    """Write a newly built catalog along with its ``feature_summary`` and ``value_distributions`` reports."""
    column_values = [
        (name, value) for name, values in BUILT_VALUES.items() for value in values
    ]
    value_counts = array(
        *(count_if(col(name).cast("string") == value) for name, value in column_values)
    )
    metrics = [*catalog_summary_metrics(), value_counts.alias("tallies")]
    summary = write_with_metrics(
        catalog_df, f"{output_dir}/creator_catalog.parquet", metrics
    )
    distributions = [
        {
            "column_name": name,
            "value": value,
            "creators": creator_count,
            "share": creator_count / summary["creators"],
        }
        for (name, value), creator_count in zip(column_values, summary.pop("tallies"))
        if creator_count
    ]
    write_json_lines(
        catalog_df.sparkSession, f"{output_dir}/feature_summary", [summary]
    )
    write_json_lines(
        catalog_df.sparkSession, f"{output_dir}/value_distributions", distributions
    )


# Channels and videos


def video_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored video with its category name, defaulting to 'Unknown'."""
    videos_df = spark.read.schema(VIDEOS).parquet(f"{data_dir}/videos.parquet")
    category_map = map_from_arrays(
        lit(list(CATEGORY_NAMES)), lit(list(CATEGORY_NAMES.values()))
    )
    category_name = coalesce(
        try_element_at(category_map, "category_id"), lit("Unknown")
    )
    return videos_df.select(
        "video_id", "channel_id", "category_id", category_name.alias("category_name")
    )


def stored_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight data quality checks that count rows the feature job would silently drop, impute or double-count."""
    channels_df = spark.read.schema(CHANNELS).parquet(f"{data_dir}/channels.parquet")
    videos_df = spark.read.schema(VIDEOS).parquet(f"{data_dir}/videos.parquet")

    # Pre-aggregate videos to one row per channel so that large channels don't skew the join.
    has_null_count = (
        isnull("view_count") | isnull("like_count") | isnull("comment_count")
    )
    video_counts_df = videos_df.groupBy("channel_id").agg(
        F.count("*").alias("videos"),
        F.count("video_id").alias("with_id"),
        F.count("published_at").alias("with_date"),
        count_if(has_null_count).alias("lacking_count"),
    )
    stored_channels_df = channels_df.select(
        "channel_id", "subscriber_count", lit(1).alias("channels")
    )
    joined_df = video_counts_df.join(stored_channels_df, "channel_id", "full")
    distinct_count_df = videos_df.agg(count_distinct("video_id").alias("distinct_ids"))

    video_count = F.sum("videos")
    channel_count = F.sum("channels")
    video_id_count = F.sum("with_id")
    is_orphan = isnotnull("channel_id") & isnull("channels")
    checks = {
        "video_without_id": (video_count - video_id_count, video_count),
        "video_without_channel": (
            F.sum(when(isnull("channel_id"), col("videos"))),
            video_count,
        ),
        "orphan_video": (F.sum(when(is_orphan, col("videos"))), video_count),
        "video_without_date": (video_count - F.sum("with_date"), video_count),
        "video_missing_count": (F.sum("lacking_count"), video_count),
        "repeated_video": (video_id_count - F.sum("distinct_ids"), video_count),
        "channel_without_videos": (
            F.sum(when(isnull("videos"), col("channels"))),
            channel_count,
        ),
        "channel_missing_subscribers": (
            F.sum(when(isnull("subscriber_count"), col("channels"))),
            channel_count,
        ),
    }
    results = [
        struct(
            lit(name).alias("check_name"),
            failing_count.alias("failing"),
            checked_count.alias("checked"),
        )
        for name, (failing_count, checked_count) in checks.items()
    ]
    return (
        joined_df.unionByName(distinct_count_df, allowMissingColumns=True)
        .agg(array(*results).alias("results"))
        .select(inline("results"))
        .fillna(0)
    )


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel counts, video counts and exact subscriber statistics, overall and by niche.

    Channels with a null niche and videos with no matching channel are included only in the overall row.
    """
    channels_df = spark.read.schema(CHANNELS).parquet(f"{data_dir}/channels.parquet")
    videos_df = spark.read.schema(VIDEOS).parquet(f"{data_dir}/videos.parquet")

    video_counts_df = videos_df.groupBy("channel_id").agg(F.count("*").alias("videos"))
    # The placeholder guarantees an overall row for empty tables without affecting the aggregates.
    placeholder_df = spark.range(1).select(lit(0).alias("channels"))
    group_cols = ["scope", "niche"]
    value_counts_df = (
        channels_df.select(
            "channel_id", "niche", "subscriber_count", lit(1).alias("channels")
        )
        .join(video_counts_df, "channel_id", "full")
        .unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("all", lit(""))
        .unpivot(
            ["subscriber_count", "channels", "videos"],
            ["all", "niche"],
            "scope",
            "niche",
        )
        .filter(isnotnull("niche"))
        .groupBy(*group_cols, "subscriber_count")
        .agg(
            F.sum("channels").alias("channels"),
            F.sum("videos").alias("videos"),
            F.count("subscriber_count").alias("known"),
        )
    )
    sliced_df = assign_range_slices(value_counts_df, group_cols, ["subscriber_count"])
    channel_count = F.sum("channels")
    video_count = zeroifnull(F.sum("videos"))
    return (
        with_running_totals(sliced_df, group_cols, ["subscriber_count"], ["known"])
        .groupBy(*group_cols)
        .agg(
            channel_count.alias("channels"),
            video_count.alias("videos"),
            (video_count / greatest(channel_count, lit(1))).alias("videos_per_channel"),
            F.min("subscriber_count").alias("min_subscribers"),
            F.max("subscriber_count").alias("max_subscribers"),
            exact_quantile("subscriber_count", "known", 0.5).alias(
                "median_subscribers"
            ),
        )
    )


def subscriber_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics, including quartiles, for non-null subscriber counts."""
    channels_df = spark.read.schema(CHANNELS).parquet(f"{data_dir}/channels.parquet")
    value = col("subscriber_count").cast("double")
    count = col("count")
    value_counts_df = (
        channels_df.filter(isnotnull("subscriber_count"))
        .groupBy("subscriber_count")
        .count()
        .withColumn("subscribers", value * count)
    )
    sliced_df = assign_range_slices(value_counts_df, [], ["subscriber_count"])
    mean = col("subscribers_total") / col("count_total")
    return with_running_totals(
        sliced_df, [], ["subscriber_count"], ["count", "subscribers"]
    ).agg(
        zeroifnull(F.sum(count)).alias("channels"),
        F.max(mean).alias("mean"),
        sqrt(try_divide(F.sum(count * (value - mean) ** 2), F.sum(count) - 1)).alias(
            "std"
        ),
        F.min(value).alias("minimum"),
        exact_quantile("subscriber_count", "count", 0.25).alias("q25"),
        exact_quantile("subscriber_count", "count", 0.5).alias("q50"),
        exact_quantile("subscriber_count", "count", 0.75).alias("q75"),
        F.max(value).alias("maximum"),
    )


def subscriber_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Count channels in equal-width bins of log10(subscribers + 1), including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. A zero-width range is widened to 1.
    """
    channels_df = spark.read.schema(CHANNELS).parquet(f"{data_dir}/channels.parquet")
    log_sizes_df = channels_df.select(
        log10(col("subscriber_count") + 1.0).alias("size")
    ).filter(isnotnull("size"))

    lo, hi = log_sizes_df.agg(F.min("size"), F.max("size")).first()
    if lo is None:
        return spark.createDataFrame(
            [], "bin int, lower_edge double, upper_edge double, channels bigint"
        )
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5

    assigned_bin = least(floor((col("size") - lo) / (hi - lo) * bins), lit(bins - 1))
    bin_counts_df = log_sizes_df.groupBy(assigned_bin.alias("id")).count()
    bin_index = col("id")
    return (
        spark.range(bins, numPartitions=1)
        .join(bin_counts_df, "id", "left")
        .select(
            bin_index.cast("int").alias("bin"),
            (lo + bin_index * (hi - lo) / bins).alias("lower_edge"),
            (lo + (bin_index + 1) * (hi - lo) / bins).alias("upper_edge"),
            zeroifnull("count").alias("channels"),
        )
    )


# Creator catalog


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's row count and its mean engagement rate, subscriber-view ratio and posts per week."""
    catalog_df = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )
    return catalog_df.agg(*catalog_summary_metrics())


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creator counts and shares by size band, engagement band and each label, excluding nulls."""
    catalog_df = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )
    return (
        catalog_df.select(
            "size_band",
            "er_band",
            col("match_quality").cast("string"),
            col("roi_band").cast("string"),
        )
        .unpivot([], None, "column_name", "value")
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("creators"))
        .withColumn(
            "share",
            col("creators") / F.sum("creators").over(Window.partitionBy("column_name")),
        )
    )


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all numeric features in a single scan, using sketches whose size is independent of the row count.

    Quartile rank error rarely exceeds 0.15%, and distinct counts have a standard error of 0.8%.
    """
    catalog_df = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )
    value_hash = when(isnotnull("value"), xxhash64("value"))
    quartiles = {
        name: when(
            col("creators") > 0, kll_sketch_get_quantile_double("sketch", lit(quantile))
        )
        for name, quantile in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items()
    }
    # An all-null placeholder guarantees one row per feature for an empty catalog without affecting the aggregates.
    return (
        catalog_df.unionByName(spark.range(1).to(CREATOR_CATALOG))
        .unpivot([], NUMERIC_FEATURES, "feature", "value")
        .groupBy("feature")
        .agg(
            F.count("value").alias("creators"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            kll_sketch_agg_double("value", 2_000).alias("sketch"),
            hll_sketch_estimate(hll_sketch_agg(value_hash, 14)).alias(
                "distinct_values"
            ),
        )
        .withColumns(quartiles)
        .select(
            "feature", "creators", "minimum", *quartiles, "maximum", "distinct_values"
        )
    )
