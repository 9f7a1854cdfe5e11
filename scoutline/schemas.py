"""Schemas of the stored tables, and the features and classes of the two models."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One row per line of the manually maintained channel roster CSVs. Line 1 of a file is its header.
ROSTER_LINES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# One row per delivery of a video API response. Rows with the same response_id are duplicates.
API_RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("endpoint", StringType()),
        StructField("request_key", StringType()),
        StructField("page_token", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

# One row per channel.
CHANNELS = StructType(
    [
        StructField("channel_id", StringType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("custom_url", StringType()),
        StructField("country", StringType()),
        StructField("created_at", TimestampType()),
        StructField("subscriber_count", LongType()),
        StructField("total_views", LongType()),
        StructField("video_count", LongType()),
        StructField("hidden_subscriber_count", BooleanType()),
        StructField("keywords", StringType()),
        StructField("collected_at", TimestampType()),
        StructField("niche", StringType()),
    ]
)

# One row per stored video snapshot. All columns are nullable, including the ids.
VIDEOS = StructType(
    [
        StructField("video_id", StringType()),
        StructField("channel_id", StringType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("published_at", TimestampType()),
        StructField("category_id", StringType()),
        StructField("tags", ArrayType(StringType())),
        StructField("duration", StringType()),
        StructField("definition", StringType()),
        StructField("view_count", LongType()),
        StructField("like_count", LongType()),
        StructField("comment_count", LongType()),
        StructField("collected_at", TimestampType()),
    ]
)

# The 24 input features of both models, in the order the models expect.
FEATURE_FIELDS = [
    StructField("subscriber_count", LongType()),
    StructField("total_views", LongType()),
    StructField("video_count", LongType()),
    StructField("country", StringType()),
    StructField("niche", StringType()),
    StructField("channel_age_months", DoubleType()),
    StructField("avg_views", DoubleType()),
    StructField("median_views", DoubleType()),
    StructField("std_views", DoubleType()),
    StructField("total_video_views", LongType()),
    StructField("avg_likes", DoubleType()),
    StructField("total_likes", LongType()),
    StructField("avg_comments", DoubleType()),
    StructField("total_comments", LongType()),
    StructField("avg_engagement_rate", DoubleType()),
    StructField("median_engagement_rate", DoubleType()),
    StructField("er_stability", DoubleType()),
    StructField("videos_collected", LongType()),
    StructField("view_stability", DoubleType()),
    StructField("view_consistency", DoubleType()),
    StructField("posts_per_week", DoubleType()),
    StructField("subscriber_view_ratio", DoubleType()),
    StructField("size_band", StringType()),
    StructField("er_band", StringType()),
]
FEATURES = [field.name for field in FEATURE_FIELDS]
TEXT_FEATURES = [
    field.name for field in FEATURE_FIELDS if field.dataType == StringType()
]
NUMERIC_FEATURES = [name for name in FEATURES if name not in TEXT_FEATURES]

# One row per creator. Registered creators have no labels.
CREATOR_CATALOG = StructType(
    [
        StructField("channel_id", StringType()),
        StructField("title", StringType()),
        *FEATURE_FIELDS,
        StructField("match_quality", IntegerType()),
        StructField("roi_band", IntegerType()),
    ]
)

# Each model's label column, and the classes that have their own tree ensemble.
LABELS = {"match": "match_quality", "roi": "roi_band"}
SCORED_CLASSES = {"match": [1], "roi": [0, 1, 2]}
MODEL_NAMES = tuple(LABELS)

# Names and probability columns of the return-on-investment (ROI) bands 0, 1 and 2.
BAND_NAMES = ["Low", "Medium", "High"]
BAND_PROBABILITIES = ["p_low", "p_medium", "p_high"]

# Hold-out predictions of training runs. Rows with the same run and channel are duplicates.
SCORE_LOG = StructType(
    [
        StructField("run_name", StringType()),
        StructField("channel_id", StringType()),
        StructField("scored_at", TimestampType()),
        StructField("match_quality", IntegerType()),
        StructField("match_score", DoubleType()),
        StructField("roi_band", IntegerType()),
        StructField("roi_probabilities", ArrayType(DoubleType())),
    ]
)

# Targeting criteria of brand campaigns. min_er is the minimum engagement rate, in percent.
CAMPAIGNS = StructType(
    [
        StructField("campaign_id", StringType()),
        StructField("niche", StringType()),
        StructField("size_bands", ArrayType(StringType())),
        StructField("min_er", DoubleType()),
        StructField("min_subs", LongType()),
        StructField("top_n", IntegerType()),
    ]
)

# Titles of the creators a user selected for comparison, in selection order.
COMPARISONS = StructType(
    [
        StructField("comparison_id", LongType()),
        StructField("titles", ArrayType(StringType())),
    ]
)

# One row per delivery of a creator registration request. Rows with the same request_id are duplicates.
REGISTRATIONS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("channel_input", StringType()),
        StructField("niche", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

# One row per registered creator, with the request that added it and its initial predictions.
REGISTRATION_LOG = StructType(
    [
        StructField("channel_id", StringType()),
        StructField("request_id", LongType()),
        StructField("videos_added", LongType()),
        StructField("match_score", DoubleType()),
        StructField("predicted_band", IntegerType()),
    ]
)

# The integer encoding of each category of a categorical feature.
MODEL_CODES = StructType(
    [
        StructField("feature", StringType()),
        StructField("category", StringType()),
        StructField("code", IntegerType()),
    ]
)

# One row per node of a boosted tree. Node 0 is the root, and a leaf has -1 for both children.
MODEL_NODES = StructType(
    [
        StructField("model", StringType()),
        StructField("class_no", IntegerType()),
        StructField("tree_no", IntegerType()),
        StructField("node_no", IntegerType()),
        StructField("feature", StringType()),
        StructField("threshold", DoubleType()),
        StructField("left_no", IntegerType()),
        StructField("right_no", IntegerType()),
        StructField("leaf_value", DoubleType()),
        StructField("gain", DoubleType()),
        StructField("cover", LongType()),
    ]
)
