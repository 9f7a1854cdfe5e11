"""Parse the video API's landed JSON responses into channels, videos and playlists.

Responses can be malformed, duplicated or superseded by later ones. Bad responses are skipped without
failing the job, and the latest valid one is kept. Deduplication uses an aggregate, so each task
shuffles one row per key even for a frequently polled channel. Missing counts default to 0, and
counts that overflow 64 bits become null.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode,
    flatten,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    max_by,
    nullif,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from scoutline.functions.large_groups import SALTS, salted_join
from scoutline.functions.parsing import to_utc_date_string, parse_time
from scoutline.schemas import API_RESPONSES, VIDEOS
from scoutline.storage import (
    checkpointed,
    ensure_checkpoint_dir,
    materialize_as_parquet,
    new_results_path,
)

# Limits in the stored tables on description length (in characters), tags per video and uploads per channel.
CHANNEL_DESCRIPTION_LENGTH = 500
VIDEO_DESCRIPTION_LENGTH = 300
TAGS_PER_VIDEO = 10
VIDEOS_PER_CHANNEL = 30

# Playlists with more pages than this count as long, and are traversed with joins instead of collected into one row.
MAX_GATHERED_PAGES = 1_000
# Above this many long playlists, they aren't handled separately, and all playlists are traversed with joins.
MAX_LONG_PLAYLISTS = 10_000

# Partitions per endpoint in a response table partitioned by key hash. Existing tables depend on this value.
KEY_BUCKETS = 256

# Response outcomes that are quarantined, and the subset that consumes no API quota.
FAILURES = ["unreadable", "error", "invalid"]
FREE_FAILURES = ["unreadable", "error"]

# Daily API quota in units, the cost of a search and of any other call, and the warning threshold.
DAILY_ALLOWANCE = 10_000
SEARCH_UNITS = 100
CALL_UNITS = 1
NEAR_LIMIT_PERCENT = 90

# Schemas for the fields read from each endpoint's items. The API returns counts and timestamps as strings.
CHANNEL_ITEM = """struct<
    snippet: struct<
        title: string, description: string, customUrl: string, country: string, publishedAt: string,
        thumbnails: struct<default: struct<url: string>, medium: struct<url: string>, high: struct<url: string>>>,
    statistics: struct<
        subscriberCount: string, viewCount: string, videoCount: string, hiddenSubscriberCount: boolean>,
    contentDetails: struct<relatedPlaylists: struct<uploads: string>>,
    brandingSettings: struct<channel: struct<keywords: string>>>"""
VIDEO_ITEM = """struct<
    id: string,
    snippet: struct<
        title: string, description: string, publishedAt: string, categoryId: string, tags: array<string>>,
    statistics: struct<viewCount: string, likeCount: string, commentCount: string>,
    contentDetails: struct<duration: string, definition: string>>"""
PLAYLIST_ITEM = "struct<contentDetails: struct<videoId: string>>"
SEARCH_ITEM = "struct<snippet: struct<channelId: string>>"
AUDITED_ITEM = """struct<
    id: string,
    statistics: struct<
        subscriberCount: string, viewCount: string, videoCount: string, likeCount: string, commentCount: string>>"""

VIDEO_FIGURES = ["published_at", "view_count", "like_count", "comment_count"]


def parse_bodies(responses: DataFrame, item_schema: str) -> DataFrame:
    """Parse each body into a ``document`` column, which is null unless the body is exactly one JSON object."""
    # Spark's parser ignores content after the first value. Wrap the body in an array followed by a sentinel, which
    # is the second element only if the body is a single value. The sentinel hashes the body, so it can't be forged.
    body_schema = f"struct<items: array<{item_schema}>, nextPageToken: string, error: variant, body_seal: bigint>"
    envelope = from_json(
        concat(lit('{"elements":['), "body", lit(',{"body_seal":'), "seal", lit("}]}")),
        f"elements array<{body_schema}>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    is_single_value = get("elements", 1)["body_seal"] == col("seal")
    # Unpacking with a generator blocks predicate pushdown, so each body is parsed only once.
    parsed_df = responses.withColumn("seal", xxhash64("body")).select(
        "*", inline(array(envelope))
    )
    return parsed_df.withColumn(
        "document", when(is_single_value, get("elements", 0))
    ).drop("elements", "seal")


def get_key_bucket(key: Column) -> Column:
    """Return the ``key_bucket`` partition for a key in a response table partitioned by key hash."""
    return pmod(F.hash(key), lit(KEY_BUCKETS))


def filter_responses_by_keys(responses: DataFrame, keys: DataFrame) -> DataFrame:
    """Return responses whose ``request_key`` is in ``keys``. The caller must check that ``keys`` fits in a broadcast.

    Tables partitioned by ``key_bucket`` use partition pruning. Other tables are fully scanned, but not shuffled.
    """
    if "key_bucket" in responses.columns:
        buckets = keys.agg(collect_set(get_key_bucket(col("request_key")))).first()[0]
        responses = responses.filter(col("key_bucket").isin(buckets))
    return responses.join(broadcast(keys), "request_key", "left_semi")


def _has_valid_counts(item: Column, count_fields: list[str]) -> Column:
    """Check that each of the given statistics fields is null or contains only digits."""
    statistics = item["statistics"]
    is_valid = lit(True)
    for field in count_fields:
        is_valid &= coalesce(statistics[field].rlike(r"\A[0-9]+\z"), lit(True))
    return is_valid


def _is_valid_channel(item: Column) -> Column:
    return _has_valid_counts(item, ["subscriberCount", "viewCount", "videoCount"])


def _is_valid_video(item: Column) -> Column:
    return item["id"].isNotNull() & _has_valid_counts(
        item, ["viewCount", "likeCount", "commentCount"]
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with the first matching status: unreadable, error, empty, invalid or ok."""
    endpoint = col("endpoint")
    items = col("document.items")
    outcome = (
        when(isnull("document"), "unreadable")
        .when(isnotnull("document.error"), "error")
        .when(items.isNull() | (F.size(items) == 0), "empty")
        .when((endpoint == "channels") & ~_is_valid_channel(get(items, 0)), "invalid")
        .when((endpoint == "videos") & ~forall(items, _is_valid_video), "invalid")
        .otherwise("ok")
    )
    return (
        parse_bodies(responses, AUDITED_ITEM)
        .withColumn("outcome", outcome)
        .drop("document")
    )


def response_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count response outcomes per endpoint and write failed responses to a quarantine table.

    The outcome is the first matching status: unreadable, error, empty, invalid or ok.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_results_path(spark, "audit")
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )

    has_failed = col("outcome").isin(FAILURES)
    classified_responses = (
        with_outcome(responses)
        # Only failed responses need their bodies downstream, so null out the rest before the shuffle.
        .withColumn("body", when(has_failed, col("body")))
        .groupBy(*API_RESPONSES.names, "outcome")
        .agg(count("*").alias("deliveries"))
        .transform(checkpointed)
    )

    classified_responses.filter(has_failed).write.mode("overwrite").parquet(
        f"{output_dir}/quarantine.parquet"
    )
    return classified_responses.groupBy("endpoint", "outcome").agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("responses"),
        count_distinct("request_key").alias("request_keys"),
    )


def quota_usage(
    spark: SparkSession, data_dir: str, daily_allowance: int = DAILY_ALLOWANCE
) -> DataFrame:
    """Compute API call counts and quota usage per UTC day from the landed responses.

    Duplicate deliveries of a response count as one call. Unreadable and error responses consume no quota, while empty
    and invalid ones are charged in full. A day is ``near_limit`` when usage exceeds 90% of the quota.
    """
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    is_free = col("outcome").isin(FREE_FAILURES)
    units = col("units")
    cost = (
        when(is_free, 0)
        .when(col("endpoint") == "search", SEARCH_UNITS)
        .otherwise(CALL_UNITS)
    )
    return (
        with_outcome(responses)
        .select(
            "response_id",
            to_utc_date_string(col("fetched_at")).alias("day"),
            is_free.alias("failed"),
            cost.alias("units"),
        )
        .distinct()
        .groupBy("day")
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failed_calls"),
            F.sum("units").alias("units"),
        )
        .withColumn("remaining_units", daily_allowance - units)
        .withColumn("near_limit", 100 * units > NEAR_LIMIT_PERCENT * daily_allowance)
    )


# Channels


def extract_channel_observations(responses: DataFrame) -> DataFrame:
    """Extract the first item of each valid channel response, with one row per delivery. Missing titles stay null."""
    urls = [
        nullif(f"item.snippet.thumbnails.{size}.url", lit(""))
        for size in ("default", "medium", "high")
    ]
    return (
        parse_bodies(responses.filter(col("endpoint") == "channels"), CHANNEL_ITEM)
        .filter(F.size("document.items") > 0)
        .withColumn("item", get("document.items", 0))
        .filter(_is_valid_channel(col("item")))
        .select(
            "response_id",
            col("request_key").alias("channel_id"),
            "item.snippet.title",
            "item.snippet.description",
            col("item.snippet.customUrl").alias("custom_url"),
            "item.snippet.country",
            parse_time(col("item.snippet.publishedAt")).alias("created_at"),
            coalesce("item.statistics.subscriberCount", lit("0"))
            .try_cast("long")
            .alias("subscriber_count"),
            coalesce("item.statistics.viewCount", lit("0"))
            .try_cast("long")
            .alias("total_views"),
            coalesce("item.statistics.videoCount", lit("0"))
            .try_cast("long")
            .alias("video_count"),
            col("item.statistics.hiddenSubscriberCount").alias(
                "hidden_subscriber_count"
            ),
            "item.brandingSettings.channel.keywords",
            col("fetched_at").alias("collected_at"),
            col("item.contentDetails.relatedPlaylists.uploads").alias("playlist_id"),
            coalesce(*urls).alias("thumbnail"),
        )
        .fillna("", ["description", "custom_url", "keywords", "thumbnail"])
        .fillna({"country": "Unknown", "hidden_subscriber_count": False})
    )


def get_latest_channels(responses: DataFrame) -> DataFrame:
    """Return each channel's latest observation with its uploads ``playlist_id``. Supports streaming DataFrames."""
    channel = struct(
        coalesce("title", lit("")).alias("title"),
        substring("description", 1, CHANNEL_DESCRIPTION_LENGTH).alias("description"),
        "custom_url",
        "country",
        "created_at",
        "subscriber_count",
        "total_views",
        "video_count",
        "hidden_subscriber_count",
        "keywords",
        "collected_at",
        "playlist_id",
    )
    return (
        extract_channel_observations(responses)
        .groupBy("channel_id")
        .agg(max_by(channel, struct("collected_at", "response_id")).alias("latest"))
        .select("channel_id", "latest.*")
    )


def get_registration_channels(responses: DataFrame) -> DataFrame:
    """Return each channel's latest titled observation, with its full description and first non-empty thumbnail."""
    channel = struct(
        "title",
        "subscriber_count",
        "total_views",
        "video_count",
        "country",
        "description",
        "created_at",
        "custom_url",
        "thumbnail",
    )
    return (
        extract_channel_observations(responses)
        .filter(isnotnull("title"))
        .groupBy("channel_id")
        .agg(max_by(channel, struct("collected_at", "response_id")).alias("latest"))
        .select("channel_id", "latest.*")
    )


def flatten_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into one typed row per channel, matching the channel table schema."""
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    return get_latest_channels(responses).drop("playlist_id")


def flatten_channels_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per channel for registration, with a title, full description and thumbnail."""
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    return get_registration_channels(responses)


# Videos


def extract_video_observations(responses: DataFrame) -> DataFrame:
    """Extract one row per item and delivery from video responses, dropping responses with any invalid item."""
    return (
        parse_bodies(responses.filter(col("endpoint") == "videos"), VIDEO_ITEM)
        .filter(forall("document.items", _is_valid_video))
        .select(
            "response_id",
            "request_key",
            "fetched_at",
            posexplode("document.items").alias("place", "item"),
        )
        .select(
            "response_id",
            (col("place") + 1).alias("item_no"),
            col("item.id").alias("video_id"),
            col("request_key").alias("channel_id"),
            "item.snippet.title",
            substring("item.snippet.description", 1, VIDEO_DESCRIPTION_LENGTH).alias(
                "description"
            ),
            parse_time(col("item.snippet.publishedAt")).alias("published_at"),
            col("item.snippet.categoryId").alias("category_id"),
            F.slice(coalesce("item.snippet.tags", array()), 1, TAGS_PER_VIDEO).alias(
                "tags"
            ),
            "item.contentDetails.duration",
            "item.contentDetails.definition",
            coalesce("item.statistics.viewCount", lit("0"))
            .try_cast("long")
            .alias("view_count"),
            coalesce("item.statistics.likeCount", lit("0"))
            .try_cast("long")
            .alias("like_count"),
            coalesce("item.statistics.commentCount", lit("0"))
            .try_cast("long")
            .alias("comment_count"),
            col("fetched_at").alias("collected_at"),
        )
        .fillna("", ["title", "description", "category_id", "duration", "definition"])
    )


def deduplicate_video_observations(
    observations: DataFrame, detail_cols: list[str]
) -> DataFrame:
    """Return the latest observation per video and channel, projecting to ``detail_cols`` before the shuffle."""
    recency_key = struct("collected_at", "response_id", -col("item_no"))
    return (
        observations.groupBy("video_id", "channel_id")
        .agg(max_by(struct(*detail_cols), recency_key).alias("latest"))
        .select("video_id", "channel_id", "latest.*")
    )


def get_latest_videos(responses: DataFrame, detail_cols: list[str]) -> DataFrame:
    """Extract the latest video observations from responses. See ``deduplicate_video_observations``."""
    return deduplicate_video_observations(
        extract_video_observations(responses), detail_cols
    )


def get_registration_videos(
    responses: DataFrame, per_channel: int = VIDEOS_PER_CHANNEL
) -> DataFrame:
    """Return each channel's most recently published videos among those with a title and a publish date."""
    recency_window = Window.partitionBy("channel_id").orderBy(
        desc("published_at"), "video_id"
    )
    return (
        get_latest_videos(responses, ["title", *VIDEO_FIGURES])
        .filter((col("title") != "") & isnotnull("published_at"))
        # A literal rank limit lets each task keep only the top N rows per channel before the shuffle.
        .withColumn("rank", row_number().over(recency_window))
        .filter(col("rank") <= per_channel)
        .drop("rank")
    )


def flatten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into one typed row per channel and video, matching the video table schema."""
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    return get_latest_videos(responses, VIDEOS.names[2:])


def flatten_videos_online(
    spark: SparkSession, data_dir: str, per_channel: int = VIDEOS_PER_CHANNEL
) -> DataFrame:
    """Return each channel's latest videos in the format stored during registration."""
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    return get_registration_videos(responses, per_channel)


# Playlists


def extract_page_observations(responses: DataFrame) -> DataFrame:
    """Extract a ``page`` of video IDs from each playlist response with an items array, with one row per delivery."""
    playlist_df = responses.filter(
        col("endpoint") == "playlist_items"
    ).withColumnRenamed("request_key", "playlist_id")
    page = struct(
        col("document.nextPageToken").alias("next_token"),
        col("document.items.contentDetails.videoId").alias("video_ids"),
    )
    return (
        parse_bodies(playlist_df, PLAYLIST_ITEM)
        .filter(isnotnull("document.items"))
        .select(
            "playlist_id", "page_token", page.alias("page"), "fetched_at", "response_id"
        )
    )


def get_latest_pages(responses: DataFrame) -> DataFrame:
    """Return the latest observation of each playlist page."""
    latest = max_by("page", struct("fetched_at", "response_id"))
    return (
        extract_page_observations(responses)
        .groupBy("playlist_id", "page_token")
        .agg(latest.alias("page"))
    )


def traverse_playlists(
    responses: DataFrame, last_position: float = math.inf
) -> DataFrame:
    """Traverse each playlist's landed pages and return one row per item. See ``traverse_pages``."""
    # Counting the requested page tokens avoids reading the response bodies.
    requests = responses.filter(col("endpoint") == "playlist_items").withColumnRenamed(
        "request_key", "playlist_id"
    )
    return traverse_pages(
        get_latest_pages(responses), last_position, tokens=requests
    ).drop("page_token")


def traverse_pages(
    pages: DataFrame, last_position: float = math.inf, tokens: DataFrame | None = None
) -> DataFrame:
    """Traverse each playlist's page chain and return one row per item, with 1-based ``position`` and ``page_no``.

    Traversal starts at the page with the empty token and stops when the next token is null, matches no page,
    or points to a visited page. Only items up to ``last_position`` are returned. ``tokens`` is an optional
    DataFrame that is cheaper to read than ``pages`` and contains at least the same playlist IDs and page tokens.
    """
    # The count only selects the traversal algorithm for each playlist; both give exact results.
    long_playlists = (
        (pages if tokens is None else tokens)
        .groupBy("playlist_id")
        .agg(count_distinct("page_token").alias("tokens"))
        .filter(col("tokens") > MAX_GATHERED_PAGES)
        .take(MAX_LONG_PLAYLISTS + 1)
    )
    if not long_playlists:
        entries = _traverse_by_fold(pages)
    elif len(long_playlists) > MAX_LONG_PLAYLISTS:
        entries = _traverse_by_pointer_doubling(pages, last_position)
    else:
        is_long = col("playlist_id").isin(
            [playlist.playlist_id for playlist in long_playlists]
        )
        long_entries = _traverse_by_pointer_doubling(
            pages.filter(is_long), last_position
        )
        entries = _traverse_by_fold(pages.filter(~is_long)).unionByName(long_entries)
    return entries.filter(col("position") <= last_position)


def _traverse_by_fold(pages: DataFrame) -> DataFrame:
    """Traverse short page chains with a single shuffle by folding over a map of each playlist's pages."""
    page_map = col("by_token")

    def append_next_token(chain: Column, _: Column) -> Column:
        token = page_map[element_at(chain, -1)]["next_token"]
        has_next_page = page_map[token].isNotNull() & ~array_contains(chain, token)
        return when(has_next_page, array_append(chain, token)).otherwise(chain)

    def build_entries(token: Column, index: Column) -> Column:
        page_cols = [(index + 1).alias("page_no"), token.alias("page_token")]
        return transform(
            page_map[token]["video_ids"],
            lambda video: struct(*page_cols, video.alias("video_id")),
        )

    chain = aggregate(
        map_keys(page_map), lit([""]).cast("array<string>"), append_next_token
    )
    return (
        pages.groupBy("playlist_id")
        .agg(
            map_from_entries(collect_list(struct("page_token", "page"))).alias(
                "by_token"
            )
        )
        .filter(map_contains_key(page_map, ""))
        .select(
            "playlist_id",
            posexplode(flatten(transform(chain, build_entries))).alias(
                "place", "entry"
            ),
        )
        .select("playlist_id", (col("place") + 1).alias("position"), "entry.*")
    )


def _double_pointers(pointers: DataFrame) -> DataFrame:
    """Double each pointer's stride by joining it to the pointer that starts at its target.

    When chains merge or end in a short cycle, many pages share one target and skew the join. Each target is
    therefore looked up once per salt in use. Self-loops reach no new pages and are dropped.
    """
    pointers = pointers.filter(col("target") != col("page_token"))
    next_pointers = pointers.toDF("playlist_id", "target", "next_target", "next_items")
    salted = pointers.withColumn("salt", pmod(xxhash64("page_token"), lit(SALTS)))
    lookup = (
        salted.select("playlist_id", "target", "salt")
        .distinct()
        .join(next_pointers, ["playlist_id", "target"])
    )
    return (
        salted.join(lookup, ["playlist_id", "target", "salt"])
        .withColumns(
            {"target": col("next_target"), "items": col("items") + col("next_items")}
        )
        .select(pointers.columns)
    )


def _traverse_by_pointer_doubling(pages: DataFrame, last_position: float) -> DataFrame:
    """Traverse page chains of any length with page-level joins, in a logarithmic number of iterations.

    ``pointers`` maps each page to the page ``stride`` steps ahead and the item offset between them.
    Following the pointers from every visited page doubles the known chain prefix, and self-joining the
    pointers doubles the stride. Cycles only lead to pages already reached by a shorter path.
    """
    key_cols = ["playlist_id", "page_token"]
    pages = checkpointed(pages.select(*key_cols, "page.*"))
    visited = pages.filter(col("page_token") == "").select(
        *key_cols, lit(1).alias("page_no"), lit(0).alias("before")
    )
    pointers = pages.filter(isnotnull("next_token")).select(
        *key_cols,
        col("next_token").alias("target"),
        F.size("video_ids").cast("long").alias("items"),
    )

    # Materialize each iteration as Parquet. A checkpoint would retain Spark's size estimate, which every
    # self-join squares until the arithmetic on that estimate alone stalls the job.
    stride = 1
    while True:
        next_pages = visited.join(pointers, key_cols).select(
            "playlist_id",
            col("target").alias("page_token"),
            (col("page_no") + stride).alias("page_no"),
            (col("before") + col("items")).alias("before"),
        )
        min_aggs = [F.min("page_no").alias("page_no"), F.min("before").alias("before")]
        visited = materialize_as_parquet(
            visited.unionByName(next_pages).groupBy(key_cols).agg(*min_aggs),
            "reached-pages",
        )
        stride *= 2
        if visited.filter(
            (col("page_no") == stride) & (col("before") < last_position)
        ).isEmpty():
            break
        pointers = materialize_as_parquet(_double_pointers(pointers), "page-jumps")

    return (
        visited.join(pages, key_cols)
        .select("*", posexplode("video_ids").alias("place", "video_id"))
        .withColumn("position", (col("before") + col("place") + 1).cast("int"))
        .select("playlist_id", "position", "page_no", "page_token", "video_id")
    )


def join_first_uploads(
    channels: DataFrame, entries: DataFrame, videos: DataFrame
) -> DataFrame:
    """Join each channel to the ``videos`` in the first few ``entries`` of its uploads playlist, with their positions.

    Duplicate videos keep their first position. Entries with no match in ``videos`` are dropped and not replaced.
    """
    ordered_video_ids = sort_array(collect_list(struct("position", "video_id")))[
        "video_id"
    ]
    playlists = entries.groupBy("playlist_id").agg(ordered_video_ids.alias("video_ids"))
    detail_cols = [
        name for name in videos.columns if name not in ("channel_id", "video_id")
    ]
    return (
        # Salt the join to avoid skew, since any number of channels can reference the same playlist.
        salted_join(
            channels.select("channel_id", "playlist_id"),
            playlists,
            "playlist_id",
            spread_by="channel_id",
        )
        .withColumn("video_id", explode(array_distinct("video_ids")))
        .withColumn(
            "position", array_position("video_ids", col("video_id")).cast("int")
        )
        # Force a sort-merge join: Spark underestimates data parsed from compressed bodies and would broadcast it.
        .join(videos.hint("merge"), ["video_id", "channel_id"])
        .select("channel_id", "video_id", "playlist_id", "position", *detail_cols)
    )


def get_playlist_uploads(
    channels: DataFrame, responses: DataFrame, detail_cols: list[str], per_channel: int
) -> DataFrame:
    """Return the videos in the first ``per_channel`` positions of each channel's uploads, with ``detail_cols``."""
    entries = traverse_playlists(responses, last_position=per_channel)
    return join_first_uploads(
        channels, entries, get_latest_videos(responses, detail_cols)
    )


def playlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each uploads playlist's entries and their positions from its landed pages."""
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    return traverse_playlists(responses)


def resolve_uploads(
    spark: SparkSession, data_dir: str, per_channel: int = VIDEOS_PER_CHANNEL
) -> DataFrame:
    """Join each channel to its uploads playlist and return metrics for the first videos listed."""
    ensure_checkpoint_dir(spark)
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    # The salted join reads the channels twice, so checkpoint them to avoid parsing them again.
    channels = checkpointed(
        get_latest_channels(responses).select("channel_id", "playlist_id")
    )
    return get_playlist_uploads(channels, responses, VIDEO_FIGURES, per_channel)
