"""Process registration requests: resolve channels, compute features and predictions, and store each creator once.

Creators already in the channel table or the catalog are refused, never updated. Requests for the same new
creator are deduplicated by keeping the earliest. Predictions are written to ``registration_log.parquet``,
and new catalog rows are left unlabelled so that no model is trained on its own output.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    regexp_replace,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scoutline.functions.concurrency import run_concurrently
from scoutline.functions.large_groups import BROADCAST_ROWS, SALTS
from scoutline.operators.features import (
    DEFAULT_AS_OF,
    measure_small_channels,
    with_age_and_size,
    with_subscriber_view_ratio,
)
from scoutline.operators.scoring import Model, load_models, with_predictions
from scoutline.schemas import (
    API_RESPONSES,
    CHANNELS,
    CREATOR_CATALOG,
    FEATURES,
    REGISTRATION_LOG,
    REGISTRATIONS,
    VIDEOS,
)
from scoutline.sources.id_index import IdIndex, read_stored_ids
from scoutline.sources.responses import (
    SEARCH_ITEM,
    parse_bodies,
    get_registration_channels,
    get_registration_videos,
    filter_responses_by_keys,
)
from scoutline.storage import (
    append_files,
    checkpointed,
    ensure_checkpoint_dir,
    exists,
    intermediate_folder,
    new_results_path,
    write_file,
)

logger = logging.getLogger(__name__)

# Default age in months for a channel with no creation date.
UNKNOWN_AGE = 24.0

# Default features for a registered creator with no videos, regardless of channel age and subscriber count.
NO_VIDEO_FEATURES = {
    "channel_age_months": UNKNOWN_AGE,
    "avg_views": 0.0,
    "median_views": 0.0,
    "std_views": 0.0,
    "total_video_views": 0,
    "avg_likes": 0.0,
    "total_likes": 0,
    "avg_comments": 0.0,
    "total_comments": 0,
    "avg_engagement_rate": 0.01,
    "median_engagement_rate": 0.01,
    "er_stability": 0.1,
    "view_stability": 0.1,
    "view_consistency": 0.5,
    "posts_per_week": 0.0,
    "subscriber_view_ratio": 0.01,
    "size_band": "nano",
    "er_band": "low",
}

REGISTERED_CHANNEL_COLUMNS = [
    "channel_id",
    "title",
    "country",
    "created_at",
    "subscriber_count",
    "total_views",
    "video_count",
    "niche",
]

# Schemas of the tables that registration appends to.
STORED_TABLES = {
    "registration_log": REGISTRATION_LOG,
    "videos": VIDEOS,
    "channels": CHANNELS,
    "creator_catalog": CREATOR_CATALOG,
}

# Write-ahead journal of the latest run's applied or pending inserts: one row per creator, with its videos.
JOURNAL = "registration_journal.parquet"


def resolve_requests(registrations: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per request, with its ``channel_id`` taken from the input or resolved by a handle search."""
    channel_input = col("channel_input")
    is_id = channel_input.startswith("UC")
    handle = when(
        ~is_id & (channel_input != ""), regexp_replace(channel_input, r"\A@+", "")
    )
    requests = registrations.distinct().withColumns(
        {
            "kind": when(is_id, "id")
            .when(channel_input != "", "handle")
            .otherwise("empty"),
            "given_id": when(is_id, channel_input),
            "handle": handle,
            "salt": pmod(xxhash64("request_id"), lit(SALTS)),
        }
    )

    # For a small batch, filter early to avoid parsing and shuffling every search response.
    searches = responses.filter(col("endpoint") == "search")
    if registrations.count() <= BROADCAST_ROWS:
        searches = filter_responses_by_keys(
            searches, registrations.select(handle.alias("request_key")).dropna()
        )
    first_result_id = get("document.items", 0)["snippet"]["channelId"]
    handle_lookup = (
        parse_bodies(searches, SEARCH_ITEM)
        .filter(isnotnull("document.items"))
        .groupBy(col("request_key").alias("handle"))
        .agg(
            max_by(first_result_id, struct("fetched_at", "response_id")).alias(
                "found_id"
            )
        )
    )

    # Many requests can share a handle or have none, so replicate the lookup for each salt in use to avoid skew.
    salted_lookup = (
        requests.select("handle", "salt").distinct().join(handle_lookup, "handle")
    )
    return requests.join(salted_lookup, ["handle", "salt"], "left").select(
        "request_id",
        "kind",
        coalesce("given_id", "handle").alias("lookup_key"),
        coalesce("given_id", "found_id").alias("channel_id"),
        "niche",
        "requested_at",
        "salt",
    )


def requested_channels(requests: DataFrame) -> DataFrame:
    """Deduplicate resolved requests by channel, keeping the ``request_id`` and ``niche`` of the earliest.

    ``salts`` holds the salts of all the channel's requests, so joining back to them spreads a hot key across tasks.
    """
    earliest = F.min(struct("requested_at", "request_id", "niche"))
    return checkpointed(
        requests.filter(isnotnull("channel_id"))
        .groupBy("channel_id")
        .agg(earliest.alias("earliest"), collect_set("salt").alias("salts"))
        .select("channel_id", "earliest.request_id", "earliest.niche", "salts")
    )


def get_channel_details(
    requested: DataFrame, responses: DataFrame, known_ids: DataFrame
) -> DataFrame:
    """Return the ``requested_channels`` found in the responses, flagging those not in ``known_ids`` as ``is_new``."""
    # For a small batch, filter early to avoid parsing every response and shuffling every stored ID. For a large
    # one, aggregate per channel first, because frequently polled channels would skew a join on the raw responses.
    if requested.count() <= BROADCAST_ROWS:
        responses = filter_responses_by_keys(
            responses, requested.select(col("channel_id").alias("request_key"))
        )
        known_ids = known_ids.join(
            broadcast(requested.select("channel_id")), "channel_id", "left_semi"
        )
    known_channels = known_ids.distinct().withColumn("is_known", lit(True))
    return checkpointed(
        get_registration_channels(responses)
        .join(requested, "channel_id")
        .join(known_channels, "channel_id", "left")
        .select(
            *REGISTERED_CHANNEL_COLUMNS,
            "request_id",
            "salts",
            isnull("is_known").alias("is_new"),
        )
    )


def get_latest_videos(channels: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the latest videos for the given channels, in the format that registration stores."""
    if channels.count() <= BROADCAST_ROWS:
        return get_registration_videos(
            filter_responses_by_keys(
                responses, channels.select(col("channel_id").alias("request_key"))
            )
        )
    videos = get_registration_videos(responses)
    return videos.join(channels, "channel_id", "left_semi").select(videos.columns)


def with_onboarding_features(
    channels: DataFrame, videos: DataFrame, as_of: datetime
) -> DataFrame:
    """Add feature columns to new channels, each of which has at most a few videos.

    Unlike in the feature job, standard deviations are null for a channel with one video, and a channel
    with no videos gets default metrics and a null ``videos_collected``.
    """
    features = with_age_and_size(channels, as_of).join(
        measure_small_channels(videos), "channel_id", "left"
    )
    has_no_videos = isnull("videos_collected")
    defaults = {
        name: when(has_no_videos, value).otherwise(col(name))
        for name, value in NO_VIDEO_FEATURES.items()
    }
    return (
        with_subscriber_view_ratio(features)
        .fillna(UNKNOWN_AGE, "channel_age_months")
        .withColumns(defaults)
    )


def with_onboarding_predictions(creators: DataFrame, models: list[Model]) -> DataFrame:
    """Add model predictions. A null ``videos_collected`` is imputed from ``video_count`` for scoring only."""
    collected = col("videos_collected")
    inputs = creators.withColumns(
        {
            "as_collected": collected,
            "videos_collected": coalesce(collected, "video_count"),
        }
    )
    scored = with_predictions(inputs, models)
    return scored.withColumn("videos_collected", col("as_collected")).drop(
        "as_collected"
    )


def score_new_creators(
    channels: DataFrame, videos: DataFrame, models: list[Model], as_of: datetime
) -> DataFrame:
    """Add the catalog's feature columns, ``videos_added`` and model predictions to new channels."""
    scored = with_onboarding_predictions(
        with_onboarding_features(channels, videos, as_of), models
    )
    return scored.withColumns(
        dict.fromkeys(
            ["videos_collected", "videos_added"], zeroifnull("videos_collected")
        )
    )


def append_journal_to_tables(
    journal: DataFrame, tables_dir: str, is_restart: bool, index: IdIndex | None = None
) -> None:
    """Append the journal's creators to all tables. On restart, skip rows that a table already contains."""
    spark = journal.sparkSession
    # When replaying a small journal, broadcast its IDs to avoid shuffling the stored tables.
    use_broadcast = is_restart and journal.count() <= BROADCAST_ROWS

    def append_to_table(table: str) -> None:
        schema = STORED_TABLES[table]
        path = f"{tables_dir}/{table}.parquet"
        rows = journal.select(inline("videos")) if table == "videos" else journal
        if is_restart:
            existing = spark.read.schema(schema).parquet(path)
            if use_broadcast:
                existing = existing.join(
                    broadcast(journal.select("channel_id")), "channel_id", "left_semi"
                )
            join_keys = rows.columns if table == "videos" else ["channel_id"]
            rows = rows.join(
                existing,
                [rows[name].eqNullSafe(existing[name]) for name in join_keys],
                "left_anti",
            )
        # to() selects the table's columns by name and fills missing ones with null.
        append_files(rows.to(schema), path)

    appends = [partial(append_to_table, table) for table in STORED_TABLES]
    run_concurrently(
        spark, [*appends, partial(index.add, journal)] if index else appends
    )
    if index:
        index.mark_as_current()
    write_file(spark, f"{tables_dir}/{JOURNAL}/_APPLIED")


def store_new_creators(
    requests: DataFrame,
    responses: DataFrame,
    models: list[Model],
    tables_dir: str,
    as_of: datetime,
    build_index: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Append new creators from resolved requests to the tables, and return the matched channels and new log rows.

    Parquet has no transactions, so all inserts are first written to a write-ahead journal, and the tables are
    loaded only from that journal. A restart first replays the interrupted run's journal, which keeps the tables
    consistent even if new responses have arrived since. Concurrent writers are not supported.

    If an up-to-date ID index exists, it is used instead of scanning the tables, and is kept up to date.
    Set ``build_index`` to build one if there is none.
    """
    spark = requests.sparkSession
    journal_path = f"{tables_dir}/{JOURNAL}"
    for table, schema in STORED_TABLES.items():
        if not exists(spark, f"{tables_dir}/{table}.parquet"):
            spark.range(0).to(schema).write.parquet(f"{tables_dir}/{table}.parquet")

    registered = spark.range(0).to(REGISTRATION_LOG)
    if exists(spark, f"{journal_path}/_WHOLE") and not exists(
        spark, f"{journal_path}/_APPLIED"
    ):
        pending_journal = checkpointed(spark.read.parquet(journal_path))
        logger.info("Finishing the registrations of a stopped run")
        append_journal_to_tables(pending_journal, tables_dir, is_restart=True)
        registered = pending_journal.to(REGISTRATION_LOG)

    index = IdIndex.open(spark, tables_dir)
    if build_index and not index:
        create_index = partial(IdIndex.build, spark, tables_dir)
        requested, index = run_concurrently(
            spark, [partial(requested_channels, requests), create_index]
        )
    else:
        requested = requested_channels(requests)
    known_ids = (
        index.ids_beside(requested) if index else read_stored_ids(spark, tables_dir)
    )
    lookups = [
        lambda: get_channel_details(requested, responses, known_ids),
        lambda: checkpointed(get_latest_videos(requested, responses)),
    ]
    matched, videos = run_concurrently(spark, lookups)
    new_channels = matched.filter(col("is_new"))
    if new_channels.isEmpty():
        return matched, registered

    videos_by_channel = videos.groupBy("channel_id").agg(
        collect_list(struct("*")).alias("videos")
    )
    journal = score_new_creators(new_channels, videos, models, as_of).join(
        videos_by_channel, "channel_id", "left"
    )
    journal.write.mode("overwrite").parquet(journal_path)
    write_file(spark, f"{journal_path}/_WHOLE")

    journal = spark.read.schema(journal.schema).parquet(journal_path)
    append_journal_to_tables(journal, tables_dir, is_restart=False, index=index)
    log = spark.read.schema(REGISTRATION_LOG).parquet(
        f"{tables_dir}/registration_log.parquet"
    )
    return matched, registered.unionByName(
        log.join(new_channels, ["channel_id", "request_id"], "left_semi")
    )


def resolve_channel_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify request inputs as channel IDs or handles, and resolve each handle from its latest search response."""
    registrations = spark.read.schema(REGISTRATIONS).parquet(
        f"{data_dir}/registrations.parquet"
    )
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    return resolve_requests(registrations, responses).select(
        "request_id", "kind", "lookup_key", "channel_id"
    )


def onboarding_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 24 features for the creators that the requests would add, without storing them."""
    registrations = spark.read.schema(REGISTRATIONS).parquet(
        f"{data_dir}/registrations.parquet"
    )
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )

    requested = requested_channels(resolve_requests(registrations, responses))
    new_channels = get_channel_details(
        requested, responses, read_stored_ids(spark, data_dir)
    ).filter(col("is_new"))
    features = with_onboarding_features(
        new_channels, get_latest_videos(new_channels, responses), as_of
    )
    return features.select("channel_id", "title", *FEATURES)


def preview_registrations(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    requests_path: str | None = None,
    responses_path: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return features and predictions for each request, using that request's niche, without storing them.

    No request is refused: existing creators and duplicate requests are scored like any other, and the stored
    tables are not read. A request is 'not_found' if its channel has no valid response.
    """
    ensure_checkpoint_dir(spark)
    registrations = spark.read.schema(REGISTRATIONS).parquet(
        requests_path or f"{data_dir}/registrations.parquet"
    )
    responses = spark.read.schema(API_RESPONSES).parquet(
        responses_path or f"{data_dir}/api_responses.parquet"
    )
    models = load_models(spark, models_dir or data_dir)

    requests = checkpointed(resolve_requests(registrations, responses))
    requested = requested_channels(requests)
    matched = get_channel_details(
        requested, responses, known_ids=requested.select("channel_id").limit(0)
    )
    # Compute features once per channel. Only the niche, and therefore the predictions, vary between its requests.
    creators = with_onboarding_features(
        matched.drop("request_id", "niche"),
        get_latest_videos(matched, responses),
        as_of,
    )
    request_features = requests.join(
        creators.withColumn("salt", explode("salts")), ["channel_id", "salt"], "left"
    )

    is_found = isnotnull("title")
    output_cols = ["title", *FEATURES, "match_score", "match_tier", "roi_name"]
    return with_onboarding_predictions(request_features, models).select(
        "request_id",
        "channel_id",
        when(is_found, "found").otherwise("not_found").alias("status"),
        *(when(is_found, col(name)).alias(name) for name in output_cols),
    )


def append_registered_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the newly registered channels to a copy of the channel table in ``output_dir``, and return that table.

    The first run creates the copy; if it is interrupted, the next run completes it. The five columns that
    registration does not populate are null.
    """
    output_dir = output_dir or new_results_path(spark, "channels")
    registrations = spark.read.schema(REGISTRATIONS).parquet(
        f"{data_dir}/registrations.parquet"
    )
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )

    path = f"{output_dir}/channels.parquet"
    if not exists(spark, f"{path}/_SUCCESS"):
        rows_to_copy = spark.read.schema(CHANNELS).parquet(
            f"{data_dir}/channels.parquet"
        )
        if exists(spark, path):
            rows_to_copy = rows_to_copy.exceptAll(
                spark.read.schema(CHANNELS).parquet(path)
            )
        append_files(rows_to_copy, path)
    channels = spark.read.schema(CHANNELS).parquet(path)

    requested = requested_channels(resolve_requests(registrations, responses))
    matched = get_channel_details(
        requested,
        responses,
        channels.select("channel_id").union(catalog.select("channel_id")),
    )
    append_files(matched.filter(col("is_new")).to(CHANNELS), path)
    return spark.read.schema(CHANNELS).parquet(path)


def register_creators(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    models_dir: str | None = None,
    requests_path: str | None = None,
    responses_path: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Register the requested creators and return each request's status: 'registered', 'refused' or 'not_found'.

    Creators are appended to the channel, video and catalog tables in ``tables_dir``. The tables must be
    directories and are created if missing. Without ``tables_dir``, this is a dry run on copies of the
    tables in ``data_dir``.
    """
    ensure_checkpoint_dir(spark)
    registrations = spark.read.schema(REGISTRATIONS).parquet(
        requests_path or f"{data_dir}/registrations.parquet"
    )
    responses = spark.read.schema(API_RESPONSES).parquet(
        responses_path or f"{data_dir}/api_responses.parquet"
    )
    models = load_models(spark, models_dir or data_dir)
    copy_tasks = []
    if tables_dir is None:
        tables_dir = intermediate_folder(spark, "registration")
        for table in ("channels", "videos", "creator_catalog"):
            source_table = spark.read.schema(STORED_TABLES[table]).parquet(
                f"{data_dir}/{table}.parquet"
            )
            copy_tasks.append(
                partial(source_table.write.parquet, f"{tables_dir}/{table}.parquet")
            )

    tasks = [
        lambda: checkpointed(resolve_requests(registrations, responses)),
        *copy_tasks,
    ]
    requests, *_ = run_concurrently(spark, tasks)
    matched, registered = store_new_creators(
        requests, responses, models, tables_dir, as_of
    )

    accepted_requests = registered.drop("channel_id")
    matched_keys = matched.select(
        "channel_id", explode("salts").alias("salt"), lit(True).alias("is_found")
    )
    status = (
        when(isnotnull("videos_added"), "registered")
        .when(col("is_found"), "refused")
        .otherwise("not_found")
    )
    return (
        requests.join(matched_keys, ["channel_id", "salt"], "left")
        .join(accepted_requests, "request_id", "left")
        .select(
            "request_id",
            "channel_id",
            status.alias("status"),
            "videos_added",
            "match_score",
            "predicted_band",
        )
        .fillna(0, "videos_added")
    )
