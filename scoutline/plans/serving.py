"""Brand-facing serving jobs: catalog browsing, campaign recommendations and creator comparisons.

A creator's score doesn't depend on the campaign, so each creator is scored once and all campaigns are
processed in one job. Predictions always come from the models, never from the stored labels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    format_number,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    posexplode,
    replace,
    row_number,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scoutline.functions.large_groups import (
    BROADCAST_ROWS,
    SALTS,
    SkewAwareLookup,
    assign_range_slices,
    with_running_totals,
)
from scoutline.operators.explanation import with_attributions, with_sorted_attributions
from scoutline.operators.scoring import (
    Model,
    load_models,
    read_catalog,
    with_predictions,
)
from scoutline.schemas import CAMPAIGNS, COMPARISONS, TEXT_FEATURES
from scoutline.storage import checkpointed, ensure_checkpoint_dir

# Placeholder values for an unknown category. Matching is exact, so the country code 'NA' stays valid.
UNKNOWN_CATEGORIES = ["", "nan", "NaN", "None", "Unknown"]

# Defaults for null campaign settings.
CAMPAIGN_DEFAULTS = {"min_er": 0.0, "min_subs": 0, "top_n": 20}

RECOMMENDATION = [
    "campaign_id",
    "rank",
    "channel_id",
    "title",
    "size_band",
    "match_score",
    "match_tier",
    "roi_name",
]

# Peer group key: creators with the same values in these columns are eligible for the same campaigns.
PEERS = ["niche", "size_band", "er_limits_cleared", "subs_limits_cleared"]


# Browsing


def get_servable_creators(
    catalog: DataFrame, required: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Keep creators whose ``required`` categories are known, fill numeric nulls with 0 and add ``engagement_pct``."""
    is_known = lit(True)
    for name in required:
        is_known &= ~col(name).isin(UNKNOWN_CATEGORIES)
    return (
        catalog.filter(is_known)
        .fillna(0)
        .withColumn("engagement_pct", col("avg_engagement_rate") * 100)
    )


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the servable creators with their categories and display metrics."""
    catalog = read_catalog(spark, data_dir)
    return get_servable_creators(catalog).select(
        "channel_id",
        "title",
        "niche",
        "country",
        "size_band",
        "er_band",
        "subscriber_count",
        "total_views",
        "video_count",
        "avg_views",
        "median_views",
        "avg_engagement_rate",
        "median_engagement_rate",
        "subscriber_view_ratio",
        "view_consistency",
        "posts_per_week",
    )


def catalog_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary KPIs for the servable catalog."""
    catalog = read_catalog(spark, data_dir)
    # Two distinct counts would expand every row threefold, so pre-aggregate by (niche, country).
    return (
        get_servable_creators(catalog)
        .groupBy("niche", "country")
        .agg(count("*").alias("creators"), F.sum("engagement_pct").alias("engagement"))
        .agg(
            zeroifnull(F.sum("creators")).alias("creators"),
            count_distinct("niche").alias("niches"),
            count_distinct("country").alias("countries"),
            (F.sum("engagement") / F.sum("creators")).alias("mean_engagement_pct"),
        )
    )


def catalog_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the niche, size band and title facet values with their creator counts.

    Niches and size bands have a menu ``position``. Titles are too high-cardinality for a menu, so theirs is null.
    """
    catalog = read_catalog(spark, data_dir)
    creators = get_servable_creators(catalog)
    facet_counts = (
        creators.unpivot([], ["niche", "size_band"], "facet", "value")
        .groupBy("facet", "value")
        .agg(count("*").alias("creators"))
        .withColumn("entries", lit(1))
    )
    # Niches are free text, so a facet can have too many values to rank in a single task.
    sliced = assign_range_slices(facet_counts, ["facet"], ["value"])
    menu_facets = with_running_totals(sliced, ["facet"], ["value"], ["entries"]).select(
        "facet",
        "value",
        "creators",
        col("entries_so_far").cast("int").alias("position"),
    )
    title_facets = (
        creators.filter(isnotnull("title"))
        .groupBy(lit("title").alias("facet"), col("title").alias("value"))
        .agg(count("*").alias("creators"))
    )
    return menu_facets.unionByName(title_facets, allowMissingColumns=True)


def format_compact_number(number: Column) -> Column:
    """Format a number as a compact string, such as '999', '1.2K' or '3.0M', using half-even rounding."""
    unit = when(number >= 1_000_000, 1_000_000).otherwise(1_000)
    suffix = when(number >= 1_000_000, "M").otherwise("K")
    abbreviated = concat(replace(format_number(number / unit, 1), lit(",")), suffix)
    return when(number >= 1_000, abbreviated).otherwise(
        zeroifnull(number.try_cast("long")).cast("string")
    )


def strength_flags() -> list[Column]:
    """Return boolean columns flagging high engagement, strong loyalty and active posting."""
    return [
        (col("engagement_pct") > 3).alias("high_engagement"),
        (col("subscriber_view_ratio") > 0.3).alias("strong_loyalty"),
        (col("posts_per_week") >= 2).alias("active_posting"),
    ]


def creator_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card fields for each servable creator: compact numbers and three strength flags."""
    catalog = read_catalog(spark, data_dir)
    return get_servable_creators(catalog).select(
        "channel_id",
        format_compact_number(col("subscriber_count")).alias("subscribers_text"),
        format_compact_number(col("total_views")).alias("total_views_text"),
        format_compact_number(col("avg_views")).alias("avg_views_text"),
        *strength_flags(),
    )


# Campaigns


def meets_campaign_limits() -> Column:
    """Build a campaign's size, engagement and subscriber filter. Null or empty ``size_bands`` allows any size."""
    any_size = isnull("size_bands") | (size("size_bands") == 0)
    return (
        (any_size | array_contains("size_bands", col("size_band")))
        & (col("engagement_pct") >= col("min_er"))
        & (col("subscriber_count") >= col("min_subs"))
    )


def group_peers(
    creators: DataFrame, campaigns: DataFrame
) -> tuple[DataFrame, SkewAwareLookup, int]:
    """Return creators in targeted niches with the ``PEERS`` columns, a campaign lookup, and the maximum ``top_n``.

    Joining every creator to every campaign in its niche would fan out the catalog. Creators with the same niche and
    size band that meet the same thresholds are eligible for the same campaigns, so each group can be reduced first.
    """
    campaigns = campaigns.fillna(CAMPAIGN_DEFAULTS)
    limits = campaigns.groupBy("niche").agg(
        collect_set("min_er").alias("er_limits"),
        collect_set("min_subs").alias("subs_limits"),
    )
    campaign_count, max_top_n = campaigns.agg(
        count("*"), zeroifnull(F.max("top_n"))
    ).first()
    can_broadcast = campaign_count <= BROADCAST_ROWS

    peer_cols = {
        "er_limits_cleared": size(
            F.filter("er_limits", lambda limit: limit <= col("engagement_pct"))
        ),
        "subs_limits_cleared": size(
            F.filter("subs_limits", lambda limit: limit <= col("subscriber_count"))
        ),
    }
    peers = (
        SkewAwareLookup(limits, "niche", can_broadcast)
        .match(creators, spread_by="channel_id")
        .withColumns(peer_cols)
    )
    return (
        peers.drop("er_limits", "subs_limits"),
        SkewAwareLookup(campaigns, "niche", can_broadcast),
        max_top_n,
    )


def shortlist_creators(
    creators: DataFrame, campaigns: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Return each campaign's ``top_n`` eligible creators with predictions, ranked by match score, then channel ID.

    Only the top creators in each peer group can be shortlisted, so only they are joined to campaigns. The
    ROI model doesn't affect the ranking, so it scores only the shortlisted creators.
    """
    peers, campaign_lookup, max_top_n = group_peers(creators, campaigns)

    # Filtering the rank by a literal lets each task prune every group before the shuffle. The hash is the
    # first partition key only because Spark sorts fastest on a numeric prefix that distinguishes the groups.
    rank_order = [desc("match_score"), "channel_id"]
    peer_window = Window.partitionBy(xxhash64(*PEERS), *PEERS).orderBy(*rank_order)
    rank = col("rank")
    top_peers = (
        with_predictions(peers, [model for model in models if model.name == "match"])
        .withColumn("rank", row_number().over(peer_window))
        .filter(rank <= max_top_n)
    )
    shortlist = (
        campaign_lookup.match(top_peers, spread_by="channel_id")
        .filter(meets_campaign_limits())
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("campaign_id").orderBy(*rank_order)),
        )
        .filter((rank <= max_top_n) & (rank <= col("top_n")))
    )
    return with_predictions(
        shortlist, [model for model in models if model.name != "match"]
    )


def sum_over_eligible_creators(
    peers: DataFrame, campaigns: SkewAwareLookup, metrics: dict[str, Column]
) -> DataFrame:
    """Sum ``metrics`` over each campaign's eligible creators, omitting campaigns that have none.

    Takes the output of ``group_peers``. A group's minimum values meet the same thresholds as each of its members.
    """
    min_aggs = [
        F.min(name).alias(name) for name in ("engagement_pct", "subscriber_count")
    ]
    groups = peers.groupBy(PEERS).agg(
        *min_aggs, *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    return (
        campaigns.match(groups, spread_by=struct(*PEERS))
        .filter(meets_campaign_limits())
        .groupBy("campaign_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def recommend_creators(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    campaigns_path: str | None = None,
) -> DataFrame:
    """Return the top eligible creators for each campaign with their ranks.

    The catalog is read from ``data_dir``, which is also the default location for the models and campaigns.
    """
    catalog = read_catalog(spark, data_dir)
    campaigns = spark.read.schema(CAMPAIGNS).parquet(
        campaigns_path or f"{data_dir}/campaigns.parquet"
    )
    models = load_models(spark, models_dir or data_dir)
    return shortlist_creators(get_servable_creators(catalog), campaigns, models).select(
        RECOMMENDATION
    )


def recommendation_details(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    campaigns_path: str | None = None,
) -> DataFrame:
    """Return the ``recommend_creators`` shortlists with audience size, performance metrics and strength flags."""
    catalog = read_catalog(spark, data_dir)
    campaigns = spark.read.schema(CAMPAIGNS).parquet(
        campaigns_path or f"{data_dir}/campaigns.parquet"
    )
    models = load_models(spark, models_dir or data_dir)
    return shortlist_creators(get_servable_creators(catalog), campaigns, models).select(
        "campaign_id",
        "rank",
        "channel_id",
        "title",
        "country",
        "size_band",
        "video_count",
        "subscriber_count",
        format_compact_number(col("subscriber_count")).alias("subscribers_text"),
        format_compact_number(col("total_views")).alias("total_views_text"),
        "match_score",
        "match_tier",
        "roi_name",
        "engagement_pct",
        "subscriber_view_ratio",
        "posts_per_week",
        "view_consistency",
        *strength_flags(),
    )


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    campaigns_path: str | None = None,
    reasons: int = 3,
) -> DataFrame:
    """Return each recommended creator's top features by absolute contribution to the match score."""
    ensure_checkpoint_dir(spark)
    catalog = read_catalog(spark, data_dir)
    campaigns = spark.read.schema(CAMPAIGNS).parquet(
        campaigns_path or f"{data_dir}/campaigns.parquet"
    )
    (match_model,) = load_models(spark, models_dir or data_dir, ["match"])

    # Rank on narrow rows, then join the features back and compute attributions for shortlisted creators only.
    shortlist = shortlist_creators(
        get_servable_creators(catalog), campaigns, [match_model]
    )
    shortlist = checkpointed(shortlist.select("campaign_id", "rank", "channel_id"))
    if shortlist.count() <= BROADCAST_ROWS:
        shortlist = broadcast(shortlist)
    return (
        with_sorted_attributions(
            with_attributions(catalog.join(shortlist, "channel_id"), match_model)
        )
        .select(
            "*", posexplode(F.slice("strongest", 1, reasons)).alias("place", "reason")
        )
        .select(
            "campaign_id",
            "rank",
            (col("place") + 1).alias("reason_no"),
            "channel_id",
            "reason.*",
        )
        .drop("weakness")
    )


def campaign_summary(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    campaigns_path: str | None = None,
) -> DataFrame:
    """Summarize the size and quality of each campaign's eligible creator pool, before the ``top_n`` limit."""
    catalog = read_catalog(spark, data_dir)
    campaigns = spark.read.schema(CAMPAIGNS).parquet(
        campaigns_path or f"{data_dir}/campaigns.parquet"
    )
    models = load_models(spark, models_dir or data_dir)

    peers, campaign_lookup, _ = group_peers(get_servable_creators(catalog), campaigns)
    metrics = {
        "creators": lit(1),
        "engagement": col("engagement_pct"),
        "high_roi": (col("roi_name") == "High").cast("int"),
        "scores": col("match_score"),
    }
    pool_stats = sum_over_eligible_creators(
        with_predictions(peers, models), campaign_lookup, metrics
    ).select(
        "campaign_id",
        "creators",
        (col("engagement") / col("creators")).alias("mean_engagement_pct"),
        "high_roi",
        (col("scores") / col("creators")).alias("mean_match_score"),
    )
    return (
        campaigns.select("campaign_id")
        .join(pool_stats, "campaign_id", "left")
        .fillna(0, ["creators", "high_roi"])
    )


def campaign_candidates(
    spark: SparkSession,
    data_dir: str,
    niche: str = "health",
    size_bands: Sequence[str] = ("nano", "micro", "mid"),
    min_er: float = 2.0,
    min_subs: int = 10_000,
) -> DataFrame:
    """Return all creators that pass a single campaign's filters. ``min_er`` is a percentage."""
    catalog = read_catalog(spark, data_dir)
    return (
        get_servable_creators(catalog)
        .withColumn("size_bands", lit(list(size_bands)).cast("array<string>"))
        .withColumns({"min_er": lit(min_er), "min_subs": lit(min_subs)})
        .filter((col("niche") == niche) & meets_campaign_limits())
        .select(
            "channel_id", "title", "size_band", "subscriber_count", "engagement_pct"
        )
    )


# Creator lookups. Users identify creators by title; duplicate titles resolve to the smallest channel ID.


def creator_profiles(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    title: str | None = None,
) -> DataFrame:
    """Return predictions, performance and quality metrics for one creator per title, or for ``title`` only."""
    catalog = read_catalog(spark, data_dir)
    models = load_models(spark, models_dir or data_dir)

    creators = get_servable_creators(catalog).filter(
        isnotnull("title") if title is None else col("title") == title
    )
    profile = struct(
        "channel_id",
        "niche",
        "country",
        "size_band",
        "subscriber_count",
        "total_views",
        "video_count",
        "avg_views",
        "engagement_pct",
        "posts_per_week",
        "subscriber_view_ratio",
        "view_consistency",
        "match_score",
        "roi_name",
    )
    return (
        with_predictions(creators, models)
        .groupBy("title")
        .agg(min_by(profile, "channel_id").alias("profile"))
        .select("title", "profile.*")
    )


def compare_creators(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    comparisons_path: str | None = None,
) -> DataFrame:
    """Score the creators in each comparison and flag the best match, breaking ties by earliest position.

    Unknown titles are dropped, as are comparisons left with fewer than two creators.
    """
    catalog = read_catalog(spark, data_dir)
    comparisons = spark.read.schema(COMPARISONS).parquet(
        comparisons_path or f"{data_dir}/comparisons.parquet"
    )
    models = load_models(spark, models_dir or data_dir)

    # Salt the join key, since popular titles cause skew. Each title is replicated once per salt in use.
    selections = comparisons.select(
        "*",
        explode(array_distinct("titles")).alias("title"),
        pmod(xxhash64("comparison_id"), lit(SALTS)).alias("salt"),
    )
    title_salts = selections.groupBy("title").agg(collect_set("salt").alias("salts"))

    creators = get_servable_creators(catalog)
    resolved_titles = (
        creators.groupBy("title")
        .agg(F.min("channel_id").alias("channel_id"))
        .join(title_salts, "title")
    )
    scored = with_predictions(
        resolved_titles.join(creators.drop("title"), "channel_id"), models
    )

    comparison_window = Window.partitionBy("comparison_id")
    rank = row_number().over(comparison_window.orderBy(desc("match_score"), "position"))
    return (
        selections.join(scored.withColumn("salt", explode("salts")), ["title", "salt"])
        .withColumn("position", array_position("titles", col("title")).cast("int"))
        .withColumns(
            {"is_best": rank == 1, "compared": count("*").over(comparison_window)}
        )
        .filter(col("compared") >= 2)
        .select(
            "comparison_id",
            "position",
            "title",
            "channel_id",
            "niche",
            "subscriber_count",
            "engagement_pct",
            (col("match_score") * 100).alias("match_pct"),
            "roi_name",
            "is_best",
        )
    )
