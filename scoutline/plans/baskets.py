"""Compare hiring one mega creator with hiring a basket of micro creators of similar combined audience size.

Each mega creator is compared with the top-ranked micro creators in its niche. Every basket in a niche is a prefix
of the same ranking, so running totals describe all baskets and an as-of join selects one per mega creator. This
avoids a pairwise join between mega and micro creators, and no niche has to fit in a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, try_divide

from scoutline.functions.large_groups import (
    as_of_join,
    assign_range_slices,
    with_running_totals,
)
from scoutline.operators.scoring import (
    Model,
    load_models,
    read_catalog,
    with_predictions,
)
from scoutline.plans.serving import get_servable_creators
from scoutline.storage import checkpointed, ensure_checkpoint_dir

BASKET_FIGURES = ["creators", "subscribers", "views", "reactions"]


def _select_creator_metrics(creators: DataFrame, *extra_cols: str) -> DataFrame:
    return creators.select(
        "channel_id",
        "niche",
        col("subscriber_count").alias("subscribers"),
        col("avg_views").alias("views"),
        (col("avg_likes") + col("avg_comments")).alias("reactions"),
        *extra_cols,
    )


def cumulative_basket_totals(micro_df: DataFrame, match: Model) -> DataFrame:
    """Return running totals of creator metrics per niche, ordered by descending match score and then channel ID."""
    ensure_checkpoint_dir(micro_df.sparkSession)
    # Range partitioning reads its input twice, so checkpoint to avoid scoring twice.
    scored_df = checkpointed(
        _select_creator_metrics(
            with_predictions(micro_df, [match]), "match_score"
        ).withColumn("creators", lit(1))
    )
    order_by = [desc("match_score"), "channel_id"]
    totals_df = with_running_totals(
        assign_range_slices(scored_df, ["niche"], order_by),
        ["niche"],
        order_by,
        BASKET_FIGURES,
    )
    return totals_df.select(
        "niche",
        *(col(f"{name}_so_far").alias(f"basket_{name}") for name in BASKET_FIGURES),
    )


def micro_baskets_vs_mega(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compare each servable mega creator with a basket of the top-ranked micro creators in its niche.

    The basket is the longest prefix of the match score ranking whose total subscribers don't exceed the mega
    creator's; no micro creator is skipped. Views and reactions are per video. ``reaction_ratio`` is the basket's
    reactions divided by the mega creator's, or null if the mega creator has none.
    """
    creators_df = get_servable_creators(read_catalog(spark, data_dir))
    (match_model,) = load_models(spark, models_dir or data_dir, ["match"])

    baskets_df = cumulative_basket_totals(
        creators_df.filter(col("size_band") == "micro"), match_model
    )
    baskets_df = baskets_df.withColumn("subscribers", col("basket_subscribers"))
    mega_df = _select_creator_metrics(creators_df.filter(col("size_band") == "mega"))
    return (
        as_of_join(
            mega_df,
            baskets_df,
            ["niche"],
            on="subscribers",
            tie_breaker="basket_creators",
        )
        .fillna(0)
        .withColumnsRenamed({name: f"mega_{name}" for name in BASKET_FIGURES})
        .withColumn("reaction_ratio", try_divide("basket_reactions", "mega_reactions"))
    )
