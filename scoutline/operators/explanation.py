"""Compute and summarise exact Shapley values of the models' predictions for every creator.

A feature's attribution is its path-dependent TreeSHAP value (Lundberg, Erion and Lee, 2018). A coalition's
value is the expected margin when splits on its features use the creator's inputs, and all other splits
average their children weighted by training row count. The base value is the value of the empty coalition.
The base value and a creator's 24 attributions sum to that creator's margin.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    covar_pop,
    desc,
    explode,
    floor,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from scoutline.functions.concurrency import run_concurrently
from scoutline.operators.scoring import (
    Model,
    load_models,
    read_catalog,
    with_inputs,
    with_predictions,
)
from scoutline.schemas import BAND_NAMES, FEATURES, MODEL_NAMES, SCORED_CLASSES
from scoutline.storage import (
    checkpointed,
    ensure_checkpoint_dir,
    new_results_path,
    write_table,
)

# Columns of a stored attribution vector, which holds all attributions for one creator and class.
VECTOR = ["channel_id", "model", "class_no", "base_value", "inputs", "attributions"]

# Interactions are measured in bins (runs) of a tenth of the creators, capped at 50 rows. Values whose
# range within a bin is below CONSTANT_SPAN are treated as constant.
MIN_RUNS = 10
MAX_RUN_LENGTH = 50
CONSTANT_SPAN = 1e-9

# Themes per model, in order of precedence. A feature is assigned the first theme that its name contains.
THEMES = {
    "match": ["engagement", "subscriber_view_ratio", "posts_per_week", "consistency"],
    "roi": ["subscriber_view_ratio", "engagement", "subscriber_count", "consistency"],
}
THEME_SUBJECTS = {
    "engagement": "How actively viewers like and comment",
    "subscriber_view_ratio": "How many subscribers come back to watch",
    "posts_per_week": "How often a creator publishes",
    "subscriber_count": "The size of the audience",
    "consistency": "How evenly a creator's videos perform",
    "other": "A further trait of the channel",
}


# Attributions


def leaf_paths(tree: list[dict]) -> list[tuple[float, list[int], np.ndarray]]:
    """Return the value, path feature indices and path conditions of each non-root leaf.

    Conditions have one column per feature: the bounds of the interval (low, high] that leads to the leaf,
    and the cover fraction (the share of training rows that followed those branches).
    """
    paths, stack = [], [(tree[0], {})]
    while stack:
        node, conditions = stack.pop()
        if "left" in node:
            low, high, cover_fraction = conditions.get(
                node["input"], (-np.inf, np.inf, 1.0)
            )
            intervals = {
                "left": (low, min(high, node["threshold"])),
                "right": (max(low, node["threshold"]), high),
            }
            for side, interval in intervals.items():
                child = tree[node[side]]
                condition = (*interval, cover_fraction * child["cover"] / node["cover"])
                stack.append((child, conditions | {node["input"]: condition}))
        elif conditions:
            paths.append(
                (
                    node["value"],
                    list(conditions),
                    np.array(list(conditions.values())).T[:, :, None],
                )
            )
    return paths


def shapley_values(trees: list[list[dict]]) -> Column:
    """Return an array column of Shapley values, in the same order as the row's ``inputs``.

    Each leaf is a separate cooperative game whose value function is a product over its path features. A
    feature in the coalition contributes 1 if the creator falls in its interval and 0 otherwise; any other
    feature contributes its cover fraction. Each Shapley value is then the integral of a polynomial over
    [0, 1] (Owen, 1972), which Gaussian quadrature evaluates exactly.
    """
    parsed_trees = [
        ([node for node in tree if "left" in node], leaf_paths(tree)) for tree in trees
    ]
    depth = max(
        (len(indices) for _, paths in parsed_trees for _, indices, _ in paths),
        default=1,
    )
    points, weights = np.polynomial.legendre.leggauss((depth + 1) // 2)
    points, weights = (points[:, None, None] + 1) / 2, weights[:, None, None] / 2

    @arrow_udf("array<double>")
    def compute_attributions(batch: pa.Array) -> pa.Array:
        inputs = batch.flatten().to_numpy().reshape(len(batch), -1).T.copy()
        values = np.zeros_like(inputs)
        for splits, paths in parsed_trees:
            # Creators with the same outcome at every split of a tree share its attributions, so deduplicate them.
            split_masks = np.zeros(len(batch), np.min_scalar_type(2 ** len(splits) - 1))
            for split in splits:
                split_masks = 2 * split_masks + (
                    inputs[split["input"]] <= split["threshold"]
                )
            _, first_indices, group_ids = np.unique(
                split_masks, return_index=True, return_inverse=True
            )
            group_inputs = inputs[:, first_indices]

            group_values = np.zeros_like(group_inputs)
            for leaf_value, indices, (low, high, cover_fractions) in paths:
                deltas = (
                    (group_inputs[indices] > low) & (group_inputs[indices] <= high)
                ) - cover_fractions
                factors = cover_fractions + deltas * points
                integral = (
                    factors.prod(axis=1, keepdims=True) * weights / factors
                ).sum(axis=0)
                group_values[indices] += leaf_value * deltas * integral
            for feature_idx in {split["input"] for split in splits}:
                values[feature_idx] += group_values[feature_idx].take(group_ids)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(inputs), values.T.ravel()
        )

    return compute_attributions("inputs")


def with_attributions(creators: DataFrame, model: Model) -> DataFrame:
    """Return one row per creator and scored class, with ``base_value``, ``inputs`` and ``attributions``.

    Both arrays follow the order of ``FEATURES``, regardless of the saved model's feature order.
    """
    class_structs = []
    for class_no in SCORED_CLASSES[model.name]:
        trees = replace(model, features=FEATURES).trees(class_no)
        base_value = sum(
            node["value"] * node["cover"] / tree[0]["cover"]
            for tree in trees
            for node in tree
        )
        class_structs.append(
            struct(
                lit(model.name).alias("model"),
                lit(class_no).alias("class_no"),
                lit(base_value).alias("base_value"),
                shapley_values(trees).alias("attributions"),
            )
        )
    return with_inputs(creators, model.codes, FEATURES, model.missing_category).select(
        "*", inline(array(*class_structs))
    )


def per_feature(vectors: DataFrame) -> DataFrame:
    """Explode attribution vectors into one row per ``feature``, with its ``feature_value`` and ``attribution``."""
    feature_idx = col("place")
    return vectors.select(
        "*", posexplode("attributions").alias("place", "attribution")
    ).withColumns(
        {
            "feature": lit(FEATURES)[feature_idx],
            "feature_value": col("inputs")[feature_idx],
        }
    )


def explain_match(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Attribute every creator's match margin (in log-odds) to its 24 features."""
    catalog = read_catalog(spark, data_dir)
    (match,) = load_models(spark, models_dir or data_dir, ["match"])
    attributions = per_feature(with_attributions(catalog, match))
    return attributions.select(
        "channel_id", "feature", "feature_value", "attribution", "base_value"
    )


def explain_roi(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Attribute every creator's margin for each ROI band to its 24 features."""
    catalog = read_catalog(spark, data_dir)
    (roi,) = load_models(spark, models_dir or data_dir, ["roi"])
    attributions = per_feature(with_attributions(catalog, roi))
    return attributions.select(
        "channel_id",
        "class_no",
        "feature",
        "feature_value",
        "attribution",
        "base_value",
    )


# Importance


def rank_features(attributions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Rank each model's features by ``importance``: their mean absolute attribution over creators and classes."""
    importance_window = Window.partitionBy("model").orderBy(
        desc("importance"), "feature"
    )
    return (
        attributions.groupBy("model", "feature")
        .agg(*extra_aggs, avg(F.abs("attribution")).alias("importance"))
        .select(row_number().over(importance_window).alias("rank"), "*")
    )


def attribution_importance(
    spark: SparkSession, data_dir: str, models_dir: str | None = None, top: int = 15
) -> DataFrame:
    """Return the match model's top features by importance."""
    catalog = read_catalog(spark, data_dir)
    (match,) = load_models(spark, models_dir or data_dir, ["match"])
    return (
        rank_features(per_feature(with_attributions(catalog, match)))
        .filter(col("rank") <= top)
        .drop("model")
    )


def attribution_class_importance(
    spark: SparkSession, data_dir: str, models_dir: str | None = None, top: int = 15
) -> DataFrame:
    """Return the ROI model's top features, with their overall and per-band importance."""
    catalog = read_catalog(spark, data_dir)
    (roi,) = load_models(spark, models_dir or data_dir, ["roi"])
    band_aggs = [
        avg(when(col("class_no") == band, F.abs("attribution"))).alias(
            f"importance_{name.lower()}"
        )
        for band, name in enumerate(BAND_NAMES)
    ]
    ranked = rank_features(per_feature(with_attributions(catalog, roi)), *band_aggs)
    return ranked.filter(col("rank") <= top).drop("model")


def importance_comparison(
    spark: SparkSession, data_dir: str, models_dir: str | None = None, top: int = 12
) -> DataFrame:
    """Return the top features by mean importance across both models, scaling each model's maximum to 1."""
    catalog = read_catalog(spark, data_dir)
    match, roi = load_models(spark, models_dir or data_dir)
    vectors = with_attributions(catalog, match).unionByName(
        with_attributions(catalog, roi)
    )

    scaled = zeroifnull(
        try_divide("importance", F.max("importance").over(Window.partitionBy("model")))
    )
    # An unpartitioned window is safe here: there are only 24 rows, one per feature.
    rank = row_number().over(Window.orderBy(desc("mean_importance"), "feature"))
    return (
        rank_features(per_feature(vectors))
        .withColumn("scaled", scaled)
        .groupBy("feature")
        .pivot("model", list(MODEL_NAMES))
        .max("scaled")
        .withColumnsRenamed({name: f"{name}_importance" for name in MODEL_NAMES})
        .withColumn(
            "mean_importance", (col("match_importance") + col("roi_importance")) / 2
        )
        .select(rank.alias("rank"), "*")
        .filter(col("rank") <= top)
    )


def attribution_summary_points(
    spark: SparkSession, data_dir: str, models_dir: str | None = None, top: int = 15
) -> DataFrame:
    """Return summary plot data: every creator's value and attribution for the match model's top features."""
    ensure_checkpoint_dir(spark)
    catalog = read_catalog(spark, data_dir)
    (match,) = load_models(spark, models_dir or data_dir, ["match"])

    vectors = checkpointed(
        with_attributions(catalog, match).select(
            "channel_id", "model", "inputs", "attributions"
        )
    )
    top_features = get_top_features(rank_features(per_feature(vectors)), top)
    feature_rank = array_position(
        lit(top_features).cast("array<string>"), col("feature")
    ).cast("int")
    return (
        per_feature(vectors)
        .filter(col("feature").isin(top_features))
        .select(
            "feature",
            feature_rank.alias("feature_rank"),
            "channel_id",
            "feature_value",
            "attribution",
        )
    )


def get_top_features(ranked: DataFrame, top: int) -> list[str]:
    """Collect the names of the match model's top features in rank order (at most 24)."""
    top_rows = (
        ranked.filter((col("model") == "match") & (col("rank") <= top))
        .select("rank", "feature")
        .collect()
    )
    return [feature for _, feature in sorted(top_rows)]


# Per-creator explanations


def with_sorted_attributions(vectors: DataFrame) -> DataFrame:
    """Add ``strongest``: features with their values and attributions, by descending absolute attribution, then name."""

    def build_entry(attribution: Column, feature_idx: Column) -> Column:
        return struct(
            (-F.abs(attribution)).alias("weakness"),
            lit(FEATURES)[feature_idx].alias("feature"),
            col("inputs")[feature_idx].alias("feature_value"),
            attribution.alias("attribution"),
        )

    return vectors.withColumn(
        "strongest", sort_array(transform("attributions", build_entry))
    )


def attribution_waterfall(
    spark: SparkSession, data_dir: str, models_dir: str | None = None, steps: int = 12
) -> DataFrame:
    """Return waterfall steps from the base value to the top-scoring creator's match margin, largest first.

    The last step, 'other', sums the attributions of all remaining features.
    """
    catalog = read_catalog(spark, data_dir)
    (match,) = load_models(spark, models_dir or data_dir, ["match"])

    top_creator = (
        with_predictions(catalog, [match])
        .orderBy(desc("match_score"), "channel_id")
        .limit(1)
    )
    return waterfall_steps(with_attributions(top_creator, match), steps)


def waterfall_steps(vectors: DataFrame, steps: int = 12) -> DataFrame:
    """Convert each vector's attributions into waterfall steps from its base value to its margin."""
    has_own_step = col("step") < steps
    running_total = F.sum("attribution").over(
        Window.partitionBy("channel_id").orderBy("step")
    )
    return (
        with_sorted_attributions(vectors)
        .select(
            "channel_id", "base_value", posexplode("strongest").alias("place", "entry")
        )
        .withColumn("step", least(col("place") + 1, lit(steps)))
        .groupBy(
            "step",
            "channel_id",
            when(has_own_step, col("entry.feature"))
            .otherwise("other")
            .alias("feature"),
            when(has_own_step, col("entry.feature_value")).alias("feature_value"),
        )
        .agg(
            F.sum("entry.attribution").alias("attribution"),
            F.max("base_value").alias("base_value"),
        )
        .withColumn("running_margin", col("base_value") + running_total)
    )


# Interactions


def feature_points(vectors: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per creator and requested feature, keeping the creator's full ``inputs`` array."""
    feature_indices = lit([FEATURES.index(name) for name in features]).cast(
        "array<int>"
    )
    feature_idx = col("place")
    return vectors.withColumn("place", explode(feature_indices)).select(
        lit(FEATURES)[feature_idx].alias("feature"),
        "channel_id",
        col("inputs")[feature_idx].alias("feature_value"),
        col("attributions")[feature_idx].alias("attribution"),
        "place",
        "inputs",
    )


def rank_interactions(points: DataFrame) -> DataFrame:
    """For each feature in ``points``, rank all other features by interaction strength.

    Creators are sorted by the feature's value and split into small bins (``run``). The feature is nearly
    constant within a bin, so remaining variation in its attribution indicates an interaction. A partner's
    ``strength`` is the sum of its absolute correlations with the attribution over all bins.
    """
    # Range partitioning distributes the sort. Its bounds are resampled on every evaluation, so checkpoint
    # the result before counting. The generated IDs are consecutive within each partition.
    sort_cols = ["place", "feature_value", "channel_id"]
    sorted_points = (
        points.select(*sort_cols, "attribution", "inputs")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
        .withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
        .drop("feature_value", "channel_id")
        .transform(checkpointed)
    )
    feature_window = Window.partitionBy("place")
    count = F.sum("count")
    bin_size = greatest(
        least(floor(count.over(feature_window) / MIN_RUNS), lit(MAX_RUN_LENGTH)), lit(1)
    )
    offset = count.over(feature_window.orderBy("part")) - 1 - col("last_serial")
    # Small enough to broadcast: at most one row per feature and shuffle partition.
    partition_offsets = (
        sorted_points.groupBy("place", "part")
        .agg(F.count("*").alias("count"), F.max("serial").alias("last_serial"))
        .select("place", "part", offset.alias("offset"), bin_size.alias("run_length"))
    )
    bin_id = floor((col("serial") + col("offset")) / col("run_length"))

    span = least(
        F.max("partner_value") - F.min("partner_value"),
        F.max("attribution") - F.min("attribution"),
    )
    # Avoid corr(), which would fail with a division by zero on a constant bin.
    std_product = stddev_pop("partner_value") * stddev_pop("attribution")
    correlation = when(span < CONSTANT_SPAN, 0.0).otherwise(
        covar_pop("partner_value", "attribution") / std_product
    )
    feature_names = lit(FEATURES)
    # Round so that floating-point error from the summation order cannot break ties.
    strength_window = Window.partitionBy("feature").orderBy(
        F.round("strength", 10).desc(), "partner"
    )
    return (
        sorted_points.join(broadcast(partition_offsets), ["place", "part"])
        .withColumn("run", bin_id)
        .select(
            "place",
            "run",
            "attribution",
            posexplode("inputs").alias("partner_place", "partner_value"),
        )
        .groupBy("place", "run", "partner_place")
        .agg(correlation.alias("correlation"))
        .groupBy(
            get(feature_names, "place").alias("feature"),
            get(feature_names, "partner_place").alias("partner"),
        )
        .agg(F.sum(F.abs("correlation")).alias("strength"))
        .filter(col("partner") != col("feature"))
        .withColumn("rank", row_number().over(strength_window))
    )


def with_strongest_interaction(points: DataFrame) -> DataFrame:
    """Replace ``inputs`` with each feature's strongest interaction ``partner`` and the creator's value for it."""
    top_partners = dict(
        rank_interactions(points)
        .filter(col("rank") == 1)
        .select("feature", "partner")
        .collect()
    )
    partner_idx_by_feature = map_from_arrays(
        lit(list(top_partners)).cast("array<string>"),
        lit([FEATURES.index(partner) for partner in top_partners.values()]).cast(
            "array<int>"
        ),
    )
    partner_idx = partner_idx_by_feature[col("feature")]
    partner_cols = {
        "partner": lit(FEATURES)[partner_idx],
        "partner_value": col("inputs")[partner_idx],
    }
    return points.withColumns(partner_cols).drop("place", "inputs")


def attribution_interactions(
    spark: SparkSession, data_dir: str, models_dir: str | None = None, top: int = 3
) -> DataFrame:
    """For each of the match model's top features, rank the other features by interaction strength."""
    ensure_checkpoint_dir(spark)
    catalog = read_catalog(spark, data_dir)
    (match,) = load_models(spark, models_dir or data_dir, ["match"])

    vectors = checkpointed(
        with_attributions(catalog, match).select(
            "channel_id", "model", "inputs", "attributions"
        )
    )
    top_features = get_top_features(rank_features(per_feature(vectors)), top)
    return rank_interactions(feature_points(vectors, top_features))


def attribution_dependence(
    spark: SparkSession, data_dir: str, models_dir: str | None = None, top: int = 3
) -> DataFrame:
    """Return dependence plot data for the match model's top features, each with its strongest interaction partner."""
    ensure_checkpoint_dir(spark)
    catalog = read_catalog(spark, data_dir)
    (match,) = load_models(spark, models_dir or data_dir, ["match"])

    vectors = checkpointed(
        with_attributions(catalog, match).select(
            "channel_id", "model", "inputs", "attributions"
        )
    )
    top_features = get_top_features(rank_features(per_feature(vectors)), top)
    return with_strongest_interaction(feature_points(vectors, top_features))


# End-to-end job


def explain_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Explain both models for all creators, and return each model's top five features with an insight.

    Writes all attributions (partitioned by model), the importance, waterfall and dependence tables,
    and the insights as JSON. ``vectors`` also stores the attributions, with one row per creator and class.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_results_path(spark, "explanation")
    catalog = read_catalog(spark, data_dir)
    match, roi = load_models(spark, models_dir or data_dir)
    # A small catalog has few input partitions, but each creator expands to 96 rows, so use all cores.
    if catalog.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        catalog = catalog.repartition(
            spark.sparkContext.defaultParallelism, "channel_id"
        )

    # Scan the catalog once per model, and derive all other outputs from the stored vectors.
    model_vectors = {
        "match": with_attributions(with_predictions(catalog, [match]), match).select(
            *VECTOR, "match_score"
        ),
        "roi": with_attributions(catalog, roi).select(VECTOR),
    }
    match_vectors, roi_vectors = run_concurrently(
        spark,
        [
            partial(write_table, df, f"{output_dir}/vectors/{name}.parquet")
            for name, df in model_vectors.items()
        ],
    )
    ranked = checkpointed(
        rank_features(
            per_feature(match_vectors.select(VECTOR).unionByName(roi_vectors))
        )
    )

    # Write each model's partition separately, because partitionBy() would sort all rows first.
    def write_attributions(name: str, vectors: DataFrame) -> None:
        attributions = per_feature(vectors).select(
            "channel_id",
            "class_no",
            "feature",
            "feature_value",
            "attribution",
            "base_value",
        )
        attributions.write.mode("overwrite").parquet(
            f"{output_dir}/attributions.parquet/model={name}"
        )

    def write_dependence() -> None:
        dependence = with_strongest_interaction(
            feature_points(match_vectors, get_top_features(ranked, top=3))
        )
        dependence.write.mode("overwrite").parquet(f"{output_dir}/dependence.parquet")

    waterfall = waterfall_steps(
        match_vectors.orderBy(desc("match_score"), "channel_id").limit(1)
    )
    writes = [
        write_dependence,
        partial(write_attributions, "match", match_vectors),
        partial(write_attributions, "roi", roi_vectors),
        lambda: ranked.write.mode("overwrite").parquet(
            f"{output_dir}/importance.parquet"
        ),
        lambda: waterfall.write.mode("overwrite").parquet(
            f"{output_dir}/waterfall.parquet"
        ),
    ]
    run_concurrently(spark, writes)

    model, feature = col("model"), col("feature")
    themes = [
        when((model == name) & feature.contains(theme), theme)
        for name in THEMES
        for theme in THEMES[name]
    ]
    subjects = map_from_arrays(
        lit(list(THEME_SUBJECTS)), lit(list(THEME_SUBJECTS.values()))
    )
    insight_text = format_string(
        "%s (%s) is number %d among the influences on the %s.",
        subjects[col("theme")],
        feature,
        "rank",
        when(model == "match", "match score").otherwise("predicted return band"),
    )
    insights = (
        ranked.filter(col("rank") <= 5)
        .select(
            model,
            "rank",
            feature,
            "importance",
            coalesce(*themes, lit("other")).alias("theme"),
        )
        .withColumn("insight", insight_text)
    )
    insights.write.mode("overwrite").json(f"{output_dir}/insights")
    return insights


def read_attribution_vectors(spark: SparkSession, explanation_dir: str) -> DataFrame:
    """Read the attribution vectors written by ``explain_models``, with one row per creator, model and class."""
    match, roi = (
        spark.read.parquet(f"{explanation_dir}/vectors/{name}.parquet")
        for name in MODEL_NAMES
    )
    return match.select(VECTOR).unionByName(roi)
