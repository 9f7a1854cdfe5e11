"""Prepare the catalog for training: category encoding, class weights, train/test splits, folds and samples.

Randomness comes from a seeded hash of the channel id. Sampling is therefore independent of input order
and partitioning, and a retried task selects the same rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    isnotnull,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from scoutline.functions.large_groups import assign_range_slices, with_running_totals
from scoutline.operators.scoring import with_inputs
from scoutline.schemas import CREATOR_CATALOG, FEATURES, LABELS, TEXT_FEATURES

SEED = 42
FOLDS = 5
# One in every N labelled creators is held out for testing.
HOLD_OUT_EVERY = 5
# Placeholder for null categories during training.
MISSING_CATEGORY = "nan"


def fit_category_codes(catalog: DataFrame) -> DataFrame:
    """Assign zero-based codes to the distinct categories of each text feature, in code-point order."""
    vocabulary = (
        catalog.unpivot([], TEXT_FEATURES, "feature", "category")
        .fillna(MISSING_CATEGORY)
        .distinct()
        .withColumn("entries", lit(1))
    )
    # Niches are free text, so a vocabulary can be too large to index in a single task.
    sliced = assign_range_slices(vocabulary, ["feature"], ["category"])
    return with_running_totals(sliced, ["feature"], ["category"], ["entries"]).select(
        "feature", "category", (col("entries_so_far") - 1).cast("int").alias("code")
    )


def compute_class_weights(labelled: DataFrame) -> DataFrame:
    """Compute the row count, share and class weight for each ``target`` and ``label``.

    Matches are weighted by non-matches / matches. ROI bands are balanced so that each has the same total weight.
    """
    target_window = Window.partitionBy("target")
    class_count = col("creators")
    label = col("label")
    total = F.sum(class_count).over(target_window)
    non_matches = F.sum(when(label == 0, class_count).otherwise(0)).over(target_window)
    weight = (
        when(
            col("target") == LABELS["roi"],
            total / (F.count("*").over(target_window) * class_count),
        )
        .when(label == 1, non_matches / class_count)
        .otherwise(1.0)
    )
    return (
        labelled.groupBy("target", "label")
        .agg(F.count("*").alias("creators"))
        .withColumns({"share": class_count / total, "weight": weight})
    )


def with_split(labelled: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add a stratified train/test ``split`` per ``target`` and, for training rows, a ``fold``.

    Within each ``label``, creators are ordered by a seeded hash. The first rows are held out in exact proportion,
    and the rest are assigned to folds round-robin. Hashes are uniformly distributed, so their leading bits split
    a class of any size into balanced buckets, and each ranking window covers only one bucket.
    """
    bucket_bits = (
        int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
        + 3
    )
    row_hash = xxhash64(lit(seed), "target", "channel_id")
    hashed = labelled.withColumns(
        {"lot": row_hash, "bucket": shiftright(row_hash, 64 - bucket_bits)}
    )

    # Allocate test rows by cumulative class count. Flooring the cumulative allocation keeps each class
    # within one row of its proportional share. Decimals keep the products exact for any number of rows.
    count = F.sum("count")
    cumulative_rows = count.over(Window.partitionBy("target").orderBy("label"))
    class_offset = cumulative_rows - count.over(Window.partitionBy("target", "label"))
    total = count.over(Window.partitionBy("target"))
    test_rows = ceil(total / HOLD_OUT_EVERY).cast("decimal(18, 0)")
    test_offset = floor(test_rows * class_offset / total)
    bucket_offsets = (
        hashed.groupBy("target", "label", "bucket")
        .count()
        .select(
            "target",
            "label",
            "bucket",
            (
                count.over(Window.partitionBy("target", "label").orderBy("bucket"))
                - col("count")
            ).alias("before"),
            (floor(test_rows * cumulative_rows / total) - test_offset).alias(
                "held_out"
            ),
            (class_offset - test_offset).alias("dealt_before"),
        )
    )

    bucket_window = Window.partitionBy("target", "label", "bucket").orderBy(
        "lot", "channel_id"
    )
    train_index = col("train_place")
    return (
        hashed.join(bucket_offsets, ["target", "label", "bucket"])
        .withColumn(
            "train_place",
            col("before") + row_number().over(bucket_window) - 1 - col("held_out"),
        )
        .select(
            *labelled.columns,
            when(train_index < 0, "test").otherwise("train").alias("split"),
            when(train_index >= 0, (col("dealt_before") + train_index) % folds)
            .cast("int")
            .alias("fold"),
        )
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category codes for training, fitted on the whole catalog including unlabelled rows."""
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )
    return fit_category_codes(catalog)


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix, with 24 numeric features and both labels per creator."""
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )
    inputs = col("inputs")
    return (
        with_inputs(catalog, fit_category_codes(catalog), FEATURES, MISSING_CATEGORY)
        .select(
            "channel_id",
            *(inputs[index] for index in range(len(FEATURES))),
            *LABELS.values(),
        )
        .toDF("channel_id", *FEATURES, *LABELS.values())
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes of both targets, with training weights that offset class imbalance."""
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )
    labelled = catalog.unpivot([], list(LABELS.values()), "target", "label").filter(
        isnotnull("label")
    )
    return compute_class_weights(labelled)


def stratified_split(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """For each target, hold out 20% of the labelled creators and assign the rest to folds, stratified by class."""
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )
    labelled = catalog.unpivot(
        "channel_id", list(LABELS.values()), "target", "label"
    ).filter(isnotnull("label"))
    return with_split(labelled.select("target", "channel_id", "label"), folds, seed)


def fixed_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample of exactly ``size`` creators for inspection, or all if there are fewer."""
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )
    return (
        catalog.select("channel_id", "title", "niche", "subscriber_count")
        .orderBy(xxhash64(lit(seed), "channel_id"), "channel_id")
        .limit(size)
    )
