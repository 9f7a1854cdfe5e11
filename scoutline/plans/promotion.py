"""Retrain both models, evaluate each against its current version on the same creators, and publish the better one."""

import json
import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, greatest, lit, log, struct, when

from scoutline.operators.features import fill_missing_labels
from scoutline.operators.scoring import (
    Model,
    class_probabilities,
    load_models,
    publish_models,
)
from scoutline.plans.training import (
    FULL_SEARCH,
    BoostingSettings,
    read_splits,
    train_models,
)
from scoutline.schemas import CREATOR_CATALOG, MODEL_NAMES
from scoutline.storage import (
    exists,
    is_same_path,
    new_results_path,
    get_progress_marker_name,
    write_file,
    write_table,
)

logger = logging.getLogger(__name__)

PREDICTION_KEY = ["channel_id", "model", "class_no"]
# Epsilon for clipping probabilities in the log loss, to avoid log(0).
LEAST_PROBABILITY = 1e-15


def _test_metrics(probability: str) -> Column:
    """Return the Brier score and one-vs-rest log loss, averaged over creators and scored classes."""
    is_true_class = col("label") == col("class_no")
    predicted_prob = col(probability)
    outcome_prob = when(is_true_class, predicted_prob).otherwise(1 - predicted_prob)
    return struct(
        avg(F.pow(predicted_prob - is_true_class.cast("double"), 2)).alias(
            "brier_score"
        ),
        avg(-log(greatest(outcome_prob, lit(LEAST_PROBABILITY)))).alias("log_loss"),
    )


def decide_promotions(compared: DataFrame) -> dict[str, dict]:
    """Return test metrics for each model's current and candidate versions, and whether the candidate is ``promoted``.

    Promotion requires a strictly lower Brier score, so a tie keeps the current model.
    """
    metrics = (
        compared.filter(col("split") == "test")
        .groupBy("model")
        .agg(
            count_if(col("class_no") == 1).alias("test_creators"),
            _test_metrics("stored_probability").alias("stored"),
            _test_metrics("new_probability").alias("new"),
        )
        .withColumn("promoted", col("new.brier_score") < col("stored.brier_score"))
    )
    return {row.pop("model"): row for row in metrics.toArrow().to_pylist()}


def _probabilities(
    catalog: DataFrame, models: list[Model], output_col: str
) -> DataFrame:
    return class_probabilities(catalog, models).select(
        *PREDICTION_KEY, col("probability").alias(output_col)
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    registry_dir: str | None = None,
    settings: BoostingSettings = FULL_SEARCH,
) -> DataFrame:
    """Retrain both models on the full catalog, and promote each only if it beats the current one on its test set.

    Unlabelled creators, such as registered ones, first get rule-based labels. The candidate models and their reports
    are written to ``candidate``, and the metrics and decisions to ``promotion_report.json``. The selected models,
    each with its own category encodings, become the next release in ``registry_dir`` (default ``published``), which
    any job accepts as ``models_dir``. The current models are never modified, and may be that registry's latest release.

    Returns each creator's class probabilities under the current, candidate and published models. An interrupted
    run never leaves a partial release, and a rerun reuses any models that finished training.
    """
    output_dir = output_dir or new_results_path(spark, "retraining")
    candidate_dir = f"{output_dir}/candidate"
    registry_dir = registry_dir or f"{output_dir}/published"
    if any(
        is_same_path(spark, input_dir, candidate_dir)
        for input_dir in (data_dir, f"{models_dir or data_dir}/..")
    ):
        raise ValueError(
            f"{candidate_dir} holds this run's input and would be written; choose another output_dir"
        )
    current_models = load_models(spark, models_dir or data_dir)

    # Label the catalog and train the candidate models.
    catalog_path = f"{candidate_dir}/creator_catalog.parquet"
    marker = get_progress_marker_name(
        spark, [f"{data_dir}/creator_catalog.parquet"], settings
    )
    if not exists(spark, f"{catalog_path}/{marker}"):
        source_catalog = spark.read.schema(CREATOR_CATALOG).parquet(
            f"{data_dir}/creator_catalog.parquet"
        )
        write_table(fill_missing_labels(source_catalog), catalog_path)
        write_file(spark, f"{catalog_path}/{marker}")
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(catalog_path)
    train_models(spark, candidate_dir, settings, marker)
    candidate_models = load_models(spark, f"{candidate_dir}/models")

    # Compare the models on creators held out from candidate training.
    compared = (
        _probabilities(catalog, current_models, "stored_probability")
        .join(
            _probabilities(catalog, candidate_models, "new_probability"), PREDICTION_KEY
        )
        .join(read_splits(spark, candidate_dir), ["channel_id", "model"])
        .select(
            *PREDICTION_KEY, "label", "split", "stored_probability", "new_probability"
        )
    )
    compared = write_table(compared, f"{output_dir}/comparison.parquet")
    decisions = decide_promotions(compared)
    promoted = [name for name in MODEL_NAMES if decisions[name]["promoted"]]

    best_models = [
        new if new.name in promoted else current
        for current, new in zip(current_models, candidate_models)
    ]
    release_dir = publish_models(spark, best_models, registry_dir)
    report = {
        "finished_at": datetime.now(UTC).isoformat(),
        "release": release_dir,
        "models": decisions,
    }
    write_file(
        spark, f"{output_dir}/promotion_report.json", json.dumps(report, indent=2)
    )
    logger.info(
        "Published %s, with new models for: %s",
        release_dir,
        ", ".join(promoted) or "none",
    )

    served_probs = _probabilities(
        catalog, load_models(spark, release_dir), "served_probability"
    )
    return compared.withColumn("promoted", col("model").isin(promoted)).join(
        served_probs, PREDICTION_KEY
    )
