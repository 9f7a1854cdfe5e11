"""Train, evaluate and save the match and ROI models, and run the end-to-end pipelines from raw tables.

The trees are fitted by MLlib, whose GBTClassifier is binary only. The ROI model is therefore three
one-vs-rest ensembles whose odds are normalised. Fitted trees are converted to rows of the node
table, so that scoring and explanation treat a new model like any stored one. For a large catalog,
``operators.boosting`` fits the trees using MLlib's algorithm.
"""

import json
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    current_timestamp,
    desc,
    exp,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from scoutline.functions.concurrency import run_concurrently
from scoutline.functions.large_groups import broadcast_if_small, with_running_totals
from scoutline.operators.boosting import (
    PATIENCE,
    BoostingSettings,
    fit_boosted_trees_batch,
)
from scoutline.operators.evaluation import (
    calibration_bins,
    match_evaluation_report,
    pr_curve,
    ranking_metrics,
    roc_curve,
    roi_evaluation_report,
    roi_roc_curves,
    score_histograms,
    count_outcomes_by_threshold,
)
from scoutline.operators.explanation import (
    explain_models,
    per_feature,
    read_attribution_vectors,
)
from scoutline.operators.features import DEFAULT_AS_OF, build_creator_features
from scoutline.operators.preparation import (
    MISSING_CATEGORY,
    fit_category_codes,
    compute_class_weights,
    with_split,
)
from scoutline.operators.scoring import (
    MATCH_THRESHOLD,
    Model,
    class_probabilities,
    collect_nodes,
    load_models,
    margin,
    read_catalog,
    save_model,
    with_inputs,
    with_predictions,
)
from scoutline.plans.collection import collect_creators
from scoutline.plans.serving import (
    group_peers,
    get_servable_creators,
    shortlist_creators,
    sum_over_eligible_creators,
)
from scoutline.schemas import (
    BAND_PROBABILITIES,
    CAMPAIGNS,
    CREATOR_CATALOG,
    FEATURES,
    LABELS,
    MODEL_NAMES,
    MODEL_NODES,
    SCORE_LOG,
    SCORED_CLASSES,
)
from scoutline.storage import (
    checkpointed,
    ensure_checkpoint_dir,
    exists,
    intermediate_folder,
    new_results_path,
    get_progress_marker_name,
    removing_intermediates,
    write_file,
)

logger = logging.getLogger(__name__)

# Row limit for MLlib's GBTClassifier. Larger datasets are boosted on binned blocks, which costs far less per row.
MAX_MLLIB_ROWS = 20_000
# Search rounds budgeted for each round that a probe fit completed before its validation loss first increased.
ROUNDS_PER_PROBED_ROUND = 4

# The subset of MLlib's saved ensemble schema needed to build the node table.
SAVED_TREES = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""

FULL_SEARCH = BoostingSettings()


# Fitting


def prepare_examples(
    catalog: DataFrame, codes: DataFrame, name: str, settings: BoostingSettings
) -> DataFrame:
    """Return a model's labelled creators with their features, ``inputs``, ``weight``, ``split`` and ``fold``."""
    ensure_checkpoint_dir(catalog.sparkSession)
    labelled = catalog.filter(isnotnull(LABELS[name])).select(
        "channel_id",
        *FEATURES,
        lit(LABELS[name]).alias("target"),
        col(LABELS[name]).alias("label"),
    )
    # Checkpoint because every fit reads these rows and needs the same partitioning if it re-reads them.
    examples = checkpointed(with_split(labelled, settings.folds, settings.seed))
    if examples.filter(col("fold") == settings.folds - 1).isEmpty():
        raise ValueError(
            f"Too few creators have a {LABELS[name]} to fill {settings.folds} folds"
        )

    weights = [1.0] * (max(SCORED_CLASSES[name]) + 1)
    if name == "match" or settings.balance_bands:
        for row in compute_class_weights(labelled).take(len(weights)):
            # Fall back to 1.0: with no negative examples, the positive class would get no weight.
            weights[row.label] = row.weight or 1.0
    return with_inputs(examples, codes, FEATURES, MISSING_CATEGORY).withColumn(
        "weight", lit(weights)[col("label")]
    )


def _tree_parameters(settings: BoostingSettings) -> dict:
    return {
        "weightCol": "weight",
        "maxDepth": settings.max_depth,
        "subsamplingRate": settings.row_share,
        "featureSubsetStrategy": str(float(settings.feature_share)),
        "minInstancesPerNode": settings.min_rows_per_leaf,
        "maxBins": settings.max_bins,
    }


def _learner(rounds: int, settings: BoostingSettings) -> GBTClassifier:
    parameters = _tree_parameters(settings)
    return GBTClassifier(
        maxIter=rounds,
        stepSize=settings.learning_rate,
        seed=settings.seed,
        **parameters,
    )


def _round_learner(
    rounds_before: int, settings: BoostingSettings
) -> RandomForestRegressor:
    """Build the estimator for one boosting round, sampling the same rows and features as ``_learner`` would."""
    parameters = _tree_parameters(settings)
    return RandomForestRegressor(
        numTrees=1, bootstrap=False, seed=settings.seed + rounds_before, **parameters
    )


def _to_one_vs_rest(
    examples: DataFrame, class_no: int, *extra_cols: Column
) -> DataFrame:
    binary_label = (col("label") == class_no).cast("double").alias("label")
    return examples.select(
        binary_label, array_to_vector("inputs").alias("features"), "weight", *extra_cols
    )


def get_max_concurrent_fits(examples: DataFrame, settings: BoostingSettings) -> int:
    """Return the maximum number of fits to run concurrently on these examples."""
    cores = examples.sparkSession.sparkContext.defaultParallelism
    return settings.concurrent_fits or max(
        cores // max(examples.rdd.getNumPartitions(), 1), 1
    )


def _extract_tree_nodes(
    spark: SparkSession,
    fitted: MLWritable,
    name: str,
    class_no: int,
    rounds_before: int,
    settings: BoostingSettings,
) -> list[dict]:
    """Convert fitted MLlib trees to node table rows, offsetting tree numbers by ``rounds_before``."""
    # PySpark exposes an ensemble's nodes only in its saved form. MLlib weights the first tree by 1 and
    # later ones by the step size, and their sum is half the log-odds. Its gains are per unit of weight.
    ensemble_dir = intermediate_folder(spark, "ensemble")
    fitted.save(ensemble_dir)
    is_leaf = col("leftChild") < 0
    tree_no = col("treeID") + rounds_before + 1
    tree_weight = when(tree_no == 1, 1.0).otherwise(settings.learning_rate)
    nodes = (
        spark.read.schema(SAVED_TREES)
        .parquet(f"{ensemble_dir}/data")
        .select("treeID", "nodeData.*")
        .select(
            lit(name).alias("model"),
            lit(class_no).alias("class_no"),
            tree_no.alias("tree_no"),
            col("id").alias("node_no"),
            when(is_leaf, "")
            .otherwise(get(lit(FEATURES), "split.featureIndex"))
            .alias("feature"),
            when(is_leaf, 0.0)
            .otherwise(get("split.leftCategoriesOrThreshold", 0))
            .alias("threshold"),
            col("leftChild").alias("left_no"),
            col("rightChild").alias("right_no"),
            when(is_leaf, 2 * tree_weight * col("prediction"))
            .otherwise(0.0)
            .alias("leaf_value"),
            when(is_leaf, 0.0)
            .otherwise(col("gain") * get("impurityStats", 0))
            .alias("gain"),
            col("rawCount").alias("cover"),
        )
    )
    return collect_nodes(nodes)


def fit_ensemble(
    examples: DataFrame,
    name: str,
    class_no: int,
    rounds: int,
    settings: BoostingSettings,
) -> list[dict]:
    """Fit a one-vs-rest boosted ensemble for one class and return its node table rows."""
    fitted = _learner(rounds, settings).fit(_to_one_vs_rest(examples, class_no))
    return _extract_tree_nodes(
        examples.sparkSession, fitted, name, class_no, 0, settings
    )


def continue_ensemble(
    examples: DataFrame,
    model: Model,
    class_no: int,
    rounds: int,
    settings: BoostingSettings,
) -> list[dict]:
    """Continue boosting one class's ensemble up to ``rounds`` trees and return the new trees' nodes.

    GBTClassifier has no warm start, so each additional round fits an MLlib regression tree to the negative
    gradient of the loss. This costs more than a GBTClassifier round because the inputs are re-binned each time.
    """
    spark, new_nodes = examples.sparkSession, []
    with removing_intermediates(spark):
        scored = checkpointed(
            examples.select(
                "label",
                "inputs",
                "weight",
                margin(model.trees(class_no)).alias("margin"),
            )
        )
        for rounds_before in range(model.rounds, rounds):
            current_margin = col("margin") + (
                margin(replace(model, nodes=new_nodes).trees(class_no))
                if new_nodes
                else 0
            )
            # MLlib's loss is twice the log loss, and its gradient is taken with respect to half the log-odds.
            pseudo_residual = 4 * (col("label") - 1 / (1 + exp(-col("margin"))))
            targets = _to_one_vs_rest(
                scored, class_no, current_margin.alias("margin")
            ).withColumn("label", pseudo_residual)
            fitted = _round_learner(rounds_before, settings).fit(targets)
            new_nodes += _extract_tree_nodes(
                spark, fitted, model.name, class_no, rounds_before, settings
            )
    return new_nodes


def fit_models(
    train_sets: Sequence[DataFrame],
    codes: DataFrame,
    name: str,
    rounds: int,
    settings: BoostingSettings,
) -> list[Model]:
    """Fit one model per training set."""
    if any(df.count() > MAX_MLLIB_ROWS for df in train_sets):
        batch_size = settings.concurrent_fits or len(train_sets)
        batches = [
            train_sets[start : start + batch_size]
            for start in range(0, len(train_sets), batch_size)
        ]
        nodes_per_model = [
            nodes
            for batch in batches
            for nodes in fit_boosted_trees_batch(batch, name, rounds, settings)
        ]
        return [
            Model(name, nodes, codes, missing_category=MISSING_CATEGORY)
            for nodes in nodes_per_model
        ]

    classes = SCORED_CLASSES[name]
    fits = [
        partial(fit_ensemble, df, name, class_no, rounds, settings)
        for df in train_sets
        for class_no in classes
    ]
    ensembles = iter(
        run_concurrently(
            codes.sparkSession, fits, get_max_concurrent_fits(train_sets[0], settings)
        )
    )
    return [
        Model(
            name,
            [node for _ in classes for node in next(ensembles)],
            codes,
            missing_category=MISSING_CATEGORY,
        )
        for _ in train_sets
    ]


def continue_boosting(
    train_sets: Sequence[DataFrame],
    models: Sequence[Model],
    rounds: int,
    settings: BoostingSettings,
) -> list[Model]:
    """Continue boosting each model from ``fit_models`` up to ``rounds`` on its own training set."""
    classes = SCORED_CLASSES[models[0].name]
    fits = [
        partial(continue_ensemble, df, model, class_no, rounds, settings)
        for df, model in zip(train_sets, models)
        for class_no in classes
    ]
    new_nodes = iter(
        run_concurrently(
            train_sets[0].sparkSession,
            fits,
            get_max_concurrent_fits(train_sets[0], settings),
        )
    )
    return [
        replace(
            model,
            nodes=model.nodes + [node for _ in classes for node in next(new_nodes)],
        )
        for model in models
    ]


# Choosing the number of rounds


def compute_staged_predictions(examples: DataFrame, model: Model) -> DataFrame:
    """Return one row per example and boosting ``round``, with its ``margins`` and ``loss`` after that round.

    Requires ``inputs`` and ``label`` columns. A binary model uses a margin of 0 for class 0.
    """
    staged = {
        f"class_{class_no}": margin(model.trees(class_no), by_round=True)
        for class_no in SCORED_CLASSES[model.name]
    }
    class_margins = [col(column)[col("round") - 1] for column in staged]
    if len(class_margins) == 1:
        class_margins.insert(0, lit(0.0))

    max_margin = greatest(*class_margins)
    margins = array(*class_margins)
    loss = (
        max_margin
        - margins[col("label")]
        + log(sum(exp(value - max_margin) for value in class_margins))
    )
    rounds = sequence(lit(1), lit(model.rounds))
    per_round = examples.withColumns(staged).withColumn("round", explode(rounds))
    return per_round.withColumns({"margins": margins, "loss": loss})


def with_early_stopping(curves: DataFrame, loss: str, patience: int) -> DataFrame:
    """Flag the rounds of each model's loss curve ``reached`` under early stopping, and which of them ``is_best``."""
    round_window = Window.partitionBy("model").orderBy("round")
    model_window = Window.partitionBy("model")
    round_no = col("round")
    best_so_far = col("best_so_far")

    # Use a tolerance so that floating-point noise from summation order doesn't count as an improvement.
    prev_min_loss = F.min(loss).over(
        round_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    improves = prev_min_loss.isNull() | (col(loss) < prev_min_loss * (1 - 1e-13))
    stop_round = F.min(when(round_no - best_so_far >= patience, round_no)).over(
        model_window
    )
    return (
        curves.withColumn("improves", improves)
        .withColumn(
            "best_so_far", F.max(when(col("improves"), round_no)).over(round_window)
        )
        .withColumn("reached", round_no <= coalesce(stop_round, round_no))
        .withColumn(
            "is_best",
            round_no == F.max(when(col("reached"), best_so_far)).over(model_window),
        )
        .drop("improves", "best_so_far")
    )


def compute_validation_curves(
    staged_predictions: DataFrame, patience: int
) -> DataFrame:
    """Return the ``mean_loss`` across folds and an ``is_best`` flag per model and round, up to early stopping."""
    curves = (
        staged_predictions.groupBy("model", "round", "fold")
        .agg(avg("loss").alias("loss"))
        .groupBy("model", "round")
        .agg(avg("loss").alias("mean_loss"))
    )
    return with_early_stopping(curves, "mean_loss", patience).filter(col("reached"))


def rounds_until_loss_rises(
    examples: DataFrame, class_no: int, most: int, settings: BoostingSettings
) -> int:
    """Count boosting rounds until the validation loss on held-out fold 0 first increases, capped at ``most``.

    MLlib monitors the loss during the fit and stops early, so this costs no more rounds than it counts.
    """
    probe_df = _to_one_vs_rest(
        examples.filter(isnotnull("fold")),
        class_no,
        (col("fold") == 0).alias("is_watched"),
    )
    estimator = _learner(most, settings).setParams(
        validationIndicatorCol="is_watched", validationTol=0.0
    )
    return estimator.fit(probe_df).getNumTrees


def estimate_search_rounds(
    examples: DataFrame, name: str, settings: BoostingSettings
) -> int:
    """Estimate how many rounds each fold needs for early stopping to trigger.

    GBTClassifier has no patience setting, and rounds added afterwards cost more, so a good estimate saves time.
    A probe fit finds where the loss first increases, and the search budgets a multiple of that, as the minimum comes
    later. The probe runs for at most ``settings.patience`` rounds. If its loss never increases, use the round limit.
    """
    extra_rounds = 2 * settings.patience
    probe_limit = min(
        math.ceil((settings.round_limit - extra_rounds) / ROUNDS_PER_PROBED_ROUND),
        settings.patience,
    )
    if probe_limit < 2:
        return settings.round_limit
    probes = [
        partial(rounds_until_loss_rises, examples, class_no, probe_limit, settings)
        for class_no in SCORED_CLASSES[name]
    ]
    probe_rounds = max(
        run_concurrently(
            examples.sparkSession, probes, get_max_concurrent_fits(examples, settings)
        )
    )
    return (
        settings.round_limit
        if probe_rounds == probe_limit
        else ROUNDS_PER_PROBED_ROUND * probe_rounds + extra_rounds
    )


@dataclass(frozen=True)
class Search:
    """The result of a cross-validation.

    ``replayed`` holds the staged out-of-fold predictions, ``curve`` the validation curve in round order, and
    ``fitted_alongside`` the optional extra model fitted together with the fold models.
    """

    replayed: DataFrame
    curve: list[Row]
    fitted_alongside: Model | None

    @property
    def best(self) -> Row:
        return next(point for point in self.curve if point.is_best)


def cross_validate(
    examples: DataFrame,
    codes: DataFrame,
    name: str,
    settings: BoostingSettings,
    alongside: DataFrame | None = None,
) -> Search:
    """Run k-fold cross-validation with early stopping on the training split. Test rows are excluded.

    Each fold is fitted for the rounds given by ``estimate_search_rounds``. If early stopping hasn't triggered by
    then, boosting continues only as far as needed to decide. No fold is refitted from scratch, so none exceeds the
    round limit plus the probe's rounds. If ``alongside`` is given, an extra model is fitted on those rows for the
    same number of rounds as the folds.
    """
    fold = col("fold")
    fold_ids = range(settings.folds)
    train_sets = [examples.filter(fold != i) for i in fold_ids] + (
        [] if alongside is None else [alongside]
    )
    rounds = estimate_search_rounds(examples, name, settings)
    models = fit_models(train_sets, codes, name, rounds, settings)
    while True:
        fold_predictions = (
            compute_staged_predictions(examples.filter(fold == i), models[i])
            for i in fold_ids
        )
        staged_predictions = reduce(DataFrame.unionByName, fold_predictions).withColumn(
            "model", lit(name)
        )

        curve = sorted(
            compute_validation_curves(staged_predictions, settings.patience).collect(),
            key=lambda point: point.round,
        )
        search = Search(
            staged_predictions, curve, None if alongside is None else models[-1]
        )
        required_rounds = min(
            search.best.round + settings.patience, settings.round_limit
        )
        if required_rounds <= rounds:
            return search
        logger.info(
            "The %s model's loss may fall further after %d rounds; continuing to %d",
            name,
            rounds,
            required_rounds,
        )
        models, rounds = (
            continue_boosting(train_sets, models, required_rounds, settings),
            required_rounds,
        )


def cv_best_rounds(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_SEARCH
) -> DataFrame:
    """Return both models' cross-validated loss and the match model's ROC AUC after each boosting round."""
    ensure_checkpoint_dir(spark)
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )
    codes = checkpointed(fit_category_codes(catalog))

    def cross_validate_model(name: str) -> Search:
        return cross_validate(
            prepare_examples(catalog, codes, name, settings), codes, name, settings
        )

    match, roi = run_concurrently(
        spark, [partial(cross_validate_model, name) for name in MODEL_NAMES]
    )
    points = [
        (point.model, point.round, point.mean_loss, point.is_best)
        for point in match.curve + roi.curve
    ]
    losses = spark.createDataFrame(
        points, "model string, round int, mean_loss double, is_best boolean"
    )

    # Compute an exact ROC curve per round and fold for the match model.
    curve_keys = ["model", "round", "fold"]
    scores = match.replayed.filter(col("round") <= len(match.curve)).withColumns(
        {
            "actual": col("label"),
            "class_no": lit(1),
            "probability": 1 / (1 + exp(-get("margins", 1))),
        }
    )
    thresholds = count_outcomes_by_threshold(scores, curve_keys)
    auc_by_round = (
        with_running_totals(
            thresholds, curve_keys, [desc("threshold")], ["positives", "negatives"]
        )
        .groupBy(curve_keys)
        .agg(*ranking_metrics())
        .groupBy("model", "round")
        .agg(avg("roc_auc").alias("mean_auc"))
    )
    return (
        losses.join(auc_by_round, ["model", "round"], "left")
        .withColumns(
            {"folds": lit(settings.folds), "round_limit": lit(settings.round_limit)}
        )
        .select(
            "model", "round", "folds", "round_limit", "mean_loss", "mean_auc", "is_best"
        )
    )


def staged_loss_curve(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    patience: int = PATIENCE,
) -> DataFrame:
    """Return the stored models' log loss per round on the labelled catalog, with early stopping flags."""
    catalog = read_catalog(spark, data_dir)
    curves = []
    for model in load_models(spark, models_dir or data_dir):
        labelled = catalog.withColumn("label", col(LABELS[model.name])).filter(
            isnotnull("label")
        )
        staged_predictions = compute_staged_predictions(
            with_inputs(labelled, model.codes, model.features, model.missing_category),
            model,
        )
        losses = staged_predictions.groupBy("round").agg(avg("loss").alias("log_loss"))
        curves.append(losses.select(lit(model.name).alias("model"), "*"))
    return with_early_stopping(
        reduce(DataFrame.unionByName, curves), "log_loss", patience
    )


def gain_importance(
    spark: SparkSession, data_dir: str, nodes_path: str | None = None
) -> DataFrame:
    """Rank each model's 24 features by total split gain in training, including unused features."""
    nodes = spark.read.schema(MODEL_NODES).parquet(
        nodes_path or f"{data_dir}/model_nodes.parquet"
    )
    splits = nodes.filter(col("left_no") >= 0).select("model", "feature", "gain")
    all_features = (
        nodes.select("model").distinct().withColumn("feature", explode(lit(FEATURES)))
    )
    return (
        splits.unionByName(all_features, allowMissingColumns=True)
        .groupBy("model", "feature")
        .agg(
            count("gain").alias("splits"), zeroifnull(F.sum("gain")).alias("total_gain")
        )
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("model").orderBy(desc("total_gain"), "feature")
            ),
        )
    )


# Training jobs


def search_and_fit(
    catalog: DataFrame, name: str, settings: BoostingSettings
) -> tuple[DataFrame, Model, list[Row]]:
    """Choose the number of rounds by cross-validation and refit on the full training split.

    Returns the examples, the model and the validation curve. Earlier trees don't depend on later ones, so if there
    are idle cores, the refit runs concurrently with the search and is then truncated to the best round. This gives
    the same model in half the time.
    """
    ensure_checkpoint_dir(catalog.sparkSession)
    codes = checkpointed(fit_category_codes(catalog))
    examples = prepare_examples(catalog, codes, name, settings)
    train_df = examples.filter(col("split") == "train")

    has_idle_cores = get_max_concurrent_fits(examples, settings) >= (
        settings.folds + 1
    ) * len(SCORED_CLASSES[name])
    search = cross_validate(
        examples, codes, name, settings, alongside=train_df if has_idle_cores else None
    )
    best = search.best
    logger.info(
        "The %s model's validation loss is lowest, at %.4f, after %d rounds",
        name,
        best.mean_loss,
        best.round,
    )

    model = (
        search.fitted_alongside
        or fit_models([train_df], codes, name, best.round, settings)[0]
    )
    return (
        examples,
        replace(
            model, nodes=[node for node in model.nodes if node["tree_no"] <= best.round]
        ),
        search.curve,
    )


def write_report(
    predictions: DataFrame,
    model: Model,
    curve: Sequence[Row],
    settings: BoostingSettings,
    output_dir: str,
) -> None:
    """Write a run's ``report.json`` with its evaluation report, gain importances and training metadata."""
    spark = predictions.sparkSession
    run_dir = f"{output_dir}/{model.name}_training"
    report = json.loads(
        spark.read.text(f"{run_dir}/{model.name}_reports").first().value
    )

    gains = gain_importance(
        spark, output_dir, nodes_path=f"{output_dir}/models/{model.name}/nodes"
    )
    report["gain_importance"] = {
        row.feature: row.total_gain for row in gains.orderBy("rank").take(len(FEATURES))
    }
    report["training"] = {
        "finished_at": datetime.now(UTC).isoformat(),
        "train_rows": predictions.count() - report["creators"],
        "test_rows": report["creators"],
        "features": len(FEATURES),
        "rounds": model.rounds,
        "hit_round_limit": model.rounds + settings.patience > settings.round_limit,
        "validation_loss_by_round": [point.mean_loss for point in curve],
        "settings": asdict(settings),
    }
    write_file(spark, f"{run_dir}/report.json", json.dumps(report, indent=2))


def train_match_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SEARCH,
) -> DataFrame:
    """Train the match classifier and return its prediction for every labelled creator.

    The model is saved to the ``models`` bundle. Its predictions, its report and the test split's ROC,
    precision-recall, calibration and histogram tables are written to ``match_training``.
    """
    output_dir = output_dir or new_results_path(spark, "training")
    run_dir = f"{output_dir}/match_training"
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )

    examples, model, curve = search_and_fit(catalog, "match", settings)
    save_model(spark, model, f"{output_dir}/models")

    predictions = with_predictions(examples, [model]).select(
        "channel_id",
        col("label").alias("match_quality"),
        "split",
        "match_score",
        (col("match_score") >= MATCH_THRESHOLD).cast("int").alias("predicted"),
    )
    predictions.write.mode("overwrite").parquet(f"{run_dir}/predictions.parquet")
    predictions = spark.read.schema(predictions.schema).parquet(
        f"{run_dir}/predictions.parquet"
    )

    # Write the test predictions to the score log as their own run, for the evaluation jobs to read.
    run_cols = {
        "run_name": lit(f"match-{datetime.now(UTC):%Y%m%d-%H%M%S}"),
        "scored_at": current_timestamp(),
    }
    score_log = (
        predictions.filter(col("split") == "test").withColumns(run_cols).to(SCORE_LOG)
    )
    score_log.write.mode("overwrite").parquet(f"{run_dir}/score_log.parquet")
    evaluations = [
        lambda: match_evaluation_report(spark, run_dir, output_dir=run_dir),
        lambda: roc_curve(spark, run_dir)
        .write.mode("overwrite")
        .parquet(f"{run_dir}/roc_curve.parquet"),
        lambda: pr_curve(spark, run_dir)
        .write.mode("overwrite")
        .parquet(f"{run_dir}/pr_curve.parquet"),
        lambda: calibration_bins(spark, run_dir)
        .write.mode("overwrite")
        .parquet(f"{run_dir}/calibration_bins.parquet"),
        lambda: score_histograms(spark, run_dir)
        .write.mode("overwrite")
        .parquet(f"{run_dir}/score_histograms.parquet"),
    ]
    run_concurrently(spark, evaluations)
    write_report(predictions, model, curve, settings, output_dir)
    return predictions


def train_roi_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SEARCH,
) -> DataFrame:
    """Train the ROI band classifier and return its prediction for every labelled creator.

    The model is saved to the ``models`` bundle. Its predictions, its report and the test split's ROC,
    calibration and histogram tables are written to ``roi_training``.
    """
    output_dir = output_dir or new_results_path(spark, "training")
    run_dir = f"{output_dir}/roi_training"
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )

    examples, model, curve = search_and_fit(catalog, "roi", settings)
    save_model(spark, model, f"{output_dir}/models")

    predictions = with_predictions(examples, [model]).select(
        "channel_id",
        col("label").alias("roi_band"),
        "split",
        *BAND_PROBABILITIES,
        col("predicted_band").alias("predicted"),
    )
    predictions.write.mode("overwrite").parquet(f"{run_dir}/predictions.parquet")
    predictions = spark.read.schema(predictions.schema).parquet(
        f"{run_dir}/predictions.parquet"
    )

    # Write the test predictions to the score log as their own run, for the evaluation jobs to read.
    run_cols = {
        "run_name": lit(f"roi-{datetime.now(UTC):%Y%m%d-%H%M%S}"),
        "scored_at": current_timestamp(),
        "roi_probabilities": array(*BAND_PROBABILITIES),
    }
    score_log = (
        predictions.filter(col("split") == "test").withColumns(run_cols).to(SCORE_LOG)
    )
    score_log.write.mode("overwrite").parquet(f"{run_dir}/score_log.parquet")
    evaluations = [
        lambda: roi_evaluation_report(spark, run_dir, output_dir=run_dir),
        lambda: roi_roc_curves(spark, run_dir)
        .write.mode("overwrite")
        .parquet(f"{run_dir}/roi_roc_curves.parquet"),
        lambda: calibration_bins(spark, run_dir)
        .write.mode("overwrite")
        .parquet(f"{run_dir}/calibration_bins.parquet"),
        lambda: score_histograms(spark, run_dir)
        .write.mode("overwrite")
        .parquet(f"{run_dir}/score_histograms.parquet"),
    ]
    run_concurrently(spark, evaluations)
    write_report(predictions, model, curve, settings, output_dir)
    return predictions


def train_models(
    spark: SparkSession, run_dir: str, settings: BoostingSettings, marker: str
) -> None:
    """Train both models on the catalog in ``run_dir`` and save them there, skipping any with the progress ``marker``."""

    def train_if_needed(name: str, job: Callable) -> None:
        if not exists(spark, f"{run_dir}/models/{name}/nodes/{marker}"):
            job(spark, run_dir, run_dir, settings)
            write_file(spark, f"{run_dir}/models/{name}/nodes/{marker}")

    run_concurrently(
        spark,
        [
            partial(train_if_needed, "match", train_match_model),
            partial(train_if_needed, "roi", train_roi_model),
        ],
    )


def read_splits(spark: SparkSession, run_dir: str) -> DataFrame:
    """Read each creator's ``label`` and ``split`` for each ``model`` trained in ``run_dir``."""
    splits = [
        spark.read.schema(f"channel_id string, {label} int, split string")
        .parquet(f"{run_dir}/{name}_training/predictions.parquet")
        .select(
            "channel_id", lit(name).alias("model"), col(label).alias("label"), "split"
        )
        for name, label in LABELS.items()
    ]
    return reduce(DataFrame.unionByName, splits)


def build_and_train(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    as_of: datetime,
    settings: BoostingSettings,
) -> None:
    """Build the catalog from the channels and videos tables and train both models, skipping completed stages."""
    input_paths = [f"{tables_dir}/channels.parquet", f"{tables_dir}/videos.parquet"]
    marker = get_progress_marker_name(spark, input_paths, as_of, settings)
    if not exists(spark, f"{output_dir}/creator_catalog.parquet/{marker}"):
        build_creator_features(spark, tables_dir, output_dir, as_of)
        write_file(spark, f"{output_dir}/creator_catalog.parquet/{marker}")
    train_models(spark, output_dir, settings, marker)


def rosters_to_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    roster_dir: str | None = None,
    responses_path: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    settings: BoostingSettings = FULL_SEARCH,
) -> DataFrame:
    """Collect the listed channels, build their features and labels, train both models, and explain the new models.

    All outputs are written to ``output_dir``, with the attributions and insights under ``explanation``. The models
    are reloaded from ``output_dir`` before being explained. Returns one row per creator, model, class and feature,
    with the attribution and the creator's label, split and prediction. A rerun with the same ``output_dir``, inputs
    and settings reuses the completed tables and models.
    """
    output_dir = output_dir or new_results_path(spark, "explained-models")
    report = collect_creators(spark, data_dir, output_dir, roster_dir, responses_path)
    if report.filter(col("status") == "collected").isEmpty():
        raise ValueError(
            "No listed channel could be collected, so there is nothing to train on"
        )
    build_and_train(spark, output_dir, output_dir, as_of, settings)
    explain_models(
        spark,
        output_dir,
        f"{output_dir}/explanation",
        models_dir=f"{output_dir}/models",
    )

    catalog = read_catalog(spark, output_dir)
    predictions = class_probabilities(
        catalog, load_models(spark, f"{output_dir}/models")
    )
    # Spark greatly underestimates the size of the compressed tables, so broadcast only based on a row count.
    predictions = predictions.join(
        read_splits(spark, output_dir).hint("merge"), ["channel_id", "model"]
    )
    row_count = catalog.count() * sum(map(len, SCORED_CLASSES.values()))
    join_keys = ["channel_id", "model", "class_no"]
    prediction_cols = ["probability", "margin"]
    # Explode the vectors last to avoid shuffling or sorting the per-feature rows.
    return (
        read_attribution_vectors(spark, f"{output_dir}/explanation")
        .hint("merge")
        .join(broadcast_if_small(predictions, counted=row_count), join_keys)
        .transform(per_feature)
        .select(
            *join_keys,
            "feature",
            "label",
            "split",
            "feature_value",
            *prediction_cols,
            "attribution",
            "base_value",
        )
    )


def raw_to_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    settings: BoostingSettings = FULL_SEARCH,
) -> DataFrame:
    """Build a catalog from the stored channels and videos, train both models, and recommend creators per campaign.

    A rerun with the same ``output_dir``, inputs and settings reuses the completed stages.
    """
    output_dir = output_dir or new_results_path(spark, "recommendations")
    build_and_train(spark, data_dir, output_dir, as_of, settings)

    # Build the recommendations and add each campaign's candidate count.
    creators = get_servable_creators(
        spark.read.schema(CREATOR_CATALOG).parquet(
            f"{output_dir}/creator_catalog.parquet"
        )
    )
    campaigns = spark.read.schema(CAMPAIGNS).parquet(f"{data_dir}/campaigns.parquet")
    peers, resolved_campaigns, _ = group_peers(creators, campaigns)
    candidate_counts = sum_over_eligible_creators(
        peers, resolved_campaigns, {"candidates": lit(1)}
    )
    recommendations = (
        shortlist_creators(
            creators, campaigns, load_models(spark, f"{output_dir}/models")
        )
        .join(candidate_counts, "campaign_id")
        .select(
            "campaign_id",
            "rank",
            "candidates",
            "channel_id",
            "match_score",
            "predicted_band",
        )
    )
    recommendations.write.mode("overwrite").parquet(
        f"{output_dir}/recommendations.parquet"
    )
    return spark.read.schema(recommendations.schema).parquet(
        f"{output_dir}/recommendations.parquet"
    )
