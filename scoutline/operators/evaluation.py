"""Evaluate the logged hold-out predictions of all training runs together.

Each model is evaluated on deduplicated rows that have both its label and its prediction. The match
model uses class 1 as the positive class, and the ROI model is evaluated one-vs-rest for each band.

The log can be heavily skewed towards one run, so no step puts a run's rows into a single task. The exact
curves first aggregate by distinct score, then compute running totals over range slices of the scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    rint,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from scoutline.functions.large_groups import (
    BROADCAST_ROWS,
    SkewAwareLookup,
    assign_range_slices,
    with_running_totals,
)
from scoutline.operators.scoring import MATCH_THRESHOLD
from scoutline.schemas import (
    BAND_NAMES,
    BAND_PROBABILITIES,
    LABELS,
    MODEL_NAMES,
    SCORE_LOG,
    SCORED_CLASSES,
)
from scoutline.storage import checkpointed, ensure_checkpoint_dir, new_results_path

CALIBRATION_BINS = {"match": 10, "roi": 8}
HISTOGRAM_BINS = {"match": 30, "roi": 20}

# Bin width, in log-odds, used by the approximate metrics.
LOG_ODDS_STEP = 0.002

# Platt scaling clips scores this far from 0 and 1, and converges once no parameter update exceeds the tolerance.
SCORE_LIMIT = 1e-6
PLATT_TOLERANCE = 1e-5
PLATT_MAX_PASSES = 100

CURVE = ["run_name", "class_no"]


def class_scores(
    score_log: DataFrame, models: Sequence[str], keep_copies: bool = False
) -> DataFrame:
    """Return one row per run, creator, ``model`` and ``class_no``, with that class's ``probability``.

    ``actual`` is the creator's label and ``predicted`` is the predicted class. Ties go to the lowest band.
    """
    # Flatten the array so that deduplication can use hash aggregation instead of sort aggregation.
    band_columns = {
        name: get("roi_probabilities", band)
        for band, name in enumerate(BAND_PROBABILITIES)
    }
    df = score_log.withColumns(band_columns)
    if not keep_copies:
        df = df.dropDuplicates(["run_name", "channel_id"])

    probabilities = {"match": ["match_score"], "roi": BAND_PROBABILITIES}
    predicted = {
        "match": col("match_score") >= MATCH_THRESHOLD,
        "roi": array_position(array(*BAND_PROBABILITIES), greatest(*BAND_PROBABILITIES))
        - 1,
    }
    class_structs = [
        struct(
            lit(model).alias("model"),
            lit(class_no).alias("class_no"),
            col(probability).alias("probability"),
            col(LABELS[model]).alias("actual"),
            predicted[model].cast("int").alias("predicted"),
        )
        for model in models
        for class_no, probability in zip(SCORED_CLASSES[model], probabilities[model])
    ]
    return df.select("run_name", "channel_id", inline(array(*class_structs))).dropna(
        subset=["probability", "actual"]
    )


# Classification metrics


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and model, including cells with a zero count."""
    score_log = spark.read.schema(SCORE_LOG).parquet(f"{data_dir}/score_log.parquet")
    cell = struct("actual", "predicted")
    classes = sequence(lit(0), when(col("model") == "match", 1).otherwise(2))
    creators = zeroifnull(try_element_at("counts", cell))
    return (
        class_scores(score_log, MODEL_NAMES)
        # Both models score class 1, so this leaves one row per creator and model.
        .filter(col("class_no") == 1)
        .groupBy("run_name", "model", "actual", "predicted")
        .count()
        .groupBy("run_name", "model")
        .agg(
            map_from_entries(collect_list(struct(cell, "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
        .withColumn("actual", explode(classes))
        .withColumn("predicted", explode(classes))
        .withColumns({"creators": creators, "percent": 100 * creators / col("total")})
        .drop("counts", "total")
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run, model and class, plus 'macro' and 'weighted' averages."""
    creators = col("creators")
    is_correct = col("actual") == col("predicted")
    matrix_window = Window.partitionBy("run_name", "model")
    per_class = (
        confusion_matrices(spark, data_dir)
        .withColumns(
            {
                "support": F.sum(creators).over(
                    Window.partitionBy("run_name", "model", "actual")
                ),
                "chosen": F.sum(creators).over(
                    Window.partitionBy("run_name", "model", "predicted")
                ),
                "accuracy": F.sum(when(is_correct, creators)).over(matrix_window)
                / F.sum(creators).over(matrix_window),
            }
        )
        .filter(is_correct)
        .withColumns(
            _threshold_metrics(
                hits=creators, chosen=col("chosen"), support=col("support")
            )
        )
    )

    # Each class contributes to three report rows (its own, macro and weighted), each computed as a weighted mean.
    class_label = col("actual").cast("string")
    weights = create_map(
        class_label, lit(1), lit("macro"), lit(1), lit("weighted"), "support"
    )
    weight = col("weight")
    return (
        per_class.select("*", explode(weights).alias("entry", "weight"))
        .groupBy("run_name", "model", "entry")
        .agg(
            *(
                (F.sum(weight * col(name)) / F.sum(weight)).alias(name)
                for name in ("precision", "recall", "f1")
            ),
            F.sum("support").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def _threshold_metrics(
    hits: Column, chosen: Column, support: Column
) -> dict[str, Column]:
    """Return precision, recall and F1 expressions for a class, each defaulting to 0 on division by zero.

    ``hits`` is the number of true positives and ``chosen`` is the number of predicted positives.
    """
    return {
        "precision": zeroifnull(try_divide(hits, chosen)),
        "recall": zeroifnull(try_divide(hits, support)),
        "f1": zeroifnull(try_divide(2 * hits, chosen + support)),
    }


# Curves


def count_outcomes_by_threshold(
    scores: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count each curve's ``positives`` and ``negatives`` per distinct score, range-sliced by descending score."""
    is_positive = col("actual") == col("class_no")
    counts = scores.groupBy(*keys, col("probability").alias("threshold")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        *extra_aggs,
    )
    return assign_range_slices(counts, keys, [desc("threshold")])


def ranking_metrics() -> list[Column]:
    """Return the ``roc_auc`` and ``average_precision`` aggregates over thresholds with running totals.

    ROC AUC is the probability that a positive ranks above a negative, with ties counting as half.
    """
    positives = col("positives")
    negatives = col("negatives")
    true_positives = col("positives_so_far")
    false_positives = col("negatives_so_far")
    concordant_pairs = F.sum(negatives * (true_positives - positives / 2))
    precision_sum = F.sum(
        positives * (true_positives / (true_positives + false_positives))
    )
    return [
        try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
        try_divide(precision_sum, F.sum(positives)).alias("average_precision"),
    ]


def _roc_points(scores: DataFrame) -> DataFrame:
    """Return the origin, corner points and AUC of each ROC curve that has both positives and negatives.

    A threshold is dropped if its positive and negative counts equal the next threshold's. The first is always kept.
    """
    sliced = count_outcomes_by_threshold(scores, CURVE)
    curve_window = Window.partitionBy(CURVE).orderBy("slice")
    slice_window = Window.partitionBy(*CURVE, "slice").orderBy(desc("threshold"))
    step = struct("positives", "negatives")
    positives = col("positives")

    # Values each slice needs from the others. The step after its last threshold is the next slice's first step.
    slice_boundaries = (
        sliced.groupBy(*CURVE, "slice")
        .agg(
            F.max(struct("threshold", step.alias("step"))).alias("first"),
            F.sum(positives).alias("positives"),
        )
        .select(
            *CURVE,
            "slice",
            lead("first.step").over(curve_window).alias("next_opening"),
            F.max("first.threshold").over(curve_window).alias("highest"),
            (F.sum(positives).over(curve_window) - positives).alias("positives_above"),
        )
    )
    next_step = coalesce(lead(step).over(slice_window), "next_opening")
    is_corner = (col("threshold") == col("highest")) | ~step.eqNullSafe(next_step)
    running_positives = F.sum(positives).over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    higher_ranked_positives = col("positives_above") + running_positives - positives / 2
    flagged = sliced.join(slice_boundaries, [*CURVE, "slice"]).withColumns(
        {
            "corners": is_corner.cast("long"),
            "ordered_pairs": col("negatives") * higher_ranked_positives,
        }
    )
    cumulative = with_running_totals(
        flagged,
        CURVE,
        [desc("threshold")],
        ["positives", "negatives", "corners", "ordered_pairs"],
    )

    corner_no = col("corners_so_far")
    has_threshold = col("point_no") > 0
    total_positives = col("positives_total")
    total_negatives = col("negatives_total")
    true_positives = when(has_threshold, col("positives_so_far")).otherwise(0)
    false_positives = when(has_threshold, col("negatives_so_far")).otherwise(0)
    return (
        cumulative.filter(
            (col("corners") == 1) & (total_positives > 0) & (total_negatives > 0)
        )
        # Duplicate the first corner to create a row for the origin.
        .withColumn(
            "point_no",
            explode(sequence(when(corner_no == 1, 0).otherwise(corner_no), corner_no)),
        ).withColumns(
            {
                "threshold": when(has_threshold, col("threshold")),
                "true_positives": true_positives,
                "false_positives": false_positives,
                "tpr": true_positives / total_positives,
                "fpr": false_positives / total_negatives,
                "auc": col("ordered_pairs_total") / total_positives / total_negatives,
            }
        )
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve for the match score."""
    score_log = spark.read.schema(SCORE_LOG).parquet(f"{data_dir}/score_log.parquet")
    points = _roc_points(class_scores(score_log, ["match"]))
    return points.select(
        "run_name",
        "point_no",
        "threshold",
        "true_positives",
        "false_positives",
        "tpr",
        "fpr",
    )


def roi_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact one-vs-rest ROC curve and AUC for every ROI band."""
    score_log = spark.read.schema(SCORE_LOG).parquet(f"{data_dir}/score_log.parquet")
    points = _roc_points(class_scores(score_log, ["roi"]))
    return points.select(
        "run_name",
        col("class_no").alias("band"),
        "point_no",
        "threshold",
        "tpr",
        "fpr",
        "auc",
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact precision-recall curve for the match score. ``baseline`` is the positive rate."""
    score_log = spark.read.schema(SCORE_LOG).parquet(f"{data_dir}/score_log.parquet")
    sliced = count_outcomes_by_threshold(
        class_scores(score_log, ["match"]), ["run_name"]
    ).withColumn("points", lit(1))
    cumulative = with_running_totals(
        sliced, ["run_name"], [desc("threshold")], ["positives", "negatives", "points"]
    )

    # Duplicate the first point to create a row for the start of the curve.
    point_no = col("points_so_far")
    has_threshold = col("point_no") > 0
    tp = col("positives_so_far")
    total_positives = col("positives_total")
    return (
        cumulative.filter(total_positives > 0)
        .withColumn(
            "point_no",
            explode(sequence(when(point_no == 1, 0).otherwise(point_no), point_no)),
        )
        .select(
            "run_name",
            "point_no",
            when(has_threshold, col("threshold")).alias("threshold"),
            when(has_threshold, tp / (tp + col("negatives_so_far")))
            .otherwise(1.0)
            .alias("precision"),
            when(has_threshold, tp / total_positives).otherwise(0.0).alias("recall"),
            (total_positives / (total_positives + col("negatives_total"))).alias(
                "baseline"
            ),
        )
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the match score threshold that maximises Youden's J for each run. Ties go to the highest threshold.

    The threshold is null for a run whose scores do no better than chance.
    """
    score_log = spark.read.schema(SCORE_LOG).parquet(f"{data_dir}/score_log.parquet")
    sliced = count_outcomes_by_threshold(
        class_scores(score_log, ["match"]), ["run_name"]
    )
    cumulative = with_running_totals(
        sliced, ["run_name"], [desc("threshold")], ["positives", "negatives"]
    )

    true_positives = col("positives_so_far")
    total_positives = col("positives_total")
    false_positives = col("negatives_so_far")
    total_negatives = col("negatives_total")
    # Compare J by its exact numerator over a common denominator, so that rounding can't break a tie.
    decimal_type = "decimal(18, 0)"
    j_numerator = (
        true_positives.cast(decimal_type) * total_negatives
        - false_positives.cast(decimal_type) * total_positives
    )
    candidate = struct(
        j_numerator.alias("lead"),
        "threshold",
        (true_positives / total_positives).alias("tpr"),
        (false_positives / total_negatives).alias("fpr"),
    )
    return (
        cumulative.filter((total_positives > 0) & (total_negatives > 0))
        .groupBy("run_name")
        .agg(F.max(when(j_numerator > 0, candidate)).alias("best"))
        .select("run_name", "best.threshold", "best.tpr", "best.fpr")
        .fillna(0.0, ["tpr", "fpr"])
        .withColumn("youden_j", col("tpr") - col("fpr"))
    )


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, max_error: float = 0.005
) -> DataFrame:
    """Estimate each run's ROC AUC and average precision to within ``max_error``, without sorting the scores.

    Scores are counted in narrow log-odds bins, and those in the same bin are treated as tied. The counts
    also give a worst-case error bound. If a run's scores are so tightly clustered that the bound exceeds
    ``max_error``, that run falls back to the exact computation.
    """
    ensure_checkpoint_dir(spark)
    score_log = spark.read.schema(SCORE_LOG).parquet(f"{data_dir}/score_log.parquet")
    scores = class_scores(score_log, ["match"])

    score = col("probability")
    positives = col("positives")
    negatives = col("negatives")
    # No double between 0 and 1 has absolute log-odds above 750, so the number of bins per run is bounded.
    log_odds = (
        when(score <= 0, -750.0)
        .when(score >= 1, 750.0)
        .otherwise(log(score) - log1p(-score))
    )
    run_window = Window.partitionBy("run_name").orderBy(desc("bin"))
    bins = (
        scores.groupBy("run_name", floor(log_odds / LOG_ODDS_STEP).alias("bin"))
        .agg(
            count_if(col("actual") == 1).alias("positives"),
            count_if(col("actual") != 1).alias("negatives"),
            (F.min(score) < F.max(score)).alias("is_mixed"),
        )
        .withColumn("positives_so_far", F.sum(positives).over(run_window))
        .withColumn("negatives_so_far", F.sum(negatives).over(run_window))
    )

    true_positives = col("positives_so_far")
    false_positives = col("negatives_so_far")
    best_precision = true_positives / (true_positives + false_positives - negatives)
    worst_precision = (true_positives - positives + 1) / (
        true_positives - positives + 1 + false_positives
    )
    is_uncertain = col("is_mixed") & (positives > 0)
    error_bound = greatest(
        try_divide(
            F.sum(when(is_uncertain, positives / 2 * negatives)), F.sum(negatives)
        ),
        F.sum(when(is_uncertain, positives * (best_precision - worst_precision))),
        lit(0.0),
    )
    metric_aggs = [
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        *ranking_metrics(),
    ]
    estimates = (
        bins.groupBy("run_name")
        .agg(
            *metric_aggs,
            (error_bound <= F.sum(positives) * max_error).alias("is_close"),
        )
        .filter((positives > 0) & (negatives > 0))
        .transform(checkpointed)
    )
    accepted = estimates.filter(col("is_close")).drop("is_close")
    rejected = estimates.filter(~col("is_close"))
    if rejected.isEmpty():
        return accepted

    fallback_runs = SkewAwareLookup(
        rejected.select("run_name"), "run_name", rejected.count() <= BROADCAST_ROWS
    )
    sliced = count_outcomes_by_threshold(
        fallback_runs.match(scores, "channel_id", "left_semi"), ["run_name"]
    )
    cumulative = with_running_totals(
        sliced, ["run_name"], [desc("threshold")], ["positives", "negatives"]
    )
    return accepted.unionByName(cumulative.groupBy("run_name").agg(*metric_aggs))


# Calibration


def _brier_score(probability: Column) -> Column:
    """Return the mean squared error between probability and outcome, from positive and negative counts."""
    positives = col("positives")
    negatives = col("negatives")
    return F.sum(
        positives * (1 - probability) ** 2 + negatives * probability**2
    ) / F.sum(positives + negatives)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean predicted probability and the observed rate in equal-width, right-inclusive bins."""
    score_log = spark.read.schema(SCORE_LOG).parquet(f"{data_dir}/score_log.parquet")
    probability = col("probability")
    n_bins = when(col("model") == "match", CALIBRATION_BINS["match"]).otherwise(
        CALIBRATION_BINS["roi"]
    )
    # Floating-point error in the product could assign the wrong bin, so compare with the bin edge directly.
    nearest_edge = rint(probability * n_bins)
    bin_no = greatest(
        when(probability > nearest_edge / n_bins, nearest_edge).otherwise(
            nearest_edge - 1
        ),
        lit(0),
    )
    return (
        class_scores(score_log, MODEL_NAMES)
        .groupBy("run_name", "model", "class_no", bin_no.cast("int").alias("bin"))
        .agg(
            count("*").alias("creators"),
            avg(probability).alias("mean_probability"),
            (count_if(col("actual") == col("class_no")) / count("*")).alias(
                "observed_rate"
            ),
        )
    )


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected calibration error (ECE): the mean absolute error of the bins, weighted by row count."""
    abs_error = F.abs(col("mean_probability") - col("observed_rate"))
    return (
        calibration_bins(spark, data_dir)
        .groupBy("run_name", "model", "class_no")
        .agg(
            F.sum("creators").alias("creators"),
            (F.sum(abs_error * col("creators")) / F.sum("creators")).alias("ece"),
        )
    )


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each class's probability per actual class.

    Each histogram has equal-width bins over its own range, ``lo`` to ``hi``.
    """
    ensure_checkpoint_dir(spark)
    score_log = spark.read.schema(SCORE_LOG).parquet(f"{data_dir}/score_log.parquet")
    group_keys = ["run_name", "model", "class_no", "actual"]

    # Duplicates don't affect the min or max, so this first scan skips the deduplication shuffle.
    min_score = F.min("probability")
    max_score = F.max("probability")
    padding = when(min_score == max_score, 0.5).otherwise(0.0)
    ranges = (
        class_scores(score_log, MODEL_NAMES, keep_copies=True)
        .groupBy(group_keys)
        .agg((min_score - padding).alias("lo"), (max_score + padding).alias("hi"))
        .transform(checkpointed)
    )
    range_lookup = SkewAwareLookup(ranges, group_keys, ranges.count() <= BROADCAST_ROWS)

    n_bins = when(col("model") == "match", HISTOGRAM_BINS["match"]).otherwise(
        HISTOGRAM_BINS["roi"]
    )
    bin_no = floor((col("probability") - col("lo")) / (col("hi") - col("lo")) * n_bins)
    return (
        range_lookup.match(class_scores(score_log, MODEL_NAMES), spread_by="channel_id")
        .groupBy(
            *group_keys, "lo", "hi", least(bin_no, n_bins - 1).cast("int").alias("bin")
        )
        .count()
        .groupBy(*group_keys, "lo", "hi")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(0), n_bins - 1)))
        .select(
            *group_keys,
            "bin",
            "lo",
            "hi",
            zeroifnull(try_element_at("counts", "bin")).alias("creators"),
        )
    )


def platt_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each run's match scores by logistic regression on their log-odds (Platt, 1999).

    All runs are fitted together by Newton's method, with one aggregation per iteration.
    """
    ensure_checkpoint_dir(spark)
    score_log = spark.read.schema(SCORE_LOG).parquet(f"{data_dir}/score_log.parquet")

    score = col("probability")
    positives = col("positives")
    negatives = col("negatives")
    clipped_score = least(greatest(score, lit(SCORE_LIMIT)), lit(1 - SCORE_LIMIT))
    points = (
        class_scores(score_log, ["match"])
        .groupBy("run_name", score)
        .agg(
            count_if(col("actual") == 1).alias("positives"),
            count_if(col("actual") != 1).alias("negatives"),
        )
        .withColumn("log_odds", log(clipped_score / (1 - clipped_score)))
        .transform(checkpointed)
    )

    # Initialise each fit with zero slope at the run's positive rate. Targets are smoothed away from 0
    # and 1, and log-odds are rescaled to [-1, 1] to keep the Newton steps well conditioned.
    total_positives = F.sum(positives)
    total_negatives = F.sum(negatives)
    fits = (
        points.groupBy("run_name")
        .agg(
            least(total_positives, total_negatives).alias("rarer_label"),
            ((total_positives + 1) / (total_positives + 2)).alias("high_target"),
            (1 / (total_negatives + 2)).alias("low_target"),
            ((F.max("log_odds") + F.min("log_odds")) / 2).alias("centre"),
            ((F.max("log_odds") - F.min("log_odds")) / 2).alias("radius"),
            log((total_positives + 1) / (total_negatives + 1)).alias("intercept"),
        )
        .filter((col("rarer_label") > 0) & (col("radius") > 0))
        .withColumns(dict.fromkeys(["slope", "slope_step", "intercept_step"], lit(0.0)))
        .withColumn("least_loss", lit(float("inf")))
        .transform(checkpointed)
    )
    can_broadcast = fits.count() <= BROADCAST_ROWS

    for _ in range(PLATT_MAX_PASSES):
        fits = checkpointed(
            _take_newton_step(_apply_fits(points, fits, can_broadcast), fits.columns)
        )
        if fits.filter(
            greatest(F.abs("slope_step"), F.abs("intercept_step")) > PLATT_TOLERANCE
        ).isEmpty():
            break
    else:
        raise RuntimeError(
            f"Platt scaling didn't converge in {PLATT_MAX_PASSES} passes"
        )

    slope = col("slope") / col("radius")
    return (
        _apply_fits(points, fits, can_broadcast)
        .groupBy("run_name")
        .agg(
            (total_positives + total_negatives).alias("creators"),
            F.max(slope).alias("slope"),
            F.max(col("intercept") - slope * col("centre")).alias("intercept"),
            _brier_score(score).alias("brier_before"),
            _brier_score(col("calibrated")).alias("brier_after"),
        )
    )


def _apply_fits(points: DataFrame, fits: DataFrame, can_broadcast: bool) -> DataFrame:
    """Join points to their run's fit and add the rescaled log-odds ``x``, logit ``line`` and ``calibrated`` score."""
    return (
        SkewAwareLookup(fits, "run_name", can_broadcast)
        .match(points, spread_by="probability")
        .withColumn("x", (col("log_odds") - col("centre")) / col("radius"))
        .withColumn("line", col("slope") * col("x") + col("intercept"))
        .withColumn("calibrated", 1 / (1 + exp(-col("line"))))
    )


def _take_newton_step(fitted: DataFrame, fit_columns: list[str]) -> DataFrame:
    """Apply a Newton step to each fit, or backtrack by half of the previous step if it increased the loss."""
    x = col("x")
    logit = col("line")
    calibrated = col("calibrated")
    row_count = col("positives") + col("negatives")
    targets = col("positives") * col("high_target") + col("negatives") * col(
        "low_target"
    )
    loss = F.sum(
        row_count * (greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit))))
        - targets * logit
    )

    residual = row_count * calibrated - targets
    curvature = row_count * calibrated * (1 - calibrated)
    grad_slope = F.sum(residual * x)
    grad_intercept = F.sum(residual)
    hess_slope = F.sum(curvature * x * x)
    hess_cross = F.sum(curvature * x)
    hess_intercept = F.sum(curvature)
    determinant = hess_slope * hess_intercept - hess_cross * hess_cross + 1e-12

    has_improved = col("loss") <= col("least_loss")
    update = {"least_loss": least("loss", "least_loss")}
    for name in ("slope", "intercept"):
        step = when(has_improved, col(f"{name}_newton")).otherwise(
            col(f"{name}_step") / 2
        )
        update |= {
            f"{name}_step": step,
            name: col(name) + when(has_improved, step).otherwise(-step),
        }
    return (
        fitted.groupBy(fit_columns)
        .agg(
            loss.alias("loss"),
            (
                (hess_cross * grad_intercept - hess_intercept * grad_slope)
                / determinant
            ).alias("slope_newton"),
            (
                (hess_cross * grad_slope - hess_slope * grad_intercept) / determinant
            ).alias("intercept_newton"),
        )
        .withColumns(update)
        .select(fit_columns)
    )


# Reports


def class_metrics(score_log: DataFrame, model: str) -> DataFrame:
    """Compute all metrics for one model per run and class, in a single scan of the log.

    ``predicted_as`` is the class's row of the confusion matrix, and ``chosen`` is the sum of its column.
    """
    is_positive = col("actual") == col("class_no")
    predicted = col("predicted")
    cell_conditions = {
        f"as_{label}": is_positive & (predicted == label)
        for label in range(max(SCORED_CLASSES[model]) + 1)
    }
    sliced = count_outcomes_by_threshold(
        class_scores(score_log, [model]),
        CURVE,
        count_if(predicted == col("class_no")).alias("chosen"),
        *(
            count_if(condition).alias(name)
            for name, condition in cell_conditions.items()
        ),
    )
    positives = col("positives")
    negatives = col("negatives")
    return (
        with_running_totals(
            sliced, CURVE, [desc("threshold")], ["positives", "negatives"]
        )
        .groupBy(CURVE)
        .agg(
            F.sum(positives + negatives).alias("creators"),
            F.sum(positives).alias("support"),
            F.sum("chosen").alias("chosen"),
            array(*(F.sum(name) for name in cell_conditions)).alias("predicted_as"),
            *ranking_metrics(),
            _brier_score(col("threshold")).alias("brier"),
        )
        .withColumn("hits", get("predicted_as", "class_no"))
        .withColumns(_threshold_metrics(col("hits"), col("chosen"), col("support")))
    )


def _auc_grade(auc: Column) -> Column:
    return (
        when(auc >= 0.85, "EXCELLENT")
        .when(auc >= 0.75, "GOOD")
        .when(auc >= 0.65, "FAIR")
        .when(auc < 0.65, "POOR")
    )


def match_evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade each run's match scores, and write one nested JSON report per run into ``match_reports``."""
    output_dir = output_dir or new_results_path(spark, "evaluation")
    score_log = spark.read.schema(SCORE_LOG).parquet(f"{data_dir}/score_log.parquet")

    brier = col("brier")
    false_positives = col("chosen") - col("hits")
    true_negatives = col("creators") - col("support") - false_positives
    results = class_metrics(score_log, "match").withColumns(
        {
            "accuracy": (col("hits") + true_negatives) / col("creators"),
            "confusion_matrix": array(
                array(true_negatives, false_positives), "predicted_as"
            ),
            "auc_grade": _auc_grade(col("roc_auc")),
            "brier_grade": (
                when(brier <= 0.1, "EXCELLENT")
                .when(brier <= 0.2, "GOOD")
                .when(brier <= 0.25, "FAIR")
                .otherwise("POOR")
            ),
        }
    )
    reports = results.select(
        "run_name",
        "creators",
        struct(
            "accuracy",
            "precision",
            "recall",
            "f1",
            "roc_auc",
            "average_precision",
            "brier",
        ).alias("metrics"),
        "confusion_matrix",
        struct("auc_grade", "brier_grade").alias("grades"),
    )

    reports.write.mode("overwrite").json(
        f"{output_dir}/match_reports", ignoreNullFields=False
    )
    saved_reports = spark.read.schema(reports.schema).json(
        f"{output_dir}/match_reports"
    )
    return saved_reports.select("run_name", "creators", "metrics.*", "grades.*")


def roi_evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade each run's band probabilities, and write one nested JSON report per run into ``roi_reports``."""
    output_dir = output_dir or new_results_path(spark, "evaluation")
    score_log = spark.read.schema(SCORE_LOG).parquet(f"{data_dir}/score_log.parquet")

    band_name = lit(BAND_NAMES)[col("class_no")].alias("band_name")
    band = struct(
        "class_no",
        band_name,
        "support",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        "brier",
        "predicted_as",
    )
    bands = sort_array(collect_list(band))
    macro_auc = when(count("roc_auc") == len(BAND_NAMES), avg("roc_auc"))
    mean_brier = avg("brier")
    brier_grade = (
        when(mean_brier <= 0.15, "EXCELLENT")
        .when(mean_brier <= 0.25, "GOOD")
        .otherwise("FAIR")
    )
    metrics = struct(
        (F.sum("hits") / F.sum("support")).alias("accuracy"),
        avg("precision").alias("macro_precision"),
        avg("recall").alias("macro_recall"),
        avg("f1").alias("macro_f1"),
        (F.sum(col("f1") * col("support")) / F.sum("support")).alias("weighted_f1"),
        macro_auc.alias("macro_auc"),
        mean_brier.alias("mean_brier"),
    )
    reports = (
        class_metrics(score_log, "roi")
        .groupBy("run_name")
        .agg(
            F.sum("support").alias("creators"),
            metrics.alias("metrics"),
            bands.alias("bands"),
            bands["predicted_as"].alias("confusion_matrix"),
            struct(
                _auc_grade(macro_auc).alias("auc_grade"),
                brier_grade.alias("brier_grade"),
            ).alias("grades"),
        )
    )

    reports.write.mode("overwrite").json(
        f"{output_dir}/roi_reports", ignoreNullFields=False
    )
    saved_reports = spark.read.schema(reports.schema).json(f"{output_dir}/roi_reports")
    return saved_reports.select("run_name", "creators", "metrics.*", "grades.*")


def roi_class_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1, AUC and Brier score for each run's three ROI bands, in long format."""
    score_log = spark.read.schema(SCORE_LOG).parquet(f"{data_dir}/score_log.parquet")
    return (
        class_metrics(score_log, "roi")
        .withColumns(
            {"band_name": lit(BAND_NAMES)[col("class_no")], "auc": col("roc_auc")}
        )
        .unpivot(
            ["run_name", "band_name"],
            ["precision", "recall", "f1", "auc", "brier"],
            "metric",
            "value",
        )
    )
