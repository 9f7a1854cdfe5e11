"""Tests for train/test splits, early stopping, and the held-out performance of the training jobs."""

import inspect
import json
import math
import random
from collections import Counter
from dataclasses import replace
from operator import itemgetter

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col, isnotnull

from scoutline.operators import preparation, scoring
from scoutline.plans import training
from scoutline.plans.collection_sql import FEATURES_OF_COLLECTED_CREATORS
from scoutline.plans.serving_sql import CLEAN_CATALOG
from scoutline.schemas import BAND_PROBABILITIES, FEATURES
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    read_json_lines,
    collect_rows,
    run_sql,
    write_tables,
)

TINY_SEARCH = training.BoostingSettings(
    folds=2, round_limit=2, max_depth=2, min_rows_per_leaf=1, concurrent_fits=6
)
QUICK_SEARCH = training.BoostingSettings(folds=3, round_limit=10, concurrent_fits=9)


def area_under_roc(rows, is_positive, score_col):
    """Compute ROC AUC as the fraction of correctly ranked positive/negative pairs, counting ties as half."""
    positives = np.array([row[score_col] for row in rows if is_positive(row)])[:, None]
    negatives = np.array([row[score_col] for row in rows if not is_positive(row)])
    return np.mean((positives > negatives) + (positives == negatives) / 2)


def make_labelled_catalog(band_sizes):
    bands = [band for band, size in enumerate(band_sizes) for _ in range(size)] + [
        None
    ] * 3
    return [
        {"channel_id": f"UC{n:05}", "roi_band": band, "match_quality": band and 1}
        for n, band in enumerate(bands)
    ]


@pytest.mark.parametrize(
    "band_sizes", [(44, 961, 1), (1, 4, 1), (3, 3, 3), (0, 0, 1), (0, 0, 0)]
)
def test_stratified_split_preserves_class_proportions(spark, tmp_path, band_sizes):
    catalog = make_labelled_catalog(band_sizes)
    data_dir = write_tables(tmp_path, creator_catalog=catalog)
    split = collect_by_key(
        preparation.stratified_split(spark, data_dir), "target", "channel_id"
    )

    total = sum(band_sizes)
    assert len(split) == 2 * total
    for target in ("match_quality", "roi_band"):
        rows = [
            split[target, creator["channel_id"]]
            for creator in catalog
            if creator[target] is not None
        ]
        assert [row["label"] for row in rows] == [
            creator[target] for creator in catalog[:total]
        ]
        assert all((row["split"] == "test") == (row["fold"] is None) for row in rows)
        assert sum(row["split"] == "test" for row in rows) == math.ceil(total / 5)
        for label, class_size in Counter(row["label"] for row in rows).items():
            fold_counts = Counter(row["fold"] for row in rows if row["label"] == label)
            fold_sizes = [fold_counts[fold] for fold in range(5)]
            assert (
                abs(fold_counts[None] - math.ceil(total / 5) * class_size / total) < 1
            )
            assert (
                max(fold_sizes) - min(fold_sizes) <= 1
                and sum(fold_sizes) + fold_counts[None] == class_size
            )


def test_split_and_sample_are_random_but_deterministic_per_seed(
    spark, tmp_path, set_conf
):
    catalog = make_labelled_catalog((1_000, 1_000, 1_000))
    ordered_dir = write_tables(tmp_path / "in order", creator_catalog=catalog)
    shuffled_dir = write_tables(
        tmp_path / "shuffled",
        creator_catalog=random.Random(0).sample(catalog, len(catalog)),
    )
    split = preparation.stratified_split(spark, ordered_dir).toArrow()
    sample = preparation.fixed_sample(spark, ordered_dir).toArrow()

    set_conf("spark.sql.shuffle.partitions", "9")
    assert_same_rows(preparation.stratified_split(spark, shuffled_dir), split)
    assert_same_rows(preparation.fixed_sample(spark, shuffled_dir), sample)

    sampled_ids = {
        int(channel_id[2:]) for channel_id in sample["channel_id"].to_pylist()
    }
    resampled_ids = {
        int(row["channel_id"][2:])
        for row in collect_rows(preparation.fixed_sample(spark, ordered_dir, seed=1))
    }
    test_offsets = [
        int(row["channel_id"][2:]) % 1_000
        for row in split.to_pylist()
        if row["split"] == "test"
    ]
    assert len(sampled_ids) == 500 and len(sampled_ids & resampled_ids) < 150
    assert np.mean(list(sampled_ids)) == pytest.approx(1_500, abs=150)
    assert np.mean(test_offsets) == pytest.approx(500, abs=40)


def test_fixed_sample_returns_all_rows_of_small_catalog(spark, odd_dir):
    all_creators = run_sql(
        "SELECT channel_id, title, niche, subscriber_count FROM creator_catalog",
        odd_dir,
    )
    assert_same_rows(preparation.fixed_sample(spark, odd_dir), all_creators)


def test_early_stopping_ignores_rounds_after_stopping_point(spark):
    losses = {
        "stops": [5.0, 4.0, 4.0, 6.0, 1.0],
        "recovers": [5.0, 6.0, 3.0, 3.0],
        "flat": [2.0, 2.0, 2.0, 2.0],
    }
    rows = [
        (model, round_no, loss)
        for model, curve in losses.items()
        for round_no, loss in enumerate(curve, 1)
    ]

    flagged_df = training.with_early_stopping(
        spark.createDataFrame(rows, ["model", "round", "loss"]), "loss", patience=2
    )

    round_counts_df = flagged_df.where(col("reached")).groupBy("model").count()
    assert dict(round_counts_df.collect()) == {"stops": 4, "recovers": 4, "flat": 3}
    best_rounds_df = flagged_df.where(col("is_best")).select("model", "round")
    assert sorted(best_rounds_df.collect()) == [
        ("flat", 1),
        ("recovers", 3),
        ("stops", 2),
    ]


def test_exported_tree_predictions_match_mllib(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        training, "intermediate_folder", lambda *_: f"{tmp_path}/ensemble"
    )
    catalog_df = spark.read.parquet(f"{odd_dir}/creator_catalog.parquet")
    codes = preparation.fit_category_codes(catalog_df)
    settings = training.BoostingSettings(min_rows_per_leaf=1)
    examples_df = training.prepare_examples(catalog_df, codes, "match", settings)

    (model,) = training.fit_models([examples_df], codes, "match", 3, settings)

    vectors_df = examples_df.withColumn("features", array_to_vector("inputs"))
    mllib_df = GBTClassificationModel.load(f"{tmp_path}/ensemble").transform(vectors_df)
    expected_df = mllib_df.select(
        "channel_id", vector_to_array("probability")[1].alias("match_score")
    )
    assert_same_rows(
        scoring.with_predictions(examples_df, [model]).select(expected_df.columns),
        expected_df,
    )
    counts = Counter(
        row["match_quality"] for row in generate_edge_case_tables()["creator_catalog"]
    )
    assert dict(examples_df.select("label", "weight").distinct().collect()) == {
        0: 1,
        1: counts[0] / counts[1],
    }


def test_training_excludes_test_rows_and_validation_fold(spark, odd_dir, monkeypatch):
    original_fit = training.fit_ensemble
    folds_seen = []

    def spy_fit(examples_df, *args):
        folds_seen.append({row.fold for row in examples_df.select("fold").collect()})
        return original_fit(examples_df, *args)

    monkeypatch.setattr(training, "fit_ensemble", spy_fit)
    training.search_and_fit(
        spark.read.parquet(f"{odd_dir}/creator_catalog.parquet"), "match", TINY_SEARCH
    )
    assert sorted(map(sorted, folds_seen)) == [[0], [0, 1], [1]]


def test_concurrent_refit_matches_refit_after_search(spark, odd_dir):
    catalog_df = spark.read.parquet(f"{odd_dir}/creator_catalog.parquet")
    settings = replace(
        TINY_SEARCH, round_limit=4, patience=2, learning_rate=1.0, max_depth=4
    )
    _, concurrent, _ = training.search_and_fit(catalog_df, "match", settings)
    _, sequential, _ = training.search_and_fit(
        catalog_df, "match", replace(settings, concurrent_fits=2)
    )
    assert concurrent.rounds < 4 and concurrent.nodes == [
        pytest.approx(node) for node in sequential.nodes
    ]


def test_each_fold_is_fitted_once_while_loss_decreases(spark, tmp_path, monkeypatch):
    catalog = [
        {"channel_id": str(n), "avg_views": float(n % 2), "match_quality": n % 2}
        for n in range(100)
    ]
    df = spark.read.parquet(
        f"{write_tables(tmp_path, creator_catalog=catalog)}/creator_catalog.parquet"
    )
    original_learner = training._learner
    requested_rounds = []

    def spy_learner(rounds, settings):
        requested_rounds.append(rounds)
        return original_learner(rounds, settings)

    monkeypatch.setattr(training, "_learner", spy_learner)
    _, model, curve = training.search_and_fit(
        df, "match", replace(TINY_SEARCH, round_limit=12, patience=2)
    )
    # Expect one probe fit to estimate the round count, then both folds and the refit.
    assert requested_rounds == [2, 12, 12, 12] and model.rounds == len(curve) == 12

    original_round_learner = training._round_learner
    added_rounds = []

    def spy_round_learner(completed_rounds, settings):
        added_rounds.append(completed_rounds + 1)
        return original_round_learner(completed_rounds, settings)

    # If the probe underestimates the round count, all three models resume boosting without refitting any round.
    requested_rounds.clear()
    monkeypatch.setattr(training, "_round_learner", spy_round_learner)
    monkeypatch.setattr(training, "rounds_until_loss_rises", lambda *_: 0)
    _, model, resumed_curve = training.search_and_fit(
        df, "match", replace(TINY_SEARCH, round_limit=9, patience=2)
    )
    assert requested_rounds == [4, 4, 4] and Counter(added_rounds) == dict.fromkeys(
        range(5, 10), 3
    )
    assert model.rounds == len(resumed_curve) == 9
    assert [point.mean_loss for point in resumed_curve] == pytest.approx(
        [point.mean_loss for point in curve[:9]]
    )


@pytest.mark.parametrize("probed, rounds", [(10, 140), (49, 296), (50, 500)])
def test_probe_rounds_are_capped_at_early_stopping_patience(
    spark, monkeypatch, probed, rounds
):
    round_limits = []
    monkeypatch.setattr(
        training,
        "rounds_until_loss_rises",
        lambda *args: round_limits.append(args[2]) or probed,
    )
    assert (
        training.estimate_search_rounds(spark.range(1), "roi", training.FULL_SEARCH)
        == rounds
    )
    assert round_limits == [training.PATIENCE] * 3


@pytest.mark.parametrize("name", ["match", "roi"])
def test_resumed_boosting_matches_training_from_scratch(
    spark, sample_dir, leftovers, name
):
    catalog_df = spark.read.parquet(f"{sample_dir}/creator_catalog.parquet")
    codes = preparation.fit_category_codes(catalog_df)
    settings = replace(QUICK_SEARCH, max_depth=2, learning_rate=0.3)
    training_sets = [training.prepare_examples(catalog_df, codes, name, settings)]
    (baseline,) = training.fit_models(training_sets, codes, name, 5, settings)
    truncated = replace(
        baseline, nodes=[node for node in baseline.nodes if node["tree_no"] <= 2]
    )
    persisted_before = leftovers()

    (resumed,) = training.continue_boosting(training_sets, [truncated], 5, settings)

    # A band and its underlying count can produce the same split, possibly with the children swapped. Floating-point
    # rounding then breaks the tie, so compare each tree's nodes ignoring split features and left/right position.
    stats = itemgetter("class_no", "tree_no", "cover", "gain", "leaf_value")
    assert sorted(map(stats, resumed.nodes)) == [
        pytest.approx(node) for node in sorted(map(stats, baseline.nodes))
    ]
    assert leftovers() == persisted_before


@pytest.mark.parametrize(
    "job",
    [
        "cv_best_rounds",
        "train_match_model",
        "train_roi_model",
        "raw_to_recommendations",
        "rosters_to_explanations",
    ],
)
def test_jobs_run_full_search_by_default(job):
    settings = inspect.signature(getattr(training, job)).parameters["settings"].default
    assert (settings.folds, settings.round_limit, settings.patience) == (5, 500, 50)


def test_training_stops_early_on_noisy_labels(spark, tmp_path, monkeypatch):
    rng = random.Random(6)
    catalog = [
        {
            "channel_id": str(n),
            "avg_views": rng.random(),
            "match_quality": rng.randrange(2),
        }
        for n in range(300)
    ]
    original_fit = training.fit_ensemble
    fitted_rounds = []

    def spy_fit(examples_df, name, class_no, rounds, settings):
        fitted_rounds.append(rounds)
        return original_fit(examples_df, name, class_no, rounds, settings)

    monkeypatch.setattr(training, "fit_ensemble", spy_fit)
    settings = training.BoostingSettings(
        folds=2, patience=3, learning_rate=0.5, max_depth=3, min_rows_per_leaf=1
    )
    df = spark.read.parquet(
        f"{write_tables(tmp_path, creator_catalog=catalog)}/creator_catalog.parquet"
    )
    _, model, curve = training.search_and_fit(df, "match", settings)
    assert len(curve) == model.rounds + 3 <= max(fitted_rounds) <= 20


def test_training_without_labels_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="Too few creators"):
        training.train_match_model(spark, empty_dir)


def test_cross_validation_flags_round_with_lowest_loss(spark, sample_dir):
    curves = collect_by_key(
        training.cv_best_rounds(spark, sample_dir, QUICK_SEARCH), "model", "round"
    )
    assert set(curves) == {
        (model, round_no) for model in ("match", "roi") for round_no in range(1, 11)
    }
    for model, num_classes in {"match": 2, "roi": 3}.items():
        curve = [curves[model, round_no] for round_no in range(1, 11)]
        best_round = min(curve, key=lambda row: row["mean_loss"])
        assert [row for row in curve if row["is_best"]] == [best_round]
        assert 0 < best_round["mean_loss"] < math.log(num_classes)
        assert all(
            row["mean_auc"] > 0.8 if model == "match" else row["mean_auc"] is None
            for row in curve
        )


def test_match_model_meets_test_set_auc_threshold(spark, sample_dir, tmp_path):
    predictions_df = training.train_match_model(
        spark, sample_dir, str(tmp_path), QUICK_SEARCH
    )

    rows = collect_rows(predictions_df)
    test_rows = [row for row in rows if row["split"] == "test"]
    auc = area_under_roc(
        test_rows, lambda row: row["match_quality"] == 1, "match_score"
    )
    assert auc >= 0.9
    assert all(row["predicted"] == (row["match_score"] >= 0.5) for row in rows)

    labelled_df = spark.read.parquet(f"{sample_dir}/creator_catalog.parquet").where(
        isnotnull("match_quality")
    )
    rescored_df = scoring.with_predictions(
        labelled_df, scoring.load_models(spark, f"{tmp_path}/models", ["match"])
    )
    expected_df = predictions_df.drop("split", "predicted")
    assert_same_rows(rescored_df.select(expected_df.columns), expected_df)

    report = json.loads((tmp_path / "match_training" / "report.json").read_text())
    assert report["metrics"]["roc_auc"] == pytest.approx(auc)
    assert (
        np.sum(report["confusion_matrix"])
        == report["training"]["test_rows"]
        == math.ceil(len(rows) / 5)
    )
    assert report["training"]["train_rows"] == len(rows) - len(test_rows)
    losses = report["training"]["validation_loss_by_round"]
    assert (
        report["training"]["hit_round_limit"]
        and report["training"]["rounds"] == np.argmin(losses) + 1
    )
    assert set(report["gain_importance"]) == set(FEATURES)
    for table in ("roc_curve", "pr_curve", "calibration_bins", "score_histograms"):
        assert (
            spark.read.parquet(f"{tmp_path}/match_training/{table}.parquet").count() > 1
        )


def test_roi_model_meets_test_set_auc_threshold(spark, sample_dir, tmp_path):
    predictions_df = training.train_roi_model(
        spark, sample_dir, str(tmp_path), QUICK_SEARCH
    )

    rows = collect_rows(predictions_df)
    test_rows = [row for row in rows if row["split"] == "test"]
    band_aucs = [
        area_under_roc(
            test_rows, lambda row, band=band: row["roi_band"] == band, column
        )
        for band, column in enumerate(BAND_PROBABILITIES)
    ]
    assert np.mean(band_aucs) >= 0.9
    probabilities = np.array(
        [[row[column] for column in BAND_PROBABILITIES] for row in rows]
    )
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert probabilities.argmax(axis=1).tolist() == [row["predicted"] for row in rows]

    labelled_df = spark.read.parquet(f"{sample_dir}/creator_catalog.parquet").where(
        isnotnull("roi_band")
    )
    rescored_df = scoring.with_predictions(
        labelled_df, scoring.load_models(spark, f"{tmp_path}/models", ["roi"])
    )
    expected_df = predictions_df.drop("split", "predicted")
    assert_same_rows(rescored_df.select(expected_df.columns), expected_df)

    report = json.loads((tmp_path / "roi_training" / "report.json").read_text())
    assert [band["roc_auc"] for band in report["bands"]] == pytest.approx(band_aucs)
    for table in ("roi_roc_curves", "calibration_bins", "score_histograms"):
        assert (
            spark.read.parquet(f"{tmp_path}/roi_training/{table}.parquet").count() > 1
        )


def test_end_to_end_pipeline_resumes_after_failure(
    spark, sample_dir, tmp_path, stop_at_write
):
    settings = training.BoostingSettings(folds=2, round_limit=5, concurrent_fits=6)
    written_paths = stop_at_write("/roi_training/predictions.parquet")
    with pytest.raises(InterruptedError):
        training.raw_to_recommendations(
            spark, sample_dir, str(tmp_path), settings=settings
        )

    recommendations = collect_rows(
        training.raw_to_recommendations(
            spark, sample_dir, str(tmp_path), settings=settings
        )
    )

    stages = [
        "creator_catalog.parquet",
        "models/match/nodes",
        "models/roi/nodes",
        "recommendations.parquet",
    ]
    assert [written_paths.count(f"{tmp_path}/{stage}") for stage in stages] == [
        1,
        1,
        2,
        1,
    ]

    reports = [
        json.loads((tmp_path / f"{name}_training" / "report.json").read_text())
        for name in ("match", "roi")
    ]
    assert reports[0]["metrics"]["roc_auc"] >= 0.85
    assert np.mean([band["roc_auc"] for band in reports[1]["bands"]]) >= 0.85

    scores = collect_by_key(
        scoring.score_creators(spark, str(tmp_path), f"{tmp_path}/models"), "channel_id"
    )
    creators = run_sql(CLEAN_CATALOG, str(tmp_path)).to_pylist()
    expected = []
    for campaign in run_sql("FROM campaigns", sample_dir).to_pylist():
        candidates = [
            scores[creator["channel_id"]]
            for creator in creators
            if creator["niche"] == campaign["niche"]
            and creator["size_band"]
            in (campaign["size_bands"] or [creator["size_band"]])
            and creator["avg_engagement_rate"] * 100 >= (campaign["min_er"] or 0)
            and creator["subscriber_count"] >= (campaign["min_subs"] or 0)
        ]
        top_rows = sorted(
            candidates, key=lambda row: (-row["match_score"], row["channel_id"])
        )[: campaign["top_n"] or 20]
        expected += [
            (
                campaign["campaign_id"],
                rank,
                len(candidates),
                row["channel_id"],
                row["match_score"],
                row["predicted_band"],
            )
            for rank, row in enumerate(top_rows, 1)
        ]
    assert (
        sorted(tuple(row.values()) for row in recommendations) == sorted(expected) != []
    )


def test_rosters_to_explanations_explains_reloaded_models(spark, sample_dir, tmp_path):
    settings = training.BoostingSettings(folds=2, round_limit=5, concurrent_fits=9)
    explanations = training.rosters_to_explanations(
        spark, sample_dir, str(tmp_path), settings=settings
    ).toPandas()

    catalog = run_sql(FEATURES_OF_COLLECTED_CREATORS, sample_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/creator_catalog.parquet"), catalog)
    assert (
        len(
            explanations.drop_duplicates(["channel_id", "model", "class_no", "feature"])
        )
        == catalog.num_rows * 4 * 24
    )

    inputs = (
        preparation.training_matrix(spark, str(tmp_path))
        .toPandas()
        .set_index("channel_id")
        .sort_index()
    )
    values = explanations[explanations.model == "match"].pivot(
        index="channel_id", columns="feature", values="feature_value"
    )
    assert values[FEATURES].to_numpy() == pytest.approx(inputs[FEATURES].to_numpy())

    aggregations = dict.fromkeys(
        ["label", "probability", "margin", "base_value"], "first"
    ) | {"attribution": "sum"}
    totals = explanations.groupby(["model", "class_no", "channel_id"]).agg(aggregations)
    assert (totals.base_value + totals.attribution).to_numpy() == pytest.approx(
        totals.margin.to_numpy(), abs=1e-6
    )
    assert (
        totals.groupby(["model", "class_no"]).base_value.nunique().tolist() == [1] * 4
    )
    assert totals.loc["roi"].groupby(
        "channel_id"
    ).probability.sum().to_numpy() == pytest.approx(1)
    match_totals = totals.loc["match", 1]
    assert match_totals.probability.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-match_totals.margin.to_numpy()))
    )
    assert match_totals.label.tolist() == inputs.match_quality.tolist()

    assert len(read_json_lines(tmp_path / "explanation" / "insights")) == 10
    assert all(
        (tmp_path / name).exists()
        for name in ("skipped_files", "failed_channels", "roi_training/report.json")
    )


def test_prediction_join_precedes_explode_and_respects_broadcast_limit(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("scoutline.functions.large_groups.BROADCAST_ROWS", 0)
    settings = training.BoostingSettings(
        folds=2, round_limit=1, max_depth=2, concurrent_fits=9
    )

    explanations_df = training.rosters_to_explanations(
        spark, sample_dir, str(tmp_path), settings=settings
    )

    plan = explanations_df._jdf.queryExecution().executedPlan().toString()
    downstream_plan, _, upstream_plan = plan.partition("SortMergeJoin")
    assert "attribution#" in downstream_plan and "attribution#" not in upstream_plan
    assert "BroadcastExchange" not in plan

    catalog_df = scoring.read_catalog(spark, str(tmp_path))
    models = scoring.load_models(spark, f"{tmp_path}/models")
    expected_df = (
        spark.read.parquet(f"{tmp_path}/explanation/attributions.parquet")
        .join(
            scoring.class_probabilities(catalog_df, models),
            ["channel_id", "model", "class_no"],
        )
        .join(training.read_splits(spark, str(tmp_path)), ["channel_id", "model"])
    )
    assert sorted(explanations_df.collect()) == sorted(
        expected_df.select(explanations_df.columns).collect()
    )
