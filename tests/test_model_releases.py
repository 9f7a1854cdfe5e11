"""Tests for MLlib pipeline stages, model registry releases, and model retraining and promotion."""

import json

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Binarizer

from scoutline.operators import scoring
from scoutline.operators.features_sql import CATALOG_LABELS
from scoutline.operators.scoring_sql import SCORE_CREATORS
from scoutline.plans.promotion import decide_promotions, retrain_and_promote
from scoutline.plans.stages import CreatorScorer, CreatorTrainer
from scoutline.plans.training import BoostingSettings
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_rows, collect_by_key, run_sql, write_tables
from tests.test_worked_examples import NODES, make_stump


def test_reloaded_pipeline_model_matches_scoring_job(spark, odd_dir, tmp_path):
    binarizer = Binarizer(
        threshold=0.5, inputCol="match_score", outputCol="shortlisted"
    )
    PipelineModel([CreatorScorer.from_folder(spark, odd_dir), binarizer]).save(
        f"{tmp_path}/saved"
    )
    catalog_df = scoring.read_catalog(spark, odd_dir)

    reloaded_model = PipelineModel.load(f"{tmp_path}/saved")

    scored_df = reloaded_model.transform(catalog_df)
    assert_same_rows(
        scored_df.selectExpr(scoring.SCORES), scoring.score_creators(spark, odd_dir)
    )
    assert {"title", "shortlisted"} <= set(scored_df.columns)
    scorer = reloaded_model.stages[0]
    assert (
        "roi_name"
        not in scorer.transform(catalog_df, {scorer.modelNames: ["match"]}).columns
    )
    with pytest.raises(scoring.ModelError, match="no match or roi model"):
        CreatorScorer().transform(catalog_df)


def test_reloaded_pipeline_trains_models_loadable_by_jobs(spark, odd_dir, tmp_path):
    Pipeline(
        stages=[CreatorTrainer(modelNames=["match"], folds=2, roundLimit=2, maxDepth=1)]
    ).save(f"{tmp_path}/plan")
    catalog_df = scoring.read_catalog(spark, odd_dir)

    pipeline_model = Pipeline.load(f"{tmp_path}/plan").fit(catalog_df)
    pipeline_model.stages[0].save(f"{tmp_path}/scorer")

    (model,) = scoring.load_models(spark, f"{tmp_path}/scorer/models", ["match"])
    assert model.rounds <= 2 and len(model.nodes) <= 3 * model.rounds
    assert_same_rows(
        pipeline_model.transform(catalog_df),
        scoring.with_predictions(catalog_df, [model]),
    )


def test_registry_resolves_to_latest_complete_release(
    spark, odd_dir, tmp_path, stop_at_write
):
    registry_dir = f"{tmp_path}/registry"
    scoring.publish_models(spark, scoring.load_models(spark, odd_dir), registry_dir)
    stump_models = scoring.load_models(
        spark, write_tables(tmp_path / "stumps", model_nodes=NODES, model_codes=[])
    )

    stop_at_write("/roi/codes")
    with pytest.raises(InterruptedError):
        scoring.publish_models(spark, stump_models, registry_dir)
    assert_same_rows(
        scoring.score_creators(spark, odd_dir, registry_dir),
        run_sql(SCORE_CREATORS, odd_dir),
    )

    assert scoring.publish_models(spark, stump_models, registry_dir).endswith(
        "/release-3"
    )
    assert [model.rounds for model in scoring.load_models(spark, registry_dir)] == [
        1,
        1,
    ]


def test_promotion_requires_strictly_lower_test_error(spark):
    rows = [
        ("match", "test", 0.5, 0.5),
        ("match", "train", 0.0, 1.0),
        ("roi", "test", 0.5, 0.75),
    ]
    comparison_df = spark.createDataFrame(
        rows, ["model", "split", "stored_probability", "new_probability"]
    )
    decisions = decide_promotions(
        comparison_df.selectExpr("*", "1 AS label", "1 AS class_no")
    )
    assert [decisions[name]["promoted"] for name in ("match", "roi")] == [False, True]
    assert decisions["roi"]["new"]["brier_score"] == 1 / 16


def test_retraining_publishes_best_version_of_each_model(spark, tmp_path):
    # The stored match model fits the stored labels, and the stored ROI model always predicts one band with high confidence.
    catalog = generate_edge_case_tables()["creator_catalog"]
    for creator in catalog[5:]:
        creator["match_quality"] = int((creator.get("videos_collected") or 0) > 5)
    nodes = make_stump("match", 1, "videos_collected", 5.0, -9.0, 9.0)
    nodes += [
        node
        for band in range(3)
        for node in make_stump("roi", band, "country", 0.5, 9.0 * band, 8.0 * band)
    ]
    data_dir = write_tables(
        tmp_path / "data", creator_catalog=catalog, model_nodes=nodes, model_codes=[]
    )
    settings = BoostingSettings(
        folds=2, round_limit=2, max_depth=2, min_rows_per_leaf=1, concurrent_fits=9
    )

    result_df = retrain_and_promote(
        spark, data_dir, f"{tmp_path}/out", settings=settings
    )

    rows = collect_by_key(result_df, "channel_id", "model", "class_no")
    report_path = tmp_path / "out" / "promotion_report.json"
    assert len(rows) == 4 * len(catalog)
    rule_labels = {
        row["channel_id"]: row for row in run_sql(CATALOG_LABELS, data_dir).to_pylist()
    }
    for creator in catalog:
        for model, label_col in {"match": "match_quality", "roi": "roi_band"}.items():
            expected = (
                rule_labels[creator["channel_id"]][label_col]
                if creator[label_col] is None
                else creator[label_col]
            )
            assert rows[creator["channel_id"], model, 1]["label"] == expected
    for model, decision in json.loads(report_path.read_text())["models"].items():
        model_rows = [row for row in rows.values() if row["model"] == model]
        best_version = "new" if model == "roi" else "stored"
        assert (
            {row["promoted"] for row in model_rows}
            == {decision["promoted"]}
            == {best_version == "new"}
        )
        assert all(
            row["served_probability"] == row[f"{best_version}_probability"]
            for row in model_rows
        )
        errors = [
            row["new_probability"] - (row["label"] == row["class_no"])
            for row in model_rows
            if row["split"] == "test"
        ]
        assert decision["new"]["brier_score"] == pytest.approx(
            sum(error**2 for error in errors) / len(errors)
        )
    published_models = scoring.load_models(spark, f"{tmp_path}/out/published")
    assert [model.missing_category for model in published_models] == [None, "nan"]
