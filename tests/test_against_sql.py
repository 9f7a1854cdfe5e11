"""Check every job that can be expressed in SQL against its reference query, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from scoutline.operators import (
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    features,
    features_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
)
from scoutline.plans import (
    baskets,
    baskets_sql,
    collection,
    collection_sql,
    refresh,
    refresh_sql,
    registration,
    registration_sql,
    serving,
    serving_sql,
    stages,
    training,
    training_sql,
)
from scoutline.sources import csv_tables, responses, responses_sql, rosters, rosters_sql
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    rosters.roster_scan: rosters_sql.ROSTER_SCAN,
    rosters.roster_skipped_files: rosters_sql.ROSTER_SKIPPED_FILES,
    rosters.roster_catalog: rosters_sql.ROSTER_CATALOG,
    rosters.roster_summary: rosters_sql.ROSTER_SUMMARY,
    rosters.roster_ids_by_niche: rosters_sql.ROSTER_IDS_BY_NICHE,
    rosters.roster_micro_creators: rosters_sql.ROSTER_MICRO_CREATORS,
    responses.flatten_channels: responses_sql.FLATTEN_CHANNELS,
    responses.flatten_videos: responses_sql.FLATTEN_VIDEOS,
    responses.playlist_entries: responses_sql.PLAYLIST_ENTRIES,
    responses.resolve_uploads: responses_sql.RESOLVE_UPLOADS,
    responses.response_audit: responses_sql.RESPONSE_AUDIT,
    responses.flatten_channels_online: responses_sql.FLATTEN_CHANNELS_ONLINE,
    responses.flatten_videos_online: responses_sql.FLATTEN_VIDEOS_ONLINE,
    csv_tables.raw_csv_round_trip: csv_tables.VIDEOS_AFTER_CSV_SQL,
    csv_tables.catalog_csv_round_trip: csv_tables.CATALOG_AFTER_CSV_SQL,
    collection.collect_creators: collection_sql.COLLECT_CREATORS,
    collection.upsert_channel_stats: collection_sql.UPSERT_CHANNEL_STATS,
    profiling.video_category_names: profiling_sql.VIDEO_CATEGORY_NAMES,
    profiling.stored_table_audit: profiling_sql.STORED_TABLE_AUDIT,
    profiling.collection_summary: profiling_sql.COLLECTION_SUMMARY,
    profiling.subscriber_profile: profiling_sql.SUBSCRIBER_PROFILE,
    profiling.subscriber_histogram: profiling_sql.SUBSCRIBER_HISTOGRAM,
    profiling.value_distributions: profiling_sql.VALUE_DISTRIBUTIONS,
    profiling.feature_summary: profiling_sql.FEATURE_SUMMARY,
    features.build_creator_features: features_sql.BUILD_CREATOR_FEATURES,
    features.refresh_changed_features: features_sql.REFRESH_CHANGED_FEATURES,
    features.recent_videos: features_sql.RECENT_VIDEOS,
    features.video_engagement: features_sql.VIDEO_ENGAGEMENT,
    features.engagement_features: features_sql.ENGAGEMENT_FEATURES,
    features.view_consistency: features_sql.VIEW_CONSISTENCY,
    features.posting_frequency: features_sql.POSTING_FREQUENCY,
    features.loyalty_ratio: features_sql.LOYALTY_RATIO,
    features.channel_base_features: features_sql.CHANNEL_BASE_FEATURES,
    features.match_labels: features_sql.MATCH_LABELS,
    features.roi_labels: features_sql.ROI_LABELS,
    preparation.encode_categories: preparation_sql.ENCODE_CATEGORIES,
    preparation.training_matrix: preparation_sql.TRAINING_MATRIX,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    training.staged_loss_curve: training_sql.STAGED_LOSS_CURVE,
    training.gain_importance: training_sql.GAIN_IMPORTANCE,
    evaluation.match_evaluation_report: evaluation_sql.MATCH_EVALUATION_REPORT,
    evaluation.roi_evaluation_report: evaluation_sql.ROI_EVALUATION_REPORT,
    evaluation.confusion_matrices: evaluation_sql.CONFUSION_MATRICES,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.roi_class_scorecard: evaluation_sql.ROI_CLASS_SCORECARD,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.pr_curve: evaluation_sql.PR_CURVE,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.roi_roc_curves: evaluation_sql.ROI_ROC_CURVES,
    evaluation.calibration_bins: evaluation_sql.CALIBRATION_BINS,
    evaluation.calibration_error: evaluation_sql.CALIBRATION_ERROR,
    evaluation.score_histograms: evaluation_sql.SCORE_HISTOGRAMS,
    scoring.score_creators: scoring_sql.SCORE_CREATORS,
    scoring.serving_matrix: scoring_sql.SERVING_MATRIX,
    scoring.model_store_round_trip: scoring_sql.MODEL_MARGINS,
    scoring.attach_predictions: scoring_sql.ATTACH_PREDICTIONS,
    explanation.explain_match: explanation_sql.EXPLAIN_MATCH,
    explanation.explain_roi: explanation_sql.EXPLAIN_ROI,
    explanation.attribution_importance: explanation_sql.ATTRIBUTION_IMPORTANCE,
    explanation.attribution_class_importance: explanation_sql.ATTRIBUTION_CLASS_IMPORTANCE,
    explanation.importance_comparison: explanation_sql.IMPORTANCE_COMPARISON,
    explanation.attribution_summary_points: explanation_sql.ATTRIBUTION_SUMMARY_POINTS,
    explanation.attribution_waterfall: explanation_sql.ATTRIBUTION_WATERFALL,
    explanation.attribution_interactions: explanation_sql.ATTRIBUTION_INTERACTIONS,
    explanation.attribution_dependence: explanation_sql.ATTRIBUTION_DEPENDENCE,
    serving.explain_recommendations: serving_sql.EXPLAIN_RECOMMENDATIONS,
    serving.recommend_creators: serving_sql.RECOMMEND_CREATORS,
    serving.campaign_summary: serving_sql.CAMPAIGN_SUMMARY,
    serving.campaign_candidates: serving_sql.CAMPAIGN_CANDIDATES,
    serving.creator_profiles: serving_sql.CREATOR_PROFILES,
    serving.compare_creators: serving_sql.COMPARE_CREATORS,
    serving.clean_catalog: serving_sql.CLEAN_CATALOG,
    serving.catalog_kpis: serving_sql.CATALOG_KPIS,
    serving.catalog_facets: serving_sql.CATALOG_FACETS,
    serving.creator_cards: serving_sql.CREATOR_CARDS,
    registration.register_creators: registration_sql.REGISTER_CREATORS,
    registration.resolve_channel_refs: registration_sql.RESOLVE_CHANNEL_REFS,
    registration.onboarding_features: registration_sql.ONBOARDING_FEATURES,
    registration.append_registered_channels: registration_sql.APPEND_REGISTERED_CHANNELS,
    registration.preview_registrations: registration_sql.PREVIEW_REGISTRATIONS,
    serving.recommendation_details: serving_sql.RECOMMENDATION_DETAILS,
    responses.quota_usage: responses_sql.QUOTA_USAGE,
    collection.collection_backlog: collection_sql.COLLECTION_BACKLOG,
    features.label_rule_audit: features_sql.LABEL_RULE_AUDIT,
    features.bucketed_creator_features: features_sql.BUILD_CREATOR_FEATURES,
    baskets.micro_baskets_vs_mega: baskets_sql.MICRO_BASKETS_VS_MEGA,
    refresh.recollect_and_rerank: refresh_sql.SHORTLIST_CHANGES,
    stages.pipeline_model_round_trip: scoring_sql.SCORE_CREATORS,
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request):
    """Return the directory of the realistic sample, edge-case or empty dataset."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Yield futures for the selected jobs, run concurrently because one job on small tables leaves most cores idle."""
    selected_jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if "running" in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in dict.fromkeys(selected_jobs)
        }


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(running, data_dir, empty_dir, job):
    expected = run_sql(STATEMENTS[job], data_dir)
    assert expected.num_rows > 0 or data_dir == empty_dir
    assert_same_rows(running[job].result(), expected)


@pytest.mark.parametrize(
    "other",
    [
        {"a": [1, 2], "b": [0.5, 0.1000001]},
        {"a": [1, 2], "b": [0.5, None]},
        {"a": [1, 1], "b": [0.5, 0.1]},
    ],
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"a": [2, 1], "b": [0.1, 0.5]}), pa.table(other))
