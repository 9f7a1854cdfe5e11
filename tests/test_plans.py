"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, exp, lit

from scoutline.functions.large_groups import assign_range_slices
from scoutline.operators import evaluation, explanation, features, preparation, scoring
from scoutline.plans import registration, serving, training
from scoutline.sources import responses, rosters


@pytest.fixture
def plan_of(spark, odd_dir, set_conf, capsys):
    """Return a function that captures a job's physical plan with automatic broadcast joins disabled."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "1000")

    def explain(job):
        job(spark, odd_dir).explain()
        return capsys.readouterr().out

    return explain


def name_of(value):
    return getattr(value, "__name__", None)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (scoring.score_creators, 0),
        (explanation.explain_roi, 0),
        (features.match_labels, 0),
        (features.engagement_features, 1),
        (features.view_consistency, 1),
        (responses.flatten_channels, 1),
        (responses.flatten_videos, 1),
    ],
    ids=name_of,
)
def test_shuffle_count(plan_of, job, shuffles):
    assert plan_of(job).count("Exchange") == shuffles


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (scoring.score_creators, 1),
        (scoring.model_store_round_trip, 1),
        (serving.recommend_creators, 2),
        (serving.campaign_summary, 1),
        (serving.compare_creators, 1),
        (explanation.explain_match, 1),
        (explanation.attribution_class_importance, 1),
        (training.staged_loss_curve, 2),
        (responses.resolve_uploads, 0),
        (rosters.roster_catalog, 0),
    ],
    ids=name_of,
)
def test_python_udf_pass_count(plan_of, job, passes):
    plan = plan_of(job)
    assert plan.count("Python") == plan.count("ArrowEvalPython") == passes


@pytest.mark.parametrize(
    "job",
    [responses.flatten_channels, responses.flatten_videos, responses.playlist_entries],
    ids=name_of,
)
def test_json_is_parsed_once_and_endpoint_filter_is_pushed_down(plan_of, job):
    plan = plan_of(job)
    assert plan.count("from_json") == 1
    assert "EqualTo(endpoint," in plan


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (features.posting_frequency, "channel_id:string,published_at:timestamp"),
        (features.view_consistency, "channel_id:string,view_count:bigint"),
        (preparation.class_weights, "match_quality:int,roi_band:int"),
    ],
    ids=name_of,
)
def test_scans_prune_unused_columns(plan_of, job, columns):
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_of(job)) == [columns]


@pytest.mark.parametrize(
    "job",
    [
        serving.recommend_creators,
        features.recent_videos,
        responses.flatten_videos_online,
        rosters.roster_catalog,
    ],
    ids=name_of,
)
def test_window_group_limit_is_applied_before_each_shuffle(plan_of, job):
    plan = plan_of(job)
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", plan))
        == len(re.findall(r"Window \[", plan))
        > 0
    )


@pytest.mark.parametrize(
    ("job", "hot_key"),
    [
        (rosters.roster_scan, ["file_path", "block"]),
        (rosters.roster_micro_creators, ["niche", "salt"]),
        (responses.resolve_uploads, ["playlist_id", "salt"]),
        (serving.compare_creators, ["title", "salt"]),
        (registration.resolve_channel_refs, ["handle", "salt"]),
        (preparation.stratified_split, ["target", "label", "bucket"]),
        (evaluation.pr_curve, ["run_name", "slice"]),
    ],
    ids=name_of,
)
def test_joins_distribute_hot_keys_across_partitions(plan_of, job, hot_key):
    plan = re.sub(r"#\d+L?", "", plan_of(job))
    assert f"SortMergeJoin [{', '.join(hot_key)}]" in plan
    assert plan.count(f"hashpartitioning({', '.join(hot_key)}, 4)") >= 2
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_uploads_are_not_broadcast_regardless_of_size_estimate(plan_of, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1g")
    assert "Broadcast" not in plan_of(responses.resolve_uploads)


def test_roi_model_scores_only_after_top_k_filter(plan_of):
    after_top_k, _, before_top_k = plan_of(serving.recommend_creators).partition(
        "Window ["
    )
    assert (after_top_k.count("sum_leaves("), before_top_k.count("sum_leaves(")) == (
        3,
        1,
    )


@pytest.mark.parametrize(
    ("job", "scans"), [(rosters.roster_catalog, 2), (rosters.roster_micro_creators, 0)]
)
def test_roster_is_scanned_only_for_layouts_and_entries(plan_of, job, scans):
    assert plan_of(job).count("FileScan") == scans


def test_single_hot_key_is_split_into_balanced_slices(spark):
    df = spark.range(20_000).select(
        lit("hot").alias("key"), exp(-col("id") / 100).alias("value")
    )
    sizes = [
        row["count"]
        for row in assign_range_slices(df, ["key"], ["value"])
        .groupBy("slice")
        .count()
        .collect()
    ]
    assert len(sizes) == 4 and max(sizes) < 7_500
