"""Small test cases with hand-computed results, plus checks of both broadcast and non-broadcast join paths."""

import math
import random

import pyarrow.parquet as pq
import pytest

from scoutline.functions.large_groups import as_of_join
from scoutline.operators import evaluation, explanation, features, profiling, scoring
from scoutline.plans import baskets, collection, registration, serving
from scoutline.schemas import FEATURES
from scoutline.sources import responses, rosters
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    make_response,
    write_tables,
)

LN3 = math.log(3)


def assert_rows(df, expected, order_by):
    assert [tuple(row) for row in df.orderBy(*order_by).collect()] == [
        pytest.approx(row) for row in expected
    ]


def make_stump(model, class_no, feature, threshold, left_value, right_value):
    base_node = {
        "model": model,
        "class_no": class_no,
        "tree_no": 1,
        "left_no": -1,
        "right_no": -1,
        "cover": 1,
    }
    split = {
        "feature": feature,
        "threshold": threshold,
        "left_no": 1,
        "right_no": 2,
        "cover": 2,
    }
    return [
        base_node | split | {"node_no": 0, "leaf_value": 0.0},
        base_node | {"node_no": 1, "leaf_value": left_value},
        base_node | {"node_no": 2, "leaf_value": right_value},
    ]


# The match score is 3/4 if videos_collected > 5, else 1/4. The ROI band is High if subscriber_view_ratio > 0.3.
NODES = [
    *make_stump("match", 1, "videos_collected", 5.0, -LN3, LN3),
    *make_stump("roi", 0, "subscriber_view_ratio", 0.3, 1.0, 0.0),
    *make_stump("roi", 1, "subscriber_view_ratio", 0.3, 1.0, 0.0),
    *make_stump("roi", 2, "subscriber_view_ratio", 0.3, 0.0, 1.0),
]
NUMERIC_COLUMNS = [
    "subscriber_count",
    "avg_engagement_rate",
    "subscriber_view_ratio",
    "posts_per_week",
    "videos_collected",
]
CREATORS = [
    {
        "channel_id": channel_id,
        "title": title,
        "country": country,
        "niche": "health",
        "size_band": "nano",
    }
    | {"er_band": "low", "video_count": 9, **dict(zip(NUMERIC_COLUMNS, metrics))}
    for channel_id, title, country, *metrics in [
        ("a", "Twin", "US", 100, 0.04, 0.5, 2.0, 9),
        ("b", "Twin", "DE", 200, 0.02, 0.3, 1.0, 1),
        ("c", "Solo", "NA", 300, 0.03, 0.1, None, 6),
        ("d", "Hidden", "Unknown", 400, 0.09, 0.9, 9.0, 9),
    ]
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    channel = {
        "snippet": {"title": "New"},
        "statistics": {"subscriberCount": "2000000", "videoCount": "7"},
    }
    video = {
        "id": "v1",
        "snippet": {"title": "Video", "publishedAt": "2025-01-01T00:00:00Z"},
        "statistics": {"viewCount": "999999", "likeCount": "60000"},
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        model_nodes=NODES,
        model_codes=[],
        creator_catalog=CREATORS,
        channels=[],
        campaigns=[
            {"campaign_id": "all", "niche": "health", "top_n": 2},
            {
                "campaign_id": "large",
                "niche": "health",
                "min_subs": 200,
                "min_er": 2.0,
                "size_bands": ["nano", "nano"],
            },
            {"campaign_id": "none", "niche": "Health"},
        ],
        comparisons=[
            {"comparison_id": 1, "titles": ["Nobody", "Solo", "Twin", "Solo"]},
            {"comparison_id": 2, "titles": ["Twin", "Twin", "Hidden"]},
        ],
        registrations=[
            {
                "request_id": i,
                "channel_input": channel_input,
                "niche": "health",
                "requested_at": timestamp_at(i),
            }
            for i, channel_input in enumerate(
                ["UCquiet", "UCbusy", "UCbusy", "UCgone"], 1
            )
        ],
        api_responses=[
            make_response(1, "channels", "UCquiet", [channel]),
            make_response(2, "channels", "UCbusy", [channel]),
            make_response(3, "videos", "UCbusy", [video]),
        ],
    )


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    columns = [
        "channel_id",
        "match_quality",
        "match_score",
        "roi_band",
        "roi_probabilities",
    ]
    rows = [
        ("a", 1, 1.0, 0, [0.5, 0.5, 0.0]),
        ("b", 1, 0.75, 1, [0.25, 0.5, 0.25]),
        ("c", 1, 0.625, None, None),
        ("x", 0, 0.5, None, None),
        ("y", 1, 0.5, None, None),
        ("z", 0, 0.0, None, None),
        ("z", 0, 0.0, None, None),
    ]
    score_log = [
        {"run_name": "r", "scored_at": timestamp_at(0), **dict(zip(columns, row))}
        for row in rows
    ]
    return write_tables(
        tmp_path_factory.mktemp("log"), score_log=score_log, creator_catalog=CREATORS
    )


def test_roc_curve_drops_intermediate_point_between_equal_steps(spark, log_dir):
    points = [(None, 0, 0), (1.0, 1, 0), (0.625, 3, 0), (0.5, 4, 1), (0.0, 4, 2)]
    expected = [
        ("r", point_no, *point, point[1] / 4, point[2] / 2)
        for point_no, point in enumerate(points)
    ]
    assert_rows(evaluation.roc_curve(spark, log_dir), expected, ["point_no"])


def test_precision_recall_curve(spark, log_dir):
    points = [
        (None, 1, 0),
        (1.0, 1, 0.25),
        (0.75, 1, 0.5),
        (0.625, 1, 0.75),
        (0.5, 0.8, 1),
        (0.0, 2 / 3, 1),
    ]
    expected = [("r", point_no, *point, 2 / 3) for point_no, point in enumerate(points)]
    assert_rows(evaluation.pr_curve(spark, log_dir), expected, ["point_no"])


def test_roi_roc_curves_give_ties_half_credit_and_skip_absent_band(spark, log_dir):
    expected = [(0, 0, None, 0, 0, 1), (0, 1, 0.5, 1, 0, 1), (0, 2, 0.25, 1, 1, 1)]
    expected += [(1, 0, None, 0, 0, 0.5), (1, 1, 0.5, 1, 1, 0.5)]
    assert_rows(
        evaluation.roi_roc_curves(spark, log_dir).drop("run_name"),
        expected,
        ["band", "point_no"],
    )


def test_calibration_assigns_boundary_values_to_lower_bin(spark, log_dir):
    bins = [
        ("match", 1, 0, 1, 0, 0),
        ("match", 1, 4, 2, 0.5, 0.5),
        ("match", 1, 6, 1, 0.625, 1),
    ]
    bins += [
        ("match", 1, 7, 1, 0.75, 1),
        ("match", 1, 9, 1, 1, 1),
        ("roi", 0, 1, 1, 0.25, 0),
        ("roi", 0, 3, 1, 0.5, 1),
    ]
    bins += [
        ("roi", 1, 3, 2, 0.5, 0.5),
        ("roi", 2, 0, 1, 0, 0),
        ("roi", 2, 1, 1, 0.25, 0),
    ]
    assert_rows(
        evaluation.calibration_bins(spark, log_dir).drop("run_name"),
        bins,
        ["model", "class_no", "bin"],
    )
    errors = [
        ("match", 1, 6, 0.625 / 6),
        ("roi", 0, 2, 0.375),
        ("roi", 1, 2, 0),
        ("roi", 2, 2, 0.125),
    ]
    assert_rows(
        evaluation.calibration_error(spark, log_dir).drop("run_name"),
        errors,
        ["model", "class_no"],
    )


def test_histograms_widen_range_for_constant_scores(spark, log_dir):
    bins = collect_by_key(
        evaluation.score_histograms(spark, log_dir),
        "model",
        "class_no",
        "actual",
        "bin",
    )
    non_empty_bins = {
        key: (row["lo"], row["hi"], row["creators"])
        for key, row in bins.items()
        if row["creators"]
    }
    assert len(bins) == 2 * 30 + 6 * 20
    assert non_empty_bins == {
        **{("match", 1, 0, bin_no): (0, 0.5, 1) for bin_no in (0, 29)},
        **{("match", 1, 1, bin_no): (0.5, 1, 1) for bin_no in (0, 7, 15, 29)},
        **{("roi", *group, 10): (0, 1, 1) for group in [(0, 0), (1, 0), (1, 1)]},
        **{("roi", *group, 10): (-0.25, 0.75, 1) for group in [(0, 1), (2, 1)]},
        ("roi", 2, 0, 10): (-0.5, 0.5, 1),
    }


def test_classification_report(spark, log_dir):
    match = [
        ("0", 1, 0.5, 2 / 3, 2),
        ("1", 0.8, 1, 8 / 9, 4),
        ("macro", 0.9, 0.75, 7 / 9, 6),
    ]
    match.append(("weighted", 13 / 15, 5 / 6, 22 / 27, 6))
    roi = [("0", 1, 1, 1, 1), ("1", 1, 1, 1, 1), ("2", 0, 0, 0, 0)]
    roi += [("macro", 2 / 3, 2 / 3, 2 / 3, 2), ("weighted", 1, 1, 1, 2)]
    expected = [("r", "match", *row, 5 / 6) for row in match] + [
        ("r", "roi", *row, 1) for row in roi
    ]
    assert_rows(
        evaluation.classification_report(spark, log_dir), expected, ["model", "entry"]
    )


def test_attach_predictions_uses_logged_values_or_fallback(spark, log_dir):
    expected = [("a", "r", 1, 0, False), ("b", "r", 0.75, 1, False)]
    expected += [("c", None, 0.5, 1, True), ("d", None, 0.5, 1, True)]
    assert_rows(scoring.attach_predictions(spark, log_dir), expected, ["channel_id"])


def test_comparison_with_duplicate_titles_and_tied_winners(spark, data_dir):
    expected = [
        (1, 2, "Solo", "c", "health", 300, 3, 75, "Low", True),
        (1, 3, "Twin", "a", "health", 100, 4, 75, "High", False),
    ]
    assert_rows(serving.compare_creators(spark, data_dir), expected, ["position"])


def test_campaign_summary_aggregates_all_eligible_creators(spark, data_dir):
    expected = [
        ("all", 3, 3, 1, 1.75 / 3),
        ("large", 2, 2.5, 0, 0.5),
        ("none", 0, None, 0, None),
    ]
    assert_rows(serving.campaign_summary(spark, data_dir), expected, ["campaign_id"])


def test_recommendation_details(spark, data_dir):
    a = (
        "a",
        "Twin",
        "US",
        "nano",
        9,
        100,
        "100",
        "0",
        0.75,
        "medium",
        "High",
        4,
        0.5,
        2,
        0,
        True,
        True,
        True,
    )
    b = (
        "b",
        "Twin",
        "DE",
        "nano",
        9,
        200,
        "200",
        "0",
        0.25,
        "low",
        "Low",
        2,
        0.3,
        1,
        0,
        False,
        False,
        False,
    )
    c = (
        "c",
        "Solo",
        "NA",
        "nano",
        9,
        300,
        "300",
        "0",
        0.75,
        "medium",
        "Low",
        3,
        0.1,
        0,
        0,
        False,
        False,
        False,
    )
    expected = [("all", 1, *a), ("all", 2, *c), ("large", 1, *c), ("large", 2, *b)]
    details_df = serving.recommendation_details(spark, data_dir)
    assert_rows(details_df, expected, ["campaign_id", "rank"])
    assert " ".join(details_df.columns) == (
        "campaign_id rank channel_id title country size_band video_count subscriber_count subscribers_text "
        "total_views_text match_score match_tier roi_name engagement_pct subscriber_view_ratio posts_per_week "
        "view_consistency high_engagement strong_loyalty active_posting"
    )


def test_attribution_waterfall_selects_first_creator_on_tie(spark, data_dir):
    waterfall_df = explanation.attribution_waterfall(spark, data_dir).drop(
        "feature_value"
    )
    feature_names = ["videos_collected", *sorted(FEATURES)[:10], "other"]
    expected = [
        (step, "a", name, LN3 * (step == 1), 0, LN3)
        for step, name in enumerate(feature_names, 1)
    ]
    assert_rows(waterfall_df, expected, ["step"])


def test_interactions_ignore_windows_with_constant_attribution(spark, tmp_path):
    # Of the ten windows of two creators, only the one with five and six videos spans the split threshold.
    catalog = [
        {"channel_id": f"{n:02}", "videos_collected": n, "total_views": n % 2}
        for n in range(1, 21)
    ]
    data_dir = write_tables(
        tmp_path, model_nodes=NODES, model_codes=[], creator_catalog=catalog
    )
    interactions = explanation.attribution_interactions(spark, data_dir).collect()
    assert len(interactions) == 3 * 23
    (nonzero_interaction,) = (tuple(row) for row in interactions if row.strength)
    assert nonzero_interaction == pytest.approx(
        ("videos_collected", "total_views", 1, 1)
    )


def test_model_inputs_fall_back_to_video_count_when_videos_collected_is_missing(
    spark, data_dir, tmp_path
):
    input_dir = write_tables(tmp_path, model_nodes=NODES, model_codes=[])
    catalog = pq.read_table(f"{data_dir}/creator_catalog.parquet").drop_columns(
        "videos_collected"
    )
    pq.write_table(catalog, f"{input_dir}/creator_catalog.parquet")

    assert (
        collect_by_key(scoring.serving_matrix(spark, input_dir), "channel_id")["b"][
            "videos_collected"
        ]
        == 9
    )
    assert collect_by_key(scoring.score_creators(spark, input_dir), "channel_id")["b"][
        "match_score"
    ] == pytest.approx(0.75)
    attributions = collect_by_key(
        explanation.explain_match(spark, input_dir), "channel_id", "feature"
    )
    assert attributions["b", "videos_collected"]["feature_value"] == 9


def test_onboarding_defaults_with_zero_or_one_video(spark, data_dir):
    channel = ("New", 2_000_000, 0, 7, "Unknown", "health", 24)
    views, view_ratio = 999_999, 999_999 / 2_000_001
    one_video = (
        views,
        views,
        None,
        views,
        60_000,
        60_000,
        0,
        0,
        0.06,
        0.06,
        None,
        1,
        None,
        1,
        0,
        view_ratio,
        "mega",
        "high",
    )
    no_videos = (
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0.01,
        0.01,
        0.1,
        None,
        0.1,
        0.5,
        0,
        0.01,
        "nano",
        "low",
    )
    expected = [("UCbusy", *channel, *one_video), ("UCquiet", *channel, *no_videos)]
    assert_rows(
        registration.onboarding_features(spark, data_dir), expected, ["channel_id"]
    )


def test_preview_returns_one_row_per_request_without_writing_tables(
    spark, data_dir, stop_at_write
):
    stop_at_write("")
    preview_df = registration.preview_registrations(spark, data_dir)
    prediction_cols = ["match_score", "match_tier", "roi_name"]
    assert preview_df.columns == [
        "request_id",
        "channel_id",
        "status",
        "title",
        *FEATURES,
        *prediction_cols,
    ]

    one_video = ("UCbusy", "found", 1, 0.25, "low", "High")
    expected = [
        (1, "UCquiet", "found", None, 0.75, "medium", "Low"),
        (2, *one_video),
        (3, *one_video),
    ]
    expected.append((4, "UCgone", "not_found", None, None, None, None))
    assert_rows(
        preview_df.select(
            *preview_df.columns[:3], "videos_collected", *prediction_cols
        ),
        expected,
        ["request_id"],
    )
    assert set(preview_df.filter("status = 'not_found'").first()[3:]) == {None}


def test_preview_scores_existing_creator_for_each_requested_niche(
    spark, data_dir, tmp_path
):
    nodes = [
        *make_stump("match", 1, "niche", 0.5, -LN3, LN3),
        *(node for node in NODES if node["model"] == "roi"),
    ]
    requests = [
        {
            "request_id": request_id,
            "channel_input": "UCbusy",
            "niche": niche,
            "requested_at": timestamp_at(0),
        }
        for request_id, niche in enumerate(["health", "finance"])
    ]
    existing_tables = {
        table: [{"channel_id": "UCbusy"}] for table in ("channels", "creator_catalog")
    }
    codes = [{"feature": "niche", "category": "finance", "code": 1}]
    input_dir = write_tables(
        tmp_path,
        model_nodes=nodes,
        model_codes=codes,
        registrations=requests * 2,
        **existing_tables,
    )

    preview_df = registration.preview_registrations(
        spark, input_dir, responses_path=f"{data_dir}/api_responses.parquet"
    )

    expected = [(0, "found", "health", 0.25), (1, "found", "finance", 0.75)]
    assert_rows(
        preview_df.select("request_id", "status", "niche", "match_score"),
        expected,
        ["request_id"],
    )


def test_baskets_stop_before_first_creator_exceeding_subscriber_budget(spark, tmp_path):
    # Creators with nine videos collected have the higher match score.
    micro_creators = [
        ("m2", 30, 9),
        ("m1", 0, 9),
        ("m3", 50, 9),
        ("m0", 1, 1),
        ("m4", 0, 1),
    ]
    mega_creators = [
        ("exact", 80, 4.0),
        ("short", 79, 4.0),
        ("all", 10**9, 0.0),
        ("zero", 0, 1.0),
    ]
    base_creator = {
        "country": "US",
        "niche": "health",
        "er_band": "low",
        "avg_views": 10.0,
    }
    catalog = [
        base_creator
        | {
            "channel_id": channel_id,
            "size_band": "micro",
            "subscriber_count": count,
            "videos_collected": videos,
        }
        for channel_id, count, videos in micro_creators
    ]
    catalog = [creator | {"avg_likes": 1.5, "avg_comments": 0.5} for creator in catalog]
    catalog += [
        base_creator
        | {
            "channel_id": channel_id,
            "size_band": "mega",
            "subscriber_count": count,
            "avg_likes": likes,
        }
        for channel_id, count, likes in mega_creators
    ]
    catalog.append(catalog[-3] | {"channel_id": "alone", "niche": "Health"})
    catalog.append(catalog[0] | {"channel_id": "m", "country": "Unknown"})
    data_dir = write_tables(
        tmp_path, model_nodes=NODES, model_codes=[], creator_catalog=catalog
    )

    expected = [
        ("all", "health", 10**9, 10, 0, 5, 81, 50, 10, None),
        ("alone", "Health", 79, 10, 4, 0, 0, 0, 0, 0),
        ("exact", "health", 80, 10, 4, 3, 80, 30, 6, 1.5),
        ("short", "health", 79, 10, 4, 2, 30, 20, 4, 1),
        ("zero", "health", 0, 10, 1, 1, 0, 10, 2, 2),
    ]
    assert_rows(
        baskets.micro_baskets_vs_mega(spark, data_dir), expected, ["channel_id"]
    )


def test_as_of_join_matches_brute_force_lookup(spark):
    rng = random.Random(3)
    steps = [
        (rng.choice("aaab"), rng.randrange(10, 40), step_no) for step_no in range(60)
    ]
    rows = [
        (row_id, rng.choice("aaabc"), rng.choice([25, rng.randrange(50)]))
        for row_id in range(600)
    ]
    input_dfs = spark.createDataFrame(rows, ["id", "key", "at"]), spark.createDataFrame(
        steps, ["key", "at", "step_no"]
    )

    joined_df = as_of_join(*input_dfs, ["key"], on="at", tie_breaker="step_no")

    def find_latest_step(key, as_of):
        return max(
            (step[1:] for step in steps if step[0] == key and step[1] <= as_of),
            default=(None, None),
        )[1]

    assert sorted(joined_df.collect()) == [
        (*row, find_latest_step(*row[1:])) for row in rows
    ]


def test_quota_usage_deduplicates_responses_and_groups_by_utc_day(spark, tmp_path):
    api_responses = [
        make_response(1, "search", "a", [], hours=0),
        make_response(2, "search", "a", {"error": {"code": 403}}, hours=1),
        make_response(
            3, "videos", "UC1", [{"statistics": {"viewCount": "x"}}], hours=23.999
        ),
        make_response(4, "channels", "UC1", "<html>", hours=24),
        *(make_response(i, "Search", "a", [{}], hours=25) for i in range(5, 104)),
    ]
    usage_df = responses.quota_usage(
        spark,
        write_tables(tmp_path, api_responses=api_responses * 2),
        daily_allowance=110,
    )
    assert_rows(
        usage_df,
        [("2025-11-01", 3, 1, 101, 9, True), ("2025-11-02", 100, 1, 99, 11, False)],
        ["day"],
    )


def test_label_rule_audit(spark, tmp_path):
    # All rules abstain on the base creator, so it is labeled a match based on its engagement rate.
    base_creator = {
        "avg_engagement_rate": 0.03,
        "subscriber_view_ratio": 0.1,
        "er_stability": 0.03,
        "posts_per_week": 0.5,
    }
    overrides = [
        {},
        {"posts_per_week": 0.0},
        {"posts_per_week": 0.0, "subscriber_view_ratio": 0.9},
        {"posts_per_week": 0.0, "subscriber_view_ratio": 0.9, "er_stability": 0.1},
    ]
    catalog = [
        base_creator | override | {"channel_id": str(i)}
        for i, override in enumerate(overrides)
    ]
    expected = [
        ("activity", 4, 0, 3, 0.75, 2, 2, 1, 2),
        ("consistency", 4, 0, 1, 0.25, 1, 1, 0, 1),
        ("engagement", 4, 0, 0, 0, 0, 0, 0, 0),
        ("loyalty", 4, 2, 0, 0.5, 2, 2, 1, 1),
        ("micro", 4, 0, 0, 0, 0, 0, 0, 0),
    ]
    audit_df = features.label_rule_audit(
        spark, write_tables(tmp_path, creator_catalog=catalog)
    )
    assert_rows(audit_df, expected, ["rule_name"])


def test_backlog_lists_missing_channels_pages_and_videos(spark, tmp_path):
    def make_channel_items(playlist_id):
        return [{"contentDetails": {"relatedPlaylists": {"uploads": playlist_id}}}]

    def make_page(video_ids, next_token):
        return {
            "items": [
                {"contentDetails": {"videoId": video_id}} for video_id in video_ids
            ],
            "nextPageToken": next_token,
        }

    lines = [
        "channelId",
        "UCgone",
        "UCbare",
        "UCunread",
        "UCbroken",
        "UCfull",
        "UCloop",
    ]
    roster = [
        {"file_path": "Money.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    response_specs = [
        ("channels", "UCgone", {"error": {}}, ""),
        ("channels", "UCgone", [], ""),
        ("channels", "UCbare", [{}], ""),
        *(
            ("channels", f"UC{name}", make_channel_items(name), "")
            for name in ("unread", "broken", "full", "loop")
        ),
        ("playlist_items", "broken", make_page(["a", "b"], "empty"), ""),
        ("playlist_items", "broken", make_page([], "lost"), "empty"),
        ("playlist_items", "broken", "<html>", "lost"),
        ("videos", "UCbroken", [{"id": "a"}], ""),
        ("playlist_items", "full", make_page(["c", "c", None, "late"], "lost"), ""),
        ("playlist_items", "loop", make_page([], ""), ""),
    ]
    api_responses = [
        make_response(i, *spec[:3], page_token=spec[3])
        for i, spec in enumerate(response_specs)
    ]
    data_dir = write_tables(
        tmp_path, roster_lines=roster, api_responses=api_responses * 2
    )

    expected = [
        ("UCbroken", "playlist_items", "broken", "lost", "", 1),
        ("UCbroken", "videos", "UCbroken", "", "b", 1),
        ("UCfull", "videos", "UCfull", "", "c", 0),
        ("UCgone", "channels", "UCgone", "", "", 2),
        ("UCunread", "playlist_items", "unread", "", "", 0),
    ]
    backlog_df = collection.collection_backlog(spark, data_dir, per_channel=3).drop(
        "niche"
    )
    assert_rows(backlog_df, expected, ["channel_id", "endpoint"])


def test_roster_summary_truncates_statistics_to_integers(spark, tmp_path):
    files = {"Money.csv": ["a,1", "b,4", "c,many"], "crypto.csv": ["a,99", "d,11.5"]}
    lines = [
        {"file_path": path, "line_no": line_no, "line": line}
        for path, entries in files.items()
        for line_no, line in enumerate(["channelId,subscriberCount", *entries], 1)
    ]
    expected = [
        ("all", "", 4, 16, 1, 11, 5, 4),
        ("niche", "finance", 4, 16, 1, 11, 5, 4),
    ]
    expected += [
        ("source_file", "Money", 3, 12, 1, 4, 2, 2),
        ("source_file", "crypto", 1, 4, 11, 11, 11, 11),
    ]
    assert_rows(
        rosters.roster_summary(spark, write_tables(tmp_path, roster_lines=lines)),
        expected,
        ["scope", "name"],
    )


def test_constant_subscriber_histogram_and_table_audit(spark, tmp_path):
    channels = [
        {"channel_id": channel_id, "subscriber_count": count}
        for channel_id, count in [("a", 0), ("b", 0), ("c", None)]
    ]
    base_video = {
        "video_id": "v",
        "published_at": timestamp_at(0),
        "view_count": 1,
        "like_count": 1,
        "comment_count": 1,
    }
    videos = [
        base_video | {"channel_id": "a"},
        base_video | {"channel_id": "a"},
        base_video | {"channel_id": "A"},
        {},
    ]
    data_dir = write_tables(tmp_path, channels=channels, videos=videos)

    bins = [
        (bin_no, bin_no / 30 - 0.5, (bin_no + 1) / 30 - 0.5, 2 * (bin_no == 15))
        for bin_no in range(30)
    ]
    assert_rows(profiling.subscriber_histogram(spark, data_dir), bins, ["bin"])
    checks = [
        ("channel_missing_subscribers", 1, 3),
        ("channel_without_videos", 2, 3),
        ("orphan_video", 1, 4),
    ]
    checks += [("repeated_video", 2, 4), ("video_missing_count", 1, 4)]
    checks += [(f"video_without_{field}", 1, 4) for field in ("channel", "date", "id")]
    assert_rows(profiling.stored_table_audit(spark, data_dir), checks, ["check_name"])


@pytest.mark.parametrize(
    "job",
    [
        serving.recommend_creators,
        serving.explain_recommendations,
        serving.campaign_summary,
        evaluation.approx_ranking_metrics,
        evaluation.score_histograms,
        evaluation.platt_scaling,
    ],
    ids=lambda job: job.__name__,
)
def test_results_match_with_broadcast_joins_disabled(
    spark, odd_dir, monkeypatch, set_conf, job
):
    broadcast_result = job(spark, odd_dir).toArrow()
    for module in (serving, evaluation):
        monkeypatch.setattr(module, "BROADCAST_ROWS", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(job(spark, odd_dir), broadcast_result)
