"""Tests for features, labels and profiles: hand-computed cases, data skew, incremental refresh and error bounds."""

import math
import random
import re
from collections import defaultdict
from unittest.mock import Mock

import pytest

from scoutline.functions import large_groups
from scoutline.operators import features, features_sql, profiling
from scoutline.schemas import NUMERIC_FEATURES
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    read_json_lines,
    run_sql,
    write_tables,
)

# Channel ID -> (subscriber count, videos), where each video is (views, likes, comments, hour offset from midnight).
EXAMPLE_CHANNELS = {
    "thirteen days": (
        9_999,
        [(999, 40, 10, 23), (1999, 100, 20, 169), (8999, 600, 30, 337)],
    ),
    "one video": (10_000, [(4999, 290, 10, 0)]),
    "mega": (1_000_000, [(999, 5, 0, 0), (999, 4, 1, 1680)]),
    "no videos": (100_000, []),
    "capped loyalty": (0, [(99, 3, 0, 0), (0, 0, 0, None)]),
    "one hour apart": (99_999, [(9999, 300, 0, 0), (9999, 300, 0, 1)]),
    "hidden audience": (None, [(9, 0, 0, 0)]),
}
EXAMPLE_COLUMNS = [
    "std_views",
    "avg_engagement_rate",
    "view_consistency",
    "posts_per_week",
    "subscriber_view_ratio",
    "size_band",
    "er_band",
    "match_quality",
    "roi_band",
]
EXPECTED_RESULTS = {
    "thirteen days": [4358.898944, 0.06, 1 / 3, 21 / 13, 0.3999, "nano", "high", 1, 1],
    "one video": [0, 0.06, 1, 0, 0.49985, "micro", "high", 1, 2],
    "mega": [0, 0.005, 1, 0.2, 0.000999, "mega", "low", 0, 0],
    "no videos": [0, 0, 0, 0, 0, "mid", "0", 0, 0],
    "capped loyalty": [70.003571, 0.015, 0.5, 0, 10, "nano", "low", 1, 1],
    "one hour apart": [0, 0.03, 1, 2, 0.09999, "micro", "medium", 1, 1],
    "hidden audience": [0, 0, 1, 0, 4.5, "nano", "low", 1, 1],
}


def test_features_match_hand_computed_values(spark, tmp_path):
    channels = [
        {"channel_id": name, "subscriber_count": subscribers}
        for name, (subscribers, _) in EXAMPLE_CHANNELS.items()
    ]
    videos = [{"channel_id": "unknown", "view_count": 5}]
    for name, (_, uploads) in EXAMPLE_CHANNELS.items():
        for views, likes, comments, hours in uploads:
            counts = {
                "view_count": views,
                "like_count": likes,
                "comment_count": comments,
            }
            videos.append(
                {
                    "channel_id": name,
                    **counts,
                    "published_at": None if hours is None else timestamp_at(hours),
                }
            )
    data_dir = write_tables(tmp_path, channels=channels, videos=videos)

    catalog = collect_by_key(
        features.build_creator_features(spark, data_dir, data_dir), "channel_id"
    )

    assert set(catalog) == set(EXPECTED_RESULTS)
    for name, expected in EXPECTED_RESULTS.items():
        assert [catalog[name][column] for column in EXAMPLE_COLUMNS] == pytest.approx(
            expected, abs=1e-6
        ), name
    assert read_json_lines(tmp_path / "feature_summary")[0]["creators"] == 7
    poor_matches = {
        "column_name": "match_quality",
        "value": "0",
        "creators": 2,
        "share": 2 / 7,
    }
    assert poor_matches in read_json_lines(tmp_path / "value_distributions")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (features.engagement_features, features_sql.ENGAGEMENT_FEATURES),
        (features.view_consistency, features_sql.VIEW_CONSISTENCY),
        (features.refresh_changed_features, features_sql.REFRESH_CHANGED_FEATURES),
    ],
    ids=["engagement", "consistency", "refresh"],
)
def test_skewed_channel_metrics_match_reference_sql(
    spark, odd_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(
        features, "CROWDED_ROWS", 0 if job is features.engagement_features else 3
    )
    assert_same_rows(job(spark, odd_dir), run_sql(sql, odd_dir))


def test_skewed_channels_above_broadcast_limit_are_salted_and_bypass_small_channel_aggregation(
    spark, sample_dir, monkeypatch, set_conf, capsys
):
    monkeypatch.setattr(features, "CROWDED_ROWS", 3)
    monkeypatch.setattr(large_groups, "BROADCAST_ROWS", 10)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    spy = Mock(wraps=features.measure_small_channels)
    monkeypatch.setattr(features, "measure_small_channels", spy)

    metrics_df = features.engagement_features(spark, sample_dir)

    metrics_df.explain()
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    assert "SortMergeJoin [channel_id, salt]" in plan and "Broadcast" not in plan
    assert (
        max(
            row["count"]
            for row in spy.call_args.args[0]
            .groupBy("channel_id")
            .count()
            .dropna()
            .collect()
        )
        == 3
    )
    assert_same_rows(metrics_df, run_sql(features_sql.ENGAGEMENT_FEATURES, sample_dir))
    assert_same_rows(
        features.view_consistency(spark, sample_dir),
        run_sql(features_sql.VIEW_CONSISTENCY, sample_dir),
    )


@pytest.fixture(scope="module")
def large_channels():
    """Return videos for channels large enough to make sketches lossy, with log-normal, mostly tied and bimodal views."""
    rng = random.Random(3)
    views = {
        "spread": [int(rng.lognormvariate(12, 3)) for _ in range(130_000)],
        "tied": [rng.choice([7] * 50 + [0, 9]) for _ in range(100_001)],
        "two halves": [i + 10**9 * (i % 2) for i in range(110_000)],
        "small": [1, 2, 3, 10],
    }
    return [
        {
            "channel_id": name,
            "view_count": count,
            "like_count": rng.randrange(1_000),
            "comment_count": 0,
        }
        for name, counts in views.items()
        for count in counts
    ]


def test_medians_of_large_channels_are_exact(spark, tmp_path, large_channels):
    data_dir = write_tables(tmp_path, videos=large_channels)
    assert (
        features.crowded_channels(
            spark.read.parquet(f"{data_dir}/videos.parquet")
        ).count()
        == 3
    )
    assert_same_rows(
        features.engagement_features(spark, data_dir),
        run_sql(features_sql.ENGAGEMENT_FEATURES, data_dir),
    )


def is_within_one_percent_in_rank(estimate, values, quantile):
    sorted_values = sorted(values)
    min_rank = math.ceil((quantile - 0.01) * len(values))
    max_rank = math.floor((quantile + 0.01) * len(values)) + 1
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approximate_medians_are_within_error_bounds(spark, tmp_path, large_channels):
    videos = [*large_channels, {"channel_id": "blank"}, {"view_count": 1}]
    estimates = collect_by_key(
        features.approx_channel_medians(spark, write_tables(tmp_path, videos=videos)),
        "channel_id",
    )

    views = defaultdict(list, blank=[0])
    rates = defaultdict(list, blank=[0])
    for video in large_channels:
        views[video["channel_id"]].append(video["view_count"])
        rates[video["channel_id"]].append(
            video["like_count"] / (video["view_count"] + 1)
        )
    assert {name: row["video_rows"] for name, row in estimates.items()} == {
        name: len(views[name]) for name in views
    }
    for name, row in estimates.items():
        assert is_within_one_percent_in_rank(row["median_views"], views[name], 0.5)
        assert is_within_one_percent_in_rank(
            row["median_engagement_rate"], rates[name], 0.5
        )


def test_approximate_profile_is_within_error_bounds(spark, tmp_path):
    rng = random.Random(4)
    catalog = [
        {
            "channel_id": str(i),
            "avg_views": rng.lognormvariate(0, 4),
            "total_views": i,
            "video_count": i % 3,
        }
        for i in range(60_000)
    ]
    catalog.append({"channel_id": "a", "posts_per_week": -2.5})
    catalog.append({"channel_id": "b", "posts_per_week": 4.0, "avg_likes": 0.0})

    profile = collect_by_key(
        profiling.approx_feature_profile(
            spark, write_tables(tmp_path, creator_catalog=catalog)
        ),
        "feature",
    )

    assert set(profile) == set(NUMERIC_FEATURES)
    for feature, row in profile.items():
        values = [creator[feature] for creator in catalog if feature in creator]
        assert (row["minimum"], row["maximum"]) == (
            min(values, default=None),
            max(values, default=None),
        )
        assert row["creators"] == len(values)
        assert row["distinct_values"] == pytest.approx(len(set(values)), rel=0.05)
        for name, quantile in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items():
            assert (
                is_within_one_percent_in_rank(row[name], values, quantile)
                if values
                else row[name] is None
            )


def test_empty_catalog_returns_empty_profile_for_each_feature(spark, empty_dir):
    profile = profiling.approx_feature_profile(spark, empty_dir).collect()
    assert sorted(profile) == sorted(
        (feature, 0, None, None, None, None, None, 0) for feature in NUMERIC_FEATURES
    )


def test_refresh_preserves_unchanged_creators_and_is_idempotent(
    spark, odd_dir, tmp_path, stop_at_write
):
    expected = run_sql(features_sql.REFRESH_CHANGED_FEATURES, odd_dir).to_pylist()
    stored_rows = [{**row, "title": "as stored"} for row in expected]
    features_path = f"{write_tables(tmp_path / 'earlier', creator_catalog=stored_rows)}/creator_catalog.parquet"
    stop_at_write("/creator_catalog.parquet")
    with pytest.raises(InterruptedError):
        features.refresh_changed_features(
            spark, odd_dir, f"{tmp_path}/new", features_path
        )

    first_df = features.refresh_changed_features(
        spark, odd_dir, f"{tmp_path}/new", features_path
    )
    refreshed_path = f"{tmp_path}/new/creator_catalog.parquet"
    second_df = features.refresh_changed_features(
        spark, odd_dir, f"{tmp_path}/newer", refreshed_path
    )

    assert {row["refreshed"] for row in expected} == {True, False}
    expected_titles = {
        row["channel_id"]: row["title"] if row["refreshed"] else "as stored"
        for row in expected
    }
    assert dict(first_df.select("channel_id", "title").collect()) == expected_titles
    assert_same_rows(second_df, first_df)
    with pytest.raises(ValueError, match="another output_dir"):
        features.refresh_changed_features(
            spark, odd_dir, f"{tmp_path}/earlier", features_path
        )


@pytest.mark.parametrize(
    "broadcast_rows", [0, features.BROADCAST_ROWS], ids=["many due", "few due"]
)
def test_refresh_inserts_missing_channels(
    spark, odd_dir, empty_dir, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(features, "BROADCAST_ROWS", broadcast_rows)
    merged_df = features.refresh_changed_features(
        spark, odd_dir, features_path=f"{empty_dir}/creator_catalog.parquet"
    )
    expected_sql = (
        f"SELECT *, true AS refreshed FROM ({features_sql.BUILD_CREATOR_FEATURES})"
    )
    assert_same_rows(merged_df, run_sql(expected_sql, odd_dir))


def test_non_broadcast_lookup_distributes_hot_key_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(4_000).selectExpr(
        "id", "'hot' AS niche", "id % 1000 = 0 AS is_rare"
    )
    lookup_df = spark.createDataFrame(
        [("hot", False, 7)], "niche string, is_rare boolean, value int"
    )

    joined_df = large_groups.SkewAwareLookup(
        lookup_df, ["niche", "is_rare"], is_small=False
    ).match(skewed_df, "id", "left")

    result_pdf = joined_df.selectExpr(
        "value", "spark_partition_id() AS task"
    ).toPandas()
    assert (len(result_pdf), result_pdf["value"].count()) == (4_000, 3_996)
    assert result_pdf["task"].value_counts().max() < 1_400
