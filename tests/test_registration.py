"""Tests that registration writes each creator exactly once across interruptions and reruns."""

import shutil
from functools import partial

import pytest
from pyspark.sql.functions import col

from scoutline.operators.scoring import score_creators
from scoutline.plans import registration
from scoutline.plans.registration_sql import (
    APPEND_REGISTERED_CHANNELS,
    ONBOARDING_FEATURES,
    REGISTER_CREATORS,
)
from scoutline.sources.responses_sql import FLATTEN_VIDEOS_ONLINE
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_response,
    collect_rows,
    run_sql,
    write_rows,
    write_tables,
)

TABLES_AFTER_REGISTRATION = {
    "registration_log": f"""
        SELECT channel_id, request_id, videos_added, match_score, predicted_band
        FROM ({REGISTER_CREATORS}) WHERE status = 'registered'""",
    "videos": f"""
        FROM videos UNION ALL BY NAME
        FROM ({FLATTEN_VIDEOS_ONLINE}) SEMI JOIN ({ONBOARDING_FEATURES}) USING (channel_id)""",
    "channels": APPEND_REGISTERED_CHANNELS,
    "creator_catalog": f"""
        FROM creator_catalog UNION ALL BY NAME
        SELECT * REPLACE (coalesce(videos_collected, 0) AS videos_collected) FROM ({ONBOARDING_FEATURES})""",
}


@pytest.fixture
def tables_dir(odd_dir, tmp_path):
    return str(shutil.copytree(odd_dir, tmp_path / "tables"))


def assert_each_creator_is_stored_once(spark, tables_dir, data_dir):
    for table, sql in TABLES_AFTER_REGISTRATION.items():
        assert_same_rows(
            spark.read.parquet(f"{tables_dir}/{table}.parquet"), run_sql(sql, data_dir)
        )


def test_rerun_rejects_all_requests_and_appends_no_rows(spark, odd_dir, tables_dir):
    registration.register_creators(spark, odd_dir, tables_dir)
    results = collect_rows(registration.register_creators(spark, odd_dir, tables_dir))

    assert {
        (row["status"], row["videos_added"], row["match_score"]) for row in results
    } == {
        ("refused", 0, None),
        ("not_found", 0, None),
    }
    assert_each_creator_is_stored_once(spark, tables_dir, odd_dir)


@pytest.mark.parametrize(
    ("table", "can_broadcast"),
    [
        ("videos", True),
        ("channels", True),
        ("creator_catalog", True),
        ("channels", False),
    ],
)
def test_restart_completes_partial_writes(
    spark, odd_dir, tables_dir, stop_at_write, monkeypatch, table, can_broadcast
):
    if not can_broadcast:
        monkeypatch.setattr(registration, "BROADCAST_ROWS", 0)
    stop_at_write(f"/{table}.parquet")
    with pytest.raises(InterruptedError):
        registration.register_creators(spark, odd_dir, tables_dir)

    results_df = registration.register_creators(spark, odd_dir, tables_dir)

    assert_same_rows(results_df, run_sql(REGISTER_CREATORS, odd_dir))
    assert_each_creator_is_stored_once(spark, tables_dir, odd_dir)


@pytest.mark.parametrize("table", ["registration_journal", *registration.STORED_TABLES])
def test_result_matches_tables_when_late_responses_arrive_before_restart(
    spark, odd_dir, tmp_path, stop_at_write, table
):
    data_dir = write_tables(
        tmp_path / "data",
        registrations=[
            {
                "request_id": 1,
                "channel_input": "UC1",
                "niche": "health",
                "requested_at": timestamp_at(0),
            }
        ],
        api_responses=[
            make_response(1, "channels", "UC1", [{"snippet": {"title": "First"}}])
        ],
    )
    register = partial(
        registration.register_creators, spark, data_dir, f"{tmp_path}/tables", odd_dir
    )
    # Interrupt the first run just after the empty tables are created.
    stop_at_write(f"/{registration.JOURNAL}")
    with pytest.raises(InterruptedError):
        register()
    stop_at_write(f"/{table}.parquet")
    with pytest.raises(InterruptedError):
        register()

    video = {
        "snippet": {"title": "Video", "publishedAt": "2025-01-01T00:00:00Z"},
        "statistics": {"likeCount": "9"},
    }
    late_responses = [
        make_response(
            2, "channels", "UC1", [{"snippet": {"title": "Renamed"}}], hours=1
        ),
        make_response(
            3, "videos", "UC1", [{"id": f"v{i}", **video} for i in range(5)], hours=1
        ),
    ]
    write_rows(
        f"{data_dir}/api_responses.parquet/late.parquet",
        "api_responses",
        late_responses,
    )
    (result,) = register().collect()

    table_rows = (
        spark.read.parquet(f"{tmp_path}/tables/{name}.parquet").collect()
        for name in registration.STORED_TABLES
    )
    (log_entry,), videos, (channel,), (creator,) = table_rows
    title, video_count = (
        ("Renamed", 5) if table == "registration_journal" else ("First", 0)
    )
    assert result.status == "registered" and channel.title == creator.title == title
    assert (
        result.videos_added
        == log_entry.videos_added
        == len(videos)
        == creator.videos_collected
        == video_count
    )
    rescored = score_creators(spark, f"{tmp_path}/tables", odd_dir).first()
    assert result.match_score == log_entry.match_score == rescored.match_score
    assert result.predicted_band == log_entry.predicted_band == rescored.predicted_band


def test_append_completes_partial_initial_copy_of_channels(spark, odd_dir, tmp_path):
    (tmp_path / "channels.parquet").mkdir()
    shutil.copy(
        f"{odd_dir}/channels.parquet/part-0.parquet", tmp_path / "channels.parquet"
    )
    channels_df = registration.append_registered_channels(spark, odd_dir, str(tmp_path))
    assert_same_rows(channels_df, run_sql(APPEND_REGISTERED_CHANNELS, odd_dir))


def test_orphaned_task_output_is_not_committed(spark, odd_dir, tables_dir):
    orphaned_path = f"{tables_dir}/videos.parquet/_temporary/0/task_0_0000_m_000000/leftover.parquet"
    write_rows(orphaned_path, "videos", [{"video_id": "left over"}])
    registration.register_creators(spark, odd_dir, tables_dir)
    assert_each_creator_is_stored_once(spark, tables_dir, odd_dir)


def test_missing_tables_are_created(spark, odd_dir, tmp_path):
    registered_df = registration.register_creators(
        spark, odd_dir, str(tmp_path)
    ).filter(col("status") == "registered")

    for table in ("channels", "creator_catalog"):
        stored_df = spark.read.parquet(f"{tmp_path}/{table}.parquet")
        assert_same_rows(
            stored_df.select("channel_id"), registered_df.select("channel_id")
        )
    videos_added = sum(row["videos_added"] for row in collect_rows(registered_df))
    assert spark.read.parquet(f"{tmp_path}/videos.parquet").count() == videos_added > 0


def test_results_are_unchanged_without_broadcast_joins(
    spark, odd_dir, tables_dir, monkeypatch, set_conf
):
    monkeypatch.setattr(registration, "BROADCAST_ROWS", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(
        registration.register_creators(spark, odd_dir, tables_dir),
        run_sql(REGISTER_CREATORS, odd_dir),
    )
    assert_each_creator_is_stored_once(spark, tables_dir, odd_dir)


def test_append_registered_channels_is_idempotent(spark, odd_dir, tmp_path):
    registration.append_registered_channels(spark, odd_dir, str(tmp_path))
    channels_df = registration.append_registered_channels(spark, odd_dir, str(tmp_path))
    assert_same_rows(channels_df, run_sql(APPEND_REGISTERED_CHANNELS, odd_dir))
