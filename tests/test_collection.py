"""Tests for building and refreshing the channel and video tables."""

import shutil

import pytest

from scoutline.operators.profiling import collection_summary
from scoutline.plans import collection, collection_sql
from scoutline.plans.collection import collect_creators, upsert_channel_stats
from scoutline.sources.responses_sql import (
    FLATTEN_CHANNELS,
    FLATTEN_VIDEOS,
    RESOLVE_UPLOADS,
)
from scoutline.sources.rosters_sql import ROSTER_CATALOG
from tests.support import (
    assert_same_rows,
    collect_by_key,
    read_json_lines,
    make_response,
    collect_rows,
    run_sql,
    write_rows,
)


@pytest.mark.parametrize(
    "broadcast_rows",
    [0, collection.BROADCAST_ROWS],
    ids=["long roster", "short roster"],
)
def test_output_tables_and_reports_match_result(
    spark, odd_dir, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(collection, "BROADCAST_ROWS", broadcast_rows)
    report = collect_rows(collect_creators(spark, odd_dir, str(tmp_path)))

    channels_sql = f"SELECT found.*, niche FROM ({FLATTEN_CHANNELS}) AS found JOIN ({ROSTER_CATALOG}) USING (channel_id)"
    videos_sql = f"""
        FROM ({FLATTEN_VIDEOS}) SEMI JOIN ({RESOLVE_UPLOADS}) USING (channel_id, video_id)
        SEMI JOIN ({ROSTER_CATALOG}) USING (channel_id)"""
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/channels.parquet"),
        run_sql(channels_sql, odd_dir),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/videos.parquet"), run_sql(videos_sql, odd_dir)
    )

    failed_ids = {row["channel_id"] for row in report if row["status"] == "failed"}
    assert (
        {row["channel_id"] for row in read_json_lines(tmp_path / "failed_channels")}
        == failed_ids
        != set()
    )
    assert len(read_json_lines(tmp_path / "skipped_files")) == 2
    totals = {
        row.pop("niche"): row for row in read_json_lines(tmp_path / "niche_totals")
    }
    assert set(totals) == {None, *(row["niche"] for row in report)}
    total_videos = sum(row["videos_collected"] for row in report)
    assert totals[None] == {
        "collected": len(report) - len(failed_ids),
        "failed": len(failed_ids),
        "videos": total_videos,
    }

    (observed,) = read_json_lines(tmp_path / "collection_totals")
    (summary,) = collect_rows(
        collection_summary(spark, str(tmp_path)).filter("scope = 'all'")
    )
    assert len(observed) == 5 and observed == {name: summary[name] for name in observed}


def test_interrupted_run_resumes_and_changed_input_triggers_recompute(
    spark, odd_dir, tmp_path, stop_at_write
):
    data_dir = str(shutil.copytree(odd_dir, tmp_path / "data"))
    output_dir = f"{tmp_path}/out"
    written_paths = stop_at_write("/videos.parquet")
    with pytest.raises(InterruptedError):
        collect_creators(spark, data_dir, output_dir)

    resumed_df = collect_creators(spark, data_dir, output_dir)
    assert_same_rows(resumed_df, run_sql(collection_sql.COLLECT_CREATORS, data_dir))
    assert written_paths.count(f"{output_dir}/listed_channels.parquet") == 1

    late_id = next(
        row["channel_id"]
        for row in collect_rows(resumed_df)
        if row["status"] == "failed"
    )
    late_response = make_response(
        9_000, "channels", late_id, [{"snippet": {"title": "Late"}}]
    )
    write_rows(
        f"{data_dir}/api_responses.parquet/late.parquet",
        "api_responses",
        [late_response],
    )
    assert (
        collect_by_key(collect_creators(spark, data_dir, output_dir), "channel_id")[
            late_id
        ]["title"]
        == "Late"
    )


def test_collects_from_csv_rosters_and_skips_unreadable_files(spark, odd_dir, tmp_path):
    known_id = run_sql(FLATTEN_CHANNELS, odd_dir)["channel_id"][0].as_py()
    (tmp_path / "lists").mkdir()
    roster = f'﻿channelId,title\r\n{known_id},"A, B"\r\nUCgone,C\r\n'
    (tmp_path / "lists" / "Money.csv").write_bytes(roster.encode())
    # Synthetic bytes that are not valid UTF-8.
    (tmp_path / "lists" / "broken.csv").write_bytes(b"channelId\n\xff\xfe\n")

    report = collect_by_key(
        collect_creators(
            spark, odd_dir, f"{tmp_path}/out", roster_dir=f"{tmp_path}/lists"
        ),
        "channel_id",
    )

    outcomes = {
        channel_id: (row["niche"], row["status"]) for channel_id, row in report.items()
    }
    assert outcomes == {
        known_id: ("finance", "collected"),
        "UCgone": ("finance", "failed"),
    }
    assert [
        row["reason"] for row in read_json_lines(tmp_path / "out" / "skipped_files")
    ] == ["not UTF-8 text"]


def test_empty_roster_writes_no_output(spark, empty_dir, tmp_path):
    assert collect_creators(spark, empty_dir, str(tmp_path)).isEmpty()
    assert list(tmp_path.iterdir()) == []


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_df = upsert_channel_stats(spark, odd_dir, f"{tmp_path}/first")
    shutil.copytree(
        f"{odd_dir}/api_responses.parquet", tmp_path / "first" / "api_responses.parquet"
    )

    second_df = upsert_channel_stats(spark, f"{tmp_path}/first", f"{tmp_path}/second")

    assert {row["action"] for row in collect_rows(first_df)} == {
        "inserted",
        "updated",
        "kept",
    }
    assert {row["action"] for row in collect_rows(second_df)} == {"kept"}
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))


def test_upsert_rejects_overwriting_input_table(spark, odd_dir):
    with pytest.raises(ValueError, match="another output_dir"):
        upsert_channel_stats(spark, odd_dir, f"file://{odd_dir}/")
