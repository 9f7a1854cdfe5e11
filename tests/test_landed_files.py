"""Tests for streaming ingestion of raw JSON files. The malformed files and lines are synthetic."""

import json
import random
import time
from functools import partial

import pytest

from scoutline.plans.collection_sql import FEATURES_OF_COLLECTED_CREATORS
from scoutline.sources.responses_sql import FLATTEN_VIDEOS, RESPONSE_AUDIT
from scoutline.streaming import features, feeds
from scoutline.streaming.landing import read_quarantined_records
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_response,
    run_sql,
    write_rows,
    write_tables,
)

TRUNCATED_LINE = (
    '{"response_id": 9000, "endpoint": "videos", "request_key": "UC1", "body": "{\\"it'
)
MALFORMED_LINES = [
    TRUNCATED_LINE,
    "not JSON",
    '{"response_id": "x"}',
    '{"endpoint":"videos"}',
]


def write_landing_file(path, records: list[dict | str]) -> None:
    path.parent.mkdir(exist_ok=True)
    to_json = partial(
        json.dumps, default=lambda timestamp: timestamp.isoformat(), ensure_ascii=False
    )
    path.write_text(
        "\n".join(
            record if isinstance(record, str) else to_json(record) for record in records
        )
    )


def count_failures_by_reason(data_dir: str, condition: str = "true") -> dict[str, int]:
    counts_sql = f"SELECT outcome, sum(responses) AS failed FROM ({RESPONSE_AUDIT}) WHERE {condition} GROUP BY ALL"
    rows = run_sql(counts_sql, data_dir).to_pylist()
    return {
        row["outcome"]: row["failed"]
        for row in rows
        if row["outcome"] not in ("ok", "empty")
    }


def test_ingests_videos_and_quarantines_bad_records(spark, odd_dir, tmp_path):
    rows = generate_edge_case_tables()["api_responses"]
    write_landing_file(
        tmp_path / "landing" / "0.json",
        [*rows[:100], *MALFORMED_LINES[1:], *rows[100:200]],
    )
    write_landing_file(tmp_path / "landing" / "1.json", rows[150:])
    write_landing_file(tmp_path / "landing" / "cut.json", [TRUNCATED_LINE])
    paths = (f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/progress")

    options = {"landed_format": "json", "quarantine_dir": f"{tmp_path}/aside"}
    feeds.ingest_videos(spark, *paths, files_per_batch=2, **options).awaitTermination()

    assert_same_rows(
        feeds.read_current_videos(spark, f"{tmp_path}/table"),
        run_sql(FLATTEN_VIDEOS, odd_dir),
    )
    quarantine_df = read_quarantined_records(spark, f"{tmp_path}/aside")
    expected = count_failures_by_reason(odd_dir, "endpoint = 'videos'") | {
        "damaged": len(MALFORMED_LINES)
    }
    assert dict(quarantine_df.groupBy("reason").count().collect()) == expected
    files = {
        row.record: row.file_path.rpartition("/")[2]
        for row in quarantine_df.filter("reason = 'damaged'").collect()
    }
    assert files == dict.fromkeys(MALFORMED_LINES, "0.json") | {
        TRUNCATED_LINE: "cut.json"
    }


def test_state_is_bounded_and_late_records_are_deduplicated(spark, tmp_path):
    def make_batch_responses(batch: int) -> list[dict]:
        return [
            make_response(
                10 * batch + n, "videos", "UC1", [{"id": "v"}], hours=24 * batch
            )
            for n in range(10)
        ]

    paths = (f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/progress")
    start_query = partial(
        feeds.ingest_videos,
        spark,
        *paths,
        files_per_batch=1,
        remember_for="1 millisecond",
    )
    for batch in range(4):
        write_rows(
            tmp_path / "landing" / f"{batch}.parquet",
            "api_responses",
            make_batch_responses(batch),
        )
        time.sleep(0.01)
    query = start_query()
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [10, 20, 20, 20]

    # Corrupt the later date partitions so that the query fails if deduplication scans them.
    later_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("table/fetched_on=2025-11-0[234]/*.parquet")
    }
    for path in later_files:
        path.write_bytes(b"not Parquet")
    unseen_response = make_response(99, "videos", "UC1", [{"id": "v"}], hours=-9_000)
    write_rows(
        tmp_path / "landing" / "late.parquet",
        "api_responses",
        [*make_batch_responses(0), unseen_response],
    )
    query = start_query()
    query.awaitTermination()
    for path, content in later_files.items():
        path.write_bytes(content)

    assert (
        later_files and query.recentProgress[0].stateOperators[0].numRowsUpdated == 11
    )
    stored_df = feeds.read_stored_observations(spark, f"{tmp_path}/table")
    assert sorted(row.response_id for row in stored_df.collect()) == [*range(40), 99]


def test_streaming_features_match_batch_after_failure_and_replay(
    spark, odd_dir, tmp_path, monkeypatch, stop_at_write
):
    monkeypatch.setattr(feeds, "WHOLE_TABLE_EVERY", 2)
    rows = generate_edge_case_tables()["api_responses"]
    random.Random(8).shuffle(rows)
    paths = (
        f"{tmp_path}/landing",
        f"{odd_dir}/roster_lines.parquet",
        f"{tmp_path}/out",
    )
    start_query = partial(features.maintain_features, spark, *paths, files_per_batch=1)
    for part in range(3):
        write_landing_file(
            tmp_path / "landing" / f"{part}.json",
            [*rows[part::3], MALFORMED_LINES[part]],
        )

    stop_at_write("/features/batch_id=1")
    with pytest.raises(Exception, match="Stopped before"):
        start_query(fact_buckets=3).awaitTermination()
    start_query().awaitTermination()

    expected = run_sql(FEATURES_OF_COLLECTED_CREATORS, odd_dir)
    assert_same_rows(features.read_current_features(spark, f"{tmp_path}/out"), expected)
    quarantine_df = read_quarantined_records(spark, f"{tmp_path}/out/quarantine")
    assert dict(
        quarantine_df.groupBy("reason").count().collect()
    ) == count_failures_by_reason(odd_dir) | {"damaged": 3}


def test_playlist_only_batch_updates_only_affected_creator(spark, tmp_path, leftovers):
    def make_page(
        response_id: int, playlist_id: str, video_ids: str, hours: int
    ) -> dict:
        items = [{"contentDetails": {"videoId": video_id}} for video_id in video_ids]
        return make_response(response_id, "playlist_items", playlist_id, items, hours)

    roster = ["channelId", "UC0", "UC1"]
    lines = [
        {"file_path": "a.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(roster, 1)
    ]
    roster_path = (
        f"{write_tables(tmp_path / 'data', roster_lines=lines)}/roster_lines.parquet"
    )
    first_batch = []
    for n in range(3):
        channel_item = {"contentDetails": {"relatedPlaylists": {"uploads": f"UU{n}"}}}
        first_batch += [
            make_response(3 * n, "channels", f"UC{n}", [channel_item]),
            make_response(
                3 * n + 1, "videos", f"UC{n}", [{"id": video_id} for video_id in "abc"]
            ),
            make_page(3 * n + 2, f"UU{n}", "abc", hours=1),
        ]
    write_landing_file(tmp_path / "landing" / "0.json", first_batch)
    time.sleep(0.01)
    write_landing_file(
        tmp_path / "landing" / "1.json",
        [make_page(20, "UU1", "b", hours=2), make_page(21, "UU1", "ab", hours=0)],
    )

    paths = (f"{tmp_path}/landing", roster_path, f"{tmp_path}/out")
    features.maintain_features(spark, *paths, files_per_batch=1).awaitTermination()

    columns = ["channel_id", "videos_collected"]
    assert spark.read.parquet(f"{tmp_path}/out/features/batch_id=1").select(
        columns
    ).collect() == [("UC1", 1)]
    assert dict(
        features.read_current_features(spark, f"{tmp_path}/out")
        .select(columns)
        .collect()
    ) == {"UC0": 3, "UC1": 1}
    # Only the roster stays persisted across micro-batches.
    assert len(leftovers()) == 1
