"""Streaming jobs match their batch equivalents despite out-of-order input and restarts."""

import random
import shutil
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from scoutline.operators.features_sql import ENGAGEMENT_TOTALS
from scoutline.plans.registration import register_creators
from scoutline.plans.registration_sql import ONBOARDING_FEATURES, REGISTER_CREATORS
from scoutline.plans.serving_sql import CAMPAIGN_SHORTLISTS
from scoutline.sources import id_index, responses
from scoutline.sources.responses_sql import FLATTEN_CHANNELS, VIDEO_OBSERVATIONS
from scoutline.streaming import feeds
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_response,
    collect_rows,
    run_sql,
    write_rows,
    write_tables,
)
from tests.test_registration import assert_each_creator_is_stored_once


def run_stream_with_restart(start_stream, base_dir, table_name):
    """Stream a table's shuffled rows from five files, restarting after the third batch and forcing its replay."""
    rows = generate_edge_case_tables()[table_name]
    random.Random(8).shuffle(rows)
    run = partial(
        start_stream,
        f"{base_dir}/landing",
        f"{base_dir}/table",
        f"{base_dir}/progress",
        files_per_batch=1,
    )

    for part in range(3):
        write_rows(base_dir / "landing" / f"{part}.parquet", table_name, rows[part::5])
    run().awaitTermination()
    # Delete the checkpoint commit to simulate a crash just after the batch was written.
    for commit_file in ("2", ".2.crc"):
        (base_dir / "progress" / "commits" / commit_file).unlink()
    for part in range(3, 5):
        write_rows(base_dir / "landing" / f"{part}.parquet", table_name, rows[part::5])
    resumed_query = run()
    resumed_query.awaitTermination()
    assert [progress.batchId for progress in resumed_query.recentProgress] == [2, 3, 4]


def test_ingest_channels_keeps_latest_valid_response(spark, odd_dir, tmp_path):
    run_stream_with_restart(
        partial(feeds.ingest_channels, spark), tmp_path, "api_responses"
    )
    assert_same_rows(
        feeds.read_current_channel_rows(spark, f"{tmp_path}/table"),
        run_sql(FLATTEN_CHANNELS, odd_dir),
    )


def test_ingest_videos_stores_each_observation_once(
    spark, odd_dir, tmp_path, leftovers
):
    run_stream_with_restart(
        partial(feeds.ingest_videos, spark), tmp_path, "api_responses"
    )
    assert_same_rows(
        feeds.read_stored_observations(spark, f"{tmp_path}/table"),
        run_sql(VIDEO_OBSERVATIONS, odd_dir),
    )
    assert not leftovers()


@pytest.mark.parametrize("whole_table_every", [2, 3])
def test_engagement_totals_count_each_video_once(
    spark, odd_dir, tmp_path, monkeypatch, whole_table_every
):
    monkeypatch.setattr(feeds, "WHOLE_TABLE_EVERY", whole_table_every)
    run_stream_with_restart(partial(feeds.track_engagement, spark), tmp_path, "videos")
    assert_same_rows(
        feeds.read_current_channel_rows(spark, f"{tmp_path}/table"),
        run_sql(ENGAGEMENT_TOTALS, odd_dir),
    )


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        feeds.read_current_channel_rows(spark, str(tmp_path))
    for batch_id in range(2):
        updates_df = spark.createDataFrame([("UC1", batch_id)], ["channel_id", "value"])
        feeds.upsert_channel_rows(updates_df, batch_id, str(tmp_path))
    (tmp_path / "batch_id=1" / "_SUCCESS").unlink()
    assert feeds.read_current_channel_rows(spark, str(tmp_path)).collect() == [
        ("UC1", 0)
    ]


def test_streaming_shortlists_match_batch_recommendations(spark, odd_dir, tmp_path):
    start = partial(
        feeds.maintain_shortlists,
        spark,
        campaigns_path=f"{odd_dir}/campaigns.parquet",
        models_dir=odd_dir,
    )
    run_stream_with_restart(start, tmp_path, "creator_catalog")
    assert_same_rows(
        feeds.read_current_shortlists(spark, f"{tmp_path}/table"),
        run_sql(CAMPAIGN_SHORTLISTS, odd_dir),
    )


def test_shortlists_deduplicate_creators(spark, odd_dir, tmp_path):
    for part in range(2):
        write_rows(
            tmp_path / "landing" / f"{part}.parquet",
            "creator_catalog",
            generate_edge_case_tables()["creator_catalog"] * 2,
        )
    stream_dirs = (f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/progress")
    feeds.maintain_shortlists(
        spark, *stream_dirs, f"{odd_dir}/campaigns.parquet", odd_dir, 1
    ).awaitTermination()
    assert_same_rows(
        feeds.read_current_shortlists(spark, f"{tmp_path}/table"),
        run_sql(CAMPAIGN_SHORTLISTS, odd_dir),
    )


def test_shortlists_are_refilled_when_top_creators_score_lower_or_change_niche(
    spark, sample_dir, tmp_path, monkeypatch, leftovers
):
    monkeypatch.setattr(feeds, "WHOLE_TABLE_EVERY", 2)
    table_names = ("campaigns", "model_nodes", "model_codes", "creator_catalog")
    tables = {
        name: run_sql(f"FROM {name}", sample_dir).to_pylist() for name in table_names
    }
    catalog = {row["channel_id"]: row for row in tables["creator_catalog"]}
    initial_rows = run_sql(CAMPAIGN_SHORTLISTS, sample_dir).to_pylist()
    rank_1_ids, rank_2_ids = (
        {row["channel_id"] for row in initial_rows if row["rank"] == rank}
        for rank in (1, 2)
    )
    zeroed_features = dict.fromkeys(
        ["posts_per_week", "subscriber_view_ratio", "view_consistency"], 0.0
    )
    batches = [
        tables["creator_catalog"],
        [catalog[channel_id] | zeroed_features for channel_id in rank_1_ids],
        [catalog[channel_id] | {"niche": "another"} for channel_id in rank_2_ids],
    ]

    stream_dirs = (f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/progress")
    for batch_id, rows in enumerate(batches):
        write_rows(
            tmp_path / "landing" / f"{batch_id}.parquet", "creator_catalog", rows
        )
        feeds.maintain_shortlists(
            spark, *stream_dirs, f"{sample_dir}/campaigns.parquet", sample_dir
        ).awaitTermination()

        catalog |= {row["channel_id"]: row for row in rows}
        data_dir = write_tables(
            tmp_path / f"after {batch_id}",
            **tables | {"creator_catalog": list(catalog.values())},
        )
        shortlists_df = feeds.read_current_shortlists(spark, f"{tmp_path}/table")
        assert_same_rows(shortlists_df, run_sql(CAMPAIGN_SHORTLISTS, data_dir))

    assert {row.channel_id for row in shortlists_df.collect()} - {
        row["channel_id"] for row in initial_rows
    }
    assert not leftovers()


def test_run_uses_rocksdb_state_and_deletes_only_its_own_superseded_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "WHOLE_TABLE_EVERY", 2)
    stream_dirs = (f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/progress")
    for parts in (range(1), range(1, 6)):
        for part in parts:
            write_rows(
                tmp_path / "landing" / f"{part}.parquet",
                "videos",
                generate_edge_case_tables()["videos"][part::6],
            )
        query = feeds.track_engagement(
            spark, *stream_dirs, files_per_batch=1, retained_batches=1
        )
        query.awaitTermination()

    assert "rocksdb" in query.lastProgress.json
    assert all(spark.conf.get(key, None) is None for key in feeds.STREAM_SETTINGS)
    assert sorted(path.name for path in (tmp_path / "table").iterdir()) == [
        f"batch_id={n}" for n in (0, 3, 4, 5)
    ]
    assert_same_rows(
        feeds.read_current_channel_rows(spark, f"{tmp_path}/table"),
        run_sql(ENGAGEMENT_TOTALS, odd_dir),
    )


def test_registration_recovers_from_failure_and_rejects_duplicates(
    spark, odd_dir, tmp_path, stop_at_write, leftovers
):
    tables_dir = str(shutil.copytree(odd_dir, tmp_path / "tables"))
    requests = sorted(
        generate_edge_case_tables()["registrations"],
        key=lambda row: (row["requested_at"], row["request_id"]),
    )
    stream_dirs = (f"{tmp_path}/landing", tables_dir, f"{tmp_path}/progress")
    run = partial(
        feeds.register_arrivals,
        spark,
        *stream_dirs,
        f"{odd_dir}/api_responses.parquet",
        odd_dir,
    )

    write_rows(tmp_path / "landing" / "early.parquet", "registrations", requests[:25])
    stop_at_write("/creator_catalog.parquet")
    with pytest.raises(StreamingQueryException, match="Stopped before"):
        run().awaitTermination()
    write_rows(tmp_path / "landing" / "late.parquet", "registrations", requests[15:])
    run().awaitTermination()

    expected_sql = f"""
        SELECT channel_id, request_id, niche, title, videos_added, avg_engagement_rate, size_band, match_score,
               predicted_band
        FROM ({REGISTER_CREATORS}) JOIN ({ONBOARDING_FEATURES}) USING (channel_id) WHERE status = 'registered'"""
    assert_same_rows(
        feeds.read_registered_creators(spark, tables_dir),
        run_sql(expected_sql, odd_dir),
    )
    assert_each_creator_is_stored_once(spark, tables_dir, odd_dir)
    assert not leftovers()


def test_registration_batch_prunes_id_index_partitions(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(id_index, "IDS_PER_PARTITION", 20)
    existing_rows = [{"channel_id": f"UC{n}"} for n in range(200)]
    api_rows = [
        make_response(n, "channels", f"UC{n}", [{"snippet": {"title": "Creator"}}])
        for n in (7, 150, 500, 501)
    ]
    tables = {
        "channels": existing_rows[:100],
        "creator_catalog": existing_rows[50:],
        "api_responses": api_rows,
    }
    tables_dir = write_tables(tmp_path / "tables", **tables)
    stream_dirs = (
        f"{tmp_path}/landing",
        tables_dir,
        f"{tmp_path}/progress",
        f"{tables_dir}/api_responses.parquet",
    )

    def register_batch(batch_id: int, channel_ids: list[str]) -> list[str]:
        defaults = {"niche": "tech", "requested_at": timestamp_at(0)}
        requests = [
            defaults | {"request_id": n, "channel_input": channel_id}
            for n, channel_id in enumerate(channel_ids, 9 * batch_id)
        ]
        write_rows(
            tmp_path / "landing" / f"{batch_id}.parquet", "registrations", requests
        )
        feeds.register_arrivals(spark, *stream_dirs, odd_dir).awaitTermination()
        return sorted(
            row.channel_id
            for row in spark.read.parquet(
                f"{tables_dir}/registration_log.parquet"
            ).collect()
        )

    assert register_batch(0, ["UC7", "UC500"]) == ["UC500"]

    # Corrupt all other partitions and both indexed tables in place, so that reading any of them fails the stream.
    requested_ids = ["UC150", "UC500", "UC501"]
    index_dir = tmp_path / "tables" / id_index.INDEX
    buckets = (
        spark.createDataFrame([(key,) for key in requested_ids], ["id"])
        .selectExpr("pmod(xxhash64(id), 13)")
        .collect()
    )
    other_dirs = [
        folder
        for folder in index_dir.glob("id_bucket=*")
        if (int(folder.name.partition("=")[2]),) not in buckets
    ]
    assert len(other_dirs) >= 10
    for folder in [
        *other_dirs,
        *(
            tmp_path / "tables" / f"{table}.parquet"
            for table in id_index.INDEXED_TABLES
        ),
    ]:
        for path in folder.glob("*.parquet"):
            path.write_bytes(bytes(path.stat().st_size))

    assert register_batch(1, requested_ids) == ["UC500", "UC501"]


def test_id_index_is_invalidated_by_external_write(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, channels=[{"channel_id": "UC1"}], creator_catalog=[]
    )
    assert id_index.IdIndex.open(spark, tables_dir) is None
    assert id_index.IdIndex.build(spark, tables_dir) == id_index.IdIndex.open(
        spark, tables_dir
    )

    write_rows(
        f"{tables_dir}/channels.parquet/more.parquet",
        "channels",
        [{"channel_id": "UC2"}],
    )
    assert id_index.IdIndex.open(spark, tables_dir) is None


def test_responses_partitioned_by_key_register_same_creators(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(responses, "KEY_BUCKETS", 5)
    run_stream_with_restart(
        partial(feeds.file_responses_by_key, spark), tmp_path, "api_responses"
    )
    results_df = register_creators(spark, odd_dir, responses_path=f"{tmp_path}/table")
    assert_same_rows(results_df, run_sql(REGISTER_CREATORS, odd_dir))


def test_registration_batch_prunes_response_partitions(spark, odd_dir, tmp_path):
    video = {
        "id": "v",
        "snippet": {"title": "First", "publishedAt": "2025-01-01T00:00:00Z"},
    }
    api_rows = []
    for n in range(6):
        api_rows += [
            make_response(
                3 * n, "search", f"handle{n}", [{"snippet": {"channelId": f"UC{n}"}}]
            ),
            make_response(
                3 * n + 1,
                "channels",
                f"UC{n}",
                [{"snippet": {"title": f"Creator {n}"}}],
            ),
            make_response(3 * n + 2, "videos", f"UC{n}", [video]),
        ]
    write_rows(tmp_path / "landed" / "0.parquet", "api_responses", api_rows)
    responses_dir = tmp_path / "filed"
    feeds.file_responses_by_key(
        spark, f"{tmp_path}/landed", str(responses_dir), f"{tmp_path}/filing"
    ).awaitTermination()

    # Corrupt the other keys' files, so that reading any of them fails the stream.
    other_keys_df = spark.read.parquet(str(responses_dir)).filter(
        ~col("request_key").isin("handle2", "UC2")
    )
    for endpoint, bucket in other_keys_df.select("endpoint", "key_bucket").collect():
        (path,) = (
            responses_dir / f"endpoint={endpoint}" / f"key_bucket={bucket}"
        ).glob("*.parquet")
        path.write_bytes(b"not Parquet")

    request = {
        "request_id": 1,
        "channel_input": "@handle2",
        "niche": "tech",
        "requested_at": timestamp_at(1),
    }
    write_rows(tmp_path / "landing" / "0.parquet", "registrations", [request])
    stream_dirs = (f"{tmp_path}/landing", f"{tmp_path}/tables", f"{tmp_path}/progress")
    feeds.register_arrivals(
        spark, *stream_dirs, str(responses_dir), odd_dir
    ).awaitTermination()
    (creator,) = collect_rows(
        feeds.read_registered_creators(spark, f"{tmp_path}/tables")
    )
    assert (creator["channel_id"], creator["title"], creator["videos_added"]) == (
        "UC2",
        "Creator 2",
        1,
    )


def test_responses_for_skewed_key_are_written_by_multiple_tasks(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    for part in range(4):
        api_rows = [
            make_response(500 * part + n, "channels", "UC1", [], hours=n)
            for n in range(500)
        ]
        write_rows(tmp_path / "landing" / f"{part}.parquet", "api_responses", api_rows)
    stream_dirs = (f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/progress")
    feeds.file_responses_by_key(spark, *stream_dirs).awaitTermination()
    partitioned_df = spark.read.parquet(f"{tmp_path}/table")
    assert partitioned_df.count() == 2_000 and len(partitioned_df.inputFiles()) > 1
