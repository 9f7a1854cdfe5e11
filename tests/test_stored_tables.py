"""Tables stored in buckets, figures taken while writing, and the refresh of the stored tables."""

import re
import shutil

import pytest
from pyspark.sql import DataFrameReader

from scoutline.operators import features, profiling
from scoutline.operators.features_sql import BUILD_CREATOR_FEATURES
from scoutline.plans.collection_sql import UPSERT_CHANNEL_STATS
from scoutline.plans.refresh import recollect_and_rerank
from scoutline.plans.refresh_sql import REFRESHED_VIDEOS, SHORTLIST_CHANGES
from scoutline.sources import bucketed_tables
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    read_json_lines,
    collect_rows,
    run_sql,
    write_tables,
)


def test_features_of_bucketed_tables_need_no_exchange(
    spark, odd_dir, tmp_path, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    store_dir = f"{tmp_path}/it's a store"
    features.bucketed_creator_features(
        spark, odd_dir, f"{tmp_path}/out", store_dir, buckets=3
    )

    catalog = features.build_catalog_from_store(spark, store_dir)

    catalog.explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and len(re.findall("SelectedBucketsCount: 3 out of 3", plan)) == 2
    )
    assert_same_rows(catalog, run_sql(BUILD_CREATOR_FEATURES, odd_dir))
    assert not spark.catalog.listTables(pattern="scoutline_*")


def test_appends_keep_the_buckets_and_a_crowded_channel_stays_spread(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(features, "CROWDED_ROWS", 20)
    tables = generate_edge_case_tables()
    store_dir = f"{tmp_path}/store"
    first = write_tables(
        tmp_path / "first",
        channels=tables["channels"][:6],
        videos=tables["videos"][:150],
    )
    later = write_tables(
        tmp_path / "later",
        channels=tables["channels"][6:],
        videos=tables["videos"][150:],
    )
    features.bucketed_creator_features(spark, first, f"{tmp_path}/out", store_dir)

    bucketed_tables.append_channels(
        spark.read.parquet(f"{later}/channels.parquet"), store_dir
    )
    bucketed_tables.append_videos(
        spark.read.parquet(f"{later}/videos.parquet"), store_dir
    )

    catalog = features.bucketed_creator_features(
        spark, "no longer read", f"{tmp_path}/out", store_dir
    )
    assert_same_rows(catalog, run_sql(BUILD_CREATOR_FEATURES, odd_dir))
    channels, videos, spread_videos = bucketed_tables.read_store(spark, store_dir)
    assert {row.channel_id for row in spread_videos.collect()} == {"UC0", None}
    assert_same_rows(videos.union(spread_videos), run_sql("FROM videos", odd_dir))
    with pytest.raises(FileExistsError):
        bucketed_tables.create_store(channels, videos, channels, store_dir, 2)


def test_repacking_sets_apart_a_channel_that_appends_have_crowded(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(features, "CROWDED_ROWS", 20)
    tables = generate_edge_case_tables()
    grown = f"{tmp_path}/grown"
    repacked = tmp_path / "repacked"
    first = write_tables(
        tmp_path / "first", channels=tables["channels"], videos=tables["videos"][:15]
    )
    later = write_tables(tmp_path / "later", videos=tables["videos"][15:])
    features.bucketed_creator_features(
        spark, first, f"{tmp_path}/out", grown, buckets=2
    )
    bucketed_tables.append_videos(spark.read.parquet(f"{later}/videos.parquet"), grown)
    assert bucketed_tables.read_skewed_channels(spark, grown).isEmpty()

    features.compact_store(spark, grown, str(repacked), buckets=3)

    assert bucketed_tables.read_skewed_channels(spark, str(repacked)).collect() == [
        ("UC0",)
    ]
    assert [
        len(list(repacked.glob(f"{table}/*.parquet")))
        for table in ("channels", "videos")
    ] == [3, 3]
    assert_same_rows(
        features.build_catalog_from_store(spark, str(repacked)),
        run_sql(BUILD_CREATOR_FEATURES, odd_dir),
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_the_feature_job_reports_like_the_queries_without_a_second_scan(
    spark, tmp_path, monkeypatch, request, tables
):
    read, paths_read = DataFrameReader.parquet, []

    def watched_read(reader, *paths):
        paths_read.extend(path.rpartition("/")[2] for path in paths)
        return read(reader, *paths)

    with monkeypatch.context() as watching:
        watching.setattr(DataFrameReader, "parquet", watched_read)
        features.build_creator_features(
            spark, request.getfixturevalue(tables), str(tmp_path)
        )

    # The last is the table that the job returns.
    assert paths_read == [
        "channels.parquet",
        "videos.parquet",
        "creator_catalog.parquet",
    ]
    for query in (profiling.feature_summary, profiling.value_distributions):
        reported, queried = read_json_lines(tmp_path / query.__name__), collect_rows(
            query(spark, str(tmp_path))
        )
        assert sorted(reported, key=str) == [
            pytest.approx(row) for row in sorted(queried, key=str)
        ]


def test_a_stopped_refresh_can_be_repeated_and_a_second_one_changes_nothing(
    spark, odd_dir, tmp_path, stop_at_write, monkeypatch
):
    monkeypatch.setattr(features, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(features, "CROWDED_ROWS", 20)
    first = f"{tmp_path}/first"
    second = f"{tmp_path}/second"
    stop_at_write("/videos.parquet")
    with pytest.raises(InterruptedError):
        recollect_and_rerank(spark, odd_dir, first)

    assert_same_rows(
        recollect_and_rerank(spark, odd_dir, first), run_sql(SHORTLIST_CHANGES, odd_dir)
    )
    written = {
        "channels": run_sql(UPSERT_CHANNEL_STATS, odd_dir).drop_columns("action"),
        "videos": run_sql(REFRESHED_VIDEOS, odd_dir),
        "creator_catalog": run_sql(BUILD_CREATOR_FEATURES, first),
    }
    monkeypatch.undo()
    for table in ("api_responses", "campaigns"):
        shutil.copytree(f"{odd_dir}/{table}.parquet", f"{first}/{table}.parquet")

    changes = recollect_and_rerank(spark, first, second, models_dir=odd_dir)

    assert {row.change for row in changes.collect()} == {"same"}
    for folder in (first, second):
        for table, rows in written.items():
            assert_same_rows(spark.read.parquet(f"{folder}/{table}.parquet"), rows)


def test_a_refresh_never_overwrites_the_tables_that_it_reads(spark, odd_dir):
    with pytest.raises(ValueError, match="another output_dir"):
        recollect_and_rerank(spark, odd_dir, f"file://{odd_dir}/")
