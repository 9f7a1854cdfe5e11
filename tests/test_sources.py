"""Tests for roster files, API responses and CSV exports. The malformed lines and response bodies are synthetic."""

import itertools
import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scoutline.functions.parsing import parse_number, parse_time
from scoutline.schemas import CHANNELS
from scoutline.sources import csv_tables, responses, responses_sql, rosters, rosters_sql
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    read_json_lines,
    make_response,
    collect_rows,
    run_sql,
    write_tables,
)


def test_numbers_are_parsed_strictly(spark):
    expected = {" 12 ": 12.0, "7400.5": 7400.5, "1e3": 1000.0, "-.5": -0.5}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1.2M", "12,300", "5d", "0x10", ""]
    )
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(input_df.select("text", parse_number(col("text"))).collect()) == expected
    )


def test_timestamps_are_parsed_strictly_as_utc(spark):
    noon = datetime(2020, 1, 2, 12, tzinfo=UTC)
    expected = dict.fromkeys(
        ["2020-01-02T12:00:00Z", "2020-01-02T12:00:00", "2020-01-02 14:00:00+02:00"],
        noon,
    )
    expected |= dict.fromkeys(
        ["2020-01-02T12:00Z", "2020-01-02T12:00", "2020-01-02T14:00+02:00"], noon
    )
    expected["2020-01-02T12:00:00.12345Z"] = noon.replace(microsecond=123_450)
    expected |= dict.fromkeys(["2019", "2021-02-30T08:00:00Z", "31/07/2018", "now", ""])
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    parsed = collect_rows(input_df.withColumn("time", parse_time(col("text"))))
    assert {row["text"]: row["time"] for row in parsed} == expected


# Rosters


def test_scan_reports_each_skipped_file(spark, odd_dir, tmp_path):
    rosters.roster_scan(spark, odd_dir, str(tmp_path))
    assert {
        row["file_path"]: row["reason"]
        for row in read_json_lines(tmp_path / "skipped_files")
    } == {
        "b/overlong.csv": "a line has more fields than the header",
        "c/headless.csv": "no header in line 1",
    }


def test_scan_is_unchanged_when_files_span_multiple_blocks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(rosters, "LINES_PER_BLOCK", 3)
    assert_same_rows(
        rosters.roster_scan(spark, odd_dir), run_sql(rosters_sql.ROSTER_SCAN, odd_dir)
    )


def test_all_channels_are_listed_without_niche_filter(spark, odd_dir):
    all_channels = run_sql(rosters_sql.ROSTER_CATALOG, odd_dir).select(
        ["channel_id", "source_file"]
    )
    assert_same_rows(
        rosters.roster_ids_by_niche(spark, odd_dir, niche=None), all_channels
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, set_conf):
    lines = [
        "channelId,title\r",
        *(f"UC{i},é {i}" if i % 7 else "" for i in range(1, 300)),
    ]
    (tmp_path / "a b+c").mkdir()
    (tmp_path / "a b+c" / "Finance.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "notes.txt").write_text("not a roster")
    set_conf("spark.sql.files.maxPartitionBytes", "500")

    records = collect_rows(rosters.read_roster_records(spark, str(tmp_path))[0])

    assert sorted((record["line_no"], record["line"]) for record in records) == list(
        enumerate(lines, 1)
    )
    assert all(record["file_path"].endswith("/a b+c/Finance.csv") for record in records)


def test_quoted_newlines_are_parsed_and_unreadable_files_are_reported(
    spark, tmp_path, set_conf
):
    files = {
        "good one": 'channelId,title,country\r\nUC1,"two\r\n\r\n""lines""","U\nS"\r\nUC2,5" disk,DE\r\nUC3,"a\nb",FR',
        "open": 'channelId,title\nUC4,fine\nUC5,"never closed\nUC6,x\n',
        "long": 'channelId,title\nUC7,"' + "line\n" * 20 + '"\n',
        "stray": 'channelId,title,country\nUC8,5"\nUC9,7"\n',
        "empty one": "",
        "blank": "\n \n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    set_conf("spark.sql.files.maxPartitionBytes", "30")

    records_df, layouts_df = rosters.read_roster_records(spark, str(tmp_path))

    entries = (
        rosters.parse_lines(records_df, layouts_df)
        .select("line_no", "channel_id", "title", "country")
        .collect()
    )
    expected = [
        (2, "UC1", 'two\r\n\r\n"lines"', "U\nS"),
        (6, "UC2", '5" disk', "DE"),
        (7, "UC3", "a\nb", "FR"),
    ]
    expected += [
        (2, "UC7", "line\n" * 20, None),
        (2, "UC8", '5"', None),
        (3, "UC9", '7"', None),
    ]
    assert sorted(entries) == sorted(expected)
    assert sorted(
        (row.file_path.rpartition("/")[2], row.reason) for row in layouts_df.collect()
    ) == [
        ("blank.csv", "no lines"),
        ("empty one.csv", "no lines"),
        ("good one.csv", None),
        ("long.csv", None),
        ("open.csv", "unbalanced quotes"),
        ("stray.csv", None),
    ]


# API responses


def test_latest_valid_response_is_selected_with_defaults_applied(spark, tmp_path):
    raw_responses = [
        make_response(1, "channels", "UC1", [{"snippet": {"title": "Older"}}], hours=1),
        make_response(
            2, "channels", "UC1", [{"snippet": {"description": "😀" * 501}}], hours=1
        ),
        make_response(
            3,
            "channels",
            "UC1",
            [{"snippet": {"title": "Bad"}, "statistics": {"viewCount": "12.7"}}],
            hours=2,
        ),
        make_response(
            4,
            "channels",
            "UC1",
            '{"items": [{"snippet": {"title": "Cut off"}}]',
            hours=3,
        ),
    ]
    data_dir = write_tables(tmp_path, api_responses=raw_responses)

    (batch_row,) = collect_rows(responses.flatten_channels(spark, data_dir))
    (online_row,) = collect_rows(responses.flatten_channels_online(spark, data_dir))

    assert list(batch_row.values()) == [
        "UC1",
        "",
        "😀" * 500,
        "",
        "Unknown",
        None,
        0,
        0,
        0,
        False,
        "",
        timestamp_at(1),
    ]
    assert (online_row["title"], online_row["thumbnail"]) == ("Older", "")


def test_unexpected_json_field_types_are_tolerated(spark, tmp_path):
    bodies = [
        {"items": "none"},
        {
            "items": [{"id": "v1", "snippet": {"title": "Kept", "tags": 5}}],
            "extra": [{}],
        },
    ]
    raw_responses = [
        make_response(response_id, "videos", "UC1", body)
        for response_id, body in enumerate(bodies)
    ]
    (video,) = collect_rows(
        responses.flatten_videos(
            spark, write_tables(tmp_path, api_responses=raw_responses)
        )
    )
    assert (video["title"], video["tags"]) == ("Kept", [])


def test_json_with_trailing_text_is_unreadable_for_every_endpoint(spark, tmp_path):
    endpoints = ["channels", "playlist_items", "search", "videos"]
    suffixes = [',"x":1', ",{}", "]}", '],"x":[1', ',{"body_seal":0}]}', " x"]
    raw_responses = [
        make_response(response_id, endpoint, "UC1", '{"items":[{"id":"v1"}]}' + suffix)
        for response_id, (endpoint, suffix) in enumerate(
            itertools.product(endpoints, suffixes)
        )
    ]
    data_dir = write_tables(tmp_path, api_responses=raw_responses)
    audit = sorted(responses.response_audit(spark, data_dir).collect())
    assert audit == [
        (endpoint, "unreadable", len(suffixes), len(suffixes), 1)
        for endpoint in endpoints
    ]
    assert responses.flatten_channels(spark, data_dir).isEmpty()


def test_count_overflowing_int64_is_null_rather_than_zero(spark, tmp_path):
    raw_responses = [
        make_response(1, "channels", "UC1", [{"statistics": {"viewCount": "9" * 20}}])
    ]
    channel = responses.flatten_channels(
        spark, write_tables(tmp_path, api_responses=raw_responses)
    ).first()
    assert (channel.total_views, channel.video_count) == (None, 0)


@pytest.mark.parametrize("last_target", ["end", "0"], ids=["self-loop", "longer loop"])
def test_pointer_doubling_avoids_join_skew_when_pages_share_a_target(
    spark, monkeypatch, last_target
):
    rows = [("UU1", str(i), "end", 1) for i in range(2_000)] + [
        ("UU1", "end", last_target, 1)
    ]
    pointers_df = spark.createDataFrame(
        rows, ["playlist_id", "page_token", "target", "items"]
    )
    original_join = type(pointers_df).join
    max_key_counts = []

    def spy_join(left, right, on):
        max_key_counts.extend(
            df.groupBy(on).count().agg(F.max("count")).first()[0]
            for df in (left, right)
        )
        return original_join(left, right, on)

    monkeypatch.setattr(type(pointers_df), "join", spy_join)
    assert responses._double_pointers(pointers_df).count() == (
        0 if last_target == "end" else len(rows)
    )
    assert max(filter(None, max_key_counts)) <= responses.SALTS


def test_audit_quarantines_each_failed_response_once(spark, odd_dir, tmp_path):
    outcomes = collect_rows(responses.response_audit(spark, odd_dir, str(tmp_path)))
    quarantined = collect_by_key(
        spark.read.parquet(f"{tmp_path}/quarantine.parquet"), "response_id"
    )
    raw_responses = collect_by_key(
        spark.read.parquet(f"{odd_dir}/api_responses.parquet").distinct(), "response_id"
    )

    assert len(quarantined) == sum(
        row["responses"] for row in outcomes if row["outcome"] not in ("ok", "empty")
    )
    assert {row["outcome"] for row in quarantined.values()} == {
        "unreadable",
        "error",
        "invalid",
    }
    assert all(
        row["body"] == raw_responses[response_id]["body"]
        for response_id, row in quarantined.items()
    )


@pytest.mark.parametrize(
    "max_long_playlists", [0, 100], ids=["all by joins", "long ones by joins"]
)
def test_join_based_playlist_traversal_matches_reference_sql(
    spark, odd_dir, monkeypatch, max_long_playlists
):
    monkeypatch.setattr(responses, "MAX_GATHERED_PAGES", 5)
    monkeypatch.setattr(responses, "MAX_LONG_PLAYLISTS", max_long_playlists)
    assert_same_rows(
        responses.playlist_entries(spark, odd_dir),
        run_sql(responses_sql.PLAYLIST_ENTRIES, odd_dir),
    )
    assert_same_rows(
        responses.resolve_uploads(spark, odd_dir),
        run_sql(responses_sql.RESOLVE_UPLOADS, odd_dir),
    )


@pytest.mark.parametrize(
    "pages", [300, responses.MAX_GATHERED_PAGES + 24], ids=["in one row", "by joins"]
)
def test_long_cyclic_page_chain_is_traversed_once(spark, tmp_path, pages):
    rng = random.Random(1)
    tokens = ["", *map(str, rng.sample(range(10_000), pages - 1))]
    raw_responses, entries = [
        make_response(-1, "playlist_items", "UU1", [{}], page_token="unreached")
    ], []
    for page_no, (token, next_token) in enumerate(
        zip(tokens, [*tokens[1:], tokens[100]]), 1
    ):
        video_ids = [f"v{rng.randrange(50)}" for _ in range(rng.randrange(3))]
        body = {
            "items": [{"contentDetails": {"videoId": video}} for video in video_ids],
            "nextPageToken": next_token,
        }
        raw_responses.append(
            make_response(page_no, "playlist_items", "UU1", body, page_token=token)
        )
        entries += [(page_no, video) for video in video_ids]

    responses_df = spark.read.parquet(
        f"{write_tables(tmp_path, api_responses=raw_responses)}/api_responses.parquet"
    )
    expected = [("UU1", position, *entry) for position, entry in enumerate(entries, 1)]
    assert sorted(responses.traverse_playlists(responses_df).collect()) == expected
    assert (
        sorted(responses.traverse_playlists(responses_df, last_position=30).collect())
        == expected[:30]
    )


def test_resolve_uploads_stops_traversal_at_per_channel_limit(
    spark, tmp_path, leftovers
):
    raw_responses = [
        make_response(
            -1,
            "channels",
            "UC1",
            [{"contentDetails": {"relatedPlaylists": {"uploads": "UU1"}}}],
        ),
        make_response(-2, "videos", "UC1", [{"id": f"v{i}"} for i in range(9)]),
    ]
    for i in range(responses.MAX_GATHERED_PAGES + 1):
        body = {
            "items": [{"contentDetails": {"videoId": f"v{i}"}}],
            "nextPageToken": str(i + 1),
        }
        raw_responses.append(
            make_response(i, "playlist_items", "UU1", body, page_token=str(i or ""))
        )

    uploads_df = responses.resolve_uploads(
        spark, write_tables(tmp_path, api_responses=raw_responses), per_channel=3
    )

    assert dict(uploads_df.select("position", "video_id").collect()) == {
        1: "v0",
        2: "v1",
        3: "v2",
    }
    assert sum(path.name.startswith("reached-pages") for path in leftovers()) == 2


# CSV


def test_csv_round_trip_preserves_arbitrary_text_and_is_idempotent(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        *"\",\\\n\r\t #'a",
        "\0",
        "\ufeff",
        "\u2028",
        "😀",
        "null",
        '\\"',
        "\r\n",
    ]
    texts = [
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randrange(1, 6))) for _ in range(1_500)),
        "x" * 200_000,
    ]
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
        for year in (1901, 1969, 2025, 9999)
    ]
    videos = [
        {
            "video_id": text,
            "title": text,
            "tags": [text, ""],
            "view_count": 2**63 - 1,
            "published_at": rng.choice(timestamps),
        }
        for text in texts
    ]
    channels = [
        {"channel_id": str(i), "description": text, "niche": text}
        for i, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path / "data", videos=videos, channels=channels)

    csv_tables.raw_csv_round_trip(spark, data_dir, f"{tmp_path}/out")
    videos_df = csv_tables.raw_csv_round_trip(spark, data_dir, f"{tmp_path}/out")

    channels_df = (
        spark.read.schema(CHANNELS)
        .options(**csv_tables.READ_OPTIONS)
        .csv(f"{tmp_path}/out/channels.csv")
    )
    assert_same_rows(videos_df, run_sql("FROM videos", data_dir))
    assert_same_rows(channels_df, run_sql("FROM channels", data_dir))


def test_csv_import_maps_columns_by_name_and_does_not_overwrite_table(spark, tmp_path):
    tags = json.dumps(["a", "b"]).replace('"', "'")
    (tmp_path / "videos.csv").write_text(
        "like_count,video_id,extra,view_count,published_at,tags,title\n"
        f'7400.0,v1,x,9007199254740993,2025-11-01T00:00:00Z,"{tags}","two\n""lines"""\n'
        "NaN,v2,x,many,yesterday,,NA\n"
    )

    imported_df = csv_tables.import_csv_table(
        spark, f"{tmp_path}/data", "videos", f"{tmp_path}/videos.csv"
    )
    videos = collect_by_key(imported_df, "video_id")

    columns = [
        "like_count",
        "view_count",
        "published_at",
        "tags",
        "title",
        "channel_id",
    ]
    assert [videos["v1"][name] for name in columns] == [
        7400,
        2**53 + 1,
        timestamp_at(0),
        ["a", "b"],
        'two\n"lines"',
        None,
    ]
    assert [videos["v2"][name] for name in columns] == [
        None,
        None,
        None,
        None,
        "NA",
        None,
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        csv_tables.import_csv_table(
            spark, f"{tmp_path}/data", "videos", f"{tmp_path}/videos.csv"
        )
