"""Tests for parallel reads of CSV files with multiline quoted fields. The malformed files are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, transform

from scoutline.functions import large_groups
from scoutline.operators import scoring
from scoutline.plans.collection import collect_creators
from scoutline.sources import csv_records, csv_tables, rosters
from scoutline.sources.csv_records import (
    CsvError,
    read_csv_columns,
    read_records,
    split_fields,
    unquote,
)
from tests.support import collect_by_key, read_json_lines, make_response, write_tables
from tests.test_worked_examples import NODES, make_stump


def write_files(directory, **files: str | bytes) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / f"{name}.csv").write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


def reference_parse_csv(text: str) -> list[tuple[int, list[str]]] | None:
    """Return (starting line number, fields) for each record, or None if a quoted field is unterminated."""
    reader = csv.reader(io.StringIO(f"{text}\nend\n", newline="\n"))
    records = []
    lines_read = 0
    for fields in reader:
        records.append((lines_read + 1, fields))
        lines_read = reader.line_num
    return (
        [record for record in records[:-1] if record[1]]
        if records[-1][1] == ["end"]
        else None
    )


@pytest.mark.parametrize(
    "broadcast_rows",
    [0, large_groups.BROADCAST_ROWS],
    ids=["many blocks", "few blocks"],
)
def test_parser_matches_python_csv_on_random_files(
    spark, tmp_path, set_conf, monkeypatch, broadcast_rows
):
    rng = random.Random(broadcast_rows)
    tokens = ['"', '"', '""', ",", ",", ',"', '",', "\n", "\n", "\r\n", "a", "é ", "😀"]
    files = {
        f"f{i}": "".join(rng.choices(tokens, k=rng.randrange(120))) for i in range(60)
    }
    set_conf("spark.sql.files.maxPartitionBytes", "150")
    set_conf("spark.sql.files.openCostInBytes", "0")
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 4)
    monkeypatch.setattr(large_groups, "BROADCAST_ROWS", broadcast_rows)

    records_df, files_df = read_records(spark, write_files(tmp_path, **files))

    actual = {
        row.file_path: None if row.is_unclosed else [] for row in files_df.collect()
    }
    records_df = records_df.filter(~col("line").isin("", "\r")).orderBy("line_no")
    for row in records_df.withColumn(
        "fields", transform(split_fields(col("line")), unquote)
    ).collect():
        actual[row.file_path].append((row.line_no, row.fields))
    assert actual == {
        f"file:{tmp_path}/{name}.csv": reference_parse_csv(text)
        for name, text in files.items()
    }
    assert 10 < sum(records is None for records in actual.values()) < 50


def test_large_file_is_split_across_partitions(spark, tmp_path, set_conf):
    rows = [
        (f"UC{i}", f'line one, {i}\n"UC0","not a record"\n' * (i % 4))
        for i in range(3_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("channel_id", "title"), *rows])
    set_conf("spark.sql.files.maxPartitionBytes", "40k")

    csv_dir = write_files(tmp_path, large=buffer.getvalue())
    df = read_csv_columns(spark, csv_dir, ["channel_id", "title"])

    assert sorted(df.collect()) == sorted(rows)
    assert spark.read.text(csv_dir, lineSep="\n").rdd.getNumPartitions() >= 4


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "first": '﻿"a",b,extra\r\n1,,x\r\n\r\n2\r\n',
        "second": "\nc, a ,a\n3,4,5",
        "empty": "",
        "bare": "a",
    }
    df = read_csv_columns(
        spark, write_files(tmp_path, **files), ["a", "b", "c", "absent"]
    )
    assert df.columns == ["a", "b", "c"]
    assert sorted(df.collect()) == [("1", "", None), ("2", "", None), ("4", None, "3")]


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ('a\n"open\nb\n', "ends inside a quoted"),
        ("a\n1,2\n", "has a record with more"),
        (b"a\n\xff", "isn't UTF"),
    ],
)
def test_malformed_file_raises_error_with_filename(spark, tmp_path, text, fault):
    with pytest.raises(CsvError, match=f"bad.csv {fault}"):
        read_csv_columns(spark, write_files(tmp_path, good="a\n1\n", bad=text), ["a"])


def test_rosters_with_literal_quotes_and_long_fields_preserve_all_channels(
    spark, tmp_path, set_conf
):
    files = {
        "vinyl": 'channelId,title,country\nUC1,Vinyl 12",US\nUC2,Singles 7",DE\nUC3,Tapes,FR\n',
        "long": 'channelId,title,country\nUC4,"'
        + "line\n" * 5_000
        + '",US\nUC5,Short,DE\n',
        "open": 'channelId,title\nUC6,fine\nUC7,"never closed\nUC8,x\n',
    }
    roster_dir = write_files(tmp_path / "lists", **files)
    set_conf("spark.sql.files.maxPartitionBytes", "8k")

    entries_df = rosters.parse_lines(
        *rosters.read_roster_records(spark, roster_dir)
    ).orderBy("channel_id")
    expected = [
        tuple(fields)
        for name in ("vinyl", "long")
        for _, fields in reference_parse_csv(files[name])[1:]
    ]
    assert entries_df.select("channel_id", "title", "country").collect() == expected

    data_dir = write_tables(
        tmp_path / "data", api_responses=[make_response(1, "channels", "UC4", [{}])]
    )
    report = collect_by_key(
        collect_creators(spark, data_dir, f"{tmp_path}/out", roster_dir=roster_dir),
        "channel_id",
    )
    assert (
        sorted(report) == ["UC1", "UC2", "UC3", "UC4", "UC5"]
        and report["UC4"]["status"] == "collected"
    )
    (skipped,) = read_json_lines(tmp_path / "out" / "skipped_files")
    assert (
        skipped["file_path"].endswith("/open.csv")
        and skipped["reason"] == "unbalanced quotes"
    )


# The match score is 0.75 if videos_collected > 5, else 0.25. The ROI band is High if subscriber_view_ratio > 0.3;
# otherwise it is Medium if the country is encoded as 1.
EXPORT_NODES = [
    node for node in NODES if node["class_no"] != 1 or node["model"] == "match"
]
EXPORT_NODES += make_stump("roi", 1, "country", 0.5, 0.0, 1.5)
EXPORT_CODES = [
    {"feature": "country", "category": category, "code": 1} for category in ("NA", "")
]
REVERSED_EXPORT = (
    "roi_band,subscriber_view_ratio,country,video_count,title,channel_id\n"
    '2,0.5,US,9,"Two,\n""lines""",a\n'
    "x,n/a,NA,n/a,Plain,b\n"
    '0,,,6,"c,1,1,1\r\nd",c\n'
)


def test_export_scoring_uses_columns_available_in_each_file(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", model_nodes=EXPORT_NODES, model_codes=EXPORT_CODES
    )
    complete_csv = (
        "channel_id,videos_collected,video_count,country\nd,,9, NA\ne,7,1,NA\n"
    )
    export_dir = write_files(
        tmp_path / "export", reversed=REVERSED_EXPORT, complete=complete_csv
    )

    scored_df = scoring.score_catalog_export(spark, data_dir, export_dir).orderBy(
        "channel_id"
    )

    columns = [
        "channel_id",
        "videos_collected",
        "er_stability",
        "match_score",
        "roi_name",
    ]
    expected = [
        ("a", 9, 0, 0.75, "High"),
        ("b", 0, 0, 0.25, "Medium"),
        ("c", 6, 0, 0.75, "Low"),
    ]
    expected += [("d", 0, 0, 0.25, "Low"), ("e", 7, 0, 0.75, "Medium")]
    assert [tuple(row) for row in scored_df.select(columns).collect()] == [
        pytest.approx(row) for row in expected
    ]


def test_catalog_import_does_not_add_missing_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", model_nodes=EXPORT_NODES, model_codes=EXPORT_CODES
    )
    csv_tables.import_csv_table(
        spark,
        data_dir,
        "creator_catalog",
        write_files(tmp_path / "in", a=REVERSED_EXPORT),
    )

    assert (
        "videos_collected"
        not in spark.read.parquet(f"{data_dir}/creator_catalog.parquet").columns
    )
    inputs_df = scoring.serving_matrix(spark, data_dir).select(
        "channel_id", "videos_collected"
    )
    assert dict(inputs_df.collect()) == {"a": 9, "b": 0, "c": 6}


def test_rejects_export_without_channel_id(spark, tmp_path):
    with pytest.raises(CsvError, match="channel_id"):
        csv_tables.read_catalog_export(
            spark, write_files(tmp_path, anonymous="country\nUS\n")
        )
