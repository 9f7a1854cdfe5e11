"""Import and export the stored tables as CSV files for use with other tools.

Titles and descriptions are free text with commas, quotes and line breaks, which Spark's default CSV
options would corrupt. The options here preserve every value, except that empty strings are read back as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, nullif, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    TimestampType,
)

from scoutline.functions.parsing import parse_number, parse_time
from scoutline.schemas import CHANNELS, CREATOR_CATALOG, FEATURES, VIDEOS
from scoutline.sources.csv_records import CsvError, read_csv_columns
from scoutline.storage import new_results_path

# RFC 4180 quoting. An explicit line separator prevents carriage returns in values from being rewritten. Without
# charToEscapeQuoteEscaping, the parser treats NUL as that escape character and drops it.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {
    **DIALECT,
    "quoteAll": True,
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    # Limit file size, since most readers can't split multiline CSV files.
    "maxRecordsPerFile": 500_000,
}
# Fail fast on a header mismatch or malformed record in files written by these jobs.
READ_OPTIONS = {
    **DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

IMPORTABLE_TABLES = {
    "channels": CHANNELS,
    "videos": VIDEOS,
    "creator_catalog": CREATOR_CATALOG,
}

# DuckDB reference queries for the expected round-trip results. The tests compare job output against them.
VIDEOS_AFTER_CSV_SQL = """
SELECT * REPLACE (
    nullif(video_id, '') AS video_id, nullif(channel_id, '') AS channel_id, nullif(title, '') AS title,
    nullif(description, '') AS description, nullif(category_id, '') AS category_id,
    nullif(duration, '') AS duration, nullif(definition, '') AS definition)
FROM videos
"""
CATALOG_AFTER_CSV_SQL = """
SELECT * REPLACE (
    nullif(channel_id, '') AS channel_id, nullif(title, '') AS title, nullif(country, '') AS country,
    nullif(niche, '') AS niche, nullif(size_band, '') AS size_band, nullif(er_band, '') AS er_band)
FROM creator_catalog
"""


def raw_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export channels and videos to CSV directories, read both back, and return the reloaded videos.

    Video tags are serialized as JSON, so a null array stays distinct from an empty one.
    """
    output_dir = output_dir or new_results_path(spark, "export")
    channels = spark.read.schema(CHANNELS).parquet(f"{data_dir}/channels.parquet")
    videos = (
        spark.read.schema(VIDEOS)
        .parquet(f"{data_dir}/videos.parquet")
        .withColumn("tags", to_json("tags"))
    )

    channels.write.mode("overwrite").options(**WRITE_OPTIONS).csv(
        f"{output_dir}/channels.csv"
    )
    videos.write.mode("overwrite").options(**WRITE_OPTIONS).csv(
        f"{output_dir}/videos.csv"
    )

    reloaded_channels = (
        spark.read.schema(CHANNELS)
        .options(**READ_OPTIONS)
        .csv(f"{output_dir}/channels.csv")
    )
    if reloaded_channels.count() != channels.count():
        raise RuntimeError(
            f"{output_dir}/channels.csv doesn't hold one record per channel"
        )
    reloaded_videos = (
        spark.read.schema(videos.schema)
        .options(**READ_OPTIONS)
        .csv(f"{output_dir}/videos.csv")
    )
    return reloaded_videos.withColumn(
        "tags", from_json("tags", VIDEOS["tags"].dataType)
    )


def catalog_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog of features and labels to a CSV directory and return the reloaded catalog."""
    output_dir = output_dir or new_results_path(spark, "export")
    catalog = spark.read.schema(CREATOR_CATALOG).parquet(
        f"{data_dir}/creator_catalog.parquet"
    )
    catalog.write.mode("overwrite").options(**WRITE_OPTIONS).csv(
        f"{output_dir}/creator_catalog.csv"
    )
    return (
        spark.read.schema(CREATOR_CATALOG)
        .options(**READ_OPTIONS)
        .csv(f"{output_dir}/creator_catalog.csv")
    )


def _read_export(spark: SparkSession, csv_path: str, names: list[str]) -> DataFrame:
    """Read the requested columns that exist in an external CSV export as strings.

    Empty strings become null, except in ``channel_id``. In a catalog file without ``videos_collected``, that column
    falls back to the channel's ``video_count``.
    """
    raw_df = read_csv_columns(spark, csv_path, names)
    if not raw_df.columns:
        raise CsvError(
            f"No file in {csv_path} has any of the columns {', '.join(names)}"
        )
    if {"videos_collected", "video_count"} <= set(raw_df.columns):
        raw_df = raw_df.withColumn(
            "videos_collected", coalesce("videos_collected", "video_count")
        )
    return raw_df.replace(
        "", None, [name for name in raw_df.columns if name != "channel_id"]
    )


def read_catalog_export(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read creator IDs and any available features from an external CSV export as strings.

    Features missing from every file are omitted, so scoring can distinguish a missing column from an empty one.
    """
    creators = _read_export(spark, csv_path, ["channel_id", *FEATURES])
    if "channel_id" not in creators.columns:
        raise CsvError(f"No file in {csv_path} has a column channel_id")
    return creators


def _try_cast_text(text: Column, kind: DataType) -> Column:
    match kind:
        case IntegralType():
            return coalesce(text.try_cast(kind), parse_number(text).try_cast(kind))
        case DoubleType():
            return parse_number(text)
        case TimestampType():
            return parse_time(text)
        case ArrayType():
            return from_json(text, kind)
    return nullif(text, lit("")).try_cast(kind)


def import_csv_table(
    spark: SparkSession, data_dir: str, table: str, csv_path: str
) -> DataFrame:
    """Import an external CSV export of channels, videos or the catalog. The table must not exist in ``data_dir``.

    Columns are resolved from each file's header, and large files are read in parallel. Unparseable values become null.
    Columns missing from every file aren't written and are read back as null. Dataframe libraries write integer columns
    with missing values as floats, so ``7400.0`` is accepted as an integer.
    """
    schema = IMPORTABLE_TABLES[table]
    df = _read_export(spark, csv_path, schema.names)
    typed_df = df.select(
        *(
            _try_cast_text(col(name), schema[name].dataType).alias(name)
            for name in df.columns
        )
    )
    typed_df.write.mode("errorifexists").parquet(f"{data_dir}/{table}.parquet")
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
