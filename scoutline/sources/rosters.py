"""Rosters: manually maintained CSV lists of the channels to collect, one file per topic.

Spark's CSV reader applies one schema to every file, but roster files have different columns. These jobs
therefore start from a table of numbered lines and map each file's fields to columns using its own header.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    size,
    substring_index,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from scoutline.functions.large_groups import (
    SALTS,
    exact_quantile,
    assign_range_slices,
    with_running_totals,
)
from scoutline.functions.parsing import parse_number, parse_time
from scoutline.schemas import ROSTER_LINES
from scoutline.sources.csv_records import read_records, split_fields, unquote
from scoutline.storage import checkpointed, ensure_checkpoint_dir, new_results_path

logger = logging.getLogger(__name__)

# Maps known file names to niches. Other files use their lowercased name as the niche.
FILE_NICHES = {
    "Finance": "finance",
    "Investment": "finance",
    "Money": "finance",
    "crypto": "finance",
    "health": "health",
    "oral_health": "health",
    "physio": "health",
    "motivation": "lifestyle",
    "self-improvement": "lifestyle",
    "vlogs": "lifestyle",
}

# Maps each output column to its lowercased CSV header name.
HEADER_NAMES = {
    "channel_id": "channel_id",
    "title": "title",
    "country": "country",
    "published_at": "publishedat",
    "subscriber_count": "subscribercount",
    "view_count": "viewcount",
    "video_count": "videocount",
}

LINES_PER_BLOCK = 1_000
REQUESTS_PER_CHANNEL = 4


def read_roster_records(
    spark: SparkSession, roster_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files recursively and return their records and ``file_layouts``, including layouts for empty files.

    Quoted fields may span any number of lines. A multiline record takes the line number of its first line.
    """
    records, files = read_records(
        spark, roster_dir, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    skip_reason = when(col("is_unclosed"), "unbalanced quotes").when(
        isnull("data_lines"), "no lines"
    )
    layouts = (
        files.join(file_layouts(records), "file_path", "left")
        .withColumns(
            {
                "reason": skip_reason.otherwise(col("reason")),
                "data_lines": zeroifnull("data_lines"),
            }
        )
        .drop("is_unclosed")
    )
    return records, layouts


def read_roster(spark: SparkSession, roster_path: str) -> tuple[DataFrame, DataFrame]:
    """Return records and ``file_layouts`` from a ``*.parquet`` table of lines or a directory of CSV files."""
    if not roster_path.rstrip("/").endswith(".parquet"):
        return read_roster_records(spark, roster_path)
    lines = spark.read.schema(ROSTER_LINES).parquet(roster_path)
    return lines, file_layouts(lines)


def split_records(lines: DataFrame) -> DataFrame:
    """Filter to non-blank CSV lines and split each into a variable-length array of raw ``fields``."""
    line = col("line")
    return lines.filter(
        col("file_path").endswith(".csv") & line.rlike(r"\S")
    ).withColumn("fields", split_fields(line))


def file_layouts(lines: DataFrame) -> DataFrame:
    """Return one row per CSV file with its normalized ``header`` and, if it is unreadable, the ``reason``."""
    is_header = col("line_no") == 1
    names = transform(
        "fields", lambda name: unquote(regexp_replace(name, r"\A\x{FEFF}", ""))
    )
    names = transform(
        names, lambda name: lower(regexp_replace(name, r"\A\s+|\s+\z", ""))
    )
    names = transform(
        names, lambda name: when(name == "channelid", "channel_id").otherwise(name)
    )
    file_stats = (
        split_records(lines)
        .groupBy("file_path")
        .agg(
            array_min(collect_set(when(is_header, names))).alias("header"),
            bool_and(is_valid_utf8("line")).alias("is_text"),
            F.max(size("fields")).alias("most_fields"),
            F.max("line_no").alias("last_line_no"),
            count_if(~is_header).alias("data_lines"),
        )
    )
    skip_reason = (
        when(~col("is_text"), "not UTF-8 text")
        .when(isnull("header"), "no header in line 1")
        .when(
            col("most_fields") > size("header"),
            "a line has more fields than the header",
        )
    )
    return file_stats.withColumn("reason", skip_reason)


def parse_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the data lines of readable files into typed rows. Missing, empty and malformed fields become null."""
    # Replicate each file's layout per block of lines to avoid join skew on very large files.
    column_positions = layouts.filter(isnull("reason")).select(
        "file_path",
        explode(sequence(lit(0), floor(col("last_line_no") / LINES_PER_BLOCK))).alias(
            "block"
        ),
        *(
            (array_position("header", name) - 1).cast("int").alias(column)
            for column, name in HEADER_NAMES.items()
        ),
    )
    return (
        split_records(lines.filter(col("line_no") > 1))
        .withColumn("block", floor(col("line_no") / LINES_PER_BLOCK))
        .join(column_positions, ["file_path", "block"])
        .withColumns(
            {column: unquote(get("fields", column)) for column in HEADER_NAMES}
        )
        .replace("", None, list(HEADER_NAMES))
        .select(
            "file_path",
            "line_no",
            "channel_id",
            "title",
            "country",
            parse_time(col("published_at")).alias("published_at"),
            parse_number(col("subscriber_count")).alias("subscriber_count"),
            parse_number(col("view_count")).alias("view_count"),
            parse_number(col("video_count")).alias("video_count"),
        )
    )


def listed_channels(entries: DataFrame) -> DataFrame:
    """Deduplicate parsed lines by channel, keeping the first occurrence, and add ``source_file`` and ``niche``."""
    channel_window = Window.partitionBy("channel_id").orderBy("file_path", "line_no")
    niche_map = map_from_arrays(lit(list(FILE_NICHES)), lit(list(FILE_NICHES.values())))
    return (
        # Filtering on a literal rank lets each task keep only one row per channel before the shuffle.
        entries.withColumn("rank", row_number().over(channel_window))
        .filter((col("rank") == 1) & isnotnull("channel_id"))
        .withColumn(
            "source_file",
            regexp_replace(substring_index("file_path", "/", -1), r"\.csv\z", ""),
        )
        .withColumn(
            "niche",
            coalesce(try_element_at(niche_map, "source_file"), lower("source_file")),
        )
        .drop("file_path", "line_no", "rank")
    )


def roster_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all roster files into one typed table, and list the skipped ones in ``skipped_files``."""
    output_dir = output_dir or new_results_path(spark, "roster")
    lines = spark.read.schema(ROSTER_LINES).parquet(f"{data_dir}/roster_lines.parquet")

    file_layouts(lines).write.mode("overwrite").parquet(
        f"{output_dir}/roster_files.parquet"
    )
    layouts = spark.read.parquet(f"{output_dir}/roster_files.parquet")

    skipped_files = layouts.filter(isnotnull("reason")).select(
        "file_path", "reason", "data_lines"
    )
    skipped_files.write.mode("overwrite").json(f"{output_dir}/skipped_files")
    logger.info(
        "Skipped roster files are listed with their reasons in %s/skipped_files",
        output_dir,
    )
    return parse_lines(lines, layouts)


def roster_skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster files that collection would skip, with the reason and the number of dropped data lines."""
    lines = spark.read.schema(ROSTER_LINES).parquet(f"{data_dir}/roster_lines.parquet")
    return (
        file_layouts(lines)
        .filter(isnotnull("reason"))
        .select("file_path", "reason", "data_lines")
    )


def roster_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per channel across all roster files, keeping the first by file path and line number."""
    lines = spark.read.schema(ROSTER_LINES).parquet(f"{data_dir}/roster_lines.parquet")
    return listed_channels(parse_lines(lines, file_layouts(lines)))


def roster_ids_by_niche(
    spark: SparkSession, data_dir: str, niche: str | None = "Finance"
) -> DataFrame:
    """Return the channels to collect for ``niche`` (case-insensitive), or for all niches if it is None."""
    channels = roster_catalog(spark, data_dir)
    if niche:
        channels = channels.filter(col("niche") == niche.lower())
    return channels.select("channel_id", "source_file")


def roster_micro_creators(
    spark: SparkSession,
    data_dir: str,
    min_subs: float = 5_000,
    max_subs: float = 100_000,
) -> DataFrame:
    """Return roster channels within a subscriber range, each with the count of matching channels in its niche."""
    ensure_checkpoint_dir(spark)
    micro_creators = (
        roster_catalog(spark, data_dir)
        .filter(col("subscriber_count").between(min_subs, max_subs))
        .withColumn("salt", pmod(xxhash64("channel_id"), lit(SALTS)))
        .transform(checkpointed)
    )
    # One niche can contain most channels, so join the counts back on a salted key to avoid skew.
    niche_counts = (
        micro_creators.groupBy("niche", "salt")
        .count()
        .withColumn("niche_channels", F.sum("count").over(Window.partitionBy("niche")))
    )
    return micro_creators.join(niche_counts, ["niche", "salt"]).select(
        "channel_id", "title", "niche", "subscriber_count", "niche_channels"
    )


def roster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize channel counts, estimated request cost and subscriber statistics overall, by niche and by file."""
    group_keys = ["scope", "name"]
    value_counts = (
        roster_catalog(spark, data_dir)
        .withColumn("all", lit(""))
        .unpivot(["subscriber_count"], ["all", "niche", "source_file"], "scope", "name")
        .groupBy(*group_keys, "subscriber_count")
        .agg(count("*").alias("channels"), count("subscriber_count").alias("known"))
    )
    sliced_counts = assign_range_slices(value_counts, group_keys, ["subscriber_count"])
    mean = try_divide(F.sum(col("subscriber_count") * col("known")), F.sum("known"))
    return (
        with_running_totals(sliced_counts, group_keys, ["subscriber_count"], ["known"])
        .groupBy(*group_keys)
        .agg(
            F.sum("channels").alias("channels"),
            (F.sum("channels") * REQUESTS_PER_CHANNEL).alias("estimated_cost"),
            F.min("subscriber_count").try_cast("long").alias("min_subscribers"),
            F.max("subscriber_count").try_cast("long").alias("max_subscribers"),
            mean.try_cast("long").alias("mean_subscribers"),
            exact_quantile("subscriber_count", "known", 0.5)
            .try_cast("long")
            .alias("median_subscribers"),
        )
    )
