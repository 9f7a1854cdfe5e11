"""Stream responses from a landing directory and quarantine bad records.

Responses arrive as Parquet or as raw JSON Lines, one response per line. Raw files may be truncated or contain
arbitrary content. A corrupt record neither fails the stream nor affects other records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from scoutline.functions.large_groups import BROADCAST_ROWS
from scoutline.functions.parsing import to_utc_date_string
from scoutline.schemas import API_RESPONSES
from scoutline.sources.responses import FAILURES, with_outcome
from scoutline.storage import append_files, checkpointed, list_folder

LANDED_FORMATS = ("parquet", "json")

# One row per quarantined record. ``record`` holds the corrupt line or the body of the failed response.
QUARANTINE_SCHEMA = """
    record_id string, file_path string, reason string, record string, response_id bigint, endpoint string,
    request_key string, fetched_on string"""


def read_landed_responses(
    spark: SparkSession, landing_dir: str, landed_format: str, files_per_batch: int
) -> DataFrame:
    """Read the landing directory as a stream of records, each with its source ``file_path``.

    A line is corrupt if it isn't a JSON object matching the schema, or lacks a field that identifies the response.
    Corrupt lines are returned in ``damaged_record``, with all response columns set to null.
    """
    if landed_format not in LANDED_FORMATS:
        raise ValueError(
            f"Responses land as {' or '.join(LANDED_FORMATS)}, not as {landed_format}"
        )
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    file_path = col("_metadata.file_path")
    if landed_format == "parquet":
        responses = reader.schema(API_RESPONSES).parquet(landing_dir)
        return responses.select(
            "*", file_path, lit(None).cast("string").alias("damaged_record")
        )

    records = reader.schema(f"{API_RESPONSES.toDDL()}, unparsed string").json(
        landing_dir,
        columnNameOfCorruptRecord="unparsed",
        encoding="UTF-8",
        lineSep="\n",
        allowSingleQuotes=False,
    )
    is_well_formed = isnull("unparsed")
    for name in API_RESPONSES.names:
        if name != "body":
            is_well_formed &= isnotnull(name)
    raw_record = coalesce("unparsed", to_json(struct(*API_RESPONSES.names)))
    return records.select(
        *(when(is_well_formed, col(name)).alias(name) for name in API_RESPONSES.names),
        file_path,
        when(~is_well_formed, raw_record).alias("damaged_record"),
    )


def append_if_absent(df: DataFrame, table_dir: str, keys: Sequence[str]) -> None:
    """Append only rows whose ``keys`` aren't already in the table, making redeliveries and replays idempotent.

    The table is partitioned by ``fetched_on``, which is the same for every delivery of a response. The lookup
    therefore reads only the key columns of the matching date partitions, however late a duplicate arrives.
    ``df`` is evaluated more than once and must not contain duplicate keys.
    """
    spark, keys = df.sparkSession, list(keys)
    row_count, dates = df.agg(count("*"), collect_set("fetched_on")).first()
    if not row_count:
        return
    partitions = {f"fetched_on={date}" for date in dates}.intersection(
        list_folder(spark, table_dir)
    )
    if partitions:
        existing = spark.read.schema(df.select(keys).schema).parquet(
            *(f"{table_dir}/{name}" for name in partitions)
        )
        if row_count <= BROADCAST_ROWS:
            existing = broadcast(
                existing.join(broadcast(df.select(keys)), keys, "left_semi")
            )
        df = df.join(existing, keys, "left_anti").select(df.columns)
    append_files(df, table_dir, partition_by=["fetched_on"])


def quarantine(arrivals: DataFrame, quarantine_dir: str) -> None:
    """Quarantine each corrupt record and each unreadable, error or invalid response once, with its file and reason."""
    is_corrupt = isnotnull("damaged_record")
    record_hash = sha2(concat_ws("\n", "file_path", "damaged_record"), 256)
    entry = struct(
        "file_path",
        when(is_corrupt, "damaged").otherwise(col("outcome")).alias("reason"),
        coalesce("damaged_record", "body").alias("record"),
        "response_id",
        "endpoint",
        "request_key",
        coalesce(to_utc_date_string(col("fetched_at")), lit("unknown")).alias(
            "fetched_on"
        ),
    )
    entries = (
        with_outcome(arrivals)
        .filter(is_corrupt | col("outcome").isin(FAILURES))
        .groupBy(
            when(is_corrupt, record_hash)
            .otherwise(col("response_id").cast("string"))
            .alias("record_id")
        )
        .agg(F.min(entry).alias("entry"))
        .select("record_id", "entry.*")
    )
    append_if_absent(checkpointed(entries), quarantine_dir, ["record_id"])


def read_quarantined_records(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Read all records quarantined so far."""
    paths = [quarantine_dir] if list_folder(spark, quarantine_dir) else []
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(*paths)
