"""An index of stored creator IDs, used to identify new creators without scanning the source tables.

The index contains every ID in the channel table and the catalog, hash-partitioned by ID. A lookup reads only
the partitions of the requested IDs. The index holds only derived data: its manifest records the state of the
two source tables, and it is rebuilt whenever they no longer match that state.
"""

import json
import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from scoutline.storage import (
    append_files,
    exists,
    get_folder_stats,
    list_folder,
    read_file,
    write_file,
)

logger = logging.getLogger(__name__)

INDEX = "channel_id_index.parquet"
INDEXED_TABLES = ["channels", "creator_catalog"]
IDS = "channel_id string"

IDS_PER_PARTITION = 50_000
# Each append creates small files. The index is rebuilt once it averages more than this many per partition.
MAX_FILES_PER_PARTITION = 64


def read_stored_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the channel table and the catalog for IDs. The result isn't deduplicated, so most appear twice."""
    return spark.read.schema(IDS).parquet(
        *(f"{tables_dir}/{table}.parquet" for table in INDEXED_TABLES)
    )


def _get_table_stats(spark: SparkSession, tables_dir: str) -> list[dict]:
    return [
        get_folder_stats(spark, f"{tables_dir}/{table}.parquet")
        for table in INDEXED_TABLES
    ]


@dataclass(frozen=True)
class IdIndex:
    """Channel ID index for the tables in a directory. The directory must not have concurrent writers."""

    spark: SparkSession
    tables_dir: str
    partitions: int

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str) -> "IdIndex | None":
        """Open the index, or return None if it is missing, partially written, stale or has too many small files."""
        path = f"{tables_dir}/{INDEX}"
        if not exists(spark, f"{path}/_manifest.json"):
            return None
        try:
            manifest = json.loads(read_file(spark, f"{path}/_manifest.json"))
        except json.JSONDecodeError:
            return None
        within_file_limit = (
            get_folder_stats(spark, path)["files"]
            <= MAX_FILES_PER_PARTITION * manifest["partitions"]
        )
        is_current = manifest["tables"] == _get_table_stats(spark, tables_dir)
        return (
            cls(spark, tables_dir, manifest["partitions"])
            if within_file_limit and is_current
            else None
        )

    @classmethod
    def build(cls, spark: SparkSession, tables_dir: str) -> "IdIndex":
        """Build the index from the current tables, deriving the number of partitions from their row count."""
        ids = read_stored_ids(spark, tables_dir)
        index = cls(
            spark, tables_dir, max(math.ceil(ids.count() / IDS_PER_PARTITION), 1)
        )
        bucketed_ids = (
            ids.withColumn("id_bucket", index._bucket())
            .repartition("id_bucket")
            .distinct()
        )
        bucketed_ids.write.mode("overwrite").partitionBy("id_bucket").parquet(
            f"{tables_dir}/{INDEX}"
        )
        index.mark_as_current()
        logger.info(
            "Indexed the stored ids of %s in %d partitions",
            tables_dir,
            index.partitions,
        )
        return index

    def ids_beside(self, lookup_ids: DataFrame) -> DataFrame:
        """Return all stored IDs in the partitions ``lookup_ids`` hash to. Other partitions aren't listed or read."""
        path = f"{self.tables_dir}/{INDEX}"
        existing_names = set(list_folder(self.spark, path))
        buckets = (
            lookup_ids.agg(collect_set(self._bucket())).first()[0]
            if self.partitions > 1
            else [0]
        )
        partition_paths = [
            f"{path}/{name}"
            for bucket in buckets
            if (name := f"id_bucket={bucket}") in existing_names
        ]
        return self.spark.read.schema(IDS).parquet(*partition_paths)

    def add(self, creators: DataFrame) -> None:
        """Add the IDs of creators being appended to the tables. Call ``mark_as_current`` after both writes."""
        bucketed_ids = creators.select("channel_id", self._bucket().alias("id_bucket"))
        append_files(
            bucketed_ids, f"{self.tables_dir}/{INDEX}", partition_by=["id_bucket"]
        )

    def mark_as_current(self) -> None:
        manifest = {
            "partitions": self.partitions,
            "tables": _get_table_stats(self.spark, self.tables_dir),
        }
        write_file(
            self.spark,
            f"{self.tables_dir}/{INDEX}/_manifest.json",
            json.dumps(manifest),
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64("channel_id"), lit(self.partitions))
