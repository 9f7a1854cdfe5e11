"""Shared storage utilities for checkpoints and progress marker files.

PySpark has no API for individual files, so these helpers use the Hadoop FileSystem API. Paths can
therefore point to any storage system that Spark can read.
"""

import hashlib
import logging
import secrets
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

logger = logging.getLogger(__name__)

RESULTS_DIR_KEY = "spark.scoutline.results.dir"

# An append commits all completed task output in its staging directory, including output left by a killed job.
# Setting this option to a new value for each append isolates its staging directory.
JOB_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"

# Directories registered for cleanup in the innermost ``removing_intermediates`` block.
_intermediate_paths: ContextVar[list[str]] = ContextVar("intermediates")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, and make sure that ``checkpoint()`` can use it.

    What is written there survives the loss of any executor. Only a local session may leave the setting
    out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="scoutline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path on shared storage."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage. An enclosing ``removing_intermediates`` block deletes the files."""
    ensure_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (cleanup_paths := _intermediate_paths.get(None)) is not None:
        # The checkpoint path is only exposed by the underlying JVM DataFrame.
        cleanup_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def intermediate_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path on shared storage. An enclosing ``removing_intermediates`` block deletes it."""
    path = new_folder_path(spark, prefix)
    _intermediate_paths.get([]).append(path)
    return path


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame like ``checkpointed``, but as Parquet so that Spark has accurate size statistics."""
    path = intermediate_folder(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def removing_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints and intermediate directories created inside the block.

    DataFrames that depend on them must not be used afterwards. Data written by concurrent jobs is unaffected.
    """
    cleanup_paths = []
    token = _intermediate_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in cleanup_paths:
            remove_folder(spark, path)


def new_results_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for a job that was given no ``output_dir``.

    The path is under ``spark.scoutline.results.dir``. If that is unset, the run is treated as a trial and its
    results go to the checkpoint directory, where they may expire.
    """
    results_dir = spark.conf.get(RESULTS_DIR_KEY, None)
    if results_dir:
        return f"{results_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    path = new_folder_path(spark, prefix)
    logger.warning(
        "Writing to the temporary folder %s. Pass output_dir or set %s to keep it.",
        path,
        RESULTS_DIR_KEY,
    )
    return path


def get_progress_marker_name(
    spark: SparkSession, input_paths: list[str], *settings: object
) -> str:
    """Return the file name of a stage's completion marker for the given inputs and settings.

    The name hashes the settings and the input files' paths, sizes and modification times. A restarted job skips
    stages with a matching marker, while a job with changed inputs finds no match and recomputes them.
    Overwriting an output directory deletes its marker, and Spark's readers ignore it due to the leading underscore.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_paths)
    )
    fingerprint = files.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return (
        "_FINISHED_"
        + hashlib.sha256(repr((fingerprint, settings)).encode()).hexdigest()[:16]
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_files(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table without committing staged files left by a previously killed append."""
    # Rebalancing limits the file count per partition while still splitting large partitions across tasks.
    rows = rows.hint("rebalance", *partition_by) if partition_by else rows
    rows.write.mode("append").option(
        JOB_ATTEMPT_ID_KEY, secrets.randbits(31)
    ).partitionBy(*partition_by).parquet(path)


def get_folder_stats(spark: SparkSession, path: str) -> dict[str, int]:
    """Return a directory's file count, size in bytes and modification time for change detection."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return {
        "files": summary.getFileCount(),
        "bytes": summary.getLength(),
        "changed_at": modified_at,
    }


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return qualify_path(spark, path) == qualify_path(spark, other_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only on directories that the caller created in this run."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def write_file(spark: SparkSession, path: str, text: str = "") -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
