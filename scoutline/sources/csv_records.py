"""Read multiline CSV files in parallel, with multiple tasks per file and columns resolved from each file's header.

Spark's CSV reader assigns a multiline file to a single task, because a line alone doesn't show whether it starts a
record or continues a quoted field. This module splits the files as plain text instead. For each line it computes the
ending quote state for both possible starting states. Composing these transitions, first within blocks of lines and
then across a file's blocks, resolves the actual state of every line. Only multiline records are then reassembled.

The dialect is RFC 4180, parsed as leniently as in dataframe libraries: a quote starts a quoted field only if it is the
field's first character, so ``12" vinyl`` is plain text. Lines end with LF or CRLF.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    is_valid_utf8,
    isnotnull,
    last,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    url_decode,
    when,
    zeroifnull,
)

from scoutline.functions.large_groups import broadcast_if_small, with_running_totals
from scoutline.storage import checkpointed, ensure_checkpoint_dir

LINES_PER_BLOCK = 10_000

# Patterns for the contents of a quoted field, a complete raw field, and a line that ends inside a quoted field.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
RAW_FIELD = rf'(?:"{QUOTED_TEXT}"|(?!"))[^,]*+'
OPEN_ENDED = rf'\A(?:{RAW_FIELD},)*+"{QUOTED_TEXT}\z'
# Matches a quoted field's opening quote, an escaped (doubled) quote, or the closing quote and any trailing text.
QUOTING = r'\A"|"(")|"((?s:.*))'

BLOCK = ["file_path", "split_start", "block"]


class CsvError(ValueError):
    """Raised when a CSV file can't be parsed unambiguously."""


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes and stripping a trailing carriage return."""
    record = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    # Most records have no quotes, and splitting those on commas is three times as fast as the regex.
    regex_fields = regexp_extract_all(
        concat(lit(","), record), lit(rf',({RAW_FIELD}|"(?s:.*))'), 1
    )
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape the doubled quotes inside them."""
    return when(
        field.startswith('"'), regexp_replace(field, QUOTING, "$1$2")
    ).otherwise(field)


def _normalize_file_path(url: Column) -> Column:
    """Normalize a file URL. Spark URL-encodes paths, except for plus signs, and has two formats for hostless ones."""
    return regexp_replace(
        url_decode(replace(url, lit("+"), lit("%2B"))), r"\A(\w+):///", "$1:/"
    )


def _quote_state_before(earlier: WindowSpec) -> dict[str, Column]:
    """Return whether a quoted field is open after the ``earlier`` rows, for both initial states (closed and open).

    ``opens`` and ``stays_open`` define each row's state transition. If they are equal, the row resets the state;
    otherwise it preserves or toggles it. The state therefore follows from the last reset and the toggles since.
    """
    opens = col("opens")
    stays_open = col("stays_open")
    toggles = zeroifnull(F.sum((opens & ~stays_open).cast("long")).over(earlier))
    last_reset = last(
        when(opens == stays_open, opens.cast("long") + toggles), ignorenulls=True
    ).over(earlier)
    return {
        "open_if_closed": (coalesce(last_reset, lit(0)) + toggles) % 2 == 1,
        "open_if_open": (coalesce(last_reset, lit(1)) + toggles) % 2 == 1,
    }


def _ends_in_quotes(starts_open: Column) -> Column:
    return when(starts_open, col("stays_open")).otherwise(col("opens"))


def _resolve_quote_states(text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines with ``line_no``, ``starts_open`` and ``ends_open``, and the files with an unclosed quote."""
    line = col("value")
    has_quotes = col("value").contains('"')
    lines = text.select(
        _normalize_file_path(col("_metadata.file_path")).alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        line.alias("line"),
        (has_quotes & line.rlike(OPEN_ENDED)).alias("opens"),
        (~has_quotes | concat(lit('"'), line).rlike(OPEN_ENDED)).alias("stays_open"),
    )
    block_window = Window.partitionBy(BLOCK).orderBy("read_order")
    # Checkpoint to keep block assignments stable, since they depend on how Spark splits the input files.
    lines = (
        lines.withColumn("block", expr(f"read_order div {LINES_PER_BLOCK}"))
        .withColumns(
            _quote_state_before(block_window.rowsBetween(Window.unboundedPreceding, -1))
        )
        .withColumn("line_no", row_number().over(block_window))
        .transform(checkpointed)
    )

    # Reduce each block to a single state transition, so blocks compose the same way as lines.
    prior_blocks = (
        Window.partitionBy("file_path")
        .orderBy(BLOCK[1:])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = (
        lines.groupBy(BLOCK)
        .agg(
            max_by(_ends_in_quotes(col("open_if_closed")), "line_no").alias("opens"),
            max_by(_ends_in_quotes(col("open_if_open")), "line_no").alias("stays_open"),
            count("*").alias("lines"),
        )
        .withColumn(
            "block_starts_open", _quote_state_before(prior_blocks)["open_if_closed"]
        )
        .withColumn("lines_before", zeroifnull(F.sum("lines").over(prior_blocks)))
        .transform(checkpointed)
    )
    unclosed_files = (
        blocks.groupBy("file_path")
        .agg(
            max_by(_ends_in_quotes(col("block_starts_open")), "lines_before").alias(
                "is_unclosed"
            )
        )
        .filter(col("is_unclosed"))
    )
    states = blocks.join(unclosed_files, "file_path", "left_anti").select(
        *BLOCK, "block_starts_open", "lines_before"
    )
    starts_open = when(col("block_starts_open"), col("open_if_open")).otherwise(
        col("open_if_closed")
    )
    resolved_lines = lines.join(
        broadcast_if_small(states, counted=blocks), BLOCK
    ).select(
        "file_path",
        (col("lines_before") + col("line_no")).alias("line_no"),
        "line",
        starts_open.alias("starts_open"),
        _ends_in_quotes(starts_open).alias("ends_open"),
    )
    return resolved_lines, unclosed_files


def read_records(
    spark: SparkSession, path: str, **options
) -> tuple[DataFrame, DataFrame]:
    """Return the CSV records at ``path``, and all input files (including empty ones) with an ``is_unclosed`` flag.

    Each record has its text in ``line``, its ``file_path`` and its starting ``line_no``. It may contain line breaks
    and has no length limit. A file that ends inside a quoted field is flagged as unclosed and yields no records, since
    the position of the missing quote can't be inferred. ``options`` are Spark file source options for selecting files.
    """
    ensure_checkpoint_dir(spark)
    text = spark.read.options(**options).text(path, lineSep="\n")
    lines, unclosed_files = _resolve_quote_states(text)

    is_multiline = col("starts_open") | col("ends_open")
    fragments = lines.filter(is_multiline).withColumns(
        {
            "records": (~col("starts_open")).cast("int"),
            "slice": floor(col("line_no") / LINES_PER_BLOCK),
        }
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    multiline_records = (
        with_running_totals(fragments, ["file_path"], ["line_no"], ["records"])
        .groupBy("file_path", "records_so_far")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines["line"], "\n").alias("line"),
        )
    )
    record_cols = ["file_path", "line_no", "line"]
    records = (
        lines.filter(~is_multiline)
        .select(record_cols)
        .unionByName(multiline_records.select(record_cols))
    )

    # Empty files produce no rows, so take the file names from the listing Spark uses to plan the scan.
    files = (
        spark.createDataFrame(
            pa.table({"url": pa.array(text.inputFiles(), pa.string())})
        )
        .select(_normalize_file_path(col("url")).alias("file_path"))
        .join(unclosed_files, "file_path", "left")
        .fillna(False)
    )
    return records, files


def read_csv_columns(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read the requested columns that exist in any CSV file at ``path`` as strings, with one row per record.

    Each file's first non-empty record is its header. Columns are resolved by name, using the first occurrence of a
    duplicate name. A value is null only if its file lacks the column; empty fields and missing trailing fields are ''.
    Empty lines are skipped. An unclosed quote, invalid UTF-8 or a record with more fields than its header raises a
    ``CsvError`` that names the file.
    """
    records, files = read_records(spark, path, recursiveFileLookup=True)
    records = records.filter(~col("line").isin("", "\r"))
    fields = split_fields(col("line"))
    file_metadata = (
        records.groupBy("file_path")
        .agg(
            F.min("line_no").alias("header_no"),
            F.max("line_no").alias("last_line_no"),
            min_by("line", "line_no").alias("line"),
            F.max(size(fields)).alias("most_fields"),
            bool_and(is_valid_utf8("line")).alias("is_text"),
        )
        .join(files, "file_path", "right")
        .withColumn("header", transform(fields, lambda name: trim(unquote(name))))
        .transform(checkpointed)
    )

    error_message = (
        when(col("is_unclosed"), "ends inside a quoted field")
        .when(~col("is_text"), "isn't UTF-8 text")
        .when(
            col("most_fields") > size("header"),
            "has a record with more fields than its header",
        )
    )
    summary = file_metadata.agg(
        F.min(concat("file_path", lit(" "), error_message)).alias("fault"),
        array(*(bool_or(array_contains("header", name)) for name in names)).alias(
            "is_present"
        ),
        zeroifnull(F.sum(floor(col("last_line_no") / LINES_PER_BLOCK) + 1)).alias(
            "blocks"
        ),
    ).first()
    if summary.fault:
        raise CsvError(summary.fault)
    present_cols = [
        name for name, is_present in zip(names, summary.is_present) if is_present
    ]

    # Replicate each file's column positions per block to avoid join skew on very large files.
    column_positions = file_metadata.filter(isnotnull("header")).select(
        "file_path",
        "header_no",
        explode(sequence(lit(0), floor(col("last_line_no") / LINES_PER_BLOCK))).alias(
            "block"
        ),
        array(*(array_position("header", name) - 1 for name in present_cols))
        .cast("array<int>")
        .alias("places"),
    )
    select_exprs = []
    for i, name in enumerate(present_cols):
        pos = get("places", i)
        select_exprs.append(
            when(pos >= 0, coalesce(unquote(get("fields", pos)), lit(""))).alias(name)
        )
    return (
        records.withColumn("block", floor(col("line_no") / LINES_PER_BLOCK))
        .join(
            broadcast_if_small(column_positions, counted=summary.blocks),
            ["file_path", "block"],
        )
        .filter(col("line_no") > col("header_no"))
        # Use a generator so Spark splits each record once rather than once per column.
        .select("places", explode(array(fields)).alias("fields"))
        .select(select_exprs)
    )
