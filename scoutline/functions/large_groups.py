"""Exact running totals and quantiles for heavily skewed groups.

A window partitioned by group sends each group to a single task, and ``percentile`` buffers all of a group's
values in one task's memory. This module range-partitions each group into contiguous slices instead. Window
functions run within each slice, and state is carried across slices through one summary row per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scoutline.storage import checkpointed, ensure_checkpoint_dir

# Maximum row count for broadcasting a narrow table, checked against an actual count.
BROADCAST_ROWS = 200_000
# Number of salt buckets per key in a salted join.
SALTS = 512


def broadcast_if_small(
    rows: DataFrame, counted: DataFrame | int | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``BROADCAST_ROWS`` rows.

    ``counted`` optionally gives a cheaper upper bound on the row count, as a number or a DataFrame to count.
    """
    bound = rows if counted is None else counted
    return (
        broadcast(rows)
        if (bound if isinstance(bound, int) else bound.count()) <= BROADCAST_ROWS
        else rows
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``rows`` to ``lookup_df``, which has few rows per key, by salting the join key.

    The salt is a hash of ``spread_by``, and lookup rows are replicated only for the salts that occur with their key.
    ``rows`` is scanned twice. Both sides may be large, so a sort-merge join is forced regardless of Spark's size
    estimates.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    salted_df = rows.withColumn("salt", pmod(xxhash64(spread_by), lit(SALTS)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "salt")
        .distinct()
        .join(lookup_df.hint("merge"), join_keys)
    )
    return salted_df.join(
        salted_lookup_df.hint("merge"), [*join_keys, "salt"], how
    ).drop("salt")


@dataclass(frozen=True)
class SkewAwareLookup:
    """A lookup table for joins on a potentially skewed key.

    Uses a broadcast join if ``is_small``, as determined by a row count, and a salted join otherwise.
    """

    table: DataFrame
    key: str | list[str]
    is_small: bool

    def match(
        self, rows: DataFrame, spread_by: str | Column, how: str = "inner"
    ) -> DataFrame:
        if self.is_small:
            return rows.join(broadcast(self.table), self.key, how)
        return salted_join(rows, self.table, self.key, spread_by, how)


def join_skewed_keys(
    rows: DataFrame, hot_keys_df: DataFrame, how: str = "inner", key: str = "channel_id"
) -> DataFrame:
    """Join to a table with one row per hot key, without shuffling all rows for a key to a single task.

    If the table is too large to broadcast, it is replicated for every salt, which is cheap relative to the
    number of rows with those keys.
    """
    if hot_keys_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(hot_keys_df), key, how)
    replicated_df = hot_keys_df.withColumn(
        "salt", explode(sequence(lit(0), lit(SALTS - 1)))
    )
    salted_df = rows.withColumn("salt", spark_partition_id() % SALTS)
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")


def assign_range_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a ``slice`` id that is non-decreasing within each group when sorted by ``order_by``, which must have no ties.

    Range partitioning balances the slices regardless of skew. Its boundaries are resampled on every
    evaluation, so the result is checkpointed to keep the slices stable across downstream reads.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return checkpointed(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )


def with_running_totals(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a per-group running total ``<name>_so_far`` and group total ``<name>_total`` for each of ``value_cols``.

    ``sliced_df`` needs a ``slice`` column, as added by ``assign_range_slices``. Keys and values must not be null.
    """
    within_slice = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    across_slices = Window.partitionBy(*keys).orderBy("slice")
    preceding_slices = across_slices.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = across_slices.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    sum_exprs = {name: F.sum(name) for name in value_cols}
    slice_totals_df = (
        sliced_df.groupBy(*keys, "slice")
        .agg(*(sum_expr.alias(name) for name, sum_expr in sum_exprs.items()))
        .select(
            *keys,
            "slice",
            *(
                sum_expr.over(preceding_slices).alias(f"{name}_so_far")
                for name, sum_expr in sum_exprs.items()
            ),
            *(
                sum_expr.over(all_slices).alias(f"{name}_total")
                for name, sum_expr in sum_exprs.items()
            ),
        )
    )
    return sliced_df.join(slice_totals_df, [*keys, "slice"]).withColumns(
        {
            f"{name}_so_far": zeroifnull(f"{name}_so_far") + sum_expr.over(within_slice)
            for name, sum_expr in sum_exprs.items()
        }
    )


def as_of_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], on: str, tie_breaker: str
) -> DataFrame:
    """Join each row to the latest ``right_df`` record with the same keys whose ``on`` is at or before the row's.

    Ties in ``on`` are resolved by the largest ``tie_breaker``, and unmatched rows get nulls. To avoid a range join,
    both sides are unioned and sorted, and the latest right-side record is forward-filled: by a window within each
    slice, and by summary rows across slices. Keys and ``on`` must not be null.
    """
    value_cols = [name for name in right_df.columns if name not in (*keys, on)]
    is_left_row = isnotnull("row")
    union_df = right_df.select(
        *keys, on, struct(*value_cols).alias("step")
    ).unionByName(
        rows.select(*keys, on, struct(*rows.columns).alias("row")),
        allowMissingColumns=True,
    )
    # Many rows may share an ``on`` value, so also sort by a row hash to let them split across slices.
    union_df = union_df.withColumns(
        {
            "is_row": is_left_row,
            "tie": col("step")[tie_breaker],
            "spread": when(is_left_row, xxhash64("row")),
        }
    )
    order_by = [on, "is_row", "tie", "spread"]
    ensure_checkpoint_dir(rows.sparkSession)
    # Checkpoint first because range partitioning scans its input twice.
    sliced_df = assign_range_slices(checkpointed(union_df), keys, order_by)

    latest_right = last("step", ignorenulls=True)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_slice = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carryover_df = (
        sliced_df.groupBy(*keys, "slice")
        .agg(max_by("step", when(~is_left_row, struct(on, "tie"))).alias("step"))
        .select(*keys, "slice", latest_right.over(preceding_slices).alias("carried"))
    )
    return (
        sliced_df.join(carryover_df, [*keys, "slice"])
        .withColumn("step", coalesce(latest_right.over(within_slice), "carried"))
        .filter(is_left_row)
        .select("row.*", "step.*")
    )


def exact_quantile(value: str, count_col: str, share: float) -> Column:
    """Return an aggregate expression for a group's exact ``share`` quantile, using linear interpolation.

    Expects one row per distinct ``value``, with running totals of ``count_col`` in ascending ``value`` order.
    """
    rank = (col(f"{count_col}_total") - 1) * share
    cumulative_count = col(f"{count_col}_so_far")
    numeric_value = col(value).cast("double")
    lower = F.min(when(cumulative_count > floor(rank), numeric_value))
    upper = F.min(when(cumulative_count > ceil(rank), numeric_value))
    return lower + (upper - lower) * F.max(rank - floor(rank))
