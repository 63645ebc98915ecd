"""Row numbers, running totals and previous values within groups, without putting a whole group into one task.

A window partitioned by a key sends all rows of a key to one task.  When one
key holds a large share of the rows (one table with most of the fields, one
file reported again and again), that task does most of the work.  These
helpers split every group into ranges of its numeric ordering column, sized
from the group's own count.  A range that still holds more than twice
``rows_per_range`` rows, because values crowd there, is split once more:

1. per group: smallest and largest ordering value and row count (an
   aggregation that combines map-side);
2. per row: its range, ``(value - smallest) div width``, and its part of an
   overfull range, found in the same way from that range's own values;
3. a window per (group, range) numbers rows, or finds the previous row;
4. per (group, range): row count and last row, and over those few rows per
   group a running total and the previous range's last row;
5. joining 4 back gives each row its number (offset + local number) or its
   previous row also across range boundaries.

Ordinary groups get a single range, so the result equals a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ROWS_PER_RANGE = 1_000_000


def _numeric(df: DataFrame, column: str) -> Column:
    if isinstance(df.schema[column].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp"))
    return F.col(column).cast("bigint")


def _width(rows_per_range: int) -> Column:
    """Width of equal ranges between ``_lo`` and ``_hi`` that hold ``rows_per_range`` of ``_cnt`` evenly spread rows."""
    span = (F.col("_hi") - F.col("_lo")).cast("double") + 1.0
    return F.greatest(F.lit(1).cast("bigint"), F.ceil(span * rows_per_range / F.col("_cnt")).cast("bigint"))


def _with_ranges(df: DataFrame, groups: Sequence[str], order: str, rows_per_range: int) -> DataFrame:
    stats = F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count(F.lit(1)).alias("_cnt")
    with_value = df.withColumn("_v", _numeric(df, order))
    whole = with_value.groupBy(*groups).agg(*stats).select(*groups, "_lo", _width(rows_per_range).alias("_width"))
    ranged = with_value.join(whole, list(groups)).withColumn("_wide", F.expr("(_v - _lo) div _width")).drop("_lo", "_width")
    overfull = (
        ranged.groupBy(*groups, "_wide").agg(*stats).where(F.col("_cnt") > 2 * rows_per_range)
        .select(*groups, "_wide", "_lo", _width(rows_per_range).alias("_width"))
    )
    part = F.coalesce(F.expr("(_v - _lo) div _width"), F.lit(0).cast("bigint"))
    return (
        ranged.join(overfull, [*groups, "_wide"], "left")
        .withColumn("_range", F.struct(F.col("_wide").alias("wide"), part.alias("part")))
        .drop("_v", "_wide", "_lo", "_width")
    )


def row_numbers(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    tiebreak: Sequence[str] = (),
    alias: str = "rn",
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``alias``: 1, 2, ... within each group by ``order`` then ``tiebreak`` (a bigint).

    ``groups`` and ``order`` name columns; ``order`` is numeric or a timestamp
    and must not be NULL.  Give a ``tiebreak`` that makes the order total.
    """
    ranged = _with_ranges(df, groups, order, rows_per_range)
    local = Window.partitionBy(*groups, "_range").orderBy(order, *tiebreak)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    sizes = ranged.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *groups, "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    return (
        numbered.join(offsets, [*groups, "_range"])
        .select(*df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(alias))
    )


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    values: Sequence[str],
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``<value>_total`` for each of ``values``: its sum over the group's rows up to this one.

    ``order`` is numeric or a timestamp, never NULL and never twice in a group.
    """
    ranged = _with_ranges(df, groups, order, rows_per_range)
    local = Window.partitionBy(*groups, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*groups, "_range").agg(*[F.sum(v).alias(v) for v in values])
    earlier = sums.select(*groups, "_range", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_before_{v}") for v in values])
    return (
        ranged.withColumns({f"_local_{v}": F.sum(v).over(local) for v in values})
        .join(earlier, [*groups, "_range"])
        .select(*df.columns, *[(F.col(f"_before_{v}") + F.col(f"_local_{v}")).alias(f"{v}_total") for v in values])
    )


def previous_values(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    value: str,
    tiebreak: Sequence[str] = (),
    alias: str = "previous",
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``alias`` (the previous row's ``value`` in order within its group) and ``has_previous``.

    ``has_previous`` is false only for the first row of a group; ``alias`` may
    be NULL either way, when the previous row's value is NULL.
    """
    ranged = _with_ranges(df, groups, order, rows_per_range)
    local = Window.partitionBy(*groups, "_range").orderBy(order, *tiebreak)
    with_local = ranged.withColumn("_local", F.row_number().over(local)).withColumn(
        "_lag", F.lag(value).over(local)
    )
    key = F.struct(*[F.col(c) for c in (order, *tiebreak)])
    last = ranged.groupBy(*groups, "_range").agg(F.max_by(F.col(value), key).alias("_last"))
    prior = Window.partitionBy(*groups).orderBy("_range")
    carried = last.select(
        *groups,
        "_range",
        F.lag("_last").over(prior).alias("_carry"),
        (F.row_number().over(prior) > 1).alias("_earlier"),
    )
    first = F.col("_local") == 1
    return (
        with_local.join(carried, [*groups, "_range"])
        .select(
            *df.columns,
            F.when(first, F.col("_carry")).otherwise(F.col("_lag")).alias(alias),
            (~first | F.col("_earlier")).alias("has_previous"),
        )
    )
