"""Row width in bytes, used to measure record sizes for the cache catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes per value of the fixed-width types; strings and binaries count their
# byte length, nested values the length of their JSON text.
FIXED_WIDTHS = {
    T.LongType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DoubleType: 8,
    T.IntegerType: 4,
    T.FloatType: 4,
    T.DateType: 4,
    T.ShortType: 2,
    T.ByteType: 1,
    T.BooleanType: 1,
}


def value_width(field: T.StructField) -> Column:
    """Width of one column's value in bytes; a NULL is 0."""
    c = F.col(f"`{field.name}`")
    dtype = field.dataType
    width = None
    for kind, size in FIXED_WIDTHS.items():
        if isinstance(dtype, kind):
            width = F.lit(size).cast("bigint")
            break
    if width is None:
        if isinstance(dtype, (T.StringType, T.BinaryType)):
            width = F.octet_length(c).cast("bigint")
        elif isinstance(dtype, T.DecimalType):
            width = F.lit(16 if dtype.precision > 18 else 8).cast("bigint")
        else:
            width = F.octet_length(F.to_json(F.struct(c.alias("v")))).cast("bigint")
    return F.when(c.isNull(), F.lit(0).cast("bigint")).otherwise(width)


def row_width(df: DataFrame) -> Column:
    """Sum of the value widths of every column of ``df``."""
    widths = [value_width(f) for f in df.schema.fields]
    if not widths:
        return F.lit(0).cast("bigint")
    return reduce(lambda a, b: a + b, widths)
