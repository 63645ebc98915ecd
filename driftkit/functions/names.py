"""Name and number normalisation.

Dictionary names are matched the way the database compares them: ignoring
case and trailing spaces, but not leading spaces or accents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_key(col: str | Column) -> Column:
    """Matching key of a name: upper-cased, trailing spaces removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c))


def collated(df: DataFrame, collation: str, *columns: str) -> DataFrame:
    """The table with text columns that compare, join and group by a collation's rules."""
    return df.withColumns({c: F.collate(F.col(c), collation) for c in columns})


def whole_number(col: str | Column) -> Column:
    """Whole-number reading of a text setting, 0 when it is not one.

    Spaces around the text are ignored.  Empty text, partly numeric text such
    as ``96x``, decimals and numbers that overflow a long all read as 0, the
    way the application reads an unparsable setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c)
    parsed = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    return F.coalesce(parsed, F.lit(0).cast("bigint"))
