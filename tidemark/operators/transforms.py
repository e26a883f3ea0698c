"""Row transforms: projection, filtering, repetition and unnesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_project(df: DataFrame, *exprs: str | Column) -> DataFrame:
    """One row in, one reshaped row out."""
    return df.select(*exprs)


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is true (null counts as false)."""
    return df.filter(condition)


def repeat_rows(df: DataFrame, times: int, copy_col: str = "copy") -> DataFrame:
    """Emit every row ``times`` times, numbering the copies 1..times in ``copy_col``."""
    copies = F.sequence(F.lit(1), F.lit(times))
    return df.select(F.explode(copies).alias(copy_col), *df.columns)


def flatten_records(df: DataFrame, array_col: str, keep: list[str], position: str = "position",
                    one: str | None = "one") -> DataFrame:
    """Unnest an array of structs: one row per element, in list order.

    ``position`` is the 1-based place in the list; null and empty lists give no
    rows. ``one`` adds a constant 1 to count by.
    """
    exploded = df.select(*keep, F.posexplode(array_col).alias("_pos", "_item"))
    fields = [f.name for f in df.schema[array_col].dataType.elementType.fields]
    out = [*keep, (F.col("_pos") + 1).cast("int").alias(position)]
    out += [F.col("_item").getField(f).alias(f) for f in fields]
    if one:
        out.append(F.lit(1).alias(one))
    return exploded.select(*out)
