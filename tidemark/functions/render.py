"""Printed forms of records, as column expressions.

Null fields print as ``null``, as string concatenation of a missing value does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def tuple_line(*fields: str | Column) -> Column:
    """``(a,b,...)`` with each field in plain text."""
    parts = [F.lit("(")]
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(_text(f))
    parts.append(F.lit(")"))
    return F.concat(*parts)


def labelled(label: str, text: Column) -> Column:
    """``label> text``, the form a labelled print sink writes."""
    return F.concat(F.lit(f"{label}> "), text)


def word_record_line(count: str = "count", word: str = "word", frequency: str = "frequency") -> Column:
    """``MyWordCount{count=C, word='W', frequency=F}``: the word record's printed form."""
    return F.concat(F.lit("MyWordCount{count="), _text(count), F.lit(", word='"), _text(word),
                    F.lit("', frequency="), _text(frequency), F.lit("}"))


def alert_reading_line(sensor_id: str = "id", temperature: str = "temperature") -> Column:
    """``id : <id> temperature: <t>``: the line the alert job prints per reading."""
    return F.concat(F.lit("id : "), _text(sensor_id), F.lit(" temperature: "), _text(temperature))
