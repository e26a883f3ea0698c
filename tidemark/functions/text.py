"""Text splitting and 'key,integer' parsing as column expressions.

Splitting follows the convention of a split that drops trailing empty pieces:
``'a  b '`` on spaces gives ``['a', '', 'b']``, an empty line gives one empty
piece and a line of only separators gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, ASCII digits and underscore; everything else separates.
NON_WORD = r"[^A-Za-z0-9_]+"
# An integer field: an optional sign followed by ASCII digits only.
INTEGER_FIELD = r"\A[+-]?[0-9]+\z"

REASON_FIELD_COUNT = "field_count"
REASON_BAD_INTEGER = "bad_integer"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_drop_trailing(text: str | Column, sep: str) -> Column:
    """Split on the single character ``sep``; drop empty pieces at the end.

    An empty string yields one empty piece; a string of only separators none.
    """
    t = _col(text)
    trailing = F.lit(f"(?:{_regex_literal(sep)})+\\z")
    stripped = F.regexp_replace(t, trailing, F.lit(""))
    return (F.when(t == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, _regex_literal(sep), -1)))


def _regex_literal(ch: str) -> str:
    return "\\" + ch if ch in r".^$|?*+()[]{}\\" else ch


def space_tokens(line: str | Column) -> Column:
    """Tokens of a line split on U+0020 only; tabs and CR stay inside tokens."""
    return split_drop_trailing(line, " ")


def word_tokens(line: str | Column) -> Column:
    """Lower-case words: full Unicode lower-casing, split on non-word runs, empties dropped."""
    pieces = F.split(F.lower(_col(line)), NON_WORD, -1)
    return F.filter(pieces, lambda w: w != F.lit(""))


def kv_fields(line: str | Column) -> Column:
    """The comma-separated fields of a line, trailing empty fields dropped."""
    return split_drop_trailing(line, ",")


def parse_kv(line: str | Column) -> Column:
    """Parse a 'key,integer' line into ``struct(key, value, reason)``.

    Valid lines have exactly two fields after trailing empties are dropped and a
    second field of an optional sign and ASCII digits that fits a 32-bit signed
    integer; ``reason`` is then null. Otherwise ``key`` and ``value`` are null
    and ``reason`` is ``field_count`` or ``bad_integer``.
    """
    fields = kv_fields(line)
    n = F.size(fields)
    raw = F.get(fields, 1)
    digits_ok = raw.rlike(INTEGER_FIELD)
    value = F.when(digits_ok, raw.try_cast("int"))
    reason = (F.when(n != 2, F.lit(REASON_FIELD_COUNT))
               .when(value.isNull(), F.lit(REASON_BAD_INTEGER)))
    ok = reason.isNull()
    return F.struct(
        F.when(ok, F.get(fields, 0)).alias("key"),
        F.when(ok, value).alias("value"),
        reason.alias("reason"),
    )
