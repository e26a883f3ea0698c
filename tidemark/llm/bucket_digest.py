"""Document fingerprints that stay close when a text changes a little.

Every run of three bytes is hashed into one of ``BUCKETS`` counters. The digest
keeps, for each counter, only the quarter of all counters it belongs to (two
bits), after two hex digits for the text's length on a logarithmic scale. Two
digests are compared by a bounded difference: the steps between quarters, a
jump over all of them counting double, and the steps between lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import flat_bytes, text_slices
from tidemark.session import ship_package

BUCKETS = 512
LENGTH_STEPS = 12
#: Difference of two quarters by their distance.
STEP = np.array([0, 1, 2, 6])


def digests(texts: pa.Array) -> list[str]:
    """The digest of each text; a null text is an empty one."""
    data, bounds = flat_bytes(texts)
    counts = np.zeros((len(texts), BUCKETS), np.int64)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        triplet = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
        bucket = (triplet * np.uint32(0x9E3779B1)) >> np.uint32(32 - (BUCKETS - 1).bit_length())
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        whole = text[:-2] == text[2:]
        counts = np.bincount(text[:-2][whole] * BUCKETS + bucket[whole], minlength=counts.size).reshape(counts.shape)
    ordered = np.sort(counts, axis=1)
    quarter = sum((counts > ordered[:, [BUCKETS * i // 4 - 1]]).astype(np.uint8) for i in (1, 2, 3))
    packed = quarter[:, 0::4] | quarter[:, 1::4] << 2 | quarter[:, 2::4] << 4 | quarter[:, 3::4] << 6
    length = np.minimum(np.log1p(np.diff(bounds)) * LENGTH_STEPS, 255).astype(np.uint8)
    return [row.tobytes().hex() for row in np.column_stack([length, packed])]


def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    """1 for equal digests, down to 0 for the greatest difference; null if either is null."""
    known = (a.notna() & b.notna()).to_numpy()
    result = np.full(len(a), np.nan)
    if known.any():
        x, y = (np.frombuffer(bytes.fromhex("".join(s[known])), np.uint8).reshape(known.sum(), -1) for s in (a, b))
        codes = [np.stack([v[:, 1:] >> s & 3 for s in (0, 2, 4, 6)], axis=-1).astype(np.int8) for v in (x, y)]
        steps = STEP[np.abs(codes[0] - codes[1])].sum(axis=(1, 2)) / (STEP[-1] * BUCKETS)
        lengths = np.abs(x[:, 0].astype(int) - y[:, 0]) / 255
        result[known] = 1 - (0.95 * steps + 0.05 * lengths)
    return pd.Series(result)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Likeness of two digest columns, from 0 to 1."""

    @F.pandas_udf("double")
    def compared(x: pd.Series, y: pd.Series) -> pd.Series:
        return likeness_of(x, y)

    return compared(a, b)


def fingerprints(documents: DataFrame, columns: dict[str, str], keep: dict[str, str] | None = None) -> DataFrame:
    """(doc_id, a digest column for each text column, and the columns to keep) for every row.

    ``columns`` maps each digest's name to the text column it is made from,
    ``keep`` the names of further columns to their types.
    Equal texts have equal digests; null and empty texts share one. Repeated
    rows are kept, and other columns are ignored.
    """
    keep = keep or {}
    ship_package(documents.sparkSession)

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, next(iter(columns.values()))):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(digests(batch.column(c)), pa.string()) for c in columns.values()),
                 *map(batch.column, keep)], ["doc_id", *columns, *keep])

    return documents.select(F.col("doc_id").cast("bigint"), *columns.values(), *keep).mapInArrow(
        described, ", ".join(["doc_id bigint", *(f"{name} string" for name in columns), *map(" ".join, keep.items())]))
