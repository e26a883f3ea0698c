"""Split a stored table into numbered Parquet files in seq order, to feed a stream batch by batch."""

import os
import time

import pyarrow.parquet as pq


def split_table(src: str, folder: str, parts: int, order: str = "seq", first: int | None = None,
                start: int = 0) -> list[str]:
    """Write ``parts`` files of consecutive rows; only files ``start..first-1`` when ``first`` is given.

    File times rise with the file number, so the file source takes them in order.
    """
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    written = []
    stop = parts if first is None else first
    for i in range(start, stop):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        stamp = time.time() - 10_000 + i
        os.utime(path, (stamp, stamp))
        written.append(path)
    return written
