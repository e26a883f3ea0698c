"""Running totals along linked lists whose items lie scattered over a cluster.

Following pointers one at a time would take as many passes as the list is long.
Instead every round takes about a quarter of the items out of the list, no two
of them neighbours, and hands their values to their successors. When the list
is short it is totalled in one task, and the items taken out are put back in
reverse order, each one adding its own values to the total of its predecessor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

#: Items of a list that one task totals at once.
SHORT_LIST = 20_000


def _totals(frames: Iterable[pd.DataFrame], values: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Totals of whole lists by pointer doubling."""
    found = list(frames)
    if not found:
        return
    rows = pd.concat(found, ignore_index=True)
    before = pd.Index(rows["item"]).get_indexer(rows["before"])
    totals = rows[list(values)].to_numpy()
    while (linked := before >= 0).any():
        totals[linked] += totals[before[linked]]
        before[linked] = before[before[linked]]
    yield pd.DataFrame(totals, columns=list(values)).assign(item=rows["item"])


def list_totals(links: DataFrame, values: Sequence[str], short: int = SHORT_LIST) -> DataFrame:
    """Per item the sum of each bigint column of ``values`` from the start of its list up to and with the item.

    ``links`` holds (item string, before string, *values): ``before`` is the item's
    predecessor, null for the first one. Items are unique, and each is the
    predecessor of one item at most. There may be several lists. Every round is
    stored in the shared work folder, and sizes fall geometrically.
    """
    values = list(values)
    current, taken, n = stored(links.select("item", "before", *values), "list"), [], 0

    def heads(item: str) -> Column:
        return F.xxhash64(F.col(item), F.lit(n)) % 2 == 0

    while current.count() > short:
        out = F.coalesce(F.col("before").isNotNull() & heads("item") & ~heads("before"), F.lit(False))
        gone = stored(current.where(out), "list-taken")
        near = gone.select(F.col("item").alias("_item"), F.col("before").alias("_before"), *[F.col(v).alias(f"_{v}") for v in values])
        current = stored(current.where(~out).join(near, F.col("before") == F.col("_item"), "left").select(
            "item", F.coalesce("_before", "before").alias("before"),
            *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]), "list")
        taken.append(gone)
        n += 1
    schema = ", ".join([*[f"{v} bigint" for v in values], "item string"])
    totals = stored(current.coalesce(1).mapInPandas(lambda frames: _totals(frames, values), schema), "list-totals")
    for gone in reversed(taken):
        known = totals.select(F.col("item").alias("_item"), *[F.col(v).alias(f"_{v}") for v in values])
        totals = totals.unionByName(stored(gone.join(known, F.col("before") == F.col("_item")).select(
            "item", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values]), "list-totals"))
    return totals
